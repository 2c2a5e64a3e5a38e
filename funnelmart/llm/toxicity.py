"""Toxicity scoring based on the log-likelihood ratio between toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.frames import deduplicate_by_id
from funnelmart.llm.kneser_ney import (
    CLASSES,
    ClassModels,
    distinct_bigrams,
    estimate_models,
)
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.session import save

_MARGIN = (
    "coalesce(try_divide(toxic_log_likelihood - ordinary_log_likelihood, n_tokens), 0)"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration that maps their per-token margin to a probability."""

    languages: ClassModels
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 10_000
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Samples the ``examples_per_class`` documents with the lowest ID hashes from each class, without truncation. The
    model is a materialized table of all their tokens and bigrams. In-sample margins are overconfident, so calibration
    uses out-of-fold margins from two-fold cross-validation.

    Label rows containing nulls are ignored, and conflicting labels resolve to toxic. Documents are deduplicated by
    ``doc_id``, keeping the maximum text. If either class has no examples, the two models are identical and every score
    is the smoothed fraction of toxic examples.
    """
    valid_labels = project(
        labels, doc_id="bigint(doc_id)", toxic="boolean(toxic)"
    ).dropna()
    valid_labels = save(aggregate(valid_labels, ["doc_id"], toxic="max(toxic)"))
    negatives, positives = (
        valid_labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for condition in ("NOT toxic", "toxic")
    )
    sampled_labels = derive(
        negatives.union(positives),
        half="row_number() OVER (PARTITION BY toxic ORDER BY xxhash64(doc_id)) % 2",
    )
    examples = deduplicate_by_id(
        save(
            _select_texts(docs).join(F.broadcast(save(sampled_labels)), "doc_id"),
            "zstd",
        )
    )

    class_filters = dict(zip(CLASSES, ("NOT toxic", "toxic")))
    count_exprs = {
        f"{name}_{fold}": f"count_if(half = {fold} AND {class_filters[name]})"
        for name in CLASSES
        for fold in (0, 1)
    }
    bigrams = save(
        aggregate(
            distinct_bigrams(examples.drop("doc_id")),
            ["before", "token"],
            **count_exprs,
        ),
        "zstd",
    )
    scored_folds = []
    for fold, train_fold in ((0, 1), (1, 0)):
        train_counts = derive(
            bigrams, **{name: f"{name}_{train_fold}" for name in CLASSES}
        ).filter("ordinary + toxic > 0")
        fold_models = estimate_models(
            train_counts, is_needed=f"ordinary_{fold} + toxic_{fold} > 0"
        )
        scored_folds.append(
            fold_models.log_likelihoods(examples.filter(f"half = {fold}"))
        )
    margins = project(
        union_all(*scored_folds).join(examples, "doc_id"), "toxic", margin=_MARGIN
    ).toArrow()
    class_sizes = aggregate(
        valid_labels, ordinary="count_if(NOT toxic)", toxic="count_if(toxic)"
    ).first()
    calibration = _calibrate(
        margins["margin"].to_numpy(), margins["toxic"].to_numpy(), class_sizes
    )

    total_counts = derive(bigrams, **{name: f"{name}_0 + {name}_1" for name in CLASSES})
    return ToxicityModel(estimate_models(total_counts), *calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, both log-likelihoods, the per-token ``margin`` and a ``score`` for each row.

    The score is between 0 and 1 and depends only on the text. Texts are never truncated. Every input row produces an
    output row, including duplicates and rows with null IDs, and other columns are ignored. A null or empty text has no
    tokens and scores 0. Empty input returns no rows.
    """
    scored = derive(
        model.languages.log_likelihoods(_select_texts(docs)), margin=_MARGIN
    )
    return derive(
        scored,
        score=f"IF(n_tokens = 0, 0, 1 / (1 + exp(-({model.intercept}D + {model.slope}D * margin))))",
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return project(docs, doc_id="bigint(doc_id)", text="string(text)")


def _calibrate(
    margins: np.ndarray, is_toxic: np.ndarray, class_sizes: tuple[int, int]
) -> tuple[float, float]:
    """Return the intercept (the prior log-odds, so a zero margin scores the prior) and the Platt scaling slope.

    The sample is reweighted to match the true class sizes.
    """
    sample_counts = np.bincount(is_toxic, minlength=2)
    if not sample_counts.all() or not margins.any():
        return float(np.log((sample_counts[1] + 1) / (sample_counts[0] + 9))), 0.0
    targets = np.where(
        is_toxic,
        (sample_counts[1] + 1) / (sample_counts[1] + 2),
        1 / (sample_counts[0] + 2),
    )
    weights = (np.array(class_sizes) / sample_counts)[is_toxic.astype(int)]
    prior = np.log(class_sizes[1] / class_sizes[0])

    def log_loss(slope: float) -> float:
        log_odds = prior + slope * margins
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    return float(prior), float(
        min(np.geomspace(1e-3, 1e3, 600) / np.abs(margins).mean(), key=log_loss)
    )
