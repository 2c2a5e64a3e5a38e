"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the corpus.

A small network predicts a masked word's frequency class from the words on both sides of it. The word's probability is
the class probability multiplied by its relative frequency within the class, computed from exact corpus counts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelmart.llm.frames import count_cutoff
from funnelmart.llm.words import (
    TokenizedTexts,
    list_array,
    offsets,
    concat_ranges,
    split_batches,
    segment_sums,
    partial_value_counts,
)
from funnelmart.operators.frames import aggregate, derive, project
from funnelmart.session import save

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, log_likelihood double, rare_words array<long>"
)
_TRAINED_WEIGHTS_SCHEMA = pa.schema(
    {"tokens": pa.int64(), "weights": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions and training schedule. The dimensions bound the data collected and sent to tasks.

    ``context`` is the window size on each side. The ``input_words`` most frequent words have their own embeddings, and
    the rest use their class's embedding. Tasks hold counts for the ``vocabulary`` most frequent words. The remaining
    *rare* words form the last class, and their counts are joined from a DataFrame. Each model replica trains on about
    ``group_tokens`` tokens between parameter averaging steps.
    """

    context: int = 2
    vocabulary: int = 500_000
    input_words: int = 4096
    embedding: int = 16
    hidden: int = 32
    classes: int = 64
    epochs: int = 1
    syncs: int = 3
    group_tokens: int = 1_000_000
    batch_tokens: int = 2048
    learning_rate: float = 0.01


def score_documents(docs: DataFrame, model: "MaskedModel | None" = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` (summed over tokens) and ``pseudo_perplexity`` for each row.

    Text is tokenized on whitespace, with ASCII letters lowercased. If ``model`` is omitted, one is trained on ``docs``.

    Rows are scored independently and without truncation. Duplicate rows and null ids each produce an output row, and
    other columns are ignored. Null or empty text has a log-likelihood of 0 and a null perplexity. Empty input returns
    no rows.
    """
    model = model or train_masked_model(docs)
    texts = project(docs, doc_id="bigint(doc_id)", text="string(text)")
    scores = texts.mapInArrow(model.score, _SCORES_SCHEMA)
    if model.rare_counts is not None:
        scores = _with_rare_counts(scores, model.rare_counts)
    scores = scores.select("doc_id", "n_tokens", "log_likelihood")
    return derive(
        scores, pseudo_perplexity="exp(try_divide(-log_likelihood, n_tokens))"
    )


def train_masked_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> "MaskedModel":
    """Count all words in the corpus, then train on every token of every document once per epoch.

    Each group of documents trains its own model replica. Spark averages the replicas' parameters, weighted by token
    count, ``syncs`` times per epoch. Documents are assigned to a group and a sync round by a hash of their id and text,
    so the trained model does not depend on how the input is partitioned.
    """
    texts = project(docs, text="string(text)", lot="xxhash64(doc_id, text)")
    words, counts, rare_counts, n_rare_tokens = _count_words(
        texts.drop("lot"), config.vocabulary
    )
    model = MaskedModel(config, words, counts, rare_counts, n_rare_tokens)
    n_groups = (
        int(counts.sum() + n_rare_tokens) // (config.syncs * config.group_tokens) + 1
    )
    texts = derive(texts, team=f"pmod(shiftright(lot, 24), {n_groups})")
    for sync in range(config.epochs * config.syncs):
        round_texts = texts.filter(f"pmod(lot, {config.syncs}) = {sync % config.syncs}")
        lr = config.learning_rate * (1 - sync / (config.epochs * config.syncs))
        replicas = round_texts.groupBy("team").applyInArrow(
            model.trainer(lr), "tokens long, weights array<float>"
        )
        weights = project(replicas, "tokens", "posexplode(weights) AS (place, weight)")
        means = aggregate(
            weights, ["place"], weight="sum(double(weight) * tokens) / sum(tokens)"
        ).toArrow()
        model.weights[means["place"].to_numpy()] = means["weight"].to_numpy()
    return model


class MaskedModel:
    """A masked language model: vocabulary, frequency classes, ``rare_counts`` table and flat ``weights`` vector."""

    def __init__(
        self,
        config: ModelConfig,
        words: np.ndarray,
        counts: np.ndarray,
        rare_counts: DataFrame | None,
        n_rare_tokens: int,
    ):
        self.design = config
        self.words = words
        self.rare_counts = rare_counts
        # The last entry of each lookup array covers all rare words, with one extra count reserved for unseen words.
        counts = np.append(counts, n_rare_tokens + 1)
        cum_freqs = offsets(counts[:-1])[:-1] / max(counts[:-1].sum(), 1)
        self.class_of = np.append(
            (cum_freqs * (config.classes - 1)).astype(np.int32),
            np.int32(config.classes - 1),
        )
        class_counts = np.bincount(self.class_of, counts, config.classes)
        self.log_share = np.log(counts / class_counts[self.class_of]).astype(np.float32)
        self.log_share[-1] -= np.log(n_rare_tokens + 1)
        ranks = np.arange(len(counts), dtype=np.int32)
        self.input_of = np.where(
            ranks < config.input_words, ranks, config.input_words + self.class_of
        )
        self.edge_of_text = config.input_words + config.classes

        input_dim = 2 * config.context * config.embedding
        self.shapes = [
            (self.edge_of_text + 1, config.embedding),
            (config.hidden, input_dim),
            (config.hidden, 1),
            (config.classes, config.hidden),
            (config.classes, 1),
        ]
        self.weights = np.zeros(
            sum(rows * columns for rows, columns in self.shapes), np.float32
        )
        embeddings, w_hidden, _, _, b_output = self._layers(self.weights)
        rng = np.random.default_rng(0)
        embeddings[:], w_hidden[:] = rng.normal(0, 0.3, embeddings.shape), rng.normal(
            0, input_dim**-0.5, w_hidden.shape
        )
        # Set the output bias so that the untrained model predicts the corpus unigram distribution.
        b_output[:, 0] = np.log((class_counts + 1e-3) / counts.sum())

    def __getstate__(self) -> dict:
        """Exclude ``rare_counts`` when pickling, since tasks cannot use a DataFrame."""
        return self.__dict__ | {"rare_counts": None}

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the conditional log-probabilities of each text, assuming a count of 1 for each of its ``rare_words``."""
        layers = self._layers(self.weights)
        batch_size = self.design.batch_tokens
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            ranks, contexts = self._examples(words)
            log_probs = self.log_share[ranks]
            targets = self.class_of[ranks]
            for minibatch in (
                slice(start, start + batch_size)
                for start in range(0, len(ranks), batch_size)
            ):
                logits = _forward(layers, contexts[minibatch])[2]
                target_logits = logits[targets[minibatch], np.arange(logits.shape[1])]
                log_probs[minibatch] += target_logits - np.log(
                    np.exp(logits, out=logits).sum(axis=0)
                )
            rare_idx = np.flatnonzero(ranks < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts,
                    "log_likelihood": segment_sums(log_probs, words.bounds),
                    "rare_words": list_array(
                        words.hashes[rare_idx].view(np.int64),
                        np.searchsorted(rare_idx, words.bounds),
                    ),
                }
            )

    def trainer(self, lr: float) -> Callable[[pa.Table], pa.Table]:
        """Return a grouped-map function that runs :meth:`train` on one group, sorted by its ``lot`` hash."""
        return lambda group: pa.Table.from_batches(
            self.train(lr, group.sort_by("lot").to_batches()), _TRAINED_WEIGHTS_SCHEMA
        )

    def train(
        self, lr: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run one RMSProp pass over the texts, and yield the token count and an updated copy of the weights."""
        weights = self.weights.copy()
        gradient = np.zeros_like(self.weights)
        square_avg = np.zeros_like(self.weights)
        layers = self._layers(weights)
        layer_grads = self._layers(gradient)
        rng = np.random.default_rng(0)
        steps = n_tokens = 0
        for batch in split_batches(batches, 4 << 20):
            ranks, contexts = self._examples(TokenizedTexts(batch["text"]))
            order = rng.permutation(len(ranks))
            targets = self.class_of[ranks]
            for start in range(0, len(order), self.design.batch_tokens):
                minibatch = order[start : start + self.design.batch_tokens]
                _backward(
                    layers,
                    layer_grads,
                    contexts.take(minibatch, axis=0),
                    targets[minibatch],
                )
                steps = steps + 1
                n_tokens = n_tokens + len(minibatch)
                square_avg += (gradient * gradient - square_avg) * max(1 / steps, 0.01)
                weights -= (
                    lr
                    / (1 + steps / 200) ** 0.5
                    * gradient
                    / (np.sqrt(square_avg) + 1e-5)
                )
        if n_tokens:
            yield pa.record_batch(
                {
                    "tokens": [n_tokens],
                    "weights": list_array(weights, offsets([len(weights)])),
                }
            )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    def _examples(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's vocabulary rank and the input ids of its context window."""
        window = self.design.context
        ranks = self._index.get_indexer(words.hashes.view(np.int64))
        positions = concat_ranges(
            words.bounds[:-1] + window * np.arange(1, len(words.counts) + 1),
            words.counts,
        )
        padded = np.full(
            len(ranks) + window * (len(words.counts) + 1), self.edge_of_text, np.int32
        )
        padded[positions] = self.input_of[ranks]
        return ranks, np.column_stack(
            [padded[positions + shift] for shift in range(-window, window + 1) if shift]
        )

    def _layers(self, vector: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            vector, offsets([rows * columns for rows, columns in self.shapes])[1:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, self.shapes)]


def _forward(
    layers: list[np.ndarray], contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the inputs, hidden activations and max-shifted class logits. The last two have one column per token."""
    embeddings, w_hidden, b_hidden, w_output, b_output = layers
    inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = np.maximum(w_hidden @ inputs.T + b_hidden, 0)
    logits = w_output @ hidden
    logits += b_output
    logits -= logits.max(axis=0)
    return inputs, hidden, logits


def _backward(
    layers: list[np.ndarray],
    grads: list[np.ndarray],
    contexts: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Write the gradient of the mean cross-entropy loss into ``grads`` in place."""
    embeddings, w_hidden, _, w_output, _ = layers
    inputs, hidden, logits = _forward(layers, contexts)
    d_logits = np.exp(logits, out=logits)
    d_logits *= 1 / (d_logits.sum(axis=0) * len(targets))
    d_logits[targets, np.arange(len(targets))] -= 1 / len(targets)
    d_hidden = (w_output.T @ d_logits) * (hidden > 0)
    grads[1][:], grads[2][:, 0] = d_hidden @ inputs, d_hidden.sum(axis=1)
    grads[3][:], grads[4][:, 0] = d_logits @ hidden.T, d_logits.sum(axis=1)
    d_inputs = (w_hidden.T @ d_hidden).reshape(
        contexts.shape[1], embeddings.shape[1], -1
    )
    input_ids = contexts.T.astype(np.int64, order="C").ravel()
    for dim in range(embeddings.shape[1]):
        grads[0][:, dim] = np.bincount(
            input_ids, d_inputs[:, dim].ravel(), len(embeddings)
        )


def _with_rare_counts(scores: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each rare word's log count to the scores, preserving row order. Counts of 1 add nothing and are skipped."""
    scores = save(derive(scores, row="monotonically_increasing_id()"))
    occurrences = project(scores, "row", word="explode(rare_words)")
    corrections = aggregate(
        occurrences.join(counts.filter("n > 1").hint("merge"), "word"),
        ["row"],
        gain="sum(ln(n))",
    )
    scores = scores.drop("rare_words").join(corrections.hint("merge"), "row", "left")
    return derive(scores, log_likelihood="log_likelihood + coalesce(gain, 0)").orderBy(
        "row"
    )


def _count_words(
    texts: DataFrame, vocab_size: int
) -> tuple[np.ndarray, np.ndarray, DataFrame | None, int]:
    """Return up to ``vocab_size`` top words, their counts, the rare-word counts (or None) and the rare-token total."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in partial_value_counts(
            TokenizedTexts(batch["text"]).hashes for batch in split_batches(batches)
        ):
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    counts = save(
        aggregate(
            texts.mapInArrow(count_partition, "word long, n long"), ["word"], n="sum(n)"
        )
    )
    cutoff = count_cutoff(counts, "n", vocab_size)
    vocab = (
        counts.filter(f"n >= {cutoff}")
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    rare_counts = counts.filter(f"n < {cutoff}")
    n_rare_tokens = aggregate(rare_counts, tokens="coalesce(sum(n), 0)").first().tokens
    return (
        vocab["word"].to_numpy(),
        vocab["n"].to_numpy(),
        rare_counts if n_rare_tokens else None,
        n_rare_tokens,
    )
