"""Tests for the masked language model and the toxicity models."""

import math
import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from funnelmart.llm import queries
from funnelmart.llm.lm_scoring import (
    ModelConfig,
    MaskedModel,
    _backward,
    _forward,
    score_documents,
    train_masked_model,
)
from funnelmart.llm.toxicity import score_toxicity, train_toxicity
from funnelmart.llm.words import TokenizedTexts
from tests.comparing import rows
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    text,
    with_edge_case_rows,
    words_of,
)
from tests.samples import make_df

CYCLIC_VOCABULARY = [f"w{n}" for n in range(12)]


def _make_cyclic_sequence(seed: int) -> list[str]:
    return [CYCLIC_VOCABULARY[(seed + step) % 12] for step in range(40 + seed)]


def test_masked_model_learns_word_order_and_scores_edge_cases(spark):
    corpus_df = make_documents_df(
        spark, [(n, text(_make_cyclic_sequence(n))) for n in range(60)]
    )
    model = train_masked_model(
        corpus_df, ModelConfig(classes=16, syncs=2, batch_tokens=32)
    )
    held_out = _make_cyclic_sequence(77)
    records = with_edge_case_rows(
        [text(held_out), text(random.Random(1).sample(held_out, len(held_out)))]
    )
    scores = score_documents(make_documents_df(spark, records), model).collect()
    assert [(row.doc_id, row.n_tokens) for row in scores] == [
        (doc_id, len(words_of(content))) for doc_id, content in records
    ]
    assert scores[0].pseudo_perplexity < 2 and scores[1].pseudo_perplexity > 12
    for row in scores:
        assert (
            -math.inf < row.log_likelihood < 0 if row.n_tokens else row[2:] == (0, None)
        )


def test_scores_sum_masked_word_log_probabilities_given_bidirectional_context():
    config = ModelConfig(context=1, input_words=2, embedding=3, hidden=4, classes=3)
    counts = {"a": 5, "b": 3, "c": 2}
    model = MaskedModel(
        config,
        TokenizedTexts(pa.array(list(counts))).hashes.view(np.int64),
        np.array([5, 3, 2]),
        None,
        0,
    )
    model.weights[:] = np.random.default_rng(1).normal(size=len(model.weights))
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
        model._layers(model.weights)
    )
    input_ids = {"a": 0, "b": 1, "c": 3, "new": 4, None: 5}
    class_ids = {"a": 0, "b": 1, "c": 1, "new": 2}
    in_class_probs = {"a": 1, "b": 0.6, "c": 0.4, "new": 1}

    def compute_log_likelihood(words: list[str]) -> float:
        total = 0
        for left, word, right in zip([None, *words], words, [*words[1:], None]):
            context = np.concatenate(
                [embeddings[input_ids[left]], embeddings[input_ids[right]]]
            )
            exp_logits = np.exp(
                output_weights
                @ np.maximum(hidden_weights @ context + hidden_bias[:, 0], 0)
                + output_bias[:, 0]
            )
            total += math.log(
                exp_logits[class_ids[word]] / exp_logits.sum() * in_class_probs[word]
            )
        return total

    texts = ["a b new c a", "", "c", "b b"]
    (scores,) = model.score([pa.record_batch({"doc_id": range(4), "text": texts})])
    assert scores["log_likelihood"].to_pylist() == pytest.approx(
        [compute_log_likelihood(content.split()) for content in texts], rel=1e-4
    )


def test_gradient_matches_finite_differences():
    config = ModelConfig(input_words=3, embedding=2, hidden=5, classes=4)
    rng = np.random.default_rng(2)
    model = MaskedModel(config, np.arange(6), np.arange(9, 3, -1), None, 0)
    weights = rng.normal(size=len(model.weights))
    gradient = np.zeros(len(model.weights))
    contexts = rng.integers(0, model.edge_of_text + 1, (30, 4))
    targets = rng.integers(0, 4, 30)

    def compute_loss(params: np.ndarray) -> float:
        logits = _forward(model._layers(params), contexts)[2]
        return np.mean(
            np.log(np.exp(logits).sum(axis=0)) - logits[targets, np.arange(30)]
        )

    _backward(model._layers(weights), model._layers(gradient), contexts, targets)
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_masked_model_training_is_independent_of_partitioning(spark, data_dir):
    docs_df = queries.table(spark, data_dir, "documents")
    untrained_model = train_masked_model(docs_df, ModelConfig(epochs=0))
    trained_models = [
        train_masked_model(docs_df.repartition(num_partitions))
        for num_partitions in (1, 32, 211)
    ]
    assert all(
        np.allclose(model.weights, trained_models[0].weights, atol=1e-5)
        for model in trained_models
    )
    untrained_perplexity, trained_perplexity = (
        rows(
            score_documents(docs_df, model), "exp(-sum(log_likelihood) / sum(n_tokens))"
        )[0][0]
        for model in (untrained_model, trained_models[1])
    )
    assert trained_perplexity < 0.85 * untrained_perplexity


def test_masked_model_trains_on_edge_cases_and_empty_input(spark):
    records = with_edge_case_rows([])
    model = train_masked_model(
        make_documents_df(spark, records), ModelConfig(vocabulary=50, syncs=1)
    )
    assert 0 < len(model.words) <= 50 and np.isfinite(model.weights).all()
    assert score_documents(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("vocabulary", [1, 2, 100])
def test_untrained_scores_match_unigram_frequencies_for_any_vocabulary_size(
    spark, vocabulary
):
    counts = {"a": 40, "b": 20, "c": 7, "d": 2, "e": 1}
    corpus_df = make_documents_df(
        spark,
        [(n, text([word] * count)) for n, (word, count) in enumerate(counts.items())],
    )
    model = train_masked_model(
        corpus_df, ModelConfig(vocabulary=vocabulary, classes=4, epochs=0)
    )
    records = [
        (5, "c"),
        (4, "e"),
        (3, "new"),
        (None, "c d c a"),
        (None, "d"),
        (1, "b c"),
        (1, "b c"),
        (0, None),
    ]
    scores = score_documents(make_documents_df(spark, records), model).collect()
    total = sum(counts.values()) + 1
    expected = [
        sum(math.log(counts.get(word, 1) / total) for word in words_of(content))
        for _, content in records
    ]
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in records]
    assert [row.log_likelihood for row in scores] == pytest.approx(expected, abs=1e-3)


def _make_comment(seed: int, suffix: str = "") -> str:
    # "grumble" and its inflections are synthetic placeholders for insults.
    words = generate_words(seed, 80)
    for pos in range(3, 80, 19) if seed % 4 == 0 else ():
        words[pos] = "grumble" + (
            suffix or random.Random(pos * seed).choice(["s", "d", "r"])
        )
    return text(words)


def test_toxicity_generalizes_to_unseen_texts_and_inflections(spark):
    train_df = make_documents_df(
        spark, with_edge_case_rows([_make_comment(n) for n in range(120)])
    )
    labels = [
        *((n, int(n % 4 == 0 and n < 120)) for n in range(126)),
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    model = train_toxicity(
        train_df,
        make_df(
            spark,
            doc_id=[doc_id for doc_id, _ in labels],
            toxic=[label for _, label in labels],
        ),
        60,
    )
    records = with_edge_case_rows([_make_comment(n, "ton") for n in range(200, 240)])
    scores = score_toxicity(make_documents_df(spark, records), model).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in records]
    assert [row.score >= 0.3 for row in scores] == [
        "grumble" in (content or "") for _, content in records
    ]
    assert all(
        0 <= row.score <= 1 and (row.n_tokens or row.score == 0) for row in scores
    )

    weights = {
        (row.before, row.token): (row.ordinary, row.toxic)
        for row in model.languages.weights.collect()
    }
    all_tokens = [12345, *(token for context, token in weights if context is None)]
    for context in all_tokens[:: len(all_tokens) // 20]:
        log_terms = [
            [
                weights.get(key, (0, 0))
                for key in [(None, t), (context, None), (context, t)]
            ]
            for t in all_tokens
        ]
        assert np.exp(np.sum(log_terms, axis=1) + model.languages.unknown).sum(
            axis=0
        ) == pytest.approx([1, 1])


def _extract_bigrams(content: str | None) -> list[tuple]:
    words = [
        word.encode() for word in words_of(content, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ]
    return list(
        pairwise(
            [
                None,
                *(token for word in words for token in dict.fromkeys([word[:5], word])),
            ]
        )
    )


def _fit_reference_kneser_ney(examples: list[tuple[str, int]]):
    """Fit Kneser-Ney directly from its definition and return a function giving a bigram's probability per class."""
    bigram_counts = defaultdict(lambda: np.zeros(2))
    continuation_counts = defaultdict(lambda: np.zeros(2))
    successors = defaultdict(dict)
    for content, toxic in examples:
        for bigram in set(_extract_bigrams(content)):
            bigram_counts[bigram][toxic] += 1
    for (context, token), counts in bigram_counts.items():
        continuation_counts[token] += counts / counts.sum()
        successors[context][token] = counts
    bigram_totals = sum(bigram_counts.values())
    continuation_totals = sum(continuation_counts.values())

    def discounted_prob(counts, totals):
        return np.maximum(counts - 0.75, 0) / np.maximum(totals, 1)

    def is_toxic_marker(counts, totals) -> bool:
        ratios = counts / (counts.sum() * totals / totals.sum())
        return (
            2 * sum(n * math.log(ratio) for n, ratio in zip(counts, ratios) if n) >= 16
            and ratios[1] >= 3 * ratios[0]
        )

    marker_probs = {
        token: discounted_prob(counts, continuation_totals)
        for token, counts in continuation_counts.items()
        if is_toxic_marker(counts, continuation_totals)
    }
    pooled_probs = {
        token: discounted_prob(counts.sum(), len(bigram_counts))
        for token, counts in continuation_counts.items()
    }
    floor_prob = (1 - sum(pooled_probs.values())) / (len(continuation_counts) + 1)
    assert marker_probs and any(
        is_toxic_marker(counts, bigram_totals) and not marker_probs.keys() & pair
        for pair, counts in bigram_counts.items()
    )

    @cache
    def get_bigram_probs(context) -> dict:
        totals = sum(successors[context].values())
        counts = successors[context]
        class_probs = {
            t: discounted_prob(n, totals)
            * (context not in marker_probs and is_toxic_marker(n, bigram_totals))
            for t, n in counts.items()
        }
        remaining_mass = 1 - sum(class_probs.values())
        return {
            t: class_probs[t]
            + remaining_mass
            * discounted_prob(n.sum(), totals.sum())
            * (t not in marker_probs)
            for t, n in counts.items()
        }

    def probability(context, token) -> np.ndarray:
        unigram_prob = marker_probs.get(token, 0) + (1 - sum(marker_probs.values())) * (
            pooled_probs.get(token, 0) + floor_prob
        )
        return (
            get_bigram_probs(context).get(token, 0)
            + (1 - sum(get_bigram_probs(context).values())) * unigram_prob
        )

    return probability


def test_class_log_likelihoods_match_reference_kneser_ney_for_any_shard_count(spark):
    examples = [
        (
            _make_comment(n) + (" go away" if n % 4 == 0 else " away we go"),
            int(n % 4 == 0),
        )
        for n in range(80)
    ]
    train_df = make_documents_df(
        spark, [(n, content) for n, (content, _) in enumerate(examples)] * 2
    )
    model = train_toxicity(
        train_df,
        make_df(spark, doc_id=range(80), toxic=[toxic for _, toxic in examples]),
    )
    records = [
        *enumerate([examples[0][0], _make_comment(200), "Go, away!", None, ""]),
        *[(None, _make_comment(201))] * 2,
    ]
    probability = _fit_reference_kneser_ney(examples)
    for weights_per_shard in (10**6, 9000):
        scored_df = model.languages.log_likelihoods(
            make_documents_df(spark, records).select("doc_id", "text"),
            weights_per_shard,
        )
        assert rows(scored_df, "doc_id") == rows(
            make_documents_df(spark, records), "doc_id"
        )
        for doc_id, _, *actual in scored_df.collect():
            expected = sum(
                (
                    np.log(probability(*bigram))
                    for bigram in _extract_bigrams(dict(records)[doc_id])
                ),
                np.zeros(2),
            )
            assert actual == pytest.approx(expected, abs=1e-3)


def test_toxicity_retains_all_training_tokens_and_bigrams(spark):
    texts = [
        text([f"{word:05x}" for word in range(n * 9000, (n + 1) * 9000)])
        for n in range(50)
    ]
    labels_df = make_df(spark, doc_id=list(range(50)), toxic=[n % 2 for n in range(50)])
    weights_df = train_toxicity(
        make_documents_df(spark, list(enumerate(texts))), labels_df
    ).languages.weights
    assert rows(
        weights_df, "count(DISTINCT coalesce(token, before))", "count(before, token)"
    ) == [(450_001, 450_000)]


def test_toxicity_handles_empty_labels_or_documents(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    model = train_toxicity(docs_df, make_df(spark, doc_id=[1], toxic=[1]).limit(0))
    assert rows(score_toxicity(docs_df, model), "round(score, 6)") == [(0.1,)]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_toxicity_held_out_f1_on_sample_tables(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    )
    pairs = rows(
        scored_df.filter("held_out AND toxic IS NOT NULL"), "toxic", "predicted"
    )
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.75
