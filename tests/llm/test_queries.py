"""Tests for predefined queries with no SQL equivalent, run on the full sample tables."""

import math

import pytest

import corpus_pipeline
from funnelmart.llm import queries
from tests import by_hand
from tests.comparing import rows
from tests.llm.corpora import words_of


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in by_hand.read(data_dir, "documents")
        )
    )


def test_removes_duplicate_lines(spark, data_dir, texts):
    cleaned = dict(
        rows(
            queries.deduplicated_lines(spark, data_dir), "doc_id", "coalesce(text, '')"
        )
    )
    input_lines, output_lines = (
        list(filter(words_of, "\n".join(corpus.values()).split("\n")))
        for corpus in (texts, cleaned)
    )
    assert cleaned.keys() == texts.keys() and len(output_lines) == len(
        set(output_lines)
    ) > 0.99 * len(set(input_lines))


@pytest.mark.parametrize(
    "query", [queries.fuzzy_passages_removed, queries.exact_passages_removed]
)
def test_removes_fifty_word_spans_seen_in_earlier_documents(
    spark, data_dir, texts, query
):
    spans_expr = "from_json(removed_spans, 'array<struct<start: long, end: long>>')"
    spans = dict(rows(query(spark, data_dir), "doc_id", spans_expr))
    seen = set()
    unchanged = []
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        windows = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        copied = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        assert copied <= {
            pos for start, end in spans[doc_id] for pos in range(start, end)
        }
        if not copied and len(set(windows)) == len(windows):
            unchanged.append(not spans[doc_id])
        seen.update(windows)
    assert sum(unchanged) > 0.95 * len(unchanged)


def test_language_model_scores_all_words_in_every_document(spark, data_dir, texts):
    scores = rows(
        queries.language_model_scores(spark, data_dir),
        "doc_id",
        "n_tokens",
        "log_likelihood < 0",
    )
    assert scores == [
        (doc_id, len(words), bool(words))
        for doc_id, words in zip(texts, map(words_of, texts.values()))
    ]


@pytest.mark.parametrize(
    ("query", "least_share"),
    [(queries.packed_documents, 1), (corpus_pipeline.run, 0.6)],
)
def test_packed_sequence_count_is_near_optimal(
    spark, data_dir, texts, query, least_share
):
    chunks = rows(
        query(spark, data_dir), "sequence_id", "offset + length", "length", "doc_id"
    )
    sequence_ids, ends, lengths, doc_ids = zip(*chunks)
    assert (
        max(ends) <= 2048
        and len(set(sequence_ids)) <= 1.01 * math.ceil(sum(lengths) / 2048) + 1
    )
    assert set(doc_ids) <= texts.keys() and len(set(doc_ids)) >= least_share * len(
        texts
    )
