import random

import pytest

from funnelmart.llm import queries, queries_sql
from funnelmart.llm.decontamination import find_contamination
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import (
    distinct,
    make_documents_df,
    generate_words,
    text,
    with_edge_case_rows,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _expected_contamination(
    doc_id: int, content: str | None, benchmark_items: list[tuple]
) -> tuple:
    ngram_index = {}
    for item_id, item_words in (
        (item_id, words_of(item_text, WORD_PATTERN))
        for item_id, item_text in benchmark_items
    ):
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    words = words_of(content, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_item_ids |= item_ids - {None}
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids)),
        bool(matched_positions),
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(1)
    item_words = generate_words(1, 30)
    benchmark_items = [
        *((10 + n, text(rng.choices("xy", k=14))) for n in range(8)),
        *[(2, text(item_words))] * 2,
        (100, text(item_words[15:])),
        (3, "What's 6×7?"),
        (4, "ONE"),
        (5, text(generate_words(-1000, 60_000)[-10:])),
        (6, "..."),
        (7, None),
        (None, "nameless item"),
    ]
    overlapping_texts = [
        text(item_words[:9]),
        text(item_words[9:18]),
        text(item_words[5:15]),
        ", ".join(item_words).title(),
        "WHAT s 6×7 nameless-item",
    ]
    records = with_edge_case_rows(
        [*overlapping_texts, *(text(rng.choices("xy", k=300)) for _ in range(9))]
    )
    result_df = find_contamination(
        make_documents_df(spark, records),
        make_documents_df(spark, benchmark_items, "item_id"),
        shard_bytes=shard_bytes,
    )
    expected = [
        _expected_contamination(doc_id, content, benchmark_items)
        for doc_id, content in distinct(records).items()
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "items", "contaminated"),
        expected,
    )


def test_handles_empty_benchmark_or_documents(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    benchmark_df = make_documents_df(spark, [(1, "words")], "item_id")
    assert rows(
        find_contamination(docs_df, benchmark_df.limit(0)),
        "n_words",
        "n_hit",
        "contaminated",
    ) == [(2, 0, False)]
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        data_dir,
        queries_sql.BENCHMARK_CONTAMINATION,
    )
