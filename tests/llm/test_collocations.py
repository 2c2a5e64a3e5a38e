import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelmart.llm import pair_tiles, queries, queries_sql
from funnelmart.llm.collocations import mine_collocations
from funnelmart.llm.frames import scaled_ratio
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import make_labelled_documents_df, generate_words, text, words_of


def _brute_force_collocations(records, min_count, max_words, top_k):
    counts_by_lang, results = defaultdict(Counter), []
    for content, lang, _ in records:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", content or ""):
            words = tuple(words_of(segment, r"[^\x20\x09]+"))
            spans = (
                (i, i + size)
                for size in range(1, max_words + 1)
                for i in range(len(words) - size + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(
                words[start:end] for start, end in spans
            )
    for lang, freq in counts_by_lang.items():
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        subphrase_pairs = (
            (p, p[i:j])
            for p in candidates
            for i in range(len(p))
            for j in range(i + 1, len(p) + 1)
        )
        scored = []
        for p in candidates - {
            sub
            for phrase, sub in subphrase_pairs
            if sub != phrase and 100 * freq[phrase] >= 80 * freq[sub]
        }:
            score, k = min(
                (2_000_000 * freq[p] // (freq[p[:k]] + freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return results


def _make_corpus():
    rng = random.Random(0)
    fragments = [
        *generate_words(1, 40),
        "New York",
        "new york city hall",
        "É é",
        "😀 ￿",
        "a b",
        "\x00",
        *".,;:!?\n\r\v\t",
    ]
    records = [
        (
            text(
                rng.choices(
                    fragments, range(1, len(fragments) + 1), k=rng.randint(0, 200)
                )
            ),
            lang,
            None,
        )
        for lang in ["en", "en", "en", "fr", "", None, "und"] * 12
    ]
    edge_cases = [
        None,
        "",
        " \t",
        "...",
        "alone",
        "la " * 50_000,
        text(generate_words(2, 30_000)),
    ]
    return [
        *records,
        *records[:3],
        *((content, "en", None) for content in edge_cases),
        (None, "silent", None),
    ]


@pytest.mark.parametrize(
    ("max_words", "top", "sizes"), [(4, 2000, {}), (5, 25, {"block_bytes": 9000})]
)
def test_collocations_match_brute_force_for_any_block_size(
    spark, max_words, top, sizes
):
    result_df = mine_collocations(
        make_labelled_documents_df(spark, _make_corpus()), 3, max_words, top, **sizes
    )
    assert_same_rows(
        result_df, _brute_force_collocations(_make_corpus(), 3, max_words, top)
    )


def test_drops_subphrase_when_longer_phrase_covers_80_percent_of_occurrences(spark):
    records = [
        ("a b c. " * 8 + "a b. " * 2 + "b c. " * 3 + "x y\n" * 4 + "x", "en", None),
        ("y", "en", None),
    ]
    result_df = mine_collocations(
        make_labelled_documents_df(spark, records), min_count=5
    )
    assert rows(result_df.drop("lang", "score")) == [
        (1, "b c", 11, 13, 11, 44),
        (2, "a b c", 8, 10, 11, 44),
    ]


def test_pair_counts_are_exact_for_dense_and_sparse_tiles():
    rng = np.random.default_rng(0)
    ids = np.append(
        rng.zipf(1.2, 200_000) % 2**32, [2**32 - 2] * 3 + [20_000] * 30_000
    ).astype(np.uint32)
    encoded_pairs, counts = pair_tiles.count_pairs(ids[:-1], ids[1:])
    pairs = list(
        zip(*(side.tolist() for side in pair_tiles.decode_pairs(encoded_pairs)))
    )
    assert len(set(pairs)) == len(pairs)
    assert dict(zip(pairs, counts.tolist())) == Counter(
        zip(ids[:-1].tolist(), ids[1:].tolist())
    )


def test_scaled_ratio_is_exact_beyond_64_bits(spark):
    for count, total in [
        (7, 9),
        (4_611_686_018_427, 4_611_686_018_429),
        (2**62 + 1, 2**62 + 3),
    ]:
        actual = spark.sql(
            f"SELECT {scaled_ratio(f'{count}L', 2_000_000, f'{total}L')}"
        ).first()[0]
        assert actual == 2_000_000 * count // total


def test_empty_input_returns_no_rows(spark):
    assert mine_collocations(make_labelled_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.phrase_collocations(spark, data_dir),
        data_dir,
        queries_sql.PHRASE_COLLOCATIONS,
    )
