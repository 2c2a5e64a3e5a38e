import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelmart.llm import queries, queries_sql
from funnelmart.llm.source_divergence import audit_sources
from funnelmart.llm.term_counts import count_terms, radix_argsort
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_labelled_documents_df, generate_words, text, words_of

TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Pairs of terms that differ only in their last byte, with lengths on both sides of each bucket boundary.
BOUNDARY_LENGTH_TERMS = [
    "x" * (size - 1) + suffix
    for size in (1, 7, 8, 9, 15, 16, 17, 32, 33, 64, 65, 5000)
    for suffix in "xy"
]


def _brute_force_divergence(records, min_docs, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    results = []
    for content, lang, source in records:
        term_counts[lang or ""][source or ""].update(words_of(content, TERM_PATTERN))
        doc_freqs[lang or ""].update(set(words_of(content, TERM_PATTERN)))
    for lang, sources in term_counts.items():
        vocabulary = [
            term for term, n_docs in doc_freqs[lang].items() if n_docs >= min_docs
        ]
        lang_freqs = _smoothed_frequencies(sum(sources.values(), Counter()), vocabulary)
        source_freqs = {
            source: _smoothed_frequencies(counts, vocabulary)
            for source, counts in sources.items()
        }
        for source, p in source_freqs.items():
            pair_scores = {
                other: sum(_chi_square_term(p[t], q[t]) for t in vocabulary)
                for other, q in source_freqs.items()
                if other != source
            }
            term_scores = {
                t: _chi_square_term(p[t], lang_freqs[t])
                for t in vocabulary
                if sources[source][t] and p[t] > lang_freqs[t]
            }
            for kind, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                results += [
                    (lang, source, kind, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return results


def _smoothed_frequencies(counts, vocabulary):
    total = sum(counts[term] + 2 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def _chi_square_term(p, q):
    return (p - q) ** 2 // (p + q)


def _make_corpus():
    rng = random.Random(0)
    terms = [
        *generate_words(1, 60),
        *BOUNDARY_LENGTH_TERMS,
        "THE",
        "Éa",
        "éa",
        "a1b_c",
        "😀",
        "￿",
        "\x00",
    ]
    records = [
        (
            text(rng.choices(terms[offset:], k=rng.randint(0, 80))),
            rng.choice(["en", "en", "", None]),
            source,
        )
        for offset, source in enumerate(
            ["hot"] * 4 + ["a", "B", "é", "😀", "￿", "", None]
        )
        for _ in range(8)
    ]
    edge_cases = [
        (None, "en", "mute"),
        ("12 34", "en", "digits"),
        ("rare", "xx", "a"),
        ("", "xx", "b"),
        ("a", "solo", "a"),
    ]
    return [
        *records,
        *records[:3],
        *edge_cases,
        (text(generate_words(2, 60_000)), "en", "long"),
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 30_000, "tile_terms": 9, "tile_sources": 3}]
)
def test_divergences_match_brute_force_for_any_tiling(spark, sizes):
    result_df = audit_sources(
        make_labelled_documents_df(spark, _make_corpus()),
        min_docs=4,
        top_terms=6,
        **sizes,
    )
    assert_same_rows(result_df, _brute_force_divergence(_make_corpus(), 4, 6))


def test_boundary_length_terms_are_counted_separately(spark):
    records = [
        (text(BOUNDARY_LENGTH_TERMS * 2), "en", "a"),
        (text(BOUNDARY_LENGTH_TERMS).upper(), "en", "a"),
        (text(BOUNDARY_LENGTH_TERMS), "en", "b"),
    ]
    expected = [
        row
        for term in BOUNDARY_LENGTH_TERMS
        for row in [("en", "a", term, 3, 2), ("en", "b", term, 1, 1)]
    ]
    assert_same_rows(count_terms(make_labelled_documents_df(spark, records)), expected)


def test_radix_sort_is_stable():
    keys = np.random.default_rng(0).choice(
        np.array([0, 1, 2**16, 2**40, 2**63, 2**64 - 1], np.uint64), (500, 2)
    )
    assert radix_argsort(keys).tolist() == sorted(
        range(500), key=lambda row: keys[row, ::-1].tolist()
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_labelled_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.source_divergences(spark, data_dir),
        data_dir,
        queries_sql.SOURCE_DIVERGENCES,
    )
