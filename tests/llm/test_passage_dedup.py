import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmart.llm.chains import (
    GAP_COST,
    Alignment,
    Match,
    align,
    best_chains,
    word_edit_distance,
)
from funnelmart.llm.seed_matches import PassageSearchConfig, seed_matches
from funnelmart.llm.substring_dedup import aligned_passages, dedup_fuzzy_passages
from funnelmart.llm.suffix_dedup import dedup_exact_passages
from funnelmart.llm.words import might_contain, sort_order
from tests.comparing import rows
from tests.llm.corpora import (
    distinct,
    make_documents_df,
    edit_distance,
    edited,
    generate_words,
    find_repeated_words,
    text,
    with_edge_case_rows,
    words_of,
)
from tests.plans import iter_plan_nodes


def _removed_word_positions(row) -> set[int]:
    return {pos for span in row.removed_spans for pos in range(span.start, span.end)}


def _assert_consistent(result: dict, texts: dict) -> None:
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        words, removed = words_of(texts[doc_id]), _removed_word_positions(row)
        assert (row.n_words, row.n_removed_words) == (len(words), len(removed))
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == texts[doc_id]


def _make_overlapping_excerpts(seed: int, lengths: range) -> list[str]:
    rng = random.Random(seed)
    source = generate_words(seed, 4 * lengths.stop)
    starts = [rng.randrange(3 * lengths.stop) for _ in range(40)]
    return [
        text(
            generate_words(100 + n, n % 3 * 7),
            source[start : start + rng.choice(lengths)],
            generate_words(200 + n, n % 2 * 9),
        )
        for n, start in enumerate(starts)
    ]


@pytest.mark.parametrize("min_words, crowded", [(50, 20_000), (9, 6)])
def test_exact_dedup_finds_exactly_the_repeated_windows(spark, min_words, crowded):
    rng = random.Random(5)
    small_vocab_texts = [
        text(rng.choices(["ab", "CD", "cd"], k=120)) for _ in range(12)
    ]
    excerpts = _make_overlapping_excerpts(1, range(min_words - 4, min_words + 25))
    records = with_edge_case_rows(
        [
            *excerpts,
            *small_vocab_texts,
            excerpts[0].upper(),
            "la " * 140,
            text(generate_words(6, 60) * 3),
        ]
    )
    texts = distinct(records)
    result = {
        row.doc_id: row
        for row in dedup_exact_passages(
            make_documents_df(spark, records), min_words, crowded
        ).collect()
    }
    repeated, copied = find_repeated_words(texts, min_words)
    _assert_consistent(result, texts)
    for doc_id, row in result.items():
        assert (_removed_word_positions(row), row.n_repeated_words) == (
            copied[doc_id],
            len(repeated[doc_id]),
        )


def test_fuzzy_dedup_removes_only_exact_and_near_duplicate_passages(spark):
    rng = random.Random(7)
    passage = generate_words(7, 200)
    short_passage = generate_words(8, 50)
    excerpted_passage = generate_words(9, 64)
    texts = [
        text(generate_words(10, 30), passage, generate_words(11, 30), short_passage),
        text(
            generate_words(12, 40),
            edited(passage, 10, rng, ["zz"]),
            generate_words(13, 40),
        ),
        text(generate_words(14, 5), short_passage, generate_words(15, 5)),
        text(passage[:80], generate_words(16, 40), passage[120:]),
        text(generate_words(17, 20), passage[:40], generate_words(18, 20)),
        *(
            text(
                generate_words(20 + start, 15),
                excerpted_passage[start : start + 40],
                generate_words(50 + start, 15),
            )
            for start in (0, 12, 24)
        ),
        text(excerpted_passage),
        text(generate_words(19, 10), excerpted_passage),
        *(
            text(
                generate_words(90 + count, 7),
                ["la"] * count,
                generate_words(190 + count, 7),
            )
            for count in (30, 52, 50, 97)
        ),
    ]
    records = with_edge_case_rows(texts)
    result = {
        row.doc_id: row
        for row in dedup_fuzzy_passages(make_documents_df(spark, records)).collect()
    }
    _assert_consistent(result, distinct(records))
    assert {doc_id for doc_id, row in result.items() if row.n_removed_words} == {
        1,
        2,
        3,
        9,
        12,
        13,
    }
    assert result[0].has_repeat and not result[4].has_repeat
    assert result[1].n_removed_words > 185 and _removed_word_positions(
        result[1]
    ) <= set(range(40, result[1].n_words - 40))
    assert _removed_word_positions(result[2]) == set(range(5, 55))
    assert _removed_word_positions(result[3]) == {*range(80), *range(120, 200)}
    assert _removed_word_positions(result[9]) == set(range(10, 74))
    assert (
        _removed_word_positions(result[12]),
        _removed_word_positions(result[13]),
    ) == (set(range(7, 57)), set(range(7, 104)))


def test_alignments_are_valid_and_cover_every_long_exact_repeat(spark):
    rng = random.Random(3)
    excerpts = _make_overlapping_excerpts(2, range(40, 130))
    texts = dict(
        enumerate(
            text(edited(excerpt.split(), n % 4, rng, ["zz"]))
            for n, excerpt in enumerate(excerpts)
        )
    )
    covered = {doc_id: set() for doc_id in texts}
    for row in aligned_passages(
        make_documents_df(spark, list(texts.items()))
    ).collect():
        doc_words = words_of(texts[row.doc_id])[row.start : row.end]
        source_words = words_of(texts[row.source_id])[row.source_start : row.source_end]
        assert row.source_id < row.doc_id and len(doc_words) >= 50
        assert (
            edit_distance(doc_words, source_words) <= row.edits <= 0.2 * len(doc_words)
        )
        covered[row.doc_id].update(range(row.start, row.end))
    _, copied = find_repeated_words(texts, 50)
    assert sum(map(bool, copied.values())) > 5
    assert all(positions <= covered[doc_id] for doc_id, positions in copied.items())


@pytest.mark.parametrize(
    "search",
    [
        PassageSearchConfig(),
        PassageSearchConfig(min_words=12, seed_words=3, seed_spacing=10),
    ],
)
def test_fuzzy_dedup_finds_min_length_repeats_despite_earlier_partial_matches(
    spark, search
):
    width, rng = search.min_words, random.Random(11)
    passages = [generate_words(300 + n, width + n % 3) for n in range(12)]
    parts = [
        part
        for passage in passages
        for part in (passage[: width - 1], passage[1 - width :])
    ]
    periodic_passages = [
        rng.choice([["la"], ["ti", "da"]]) * rng.randrange(width // 3, 3 * width)
        for _ in range(16)
    ]
    small_vocab_passages = [rng.choices(["ab", "cd"], k=90) for _ in range(12)]
    all_passages = [
        *parts,
        *passages,
        *passages,
        *periodic_passages,
        *small_vocab_passages,
    ]
    texts = {
        n: text(
            generate_words(400 + n, n % 5 * 4),
            passage,
            generate_words(600 + n, n % 7 * 3),
        )
        for n, passage in enumerate(all_passages)
    }
    texts |= {
        1000 + n: text(generate_words(900 + n // 2, width + 2 - n // 2))
        for n in range(28)
    }
    result = {
        row.doc_id: row
        for row in dedup_fuzzy_passages(
            make_documents_df(spark, list(texts.items())), search
        ).collect()
    }
    seen = set()
    for doc_id, content in texts.items():
        words = words_of(content)
        windows = {
            start: tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }
        copied = {
            start + offset
            for start, window in windows.items()
            if window in seen
            for offset in range(width)
        }
        assert copied <= _removed_word_positions(result[doc_id])
        seen.update(windows.values())


def _replace_words(words: list[str], positions) -> list[str]:
    # The substitutions are synthetic test data.
    return [f"zz{pos}" if pos in positions else word for pos, word in enumerate(words)]


def _collect_removed_positions(spark, texts: list[str]) -> list[set[int]]:
    result = dedup_fuzzy_passages(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect()
    return [_removed_word_positions(row) for row in sorted(result)]


def test_copies_meeting_similarity_threshold_are_fully_removed_regardless_of_edit_positions(
    spark, as_if_large
):
    rng = random.Random(13)
    edits = [(200, range(4, 200, 8)), (300, range(2, 300, 5)), (50, range(3, 40, 4))]
    copies = [
        _replace_words(generate_words(700 + n, size), positions)
        for n, (size, positions) in enumerate(edits)
    ]
    sources = [generate_words(700 + n, size) for n, (size, _) in enumerate(edits)]
    for n in range(60):
        sources.append(generate_words(710 + n, 70))
        copies.append(
            [
                *sources[-1][:6],
                *edited(sources[-1][6:-6], 11, rng, ["zz"]),
                *sources[-1][-6:],
            ]
        )
    below_threshold = _replace_words(sources[0], range(3, 200, 4))
    padded_texts = [
        text(["x"] * 5, passage, ["y"] * 5) for passage in [*copies, below_threshold]
    ]
    removed = _collect_removed_positions(spark, [*map(text, sources), *padded_texts])
    assert removed == [
        *(set() for _ in sources),
        *(set(range(5, 5 + len(passage))) for passage in copies),
        set(),
    ]


def test_near_duplicate_matches_source_when_all_seeds_occur_earlier(spark):
    passage = generate_words(9, 64)
    # Use enough excerpts to make every seed a high-frequency seed.
    excerpts = [
        text([f"a{n}"] * 15, passage[n % 3 * 12 :][:40], [f"b{n}"] * 15)
        for n in range(600)
    ]
    removed = _collect_removed_positions(
        spark,
        [
            *excerpts,
            text(passage),
            text(generate_words(19, 10), _replace_words(passage, [32])),
        ],
    )
    assert removed[-1] == set(range(10, 74)) and not any(removed[:-1])


def _brute_force_removed_positions(words: list[str], source: list[str]) -> set[int]:
    """Return positions in spans of 50+ words at least 80% similar to a source span with the same first and last words."""
    equal = np.array(words)[:, None] == np.array(source)
    positions = np.arange(len(source))
    covered = set()
    for start in range(len(words) - 49):
        row = np.where(equal[start], 0, 999)
        for last in range(start + 1, len(words)):
            row = np.minimum.accumulate(row - positions) + positions
            diagonal = np.append(999, row[:-1]) + ~equal[last]
            if (
                last - start >= 49
                and 5 * diagonal[equal[last]].min(initial=999) <= last - start + 1
            ):
                covered.update(range(start, last + 1))
            row = np.minimum(diagonal, row + 1)
    return covered


def test_near_duplicate_recall_against_brute_force(spark):
    """Each copy has its own source, except in the last case, where all copies share one source."""
    rng = random.Random(1)
    cases = [
        (60, 6, True),
        (60, 9, True),
        (60, 12, True),
        (100, 20, True),
        (80, 12, False),
    ]
    sources = [
        generate_words(2000 + (100 * k + n) * has_own_source, size)
        for k, (size, _, has_own_source) in enumerate(cases, 1)
        for n in range(100)
    ]
    copies = [
        edited(source, cases[n // 100][1], rng, [f"zz{n}"])
        for n, source in enumerate(sources)
    ]
    removed = _collect_removed_positions(
        spark, list(map(text, [*sources[:401], *copies]))
    )[401:]
    expected_removed = list(map(_brute_force_removed_positions, copies, sources))
    for start in range(0, len(copies), 100):
        pairs = [
            (expected, actual)
            for expected, actual in zip(
                expected_removed[start : start + 100], removed[start:]
            )
            if expected
        ]
        assert (
            sum(bool(expected & actual) for expected, actual in pairs)
            >= 0.97 * len(pairs)
            > 80
        )
        assert sum(len(expected & actual) for expected, actual in pairs) >= 0.95 * sum(
            len(expected) for expected, _ in pairs
        )


def test_match_count_is_linear_for_common_phrase_and_repeated_word(spark):
    shared_phrase_texts = [
        text(
            generate_words(3000 + n, 20),
            generate_words(1, 15),
            generate_words(9000 + n, 20),
        )
        for n in range(4000)
    ]
    records = list(enumerate(["la " * 60, "la " * 120_000, *shared_phrase_texts]))
    matches_df = seed_matches(
        make_documents_df(spark, records).select("doc_id", "text"),
        PassageSearchConfig(),
    )
    ((n_word_matches, n_phrase_matches),) = rows(
        matches_df, "sum(IF(doc_id = 1, repeats, 0))", "sum(IF(doc_id > 1, repeats, 0))"
    )
    assert n_word_matches < 120_000 / 2 and n_phrase_matches < 8 * len(
        shared_phrase_texts
    )
    trimmed_df = dedup_fuzzy_passages(make_documents_df(spark, records)).filter(
        "n_removed_words > 0"
    )
    assert rows(trimmed_df, "doc_id", "n_removed_words") == [(1, 120_000)]


def test_duplicate_cluster_matches_first_document_without_more_rows_for_longer_text(
    spark,
):
    sizes = {0: 120, 1000: 1200}
    records = [
        (first_id + n, text(generate_words(first_id, size)))
        for first_id, size in sizes.items()
        for n in range(200)
    ]
    duplicates_df = (
        make_documents_df(spark, records)
        .select("doc_id", "text")
        .repartition(4, "doc_id")
    )
    matches = seed_matches(duplicates_df, PassageSearchConfig()).collect()
    positions = {doc_id: set() for doc_id, _ in records}
    for match in matches:
        if match.source_id in sizes and match.source_position == match.position:
            positions[match.doc_id].update(
                range(match.position, match.position + 12 * match.repeats, 12)
            )
    assert all(
        positions[first_id + n] >= set(range(0, size, 12))
        for first_id, size in sizes.items()
        for n in range(1, 200)
    )
    assert sum(match.doc_id > 1000 for match in matches) <= sum(
        match.doc_id < 1000 for match in matches
    )


def test_near_duplicate_cluster_emits_no_more_rows_than_matched_pairs(spark):
    rng = random.Random(17)
    original = generate_words(17, 600)
    records = list(
        enumerate(
            [
                text(original),
                *(text(edited(original, 20, rng, [f"zz{n}"])) for n in range(300)),
            ]
        )
    )
    matches_df = seed_matches(
        make_documents_df(spark, records).select("doc_id", "text").coalesce(1),
        PassageSearchConfig(),
    )
    pairs = {(match.doc_id, match.source_id) for match in matches_df.collect()}
    grouped_map_nodes = [
        node
        for node in iter_plan_nodes(matches_df)
        if node.nodeName() == "FlatMapGroupsInArrow"
    ]
    row_counts = [
        node.metrics().apply("pythonNumRowsReceived").value()
        for node in grouped_map_nodes
    ]
    assert pairs >= {(doc_id, 0) for doc_id in range(1, 301)}
    assert 0 < min(row_counts) and max(row_counts) <= len(pairs)


def test_alignment_extends_past_edits_only_if_subsequent_matches_outnumber_them():
    words = list(range(59))
    source = [-1 if 50 <= word < 54 else word for word in words]
    assert list(align(words, source, [Match(0, 0, 4)], 50, 80, 10)) == [
        Alignment(0, 59, 0, 59, 4)
    ]
    assert list(align(words[:-1], source, [Match(0, 0, 4)], 50, 80, 10)) == [
        Alignment(0, 50, 0, 50, 0)
    ]


def test_alignment_keeps_exact_run_within_match_below_similarity_threshold():
    words = list(range(400))
    source = [word if word < 56 or word % 12 < 8 else -1 for word in words]
    assert list(align(words, source, [Match(0, 0, 400)], 50, 100, 10)) == [
        Alignment(0, 56, 0, 56, 0)
    ]
    assert list(align(words, source, [Match(0, 0, 400)], 50, 80, 10)) == [
        Alignment(0, 140, 0, 140, 28)
    ]


@pytest.mark.parametrize("dedup", [dedup_exact_passages, dedup_fuzzy_passages])
def test_empty_input_returns_no_rows(spark, dedup):
    assert dedup(make_documents_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=80)
)
def test_word_edit_distance_matches_reference(left, right):
    assert word_edit_distance(left, right) == edit_distance(left, right)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(-2, 2) | st.integers(-(2**63), 2**63 - 1)] * 3),
        max_size=40,
    )
)
def test_sort_order_is_stable_for_columns_of_any_bit_width(records):
    columns = np.array(records, np.int64).reshape(-1, 3).T
    assert sort_order(*columns).tolist() == sorted(
        range(len(records)), key=records.__getitem__
    )


@pytest.mark.parametrize("known", [0, 1, 5000])
def test_hash_filter_has_no_false_negatives_and_few_false_positives(known):
    hashes = np.random.default_rng(1).integers(0, 2**32, 20_000, np.uint32)
    passed = might_contain(hashes, hashes[:known])
    assert passed[:known].all() and passed[known:].mean() < 0.04


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.builds(Match, st.integers(0, 90), st.integers(0, 90), st.integers(1, 12)),
        min_size=1,
        max_size=8,
    )
)
def test_first_chain_has_optimal_score(matches):
    def score(chain) -> float:
        gaps = [
            gap
            for a, b in pairwise(chain)
            for gap in (b.start - a.end, b.source_start - a.source_end)
        ]
        return (
            sum(match.length for match in chain) - GAP_COST * sum(gaps)
            if min(gaps, default=0) >= 0
            else 0
        )

    matches = sorted(matches)
    chains = list(best_chains(matches))
    best_score = max(
        score(chain) for size in range(1, 9) for chain in combinations(matches, size)
    )
    assert score(chains[0]) == pytest.approx(best_score)
    assert sorted(match for chain in chains for match in chain) == matches
