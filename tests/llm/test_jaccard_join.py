import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmart.llm import queries, queries_sql
from funnelmart.llm.jaccard_join import cluster_near_duplicates
from funnelmart.llm.set_trie import similar_sets
from funnelmart.llm.words import offsets
from tests import by_hand
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    distinct,
    make_documents_df,
    edited,
    generate_words,
    text,
    with_edge_case_rows,
    words_of,
)


def _expected_clusters(texts: dict, width: int, percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, content in texts.items():
        words = words_of(content)
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and (100 + percent) * len(shingles[a] & shingles[b])
        >= percent * (len(shingles[a]) + len(shingles[b]))
    ]
    cluster_ids = {
        doc_id: min(component)
        for component in by_hand.components(edges)
        for doc_id in component
    }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids.get(doc_id, doc_id),
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingles
    ]


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(4, 85, 400_000), (2, 60, 900)]
)
def test_clusters_and_edge_counts_match_brute_force(
    spark, width, percent, block_shingles
):
    rng = random.Random(1)
    footer = generate_words(1, 25)
    variants = [
        text(
            edited(generate_words(n % 3, 110), rng.randint(0, 4), rng, ["zz", "yy"]),
            footer,
        )
        for n in range(60)
    ]
    sliding_windows = [
        text(generate_words(5, 400)[start : start + 100]) for start in range(0, 140, 7)
    ]
    boundary_cases = [text(generate_words(6, 23)[:count]) for count in (23, 20, 19)]
    texts = [
        *variants,
        *sliding_windows,
        *boundary_cases,
        "One",
        "a b",
        "A\tB",
        "a b c",
        "la " * 30,
        "la " * 9,
        "É b",
        "é b",
    ]
    records = with_edge_case_rows(rng.sample(texts, len(texts)))
    result_df = cluster_near_duplicates(
        make_documents_df(spark, records), width, percent, block_shingles, order_bits=16
    )
    assert_same_rows(result_df, _expected_clusters(distinct(records), width, percent))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=2, max_size=12),
    st.integers(1, 100),
    st.integers(1, 12),
    st.sets(st.integers(0, 7)),
)
def test_trie_emits_each_owned_pair_once(group_sets, percent, num_indexed, owned):
    sets = [
        {100 * group + n for group in groups for n in range(1 + 9 * group)}
        for groups in group_sets
    ]
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    in_trie, owned = np.arange(len(sets)) < num_indexed, [
        100 * group for group in owned
    ]
    matches = similar_sets(
        tokens,
        offsets(list(map(len, sets))),
        percent,
        in_trie,
        np.array(owned, np.uint64),
    )
    assert sorted(
        tuple(sorted((set_id, match_id)))
        for set_id, match_ids in matches
        for match_id in match_ids
    ) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (in_trie.all() or in_trie[a] != in_trie[b])
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        and min(sets[a] & sets[b]) in owned
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, data_dir),
        data_dir,
        queries_sql.NEAR_DUPLICATE_CLASSES,
    )
