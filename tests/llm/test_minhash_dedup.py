import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from funnelmart.llm import queries, queries_sql
from funnelmart.llm.chosen_paths import Forest
from funnelmart.llm.minhash_dedup import drop_minhash_duplicates, minhash_classes
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import (
    distinct,
    make_documents_df,
    edited,
    generate_words,
    text,
    with_edge_case_rows,
    words_of,
)


def _brute_force_dedup(texts, width, percent):
    shingles = {}
    for doc_id, content in texts.items():
        words = words_of(content)
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if (
            a
            and cluster_ids[id_a] != cluster_ids[id_b]
            and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
        ):
            min_label, max_label = sorted((cluster_ids[id_a], cluster_ids[id_b]))
            cluster_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in cluster_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in cluster_ids.items()
    ]


def _make_corpus():
    """Build variants on both sides of the similarity threshold, a chain with disjoint endpoints, and isolated pairs."""
    rng = random.Random(0)
    base_words = generate_words(1, 120)
    chain_words = generate_words(2, 400)
    variants = [
        text(edited(base_words, rng.randint(0, 14), rng, generate_words(3, 300)))
        for _ in range(150)
    ]
    chain = [text(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    pairs = [
        text(edited(generate_words(10 + n, 60), num_edits, rng, chain_words))
        for n in range(30)
        for num_edits in (0, n % 8)
    ]
    texts = [
        *variants,
        *chain,
        *pairs,
        "One",
        "ONE\t",
        "É a",
        "é a",
        "a b a b a",
        "b a b",
        "la " * 30_000,
        "la la",
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [
        (2, 80, {}),
        (3, 65, {"depths": (2, 3, 5), "leaf_sets": 4, "block_shingles": 9000}),
    ],
)
def test_clusters_match_brute_force(spark, width, percent, sizes):
    result_df = minhash_classes(
        make_documents_df(spark, _make_corpus()), width, percent, **sizes
    )
    assert_same_rows(
        result_df, _brute_force_dedup(distinct(_make_corpus()), width, percent)
    )


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.99])
def test_pairs_at_similarity_threshold_achieve_target_recall(recall):
    forest, num_pairs, depth = Forest(1, 80), 2000, 9
    texts = [
        text([f"w{pair}x{i}" for i in range(start, start + 45)])
        for pair in range(num_pairs)
        for start in (0, 5)
    ]
    signatures = pa.Table.from_batches(
        forest.sign([pa.record_batch({"doc_id": range(len(texts)), "text": texts})])
    )
    roots = np.random.default_rng(0).integers(
        -(2**63), 2**63, (num_pairs, forest.trees_for(recall, depth))
    )
    root_assignments = signatures.append_column(
        "nodes", pa.array(np.repeat(roots, 2, axis=0).tolist())
    )
    node_assignments = pa.Table.from_batches(
        forest.descend(root_assignments.to_batches(), depth)
    ).to_pandas()
    observed_recall = (
        node_assignments[node_assignments.duplicated("node")].doc_id.nunique()
        / num_pairs
    )
    assert (
        recall - 3 * (recall * (1 - recall) / num_pairs) ** 0.5
        <= observed_recall
        <= recall + 0.15
    )


def test_dedup_applies_exact_jaccard_threshold_and_preserves_columns(spark):
    texts = [
        text([f"{prefix}{i}" for i in range(size)])
        for prefix, size in zip("aabb", (99, 79, 100, 80))
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    deduped_df = drop_minhash_duplicates(docs_df, shingle_words=1)
    assert deduped_df.columns == docs_df.columns and rows(deduped_df, "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert minhash_classes(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.minhash_duplicates(spark, data_dir),
        data_dir,
        queries_sql.MINHASH_DUPLICATES,
    )
