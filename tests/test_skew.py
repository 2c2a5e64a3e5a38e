"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import random
from collections import Counter, defaultdict

import pytest

from funnelmart.operators import skew
from funnelmart.operators.components import connected_components
from funnelmart.operators.frames import project
from funnelmart.operators.identities import link_customer_identities
from funnelmart.operators.ordering import add_row_numbers
from funnelmart.session import checkpoint, fits_one_task
from tests import by_hand
from tests.comparing import assert_same_rows, fetch, rows
from tests.conftest import configured
from tests.samples import make_df

SKEWED_KEYS = [("hot", None, f"k{n // 6}")[n % 3] for n in range(600)]


@pytest.fixture
def lopsided(spark):
    return make_df(
        spark,
        row_seq=range(600),
        key=SKEWED_KEYS,
        rank=[n * 37 % 101 for n in range(600)],
    )


def _make_hot_keys(spark, key_counts: dict) -> skew.HotKeys:
    return skew.HotKeys(
        spark.createDataFrame(key_counts.items(), "_key string, _rows long"),
        sum(key_counts.values()),
    )


def test_detects_hot_keys_including_null(lopsided, as_if_large):
    assert rows(skew.detect_hot_keys(lopsided, "key").table) == [
        (None, 200),
        ("hot", 200),
    ]


def test_hot_key_count_is_not_capped(spark, as_if_large):
    df = spark.range(90_000).selectExpr("id AS row_seq", "id DIV 6 AS key")
    hot_keys = skew.detect_hot_keys(df, "key")
    first_rows_df = skew.flag_first(df, "key", [], {"first": "true"}, hot_keys).filter(
        "first"
    )
    assert hot_keys.table.count() == 15_000 and rows(
        first_rows_df, "count(*)", "max(row_seq % 6)"
    ) == [(15_000, 0)]


def test_preceding_max_propagates_across_chunks(lopsided, as_if_large):
    expected, max_by_key = [], {}
    for row_seq, key, rank in rows(lopsided):
        expected.append((row_seq, key, rank, max_by_key.get(key)))
        max_by_key[key] = max(max_by_key.get(key, rank), rank)
    assert_same_rows(
        skew.add_preceding_max(lopsided, "key", "row_seq", best="rank"), expected
    )


def test_fits_one_task_uses_checkpoint_size_and_rejects_unknown_size(spark, lopsided):
    checkpointed_df = checkpoint(lopsided)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        assert fits_one_task(checkpointed_df) and not fits_one_task(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), "n int")
        )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert not fits_one_task(checkpointed_df)


@pytest.mark.parametrize("hot", [{}, {"hot": 200, None: 200, "k3": 2, "absent": 9}])
def test_flag_first_result_is_independent_of_hot_keys(spark, lopsided, hot):
    flags = {"first": "true", "first_high": "rank > 50"}
    flagged_df = skew.flag_first(
        lopsided, "key", ["rank"], flags, _make_hot_keys(spark, hot)
    )
    ordered = sorted(rows(lopsided), key=lambda row: (row[2], row[0]), reverse=True)
    first = {key: row_seq for row_seq, key, _ in ordered}
    first_high = {key: row_seq for row_seq, key, rank in ordered if rank > 50}
    assert_same_rows(
        flagged_df,
        [
            (n, key, rank, first[key] == n, first_high.get(key) == n)
            for n, key, rank in ordered
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_matches_unsalted_join(spark, lopsided, as_if_large, how):
    lookup_df = make_df(spark, key=["hot", "k1", "only in the lookup"], label=[1, 2, 3])
    assert rows(skew.join_lookup(lopsided, lookup_df, "key", how)) == rows(
        lopsided.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, lopsided, as_if_large
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.join_lookup(
            lopsided, make_df(spark, key=["hot"], label=[1]), "key"
        )
        partition_counts = Counter(
            pid
            for key, pid in rows(joined_df, "key", "spark_partition_id()")
            if key == "hot"
        )
    assert max(partition_counts.values()) < 200 / 3


def test_chunks_are_contiguous_and_bounded_in_size(spark, lopsided, as_if_large):
    hot_keys = _make_hot_keys(spark, {"hot": 200})
    chunked_rows = rows(
        skew.split_into_chunks(lopsided, "key", ["row_seq"], hot_keys),
        "row_seq",
        "key",
        "piece",
    )
    chunk_ids = [chunk_id for _, key, chunk_id in chunked_rows if key == "hot"]
    assert len(chunked_rows) == 600 and {
        chunk_id for _, key, chunk_id in chunked_rows if key != "hot"
    } == {0}
    assert (
        chunk_ids == sorted(chunk_ids)
        and min(chunk_ids) > 0
        and max(Counter(chunk_ids).values()) <= 50
    )


def test_rows_are_numbered_across_partitions(spark, lopsided):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df, count = add_row_numbers(
            lopsided, ["rank", "row_seq"], "place", after=1000
        )
    assert numbered_df.rdd.getNumPartitions() > 1 and count == 600
    assert [
        row_number for *_, row_number in rows(numbered_df, "rank", "row_seq", "place")
    ] == list(range(1001, 1601))
    empty_df, count = add_row_numbers(lopsided.filter("rank < 0"), ["rank"], "place")
    assert (rows(empty_df), count) == ([], 0)


def test_connected_components_handles_long_chains_and_star_graphs(spark, as_if_large):
    chain = random.Random(1).sample(range(1000), 40)
    edges = [
        *zip(map(str, chain), map(str, chain[1:])),
        *(("hub", f"spoke{n}") for n in range(30)),
        ("x", "y"),
        ("y", "x"),
    ]
    labels_df = connected_components(
        make_df(spark, one=[a for a, _ in edges], other=[b for _, b in edges])
    )
    nodes_by_component = defaultdict(list)
    for node, component in labels_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, by_hand.components(edges))
    )


def _expected_clusters(lines: list[tuple]) -> list[tuple]:
    revenue_by_phone, edges = Counter(), []
    for phone, code, amount in (line for line in lines if line[0]):
        revenue_by_phone[phone] += amount
        edges.append((phone, (code.strip(),) if code and code.strip() else phone))
    expected = []
    for component in by_hand.components(edges):
        phones = [node for node in component if isinstance(node, str)]
        cluster = (
            min(phones),
            len(phones),
            len(component) - len(phones),
            sum(map(revenue_by_phone.get, phones)),
        )
        expected += [(phone, *cluster) for phone in phones]
    return expected


def test_identity_linking_ignores_blank_codes_and_distinguishes_codes_from_phones(
    spark,
):
    lines = [
        ("1", "2", 5),
        ("2", " ", 1),
        ("3", " 2", 7),
        ("3", "c", 0),
        ("4", "C", -1),
        ("5", None, 1),
        (None, "c", 9),
        ("6", "", 2),
    ]
    lines_df = make_df(
        spark,
        **dict(zip(("phone", "customer_code", "revenue"), map(list, zip(*lines)))),
    )
    assert_same_rows(link_customer_identities(lines_df), _expected_clusters(lines))
    assert_same_rows(
        link_customer_identities(
            project(lines_df, "phone", "revenue", customer_code="''")
        ),
        _expected_clusters([(p, None, r) for p, _, r in lines]),
    )
