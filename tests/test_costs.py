"""Test that jobs do not shuffle, parse or materialize full rows more often than necessary."""

from collections import defaultdict

import pytest

from funnelmart import schemas
from funnelmart.operators.backfill import backfill_phones
from funnelmart.plans import refresh
from funnelmart.plans.model import FunnelModel
from funnelmart.queries.defaults import SETTINGS
from funnelmart.sources.keyed_tables import KeyedTable, partition_by_row_seq
from funnelmart.sources.store import Store
from funnelmart.sources.tables import read_table
from tests.comparing import rows
from tests.plans import iter_plan_nodes, get_shuffle_columns
from tests.samples import JOURNEY_TABLES, A, B, make_df, sources


@pytest.fixture
def stored(spark, monkeypatch) -> dict[str, list]:
    """Record the DataFrames materialized during the test, keyed by ``checkpoint`` or ``write``."""
    recorded_dfs = defaultdict(list)
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda self: recorded_dfs["checkpoint"].append(self) or checkpoint(self),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda self: recorded_dfs["write"].append(self) or write(self)),
    )
    return recorded_dfs


def test_master_is_written_without_extra_shuffle(spark, tmp_path, as_if_large, stored):
    run = refresh.run_daily_refresh(
        sources(spark, **JOURNEY_TABLES), str(tmp_path), SETTINGS
    )
    (master,) = (df for df in stored["write"] if "line_seq" in df.columns)
    assert (
        get_shuffle_columns(master) == []
        and run.table("master").count() == 8
        and "revenue_conserved" not in run.failed
    )


def test_share_work_parses_leads_once(spark):
    leads = FunnelModel(sources(spark, **JOURNEY_TABLES), SETTINGS).share_work().leads
    assert "Generate" not in [node.nodeName() for node in iter_plan_nodes(leads)]
    assert leads.count() == len(JOURNEY_TABLES["leads"])


def test_upsert_shuffles_existing_rows_once(spark, tmp_path, as_if_large):
    store = Store(spark, str(tmp_path))
    keyed_table = KeyedTable("t", ["row_seq"], partition_by_row_seq(100))
    store.commit(
        keyed_table.append(
            make_df(spark, row_seq=[1, 2, 2, 3, 4, 4], n=[10, 20, 21, 30, 40, 40])
        )
    )
    change = keyed_table.upsert(
        make_df(spark, row_seq=[2, 5, 5], n=[22, 50, 50]),
        make_df(spark, row_seq=[2, 3]),
    )(store)
    assert sum("n" in columns for columns in get_shuffle_columns(change.rows)) == 1
    store.commit(change)
    assert rows(store.read("t")) == [
        (1, 10),
        (2, 22),
        (4, 40),
        (4, 40),
        (5, 50),
        (5, 50),
    ]


def test_read_table_assigns_row_seq_without_shuffling_full_rows(
    spark, tmp_path, stored
):
    folder = tmp_path / "contacts.csv"
    folder.mkdir()
    # Synthetic exports with two schemas; one has a blank column name and a name with special characters.
    (folder / "1.csv").write_text("phone_raw,name\n1,a\n2,b\n")
    (folder / "2.csv").write_text("name,phone_raw, ,No. (old)\nc,3,x,y\n")
    (folder / "3.csv").write_text("phone_raw,name\n4,d\n\n5,e\n6,f\n")
    contacts = read_table(spark, str(folder), schemas.CONTACTS).collect()
    assert sorted((row.row_seq, row.name) for row in contacts) == list(
        enumerate("abcdef", 1)
    )
    assert [(row[""], row["No. (old)"]) for row in contacts if row.name == "c"] == [
        ("x", "y")
    ]
    assert not any(
        "name" in columns
        for df in stored["write"] + stored["checkpoint"]
        for columns in get_shuffle_columns(df)
    )


@pytest.mark.parametrize("row_seq, shuffles", [("id", 0), ("id * 7919 % 1600", 1)])
def test_append_shuffles_only_if_input_is_not_clustered_by_partition(
    spark, tmp_path, as_if_large, row_seq, shuffles
):
    store = Store(spark, str(tmp_path))
    input_df = spark.range(1600, numPartitions=8).selectExpr(f"{row_seq} AS row_seq")
    change = KeyedTable("t", ["row_seq"], partition_by_row_seq(400)).append(
        input_df, rereadable=True
    )(store)
    store.commit(change)
    assert (
        len(get_shuffle_columns(change.rows)) == shuffles
        and len(store.read("t").inputFiles()) <= 8
    )
    assert rows(store.read("t")) == [(seq,) for seq in range(1600)]


def test_upsert_avoids_shuffling_unchanged_rows_and_bounds_file_count(
    spark, tmp_path, as_if_large
):
    store = Store(spark, str(tmp_path))
    keyed_table = KeyedTable("t", ["row_seq"], partition_by_row_seq(1000))
    expected = dict.fromkeys(range(-70, 200), 0)
    store.commit(
        keyed_table.append(
            make_df(spark, row_seq=list(expected), n=list(expected.values()))
        )
    )
    for n, key in enumerate([63, -1, 0, -64, 128, 500, 63], 1):
        change = keyed_table.upsert(
            make_df(spark, row_seq=[key], n=[n]), make_df(spark, row_seq=[key + 1])
        )(store)
        if n == 1:
            shuffles = (
                node
                for node in iter_plan_nodes(change.rows)
                if node.nodeName() == "Exchange"
            )
            assert not any(
                "parquet" in node.nodeName()
                for shuffle in shuffles
                for node in iter_plan_nodes(shuffle)
            )
        store.commit(change)
        expected[key] = n
        expected.pop(key + 1, None)
    assert (
        rows(store.read("t")) == sorted(expected.items())
        and len(store.read("t").inputFiles()) <= 6
    )


def test_backfill_shuffles_only_leads_without_phone(spark, as_if_large):
    leads = make_df(
        spark, row_seq=range(50), phone=[None, *[A] * 49], phone_raw=[None, *[A] * 49]
    )
    backfilled = backfill_phones(
        leads, make_df(spark, row_seq=[0], phone=[B], outcome=["filled"])
    )
    assert [
        (row.row_seq, row.phone)
        for row in backfilled.collect()
        if row.filled or row.phone != A
    ] == [(0, B)]
    shuffles = [
        node for node in iter_plan_nodes(backfilled) if node.nodeName() == "Exchange"
    ]
    assert (
        max(node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles)
        == 1
    )
