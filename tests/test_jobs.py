"""Test the daily job's data quality gate, the watchdog, incremental totals and the CLI."""

import json
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from funnelmart import cli
from funnelmart.operators import journeys
from funnelmart.operators.checks import QualityError
from funnelmart.operators.skew import HOT_KEY_THRESHOLD_CONF
from funnelmart.plans import refresh
from funnelmart.plans.business_day import run_business_day
from funnelmart.plans.customer_totals import merge_load, merge_quarterly_loads
from funnelmart.plans.ingest import open_invoice_store
from funnelmart.plans.model import MARTS, FunnelModel
from funnelmart.plans.watchdog import check_job_health
from funnelmart.queries import funnel_sql
from funnelmart.queries.defaults import SETTINGS
from funnelmart.sources.store import Replace, Store
from funnelmart.sources.tables import Sources
from tests.comparing import assert_matches_sql, connect_duckdb, rows
from tests.conftest import LARGE_INPUT_CONF, configured
from tests.plans import iter_plan_nodes
from tests.samples import (
    JOURNEY_TABLES,
    LOOKUP_TABLES,
    A,
    B,
    C,
    make_arrow_table,
    make_df,
    make_lead,
    make_invoice_line,
    sources,
    make_submission,
    table,
)


def test_row_loss_blocks_run_until_manually_published(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path)

    def count_published_leads() -> int:
        refresh.register_views(spark, output_dir)
        return (
            spark.sql("SELECT leads FROM kpi WHERE scope = 'TOTAL'").collect()[0].leads
        )

    Store(spark, output_dir).commit(state={"baseline": {"lead_rows": "garbled"}})
    first_run = refresh.run_daily_refresh(
        sources(spark, **JOURNEY_TABLES), output_dir, SETTINGS, strict=True
    )
    assert (first_run.published, first_run.live_run, count_published_leads()) == (
        True,
        1,
        5,
    )
    assert ("baseline", "WARN") in rows(
        first_run.table("dq_status"), "check_name", "status"
    )

    incomplete_sources = sources(
        spark,
        **JOURNEY_TABLES
        | {
            "leads": JOURNEY_TABLES["leads"][:-1],
            "invoice_lines": JOURNEY_TABLES["invoice_lines"][:-1],
        },
    )
    with monkeypatch.context() as patch, pytest.raises(
        (PySparkException, Py4JJavaError), match="executor lost"
    ):
        patch.setattr(
            FunnelModel,
            "kpi",
            spark.range(1).selectExpr(
                "IF(id = 0, raise_error('executor lost'), id) AS id"
            ),
        )
        refresh.run_daily_refresh(
            incomplete_sources, output_dir, SETTINGS, override=True
        )
    assert count_published_leads() == 5
    assert ("lead_rows", "FAIL") in rows(
        Store(spark, output_dir).read("dq_status"), "check_name", "status"
    )

    with pytest.raises(QualityError, match="closed_revenue, lead_rows"):
        refresh.run_daily_refresh(incomplete_sources, output_dir, SETTINGS, strict=True)
    assert (
        count_published_leads()
        == refresh.read_baseline(Store(spark, output_dir)).lead_rows
        == 5
    )

    assert refresh.publish_blocked_run(spark, output_dir) == 3
    assert (
        count_published_leads()
        == refresh.read_baseline(Store(spark, output_dir)).lead_rows
        == 4
    )
    with pytest.raises(LookupError):
        refresh.publish_blocked_run(spark, output_dir)


def test_master_is_built_once_and_quality_gate_validates_written_files(
    spark, tmp_path, monkeypatch
):
    rows_built = spark.sparkContext.accumulator(0)
    original_commit = Store.commit
    count_rows_udf = F.udf(
        lambda: rows_built.add(1) or True, "boolean"
    ).asNondeterministic()
    build_master = journeys.build_master
    monkeypatch.setattr(
        journeys,
        "build_master",
        lambda *inputs: build_master(*inputs).filter(count_rows_udf()),
    )

    def commit_and_delete_february_files(store: Store, *changes, **kwargs) -> None:
        original_commit(store, *changes, **kwargs)
        for file in tmp_path.glob("tables/built_master/*/month=2026-02/part-*"):
            file.unlink()

    monkeypatch.setattr(Store, "commit", commit_and_delete_february_files)
    run = refresh.run_daily_refresh(
        sources(spark, **JOURNEY_TABLES), str(tmp_path), SETTINGS
    )
    assert (run.failed, run.published) == (
        ["invoices_conserved", "revenue_conserved"],
        False,
    )
    assert rows_built.value == 8 and run.table("master").count() == 5


def test_empty_sources_are_reported_and_block_publication(spark, tmp_path):
    run = refresh.run_daily_refresh(sources(spark), str(tmp_path), SETTINGS)
    assert (
        not run.published
        and run.table("master").isEmpty()
        and "revenue_conserved" not in run.failed
    )


def test_bucketed_join_avoids_shuffle_and_splits_hot_key(spark, data_dir):
    with configured(spark, LARGE_INPUT_CONF | {HOT_KEY_THRESHOLD_CONF: "40"}):
        funnel_model = FunnelModel(Sources(spark, data_dir), SETTINGS).share_work()
        for joined_df in (funnel_model.master, funnel_model.sales):
            node_names = [node.nodeName() for node in iter_plan_nodes(joined_df)]
            assert "SortMergeJoin" in node_names and not any(
                "Exchange" in name for name in node_names
            )
        tasks_by_phone = funnel_model.master.selectExpr(
            "phone", "spark_partition_id() AS task"
        ).groupBy("phone")
        hot_key_stats = (
            tasks_by_phone.agg(
                F.count("phone").alias("lines"), F.count_distinct("task")
            )
            .orderBy(F.desc("lines"))
            .first()
        )
        assert hot_key_stats[-1] >= 6
        with connect_duckdb(data_dir) as connection:
            columns = connection.sql(funnel_sql.MASTER).columns
        assert_matches_sql(
            funnel_model.master.select(columns), data_dir, funnel_sql.MASTER
        )
        assert_matches_sql(funnel_model.daily_facts, data_dir, funnel_sql.DAILY_FACTS)
        assert_matches_sql(funnel_model.kpi, data_dir, funnel_sql.SCORECARD)
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_corrupt_version_file_fails_load_but_refresh_runs_without_baseline(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    store = Store(spark, str(tmp_path))
    for lead_rows in (900, 901):
        store.commit(
            state={
                "baseline": {
                    "lead_rows": lead_rows,
                    "closed_revenue": 1,
                    "cutoff": "2027-01-01",
                }
            }
        )
    latest_version_file = max((tmp_path / "versions").glob("0*.json"))
    latest_version_file.write_text(latest_version_file.read_text()[:20])
    with pytest.raises((ValueError, Py4JJavaError)):
        Store(spark, output_dir)
    run = refresh.run_daily_refresh(
        sources(spark, **JOURNEY_TABLES), output_dir, SETTINGS
    )
    assert run.published and ("baseline", "WARN") in rows(
        run.table("dq_status"), "check_name", "status"
    )
    (master_path,) = Store(spark, output_dir).paths("master")
    assert {folder.name for folder in Path(master_path).glob("month=*")} == {
        "month=2026-01",
        "month=2026-02",
    }
    assert rows(run.table("master").filter("month = '2026-02'"), "sum(revenue)") == [
        (15_000_000,)
    ]


def test_second_business_day_ingests_new_rows_once_and_retains_existing_rows(
    spark, tmp_path
):
    def run_day(**tables: list[dict]) -> refresh.Refresh:
        for name, records in (
            {"export_files": [], "submissions": [make_submission("x")]}
            | LOOKUP_TABLES
            | tables
        ).items():
            pq.write_table(
                make_arrow_table(name, records), tmp_path / f"{name}.parquet"
            )
        return run_business_day(
            Sources(spark, str(tmp_path)),
            str(tmp_path / "out"),
            SETTINGS,
            override=True,
        )

    run_day(
        leads=[
            make_lead("05/01/2026", A, row_seq=5),
            make_lead("06/01/2026", B, row_seq=6),
        ],
        invoice_lines=[
            make_invoice_line("I1", "15/01/2026", A, 100, row_seq=5),
            make_invoice_line("I2", "15/01/2026", B, 20, row_seq=6),
        ],
    )
    # Overwrite the sources: B's rows are removed, A's are updated, and some new rows have a lower row_seq.
    second_run = run_day(
        leads=[
            make_lead("05/01/2026", A, "Tiktok", row_seq=2),
            make_lead("05/01/2026", C, row_seq=5),
        ],
        invoice_lines=[
            make_invoice_line("I3", "16/01/2026", C, 3, row_seq=1),
            make_invoice_line("I1", "15/01/2026", A, 999, row_seq=5),
        ],
    )
    assert rows(second_run.table("master"), "sum(f_inbox)", "sum(revenue)") == [
        (3, 123)
    ]
    assert rows(
        refresh.diff_latest_publication(spark, str(tmp_path / "out" / "marts"))
    ) == [
        (
            A,
            "changed",
            "direct_purchase",
            "direct_purchase",
            "Facebook",
            "Tiktok",
            1,
            1,
            100,
            100,
        ),
        (C, "added", None, "walk_in", None, "walk_in", 0, 0, 0, 3),
    ]
    invoice_store = open_invoice_store(
        Sources(spark, str(tmp_path)), str(tmp_path / "out" / "invoices")
    )
    assert rows(
        invoice_store.read("monthly_ledger"), "invoices", "revenue", "lines"
    ) == [(3, 123, 3)]


def test_watchdog_alerts_instead_of_crashing(spark, tmp_path):
    lines_df = table(spark, "invoice_lines", JOURNEY_TABLES["invoice_lines"])

    def check_health(hours_later: float) -> tuple:
        settings = replace(
            SETTINGS, as_of=SETTINGS.as_of + timedelta(hours=hours_later)
        )
        return rows(
            check_job_health(str(tmp_path), lines_df, settings),
            "alert",
            "age_hours",
            "failed",
        )[0]

    def make_dq_update(status: str, heartbeat: str = "2027-01-06 06:15:00") -> Replace:
        checks = {
            "check_name": ["heartbeat", "b", "a"],
            "status": ["OK", status, status],
            "note": [heartbeat, "", ""],
        }
        return Replace("dq_status", make_df(spark, **checks))

    store = Store(spark, str(tmp_path))
    no_heartbeat_alert = ("no_heartbeat", None, None)
    assert check_health(1) == no_heartbeat_alert
    store.commit(make_dq_update("WARN"))
    assert check_health(26) == ("none", 26.0, "")
    store.commit(make_dq_update("FAIL"))
    assert (check_health(1), check_health(26.5)) == (
        ("failed_checks", 1.0, "a,b"),
        ("overdue", 26.5, "a,b"),
    )
    for part_file in Path(store.paths("dq_status")[0]).glob("part-*"):
        part_file.write_bytes(b"deliberately corrupted for the test")
    assert check_health(1) == no_heartbeat_alert
    store.commit(make_dq_update("OK", heartbeat="some time"))
    assert check_health(1) == no_heartbeat_alert


def test_late_arriving_line_reassigns_revenue_between_customers(spark, tmp_path):
    april, july = date(2026, 4, 1), date(2026, 7, 1)
    initial_lines = [
        make_invoice_line("I1", "05/01/2026", A, 100),
        make_invoice_line("I2", "05/02/2026", A, 20),
        make_invoice_line("I3", "05/03/2026", B, 3),
    ]
    late_lines = [
        make_invoice_line("I1", "06/01/2026", C, 500, sku="S0", loaded_on=april),
        make_invoice_line("I2", "05/02/2026", C, 7, sku="S9", loaded_on=april),
        make_invoice_line("I3", "05/03/2026", B, 0, sku="S0", loaded_on=april),
        make_invoice_line("I4", "01/07/2026", C, 1, loaded_on=july),
    ]
    store = Store(spark, str(tmp_path))
    totals_df = merge_quarterly_loads(
        store, table(spark, "invoice_lines", initial_lines), SETTINGS
    )
    assert rows(totals_df, "phone", "total_revenue") == [(A, 120), (B, 3)]

    expected = [
        (A, 20, 1, date(2026, 2, 5), date(2026, 2, 5)),
        (C, 501, 2, date(2026, 1, 6), july),
    ]
    reopened_store = Store(spark, str(tmp_path))
    all_lines_df = table(spark, "invoice_lines", initial_lines + late_lines)
    assert (
        rows(merge_quarterly_loads(reopened_store, all_lines_df, SETTINGS)) == expected
        and reopened_store.version == 3
    )
    assert [
        merge_load(reopened_store, "all again", all_lines_df, SETTINGS)
        for _ in range(2)
    ] == [True, False]
    assert rows(reopened_store.read("customer_totals")) == expected

    corrected_df = table(
        spark,
        "invoice_lines",
        [*initial_lines, *late_lines[:-1], late_lines[-1] | {"total_raw": "9"}],
    )
    assert rows(
        merge_quarterly_loads(reopened_store, corrected_df, SETTINGS),
        "phone",
        "total_revenue",
    ) == [(A, 20), (C, 509)]


def test_cli_end_to_end_from_raw_tables_to_dashboard_files(spark, tmp_path, capsys):
    for name in ("leads", "appointments", "invoice_lines"):
        pq.write_table(
            make_arrow_table(name, JOURNEY_TABLES[name]), tmp_path / f"{name}.parquet"
        )
    (tmp_path / "late.json").write_text(json.dumps({"history_start": "2026-06-01"}))
    common_args = [
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "marts"),
        "--as-of",
        "2026-02-06T06:15",
    ]

    assert cli.main(["watch", *common_args]) == 1
    assert cli.main(["check", *common_args, "--strict"]) == 0
    assert (
        cli.main(["watch", *common_args]) == 1
        and "not_published" in capsys.readouterr().out
    )
    assert cli.main(["refresh", *common_args, "--strict", "--backfill"]) == 0
    assert cli.main(["watch", *common_args]) == 0
    capsys.readouterr()
    assert (
        cli.main(
            [
                "export",
                "--input",
                str(tmp_path / "marts"),
                "--output",
                str(tmp_path / "files"),
            ]
        )
        == 0
    )
    export_dirs = json.loads(capsys.readouterr().out)
    assert sorted(export_dirs) == sorted(MARTS)
    scorecard = next(Path(export_dirs["kpi"]).glob("part-*")).read_text().splitlines()
    assert (
        scorecard[1]
        == "TOTAL,5,4,2,2,80.0,40.0,40.0,13900000,20900000,0,,,,6950000,50.0,1,0.0,100.0"
    )
    assert (
        cli.main(
            [
                "check",
                *common_args,
                "--strict",
                "--settings",
                str(tmp_path / "late.json"),
            ]
        )
        == 1
    )
    assert cli.main(["migrate", *common_args]) == 1
