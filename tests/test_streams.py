"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and batch replays.

Streams run as they would on large data, with broadcast joins disabled and skew detection enabled.
"""

import os
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from funnelmart.operators.lead_status import TRANSITIONS
from funnelmart.operators.revisions import summarise_lead_outcomes
from funnelmart.queries.defaults import SETTINGS
from funnelmart.sources.store import Store
from funnelmart.streaming import loads, summaries
from funnelmart.streaming.feeds import read_feed, watch_drop_folder
from tests.comparing import rows
from tests.samples import (
    ADDED_ROW_NUMBER,
    LOOKUP_TABLES,
    TABLES,
    A,
    B,
    make_arrow_table,
    to_csv_bytes,
    make_export_files,
    make_lead,
    make_invoice_line,
    sources,
    make_submission,
    table,
    make_pos_export,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


class StreamHarness:
    """Feeds micro-batches to a streaming query, restarting the query for each batch."""

    def __init__(self, spark: SparkSession, folder: Path, table: str, start: Callable):
        self.spark = spark
        self.table = table
        self.start = start
        self.inbox = folder / "inbox"
        self.output = folder / "store"
        self.inbox.mkdir()
        self.batches = 0

    def deliver(self, *records: dict) -> Store:
        pq.write_table(
            make_arrow_table(self.table, records),
            self.inbox / f"{self.batches}.parquet",
        )
        self.batches += 1
        return self._run()

    def redeliver(self, *query_names: str) -> Store:
        """Replay the last batch of the stream, or of each query in ``query_names`` if given.

        Simulates a crash between the sink commit and Spark's checkpoint commit.
        """
        for query_name in query_names or [""]:
            for file_name in (f"{self.batches - 1}", f".{self.batches - 1}.crc"):
                (self.output / "progress" / query_name / "commits" / file_name).unlink()
        return self._run()

    def _run(self) -> Store:
        query = self.start(
            read_feed(self.spark, str(self.inbox), TABLES[self.table]), str(self.output)
        )
        query.awaitTermination()
        assert query.lastProgress["batchId"] == self.batches - 1
        return Store(self.spark, str(self.output))


def test_invoice_split_across_batches_is_counted_once(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "invoice_lines", summaries.stream_monthly_ledger
    )
    store = harness.deliver(
        make_invoice_line("I1", "05/01/2026", A, 100, row_seq=5),
        make_invoice_line(" ", "05/01/2026", A, 9, row_seq=6),
    )
    assert rows(store.read("monthly_ledger")) == [
        ("2026-01", 1, 100, 1, date(2026, 3, 1))
    ]
    harness.deliver(
        make_invoice_line(
            "I1 ", "06/01/2026", A, 70, row_seq=2, loaded_on=date(2026, 4, 1)
        ),
        make_invoice_line("I1", "01/01/2001", A, 3, row_seq=9),
        make_invoice_line("I2", None, A, 1, row_seq=10),
    )
    assert rows(harness.redeliver().read("monthly_ledger")) == [
        ("2001-01", 1, 3, 1, date(2026, 3, 1)),
        ("2026-01", 1, 70, 2, date(2026, 4, 1)),
    ]


def test_late_arriving_lead_reassigns_phone_to_earlier_date(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        "leads",
        lambda df, output: summaries.stream_daily_leads(df, output, SETTINGS),
    )
    harness.deliver(
        make_lead("09/03/2026", A),
        make_lead("02/03/2026", B),
        make_lead("02/03/2026", None),
        {},
    )
    harness.deliver(
        make_lead("01/03/2026", A, "Tiktok", row_seq=7),
        make_lead("05/03/2026", B, row_seq=8),
        make_lead("02/03/2026", None, row_seq=9),
    )
    assert rows(harness.redeliver().read("daily_leads")) == [
        (date(2026, 3, 1), "Tiktok", 1, 1),
        (date(2026, 3, 2), "Facebook", 3, 1),
    ]


def test_late_event_recomputes_subsequent_status_transitions(spark, tmp_path):
    create_event, submit_event, other_lead_event = (
        {
            "event_id": n,
            "lead_id": lead_id,
            "event_type": event_type,
            "event_at": datetime(2026, n, 1),
        }
        for n, lead_id, event_type in [
            (1, "x", "create"),
            (9, "x", "submit_ok"),
            (5, "y", "create"),
        ]
    )
    harness = StreamHarness(
        spark, tmp_path, "lead_events", summaries.stream_lead_status
    )
    assert rows(
        harness.deliver(submit_event, other_lead_event).read("lead_status"),
        "lead_id",
        "status",
        "refused",
    ) == [("x", None, 1), ("y", "DRAFT", 0)]
    harness.deliver(create_event, submit_event)
    assert rows(harness.redeliver().read("lead_status")) == [
        ("x", "READY", 1, 2, 0, datetime(2026, 9, 1)),
        ("y", "DRAFT", 0, 1, 0, datetime(2026, 5, 1)),
    ]


def test_late_event_replays_only_the_affected_day(spark, tmp_path):
    rng = random.Random(2)
    start = datetime(2026, 1, 1)
    events = [
        {"event_id": n, "lead_id": "x", "event_type": rng.choice(list(TRANSITIONS)[1:])}
        | {"event_at": start + timedelta(hours=n // 2 * 4)}
        for n in range(720)
    ]
    late_event = {
        "event_id": 999,
        "lead_id": "x",
        "event_type": "create",
        "event_at": datetime(2026, 1, 3, 9),
    }
    harness = StreamHarness(
        spark, tmp_path, "lead_events", summaries.stream_lead_status
    )
    store = harness.deliver(*events)
    assert rows(store.read("lead_status"), "status", "refused") == [(None, 720)]
    batch_df = table(spark, "lead_events", [late_event]).selectExpr(
        "*", "date(event_at) AS day"
    )
    assert summaries.get_events_to_replay(store, batch_df).count() == 12 + 1

    status, revision, refused = None, 0, 0
    for event in sorted([*events, late_event], key=itemgetter("event_at", "event_id")):
        allowed_statuses, next_status = TRANSITIONS[event["event_type"]]
        revision += status in allowed_statuses and event["event_type"] == "submit_ok"
        status, refused = (
            (next_status, refused)
            if status in allowed_statuses
            else (status, refused + 1)
        )
    final_df = harness.deliver(late_event, events[30]).read("lead_status")
    assert (
        rows(final_df, "status", "revision", "refused", "events")
        == [(status, revision, refused, 721)]
        and revision
    )


def test_invoice_files_are_deduplicated_across_batches(spark, tmp_path):
    tables = sources(spark)
    harness = StreamHarness(
        spark,
        tmp_path,
        "export_files",
        lambda files_df, output: loads.stream_invoice_exports(
            files_df, tables, output, SETTINGS
        ),
    )
    recent_line = make_invoice_line("I1", "30/05/2026", A, 5)
    old_line = make_invoice_line("I0", "01/01/2019", A, 7)
    harness.deliver(
        *make_export_files("invoices", ("a.csv", make_pos_export(recent_line)))
    )
    harness.deliver(
        *make_export_files(
            "invoices",
            ("a.csv", make_pos_export(recent_line)),
            ("b.csv", make_pos_export(old_line, recent_line)),
            first_id=2,
        )
    )
    store = harness.redeliver()
    assert rows(
        store.read("invoice_lines"), ADDED_ROW_NUMBER, "invoice_id", "file_id"
    ) == [(1, "I1", 1), (2, "I0", 3)]
    assert rows(store.read("file_log"), "file_id", "verdict") == [
        (1, "accepted"),
        (2, "duplicate"),
        (3, "accepted"),
    ]
    assert rows(store.read("monthly_ledger"), "month", "revenue") == [
        ("2019-01", 7),
        ("2026-05", 5),
    ]


def test_watch_drop_folder_ingests_files_regardless_of_age(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    output = str(tmp_path / "store")
    tables = sources(spark)
    drop_dir.mkdir()
    for file_name, year in (("quầy 2.csv", 2026), ("restored.csv", 2020)):
        (drop_dir / file_name).write_bytes(
            make_pos_export(make_invoice_line(file_name, f"30/05/{year}", A, 5))
        )
        os.utime(drop_dir / file_name, (datetime(year, 6, 1, 12).timestamp(),) * 2)
        loads.stream_invoice_exports(
            watch_drop_folder(spark, str(drop_dir)), tables, output, SETTINGS
        ).awaitTermination()
    store = Store(spark, output)
    assert rows(store.read("file_log"), "file_id", "file_name") == [
        (1, "quầy 2.csv"),
        (2, "restored.csv"),
    ]
    assert rows(store.read("invoice_lines"), ADDED_ROW_NUMBER, "loaded_on") == [
        (1, date(2026, 6, 1)),
        (2, date(2020, 6, 1)),
    ]


def test_contacts_are_deduplicated_by_phone_keeping_first_file(spark, tmp_path):
    tables = sources(spark)
    harness = StreamHarness(
        spark,
        tmp_path,
        "export_files",
        lambda files_df, output: loads.stream_contact_exports(
            files_df, tables, output, SETTINGS
        ),
    )
    harness.deliver(
        *make_export_files("contacts", ("a.csv", to_csv_bytes([["Phone"], [A]])))
    )
    harness.deliver(
        *make_export_files(
            "contacts",
            ("b.xlsx", b""),
            ("c.csv", to_csv_bytes([["Phone"], [A], [B]])),
            first_id=2,
        )
    )
    store = harness.redeliver()
    assert rows(store.read("contacts"), "phone_raw", "file_id") == [(A, 1), (B, 3)]
    assert rows(store.read("set_aside"), "file_name", "reason") == [
        ("b.xlsx", "unreadable")
    ]


def test_revisions_duplicates_and_errors_are_tracked_across_batches(spark, tmp_path):
    tables = sources(spark, **LOOKUP_TABLES)
    harness = StreamHarness(
        spark,
        tmp_path,
        "submissions",
        lambda df, output: loads.stream_lead_revisions(df, tables, output, SETTINGS),
    )
    phone_fields = {"phone_raw": A, "no_phone_reason": None}
    harness.deliver(
        make_submission("x", 1, **phone_fields),
        make_submission("x", 2),
        make_submission("y", name=None),
    )
    harness.deliver(
        make_submission("x", 2, row_seq=4),
        make_submission("y", row_seq=5),
        make_submission("z", row_seq=6, **phone_fields),
    )
    store = harness.redeliver()
    assert rows(
        summarise_lead_outcomes(store.read("acknowledgements")).drop("checksum")
    ) == [
        ("x", 2, "IGNORE", 2, 1, 0, 0),
        ("y", 1, "APPEND", 1, 0, 0, 1),
        ("z", None, "REJECT", 0, 0, 0, 1),
    ]
    assert rows(store.read("leads"), ADDED_ROW_NUMBER, "lead_id") == [
        (1, "x"),
        (2, "y"),
    ]
    assert rows(store.read("error_queue"), "row_seq", "status", "resolved_by") == [
        (3, "RESOLVED", 5),
        (6, "OPEN", None),
    ]
    assert rows(store.read("audit_log"), "row_seq") == [(1,), (2,), (4,), (5,)]
