"""Test that the stateful decision feed matches a batch sync across micro-batches, restarts and redeliveries."""

import os
import random

import pyarrow.parquet as pq
import pytest

from funnelmart import schemas
from funnelmart.plans import sync
from funnelmart.queries import revisions_sql
from funnelmart.queries.defaults import SETTINGS
from funnelmart.sources.tables import Sources
from funnelmart.streaming.decision_feed import read_decision_feed, stream_decision_feed
from funnelmart.streaming.feeds import read_feed
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.conftest import configured
from tests.samples import (
    LOOKUP_TABLES,
    A,
    B,
    C,
    D,
    E,
    make_arrow_table,
    make_lead,
    sources,
    make_submission,
)
from tests.test_revisions import checksum_after_sync, make_submission_with_phone
from tests.test_streams import StreamHarness


@pytest.fixture(params=["HDFSBacked", "RocksDB"])
def state_store(request, spark):
    provider = f"org.apache.spark.sql.execution.streaming.state.{request.param}StateStoreProvider"
    with configured(spark, {"spark.sql.streaming.stateStore.providerClass": provider}):
        yield provider


def _make_feed(spark, folder, source_versions: list[Sources]) -> StreamHarness:
    """Build a harness whose stream reads the last entry of ``source_versions`` each time it starts."""

    def start_query(submissions, output):
        return stream_decision_feed(
            submissions, source_versions[-1], output, SETTINGS
        ).deciding

    return StreamHarness(spark, folder, "submissions", start_query)


def test_stream_matches_batch_with_skewed_lead_ids_and_dates(
    spark, tmp_path, as_if_large
):
    rng = random.Random(1)
    central_leads = [
        make_submission_with_phone("hot", A) | {"revision": None},
        make_lead("01/09/2026", B),
        *(make_submission_with_phone(n, C) for n in "xy"),
    ]
    base_checksums = [
        None,
        None,
        " ",
        "stale",
        *(checksum_after_sync(make_submission("any", name=f"v{n}")) for n in range(3)),
    ]
    submissions = [
        (
            make_submission_with_phone("", phone)
            if (phone := rng.choice([A, B, C, D, E, *[None] * 9]))
            else make_submission("")
        )
        | {
            "row_seq": 10**17 + n,
            "lead_id": rng.choice(["hot", "hot", "x", f"cold{n % 30}"]),
            "revision": rng.choice([None, n // 20, n // 20 + 1]),
            "name": rng.choice([None, "v0", "v1", "v2", "v2"]),
            "base_checksum": rng.choice(base_checksums),
            "duplicate_reason": rng.choice([None, " ", "Sisters"]),
            "seller_id": rng.choice(["an"] * 9 + ["gone"]),
        }
        for n in range(300)
    ]
    source_versions = [
        sources(spark, leads=central_leads, submissions=submissions, **LOOKUP_TABLES)
    ]
    feed = _make_feed(spark, tmp_path, source_versions)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        feed.deliver(*rng.sample(submissions[:120], 120))
        # The stream holds the central table in state and does not reread it on restart.
        source_versions.append(sources(spark, **LOOKUP_TABLES))
        feed.deliver(*rng.sample(submissions[100:], 200))

    version_columns = (
        "before.revision",
        "before.checksum",
        "after.revision",
        "after.checksum",
    )
    batch_decisions = sync.preview_decisions(source_versions[0], SETTINGS)
    expected = rows(
        batch_decisions,
        "row_seq",
        "lead_id",
        "seller_id",
        "action",
        *version_columns,
        "errors",
    )
    assert_same_rows(read_decision_feed(spark, str(feed.output)), expected)
    assert len({row[3] for row in expected}) == 5 and "DUPLICATE_REASON_REQUIRED" in {
        row[-1] for row in expected
    }


def test_replay_is_idempotent_and_late_or_corrected_rows_are_processed(
    spark, tmp_path, state_store
):
    feed = _make_feed(spark, tmp_path, [sources(spark, **LOOKUP_TABLES)])
    feed.deliver(
        make_submission("x", 2, row_seq=5), make_submission("y", name=None, row_seq=6)
    )
    initial_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (feed.output / "decisions").glob("part-*")
    }
    feed.deliver(make_submission("x", 1, row_seq=1), make_submission("y", row_seq=6))
    feed.redeliver("screened", "decisions")

    decisions = read_decision_feed(spark, str(feed.output))
    assert rows(
        decisions, "row_seq", "action", "revision_before", "central_revision"
    ) == [
        (1, "IGNORE", 2, 2),
        (5, "APPEND", None, 2),
        (6, "APPEND", None, 1),
        (6, "REJECT", None, None),
    ]
    assert initial_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in initial_mtimes.items()
    )
    assert (
        state_store
        in (feed.output / "progress" / "decisions" / "offsets" / "0").read_text()
    )
    state = spark.read.format("statestore").load(
        str(feed.output / "progress" / "decisions")
    )
    checksum = checksum_after_sync(make_submission("x"))
    assert rows(state, "key.lead_id", "value.groupState.*") == [
        ("x", 2, checksum),
        ("y", 1, checksum),
    ]


def test_backlog_is_processed_in_order_in_bounded_batches(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "feed")
    input_dir.mkdir()
    for revision in range(3):
        records = [
            make_submission(lead_id, revision, row_seq=2 * revision + index)
            for index, lead_id in enumerate("xy")
        ]
        pq.write_table(
            make_arrow_table("submissions", records), input_dir / f"{revision}.parquet"
        )
        os.utime(input_dir / f"{revision}.parquet", (1_780_000_000 + revision,) * 2)
    input_stream = read_feed(
        spark, str(input_dir), schemas.SUBMISSIONS, files_per_batch=1
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        feed = stream_decision_feed(
            input_stream,
            sources(spark, **LOOKUP_TABLES),
            output,
            SETTINGS,
            batch_bytes=1,
        )
        feed.awaitTermination()
    assert max(batch["numInputRows"] for batch in feed.deciding.recentProgress) <= 2
    actions = [
        action
        for _, action in rows(read_decision_feed(spark, output), "row_seq", "action")
    ]
    assert actions == ["APPEND"] * 2 + ["UPDATE"] * 4


def test_running_feed_matches_reference_sql_on_sample_data(spark, data_dir, tmp_path):
    submissions = pq.read_table(f"{data_dir}/submissions.parquet").sort_by("row_seq")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    input_stream = read_feed(spark, str(input_dir), schemas.SUBMISSIONS)
    output = str(tmp_path / "feed")
    feed = stream_decision_feed(
        input_stream,
        Sources(spark, data_dir),
        output,
        SETTINGS,
        every="100 milliseconds",
    )
    try:
        for index, batch in enumerate(
            [submissions[: len(submissions) // 2], submissions[len(submissions) // 2 :]]
        ):
            pq.write_table(batch, input_dir / "_arriving")
            (input_dir / "_arriving").rename(input_dir / f"{index}.parquet")
            feed.screening.processAllAvailable()
            feed.deciding.processAllAvailable()
    finally:
        feed.stop()
    common_columns = (
        "row_seq",
        "lead_id",
        "action",
        "central_revision",
        "central_checksum",
    )
    assert_matches_sql(
        read_decision_feed(spark, output).select(*common_columns),
        data_dir,
        revisions_sql.DECISIONS,
    )


def test_same_day_phones_share_state_buckets_without_false_duplicates(spark, tmp_path):
    # Synthetic phone numbers, all with the same date as the submissions.
    central_leads = [
        make_submission_with_phone(f"old{n}", f"0911{n:06d}") for n in range(500)
    ]
    feed = _make_feed(
        spark, tmp_path, [sources(spark, leads=central_leads, **LOOKUP_TABLES)]
    )
    feed.deliver(
        make_submission_with_phone("x", "0911000007") | {"row_seq": 1},
        make_submission_with_phone("y", "0911000500") | {"row_seq": 2},
    )
    assert rows(read_decision_feed(spark, str(feed.output)), "lead_id", "action") == [
        ("x", "REJECT"),
        ("y", "APPEND"),
    ]
    assert (
        2
        < spark.read.format("statestore")
        .load(str(feed.output / "progress" / "screened"))
        .count()
        <= 64
    )
