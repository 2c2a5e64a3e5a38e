"""Test the lead desk across multiple runs: manager edits, sheet syncs, full cycles and seller saves."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from funnelmart import cli, schemas
from funnelmart.operators import drafts
from funnelmart.operators.frames import aggregate
from funnelmart.operators.sellers import SHEET_FAILED
from funnelmart.plans import desk, sheets, sync
from funnelmart.queries import revisions, revisions_sql
from funnelmart.queries.defaults import SETTINGS
from funnelmart.sources.store import Store
from tests import by_hand
from tests.comparing import assert_same_rows, connect_duckdb, rows
from tests.samples import (
    LOOKUP_TABLES,
    A,
    B,
    make_arrow_table,
    make_df,
    make_lead,
    sources,
    make_submission,
    table,
)
from tests.test_revisions import checksum_after_sync, make_submission_with_phone

LATER_SETTINGS = replace(SETTINGS, as_of=SETTINGS.as_of + timedelta(minutes=5))
INACTIVE_SELLER = {"seller_id": "gone"}


def test_subsequent_sync_uses_corrected_phones_and_manager_edits(spark, tmp_path):
    tables = sources(
        spark, leads=[make_lead("2026-09-01", A, lead_id="x")], **LOOKUP_TABLES
    )
    original_submission = make_submission("y", row_seq=7)
    store = sync.open_lead_store(tables, str(tmp_path))
    first_batch = [
        make_submission_with_phone("x", B, row_seq=6),
        original_submission,
        make_submission("z", name=None, row_seq=9),
    ]
    sync.sync_submissions(
        store, table(spark, "submissions", first_batch), tables, SETTINGS
    )

    edits = (
        store.read("leads")
        .filter("lead_id = 'y'")
        .selectExpr("row_seq", "'notes' AS field", "'Call' AS value")
    )
    assert [sync.edit_leads(store, edits, "notes") for _ in range(2)] == [True, False]
    with pytest.raises(ValueError, match="revision"):
        sync.edit_leads(
            store,
            make_df(spark, row_seq=[1], field=["revision"], value=["9"]),
            "forged",
        )

    second_batch = [
        make_submission_with_phone("z", A),
        make_submission("y", 2, base_checksum=checksum_after_sync(original_submission)),
    ]
    sync.sync_submissions(
        store, table(spark, "submissions", second_batch), tables, LATER_SETTINGS
    )
    assert rows(
        sync.read_decision_log(store),
        "row_seq",
        "action",
        "target_origin",
        "target_seq",
        "resolved_at",
    ) == [
        (1, "APPEND", "submissions", 1, None),
        (2, "CONFLICT", None, None, None),
        (6, "UPDATE", "leads", 1, None),
        (7, "APPEND", "submissions", 7, None),
        (9, "REJECT", None, None, LATER_SETTINGS.as_of),
    ]
    tracked = sync.ingest_submissions(store, table(spark, "submissions", second_batch))
    assert rows(tracked, "row_seq", "status") == [(1, "IMPORTED"), (2, "CONFLICT")]


def test_sync_reprocesses_rows_corrected_in_place_and_refreshes_seller_registry(
    spark, tmp_path
):
    an, binh, *_ = LOOKUP_TABLES["sellers"]
    tables = sources(
        spark,
        **LOOKUP_TABLES
        | {
            "sellers": [
                an | {"last_error": "Old"},
                binh | {"active": "no"},
                an | INACTIVE_SELLER,
            ]
        },
    )
    store = sync.open_lead_store(tables, str(tmp_path))
    pending_submission = make_submission("y", seller_id="binh")
    sync.sync_submissions(
        store,
        table(
            spark, "submissions", [make_submission("x", name=None), pending_submission]
        ),
        tables,
        SETTINGS,
    )
    assert rows(store.read("sellers"), "seller_id", "last_sync", "last_error") == [
        ("an", SETTINGS.as_of, None),
        ("binh", None, None),
        ("gone", SETTINGS.as_of, None),
    ]

    # A manager renames one seller, activates another and removes a third; the first seller corrects the rejected row.
    tables = sources(
        spark,
        **LOOKUP_TABLES
        | {"sellers": [an | {"last_error": "Old", "name": "Anh"}, binh]},
    )
    submissions = [
        make_submission("x"),
        pending_submission,
        make_submission("z", **INACTIVE_SELLER),
    ]
    sync.sync_submissions(
        store, table(spark, "submissions", submissions), tables, SETTINGS
    )
    sync.sync_submissions(
        store, table(spark, "submissions", submissions), tables, LATER_SETTINGS
    )
    assert rows(
        sync.read_decision_log(store), "row_seq", "action", "synced_at", "resolved_at"
    ) == [
        (1, "APPEND", SETTINGS.as_of, None),
        (1, "REJECT", *[SETTINGS.as_of] * 2),
        (2, "APPEND", SETTINGS.as_of, None),
    ]
    assert rows(store.read("leads"), "lead_id", "seller") == [
        ("x", "Anh"),
        ("y", "Bình"),
    ]
    assert (
        rows(store.read("sellers"), "last_sync", "last_error")
        == [(LATER_SETTINGS.as_of, None)] * 2
    )


def test_saved_lead_keeps_one_row_through_submission_rejection_correction_and_import(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path)
    saves = [make_submission_with_phone("x", A), make_submission_with_phone("twin", A)]
    first_result = desk.run_entry_pass(
        sources(spark, submissions=saves, **LOOKUP_TABLES), output, SETTINGS
    )
    assert rows(first_result, "lead_id", "status", "revision", "error") == [
        ("twin", "ERROR", 1, "DUPLICATE_REASON_REQUIRED"),
        ("x", "IMPORTED", 1, ""),
    ]

    tables = sources(
        spark,
        submissions=[
            *saves,
            make_submission_with_phone("twin", A, duplicate_reason="Sisters"),
        ],
        **LOOKUP_TABLES,
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(sync, "sync_submissions", None)
        desk.run_entry_pass(tables, output, LATER_SETTINGS)
    desk.run_entry_pass(tables, output, SETTINGS)
    final_result = desk.run_entry_pass(tables, output, LATER_SETTINGS)
    assert rows(
        final_result, "lead_id", "status", "revision", "action", "last_sync"
    ) == [
        ("twin", "IMPORTED", 2, "APPEND", LATER_SETTINGS.as_of),
        ("x", "IMPORTED", 1, None, LATER_SETTINGS.as_of),
    ]
    store = Store(spark, output)
    assert rows(store.read("submissions"), "row_seq") == [(1,), (2,)]
    assert rows(store.read("seller_history"), "row_seq", "action") == [
        (1, "APPEND"),
        (2, "APPEND"),
        (2, "REJECT"),
    ]
    assert rows(store.read("error_queue"), "lead_id", "resolved_at") == [
        ("twin", LATER_SETTINGS.as_of)
    ]


def test_unreadable_sheet_does_not_block_others_and_syncs_once_repaired(
    spark, tmp_path
):
    submissions = [
        make_submission("x"),
        make_submission("y", seller_id="binh"),
        make_submission("z", seller_id="gone"),
    ]
    tables = sources(spark, submissions=submissions, **LOOKUP_TABLES)
    for folder in ("damaged", "whole"):
        sheets.write_sheets(
            tables[schemas.SUBMISSIONS], tables[schemas.SELLERS], str(tmp_path / folder)
        )
    for part_file in (tmp_path / "damaged" / "seller_id=binh").glob("part-*"):
        part_file.write_bytes(b"deliberately corrupted for the test")
    store = sync.open_lead_store(tables, str(tmp_path / "store"))

    assert rows(
        sheets.sync_sheets(store, str(tmp_path / "damaged"), tables, SETTINGS)
    ) == [
        ("an", "synced", 1, 1, SETTINGS.as_of, None),
        ("binh", "failed", 0, 0, None, SHEET_FAILED),
        ("gone", "inactive", 0, 0, None, None),
    ]
    assert rows(
        store.read("sellers"), "count(*)", "count(last_sync)", "count(last_error)"
    ) == [(4, 1, 1)]
    assert rows(
        sheets.sync_sheets(store, str(tmp_path / "whole"), tables, LATER_SETTINGS)
    )[:2] == [
        ("an", "synced", 0, 0, LATER_SETTINGS.as_of, None),
        ("binh", "synced", 1, 1, LATER_SETTINGS.as_of, None),
    ]
    queued_errors = rows(store.read("error_queue"), "seller_id", "error", "resolved_at")
    assert queued_errors == [("binh", SHEET_FAILED, LATER_SETTINGS.as_of)]
    assert rows(store.read("leads"), "lead_id") == [("x",), ("y",)]


def test_interrupted_cycle_resumes_without_incrementing_revision_twice(
    spark, tmp_path, monkeypatch
):
    submissions = [
        make_submission_with_phone("x", A, status="DRAFT", close_action=True),
        make_submission_with_phone("twin", A, status="DRAFT"),
    ]
    tables = sources(spark, submissions=submissions, **LOOKUP_TABLES)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(desk, "close_leads", None)
        desk.run_desk_cycle(tables, str(tmp_path), SETTINGS)
    lead_statuses = desk.run_desk_cycle(tables, str(tmp_path), SETTINGS)
    assert rows(
        lead_statuses, "lead_id", "action", "status", "revision", "in_step"
    ) == [
        ("twin", "REJECT", "ERROR", 2, False),
        ("x", "APPEND", "CLOSED", 2, True),
    ]
    assert Store(spark, str(tmp_path)).read("seller_history").count() == 2


def test_desk_cli_ingests_leads_added_between_syncs(spark, tmp_path):
    def write_tables(**tables: list[dict]) -> None:
        for name, records in tables.items():
            pq.write_table(
                make_arrow_table(name, records), tmp_path / f"{name}.parquet"
            )

    cli_args = [
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "store"),
        "--as-of",
        "2027-01-06T06:00",
    ]
    write_tables(
        leads=[make_lead("2026-09-01", A)],
        submissions=[make_submission("x", status="CLOSED")],
        **LOOKUP_TABLES,
    )
    (tmp_path / "edits.csv").write_text(
        "lead_row,field,value\n1,notes,Call back\n1,source,\n"
    )
    assert cli.main(["edit-leads", str(tmp_path / "edits.csv"), *cli_args]) == 0
    write_tables(
        leads=[
            make_lead("2026-09-01", A),
            make_lead("2026-09-02", B, seller="Newcomer"),
        ]
    )
    assert (
        cli.main(["extend-roster", *cli_args])
        == cli.main(["reopen-leads", "x", *cli_args])
        == 0
    )

    store = Store(spark, str(tmp_path / "store"))
    assert rows(store.read("leads"), "row_seq", "notes", "source") == [
        (1, "Call back", None),
        (2, None, "Fanpage"),
    ]
    assert ("newcomer",) in rows(store.read("sellers"), "seller_id")
    assert rows(store.read("submissions"), "status") == [("IMPORTED",)]


def _apply_step(connection, sql: str, by_row: bool = False) -> None:
    """Update ``submissions`` with a step's result, matching each lead's latest row, or on ``row_seq`` if ``by_row``."""
    latest_row_condition = "s.row_seq IN (SELECT max(row_seq) FROM submissions GROUP BY lead_id) AND s.lead_id = step.lead_id"
    connection.execute(f"CREATE OR REPLACE TABLE step AS {sql}")
    columns = set(connection.table("step").columns) & set(
        connection.table("submissions").columns
    ) - {"row_seq"}
    set_clause = ", ".join(f"{name} = step.{name}" for name in columns)
    join_condition = "s.row_seq = step.row_seq" if by_row else latest_row_condition
    connection.execute(
        f"UPDATE submissions s SET {set_clause} FROM step WHERE {join_condition}"
    )


def test_desk_cycle_matches_reference_sql_steps(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        connection.execute(
            "CREATE TABLE given AS FROM submissions; DROP VIEW submissions"
        )
        connection.execute(
            "CREATE TABLE submissions AS SELECT *, NULL::VARCHAR AS decided FROM given"
        )
        apply_step = partial(_apply_step, connection)
        for sql in (
            revisions_sql.REOPENED_LEADS,
            revisions_sql.RESOLVED_CONFLICTS,
            revisions_sql.SUBMITTED_DRAFTS,
        ):
            apply_step(sql)
        connection.execute(
            f"CREATE TABLE synced AS {revisions_sql.WITH_SYNC} FROM synced_leads"
        )
        apply_step(
            f"SELECT *, action AS decided FROM ({revisions_sql.ACKNOWLEDGED_ROWS})",
            by_row=True,
        )
        apply_step(revisions_sql.CLOSED_LEADS)
        connection.execute("CREATE OR REPLACE VIEW leads AS FROM synced")
        expected = connection.execute(
            f"""{revisions_sql.WITH_SYNC}
            SELECT s.lead_id, s.seller_id, g.status, decided, s.status, s.revision, s.synced_revision, s.base_checksum,
                IF(c.image IS NULL, NULL, coalesce(c.revision, 0)), md5(c.image), coalesce(c.image = s.image, false)
            FROM current_rows s JOIN given g USING (row_seq) LEFT JOIN central c ON c.lead_id = s.lead_id"""
        ).fetchall()
    assert_same_rows(revisions.lead_desk_cycle(spark, data_dir), expected)


def test_three_entry_passes_match_python_and_sql_reference(spark, data_dir):
    saves = sorted(
        by_hand.read(data_dir, "submissions"),
        key=lambda row: (row["updated_at"], row["row_seq"]),
    )
    central_leads = {row["lead_id"]: row for row in by_hand.read(data_dir, "leads")}
    seller_names = {
        row["seller_id"]: row["name"] for row in by_hand.read(data_dir, "sellers")
    }
    tracked, expected = {}, []

    def apply_save(row: dict) -> None:
        lead_id = row["lead_id"]
        editable_values = {name: row[name] or "" for name in drafts.EDITABLE_FIELDS}
        if lead_id not in tracked and lead_id in central_leads:
            central_values = {
                name: central_leads[lead_id].get(name)
                for name in (*drafts.FIELDS, "revision")
            }
            tracked[lead_id] = (
                row | central_values | {"status": "IMPORTED", "error": ""}
            )
        elif lead_id not in tracked and editable_values["name"].strip():
            derived_values = {
                "date_raw": str(row["updated_at"].date()),
                "seller": seller_names.get(row["seller_id"], row["seller"]),
            }
            tracked[lead_id] = row | derived_values | {"status": "DRAFT", "revision": 0}
        if lead_id in tracked and any(
            (tracked[lead_id][name] or "") != value
            for name, value in editable_values.items()
        ):
            tracked[lead_id] |= editable_values | {"status": "DRAFT"}

    with connect_duckdb(data_dir) as connection:
        connection.execute("DROP VIEW submissions")
        for pass_number, as_of in enumerate(
            [datetime(2026, 12, 1), datetime(2027, 1, 1), datetime(2027, 1, 6, 6)], 1
        ):
            while saves and (pass_number == 3 or saves[0]["updated_at"] < as_of):
                apply_save(saves.pop(0))
            connection.register(
                "saved", make_arrow_table("submissions", tracked.values())
            )
            connection.execute(
                "CREATE OR REPLACE TABLE submissions AS SELECT *, NULL::VARCHAR AS decided FROM saved"
            )
            _apply_step(
                connection,
                f"SELECT *, errors AS error FROM ({revisions_sql.SUBMITTED_DRAFTS})",
            )
            connection.execute(
                f"CREATE TABLE synced_{pass_number} AS {revisions_sql.WITH_SYNC} FROM synced_leads"
            )
            _apply_step(
                connection,
                f"SELECT *, action AS decided FROM ({revisions_sql.ACKNOWLEDGED_ROWS})",
                by_row=True,
            )
            connection.execute(
                f"CREATE OR REPLACE VIEW leads AS FROM synced_{pass_number}"
            )
            expected += connection.execute(f"""{revisions_sql.WITH_SYNC}
                SELECT {pass_number}, s.lead_id, s.seller_id, status, coalesce(s.revision, 0), error, decided, md5(c.image),
                    IF(is_active, TIMESTAMP '{as_of}', last_sync), IF(is_active, NULL, last_error)
                FROM submissions s LEFT JOIN registry r ON r.seller_id = s.seller_id
                LEFT JOIN central c ON c.lead_id = s.lead_id""").fetchall()
            submissions = connection.table("submissions")
            tracked = {
                row["lead_id"]: row
                for row in (
                    dict(zip(submissions.columns, values))
                    for values in submissions.fetchall()
                )
            }
    assert_same_rows(revisions.save_submit_sync(spark, data_dir), expected)


def _expected_draft_edits(
    saves: list[dict], events: list[dict], leads: list[dict], sellers: list[dict]
) -> list[tuple]:
    def select_fields(row: dict, fields=drafts.FIELDS) -> dict:
        return {field: row.get(field) or "" for field in fields}

    seller_names = {row["seller_id"]: row["name"] or "" for row in sellers}
    lead_states = {
        row["lead_id"]: {"status": "IMPORTED", "revision": row["revision"] or 0}
        | select_fields(row)
        for row in leads
    }
    counts = {row["lead_id"]: {"edits": 0, "refused": 0} for row in saves}
    timeline = [((row["updated_at"], 1, row["row_seq"]), row) for row in saves]
    timeline += {(row["event_at"], 0, row["event_id"]): row for row in events}.items()
    for (timestamp, is_save, _), row in sorted(timeline, key=lambda entry: entry[0]):
        state = lead_states.get(row["lead_id"])
        if not is_save:
            if state and (
                row["event_type"] == "reopen"
                or (row["event_type"], state["status"]) == ("close", "IMPORTED")
            ):
                state["status"] = (
                    "CLOSED" if row["event_type"] == "close" else "IMPORTED"
                )
        elif not state and (row["name"] or "").strip():
            derived_values = {
                "date_raw": str(timestamp.date()),
                "seller": seller_names.get(row["seller_id"], row.get("seller") or ""),
            }
            lead_states[row["lead_id"]] = (
                {"status": "DRAFT", "revision": 0} | select_fields(row) | derived_values
            )
        elif not state or select_fields(state, drafts.EDITABLE_FIELDS) != select_fields(
            row, drafts.EDITABLE_FIELDS
        ):
            is_rejected = not state or state["status"] == "CLOSED"
            counts[row["lead_id"]]["refused" if is_rejected else "edits"] += 1
            if not is_rejected:
                state |= select_fields(row, drafts.EDITABLE_FIELDS) | {
                    "status": "DRAFT"
                }
    return [
        (
            lead_id,
            state["status"],
            state["revision"],
            *counts[lead_id].values(),
            *select_fields(state).values(),
        )
        for lead_id, state in lead_states.items()
        if lead_id in counts
    ]


def test_draft_edits_match_reference_on_sample_data(spark, data_dir):
    tables = (
        by_hand.read(data_dir, name)
        for name in ("submissions", "lead_events", "leads", "sellers")
    )
    assert_same_rows(
        revisions.apply_draft_edits(spark, data_dir), _expected_draft_edits(*tables)
    )


@pytest.mark.parametrize("first_run_hours", [0, 70])
def test_saves_match_reference_with_skewed_lead_ids_and_many_close_events(
    spark, tmp_path, as_if_large, first_run_hours
):
    rng = random.Random(3)

    def sample_lead_and_time(index: int, time_column: str) -> dict:
        lead_id = rng.choice(["hot", "new", f"cold{index % 40}"])
        return {
            "lead_id": lead_id,
            time_column: datetime(2026, 9, 1) + timedelta(hours=rng.randrange(150)),
        }

    saves = [
        make_submission(
            "", row_seq=n, name=rng.choice([None, "v0", "v0", "v0", "v1"]), ad_id=str(n)
        )
        | sample_lead_and_time(n, "updated_at")
        for n in range(600)
    ]
    events = [
        {
            "event_id": n,
            "event_type": rng.choice(["close", "close", "reopen", "edit"]),
            **sample_lead_and_time(n, "event_at"),
        }
        for n in range(900)
    ]
    leads = [
        make_submission(lead_id, 4, name="v0")
        for lead_id in ("hot", *(f"cold{n}" for n in range(20)))
    ]
    store = Store(spark, str(tmp_path))
    cutoff = datetime(2026, 9, 1) + timedelta(hours=first_run_hours)
    tables = sources(
        spark, submissions=saves, lead_events=events * 2, leads=leads, **LOOKUP_TABLES
    )
    early_events = tables[schemas.LEAD_EVENTS].filter(f"event_at < '{cutoff}'")
    early_saves = tables[schemas.SUBMISSIONS].filter(f"updated_at < '{cutoff}'")
    first_run = desk.apply_saves(store, tables, early_saves, early_events)
    runs = first_run.selectExpr("*", "1 AS run").unionByName(
        desk.apply_saves(store, tables).selectExpr("*", "2 AS run")
    )
    aggregations = {
        name: f"max_by({name}, run)"
        for name in ("status", "revision", "edits", "refused", *drafts.FIELDS)
    }
    runs = runs.join(
        aggregate(store.read("refused_saves"), ["lead_id"], n="count(*)"),
        "lead_id",
        "left",
    )
    actual = aggregate(
        runs,
        ["lead_id"],
        **aggregations | {"edits": "sum(edits)", "refused": "coalesce(max(n), 0)"},
    )
    expected = _expected_draft_edits(saves, events, leads, LOOKUP_TABLES["sellers"])
    assert_same_rows(actual, expected)
    reasons = rows(store.read("refused_saves"), "reason")
    assert len(reasons) == sum(row[4] for row in expected) and set(reasons) == {
        ("LEAD_CLOSED",),
        ("NAME_REQUIRED",),
    }
