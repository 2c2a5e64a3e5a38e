"""Tests for submission validation, duplicate detection, revision decisions and syncing to the store."""

import random
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmart import schemas
from funnelmart.operators import revision_steps, revisions, tracking, validation
from funnelmart.operators.lead_status import TRANSITIONS, replay_lead_status
from funnelmart.operators.sellers import get_current_registry
from funnelmart.plans import desk, sync
from funnelmart.plans.intake import ADDED_ROW_SEQ_OFFSET, refresh_sources
from funnelmart.queries.defaults import SETTINGS
from funnelmart.sources.store import Store
from tests import by_hand
from tests.comparing import assert_same_rows, rows
from tests.conftest import configured
from tests.samples import (
    LOOKUP_TABLES,
    A,
    B,
    make_lead,
    sources,
    make_submission,
    table,
)


def make_submission_with_phone(lead_id: str, phone: str, **overrides) -> dict:
    return make_submission(lead_id, phone_raw=phone, no_phone_reason=None, **overrides)


def checksum_after_sync(row: dict) -> str:
    return by_hand.checksum(row | {"seller": "An"})


def make_event(event_id: int, lead_id: str, event_type: str, minute: int = 0) -> dict:
    return {
        "event_id": event_id,
        "lead_id": lead_id,
        "event_type": event_type,
        "event_at": datetime(2026, 9, 1, 9, minute),
    }


@pytest.mark.parametrize(
    "max_inlined",
    [0, validation.MAX_INLINED_VALUES],
    ids=["joined catalog", "inlined catalog"],
)
def test_validation_lists_all_errors_per_row_in_order(spark, monkeypatch, max_inlined):
    monkeypatch.setattr(validation, "MAX_INLINED_VALUES", max_inlined)
    cases = [
        (make_submission("x", source=" fanpge"), ""),
        (
            make_submission_with_phone(
                "x", A, appt_date_raw="2026-09-01", appt_time="09:30"
            ),
            "",
        ),
        (
            make_submission("x", name=" ", chat_page=None, source="Radio"),
            "REQUIRED:name,REQUIRED:chat_page,CATALOG_MISMATCH:source",
        ),
        (make_submission("x", phone_raw="12"), "PHONE_INVALID"),
        (make_submission("x", phone_raw=A), "PHONE_REASON_CONFLICT"),
        (make_submission("x", no_phone_reason=""), "PHONE_OR_REASON_REQUIRED"),
        (
            make_submission("x", date_raw="01/09/2026", group_raw="Fanpage"),
            "CATALOG_MISMATCH:group_raw,LEAD_DATE_INVALID",
        ),
        (
            make_submission("x", contact_status="đặt  hẹn"),
            "PHONE_REQUIRED_FOR_APPOINTMENT,APPOINTMENT_DATE_REQUIRED,APPOINTMENT_TIME_REQUIRED",
        ),
        (
            make_submission_with_phone(
                "x", A, appt_date_raw="2026-08-31", appt_time="9h"
            ),
            "APPOINTMENT_BEFORE_LEAD,APPOINTMENT_TIME_REQUIRED",
        ),
    ]
    tables = sources(spark, submissions=[row for row, _ in cases], **LOOKUP_TABLES)
    validated_df = validation.validate_submissions(
        *(
            tables[name]
            for name in (
                schemas.SUBMISSIONS,
                schemas.VALUE_CATALOG,
                schemas.SOURCE_ALIASES,
            )
        ),
        SETTINGS,
    )
    actual = rows(validated_df, "row_seq", "errors", "ok", "problems")
    assert [(errors, is_valid) for _, errors, is_valid, _ in actual] == [
        (errors, not errors) for _, errors in cases
    ]
    assert [(problem.code, problem.field) for problem in actual[6][3]] == [
        ("CATALOG_MISMATCH", "group_raw"),
        ("LEAD_DATE_INVALID", "date_raw"),
    ]


def test_revisions_of_same_lead_are_not_flagged_as_duplicates(spark):
    duplicates_df = sync.preview_duplicates(
        sources(
            spark,
            leads=[
                make_lead("01/09/2026", A, lead_id="x"),
                make_lead("1.9.26", "84900000001"),
                make_lead("02/09/2026", B),
            ],
            submissions=[
                make_submission_with_phone("x", A),
                make_submission_with_phone("y", A, duplicate_reason="Her sister"),
                make_submission_with_phone("bad", B, name=None),
                make_submission_with_phone("p", B),
                make_submission_with_phone("p", B),
                make_submission_with_phone("q", B),
                make_submission_with_phone("p", B),
            ],
            **LOOKUP_TABLES,
        ),
        SETTINGS,
    )
    assert rows(duplicates_df, "row_seq", "central_seq", "earlier_seq", "blocked") == [
        (1, 2, None, True),
        (2, 1, 1, False),
        (6, None, 4, True),
        (7, None, 6, True),
    ]
    assert "Partial" in next(
        plan_line
        for plan_line in duplicates_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .splitlines()[::-1]
        if "WindowGroupLimit" in plan_line
    )


def test_sync_persists_results_and_is_idempotent(spark, tmp_path):
    central_lead = make_lead("2026-08-01", None, name="Old", lead_id="old", revision=2)
    first_submission = make_submission("new")
    submissions = [
        make_submission("new", name=None),
        first_submission,
        first_submission,
        make_submission("old", 3, base_checksum="stale"),
        make_submission("old", 3, base_checksum=by_hand.checksum(central_lead)),
        make_submission(
            "old", 4, base_checksum=by_hand.checksum(central_lead), name="Too late"
        ),
        make_submission(
            "new",
            2,
            base_checksum=checksum_after_sync(first_submission),
            name="Renamed",
            seller="Someone else",
        ),
        make_submission("draft", status="DRAFT"),
        make_submission("left", seller_id="gone"),
    ]
    tables = sources(
        spark,
        leads=[central_lead | {"revision": 9}, {}, central_lead],
        submissions=submissions,
        **LOOKUP_TABLES,
    )
    tables = tables.replacing(
        leads=tables[schemas.LEADS].selectExpr("*", "'kept ' || row_seq AS branch")
    )
    store = sync.open_lead_store(tables, str(tmp_path))
    for _ in range(2):
        sync.sync_submissions(store, tables[schemas.SUBMISSIONS], tables, SETTINGS)

    assert rows(
        store.read("acknowledgements"),
        "row_seq",
        "action",
        "status",
        "central_revision",
    ) == [
        (1, "REJECT", "ERROR", None),
        (2, "APPEND", "IMPORTED", 1),
        (3, "IGNORE", "IMPORTED", 1),
        (4, "CONFLICT", "CONFLICT", 2),
        (5, "UPDATE", "IMPORTED", 3),
        (6, "CONFLICT", "CONFLICT", 3),
        (7, "UPDATE", "IMPORTED", 2),
    ]
    assert rows(
        store.read("leads"),
        "row_seq",
        "lead_id",
        "revision",
        "name",
        "seller",
        "origin_seq",
        "branch",
    ) == [
        (1, "old", 9, "Old", None, None, "kept 1"),
        (2, None, None, None, None, None, "kept 2"),
        (3, "old", 3, "Made Up", "An", 5, "kept 3"),
        (ADDED_ROW_SEQ_OFFSET + 1, "new", 2, "Renamed", "An", 7, None),
    ]
    audit_log = rows(
        store.read("audit_log").filter("lead_id = 'new'"),
        "row_seq",
        "checksum_before",
        "checksum_after",
        "changed_fields",
    )
    assert [entry[1] for entry in audit_log] == [
        "",
        *(entry[2] for entry in audit_log[:-1]),
    ]
    assert [entry[3] for entry in audit_log[1:]] == ["", "name"]
    assert rows(
        store.read("error_queue"), "row_seq", "error", "status", "resolved_by"
    ) == [
        (1, "REQUIRED:name", "RESOLVED", 2),
        (4, "CONFLICT", "RESOLVED", 5),
        (6, "CONFLICT", "OPEN", None),
    ]
    assert store.read("seller_history").count() == 7


def _expected_decisions(initial_state: dict, submissions: list[dict]) -> list[tuple]:
    state_by_lead, decisions = dict(initial_state), []
    for row_seq, row in enumerate(submissions, 1):
        revision, checksum = state_by_lead.get(row["lead_id"], (None, None))
        if not row["name"]:
            action = "REJECT"
        elif checksum is None:
            action = "APPEND"
        elif row["base_checksum"] and row["base_checksum"] != checksum:
            action = "CONFLICT"
        else:
            action = "UPDATE" if (row["revision"] or 0) > revision else "IGNORE"
        if action in ("APPEND", "UPDATE"):
            state_by_lead[row["lead_id"]] = (
                row["revision"] or 0,
                checksum_after_sync(row),
            )
        decisions.append(
            (row_seq, action, *state_by_lead.get(row["lead_id"], (None, None)))
        )
    return decisions


def test_chunked_decisions_match_single_pass(spark, as_if_large):
    rng, submissions = random.Random(5), []
    stored_leads = [
        make_submission(lead_id, 0, name="v0", seller="An")
        for lead_id in ("chain", "stale", "mixed")
    ]

    def get_checksum(version: int) -> str:
        return checksum_after_sync(make_submission("any", name=f"v{version}"))

    for step in range(1, 120):
        submissions += [
            make_submission(
                "chain", step, name=f"v{step}", base_checksum=get_checksum(step - 1)
            ),
            make_submission(
                "stale", step, name=f"v{step}", base_checksum=get_checksum(0)
            ),
            make_submission(
                "late",
                step,
                name=f"v{step}" if step > 70 else None,
                base_checksum=get_checksum(step - 2),
            ),
            make_submission(
                f"cold{step // 3}", rng.choice([None, 1, 2]), base_checksum=None
            ),
        ]
        for lead_id in ("mixed", "fresh"):
            base_checksum = rng.choice([None, *map(get_checksum, range(3))])
            revision = step // 4 + rng.randint(-3, 3)
            name = rng.choice([None, "v0", "v1", "v2"])
            submissions.append(
                make_submission(
                    lead_id, revision, name=name, base_checksum=base_checksum
                )
            )
    decisions_df = sync.preview_decisions(
        sources(spark, leads=stored_leads, submissions=submissions, **LOOKUP_TABLES),
        SETTINGS,
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            revisions.build_acknowledgements(decisions_df).select(
                "row_seq", "action", "central_revision", "central_checksum"
            ),
            _expected_decisions(
                {row["lead_id"]: (0, get_checksum(0)) for row in stored_leads},
                submissions,
            ),
        )


_VERSION_STRATEGY = st.fixed_dictionaries(
    {"revision": st.integers(0, 8), "checksum": st.sampled_from("abc")}
)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.none() | _VERSION_STRATEGY,
    st.lists(
        st.tuples(_VERSION_STRATEGY, st.sampled_from([None, *"abc"])),
        min_size=1,
        max_size=14,
    ),
)
def test_chunk_shortcuts_match_sequential_replay(initial_state, submissions):
    chunk = [
        {
            "lead_id": "x",
            "piece": 1,
            "row_seq": row_seq,
            "base_checksum": base_checksum,
            **row,
        }
        for row_seq, (row, base_checksum) in enumerate(submissions)
    ]
    state = initial_state
    for row in chunk:
        if (
            revision_steps.action_for(state, row["base_checksum"], row["revision"])
            in revision_steps.APPLIED_ACTIONS
        ):
            state = row
    shortcuts = revision_steps.find_shortcuts(pa.Table.from_pylist(chunk)).to_pylist()
    applicable = [
        s
        for s in shortcuts
        if revision_steps.action_for(initial_state, s["base_checksum"], s["revision"])
        in revision_steps.APPLIED_ACTIONS
    ]
    assert (applicable[0]["exit_seq"] if applicable else None) == state.get("row_seq")
    if applicable and initial_state:
        assert (
            applicable[0]["floor"] is None
            or applicable[0]["floor"] <= initial_state["revision"]
        )


def test_status_replay_orders_events_and_rejects_invalid_transitions(spark):
    event_types = [
        "create",
        "close",
        "submit_error",
        "submit_ok",
        "ingest_conflict",
        "use_seller",
        "ingest_ok",
        "close",
        "edit",
        "shout",
    ]
    events = [
        make_event(100 - minute, "x", event_type, minute)
        for minute, event_type in enumerate(event_types)
    ]
    events += [
        events[3],
        make_event(2, "tied", "submit_ok"),
        make_event(1, "tied", "create"),
        make_event(3, "never made", "reopen"),
    ]
    assert rows(
        replay_lead_status(table(spark, "lead_events", events[::-1])).drop(
            "last_event_at"
        )
    ) == [
        ("never made", None, 0, 1, 1),
        ("tied", "READY", 1, 2, 0),
        ("x", "CLOSED", 1, 10, 3),
    ]


def test_chunked_status_replay_matches_single_pass(spark, as_if_large):
    rng = random.Random(2)
    events = [
        make_event(
            n,
            rng.choice(["hot", "warm", f"cold{n // 4}"]),
            rng.choice(list(TRANSITIONS)),
        )
        for n in range(900)
    ]
    expected = {}
    for row in events:
        status, revision, event_count, rejected_count = expected.get(
            row["lead_id"], (None, 0, 0, 0)
        )
        allowed_statuses, next_status = TRANSITIONS[row["event_type"]]
        if status in allowed_statuses:
            expected[row["lead_id"]] = (
                next_status,
                revision + (row["event_type"] == "submit_ok"),
                event_count + 1,
                rejected_count,
            )
        else:
            expected[row["lead_id"]] = (
                status,
                revision,
                event_count + 1,
                rejected_count + 1,
            )
    replayed_df = replay_lead_status(
        table(spark, "lead_events", events + [events[0]] * 400)
    )
    assert_same_rows(
        replayed_df.drop("last_event_at"),
        [(lead_id, *state) for lead_id, state in expected.items()],
    )


def test_drafts_and_resolved_conflicts_sync_to_central_table(spark, tmp_path):
    tables = sources(
        spark,
        leads=[
            make_lead("2026-09-01", B, name="Edited", lead_id=lead_id, revision=5)
            for lead_id in ("mine", "theirs", "open")
        ],
        submissions=[
            make_submission_with_phone(
                "good", "+84900000001", status="DRAFT", revision=None, synced_revision=2
            ),
            make_submission_with_phone("twin", B, status="ERROR"),
            *(
                make_submission(lead_id, 2, status="CONFLICT")
                for lead_id in ("mine", "theirs", "orphan")
            ),
            make_submission(
                "open", 2, status="CONFLICT", updated_at=datetime(2026, 9, 2)
            ),
        ],
        lead_events=[
            make_event(1, "mine", "keep_central"),
            make_event(2, "mine", "use_seller"),
            make_event(3, "theirs", "keep_central"),
            make_event(4, "open", "use_seller"),
        ],
        **LOOKUP_TABLES,
    )
    store = sync.open_lead_store(tables, str(tmp_path))
    desk.submit_drafts(store, tables, SETTINGS)
    desk.resolve_conflicts(store, tables)
    assert rows(
        tracking.get_latest_submissions(store.read("submissions")),
        "lead_id",
        "status",
        "revision",
        "name",
        "error",
    ) == [
        ("good", "READY", 3, "Made Up", ""),
        ("mine", "READY", 6, "Made Up", ""),
        ("open", "CONFLICT", 2, "Made Up", None),
        ("orphan", "CONFLICT", 2, "Made Up", None),
        ("theirs", "IMPORTED", 5, "Edited", ""),
        ("twin", "ERROR", 1, "Made Up", "DUPLICATE_REASON_REQUIRED"),
    ]
    assert rows(store.read("orphan_conflicts"), "lead_id") == [("orphan",)]

    new_submissions_df = table(
        spark, "submissions", [make_submission("unseen", row_seq=7)]
    )
    for _ in range(2):
        sync.sync_submissions(store, new_submissions_df, tables, SETTINGS)
    assert rows(store.read("seller_history"), "lead_id", "action") == [
        ("good", "APPEND"),
        ("mine", "RESOLVE_USE_SELLER"),
        ("mine", "UPDATE"),
        ("theirs", "RESOLVE_KEEP_CENTRAL"),
        ("unseen", "APPEND"),
    ]
    imported_df = tracking.get_latest_submissions(store.read("submissions")).filter(
        "status = 'IMPORTED'"
    )
    assert rows(imported_df, "lead_id", "synced_revision") == [
        ("good", 3),
        ("mine", 6),
        ("theirs", 5),
        ("unseen", 1),
    ]
    assert (
        rows(tracking.detect_central_edits(store.read("leads"), imported_df), "edited")
        == [(False,)] * 4
    )


def test_close_requires_imported_status_and_reopen_requires_only_a_newer_request(
    spark, tmp_path
):
    close_requests = [
        make_submission(status, status=status, close_action=True)
        for status in ("IMPORTED", "DRAFT")
    ]
    tables = sources(
        spark,
        submissions=[*close_requests, make_submission("other", status="IMPORTED")],
    )
    store = Store(spark, str(tmp_path))
    closed_df = desk.close_leads(store, tables, SETTINGS)
    assert rows(closed_df, "lead_id", "status", "error") == [
        ("DRAFT", "DRAFT", "CLOSE_BEFORE_IMPORT"),
        ("IMPORTED", "CLOSED", ""),
    ]
    stale_request = {"lead_id": "other", "event_at": datetime(2026, 8, 1)}
    new_requests = [
        {"lead_id": lead_id, "event_at": SETTINGS.as_of}
        for lead_id in ("IMPORTED", "DRAFT", "DRAFT", "unknown")
    ]
    reopened_df = desk.reopen_leads(
        store, tables, table(spark, "lead_events", [stale_request, *new_requests])
    )
    assert rows(reopened_df.filter("reopened"), "status_before") == [
        ("CLOSED",),
        ("DRAFT",),
    ]
    assert rows(store.read("submissions"), "row_seq", "status") == [
        (n, "IMPORTED") for n in (1, 2, 3)
    ]
    assert rows(store.read("orphan_reopens"), "lead_id") == [("unknown",)]


def test_roster_and_catalog_updates_preserve_existing_entries(spark, tmp_path):
    tables = sources(spark, leads=[{"seller": " An,Đào  Lê, ,an"}], **LOOKUP_TABLES)
    store = Store(spark, str(tmp_path))
    added_sellers_df = desk.extend_roster(store, tables, SETTINGS)
    assert rows(added_sellers_df, "name", "seller_id") == [
        ("CSKH", "cskh"),
        ("Lễ Tân", "le_tan"),
        ("an", "an"),
        ("Đào  Lê", "dao_le"),
    ]
    assert rows(desk.extend_roster(store, tables, SETTINGS)) == []
    assert store.read("sellers").count() == len(LOOKUP_TABLES["sellers"]) + 4
    assert rows(
        store.read("sellers").filter("unconfirmed"), "name", "seller_id"
    ) == rows(added_sellers_df, "name", "seller_id")
    assert rows(
        get_current_registry(store.read("sellers")).filter("active"), "seller_id"
    ) == [("an",), ("binh",)]

    rebuilt_catalog_df = desk.rebuild_catalog(store, tables, SETTINGS)
    assert rows(
        rebuilt_catalog_df.filter(
            "field IN ('message_type', 'seller') AND position < 3"
        ),
        "field",
        "position",
        "value",
    ) == [
        ("message_type", 1, "Inbox"),
        ("seller", 1, "An"),
        ("seller", 2, "CSKH"),
    ]
    assert rows(store.read("value_catalog_backup")) == rows(
        tables[schemas.VALUE_CATALOG]
    )

    updated_tables = sources(
        spark,
        sellers=[
            *LOOKUP_TABLES["sellers"],
            {"seller_id": "dao_le", "name": "Đào Lê", "active": "TRUE"},
        ],
        value_catalog=[
            *LOOKUP_TABLES["value_catalog"],
            {"field": "source", "value": "Radio"},
        ],
    )
    refreshed_tables = refresh_sources(store, updated_tables)
    assert rows(
        get_current_registry(refreshed_tables[schemas.SELLERS]).filter("active"),
        "seller_id",
    ) == [("an",), ("binh",), ("dao_le",)]
    assert rows(
        refreshed_tables[schemas.VALUE_CATALOG].filter("field = 'source'"), "value"
    ) == [("Fanpage",), ("Radio",)]
