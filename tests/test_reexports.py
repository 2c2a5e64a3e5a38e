"""Tests for ingesting sheets that are re-exported after rows were inserted, deleted, reordered or edited."""

import random
from collections import Counter
from pathlib import Path

import pytest

from funnelmart import cli, schemas
from funnelmart.operators.snapshots import compare_snapshots
from funnelmart.plans import ingest, sync
from funnelmart.plans.intake import IncrementalSource
from funnelmart.plans.lead_sheet import reload_lead_sheet
from funnelmart.queries.defaults import SETTINGS
from funnelmart.sources.filesystem import Folder
from funnelmart.sources.store import Store
from funnelmart.sources.tables import Sources
from tests import by_hand
from tests.comparing import rows
from tests.samples import (
    LOOKUP_TABLES,
    A,
    B,
    C,
    D,
    E,
    to_csv_bytes,
    make_df,
    make_lead,
    make_invoice_line,
    sources,
    make_submission,
    table,
)
from tests.test_revisions import make_submission_with_phone

LEAD_COLUMNS = (*schemas.BUSINESS_FIELDS, "lead_id")
# Store name -> (function that opens the store, function that builds a row from a phone, export columns).
STORES = {
    "leads": (
        sync.open_lead_store,
        lambda phone: make_lead("05/01/2026", phone),
        LEAD_COLUMNS,
    ),
    "invoice_lines": (
        ingest.open_invoice_store,
        lambda phone: make_invoice_line(phone, None, phone, 1),
        schemas.INVOICE_FIELDS,
    ),
    "contacts": (
        ingest.open_contact_store,
        lambda phone: {"phone_raw": phone},
        ("phone_raw", "name"),
    ),
}


def write_export(path: Path, records: list[dict], columns=LEAD_COLUMNS) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        to_csv_bytes(
            [columns, *([record.get(name) for name in columns] for record in records)]
        )
    )
    return str(path)


def test_snapshot_diff_compares_occurrence_counts_with_heavy_duplication(
    spark, as_if_large
):
    rng = random.Random(0)
    values = ["-hot"] * 20 + [
        "-a",
        "-b",
        *(f"{key}{version}" for key in "xxxxyz" for version in range(5)),
    ]
    before = rng.choices(values, k=200)
    after = rng.choices(values[10:], k=230)
    snapshots = (
        make_df(spark, row_seq=range(len(cells)), cell=cells)
        for cells in (before, after)
    )
    changes = compare_snapshots(
        *snapshots, "cell", "nullif(left(cell, 1), '-')"
    ).collect()

    unmatched = {}
    for side, side_cells, other_counts in (
        ("before", before, Counter(after)),
        ("after", after, Counter(before)),
    ):
        unmatched[side] = [
            (i, cell)
            for i, cell in enumerate(side_cells)
            if side_cells[: i + 1].count(cell) > other_counts[cell]
        ]
        expected = [
            (i, cell, before.count(cell), after.count(cell))
            for i, cell in unmatched[side]
        ]
        assert (
            sorted(tuple(change[side]) for change in changes if change[side])
            == expected
        )
    pairs_by_key = [
        zip(
            *(
                [i for i, cell in side_rows if cell[0] == key]
                for side_rows in unmatched.values()
            )
        )
        for key in "xyz"
    ]
    actual_pairs = {
        (change.before.row_seq, change.after.row_seq)
        for change in changes
        if change.before and change.after
    }
    assert actual_pairs == {pair for pairs in pairs_by_key for pair in pairs} != set()


@pytest.mark.parametrize("name", STORES)
def test_incremental_load_stores_each_new_row_once(spark, tmp_path, name):
    open_store, make_row, columns = STORES[name]

    def load(file_name: str, *phones: str) -> list[str]:
        write_export(
            tmp_path / f"{name}.csv" / file_name, list(map(make_row, phones)), columns
        )
        store = open_store(Sources(spark, str(tmp_path)), str(tmp_path / "store"))
        return [
            phone
            for _, phone in rows(
                spark.read.parquet(*store.paths(name)), "row_seq", "phone_raw"
            )
        ]

    assert load("week.csv", A, B, C) == [A, B, C]
    # One row is inserted and another is duplicated.
    assert load("week.csv", A, D, B, B, C) == [A, B, C, D, B]
    # Some rows are deleted and the rest are reordered.
    assert load("week.csv", D, C, B) == [A, B, C, D, B]
    # A new file that sorts first by name contains a new row and a previously deleted one.
    assert load("older week.csv", E, A) == [A, B, C, D, B, E]


def test_unchanged_source_is_not_reread(spark, tmp_path, monkeypatch):
    write_export(tmp_path / "leads.csv", [make_lead("05/01/2026", A)])
    version = sync.open_lead_store(
        Sources(spark, str(tmp_path)), str(tmp_path / "store")
    ).version
    monkeypatch.setattr(IncrementalSource, "arrivals", None)
    assert (
        sync.open_lead_store(
            Sources(spark, str(tmp_path)), str(tmp_path / "store")
        ).version
        == version
    )


def test_corrected_total_does_not_duplicate_or_update_stored_line(spark, tmp_path):
    stored_line = make_invoice_line("I1", "05/01/2026", A, 100, row_seq=7)
    store_path = str(tmp_path / "store")
    ingest.open_invoice_store(sources(spark, invoice_lines=[stored_line]), store_path)
    reexported_lines = [
        make_invoice_line("I2", "06/01/2026", B, 20),
        stored_line | {"total_raw": "999"},
    ]
    write_export(
        tmp_path / "invoice_lines.csv", reexported_lines, schemas.INVOICE_FIELDS
    )
    store = ingest.open_invoice_store(Sources(spark, str(tmp_path)), store_path)
    assert rows(store.read("invoice_lines"), "row_seq", "total_raw") == [
        (7, "100"),
        (8, "20"),
    ]
    assert rows(store.read("monthly_ledger"), "invoices", "revenue") == [(2, 120)]


def test_edited_cells_update_central_row_and_preserve_synced_values(spark, tmp_path):
    manual_lead = make_lead("05/01/2026", A, name="Mai")
    tracked_lead = make_lead("2026-09-01", None, name="Old", lead_id="x")
    store_path = str(tmp_path / "store")
    write_export(tmp_path / "leads.csv", [manual_lead, tracked_lead])
    store = sync.open_lead_store(Sources(spark, str(tmp_path)), store_path)
    sync.sync_submissions(
        store,
        table(spark, "submissions", [make_submission("x")]),
        sources(spark, **LOOKUP_TABLES),
        SETTINGS,
    )

    write_export(
        tmp_path / "leads.csv",
        [tracked_lead | {"notes": "Call back"}, manual_lead | {"notes": "Booked"}],
    )
    store = sync.open_lead_store(Sources(spark, str(tmp_path)), store_path)
    assert rows(
        store.read("leads"), "row_seq", "name", "notes", "revision", "origin_seq"
    ) == [
        (1, "Mai", "Booked", None, None),
        (2, "Made Up", "Call back", 1, 1),
    ]


def test_reordered_seller_export_reprocesses_only_corrected_rows(spark, tmp_path):
    input_dfs = {
        name: table(spark, name, records)
        for name, records in (LOOKUP_TABLES | {"leads": []}).items()
    }
    for records in (
        [make_submission("x", name=None), make_submission("y")],
        [make_submission("z"), make_submission("y"), make_submission("x")],
    ):
        write_export(
            tmp_path / "submissions.csv", records, list(schemas.SUBMISSIONS.columns)[1:]
        )
        tables = Sources(spark, str(tmp_path), **input_dfs)
        store = sync.open_lead_store(tables, str(tmp_path / "store"))
        sync.sync_submissions(store, tables[schemas.SUBMISSIONS], tables, SETTINGS)
    assert rows(store.read("acknowledgements"), "row_seq", "lead_id", "action") == [
        (1, "x", "APPEND"),
        (1, "x", "REJECT"),
        (2, "y", "APPEND"),
        (3, "z", "APPEND"),
    ]
    assert rows(store.read("submissions"), "status") == [("IMPORTED",)] * 3
    assert rows(store.read("error_queue"), "status") == [("RESOLVED",)]


def test_new_revision_stays_latest_when_old_revisions_are_removed_from_export(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    for revisions in ((1, 2), (3, 2)):
        submissions = [make_submission("x", revision) for revision in revisions]
        write_export(
            tmp_path / "submissions.csv",
            submissions,
            list(schemas.SUBMISSIONS.columns)[1:],
        )
        ingested_df = sync.ingest_submissions(store, Sources(spark, str(tmp_path)))
    assert rows(ingested_df, "row_seq", "revision") == [(1, 1), (2, 2), (3, 3)]


def test_reload_mirrors_lead_sheet_and_keeps_change_history(
    spark, tmp_path, monkeypatch
):
    duplicate_lead = make_lead("05/01/2026", A)
    removed_lead = make_lead("2026-09-01", B, branch="north")
    tracked_lead = make_submission("x", 3, notes="First")
    store_path = str(tmp_path / "store")
    first_export = write_export(
        tmp_path / "1.csv",
        [duplicate_lead, {}, removed_lead, tracked_lead, duplicate_lead],
        [*LEAD_COLUMNS, "revision", "branch"],
    )
    assert cli.main(["reload-leads", first_export, "--output", store_path]) == 0

    edited_lead = tracked_lead | {"notes": "Second"}
    padded_lead = duplicate_lead | {"source": "Fanpage "}
    second_export = write_export(
        tmp_path / "2.csv", [edited_lead, padded_lead, duplicate_lead]
    )
    with pytest.raises(schemas.MissingColumnsError, match="date_raw, name"):
        reload_lead_sheet(
            Store(spark, store_path),
            write_export(tmp_path / "cut.csv", [duplicate_lead], LEAD_COLUMNS[2:]),
            SETTINGS,
        )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "create_text", None)
        reload_lead_sheet(Store(spark, store_path), second_export, SETTINGS)
    store = Store(spark, store_path)
    result = reload_lead_sheet(store, second_export, SETTINGS)

    assert (result.rows, result.rows_before, result.has_shrunk) == (3, 4, True)
    assert {
        row.checksum: (row.lead_id, *row[2:]) for row in result.changes.collect()
    } == {
        by_hand.checksum(duplicate_lead): ("", "removed", 2, 1),
        by_hand.checksum(removed_lead): ("", "removed", 1, 0),
        by_hand.checksum(padded_lead): ("", "added", 0, 1),
        by_hand.checksum(tracked_lead): ("x", "edited", 1, 0),
        by_hand.checksum(edited_lead): ("x", "edited", 0, 1),
    }
    assert rows(store.read("leads"), "row_seq", "source", "notes", "revision") == [
        (1, "Fanpage", None, None),
        (3, "Fanpage", "Second", 3),
        (5, "Fanpage ", None, None),
    ]
    assert rows(
        store.read("lead_changes").filter("side = 'before'"),
        "row_seq",
        "change",
        "notes",
        "other_cells",
    ) == [
        (2, "removed", None, '{"branch":"north"}'),
        (3, "edited", "First", "{}"),
        (4, "removed", None, "{}"),
    ]
    assert rows(store.read("sheet_loads"), "load_no", "rows", "has_shrunk") == [
        (1, 4, False),
        (2, 3, True),
    ]

    version = store.version
    reordered_result = reload_lead_sheet(
        store,
        write_export(tmp_path / "3.csv", [duplicate_lead, padded_lead, edited_lead]),
        SETTINGS,
    )
    assert (
        reordered_result.changes.isEmpty()
        and not reordered_result.has_shrunk
        and store.version == version
    )

    # The removed row's phone and date no longer trigger the duplicate check, and the edit makes the seller's checksum stale.
    submissions = [
        make_submission_with_phone("new", B),
        make_submission("x", 4, base_checksum=by_hand.checksum(tracked_lead)),
    ]
    sync.sync_submissions(
        store,
        table(spark, "submissions", submissions),
        sources(spark, **LOOKUP_TABLES),
        SETTINGS,
    )
    assert rows(store.read("acknowledgements"), "lead_id", "action") == [
        ("new", "APPEND"),
        ("x", "CONFLICT"),
    ]
