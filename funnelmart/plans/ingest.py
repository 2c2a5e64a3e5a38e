"""Ingest export files into the invoice store and the contact store.

Both stores are append-only. Each has a ``file_log`` with one row per processed file, and quarantines rejected files in
``set_aside``. Logged files are never reprocessed, so reruns and duplicate deliveries are idempotent. Rows are stored
with their normalized keys and sorted by them. A load reads only the invoice number prefixes present in its files, and
only the phone column of the contacts.

Input files come from the ``export_files`` table, or from a directory read with ``read_drop_folder``.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame

from funnelmart import schemas
from funnelmart.functions.phones import phone_key
from funnelmart.operators import contact_exports, invoice_exports, ledger
from funnelmart.operators.frames import aggregate, derive, project
from funnelmart.operators.ordering import add_row_numbers
from funnelmart.operators.skew import semi_join
from funnelmart.plans.intake import (
    SourceChanges,
    IncrementalSource,
    get_last_added_row_seq,
)
from funnelmart.session import checkpoint
from funnelmart.settings import Settings
from funnelmart.sources import drop_folder
from funnelmart.sources.keyed_tables import KeyedTable, partition_by_prefix
from funnelmart.sources.store import Append, Change, Replace, Store
from funnelmart.sources.tables import Sources

INVOICE_LINES = KeyedTable(
    "invoice_lines", ["invoice_key", "sku_key"], partition_by_prefix("invoice_key")
)
# Unpartitioned: new phones are spread across the key space, so no partitioning would co-locate a batch.
CONTACTS = KeyedTable("contacts", ["phone"])

_LINE_SOURCE = IncrementalSource(
    schemas.INVOICE_LINES,
    f"to_json(array({', '.join(invoice_exports.LINE_KEY.values())}))",
)
_CONTACT_SOURCE = IncrementalSource(schemas.CONTACTS, phone_key("phone_raw"))
_ARRIVAL_ORDER = ("file_id", "record_no")

log = logging.getLogger(__name__)


def open_invoice_store(sources: Sources, output: str) -> Store:
    """Open the invoice store at ``output`` and ingest any new ``invoice_lines`` from the sources."""
    store = Store(sources.spark, output)

    def build_changes(source_changes: SourceChanges) -> list[Change]:
        lines = invoice_exports.with_line_keys(
            derive(source_changes.added, file_id="bigint(NULL)")
        )
        return _build_line_changes(
            store,
            lines,
            INVOICE_LINES.matching(store, lines) if "invoice_lines" in store else None,
        )

    _LINE_SOURCE.take_in(store, sources, build_changes)
    return store


def open_contact_store(sources: Sources, output: str) -> Store:
    """Open the contact store at ``output`` and ingest any new ``contacts`` from the sources."""
    store = Store(sources.spark, output)
    key_exprs = {"file_id": "bigint(NULL)", "phone": phone_key("phone_raw")}
    _CONTACT_SOURCE.take_in(
        store,
        sources,
        lambda changes: [CONTACTS.append(derive(changes.added, **key_exprs))],
    )
    return store


def ingest_invoice_files(store: Store, files: DataFrame, settings: Settings) -> None:
    """Append new invoice lines from unprocessed point-of-sale exports and update ``monthly_ledger``.

    Warnings are recorded in the file log and never block a file: an incomplete export is better than none.
    """
    for batch in _iter_unprocessed_batches(files, "invoices", store):
        _load_invoice_files(store, batch, settings)


def ingest_contact_files(store: Store, files: DataFrame, settings: Settings) -> None:
    """Append contacts with new phone numbers from unprocessed chat-tool exports."""
    for batch in _iter_unprocessed_batches(files, "contacts", store):
        _load_contact_files(store, batch, settings)


def _load_invoice_files(store: Store, files: DataFrame, settings: Settings) -> None:
    records = checkpoint(invoice_exports.parse_invoice_files(files, settings))
    if "file_log" in store and records.isEmpty():
        return
    validation_results = checkpoint(
        invoice_exports.validate_invoice_files(records, store.get("file_log"))
    )
    lines = invoice_exports.get_accepted_lines(records, validation_results)

    stored = INVOICE_LINES.matching(store, project(records, invoice_key="invoice_id"))
    last_seq = get_last_added_row_seq(store)
    added, added_count = add_row_numbers(
        invoice_exports.find_new_invoice_lines(lines, stored),
        _ARRIVAL_ORDER,
        "row_seq",
        last_seq,
    )

    monthly_ledger = store.read("monthly_ledger")
    log_rows = derive(
        _with_rows_added(validation_results, added),
        rows_skipped="rows_read - rows_added",
    )
    log_rows = log_rows.join(
        invoice_exports.find_invoice_file_warnings(lines, monthly_ledger, settings),
        "file_id",
        "left",
    )
    store.commit(
        *_build_line_changes(store, added.drop("record_no"), stored),
        Append("file_log", log_rows),
        Append("set_aside", _build_quarantine_rows(files, validation_results)),
        state={"last_row_seq": last_seq + added_count},
    )
    log.info("added %d invoice lines", added_count)
    if malformed_count := validation_results.filter(
        "verdict = 'accepted' AND flaws != ''"
    ).count():
        log.warning(
            "%d accepted files have bad bytes or quotes; see flaws in the file log",
            malformed_count,
        )


def _load_contact_files(store: Store, files: DataFrame, settings: Settings) -> None:
    records = checkpoint(contact_exports.parse_contact_files(files, settings))
    if "file_log" in store and records.isEmpty():
        return
    validation_results = contact_exports.validate_contact_files(records)
    last_seq = get_last_added_row_seq(store)
    new_contacts = contact_exports.find_new_contacts(
        records, validation_results, CONTACTS.matching(store, records)
    )
    added, added_count = add_row_numbers(
        new_contacts, _ARRIVAL_ORDER, "row_seq", last_seq
    )
    store.commit(
        CONTACTS.append(added.drop("record_no")),
        Append("file_log", _with_rows_added(validation_results, added)),
        Append("set_aside", _build_quarantine_rows(files, validation_results)),
        state={"last_row_seq": last_seq + added_count},
    )
    log.info("added %d contacts", added_count)


def _build_line_changes(
    store: Store, lines: DataFrame, stored_lines: DataFrame | None
) -> list[Change]:
    """Build the changes that append ``lines`` and update the ledger.

    ``stored_lines`` must include all existing lines of the affected invoices.
    """
    entries = ledger.build_ledger_entries(lines)
    if stored_lines is None:
        monthly_ledger = ledger.compute_ledger_totals(entries)
    else:
        monthly_ledger = ledger.update_ledger(
            store.read("monthly_ledger"),
            ledger.build_ledger_entries(stored_lines),
            entries,
        )
    return [INVOICE_LINES.append(lines), Replace("monthly_ledger", monthly_ledger)]


def _iter_unprocessed_batches(
    files: DataFrame, folder: str, store: Store
) -> Iterator[DataFrame]:
    if "file_id" not in files.columns:
        yield from drop_folder.iter_file_batches(
            drop_folder.as_export_files(files, folder, store.get("file_log"))
        )
    else:
        yield (
            files.join(store.read("file_log"), "file_id", "left_anti")
            if "file_log" in store
            else files
        )


def _with_rows_added(validation_results: DataFrame, added: DataFrame) -> DataFrame:
    with_counts = validation_results.join(
        aggregate(added, ["file_id"], rows_added="count(*)"), "file_id", "left"
    )
    return derive(
        with_counts,
        rows_added="IF(verdict = 'accepted', coalesce(rows_added, 0L), NULL)",
    )


def _build_quarantine_rows(
    files: DataFrame, validation_results: DataFrame
) -> DataFrame:
    rejected = project(
        validation_results.filter("verdict NOT IN ('accepted', 'skipped')"),
        "file_id",
        reason="verdict",
    )
    return drop_folder.to_quarantine_records(
        semi_join(files, rejected, "file_id")
    ).join(rejected, "file_id")
