"""Sync the central lead table with full exports of a manually edited sheet.

Unlike a regular source, whose rows are retained indefinitely, the sheet is the source of truth: rows deleted from it
are deleted from the store. As an audit trail, ``lead_changes`` records every row that a load removed or overwrote, and
``sheet_loads`` has one row per load that made changes. After its first sheet load, a store no longer ingests any other
``leads`` source.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelmart import schemas
from funnelmart.functions import images
from funnelmart.functions.literals import literal, quoted
from funnelmart.operators.frames import derive, project, union_all
from funnelmart.operators.groups import with_group_aggregates
from funnelmart.operators.ordering import last_row_seq, add_row_numbers
from funnelmart.operators.skew import NO_HOT_KEYS, join_lookup
from funnelmart.operators.snapshots import compare_snapshots
from funnelmart.plans.intake import ADDED_ROW_SEQ_OFFSET
from funnelmart.plans.sync import LEADS, lead_changes
from funnelmart.session import checkpoint
from funnelmart.settings import Settings
from funnelmart.sources.store import Append, Store
from funnelmart.sources.tables import read_table

# Columns that a sync writes alongside the business fields. They are optional in an export.
_AUDIT_COLUMNS = ("revision", "batch_id", "submitted_at", "seller_id")
_CONTENT_KEY = f"{images.checksum()} || coalesce(lead_id, '')"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReloadResult:
    """The result of one load: the row counts of the current and previous exports, and what changed.

    ``changes`` has one row per ``lead_id`` (empty if missing) and ``checksum`` whose stored row count changed, with
    ``copies_before`` and ``copies_after``. Its ``change`` is ``edited`` if the lead both gained and lost rows, and
    otherwise ``added`` or ``removed``.
    """

    rows: int
    rows_before: int
    changes: DataFrame

    @property
    def has_shrunk(self) -> bool:
        """Whether the row count dropped, which often indicates accidental deletes or an active sheet filter."""
        return self.rows < self.rows_before


def reload_lead_sheet(store: Store, path: str, settings: Settings) -> ReloadResult:
    """Sync the store's ``leads`` to match the export at ``path``, keeping duplicates and dropping empty rows.

    Rows are compared by ``lead_id`` and checksum; positions and file names are ignored. Matching rows are left as is,
    so reloading an export is idempotent regardless of row order. An updated row keeps its ``row_seq`` and any audit
    values that the export leaves empty, so a seller's stale version then causes a conflict. New rows are appended at
    the end. An export missing required columns is rejected before anything is written.
    """
    sheet = read_table(store.spark, path, schemas.LEADS, by_position=True)
    sheet = sheet.filter(
        " OR ".join(
            f"string({quoted(name)}) != ''"
            for name in sheet.columns
            if name != "row_seq"
        )
    )
    stored = store.read(LEADS.name) if LEADS.name in store else sheet.limit(0)
    diff = _classify_changes(
        checkpoint(
            compare_snapshots(stored, sheet, _CONTENT_KEY, "nullif(lead_id, '')")
        )
    )
    result = ReloadResult(
        sheet.count(), store.state.get("sheet_rows", 0), _get_distinct_changes(diff)
    )
    if LEADS.name in store and diff.isEmpty():
        return result

    # Never reuse a row_seq, so that log entries for deleted rows remain unambiguous.
    last_seq = max(
        store.state.get("last_sheet_row", 0),
        last_row_seq(stored.filter(f"row_seq <= {ADDED_ROW_SEQ_OFFSET}")),
    )
    row_mapping = project(diff, "change", "before.row_seq", _place="after.row_seq")
    added, added_count = add_row_numbers(
        row_mapping.filter("row_seq IS NULL").drop("row_seq"),
        ["_place"],
        "row_seq",
        last_seq,
    )
    row_mapping = union_all(row_mapping.filter("row_seq IS NOT NULL"), added)
    outgoing = LEADS.matching(store, row_mapping) if LEADS.name in store else stored
    outgoing = checkpoint(
        outgoing.join(project(row_mapping, "row_seq", _change="change"), "row_seq")
    )
    incoming = checkpoint(_get_incoming_rows(sheet, row_mapping, outgoing))

    load_no = store.state.get("sheet_loads", 0) + 1
    load_metadata = {"load_no": str(load_no), "loaded_at": literal(settings.as_of)}
    metrics = {
        "rows": f"{result.rows}L",
        "rows_before": f"{result.rows_before}L",
        "has_shrunk": "rows < rows_before",
    }
    store.commit(
        *lead_changes(
            incoming.drop("_change"), outgoing if LEADS.name in store else None
        ),
        Append(
            "lead_changes",
            union_all(
                _to_change_log_rows(outgoing, "before", load_metadata),
                _to_change_log_rows(incoming, "after", load_metadata),
            ),
        ),
        Append(
            "sheet_loads",
            project(
                store.spark.range(1, numPartitions=1),
                **load_metadata,
                path=literal(path),
                **metrics,
            ),
        ),
        state={
            "sheet_loads": load_no,
            "sheet_rows": result.rows,
            "last_sheet_row": last_seq + added_count,
        },
    )
    if result.has_shrunk:
        log.warning(
            "%s has %d rows after %d; see lead_changes",
            path,
            result.rows,
            result.rows_before,
        )
    return result


def _classify_changes(diff: DataFrame) -> DataFrame:
    is_edit = "bool_or(before IS NOT NULL AND after IS NOT NULL)"
    leads = with_group_aggregates(
        diff.filter("key IS NOT NULL"),
        ["key"],
        "struct(before, after)",
        is_edit=is_edit,
    )
    change_type = "CASE WHEN is_edit THEN 'edited' WHEN before IS NULL THEN 'added' ELSE 'removed' END"
    return checkpoint(
        derive(union_all(leads, diff.filter("key IS NULL")), change=change_type)
    )


def _get_distinct_changes(diff: DataFrame) -> DataFrame:
    exploded = project(
        diff, "key", "change", "inline(array_compact(array(before, after)))"
    )
    changes = derive(
        exploded, lead_id="coalesce(key, '')", checksum="left(content, 32)"
    )
    return changes.select(
        "lead_id", "checksum", "change", "copies_before", "copies_after"
    ).distinct()


def _get_incoming_rows(
    sheet: DataFrame, row_mapping: DataFrame, outgoing: DataFrame
) -> DataFrame:
    """Return the sheet's new and updated rows, keyed by the store's ``row_seq``."""
    previous_audit = project(
        outgoing, "row_seq", _former=f"struct({', '.join(_AUDIT_COLUMNS)})"
    )
    lookup = checkpoint(
        row_mapping.withColumnRenamed("change", "_change").join(
            previous_audit, "row_seq", "left"
        )
    )
    joined = join_lookup(
        sheet.withColumnRenamed("row_seq", "_place"),
        lookup,
        "_place",
        "inner",
        hot=NO_HOT_KEYS,
    )
    audit_exprs = {name: f"coalesce({name}, _former.{name})" for name in _AUDIT_COLUMNS}
    return project(
        derive(joined, **audit_exprs),
        "row_seq",
        *map(quoted, sheet.drop("row_seq").columns),
        "_change",
    )


def _to_change_log_rows(
    df: DataFrame, side: str, load_metadata: dict[str, str]
) -> DataFrame:
    """Format full rows for the change log, serializing columns outside the declared schema as JSON."""
    known_columns = {*schemas.LEADS.columns, *schemas.STORE_METADATA_COLUMNS, "_change"}
    extra_json = f"to_json(struct({', '.join(quoted(name) for name in df.columns if name not in known_columns)}))"
    lead_columns = {name: name for name in schemas.LEADS.columns}
    return project(
        df,
        **load_metadata,
        change="_change",
        side=literal(side),
        **lead_columns,
        other_cells=extra_json,
    )
