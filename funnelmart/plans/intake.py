"""Incrementally ingest source tables into a store, tolerating duplicate and out-of-order deliveries.

Sources that number their rows are tracked by ``row_seq``. Spreadsheet exports have no such column, and users insert,
delete and sort their rows, so they are matched by content against the previous snapshot. Their new rows are numbered
after the existing ones. Rows added by a job are numbered above all source rows, so late-arriving source rows keep the
position they would have had if delivered on time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart import schemas
from funnelmart.functions.literals import quoted
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.ordering import last_row_seq, add_row_numbers
from funnelmart.operators.skew import NO_HOT_KEYS, join_lookup
from funnelmart.operators.snapshots import compare_snapshots, fingerprint
from funnelmart.session import checkpoint
from funnelmart.sources.keyed_tables import KeyedTable, partition_by_row_seq
from funnelmart.sources.store import Change, Replace, Store
from funnelmart.sources.tables import Sources, is_numbered_by_position

ADDED_ROW_SEQ_OFFSET = 10**18


@dataclass(frozen=True)
class SourceChanges:
    """Source changes not yet applied to the store, keyed by the store's ``row_seq``.

    ``edited`` holds the current source rows, with fingerprints of their previous values in the ``_seen`` struct.
    ``removed`` contains only ``row_seq``. Commit ``notes`` and ``state`` atomically with the writes for these rows.
    """

    added: DataFrame
    edited: DataFrame | None = None
    removed: DataFrame | None = None
    notes: Sequence[Change] = ()
    state: Mapping[str, Any] = field(default_factory=dict)

    @property
    def as_given(self) -> DataFrame:
        """The added and edited rows with their unmerged source values."""
        return (
            self.added
            if self.edited is None
            else union_all(self.added, self.edited.drop("_seen"))
        )

    def merged(
        self, read_stored: Callable[[DataFrame], DataFrame], **unchanged_exprs: str
    ) -> DataFrame:
        """Return the added rows, plus the edited rows with only their changed columns merged into the stored row.

        This preserves values that jobs wrote to the other columns. ``unchanged_exprs`` overrides the value used for an
        unchanged column with a SQL expression over the source row and the ``_stored`` struct.
        """
        if self.edited is None:
            return self.added
        stored = read_stored(self.edited)
        exprs = {
            name: f"_stored.{quoted(name)}"
            for name in stored.columns
            if name not in self.edited.columns
        }
        for name in self.edited.schema["_seen"].dataType.names:
            is_unchanged = (
                f"_stored IS NOT NULL AND {fingerprint([name])} = _seen.{quoted(name)}"
            )
            exprs[name] = (
                f"IF({is_unchanged}, {unchanged_exprs.get(name, f'_stored.{name}')}, {quoted(name)})"
            )
        joined = self.edited.join(
            project(stored, "row_seq", _stored="struct(*)"), "row_seq", "left"
        )
        return union_all(self.added, derive(joined, **exprs).drop("_seen", "_stored"))


@dataclass(frozen=True)
class IncrementalSource:
    """Change detection and incremental ingestion for one source table.

    ``key`` is a SQL expression that identifies an export row when its other columns change. ``edits`` controls whether
    updates are applied ``never``, only ``in_exports``, or ``always``, including under an unchanged ``row_seq``. To
    detect them, the store keeps a snapshot of the source in ``<table>_seen``. Rows deleted from the source are retained
    unless ``deletions`` is set. With ``versions``, rows sharing a key are versions of one record: only the latest can
    be updated, and any other new content becomes a new version.
    """

    table: schemas.Table
    key: str = "string(NULL)"
    edits: Literal["never", "in_exports", "always"] = "never"
    deletions: bool = False
    versions: bool = False

    @property
    def content(self) -> str:
        """The SQL expression for a row's fingerprint."""
        return fingerprint(self._cells)

    def take_in(
        self,
        store: Store,
        source: Sources | DataFrame,
        build_changes: Callable[[SourceChanges], Sequence[Change]],
    ) -> None:
        """Detect and commit source changes. Files unchanged since the last run are skipped without being opened."""
        name, state = self.table.name, {}
        if isinstance(source, Sources):
            if source.reads_from(store, self.table):
                return
            source_versions = store.state.get("editions", {})
            if source_version := source.edition(self.table):
                if source_version == source_versions.get(name):
                    return
                state["editions"] = source_versions | {name: source_version}
            source = source[self.table]
        if source_changes := self.arrivals(store, source):
            store.commit(
                *build_changes(source_changes),
                *source_changes.notes,
                state=state | dict(source_changes.state),
            )
        elif state:
            store.commit(state=state)

    def arrivals(self, store: Store, source: DataFrame) -> SourceChanges | None:
        """Return the source changes, or ``None`` if there are none. On the initial load, every row is new."""
        name = self.table.name
        snapshot = KeyedTable(
            f"{self.table.name}_seen", ["row_seq"], partition_by_row_seq()
        )
        # Once the store has assigned its own row numbers, source row numbers no longer identify the same rows.
        by_content = store.state.get(
            f"{name}_matched_by_content", False
        ) or is_numbered_by_position(source)
        state = {f"{name}_matched_by_content": True} if by_content else {}
        track_edits = self.edits == "always" or (
            self.edits == "in_exports" and by_content
        )
        source = source.withMetadata("row_seq", {})
        if (
            not by_content
            and not source.filter(f"row_seq > {ADDED_ROW_SEQ_OFFSET}").isEmpty()
        ):
            raise ValueError(
                f"row_seq above {ADDED_ROW_SEQ_OFFSET} is reserved for the rows that a store adds"
            )
        if name not in store:
            return SourceChanges(
                source,
                notes=[snapshot.append(source, rereadable=True)] if track_edits else [],
                state=state,
            )

        previous = store.read(snapshot.name if snapshot.name in store else name)
        if snapshot.name in store and not (by_content or self.deletions):
            previous = snapshot.matching(store, source)
        diff = (
            self._moves_by_content(previous, source)
            if by_content
            else self._moves_by_number(previous, source, track_edits)
        )
        diff = checkpoint(
            diff.filter(
                f"is_new OR IF(_place IS NULL, {self.deletions}, {track_edits})"
            )
        )
        if diff.isEmpty() and (snapshot.name in store or not track_edits):
            return None

        with_position = source.withColumnRenamed("row_seq", "_place")
        changed = checkpoint(
            join_lookup(with_position, diff, "_place", "inner", hot=NO_HOT_KEYS)
        )
        added, edited = (
            project(changed.filter(condition), *map(quoted, source.columns))
            for condition in ("is_new", "NOT is_new")
        )
        if not track_edits:
            return SourceChanges(added, state=state)
        if snapshot.name not in store:
            # Without a snapshot, source updates are indistinguishable from updates made by a job.
            initial_snapshot = union_all(
                added, edited, previous.join(edited, "row_seq", "left_anti")
            )
            return SourceChanges(
                added, notes=[snapshot.append(initial_snapshot)], state=state
            )
        fingerprints = ", ".join(
            f"{fingerprint([column])} AS {column}" for column in self._cells
        )
        removed = diff.filter("_place IS NULL").select("row_seq")
        snapshot_changes = [snapshot.upsert(union_all(added, edited), removed)]
        edited = edited.join(
            project(previous, "row_seq", _seen=f"struct({fingerprints})"), "row_seq"
        )
        return SourceChanges(added, edited, removed, snapshot_changes, state)

    @property
    def _cells(self) -> list[str]:
        return [name for name in self.table.columns if name != "row_seq"]

    def _moves_by_number(
        self, previous: DataFrame, source: DataFrame, compare_content: bool
    ) -> DataFrame:
        """Return the stored ``row_seq``, source position ``_place`` and ``is_new`` flag of each row that differs."""
        content = self.content if compare_content else "''"
        joined = project(source, "row_seq", now=content).join(
            project(previous, "row_seq", was=content), "row_seq", "full"
        )
        changed = joined.filter("NOT now <=> was")
        return project(
            changed,
            "row_seq",
            _place="IF(now IS NULL, NULL, row_seq)",
            is_new="was IS NULL",
        )

    def _moves_by_content(self, previous: DataFrame, source: DataFrame) -> DataFrame:
        """Like ``_moves_by_number``, but match by content because ``row_seq`` is not stable between exports."""
        changed = compare_snapshots(previous, source, self.content, self.key)
        if self.versions:
            latest = aggregate(
                previous, [f"{self.key} AS key"], latest="max(row_seq)"
            ).drop("key")
            changed = changed.join(latest, F.expr("before.row_seq = latest"), "left")
            changed = derive(
                changed, before="IF(latest IS NULL AND after IS NOT NULL, NULL, before)"
            )
        diff = checkpoint(
            project(
                changed,
                "before.row_seq",
                _place="after.row_seq",
                is_new="before IS NULL",
            )
        )
        last_seq = last_row_seq(previous.filter(f"row_seq <= {ADDED_ROW_SEQ_OFFSET}"))
        numbered, _ = add_row_numbers(
            diff.filter("is_new").drop("row_seq"), ["_place"], "row_seq", last_seq
        )
        return union_all(diff.filter("NOT is_new"), numbered)


_REGISTRY_SOURCE = IncrementalSource(
    schemas.SELLERS, "seller_id", edits="always", deletions=True
)
_CATALOG_SOURCE = IncrementalSource(schemas.VALUE_CATALOG, edits="always")


def get_last_added_row_seq(store: Store) -> int:
    """Return the ``row_seq`` high-water mark after which a load numbers its new rows."""
    return store.state.get("last_row_seq", ADDED_ROW_SEQ_OFFSET)


def sync_registry(store: Store, sources: Sources) -> DataFrame:
    """Apply source inserts, updates and deletes to the store's ``sellers`` table and return it."""

    def build_changes(source_changes: SourceChanges) -> list[Change]:
        stored = store.get("sellers")
        upserts = source_changes.merged(lambda _: stored)
        if stored is None:
            return [Replace("sellers", upserts)]
        affected = (
            upserts
            if source_changes.removed is None
            else union_all(upserts, source_changes.removed)
        )
        return [
            Replace(
                "sellers",
                union_all(
                    stored.join(affected.select("row_seq"), "row_seq", "left_anti"),
                    upserts,
                ),
            )
        ]

    _REGISTRY_SOURCE.take_in(store, sources, build_changes)
    return store.read("sellers")


def sync_catalog(store: Store, sources: Sources) -> DataFrame:
    """Append new and updated source values to their lists in the store's ``value_catalog`` and return it."""

    def build_changes(source_changes: SourceChanges) -> list[Change]:
        if (stored := store.get("value_catalog")) is None:
            return [Replace("value_catalog", source_changes.added)]
        values = source_changes.as_given.withColumnRenamed("row_seq", "_place")
        numbered, _ = add_row_numbers(
            values, ["_place"], "row_seq", last_row_seq(stored)
        )
        return [Replace("value_catalog", union_all(stored, numbered.drop("_place")))]

    _CATALOG_SOURCE.take_in(store, sources, build_changes)
    return store.read("value_catalog")


def refresh_sources(
    store: Store, sources: Sources, with_registry: bool = False
) -> Sources:
    """Sync the store's reference tables and return reopened sources that prefer the store's tables.

    ``with_registry`` makes the store maintain the seller registry from this call onward.
    """
    if with_registry or "sellers" in store:
        sync_registry(store, sources.replacing())
    if "value_catalog" in store:
        sync_catalog(store, sources.replacing())
    return sources.preferring(store)
