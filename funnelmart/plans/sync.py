"""Sync seller submissions and manager edits into the central lead table.

The store holds ``leads``, the ``acknowledgements`` returned to sellers, the ``audit_log``, the ``seller_history``,
the managers' ``error_queue`` and the ``sellers`` registry. All of them are updated in a single commit, along with
``central_claims``, the deduplication index of central rows by phone and date.
"""

from pyspark.sql import DataFrame

from funnelmart import schemas
from funnelmart.functions.literals import literal, quoted
from funnelmart.functions.text import is_filled
from funnelmart.operators import duplicates, revisions, sellers, tracking
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.skew import (
    deduplicate_by_row_seq,
    get_first_row_per_key,
    semi_join,
)
from funnelmart.operators.snapshots import fingerprint
from funnelmart.plans.intake import (
    SourceChanges,
    IncrementalSource,
    refresh_sources,
    get_last_added_row_seq,
)
from funnelmart.session import checkpoint, run_concurrently
from funnelmart.settings import Settings
from funnelmart.sources.keyed_tables import (
    KeyedTable,
    Partitioning,
    partition_by_row_seq,
    partition_by_month,
)
from funnelmart.sources.store import Alias, Append, Change, Replace, Store
from funnelmart.sources.tables import Sources, is_numbered_by_position

LEADS = KeyedTable("leads", ["row_seq"], partition_by_row_seq())
TRACKING = KeyedTable("submissions", ["row_seq"], partition_by_row_seq())
ACKNOWLEDGEMENTS = KeyedTable(
    "acknowledgements", ["row_seq", "sync_no"], partition_by_row_seq()
)
ERROR_QUEUE = KeyedTable(
    "error_queue", ["item_id", "synced_at"], partition_by_month("synced_at")
)
# The content of each feed row at the time it was processed. Used when the store has no tracking table.
_DECIDED_ROWS = KeyedTable(
    "decided_rows", ["row_seq", "_content"], partition_by_row_seq()
)
_CLAIMS, _STARTING_CLAIMS, _SUBMITTED_CLAIMS = (
    KeyedTable(
        f"{kind}_claims",
        ["slot", "row_seq"],
        Partitioning("slot", duplicates.DEDUP_KEY_MONTH),
    )
    for kind in ("central", "starting", "submitted")
)

_LEAD_ID = "nullif(lead_id, '')"
# Manually entered rows have no ID, so they are identified by a fingerprint of date, name and phone.
_CHAT_FINGERPRINT = f"IF({is_filled('name')} OR {is_filled('phone_raw')}, {fingerprint(['date_raw', 'name', 'phone_raw'])}, NULL)"
_LEAD_SOURCE = IncrementalSource(
    schemas.LEADS, f"coalesce({_LEAD_ID}, {_CHAT_FINGERPRINT})", edits="in_exports"
)
TRACKING_SOURCE = IncrementalSource(
    schemas.SUBMISSIONS, _LEAD_ID, edits="always", versions=True
)


def open_lead_store(sources: Sources, output: str) -> Store:
    """Open the lead store at ``output`` and update it with :func:`ingest_leads`."""
    store = Store(sources.spark, output)
    ingest_leads(store, sources)
    return store


def ingest_leads(store: Store, sources: Sources) -> None:
    """Insert new rows from the ``leads`` source into the central table. Stored rows are never deleted.

    For an export without ``row_seq``, cells corrected since the last export are also updated. A store that mirrors
    a sheet is skipped, since it is loaded only from that sheet.
    """

    def build_changes(source_changes: SourceChanges) -> list[Change]:
        replaced = (
            None
            if source_changes.edited is None
            else checkpoint(LEADS.matching(store, source_changes.edited))
        )
        return lead_changes(source_changes.merged(lambda _: replaced), replaced)

    if "sheet_loads" not in store:
        _LEAD_SOURCE.take_in(store, sources, build_changes)


def lead_changes(rows: DataFrame, replaced: DataFrame | None = None) -> list[Change]:
    """Build the changes that upsert central rows and update the (phone, date) deduplication index.

    The keys of the ``replaced`` rows are removed from the index. A replaced row whose ``row_seq`` is not among the
    new rows is deleted.
    """
    rows = derive(
        rows,
        **{
            name: "bigint(NULL)"
            for name in schemas.STORE_METADATA_COLUMNS
            if name not in rows.columns
        },
    )
    if replaced is None:
        return [
            LEADS.append(rows, rereadable=True),
            _CLAIMS.append(duplicates.get_central_dedup_keys(rows)),
        ]
    rows = checkpoint(rows)
    new_keys = duplicates.get_central_dedup_keys(rows)
    old_keys = duplicates.get_central_dedup_keys(replaced)
    return [
        LEADS.upsert(rows, replaced),
        _CLAIMS.upsert(new_keys.exceptAll(old_keys), old_keys.exceptAll(new_keys)),
    ]


def edit_leads(store: Store, edits: DataFrame, batch_name: str) -> bool:
    """Apply a manager's cell edits (``row_seq``, ``field``, ``value``) to the central table.

    An edit changes the row's checksum but not its revision, so a seller's stale version then causes a conflict.
    Returns ``False`` without changing anything if ``batch_name`` has already been applied.
    """
    applied_batches = store.state.get("applied_edits", [])
    if batch_name in applied_batches:
        return False
    before = checkpoint(LEADS.matching(store, edits))
    after = revisions.apply_cell_edits(before, edits)
    store.commit(
        *lead_changes(after, before),
        state={"applied_edits": [*applied_batches, batch_name]},
    )
    return True


def ingest_submissions(store: Store, feed: DataFrame | Sources) -> DataFrame:
    """Upsert new and changed feed rows into the store's ``submissions`` table and return that table.

    The lead desk steps update this table in place. A row corrected by its seller takes the corrected values and the
    feed's status, so it is submitted or processed again. Closed leads are the exception and stay closed.
    """

    def build_changes(source_changes: SourceChanges) -> list[Change]:
        status = "IF(_stored.status = 'CLOSED', 'CLOSED', status)"
        rows = source_changes.merged(
            lambda edited: TRACKING.matching(store, edited), status=status
        )
        if _DECIDED_ROWS.name in store:
            latest_acks = get_first_row_per_key(
                ACKNOWLEDGEMENTS.matching(store, source_changes.added),
                ["row_seq"],
                "-sync_no",
            )
            acknowledged = tracking.apply_acknowledgements(
                _join_decided_rows(store, source_changes.added, "left_semi"),
                latest_acks,
            )
            rows = union_all(
                rows.join(acknowledged.select("row_seq"), "row_seq", "left_anti"),
                acknowledged,
            )
        return [TRACKING.upsert(rows)]

    TRACKING_SOURCE.take_in(store, feed, build_changes)
    return store.read(TRACKING.name)


def sync_submissions(
    store: Store,
    feed: DataFrame | None,
    sources: Sources,
    settings: Settings,
    *,
    continuing: bool = False,
    unreadable: DataFrame | None = None,
) -> None:
    """Process and apply only new or corrected feed rows, so a rerun applies nothing twice.

    ``sources`` supplies the seller registry, the catalog and the source aliases. If the store tracks submissions, the
    feed (which may be ``None``) is merged into the tracking table, and all READY rows there are synced and updated
    with the outcome. An export without ``row_seq`` is always tracked.

    Every sync, even an empty one, sets each active seller's ``last_sync`` to the sync time and clears their
    ``last_error``. Sellers whose ``seller_id`` is in ``unreadable`` instead get an error, recorded in both the
    registry and the error queue.

    Duplicates are checked against the current central table. Calls with ``continuing`` are treated as batches of a
    single sync: they are checked against the table as of the first call, and against each other's submissions.
    """
    if feed is not None and (TRACKING.name in store or is_numbered_by_position(feed)):
        ingest_submissions(store, feed)
    if feed is None or TRACKING.name in store:
        feed = store.read(TRACKING.name)
    elif _DECIDED_ROWS.name in store:
        feed = _join_decided_rows(store, feed, "left_anti")
    tables = refresh_sources(store, sources, with_registry=True)
    prepared = prepare_sync_batch(feed, tables, settings)
    transaction = _SyncTransaction(store, settings)
    if ACKNOWLEDGEMENTS.name not in store or not prepared.isEmpty():
        transaction.decide(feed, prepared, continuing)
    transaction.stamp(tables[schemas.SELLERS], unreadable)
    transaction.commit()


def read_decision_log(store: Store) -> DataFrame:
    """Return every stored decision with its sync time, target central row and error resolution time."""
    join_keys = ["row_seq", "sync_no"]
    targets = project(
        store.read("audit_log"), *join_keys, "target_origin", "target_seq"
    )
    resolutions = aggregate(
        store.read(ERROR_QUEUE.name), join_keys, resolved_at="max(resolved_at)"
    )
    return project(
        store.read(ACKNOWLEDGEMENTS.name)
        .join(targets, join_keys, "left")
        .join(resolutions, join_keys, "left"),
        "row_seq",
        "lead_id",
        "action",
        "central_revision",
        "central_checksum",
        "synced_at",
        "target_origin",
        "target_seq",
        "resolved_at",
    )


def prepare_sync_batch(
    submissions: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Return the submissions eligible for a sync, validated against the seller registry, catalog and aliases.

    Non-streaming results are checkpointed, since both the duplicate check and the decision step read them.
    """
    lookup_tables = (
        sources[table]
        for table in (schemas.SELLERS, schemas.VALUE_CATALOG, schemas.SOURCE_ALIASES)
    )
    prepared = revisions.prepare_submissions(submissions, *lookup_tables, settings)
    return prepared if prepared.isStreaming else checkpoint(prepared)


def preview_duplicates(sources: Sources, settings: Settings) -> DataFrame:
    """Return the same-day duplicates that an initial sync of the source submissions would find."""
    prepared = prepare_sync_batch(sources[schemas.SUBMISSIONS], sources, settings)
    return duplicates.find_duplicates(
        prepared, duplicates.get_central_dedup_keys(sources[schemas.LEADS])
    )


def preview_decisions(sources: Sources, settings: Settings) -> DataFrame:
    """Return the decisions that an initial sync of the source submissions would make, without applying them."""
    leads = sources[schemas.LEADS]
    prepared = prepare_sync_batch(sources[schemas.SUBMISSIONS], sources, settings)
    screened = _reject_duplicates(prepared, duplicates.get_central_dedup_keys(leads))
    return revisions.decide_revisions(
        screened, _get_latest_central_rows(semi_join(leads, prepared, "lead_id"))
    )


class _SyncTransaction:
    """Accumulates the changes of one sync and writes them in a single commit."""

    def __init__(self, store: Store, settings: Settings):
        self.store = store
        self.settings = settings
        self.changes: list[Change] = []
        self.queue_items: list[DataFrame] = []
        self.last_row_seq = get_last_added_row_seq(store)

    def decide(self, feed: DataFrame, prepared: DataFrame, continuing: bool) -> None:
        store = self.store
        (screened, dedup_state_changes), central = run_concurrently(
            store.spark,
            [
                lambda: _screen_duplicates(store, prepared, continuing),
                lambda: _get_latest_central_rows(
                    LEADS.matching(store, prepared, "lead_id")
                ),
            ],
        )
        decisions = checkpoint(revisions.decide_revisions(screened, central))
        targets, appended_count = revisions.build_target_rows(
            decisions, central, self.last_row_seq
        )
        self.last_row_seq += appended_count
        acks = self._stamped(revisions.build_acknowledgements(decisions))
        replaced = semi_join(central, decisions.filter(revisions.IS_APPLIED), "lead_id")
        self.changes += [
            *dedup_state_changes,
            *lead_changes(
                revisions.build_central_upserts(decisions, targets), replaced
            ),
            self._answer(feed, acks),
            ACKNOWLEDGEMENTS.append(acks),
            Append(
                "audit_log",
                self._stamped(
                    revisions.with_targets(revisions.audit_log(decisions), targets)
                ),
            ),
            Append("seller_history", revisions.seller_history(decisions)),
        ]
        errors = derive(
            self._stamped(revisions.error_queue(decisions)),
            item_id="concat_ws('/', sync_no, row_seq, error)",
            resolved_at="IF(status = 'OPEN', NULL, synced_at)",
        )
        self.queue_items.append(errors)
        if ERROR_QUEUE.name in store:
            prior_errors = ERROR_QUEUE.matching(store, decisions, "lead_id")
            self.queue_items.append(revisions.resolve_prior_errors(prior_errors, acks))

    def stamp(self, registry: DataFrame, unreadable: DataFrame | None) -> None:
        """Record each seller's sync status in the registry. Errors for unreadable sheets stay open until they sync."""
        updated_registry = sellers.update_registry_sync_status(
            registry, self.settings, unreadable
        )
        self.changes.append(Replace("sellers", updated_registry))
        if unreadable is None:
            return
        active_sellers = self._stamped(
            sellers.get_current_registry(updated_registry).filter("active")
        )
        failures = project(
            active_sellers.filter("last_error IS NOT NULL"),
            "seller_id",
            "synced_at",
            "sync_no",
            item_id="concat_ws('/', synced_at, seller_id)",
            error="last_error",
            status="'OPEN'",
        )
        self.queue_items.append(failures)
        if ERROR_QUEUE.name in self.store:
            prior_errors = self.store.read(ERROR_QUEUE.name).filter(
                f"error = '{sellers.SHEET_FAILED}' AND status = 'OPEN'"
            )
            resolved = semi_join(
                prior_errors, active_sellers.filter("last_error IS NULL"), "seller_id"
            )
            self.queue_items.append(
                derive(
                    resolved,
                    status="'RESOLVED'",
                    resolved_at=literal(self.settings.as_of),
                )
            )

    def commit(self) -> None:
        queue_changes = (
            [ERROR_QUEUE.upsert(union_all(*self.queue_items))]
            if self.queue_items
            else []
        )
        self.store.commit(
            *self.changes, *queue_changes, state={"last_row_seq": self.last_row_seq}
        )

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return derive(
            rows,
            synced_at=literal(self.settings.as_of),
            sync_no=str(self.store.version),
        )

    def _answer(self, feed: DataFrame, acks: DataFrame) -> Change:
        """Build the change that marks acknowledged rows as processed, so later syncs skip them."""
        if TRACKING.name in self.store:
            return TRACKING.upsert(tracking.apply_acknowledgements(feed, acks))
        contents = project(feed, "row_seq", _content=TRACKING_SOURCE.content)
        return _DECIDED_ROWS.append(
            contents.join(acks.select("row_seq").distinct(), "row_seq")
        )


def _get_latest_central_rows(leads: DataFrame) -> DataFrame:
    return checkpoint(deduplicate_by_row_seq(leads, "lead_id", "max"))


def _join_decided_rows(store: Store, feed: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join the feed with the rows already processed, matching on ``row_seq`` and current content."""
    with_content = derive(feed, _content=TRACKING_SOURCE.content)
    return project(
        with_content.join(
            _DECIDED_ROWS.matching(store, feed), list(_DECIDED_ROWS.key), how
        ),
        *map(quoted, feed.columns),
    )


def _screen_duplicates(
    store: Store, prepared: DataFrame, continuing: bool
) -> tuple[DataFrame, list[Change]]:
    submitted_keys = duplicates.get_submitted_dedup_keys(prepared)
    if continuing and _STARTING_CLAIMS.name in store:
        existing_keys = [
            table.matching(store, submitted_keys)
            for table in (_STARTING_CLAIMS, _SUBMITTED_CLAIMS)
        ]
        return _reject_duplicates(prepared, *existing_keys), [
            _SUBMITTED_CLAIMS.append(submitted_keys)
        ]
    dedup_state_changes = [
        Alias(_STARTING_CLAIMS.name, _CLAIMS.name),
        _SUBMITTED_CLAIMS.append(submitted_keys),
    ]
    return _reject_duplicates(prepared, _CLAIMS.matching(store, submitted_keys)), (
        dedup_state_changes if continuing else []
    )


def _reject_duplicates(prepared: DataFrame, *dedup_keys: DataFrame) -> DataFrame:
    return duplicates.reject_blocked(
        prepared, duplicates.find_duplicates(prepared, *dedup_keys).filter("blocked")
    )
