"""Seller and manager jobs between syncs: save and submit drafts, resolve conflicts, close leads, maintain lookups.

Each job first ingests the new rows of its source tables into the store. Tracking rows are then updated in place and
keep their ``row_seq``.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelmart import schemas
from funnelmart.functions.literals import literal, quoted
from funnelmart.operators import drafts, revisions, sellers, tracking
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.ordering import last_row_seq, add_row_numbers
from funnelmart.operators.skew import join_lookup
from funnelmart.plans import sync
from funnelmart.plans.intake import (
    ADDED_ROW_SEQ_OFFSET,
    refresh_sources,
    sync_catalog,
    sync_registry,
)
from funnelmart.session import checkpoint
from funnelmart.settings import Settings
from funnelmart.sources.store import Alias, Append, Change, Replace, Store
from funnelmart.sources.tables import Sources, empty_table

log = logging.getLogger(__name__)


def run_desk_cycle(sources: Sources, output: str, settings: Settings) -> DataFrame:
    """Reopen, resolve, submit, sync and close leads in the store at ``output``. Returns the lead status report.

    The store records each completed step of the ``settings.as_of`` run, so the same call resumes after an interruption.
    """
    store = sync.open_lead_store(sources, output)
    sync.ingest_submissions(store, sources)
    tables = refresh_sources(store, sources, with_registry=True)
    return _run_pass(
        store,
        "desk_steps",
        settings,
        lambda: reopen_leads(store, tables),
        lambda: resolve_conflicts(store, tables),
        lambda: submit_drafts(store, tables, settings),
        lambda: sync.sync_submissions(store, None, tables, settings),
        lambda: close_leads(store, tables, settings),
    )


def run_entry_pass(
    sources: Sources, output: str, settings: Settings, saves: DataFrame | None = None
) -> DataFrame:
    """Apply the sellers' new ``saves``, submit all drafts and sync them in the lead store at ``output``.

    The three steps share one tracking table, so a seller corrects a rejected lead by saving it again, and the next run
    reprocesses the same row. ``saves`` defaults to the ``submissions`` source; previously applied saves are skipped.
    The same call resumes after an interruption. Returns the lead status report, with each seller's ``last_sync`` and
    ``last_error``.
    """
    store = sync.open_lead_store(sources, output)
    saves = sources[schemas.SUBMISSIONS] if saves is None else saves
    tables = refresh_sources(store, sources, with_registry=True)
    status_report = _run_pass(
        store,
        "entry_steps",
        settings,
        lambda: apply_saves(
            store, tables, saves, empty_table(store.spark, schemas.LEAD_EVENTS)
        ),
        lambda: submit_drafts(store, tables, settings),
        lambda: sync.sync_submissions(store, None, tables, settings),
    )
    sync_status = project(
        sellers.get_current_registry(store.read("sellers")),
        "seller_id",
        "last_sync",
        "last_error",
    )
    return join_lookup(status_report, sync_status, "seller_id", spread_by="lead_id")


def apply_saves(
    store: Store,
    sources: Sources,
    saves: DataFrame | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Apply each new or updated save to its lead's tracking row exactly once, appending rejects to ``refused_saves``.

    ``saves`` and ``events`` default to the ``submissions`` and ``lead_events`` sources. Returns the tracking rows of
    the affected leads, with their ``edits`` and ``refused`` counts.
    """
    saves = sources[schemas.SUBMISSIONS] if saves is None else saves
    events = sources[schemas.LEAD_EVENTS] if events is None else events
    tables = _tables(store, sources)
    if not (incoming := sync.TRACKING_SOURCE.arrivals(store, saves)):
        return derive(store.read("submissions").limit(0), edits="0L", refused="0L")
    saves = incoming.as_given
    affected_ids = saves.select("lead_id").union(
        events.filter(drafts.IS_SWITCH).select("lead_id")
    )
    tracked = (
        sync.TRACKING.matching(store, affected_ids, "lead_id")
        if "submissions" in store
        else None
    )
    central = (
        sync.LEADS.matching(store, saves, "lead_id")
        if "leads" in store
        else tables[schemas.LEADS]
    )
    saved, rejected = drafts.apply_saves(
        saves, events, central, tables[schemas.SELLERS], tracked
    )
    saved = checkpoint(saved)
    store.commit(
        _build_tracking_upsert(saved, saves),
        Append("refused_saves", rejected),
        *incoming.notes,
        state=incoming.state,
    )
    if count := rejected.count():
        log.warning("%d saves were refused; see refused_saves", count)
    return saved


def submit_drafts(store: Store, sources: Sources, settings: Settings) -> DataFrame:
    """Submit every current DRAFT and ERROR row. Returns the updated rows."""
    submissions = sync.ingest_submissions(store, sources)
    tables = _tables(store, sources)
    lookups = (
        tables[table]
        for table in (schemas.LEADS, schemas.VALUE_CATALOG, schemas.SOURCE_ALIASES)
    )
    run_id = f"{settings.as_of.isoformat()}/{store.version}"
    submitted = checkpoint(
        tracking.submit_drafts(submissions, *lookups, settings, run_id)
    )
    store.commit(_build_tracking_upsert(submitted, submissions))
    return submitted


def resolve_conflicts(store: Store, sources: Sources) -> DataFrame:
    """Apply the managers' choices in the event log. Returns the resulting state of conflicts that have a central row.

    Conflicts without a central row cannot be resolved, and are written to ``orphan_conflicts``.
    """
    submissions = sync.ingest_submissions(store, sources)
    choices = tracking.get_latest_conflict_choices(sources[schemas.LEAD_EVENTS])
    conflicts = checkpoint(
        tracking.resolve_conflicts(
            submissions, _tables(store, sources)[schemas.LEADS], choices
        )
    )
    changes = [
        _build_tracking_upsert(conflicts.filter("choice IS NOT NULL"), submissions),
        Append("seller_history", tracking.build_resolution_history(conflicts)),
        Replace(
            "orphan_conflicts",
            project(
                conflicts.filter("NOT has_central"), "lead_id", "seller_id", "row_seq"
            ),
        ),
    ]
    if "error_queue" in store:
        open_errors = sync.ERROR_QUEUE.matching(store, conflicts, "lead_id").filter(
            "status = 'OPEN'"
        )
        resolved_errors = revisions.resolve_keep_central_errors(
            open_errors, conflicts
        ).filter("status != 'OPEN'")
        changes.append(sync.ERROR_QUEUE.upsert(resolved_errors))
    store.commit(*changes)
    _warn_if_not_empty(store, "orphan_conflicts", "conflicts have no central row")
    return conflicts.filter("has_central")


def close_leads(store: Store, sources: Sources, settings: Settings) -> DataFrame:
    """Process every current row that has ``close_action`` set. Returns the updated rows."""
    submissions = sync.ingest_submissions(store, sources)
    updated = checkpoint(tracking.close_leads(submissions, settings))
    store.commit(_build_tracking_upsert(updated, submissions))
    return updated


def reopen_leads(
    store: Store, sources: Sources, requests: DataFrame | None = None
) -> DataFrame:
    """Apply requests (``lead_id``, ``event_at``), by default the log's ``reopen`` events. Returns all current rows.

    Requests for untracked leads are written to ``orphan_reopens``.
    """
    submissions = sync.ingest_submissions(store, sources)
    if requests is None:
        requests = sources[schemas.LEAD_EVENTS].filter("event_type = 'reopen'")
    leads = checkpoint(tracking.reopen_leads(submissions, requests))
    orphans = requests.join(
        submissions.select("lead_id").distinct(), "lead_id", "left_anti"
    ).distinct()
    store.commit(
        _build_tracking_upsert(leads.filter("reopened"), submissions),
        Replace("orphan_reopens", orphans),
    )
    _warn_if_not_empty(
        store, "orphan_reopens", "requests to reopen name no tracked lead"
    )
    return leads


def extend_roster(store: Store, sources: Sources, settings: Settings) -> DataFrame:
    """Register as inactive every seller who appears on a lead but not in the registry. Returns the new sellers.

    A new name is often a spelling variant of an existing one, with the same slug. Its row is marked ``unconfirmed``
    so that it does not deactivate the existing seller.
    """
    registry = sync_registry(store, sources)
    unregistered = sellers.find_new_sellers(
        _tables(store, sources)[schemas.LEADS], registry, settings
    )
    new_sellers, _ = add_row_numbers(
        unregistered,
        ["name"],
        "row_seq",
        max(last_row_seq(registry), ADDED_ROW_SEQ_OFFSET),
    )
    new_rows = derive(new_sellers, active="upper(string(active))", unconfirmed="true")
    store.commit(Replace("sellers", union_all(registry, new_rows)))
    return new_sellers.drop("row_seq")


def rebuild_catalog(store: Store, sources: Sources, settings: Settings) -> DataFrame:
    """Rebuild, overwrite and return ``value_catalog``. The previous version is kept as ``value_catalog_backup``."""
    rebuilt = sellers.rebuild_catalog(
        sync_catalog(store, sources), _tables(store, sources)[schemas.LEADS], settings
    )
    store.commit(
        Alias("value_catalog_backup", "value_catalog"),
        Replace("value_catalog", rebuilt),
    )
    return store.read("value_catalog")


def _run_pass(
    store: Store, state_key: str, settings: Settings, *steps: Callable[[], object]
) -> DataFrame:
    """Execute this run's remaining steps. All steps are skipped if the run is older than the last recorded one."""
    current_run = settings.as_of.isoformat()
    last_run, completed_steps = store.state.get(state_key, (current_run, 0))
    if current_run != last_run:
        completed_steps = 0 if current_run > last_run else len(steps)
    for index in range(completed_steps, len(steps)):
        steps[index]()
        store.commit(state={state_key: (current_run, index + 1)})
    acknowledgements = store.read("acknowledgements").filter(
        f"synced_at = {literal(settings.as_of)}"
    )
    latest_actions = aggregate(
        acknowledgements, ["row_seq"], action="max_by(action, sync_no)"
    )
    return tracking.build_lead_status_report(
        store.read("submissions"), store.read("leads"), latest_actions
    )


def _tables(store: Store, sources: Sources) -> Sources:
    if "leads" in store:
        sync.ingest_leads(store, sources)
    return refresh_sources(store, sources)


def _build_tracking_upsert(rows: DataFrame, submissions: DataFrame) -> Change:
    return sync.TRACKING.upsert(project(rows, *map(quoted, submissions.columns)))


def _warn_if_not_empty(store: Store, table: str, message: str) -> None:
    if count := store.read(table).count():
        log.warning("%d %s; see %s", count, message, table)
