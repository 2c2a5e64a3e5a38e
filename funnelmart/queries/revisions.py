"""Queries that validate, sync and audit seller submissions."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelmart import schemas
from funnelmart.functions.literals import literal
from funnelmart.operators import (
    drafts,
    lead_status,
    revisions,
    sellers,
    tracking,
    validation,
)
from funnelmart.operators.frames import aggregate, project, union_all
from funnelmart.plans import desk, sync
from funnelmart.queries.defaults import SETTINGS, SYNC_SETTINGS, create_store
from funnelmart.session import checkpoint, new_scratch_path
from funnelmart.settings import Settings
from funnelmart.sources.store import Append, Replace
from funnelmart.sources.tables import Sources


def validate_submissions(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return every submission with all of its validation errors."""
    return project(
        _validate_submissions(Sources(spark, data_dir), settings),
        "row_seq",
        "ok",
        "errors",
        "phone",
        "source",
    )


def submission_problems(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return one row per validation error, with the invalid field and a message for the seller."""
    return project(
        _validate_submissions(Sources(spark, data_dir), settings),
        "row_seq",
        "lead_id",
        "seller_id",
        "inline(problems)",
    )


def same_day_duplicates(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return valid submissions that duplicate another lead's phone and date; those without a reason are blocked."""
    return sync.preview_duplicates(Sources(spark, data_dir), settings)


def detect_central_edits(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Flag central rows edited outside the sync, and list the fields that differ from the seller's copy."""
    sources = Sources(spark, data_dir)
    return tracking.detect_central_edits(
        sources[schemas.LEADS], sources[schemas.SUBMISSIONS]
    )


def revision_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Preview the sync action for each submitted revision: reject, append, conflict, ignore or update."""
    acks_df = revisions.build_acknowledgements(
        sync.preview_decisions(Sources(spark, data_dir), settings)
    )
    return project(
        acks_df, "row_seq", "lead_id", "action", "central_revision", "central_checksum"
    )


def sync_lead_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Sync the submissions into a new lead store, and return its central table with each row's origin."""
    sources = Sources(spark, data_dir)
    store = sync.open_lead_store(sources, new_scratch_path(spark, "leads"))
    sync.sync_submissions(store, sources[schemas.SUBMISSIONS], sources, settings)
    return project(
        store.read("leads"),
        "IF(origin_seq IS NULL, 'leads', 'submissions') AS origin",
        "coalesce(origin_seq, row_seq) AS origin_seq",
        *(name for name in schemas.LEADS.columns if name != "row_seq"),
    )


def sync_acknowledgements(
    spark: SparkSession, data_dir: str, settings: Settings = SYNC_SETTINGS
) -> DataFrame:
    """Sync into a new lead store, and return the post-sync state and sync action of every seller tracking row."""
    sources = Sources(spark, data_dir)
    store = sync.open_lead_store(sources, new_scratch_path(spark, "leads"))
    sync.ingest_submissions(store, sources)
    sync.sync_submissions(store, None, sources, settings)
    return project(
        store.read("submissions").join(
            project(store.read("acknowledgements"), "row_seq", "action"),
            "row_seq",
            "left",
        ),
        "row_seq",
        "lead_id",
        "seller_id",
        "action",
        "status",
        "error",
        "revision",
        "synced_revision",
        "base_checksum",
        "imported_at",
        *revisions.PREPARED_FIELDS,
    )


def lead_desk_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = SYNC_SETTINGS
) -> DataFrame:
    """Reopen, resolve, submit, sync and close in one pass; return each lead's initial status and final state."""
    sources = Sources(spark, data_dir)
    lead_states_df = desk.run_desk_cycle(
        sources, new_scratch_path(spark, "leads"), settings
    ).drop("error")
    before_df = aggregate(
        sources[schemas.SUBMISSIONS],
        ["lead_id"],
        status_before="max_by(status, row_seq)",
    )
    return project(
        lead_states_df.join(before_df, "lead_id"),
        "lead_id",
        "seller_id",
        "status_before",
        *lead_states_df.columns[2:],
    )


def save_submit_sync(
    spark: SparkSession, data_dir: str, settings: Settings = SYNC_SETTINGS
) -> DataFrame:
    """Run three save, submit and sync passes, and return every lead's state after each pass.

    The first two process saves made before the previous and current month began; the last runs at ``as_of`` on the rest.
    """
    sources = Sources(spark, data_dir)
    output_path = new_scratch_path(spark, "leads")
    pass_dfs = []
    month_start = datetime(settings.as_of.year, settings.as_of.month, 1)
    for pass_no, cutoff in enumerate(
        [(month_start - timedelta(1)).replace(day=1), month_start, None], 1
    ):
        saves_df = sources[schemas.SUBMISSIONS].filter(
            f"updated_at < {literal(cutoff)}" if cutoff else "true"
        )
        lead_states_df = desk.run_entry_pass(
            sources,
            output_path,
            replace(settings, as_of=cutoff or settings.as_of),
            saves_df,
        )
        columns = (
            "status",
            "revision",
            "error",
            "action",
            "central_checksum",
            "last_sync",
            "last_error",
        )
        pass_dfs.append(
            project(
                lead_states_df,
                f"{pass_no} AS pass_no",
                "lead_id",
                "seller_id",
                *columns,
            )
        )
    return union_all(*pass_dfs)


def revision_audit_log(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Write the audit log and seller history for an initial sync, and return the audit log."""
    decisions_df = checkpoint(
        sync.preview_decisions(Sources(spark, data_dir), settings)
    )
    store = create_store(spark, "audit")
    store.commit(
        Append("audit_log", revisions.audit_log(decisions_df)),
        Append("seller_history", revisions.seller_history(decisions_df)),
    )
    return project(
        store.read("audit_log"),
        "row_seq",
        "lead_id",
        "seller_id",
        "action",
        "revision",
        "changed_fields",
        "before_json",
        "after_json",
        "checksum_before",
        "checksum_after",
    )


def seller_history(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the outcome of each seller's submissions, including rejections and conflicts."""
    return revisions.seller_history(
        sync.preview_decisions(Sources(spark, data_dir), settings)
    )


def revision_error_queue(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Write and return the managers' queue of errors and conflicts, marking those that have been resolved."""
    sources = Sources(spark, data_dir)
    choices_df = tracking.get_latest_conflict_choices(sources[schemas.LEAD_EVENTS])
    resolutions_df = tracking.resolve_conflicts(
        sources[schemas.SUBMISSIONS], sources[schemas.LEADS], choices_df
    )
    outcomes_df = checkpoint(
        project(sync.preview_decisions(sources, settings), *revisions.OUTCOME_COLUMNS)
    )
    store = create_store(spark, "errors")
    store.commit(
        Replace(
            "error_queue",
            revisions.resolve_keep_central_errors(
                revisions.error_queue(outcomes_df), resolutions_df
            ),
        )
    )
    return project(
        store.read("error_queue"),
        "row_seq",
        "error",
        "lead_id",
        "seller_id",
        "status",
        "resolved_by",
    )


def seller_sync_status(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Summarise active status, sync failures and revision outcomes, per seller and in total."""
    sources = Sources(spark, data_dir)
    return sellers.summarise_seller_sync_status(
        sources[schemas.SELLERS], sync.preview_decisions(sources, settings)
    )


def apply_draft_edits(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Apply seller edits to each lead. New leads become drafts, origin fields are locked, and closed leads reject edits."""
    saved_df = desk.apply_saves(create_store(spark, "desk"), Sources(spark, data_dir))
    return project(
        saved_df, "lead_id", "status", "revision", "edits", "refused", *drafts.FIELDS
    )


def submit_drafts(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Submit the sellers' drafts, and return them with status READY or with their validation errors."""
    submitted_df = desk.submit_drafts(
        create_store(spark, "desk"), Sources(spark, data_dir), settings
    )
    return project(
        submitted_df,
        "lead_id",
        "seller_id",
        "status",
        "revision",
        "phone_raw",
        "source",
        "error AS errors",
        "batch_id",
    )


def resolve_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Apply the managers' choices to the conflicting leads, and return those leads."""
    return project(
        desk.resolve_conflicts(create_store(spark, "desk"), Sources(spark, data_dir)),
        "lead_id",
        "choice",
        "status",
        "revision",
        "synced_revision",
        "base_checksum",
        "changed_fields",
        *schemas.BUSINESS_FIELDS,
    )


def close_leads(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Close the imported leads flagged with ``close_action``, and return every flagged lead with its outcome."""
    outcomes_df = desk.close_leads(
        create_store(spark, "desk"), Sources(spark, data_dir), settings
    )
    return project(
        outcomes_df,
        "lead_id",
        "seller_id",
        "status",
        "error",
        "close_action",
        "updated_at",
    )


def reopen_leads(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Apply the managers' requests to reopen leads, and return every lead's current row."""
    return project(
        desk.reopen_leads(create_store(spark, "desk"), Sources(spark, data_dir)),
        "lead_id",
        "seller_id",
        "reopened",
        "status_before",
        "status",
        "error",
        "revision",
        "synced_revision",
        "base_checksum",
        "updated_at",
    )


def todays_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return each seller's leads that were created or updated today, or still require action."""
    return tracking.build_daily_worklist(
        Sources(spark, data_dir)[schemas.SUBMISSIONS], settings
    )


def replay_lead_status(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Replay the event log to rebuild each lead's workflow status and revision."""
    return lead_status.replay_lead_status(
        Sources(spark, data_dir)[schemas.LEAD_EVENTS]
    ).drop("last_event_at")


def seller_roster(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Register and return the sellers who appear on leads but are missing from the roster."""
    return desk.extend_roster(
        create_store(spark, "desk"), Sources(spark, data_dir), settings
    )


def rebuild_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Rebuild the catalog of allowed values, keeping a backup, and return it."""
    return desk.rebuild_catalog(
        create_store(spark, "desk"), Sources(spark, data_dir), settings
    ).drop("row_seq")


def _validate_submissions(sources: Sources, settings: Settings) -> DataFrame:
    input_dfs = (
        sources[table]
        for table in (
            schemas.SUBMISSIONS,
            schemas.VALUE_CATALOG,
            schemas.SOURCE_ALIASES,
        )
    )
    return validation.validate_submissions(*input_dfs, settings)
