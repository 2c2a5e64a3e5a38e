"""Seller-side sync operators. The submissions table keeps every version; a lead's current row is its latest."""

from pyspark.sql import DataFrame

from funnelmart.functions import images
from funnelmart.functions.literals import literal, quoted
from funnelmart.functions.text import is_blank, is_filled
from funnelmart.operators.duplicates import (
    get_central_dedup_keys,
    find_first_matches,
    reject_blocked,
)
from funnelmart.operators.frames import aggregate, derive, derive_once, project
from funnelmart.operators.revisions import IS_APPLIED, PREPARED_FIELDS
from funnelmart.operators.skew import deduplicate_by_row_seq
from funnelmart.operators.validation import validate_submissions
from funnelmart.schemas import BUSINESS_FIELDS
from funnelmart.session import checkpoint
from funnelmart.settings import Settings


def get_latest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the latest version of each lead."""
    return deduplicate_by_row_seq(submissions, "lead_id", "max")


def build_daily_worklist(submissions: DataFrame, settings: Settings) -> DataFrame:
    """Return the leads that were created or updated today, or are still pending."""
    modified_today = (
        f"{literal(settings.today)} IN (date(created_at), date(updated_at))"
    )
    return project(
        get_latest_submissions(submissions).filter(
            f"{modified_today} OR status IN ('DRAFT', 'READY', 'ERROR', 'CONFLICT')"
        ),
        "lead_id",
        "seller_id",
        "status",
        "error",
        "name",
        "phone_raw",
        "process_status",
        "appt_date_raw",
        "appt_time",
        "updated_at",
    )


def submit_drafts(
    submissions: DataFrame,
    leads: DataFrame,
    catalog: DataFrame,
    aliases: DataFrame,
    settings: Settings,
    run_id: str,
) -> DataFrame:
    """Validate the current DRAFT and ERROR rows, returning each as READY with the next revision or ERROR with reasons.

    Each seller's READY rows share a ``batch_id`` derived from ``run_id``, so it is deterministic across task retries.
    """
    drafts = get_latest_submissions(submissions).filter("status IN ('DRAFT', 'ERROR')")
    validated = checkpoint(
        validate_submissions(drafts, catalog, aliases, settings).drop("problems")
    )
    matches = find_first_matches(validated, central_seq=get_central_dedup_keys(leads))
    checked = reject_blocked(
        validated,
        matches.filter(f"central_seq IS NOT NULL AND {is_blank('duplicate_reason')}"),
    )
    ready_updates = {
        "revision": "greatest(coalesce(revision, 0), coalesce(synced_revision, 0)) + 1",
        "phone_raw": "coalesce(phone, phone_raw)",
        "batch_id": f"md5({literal(run_id)} || '/' || seller_id)",
        "submitted_at": literal(settings.as_of),
    }
    submitted = derive(
        checked,
        **{
            name: f"IF(errors = '', {value}, {name})"
            for name, value in ready_updates.items()
        },
        status="IF(errors = '', 'READY', 'ERROR')",
        error="errors",
        updated_at=literal(settings.as_of),
    )
    return project(submitted, *map(quoted, submissions.columns))


def apply_acknowledgements(
    submissions: DataFrame, acknowledgements: DataFrame
) -> DataFrame:
    """Return the rows acknowledged by a sync, with their new status and, if imported, their new base version.

    Applied rows also take the field values prepared by the sync, and ignored rows take the central revision.
    """
    acks = project(
        acknowledgements,
        "row_seq",
        answer=f"struct({', '.join(acknowledgements.columns)})",
    )
    is_imported = "answer.status = 'IMPORTED'"
    is_applied = f"answer.{IS_APPLIED}"
    return derive(
        submissions.filter("status = 'READY'").join(acks, "row_seq"),
        status="answer.status",
        error="answer.errors",
        revision="IF(answer.action = 'IGNORE', answer.central_revision, revision)",
        synced_revision=f"IF({is_imported}, answer.central_revision, synced_revision)",
        base_checksum=f"IF({is_imported}, answer.central_checksum, base_checksum)",
        imported_at=f"IF({is_applied}, answer.synced_at, imported_at)",
        **{
            name: f"IF({is_applied}, answer.{name}, {name})" for name in PREPARED_FIELDS
        },
    ).drop("answer")


def get_latest_conflict_choices(events: DataFrame) -> DataFrame:
    """Return each lead's latest conflict resolution ``choice`` in the event log, with its timestamp."""
    return aggregate(
        events.filter("event_type IN ('use_seller', 'keep_central')"),
        ["lead_id"],
        choice="max_by(event_type, struct(event_at, event_id))",
        chosen_at="max(event_at)",
    )


def resolve_conflicts(
    submissions: DataFrame, leads: DataFrame, choices: DataFrame
) -> DataFrame:
    """Apply managers' choices to the current CONFLICT rows, adding ``choice``, ``changed_fields`` and ``has_central``.

    ``use_seller`` resubmits the row with a revision above the central one, and ``keep_central`` adopts the central row.
    Choices older than the row's last update are ignored. Rows without a choice or a central row are left unchanged.
    """
    central = project(
        deduplicate_by_row_seq(leads, "lead_id", "max"),
        "lead_id",
        central=images.record_struct(),
        central_revision="coalesce(revision, 0)",
    )
    conflicts = get_latest_submissions(submissions).filter("status = 'CONFLICT'")
    joined = conflicts.join(central, "lead_id", "left").join(choices, "lead_id", "left")
    joined = derive_once(joined, "own", images.record_struct())
    compared = derive(
        derive_once(joined, "changed_fields", images.changed_fields("own", "central")),
        choice="IF(central IS NOT NULL AND chosen_at >= updated_at, choice, NULL)",
        has_central="central IS NOT NULL",
    )
    keep_central = "choice = 'keep_central'"
    use_seller = "choice = 'use_seller'"
    next_revision = "greatest(coalesce(revision, 0), central_revision + 1)"
    resolved = derive(
        compared,
        status=f"CASE WHEN {use_seller} THEN 'READY' WHEN {keep_central} THEN 'IMPORTED' ELSE status END",
        revision=f"CASE WHEN {use_seller} THEN {next_revision} WHEN {keep_central} THEN central_revision ELSE revision END",
        synced_revision=f"IF({keep_central}, central_revision, synced_revision)",
        base_checksum="IF(choice IS NULL, base_checksum, md5(to_json(central)))",
        error="IF(choice IS NULL, error, '')",
        **{
            field: f"IF({keep_central}, central.{field}, {field})"
            for field in BUSINESS_FIELDS
        },
    )
    return resolved.drop("own", "central", "central_revision")


def build_resolution_history(resolutions: DataFrame) -> DataFrame:
    """Convert the choices applied by :func:`resolve_conflicts` into seller history rows."""
    return project(
        resolutions.filter("choice IS NOT NULL"),
        "seller_id",
        "lead_id",
        "row_seq",
        "revision",
        "batch_id",
        "'RESOLVE_' || upper(choice) AS action",
        "changed_fields",
        "status",
        "chosen_at AS happened_at",
    )


def close_leads(submissions: DataFrame, settings: Settings) -> DataFrame:
    """Process the current rows that have ``close_action`` set, and return them with the flag cleared.

    Only an IMPORTED lead can be closed; otherwise edits that were never synced to the central table would be hidden.
    """
    can_close = "status = 'IMPORTED'"
    return derive(
        get_latest_submissions(submissions).filter("close_action"),
        status=f"IF({can_close}, 'CLOSED', status)",
        error="IF(status IN ('IMPORTED', 'CLOSED'), '', 'CLOSE_BEFORE_IMPORT')",
        updated_at=f"IF({can_close}, {literal(settings.as_of)}, updated_at)",
        close_action="false",
    )


def reopen_leads(submissions: DataFrame, requests: DataFrame) -> DataFrame:
    """Set the requested leads to IMPORTED, and return all current rows with ``status_before`` and ``reopened``.

    ``requests`` has ``lead_id`` and ``event_at``. Requests older than the row's last update are ignored.
    """
    latest_requests = aggregate(requests, ["lead_id"], requested_at="max(event_at)")
    should_reopen = "requested_at >= updated_at"
    return derive(
        get_latest_submissions(submissions).join(latest_requests, "lead_id", "left"),
        reopened=f"coalesce({should_reopen}, false)",
        status_before="status",
        status=f"IF({should_reopen}, 'IMPORTED', status)",
        error=f"IF({should_reopen}, '', error)",
        updated_at=f"IF({should_reopen}, requested_at, updated_at)",
    ).drop("requested_at")


def build_lead_status_report(
    submissions: DataFrame, leads: DataFrame, acknowledgements: DataFrame
) -> DataFrame:
    """Join each lead's current row to its central row and to the ``action`` from the sync acknowledgements."""
    central = project(
        deduplicate_by_row_seq(leads, "lead_id", "max"),
        "lead_id",
        central_revision="coalesce(revision, 0)",
        central_checksum=images.checksum(),
    )
    current = get_latest_submissions(submissions).join(
        project(acknowledgements, "row_seq", "action"), "row_seq", "left"
    )
    return project(
        current.join(central, "lead_id", "left"),
        "lead_id",
        "seller_id",
        "action",
        "status",
        "revision",
        "synced_revision",
        "base_checksum",
        "central_revision",
        "central_checksum",
        in_step=f"{images.checksum()} <=> central_checksum",
        error="error",
    )


def detect_central_edits(leads: DataFrame, submissions: DataFrame) -> DataFrame:
    """Flag central rows that were edited after the seller's first version, and list the fields that differ."""
    central = project(
        deduplicate_by_row_seq(leads, "lead_id", "max"),
        "lead_id",
        central=images.record_struct(),
    )
    first_versions = project(
        deduplicate_by_row_seq(submissions, "lead_id", "min"),
        "lead_id",
        "base_checksum",
        own=images.record_struct(),
    )
    return project(
        central.join(first_versions, "lead_id"),
        "lead_id",
        central_checksum="md5(to_json(central))",
        edited=f"{is_filled('base_checksum')} AND base_checksum != central_checksum",
        changed_fields=images.changed_fields("own", "central"),
    )
