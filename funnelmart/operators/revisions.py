"""Merge sellers' revisions into the central lead table.

A submission carries a revision number and the checksum of the central row that the seller last saw. The number
makes resubmission idempotent; the checksum keeps a seller from silently overwriting a manager's edit.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelmart.functions import images
from funnelmart.functions.literals import one_of, quoted
from funnelmart.functions.text import is_filled
from funnelmart.operators import revision_steps
from funnelmart.operators.frames import (
    aggregate,
    derive,
    derive_once,
    project,
    union_all,
)
from funnelmart.operators.ordering import add_row_numbers
from funnelmart.operators.sellers import get_current_registry
from funnelmart.operators.skew import detect_hot_keys, join_lookup, split_into_chunks
from funnelmart.operators.validation import (
    parse_error,
    split_errors,
    validate_submissions,
)
from funnelmart.schemas import BUSINESS_FIELDS
from funnelmart.session import checkpoint
from funnelmart.settings import Settings

cloudpickle.register_pickle_by_value(revision_steps)

IS_APPLIED = f"action IN {revision_steps.APPLIED_ACTIONS}"
OUTCOME_COLUMNS = ("row_seq", "lead_id", "seller_id", "errors")
_VERSION_STRUCT = (
    "struct(row_seq, coalesce(revision, 0) AS revision, md5(image) AS checksum, image)"
)
# Fields that prepare_submissions may overwrite.
PREPARED_FIELDS = ("seller", "source", "phone_raw")
_TRACKING_STATUS = "CASE action WHEN 'REJECT' THEN 'ERROR' WHEN 'CONFLICT' THEN 'CONFLICT' ELSE 'IMPORTED' END"


def prepare_submissions(
    submissions: DataFrame,
    sellers: DataFrame,
    catalog: DataFrame,
    aliases: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Validate the READY submissions of active sellers and add each one's proposed central row ``image``.

    The seller's name comes from the registry, so a seller cannot assign a lead to someone else. ``submissions`` may
    be a streaming DataFrame.
    """
    active_sellers = project(
        get_current_registry(sellers).filter("active"), "seller_id", seller="name"
    )
    ready = join_lookup(
        submissions.filter("status = 'READY'").drop("seller"),
        active_sellers,
        "seller_id",
        "inner",
    )
    return project(
        derive(
            validate_submissions(ready, catalog, aliases, settings),
            phone_raw="coalesce(phone, phone_raw)",
        ),
        "row_seq",
        "lead_id",
        "seller_id",
        "revision",
        "errors",
        "phone",
        "lead_date",
        "duplicate_reason",
        *PREPARED_FIELDS,
        batch_id="coalesce(batch_id, '')",
        submitted_at="coalesce(submitted_at, updated_at)",
        base_checksum=f"IF({is_filled('base_checksum')}, base_checksum, NULL)",
        image=images.row_image(),
    )


def decide_revisions(submissions: DataFrame, central: DataFrame) -> DataFrame:
    """Evaluate prepared, duplicate-checked submissions against their leads' ``central`` rows in ``row_seq`` order.

    Each row gets an ``action`` (REJECT, APPEND, CONFLICT, IGNORE or UPDATE), its ``errors``, its own ``version``,
    and the lead's central version ``before`` and ``after`` it. A version is ``(row_seq, revision, checksum, image)``.

    Only determining which rows apply is sequential, and it needs just their revisions and checksums. A hot key (a
    lead with very many submissions) is split into chunks, which are replayed in parallel once their starting
    versions have been resolved.
    """
    versioned = project(
        submissions,
        "lead_id",
        "row_seq",
        "seller_id",
        "batch_id",
        "submitted_at",
        "duplicate_reason",
        "base_checksum",
        "errors",
        *PREPARED_FIELDS,
        version=_VERSION_STRUCT,
    )
    start_versions = project(
        derive(central, image=images.row_image()),
        "lead_id",
        piece="0",
        version=_VERSION_STRUCT,
    )
    hot_keys = detect_hot_keys(submissions, "lead_id")
    versioned = split_into_chunks(versioned, "lead_id", ["row_seq"], hot_keys)
    if hot_keys:
        start_versions = union_all(
            start_versions,
            checkpoint(
                _resolve_chunk_start_versions(
                    versioned.filter("piece > 0"), start_versions
                )
            ),
        )

    # Starting versions have a null row_seq, so they sort first within their chunk.
    steps = project(
        union_all(versioned.filter("errors = ''"), start_versions),
        "lead_id",
        "piece",
        "row_seq",
        "base_checksum",
        "version.revision",
        "version.checksum",
    )
    applied = _find_applied_rows(steps.filter("piece = 0"))
    if hot_keys:
        chunks = steps.filter("piece > 0").repartition("lead_id", "piece")
        sorted_chunks = chunks.sortWithinPartitions("lead_id", "piece", "row_seq")
        applied = union_all(
            applied,
            sorted_chunks.mapInArrow(revision_steps.applied_rows, "row_seq bigint"),
        )
    flagged = versioned.join(
        derive(applied.dropna(), applies="true"), "row_seq", "left"
    )
    preceding_window = "PARTITION BY lead_id, piece ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_prior_version = derive(
        union_all(flagged, derive(start_versions, applies="true")),
        before=f"last(IF(applies, version, NULL), true) OVER ({preceding_window})",
    )
    decisions = derive(
        with_prior_version.filter("row_seq IS NOT NULL"),
        action="""CASE
            WHEN errors != '' THEN 'REJECT'
            WHEN before IS NULL THEN 'APPEND'
            WHEN applies THEN 'UPDATE'
            WHEN base_checksum != before.checksum THEN 'CONFLICT'
            ELSE 'IGNORE'
        END""",
        after="IF(applies, version, before)",
    )
    return derive(decisions, errors="IF(action = 'CONFLICT', action, errors)").drop(
        "piece", "base_checksum", "applies"
    )


def _find_applied_rows(steps: DataFrame) -> DataFrame:
    """Fold over each lead's steps and return the ``row_seq`` of those that become its central version."""
    should_apply = "held.checksum IS NULL OR step.revision > held.revision AND coalesce(step.base = held.checksum, true)"
    fold_expr = f"""aggregate(
        sort_array(collect_list(struct(row_seq, revision, checksum, base_checksum AS base))),
        struct(0 AS revision, string(NULL) AS checksum, CAST(array() AS array<bigint>) AS applied),
        (held, step) -> IF(
            {should_apply}, struct(step.revision, step.checksum, array_append(held.applied, step.row_seq) AS applied), held)
    )"""
    return project(
        aggregate(steps, ["lead_id"], final=fold_expr), row_seq="explode(final.applied)"
    )


def _resolve_chunk_start_versions(chunks: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the central version at the start of each chunk of the hot-key leads.

    Every chunk is summarised as transitions from a starting version to a final one. Transitions that are unreachable
    from earlier chunks are pruned, and the few that remain are applied in chunk order.
    """
    valid = project(
        chunks.filter("errors = ''"), "lead_id", "piece", "base_checksum", "version.*"
    ).drop("image")
    chunk_transitions = valid.groupBy("lead_id", "piece").applyInArrow(
        revision_steps.find_shortcuts,
        from_arrow_schema(revision_steps.VERSION_TRANSITION_SCHEMA),
    )
    chunk_markers = chunks.select("lead_id", "piece").distinct()
    stored = stored.join(chunk_markers, "lead_id", "left_semi")
    initial_transitions = project(
        stored,
        "lead_id",
        "piece",
        run="0",
        is_first="true",
        exit_revision="version.revision",
        exit_checksum="version.checksum",
    )
    transitions = checkpoint(union_all(chunk_transitions, initial_transitions))

    # A chunk can only start from the stored version or the final version of an earlier chunk.
    exit_stats = aggregate(
        transitions,
        ["exit_checksum || lead_id AS base"],
        lowest="min(exit_revision)",
        highest="max(exit_revision)",
        since="min(piece)",
    )
    is_reachable = (
        "since < piece AND lowest < revision AND coalesce(floor <= highest, true)"
    )
    joined = join_lookup(
        derive(transitions, base="base_checksum || lead_id"),
        exit_stats,
        "base",
        spread_by="exit_seq",
    )
    reachable = joined.filter(f"is_first OR base_checksum IS NULL OR ({is_reachable})")
    partitioned = union_all(
        project(reachable, *transitions.columns), chunk_markers
    ).repartition("lead_id")
    chunk_starts = partitioned.sortWithinPartitions(
        "lead_id", "piece", "run"
    ).mapInArrow(
        revision_steps.follow_shortcuts,
        from_arrow_schema(revision_steps.CHUNK_START_SCHEMA),
    )
    versions = union_all(
        project(chunks, "version", of_lead="lead_id", seq="row_seq"),
        project(stored, "version", of_lead="lead_id"),
    )
    start_versions = chunk_starts.join(
        versions, F.expr("lead_id = of_lead AND held_seq <=> seq")
    )
    return project(start_versions, "lead_id", "piece", "version")


def build_acknowledgements(decisions: DataFrame) -> DataFrame:
    """Build seller acknowledgements: the action, the row's new status, and the central version to base edits on."""
    return project(
        decisions,
        "row_seq",
        "lead_id",
        "seller_id",
        "action",
        "errors",
        *PREPARED_FIELDS,
        status=_TRACKING_STATUS,
        central_revision="after.revision",
        central_checksum="after.checksum",
    )


def summarise_lead_outcomes(acknowledgements: DataFrame) -> DataFrame:
    """Aggregate :func:`build_acknowledgements` per lead: final revision and checksum, last action and action counts."""
    return aggregate(
        acknowledgements,
        ["lead_id"],
        revision="max(central_revision)",
        checksum="max_by(central_checksum, struct(central_revision, row_seq))",
        last_action="max_by(action, row_seq)",
        applied=f"count_if({IS_APPLIED})",
        ignored="count_if(action = 'IGNORE')",
        conflicts="count_if(action = 'CONFLICT')",
        rejected="count_if(action = 'REJECT')",
    )


def build_target_rows(
    decisions: DataFrame, central: DataFrame, last_row_seq: int
) -> tuple[DataFrame, int]:
    """Return the ``central`` rows plus an empty row for each new lead, and the number of new leads.

    New leads are numbered after ``last_row_seq`` in the order of their first submission (``appended_seq``).
    """
    new_leads = project(
        decisions.filter("action = 'APPEND'"), "lead_id", appended_seq="row_seq"
    )
    appended, count = add_row_numbers(
        new_leads, ["appended_seq"], "row_seq", last_row_seq
    )
    return union_all(central, appended), count


def build_central_upserts(decisions: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the rows of :func:`build_target_rows` to upsert, with their new values.

    A row keeps its position and any columns that the sync does not write. ``origin_seq`` identifies the submission
    that the values came from.
    """
    payload = "struct(row_seq AS origin_seq, version.revision, version.image, batch_id, submitted_at, seller_id)"
    latest = aggregate(
        decisions.filter(IS_APPLIED), ["lead_id"], latest=f"max_by({payload}, row_seq)"
    )
    upserts = derive_once(
        project(latest, "lead_id", "latest.*"),
        "fields",
        images.record_from_image("image"),
    )
    upserts = project(upserts, "*", "fields.*").drop("image", "fields")
    passthrough_cols = (
        quoted(name) for name in targets.columns if name not in upserts.columns
    )
    return upserts.join(project(targets, "lead_id", *passthrough_cols), "lead_id")


def with_targets(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each log entry's ``target_row`` in the central table, and that row's lineage (source table and row)."""
    target_lookup = project(
        targets,
        "lead_id",
        target_row="row_seq",
        target_origin="IF(appended_seq IS NULL, 'leads', 'submissions')",
        target_seq="coalesce(appended_seq, row_seq)",
    )
    return join_lookup(log, target_lookup, "lead_id")


def apply_cell_edits(central: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the edited central rows. Each edit sets one business ``field`` of the row at ``row_seq`` to ``value``."""
    cells = checkpoint(
        aggregate(
            edits,
            ["row_seq", "field"],
            values="collect_set(struct(string(value) AS value))",
        )
    )
    if invalid := cells.filter(
        f"size(values) > 1 OR NOT {one_of('field', BUSINESS_FIELDS)}"
    ).first():
        raise ValueError(
            f"{invalid.field!r} in row {invalid.row_seq} is no business field, or is given two values"
        )
    changes = aggregate(
        cells,
        ["row_seq"],
        _new="map_from_entries(collect_list(struct(field, values[0].value)))",
    )
    update_exprs = {
        name: f"IF(map_contains_key(_new, '{name}'), _new['{name}'], {name})"
        for name in BUSINESS_FIELDS
    }
    return derive(central.join(changes, "row_seq"), **update_exprs).drop("_new")


def audit_log(decisions: DataFrame) -> DataFrame:
    """Return one row per applied or ignored revision, with the central row's before and after image and checksum."""
    entries = project(
        decisions.filter("errors = ''"),
        "row_seq",
        "lead_id",
        "seller_id",
        "action",
        "after.revision",
        "batch_id",
        "submitted_at",
        "duplicate_reason",
        before_json=f"coalesce(before.image, {images.empty_row_image()})",
        after_json="after.image",
        checksum_before="coalesce(before.checksum, '')",
        checksum_after="after.checksum",
    )
    return _add_changed_fields(entries, "before_json", "after_json")


def seller_history(decisions: DataFrame) -> DataFrame:
    """Build the seller-facing history of all decisions, including rejections and conflicts."""
    before, after = (
        f"coalesce({side}.image, {images.empty_row_image()})"
        for side in ("before", "after")
    )
    return project(
        _add_changed_fields(decisions, before, after),
        "seller_id",
        "lead_id",
        "row_seq",
        "version.revision",
        "batch_id",
        "action",
        "changed_fields",
        status=_TRACKING_STATUS,
        happened_at="submitted_at",
    )


def error_queue(decisions: DataFrame) -> DataFrame:
    """Return one row per error or conflict: RESOLVED by the lead's next successful submission, otherwise OPEN.

    Only the ``OUTCOME_COLUMNS`` are read.
    """
    hot_keys = detect_hot_keys(decisions, "lead_id")
    df = split_into_chunks(
        project(decisions, *OUTCOME_COLUMNS), "lead_id", ["row_seq"], hot_keys
    )
    first_success = "min(IF(errors = '', row_seq, NULL))"
    if hot_keys:
        # Add the first success from later chunks to each chunk, so that chunks can be resolved independently.
        window = "PARTITION BY lead_id ORDER BY piece DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        successes = aggregate(
            df.filter("piece > 0"), ["lead_id", "piece"], success=first_success
        )
        df = union_all(
            df,
            project(
                successes,
                "lead_id",
                "piece",
                row_seq=f"min(success) OVER ({window})",
                errors="''",
            ),
        )
    with_resolution = derive(
        df,
        resolved_by=f"{first_success} OVER (PARTITION BY lead_id, piece ORDER BY row_seq DESC)",
    )
    exploded = derive(with_resolution, error=f"explode({split_errors('errors')})")
    return project(
        derive(
            exploded,
            details=parse_error("error"),
            status="IF(resolved_by IS NULL, 'OPEN', 'RESOLVED')",
        ),
        "row_seq",
        "error",
        "lead_id",
        "seller_id",
        "status",
        "resolved_by",
        "details.*",
    )


def resolve_prior_errors(queue: DataFrame, acknowledgements: DataFrame) -> DataFrame:
    """Return open errors from earlier syncs whose lead has a successful submission in this sync, marked RESOLVED."""
    successes = acknowledgements.filter("errors = ''")
    first_successes = aggregate(
        successes, ["lead_id"], resolved_by="min(row_seq)", resolved_at="min(synced_at)"
    )
    open_errors = queue.filter("status = 'OPEN'").drop("resolved_by", "resolved_at")
    return derive(
        join_lookup(open_errors, first_successes, "lead_id", "inner"),
        status="'RESOLVED'",
    )


def resolve_keep_central_errors(queue: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Return the queue with errors marked RESOLVED for every lead whose central row a manager chose to keep.

    ``resolved_at`` is the time of that choice.
    """
    keep_central = project(
        resolutions.filter("choice = 'keep_central'"),
        "lead_id",
        resolved_at="chosen_at",
    )
    joined = join_lookup(queue.drop("resolved_at"), keep_central, "lead_id")
    return derive(joined, status="IF(resolved_at IS NULL, status, 'RESOLVED')")


def _add_changed_fields(df: DataFrame, before_json: str, after_json: str) -> DataFrame:
    has_changed = f"{before_json} != {after_json}"
    parsed = derive(
        df,
        _old=f"IF({has_changed}, {images.record_from_image(before_json)}, NULL)",
        _new=f"IF({has_changed}, {images.record_from_image(after_json)}, NULL)",
    )
    return derive(parsed, changed_fields=images.changed_fields("_old", "_new")).drop(
        "_old", "_new"
    )
