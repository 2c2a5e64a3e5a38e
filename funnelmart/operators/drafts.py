"""Apply sellers' saves to leads: the first creates a draft, later ones edit it, and edits to closed leads are rejected.

Reopen events split a lead's history into intervals (the ``spell`` column). A lead starts each interval as IMPORTED,
and only an IMPORTED lead can be closed. An interval therefore ends closed if and only if no save before its first
close event changes the lead; otherwise all of its saves are accepted. Only the intervals of each lead need a short
sequential replay, and individual saves are validated in parallel.
"""

from pyspark.sql import DataFrame

from funnelmart.functions import images
from funnelmart.functions.literals import quoted
from funnelmart.functions.text import is_filled
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.groups import join_groups_salted, collect_salts
from funnelmart.operators.sellers import get_current_registry
from funnelmart.operators.skew import (
    deduplicate_by_row_seq,
    add_preceding_max,
    join_lookup,
    semi_join,
    anti_join,
)
from funnelmart.operators.tracking import get_latest_submissions
from funnelmart.schemas import BUSINESS_FIELDS
from funnelmart.session import checkpoint

# These fields record a lead's origin and are immutable after the first save.
ORIGIN_FIELDS = ("date_raw", "message_type", "chat_page", "source", "ad_id", "seller")
FIELDS = (*BUSINESS_FIELDS, "duplicate_reason")
EDITABLE_FIELDS = tuple(field for field in FIELDS if field not in ORIGIN_FIELDS)
IS_SWITCH = "event_type IN ('close', 'reopen')"
_UNSUBMITTED_DEFAULTS = {
    "batch_id": "string(NULL)",
    "submitted_at": "CAST(NULL AS timestamp_ntz)",
    "imported_at": "CAST(NULL AS timestamp_ntz)",
    "close_action": "false",
}
# A null timestamp sorts first.
_MIN_EVENT_ORDER_KEY = (
    "named_struct('at', CAST(NULL AS timestamp_ntz), 'is_save', false, 'seq', 0L)"
)


def apply_saves(
    saves: DataFrame,
    events: DataFrame,
    leads: DataFrame,
    sellers: DataFrame,
    tracked: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each lead's updated tracking row, with ``edits`` and ``refused`` counts, and the rejected saves.

    Saves are ordered by ``updated_at``, after any ``close`` or ``reopen`` event with the same timestamp. A lead in
    ``tracked`` resumes from its current row, ignoring events that predate that row's last update. Any other lead starts
    from its central row, or is created by its first save that has a name, and its tracking row takes the ``row_seq``,
    seller, ``synced_revision`` and ``base_checksum`` of its first accepted save.
    """
    columns = saves.columns
    saves = derive(saves, moment=_event_order_key("updated_at", "true", "row_seq"))
    tracked = (
        saves.limit(0).drop("moment")
        if tracked is None
        else checkpoint(get_latest_submissions(tracked))
    )
    initial_states = checkpoint(_build_initial_states(saves, leads, sellers, tracked))
    transitions = events.filter(IS_SWITCH)
    history = union_all(
        project(
            saves,
            "lead_id",
            "row_seq",
            "moment",
            content=images.checksum(EDITABLE_FIELDS),
        ),
        project(
            transitions,
            "lead_id",
            "event_type",
            moment=_event_order_key("event_at", "false", "event_id"),
        ).distinct(),
    )
    state_lookup = project(
        initial_states,
        "lead_id",
        "created",
        "first_content",
        "first_status",
        "tracked_at",
    )
    history = _normalize_initial_status(
        join_lookup(history, state_lookup, "lead_id", spread_by="moment"), state_lookup
    )
    history = derive(
        history,
        counts="first_content IS NOT NULL OR coalesce(moment >= created, false)",
    )

    missing_name_saves = derive(
        history.filter("NOT counts AND row_seq IS NOT NULL"), reason="'NAME_REQUIRED'"
    )
    validated = union_all(_validate_saves(history.filter("counts")), missing_name_saves)
    validated = checkpoint(
        project(
            validated, "lead_id", "row_seq", "moment", "changes", "is_edit", "reason"
        )
    )
    lead_summary = aggregate(
        union_all(validated, history.filter("counts AND row_seq IS NULL")),
        ["lead_id"],
        edits="count_if(is_edit)",
        refused="count(reason)",
        changed="max(IF(changes, moment, NULL))",
        closed="max(IF(event_type = 'close', moment, NULL))",
        reopened="max(IF(event_type = 'reopen', moment, NULL))",
        first_save="min(IF(row_seq IS NULL, NULL, struct(reason IS NOT NULL, moment))).moment.seq",
    )
    lead_summary = checkpoint(lead_summary)
    last_changes = project(lead_summary, row_seq="changed.seq")
    latest = project(
        semi_join(saves, last_changes, "row_seq"),
        "lead_id",
        latest=images.record_struct(EDITABLE_FIELDS),
    )
    final_states = project(
        initial_states.join(lead_summary, "lead_id").join(latest, "lead_id", "left"),
        "lead_id",
        "revision",
        "edits",
        "refused",
        status="""CASE
            WHEN changed = greatest(changed, reopened) THEN 'DRAFT'
            WHEN closed = greatest(closed, reopened) THEN 'CLOSED'
            WHEN reopened IS NULL THEN first_status
            ELSE 'IMPORTED'
        END""",
        _changed_at="greatest(changed, closed, reopened).at",
        **{
            f: (
                f"coalesce(latest.{f}, fields.{f})"
                if f in EDITABLE_FIELDS
                else f"fields.{f}"
            )
            for f in FIELDS
        },
    )
    first_saves = project(
        lead_summary.join(tracked.select("lead_id"), "lead_id", "left_anti"),
        row_seq="first_save",
    )
    rows = union_all(
        tracked,
        derive(
            semi_join(saves, first_saves, "row_seq").drop("moment"),
            **_UNSUBMITTED_DEFAULTS,
        ),
    )
    rows = derive(
        rows.drop("revision", "status", *FIELDS).join(final_states, "lead_id"),
        error="IF(status IN ('ERROR', 'CONFLICT'), error, '')",
        updated_at="greatest(updated_at, _changed_at)",
    )
    rejected_saves = project(
        validated.filter("reason IS NOT NULL"), "row_seq", "lead_id", "reason"
    )
    return project(rows, *map(quoted, columns), "edits", "refused"), rejected_saves


def _event_order_key(timestamp: str, is_save: str, seq: str) -> str:
    return f"named_struct('at', {timestamp}, 'is_save', {is_save}, 'seq', {seq})"


def _build_initial_states(
    saves: DataFrame, leads: DataFrame, sellers: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Return each lead's initial ``fields``, plus ``first_content`` if it exists or a ``created`` order key if new."""
    saves = anti_join(saves, tracked, "lead_id")
    central = derive(
        deduplicate_by_row_seq(semi_join(leads, saves, "lead_id"), "lead_id", "max"),
        duplicate_reason="''",
    )
    first_named_saves = aggregate(
        saves.filter(is_filled("name")), ["lead_id"], row_seq="min(moment).seq"
    )
    creation_saves = semi_join(
        saves, first_named_saves.join(central, "lead_id", "left_anti"), "row_seq"
    )
    seller_names = project(
        get_current_registry(sellers), "seller_id", owner="coalesce(name, '')"
    )
    new_leads = derive(
        join_lookup(creation_saves, seller_names, "seller_id"),
        date_raw="string(date(updated_at))",
        seller="coalesce(owner, seller)",
    )
    fields_expr = images.record_struct(FIELDS)
    checksum_expr = images.checksum(EDITABLE_FIELDS)
    existing_lead_exprs = {
        "fields": fields_expr,
        "revision": "coalesce(revision, 0)",
        "first_content": checksum_expr,
    }
    return union_all(
        project(
            tracked,
            "lead_id",
            **existing_lead_exprs,
            first_status="status",
            tracked_at="updated_at",
        ),
        project(central, "lead_id", **existing_lead_exprs, first_status="'IMPORTED'"),
        project(
            new_leads, "lead_id", fields=fields_expr, revision="0", created="moment"
        ),
    )


def _normalize_initial_status(
    history: DataFrame, initial_states: DataFrame
) -> DataFrame:
    """Rewrite each tracked lead's history as if its initial status were IMPORTED.

    A CLOSED lead gets a synthetic close event that sorts first. A lead pending import cannot be closed, so close
    events before its first reopen are dropped.
    """
    history = checkpoint(
        history.filter("row_seq IS NOT NULL OR coalesce(moment.at > tracked_at, true)")
    )
    closed = derive(
        initial_states.filter("first_status = 'CLOSED'"),
        event_type="'close'",
        moment=_MIN_EVENT_ORDER_KEY,
    )
    requires_reopen = "event_type <=> 'close' AND coalesce(first_status NOT IN ('IMPORTED', 'CLOSED'), false)"
    first_reopens = aggregate(
        history.filter("event_type = 'reopen'"), ["lead_id"], _reopened="min(moment)"
    )
    valid_closes = join_lookup(
        history.filter(requires_reopen),
        first_reopens,
        "lead_id",
        "inner",
        spread_by="moment",
    )
    valid_closes = valid_closes.filter("moment > _reopened").drop("_reopened")
    return union_all(history.filter(f"NOT ({requires_reopen})"), closed, valid_closes)


def _validate_saves(history: DataFrame) -> DataFrame:
    """Flag whether each save of an existing lead ``changes`` it, and add a ``reason`` to rejected saves."""
    with_preceding = add_preceding_max(
        history,
        "lead_id",
        "moment",
        reopened="IF(event_type = 'reopen', moment, NULL)",
        closed="IF(event_type = 'close', moment, NULL)",
        previous="IF(row_seq IS NULL, NULL, struct(moment, content))",
    )
    saves = checkpoint(
        derive(
            with_preceding.filter("row_seq IS NOT NULL"),
            spell="struct(reopened)",
            after_close="coalesce(closed = greatest(closed, reopened), false)",
            previous="IF(previous.moment = greatest(previous.moment, reopened), previous.content, NULL)",
        )
    )
    pre_close_checksum = "IF(after_close, NULL, content)"
    intervals = aggregate(
        saves,
        ["lead_id", "first_content", "spell"],
        low=f"min({pre_close_checksum})",
        high=f"max({pre_close_checksum})",
        final="max_by(content, moment)",
        salts=collect_salts("row_seq"),
    )
    leads = aggregate(
        intervals,
        ["lead_id", "first_content"],
        spells="sort_array(collect_list(struct(spell, low, high, final, salts)))",
    )

    def is_unchanged(checksum: str) -> str:
        return f"(one.low IS NULL OR one.low = one.high AND one.low <=> {checksum})"

    merge_expr = f"array_append(held, IF({is_unchanged('element_at(held, -1)')}, element_at(held, -1), one.final))"
    replayed = derive(
        leads,
        held=f"aggregate(spells, array(first_content), (held, one) -> {merge_expr})",
    )
    state_expr = f"struct(one.spell, one.salts, held[at] AS opening, {is_unchanged('held[at]')} AS is_untouched)"
    interval_states = project(
        replayed, "lead_id", f"inline(transform(spells, (one, at) -> {state_expr}))"
    )
    return derive(
        join_groups_salted(saves, interval_states, ["lead_id", "spell"], "row_seq"),
        changes="NOT is_untouched AND NOT content <=> coalesce(previous, opening)",
        is_edit="NOT is_untouched AND content != coalesce(previous, opening)",
        reason="IF(is_untouched AND content != opening, 'LEAD_CLOSED', NULL)",
    )
