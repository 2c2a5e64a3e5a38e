"""Derive each tracked lead's workflow status by replaying its event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelmart.functions.literals import array_of
from funnelmart.operators.frames import aggregate, derive, derive_once, project
from funnelmart.operators.skew import detect_hot_keys, split_into_chunks

STATUSES = (None, "DRAFT", "READY", "IMPORTED", "ERROR", "CONFLICT", "CLOSED")

# Event type -> (allowed source statuses, target status). The event is rejected in any other status.
TRANSITIONS = {
    "create": ((None,), "DRAFT"),
    "edit": (("DRAFT", "READY", "IMPORTED", "ERROR", "CONFLICT"), "DRAFT"),
    "submit_ok": (("DRAFT", "ERROR"), "READY"),
    "submit_error": (("DRAFT", "ERROR"), "ERROR"),
    "ingest_ok": (("READY",), "IMPORTED"),
    "ingest_error": (("READY",), "ERROR"),
    "ingest_conflict": (("READY",), "CONFLICT"),
    "use_seller": (("CONFLICT",), "READY"),
    "keep_central": (("CONFLICT",), "IMPORTED"),
    "close": (("IMPORTED",), "CLOSED"),
    "reopen": (STATUSES[1:], "IMPORTED"),
}
_MAX_STATUS_INDEX = len(STATUSES) - 1
_EVENT_AGGS = {"events": "sum(events)", "last_event_at": "max(last_event_at)"}


def replay_lead_status(events: DataFrame) -> DataFrame:
    """Return each lead's final ``status`` and ``revision``, ``events`` and ``refused`` counts, and ``last_event_at``.

    Events are deduplicated and applied in order of timestamp, then id. To handle skew, leads with very many events
    are split into chunks. Each chunk is replayed from every possible status and the outcomes are folded in order, so
    no single task holds such a lead's full history.
    """
    return compute_final_statuses(
        _summarise_chunks(
            events, ["lead_id"], f"IF(piece = 0, 0, {_MAX_STATUS_INDEX})"
        ),
        "piece",
    )


def summarise_days(events: DataFrame) -> DataFrame:
    """Compute the ``outcomes`` of each lead's events per ``day``, for every possible starting status.

    Daily summaries are independent, so a late-arriving event affects only its own day.
    :func:`compute_final_statuses` folds the summaries without rereading the events.
    """
    chunks = _summarise_chunks(
        derive(events, day="date(event_at)"), ["lead_id", "day"], str(_MAX_STATUS_INDEX)
    )
    daily = aggregate(
        chunks,
        ["lead_id", "day"],
        parts="sort_array(collect_list(struct(piece, outcomes)))",
        **_EVENT_AGGS,
    )
    return derive(
        daily,
        outcomes=f"transform(sequence(0, {_MAX_STATUS_INDEX}), start -> {_fold_summaries_expr('start')})",
    ).drop("parts")


def compute_final_statuses(summaries: DataFrame, order_by: str = "day") -> DataFrame:
    """Fold summaries of each lead's consecutive event ranges into the same result as :func:`replay_lead_status`."""
    leads = aggregate(
        summaries,
        ["lead_id"],
        parts=f"sort_array(collect_list(struct({order_by}, outcomes)))",
        **_EVENT_AGGS,
    )
    status_expr = f"{array_of(STATUSES, 'string')}[final.status] AS status"
    final_states = derive_once(leads, "final", _fold_summaries_expr("0"))
    return project(
        final_states,
        "lead_id",
        status_expr,
        "final.revision",
        "events",
        "final.refused",
        "last_event_at",
    )


def _summarise_chunks(
    events: DataFrame, keys: Sequence[str], max_start_index: str
) -> DataFrame:
    event_code = f"int(array_position({array_of(TRANSITIONS, 'string')}, coalesce(event_type, '')))"
    encoded = project(events, *keys, "event_at", "event_id", kind=event_code)
    hot_keys = detect_hot_keys(events, "lead_id")
    chunks = aggregate(
        split_into_chunks(
            encoded.distinct() if hot_keys else encoded,
            "lead_id",
            ["event_at", "event_id"],
            hot_keys,
        ),
        [*keys, "piece"],
        log="sort_array(collect_set(struct(event_at, event_id, kind)))",
    )
    return project(
        chunks,
        *keys,
        "piece",
        outcomes=f"transform(sequence(0, {max_start_index}), start -> aggregate(log, {_state_struct('start')}, {_transition_lambda()}))",
        events="size(log)",
        last_event_at="element_at(log, -1).event_at",
    )


def _fold_summaries_expr(start_status: str) -> str:
    """Return SQL that folds the sorted ``parts`` into a final state, starting from ``start_status``."""
    outcome = "part.outcomes[now.status]"
    merged_state = _state_struct(
        f"{outcome}.status",
        f"now.revision + {outcome}.revision",
        f"now.refused + {outcome}.refused",
    )
    return f"aggregate(parts, {_state_struct(start_status)}, (now, part) -> {merged_state})"


def _state_struct(status: str, revision: str = "0", refused: str = "0L") -> str:
    return f"named_struct('status', {status}, 'revision', {revision}, 'refused', {refused})"


def _transition_lambda() -> str:
    """Return a SQL lambda that applies one event. Statuses and events are integer-encoded; event 0 means unknown."""
    transition_table = [None] * len(STATUSES)
    for allowed, target in TRANSITIONS.values():
        transition_table += [
            STATUSES.index(target) if status in allowed else None for status in STATUSES
        ]
    next_status = f"{array_of(transition_table, 'int')}[event.kind * {len(STATUSES)} + now.status]"
    is_submitted = f"event.kind = {list(TRANSITIONS).index('submit_ok') + 1} AND {next_status} IS NOT NULL"
    next_state = _state_struct(
        f"coalesce({next_status}, now.status)",
        f"now.revision + int({is_submitted})",
        f"now.refused + int({next_status} IS NULL)",
    )
    return f"(now, event) -> {next_state}"
