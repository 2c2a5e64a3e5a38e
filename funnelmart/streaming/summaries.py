"""Streaming aggregates that stay exact with out-of-order data, because a late row can retract an earlier result."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from funnelmart.operators import ledger
from funnelmart.operators.cleaning import parse_leads
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.journeys import get_first_touch_leads, get_leads_without_phone
from funnelmart.operators.lead_status import compute_final_statuses, summarise_days
from funnelmart.operators.skew import anti_join
from funnelmart.session import checkpoint
from funnelmart.settings import Settings
from funnelmart.sources.keyed_tables import (
    KeyedTable,
    partition_by_month,
    partition_by_prefix,
)
from funnelmart.sources.store import Change, Replace, Store
from funnelmart.streaming.feeds import make_idempotent_handler, start

_LEDGER_ENTRIES = KeyedTable(
    "ledger_entries", ["invoice_id"], partition_by_prefix("invoice_id")
)
_FIRST_TOUCHES = KeyedTable("first_touches", ["phone"])
_EVENTS = KeyedTable("lead_events", ["day", "lead_id"], partition_by_month("day"))
_DAY_SUMMARIES = KeyedTable(
    "status_days", ["lead_id", "day"], partition_by_month("day")
)
_STATUSES = KeyedTable("lead_status", ["lead_id"], partition_by_month("last_event_at"))


def stream_monthly_ledger(
    invoice_lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_ledger`` in the store at ``output``. An invoice split across batches is counted once."""
    return start(invoice_lines, output, make_idempotent_handler(ledger_changes), every)


def stream_daily_leads(
    leads: DataFrame, output: str, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_leads``, the new leads per day and channel. Each phone is counted only on its earliest day."""
    return start(
        leads,
        output,
        make_idempotent_handler(partial(daily_lead_changes, settings=settings)),
        every,
    )


def stream_lead_status(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``lead_status``. Each event, however late, replays only its lead's events for that day."""
    return start(events, output, make_idempotent_handler(status_changes), every)


def ledger_changes(store: Store, batch: DataFrame) -> list[Change]:
    """Return the changes to the ledger store for a batch of invoice lines."""
    new_entries = checkpoint(ledger.build_ledger_entries(batch))
    if "monthly_ledger" in store:
        existing_entries = _LEDGER_ENTRIES.matching(store, new_entries)
        totals = ledger.update_ledger(
            store.read("monthly_ledger"), existing_entries, new_entries
        )
    else:
        totals = ledger.compute_ledger_totals(new_entries)
    return [_LEDGER_ENTRIES.append(new_entries), Replace("monthly_ledger", totals)]


def daily_lead_changes(
    store: Store, batch: DataFrame, settings: Settings
) -> list[Change]:
    """Return the changes for a batch of leads: count each phone at its first touch and retract any superseded count."""
    leads = parse_leads(batch, settings)
    first_touch_leads = get_first_touch_leads(leads, settings)
    new_touches = checkpoint(
        project(first_touch_leads, "phone", chat="struct(lead_date, row_seq, channel)")
    )
    all_touches = derive(new_touches, is_new="true")
    counts = [
        project(
            get_leads_without_phone(leads, settings),
            "lead_date AS day",
            "channel",
            leads="1L",
            with_phone="0L",
        )
    ]
    if "daily_leads" in store:
        all_touches = union_all(
            all_touches, _FIRST_TOUCHES.matching(store, new_touches)
        )
        counts.append(store.read("daily_leads"))
    first_touches = aggregate(
        all_touches, ["phone"], now="min(chat)", former="min(IF(is_new, NULL, chat))"
    )
    deltas = first_touches.filter("NOT now <=> former").selectExpr(
        "stack(2, now, 1L, former, -1L) AS (chat, leads)"
    )
    counts.append(
        project(
            deltas.filter("chat IS NOT NULL"),
            "chat.lead_date AS day",
            "chat.channel",
            "leads",
            with_phone="leads",
        )
    )
    daily_counts = aggregate(
        union_all(*counts),
        ["day", "channel"],
        leads="sum(leads)",
        with_phone="sum(with_phone)",
    )
    return [
        _FIRST_TOUCHES.append(new_touches),
        Replace("daily_leads", daily_counts.filter("leads > 0")),
    ]


def status_changes(store: Store, batch: DataFrame) -> list[Change]:
    """Return the changes that append a batch of lead events and upsert the affected daily summaries and statuses."""
    batch = checkpoint(derive(batch, day="date(event_at)"))
    updates = summaries = checkpoint(summarise_days(get_events_to_replay(store, batch)))
    if _DAY_SUMMARIES.name in store:
        summaries = union_all(
            updates,
            anti_join(
                _DAY_SUMMARIES.matching(store, updates), updates, *_DAY_SUMMARIES.key
            ),
        )
    return [
        _EVENTS.append(batch),
        _DAY_SUMMARIES.upsert(updates),
        _STATUSES.upsert(compute_final_statuses(summaries)),
    ]


def get_events_to_replay(store: Store, batch: DataFrame) -> DataFrame:
    """Union a batch of events, which must have a ``day`` column, with the stored events for the same lead and day."""
    if _EVENTS.name not in store:
        return batch
    affected_keys = batch.select(*_EVENTS.key).distinct()
    return union_all(
        batch,
        _EVENTS.matching(store, batch).join(
            affected_keys, list(_EVENTS.key), "left_semi"
        ),
    )
