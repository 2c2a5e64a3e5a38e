"""Data quality checks. FAIL means the data is incorrect and must not be published; WARN means it needs review.

All checks on a table are computed in a single pass.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from funnelmart.functions.dates import month_of, months_from
from funnelmart.functions.literals import array_of, literal, one_of
from funnelmart.functions.numbers import sum_or_zero
from funnelmart.functions.text import is_filled, label_key
from funnelmart.operators.cleaning import in_window
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.journeys import FUNNEL_FLAGS, SEGMENTS
from funnelmart.operators.lead_findings import (
    IS_BOOKED_BEFORE_CHAT,
    summarise_lead_months,
    mark_known_sources,
)
from funnelmart.operators.ledger import drift_pct
from funnelmart.settings import Settings

HEARTBEAT = "heartbeat"


class QualityError(RuntimeError):
    """Raised when at least one quality check fails."""

    def __init__(self, failed: list[str]):
        self.failed = failed
        super().__init__(f"quality checks failed: {', '.join(failed)}")


@dataclass(frozen=True)
class QualityBaseline:
    """Metrics from the last published run. The lead count must not decrease and closed-month revenue must not drift.

    The cutoff date is stored too, so that a month rollover is not reported as drift.
    """

    lead_rows: int
    closed_revenue: int
    cutoff: date


@dataclass(frozen=True)
class QualityCheck:
    """Definition of one quality report row. All fields except ``name`` are SQL expressions over a one-row stats table."""

    name: str
    value: str
    note: str
    out_of: str = "NULL"
    warn: str = "false"
    fail: str = "false"
    applies: str = "true"


def check_leads(leads: DataFrame, aliases: DataFrame, settings: Settings) -> DataFrame:
    """Check the lead sheet for empty input, invalid dates and phones, day/month swaps and unknown sources."""
    return _evaluate_checks(
        _compute_lead_stats(leads, aliases, settings), _build_lead_checks(settings)
    )


def check_invoices(invoice_lines: DataFrame, settings: Settings) -> DataFrame:
    """Check the invoice store for empty input, missing months and stale data."""
    return _evaluate_checks(
        _compute_invoice_stats(invoice_lines, settings), _build_invoice_checks(settings)
    )


def get_master_metrics() -> dict[str, str]:
    """Return SQL expressions for the master table's additive metrics, which can be observed during the write."""
    sum_exprs = {name: sum_or_zero(name) for name in (*FUNNEL_FLAGS, "revenue")}
    return {
        "rows": "count(*)",
        "unsegmented": f"count_if(NOT {one_of('segment', SEGMENTS)})",
        **sum_exprs,
    }


def check_master(
    master: DataFrame,
    invoice_lines: DataFrame,
    settings: Settings,
    observed_metrics: Mapping[str, int] | None = None,
) -> DataFrame:
    """Verify that linking preserved all invoices and revenue, double-counted no phone and gave every row a segment.

    If the master was read back from storage, ``observed_metrics`` holds the :func:`get_master_metrics` values
    collected during the write. The checks use those values, and reconciliation also fails if the stored row count
    or revenue differs from them.
    """
    # All five checks share one shuffle: master rows are grouped by invoice together with the source lines, and
    # rows with a funnel flag are duplicated so that they can also be grouped by phone.
    flag_cols = ", ".join(FUNNEL_FLAGS)
    is_flagged_phone = (
        f"phone IS NOT NULL AND (greatest({flag_cols}) != 0 OR least({flag_cols}) != 0)"
    )
    exploded = project(
        master,
        "*",
        by_phone=f"explode(IF({is_flagged_phone}, array(false, true), array(false)))",
    )
    source_lines = invoice_lines.filter(in_window("invoice_date", settings))
    group_totals = aggregate(
        union_all(
            project(
                exploded,
                *FUNNEL_FLAGS,
                "segment",
                "revenue",
                "by_phone",
                id="IF(by_phone, phone, invoice_id)",
                rows="1",
            ),
            project(
                source_lines,
                by_phone="false",
                id="invoice_id",
                source_revenue="revenue",
            ),
        ),
        ["by_phone", "id"],
        **{
            name: f"sum({name})"
            for name in (*FUNNEL_FLAGS, "rows", "revenue", "source_revenue")
        },
        unsegmented=sum_or_zero("rows", f"NOT {one_of('segment', SEGMENTS)}"),
    )
    stats = aggregate(
        group_totals,
        invoices="count(IF(NOT by_phone AND rows > 0, id, NULL))",
        source_invoices="count(IF(source_revenue IS NOT NULL, id, NULL))",
        most_counted=f"coalesce(max(IF(by_phone, greatest({flag_cols}), 0)), 0)",
        **{
            name: sum_or_zero(name, "NOT by_phone")
            for name in (*get_master_metrics(), "source_revenue")
        },
    )
    observed_literals = {
        name: f"{value}L" for name, value in (observed_metrics or {}).items()
    }
    stats = derive(
        stats, **observed_literals, stored_rows="rows", stored_revenue="revenue"
    )
    violations = " + ".join(
        f"int({stage} > {prev_stage})" for prev_stage, stage in pairwise(FUNNEL_FLAGS)
    )
    checks = [
        QualityCheck(
            "invoices_conserved",
            "invoices",
            "'Invoices in the master table, out of those in the window.'",
            out_of="source_invoices",
            fail="invoices != source_invoices OR rows != stored_rows",
        ),
        QualityCheck(
            "revenue_conserved",
            "revenue",
            "'Revenue in the master table, out of that in the window.'",
            out_of="source_revenue",
            fail="revenue != source_revenue OR revenue != stored_revenue",
        ),
        QualityCheck(
            "funnel_unique",
            "most_counted",
            "'The most times one phone counts in a stage.'",
            fail="most_counted > 1",
        ),
        QualityCheck(
            "funnel_narrows",
            violations,
            "'Funnel stages larger than the stage before.'",
            fail=f"{violations} > 0",
        ),
        QualityCheck(
            "segments_known",
            "unsegmented",
            "'Rows outside every journey segment.'",
            fail="unsegmented > 0",
        ),
    ]
    return _evaluate_checks(stats, checks)


def find_ad_cost_issues(people: DataFrame, costs: DataFrame) -> DataFrame:
    """Find spend on unknown channels and lead months with no spend. Both overstate return on ad spend."""
    if costs.isEmpty():
        return aggregate(costs, problem="'no_costs'", subject="''", amount="count(*)")
    activity = aggregate(
        people,
        [f"{month_of('lead_date')} AS month", "channel"],
        amount=sum_or_zero("f_inbox"),
        is_cost="false",
    )
    spend = aggregate(costs, ["month", "channel"], amount="sum(cost)", is_cost="true")
    # Each channel with spend needs matching activity, and each month with activity needs matching spend.
    candidates = union_all(activity, spend).selectExpr(
        "amount",
        f"""stack(2,
            'unknown_channel', {label_key("channel")}, channel, NOT is_cost,
            'month_without_cost', month, month, is_cost
        ) AS (problem, topic, subject, answers)""",
    )
    totals = aggregate(
        candidates,
        ["problem", "topic", "subject"],
        amount="sum(amount)",
        answers="max(answers)",
    )
    flagged_totals = derive(
        totals, answered="max(answers) OVER (PARTITION BY problem, topic)"
    )
    return project(
        flagged_totals.filter("NOT answered AND subject IS NOT NULL"),
        "problem",
        "subject",
        "amount",
    )


def check_ad_costs(people: DataFrame, costs: DataFrame) -> DataFrame:
    """Summarize the results of :func:`find_ad_cost_issues` as quality report rows."""
    stats = aggregate(
        find_ad_cost_issues(people, costs),
        **{
            name: f"count_if(problem = '{name}')"
            for name in ("no_costs", "unknown_channel", "month_without_cost")
        },
    )
    checks = [
        QualityCheck(
            "ad_costs",
            "NULL",
            "'No ad spend is entered, so no cost ratios exist.'",
            warn="true",
            applies="no_costs > 0",
        ),
        QualityCheck(
            "cost_channels",
            "unknown_channel",
            "'Channel names in the ad spend that match no channel.'",
            warn="unknown_channel > 0",
            applies="no_costs = 0",
        ),
        QualityCheck(
            "cost_months",
            "month_without_cost",
            "'Months with leads but no ad spend.'",
            warn="month_without_cost > 0",
            applies="no_costs = 0",
        ),
    ]
    return _evaluate_checks(stats, checks)


def check_sources(
    leads: DataFrame,
    invoice_lines: DataFrame,
    aliases: DataFrame,
    settings: Settings,
    baseline: QualityBaseline | None = None,
) -> DataFrame:
    """Report the heartbeat, the lead and invoice checks, and the comparison against the last published run.

    See :func:`check_leads` and :func:`check_invoices` for the per-source checks.
    """
    leads_decreased = revenue_drifted = "false"
    baseline_rows = baseline_revenue = "NULL"
    if baseline:
        baseline_rows = str(baseline.lead_rows)
        baseline_revenue = str(baseline.closed_revenue)
        leads_decreased = f"leads < {baseline_rows}"
        revenue_drifted = f"{drift_pct('restated_revenue', baseline_revenue)} > {literal(settings.limits.revenue_drift_pct)}"
    run_checks = [
        QualityCheck(HEARTBEAT, "NULL", literal(f"{settings.as_of:%Y-%m-%d %H:%M:%S}")),
        QualityCheck(
            "baseline",
            "NULL",
            "'No earlier run to compare with.'",
            warn="true",
            applies=literal(not baseline),
        ),
        QualityCheck(
            "lead_rows",
            "leads",
            "'Lead rows. Fewer than last time means rows were lost.'",
            baseline_rows,
            fail=leads_decreased,
        ),
    ]
    note = f"'Revenue before {settings.open_month}. Months that were already closed last time must not move.'"
    revenue_check = QualityCheck(
        "closed_revenue", "closed_revenue", note, baseline_revenue, fail=revenue_drifted
    )
    invoice_stats = _compute_invoice_stats(
        invoice_lines,
        settings,
        closed_revenue=settings.open_month,
        restated_revenue=baseline.cutoff if baseline else settings.open_month,
    )
    return union_all(
        _evaluate_checks(
            _compute_lead_stats(leads, aliases, settings),
            [*run_checks, *_build_lead_checks(settings)],
        ),
        _evaluate_checks(
            invoice_stats, [revenue_check, *_build_invoice_checks(settings)]
        ),
    )


def _compute_lead_stats(
    leads: DataFrame, aliases: DataFrame, settings: Settings
) -> DataFrame:
    count_exprs = {
        "early": f"count_if(NOT {in_window('lead_date', settings)})",
        "implausible": "count_if(out_of_range)",
        "undated": "count_if(lead_date IS NULL)",
        "invalid_phones": "count_if(phone_kind = 'invalid')",
        "phones": "count(phone)",
        "bookings": "count(is_reversed)",
        "reversed": "count_if(is_reversed)",
        "sources": "count_if(has_source)",
        "known_sources": "count_if(has_source AND is_known)",
    }
    flagged_leads = derive(
        mark_known_sources(leads, aliases),
        is_reversed=IS_BOOKED_BEFORE_CHAT,
        has_source=is_filled("source"),
    )
    monthly_stats = summarise_lead_months(flagged_leads, settings, **count_exprs)
    return aggregate(
        monthly_stats,
        **{name: sum_or_zero(name) for name in ("leads", *count_exprs)},
        swapped_months="count_if(suspect)",
    )


def _build_lead_checks(settings: Settings) -> list[QualityCheck]:
    limits = settings.limits
    return [
        QualityCheck(
            "leads_not_empty", "leads", "'Rows in the lead sheet.'", fail="leads = 0"
        ),
        QualityCheck(
            "leads_before_window",
            "early",
            "'Leads dated before the window.'",
            warn="true",
            applies="early > 0",
        ),
        QualityCheck(
            "dates_out_of_range",
            "implausible",
            "'Lead dates outside the plausible range.'",
            warn="implausible > 0",
        ),
        QualityCheck(
            "dates_unreadable",
            "undated",
            "'Lead dates that cannot be read.'",
            warn="undated > 0",
        ),
        QualityCheck(
            "phones_invalid",
            "invalid_phones",
            "'Typed phones that are unusable.'",
            warn="invalid_phones > 0",
        ),
        QualityCheck(
            "phones_usable",
            "phones",
            "'Leads that can be linked by phone.'",
            out_of="leads",
        ),
        QualityCheck(
            "appt_before_lead",
            "reversed",
            "'Bookings dated before their chat. Many of them mean that days and months were swapped.'",
            out_of="bookings",
            warn="reversed > 0",
            fail=f"reversed > 0 AND 100 * reversed >= {literal(limits.reversed_bookings_pct)} * bookings",
        ),
        QualityCheck(
            "day_month_swap",
            "swapped_months",
            "'Months with no lead after the 12th, the mark of dates imported month-first.'",
            fail=f"swapped_months >= {limits.swap_min_months}",
        ),
        QualityCheck(
            "sources_in_catalog",
            "known_sources",
            "'Lead sources that the alias table lists.'",
            out_of="sources",
            warn=f"100 * known_sources < {literal(limits.known_sources_pct)} * sources",
            applies="sources > 0",
        ),
    ]


def _compute_invoice_stats(
    invoice_lines: DataFrame, settings: Settings, **revenue_cutoffs: date
) -> DataFrame:
    sum_exprs = {
        name: sum_or_zero("revenue", f"invoice_date < {literal(cutoff)}")
        for name, cutoff in revenue_cutoffs.items()
    }
    daily_stats = aggregate(
        invoice_lines, ["invoice_date"], lines="count(*)", **sum_exprs
    )
    stats = aggregate(
        daily_stats,
        **{name: sum_or_zero(name) for name in ("lines", *sum_exprs)},
        age=f"datediff({literal(settings.today)}, max(invoice_date))",
        calendar=f"coalesce({months_from('min(invoice_date)', 'max(invoice_date)')}, array())",
        seen=f"collect_set({month_of('invoice_date')})",
    )
    return derive(
        stats,
        missing=f"array_except(calendar, seen || {array_of(settings.known_gaps, 'string')})",
    )


def _build_invoice_checks(settings: Settings) -> list[QualityCheck]:
    is_stale = f"age > {settings.limits.invoice_age_days}"
    return [
        QualityCheck(
            "invoices_not_empty",
            "lines",
            "'Invoice lines since the history start.'",
            fail="lines = 0",
        ),
        QualityCheck(
            "invoice_months",
            "size(missing)",
            "'Months without any invoice: ' || IF(size(missing) = 0, 'none', array_join(missing, ', ')) || '.'",
            out_of="size(calendar)",
            fail="lines = 0 OR size(missing) > 0",
        ),
        QualityCheck(
            "invoice_freshness",
            "age",
            "'Days since the latest invoice.'",
            warn=is_stale,
            applies="lines > 0",
        ),
    ]


def _evaluate_checks(stats: DataFrame, checks: list[QualityCheck]) -> DataFrame:
    check_structs = ", ".join(f"""named_struct(
            'check_name', '{check.name}',
            'status', CASE WHEN {check.fail} THEN 'FAIL' WHEN {check.warn} THEN 'WARN' ELSE 'OK' END,
            'value', bigint({check.value}),
            'out_of', bigint({check.out_of}),
            'note', {check.note},
            'applies', {check.applies})""" for check in checks)
    return (
        stats.selectExpr(f"inline(array({check_structs}))")
        .filter("applies")
        .drop("applies")
    )
