"""Check the invoice store for completeness. The POS retains only a few months, so undetected gaps become permanent."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from funnelmart.functions.dates import (
    missing_day_ranges,
    month_of,
    months_from,
    parse_day,
)
from funnelmart.functions.literals import literal, one_of
from funnelmart.functions.numbers import amount_or_zero, percent, sum_or_zero
from funnelmart.functions.text import is_filled, trimmed
from funnelmart.operators.cleaning import SKU_ORDER, dated_lines
from funnelmart.operators.frames import (
    aggregate,
    derive,
    derive_once,
    project,
    union_all,
)
from funnelmart.settings import Settings

_MONTHLY_AGGS = {
    "invoices": "sum(invoices)",
    "revenue": "sum(revenue)",
    "lines": "sum(lines)",
    "last_loaded_on": "max(last_loaded_on)",
}


def build_ledger_entries(raw_lines: DataFrame) -> DataFrame:
    """Return one row per month and invoice, taking the total from its first stored line. No date cutoff is applied."""
    parsed = derive_once(
        raw_lines.filter(is_filled("invoice_id")), "day", parse_day("time_raw")
    )
    return aggregate(
        parsed.filter("day IS NOT NULL"),
        [
            "trunc(day, 'month') AS month_start",
            f"{trimmed('invoice_id')} AS invoice_id",
        ],
        row_seq="min(row_seq)",
        revenue=f"min_by({amount_or_zero('total_raw')}, row_seq)",
        lines="count(*)",
        last_loaded_on="max(loaded_on)",
    )


def compute_ledger_totals(entries: DataFrame) -> DataFrame:
    """Compute the invoice count, revenue, line count and latest load date per month."""
    return _aggregate_by_month(derive(entries, invoices="1"))


def update_ledger(
    ledger: DataFrame, existing_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Incrementally update the monthly totals with ``new_entries``.

    ``existing_entries`` must include all previous entries for the same invoices. Invoices are never double-counted,
    although a new line may replace an invoice's total.
    """
    combined = union_all(
        derive(existing_entries, is_new="false"), derive(new_entries, is_new="true")
    )
    deltas = aggregate(
        combined,
        ["month_start", "invoice_id"],
        invoices="bigint(min(is_new))",
        revenue="min_by(revenue, row_seq) - coalesce(min_by(revenue, IF(is_new, NULL, row_seq)), 0)",
        lines=sum_or_zero("lines", "is_new"),
        last_loaded_on="max(last_loaded_on)",
    )
    return aggregate(
        union_all(ledger, _aggregate_by_month(deltas)), ["month"], **_MONTHLY_AGGS
    )


def _aggregate_by_month(invoices: DataFrame) -> DataFrame:
    return project(
        aggregate(invoices, ["month_start"], **_MONTHLY_AGGS),
        f"{month_of('month_start')} AS month",
        *_MONTHLY_AGGS,
    )


def flag_volume_drops(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Add ``recent_mean`` (average invoices in the preceding ledger months) and flag ``volume_drop`` if far below."""
    lookback_months = settings.limits.volume_months
    window = f"OVER (ORDER BY month ROWS BETWEEN {lookback_months} PRECEDING AND 1 PRECEDING)"
    with_mean = derive(
        ledger,
        recent_mean=f"IF(count(*) {window} = {lookback_months}, avg(invoices) {window}, NULL)",
    )
    return derive(
        with_mean, volume_drop=is_volume_drop("invoices", "recent_mean", settings)
    )


def is_volume_drop(invoices: str, recent_mean: str, settings: Settings) -> str:
    """Return a SQL predicate for a monthly invoice count low enough to suggest an incomplete export."""
    return f"coalesce({invoices} < {recent_mean} * {literal(settings.limits.volume_drop_pct / 100)}, false)"


def invoice_months(lines: DataFrame, settings: Settings) -> DataFrame:
    """Classify every month from the first invoice to the last as ``present``, ``known_gap`` or ``missing``."""
    monthly_counts = aggregate(
        lines, ["trunc(invoice_date, 'month') AS start"], lines="count(*)"
    )
    month_range = aggregate(
        monthly_counts,
        calendar=months_from("min(start)", "max(start)"),
        seen=f"map_from_entries(collect_list(struct({month_of('start')}, lines)))",
    )
    is_known_gap = one_of("month", settings.known_gaps)
    return project(
        derive(month_range, month="explode(calendar)"),
        "month",
        lines="coalesce(seen[month], 0L)",
        state=f"CASE WHEN lines > 0 THEN 'present' WHEN {is_known_gap} THEN 'known_gap' ELSE 'missing' END",
    )


def find_invoice_gaps(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return ranges of consecutive working days with no invoices that are long enough to suggest a missed export."""
    invoice_dates = aggregate(
        lines.select("invoice_date").distinct(), days="collect_list(invoice_date)"
    )
    return invoice_dates.selectExpr(
        f"inline({missing_day_ranges('days', settings.holidays, settings.limits.empty_run_days)})"
    )


def drift_pct(current: str, baseline: str) -> str:
    """Return SQL for the absolute percentage change from a positive baseline."""
    return percent(f"abs({current} - {baseline})", baseline)


def compute_revenue_drift(
    raw_lines: DataFrame, baseline_days: Sequence[date], settings: Settings
) -> DataFrame:
    """Compare closed-month revenue as of each baseline day with its current value.

    A late-arriving line can supersede an invoice's revenue-bearing line. To avoid rebuilding a snapshot for each
    baseline day, each invoice is reduced to its top-ranked line per interval between baseline days. That line is
    valid from its own interval until a higher-ranked line arrives.
    """
    days = sorted(set(baseline_days))
    if not days:
        raise ValueError("give at least one baseline day")
    current_index = len(days)
    when_clauses = " ".join(
        f"WHEN loaded_on <= {literal(day)} THEN {index}"
        for index, day in enumerate(days)
    )
    candidates = aggregate(
        dated_lines(raw_lines, settings),
        ["invoice_id", f"CASE {when_clauses} ELSE {current_index} END AS since"],
        line=f"min(struct({', '.join(SKU_ORDER)}, row_seq, invoice_date, total_raw))",
    )
    higher_ranked_window = "PARTITION BY invoice_id ORDER BY line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    revenue_by_interval = aggregate(
        derive(
            candidates,
            until=f"coalesce(min(since) OVER ({higher_ranked_window}), {current_index + 1})",
        ),
        ["since", "until", "trunc(line.invoice_date, 'month') AS month"],
        revenue=f"sum({amount_or_zero('line.total_raw')})",
    )

    def sum_closed_revenue(day: date, as_of_index: int) -> str:
        return sum_or_zero(
            "revenue",
            f"month < {literal(day.replace(day=1))} AND since <= {as_of_index} AND {as_of_index} < until",
        )

    row_exprs = (
        f"named_struct('baseline_day', {literal(day)}, 'cutoff', {literal(day.replace(day=1))}, "
        f"'baseline_revenue', {sum_closed_revenue(day, index)}, 'current_revenue', {sum_closed_revenue(day, current_index)})"
        for index, day in enumerate(days)
    )
    return project(
        aggregate(
            revenue_by_interval, days=f"array({', '.join(row_exprs)})"
        ).selectExpr("inline(days)"),
        "*",
        drift_pct=drift_pct("current_revenue", "baseline_revenue"),
        status=f"IF(drift_pct > {literal(settings.limits.revenue_drift_pct)}, 'FAIL', 'OK')",
    )
