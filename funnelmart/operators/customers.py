"""Customer lifetime value (CLV) over all history, not just the analysis window, counting each customer once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelmart.functions.dates import month_of
from funnelmart.functions.labels import is_entry_offer
from funnelmart.functions.literals import array_of, one_of
from funnelmart.functions.numbers import percent, ratio, integer_ratio
from funnelmart.operators.cleaning import in_window
from funnelmart.operators.frames import aggregate, derive, project
from funnelmart.operators.ordering import add_row_numbers
from funnelmart.operators.purchases import IS_PURCHASE
from funnelmart.settings import Settings

IS_CUSTOMER = "invoices > 0"
IS_REPEAT = "invoices > 1"


def customer_dim(people: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per paying phone, with lifetime value, repeat behaviour, first item, origin and value tier."""
    customers = project(
        people.filter(f"is_linked AND {IS_CUSTOMER}"),
        "phone",
        "total_revenue",
        "invoices",
        "first_purchase",
        "last_purchase",
        tenure_days="datediff(last_purchase, first_purchase)",
        is_repeat=IS_REPEAT,
        bought_before_window=f"NOT {in_window('first_purchase', settings)}",
        cohort_month=month_of("first_purchase"),
        avg_order_value=integer_ratio("total_revenue", "invoices"),
        first_item="first_sale.item_name",
        entered_by_offer=is_entry_offer("upper(first_sale.item_name)", settings.rules),
        channel="channel",
        segment="segment",
        source="source",
    )
    return assign_value_tiers(customers)


def assign_value_tiers(customers: DataFrame) -> DataFrame:
    """Add ``value_tier``: exact ``total_revenue`` terciles, ties broken by phone, any remainder in the higher tiers."""
    ranked, count = add_row_numbers(customers, ["total_revenue", "phone"], "_rank")
    tier_expr = f"CASE WHEN 3 * _rank <= {count} THEN 'low' WHEN 3 * _rank <= {2 * count} THEN 'mid' ELSE 'high' END"
    return derive(ranked, value_tier=tier_expr).drop("_rank")


def compute_clv_by_channel(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue and CLV by acquisition channel. Accepts ``people`` or ``customer_dim``."""
    return aggregate(
        customers.filter(f"{IS_CUSTOMER} AND channel IS NOT NULL"),
        ["channel"],
        customers="count(*)",
        total_revenue="sum(total_revenue)",
        avg_clv=ratio("sum(total_revenue)", "count(*)"),
    )


def compute_cohort_value(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue, CLV and repeat rate by first-purchase month.

    Accepts a purchase history or ``customer_dim``.
    """
    return aggregate(
        customers.filter(IS_CUSTOMER),
        [f"{month_of('first_purchase')} AS cohort_month"],
        customers="count(*)",
        total_revenue="sum(total_revenue)",
        avg_clv=ratio("sum(total_revenue)", "count(*)"),
        repeat_pct=percent(f"count_if({IS_REPEAT})", "count(*)"),
    )


def compute_cohort_retention(lines: DataFrame, settings: Settings) -> DataFrame:
    """Compute the retention triangle: active customers by first-purchase month and months since first purchase.

    The percentage is null for months whose invoices are known to be missing, so a data gap is not mistaken for churn.
    """
    monthly_activity = aggregate(
        lines.filter(IS_PURCHASE),
        ["phone", "trunc(invoice_date, 'month') AS month"],
        paid="sum(revenue)",
    )
    monthly_activity = derive(
        monthly_activity, cohort="min(month) OVER (PARTITION BY phone)"
    )
    cohort_months = aggregate(
        monthly_activity, ["cohort", "month"], buyers="count(*)", paid="sum(paid)"
    )
    # The unpartitioned window is safe: this aggregation leaves one row per calendar month.
    cohorts = aggregate(
        cohort_months,
        ["cohort"],
        months="map_from_entries(collect_list(struct(month, struct(buyers, paid))))",
        last_month="max(max(month)) OVER ()",
    )
    grid = derive(
        cohorts,
        months_since="explode(sequence(0, int(months_between(last_month, cohort))))",
    )
    month_expr = "add_months(cohort, months_since)"
    is_known_gap = f"active = 0 AND {one_of(month_of(month_expr), settings.known_gaps)}"
    return project(
        grid,
        cohort_month=month_of("cohort"),
        months_since="months_since",
        cohort_size="months[cohort].buyers",
        active=f"coalesce(months[{month_expr}].buyers, 0L)",
        revenue=f"coalesce(months[{month_expr}].paid, 0L)",
        retention_pct=f"IF({is_known_gap}, NULL, {percent('active', 'cohort_size')})",
    )


def approx_customer_reach(sales: DataFrame) -> DataFrame:
    """Estimate distinct paying phones (about 1% error) and sum exact revenue by month and channel.

    The ``ALL`` subtotals merge the per-group HyperLogLog sketches, so the purchases are scanned only once.
    """
    sketches = aggregate(
        sales.filter(IS_PURCHASE),
        [f"{month_of('invoice_date')} AS month", "channel"],
        phones="hll_sketch_agg(phone, 14)",
        revenue="sum(revenue)",
    )
    expanded = derive(
        derive(sketches, month="explode(array(month, 'ALL'))"),
        channel="explode(array(channel, 'ALL'))",
    )
    return aggregate(
        expanded,
        ["month", "channel"],
        customers="hll_sketch_estimate(hll_union_agg(phones))",
        revenue="sum(revenue)",
    )


def approx_value_quantiles(
    customers: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate CLV percentiles per channel and overall (``TOTAL``), with a relative rank error of at most 0.001."""
    scoped = derive(
        customers.filter(IS_CUSTOMER), scope="explode(array('TOTAL', channel))"
    ).filter("scope IS NOT NULL")
    fractions = array_of((percentile / 100 for percentile in percentiles), "double")
    quantiles = aggregate(
        scoped,
        ["scope"],
        customers="count(*)",
        clv=f"approx_percentile(total_revenue, {fractions}, 1000)",
    )
    exploded = quantiles.selectExpr(
        "*", f"posexplode({array_of(percentiles, 'int')}) AS (place, percentile)"
    )
    return project(exploded, "scope", "percentile", "customers", clv="clv[place]")
