"""The conversion funnel: inbox, phone, booked, ordered."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from funnelmart.functions.dates import month_of
from funnelmart.functions.numbers import percent, ratio, sum_or_zero
from funnelmart.functions.text import label_key
from funnelmart.operators.customers import IS_CUSTOMER, IS_REPEAT
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.journeys import days_to_order
from funnelmart.schemas import MissingColumnsError


class FunnelStage(NamedTuple):
    name: str
    flag: str
    column: str


STAGES = (
    FunnelStage("inbox", "f_inbox", "leads"),
    FunnelStage("phone", "f_phone", "with_phone"),
    FunnelStage("booked", "f_booked", "booked"),
    FunnelStage("ordered", "f_ordered", "buyers"),
)
STAGE_COUNTS = {stage.column: sum_or_zero(stage.flag) for stage in STAGES}


def daily_facts(people: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate funnel counts (by lead date) and revenue (by invoice date) per day and channel.

    A master table can be passed as both inputs.
    """
    combined = union_all(
        project(
            people.filter("lead_date IS NOT NULL"),
            "channel",
            *(stage.flag for stage in STAGES),
            day="lead_date",
        ),
        project(
            sales.filter("invoice_date IS NOT NULL"),
            "channel",
            "revenue",
            "invoice_id",
            day="invoice_date",
        ),
    )
    return aggregate(
        combined,
        ["day", "channel"],
        **STAGE_COUNTS,
        revenue=sum_or_zero("revenue"),
        invoices="count(DISTINCT invoice_id)",
    )


def funnel_daily(daily: DataFrame) -> DataFrame:
    """Unpivot ``daily_facts`` to one row per stage, the long format that funnel charts require."""
    if missing := [
        stage.column for stage in STAGES if stage.column not in daily.columns
    ]:
        raise MissingColumnsError({"daily_facts": missing})
    stack_args = ", ".join(
        f"'{stage.name}', {order}, {stage.column}"
        for order, stage in enumerate(STAGES, 1)
    )
    return daily.selectExpr(
        "day",
        "channel",
        f"stack({len(STAGES)}, {stack_args}) AS (stage, stage_order, customers)",
    )


def compute_funnel_conversion(people: DataFrame) -> DataFrame:
    """Compute each stage's conversion rate from the previous stage and from all leads.

    An order does not require a booking, so a rate can exceed 100%.
    """
    previous = ["0L", *(stage.column for stage in STAGES)]
    stack_args = ", ".join(
        f"'{stage.name}', {i + 1}, {stage.column}, {previous[i]}"
        for i, stage in enumerate(STAGES)
    )
    stages = aggregate(people, **STAGE_COUNTS).selectExpr(
        "leads",
        f"stack({len(STAGES)}, {stack_args}) AS (stage, stage_order, customers, previous)",
    )
    return project(
        stages,
        "stage",
        "stage_order",
        "customers",
        pct_of_previous=percent("customers", "previous"),
        pct_of_inbox=percent("customers", "leads"),
    )


def compute_seller_productivity(people: DataFrame) -> DataFrame:
    """Aggregate funnel counts, revenue and median days to first order per seller and lead month.

    A lead with multiple sellers is counted in full for each of them.
    """
    seller_keys = (
        f"array_remove(array_distinct(split({label_key('seller')}, ' ?, ?')), '')"
    )
    leads = derive(
        people.filter("lead_date IS NOT NULL"), named=f"explode_outer({seller_keys})"
    )
    return aggregate(
        leads,
        [
            "coalesce(named, 'UNASSIGNED') AS seller_key",
            f"{month_of('lead_date')} AS month",
        ],
        **STAGE_COUNTS,
        revenue=sum_or_zero("revenue"),
        close_pct=percent("sum(f_ordered)", "sum(f_inbox)"),
        # Spark's median keeps one count per distinct value, so the aggregation buffer is bounded by the date range.
        median_days_to_order=f"median({days_to_order('first_order_date')})",
    )


def build_run_summary(people: DataFrame, window_lines: DataFrame) -> DataFrame:
    """Build a one-row summary for the run log from ``people`` (with offer columns) and the in-window invoice lines."""
    customer_count = f"count_if({IS_CUSTOMER})"
    offer_buyer_count = "count(offer_date)"
    summary = aggregate(
        people,
        revenue=sum_or_zero("revenue"),
        close_pct=percent("sum(f_ordered)", "sum(f_inbox)"),
        customers=customer_count,
        avg_clv=ratio("sum(total_revenue)", customer_count),
        repeat_pct=percent(f"count_if({IS_REPEAT})", customer_count),
        offer_buyers=offer_buyer_count,
        cross_sell_pct=percent("count_if(cross_sell)", offer_buyer_count),
        upsell_90d_pct=percent("count_if(upsell_90d)", offer_buyer_count),
    )
    invoice_count = aggregate(
        window_lines, invoices="count(DISTINCT invoice_id)"
    ).scalar()
    return summary.withColumn("invoices", invoice_count).selectExpr(
        "revenue", "invoices", *summary.columns[1:]
    )
