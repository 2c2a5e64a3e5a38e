"""Revenue attribution and cost metrics by channel, ad and product.

Revenue is attributed to the channel and month of the buyer's first chat, regardless of invoice date, because that
is when the acquisition cost was incurred. All rates are computed as ratios of sums, not averages of rates.
"""

from pyspark.sql import DataFrame

from funnelmart.functions.dates import month_of
from funnelmart.functions.literals import literal, one_of
from funnelmart.functions.numbers import (
    percent,
    ratio,
    sum_or_zero,
    unit_cost,
    integer_ratio,
)
from funnelmart.functions.text import label_key
from funnelmart.operators.classify import classify_channels
from funnelmart.operators.cleaning import in_window
from funnelmart.operators.customers import IS_CUSTOMER, IS_REPEAT
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.funnel import STAGE_COUNTS
from funnelmart.operators.purchases import IS_PURCHASE
from funnelmart.settings import Settings

_LEAD_MONTH = f"{month_of('lead_date')} AS month"
_CUSTOMER_SUMS = {
    "customers": f"count_if({IS_CUSTOMER})",
    "lifetime_revenue": sum_or_zero("total_revenue"),
}


def channel_efficiency(people: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute cost per lead, customer acquisition cost and return on ad spend by lead month and channel."""
    cohorts = aggregate(
        people,
        [_LEAD_MONTH, "channel"],
        **STAGE_COUNTS,
        revenue=sum_or_zero("revenue"),
        **_CUSTOMER_SUMS,
    )
    channel_window = "OVER (PARTITION BY channel)"
    cohorts = derive(
        cohorts,
        channel_key=label_key("channel"),
        channel_clv=integer_ratio(
            f"sum(lifetime_revenue) {channel_window}",
            f"sum(customers) {channel_window}",
        ),
    )
    spend = aggregate(
        costs, ["month", f"{label_key('channel')} AS channel_key"], spent="sum(cost)"
    )
    return project(
        cohorts.filter("month IS NOT NULL").join(
            spend, ["month", "channel_key"], "left"
        ),
        "month",
        "channel",
        *STAGE_COUNTS,
        "revenue",
        cost="coalesce(spent, 0L)",
        **_returns("revenue"),
        close_pct=percent("buyers", "leads", 2),
        channel_clv="channel_clv",
        clv_to_cac=ratio("channel_clv", "cac", 2),
    )


def kpi_scorecard(people: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute KPIs for each channel with leads, plus a ``TOTAL`` row. ``people`` must include the offer columns.

    ``TOTAL`` also includes spend on channels without leads and revenue from walk-in customers.
    """
    agg_exprs = {
        **STAGE_COUNTS,
        **_CUSTOMER_SUMS,
        "journeys": "count(segment)",
        "attributed_revenue": sum_or_zero("revenue", "lead_date IS NOT NULL"),
        "revenue": sum_or_zero("revenue"),
        "repeaters": f"count_if({IS_REPEAT})",
        "offer_takers": "count(offer_date)",
        "cross_sells": "count_if(cross_sell)",
        "upsells": "count_if(upsell_90d)",
    }
    channels = union_all(
        aggregate(people, ["channel"], **agg_exprs),
        aggregate(costs, ["channel"], cost="sum(cost)"),
    )
    scope_totals = aggregate(
        derive(channels, channel_key=f"explode(array({label_key('channel')}, NULL))"),
        ["channel_key"],
        channel="max(IF(leads > 0, channel, NULL))",
        **{name: sum_or_zero(name) for name in (*agg_exprs, "cost")},
    )
    is_total = "channel_key IS NULL"
    return project(
        scope_totals.filter(f"IF({is_total}, journeys, leads) > 0"),
        f"IF({is_total}, 'TOTAL', channel) AS scope",
        *STAGE_COUNTS,
        phone_pct=percent("with_phone", "leads", 2),
        booked_pct=percent("booked", "leads", 2),
        close_pct=percent("buyers", "leads", 2),
        attributed_revenue="attributed_revenue",
        all_revenue=f"IF({is_total}, revenue, NULL)",
        cost="cost",
        **_returns("attributed_revenue"),
        avg_clv=integer_ratio("lifetime_revenue", "customers"),
        repeat_pct=percent("repeaters", "customers", 2),
        offer_buyers=f"IF({is_total} AND offer_takers > 0, offer_takers, NULL)",
        cross_sell_pct=percent("cross_sells", "offer_buyers", 2),
        upsell_90d_pct=percent("upsells", "offer_buyers", 2),
    )


def ad_efficiency(people: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute leads, buyers, revenue and cost metrics per ad, including ads with only leads or only spend."""
    combined = union_all(
        project(people, "ad_id", "f_inbox", "f_ordered", "revenue"),
        project(costs, "ad_id", "cost"),
    )
    ad_totals = aggregate(
        combined,
        [f"{label_key('ad_id')} AS ad_key"],
        leads=sum_or_zero("f_inbox"),
        buyers=sum_or_zero("f_ordered"),
        revenue=sum_or_zero("revenue"),
        cost=sum_or_zero("cost"),
    )
    return derive(ad_totals.filter("ad_key != ''"), **_returns("revenue"))


def paid_leads_by_month(people: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate leads and revenue by lead month for each paid channel."""
    paid_leads = people.filter(
        f"lead_date IS NOT NULL AND {one_of('channel', settings.assumed_cost_per_lead)}"
    )
    return aggregate(
        paid_leads,
        [_LEAD_MONTH, "channel"],
        leads=sum_or_zero("f_inbox"),
        revenue=sum_or_zero("revenue"),
    )


def spend_scenarios(paid_leads: DataFrame, settings: Settings) -> DataFrame:
    """Simulate ad spend from actual lead counts and assumed costs per lead, rounded to the nearest thousand.

    The output includes the cleaned ad cost columns, so one scenario's rows can be used in place of actual costs.
    Ad IDs are prefixed with ``SIM`` so that simulated spend is not mistaken for actual spend.
    """
    cpl_map, multiplier_map = (
        "map("
        + ", ".join(
            f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
        )
        + ")"
        for mapping in (settings.assumed_cost_per_lead, settings.spend_scenarios)
    )
    return project(
        paid_leads.selectExpr(
            "*", f"explode({multiplier_map}) AS (scenario, multiplier)"
        ),
        "scenario",
        "month",
        "channel",
        "leads",
        "revenue",
        ad_id="upper(concat_ws('-', 'SIM', scenario, left(channel, 3), replace(month, '-')))",
        cost=f"bigint(bround(leads * {cpl_map}[channel] * multiplier, -3))",
        roas=ratio("revenue", "cost", 2),
    )


def revenue_share(people: DataFrame) -> DataFrame:
    """Break down analysis-window revenue by channel and by segment, including walk-ins to show unattributed revenue."""
    subtotals = aggregate(
        people, ["channel", "segment"], revenue=sum_or_zero("revenue")
    ).filter("segment IS NOT NULL")
    unpivoted = subtotals.selectExpr(
        "revenue",
        "stack(2, 'channel', channel, 'segment', segment) AS (dimension, label)",
    )
    totals = aggregate(unpivoted, ["dimension", "label"], revenue="sum(revenue)")
    return derive(
        totals,
        share_pct=percent("revenue", "sum(revenue) OVER (PARTITION BY dimension)"),
    )


def product_demand(labelled_master: DataFrame) -> DataFrame:
    """Aggregate leads, revenue and invoice line counts by product category."""
    return aggregate(
        labelled_master,
        ["product_category"],
        leads=sum_or_zero("f_inbox"),
        revenue=sum_or_zero("revenue"),
        lines="count(line_seq)",
    )


def revenue_scopes(
    leads: DataFrame, invoice_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the four revenue totals used in reports, labelled by scope because they are not comparable."""
    is_in_window = in_window("invoice_date", settings)
    events = union_all(
        project(invoice_lines, "phone", "invoice_date", "revenue"),
        project(
            leads.filter(f"phone IS NOT NULL AND {in_window('lead_date', settings)}"),
            "phone",
            "lead_date",
        ),
    )
    phone_totals = aggregate(
        events,
        ["phone"],
        chats="count(lead_date)",
        recent=sum_or_zero("revenue", is_in_window),
        paid=sum_or_zero("revenue", IS_PURCHASE),
        closed=sum_or_zero("revenue", f"invoice_date < {literal(settings.open_month)}"),
    )
    totals = aggregate(
        phone_totals,
        in_window=sum_or_zero("recent"),
        attributed=sum_or_zero("recent", "chats > 0"),
        lifetime=sum_or_zero("paid"),
        closed_months=sum_or_zero("closed"),
    )
    return totals.unpivot([], totals.columns, "scope", "revenue")


def attribution_compare(
    leads: DataFrame, invoice_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Compare invoice counts and revenue per channel across three attribution models.

    ``first_touch`` and ``last_touch`` consider chats on or before the invoice date; ``cohort`` uses the first chat
    even if it came after the invoice. Chats and invoices are unioned into a timeline with one row per phone and day,
    which avoids a fan-out join between a phone's invoices and chats.
    """
    chats = classify_channels(
        leads.filter(f"phone IS NOT NULL AND {in_window('lead_date', settings)}"),
        settings.rules,
    )
    invoices = invoice_lines.filter(
        f"is_first_line AND {in_window('invoice_date', settings)}"
    )
    timeline = aggregate(
        union_all(
            project(chats, "phone", "row_seq", "channel", day="lead_date"),
            project(invoices, "phone", "revenue", day="invoice_date"),
        ),
        ["phone", "day"],
        opening="min_by(channel, row_seq)",
        closing="max_by(channel, row_seq)",
        invoices="count(revenue)",
        revenue="sum(revenue)",
    )
    window_prefix = (
        "PARTITION BY phone ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    attributed = derive(
        timeline,
        first_touch=f"first(opening, true) OVER ({window_prefix} CURRENT ROW)",
        last_touch=f"last(closing, true) OVER ({window_prefix} CURRENT ROW)",
        cohort=f"first(opening, true) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
    )
    unpivoted = attributed.filter("invoices > 0").unpivot(
        ["invoices", "revenue"],
        ["first_touch", "last_touch", "cohort"],
        "model",
        "credited",
    )
    return aggregate(
        unpivoted,
        ["model", "coalesce(credited, 'unattributed') AS channel"],
        invoices="sum(invoices)",
        revenue="sum(revenue)",
    )


def _returns(revenue_col: str) -> dict[str, str]:
    return {
        "cpl": unit_cost("cost", "leads"),
        "cac": unit_cost("cost", "buyers"),
        "roas": ratio(revenue_col, "cost", 2),
    }
