"""Measure entry-offer performance through same-day cross-sells and later upsells."""

from pyspark.sql import Column, DataFrame

from funnelmart.functions.dates import month_of
from funnelmart.functions.numbers import percent, ratio, sum_or_zero
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.purchases import UPSELL_HORIZONS
from funnelmart.settings import Settings

FOLLOW_UP_DAYS = max(UPSELL_HORIZONS)


def entry_offer_funnel(history: DataFrame) -> DataFrame:
    """Return one row per entry-offer buyer, given the output of ``offer_history`` or a people table built from it."""
    return project(
        history.filter("offer_date IS NOT NULL"),
        "phone",
        "offer_date",
        "offer_item",
        "offer_revenue",
        "cross_sell",
        "cross_sell_revenue",
        *(f"upsell_{days}d" for days in UPSELL_HORIZONS),
        "upsell_revenue",
        "days_to_upsell",
        "first_upsell_item",
    )


def compute_offer_performance(funnel: DataFrame, settings: Settings) -> DataFrame:
    """Compute cross-sell and upsell metrics per offer, flagging offers with a small sample of buyers."""
    return aggregate(
        funnel,
        ["offer_item"],
        buyers="count(*)",
        cross_sells="count_if(cross_sell)",
        upsells_90d="count_if(upsell_90d)",
        upsell_90d_pct=percent("count_if(upsell_90d)", "count(*)"),
        avg_days_to_upsell="avg(days_to_upsell)",
        small_sample=f"count(*) < {settings.limits.small_sample}",
    )


def compute_offer_cohort_maturity(funnel: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the upsell rate and maturity per monthly cohort. Shorter follow-up understates recent cohorts' rates."""
    return aggregate(
        derive(
            funnel.withColumn("data_end", _max_invoice_date(lines)),
            observed="datediff(data_end, offer_date)",
        ),
        [f"{month_of('offer_date')} AS offer_month"],
        buyers="count(*)",
        upsells_90d="count_if(upsell_90d)",
        upsell_90d_pct=percent("count_if(upsell_90d)", "count(*)"),
        observed_days="min(observed)",
        mature=f"min(observed) >= {FOLLOW_UP_DAYS}",
        mature_buyers=f"count_if(observed >= {FOLLOW_UP_DAYS})",
    )


def compute_upsell_curve(
    funnel: DataFrame, lines: DataFrame, horizon_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the cumulative upsell rate for each day of follow-up.

    Buyers with no upsell are right-censored at the latest invoice date.
    """
    duration_expr = "coalesce(days_to_upsell, datediff(data_end, offer_date))"
    durations = project(
        funnel.withColumn("data_end", _max_invoice_date(lines)),
        day_no=f"least({duration_expr}, {horizon_days})",
        buyers="1",
        upsells=f"int(days_to_upsell <= {horizon_days})",
    )
    calendar = project(
        funnel.sparkSession.range(1, horizon_days + 1, numPartitions=1),
        day_no="int(id)",
    )
    daily = aggregate(
        union_all(durations, calendar),
        ["day_no"],
        leaving=sum_or_zero("buyers"),
        upsells=sum_or_zero("upsells"),
    )
    # Unpartitioned windows are safe here because there is only one row per follow-up day.
    at_risk = derive(
        daily.filter("day_no > 0"), at_risk="sum(leaving) OVER (ORDER BY day_no DESC)"
    )
    survival_factors = f"collect_list(1 - coalesce({ratio('upsells', 'at_risk')}, 0)) OVER (ORDER BY day_no)"
    return project(
        derive(at_risk, staying=survival_factors),
        "day_no",
        "at_risk",
        "upsells",
        upsell_share="1 - aggregate(staying, 1D, (share, factor) -> share * factor)",
    )


def _max_invoice_date(lines: DataFrame) -> Column:
    return aggregate(lines, day="max(invoice_date)").scalar()
