"""Queries for customer journeys, the master table, the funnel and channel performance."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart import schemas
from funnelmart.operators import attribution, funnel, journeys
from funnelmart.operators.frames import project
from funnelmart.queries.defaults import SETTINGS, open_model
from funnelmart.settings import Settings


def first_touch_leads(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return one lead per phone: its earliest chat in the reporting window."""
    return project(
        journeys.get_first_touch_leads(
            open_model(spark, data_dir, settings).leads, settings
        ),
        "phone",
        "row_seq",
        "lead_date",
        "name",
        "chat_page",
        "source",
        "ad_id",
        "interest",
        "seller",
        "chats",
    )


def phoneless_leads(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return chats with no valid phone to link to a sale, with their seller and whether any phone was entered."""
    leads_without_phone = journeys.get_leads_without_phone(
        open_model(spark, data_dir, settings).leads, settings
    )
    return project(
        leads_without_phone,
        "lead_seq",
        "lead_date",
        "channel",
        "phone_kind",
        "name",
        "seller",
    )


def first_appointments(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return each phone's first appointment across the lead rows and the appointments table."""
    model = open_model(spark, data_dir, settings)
    return journeys.get_first_appointments(
        model.leads, model.sources[schemas.APPOINTMENTS]
    )


def customer_journeys(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Assign each known phone to exactly one segment, based on whether it has a lead, a booking and an invoice."""
    return journeys.build_customer_journeys(
        open_model(spark, data_dir, settings).people
    )


def build_master(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Join leads, bookings and invoice lines on phone, with flags that count each phone once."""
    return project(
        open_model(spark, data_dir, settings).share_lines(details=False).master,
        "phone",
        "line_seq",
        "lead_seq",
        "lead_date",
        "appt_date",
        "invoice_date",
        "invoice_id",
        "segment",
        "channel",
        "revenue",
        "days_to_order",
        "prior_buyer",
        "lead_weight",
        *journeys.FUNNEL_FLAGS,
        "f_walkin_order",
    )


def classify_products(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the product labels for each row of the master table."""
    return project(
        open_model(spark, data_dir, settings).share_lines().labelled_master,
        "phone",
        "line_seq",
        "lead_seq",
        "product_category",
        "product_group",
        "is_entry_offer",
    )


def product_demand(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Aggregate leads and revenue by product category."""
    return attribution.product_demand(
        open_model(spark, data_dir, settings).share_lines().labelled_master
    )


def daily_facts(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return daily facts per channel: funnel counts by lead date and revenue by invoice date."""
    return open_model(spark, data_dir, settings).daily_facts


def funnel_daily(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the daily funnel with one row per stage."""
    return open_model(spark, data_dir, settings).funnel_daily


def funnel_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute each funnel stage's conversion rate relative to the previous stage and to all leads."""
    return funnel.compute_funnel_conversion(
        open_model(spark, data_dir, settings).people
    )


def seller_productivity(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute funnel counts, revenue and time to first order per seller and lead month."""
    return funnel.compute_seller_productivity(
        open_model(spark, data_dir, settings).people
    )


def run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return a one-row summary of the run."""
    return open_model(spark, data_dir, settings).summary


def channel_efficiency(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute cost per lead, cost per buyer and return on ad spend by lead month and channel."""
    return open_model(spark, data_dir, settings).channel_efficiency


def kpi_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the KPI scorecard: lead-to-buyer conversion and acquisition costs, overall and per channel."""
    return open_model(spark, data_dir, settings).kpi


def ad_efficiency(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compare each ad's leads, buyers and revenue with its cost."""
    model = open_model(spark, data_dir, settings)
    return attribution.ad_efficiency(model.people, model.costs)


def paid_leads_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Aggregate paid-channel leads and revenue by month, as the baseline for ad budgets."""
    return attribution.paid_leads_by_month(
        open_model(spark, data_dir, settings).people, settings
    )


def spend_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Estimate what-if ad budgets from actual lead counts and assumed costs per lead."""
    return attribution.spend_scenarios(
        paid_leads_by_month(spark, data_dir, settings), settings
    )


def revenue_share(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Break down all revenue in the reporting window by channel and by journey segment."""
    return attribution.revenue_share(open_model(spark, data_dir, settings).people)


def revenue_scopes(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the four revenue totals used in reports, side by side."""
    model = open_model(spark, data_dir, settings)
    return attribution.revenue_scopes(model.leads, model.lines, settings)


def attribution_compare(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compare channel revenue under first-touch, last-touch and lead-cohort attribution."""
    model = open_model(spark, data_dir, settings)
    return attribution.attribution_compare(model.leads, model.lines, settings)
