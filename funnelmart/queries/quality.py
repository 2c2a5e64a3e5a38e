"""Data-quality checks and their supporting detail queries."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart import schemas
from funnelmart.operators import checks, lead_findings, ledger
from funnelmart.plans.refresh import check_quality
from funnelmart.queries.defaults import SETTINGS, open_model
from funnelmart.session import new_scratch_path
from funnelmart.settings import Settings
from funnelmart.sources.tables import Sources


def quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Write and return the full data-quality report for an initial run."""
    return check_quality(
        Sources(spark, data_dir), new_scratch_path(spark, "quality"), settings
    )


def check_leads(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Run the data-quality checks on the lead sheet."""
    model = open_model(spark, data_dir, settings)
    return checks.check_leads(
        model.leads, model.sources[schemas.SOURCE_ALIASES], settings
    ).drop("note")


def check_invoices(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Run the data-quality checks on the invoice store."""
    return checks.check_invoices(
        open_model(spark, data_dir, settings).dated_lines, settings
    ).drop("note")


def check_master(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Check the master table for data loss and double-counted customers."""
    model = open_model(spark, data_dir, settings).share_lines(details=False)
    return checks.check_master(model.master, model.lines, settings).drop("note")


def check_ad_costs(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Find ad spend with unknown channel names and months that have leads but no spend."""
    model = open_model(spark, data_dir, settings)
    return checks.find_ad_cost_issues(model.people, model.costs)


def check_drift(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute the drift in closed-month revenue since each monthly sign-off."""
    return ledger.compute_revenue_drift(
        Sources(spark, data_dir)[schemas.INVOICE_LINES],
        settings.sign_off_days,
        settings,
    )


def needs_fix(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return lead rows with date issues that must be corrected at the source."""
    return lead_findings.find_lead_date_issues(
        open_model(spark, data_dir, settings).leads, settings
    )


def booked_without_phone(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return booked leads that would drop out of the funnel because the phone number is missing."""
    return lead_findings.find_bookings_without_phone(
        Sources(spark, data_dir)[schemas.LEADS], settings
    )


def day_month_swaps(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Summarise leads by month, flagging months whose dates appear to have been parsed month-first."""
    return lead_findings.detect_day_month_swaps(
        open_model(spark, data_dir, settings).leads, settings
    )


def top_early_dates(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the three most frequent lead dates before the reporting window."""
    return lead_findings.get_top_early_dates(
        open_model(spark, data_dir, settings).leads, settings
    )


def unknown_sources(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the first five lead sources with no match in the alias table."""
    sources = Sources(spark, data_dir)
    return lead_findings.find_unknown_sources(
        sources[schemas.LEADS], sources[schemas.SOURCE_ALIASES]
    )


def monthly_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Aggregate stored invoices and revenue by month, flagging months with a sharp drop in volume."""
    monthly_totals = ledger.compute_ledger_totals(
        ledger.build_ledger_entries(Sources(spark, data_dir)[schemas.INVOICE_LINES])
    )
    return ledger.flag_volume_drops(monthly_totals, settings).drop("lines")


def missing_invoice_months(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Count invoice lines per calendar month to find months that were never loaded."""
    return ledger.invoice_months(
        open_model(spark, data_dir, settings).dated_lines, settings
    )


def empty_day_runs(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Find gaps of three or more consecutive working days without an invoice."""
    return ledger.find_invoice_gaps(
        open_model(spark, data_dir, settings).dated_lines, settings
    )
