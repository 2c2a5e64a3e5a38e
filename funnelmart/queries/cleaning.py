"""Queries for the cleaned tables, plus the row-level output of each cleaning rule for auditing."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart import schemas
from funnelmart.functions.dates import is_yearless, parse_day, parse_month
from funnelmart.functions.literals import literal
from funnelmart.functions.numbers import parse_amount
from funnelmart.functions.phones import phone_key, phone_kind
from funnelmart.functions.text import is_filled
from funnelmart.operators import backfill, classify, cleaning, migration
from funnelmart.operators.frames import derive, project, union_all
from funnelmart.plans.migration import migrate_legacy_export
from funnelmart.plans.model import LINE_COLUMNS
from funnelmart.queries.defaults import SETTINGS, create_store, open_model
from funnelmart.settings import Settings
from funnelmart.sources.tables import Sources


def load_leads(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Load the non-empty rows of the lead sheet, with each lead's phone key and date."""
    return project(
        open_model(spark, data_dir, settings).leads.filter("has_content"),
        "row_seq",
        "phone",
        "phone_kind",
        "lead_date",
        "date_defaulted",
        "out_of_range",
        "name",
        "source",
    )


def load_invoice_lines(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Load dated invoice lines, with each invoice's total on exactly one line so that revenue can be summed."""
    return project(open_model(spark, data_dir, settings).lines, *LINE_COLUMNS)


def load_ad_costs(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Load the valid rows of the manually entered ad spend."""
    return open_model(spark, data_dir, settings).costs


def load_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Load one chat contact per valid phone, with the join key used for name matching."""
    return open_model(spark, data_dir, settings).contacts


def normalize_phones(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the normalized join key and phone type for every raw phone number in every source."""
    tables = (
        schemas.LEADS,
        schemas.APPOINTMENTS,
        schemas.INVOICE_LINES,
        schemas.CONTACTS,
    )
    cells = _cells(spark, data_dir, *((table, "phone_raw") for table in tables))
    return project(
        cells,
        "table_name",
        "row_seq",
        phone=phone_key("cell"),
        phone_kind=phone_kind("cell", "phone"),
    )


def parse_dates(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Parse every raw date in every source."""
    columns = (
        (schemas.LEADS, "date_raw"),
        (schemas.APPOINTMENTS, "appt_date_raw"),
        (schemas.INVOICE_LINES, "time_raw"),
    )
    return project(
        _cells(spark, data_dir, *columns),
        "table_name",
        "row_seq",
        day=parse_day("cell"),
    )


def parse_months(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Parse the month of every ad spend row. A null month marks spend that would be excluded."""
    return project(
        _cells(spark, data_dir, (schemas.AD_COSTS, "month")),
        "row_seq",
        typed="cell",
        month=parse_month("cell"),
    )


def parse_amounts(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Parse every invoice total and ad cost, and flag whether parsing succeeded."""
    cells = _cells(
        spark,
        data_dir,
        (schemas.INVOICE_LINES, "total_raw"),
        (schemas.AD_COSTS, "cost"),
    )
    parsed = derive(cells, number=parse_amount("cell"))
    return project(
        parsed,
        "table_name",
        "row_seq",
        amount="coalesce(number, 0L)",
        readable="number IS NOT NULL",
    )


def infer_appointment_years(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the appointment date of each booked lead, inferring a missing year from the chat date."""
    booked = open_model(spark, data_dir, settings).leads.filter(
        is_filled("appt_date_raw")
    )
    return project(
        booked,
        "row_seq",
        "lead_date",
        yearless=is_yearless("appt_date_raw"),
        appt_date="booking_date",
    )


def apply_source_aliases(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return each lead's source with known misspellings corrected."""
    sources = Sources(spark, data_dir)
    corrected = cleaning.apply_aliases(
        sources[schemas.LEADS], sources[schemas.SOURCE_ALIASES]
    )
    return project(corrected, "row_seq", "source_key", "source", "matched")


def classify_channels(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Classify each lead by marketing channel."""
    leads = open_model(spark, data_dir, settings).leads.filter("has_content")
    return project(
        classify.classify_channels(leads, settings.rules), "row_seq", "channel"
    )


def backfill_phones(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return each lead's phone, backfilling missing ones from chat contacts with a one-to-one name match."""
    leads = open_model(spark, data_dir, settings, backfill=True).leads.filter(
        "has_content"
    )
    return project(leads, "row_seq", "phone", "phone_kind", "filled")


def backfill_stats(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Count the missing phones that the backfill would recover, to help decide whether to enable it."""
    return backfill.backfill_stats(open_model(spark, data_dir, settings).name_matches)


def migrate_legacy_leads(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Convert the legacy lead export to CSV files with the current schema, and return the written rows."""
    return migrate_legacy_export(
        create_store(spark, "migration"), Sources(spark, data_dir)[schemas.LEGACY_LEADS]
    )


def reconcile_migration(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compare counts between the legacy lead export and the migrated leads."""
    legacy = Sources(spark, data_dir)[schemas.LEGACY_LEADS]
    return migration.reconcile_migration(legacy, migration.migrate_leads(legacy))


def _cells(
    spark: SparkSession, data_dir: str, *columns: tuple[schemas.Table, str]
) -> DataFrame:
    sources = Sources(spark, data_dir)
    return union_all(
        *(
            project(
                sources[table], "row_seq", table_name=literal(table.name), cell=name
            )
            for table, name in columns
        )
    )
