"""Report data quality issues in the lead sheet for manual review. No data is corrected here."""

from pyspark.sql import DataFrame

from funnelmart.functions.dates import month_of, parse_day
from funnelmart.functions.text import contains_any, is_blank, is_filled, label_key
from funnelmart.operators.cleaning import in_window
from funnelmart.operators.frames import aggregate, derive, project
from funnelmart.operators.ordering import get_top_k_rows
from funnelmart.operators.skew import join_lookup
from funnelmart.settings import Settings

# Null unless both dates are known. The year is not inferred, since that would mask the error being checked for.
IS_BOOKED_BEFORE_CHAT = f"{parse_day('appt_date_raw')} < lead_date"


def find_lead_date_issues(leads: DataFrame, settings: Settings) -> DataFrame:
    """Return leads with a suspect date or a booking dated before the chat, one row per lead and reason."""
    is_suspect = (
        f"lead_date IS NULL OR out_of_range OR NOT {in_window('lead_date', settings)}"
    )
    reasons_expr = f"""explode(array(
        IF(NOT date_defaulted AND ({is_suspect}), 'suspect_date', NULL),
        IF({IS_BOOKED_BEFORE_CHAT}, 'appt_before_lead', NULL)))"""
    flagged = derive(leads, reason=reasons_expr).filter("reason IS NOT NULL")
    return project(flagged, "row_seq", "reason", "date_raw", "name", "phone_raw")


def find_bookings_without_phone(raw_leads: DataFrame, settings: Settings) -> DataFrame:
    """Return booked leads with a blank phone. They cannot be joined to a visit and would drop out of the funnel."""
    flagged = project(
        raw_leads.filter(is_blank("phone_raw")),
        "row_seq",
        "name",
        "seller",
        by_date=is_filled("appt_date_raw"),
        by_status=contains_any("upper(process_status)", settings.booked_statuses),
    )
    return flagged.filter("by_date OR by_status")


def summarise_lead_months(
    leads: DataFrame, settings: Settings, **measures: str
) -> DataFrame:
    """Compute the lead count and any extra ``measures`` per month, grouping undated leads under a null month.

    A month is ``suspect`` when it has enough leads but none dated after the 12th, which suggests that a spreadsheet
    swapped day and month. The current month is exempt because it may be incomplete.
    """
    monthly = aggregate(
        leads.filter("has_content"),
        [f"{month_of('lead_date')} AS month"],
        leads="count(*)",
        max_day="max(day(lead_date))",
        **measures,
    )
    min_leads = settings.limits.swap_min_leads
    return derive(
        monthly,
        suspect=f"leads >= {min_leads} AND max_day <= 12 AND month != '{settings.today:%Y-%m}'",
    )


def detect_day_month_swaps(leads: DataFrame, settings: Settings) -> DataFrame:
    """Flag months with a likely day/month swap by running :func:`summarise_lead_months` on dated leads only."""
    return summarise_lead_months(leads.filter("lead_date IS NOT NULL"), settings)


def get_top_early_dates(leads: DataFrame, settings: Settings, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent lead dates before the analysis window. A high count suggests a mistyped year."""
    daily_counts = aggregate(
        leads.filter(f"NOT {in_window('lead_date', settings)}"),
        ["lead_date"],
        leads="count(*)",
    )
    return get_top_k_rows(daily_counts, ["-leads", "lead_date"], k).withColumn(
        "early_leads", aggregate(daily_counts, n="sum(leads)").scalar()
    )


def mark_known_sources(
    df: DataFrame, aliases: DataFrame, spread_by: str = "row_seq"
) -> DataFrame:
    """Add ``is_known``: true if the source is in the alias table (as a canonical spelling or a typo), else null."""
    known_sources = project(
        aliases, source_key=label_key("alias"), is_known="true"
    ).distinct()
    return join_lookup(
        derive(df, source_key=label_key("source")),
        known_sources,
        "source_key",
        spread_by=spread_by,
    )


def find_unknown_sources(
    raw_leads: DataFrame, aliases: DataFrame, k: int = 5
) -> DataFrame:
    """Return the first ``k`` sources missing from the alias table, in lexicographic order."""
    source_counts = aggregate(raw_leads, ["source"], leads="count(*)").filter(
        is_filled("source")
    )
    unknown = project(
        mark_known_sources(source_counts, aliases, "source").filter("is_known IS NULL"),
        "source",
        "leads",
    )
    return get_top_k_rows(unknown, ["source"], k).withColumn(
        "unknown_leads", aggregate(unknown, n="sum(leads)").scalar()
    )
