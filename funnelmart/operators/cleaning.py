"""Convert raw string tables to typed tables by parsing keys, dates and amounts. Invalid values are never guessed."""

from pyspark.sql import DataFrame

from funnelmart.functions.dates import parse_booking_day, parse_day, parse_month
from funnelmart.functions.literals import literal, quoted
from funnelmart.functions.numbers import amount_or_zero
from funnelmart.functions.phones import phone_key, phone_kind
from funnelmart.functions.text import is_blank, is_filled, label_key, name_key, trimmed
from funnelmart.operators.frames import aggregate, derive, derive_once, project
from funnelmart.operators.skew import (
    get_first_row_per_key,
    flag_first,
    detect_hot_keys,
    join_lookup,
)
from funnelmart.schemas import STORE_METADATA_COLUMNS
from funnelmart.settings import Settings

# Sort order of the lines within an invoice: by SKU, nulls last. Ties are broken by row_seq.
SKU_ORDER = ("sku IS NULL", "sku")


def has_content(df: DataFrame) -> str:
    """Return a SQL predicate that is true when any non-metadata column of ``df`` is non-null."""
    return " OR ".join(
        f"{quoted(name)} IS NOT NULL"
        for name in df.columns
        if name not in STORE_METADATA_COLUMNS
    )


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every non-metadata column is null."""
    return df.filter(has_content(df))


def in_window(date_expr: str, settings: Settings) -> str:
    """Return a SQL predicate that is true for dates in the analysis window, which has no end date."""
    return f"{date_expr} >= {literal(settings.window_start)}"


def parse_leads(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``phone``, ``phone_kind``, ``lead_date``, ``date_defaulted``, ``out_of_range`` and ``booking_date``.

    Only blank dates get the default. Unparseable dates stay null so that they appear in the quality report.

    Empty rows are kept, with ``has_content`` set to false. Detecting them requires reading every column, a cost
    that steps needing only leads with a phone can avoid.
    """
    is_date_blank = is_blank("date_raw")
    parsed = derive_once(
        raw_df,
        "lead_date",
        f"IF({is_date_blank}, {literal(settings.blank_lead_date)}, {parse_day('date_raw')})",
    )
    valid_range = f"{literal(settings.earliest_valid_date)} AND {literal(settings.latest_valid_date)}"
    return derive(
        derive(parsed, phone=phone_key("phone_raw")),
        phone_kind=phone_kind("phone_raw", "phone"),
        date_defaulted=is_date_blank,
        out_of_range=f"coalesce(lead_date NOT BETWEEN {valid_range}, false)",
        booking_date=parse_booking_day("appt_date_raw", "lead_date"),
        has_content=has_content(raw_df),
    )


def clean_invoice_lines(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Return invoice lines since the history start, with ``invoice_date``, ``phone`` and an additive ``revenue``.

    The POS system repeats the invoice total on every line, so only the line flagged ``is_first_line`` keeps it.
    ``is_first_phoneless`` flags one line per invoice in the analysis window whose customer has no phone.
    """
    invoice_lines = flag_first(
        derive(dated_lines(raw_df, settings), phone=phone_key("phone_raw")),
        "invoice_id",
        SKU_ORDER,
        {
            "is_first_line": "true",
            "is_first_phoneless": f"phone IS NULL AND {in_window('invoice_date', settings)}",
        },
        detect_hot_keys(raw_df, "invoice_id"),
    )
    return derive(
        invoice_lines, revenue=f"IF(is_first_line, {amount_or_zero('total_raw')}, 0L)"
    )


def dated_lines(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse ``invoice_date`` and keep invoice lines with a valid date on or after the history start."""
    parsed = derive_once(raw_df, "invoice_date", parse_day("time_raw"))
    return parsed.filter(f"invoice_date >= {literal(settings.history_start)}")


def clean_ad_costs(raw_df: DataFrame) -> DataFrame:
    """Parse ad spend and keep rows with a valid month, a non-blank channel and a positive cost."""
    parsed = derive_once(
        derive_once(raw_df, "month", parse_month("month")),
        "cost",
        amount_or_zero("cost"),
    )
    valid_costs = parsed.filter(
        f"month IS NOT NULL AND {is_filled('channel')} AND cost > 0"
    )
    return project(
        valid_costs,
        "row_seq",
        "month",
        channel=trimmed("channel"),
        ad_id="coalesce(ad_id, '')",
        cost="cost",
    )


def clean_contacts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate contacts to the first row per valid phone, and add a ``name_key`` for matching leads."""
    valid_contacts = derive_once(raw_df, "phone", phone_key("phone_raw")).filter(
        "phone IS NOT NULL"
    )
    deduplicated = get_first_row_per_key(
        project(valid_contacts, "phone", "row_seq", "name", "page"),
        ["phone"],
        "row_seq",
    )
    return project(
        deduplicated, "phone", "row_seq", "name", name_key=name_key("name"), page="page"
    )


def apply_aliases(
    df: DataFrame, aliases: DataFrame, spread_by: str = "row_seq"
) -> DataFrame:
    """Map ``source`` to its canonical name, adding the original ``source_key`` and a ``matched`` flag.

    The latest row for each alias takes precedence, so marketing can correct an entry by appending a row. Aliases are
    not resolved transitively.
    """
    valid_aliases = aliases.filter(f"{is_filled('alias')} AND {is_filled('canonical')}")
    alias_lookup = aggregate(
        valid_aliases,
        [f"{label_key('alias')} AS source_key"],
        _canonical=trimmed("max_by(canonical, row_seq)"),
    )
    joined = join_lookup(
        derive(df, source_key=label_key("source")),
        alias_lookup,
        "source_key",
        spread_by=spread_by,
    )
    return derive(
        joined, source="coalesce(_canonical, source)", matched="_canonical IS NOT NULL"
    ).drop("_canonical")
