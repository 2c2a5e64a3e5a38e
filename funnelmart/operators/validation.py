"""Validation rules that a seller's submission must pass before it is written to the central lead table."""

from pyspark.sql import DataFrame

from funnelmart.functions.dates import is_clock_time, parse_iso_day
from funnelmart.functions.literals import literal, one_of, quoted
from funnelmart.functions.phones import phone_key
from funnelmart.functions.text import contains_any, is_blank, is_filled, label_key
from funnelmart.operators.cleaning import apply_aliases
from funnelmart.operators.frames import derive, derive_once, project
from funnelmart.operators.skew import join_lookup
from funnelmart.settings import Settings

REQUIRED_FIELDS = ("name", "source", "group_raw", "message_type", "chat_page")
CATALOG_FIELDS = (
    "source",
    "group_raw",
    "message_type",
    "chat_page",
    "contact_status",
    "process_status",
    "no_phone_reason",
)
MAX_INLINED_VALUES = 2_000
DUPLICATE_ERROR_CODE = "DUPLICATE_REASON_REQUIRED"

# Maps each error code to (field, message). The first two codes carry their field as a suffix after a colon.
_ERRORS = {
    "REQUIRED": (None, "This field must be filled in."),
    "CATALOG_MISMATCH": (None, "Choose a value from the list."),
    "PHONE_INVALID": ("phone_raw", "This is not a usable phone number."),
    "PHONE_REASON_CONFLICT": (
        "no_phone_reason",
        "The lead has a phone, so clear the reason for having none.",
    ),
    "PHONE_OR_REASON_REQUIRED": (
        "phone_raw",
        "Give a phone, or the reason why there is none.",
    ),
    "LEAD_DATE_INVALID": ("date_raw", "Give the day of the chat as yyyy-MM-dd."),
    "PHONE_REQUIRED_FOR_APPOINTMENT": ("phone_raw", "A booking needs a phone."),
    "APPOINTMENT_DATE_REQUIRED": (
        "appt_date_raw",
        "Give the day of the booking as yyyy-MM-dd.",
    ),
    "APPOINTMENT_BEFORE_LEAD": (
        "appt_date_raw",
        "The booking cannot come before the chat.",
    ),
    "APPOINTMENT_TIME_REQUIRED": (
        "appt_time",
        "Give the time of the booking as HH:mm.",
    ),
    DUPLICATE_ERROR_CODE: (
        "duplicate_reason",
        "Another lead has this phone on this day. Say why this one is different.",
    ),
    "CONFLICT": (None, "The central row has changed since the seller last saw it."),
}


def validate_submissions(
    submissions: DataFrame, catalog: DataFrame, aliases: DataFrame, settings: Settings
) -> DataFrame:
    """Return the submissions with ``source`` normalized, plus ``phone``, ``lead_date``, ``ok`` and all their errors.

    ``errors`` is a comma-separated string, and ``problems`` holds the same errors as ``(code, field, message)``
    structs. Rows are validated independently, so an invalid row never blocks another.
    """
    normalized = derive(
        derive_once(
            apply_aliases(submissions, aliases), "phone", phone_key("phone_raw")
        ),
        lead_date=parse_iso_day("date_raw"),
        _appt_date=parse_iso_day("appt_date_raw"),
        **{f"_{field}": label_key(field) for field in CATALOG_FIELDS},
    )
    errors = f"concat_ws(',', {', '.join(_build_validation_exprs(settings))})"
    validated = derive_once(
        _mark_catalog_matches(normalized, catalog), "errors", errors
    )
    return validated.selectExpr(
        *map(quoted, submissions.columns),
        "phone",
        "lead_date",
        "errors = '' AS ok",
        "errors",
        f"transform({split_errors('errors')}, entry -> {parse_error('entry')}) AS problems",
    )


def split_errors(errors: str) -> str:
    """Return SQL that splits comma-separated errors into an array."""
    return f"array_remove(split({errors}, ','), '')"


def parse_error(error: str) -> str:
    """One error, such as ``REQUIRED:name``, as a struct of ``code``, ``field`` and ``message``."""
    field_map, message_map = (
        "map("
        + ", ".join(
            f"'{code}', {literal(details[index])}" for code, details in _ERRORS.items()
        )
        + ")"
        for index in (0, 1)
    )
    code = f"split_part({error}, ':', 1)"
    field = f"coalesce(get(split({error}, ':'), 1), {field_map}[{code}])"
    return f"named_struct('code', {code}, 'field', {field}, 'message', {message_map}[{code}])"


def _mark_catalog_matches(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``_<field>_listed`` for each label key ``_<field>``. A small catalog is inlined; a large one is joined."""
    entries = project(
        catalog.filter(one_of("field", CATALOG_FIELDS)), "field", key=label_key("value")
    )
    collected = entries.take(MAX_INLINED_VALUES + 1)
    if len(collected) <= MAX_INLINED_VALUES:
        keys = {
            field: sorted({entry.key for entry in collected if entry.field == field})
            for field in CATALOG_FIELDS
        }
        return derive(
            rows,
            **{
                f"_{field}_listed": one_of(f"_{field}", keys[field])
                for field in CATALOG_FIELDS
            },
        )
    for field in CATALOG_FIELDS:
        allowed = project(
            entries.filter(f"field = '{field}'"),
            f"key AS _{field}",
            f"true AS _{field}_listed",
        )
        rows = join_lookup(rows, allowed.distinct(), f"_{field}")
    return rows


def _build_validation_exprs(settings: Settings) -> list[str]:
    """Build SQL expressions that evaluate to error codes or null, in the order errors are reported."""
    has_booked_status = contains_any(
        "concat(_contact_status, '|', _process_status)", settings.booked_statuses
    )
    is_booked = f"({is_filled('appt_date_raw')} OR {is_filled('appt_time')} OR {has_booked_status})"
    return [
        *(
            f"IF({is_blank(field)}, 'REQUIRED:{field}', NULL)"
            for field in REQUIRED_FIELDS
        ),
        f"""CASE
            WHEN phone IS NULL AND {is_filled("phone_raw")} THEN 'PHONE_INVALID'
            WHEN phone IS NOT NULL AND _no_phone_reason != '' THEN 'PHONE_REASON_CONFLICT'
            WHEN phone IS NULL AND _no_phone_reason = '' THEN 'PHONE_OR_REASON_REQUIRED'
        END""",
        *(
            f"IF(_{field} = '' OR _{field}_listed, NULL, 'CATALOG_MISMATCH:{field}')"
            for field in CATALOG_FIELDS
        ),
        "IF(lead_date IS NULL, 'LEAD_DATE_INVALID', NULL)",
        f"""IF({is_booked}, array(
            IF(phone IS NULL, 'PHONE_REQUIRED_FOR_APPOINTMENT', NULL),
            IF(_appt_date IS NULL, 'APPOINTMENT_DATE_REQUIRED', NULL),
            IF(_appt_date < lead_date, 'APPOINTMENT_BEFORE_LEAD', NULL),
            IF({is_clock_time("appt_time")}, NULL, 'APPOINTMENT_TIME_REQUIRED')
        ), NULL)""",
    ]
