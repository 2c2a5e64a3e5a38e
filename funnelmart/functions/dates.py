"""Parse manually entered dates as day-first or ISO, never month-first. Years are never corrected."""

from collections.abc import Iterable
from datetime import date

from funnelmart.functions.literals import array_of
from funnelmart.functions.text import SPACE

_YEAR = r"((?!0000)\d{4})"
_PART = r"(\d\d?)"
_ANY_TIME = "(?:[ T].*)?"
_DAY_AND_MONTH = f"{_PART}{SPACE}*[/-]{SPACE}*{_PART}"


def _full_match_pattern(pattern: str) -> str:
    return rf"{SPACE}*+(?:{pattern}){SPACE}*+\z"


def _rewrite_match(text: str, pattern: str, replacement: str) -> str:
    """Rewrite text that fully matches ``pattern``, ignoring surrounding whitespace.

    Non-matching text yields only the literal part of ``replacement``.
    """
    return f"regexp_replace({text}, r'(?s)^(?:{_full_match_pattern(pattern)}|.*)', '{replacement}')"


def _as_date(text: str, pattern: str, iso_replacement: str) -> str:
    return f"try_cast({_rewrite_match(text, pattern, iso_replacement)} AS date)"


def parse_day(text: str) -> str:
    """Parse a date from ``d/m/yyyy``, ``d/m/yy`` (also with ``-`` or ``.``) or ``yyyy-m-d``, ignoring any time."""
    full_year = (
        f"(?:{_PART}[/.-]{_PART}[/.-]{_YEAR}|{_YEAR}-{_PART}-{_PART}){_ANY_TIME}"
    )
    short_year = rf"{_PART}[/.-]{_PART}[/.-](\d\d){_ANY_TIME}"
    return f"coalesce({_as_date(text, full_year, '$3$4-$2$5-$1$6')}, {_as_date(text, short_year, '20$3-$2-$1')})"


def parse_iso_day(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd`` date, the only format that sellers may submit."""
    return _as_date(text, rf"{_YEAR}(-\d\d-\d\d)", "$1$2")


def parse_month(text: str) -> str:
    """Parse a year and month in either order, or any supported date, into ``yyyy-MM``."""
    month_start = _as_date(
        text, f"{_YEAR}[/-]{_PART}|{_PART}[/-]{_YEAR}", "$1$4-$2$3-1"
    )
    return month_of(f"coalesce({month_start}, {parse_day(text)})")


def month_of(date_expr: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"substring(CAST({date_expr} AS string), 1, 7)"


def months_from(start_date: str, end_date: str) -> str:
    """Return an array of ``yyyy-MM`` months from ``start_date`` to ``end_date``, inclusive."""
    start_month = f"trunc({start_date}, 'month')"
    offsets = (
        f"sequence(0, int(months_between(trunc({end_date}, 'month'), {start_month})))"
    )
    return (
        f"transform({offsets}, step -> {month_of(f'add_months({start_month}, step)')})"
    )


def is_clock_time(text: str) -> str:
    """Check whether the text is a time in ``HH:mm`` format. Returns false for null."""
    pattern = _full_match_pattern(r"(?:[01]\d|2[0-3]):[0-5]\d")
    return f"coalesce({text} RLIKE r'^{pattern}', false)"


def is_yearless(text: str) -> str:
    """Check whether the text is a day and month with no year, such as ``15/3``. Returns false for null."""
    return f"coalesce({text} RLIKE r'^{_full_match_pattern(_DAY_AND_MONTH)}', false)"


def parse_booking_day(text: str, chat_date: str) -> str:
    """Parse a booking date. If the year is missing, use the first occurrence on or after ``chat_date``."""
    month_and_day = _rewrite_match(text, _DAY_AND_MONTH, "-$2-$1")
    this_year, next_year = (
        f"try_cast(format_string('%04d', year({chat_date}) + {offset}) || {month_and_day} AS date)"
        for offset in (0, 1)
    )
    return f"IF({is_yearless(text)}, IF({this_year} < {chat_date}, {next_year}, {this_year}), {parse_day(text)})"


def missing_day_ranges(dates: str, holidays: Iterable[date], min_days: int) -> str:
    """Find gaps of at least ``min_days`` days in an array of dates, as ``(first_day, last_day, days)`` structs.

    Holidays count as present, so a holiday ends a gap.
    """
    holidays_in_range = f"filter({array_of(holidays, 'date')}, off -> off BETWEEN array_min({dates}) AND array_max({dates}))"
    present = f"sort_array(array_union({dates}, {holidays_in_range}))"
    gaps = f"""zip_with({present}, slice({present}, 2, size({present})), (one, next) -> named_struct(
        'first_day', date_add(one, 1), 'last_day', date_sub(next, 1), 'days', datediff(next, one) - 1))"""
    return f"filter({gaps}, gap -> gap.days >= {min_days})"
