"""Render Python values and column names as Spark SQL literals and identifiers."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal


def literal(value: object) -> str:
    """Render a value as a SQL literal. Datetimes keep their wall-clock time regardless of the session time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape ${name}, since Spark substitutes config variables even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
            + "'"
        )
    if isinstance(value, Decimal):
        return f"{value}BD"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, int):
        return str(value).lower()
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array_of(values: Iterable[object], element_type: str) -> str:
    """Build an array literal that keeps its element type when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<{element_type}>)"


def one_of(value: str, choices: Iterable[object]) -> str:
    """Build a null-safe ``IN`` predicate that never returns null. ``choices`` may be empty or contain ``None``."""
    choices = list(choices)
    if not choices:
        return "false"
    return f"coalesce({value} IN ({', '.join(map(literal, choices))}), {value} IS NULL AND {literal(None in choices)})"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"
