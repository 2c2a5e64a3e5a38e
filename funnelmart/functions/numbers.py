"""Monetary amounts and ratios. Amounts are in whole currency units; undefined ratios are null, never zero or NaN."""

from funnelmart.functions.text import trimmed


def parse_amount(text: str) -> str:
    """Parse an amount as an integer, or return null if invalid. Periods and commas are always thousands separators."""
    stripped = f"replace(replace({text}, '.'), ',')"
    # A cast alone would also accept control characters, and is slow when it fails. Most values need no trimming.
    return rf"""CASE
        WHEN {text} RLIKE r'^\d[\d.,]*\z' THEN try_cast({stripped} AS bigint)
        WHEN {trimmed(stripped)} RLIKE r'^[+-]?\d+\z' THEN try_cast({trimmed(stripped)} AS bigint)
    END"""


def amount_or_zero(text: str) -> str:
    """Parse an amount with :func:`parse_amount`, defaulting to 0 if invalid."""
    return f"coalesce({parse_amount(text)}, 0L)"


def sum_or_zero(value: str, condition: str = "true") -> str:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return f"coalesce(sum(IF({condition}, {value}, NULL)), 0L)"


def ratio(numerator: str, denominator: str, decimals: int | None = None) -> str:
    """Divide, returning null unless the denominator is positive. Rounds half to even if ``decimals`` is given."""
    if decimals is None:
        return f"IF({denominator} > 0, double({numerator}) / {denominator}, NULL)"
    # Scale before dividing so that floating-point error does not affect exact rounding ties.
    scale = 10**decimals
    return f"IF({denominator} > 0, rint(double({numerator}) * {scale} / {denominator}) / {scale} + 0D, NULL)"


def percent(part: str, total: str, decimals: int | None = None) -> str:
    """Return :func:`ratio` as a percentage."""
    return ratio(f"100D * ({part})", total, decimals)


def integer_ratio(numerator: str, denominator: str) -> str:
    """Return :func:`ratio` as an integer, rounding half to even."""
    return f"bigint({ratio(numerator, denominator, 0)})"


def unit_cost(cost: str, units: str) -> str:
    """Compute the cost per lead or buyer. Returns null when there is no spend, because 0 would imply "free"."""
    return integer_ratio(f"IF({cost} > 0, {cost}, NULL)", units)
