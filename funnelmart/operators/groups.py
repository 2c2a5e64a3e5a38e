"""Salted joins between rows and their group aggregates, for data where any group key may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelmart.operators.frames import aggregate, derive

# One salt per bit of a 64-bit mask.
_NUM_SALTS = 64


def collect_salts(spread_by: str) -> str:
    """Return an aggregate for the bitmask of salts a group uses in :func:`join_groups_salted`. Alias it ``salts``."""
    return f"bit_or(shiftleft(1L, {_salt_expr(spread_by)}))"


def join_groups_salted(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join ``rows`` to ``groups`` (one row per group), salting the join key with a hash of ``spread_by``.

    Each group row is replicated only for the salts that its members use, so small groups add no overhead and hot
    keys need not be detected up front. Adaptive query execution splits any partitions that are still too large.
    """
    set_bits = f"filter(sequence(0, {_NUM_SALTS - 1}), bit -> getbit(salts, bit) = 1)"
    used_salts = f"IF(salts > 0 AND bit_count(salts) = 1, array(bit_count(salts - 1)), {set_bits})"
    replicated = derive(groups, salt=f"explode({used_salts})")
    return (
        derive(rows, salt=_salt_expr(spread_by))
        .join(replicated.drop("salts"), [*keys, "salt"])
        .drop("salt")
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    /,
    **measures: str,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Only rows whose group satisfies ``having`` are kept. ``rows`` is scanned twice.
    """
    groups = aggregate(rows, keys, **measures, salts=collect_salts(spread_by)).filter(
        having
    )
    return join_groups_salted(rows, groups, keys, spread_by)


def _salt_expr(spread_by: str) -> str:
    return f"pmod(hash({spread_by}), {_NUM_SALTS})"
