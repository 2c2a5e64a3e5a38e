"""Assign global row numbers and ranks without sorting a whole table in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.literals import array_of
from funnelmart.operators.frames import aggregate, derive, project
from funnelmart.session import checkpoint, save

# monotonically_increasing_id() uses this many low bits for the row position and the upper bits for the partition ID.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows consecutively by ``order_by``, starting at ``after + 1``. Return the result and its row count.

    Rows are range-partitioned, sorted in parallel and checkpointed. Only the partition sizes are collected to the
    driver, to compute each partition's offset.
    """
    sorted_df = checkpoint(
        project(
            df.orderBy(*order_by),
            "*",
            **{output_column: "monotonically_increasing_id()"},
        )
    )
    partition_expr = f"int(shiftright({output_column}, {_POSITION_BITS}))"
    partition_sizes = dict(
        aggregate(sorted_df, [f"{partition_expr} AS part"], rows="count(*)").collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after,
    )
    row_number_expr = f"{array_of(offsets, 'bigint')}[{partition_expr}] + ({output_column} & {2**_POSITION_BITS - 1}) + 1"
    return derive(sorted_df, **{output_column: row_number_expr}), sum(
        partition_sizes.values()
    )


def add_row_numbers_from_offsets(
    df: DataFrame, group_keys: Sequence[str], position_column: str, output_column: str
) -> DataFrame:
    """Number rows from 1 by ``group_keys`` and ``position_column``, which must be consecutive within each group.

    The input rows are not shuffled or sorted. One offset per group is broadcast, so the number of groups must be
    small (for example, one per file in a table).
    """
    saved_df = save(df)
    group_stats = aggregate(
        saved_df, group_keys, _first=f"min({position_column})", _rows="count(*)"
    )
    offsets = save(
        project(
            group_stats,
            *group_keys,
            _shift=f"sum(_rows) OVER (ORDER BY {', '.join(group_keys)}) - _rows - _first + 1",
        )
    )
    return derive(
        saved_df.join(F.broadcast(offsets), list(group_keys)),
        **{output_column: f"{position_column} + _shift"},
    ).drop("_shift")


def last_row_seq(df: DataFrame) -> int:
    """Return the maximum ``row_seq``, or 0 for an empty table. New rows are numbered after this value."""
    return aggregate(df, last="coalesce(max(row_seq), 0)").collect()[0].last


def get_top_k_rows(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows by the ascending ``order_by`` expressions, with a leading 1-based ``rank`` column."""
    top_rows = df.orderBy(*map(F.expr, order_by)).limit(k)
    return top_rows.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS rank", "*"
    )
