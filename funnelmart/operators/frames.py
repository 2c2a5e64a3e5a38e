"""Wrappers around ``select``, ``withColumns`` and ``groupBy`` that take named SQL expressions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns, then the ``computed`` ones. An expression may reference an earlier alias."""
    return df.selectExpr(
        *kept, *(f"{expression} AS `{name}`" for name, expression in computed.items())
    )


def derive(df: DataFrame, /, **computed: str) -> DataFrame:
    """Add columns, replacing any existing columns with the same name."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in computed.items()}
    )


def derive_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column through a generator, so Spark evaluates it once and in a separate generated method.

    Spark inlines a regular column's expression into every filter that references it, and codegen compiles a long
    chain of such columns into a single method that can be too large for the JVM to optimise.
    """
    return df.withColumn(name, F.expr(f"explode(array({expression}))"))


def aggregate(df: DataFrame, keys: Sequence[str] = (), /, **measures: str) -> DataFrame:
    """Return one row per group, or exactly one row without ``keys``. Each key is a column or ``expression AS name``."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{value} AS `{name}`") for name, value in measures.items())
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
