"""Helpers for inspecting a DataFrame's executed physical plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def iter_plan_nodes(plan: DataFrame | JavaObject) -> Iterator[JavaObject]:
    """Yield plan nodes in pre-order, including those inside adaptive query stages."""
    node = (
        plan._jdf.queryExecution().executedPlan()
        if isinstance(plan, DataFrame)
        else plan
    )
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = map(node.children().apply, range(node.children().size()))
    for child in children:
        yield from iter_plan_nodes(child)


def get_scan_metrics(executed_df: DataFrame) -> list[dict]:
    """Return the ``columns`` read, file count and row count for each Parquet scan of an executed DataFrame."""
    return [
        {
            "columns": list(node.requiredSchema().fieldNames()),
            **{
                name: node.metrics().apply(name).value()
                for name in ("numFiles", "numOutputRows")
            },
        }
        for node in iter_plan_nodes(executed_df)
        if node.nodeName().startswith("Scan parquet")
    ]


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the plan."""
    return [
        set(node.schema().fieldNames())
        for node in iter_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]
