"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame

from funnelmart.operators.frames import aggregate, project
from funnelmart.operators.groups import join_groups_salted, collect_salts
from funnelmart.operators.skew import join_lookup
from funnelmart.session import save


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(one, other)`` with a representative node of its ``component``.

    The graph is contracted until no edges remain: each iteration maps every node to the lowest-ranked of itself and
    its neighbors. Ranking by node ID collapses a star around a minimum node in one iteration. Every third iteration
    ranks by hash instead (Bögeholz, Brand and Todor, 2020), which shrinks any graph, including long chains, by a
    constant factor.
    """
    merge_history = []
    edges = save(edges.select("one", "other"))
    while not edges.isEmpty():
        adjacency = edges.selectExpr("stack(2, one, other, other, one) AS (node, near)")
        rank_template = (
            f"xxhash64({len(merge_history)}, {{}})"
            if len(merge_history) % 3 == 2
            else "0"
        )
        rank_exprs = (
            f"named_struct('rank', {rank_template.format(endpoint)}, 'name', {endpoint})"
            for endpoint in ("node", "near")
        )
        target_expr = f"min(least({', '.join(rank_exprs)})).name"
        merges = save(
            aggregate(
                adjacency, ["node"], target=target_expr, salts=collect_salts("near")
            )
        )
        merge_history.append(merges)
        for endpoint, opposite in (("one", "other"), ("other", "one")):
            edges = join_groups_salted(
                edges,
                project(
                    merges, "salts", **{endpoint: "node", f"new_{endpoint}": "target"}
                ),
                [endpoint],
                opposite,
            )
        non_loop_edges = edges.filter("new_one != new_other")
        edges = save(
            project(
                non_loop_edges,
                one="greatest(new_one, new_other)",
                other="least(new_one, new_other)",
            ).distinct()
        )

    labels = (
        project(merge_history.pop(), "node", component="target")
        if merge_history
        else project(edges, node="one", component="one")
    )
    for merges in reversed(merge_history):
        joined = join_lookup(
            merges,
            labels.withColumnRenamed("node", "target"),
            "target",
            spread_by="node",
        )
        labels = project(joined, "node", component="coalesce(component, target)")
    return labels
