"""Identity resolution: cluster phones that share a point-of-sale customer code, directly or transitively."""

from pyspark.sql import DataFrame

from funnelmart.functions.text import trimmed
from funnelmart.operators.components import connected_components
from funnelmart.operators.frames import aggregate, derive, project
from funnelmart.operators.groups import with_group_aggregates
from funnelmart.operators.skew import join_lookup
from funnelmart.session import save


def link_customer_identities(lines: DataFrame) -> DataFrame:
    """Return one row per phone with its cluster's ID (the lowest phone in the cluster), size and revenue.

    Small clusters are customers whose value is split across several phones; very large ones come from a shared number.
    Each phone is linked only to the lowest phone with the same code, so a hot code does not produce pairwise edges.
    """
    code_expr = f"nullif({trimmed('customer_code')}, '') AS code"
    phone_codes = save(
        aggregate(
            lines.filter("phone IS NOT NULL"),
            ["phone", code_expr],
            revenue="sum(revenue)",
        )
    )
    anchors = aggregate(
        phone_codes.filter("code IS NOT NULL"), ["code"], anchor="min(phone)"
    )
    phone_anchors = save(
        join_lookup(phone_codes, anchors, "code", spread_by="phone").drop("code")
    )

    edges = project(
        phone_anchors.filter("phone != anchor"), one="phone", other="anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "phone")
    phone_totals = aggregate(
        phone_anchors,
        ["phone"],
        revenue="sum(revenue)",
        codes="count_if(phone = anchor)",
    )
    members = save(
        derive(
            phone_totals.join(components, "phone", "left"),
            component="coalesce(component, phone)",
        )
    )
    measures = {
        "cluster_id": "min(phone)",
        "cluster_phones": "count(*)",
        "cluster_codes": "sum(codes)",
        "cluster_revenue": "sum(revenue)",
    }
    return with_group_aggregates(members, ["component"], "phone", **measures).select(
        "phone", *measures
    )
