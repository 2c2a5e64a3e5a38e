"""Customer lifetime totals, updated incrementally with each load instead of being rebuilt from the full history.

The store holds ``customer_totals`` and, in ``invoices``, each invoice's current revenue-bearing line. That is needed
because a late-arriving line can supersede it, changing the invoice's total or reassigning it to another phone.
"""

from pyspark.sql import DataFrame

from funnelmart.functions.literals import literal
from funnelmart.functions.numbers import amount_or_zero, sum_or_zero
from funnelmart.functions.phones import phone_key
from funnelmart.operators.cleaning import SKU_ORDER, dated_lines
from funnelmart.operators.frames import aggregate, project, union_all
from funnelmart.operators.purchases import IS_PURCHASE
from funnelmart.operators.skew import get_first_row_per_key
from funnelmart.session import checkpoint
from funnelmart.settings import Settings
from funnelmart.sources.keyed_tables import (
    KeyedTable,
    partition_by_month,
    partition_by_prefix,
)
from funnelmart.sources.store import Store

_INVOICES = KeyedTable("invoices", ["invoice_id"], partition_by_prefix("invoice_id"))
_CUSTOMER_TOTALS = KeyedTable(
    "customer_totals", ["phone"], partition_by_month("last_purchase")
)


def merge_load(
    store: Store, load_name: str, raw_lines: DataFrame, settings: Settings
) -> bool:
    """Merge one load, upserting only the affected customers. Returns False if ``load_name`` was already merged."""
    merged_loads = store.state.get("merged_loads", [])
    if load_name in merged_loads:
        return False
    lines = project(
        dated_lines(raw_lines, settings),
        "invoice_id",
        "invoice_date",
        "phone_raw",
        "total_raw",
        precedence=f"struct({', '.join(SKU_ORDER)}, row_seq)",
    )
    invoice_updates = project(
        get_first_row_per_key(lines, ["invoice_id"], "precedence"),
        "invoice_id",
        "precedence",
        "invoice_date",
        phone=phone_key("phone_raw"),
        revenue=amount_or_zero("total_raw"),
    )
    if "invoices" in store:
        invoice_updates, base_totals = _compare_with_stored_invoices(
            invoice_updates, store, raw_lines
        )
    else:
        invoice_updates = checkpoint(invoice_updates)
        base_totals = []
    customers = aggregate(
        union_all(_to_customer_totals(invoice_updates), *base_totals),
        ["phone"],
        total_revenue=sum_or_zero("total_revenue"),
        invoices=sum_or_zero("invoices"),
        first_purchase="min(first_purchase)",
        last_purchase="max(last_purchase)",
    )
    customers = checkpoint(customers)
    store.commit(
        _INVOICES.upsert(invoice_updates),
        _CUSTOMER_TOTALS.upsert(
            customers.filter("invoices > 0"), removed=customers.filter("invoices = 0")
        ),
        state={"merged_loads": [*merged_loads, load_name]},
    )
    return True


def merge_quarterly_loads(
    store: Store, raw_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Merge invoice lines as one load per calendar quarter of ``loaded_on``, and return the customer totals.

    A load is named after its quarter and a fingerprint of its lines, so a rerun merges only the quarters that are
    new or have added or corrected lines.
    """
    content = (
        "to_json(struct(row_seq, invoice_id, sku, time_raw, phone_raw, total_raw))"
    )
    fingerprint_expr = f"count(*) || '/' || hex(bit_xor(xxhash64({content})))"
    quarters = aggregate(
        raw_lines, ["trunc(loaded_on, 'quarter') AS start"], lines=fingerprint_expr
    ).collect()
    for start, fingerprint in sorted(
        quarters, key=lambda quarter: str(quarter.start)
    ) or [(None, 0)]:
        in_quarter = f"loaded_on >= {literal(start)} AND loaded_on < add_months({literal(start)}, 3)"
        merge_load(
            store,
            f"{start}/{fingerprint}",
            raw_lines.filter(in_quarter if start else "loaded_on IS NULL"),
            settings,
        )
    return store.read("customer_totals")


def _compare_with_stored_invoices(
    candidates: DataFrame, store: Store, raw_lines: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the candidates that are new or supersede a stored line, and the affected customers' base totals."""
    stored = project(
        _INVOICES.matching(store, raw_lines),
        "invoice_id",
        held="precedence",
        loser=f"IF({IS_PURCHASE}, phone, NULL)",
    )
    updates = checkpoint(
        candidates.join(stored, "invoice_id", "left").filter(
            "held IS NULL OR precedence <= held"
        )
    )
    superseded = project(
        updates.filter("loser IS NOT NULL"), "invoice_id", phone="loser"
    )
    phones_to_recompute = superseded.select("phone").distinct()

    # Reuse totals for customers who only gain invoices. Recompute the rest, as min/max dates cannot be retracted.
    reused_totals = _CUSTOMER_TOTALS.matching(store, updates.filter(IS_PURCHASE)).join(
        phones_to_recompute, "phone", "left_anti"
    )
    remaining_invoices = _INVOICES.matching(store, superseded, "phone").join(
        superseded.select("invoice_id"), "invoice_id", "left_anti"
    )
    return updates.drop("held", "loser"), [
        reused_totals,
        _to_customer_totals(remaining_invoices),
        phones_to_recompute,
    ]


def _to_customer_totals(invoices: DataFrame) -> DataFrame:
    return project(
        invoices.filter(IS_PURCHASE),
        "phone",
        "invoice_id",
        total_revenue="revenue",
        invoices="1L",
        first_purchase="invoice_date",
        last_purchase="invoice_date",
    )
