"""Aggregate invoice lines to one row per phone. Doing this before any join avoids join skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelmart.functions.labels import is_entry_offer
from funnelmart.functions.numbers import sum_or_zero
from funnelmart.operators.cleaning import SKU_ORDER, in_window
from funnelmart.operators.frames import aggregate, derive, union_all
from funnelmart.operators.skew import SALT_COLUMN
from funnelmart.settings import Settings

# A purchase is the revenue-bearing line of a paid invoice with a known buyer.
IS_PURCHASE = "phone IS NOT NULL AND revenue > 0"
UPSELL_HORIZONS = (30, 60, 90)


def purchase_history(lines: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate purchases per phone, both within the analysis window and over the full history.

    All phoneless lines are grouped into one row with a null phone.
    """
    return aggregate(
        lines,
        ["phone"],
        **{
            name: f"{agg_func}({expr})"
            for name, (agg_func, expr) in _get_purchase_measures(settings).items()
        },
        window_invoices=f"count(DISTINCT IF({in_window('invoice_date', settings)}, invoice_id, NULL))",
    )


def offer_history(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return :func:`purchase_history` without ``window_invoices``, plus conversions from each phone's first entry offer."""
    flagged_lines = derive(lines, _item=f"IF({IS_PURCHASE}, upper(item_name), NULL)")
    flagged_lines = derive(
        flagged_lines, is_offer=is_entry_offer("_item", settings.rules)
    )
    return aggregate_offer_conversions(
        flagged_lines, ["phone"], **_get_purchase_measures(settings)
    )


def aggregate_offer_conversions(
    lines: DataFrame, buyer_keys: Sequence[str], /, **measures: tuple[str, str]
) -> DataFrame:
    """Return each buyer's first purchase flagged ``is_offer``, its cross-sells and upsells, and any extra ``measures``.

    A non-offer purchase is a cross-sell on the offer date and an upsell on any later date. Lines are pre-aggregated
    per buyer and day, so the size of each window partition is bounded by the number of days.

    If the input is bucketed by buyer and salt, lines with salt 0 are pre-aggregated without a shuffle. The remaining
    lines are aggregated separately, so a buyer may have two intermediate rows for the same day.
    """
    is_non_offer = f"{IS_PURCHASE} AND NOT is_offer"
    daily_aggs = dict(
        **{name: f"{agg_func}({expr})" for name, (agg_func, expr) in measures.items()},
        took_offer="max(is_offer)",
        offer="min(IF(is_offer, struct(invoice_date, invoice_id, item_name, revenue), NULL))",
        other=f"min(IF({is_non_offer}, struct(invoice_date, invoice_id, item_name), NULL))",
        other_revenue=sum_or_zero("revenue", is_non_offer),
    )
    daily_keys = [*buyer_keys, "invoice_date"]
    if SALT_COLUMN in lines.columns:
        unsalted_daily = aggregate(
            lines.filter(f"{SALT_COLUMN} = 0"),
            [*buyer_keys, SALT_COLUMN, "invoice_date"],
            **daily_aggs,
        ).drop(SALT_COLUMN)
        daily = union_all(
            unsalted_daily,
            aggregate(lines.filter(f"{SALT_COLUMN} != 0"), daily_keys, **daily_aggs),
        )
    else:
        daily = aggregate(lines, daily_keys, **daily_aggs)
    offer_date = f"min(IF(took_offer, invoice_date, NULL)) OVER (PARTITION BY {', '.join(buyer_keys)})"
    is_upsell = "invoice_date > offer_date AND other_revenue > 0"
    history = aggregate(
        derive(daily, offer_date=offer_date),
        buyer_keys,
        **{name: f"{agg_func}({name})" for name, (agg_func, _) in measures.items()},
        offer_date="min(offer_date)",
        offer_item="min(offer).item_name",
        offer_revenue="min(offer).revenue",
        cross_sell_revenue=sum_or_zero("other_revenue", "invoice_date = offer_date"),
        upsell_revenue=sum_or_zero("other_revenue", is_upsell),
        days_to_upsell=f"min(IF({is_upsell}, datediff(invoice_date, offer_date), NULL))",
        first_upsell_item=f"min(IF({is_upsell}, other, NULL)).item_name",
    )
    return derive(
        history,
        cross_sell="cross_sell_revenue > 0",
        **{
            f"upsell_{days}d": f"coalesce(days_to_upsell <= {days}, false)"
            for days in UPSELL_HORIZONS
        },
    )


def _get_purchase_measures(settings: Settings) -> dict[str, tuple[str, str]]:
    """Map each measure to its aggregate function and per-line expression. The function also merges partial results."""
    is_in_window = in_window("invoice_date", settings)
    return {
        "revenue": ("sum", f"IF({is_in_window}, revenue, 0L)"),
        "first_order_date": ("min", f"IF({is_in_window}, invoice_date, NULL)"),
        "first_line": (
            "min",
            f"IF({is_in_window}, struct(invoice_date, invoice_id, {', '.join(SKU_ORDER)}, row_seq), NULL)",
        ),
        "prior_buyer": ("max", f"phone IS NOT NULL AND NOT {is_in_window}"),
        "total_revenue": ("sum", f"IF({IS_PURCHASE}, revenue, 0L)"),
        "invoices": ("sum", f"IF({IS_PURCHASE}, 1L, 0L)"),
        "first_purchase": ("min", f"IF({IS_PURCHASE}, invoice_date, NULL)"),
        "last_purchase": ("max", f"IF({IS_PURCHASE}, invoice_date, NULL)"),
        "first_sale": (
            "min",
            f"IF({IS_PURCHASE}, struct(invoice_date, invoice_id, item_name), NULL)",
        ),
    }
