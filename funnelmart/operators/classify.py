"""Classify channels and products using the keyword rules in the settings."""

from pyspark.sql import DataFrame

from funnelmart.functions import labels
from funnelmart.operators.frames import derive
from funnelmart.settings import Rules


def classify_channels(leads: DataFrame, rules: Rules) -> DataFrame:
    """Add each lead's marketing ``channel``, using the first rule that matches either its chat page or its source."""
    normalized = derive(leads, _origin=labels.origin_text("chat_page", "source"))
    return derive(normalized, channel=labels.channel("_origin", rules)).drop("_origin")


def classify_products(master: DataFrame, rules: Rules) -> DataFrame:
    """Add ``product_category``, ``product_group`` and ``is_entry_offer``.

    The category comes from the purchased item, falling back to the lead's stated interest if there is no purchase.
    """
    normalized = derive(master, _item="upper(item_name)")
    normalized = derive(normalized, _product="coalesce(_item, upper(interest))")
    return derive(
        normalized,
        product_category=labels.product_category("_product", rules),
        product_group=labels.product_group("group_raw", "_item", rules),
        is_entry_offer=labels.is_entry_offer("_item", rules),
    ).drop("_item", "_product")
