"""Keyword rules compiled to SQL. Rules are evaluated in order and the first match wins.

These functions expect uppercase text. Pass a precomputed column so that the text is uppercased once per row
rather than once per keyword.
"""

from collections.abc import Sequence

from funnelmart.functions.literals import literal
from funnelmart.functions.text import contains_any, is_filled, label_key
from funnelmart.settings import KeywordRule, Rules


def matches(upper_text: str, rule: KeywordRule) -> str:
    """Check whether the text matches the rule."""
    conditions = [contains_any(upper_text, [keyword]) for keyword in rule.all_of]
    if rule.any_of:
        conditions.append(contains_any(upper_text, rule.any_of))
    return " AND ".join(conditions)


def first_match(upper_text: str, rules: Sequence[KeywordRule], default: str) -> str:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    branches = [
        f"WHEN {matches(upper_text, rule)} THEN {literal(rule.label)}" for rule in rules
    ]
    return (
        f"CASE {' '.join(branches)} ELSE {literal(default)} END"
        if branches
        else literal(default)
    )


def origin_text(chat_page: str, source: str) -> str:
    """Concatenate and uppercase a lead's chat page and source, delimited so that no keyword matches across both."""
    return f"upper(concat_ws('|', {chat_page}, {source}))"


def channel(upper_origin: str, rules: Rules) -> str:
    """Map an :func:`origin_text` value to its marketing channel."""
    return first_match(upper_origin, rules.channels, "other")


def is_unknown_product(upper_product: str) -> str:
    """Check whether an item or product interest is missing. Spreadsheets export missing values as ``NAN``."""
    return f"coalesce({upper_product}, '') IN ('', 'NAN')"


def product_category(upper_product: str, rules: Rules) -> str:
    """Map an item or product interest to its category."""
    return f"IF({is_unknown_product(upper_product)}, 'unknown', {first_match(upper_product, rules.products, 'other')})"


def product_group(entered_group: str, upper_item: str, rules: Rules) -> str:
    """Return the product group entered by the seller, or infer it from the item if blank."""
    inferred_group = first_match(
        upper_item, rules.product_groups, rules.default_product_group
    )
    return (
        f"IF({is_filled(entered_group)}, {label_key(entered_group)}, {inferred_group})"
    )


def is_entry_offer(upper_item: str, rules: Rules) -> str:
    """Check whether the item is a low-priced introductory offer used to attract new customers."""
    return contains_any(upper_item, rules.entry_offers)
