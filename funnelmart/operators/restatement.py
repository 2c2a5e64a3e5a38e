"""Restate metrics under different rule sets, to separate the effect of rule changes from real business changes."""

from pyspark.sql import DataFrame

from funnelmart.functions.literals import literal
from funnelmart.functions.numbers import sum_or_zero
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.purchases import IS_PURCHASE, aggregate_offer_conversions
from funnelmart.operators.rule_books import RuleSets
from funnelmart.session import checkpoint, save
from funnelmart.settings import Rules

_MEASURES = {"leads": "f_inbox", "buyers": "f_ordered", "revenue": "revenue"}
_PRODUCT = "coalesce(item_name, interest)"
_SALE_DATE = "coalesce(invoice_date, lead_date)"


def relabel_master(
    master: DataFrame,
    aliases: DataFrame,
    rule_sets: RuleSets,
    rule_set_index: int,
    rules: Rules,
) -> DataFrame:
    """Set the master table's ``channel``, ``product_category``, ``product_group`` and ``entry_offer`` from a rule set.

    Channel rules apply as of the chat date. The others apply as of the sale date, or the chat date if there is no sale.
    """
    df = derive(save(master), book=str(rule_set_index))
    row_key = "struct(line_seq, lead_seq, phone)"
    df = save(rule_sets.with_channels(df, aliases, row_key))
    df = rule_sets.with_categories(df, _PRODUCT, _SALE_DATE, row_key)
    df = rule_sets.with_groups(df, rules.default_product_group, _SALE_DATE, row_key)
    return rule_sets.with_offers(df, _SALE_DATE, row_key).drop("book")


def restate_metrics(
    master: DataFrame, lines: DataFrame, aliases: DataFrame, rule_sets: RuleSets
) -> DataFrame:
    """Compute leads, buyers and revenue under each rule set, with the difference from its ``baseline`` in ``*_change``.

    The ``channel``, ``product_category`` and ``entry_offer`` dimensions only relabel the master table, so their totals
    match across rule sets. ``offer_funnel`` is recomputed for each rule set over all ``lines``, with the labels
    ``offer``, ``cross_sell`` and ``upsell``. The output includes every label for every rule set.
    """
    aggs = {name: sum_or_zero(name) for name in _MEASURES}
    metrics = union_all(
        _aggregate_and_relabel(master, aliases, rule_sets),
        _compute_offer_funnels(lines, rule_sets),
    )
    by_label = aggregate(
        aggregate(metrics, ["dimension", "label", "book"], **aggs),
        ["dimension", "label"],
        by_book=f"map_from_entries(collect_list(struct(book, struct({', '.join(_MEASURES)}))))",
    )
    rule_set_structs = ", ".join(
        f"({index}, {rule_set.baseline}, {literal(rule_set.name)}, date({literal(rule_set.effective_from)}))"
        for index, rule_set in enumerate(rule_sets.books)
    )
    return project(
        project(
            by_label,
            "*",
            f"inline(array({rule_set_structs})) AS (book, baseline, rule_version, effective_from)",
        ),
        "rule_version",
        "effective_from",
        "dimension",
        "label",
        **{name: f"coalesce(by_book[book].{name}, 0L)" for name in _MEASURES},
        **{
            f"{name}_change": f"{name} - coalesce(by_book[baseline].{name}, 0L)"
            for name in _MEASURES
        },
    )


def _aggregate_and_relabel(
    master: DataFrame, aliases: DataFrame, rule_sets: RuleSets
) -> DataFrame:
    """Pre-aggregate the master table by the few text and date columns that rules use, then apply each rule set."""
    channel_keys = ("chat_page", "source", "lead_date", "channel")
    df = save(
        project(
            master,
            *channel_keys,
            "item_name",
            *_MEASURES.values(),
            product=_PRODUCT,
            day=_SALE_DATE,
        )
    )

    def aggregate_per_rule_set(*keys: str) -> DataFrame:
        totals = aggregate(
            df,
            keys,
            **{name: sum_or_zero(column) for name, column in _MEASURES.items()},
        )
        return rule_sets.under_each(checkpoint(totals))

    dimensions = {
        "channel": rule_sets.with_channels(
            aggregate_per_rule_set(*channel_keys),
            aliases,
            f"struct({', '.join(channel_keys)})",
        ),
        "product_category": rule_sets.with_categories(
            aggregate_per_rule_set("product", "day"), "product", "day", "product"
        ),
        "entry_offer": rule_sets.with_offers(
            aggregate_per_rule_set("item_name", "day"), "day", "item_name"
        ),
    }
    return union_all(
        *(
            project(
                labelled,
                "book",
                *_MEASURES,
                dimension=literal(name),
                label=f"coalesce({name}, 'other')",
            )
            for name, labelled in dimensions.items()
        )
    )


def _compute_offer_funnels(lines: DataFrame, rule_sets: RuleSets) -> DataFrame:
    labelled = rule_sets.with_offers(
        rule_sets.under_each(lines.filter(IS_PURCHASE)), "invoice_date", "row_seq"
    )
    buyers = aggregate_offer_conversions(
        derive(labelled, is_offer="entry_offer IS NOT NULL"), ["book", "phone"]
    )
    stages_expr = """stack(3,
        'offer', 1, offer_revenue,
        'cross_sell', int(cross_sell), cross_sell_revenue,
        'upsell', int(upsell_revenue > 0), upsell_revenue
    ) AS (label, buyers, revenue)"""
    return project(
        buyers.filter("offer_date IS NOT NULL"),
        "book",
        stages_expr,
        dimension="'offer_funnel'",
    )
