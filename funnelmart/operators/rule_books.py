"""Complete sets of effective-dated keyword rules, built from the settings or from marketing's rule table."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelmart.functions import labels
from funnelmart.functions.literals import array_of, literal, one_of
from funnelmart.functions.text import is_filled, label_key
from funnelmart.operators.cleaning import apply_aliases
from funnelmart.operators.frames import derive, project, union_all
from funnelmart.operators.keyword_rules import RULE_SCHEMA, RuleIndex
from funnelmart.settings import KeywordRule, Rules, Settings

# The kinds of rule that marketing maintains. Product group rules always come from the settings.
RULE_KINDS = ("source", "channel", "product", "offer")
# Sentinel date earlier than any chat or sale.
MIN_VALID_FROM = date(1600, 1, 1)


@dataclass(frozen=True)
class RuleSet:
    """Metadata for one rule set. The alias table also corrects the sources of chats on or after ``aliases_from``.

    ``baseline`` is the list index of the rule set that this one is compared with.
    """

    name: str
    baseline: int
    effective_from: date | None = None
    aliases_from: date | None = None


@dataclass(frozen=True)
class RuleSets:
    """A list of rule sets (``books``) and a DataFrame of all their ``rules``, whose ``book`` column indexes the list.

    The labelling methods expect the same ``book`` column in their input, which they scan several times.
    """

    books: Sequence[RuleSet]
    rules: DataFrame

    @cached_property
    def index(self) -> RuleIndex:
        return RuleIndex(self.rules)

    def under_each(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per rule set, with the rule set's index in ``book``."""
        return derive(df, book=f"explode(sequence(0, {len(self.books) - 1}))")

    def with_channels(
        self, df: DataFrame, aliases: DataFrame, spread_by: str
    ) -> DataFrame:
        """Set ``channel`` from ``chat_page`` and the corrected ``source``, on the rows that have a ``lead_date``."""
        normalised = apply_aliases(
            derive(df, _typed="source"), aliases, spread_by
        ).drop("source_key", "matched")
        labelled = self.index.label(
            normalised, "_source", "source", "upper(_typed)", "lead_date", spread_by
        )
        aliases_from = f"{array_of((rule_set.aliases_from for rule_set in self.books), 'date')}[book]"
        origin = labels.origin_text(
            "chat_page",
            f"coalesce(_source, IF(lead_date >= {aliases_from}, source, _typed))",
        )
        labelled = self.index.label(
            labelled, "_channel", "channel", origin, "lead_date", spread_by
        )
        channel = "IF(lead_date IS NULL, channel, coalesce(_channel, 'other'))"
        return derive(labelled, source="_typed", channel=channel).drop(
            "_typed", "_source", "_channel"
        )

    def with_categories(
        self, df: DataFrame, product_expr: str, date_expr: str, spread_by: str
    ) -> DataFrame:
        """Add the ``product_category`` of an item or an interest."""
        labelled = self.index.label(
            df,
            "product_category",
            "product",
            f"upper({product_expr})",
            date_expr,
            spread_by,
        )
        is_unknown = labels.is_unknown_product(f"upper({product_expr})")
        return derive(
            labelled,
            product_category=f"IF({is_unknown}, 'unknown', coalesce(product_category, 'other'))",
        )

    def with_groups(
        self, df: DataFrame, default: str, date_expr: str, spread_by: str
    ) -> DataFrame:
        """Add ``product_group`` from the seller-entered ``group_raw``, or infer it from ``item_name`` if blank."""
        labelled = self.index.label(
            df, "product_group", "group", "upper(item_name)", date_expr, spread_by
        )
        inferred = f"coalesce(product_group, {literal(default)})"
        return derive(
            labelled,
            product_group=f"IF({is_filled('group_raw')}, {label_key('group_raw')}, {inferred})",
        )

    def with_offers(self, df: DataFrame, date_expr: str, spread_by: str) -> DataFrame:
        """Add ``entry_offer``: the campaign in which ``item_name`` is an entry offer, or null."""
        return self.index.label(
            df, "entry_offer", "offer", "upper(item_name)", date_expr, spread_by
        )


def build_rule_sets_from_settings(spark: SparkSession, settings: Settings) -> RuleSets:
    """Build ``current`` from the settings, then one rule set per ``rule_versions`` entry, applied to all history.

    A final rule set, ``as_dated``, labels each chat and sale using the version in effect on its date, and is
    compared with ``current``.
    """
    versions = sorted(
        settings.rule_versions, key=lambda version: version.effective_from
    )
    names = ["current", *(v.name for v in versions), "as_dated"]
    start_dates = [v.effective_from for v in versions]
    if len(set(names)) < len(names) or len(set(start_dates)) < len(start_dates):
        raise ValueError("each rule version needs its own name and effective date")
    end_dates = [*(start - timedelta(1) for start in start_dates), None]
    rules, aliases_from = settings.rules, None
    rule_sets = [RuleSet("current", 0, settings.window_start)]
    rows_by_set = [_iter_rule_rows(rules)]
    dated_rows = list(_iter_rule_rows(rules, None, end_dates[0]))
    for i, version in enumerate(versions):
        rules = version.amend(rules)
        aliases_from = aliases_from or (
            version.effective_from if version.correct_sources else None
        )
        rule_sets.append(
            RuleSet(
                version.name, i, version.effective_from, aliases_from and MIN_VALID_FROM
            )
        )
        rows_by_set.append(_iter_rule_rows(rules))
        dated_rows += _iter_rule_rows(rules, version.effective_from, end_dates[i + 1])
    rule_sets.append(RuleSet("as_dated", 0, aliases_from=aliases_from))
    return RuleSets(rule_sets, _create_rules_df(spark, [*rows_by_set, dated_rows]))


def build_rule_sets_from_table(
    rule_versions: DataFrame, settings: Settings
) -> RuleSets:
    """Build ``current`` from the settings, then one rule set per table version, inheriting only product group rules.

    Rows with an unknown kind or a blank label are dropped, as are rows with no keywords or a blank keyword, which
    would match everything. Only the version numbers are collected to the driver.
    """
    versions = sorted(
        version
        for (version,) in rule_versions.select("version").dropna().distinct().collect()
    )
    is_complete = f"size(keywords) > 0 AND forall(array_append(keywords, label), text -> {is_filled('text')})"
    table_rules = project(
        rule_versions.filter(
            f"version IS NOT NULL AND {one_of('kind', RULE_KINDS)} AND {is_complete}"
        ),
        "kind",
        "label",
        "keywords",
        "valid_from",
        "valid_to",
        book=f"int(array_position({array_of(versions, 'int')}, version))",
        precedence="row_seq",
    )
    current_rules = _create_rules_df(
        rule_versions.sparkSession, [_iter_rule_rows(settings.rules)]
    )
    settings_rules = derive(
        current_rules,
        book=f"explode(sequence(0, IF(kind = 'group', {len(versions)}, 0)))",
    )
    rule_sets = [
        RuleSet("current", 0),
        *(RuleSet(f"version_{version}", i) for i, version in enumerate(versions)),
    ]
    return RuleSets(rule_sets, union_all(settings_rules, table_rules))


def _iter_rule_rows(
    rules: Rules, valid_from: date | None = None, valid_to: date | None = None
) -> Iterator[dict]:
    """Yield the configured rules as rows, expanding ``any_of`` into one row per keyword."""
    offers = (
        [KeywordRule("entry_offer", rules.entry_offers)] if rules.entry_offers else []
    )
    by_kind = {
        "channel": rules.channels,
        "product": rules.products,
        "group": rules.product_groups,
        "offer": offers,
    }
    period = {"valid_from": valid_from, "valid_to": valid_to}
    for kind, kind_rules in by_kind.items():
        for rule in kind_rules:
            for alternative in [[keyword] for keyword in rule.any_of] or [[]]:
                yield {
                    "kind": kind,
                    "label": rule.label,
                    "keywords": [*rule.all_of, *alternative],
                    **period,
                }


def _create_rules_df(
    spark: SparkSession, rule_sets: Sequence[Iterable[dict]]
) -> DataFrame:
    rows = [
        row | {"book": i, "precedence": j}
        for i, rules in enumerate(rule_sets)
        for j, row in enumerate(rules)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(RULE_SCHEMA)))
    )
