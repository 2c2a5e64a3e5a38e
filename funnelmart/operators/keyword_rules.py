"""Match text against a table of ordered keyword rules, using an equi-join that scales to any number of rules.

Text can only match a rule if it contains every n-gram of the rule's keywords. Each rule is therefore indexed by one
such n-gram, its *anchor*, and each distinct text is exploded into n-grams. Joining the two yields candidate pairs,
and only those are checked against the full keywords.
"""

from pyspark.sql import DataFrame

from funnelmart.operators.frames import aggregate, derive, project
from funnelmart.operators.groups import with_group_aggregates
from funnelmart.operators.skew import join_lookup
from funnelmart.session import checkpoint

RULE_SCHEMA = "book int, kind string, precedence bigint, label string, keywords array<string>, valid_from date, valid_to date"
# Keywords are split into n-grams of the longest length that fits; texts are split into n-grams of every length.
_NGRAM_LENGTHS = (8, 4, 2, 1)


class RuleIndex:
    """A reusable n-gram index over rules that follow ``RULE_SCHEMA``.

    A rule assigns its ``label`` to text that contains all its ``keywords`` (case-insensitive literals), on dates
    within its inclusive validity range. The lowest ``precedence`` wins; it must be unique per ``book`` and ``kind``.
    """

    def __init__(self, rules: DataFrame):
        rule_keys = ["book", "kind", "precedence"]
        rules = checkpoint(
            derive(rules, keywords="transform(keywords, keyword -> upper(keyword))")
        )
        when_clauses = "".join(
            f"WHEN length(keyword) >= {size} THEN {_extract_ngrams('keyword', size)} "
            for size in _NGRAM_LENGTHS
        )
        ngrams_expr = f"explode(array_distinct(flatten(transform(keywords, keyword -> CASE {when_clauses}END))))"
        # Anchor on the rarest n-gram so the join stays selective when thousands of rules differ only by campaign code.
        ngram_counts = with_group_aggregates(
            project(rules, *rule_keys, piece=ngrams_expr),
            ["kind", "piece"],
            "precedence",
            n="count(*)",
        )
        anchors = aggregate(
            ngram_counts, rule_keys, piece="min(struct(n, -length(piece), piece)).piece"
        )
        self._anchored = checkpoint(rules.join(anchors, rule_keys))

    def candidates(self, texts: DataFrame, kind: str) -> DataFrame:
        """Join each upper-case ``text`` to the rules of the given ``kind`` whose anchor n-gram it contains."""
        ngrams_expr = f"explode(array_distinct(concat({', '.join(_extract_ngrams('text', size) for size in _NGRAM_LENGTHS)})))"
        return project(texts, "text", piece=ngrams_expr).join(
            self._anchored.filter(f"kind = '{kind}'"), "piece"
        )

    def label(
        self,
        df: DataFrame,
        output_column: str,
        kind: str,
        upper_text: str,
        date_expr: str,
        spread_by: str,
    ) -> DataFrame:
        """Add ``output_column`` with the label of the first matching rule in each row's ``book``, or null if none.

        ``upper_text`` and ``date_expr`` are SQL expressions. Rows with a null date match only undated rules. Each
        distinct text is matched once, and ``df`` is scanned twice.
        """
        keyed = derive(
            df,
            _case=f"named_struct('book', book, 'text', {upper_text}, 'day', {date_expr})",
        )
        lookup_keys = checkpoint(
            project(keyed, "_case").filter("_case.text IS NOT NULL").distinct()
        )
        matches = self.candidates(project(lookup_keys, "_case.text").distinct(), kind)
        matches = matches.filter("forall(keywords, keyword -> contains(text, keyword))")
        is_effective = "(valid_from IS NULL OR day >= valid_from) AND (valid_to IS NULL OR day <= valid_to)"
        effective_matches = (
            project(lookup_keys, "_case", "_case.*")
            .join(matches, ["book", "text"])
            .filter(is_effective)
        )
        labels = checkpoint(
            aggregate(
                effective_matches,
                ["_case"],
                **{output_column: "min_by(label, precedence)"},
            )
        )
        return join_lookup(keyed, labels, "_case", spread_by=spread_by).drop("_case")


def _extract_ngrams(text: str, size: int) -> str:
    return f"regexp_extract_all({text}, '(?s)(?=(.{{{size}}}))', 1)"
