"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelmart.functions.literals import literal
from funnelmart.llm.frames import let
from funnelmart.operators.frames import project

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"

# The commonest function words of English, German, Spanish, French and Vietnamese.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this have from or are an not
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    de la que el en y los del se las por un para con no una su al es lo
    le les et du une est dans qui pour pas au sur ne ce il à
    và của là có không được cho các những một với này
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A document breaks the rule if its ``measure`` is below ``at_least`` or above ``at_most``.

    Documents of fewer than ``from_words`` words are exempt, as are those for which the measure is undefined.
    """

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


RULES = (
    QualityRule("word_count", at_most=1_000_000),
    QualityRule("mean_word_length", at_least=2.5, at_most=12),
    QualityRule("symbols_per_word", at_most=0.25),
    QualityRule("stop_word_share", at_least=0.03, from_words=50),
    QualityRule("capital_share", at_most=0.5),
    QualityRule("digit_share", at_most=0.4),
    QualityRule("duplicate_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9, from_words=50),
    QualityRule("ellipsis_line_share", at_most=0.5, from_words=50),
)

_WORD = literal(r"[^\x20\x09-\x0D]+")
_BULLET = literal(r"^[ \t]*[-*•‣◦][ \t]")
# Each measure as a ratio of two counts.
_MEASURES = {
    "word_count": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """For each row, ``doc_id``, the counts that the rules rest on, ``base_failed``, ``kept`` and ``broken_rules``.

    Words are runs of anything but ASCII white space, and only lines with a word count. A document fails the base
    test with under 20 words, or if over 30% of them lie in 8-word windows that it has more than once. It is kept
    if it passes that test and breaks no rule.

    Every row is judged by itself and in full, whatever its length: repeated rows and null ids give a row each, and
    other columns are ignored. A null or empty text has no words and fails. An empty table gives no rows.
    """
    return project(docs, "doc_id", verdict=_verdict_expr(rules, stop_words)).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns."""
    return docs.filter(f"{_verdict_expr(rules, stop_words)}.kept")


def _verdict_expr(rules: Sequence[QualityRule], stop_words: Sequence[str]) -> str:
    counts = _count_exprs(stop_words)
    fields = {name: f"counts.{name}" for name in counts}
    return let(
        _struct(
            **fields,
            base_failed="failed",
            kept="NOT failed AND size(broken) = 0",
            broken_rules="broken",
        ),
        body="coalesce(string(text), '')",
        words=f"regexp_extract_all(body, {_WORD}, 0)",
        lines=f"filter(split(body, '\\n'), line -> line RLIKE {_WORD})",
        counts=_struct(**{name: f"bigint({count})" for name, count in counts.items()}),
        failed=f"counts.n_words < {MIN_WORDS} OR 100 * counts.n_repeat_words > {MAX_REPEATED_PERCENT} * counts.n_words",
        broken=f"array_compact(CAST(array({', '.join(map(_rule_name_if_violated, rules))}) AS array<string>))",
    )


def _count_exprs(stop_words: Sequence[str]) -> dict[str, str]:
    spellings = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    return {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _ascii_count(SYMBOLS),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count(),
        "n_stop_words": f"size(filter(words, word -> word IN ({', '.join(map(literal, spellings or ['']))})))",
        "n_capitals": _ascii_count("A-Z"),
        "n_digits": _ascii_count("0-9"),
        "n_lines": "size(lines)",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {_BULLET}))",
        "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
    }


def _ascii_count(characters: str) -> str:
    return f"octet_length(body) - octet_length(regexp_replace(body, {literal(f'[{characters}]')}, ''))"


def _repeated_word_count() -> str:
    """How many words lie in a window that occurs twice.

    Most texts have none, which their windows' hashes prove. Otherwise the windows themselves are sorted, so that
    equal ones are neighbours, and each such window adds the words that the one before it did not cover.
    """
    window = f"slice(words, start, {REPEAT_WINDOW})"
    has_twin = "one.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase)"
    covered = let(
        f"aggregate(transform(hits, (hit, i) -> least({REPEAT_WINDOW}, hit - get(hits, i - 1))), 0, (a, b) -> a + b)",
        windows=f"sort_array(transform(starts, start -> {_struct(phrase=f"array_join({window}, ' ')", at='start')}))",
        hits=f"sort_array(filter(windows, (one, i) -> {has_twin}).at)",
    )
    all_differ = f"size(array_distinct(transform(starts, start -> xxhash64({window})))) = size(starts)"
    counted = let(
        f"IF({all_differ}, 0, {covered})",
        starts=f"sequence(1, size(words) - {REPEAT_WINDOW - 1})",
    )
    return f"IF(size(words) > {REPEAT_WINDOW}, {counted}, 0)"


def _rule_name_if_violated(rule: QualityRule) -> str:
    if rule.measure not in _MEASURES:
        raise ValueError(
            f"unknown measure {rule.measure!r}; choose from {', '.join(_MEASURES)}"
        )
    part, whole = _MEASURES[rule.measure]
    value = f"try_divide(counts.{part}, counts.{whole})" if whole else f"counts.{part}"
    outside = f"{value} < {literal(rule.at_least)} OR {value} > {literal(rule.at_most)}"
    return f"IF(counts.n_words >= {rule.from_words} AND ({outside}), {literal(rule.measure)}, NULL)"


def _struct(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"
