import re
from collections import Counter

import pytest

from funnelmart.llm import queries, queries_sql
from funnelmart.llm.quality_rules import (
    QualityRule,
    evaluate_quality,
    filter_by_quality,
)
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    text,
    with_edge_case_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _expected_base_metrics(doc_id: int | None, content: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", content or "")
    lines = [line for line in (content or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", content or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_python_reference_on_edge_cases(spark):
    repeated_phrase = generate_words(1, 15)
    edge_cases = [
        text(repeated_phrase, generate_words(2, gap), repeated_phrase)
        for gap in (69, 70)
    ]
    edge_cases += [
        "a " * 8,
        "a " * 9,
        text(generate_words(3, 19)),
        text(generate_words(3, 20)),
    ]
    records = with_edge_case_rows([*edge_cases, "x\n\nx\n \n \nx\r\n<#|>"])
    assert_same_rows(
        evaluate_quality(make_documents_df(spark, records)).select(*BASE_COLUMNS),
        [_expected_base_metrics(*row) for row in records],
    )


def test_each_rule_rejects_violating_document(spark):
    words = generate_words(4, 90)
    lines = [text(words[start : start + 9]) for start in range(0, 90, 9)]
    # Synthetic texts, keyed by the rule they deliberately violate.
    cases = {
        "": text(words),
        "mean_word_length": text(
            [word if word == "the" else word * 3 for word in words]
        ),
        "symbols_per_word": text(words, ["#$%" * 9]),
        "stop_word_share": text([word for word in words if word != "the"]),
        "capital_share": text(words).upper(),
        "digit_share": text(words, [str(10**8 + n) for n in range(70)]),
        "duplicate_line_share": "\n".join(f"{line}\nmenu\nhome" for line in lines),
        "bullet_line_share": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_share": "...\n".join(lines),
    }
    docs_df = make_documents_df(spark, list(enumerate(cases.values())))
    results = rows(
        evaluate_quality(docs_df), "doc_id", "array_join(broken_rules, ',')", "kept"
    )
    assert results == [(doc_id, rule, not rule) for doc_id, rule in enumerate(cases)]
    assert filter_by_quality(docs_df).columns == docs_df.columns and rows(
        filter_by_quality(docs_df), "doc_id"
    ) == [(0,)]


def test_document_over_one_million_words_is_fully_counted_and_rejected(spark):
    word_expr = "IF(n % 9 = 0, 'the', translate(n, '0123456789', 'aeioulmnrs'))"
    text_expr = f"array_join(transform(sequence(1, int(id)), n -> {word_expr}), ' ')"
    quality_df = evaluate_quality(
        spark.range(1_000_000, 1_000_002).selectExpr(
            "id AS doc_id", f"{text_expr} AS text"
        )
    )
    assert rows(quality_df, "n_words", "array_join(broken_rules, ',')") == [
        (1_000_000, ""),
        (1_000_001, "word_count"),
    ]


def test_rules_are_configurable(spark):
    docs_df = make_documents_df(
        spark,
        [(1, text(generate_words(5, 30))), (2, text(generate_words(6, 40))), (3, None)],
    )
    assert rows(
        filter_by_quality(
            docs_df, [QualityRule("word_count", at_least=35)], stop_words=[]
        ),
        "doc_id",
    ) == [(2,)]
    assert rows(filter_by_quality(docs_df, []), "doc_id") == [(1,), (2,)]
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="beauty"):
        evaluate_quality(docs_df, [QualityRule("beauty", at_least=1)])


def test_sample_data_is_evaluated_in_single_projection(spark, data_dir):
    quality_df = queries.quality_verdicts(spark, data_dir)
    assert not re.search(
        "Exchange|Python|Arrow|Generate",
        quality_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_matches_sql(
        quality_df.select(*BASE_COLUMNS), data_dir, queries_sql.BASE_QUALITY
    )
    labelled_df = quality_df.join(queries.table(spark, data_dir, "labels"), "doc_id")
    matches_label = [
        predicted == label
        for predicted, label, failed in rows(
            labelled_df, "kept", "quality = 1", "base_failed"
        )
        if not failed
    ]
    assert sum(matches_label) > 0.97 * len(matches_label)
