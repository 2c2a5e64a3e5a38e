import random
import re

import pytest

from funnelmart.llm import line_dedup
from funnelmart.llm.edit_distance import bounded_distance
from funnelmart.llm.line_dedup import dedup_lines, duplicate_lines
from funnelmart.session import save
from tests.comparing import assert_same_rows, rows
from tests.conftest import configured
from tests.llm.corpora import (
    distinct,
    make_documents_df,
    edit_distance,
    edited,
    generate_words,
    text,
    with_edge_case_rows,
)
from tests.samples import make_df


def _expected_duplicates(
    texts: dict, max_edits: int, chars_per_edit: int
) -> list[tuple]:
    def is_near_duplicate(left: str, right: str) -> bool:
        max_distance = min(min(len(left), len(right)) // chars_per_edit, max_edits)
        return (
            abs(len(left) - len(right)) <= max_distance
            and edit_distance(left, right) <= max_distance
        )

    seen, duplicates = set(), []
    for doc_id, content in texts.items():
        for line_no, line in enumerate((content or "").split("\n")):
            if line.strip(" \t\r"):
                if line in seen or any(
                    is_near_duplicate(line, seen_line) for seen_line in seen
                ):
                    duplicates.append((doc_id, line_no, line in seen))
                seen.add(line)
    return duplicates


def _generate_near_duplicates(seed: int, count: int, length: int) -> list[str]:
    rng = random.Random(seed)
    base_lines = [rng.choices("abé😀 ", k=length + n) for n in range(6)]
    lines = [
        "".join(edited(rng.choice(base_lines), rng.randint(0, 5), rng, "abé😀 "))
        for _ in range(count)
    ]
    return [
        "\n".join([*lines[i : i + 3], "", lines[i + 3]]) for i in range(0, count, 4)
    ]


def test_banded_edit_distance_matches_full_levenshtein(spark):
    rng = random.Random(1)
    originals = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 2, 5, 9, 70, 150])))
        for _ in range(600)
    ]
    variants = [
        "".join(edited(list(original), rng.randint(0, 7), rng, "abé😀"))
        for original in originals
    ]
    limits = (0, 1, 2, 5, 30)
    distance_exprs = (
        f"least({bounded_distance('a', 'b', limit)}, {limit + 1})" for limit in limits
    )
    for original, variant, *actual in rows(
        make_df(spark, a=originals, b=variants), "a", "b", *distance_exprs
    ):
        distance = edit_distance(original, variant)
        assert actual == [min(distance, limit + 1) for limit in limits], (
            original,
            variant,
        )


def test_dedup_lines_matches_brute_force(spark):
    records = with_edge_case_rows(
        [
            *_generate_near_duplicates(2, 120, 30),
            *_generate_near_duplicates(4, 120, 14),
            "short\nshort\nshorT\n\n\n",
        ]
    )
    texts = distinct(records)
    duplicates = {
        (doc_id, line_no): is_exact
        for doc_id, line_no, is_exact in _expected_duplicates(texts, 2, 16)
    }
    expected = []
    for doc_id, content in texts.items():
        lines = list(enumerate((content or "").split("\n")))
        exact_flags = [duplicates.get((doc_id, line_no)) for line_no, _ in lines]
        deduped_text = "\n".join(
            line for line_no, line in lines if (doc_id, line_no) not in duplicates
        )
        expected.append(
            (
                doc_id,
                content and deduped_text,
                exact_flags.count(True),
                exact_flags.count(False),
            )
        )
    assert sum(row[3] for row in expected) > 15
    assert_same_rows(dedup_lines(make_documents_df(spark, records)), expected)


@pytest.mark.parametrize(
    "max_edits, chars_per_edit, crowded",
    [(1, 1, 4), (3, 1, 2000), (3, 3, 2000), (2, 4, 6)],
)
def test_finds_all_duplicates_with_custom_thresholds_and_split_buckets(
    spark, max_edits, chars_per_edit, crowded
):
    records = list(enumerate(_generate_near_duplicates(3, 100, 6)))
    result_df = duplicate_lines(
        make_documents_df(spark, records), max_edits, chars_per_edit, crowded
    )
    assert_same_rows(
        result_df, _expected_duplicates(dict(records), max_edits, chars_per_edit)
    )


def test_compares_long_lines_in_full_without_python_udfs(spark):
    line = text(generate_words(4, 4000))
    result_df = duplicate_lines(
        make_documents_df(spark, [(1, line), (2, f"x{line[:-1]}"), (3, f"{line}123")])
    )
    assert rows(result_df) == [(2, 0, False)]
    assert not any(
        node in result_df._jdf.queryExecution().toString()
        for node in ("Python", "Arrow", "Pandas")
    )


def test_finds_near_duplicates_between_ascii_and_multibyte_lines(spark):
    rng, lines = random.Random(5), []
    for pos in range(40):
        ascii_line = "".join(rng.choices("abcdefgh", k=40))
        pair = [ascii_line, f"{ascii_line[:pos]}é😀{ascii_line[pos + pos % 3 :]}"]
        lines += pair if pos % 2 else pair[::-1]
    result_df = duplicate_lines(make_documents_df(spark, list(enumerate(lines))))
    assert_same_rows(result_df, [(doc_id, 0, False) for doc_id in range(1, 80, 2)])


def test_line_scan_codegen_stays_within_jit_method_size_limit(
    spark, monkeypatch, capsys
):
    saved_dfs = []
    monkeypatch.setattr(line_dedup, "save", lambda df: saved_dfs.append(df) or save(df))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        dedup_lines(make_documents_df(spark, [(1, text(generate_words(1, 20)))]))
        saved_dfs[0].explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # HotSpot does not JIT-compile methods larger than 8,000 bytes.
    assert 1000 < max(map(int, method_sizes)) <= 8000


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
