"""Small corpora for testing the text operators. All text is synthetic."""

import random
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column and lambda argument names that the operators use internally.
CONFLICTING_COLUMNS = "n line words counts key salt seed start end found others row score length kept token dropped a.b".split()
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words of up to about 40 bytes, with a stop word at regular intervals."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "tu", "ßa", "on", "vi", "shu", "ep"]
    return [
        (
            "the"
            if i % 9 == 4
            else "".join(
                rng.choices(syllables, k=rng.choice([2, 3, 3, 4, 4, 5] * 9 + [16]))
            )
        )
        for i in range(count)
    ]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def words_of(content: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (content or "").translate(_LOWER))


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0 and append null, empty, blank and very long texts, duplicate IDs and a null ID."""
    edge_cases = [
        None,
        "",
        " \t\n\r",
        "one",
        "😀 non breaking",
        text(generate_words(-1000, 60_000)),
    ]
    duplicate_row = (9001, text(generate_words(-1001, 70)))
    conflicting_rows = [(9002, "a lesser text"), (9002, "the greater text")]
    return [
        *enumerate([*texts, *edge_cases]),
        duplicate_row,
        duplicate_row,
        *conflicting_rows,
        (None, text(generate_words(-1002, 70))),
    ]


def distinct(rows: list[tuple]) -> dict[int, str | None]:
    """Deduplicate as the cross-row operators do, keeping the maximum text per non-null ID, ordered by ID."""
    return dict(
        sorted(
            (row for row in rows if row[0] is not None),
            key=lambda row: (row[0], row[1] or ""),
        )
    )


def make_documents_df(
    spark: SparkSession,
    rows: list[tuple],
    id_col: str = "doc_id",
    content: str = "text",
) -> DataFrame:
    """Build a two-partition DataFrame from (ID, text) rows, with extra null columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, pa.nulls(len(rows), pa.string()))
    table = pa.table(
        {
            id_col: pa.array(ids, pa.int64()),
            content: pa.array(texts, pa.string()),
            **extra_columns,
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def make_labelled_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a two-partition DataFrame from (text, lang, source) rows, with null IDs and conflicting extra columns."""
    column_names = ("text", "lang", "source")
    columns = {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(column_names)
    }
    extra_columns = dict.fromkeys(
        ["doc_id", "term", "block", "rank", *CONFLICTING_COLUMNS],
        pa.nulls(len(rows), pa.string()),
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def find_repeated_words(
    texts: dict[int, str | None], width: int
) -> tuple[dict[int, set], dict[int, set]]:
    """Return each document's word positions in repeated n-grams, both including and excluding first occurrences."""
    ngram_index = defaultdict(list)
    repeated_positions = defaultdict(set)
    copied_positions = defaultdict(set)
    for doc_id, content in texts.items():
        words = words_of(content)
        for start in range(len(words) - width + 1):
            ngram_index[" ".join(words[start : start + width])].append((doc_id, start))
    for occurrences in (
        occurrences for occurrences in ngram_index.values() if len(occurrences) > 1
    ):
        for i, (doc_id, start) in enumerate(occurrences):
            repeated_positions[doc_id].update(range(start, start + width))
            copied_positions[doc_id].update(range(start, start + width) if i else ())
    return repeated_positions, copied_positions


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def edited(items: list, num_edits: int, rng: random.Random, alphabet) -> list:
    """Return a copy of the items with `num_edits` random insertions, deletions or substitutions applied."""
    items = list(items)
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randint(0, len(items)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        items[pos : pos + num_removed] = rng.choices(alphabet, k=num_added)
    return items
