"""Exact term counts per language and source, without hashing or a Python object per term.

Terms are bucketed by length. Terms of up to 8 or 16 bytes are packed into one or two 64-bit integers and radix-sorted.
Longer terms go into buckets that double in width and are sorted as bytes. Sorting makes identical terms adjacent.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelmart.llm.words import TokenizedTexts, grouped_blocks, concat_ranges
from funnelmart.operators.frames import aggregate

GROUP_COLUMNS = ("lang", "source")

_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + _NON_LETTERS,
    ascii_lowercase.encode() + b" " * len(_NON_LETTERS),
)
_PACKED_BYTES = 16


def count_terms(texts: DataFrame, block_bytes: int = 16 << 20) -> DataFrame:
    """Compute term frequency ``n`` and document frequency ``docs`` per ``lang``, ``source`` and ``term``.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. ``texts`` needs a nullable
    ``text`` and non-null ``lang`` and ``source`` columns. Each task buffers about ``block_bytes`` of text.
    """
    partial_counts = texts.select(*GROUP_COLUMNS, "text").mapInArrow(
        partial(_count_blocks, block_bytes=block_bytes),
        "lang string, source string, term binary, n long, docs long",
    )
    return aggregate(
        partial_counts,
        [*GROUP_COLUMNS, "string(term) AS term"],
        n="sum(n)",
        docs="sum(docs)",
    )


def radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for rows of 64-bit keys (last column most significant), using 16-bit radix passes."""
    order = np.arange(len(keys), dtype=np.int32)
    for digits in np.ascontiguousarray(keys.view("<u2").T):
        # NumPy's stable sort of 16-bit integers is a counting sort.
        order = order[np.argsort(digits[order], kind="stable")]
    return order


def _count_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Count terms per block. Texts are sorted by group, so stable sorts order each term's run by group, then text."""
    for table, bounds in grouped_blocks(batches, GROUP_COLUMNS, block_bytes):
        words = TokenizedTexts(table["text"], _NORMALIZATION_TABLE)
        word_to_doc = np.repeat(np.arange(len(table), dtype=np.int32), words.counts)
        doc_to_group = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
        )
        for positions, keys in _sorted_buckets(words):
            doc_indices = word_to_doc[positions]
            is_run_start = np.ones(len(keys), bool)
            is_run_start[1:] = (keys[1:] != keys[:-1]).any(axis=1) | (
                np.diff(doc_to_group[doc_indices]) != 0
            )
            starts = np.flatnonzero(is_run_start)
            counts = {
                **{
                    name: table[name].take(doc_indices[starts])
                    for name in GROUP_COLUMNS
                },
                "term": pa.array(keys[starts].view(f"S{keys[0].nbytes}").ravel()),
                "n": np.diff(starts, append=len(keys)),
                "docs": np.add.reduceat(
                    is_run_start | (np.diff(doc_indices, prepend=-1) != 0),
                    starts,
                    dtype=np.int64,
                ),
            }
            yield from pa.table(counts).to_batches(max_chunksize=100_000)


def _sorted_buckets(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and zero-padded keys for each length bucket, sorted so identical words are adjacent."""
    lengths, remaining, width = (
        words.ends - words.starts,
        np.arange(len(words.starts)),
        8,
    )
    while len(remaining):
        in_bucket = lengths[remaining] <= width
        positions, remaining = remaining[in_bucket], remaining[~in_bucket]
        if len(positions):
            if width <= _PACKED_BYTES:
                keys = np.column_stack(
                    [words.packed(positions, offset) for offset in range(0, width, 8)]
                )
                order = radix_argsort(keys)
            else:
                sizes = lengths[positions]
                padded = np.zeros(len(positions) * width, np.uint8)
                term_bytes = words.data[concat_ranges(words.starts[positions], sizes)]
                padded[concat_ranges(np.arange(0, len(padded), width), sizes)] = (
                    term_bytes
                )
                keys = padded.view("<u8").reshape(len(positions), -1)
                order = np.argsort(padded.view(f"S{width}"), kind="stable")
            yield positions[order], keys.take(order, axis=0)
        width *= 2
