"""Benchmark decontamination by multi-pattern search (Wu and Manber, 1994), with words as the alphabet."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelmart.llm.frames import deduplicate_by_id, select_document_texts
from funnelmart.llm.words import (
    SPLIT_ON_PUNCTUATION,
    TokenizedTexts,
    list_array,
    offsets,
    concat_ranges,
    split_batches,
    window_hashes,
)
from funnelmart.operators.frames import aggregate, project, union_all
from funnelmart.session import save

_HITS_SCHEMA = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
_BLOCK_WORDS = 2
_LANE_WORDS = 256
_SLOTS_PER_BLOCK = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Find each document's n-gram overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII alphanumerics and characters from other scripts, with ASCII letters lowercased. Every
    ``window_words``-word n-gram of an item is a search pattern; shorter items must match in full. The result has
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), ``spans`` (matched word ranges), ``items`` (matched
    item ids as sorted strings) and ``contaminated``.

    The search tables are shipped to every task, so the benchmark is measured and hash-partitioned into shards of about
    ``shard_bytes``, with one pass over the documents per shard. Texts are searched in full and never shuffled.

    Null and empty texts have no words in either input. Duplicate items count once, and an item with a null id still
    matches but is not listed. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the greatest text. Other
    columns are ignored. An empty benchmark matches nothing, and empty ``docs`` returns no rows.
    """
    texts = select_document_texts(docs)
    items = project(benchmark, item_id="string(item_id)", text="string(text)").filter(
        "text IS NOT NULL"
    )
    total_bytes = (
        aggregate(items, size="sum(octet_length(concat_ws(' ', item_id, text)))")
        .first()
        .size
        or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    shard_hits = []
    for shard in range(num_shards):
        shard_items = (
            items.filter(f"pmod(xxhash64(item_id, text), {num_shards}) = {shard}")
            .distinct()
            .toArrow()
        )
        hits = texts.mapInArrow(
            partial(_search, _BenchmarkIndex(shard_items, window_words)), _HITS_SCHEMA
        )
        shard_hits.append(hits if num_shards == 1 else save(hits))

    merged_hits = aggregate(
        union_all(*shard_hits),
        ["doc_id", "n_words"],
        spans="sort_array(array_distinct(flatten(collect_list(spans))))",
        items="sort_array(array_distinct(array_compact(flatten(collect_list(items)))))",
    )
    n_hit_expr = """aggregate(spans, named_struct('words', 0L, 'reach', 0L), (so_far, span) -> named_struct(
        'words', so_far.words + greatest(0, span.end - greatest(span.start, so_far.reach)),
        'reach', greatest(so_far.reach, span.end))).words"""
    return project(
        merged_hits,
        "doc_id",
        "n_words",
        "spans",
        "items",
        n_hit=n_hit_expr,
        contaminated="size(spans) > 0",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    contaminated_ids = save(
        find_contamination(docs, benchmark, window_words)
        .filter("contaminated")
        .select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        contaminated_ids,
        unique_docs["doc_id"] == contaminated_ids["doc_id"],
        "left_anti",
    )


class _BenchmarkIndex:
    """Search index for one shard, with a table per pattern length so short items do not slow down long ones."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(items["text"], SPLIT_ON_PUNCTUATION)
        encoded_words = pc.dictionary_encode(
            words.spelled(np.arange(len(words.hashes)))
        )
        widths = np.minimum(words.counts, window_words)
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self.tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            starts = words.window_starts(width)
            self.tables.append(
                _PatternTable(
                    words,
                    encoded_words,
                    starts[widths[words.owners(starts)] == width],
                    width,
                )
            )


class _PatternTable:
    """Wu-Manber shift table and suffix buckets for the distinct patterns of one length."""

    def __init__(
        self,
        words: TokenizedTexts,
        encoded_words: pa.DictionaryArray,
        starts: np.ndarray,
        width: int,
    ):
        self.width = width
        self.block = min(_BLOCK_WORDS, width)
        self.vocabulary = encoded_words.dictionary
        ngrams = encoded_words.indices.to_numpy()[starts[:, None] + np.arange(width)]
        self.patterns, first_indices, pattern_ids, pattern_counts = np.unique(
            ngrams, axis=0, return_index=True, return_inverse=True, return_counts=True
        )
        self.items = words.owners(starts[np.argsort(pattern_ids)])
        self.item_bounds = offsets(pattern_counts)

        block_hashes = window_hashes(words.hashes, self.block)
        starts = starts[first_indices]
        max_offset = width - self.block
        min_slots = _SLOTS_PER_BLOCK * min(len(block_hashes), len(starts) * width)
        self.shifts = np.full(
            1 << min_slots.bit_length(), max_offset + 1, np.min_scalar_type(width)
        )
        for offset in range(max_offset + 1):
            self.shifts[self._slots(block_hashes[starts + offset])] = (
                max_offset - offset
            )
        keys = self._bucket_keys(block_hashes, starts)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def occurrences(
        self, words: TokenizedTexts, block_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and pattern id of every match."""
        starts = self._stops(block_hashes) - (self.width - self.block)
        starts = starts[starts + self.width <= words.bounds[words.owners(starts) + 1]]
        keys = self._bucket_keys(block_hashes, starts)
        low = np.searchsorted(self.keys, keys, "left")
        high = np.searchsorted(self.keys, keys, "right")
        starts = np.repeat(starts, high - low)
        pattern_ids = self.bucketed[concat_ranges(low, high - low)]
        for offset in range(self.width):
            expected = self.vocabulary.take(self.patterns[pattern_ids, offset])
            is_match = pc.equal(words.spelled(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def items_of(self, text_indices: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Expand (text, pattern) matches into rows of (text index, benchmark item index)."""
        text_indices, pattern_ids = np.unique(
            np.column_stack([text_indices, pattern_ids]), axis=0
        ).T
        counts = self.item_bounds[pattern_ids + 1] - self.item_bounds[pattern_ids]
        return np.column_stack(
            [
                np.repeat(text_indices, counts),
                self.items[concat_ranges(self.item_bounds[pattern_ids], counts)],
            ]
        )

    def _stops(self, block_hashes: np.ndarray) -> np.ndarray:
        """Find the blocks that may end a pattern. The vectorized scan moves one cursor per lane by the shift table."""
        cursors = np.arange(self.width - self.block, len(block_hashes), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(block_hashes))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(block_hashes[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, block_hashes: np.ndarray) -> np.ndarray:
        return block_hashes.view(np.int64) & (len(self.shifts) - 1)

    def _bucket_keys(self, block_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket patterns by their last block's hash and sort each bucket by the first block's."""
        return (
            block_hashes[starts + self.width - self.block] >> 32 << 32
            | block_hashes[starts] >> 32
        )


def _search(
    benchmark: _BenchmarkIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 << 20):
        words = TokenizedTexts(batch["text"], SPLIT_ON_PUNCTUATION)
        block_hashes = {
            size: window_hashes(words.hashes, size)
            for size in {table.block for table in benchmark.tables}
        }
        spans = [np.empty((0, 2), np.int64)]
        item_matches = [np.empty((0, 2), np.int64)]
        for table in benchmark.tables:
            starts, pattern_ids = table.occurrences(words, block_hashes[table.block])
            spans.append(np.column_stack([starts, starts + table.width]))
            item_matches.append(table.items_of(words.owners(starts), pattern_ids))
        text_indices, item_indices = np.unique(np.concatenate(item_matches), axis=0).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "spans": words.span_lists(*words.merged(*np.concatenate(spans).T)),
                "items": list_array(
                    benchmark.item_ids.take(item_indices),
                    np.searchsorted(text_indices, range(len(batch) + 1)),
                ),
            }
        )
