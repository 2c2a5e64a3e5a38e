"""Exact passage deduplication using a sparse suffix array.

Only suffixes that start at a minimiser are indexed. A minimiser is the smallest seed hash in a window of
``min_words`` words (Grabowski and Raniszewski, 2015). Identical windows have it at the same offset, so every
duplicate of that length appears as indexed suffixes with matching left and right contexts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelmart.llm.frames import select_document_texts, join_annotations
from funnelmart.llm.passages import remove_duplicate_passages
from funnelmart.llm.words import (
    TokenizedTexts,
    binary_array,
    binary_values,
    minimisers,
    run_bounds,
    split_batches,
    window_hashes,
)
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.groups import with_group_aggregates
from funnelmart.session import save

_SEED_POSITIONS_SCHEMA = "seed long, doc_id long, position int"
_SUFFIXES_SCHEMA = f"{_SEED_POSITIONS_SCHEMA}, crowded boolean, nearest int, farthest int, before binary, after binary"
_PASSAGES_SCHEMA = "doc_id long, start long, end long, is_copy boolean"
_WORD_BYTES = 4


def dedup_exact_passages(
    docs: DataFrame, min_words: int = 50, crowded: int = 20_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position. Words are split on whitespace and compared by hash after
    ASCII lowercasing. See :func:`~funnelmart.llm.passages.remove_duplicate_passages` for the output. Seeds that occur
    more than ``crowded`` times are treated as skewed keys and spread across tasks; this does not affect the result.

    Texts are never truncated, and null, empty and short texts are unchanged. Rows with a null ``doc_id`` are dropped,
    and the rest are deduplicated by ``doc_id``, keeping the maximum text. Other columns are ignored, and empty input
    returns no rows.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    texts = select_document_texts(docs)
    suffix_array = _SparseSuffixArray(min_words, reach=min_words // 2)

    # A suffix with a unique seed cannot match, so skip fetching and sorting its context.
    seed_positions = save(texts.mapInArrow(suffix_array.retain, _SEED_POSITIONS_SCHEMA))
    duplicate_seeds = with_group_aggregates(
        seed_positions, ["seed"], "doc_id, position", "copies > 1", copies="count(*)"
    )
    candidates = aggregate(
        duplicate_seeds,
        ["doc_id"],
        wanted=f"collect_list(struct(position, copies > {crowded} AS crowded))",
    )
    suffixes = save(
        join_annotations(texts, save(candidates)).mapInArrow(
            suffix_array.fetch, _SUFFIXES_SCHEMA
        )
    )

    sorted_suffixes = (
        suffixes.filter("NOT crowded")
        .repartition("seed")
        .sortWithinPartitions("seed", "after")
    )
    passages = union_all(
        sorted_suffixes.mapInArrow(suffix_array.compare, _PASSAGES_SCHEMA),
        _aggregate_windows(suffixes.filter("crowded"), suffix_array),
    )
    return remove_duplicate_passages(texts, passages)


@dataclass(frozen=True)
class _SparseSuffixArray:
    """Duplicate search stages. A window is a seed plus ``reach`` context words, split between its left and right."""

    min_words: int
    reach: int

    def retain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the seed, document ID and position of each suffix that starts at a minimiser."""
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            seeds, positions, _, _ = self._minimisers(words)
            yield pa.record_batch(self._placed(batch, words, seeds, positions))

    def fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate suffixes with the context ``after`` the seed and, in reverse order, ``before`` it.

        The seed is the minimiser of the windows in which its offset ranges from ``nearest`` to ``farthest``. Context
        words outside all of those windows are zeroed.
        """
        context_offsets = np.arange(self.reach)
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            candidates = batch["wanted"].flatten()
            doc_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
            minimiser_arrays = self._minimisers(words)
            selected = np.searchsorted(
                minimiser_arrays[1],
                words.bounds[doc_indices] + candidates.field("position").to_numpy(),
            )
            seeds, positions, min_offsets, max_offsets = (
                values[selected] for values in minimiser_arrays
            )
            hashes = words.hashes.astype(np.uint32)
            bounds = np.arange(len(selected) + 1) * self.reach
            left_context = hashes.take(
                positions[:, None] - 1 - context_offsets, mode="clip"
            ) * (context_offsets < max_offsets[:, None])
            right_context = hashes.take(
                positions[:, None] + self.min_words - self.reach + context_offsets,
                mode="clip",
            )
            right_context *= context_offsets < self.reach - min_offsets[:, None]
            yield pa.record_batch(
                {
                    **self._placed(batch, words, seeds, positions),
                    "crowded": candidates.field("crowded"),
                    "nearest": min_offsets.astype(np.int32),
                    "farthest": max_offsets.astype(np.int32),
                    "before": binary_array(left_context.ravel(), bounds),
                    "after": binary_array(right_context.ravel(), bounds),
                }
            )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans around each suffix in a sorted partition.

        Longest common prefixes (LCPs) of adjacent suffixes give the match length to the right of the seed. Sorting
        by left context gives the same for the left. A window is a duplicate if suffixes match on both sides.
        """
        for batch in _rebatch_by_seed(batches):
            seeds, doc_ids, positions, min_offsets, max_offsets = (
                batch[name].to_numpy()
                for name in ("seed", "doc_id", "position", "nearest", "farthest")
            )
            left_order = pc.sort_indices(
                batch, [("seed", "ascending"), ("before", "ascending")]
            ).to_numpy()
            right_lcp = self._common_prefixes(seeds, batch["after"])
            left_lcp = self._common_prefixes(
                seeds[left_order], batch["before"].take(left_order)
            )
            left_rank = np.argsort(left_order)
            corpus_order = np.lexsort((positions, doc_ids))

            # Min and max seed offsets of duplicate windows: row 0 covers all occurrences, row 1 excludes the first.
            min_match = np.full((2, len(batch)), self.reach)
            max_match = np.full((2, len(batch)), -1)
            for seed_offset in range(self.reach + 1):
                rows = corpus_order[
                    ((min_offsets <= seed_offset) & (seed_offset <= max_offsets))[
                        corpus_order
                    ]
                ]
                window_keys = (
                    np.cumsum(right_lcp < self.reach - seed_offset)[rows] << 32
                )
                window_keys |= np.cumsum(left_lcp < seed_offset)[left_rank[rows]]
                _, first_indices, inverse, counts = np.unique(
                    window_keys, True, True, True
                )
                for is_copy, duplicate_rows in enumerate(
                    (rows[counts[inverse] > 1], np.delete(rows, first_indices))
                ):
                    min_match[is_copy, duplicate_rows] = np.minimum(
                        min_match[is_copy, duplicate_rows], seed_offset
                    )
                    max_match[is_copy, duplicate_rows] = seed_offset
            max_match[
                0, (min_match[0] == min_match[1]) & (max_match[0] == max_match[1])
            ] = -1
            is_copy, rows = matches = np.nonzero(max_match >= 0)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": positions[rows] - max_match[matches],
                    "end": positions[rows] - min_match[matches] + self.min_words,
                    "is_copy": is_copy > 0,
                }
            )

    def _minimisers(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        seeds = window_hashes(words.hashes, self.min_words - self.reach)
        starts = words.window_starts(self.min_words)
        window_minimisers = minimisers(seeds, starts, self.reach + 1)
        runs = run_bounds(window_minimisers)
        positions = window_minimisers[runs[:-1]]
        return (
            seeds[positions],
            positions,
            positions - starts[runs[1:] - 1],
            positions - starts[runs[:-1]],
        )

    def _common_prefixes(self, seeds: np.ndarray, contexts: pa.Array) -> np.ndarray:
        """Return each context's LCP length with the previous row, in words, or -1 for the first row of a seed."""
        hashes = binary_values(contexts, np.uint32)[0].reshape(-1, self.reach)
        prefix_lengths = np.logical_and.accumulate(
            hashes[1:] == hashes[:-1], axis=1
        ).sum(axis=1)
        return np.append(-1, np.where(seeds[1:] == seeds[:-1], prefix_lengths, -1))

    @staticmethod
    def _placed(
        batch: pa.RecordBatch,
        words: TokenizedTexts,
        seeds: np.ndarray,
        positions: np.ndarray,
    ) -> dict:
        doc_indices = words.owners(positions)
        doc_positions = (positions - words.bounds[doc_indices]).astype(np.int32)
        return {
            "seed": seeds.view(np.int64),
            "doc_id": batch["doc_id"].take(doc_indices),
            "position": doc_positions,
        }


def _aggregate_windows(
    suffixes: DataFrame, suffix_array: _SparseSuffixArray
) -> DataFrame:
    """Find the same duplicates as ``compare`` by counting windows, which lets Spark use map-side aggregation."""
    exploded = derive(suffixes, lead="explode(sequence(nearest, farthest))")
    context_expr = f"left(before, {_WORD_BYTES} * lead), left(after, {_WORD_BYTES} * ({suffix_array.reach} - lead))"
    windows = project(
        exploded,
        "doc_id",
        "seed",
        start="bigint(position - lead)",
        around=f"xxhash64(lead, {context_expr})",
    )
    location = "struct(doc_id, start)"
    duplicates = with_group_aggregates(
        windows,
        ["seed", "around"],
        location,
        "n > 1",
        n="count(*)",
        origin=f"min({location})",
    )
    return project(
        duplicates,
        "doc_id",
        "start",
        end=f"start + {suffix_array.min_words}",
        is_copy=f"{location} != origin",
    )


def _rebatch_by_seed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that all suffixes with the same seed are in one batch."""
    pending = []
    for batch in filter(len, batches):
        if last_run_start := run_bounds(batch["seed"].to_numpy())[-2]:
            yield pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)
