"""Find the seeds that a document shares with earlier documents, in linear time despite seeding at every word.

Score an alignment +1 per matching word and -3 per edit. A 50-word passage with 80% similarity scores at least 10, and
its best-scoring segment starts with four matching words and has at most one edit in the next four. A *short seed* is
therefore four words, and two occurrences of it match if their next four words differ by at most one edit.

Three optimisations limit the number of matches:

- Seeds are shuffled in packed chunks. Most are unique and are dropped by the receiving task.
- Within a repeated passage, matches are emitted only on the *grid*, that is, at every ``seed_spacing``-th word. For
  heavily duplicated text, these matches are run-length encoded and each copy's runs are shuffled as a single row.
- Occurrences of a *crowded* (high-frequency) seed are matched only with its first occurrence. Crowded spans of passage
  length are reseeded with *long seeds*, which only texts that agree end to end can share: one hashes all the words,
  and the other hashes the leading and trailing words together.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelmart.llm.frames import join_annotations
from funnelmart.llm.words import (
    TokenizedTexts,
    binary_array,
    binary_values,
    grouped_blocks,
    list_array,
    might_contain,
    minimisers,
    mix64,
    concat_ranges,
    run_bounds,
    split_batches,
    sort_order,
    window_hashes,
)
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.session import save

# Occurrence thresholds: above the first, a seed is crowded; above the second within one block, it is matched map-side.
_CROWDED, _CROWDED_IN_BLOCK = 4, 16
# One record per word is several times the size of the text, so short seeds are shuffled in rounds to limit disk usage.
_NUM_ROUNDS = 2
_BLOCK_BYTES = 8 << 20
_SHARD_BYTES = 8 << 20
_GROUPS_PER_SHARD = 4
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Result kinds: a direct match; a follower's match with its leader (the seed's first occurrence in the block); the
# leader's own match; a marker for a crowded position.
_MATCH, _FOLLOWS, _LEADS, _IS_CROWDED = range(4)
_PAIR_FIELDS = {
    "doc_id": "i8",
    "position": "i4",
    "source_id": "i8",
    "source_position": "i4",
    "is_gapped": "?",
}
_RESULT_DTYPE = np.dtype([*_PAIR_FIELDS.items(), ("kind", "i1")])
_RESULTS_SCHEMA = "doc_id long, position int, source_id long, source_position int, is_gapped boolean, kind byte"
_RUN_FIELDS = "position", "source_id", "source_position", "is_gapped"
_RUNS_SCHEMA = """doc_id long,
    runs array<struct<position: int, source_id: long, source_position: int, is_gapped: boolean, repeats: int>>"""
# ``sketch`` packs a few hash bits of each following word; ``context`` holds hash bits of the preceding word.
_SEED_FIELDS = {
    "key": "u4",
    "sketch": "u4",
    "context": "u2",
    "doc_id": "i8",
    "position": "i4",
    "leads": "?",
}
_CHUNKS_SCHEMA = ", ".join(
    ["shard long", *(f"`{name}` binary" for name in (*_SEED_FIELDS, "results"))]
)

Seeds = dict[str, np.ndarray]


@dataclass(frozen=True)
class PassageSearchConfig:
    """Similarity thresholds and seeding parameters for duplicate passage detection.

    A passage has at least ``min_words`` words, of which ``min_percent`` percent match exactly, and no gap between
    matching words needs more than ``max_gap_edits`` edits. A short seed spans ``seed_words`` words and allows one edit
    in its second half. Reduce ``seed_words`` when reducing ``min_percent``.
    """

    min_words: int = 50
    min_percent: int = 80
    max_gap_edits: int = 10
    seed_words: int = 8
    seed_spacing: int = 12

    def __post_init__(self):
        if not 2 <= self.seed_words <= min(self.min_words - self.seed_spacing + 1, 16):
            raise ValueError(
                "a seed has 2 to 16 words, and a passage of min_words must not fall between two"
            )

    @property
    def head(self) -> int:
        """Number of leading words in a seed that must match exactly."""
        return self.seed_words // 2


def seed_matches(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the seed matches between each ``doc_id`` and documents with a lower ``source_id``.

    The ``search.head`` words at ``position`` equal those at ``source_position``. Each row encodes ``repeats`` matches,
    spaced ``search.seed_spacing`` words apart in both texts. ``is_gapped`` is true if the seed has an edit before its
    last word. Every span of ``min_words`` words that appears exactly in an earlier document has matches along it
    within that many words.
    """
    return project(seed_matches_by_document(texts, search), "doc_id", "inline(matches)")


def seed_matches_by_document(
    texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return one row per matched ``doc_id``, with its :func:`seed_matches` in an unordered ``matches`` array."""
    seeder = _Seeder(search)
    total_bytes = (
        aggregate(texts, size="coalesce(sum(octet_length(text)), 0)").first().size
    )
    shards = max(
        total_bytes // _SHARD_BYTES,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def match_seeds(
        df: DataFrame, seed_fn: Callable[[pa.RecordBatch], Seeds]
    ) -> DataFrame:
        chunks = df.mapInArrow(
            partial(seeder.deal, seed_fn, shards), _CHUNKS_SCHEMA
        ).groupBy("shard")
        return save(
            chunks.applyInArrow(lambda shard: seeder.pair(shard), _RESULTS_SCHEMA),
            "zstd",
        )

    short_results = union_all(
        *(
            match_seeds(texts, partial(seeder.short_seeds, i))
            for i in range(_NUM_ROUNDS)
        )
    )
    crowded_positions = aggregate(
        short_results.filter(f"kind = {_IS_CROWDED}"),
        ["doc_id"],
        crowded="collect_set(position)",
    )
    long_results = match_seeds(
        join_annotations(texts, save(crowded_positions)), seeder.long_seeds
    )
    # The earliest passage with the same two ends may differ in the middle, so also keep the block leader as a source.
    resolved = _resolve_earliest_sources(
        short_results, seeder, shards
    ), _resolve_earliest_sources(long_results, seeder, shards, keep_own=True)
    return aggregate(
        union_all(*resolved),
        ["doc_id"],
        matches="collect_list(run) || flatten(collect_list(runs))",
    )


def _resolve_earliest_sources(
    results: DataFrame, seeder: "_Seeder", shards: int, keep_own: bool = False
) -> DataFrame:
    """Return the matches, with each follower redirected from its block leader to that leader's earliest source.

    Rows are grouped by the leader's document. A leader's followers all come from its own block, which bounds their
    number. Resolved matches are returned as a ``runs`` array per document and group, and direct matches as one ``run``
    per row.
    """
    group_expr = f"pmod(xxhash64(IF(kind = {_LEADS}, doc_id, source_id)), {shards * _GROUPS_PER_SHARD})"
    groups = derive(
        results.filter(f"kind IN {_FOLLOWS, _LEADS}"), group=group_expr
    ).groupBy("group")
    resolved = groups.applyInArrow(
        lambda table: seeder.pass_on(table, keep_own), _RUNS_SCHEMA
    )
    direct = project(
        results.filter(f"kind = {_MATCH}"),
        "doc_id",
        run=f"struct({', '.join(_RUN_FIELDS)}, 1 AS repeats)",
    )
    return union_all(direct, resolved)


class _Seeder:
    """Executor-side seed generation and matching. A seed's ``key`` keeps all 64 bits until it is packed into a chunk."""

    def __init__(self, search: PassageSearchConfig):
        self.search = search
        self.sketch_words = search.seed_words - search.head
        self.sketch_bits = 32 // self.sketch_words

    def short_seeds(self, round_idx: int, block: pa.RecordBatch) -> Seeds:
        """Return this round's subset of the per-word short seeds, skipping texts too short to be a source."""
        search = self.search
        words = TokenizedTexts(block["text"])
        is_long_enough = 100 * words.counts >= search.min_percent * search.min_words
        starts = concat_ranges(
            words.bounds[:-1],
            np.maximum(words.counts - search.seed_words + 2, 0) * is_long_enough,
        )
        keys = window_hashes(words.hashes, search.head)
        starts = starts[
            (keys[starts] >> 32).astype(np.uint8) % _NUM_ROUNDS == round_idx
        ]
        bits = self.sketch_bits
        sketch = np.zeros(len(starts), np.uint64)
        for offset in reversed(range(search.head, search.seed_words)):
            sketch = (
                sketch << bits
                | words.hashes.take(starts + offset, mode="clip") >> 64 - bits
            )
        return _build_seeds(
            block, words, starts, keys[starts], words.hashes[starts - 1], sketch=sketch
        )

    def long_seeds(self, block: pa.RecordBatch) -> Seeds:
        """Return two long seeds for each ``min_words`` window whose first and last grid positions are ``crowded``."""
        search = self.search
        words = TokenizedTexts(block["text"])
        width = search.min_words
        spacing = search.seed_spacing
        markers = block["crowded"]
        is_crowded = np.zeros(len(words.starts), bool)
        is_crowded[
            words.bounds[pc.list_parent_indices(markers).to_numpy()]
            + markers.flatten().to_numpy()
        ] = True
        starts = words.window_starts(width)
        positions = starts - words.bounds[words.owners(starts)]
        last_seed = width - search.seed_words
        first_grid_offsets = -positions % spacing
        last_grid_offsets = last_seed - (positions + last_seed) % spacing
        starts = starts[
            is_crowded[starts + first_grid_offsets]
            & is_crowded[starts + last_grid_offsets]
        ]
        is_edge = (np.diff(starts, prepend=-2) > 1) | (
            np.diff(starts, append=len(is_crowded) + 1) > 1
        )

        head_hashes, passage_hashes = (
            window_hashes(words.hashes, size) for size in (search.head, width)
        )

        def hash_endpoints(idx: np.ndarray) -> np.ndarray:
            # Choose the trailing words by content (minimiser), so an insertion in the middle need not change them.
            return mix64(
                head_hashes[idx] * _HASH_MULTIPLIER
                + head_hashes[
                    minimisers(
                        head_hashes, idx + width - 2 * search.head + 1, search.head
                    )
                ]
            )

        neighbour_hashes = words.hashes[
            starts - 1
        ] * _HASH_MULTIPLIER + words.hashes.take(starts + width, mode="clip")
        seed_variants = (passage_hashes[starts], neighbour_hashes), (
            hash_endpoints(starts),
            hash_endpoints(starts - 1),
        )
        keys, contexts = (np.column_stack(pair).ravel() for pair in zip(*seed_variants))
        return _build_seeds(
            block, words, starts.repeat(2), keys, contexts, is_edge=is_edge.repeat(2)
        )

    def deal(
        self,
        seed_fn: Callable[[pa.RecordBatch], Seeds],
        shards: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Hash-partition each block's seeds into one packed chunk per shard.

        For a seed that is frequent within a block, only the first document's occurrences are shuffled. The rest are
        matched with that leader map-side and inherit its match later, so hot keys cannot skew a shard.
        """
        for block, _ in grouped_blocks(batches, ["doc_id"], _BLOCK_BYTES):
            # Process small slices so that they fit in the CPU cache.
            parts = list(map(seed_fn, split_batches(block.to_batches(), 1 << 18)))
            seeds = {
                name: np.concatenate([part[name] for part in parts])
                for name in _SEED_FIELDS
            }
            full_keys = seeds["key"] ^ seeds["sketch"]
            sorted_keys = np.sort(full_keys)
            hot_keys = np.unique(
                sorted_keys[_CROWDED_IN_BLOCK:][
                    sorted_keys[_CROWDED_IN_BLOCK:] == sorted_keys[:-_CROWDED_IN_BLOCK]
                ]
            )
            seed_idx = np.flatnonzero(pc.is_in(pa.array(full_keys), pa.array(hot_keys)))
            results, seed_idx, earlier_counts, is_first = self._match(
                seeds, seed_idx, full_keys[seed_idx], _FOLLOWS
            )
            seeds["leads"][seed_idx[is_first]] = True

            output_idx = np.delete(
                np.arange(len(full_keys)), seed_idx[earlier_counts > 0]
            )
            shard_ids = ((seeds["key"][output_idx] >> 40) * shards >> 24).astype(
                np.min_scalar_type(shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            output_idx, bounds = output_idx[order], run_bounds(shard_ids[order])
            columns = {
                name: binary_array(np.asarray(seeds[name], dtype)[output_idx], bounds)
                for name, dtype in _SEED_FIELDS.items()
            }
            result_chunks = binary_array(
                results, np.linspace(0, len(results), len(bounds), dtype=np.int64)
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids[order[bounds[:-1]]].astype(np.int64),
                    **columns,
                    "results": result_chunks,
                }
            )

    def pair(self, chunks: pa.Table) -> pa.Table:
        """Match the seeds in one shard. Sketches are within one edit if deleting a word from each makes them equal."""
        seeds = {
            name: binary_values(chunks[name].combine_chunks(), dtype)[0]
            for name, dtype in _SEED_FIELDS.items()
        }
        sorted_keys = np.sort(seeds["key"])
        seed_idx = np.flatnonzero(
            might_contain(
                seeds["key"], sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
            )
            | seeds["leads"]
        )
        # A document's seeds are all in one chunk, already sorted by position.
        seed_idx = seed_idx[np.argsort(seeds["doc_id"][seed_idx], kind="stable")]
        seed_idx = seed_idx[sort_order(seeds["key"][seed_idx])]

        head_keys = seeds["key"][seed_idx].astype(np.uint64) << 32
        sketches = seeds["sketch"][seed_idx].astype(np.uint64)
        bits = self.sketch_bits
        shifts = range(0, bits * self.sketch_words, bits) if sketches.any() else [0]
        keys = np.column_stack(
            [
                head_keys
                | sketches >> shift + bits << shift
                | sketches & (1 << shift) - 1
                for shift in shifts
            ]
        )
        is_distinct = np.ones(keys.shape, bool)
        is_distinct[:, 1:] = keys[:, 1:] != keys[:, :-1]
        results = self._match(
            seeds, seed_idx.repeat(is_distinct.sum(axis=1)), keys[is_distinct], _MATCH
        )[0]
        results = np.append(
            results, binary_values(chunks["results"].combine_chunks(), _RESULT_DTYPE)[0]
        )
        return pa.table(
            {name: np.ascontiguousarray(results[name]) for name in _RESULT_DTYPE.names}
        )

    def pass_on(self, table: pa.Table, keep_own: bool) -> pa.Table:
        """Return the leader matches, plus follower matches redirected to the leader's earliest source at that position."""
        results = np.empty(len(table), _RESULT_DTYPE)
        for name in _RESULT_DTYPE.names:
            results[name] = table[name].to_numpy()
        is_follower = results["kind"] == _FOLLOWS
        leader_ids = np.where(is_follower, results["source_id"], results["doc_id"])
        leader_positions = np.where(
            is_follower, results["source_position"], results["position"]
        )
        # A leader's sources have lower IDs than the leader, so each position's first row has the earliest known source.
        order = sort_order(
            leader_ids,
            leader_positions,
            results["source_id"],
            results["source_position"],
        )
        results = results[order]
        is_follower = is_follower[order]
        bounds = run_bounds(leader_ids[order], leader_positions[order])
        redirected = results[is_follower]
        earliest_idx = np.repeat(bounds[:-1], np.diff(bounds))[is_follower]
        for name in ("source_id", "source_position"):
            redirected[name] = results[name][earliest_idx]
        return self._folded(
            np.append(redirected, results if keep_own else results[~is_follower])
        )

    def _folded(self, matches: np.ndarray) -> pa.Table:
        """Run-length encode matches along the grid, returning one row per document."""
        grid_cells, grid_offsets = np.divmod(
            matches["position"], self.search.seed_spacing
        )
        diagonals = matches["source_position"] - matches["position"]
        run_keys = np.stack(
            [
                matches["is_gapped"],
                grid_offsets,
                diagonals,
                matches["source_id"],
                matches["doc_id"],
            ]
        )
        order = sort_order(*run_keys[::-1], grid_cells)
        is_run_start = np.append(
            True,
            np.diff(run_keys[:, order]).any(axis=0) | (np.diff(grid_cells[order]) > 1),
        )
        first = order[is_run_start]
        last = order[np.roll(is_run_start, -1)]
        repeats = (grid_cells[last] - grid_cells[first] + 1).astype(np.int32)
        runs = pa.StructArray.from_arrays(
            [*(matches[name][first] for name in _RUN_FIELDS), repeats],
            [*_RUN_FIELDS, "repeats"],
        )
        doc_ids = matches["doc_id"][first]
        bounds = run_bounds(doc_ids)
        return pa.table(
            {"doc_id": doc_ids[bounds[:-1]], "runs": list_array(runs, bounds)}
        )

    def _match(
        self, seeds: Seeds, seed_idx: np.ndarray, keys: np.ndarray, kind: int
    ) -> tuple[np.ndarray, ...]:
        """Match the seeds at ``seed_idx`` with occurrences of the same key in earlier documents.

        Within each key, ``seed_idx`` must be ordered by document and position. Returns the results; the indices of seeds
        that share a key or are leaders, sorted by key; each one's count of occurrences in earlier documents; and a mask
        of the first occurrence of each key.
        """
        order = np.argsort(keys, kind="stable")
        key_counts = np.diff(run_bounds(keys[order]))
        order = order[
            np.repeat(key_counts > 1, key_counts) | seeds["leads"][seed_idx[order]]
        ]
        seed_idx = seed_idx[order].astype(np.int64)
        key_bounds = run_bounds(keys[order])
        key_counts = np.diff(key_bounds)
        row_idx = np.arange(len(seed_idx))
        key_starts = np.repeat(key_bounds[:-1], key_counts)
        is_new_doc = (key_starts == row_idx) | (
            np.diff(seeds["doc_id"][seed_idx], prepend=0) != 0
        )
        earlier_counts = np.maximum.accumulate(row_idx * is_new_doc) - key_starts
        is_crowded = np.repeat(
            (key_counts > _CROWDED)
            | np.logical_or.reduceat(seeds["leads"][seed_idx], key_bounds[:-1]),
            key_counts,
        )

        grid_cells = seeds["position"] // self.search.seed_spacing
        on_grid = grid_cells * self.search.seed_spacing == seeds["position"]
        context = seeds["context"]
        # In repetitive text, keep only the first and last occurrence of a seed within each grid cell.
        is_repeat = (
            ~is_new_doc[1:]
            & (np.diff(grid_cells[seed_idx]) == 0)
            & (np.diff(context[seed_idx]) == 0)
        )
        needs_match = earlier_counts > 0
        needs_match[1:-1] &= ~(is_repeat[:-1] & is_repeat[1:])
        match_counts = np.where(is_crowded, needs_match, earlier_counts)
        query_idx = np.repeat(seed_idx, match_counts)
        source_idx = seed_idx[concat_ranges(key_starts, match_counts)]
        # A source gets no long seeds at a grid position that is not crowded, so a match there must be emitted.
        should_emit = on_grid[source_idx] & ~np.repeat(is_crowded, match_counts)
        should_emit |= (
            (context[query_idx] != context[source_idx])
            | on_grid[query_idx]
            | seeds["leads"][query_idx]
        )
        crowded_idx = seed_idx[is_crowded & on_grid[seed_idx]]
        pairs = np.sort(
            np.append(query_idx[should_emit], crowded_idx) << 32
            | np.append(source_idx[should_emit], crowded_idx)
        )
        query_idx, source_idx = np.divmod(pairs[run_bounds(pairs)[:-1]], 1 << 32)

        results = np.empty(len(query_idx), _RESULT_DTYPE)
        results["doc_id"], results["position"] = (
            seeds["doc_id"][query_idx],
            seeds["position"][query_idx],
        )
        results["source_id"], results["source_position"] = (
            seeds["doc_id"][source_idx],
            seeds["position"][source_idx],
        )
        prefix_mask = (1 << self.sketch_bits * (self.sketch_words - 1)) - 1
        results["is_gapped"] = (
            seeds["sketch"][query_idx] ^ seeds["sketch"][source_idx]
        ) & prefix_mask
        results["kind"] = np.select(
            [query_idx == source_idx, seeds["leads"][query_idx]],
            [_IS_CROWDED, _LEADS],
            kind,
        )
        return results, seed_idx, earlier_counts, key_starts == row_idx


def _build_seeds(
    block: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    keys: np.ndarray,
    contexts: np.ndarray,
    sketch: np.ndarray | None = None,
    is_edge: np.ndarray | bool = False,
) -> Seeds:
    """Build the seed columns. Seeds at the start of a text or flagged ``is_edge`` use the ``doc_id`` hash as context."""
    doc_idx = np.repeat(
        np.arange(len(block)), np.diff(np.searchsorted(starts, words.bounds))
    )
    doc_ids = block["doc_id"].to_numpy()
    positions = starts - words.bounds[doc_idx]
    return {
        "key": keys,
        "sketch": np.zeros(len(keys), "u4") if sketch is None else sketch.astype("u4"),
        "context": np.where(
            (positions == 0) | is_edge,
            mix64(doc_ids.astype(np.uint64))[doc_idx],
            contexts,
        ).astype("u2"),
        "doc_id": doc_ids[doc_idx],
        "position": positions.astype("i4"),
        "leads": np.zeros(len(keys), bool),
    }
