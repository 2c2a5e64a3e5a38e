"""Chosen Path trees (Christiani, Pagh and Sivertsen, 2018), with exact verification of the sets in each node.

Each set is first reduced to a MinHash signature with one value per hash function. Every tree node samples some of
those functions and routes a set to one child per function, keyed by its MinHash value. A node samples
``1 / threshold`` functions on average, so two sets at the threshold are expected to share one path at any depth, while
less similar sets diverge quickly. These functions run on the executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from funnelmart.llm.words import (
    TokenizedTexts,
    binary_array,
    binary_values,
    mix64,
    offsets,
    concat_ranges,
    run_bounds,
    split_batches,
    window_hashes,
)

MINHASHES = 256
_FACTORS = (mix64(np.arange(1, MINHASHES + 1, dtype=np.uint64)) >> 32).astype(
    np.uint32
) | 1
_SET_BATCH_SIZE = 2048
_TOKEN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Forest:
    """Chosen Path trees for matching sets of ``shingle_words``-word shingles at a Jaccard threshold of ``percent``."""

    shingle_words: int
    percent: int

    def trees_for(self, recall: float, depth: int) -> int:
        """Return how many trees a pair at the threshold needs to share a node at ``depth`` with probability ``recall``.

        The paths that a pair shares in one tree form a branching process, whose survival probability depends on how
        many of the pair's MinHash values match. Conditional on that number, the trees are independent.
        """
        threshold, (min_children, extra_child_prob) = self.percent / 100, divmod(
            100 / self.percent, 1
        )
        match_counts = np.arange(MINHASHES + 1)
        binomial_coeffs = np.array(
            [float(math.comb(MINHASHES, k)) for k in match_counts]
        )
        match_probs = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (MINHASHES - match_counts)
        )
        if match_probs[0] >= 1 - recall:
            raise ValueError(
                f"{MINHASHES} minwise tokens cannot give a recall of {recall} at {self.percent}%"
            )
        miss_probs = np.zeros(MINHASHES + 1)
        for _ in range(depth):
            child_miss_probs = 1 - match_counts / MINHASHES * (1 - miss_probs)
            miss_probs = child_miss_probs**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_probs
            )
        return next(
            num_trees
            for num_trees in count(1)
            if match_probs @ miss_probs**num_trees <= 1 - recall
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        words = TokenizedTexts(texts)
        hashes = window_hashes(words.hashes, self.shingle_words)
        for short_text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            start, end = words.bounds[short_text_idx : short_text_idx + 2]
            hashes[start] = window_hashes(words.hashes[start:end], end - start)[0]
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        tokens = hashes[concat_ranges(words.bounds[:-1], counts)]
        bounds = offsets(counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            tokens[start:end].sort()
        is_run_start = np.zeros(len(tokens) + 1, bool)
        is_run_start[run_bounds(tokens)] = is_run_start[bounds] = True
        return tokens[is_run_start[:-1]], offsets(is_run_start)[bounds]

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's shingle count, set ``fingerprint`` and MinHash ``signature`` (16 bits per value)."""
        for batch in split_batches(batches):
            tokens, bounds = self.sets(batch["text"])
            sizes, tokens_u32 = np.diff(bounds), tokens.astype(np.uint32)
            starts, signatures = bounds[:-1][sizes > 0], np.zeros(
                (len(sizes), MINHASHES), np.uint16
            )
            minhashes = [
                np.minimum.reduceat(tokens_u32 * factor, starts) for factor in _FACTORS
            ]
            signatures[sizes > 0] = np.transpose(minhashes).astype(np.uint16)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(token_set)
                        for token_set in np.split(tokens, bounds[1:-1])
                    ],
                    "signature": binary_array(
                        signatures.ravel(), np.arange(len(sizes) + 1) * MINHASHES
                    ),
                }
            )

    def spell_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's full shingle set, serialized in the binary ``tokens`` column."""
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tokens": binary_array(*self.sets(batch["text"])),
                }
            )

    def descend(
        self, batches: Iterator[pa.RecordBatch], levels: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each ``node`` that a set reaches ``levels`` levels below its ``nodes``. Node ids are path hashes."""
        min_children, extra_child_prob = divmod(100 / self.percent, 1)
        chunks = (
            batch.slice(i, _SET_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), _SET_BATCH_SIZE)
        )
        for chunk in chunks:
            signatures = binary_values(chunk["signature"], np.uint16)[0].reshape(
                -1, MINHASHES
            )
            nodes = chunk["nodes"].flatten().to_numpy().view(np.uint64)
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["nodes"].value_lengths().to_numpy()
            )
            for _ in range(levels):
                fanouts = int(min_children) + (
                    nodes >> 32 < int(extra_child_prob * 2**32)
                )
                seeds = mix64(
                    np.repeat(nodes, fanouts)
                    + concat_ranges(np.ones_like(fanouts), fanouts).view(np.uint64)
                )
                row_indices = np.repeat(row_indices, fanouts)
                nodes = mix64(
                    seeds
                    ^ signatures[row_indices, (seeds >> 32).view(np.int64) % MINHASHES]
                )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "node": nodes.view(np.int64),
                }
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare all sets in a tile exactly. Return one edge from each non-root set to its component's minimum id."""
        tile = tile.sort_by("doc_id")
        tokens, bounds = binary_values(tile["tokens"].combine_chunks(), np.uint64)
        ids = tile["doc_id"].to_numpy()
        sizes = np.diff(bounds)
        intersections = _intersection_sizes(tokens, sizes)
        adjacency = (100 + self.percent) * intersections >= self.percent * np.add.outer(
            sizes, sizes
        )
        roots = ids.copy()
        is_visited = np.zeros(len(ids), bool)
        for root_idx in np.flatnonzero(adjacency.any(axis=1)):
            frontier = [] if is_visited[root_idx] else [root_idx]
            while len(frontier):
                roots[frontier], is_visited[frontier] = ids[root_idx], True
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~is_visited)
        return pa.table({"one": ids[roots != ids], "other": roots[roots != ids]})


def _intersection_sizes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets as the shared-token incidence matrix times its transpose."""
    order = np.argsort(tokens)
    doc_freqs = np.diff(run_bounds(tokens[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    bounds = offsets(doc_freqs)
    for start in range(0, len(doc_freqs), _TOKEN_BATCH_SIZE):
        freqs = doc_freqs[start : start + _TOKEN_BATCH_SIZE]
        incidence = np.zeros((len(sizes), len(freqs)), np.float32)
        incidence[
            rows[bounds[start] : bounds[start + len(freqs)]],
            np.repeat(np.arange(len(freqs)), freqs),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
