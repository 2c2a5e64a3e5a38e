"""Trie-based set similarity join over one bounded block of sorted sets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from funnelmart.llm.words import offsets, run_bounds

_MAX_BITMAP_WORDS = 4 << 20


def similar_sets(
    tokens: np.ndarray,
    bounds: np.ndarray,
    percent: int,
    in_trie: np.ndarray,
    owned_tokens: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each indexed set with the probe sets whose Jaccard similarity to it is at least ``percent``.

    Set ``s`` is ``tokens[bounds[s]:bounds[s + 1]]``, in ascending order. Sets flagged ``in_trie`` are indexed and the
    rest are probes. If all are flagged, this is a self-join that yields each pair once. A pair is emitted only if its
    first common token is in ``owned_tokens``, so blocks can overlap without producing duplicate pairs.
    """
    unique_tokens, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    # A token unique to one set cannot add to an overlap, so it counts towards the set size but gets no trie node.
    is_shared = token_counts > 1
    on_path = is_shared[token_ids]
    paths = np.split(
        (np.cumsum(is_shared) - 1)[token_ids[on_path]], offsets(on_path)[bounds[1:-1]]
    )
    sizes = np.diff(bounds)
    candidates = [
        s
        for s, path in enumerate(paths)
        if len(path) and 100 * len(path) >= percent * sizes[s]
    ]
    candidates = np.array(
        sorted(candidates, key=lambda s: paths[s].astype(">u4").tobytes()), np.int64
    )
    is_self_join = in_trie.all()
    indexed_ids, probe_ids = (
        (candidates, candidates)
        if is_self_join
        else (candidates[in_trie[candidates]], candidates[~in_trie[candidates]])
    )
    if len(candidates) < 2 or not len(indexed_ids):
        return

    trie = _Trie(
        [paths[s] for s in indexed_ids],
        sizes[indexed_ids],
        percent,
        np.isin(unique_tokens[is_shared], owned_tokens),
    )
    num_words = np.count_nonzero(is_shared) // 64 + 1
    for start in range(
        0, len(probe_ids), batch_size := max(_MAX_BITMAP_WORDS // num_words, 1)
    ):
        batch_ids = probe_ids[start : start + batch_size]
        probes = _ProbeBitmap(
            [paths[s] for s in batch_ids], sizes[batch_ids], num_words
        )
        leaf_limits = (
            start + np.arange(len(batch_ids))
            if is_self_join
            else np.full(len(batch_ids), len(indexed_ids))
        )
        for leaf, matched_probes in trie.traverse(probes, leaf_limits):
            yield indexed_ids[leaf], batch_ids[matched_probes]


class _ProbeBitmap:
    """Bitmap with one column per probe set, so a trie edge can be matched against all probes at once."""

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray, words: int):
        self.sizes = sizes
        self.bits = np.zeros((words + 1, len(paths)), np.uint64)
        for column, path in enumerate(paths):
            rows, masks = _bitmap(path)
            self.bits[rows, column] = masks
        self.from_word = np.cumsum(
            np.bitwise_count(self.bits[::-1]), axis=0, dtype=np.int32
        )[::-1]

    def left_after(self, token: int, active: np.ndarray) -> np.ndarray:
        """Count the tokens greater than ``token`` in each ``active`` probe set."""
        word, bit = divmod(int(token), 64)
        return self.from_word[word + 1, active] + np.bitwise_count(
            self.bits[word, active] >> bit >> 1
        )


class _Trie:
    """Radix tree over sorted paths. Each node is a range of paths, and its edge is their common prefix."""

    def __init__(
        self,
        paths: list[np.ndarray],
        sizes: np.ndarray,
        percent: int,
        is_owned: np.ndarray,
    ):
        self.paths = paths
        self.sizes = sizes
        self.percent = percent
        self.owned = is_owned
        self.lengths = np.array([len(path) for path in paths])
        self.forks = np.array(
            [_common_prefix_length(left, right) for left, right in pairwise(paths)],
            np.int64,
        )

    def traverse(
        self, probes: _ProbeBitmap, leaf_limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie with all probes at once, yielding each matched leaf and its probes.

        A probe visits only leaves whose index is less than its entry in ``leaf_limits``. The overlap with a node's path
        is computed once for its whole subtree. A probe is pruned from a subtree as soon as the tokens remaining on
        either side cannot reach the overlap required by the subtree's smallest set.
        """
        num_probes = len(probes.sizes)
        stack = [
            (
                0,
                len(self.paths),
                0,
                np.arange(num_probes),
                np.zeros(num_probes, np.int64),
            )
        ]
        while stack:
            low, high, depth, active, overlaps = stack.pop()
            prefix_lengths = self.forks[low : high - 1]
            end = prefix_lengths.min(initial=self.lengths[low])
            is_candidate = leaf_limits[active] > low
            max_remaining = self.lengths[low:high].max() - end
            if end > depth:
                rows, masks = _bitmap(self.paths[low][depth:end])
                common_bits = probes.bits[rows[:, None], active] & masks[:, None]
                edge_overlaps = np.bitwise_count(common_bits).sum(
                    axis=0, dtype=np.int64
                )
                if len(
                    newly_matched := np.flatnonzero(
                        is_candidate & (overlaps == 0) & (edge_overlaps > 0)
                    )
                ):
                    is_candidate[newly_matched] = self.owned[
                        _lowest_tokens(rows, common_bits[:, newly_matched])
                    ]
                overlaps = overlaps + edge_overlaps
                max_remaining = np.minimum(
                    max_remaining, probes.left_after(self.paths[low][end - 1], active)
                )
            threshold = self.percent * (
                probes.sizes[active] + self.sizes[low:high].min()
            )
            is_candidate &= (100 + self.percent) * (
                overlaps + max_remaining
            ) >= threshold
            active, overlaps = active[is_candidate], overlaps[is_candidate]
            if len(active) and len(prefix_lengths):
                child_bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(prefix_lengths == end)).tolist(),
                    high,
                ]
                stack += [
                    (start, stop, end, active, overlaps)
                    for start, stop in pairwise(child_bounds)
                ]
            elif len(active):
                yield low, active


def _bitmap(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a sorted path as a sparse bitmap: the indices of its non-zero 64-bit words and a bitmask for each."""
    starts = run_bounds(path >> 6)[:-1]
    return path[starts] >> 6, np.bitwise_or.reduceat(
        np.uint64(1) << (path & 63).view(np.uint64), starts
    )


def _lowest_tokens(rows: np.ndarray, common_bits: np.ndarray) -> np.ndarray:
    first_nonzero = (common_bits != 0).argmax(axis=0)
    bits = common_bits[first_nonzero, np.arange(len(first_nonzero))]
    return rows[first_nonzero] * 64 + np.bitwise_count(~bits & (bits - 1))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
