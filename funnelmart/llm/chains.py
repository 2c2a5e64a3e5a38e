"""Seed chaining and word-level alignment between a document and a source."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, compress, pairwise
from operator import ne
from typing import NamedTuple

import numpy as np

from funnelmart.llm.words import sort_order

GAP_COST = 0.1


class Match(NamedTuple):
    """A match of ``length`` words, beginning at ``start`` in the document and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """Aligned word spans in the document and the source, with the number of word edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def merge_diagonals(
    pair_ids: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    seed_length: int,
    max_gap: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge nearby seeds on the same diagonal of a text pair into a single match.

    ``pair_ids`` identifies each seed's text pair. Returns the pair id and the :class:`Match` fields of each match,
    sorted by pair id and then by those fields.
    """
    diagonals = source_starts - starts
    order = sort_order(pair_ids, diagonals, starts)
    pair_ids = pair_ids[order]
    diagonals = diagonals[order]
    starts = starts[order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(pair_ids) != 0)
        | (np.diff(diagonals) != 0)
        | (np.diff(starts) > seed_length + max_gap)
    )
    pair_ids = pair_ids[is_boundary[:-1]]
    diagonals = diagonals[is_boundary[:-1]]
    first_starts = starts[is_boundary[:-1]]
    last_starts = starts[is_boundary[1:]]
    order = sort_order(pair_ids, first_starts)
    return (
        pair_ids[order],
        np.column_stack(
            [
                first_starts,
                first_starts + diagonals,
                last_starts + seed_length - first_starts,
            ]
        )[order],
    )


def best_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition sorted matches into collinear chains, yielding the highest-scoring chain first.

    A chain's score is its matched word count minus ``GAP_COST`` for each word skipped in either text. The gap cost
    separates into one term per match, so the best predecessor is a prefix maximum over source end positions. A
    Fenwick tree maintains these maxima during a sweep over the document (Abouelhoda and Ohlebusch, 2005).
    """
    if len(matches) == 1:
        yield list(matches)
        return
    source_ends = sorted({match.source_end for match in matches})
    tree = _FenwickMaximum(len(source_ends))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            candidate = matches[index]
            value = scores[index] + GAP_COST * (candidate.end + candidate.source_end)
            tree.offer(bisect_right(source_ends, candidate.source_end), (value, index))
        value, index = tree.best(bisect_right(source_ends, match.source_start))
        gain = value - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    words: list[int],
    source: list[int],
    chain: Sequence[Match],
    min_words: int,
    min_percent: int,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Yield the maximal alignments along a chain with at least ``min_words`` words and ``min_percent`` similarity.

    Matches are resolved into exact-match runs, the gaps between runs are aligned exactly, and both ends are extended.
    If a gap needs more than ``max_gap_edits`` edits, the chain is split there and both parts are extended. Each
    alignment begins and ends with matching words, and none is contained in another.
    """
    runs = [run for match in chain for run in _equal_runs(words, source, match)]
    candidates = [
        Alignment(run.start, run.end, run.source_start, run.source_end, 0)
        for run in runs
    ]
    parts: list[list[tuple[Match, int]]] = [[(run, 0)] for run in runs[:1]]
    for run in runs[1:]:
        last, edits = parts[-1][-1]
        overlap = max(last.end - run.start, last.source_end - run.source_start, 0)
        if overlap < run.length:
            run = Match(
                run.start + overlap, run.source_start + overlap, run.length - overlap
            )
            gap_edits = word_edit_distance(
                words[last.end : run.start], source[last.source_end : run.source_start]
            )
            if gap_edits > max_gap_edits:
                parts.append([])
            parts[-1].append((run, edits + gap_edits))
    for part in parts:
        candidates += _align_runs(
            words, source, part, 2 * min_words, min_percent, max_gap_edits
        )
    max_end = 0
    for alignment in sorted(candidates, key=lambda x: (x.start, -x.end, x.edits)):
        if alignment.end - alignment.start >= min_words and alignment.end > max_end:
            max_end = alignment.end
            yield alignment


def word_edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the edit distance between two word sequences using the bit-vector algorithm of Myers (1999)."""
    word_masks: dict[int, int] = {}
    for pos, word in enumerate(left):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    column_mask = (1 << len(left)) - 1
    vert_plus, vert_minus = column_mask, 0
    for word in right:
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_plus) + vert_plus ^ vert_plus) | match_mask | vert_minus
        )
        horiz_plus = (vert_minus | ~(diag_zero | vert_plus)) << 1 | 1
        horiz_minus = (diag_zero & vert_plus) << 1
        vert_plus = (horiz_minus | ~(diag_zero | horiz_plus)) & column_mask
        vert_minus = diag_zero & horiz_plus & column_mask
    return len(right) + vert_plus.bit_count() - vert_minus.bit_count()


class _FenwickMaximum:
    """Fenwick tree for prefix-maximum queries over ``(value, index)`` entries. Positions are 1-based."""

    def __init__(self, places: int):
        self.nodes = [(-math.inf, -1)] * (places + 1)

    def offer(self, pos: int, entry: tuple[float, int]) -> None:
        while pos < len(self.nodes):
            self.nodes[pos] = max(self.nodes[pos], entry)
            pos += pos & -pos

    def best(self, pos: int) -> tuple[float, int]:
        prefix_max = self.nodes[0]
        while pos:
            prefix_max = max(prefix_max, self.nodes[pos])
            pos &= pos - 1
        return prefix_max


def _equal_runs(words: list[int], source: list[int], match: Match) -> list[Match]:
    """Return the maximal exact-match runs that overlap or adjoin a match on its diagonal."""
    low = match.start
    high = match.end
    diagonal = match.source_start - match.start
    doc_span = words[low:high]
    source_span = source[low + diagonal : high + diagonal]
    mismatches = (
        ()
        if doc_span == source_span
        else compress(range(low, high), map(ne, doc_span, source_span))
    )
    lower_bound = max(-diagonal, 0)
    upper_bound = min(len(words), len(source) - diagonal)
    for step in (64, 8, 1):
        while (
            low - step >= lower_bound
            and words[low - step : low]
            == source[low + diagonal - step : low + diagonal]
        ):
            low -= step
        while (
            high + step <= upper_bound
            and words[high : high + step]
            == source[high + diagonal : high + diagonal + step]
        ):
            high += step
    boundaries = pairwise([low - 1, *mismatches, high])
    return [
        Match(prev + 1, prev + 1 + diagonal, end - prev - 1)
        for prev, end in boundaries
        if end - prev > 1
    ]


def _align_runs(
    words: list[int],
    source: list[int],
    part: list[tuple[Match, int]],
    max_extension: int,
    min_percent: int,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Yield the longest alignment with at least ``min_percent`` similarity from each candidate start.

    ``part`` pairs each exact-match run with the cumulative edit count before it.
    """
    (first, first_edits), (last, last_edits) = part[0], part[-1]
    left_context = (
        seq[max(pos - max_extension, 0) : pos][::-1]
        for seq, pos in ((words, first.start), (source, first.source_start))
    )
    right_context = (
        seq[pos : pos + max_extension]
        for seq, pos in ((words, last.end), (source, last.source_end))
    )
    starts = [
        (first.start - n, first.source_start - m, first_edits - e)
        for n, m, e in _extend_alignment(*left_context, max_gap_edits)
    ]
    starts += [(run.start, run.source_start, edits) for run, edits in part]
    ends = [(run.end, run.source_end, edits) for run, edits in part]
    ends += [
        (last.end + n, last.source_end + m, last_edits + e)
        for n, m, e in _extend_alignment(*right_context, max_gap_edits)
    ]

    def prefix_score(endpoint: tuple[int, int, int]) -> int:
        return (100 - min_percent) * endpoint[0] - 100 * endpoint[2]

    suffix_maxima = list(accumulate(map(prefix_score, reversed(ends)), max))
    for start in starts:
        if (reverse_index := bisect_left(suffix_maxima, prefix_score(start))) < len(
            ends
        ):
            end = ends[-1 - reverse_index]
            yield Alignment(start[0], end[0], start[1], end[1], end[2] - start[2])


def _extend_alignment(
    words: list[int], source: list[int], max_drop: int
) -> Iterator[tuple[int, int, int]]:
    """Run an X-drop extension, yielding ``(document length, source length, edits)`` at each new best score.

    The score is matched words minus edits. For each edit count, the furthest-reaching point on every diagonal is
    computed (Ukkonen, 1985). A diagonal is pruned once it falls more than ``max_drop`` below the best score or can no
    longer beat it: each remaining bigram that also occurs in the source can add at most one to the score.
    """
    source_bigrams = set(pairwise(source))
    if source_bigrams.isdisjoint(pairwise(words)):
        return
    is_shared = [*map(source_bigrams.__contains__, pairwise(words)), False, False]
    remaining_shared = list(accumulate(reversed(is_shared)))[::-1]
    size, source_size = len(words), len(source)
    frontier, best_score, edits = {0: 0}, 0, 0
    while frontier:
        next_frontier = {}
        for diagonal, pos in frontier.items():
            if pos > size or pos + diagonal > source_size:
                continue
            while (
                pos < size
                and pos + diagonal < source_size
                and words[pos] == source[pos + diagonal]
            ):
                pos += 1
            score = (pos + diagonal if diagonal > 0 else pos) - 2 * edits
            if score > best_score:
                best_score = score
                yield pos, pos + diagonal, edits
            if (
                score < best_score - max_drop
                or score + remaining_shared[pos] <= best_score
            ):
                continue
            if pos >= next_frontier.get(diagonal, -1):
                next_frontier[diagonal] = pos + 1
            if pos >= next_frontier.get(diagonal - 1, -1):
                next_frontier[diagonal - 1] = pos + 1
            if pos > next_frontier.get(diagonal + 1, -1):
                next_frontier[diagonal + 1] = pos
        frontier, edits = next_frontier, edits + 1
