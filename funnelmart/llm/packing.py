"""Pack document pieces into as few training sequences as possible using best-fit decreasing and local search."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelmart.llm.tokens import tokenize_into_pieces
from funnelmart.operators.frames import aggregate, project
from funnelmart.session import save

_PLACEMENT_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"
_PLACEMENT_COLUMNS = ["doc_id", "piece", "sequence_id", "offset"]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize with :func:`~funnelmart.llm.tokens.tokenize_into_pieces`, then pack with :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, max_tokens, end_id), max_tokens
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (a row with ``doc_id``, ``piece`` and ``length``).

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, so each shard follows the corpus's length
    distribution without skew by source or size. The packer only receives lengths. Ties are broken by ``doc_id`` and
    ``piece``, so the result does not depend on partitioning or retries. Existing ``sequence_id`` and ``offset``
    columns are replaced; all others are preserved. Empty input returns no rows, and a length outside 1 to
    ``max_tokens`` raises ``ValueError``.
    """
    pieces = save(pieces.drop("sequence_id", "offset"), "zstd")
    n_total, n_valid = aggregate(
        pieces, n="count(*)", fitting=f"count_if(length BETWEEN 1 AND {max_tokens})"
    ).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces are not between 1 and {max_tokens} tokens long"
        )
    n_shards = math.ceil(n_total / shard_pieces) or 1

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = shard["length"].to_numpy().tolist()
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_id, items in enumerate(
            improve_packing(
                best_fit_decreasing(lengths, max_tokens), lengths, max_tokens
            )
        ):
            sequence_ids[items], offset = bin_id * n_shards + key[0].as_py(), 0
            for item in sorted(items):
                offsets[item], offset = offset, offset + lengths[item]
        return pa.table(
            [shard["doc_id"], shard["piece"], sequence_ids, offsets], _PLACEMENT_COLUMNS
        )

    sharded = project(
        pieces,
        "doc_id",
        "piece",
        "length",
        shard=f"pmod(xxhash64(doc_id, piece), {n_shards})",
    )
    # Repartition explicitly, or AQE would coalesce these small but compute-heavy shards into one task.
    placements = (
        sharded.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )
    return pieces.join(placements.hint("shuffle_hash"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = aggregate(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(`offset`, doc_id, ids)))",
    )
    concat_ids_expr = (
        "aggregate(parts.ids, binary(''), (so_far, ids) -> concat(so_far, ids))"
    )
    return project(
        parts,
        "sequence_id",
        doc_ids="parts.doc_id",
        offsets="parts.`offset`",
        ids=concat_ids_expr,
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of item indices, placing each item, longest first, where it leaves the least free space."""
    bins, bins_by_free_space = [], _SizeIndex()
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        free_space = bins_by_free_space.smallest_from(lengths[item])
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = bins_by_free_space.newest(free_space)
            bins_by_free_space.remove(free_space, bin_id)
        bins[bin_id].append(item)
        bins_by_free_space.add(free_space - lengths[item], bin_id)
    return bins


def improve_packing(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items between underfull bins while doing so increases the sum of squared bin loads.

    Each pass visits the bins from fullest to emptiest. A bin takes one or two items from an unvisited bin in exchange
    for up to two items of smaller total length. This concentrates free space in the emptiest bins, which are dropped
    once empty.
    """
    min_bins = math.ceil(sum(lengths) / capacity)
    changed = True
    while changed and len(bins) > min_bins:
        changed = _LocalSearchPass(bins, lengths, capacity).run()
        bins = [items for items in bins if items]
    return bins


class _SizeIndex:
    """Index of entries by size, with a bitset of the sizes in use for fast nearest-size lookups."""

    def __init__(self):
        self.entries: dict[int, dict] = defaultdict(dict)
        self.sizes = 0

    def add(self, size: int, entry: object) -> None:
        self.entries[size][entry] = None
        self.sizes |= 1 << size

    def remove(self, size: int, entry: object) -> None:
        del self.entries[size][entry]
        if not self.entries[size]:
            self.sizes ^= 1 << size

    def newest(self, size: int):
        return next(reversed(self.entries[size]))

    def smallest_from(self, size: int) -> int | None:
        upper_bits = self.sizes >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def largest_up_to(self, size: int) -> int:
        return (self.sizes & (2 << size) - 1).bit_length() - 1


class _LocalSearchPass:
    """A single local search pass that modifies ``bins`` in place."""

    def __init__(self, bins: list[list[int]], lengths: Sequence[int], capacity: int):
        self.bins = bins
        self.lengths = lengths
        self.capacity = capacity
        self.fills = [sum(lengths[item] for item in items) for items in bins]
        self.offers = _SizeIndex()

    def run(self) -> bool:
        """Run the pass and return whether any item moved."""
        underfull = [
            bin_id for bin_id, load in enumerate(self.fills) if load < self.capacity
        ]
        underfull.sort(key=lambda bin_id: -self.fills[bin_id])
        for bin_id in underfull:
            self._offer(bin_id)
        changed = False
        for target in underfull:
            self._withdraw(target)
            while best_swap := max(self._exchanges(target), default=None):
                self._make(target, *best_swap)
                changed = True
        return changed

    def _exchanges(self, target: int) -> Iterator[tuple]:
        free_space = self.capacity - self.fills[target]
        for outgoing_size, outgoing in (
            [(0, ()), *self._lots(target)] if free_space else []
        ):
            incoming_size = self.offers.largest_up_to(outgoing_size + free_space)
            while incoming_size > outgoing_size:
                source, incoming = self.offers.newest(incoming_size)
                # The sum of squared loads increases if and only if the target ends up fuller than the source was.
                if (
                    self.fills[target] + incoming_size - outgoing_size
                    > self.fills[source]
                ):
                    yield incoming_size - outgoing_size, source, incoming, outgoing
                    break
                incoming_size = self.offers.largest_up_to(incoming_size - 1)

    def _make(
        self, target: int, gain: int, source: int, incoming: tuple, outgoing: tuple
    ) -> None:
        self._withdraw(source)
        for bin_id, removed, added, delta in (
            (target, outgoing, incoming, gain),
            (source, incoming, outgoing, -gain),
        ):
            self.bins[bin_id] = [
                *(item for item in self.bins[bin_id] if item not in removed),
                *added,
            ]
            self.fills[bin_id] += delta
        self._offer(source)

    def _offer(self, bin_id: int) -> None:
        for size, candidate in self._lots(bin_id):
            self.offers.add(size, (bin_id, candidate))

    def _withdraw(self, bin_id: int) -> None:
        for size, candidate in self._lots(bin_id):
            self.offers.remove(size, (bin_id, candidate))

    def _lots(self, bin_id: int) -> list[tuple[int, tuple]]:
        """Return the bin's swap candidates: one item or pair of items for each distinct total length."""
        by_length = defaultdict(list)
        for item in self.bins[bin_id]:
            by_length[self.lengths[item]].append(item)
        items = [item for group in by_length.values() for item in group[:2]]
        pairs = {
            self.lengths[i] + self.lengths[j]: (i, j) for i, j in combinations(items, 2)
        }
        return list(
            (
                pairs | {length: (group[0],) for length, group in by_length.items()}
            ).items()
        )
