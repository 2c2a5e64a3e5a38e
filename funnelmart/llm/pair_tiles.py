"""Count adjacent pairs of frequency-ranked ids using direct addressing. These functions run on executors.

The pair matrix is split into tiles of 256 by 256 ids. A pair's *address* is its tile index followed by its cell index.
Low ids are the most frequent, so tiles near the origin are heavily populated and are counted in a dense array. All
other tiles are stored sparsely as sorted coordinates.

A *block* is a chunk of one language's text encoded as ids, with ``SEPARATOR_ID`` at boundaries phrases must not cross.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelmart.llm.words import binary_array, binary_values, offsets, run_bounds

SEPARATOR_ID = np.uint32(2**32 - 1)
BLOCKS_SCHEMA = "block long, ids binary"
PARTIAL_COUNTS_SCHEMA = "shard long, block long, addresses binary, counts binary"
TOTAL_COUNTS_SCHEMA = "shard long, address long, left long, right long, f long, block long, addresses binary"
PAIR_IDS_SCHEMA = "block long, addresses binary, ids binary"

_SIDE_BITS, _TILE_BITS = 8, 24
_SIDE = 1 << _SIDE_BITS
_CELLS = 1 << 2 * _SIDE_BITS
# A tile is dense if it is within _CORNER tiles of the origin and has at least one pair per _CELLS_PER_PAIR cells.
_CORNER, _CELLS_PER_PAIR = 64, 8


def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair of 32-bit ids as a 64-bit address."""
    tile = (left >> _SIDE_BITS).astype(np.int64) << _TILE_BITS | right >> _SIDE_BITS
    return tile << 2 * _SIDE_BITS | (left & _SIDE - 1) << _SIDE_BITS | right & _SIDE - 1


def decode_pairs(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each address into its left and right ids."""
    tiles = addresses >> 2 * _SIDE_BITS
    mask = (1 << _TILE_BITS) - 1
    left = (
        tiles >> _TILE_BITS & mask
    ) << _SIDE_BITS | addresses >> _SIDE_BITS & _SIDE - 1
    return left, (tiles & mask) << _SIDE_BITS | addresses & _SIDE - 1


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pair addresses and their occurrence counts."""
    rows, columns = (np.minimum(ids >> _SIDE_BITS, _CORNER) for ids in (left, right))
    tiles = rows * (_CORNER + 1) + columns
    tile_counts = np.bincount(tiles, minlength=(_CORNER + 1) ** 2).reshape(
        _CORNER + 1, -1
    )
    dense_rows, dense_columns = np.nonzero(
        tile_counts[:_CORNER, :_CORNER] * _CELLS_PER_PAIR >= _CELLS
    )
    tile_slots = np.full(tile_counts.shape, -1)
    tile_slots[dense_rows, dense_columns] = np.arange(len(dense_rows))
    pair_slots = tile_slots.ravel()[tiles]
    addresses = encode_pairs(left, right)
    is_dense = pair_slots >= 0

    dense_counts = np.bincount(
        pair_slots[is_dense] * _CELLS + (addresses[is_dense] & _CELLS - 1)
    )
    nonzero = np.flatnonzero(dense_counts)
    origins = encode_pairs(dense_rows << _SIDE_BITS, dense_columns << _SIDE_BITS)

    sparse = np.sort(addresses[~is_dense])
    runs = run_bounds(sparse)
    distinct_addresses = np.concatenate(
        [origins[nonzero // _CELLS] + nonzero % _CELLS, sparse[runs[:-1]]]
    )
    return distinct_addresses, np.concatenate([dense_counts[nonzero], np.diff(runs)])


def tally_blocks(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's pair counts, hash-partitioned by address so that dense tiles do not skew the shards."""
    for block, packed_ids in (
        row for batch in batches for row in zip(batch["block"], batch["ids"])
    ):
        ids = np.frombuffer(packed_ids.as_buffer(), np.uint32)
        starts = _pair_starts(ids)
        addresses, counts = count_pairs(ids[starts], ids[starts + 1])
        shard_ids = (
            (addresses.view(np.uint64) * 0x9E3779B97F4A7C15 >> 32) * shards >> 32
        ).astype(np.min_scalar_type(shards))
        order = np.argsort(shard_ids, kind="stable")
        bounds = run_bounds(shard_ids[order])
        yield pa.record_batch(
            {
                "shard": shard_ids[order[bounds[:-1]]].astype(np.int64),
                "block": pa.repeat(block, len(bounds) - 1),
                "addresses": binary_array(addresses[order], bounds),
                "counts": binary_array(counts[order].astype(np.uint32), bounds),
            }
        )


def aggregate_shard(partial_counts: pa.Table, min_count: int) -> pa.Table:
    """Sum a shard's counts into a row per frequent pair (count ``f``) and a row per block listing those it contains."""
    addresses, bounds = _unpack_column(partial_counts["addresses"], np.int64)
    order = np.argsort(addresses)
    runs = run_bounds(addresses[order])
    totals = np.add.reduceat(
        _unpack_column(partial_counts["counts"], np.uint32)[0][order],
        runs[:-1],
        dtype=np.int64,
    )
    is_frequent = totals >= min_count
    keep_mask = np.empty(len(addresses), bool)
    keep_mask[order] = np.repeat(is_frequent, np.diff(runs))

    frequent = addresses[order[runs[:-1][is_frequent]]]
    block_bounds = offsets(keep_mask)[bounds]
    left, right = decode_pairs(frequent)
    pairs = pa.table(
        {"address": frequent, "left": left, "right": right, "f": totals[is_frequent]}
    )
    blocks = pa.table(
        {
            "block": partial_counts["block"],
            "addresses": binary_array(addresses[keep_mask], block_bounds),
        }
    )
    combined = pa.concat_tables(
        [pairs, blocks.filter(np.diff(block_bounds) > 0)], promote_options="default"
    )
    return combined.add_column(
        0, "shard", pa.repeat(partial_counts["shard"][0], len(combined))
    )


def answer_holders(holders: pa.Table, ranked: pa.Table) -> pa.Table:
    """Look up the new ids of each block's frequent pairs within one shard."""
    ranked = ranked.sort_by("address")
    addresses, bounds = _unpack_column(holders["addresses"], np.int64)
    ids = (
        ranked["id"]
        .to_numpy()
        .astype(np.uint32)[np.searchsorted(ranked["address"].to_numpy(), addresses)]
    )
    return holders.select(["block", "addresses"]).append_column(
        "ids", binary_array(ids, bounds)
    )


def relabel_pairs(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Replace each frequent pair with its new id. Two adjacent ids then represent a phrase one word longer."""
    ids = _unpack_column(block["ids"], np.uint32)[0]
    frequent = _unpack_column(answers["addresses"], np.int64)[0]
    starts = _pair_starts(ids)
    relabelled = np.full(len(ids), SEPARATOR_ID)
    idx = pc.index_in(
        pa.array(encode_pairs(ids[starts], ids[starts + 1])), pa.array(frequent)
    ).fill_null(len(frequent))
    relabelled[starts] = np.append(
        _unpack_column(answers["ids"], np.uint32)[0], SEPARATOR_ID
    )[idx.to_numpy()]
    return _compact_block(block, relabelled)


def relabel_words(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Map block-local word codes to the corpus-wide ids of frequent words."""
    codes = _unpack_column(block["ids"], np.int32)[0]
    # SEPARATOR_ID is -1 as a signed integer, so it indexes the extra entry at the end of the lookup table.
    id_by_code = np.full(codes.max(initial=-1) + 2, SEPARATOR_ID)
    id_by_code[answers["code"].to_numpy()] = answers["id"].to_numpy()
    return _compact_block(block, id_by_code[codes])


def _pair_starts(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero((ids[:-1] != SEPARATOR_ID) & (ids[1:] != SEPARATOR_ID))


def _compact_block(block: pa.Table, ids: np.ndarray) -> pa.Table:
    """Keep only the ids that belong to a pair, plus one separator after each run."""
    starts = _pair_starts(ids)
    keep_mask = np.zeros(len(ids) + 1, bool)
    keep_mask[starts] = keep_mask[starts + 1] = keep_mask[starts + 2] = True
    compacted = ids[keep_mask[:-1]]
    return pa.table(
        {"block": block["block"], "ids": pa.array([compacted.tobytes()])}
    ).filter([len(compacted) > 0])


def _unpack_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    return binary_values(
        column.combine_chunks() if len(column) else pa.array([], pa.binary()), dtype
    )
