"""Tokenize Arrow text batches into flat NumPy arrays so that tasks can process words with vectorized operations."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_UPPER = ascii_uppercase.encode()
_LOWER = ascii_lowercase.encode()
_WHITE_SPACE = b"\t\n\v\f\r"
_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables that lowercase ASCII letters and map word delimiters to spaces.
SPLIT_ON_WHITESPACE = bytes.maketrans(
    _UPPER + _WHITE_SPACE, _LOWER + b" " * len(_WHITE_SPACE)
)
SPLIT_ON_PUNCTUATION = bytes.maketrans(
    _UPPER + _PUNCTUATION, _LOWER + b" " * len(_PUNCTUATION)
)

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    Text ``t`` spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive). Word ``w`` is
    ``data[starts[w]:ends[w]]``, and ``hashes[w]`` is its 64-bit hash.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, table: bytes = SPLIT_ON_WHITESPACE
    ):
        self.texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.text_starts = offsets([len(text) + 1 for text in self.texts]) + 1
        # Pad the buffer so that any word can be read in 8-byte chunks.
        self.data = np.frombuffer(
            b" ".join([b"", *self.texts, b" " * 8]).translate(table), np.uint8
        )
        self._eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        is_word_byte = self.data != ord(" ")
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the given words as an Arrow binary array."""
        lengths = self.ends[word_indices] - self.starts[word_indices]
        return binary_array(
            self.data[concat_ranges(self.starts[word_indices], lengths)],
            offsets(lengths),
        )

    def packed(self, word_indices: np.ndarray, byte_offset: int = 0) -> np.ndarray:
        """Pack 8 bytes of each given word, starting at ``byte_offset``, into a uint64. Short words are zero-padded."""
        starts = self.starts[word_indices] + byte_offset
        return self._eights[starts] & _LOW_BYTE_MASKS.take(
            self.ends[word_indices] - starts, mode="clip"
        )

    def prefix_hashes(self, num_bytes: int) -> np.ndarray:
        """Hash the first ``num_bytes`` bytes of each word. ``num_bytes`` must be at most 8."""
        return mix64(
            self._eights[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, num_bytes)]
        )

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort word ranges and merge overlapping or adjacent ranges within the same text."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
            np.diff(self.owners(starts)) > 0
        )
        return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Group sorted word ranges into one list per text, with indices relative to that text's first word."""
        first_word_indices = self.bounds[self.owners(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - first_word_indices, ends - first_word_indices], ["start", "end"]
        )
        return list_array(spans, np.searchsorted(starts, self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = self._eights[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(hashes + lengths.view(np.uint64) * _HASH_BASE)
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - byte_offset
            chunk = self._eights[
                self.starts[pending] + byte_offset
            ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text`` to limit the size of derived arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_points = run_bounds(offsets(sizes)[:-1] // max_bytes)
        for start, end in zip(split_points, split_points[1:]):
            yield batch.slice(start, end - start)


def grouped_blocks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_bytes: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of about ``max_bytes``, sorted by ``keys``, with their group boundaries. Keys must be non-null."""
    buffered = []
    for chunk in chain(split_batches(batches, min(max_bytes, 1 << 20)), [None]):
        if buffered and (
            chunk is None or sum(batch.nbytes for batch in buffered) >= max_bytes
        ):
            block, buffered = (
                pa.Table.from_batches(buffered).sort_by(
                    [(key, "ascending") for key in keys]
                ),
                [],
            )
            codes = (
                block[key].combine_chunks().dictionary_encode().indices.to_numpy()
                for key in keys
            )
            yield block, np.unique(np.concatenate(list(map(run_bounds, codes))))
        if chunk is not None:
            buffered.append(chunk)


def partial_value_counts(
    chunks: Iterable[np.ndarray], max_values: int = 5 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct values and their partial counts, buffering about ``max_values`` input values at a time."""
    buffered, num_buffered = [], 0
    for chunk in chain(chunks, [None]):
        if buffered and (chunk is None or num_buffered >= max_values):
            values = np.concatenate(buffered)
            buffered = []
            num_buffered = 0
            values.sort()
            bounds = run_bounds(values)
            yield values[bounds[:-1]], np.diff(bounds)
        if chunk is not None:
            buffered = [*buffered, chunk]
            num_buffered = num_buffered + len(chunk)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position. Windows are truncated at the end."""
    windows, current_width = hashes.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        shifted = windows[step:] * _HASH_BASE
        windows[: len(shifted)] += shifted ^ (shifted >> 32)
        windows *= 3
        current_width += step
    return mix64(windows)


def minimisers(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in the window of ``width`` at each start. Ties go to the lowest index."""
    min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        current_width += step
    return (min_keys[starts] & 0xFFFFFFFF).view(np.int64)


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(values: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows across ``values`` and ``others``, followed by the row count."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    for column in others:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by the given integer columns, most significant column first.

    Unlike ``np.lexsort``, which sorts once per column, each pass packs as many key bits as fit above the row index
    and sorts the packed values. Passes start with the least significant bits, as in an LSD radix sort.
    """
    order = np.arange(len(columns[0]))
    row_indices = order.view(np.uint64)
    index_bits = len(order).bit_length()
    digits, used_bits = [], 64
    for column in reversed(columns) if len(order) else ():
        keys = column.astype(np.uint64) - column.min().astype(np.uint64)
        remaining_bits = int(keys.max()).bit_length()
        while remaining_bits:
            if used_bits == 64:
                digits = [*digits, np.zeros_like(row_indices)]
                used_bits = index_bits
            digits[-1] |= keys << used_bits
            packed_bits = min(remaining_bits, 64 - used_bits)
            keys >>= packed_bits
            remaining_bits = remaining_bits - packed_bits
            used_bits = used_bits + packed_bits
    for digit in digits:
        packed_keys = digit[order] | row_indices
        packed_keys.sort()
        order = order[(packed_keys & (1 << index_bits) - 1).view(np.int64)]
    return order


def might_contain(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Test 32-bit hashes for approximate membership in ``known_hashes``.

    There are no false negatives, and the false positive rate is a few percent.
    """
    index_bits = min(len(known_hashes).bit_length() + 5, 28)
    is_occupied = np.zeros(1 << index_bits, bool)
    is_occupied[known_hashes * (_HASH_BASE >> 32) >> 32 - index_bits] = True
    return is_occupied.take(hashes * (_HASH_BASE >> 32) >> 32 - index_bits)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each segment delimited by ``bounds``."""
    totals = np.zeros(len(bounds) - 1)
    is_nonempty = bounds[1:] > bounds[:-1]
    totals[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=np.float64
    )
    return totals


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of each segment of ``values`` delimited by ``bounds``."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def binary_values(array: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into values and bounds. This is the inverse of :func:`binary_array`."""
    _, bounds, data = array.buffers()
    bounds = np.frombuffer(
        bounds, np.int64 if pa.types.is_large_binary(array.type) else np.int32
    )
    bounds = bounds[array.offset : array.offset + len(array) + 1]
    values = np.frombuffer(memoryview(data or b"")[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, using ``bounds`` as the list offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
