"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from funnelmart.llm.frames import select_document_texts
from funnelmart.llm.words import (
    binary_array,
    binary_values,
    offsets,
    concat_ranges,
    split_batches,
)
from funnelmart.operators.frames import derive

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = "<u4"
_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 140
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_LETTERS = np.array([bytes([code]).isalpha() for code in range(256)])


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded as its token IDs followed by ``end_id``. Documents longer than ``max_tokens`` are split
    into pieces of that size, of which only the first may be shorter. ``tokenizer_file`` is a ``tokenizers`` JSON file
    and is only needed on the driver.

    A null or empty text encodes to just ``end_id``. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the maximum text. Other columns are ignored, and empty input returns no rows.
    """
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts = derive(select_document_texts(docs), text="make_valid_utf8(text)")
    return texts.mapInArrow(
        partial(_tokenize_batches, encoder, max_tokens, end_id), _PIECES_SCHEMA
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens reproduce the text exactly and never cross word boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            config["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
    )


class _Encoder:
    """Split texts into roughly word-sized chunks and cache their token IDs, since encoding dominates the cost.

    Splitting at the last whitespace before a word-start byte (``openers``), or between a letter and punctuation
    (``marks``), does not change the tokens. For tokenizers without that guarantee, texts are encoded unsplit.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.definition = definition
        self.by_words = _is_plain_byte_level_bpe(config)
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0
        if self.by_words:
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            id_to_token = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added_tokens
            self.token_bytes = np.array(
                [len(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)],
                np.int32,
            )
            self.openers = ~_byte_mask(
                [
                    *_WHITESPACE_LEAD_BYTES,
                    *(content[0] for content in added_tokens.values()),
                ]
            )
            self.marks = _byte_mask(punctuation.encode()) & ~_byte_mask(
                b"".join(added_tokens.values())
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self.by_words:
            return self._ids(texts.fill_null(""))
        data, bounds = binary_values(texts.cast(pa.binary()).fill_null(b""), np.uint8)
        is_boundary = self._before_word(data, bounds, " ")
        newlines = np.flatnonzero(self._before_word(data, bounds, "\n"))
        punct_offsets = np.flatnonzero(self.marks.take(data))
        is_boundary[
            np.concatenate(
                [
                    bounds,
                    newlines,
                    newlines + 1,
                    punct_offsets[_LETTERS[data[punct_offsets - 1]]],
                ]
            )
        ] = True
        split_offsets = np.flatnonzero(is_boundary)
        chunks = pc.dictionary_encode(binary_array(data, split_offsets))
        ids, chunk_bounds = binary_values(
            self._look_up(chunks.dictionary).take(chunks.indices), _TOKEN_ID_DTYPE
        )
        return ids, chunk_bounds[np.searchsorted(split_offsets, bounds)].astype(
            np.int64
        )

    def _before_word(
        self, data: np.ndarray, bounds: np.ndarray, separator: str
    ) -> np.ndarray:
        """Return a mask of size ``len(data) + 1`` marking separators followed by a word-start byte in the same text."""
        mask = np.zeros(len(data) + 1, bool)
        separator_offsets = np.flatnonzero(data[:-1] == ord(separator))
        mask[separator_offsets] = self.openers[data[separator_offsets + 1]]
        mask[bounds - 1] = False
        return mask

    def _look_up(self, unique_chunks: pa.Array) -> pa.Array:
        if self.known_bytes > _CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        chunks = unique_chunks.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [chunk for chunk in chunks if chunk not in self.known]
        for start in range(0, len(cache_misses), 1024):
            self._learn(cache_misses[start : start + 1024])
        return pa.array(map(self.known.get, chunks), pa.binary(), size=len(chunks))

    def _learn(self, chunks: list[bytes]) -> None:
        """Cache chunk encodings. Space-prefixed chunks are encoded with preceding chunks, then split by byte offset."""
        data, bounds = binary_values(pa.array(chunks, pa.binary()), np.uint8)
        is_boundary = ~self._before_word(data, bounds, " ")[bounds] | (bounds == 0)
        ids, _ = self._ids(binary_array(data, bounds[is_boundary]).view(pa.string()))
        encoded_chunks = binary_array(
            ids, np.searchsorted(offsets(self.token_bytes[ids]), bounds)
        )
        self.known.update(zip(chunks, encoded_chunks.to_numpy(zero_copy_only=False)))
        self.known_bytes += data.nbytes + ids.nbytes + _CACHE_ENTRY_BYTES * len(chunks)

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), _TOKEN_ID_DTYPE), offsets(
            list(map(len, id_lists))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _tokenize_batches(
    encoder: _Encoder, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 << 20 if encoder.by_words else 1 << 20):
        ids, bounds = encoder.encode(batch["text"])
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // max_tokens)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
        )
        starts = np.maximum(ends - max_tokens, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": binary_array(
                    np.insert(ids, bounds[1:], end_id), offsets(ends - starts)
                ),
            }
        )
