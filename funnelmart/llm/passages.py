"""Remove duplicate passages from documents, independently of the detection method."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelmart.llm.frames import join_annotations
from funnelmart.llm.words import TokenizedTexts, split_batches, segment_sums
from funnelmart.operators.frames import aggregate
from funnelmart.session import save

_DEDUP_RESULT_SCHEMA = """doc_id long, n_words long, n_repeated_words long, n_removed_words long, has_repeat boolean,
    removed_spans array<struct<start: long, end: long>>, text string"""


def remove_duplicate_passages(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove later occurrences of duplicate passages from each document.

    ``passages`` holds possibly overlapping word ranges: ``doc_id``, ``start``, ``end`` and ``is_copy``. The result has
    ``doc_id``, ``n_words``, ``n_repeated_words`` (in any passage), ``n_removed_words`` (in a copy), ``has_repeat``,
    the merged ``removed_spans`` and the remaining ``text``. Each span is removed along with its trailing whitespace.
    """
    doc_spans = save(
        aggregate(
            passages.distinct(),
            ["doc_id"],
            found="collect_list(struct(start, end, is_copy))",
        )
    )
    return join_annotations(texts, doc_spans, "left").mapInArrow(
        _remove_passages, _DEDUP_RESULT_SCHEMA
    )


def _remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, spans = TokenizedTexts(batch["text"]), batch["found"].flatten()
        doc_offsets = words.bounds[pc.list_parent_indices(batch["found"]).to_numpy()]
        starts, ends = (
            doc_offsets + spans.field(name).to_numpy() for name in ("start", "end")
        )
        is_copy = spans.field("is_copy").to_numpy(zero_copy_only=False)
        removed_spans = words.merged(starts[is_copy], ends[is_copy])
        n_repeated_words = _count_covered_words(words, *words.merged(starts, ends))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_repeated_words": n_repeated_words,
                "n_removed_words": _count_covered_words(words, *removed_spans),
                "has_repeat": n_repeated_words > 0,
                "removed_spans": words.span_lists(*removed_spans),
                "text": pc.if_else(
                    batch["text"].is_valid(),
                    _remaining_text(words, *removed_spans),
                    None,
                ),
            }
        )


def _count_covered_words(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return segment_sums(ends - starts, np.searchsorted(starts, words.bounds)).astype(
        np.int64
    )


def _remaining_text(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    doc_indices = words.owners(starts)
    texts = list(words.texts)
    word_starts = np.append(words.starts, len(words.data))
    byte_spans = (
        word_starts[np.column_stack([starts, ends])]
        - words.text_starts[doc_indices, None]
    )
    for doc_idx, first_span, n_spans in zip(
        *np.unique(doc_indices, return_index=True, return_counts=True)
    ):
        bounds = [
            0,
            *byte_spans[first_span : first_span + n_spans].ravel().tolist(),
            None,
        ]
        texts[doc_idx] = b"".join(
            words.texts[doc_idx][start:end]
            for start, end in zip(bounds[::2], bounds[1::2])
        )
    return pa.array(texts, pa.binary()).view(pa.string())
