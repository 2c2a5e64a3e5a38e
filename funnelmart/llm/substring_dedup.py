"""Remove near-duplicates of passages in earlier documents using seeding, collinear chaining and alignment."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from struct import iter_unpack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from funnelmart.llm.chains import Alignment, Match, align, best_chains, merge_diagonals
from funnelmart.llm.frames import select_document_texts, join_annotations
from funnelmart.llm.passages import remove_duplicate_passages
from funnelmart.llm.seed_matches import PassageSearchConfig, seed_matches_by_document
from funnelmart.llm.words import (
    TokenizedTexts,
    binary_array,
    binary_values,
    might_contain,
    offsets,
    concat_ranges,
    run_bounds,
    split_batches,
    sort_order,
)
from funnelmart.operators.frames import aggregate, union_all
from funnelmart.operators.groups import join_groups_salted, collect_salts
from funnelmart.session import save

_SIDE_COLUMNS = ("doc_id", "low", "high"), ("source_id", "source_low", "source_high")
_CHAINS_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_SIDE_COLUMNS[0], *_SIDE_COLUMNS[1]], pa.int64()),
        "matches": pa.binary(),
    }
)
_EXCERPTS_SCHEMA = "doc_id long, low long, high long, salts long, words binary"
_ALIGNMENTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "source_id", *Alignment._fields], pa.int64()),
        "at_end": pa.bool_(),
    }
)

# Individual seed matches in columnar form. ``owner`` is the row index of the match's document in the batch.
_Matches = dict[str, np.ndarray]


def dedup_fuzzy_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the near-duplicate passages found by :func:`aligned_passages`.

    See :func:`~funnelmart.llm.passages.remove_duplicate_passages` for the output. Texts are never truncated, and run
    time is linear even for a text that repeats one word. Null, empty and short texts are unchanged. Among identical
    documents, the lowest ``doc_id`` keeps its text. Rows with a null ``doc_id`` are dropped, and rows that share one are
    deduplicated by keeping the greatest text. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_document_texts(docs)
    stack_expr = (
        "stack(2, doc_id, start, end, true, source_id, source_start, source_end, false)"
    )
    return remove_duplicate_passages(
        texts,
        _align_texts(texts, search).selectExpr(
            f"{stack_expr} AS (doc_id, start, end, is_copy)"
        ),
    )


def aligned_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return word ranges ``start`` to ``end`` of ``doc_id`` that align with a lower ``source_id``, and their ``edits`` count.

    Words are split on whitespace and compared by hash after ASCII lowercasing. Every passage comes from a chain of
    :func:`~funnelmart.llm.seed_matches.seed_matches`. Ranges may overlap. They cover every span of ``min_words`` words
    that appears exactly in an earlier document, even if each of its parts first occurs elsewhere.
    """
    return _align_texts(select_document_texts(docs), search)


def _align_texts(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Align each document with its top source first, then align any uncovered regions with its other sources.

    A duplicate can match many earlier copies, so the two passes avoid redundant alignments.
    """
    doc_matches = save(seed_matches_by_document(texts, search), "zstd")
    first_pass = _align_chains(doc_matches, texts, search)
    covered = aggregate(
        first_pass,
        ["doc_id"],
        covered="sort_array(collect_list(struct(start, end, at_end)))",
    )
    return union_all(
        first_pass,
        _align_chains(join_annotations(doc_matches, covered, "left"), texts, search),
    ).drop("at_end")


def _align_chains(
    doc_matches: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    chains = save(
        doc_matches.mapInArrow(
            partial(_build_chains, search), from_arrow_schema(_CHAINS_SCHEMA)
        ),
        "zstd",
    )

    # Deduplicate spans so that each is extracted once, however many chains reference it.
    stack_args = ", ".join(f"{', '.join(side)}, doc_id" for side in _SIDE_COLUMNS)
    spans = chains.selectExpr(f"stack(2, {stack_args}) AS (doc_id, low, high, asker)")
    spans = aggregate(spans, _SIDE_COLUMNS[0], salts=collect_salts("asker"))
    spans_by_doc = aggregate(
        spans, ["doc_id"], wanted="collect_list(struct(low, high, salts))"
    )
    excerpts = save(
        join_annotations(texts, spans_by_doc).mapInArrow(
            _extract_excerpts, _EXCERPTS_SCHEMA
        ),
        "zstd",
    )
    for join_keys, words_col in zip(_SIDE_COLUMNS, ("words", "source_words")):
        chains = join_groups_salted(
            chains.hint("shuffle_hash"),
            excerpts.toDF(*join_keys, "salts", words_col),
            join_keys,
            "doc_id",
        )
    return save(
        chains.mapInArrow(
            partial(_align, search), from_arrow_schema(_ALIGNMENTS_SCHEMA)
        )
    )


def _build_chains(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield chains of matches, with the span of each text that their alignment may extend over.

    Without a ``covered`` column, use each document's top source. With one, use uncovered matches from its other sources.
    """
    for batch in _split_batches_by_rows(batches):
        matches = _prune_isolated_matches(
            _expand_runs(batch["matches"], search.seed_spacing), 2 * search.min_words
        )
        is_selected = _is_top_source(matches)
        if "covered" in batch.column_names:
            is_selected = ~is_selected & ~_is_covered(
                matches, batch["covered"], search.min_words
            )
        if is_selected.any():
            yield _build_chain_batch(
                batch["doc_id"], _select_matches(matches, is_selected), search
            )


def _split_batches_by_rows(
    batches: Iterator[pa.RecordBatch], max_rows: int = 512
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, max_rows)
        for batch in batches
        for offset in range(0, len(batch), max_rows)
    )


def _select_matches(matches: _Matches, indexer: np.ndarray) -> _Matches:
    return {name: column[indexer] for name, column in matches.items()}


def _expand_runs(run_lists: pa.Array, spacing: int) -> _Matches:
    """Expand each document's run-length encoded matches into individual matches."""
    runs = run_lists.flatten()
    columns = {
        field.name: runs.field(field.name).to_numpy(zero_copy_only=False)
        for field in runs.type
    }
    columns["owner"], repeats = pc.list_parent_indices(
        run_lists
    ).to_numpy(), columns.pop("repeats")
    matches = {name: column.repeat(repeats) for name, column in columns.items()}
    position_offsets = spacing * concat_ranges(np.zeros_like(repeats), repeats)
    return matches | {
        name: matches[name] + position_offsets
        for name in ("position", "source_position")
    }


def _prune_isolated_matches(matches: _Matches, max_distance: int) -> _Matches:
    """Sort matches by document, source and position, and drop gapped ones with no neighbour within ``max_distance``.

    A worst-case passage has 40 matching words in 11 runs, which always yields an ungapped match or two matches.
    """
    matches = _select_matches(
        matches, sort_order(matches["owner"], matches["source_id"], matches["position"])
    )
    is_same_pair = (np.diff(matches["owner"]) == 0) & (
        np.diff(matches["source_id"]) == 0
    )
    is_close = is_same_pair & (np.diff(matches["position"]) <= max_distance)
    keep_mask = ~matches["is_gapped"]
    keep_mask[1:] |= is_close
    keep_mask[:-1] |= is_close
    return _select_matches(matches, keep_mask)


def _is_top_source(matches: _Matches) -> np.ndarray:
    """Flag the sorted matches that belong to their document's most-matched source, breaking ties by lowest ID."""
    pair_bounds = run_bounds(matches["owner"], matches["source_id"])
    doc_idx = matches["owner"][pair_bounds[:-1]]
    match_counts = np.diff(pair_bounds)
    is_top = np.zeros(len(match_counts), bool)
    is_top[sort_order(doc_idx, -match_counts)[run_bounds(doc_idx)[:-1]]] = True
    return is_top.repeat(match_counts)


def _is_covered(matches: _Matches, covered: pa.Array, margin: int) -> np.ndarray:
    """Flag the matches for which a single passage covers every word of the text within ``margin``."""
    starts, ends, at_end = (
        column.to_numpy(zero_copy_only=False) for column in covered.flatten().flatten()
    )
    # Map all documents onto one axis, offset by more than any document's length so that their ranges cannot overlap.
    doc_offsets = pc.list_parent_indices(covered).to_numpy() << 33
    positions = (matches["owner"] << 33) + matches["position"]
    starts = doc_offsets + np.where(starts > 0, starts, -margin)
    ends = np.maximum.accumulate(
        np.append(0, doc_offsets + np.where(at_end, 1 << 32, ends))
    )
    return (
        ends[np.searchsorted(starts, positions - margin, side="right")]
        >= positions + margin
    )


def _build_chain_batch(
    doc_ids: pa.Array, matches: _Matches, search: PassageSearchConfig
) -> pa.RecordBatch:
    """Chain the sorted matches of each document-source pair, returning one row per chain."""
    pair_bounds = run_bounds(matches["owner"], matches["source_id"])
    seeds = (
        pair_bounds[:-1].repeat(np.diff(pair_bounds)),
        matches["position"],
        matches["source_position"],
    )
    pair_starts, merged = merge_diagonals(*seeds, search.head, search.seed_spacing)

    # A pair with a single match is already a chain. For other pairs, reorder the matches by chain.
    bounds = run_bounds(pair_starts)
    is_boundary = np.ones(len(merged) + 1, bool)
    for start, stop in np.column_stack([bounds[:-1], bounds[1:]])[
        np.diff(bounds) > 1
    ].tolist():
        chains = list(
            _split_chains_at_gaps(
                list(map(Match._make, merged[start:stop].tolist())), search
            )
        )
        merged[start:stop] = [match for chain in chains for match in chain]
        is_boundary[start:stop] = [
            i == 0 for chain in chains for i in range(len(chain))
        ]

    bounds = np.flatnonzero(is_boundary)
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    lows = np.maximum(merged[is_first, :2] - search.min_words, 0)
    highs = merged[is_last, :2] + merged[is_last, 2:] + search.min_words
    merged[:, :2] -= lows.repeat(np.diff(bounds), axis=0)
    ids = (
        doc_ids.take(matches["owner"][pair_starts[is_first]]),
        matches["source_id"][pair_starts[is_first]],
    )
    span_columns = [column for side in zip(ids, lows.T, highs.T) for column in side]
    return pa.record_batch(
        [*span_columns, binary_array(merged.ravel(), len(Match._fields) * bounds)],
        _CHAINS_SCHEMA,
    )


def _split_chains_at_gaps(
    matches: list[Match], search: PassageSearchConfig
) -> Iterator[list[Match]]:
    """Yield the best chains, split at gaps too wide to bridge by extending the matches on both sides."""
    for chain in best_chains(matches):
        gaps = (
            max(b.start - a.end, b.source_start - a.source_end)
            for a, b in pairwise(chain)
        )
        split_points = [
            0,
            *(i + 1 for i, gap in enumerate(gaps) if gap > 2 * search.min_words),
            len(chain),
        ]
        yield from (chain[low:high] for low, high in pairwise(split_points))


def _align(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the aligned passages for each chain, flagging those that reach the end of their text."""
    thresholds = search.min_words, search.min_percent, search.max_gap_edits
    # Each edit breaks at most two of a passage's bigrams.
    min_shared_bigrams = search.min_words * (2 * search.min_percent - 100) // 100 - 1
    for batch in _split_batches_by_rows(batches):
        rows, batch = [], batch.filter(
            _shared_bigram_upper_bound(batch) >= min_shared_bigrams
        )
        names = (
            *_SIDE_COLUMNS[0],
            "source_id",
            "source_low",
            "matches",
            "words",
            "source_words",
        )
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist() for name in names
        )
        for (
            doc_id,
            low,
            high,
            source_id,
            source_low,
            matches,
            words,
            source_words,
        ) in zip(*columns):
            words = memoryview(words).cast("I").tolist()
            source_words = memoryview(source_words).cast("I").tolist()
            chain = list(map(Match._make, iter_unpack("3q", matches)))
            for start, end, source_start, source_end, edits in align(
                words, source_words, chain, *thresholds
            ):
                positions = (
                    low + start,
                    low + end,
                    source_low + source_start,
                    source_low + source_end,
                )
                rows.append(
                    (
                        doc_id,
                        source_id,
                        *positions,
                        edits,
                        end == len(words) < high - low,
                    )
                )
        if rows:
            yield pa.record_batch(list(zip(*rows)), _ALIGNMENTS_SCHEMA)


def _shared_bigram_upper_bound(chains: pa.RecordBatch) -> np.ndarray:
    """Return a per-chain upper bound on the number of bigrams in ``words`` that also occur in ``source_words``."""
    bigram_hashes = []
    for words_col in ("source_words", "words"):
        word_hashes, bounds = binary_values(chains[words_col], np.uint32)
        row_idx = np.repeat(np.arange(len(chains), dtype=np.uint32), np.diff(bounds))
        bigram_hashes.append(
            word_hashes * 0x9E3779B1 + np.roll(word_hashes, -1) + row_idx
        )
    return np.diff(offsets(might_contain(bigram_hashes[1], bigram_hashes[0]))[bounds])


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        spans = batch["wanted"].flatten()
        doc_idx = pc.list_parent_indices(batch["wanted"]).to_numpy()
        lows = spans.field("low").to_numpy()
        lengths = (
            np.minimum(spans.field("high").to_numpy(), words.counts[doc_idx]) - lows
        )
        word_hashes = words.hashes.astype(np.uint32)
        starts = words.bounds[doc_idx] + lows
        for chunk_start, chunk_stop in pairwise(
            run_bounds(offsets(lengths)[:-1] >> 20)
        ):
            chunk = slice(chunk_start, chunk_stop)
            excerpts = binary_array(
                word_hashes[concat_ranges(starts[chunk], lengths[chunk])],
                offsets(lengths[chunk]),
            )
            columns = [
                batch["doc_id"].take(doc_idx[chunk]),
                *spans[chunk].flatten(),
                excerpts,
            ]
            yield pa.record_batch(columns, [*_SIDE_COLUMNS[0], "salts", "words"])
