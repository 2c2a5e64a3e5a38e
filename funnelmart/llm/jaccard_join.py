"""Exact Jaccard similarity self-join over documents' word shingle sets, using prefix trees.

All sets use one global token order, rarest shingles first, so similar sets share a token in their prefixes. Spark
groups these candidate sets into blocks of bounded size, and each block is joined using a trie. A block outputs only
per-set match counts and a spanning forest, never the full list of matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from funnelmart.llm.frames import (
    deduplicate_by_id,
    select_document_texts,
    join_annotations,
)
from funnelmart.llm.set_trie import similar_sets
from funnelmart.llm.words import (
    TokenizedTexts,
    list_array,
    offsets,
    concat_ranges,
    split_batches,
    partial_value_counts,
    window_hashes,
)
from funnelmart.operators.components import connected_components
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.groups import (
    join_groups_salted,
    collect_salts,
    with_group_aggregates,
)
from funnelmart.session import save

_SETS_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, prefix array<long>"
_RANK_BITS, _BREVITY_BITS, _HASH_BITS = 5, 5, 54
# Fixed per-set overhead, in shingles, that bounds the number of tiny sets in a block.
_SET_WEIGHT = 100
# A prefix is extended by one extra token for every this many tokens in its set.
_TOKENS_PER_PREFIX_EXTENSION = 32


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = 400_000,
    order_bits: int = 22,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    Each document is represented by its set of ``shingle_words``-word shingles, tokenized on whitespace with ASCII
    letters lowercased; a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``percent``. ``component_id`` is the minimum ``doc_id`` in the document's connected component.

    Identical sets are deduplicated before the join. Each task holds at most two blocks of about ``block_shingles``.
    The shingle order is a lookup table of ``2 ** order_bits`` bytes; a larger table speeds up larger corpora. Neither
    setting affects the result.

    Texts are never truncated. A null or wordless text has an empty set and matches nothing. Rows with a null
    ``doc_id`` are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = select_document_texts(docs)
    kernel = _rank_shingles_by_frequency(
        texts, _JoinKernel(shingle_words, percent, np.zeros(1, np.uint8)), order_bits
    )
    members, distinct_sets = _distinct_sets(
        texts.mapInArrow(kernel.summarise, _SETS_SCHEMA)
    )

    representatives = project(
        distinct_sets, "n_shingles", "copies", "prefix", doc_id="node"
    )
    tiles = _assign_tiles(
        _build_candidate_groups(representatives, percent), texts, block_shingles
    ).groupBy("leader", "low_block", "high_block")
    links = save(
        tiles.applyInArrow(
            lambda key, tile: kernel.link(*key[1:], tile),
            "node long, root long, links long",
        )
    )

    labels = save(
        connected_components(
            project(links.filter("node != root"), one="node", other="root")
        )
    )
    labels = with_group_aggregates(
        labels, ["component"], "node", component_id="min(node)"
    ).drop("component")
    node_stats = aggregate(
        union_all(labels, links),
        ["node"],
        component_id="min(component_id)",
        links="sum(links)",
    )
    clusters = project(
        distinct_sets.join(node_stats, "node", "left"),
        "fingerprint",
        "salts",
        component_id="coalesce(component_id, node)",
        n_links="copies - 1 + coalesce(links, 0)",
    )
    empty_docs = project(
        members.filter("n_shingles = 0"),
        "doc_id",
        "n_shingles",
        component_id="doc_id",
        n_links="0L",
    )
    return union_all(
        join_groups_salted(members, clusters, ["fingerprint"], "doc_id").select(
            empty_docs.columns
        ),
        empty_docs,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` per :func:`cluster_near_duplicates` cluster, with all columns.

    Line-level deduplication removes the very content that identifies a near-duplicate. Pass the documents from before
    that step as ``originals`` to also keep only one document per cluster of originals. An original is matched to a
    document by ``doc_id``, and is used only if it contains every line of that document.
    """
    duplicate_ids = save(
        cluster_near_duplicates(docs, shingle_words, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    if originals is not None:
        remaining = select_document_texts(docs).join(
            duplicate_ids, "doc_id", "left_anti"
        )
        duplicate_ids = duplicate_ids.union(
            save(
                _find_duplicates_by_original(
                    remaining, select_document_texts(originals), shingle_words, percent
                )
            )
        )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_duplicates_by_original(
    texts: DataFrame, originals: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the ``doc_id`` of each text whose original is clustered with the original of a text with a lower id."""
    clustered = save(
        cluster_near_duplicates(originals, shingle_words, percent).filter("n_links > 0")
    )
    line_hashes_expr = r"transform(split(text, '\n'), line -> xxhash64(line))"
    original_lines = join_annotations(
        project(originals, "doc_id", former_lines=line_hashes_expr), clustered
    )
    joined = project(texts, "doc_id", lines=line_hashes_expr).join(
        original_lines, "doc_id"
    )
    members = save(
        joined.filter("size(array_except(lines, former_lines)) = 0").select(
            "doc_id", "component_id"
        )
    )
    with_first_id = with_group_aggregates(
        members, ["component_id"], "doc_id", first_id="min(doc_id)"
    )
    return with_first_id.filter("doc_id != first_id").select("doc_id")


@dataclass(frozen=True)
class _JoinKernel:
    """Executor-side logic of the similarity join.

    From high to low bits, a token packs a shingle's rank in ``ranks``, its inverted length (brevity) and its hash.
    Short words tend to be common, so among shingles of equal rank, the longest are least likely to be shared by chance.
    """

    shingle_words: int
    percent: int
    ranks: np.ndarray

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct tokens as a flat array with per-text offsets."""
        words = TokenizedTexts(texts)
        hashes = window_hashes(words.hashes, self.shingle_words)
        for short_text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            start, end = words.bounds[short_text_idx : short_text_idx + 2]
            hashes[start] = window_hashes(words.hashes[start:end], end - start)[0]
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        bounds = offsets(counts)
        byte_offsets = offsets(words.ends - words.starts)
        lengths = (
            byte_offsets[
                starts + np.repeat(np.minimum(words.counts, self.shingle_words), counts)
            ]
            - byte_offsets[starts]
        )
        brevity = np.maximum(
            (1 << _BREVITY_BITS) - 1 - 2 * lengths // self.shingle_words, 0
        )
        tokens = hashes[starts] >> 64 - _HASH_BITS
        ranks = self.ranks[tokens.view(np.int64) & (len(self.ranks) - 1)].astype(
            np.uint64
        )
        tokens |= (ranks << _BREVITY_BITS | brevity.view(np.uint64)) << _HASH_BITS
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            tokens[start:end].sort()
        duplicate_indices = np.setdiff1d(
            np.flatnonzero(tokens[1:] == tokens[:-1]) + 1, bounds
        )
        return np.delete(tokens, duplicate_indices), bounds - np.searchsorted(
            duplicate_indices, bounds
        )

    def count_shared(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial document frequencies for tokens that occur in multiple documents of this partition."""
        for tokens, counts in partial_value_counts(
            self.sets(batch["text"])[0] for batch in split_batches(batches)
        ):
            yield pa.record_batch(
                {"token": tokens[counts > 1].view(np.int64), "n": counts[counts > 1]}
            )

    def summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each set's size, fingerprint and prefix. Any similar set must contain several of the prefix tokens."""
        for batch in split_batches(batches):
            tokens, bounds = self.sets(batch["text"])
            sizes = np.diff(bounds)
            lengths = np.minimum(
                sizes,
                (100 - self.percent) * sizes // 100
                + 1
                + sizes // _TOKENS_PER_PREFIX_EXTENSION,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(token_set)
                        for token_set in np.split(tokens, bounds[1:-1])
                    ],
                    "prefix": list_array(
                        tokens[concat_ranges(bounds[:-1], lengths)].view(np.int64),
                        offsets(lengths),
                    ),
                }
            )

    def link(
        self, low_block: pa.Scalar, high_block: pa.Scalar, tile: pa.Table
    ) -> pa.Table:
        """Return each matched set's number of matching documents and the minimum id of its component in this tile."""
        ids = tile["doc_id"].to_numpy()
        doc_counts = tile["copies"].to_numpy()
        in_trie = tile["block"].to_numpy() == low_block.as_py()
        roots = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        if low_block == high_block or not in_trie.all():
            group_tokens = (
                tile["tokens"].combine_chunks().flatten().to_numpy().view(np.uint64)
            )
            for set_idx, matches in similar_sets(
                *self.sets(tile["text"]), self.percent, in_trie, group_tokens
            ):
                link_counts[set_idx] += doc_counts[matches].sum()
                link_counts[matches] += doc_counts[set_idx]
                if (roots[matches] != roots[set_idx]).any():
                    roots_to_merge = np.append(roots[matches], roots[set_idx])
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"node": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )


def _rank_shingles_by_frequency(
    texts: DataFrame, kernel: _JoinKernel, order_bits: int
) -> _JoinKernel:
    """Rank shingles with a fixed-size frequency sketch, so boilerplate sorts last and stays out of the prefixes."""
    counts = texts.mapInArrow(kernel.count_shared, "token long, n long")
    rank_expr = f"tinyint(least(log2(sum(n)), {(1 << _RANK_BITS) - 1}))"
    slots = aggregate(
        counts, [f"int(token & {(1 << order_bits) - 1}) AS slot"], rank=rank_expr
    ).toArrow()
    ranks = np.zeros(1 << order_bits, np.uint8)
    ranks[slots["slot"].to_numpy()] = slots["rank"].to_numpy()
    return replace(kernel, ranks=ranks)


def _distinct_sets(summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints and the distinct non-empty sets, each with its minimum ``doc_id`` as ``node``.

    A single aggregation produces both, so the texts are read once and the large prefixes are shuffled and stored once.
    """
    stack_expr = "stack(2, doc_id, NULL, NULL, prefix) AS (member, prefix)"
    aggregated = aggregate(
        project(summaries, "doc_id", "n_shingles", "fingerprint", stack_expr),
        ["fingerprint", "n_shingles", "member"],
        node="min(doc_id)",
        copies="count(*)",
        salts=collect_salts("doc_id"),
        prefix="first(prefix)",
    )
    aggregated = save(aggregated)
    members = project(
        aggregated.filter("member IS NOT NULL"),
        "member AS doc_id",
        "n_shingles",
        "fingerprint",
    )
    return members, aggregated.filter("member IS NULL AND n_shingles > 0")


def _shared_prefix_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Return the tokens shared by multiple prefixes, pruning sets that have too few of them to match.

    Each token added to the prefixes raises the prefix overlap required of a matching pair by one (Wang, Li and Feng,
    2012). This filters out long documents that share only a quotation.
    """
    entries = project(
        sets,
        "doc_id",
        "int(n_shingles) AS size",
        "posexplode(prefix) AS (place, token)",
    )
    shared_tokens = with_group_aggregates(
        entries, ["token"], "doc_id", "n > 1", n="count(*)"
    )
    with_counts = derive(shared_tokens, n="count(*) OVER (PARTITION BY doc_id)")
    return save(
        with_counts.filter(
            f"n > {percent}L * size DIV {100 * _TOKENS_PER_PREFIX_EXTENSION}"
        ).drop("n")
    )


def _build_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Group candidate sets by ``leader``, each with the prefix ``tokens`` that assigned it to the group.

    A matching pair's first common token lies in the prefix of the larger set and in the shorter indexing prefix of
    the smaller one. A token's leader is the minimum id among the sets that index it. Near-duplicates share a leader
    for most tokens, so they are grouped together only a few times instead of once per token.
    """
    max_match_size_expr = f"{100 + percent}L * (size - place) DIV {percent} - size"
    entries = derive(
        _shared_prefix_tokens(sets, percent), largest_partner=max_match_size_expr
    )
    entries = entries.filter(f"100 * largest_partner >= {percent}L * size")
    indexed_filter = "FILTER (WHERE largest_partner >= size)"
    candidates = with_group_aggregates(
        entries,
        ["token"],
        "doc_id",
        "n > 1 AND leader IS NOT NULL",
        n="count(*)",
        leader=f"min(doc_id) {indexed_filter}",
        smallest=f"min(size) {indexed_filter}",
        largest=f"max(size) {indexed_filter}",
    )
    candidates = candidates.filter(
        f"doc_id != leader AND smallest <= largest_partner AND 100L * largest >= {percent}L * size"
    )
    non_leaders = save(
        aggregate(candidates, ["leader", "doc_id"], tokens="collect_list(token)")
    )
    members = union_all(
        non_leaders, project(non_leaders, "leader", doc_id="leader").distinct()
    )
    return save(members.join(sets.drop("prefix"), "doc_id"))


def _assign_tiles(
    members: DataFrame, texts: DataFrame, block_shingles: int
) -> DataFrame:
    """Hash-partition each group into blocks, and replicate each set and its text to every tile involving its block."""
    num_blocks_expr = f"int(ceil(sum(least(n_shingles + {_SET_WEIGHT}, {block_shingles})) / {block_shingles}))"
    assignments = derive(
        with_group_aggregates(members, ["leader"], "doc_id", blocks=num_blocks_expr),
        block="pmod(hash(doc_id), blocks)",
    )
    replicated = derive(
        join_annotations(texts, assignments), partner="explode(sequence(0, blocks - 1))"
    )
    columns = ("leader", "doc_id", "copies", "block", "tokens", "text")
    return project(
        replicated,
        *columns,
        low_block="least(block, partner)",
        high_block="greatest(block, partner)",
    )
