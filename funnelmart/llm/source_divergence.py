"""Measure how term distributions diverge between the sources of a corpus, and find overrepresented terms.

The metric is triangular discrimination, the sum of ``(p - q)^2 / (p + q)`` over a language's terms. Term shares are
smoothed and stored as integer parts per billion, so results are exact and independent of partitioning.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelmart.llm.frames import scaled_ratio
from funnelmart.llm.term_counts import GROUP_COLUMNS, count_terms
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.groups import (
    join_groups_salted,
    collect_salts,
    with_group_aggregates,
)
from funnelmart.session import save

_SHARE_SCALE = 1_000_000_000
# Additive smoothing applied to every count, so a term missing from a source still has a non-zero share.
_SMOOTHING = 2


def audit_sources(
    docs: DataFrame,
    min_docs: int = 10,
    top_terms: int = 10,
    block_bytes: int = 16 << 20,
    tile_terms: int = 512,
    tile_sources: int = 128,
) -> DataFrame:
    """Rank the most divergent sources and most overrepresented terms for each language and source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. A language's vocabulary is the terms (see
    :func:`count_terms`) that occur in at least ``min_docs`` of its documents. Where ``part`` is ``pair``, the item is
    another source in the same language and the value is their divergence over that vocabulary, or 0 if it is empty.
    Where ``part`` is ``term``, the items are the ``top_terms`` terms present in the source that are most overrepresented
    relative to the whole language. Ranks start at 1 in descending order of value, with ties broken by the item's UTF-8
    order.

    Sources are compared in tiles of about ``tile_terms`` terms and two blocks of ``tile_sources`` sources, so no task
    holds a whole source or language. Neither these settings nor ``block_bytes`` affect the result.

    Texts are never truncated. A null text, language or source is treated as an empty string, and sources with no terms
    are still compared. Every row counts as a document, including duplicates. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = project(
        docs,
        **{name: f"coalesce(string({name}), '')" for name in GROUP_COLUMNS},
        text="string(text)",
    )
    counts = _filter_to_vocabulary(save(count_terms(texts, block_bytes)), min_docs)
    group_stats = _group_sizes(
        counts, texts.select(*GROUP_COLUMNS).distinct(), tile_terms, tile_sources
    )
    shares = derive(
        join_groups_salted(counts, group_stats, GROUP_COLUMNS, "term"),
        p=_smoothed_share("n", "size"),
    )

    overrepresented = derive(shares, q=_smoothed_share("lang_n", "lang_size")).filter(
        "p > q"
    )
    terms = project(
        overrepresented,
        *GROUP_COLUMNS,
        part="'term'",
        item="term",
        value="(p - q) * (p - q) DIV (p + q)",
    )
    pairs = project(
        _divergences(shares, group_stats),
        *GROUP_COLUMNS,
        "'pair' AS part",
        "item",
        "value",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    )
    return union_all(
        derive(pairs, rank=rank_expr),
        derive(terms, rank=rank_expr).filter(f"rank <= {top_terms}"),
    )


def _smoothed_share(count: str, total: str) -> str:
    return f"1 + {scaled_ratio(f'{count} + {_SMOOTHING}', _SHARE_SCALE, f'{total} + {_SMOOTHING} * vocabulary')}"


def _filter_to_vocabulary(counts: DataFrame, min_docs: int) -> DataFrame:
    """Filter counts to vocabulary terms, add the language total ``lang_n``, and flag one row per term as ``is_first``."""
    agg_exprs = {
        "lang_docs": "sum(docs)",
        "lang_n": "sum(n)",
        "first_source": "min(source)",
    }
    vocab_counts = with_group_aggregates(
        counts, ["lang", "term"], "source", f"lang_docs >= {min_docs}", **agg_exprs
    )
    return save(
        project(
            vocab_counts,
            *GROUP_COLUMNS,
            "term",
            "n",
            "lang_n",
            is_first="source = first_source",
        )
    )


def _group_sizes(
    counts: DataFrame, all_groups: DataFrame, tile_terms: int, tile_sources: int
) -> DataFrame:
    """Return each source's in-vocabulary token count (``size``) and its language's size, ``vocabulary`` and tiling."""
    source_sizes = aggregate(
        union_all(counts, all_groups),
        GROUP_COLUMNS,
        size="coalesce(sum(n), 0)",
        firsts="count_if(is_first)",
        term_salts=collect_salts("term"),
    )
    group_stats = with_group_aggregates(
        save(source_sizes),
        ["lang"],
        "source",
        lang_size="sum(size)",
        vocabulary="sum(firsts)",
        slices=f"int(sum(firsts) DIV {tile_terms} + 1)",
        blocks=f"int(ceil(count(*) / {tile_sources}))",
    )
    return save(group_stats.withColumnRenamed("term_salts", "salts"))


def _divergences(shares: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Compute each source's divergence from every other source (``item``) in its language, summed over vocabulary slices.

    Only terms present in a source are shuffled. One null-term row per source gives each tile the default share for
    absent terms.
    """
    term_shares = project(
        shares, *GROUP_COLUMNS, "blocks", "term", "p", slice="pmod(hash(term), slices)"
    )
    default_shares = project(
        derive(group_stats, slice="explode(sequence(0, slices - 1))"),
        *GROUP_COLUMNS,
        "blocks",
        "slice",
        p=f"IF(vocabulary = 0, 1, {_smoothed_share('0', 'size')})",
        terms="IF(slice = 0, vocabulary, 0)",
    )
    replicated = derive(
        union_all(term_shares, default_shares),
        block="pmod(hash(source), blocks)",
        partner="explode(sequence(0, blocks - 1))",
    )
    tiles = project(
        replicated,
        *GROUP_COLUMNS,
        "slice",
        "term",
        "p",
        "terms",
        "block",
        low_block="least(block, partner)",
        high_block="greatest(block, partner)",
    )
    partial_sums = tiles.groupBy(
        "lang", "slice", "low_block", "high_block"
    ).applyInArrow(_compare_tile, "lang string, source string, item string, value long")
    return aggregate(partial_sums, [*GROUP_COLUMNS, "item"], value="sum(value)")


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute one vocabulary slice's partial divergences for source pairs across two blocks or within one.

    The first slice adds a baseline that treats the whole vocabulary as absent from both sources. Each slice then
    corrects that baseline for its own terms.
    """
    has_term = tile["term"].is_valid()
    sources = tile.filter(pc.invert(has_term))
    term_rows = tile.filter(has_term)
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    # The last column represents a term absent from every source.
    shares = np.repeat(
        sources["p"].to_numpy()[:, None], len(terms.dictionary) + 1, axis=1
    )
    shares[
        pc.index_in(term_rows["source"], sources["source"]).to_numpy(),
        terms.indices.to_numpy(),
    ] = term_rows["p"].to_numpy()
    weights = np.append(
        np.ones(len(terms.dictionary), np.int64),
        sources["terms"][0].as_py() - len(terms.dictionary),
    )

    in_low, in_high = (
        pc.equal(sources["block"], sources[side]).to_numpy()
        for side in ("low_block", "high_block")
    )
    pair_mask = np.triu(np.outer(in_low, in_high) | np.outer(in_high, in_low), 1)
    values = np.concatenate(
        [
            ((p - shares[row]) ** 2 // (p + shares[row])) @ weights
            for p, row in zip(shares, pair_mask)
        ]
    )
    left_idx, right_idx = np.nonzero(pair_mask)
    symmetric_pairs = sources.select(GROUP_COLUMNS).take(np.append(left_idx, right_idx))
    items = sources["source"].take(np.append(right_idx, left_idx))
    return symmetric_pairs.append_column("item", items).append_column(
        "value", pa.array(np.tile(values, 2))
    )
