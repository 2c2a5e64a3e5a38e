"""Collocation mining (names, fixed expressions and the like) from exact n-gram counts over the whole corpus.

Words are ranked by frequency, and adjacent pairs of ranks are counted in tiles (see ``pair_tiles``). The frequent
bigrams are ranked in turn and paired to form trigrams, and so on. An n-gram is only counted if both of its
(n-1)-grams are frequent; this Apriori pruning never drops a frequent n-gram.

The texts are scanned once. The vocabulary is never collected or broadcast: each text block emits its local
vocabulary, and a join looks up the ranks of only those entries.
"""

from collections.abc import Iterator
from functools import partial
from itertools import zip_longest
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from funnelmart.llm import pair_tiles
from funnelmart.llm.frames import scaled_ratio
from funnelmart.llm.words import (
    TokenizedTexts,
    binary_array,
    grouped_blocks,
    list_array,
    offsets,
)
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.groups import join_groups_salted, collect_salts
from funnelmart.operators.ordering import add_row_numbers
from funnelmart.operators.skew import join_lookup
from funnelmart.session import save

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + _PHRASE_DELIMITERS + b"\t",
    ascii_lowercase.encode() + b" " * (len(_PHRASE_DELIMITERS) + 1),
)
_IS_PHRASE_DELIMITER = bytes(code in _PHRASE_DELIMITERS for code in range(256))
_ENCODED_SCHEMA = (
    "lang string, n long, ids binary, vocabulary array<struct<word: binary, f: long>>"
)
_SCORE_SCALE = 2_000_000
# A word has at most one row per block, so it is enough to salt by groups of 1,024 input partitions.
_BLOCK_GROUP_KEY = "shiftright(block, 43)"


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    top_k: int = 2000,
    subsumption_percent: int = 80,
    block_bytes: int = 16 << 20,
    pairs_per_shard: int = 1_000_000,
) -> DataFrame:
    """Return the ``top_k`` phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Text is tokenized on spaces and tabs, ASCII letters are lowercased, and no phrase spans ``.,;:!?`` or a line break.
    A candidate has 2 to ``max_words`` words and occurs ``a >= min_count`` times, including overlaps. For a split into
    two parts, ``l`` and ``r`` are the parts' frequencies and ``score`` is their Dice coefficient in millionths, rounded
    down. The lowest-scoring split is used, or the leftmost on a tie. A candidate is dropped if a longer one accounts
    for at least ``subsumption_percent`` of its occurrences. ``n`` is the language's total word count. Score ties are
    broken by descending frequency, then by UTF-8 order.

    Each task holds about ``block_bytes`` of text, or the counts of about ``pairs_per_shard`` occurrences. Neither
    setting affects the result. Ids are 32-bit, enough for four billion frequent phrases of each length.

    Texts are never truncated. A null text is treated as empty, and a null language as ``und``. Rows are not
    deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    texts = project(docs, lang="coalesce(string(lang), 'und')", text="string(text)")
    encoded = texts.mapInArrow(
        partial(_encode, block_bytes=block_bytes), _ENCODED_SCHEMA
    )
    encoded = save(derive(encoded, block="monotonically_increasing_id()"), "zstd")

    words, blocks = _rank_words(encoded, min_count)
    levels = [
        project(
            words,
            "id",
            "lang",
            "f",
            phrase="string(word)",
            last="phrase",
            heads="array(f)",
            tails="heads",
        )
    ]
    for _ in range(max_words - 1):
        num_occurrences = aggregate(levels[-1], f="coalesce(sum(f), 0)").first().f
        shards = max(num_occurrences // pairs_per_shard, _num_shuffle_partitions(docs))
        pairs, blocks = _rank_pairs(save(blocks, "zstd"), min_count, shards)
        levels.append(save(_decode_phrases(pairs, levels[-1])))

    candidates = (
        _drop_subsumed_phrases(level, next_level, subsumption_percent)
        for level, next_level in zip_longest(levels[1:], levels[2:])
    )
    top_phrases = _top_k_per_lang(_score_phrases(union_all(*candidates)), top_k)
    lang_totals = aggregate(encoded, ["lang"], n="sum(n)")
    return top_phrases.join(lang_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _encode(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts into single-language blocks, each with a local ``vocabulary`` of words and counts."""
    for table, bounds in grouped_blocks(batches, ["lang"], block_bytes):
        for start, end in zip(bounds, bounds[1:]):
            words = TokenizedTexts(table["text"][start:end], _NORMALIZATION_TABLE)
            word_bytes = binary_array(
                words.data[words.data != ord(" ")], offsets(words.ends - words.starts)
            )
            encoded = word_bytes.dictionary_encode()
            codes = encoded.indices.to_numpy()
            vocabulary = pa.StructArray.from_arrays(
                [encoded.dictionary, np.bincount(codes)], ["word", "f"]
            )
            delimiter_positions = np.flatnonzero(
                np.frombuffer(
                    b"\n".join([b"", *words.texts]).translate(_IS_PHRASE_DELIMITER),
                    bool,
                )
            )
            yield pa.record_batch(
                {
                    "lang": [table["lang"][start]],
                    "n": [len(codes)],
                    "ids": [
                        np.insert(
                            codes,
                            np.searchsorted(words.starts, delimiter_positions),
                            -1,
                        ).tobytes()
                    ],
                    "vocabulary": list_array(vocabulary, offsets([len(vocabulary)])),
                }
            )


def _rank_words(encoded: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Return the frequent words with a rank-based ``id``, and the blocks re-encoded with those ids."""
    entries = project(
        encoded, "block", "lang", "posexplode(vocabulary) AS (code, entry)"
    )
    entries = project(entries, "block", "lang", "code", "entry.*")
    word_counts = aggregate(
        entries, ["lang", "word"], f="sum(f)", salts=collect_salts(_BLOCK_GROUP_KEY)
    )
    words = _assign_rank_ids(
        save(word_counts.filter(f"f >= {min_count}")), "lang", "word"
    )
    word_ids = join_groups_salted(
        entries.drop("f"),
        words.hint("shuffle_hash"),
        ["lang", "word"],
        _BLOCK_GROUP_KEY,
    )
    cogrouped = (
        encoded.select("block", "ids")
        .groupBy("block")
        .cogroup(_group_by_block(word_ids.select("block", "code", "id")))
    )
    return words, cogrouped.applyInArrow(
        pair_tiles.relabel_words, pair_tiles.BLOCKS_SCHEMA
    )


def _rank_pairs(
    blocks: DataFrame, min_count: int, shards: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs of adjacent ids, each with a new ``id``, and the blocks re-encoded with those ids."""
    partial_counts = blocks.mapInArrow(
        partial(pair_tiles.tally_blocks, shards=shards),
        pair_tiles.PARTIAL_COUNTS_SCHEMA,
    ).groupBy("shard")
    totals = partial_counts.applyInArrow(
        lambda shard: pair_tiles.aggregate_shard(shard, min_count),
        pair_tiles.TOTAL_COUNTS_SCHEMA,
    )
    totals = save(totals, "zstd")
    pairs = _assign_rank_ids(
        totals.filter("f IS NOT NULL").drop("block", "addresses"), "address"
    )
    block_addresses = project(
        totals.filter("f IS NULL"), "block", "addresses", asked="shard"
    ).groupBy("asked")
    pair_ids = block_addresses.cogroup(
        pairs.select("shard", "address", "id").groupBy("shard")
    ).applyInArrow(pair_tiles.answer_holders, pair_tiles.PAIR_IDS_SCHEMA)
    cogrouped = blocks.groupBy("block").cogroup(_group_by_block(pair_ids))
    return pairs, cogrouped.applyInArrow(
        pair_tiles.relabel_pairs, pair_tiles.BLOCKS_SCHEMA
    )


def _group_by_block(id_mappings: DataFrame) -> GroupedData:
    """Group by block, renaming the key because Spark cannot disambiguate cogroup sides with shared lineage."""
    return id_mappings.withColumnRenamed("block", "for_block").groupBy("for_block")


def _assign_rank_ids(ngrams: DataFrame, *tiebreakers: str) -> DataFrame:
    ranked, count = add_row_numbers(ngrams, [F.desc("f"), *tiebreakers], "id", after=-1)
    if count > int(pair_tiles.SEPARATOR_ID):
        raise OverflowError(
            f"{count} frequent phrases of one length do not fit 32-bit ids"
        )
    return ranked


def _decode_phrases(pairs: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Decode pairs to phrases. ``heads[k]`` and ``tails[k]`` count the prefix through and suffix from word ``k``."""
    prefixes = project(subphrases, "lang", "phrase", "heads", left="id")
    suffixes = project(subphrases, "last", "tails", right="id")
    joined = join_lookup(
        join_lookup(pairs, prefixes, "left", spread_by="id"),
        suffixes,
        "right",
        spread_by="id",
    )
    return project(
        joined,
        "id",
        "lang",
        "f",
        "left",
        "right",
        "last",
        phrase="phrase || ' ' || last",
        heads="array_append(heads, f)",
        tails="array_prepend(tails, f)",
    )


def _drop_subsumed_phrases(
    phrases: DataFrame, longer_phrases: DataFrame | None, percent: int
) -> DataFrame:
    """Drop phrases subsumed by a longer one. Counts never grow with length, so one-word extensions are enough."""
    if longer_phrases is None:
        return phrases
    coverage = aggregate(
        project(longer_phrases, "f", id="explode(array(left, right))"),
        ["id"],
        cover="max(f)",
    )
    return phrases.join(coverage, "id", "left").filter(
        f"coalesce({scaled_ratio('cover', 100, 'f')} < {percent}, true)"
    )


def _score_phrases(phrases: DataFrame) -> DataFrame:
    score_expr = scaled_ratio("f", _SCORE_SCALE, "heads[k - 1] + tails[k]")
    split_expr = f"struct({score_expr} AS score, k, heads[k - 1] AS l, tails[k] AS r)"
    scored = derive(
        phrases,
        cut=f"array_min(transform(sequence(1, size(heads) - 1), k -> {split_expr}))",
    )
    return project(scored, "lang", "phrase", "f AS a", "cut.l", "cut.r", "cut.score")


def _top_k_per_lang(scored: DataFrame, top_k: int) -> DataFrame:
    """Rank each language in salted buckets first, so only each bucket's ``top_k`` rows are shuffled to one task."""
    for partition_keys in (
        f"lang, pmod(hash(phrase), {_num_shuffle_partitions(scored)})",
        "lang",
    ):
        rank_expr = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, a DESC, phrase)"
        scored = derive(scored, rank=rank_expr).filter(f"rank <= {top_k}")
    return derive(scored, rank="bigint(rank)")


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
