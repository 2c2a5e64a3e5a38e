"""Interpolated Kneser-Ney bigram models of toxic and ordinary text, estimated with Spark aggregations.

Toxic text is mostly ordinary language and has few training examples, so two independent models would differ mainly by
sampling noise. Each model therefore uses class-specific counts only for "marked" n-grams, which are significantly more
frequent in toxic text. For all other n-grams, including rare ones, both models back off to the pooled counts.

A token's log-probability is stored as a sum: the unknown-token log-probability plus a unigram weight, a context
(previous token) weight and a bigram weight. Each shard of the weights can therefore be applied independently, and no
machine needs to hold the whole model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row

from funnelmart.llm.warc import open_store
from funnelmart.llm.words import (
    SPLIT_ON_PUNCTUATION,
    TokenizedTexts,
    mix64,
    offsets,
    split_batches,
    segment_sums,
)
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.skew import detect_hot_keys, join_lookup
from funnelmart.session import save

DISCOUNT = 0.75
STEM_BYTES = 5
# Minimum toxic-to-ordinary rate ratio and minimum G statistic (log-likelihood ratio) for an n-gram to be marked.
MARKED_RATIO = 3
MARKED_EVIDENCE = 16
CLASSES = ("ordinary", "toxic")

_START_TOKEN = 1
_WEIGHT_DTYPE = np.dtype([("key", np.int64), ("weights", np.float32, len(CLASSES))])
# SQL equivalent of ``_context_key(before) ^ token``, which the tasks compute in NumPy.
_WEIGHT_KEY_EXPR = "(coalesce(shiftleft(before, 29) ^ shiftright(before, 35), 0L) ^ coalesce(token, 0L))"
_SUMS_SCHEMA = (
    "doc_id long, text_hash long, n_tokens long, ordinary double, toxic double"
)


@dataclass(frozen=True)
class ClassModels:
    """Per-class context, unigram and bigram ``weights``, and the log-probability of an ``unknown`` token."""

    weights: DataFrame
    unknown: tuple[float, float]

    def log_likelihoods(
        self, texts: DataFrame, weights_per_shard: int = 2_000_000
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and one ``<class>_log_likelihood`` per class for each row's ``text``.

        The texts are scanned once per shard of ``weights_per_shard`` weights, each using 16 bytes of worker memory.
        Workers load the shards from the shared directory, which must be on a file system that Arrow can open.
        """
        shards = max(math.ceil(self.weights.count() / weights_per_shard), 1)
        texts = derive(texts, text_hash="xxhash64(text)")
        row_key = "struct(doc_id, text_hash)"
        partials = []
        for shard in range(shards):
            broadcast = self._shard(shard, shards)
            scored = texts.mapInArrow(
                partial(_add_weights, part=broadcast, shard=shard, shards=shards),
                _SUMS_SCHEMA,
            )
            if shard < shards - 1:
                partials.append(save(project(scored, *CLASSES, row=row_key).distinct()))
                broadcast.destroy()
        if partials:
            totals = save(
                aggregate(
                    union_all(*partials),
                    ["row"],
                    **{f"_{name}": f"sum({name})" for name in CLASSES},
                )
            )
            hot_keys = detect_hot_keys(project(texts, row=row_key), "row")
            scored = join_lookup(
                derive(scored, row=row_key),
                totals,
                "row",
                spread_by="spark_partition_id()",
                hot=hot_keys,
            )
            scored = derive(scored, **{name: f"{name} + _{name}" for name in CLASSES})
        score_exprs = {
            f"{name}_log_likelihood": f"{name} + n_tokens * {base}D"
            for name, base in zip(CLASSES, self.unknown)
        }
        return project(scored, "doc_id", "n_tokens", **score_exprs)

    def _shard(self, shard: int, shards: int) -> Broadcast:
        """Write one shard of the weights for tasks to read, and broadcast only its file paths."""
        rows = project(self.weights, *CLASSES, key=_WEIGHT_KEY_EXPR).filter(
            f"pmod(key, {shards}) = {shard}"
        )
        packed = save(rows.mapInArrow(_pack_weights, "planes binary, size long"))
        return self.weights.sparkSession.sparkContext.broadcast(
            {"files": packed.inputFiles()}
        )


def distinct_bigrams(examples: DataFrame) -> DataFrame:
    """Return one row per distinct (``before``, ``token``) bigram in each ``text``, with the example's other columns."""
    other_fields = (
        f"{name} {dtype}" for name, dtype in examples.dtypes if name != "text"
    )
    return examples.mapInArrow(
        _distinct_bigrams, ", ".join(["before long, token long", *other_fields])
    )


def estimate_models(bigrams: DataFrame, is_needed: str = "true") -> ClassModels:
    """Estimate both models from a materialized table of ``ordinary`` and ``toxic`` document frequencies per bigram.

    All tokens and bigrams contribute to the estimates. If the texts to score are known in advance, the SQL predicate
    ``is_needed`` can restrict the stored bigram weights to the ones those texts use.
    """
    bigrams = derive(bigrams, n="ordinary + toxic")
    # Each bigram adds 1 to its token's continuation count, split between the classes in proportion to its counts.
    continuations = {name: f"sum({name} / n)" for name in CLASSES}
    continuations |= {f"seen_{name}": f"sum({name})" for name in CLASSES}
    tokens = save(aggregate(bigrams, ["token"], n="count(*)", **continuations))
    total_aggs = {name: f"sum({name})" for name in ("n", *continuations)}
    totals = aggregate(tokens, types="count(*)", **total_aggs).fillna(0).first()
    tokens, unknown_probs = _estimate_unigrams(tokens, totals)
    marked_tokens = save(project(tokens.filter("is_marked"), "token", "is_marked"))

    # Discounted bigram counts: one for the shared model and, if the bigram is marked, one per class.
    is_marked = _is_significantly_toxic(totals.seen_ordinary, totals.seen_toxic)
    discounted = {"shared": f"IF(is_marked, 0, {_discounted('n')})"}
    discounted |= {
        f"own_{name}": f"IF({is_marked}, {_discounted(name)}, 0)" for name in CLASSES
    }
    context_aggs = {
        f"all_{name}": f"sum({discounted.get(name, name)})"
        for name in ("n", *CLASSES, *discounted)
    }
    contexts = aggregate(
        join_lookup(bigrams, marked_tokens, "token", spread_by="before"),
        ["before"],
        **context_aggs,
    )
    contexts = save(
        contexts.join(marked_tokens.toDF("before", "follows_marked"), "before", "left")
    )

    def class_mass(count_col: str, name: str) -> str:
        # Every bigram that starts with a marked token looks marked too, but adds no new evidence.
        return f"IF(follows_marked, 0, {count_col} / greatest(all_{name}, 1))"

    residual = {
        name: f"(1 - {class_mass(f'all_own_{name}', name)})" for name in CLASSES
    }
    backoff = {name: f"{residual[name]} * (1 - all_shared / all_n)" for name in CLASSES}
    mass = {
        name: f"{class_mass(f'own_{name}', name)} + {residual[name]} * shared / all_n"
        for name in CLASSES
    }
    lower_order = project(
        tokens, "token", "is_marked", *(f"unigram_{name}" for name in CLASSES)
    )
    bigrams = bigrams.filter(is_needed)
    joined = derive(
        join_lookup(bigrams, lower_order, "token", spread_by="before"), **discounted
    )
    joined = join_lookup(
        joined,
        contexts,
        "before",
        spread_by="token",
        hot=detect_hot_keys(bigrams, "before"),
    )
    weights = union_all(
        project(
            tokens,
            "token",
            **{
                name: f"ln(unigram_{name} / {unknown_probs[name]}D)" for name in CLASSES
            },
        ),
        project(
            contexts, "before", **{name: f"ln({backoff[name]})" for name in CLASSES}
        ),
        project(
            joined,
            "before",
            "token",
            **{
                c: f"log1p(({mass[c]}) / ({backoff[c]} * unigram_{c}))" for c in CLASSES
            },
        ),
    )
    weights = save(
        derive(weights, **{name: f"float({name})" for name in CLASSES}), "zstd"
    )
    return ClassModels(weights, tuple(map(math.log, unknown_probs.values())))


def _estimate_unigrams(
    tokens: DataFrame, totals: Row
) -> tuple[DataFrame, dict[str, float]]:
    """Add ``is_marked`` and per-class continuation probabilities, and also return the unknown-token probabilities."""
    flagged = derive(
        tokens, is_marked=_is_significantly_toxic(totals.ordinary, totals.toxic)
    )
    class_probs = {
        name: f"IF(is_marked, {_discounted(name)} / {max(totals[name], 1)}D, 0)"
        for name in CLASSES
    }
    class_mass = (
        aggregate(
            flagged, **{name: f"sum({prob})" for name, prob in class_probs.items()}
        )
        .fillna(0)
        .first()
    )
    floor = (1 - (totals.n - DISCOUNT * totals.types) / max(totals.n, 1)) / (
        totals.types + 1
    )
    shared_prob = f"({_discounted('n')} / {max(totals.n, 1)} + {floor}D)"
    unigrams = {
        f"unigram_{name}": f"{class_probs[name]} + {1 - class_mass[name]}D * {shared_prob}"
        for name in CLASSES
    }
    return derive(flagged, **unigrams), {
        name: (1 - class_mass[name]) * floor for name in CLASSES
    }


def _discounted(count: str) -> str:
    return f"greatest({count} - {DISCOUNT}D, 0)"


def _is_significantly_toxic(ordinary: float, toxic: float) -> str:
    """Build a SQL predicate for overrepresentation in toxic text, given the class totals (G-test; Dunning, 1993)."""
    if not (ordinary and toxic):
        return "false"
    priors = dict(
        zip(CLASSES, (ordinary / (ordinary + toxic), toxic / (ordinary + toxic)))
    )
    rates = {
        name: f"({name} / ((ordinary + toxic) * {prior}D))"
        for name, prior in priors.items()
    }
    log_ratio = " + ".join(
        f"IF({name} > 0, {name} * ln({rate}), 0)" for name, rate in rates.items()
    )
    return f"({rates['toxic']} >= {MARKED_RATIO} * {rates['ordinary']} AND 2 * ({log_ratio}) >= {MARKED_EVIDENCE})"


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the previous tokens, the tokens, and each text's offset into both arrays.

    Each word emits its stem, then the full word if it is longer, so rare inflections share their stem's statistics.
    """
    words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION)
    word_offsets = offsets(1 + (words.ends - words.starts > STEM_BYTES))
    tokens = np.empty(word_offsets[-1], np.uint64)
    bounds = word_offsets[words.bounds]
    tokens[word_offsets[1:] - 1] = words.hashes
    tokens[word_offsets[:-1]] = words.prefix_hashes(STEM_BYTES)
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[bounds[:-1][words.counts > 0]] = _START_TOKEN
    return prev_tokens.view(np.int64), tokens.view(np.int64), bounds


def _distinct_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield bigrams deduplicated within each text, so that a repetitive text does not inflate the counts."""
    for batch in split_batches(batches):
        prev_tokens, tokens, bounds = tokenise(batch["text"])
        row_ids = np.repeat(np.arange(len(batch)), np.diff(bounds))
        is_first = ~pd.Index(
            _context_key(prev_tokens)
            ^ tokens
            ^ mix64(row_ids.astype(np.uint64)).view(np.int64)
        ).duplicated()
        other_columns = {
            name: batch[name].take(row_ids[is_first])
            for name in batch.column_names
            if name != "text"
        }
        yield pa.record_batch(
            {
                "before": prev_tokens[is_first],
                "token": tokens[is_first],
                **other_columns,
            }
        )


def _context_key(prev_tokens: np.ndarray) -> np.ndarray:
    """Return each token's lookup key as a bigram context."""
    return prev_tokens << 29 ^ prev_tokens >> 35


def _pack_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte-shuffle and compress weights: every executor stores the shard on disk, and the high bytes compress well."""
    for batch in batches:
        entries = np.empty(len(batch), _WEIGHT_DTYPE)
        entries["key"], entries["weights"] = batch["key"], np.column_stack(
            [batch[name] for name in CLASSES]
        )
        planes = entries.view(np.uint8).reshape(len(entries), -1).T.tobytes()
        yield pa.record_batch(
            {
                "planes": [pa.compress(planes, "zstd", asbytes=True)],
                "size": [len(planes)],
            }
        )


def _unpack_weights(planes: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(pa.decompress(planes, size, "zstd"), np.uint8).reshape(
        _WEIGHT_DTYPE.itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), _WEIGHT_DTYPE)


class _SortedWeights:
    """A weight shard sorted by key, with a radix index on the top bits. Uses far less memory than a hash table."""

    def __init__(self, files: list[str]):
        tables = (
            pq.ParquetFile(path, filesystem=store).read()
            for store, path in map(open_store, files)
        )
        packed_rows = (row for table in tables for row in table.to_pylist())
        sentinel = np.array([(np.iinfo(np.int64).max, (0, 0))], _WEIGHT_DTYPE)
        entries = np.concatenate(
            [*(_unpack_weights(**row) for row in packed_rows), sentinel]
        )
        self.entries = entries.take(np.argsort(entries["key"]))
        self.shift = 64 - len(self.entries).bit_length()
        bucket_sizes = np.bincount(self._top_bits(self.entries["key"]))
        self.starts = offsets(bucket_sizes).astype(np.int32)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the weights for each key, or zeros if the key is missing."""
        sorted_keys = self.entries["key"]
        positions = self.starts[self._top_bits(keys)].astype(np.int64)
        pending = np.flatnonzero(sorted_keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[sorted_keys[positions[pending]] < keys[pending]]
        candidates = self.entries.take(positions)
        return candidates["weights"] * (candidates["key"] == keys)[:, None]

    def _top_bits(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self.shift) + (1 << 63 - self.shift)


def _add_weights(
    batches: Iterator[pa.RecordBatch], part: Broadcast, shard: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Sum one shard's weights for each text. Each worker sorts the shard once and caches it across tasks."""
    if "sorted" not in part.value:
        part.value["sorted"] = _SortedWeights(part.value["files"])
    table = part.value["sorted"]
    for batch in split_batches(batches):
        prev_tokens, tokens, bounds = tokenise(batch["text"])
        keys = np.column_stack(
            [tokens, contexts := _context_key(prev_tokens), contexts ^ tokens]
        ).ravel()
        key_indices = np.flatnonzero(keys - keys // shards * shards == shard)
        weights, weight_bounds = table.look_up(keys[key_indices]), np.searchsorted(
            key_indices, 3 * bounds
        )
        totals = {
            name: segment_sums(column, weight_bounds)
            for name, column in zip(CLASSES, weights.T)
        }
        id_columns = {name: batch[name] for name in ("doc_id", "text_hash")}
        yield pa.record_batch({**id_columns, "n_tokens": np.diff(bounds), **totals})
