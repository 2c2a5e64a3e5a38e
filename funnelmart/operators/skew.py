"""Skew-aware operators for tables where one key accounts for a large share of the rows.

Hot keys are expected here: the front desk bills anonymous customers under one placeholder phone, and blank cells all
share the null key. Aggregations are unaffected, because Spark partially aggregates rows before the shuffle. Windows,
joins and ordered replays are affected, so they go through this module. The choice of hot keys only changes how rows
are partitioned, never the results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.session import checkpoint, fits_one_task, is_broadcastable, save

HOT_KEY_THRESHOLD_CONF = "spark.funnelmart.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 20_000
MAX_CHUNK_ROWS = 500_000
SALT_COLUMN = "_salt"
# Expected sample count for a key at the threshold. High enough that a much larger key is almost never missed.
_SAMPLES_PER_HOT_KEY = 40
# Salts are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_SHARE = 8


@dataclass(frozen=True)
class HotKeys:
    """A materialized ``table`` of each hot ``_key`` and its estimated ``_rows``, plus their total. Falsy if empty."""

    table: DataFrame | None = None
    rows: int = 0

    def __bool__(self) -> bool:
        return self.rows > 0


NO_HOT_KEYS = HotKeys()


def detect_hot_keys(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> HotKeys:
    """Find the values of ``key`` with more than about ``spark.funnelmart.hotKeyRows`` rows. Streams have no hot keys.

    ``transform`` is any row-wise transformation needed to derive the keyed rows from ``df``. It runs on the sample only.
    """
    if df.isStreaming or fits_one_task(df):
        return NO_HOT_KEYS
    threshold = _get_hot_key_threshold(df)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample = transform(df.sample(fraction, seed=0))
    counts = aggregate(
        sample, [f"{key} AS _key"], _rows=f"bigint(count(*) / {fraction})"
    )
    hot_keys = save(counts.filter(f"_rows >= {threshold}"))
    return HotKeys(
        hot_keys, aggregate(hot_keys, rows="coalesce(sum(_rows), 0)").first().rows
    )


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row per key by ``order_by``, a comma-separated list that must break all ties."""
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    return project(
        aggregate(
            df, keys, winner=f"min_by(struct({value_columns}), struct({order_by}))"
        ),
        *keys,
        "winner.*",
    )


def deduplicate_by_row_seq(df: DataFrame, key: str, agg_func: str) -> DataFrame:
    """Keep the row with the ``min`` or ``max`` ``row_seq`` for each non-null key.

    Only those two columns are aggregated, and filters on the result are still pushed down to the scan of the wide rows.
    """
    keyed = df.filter(f"{key} IS NOT NULL")
    return keyed.join(
        aggregate(keyed, [key], row_seq=f"{agg_func}(row_seq)"), "row_seq", "left_semi"
    )


def semi_join(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``batch``, so that downstream cost scales with the batch size."""
    keys = project(batch, key)
    return df.join(
        F.broadcast(keys) if is_broadcastable(keys) else keys.distinct(),
        key,
        "left_semi",
    )


def anti_join(df: DataFrame, batch: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``batch``. Keys in ``batch`` should be nearly unique."""
    keys = project(batch, *join_keys)
    return df.join(
        F.broadcast(keys) if is_broadcastable(keys) else keys,
        list(join_keys),
        "left_anti",
    )


def flag_first(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    flags: Mapping[str, str],
    hot: HotKeys,
) -> DataFrame:
    """Add one boolean column per flag, true on each key's first row that meets the flag's condition.

    Rows are ordered by ``order_by``, then ``row_seq``. Regular keys use a single window. The first rows of ``hot``
    keys are precomputed by an aggregation, so their rows need not be shuffled to one partition.
    """
    ordering = ", ".join([*order_by, "row_seq"])
    partition_by = f"{key}, IF(_is_hot, row_seq, 0)" if hot else key
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {ordering} ROWS UNBOUNDED PRECEDING)"
    columns = {
        flag: f"({cond}) AND count_if({cond}) {window} = 1"
        for flag, cond in flags.items()
    }
    if not hot:
        return derive(df, **columns)
    aggs = {
        f"_{flag}": f"min_by(row_seq, IF({cond}, struct({ordering}), NULL))"
        for flag, cond in flags.items()
    }
    first_seqs = save(
        aggregate(
            _join_hot_keys(df, key, hot.table, "inner"),
            ["_key"],
            _is_hot="true",
            **aggs,
        )
    )
    columns = {
        flag: f"IF(_is_hot, row_seq <=> _{flag}, {window_expr})"
        for flag, window_expr in columns.items()
    }
    return derive(_join_hot_keys(df, key, first_seqs), **columns).drop(
        *first_seqs.columns
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str = "row_seq",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup`` on ``key``; ``how`` is inner, left or full.

    A lookup that passes the size check is broadcast. Otherwise the rows of hot keys are salted by ``spread_by``,
    which should vary within a key, and their lookup rows are replicated once per salt. Pass ``hot`` to skip hot key
    detection; for a full join, each hot key must occur in ``df``. Two tables that are already salted are joined as is.
    """
    if not (get_salt_columns(df) and get_salt_columns(lookup)):
        df, lookup = remove_salt(df), remove_salt(lookup)
        if how != "full" and is_broadcastable(lookup):
            return df.join(F.broadcast(lookup), key, how)
        hot = detect_hot_keys(df, key) if hot is None else hot
        if not hot:
            return df.join(lookup, key, how)
        df = add_salt(df, key, hot, spread_by)
        lookup = replicate_lookup_by_salt(lookup, key, hot)
    joined = derive(df, _present="true").join(lookup, [key, SALT_COLUMN], how)
    if how == "full":
        joined = joined.filter("_present OR _salts IS NULL")
    return joined.drop(SALT_COLUMN, "_salts", "_present")


def add_salt(
    df: DataFrame, key: str, hot: HotKeys, spread_by: str = "row_seq"
) -> DataFrame:
    """Add the ``_salt`` column that distributes the rows of hot keys for :func:`join_lookup`. Other keys get 0."""
    salted = derive(
        _with_salt_counts(df, key, hot),
        _salt=f"pmod(hash({spread_by}), coalesce(_salts, 1))",
    )
    return salted.drop("_salts")


def replicate_lookup_by_salt(lookup: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Replicate each hot key's lookup row for every ``_salt`` that :func:`add_salt` can assign."""
    return derive(
        _with_salt_counts(lookup, key, hot),
        _salt="explode(sequence(0, coalesce(_salts, 1) - 1))",
    )


def get_salt_columns(df: DataFrame) -> list[str]:
    """Return the salt columns of ``df``, which must be preserved until :func:`join_lookup`."""
    return [name for name in (SALT_COLUMN, "_salts") if name in df.columns]


def remove_salt(df: DataFrame) -> DataFrame:
    """Drop any salt columns and replicated lookup rows."""
    originals = (
        df.filter("_salts IS NULL OR _salt = 0") if "_salts" in df.columns else df
    )
    return originals.drop(*get_salt_columns(df)) if get_salt_columns(df) else df


def split_into_chunks(
    df: DataFrame, key: str, order_by: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Add a chunk id, ``piece``, that range-partitions each hot key's rows into chunks of bounded size.

    Chunk ids increase with ``order_by``. All other keys go in chunk 0. The assignment is checkpointed, so
    that every use of the result and every retried task sees the same chunks.
    """
    if not hot:
        return derive(df, piece="0")
    ranges = _join_hot_keys(df, key, hot.table, "left_semi").repartitionByRange(
        _compute_num_splits(df, hot.rows), key, *order_by
    )
    chunked = checkpoint(derive(ranges, piece="spark_partition_id() + 1"))
    return union_all(
        derive(_join_hot_keys(df, key, hot.table, "left_anti"), piece="0"), chunked
    )


def add_preceding_max(
    df: DataFrame, key: str, order_by: str, /, **exprs: str
) -> DataFrame:
    """Add each expression's maximum over the key's preceding rows. ``order_by`` must be a non-null column."""
    hot = detect_hot_keys(df, key)
    chunked = derive(split_into_chunks(df, key, [order_by], hot), **exprs)

    def build_max_exprs(partition_by: str, sort_key: str) -> dict[str, str]:
        window = f"PARTITION BY {partition_by} ORDER BY {sort_key} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return {name: f"max({name}) OVER ({window})" for name in exprs}

    if hot:
        # Prepend a row to each chunk that carries the maximum over all preceding chunks.
        chunk_maxes = aggregate(
            chunked.filter("piece > 0"),
            [key, "piece"],
            **{name: f"max({name})" for name in exprs},
        )
        chunked = union_all(
            chunked, derive(chunk_maxes, **build_max_exprs(key, "piece"))
        )
    return (
        derive(chunked, **build_max_exprs(f"{key}, piece", order_by))
        .filter(f"{order_by} IS NOT NULL")
        .drop("piece")
    )


def add_row_numbers_per_key(
    df: DataFrame, key: str, order_by: str, output_column: str
) -> DataFrame:
    """Number each key's rows from 1. ``order_by`` must be a non-null column that is unique within a key."""
    hot = detect_hot_keys(df, key)
    chunked = derive(split_into_chunks(df, key, [order_by], hot), _count="1L")
    if hot:
        # Prepend a row to each chunk that carries the row count of all preceding chunks.
        counts = aggregate(
            chunked.filter("piece > 0"), [key, "piece"], _count="count(*)"
        )
        chunked = union_all(
            chunked,
            derive(
                counts,
                _count=f"sum(_count) OVER (PARTITION BY {key} ORDER BY piece) - _count",
            ),
        )
    running_count = f"sum(_count) OVER (PARTITION BY {key}, piece ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return (
        derive(chunked, **{output_column: running_count})
        .filter(f"{order_by} IS NOT NULL")
        .drop("piece", "_count")
    )


def _with_salt_counts(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Add ``_salts``, a salt count that scales with the key's row count to keep lookup replication relatively small."""
    if not hot:
        return derive(df, _salts="int(NULL)")
    num_tasks = f"least({_get_shuffle_partitions(df)}, ceil(_rows / {_get_hot_key_threshold(df)}))"
    return _join_hot_keys(
        df,
        key,
        project(hot.table, "_key", _salts=f"int({_SALTS_PER_SHARE} * {num_tasks})"),
    ).drop("_key")


def _join_hot_keys(
    df: DataFrame, key: str, hot_keys: DataFrame, how: str = "left"
) -> DataFrame:
    """Join to a materialized table of hot keys. Spark broadcasts it if small, and otherwise splits skewed partitions."""
    return df.join(hot_keys, F.expr(f"{key} <=> _key"), how)


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_num_splits(df: DataFrame, num_rows: int) -> int:
    """Return the partition count for hot rows: up to the shuffle partition count, or more to bound the chunk size."""
    return max(
        min(
            _get_shuffle_partitions(df),
            math.ceil(num_rows / _get_hot_key_threshold(df)),
        ),
        math.ceil(num_rows / MAX_CHUNK_ROWS),
    )
