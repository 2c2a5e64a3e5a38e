"""Stored tables that support batch lookups and upserts by key.

Each table is plain Parquet, sorted by key and partitioned so that the rows of a typical batch are colocated. Spark
skips the other partitions with dynamic partition pruning. Upserts rewrite only the affected partitions.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.skew import semi_join, anti_join
from funnelmart.session import checkpoint, fits_one_task
from funnelmart.sources.store import PARTITION_COLUMN, Alias, Append, Change, Store

# Modulus for range partitions. Along with the number of months, it bounds the partition lists broadcast or collected.
MAX_PARTITIONS = 4096
# Parquet v2 delta-encodes sorted keys, so key columns take up only a small part of each file.
_WRITE_OPTIONS = {"parquet.writer.version": "v2"}
# Rows are written without a shuffle as long as partitions average no more than this many files.
_FILES_PER_PARTITION = 6
# Maximum number of bitmasks to broadcast. Each takes two longs and marks which of 64 consecutive rows change.
_MAX_MASKS = 1_000_000


@dataclass(frozen=True)
class Partitioning:
    """A SQL expression that derives a partition value (letters, digits and hyphens) from a single ``column``.

    ``is_bounded`` means the column is a row sequence number and no partition can grow too large for a single task.
    """

    column: str
    sql: str
    is_bounded: bool = False


def partition_by_prefix(column: str, suffix_length: int = 4) -> Partitioning:
    """Partition sequential IDs, such as POS invoice IDs, colocating those that differ only in their last digits."""
    return Partitioning(
        column,
        f"pmod(hash(left({column}, length({column}) - {suffix_length})), {MAX_PARTITIONS})",
    )


def partition_by_row_seq(rows_per_partition: int = 250_000) -> Partitioning:
    """Partition by ranges of consecutive ``row_seq`` values, since updates affect recent rows."""
    return Partitioning(
        "row_seq",
        f"pmod(row_seq DIV {rows_per_partition}, {MAX_PARTITIONS})",
        is_bounded=True,
    )


def partition_by_month(column: str) -> Partitioning:
    """Partition by the month of a date or timestamp column."""
    return Partitioning(column, f"date_format({column}, 'yyyy-MM')")


@dataclass(frozen=True)
class KeyedTable:
    """A table definition: its name, the ``key`` used for sorting and upserts, and an optional ``partitioning``."""

    name: str
    key: Sequence[str]
    partitioning: Partitioning | None = None

    def matching(
        self, store: Store, batch_df: DataFrame, column: str | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``batch_df`` on ``column``, which defaults to the first key column.

        Full rows are read only from partitions that can contain matches. If the table is not partitioned by ``column``,
        those partitions are found by scanning just that column.
        """
        column = column or self.key[0]
        stored_df = store.scan(self.name)
        if not fits_one_task(stored_df):
            # The distinct keys can usually be broadcast even if the full batch cannot, which avoids shuffling the table.
            batch_df = checkpoint(batch_df.select(column).distinct())
            if self.partitioning:
                # Dynamic partition pruning requires a comparison predicate on this side. This one is always true.
                partitions_df = (
                    self._partitions_with(stored_df, batch_df, column)
                    .distinct()
                    .filter(f"{PARTITION_COLUMN} > ''")
                )
                stored_df = stored_df.join(
                    F.broadcast(partitions_df), PARTITION_COLUMN, "left_semi"
                )
        return semi_join(stored_df, batch_df, column).drop(PARTITION_COLUMN)

    def append(self, df: DataFrame, rereadable: bool = False) -> Change:
        """Return a change that appends ``df``. Columns missing from the new or stored rows are filled with null.

        If ``df`` is cheap to read twice (``rereadable``) and already clustered by partition, the shuffle is skipped.
        """

        def build_append(store: Store) -> Append:
            aligned_df = (
                union_all(store.read(self.name).limit(0), df)
                if self.name in store
                else df
            )
            return self._written(aligned_df, rereadable=rereadable)

        return build_append

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> Change:
        """Return a change that deletes the stored rows whose key is in ``df`` or ``removed``, and inserts ``df``."""

        def build_upsert(store: Store) -> Append | Alias:
            if self.name not in store:
                return self._written(df, rereadable=self.partitioning.is_bounded)
            delete_key_dfs = [] if removed is None else [removed.select(*self.key)]
            changes_df = checkpoint(
                union_all(derive(df, _is_added="true"), *delete_key_dfs)
            )
            stored_df = store.scan(self.name)
            partitions_df = project(changes_df, **{PARTITION_COLUMN: self._partition})
            if self.partitioning.column not in self.key:
                partitions_df = partitions_df.union(
                    self._partitions_with(stored_df, changes_df, self.key[0])
                )
            if not (
                partitions := {name for (name,) in partitions_df.distinct().collect()}
            ):
                return Alias(self.name, self.name)
            stored_df = stored_df.filter(F.col(PARTITION_COLUMN).isin(partitions)).drop(
                PARTITION_COLUMN
            )
            if self.partitioning.is_bounded and self.partitioning.column in self.key:
                return Append(
                    self.name,
                    self._patched(stored_df, changes_df, partitions),
                    partitions,
                    _WRITE_OPTIONS,
                )
            inserts_df = changes_df.filter("_is_added").drop("_is_added")
            return self._written(
                union_all(
                    stored_df.limit(0),
                    anti_join(stored_df, changes_df, *self.key),
                    inserts_df,
                ),
                partitions,
            )

        if not self.partitioning:
            raise ValueError(f"{self.name} has no partitioning, so it can only grow")
        return build_upsert

    @property
    def _partition(self) -> str:
        return f"coalesce(string({self.partitioning.sql}), 'none')"

    def _partitions_with(
        self, stored_df: DataFrame, batch_df: DataFrame, column: str
    ) -> DataFrame:
        if column == self.partitioning.column:
            return project(batch_df, **{PARTITION_COLUMN: self._partition})
        return semi_join(stored_df, batch_df, column).select(PARTITION_COLUMN)

    def _patched(
        self, stored_df: DataFrame, changes_df: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Copy unchanged rows without a shuffle by anti-joining on broadcast bitmasks. Inserts go to separate files.

        Falls back to a merge for composite keys, small partitions, partitions with many files, and very large changes.
        """
        if len(self.key) > 1 or fits_one_task(stored_df):
            return self._merged(stored_df, changes_df)
        file_count = sum(
            file.rsplit("/", 2)[1].removeprefix(f"{PARTITION_COLUMN}=") in partitions
            for file in stored_df.inputFiles()
        )
        word_expr = f"shiftright({self.key[0]}, 6)"
        bit_expr = f"shiftleft(1L, int({self.key[0]} & 63))"
        masks_df = aggregate(
            changes_df, [f"{word_expr} AS _word"], _mask=f"bit_or({bit_expr})"
        )
        if (
            file_count >= _FILES_PER_PARTITION * len(partitions)
            or masks_df.count() > _MAX_MASKS
        ):
            return self._merged(stored_df, changes_df)
        unchanged_df = stored_df.join(
            F.broadcast(masks_df),
            F.expr(f"{word_expr} = _word AND (_mask & {bit_expr}) != 0"),
            "left_anti",
        )
        inserts_df = self._gathered(
            changes_df.filter("_is_added").drop("_is_added"), rereadable=False
        )
        combined_df = union_all(
            derive(unchanged_df, **{PARTITION_COLUMN: self._partition}), inserts_df
        )
        return combined_df.sortWithinPartitions(PARTITION_COLUMN, *self.key)

    def _merged(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the stored rows with a window by key, reusing the shuffle and sort needed for the write."""
        combined_df = derive(
            union_all(derive(stored_df, _is_stored="true"), changes_df),
            **{PARTITION_COLUMN: self._partition},
        )
        change_count_expr = f"count_if(_is_stored IS NULL AND {' AND '.join(f'{name} IS NOT NULL' for name in self.key)})"
        key_window = f"OVER (PARTITION BY {', '.join([PARTITION_COLUMN, *self.key])})"
        counted_df = derive(
            combined_df.repartition(PARTITION_COLUMN),
            _changes=f"{change_count_expr} {key_window}",
        )
        merged_df = counted_df.filter("_is_added OR _is_stored AND _changes = 0").drop(
            "_is_stored", "_is_added", "_changes"
        )
        return merged_df.sortWithinPartitions(PARTITION_COLUMN, *self.key)

    def _written(
        self,
        df: DataFrame,
        overwrite_partitions: Collection[str] = (),
        rereadable: bool = False,
    ) -> Append:
        if not self.partitioning:
            return Append(self.name, df.orderBy(*self.key), options=_WRITE_OPTIONS)
        clustered_df = self._gathered(df, rereadable)
        return Append(
            self.name,
            clustered_df.sortWithinPartitions(PARTITION_COLUMN, *self.key),
            overwrite_partitions,
            _WRITE_OPTIONS,
        )

    def _gathered(self, df: DataFrame, rereadable: bool) -> DataFrame:
        """Add the partition column and, if needed, rebalance to minimize files and split large partitions across tasks."""
        with_partition_df = derive(df, **{PARTITION_COLUMN: self._partition})
        if rereadable and not fits_one_task(df):
            output_files_df = project(
                with_partition_df, PARTITION_COLUMN, "spark_partition_id()"
            ).distinct()
            if (
                aggregate(
                    output_files_df,
                    few=f"count(*) <= {_FILES_PER_PARTITION} * count(DISTINCT {PARTITION_COLUMN})",
                )
                .first()
                .few
            ):
                return with_partition_df
        return with_partition_df.hint("rebalance", PARTITION_COLUMN)
