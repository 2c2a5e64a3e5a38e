"""Streaming file sources, and helpers for committing micro-batches to a store exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelmart.schemas import Table
from funnelmart.sources.drop_folder import to_file_listing
from funnelmart.sources.store import Change, Store

# By default Spark ignores files more than a week older than the newest one, such as those restored from a backup.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def read_feed(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, oldest first, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup="true", **NO_FILE_AGE_LIMIT
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def watch_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream the export files that staff add to a filesystem drop folder, as input for the two export loaders."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return to_file_listing(
        spark.readStream.format("binaryFile")
        .schema(schema)
        .options(**NO_FILE_AGE_LIMIT)
        .load(path)
    )


def start(
    stream_df: DataFrame,
    output: str,
    handler: Callable[[Store, DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch with the store at ``output``; this query must be the store's only writer.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped. Otherwise it processes
    the available data and terminates. The checkpoint is kept inside the store's folder, so the two stay together.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(Store(batch.sparkSession, output), batch, batch_id)

    return start_query(
        stream_df.writeStream.foreachBatch(process_batch), f"{output}/progress", every
    )


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query checkpointed at ``checkpoint_path``, with trigger interval ``every`` or else ``availableNow``."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def make_idempotent_handler(
    compute_changes: Callable[[Store, DataFrame], Sequence[Change]],
) -> Callable[[Store, DataFrame, int], None]:
    """Return a handler that commits each batch's ID with its changes, and skips batches already committed."""

    def commit_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.state.get("last_batch", -1):
            store.commit(*compute_changes(store, batch), state={"last_batch": batch_id})

    return commit_batch
