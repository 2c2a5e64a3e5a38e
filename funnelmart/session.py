"""Spark session setup and helpers for materialising intermediate results in a shared directory."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from funnelmart.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_ENV_VAR = "FUNNELMART_SCRATCH"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A conservatively high estimate of the ratio of in-memory size to compressed file size.
_FILE_EXPANSION_FACTOR = 16
# Buckets are sorted in memory, so each holds less compressed data than the input split of a scan-only task.
_BUCKETS_PER_SPLIT = 4


def create_local_session(cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Create a local-mode session tuned for many short jobs."""
    cores = cores or os.cpu_count()
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("funnelmart")
        .config("spark.driver.memory", memory)
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.codegen.cache.maxEntries", 4000)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def get_job_session() -> SparkSession:
    """Return the active session or the one configured by ``spark-submit``, falling back to a local session."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which every executor can access.

    If unset, fall back to the active checkpoint directory, ``$FUNNELMART_SCRATCH`` (local mode), or a warehouse subdirectory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir and sc.master.partition("[")[0] == "local":
        shared_dir = os.environ.get(SCRATCH_ENV_VAR)
    shared_dir = (
        shared_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/funnelmart-scratch"
    ).rstrip("/")
    # Spark only reads this setting at start-up, so later changes must be applied explicitly.
    if (
        f"{urlparse(shared_dir).path}/" not in f"{checkpoint_dir}/"
        or not checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def save(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared directory, and clean up its shuffle files.

    Unlike a checkpoint, the table is compressed, has size statistics, and supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def save_bucketed(df: DataFrame, num_buckets: int, *columns: str) -> DataFrame:
    """Like :func:`save`, but bucketed and sorted, so that two tables with the same bucketing join without a shuffle.

    Spark only reads bucketing metadata from its catalog. The entry is dropped immediately; the data files remain.
    """
    spark = df.sparkSession
    table_name = f"funnelmart_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, *columns)
        .write.bucketBy(num_buckets, *columns)
        .sortBy(*columns)
    )
    with _shuffle_cleanup_enabled(spark):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=Folder(spark, new_scratch_path(spark, "table")).uri,
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the bucket count for ``df``: one per core, or more if the input per core is too large to sort in memory."""
    spark = df.sparkSession
    buckets_by_size = (
        sum(_get_input_sizes(df, _BUCKETS_PER_SPLIT))
        // spark._jconf.filesMaxPartitionBytes()
    )
    return max(
        spark.sparkContext.defaultParallelism,
        min(buckets_by_size, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def fits_one_task(df: DataFrame) -> bool:
    """Whether each input of ``df`` is so small, within ``spark.sql.autoBroadcastJoinThreshold``, that no key is hot."""
    return all(
        size <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
        for size in _get_input_sizes(df, 1)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether all inputs of ``df`` together, once unpacked, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        sum(_get_input_sizes(df, _FILE_EXPANSION_FACTOR))
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_input_sizes(df: DataFrame, expansion_factor: int) -> Iterator[int]:
    """Yield input sizes in bytes without running a job. Checkpoints are measured on disk, as Spark only has an estimate."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        checkpoint_file = (
            leaf.rdd().getCheckpointFile() if leaf.nodeName() == "LogicalRDD" else None
        )
        if checkpoint_file and checkpoint_file.isDefined():
            yield Folder(df.sparkSession, checkpoint_file.get()).size()
        else:
            yield leaf.stats().sizeInBytes() * expansion_factor


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. With concurrent callers, the one that enabled it resets it."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
