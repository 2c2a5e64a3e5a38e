"""A versioned table store with atomic multi-table commits.

Spark writes every change to a new subfolder of ``tables/``. A small JSON manifest in ``versions/`` then lists each
table's current folders and records the job's progress. Readers use the latest manifest, so an interrupted run has no
visible effect and is safe to retry. Files are never overwritten or deleted.

The listed folders contain exactly a table's current rows, as plain Parquet that any tool can read. A store supports
one writer at a time: committing on top of a stale version fails.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelmart.session import run_concurrently
from funnelmart.sources import csv_files
from funnelmart.sources.filesystem import Folder

PARTITION_COLUMN = "_part"
_COMMIT = "_commit"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``, as Parquet or CSV. Set ``partition_by`` to enable partition pruning."""

    table: str
    rows: DataFrame
    format: str = "parquet"
    partition_by: str | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows``, which must have all of the table's columns.

    Rows with a ``_part`` column are partitioned by it, and replace the existing partitions listed in ``instead_of``.
    """

    table: str
    rows: DataFrame
    instead_of: Collection[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Alias:
    """Point the table at the current snapshot of another table in the store."""

    table: str
    of: str


# A change that needs Spark jobs to compute can be passed as a callable, so that those jobs also run concurrently.
type Change = Replace | Append | Alias | Callable[[Store], Replace | Append | Alias]


class Store:
    """The latest snapshot of an output folder, as of when this instance was opened or last committed.

    A corrupt manifest raises an error, since an incremental load that fell back a version would silently lose rows.
    A job that rebuilds all its tables can pass ``recover`` to use the last readable version, setting ``is_recovered``.
    """

    def __init__(self, spark: SparkSession, root: str, recover: bool = False):
        self.spark = spark
        self.folder = Folder(spark, root)
        latest_file = self.folder.last_name("versions/*.json")
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0
        manifest = self._last_readable(recover)
        self.is_recovered = manifest.get("version", 0) != self.version
        self.state: dict[str, Any] = manifest.get("state", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def paths(self, table: str) -> list[str]:
        """Return the folders that contain exactly the table's current rows, oldest first."""
        return list(map(self.folder.path, self._tables[table]["folders"]))

    def scan(self, table: str) -> DataFrame:
        """Read a table, keeping its ``_part`` column (if any) for partition pruning."""
        metadata = self._tables[table]
        paths = self.paths(table)
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        if metadata["format"] == "csv":
            return reader.options(**csv_files.READ_OPTIONS, lineSep="\n").csv(paths)
        if paths and _parse_partition_value(paths[0]):
            return (
                reader.option("basePath", paths[0].rsplit("/", 2)[0])
                .parquet(*paths)
                .drop(_COMMIT)
            )
        return reader.parquet(*paths)

    def read(self, table: str) -> DataFrame:
        """Read a table without its ``_part`` column."""
        return self.scan(table).drop(PARTITION_COLUMN)

    def get(self, table: str) -> DataFrame | None:
        """Like :meth:`read`, but return ``None`` if the table does not exist yet."""
        return self.read(table) if table in self else None

    def commit(self, *changes: Change, state: Mapping[str, Any] | None = None) -> None:
        """Write all changes, at most one per table, then publish them atomically with the ``state`` entries."""
        updates = run_concurrently(
            self.spark, (partial(self._write, change) for change in changes)
        )
        if len(dict(updates)) < len(updates):
            raise ValueError(
                f"a commit changes a table twice: {sorted(table for table, _ in updates)}"
            )
        version = self.version + 1
        state = self.state | dict(state or {})
        tables = self._tables | dict(updates)
        manifest_json = json.dumps(
            {"version": version, "state": state, "tables": tables}
        )
        self.folder.create_text(
            f"versions/{_format_version(version)}.json", manifest_json
        )
        self.version, self.state, self._tables = version, state, tables

    def unused_paths(self) -> list[str]:
        """Return folders orphaned by overwrites or interrupted runs, safe to delete once no reader needs them."""
        used = {
            folder
            for metadata in self._tables.values()
            for folder in metadata["folders"]
        }
        unused = []
        for table in self.folder.names("tables"):
            for commit in self.folder.names(f"tables/{table}"):
                folder = f"tables/{table}/{commit}"
                if (
                    folder not in used
                    and commit < f"{_COMMIT}={_format_version(self.version + 1)}"
                ):
                    partitions = self._partition_folders(folder)
                    unused += (
                        [folder]
                        if used.isdisjoint(partitions)
                        else [p for p in partitions if p not in used]
                    )
        return list(map(self.folder.path, unused))

    def _last_readable(self, recover: bool) -> dict[str, Any]:
        for version in range(self.version, 0, -1):
            try:
                manifest = json.loads(
                    self.folder.read_text(f"versions/{_format_version(version)}.json")
                )
                return {key: manifest[key] for key in ("version", "state", "tables")}
            except (ValueError, LookupError, TypeError, Py4JJavaError):
                if not recover:
                    raise
                log.warning("version %d of %s is unreadable", version, self.folder.root)
        return {}

    def _write(self, change: Change) -> tuple[str, dict[str, Any]]:
        change = change(self) if callable(change) else change
        if isinstance(change, Alias):
            return change.table, self._tables[change.of]
        folder = f"tables/{change.table}/{_COMMIT}={_format_version(self.version + 1)}-{uuid.uuid4().hex[:12]}"
        path, df = self.folder.path(folder), change.rows
        if isinstance(change, Replace):
            options = csv_files.WRITE_OPTIONS if change.format == "csv" else {}
            df.write.save(
                path, change.format, partitionBy=change.partition_by, **options
            )
            return change.table, {
                "schema": df.schema.jsonValue(),
                "format": change.format,
                "folders": [folder],
            }

        is_partitioned = PARTITION_COLUMN in df.columns
        df.write.options(**change.options).parquet(
            path, partitionBy=PARTITION_COLUMN if is_partitioned else None
        )
        existing_folders = (
            self._tables[change.table]["folders"] if change.table in self else []
        )
        folders = [
            f
            for f in existing_folders
            if _parse_partition_value(f) not in change.instead_of
        ]
        folders += self._partition_folders(folder) if is_partitioned else [folder]
        return change.table, {
            "schema": df.schema.jsonValue(),
            "format": "parquet",
            "folders": folders,
        }

    def _partition_folders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self.folder.names(folder)
            if _parse_partition_value(name)
        ]


def _format_version(version: int) -> str:
    return f"{version:012d}"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("/")[2].partition(f"{PARTITION_COLUMN}=")[2]
