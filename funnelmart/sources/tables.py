"""Read raw tables from Parquet, CSV or XLSX files and enforce their schemas."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType

from funnelmart.functions.literals import array_of, quoted
from funnelmart.operators.frames import derive, project, union_all
from funnelmart.operators.ordering import add_row_numbers, add_row_numbers_from_offsets
from funnelmart.schemas import (
    LEGACY_COLUMN_RENAMES,
    LEGACY_STATUS_COLUMNS,
    MissingColumnsError,
    Table,
)
from funnelmart.session import checkpoint
from funnelmart.sources.csv_files import read_csv_layouts
from funnelmart.sources.drop_folder import (
    as_export_files,
    read_drop_folder,
    with_file_content,
)
from funnelmart.sources.export_files import (
    IS_TEMPORARY,
    read_records,
    get_unreadable_files,
    with_headers,
)
from funnelmart.sources.filesystem import Folder
from funnelmart.sources.store import Store

_FILE_ORDER_COLUMNS = {
    "_file": "input_file_name()",
    "_offset": "input_file_block_start()",
    "_record": "monotonically_increasing_id()",
}
_NUMBERED_BY_POSITION_KEY = "numbered_by_position"

log = logging.getLogger(__name__)


def normalize_headers(df: DataFrame, table: Table) -> DataFrame:
    """Map sheet headers to the table's column names and disambiguate the three legacy status columns.

    For any other duplicate header, the first column keeps the name and the rest get a positional suffix.
    """
    names = [table.headers.get(name.strip(), name.strip()) for name in df.columns]
    if names.count("process_status") == len(LEGACY_STATUS_COLUMNS):
        status_columns = iter(LEGACY_STATUS_COLUMNS)
        names = [
            next(status_columns) if name == "process_status" else name for name in names
        ]
    if "process_status" in table.columns and "process_status" not in names:
        names = [LEGACY_COLUMN_RENAMES.get(name, name) for name in names]
    lowercase_names = [name.lower() for name in names]
    names = [
        name if lowercase_names.index(name.lower()) == i else f"{name}_{i}"
        for i, name in enumerate(names)
    ]
    return df if names == df.columns else df.toDF(*names)


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Raise on missing required columns, add missing optional ones as null, and cast to the declared types.

    Undeclared columns pass through unchanged.
    """
    actual_types = {column.name: column.dataType for column in df.schema}
    if missing := [name for name in table.required if name not in actual_types]:
        raise MissingColumnsError({table.name: missing})
    casts = {}
    for name, data_type in table.columns.items():
        if name not in actual_types:
            casts[name] = f"CAST(NULL AS {data_type})"
        elif isinstance(actual_types[name], FractionalType):
            # As a string, 900000.0 would parse as nine million, because "." is treated as a thousands separator.
            casts[name] = f"CAST(try_cast({name} AS decimal(38, 0)) AS {data_type})"
        elif actual_types[name].simpleString() != data_type:
            casts[name] = f"try_cast({name} AS {data_type})"
    return derive(df, **casts) if casts else df


def read_table(
    spark: SparkSession, path: str, table: Table, by_position: bool = False
) -> DataFrame:
    """Read a file or folder. Paths ending in ``.csv`` or ``.xlsx`` are read as strings; all others as Parquet.

    CSV and XLSX columns are matched by header. If ``row_seq`` is missing or ``by_position`` is set, rows are numbered
    by file name and position; see :func:`is_numbered_by_position`.
    """
    if is_workbook := path.lower().endswith(".xlsx"):
        layout_dfs = _read_workbook_layouts(spark, path)
    else:
        layout_dfs = (
            read_csv_layouts(spark, path)
            if path.lower().endswith(".csv")
            else [spark.read.parquet(path)]
        )
    if not layout_dfs:
        return empty_table(spark, table)
    layout_dfs = [normalize_headers(df, table) for df in layout_dfs]
    validated_dfs = [enforce_schema(df, table) for df in layout_dfs]
    if by_position or (
        "row_seq" in table.columns
        and any("row_seq" not in df.columns for df in layout_dfs)
    ):
        dfs_with_position = (
            df if "_file" in df.columns else derive(df, **_FILE_ORDER_COLUMNS)
            for df in validated_dfs
        )
        df = union_all(*dfs_with_position).drop("row_seq")
        if is_workbook:
            df, _ = add_row_numbers(df, list(_FILE_ORDER_COLUMNS), "row_seq")
        else:
            df = add_row_numbers_from_offsets(
                df, ["_file", "_offset"], "_record", "row_seq"
            )
        df = df.withMetadata("row_seq", {_NUMBERED_BY_POSITION_KEY: True})
    else:
        df = union_all(*validated_dfs)
    return df.drop(*_FILE_ORDER_COLUMNS) if "_file" in df.columns else df


def is_numbered_by_position(df: DataFrame) -> bool:
    """Return whether ``row_seq`` was generated from file position, and so may not be stable across reads."""
    return _NUMBERED_BY_POSITION_KEY in df.schema["row_seq"].metadata


class Sources:
    """A folder of raw tables, each named ``<table>.parquet``, ``<table>.csv``, ``<table>.xlsx`` or ``<table>``.

    ``replacements`` overrides tables with DataFrames, for instance from a catalog. Tables in ``store``
    take precedence over both.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        store: Store | None = None,
        **replacements: DataFrame,
    ):
        self.spark = spark
        self._root = root
        self._folder = Folder(spark, root) if root else None
        self._replacements = replacements
        self._store = store
        self._opened: dict[str, DataFrame] = {}

    def replacing(self, **replacements: DataFrame) -> "Sources":
        """Return a copy with the given tables overridden."""
        return Sources(
            self.spark, self._root, self._store, **(self._replacements | replacements)
        )

    def preferring(self, store: Store) -> "Sources":
        """Return a copy with an empty table cache that reads from ``store`` wherever it has the table."""
        return Sources(self.spark, self._root, store, **self._replacements)

    def __getitem__(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._open(table)
        return self._opened[table.name]

    def reads_from(self, store: Store, table: Table) -> bool:
        """Return whether the table is read from the given store."""
        return store is self._store and table.name in store

    def edition(self, table: Table) -> str | None:
        """Return a fingerprint of the table's files and invalidate its cache entry, or ``None`` if it has no files."""
        if table.name in self._replacements or not (name := self._locate(table)):
            return None
        self._opened.pop(table.name, None)
        return self._folder.edition(name)

    def require(self, *tables: Table) -> None:
        """Open the tables, raising a single error that lists all of their missing columns."""
        missing = {}
        for table in tables:
            try:
                self[table]
            except MissingColumnsError as error:
                missing |= error.missing
        if missing:
            raise MissingColumnsError(missing)

    def _locate(self, table: Table) -> str | None:
        candidates = (
            table.name + suffix for suffix in (".parquet", ".csv", ".xlsx", "")
        )
        return (
            next(filter(self._folder.exists, candidates), None)
            if self._folder
            else None
        )

    def _open(self, table: Table) -> DataFrame:
        if self._store and table.name in self._store:
            return self._store.read(table.name)
        if table.name in self._replacements:
            df = normalize_headers(self._replacements[table.name], table)
            if "row_seq" in table.columns and "row_seq" not in df.columns:
                raise MissingColumnsError(
                    {
                        table.name: [
                            c
                            for c in ("row_seq", *table.required)
                            if c not in df.columns
                        ]
                    }
                )
            return enforce_schema(df, table)
        if name := self._locate(table):
            return read_table(self.spark, self._folder.path(name), table)
        if table.may_be_absent:
            log.warning(
                "no %s table in %s; treating it as empty", table.name, self._root
            )
            return empty_table(self.spark, table)
        raise FileNotFoundError(f"no {table.name} table in {self._root}")


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return project(
        spark.range(0),
        **{
            name: f"CAST(NULL AS {data_type})"
            for name, data_type in table.columns.items()
        },
    )


def _read_workbook_layouts(spark: SparkSession, path: str) -> list[DataFrame]:
    files = as_export_files(
        read_drop_folder(spark, path), "workbooks", order=["path"]
    ).filter(f"NOT {IS_TEMPORARY}")
    records = checkpoint(
        read_records(
            with_file_content(files), "'xlsx_with_dates'", details=["file_name"]
        )
    )
    if unreadable_file := get_unreadable_files(records).first():
        raise ValueError(
            f"{unreadable_file.file_name} in {path} is not a readable workbook"
        )
    data_rows = with_headers(records).filter("record_no > 0")
    layout_dfs = []
    for (header,) in (
        records.filter("record_no = 0 AND size(cells) > 0")
        .select("cells")
        .distinct()
        .collect()
    ):
        column_exprs = [
            f"nullif(get(cells, {i}), '') AS {quoted(name or f'_c{i}')}"
            for i, name in enumerate(header)
        ]
        layout_rows = data_rows.filter(f"headers = {array_of(header, 'string')}")
        layout_dfs.append(
            project(
                layout_rows,
                *column_exprs,
                _file="file_id",
                _offset="0",
                _record="record_no",
            )
        )
    return layout_dfs
