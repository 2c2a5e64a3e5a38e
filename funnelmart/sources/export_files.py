"""Parse CSV and XLSX exports, stored as one row of binary content per file, into DataFrames of records.

Exports differ in column order and may be corrupt, so each file is decoded independently. Spark distributes the files
across executors, and everything after decoding uses standard DataFrame operations.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from funnelmart.functions.text import trimmed
from funnelmart.operators.frames import aggregate, project
from funnelmart.operators.skew import join_lookup
from funnelmart.sources import decoding

# Office applications create tilde-prefixed lock files next to open documents.
IS_TEMPORARY = "startswith(file_name, '~')"
IS_CSV = "endswith(lower(file_name), '.csv')"
IS_WORKBOOK = "endswith(lower(file_name), '.xlsx')"
FORMAT_FROM_FILE_NAME = (
    f"CASE WHEN {IS_TEMPORARY} THEN NULL WHEN {IS_CSV} THEN 'csv' ELSE 'xlsx' END"
)


def read_records(
    files: DataFrame,
    file_format: str = FORMAT_FROM_FILE_NAME,
    wanted: Sequence[str] | None = None,
    aliases: Mapping[str, str] | None = None,
    details: Sequence[str] = (),
) -> DataFrame:
    """Decode files into one row per record: ``file_id``, ``record_no``, ``cells``, ``details`` columns and ``flaws``.

    ``file_format`` is a SQL expression that evaluates to ``csv``, ``xlsx``, ``xlsx_with_dates``, or null to treat the
    file as empty. Every file has a header record, numbered 0, and only that record carries the details. Its ``cells``
    are null if the file is unreadable, in which case the file's other records must not be used.

    If ``wanted`` headers are given, ``cells`` holds only those columns, in that order, with null for missing columns.
    Headers are trimmed, and ``aliases`` maps alternative header names to the names in ``wanted``.
    """
    input_df = project(
        files, "file_id", *details, format=file_format, content="content"
    )
    metadata_fields = [
        f"{column.name} {column.dataType.simpleString()}"
        for column in input_df.schema[1:-2]
    ]
    schema = ", ".join(
        [
            "file_id bigint",
            "record_no int",
            "cells array<string>",
            *metadata_fields,
            "flaws string",
        ]
    )
    return input_df.mapInArrow(
        partial(decoding.decode_files, wanted=wanted, aliases=dict(aliases or {})),
        schema,
    )


def get_unreadable_files(records: DataFrame) -> DataFrame:
    """Return the header records of files that could not be decoded."""
    return records.filter("record_no = 0 AND cells IS NULL").drop(
        "record_no", "cells", "flaws"
    )


def with_headers(records: DataFrame) -> DataFrame:
    """Join each record to its file's ``headers``, dropping records from unreadable files."""
    headers_df = project(
        records.filter("record_no = 0 AND cells IS NOT NULL"),
        "file_id",
        headers="cells",
    )
    return join_lookup(records, headers_df, "file_id", "inner", spread_by="record_no")


def explode_non_empty_cells(records: DataFrame) -> DataFrame:
    """Return one row per non-empty cell of the readable files, with its 1-based position and column header."""
    cells_df = with_headers(records).selectExpr(
        "file_id", "record_no", "headers", "posexplode(cells) AS (place, value)"
    )
    return project(
        cells_df.filter("value != ''"),
        "file_id",
        row_no="record_no + 1",
        col_no="place + 1",
        header=trimmed("nullif(get(headers, place), '')"),
        value="value",
    )


def profile_files(files: DataFrame, sample_length: int = 40) -> DataFrame:
    """List each readable file's columns with a short sample value, to help map exports with an unknown schema."""
    summary_df = aggregate(
        read_records(files),
        ["file_id"],
        header="first(IF(record_no = 0, cells, NULL), true)",
        example="first(IF(record_no = 1, cells, NULL), true)",
        row_count="count(*)",
    )
    return project(
        summary_df.selectExpr("*", "posexplode(header) AS (position, column_name)"),
        "file_id",
        "position",
        "column_name",
        sample=f"coalesce(substring(get(example, position), 1, {sample_length}), '')",
        row_count="row_count",
    )
