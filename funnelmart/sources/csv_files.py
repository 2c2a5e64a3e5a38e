"""Spreadsheet-compatible CSV: string columns, quotes escaped by doubling, and multiline quoted fields."""

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from funnelmart.functions.literals import quoted
from funnelmart.operators.frames import aggregate, project
from funnelmart.sources import decoding
from funnelmart.sources.filesystem import Folder, literal_path

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_layouts(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read the CSV files under ``path`` into one DataFrame per distinct header and line ending.

    Spark matches columns across files by position, which would misalign exports with different column orders. It also
    infers the line ending from the first line break, even inside a quoted header, so executors sniff each file first.
    Columns are strings named exactly as in the header, including duplicate names. Empty cells are null.
    """
    files = spark.read.format("binaryFile").load(path)
    head_expr = (
        "binary(NULL)"
        if _opens_directly(spark, path)
        else f"substring(content, 1, {decoding.HEAD_BYTES})"
    )
    headers_df = project(files, path="_metadata.file_path", head=head_expr).mapInArrow(
        decoding.csv_layouts, "path string, header array<string>, line_end string"
    )
    layouts = aggregate(
        headers_df, ["header", "line_end"], paths="sort_array(collect_list(path))"
    ).collect()
    return [
        _read_layout(spark, *layout)
        for layout in sorted(layouts, key=lambda layout: layout.paths[0])
    ]


def _opens_directly(spark: SparkSession, path: str) -> bool:
    """Return whether tasks can do partial reads of ``path`` with PyArrow. Otherwise Spark must read whole files."""
    try:
        FileSystem.from_uri(Folder(spark, path).uri)
    except (OSError, ValueError):
        return False
    return True


def _read_layout(
    spark: SparkSession, header: list[str], line_end: str, paths: list[str]
) -> DataFrame:
    reader = spark.read.options(**READ_OPTIONS, lineSep=line_end)
    df = reader.schema(", ".join(f"_c{i} string" for i in range(len(header)))).csv(
        list(map(literal_path, paths))
    )
    return df.toDF(*(name or f"_c{i}" for i, name in enumerate(header)))


def format_for_export(df: DataFrame) -> DataFrame:
    """Format every column as a locale-independent string.

    Dates are ISO, booleans ``TRUE`` or ``FALSE``, numbers have no exponent, and null, NaN and infinity are empty.
    """
    return df.selectExpr(
        *(
            f"{_format_as_string(quoted(f.name), f.dataType)} AS {quoted(f.name)}"
            for f in df.schema
        )
    )


def _format_as_string(column: str, kind: DataType) -> str:
    if isinstance(kind, BooleanType):
        return f"upper(string({column}))"
    if isinstance(kind, TimestampType | TimestampNTZType):
        return f"substring(string({column}), 1, 16)"
    if isinstance(kind, DoubleType | FloatType):
        fixed_point_expr = rf"regexp_replace(string(try_cast({column} AS decimal(38, 16))), r'\.?0+$', '')"
        return f"""CASE
            WHEN isnan({column}) OR abs({column}) = double('infinity') THEN NULL
            WHEN contains(string({column}), 'E') THEN coalesce({fixed_point_expr}, format_string('%.0f', {column}))
            ELSE string({column})
        END"""
    if isinstance(kind, ArrayType | MapType | StructType):
        return f"to_json({column})"
    return f"string({column})"
