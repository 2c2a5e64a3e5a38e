"""Read export files in place from a drop folder.

All CSV files are read positionally with Spark's native CSV reader, regardless of column order, and then mapped to
columns using each file's header. No task holds a whole CSV file in memory, so it can be of any size. Workbooks are
loaded in full and decoded like the rows of the ``export_files`` table.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelmart.functions.literals import array_of, literal
from funnelmart.functions.text import trimmed
from funnelmart.operators.frames import (
    aggregate,
    derive,
    derive_once,
    project,
    union_all,
)
from funnelmart.operators.ordering import add_row_numbers
from funnelmart.operators.skew import NO_HOT_KEYS, join_lookup
from funnelmart.session import checkpoint, save
from funnelmart.sources.csv_files import READ_OPTIONS
from funnelmart.sources.export_files import read_records
from funnelmart.sources.filesystem import literal_path

WHOLE_FILE_SETTING = "spark.funnelmart.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 << 20
# Limits how many paths are collected to the driver and passed to the reader in each batch.
FILES_PER_LOAD = 10_000
_FILE_METADATA_COLUMNS = ("file_name", "dropped_at")
# Each file is scanned with the smallest column count that fits its header. The last is the worksheet column limit.
_SCAN_WIDTHS = (32, 1024, 16_384)
# In a file with a stray quote, a cell this long means an unclosed quote has consumed the rest of the file. Spark reads
# one record ahead, so the file is truncated one record before that cell's record. The issue is recorded in the file log.
_RUNAWAY_CELL = 1 << 24


def read_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """List the files in a folder without opening them. Use :func:`as_export_files` to prepare them for loading."""
    return to_file_listing(spark.read.format("binaryFile").load(path))


def to_file_listing(binary_files: DataFrame) -> DataFrame:
    """Select the file metadata of a ``binaryFile`` source, dropping the content and using the URI as ``path``."""
    return project(
        binary_files,
        "length",
        file_name="substring_index(path, '/', -1)",
        dropped_at="CAST(modificationTime AS timestamp_ntz)",
        path="_metadata.file_path",
    )


def as_export_files(
    listing_df: DataFrame,
    folder: str,
    handled: DataFrame | None = None,
    order: Sequence[str] = ("dropped_at", "path"),
) -> DataFrame:
    """Convert a file listing to the ``export_files`` schema, with ``path`` and ``length`` instead of the content.

    File IDs are assigned by modification time and path by default. Files in the ``handled`` file log with the same
    name and time are skipped, and new IDs continue from its maximum, so a folder can be polled without emptying it.
    """
    last_id = 0
    if handled is not None:
        listing_df = listing_df.join(handled, list(_FILE_METADATA_COLUMNS), "left_anti")
        last_id = (
            aggregate(handled, last_id="coalesce(max(file_id), 0)").collect()[0].last_id
        )
    numbered_df, _ = add_row_numbers(listing_df, order, "file_id", after=last_id)
    return project(
        numbered_df,
        "file_id",
        f"{literal(folder)} AS folder",
        *_FILE_METADATA_COLUMNS,
        "path",
        "length",
    )


def iter_file_batches(files: DataFrame) -> Iterator[DataFrame]:
    """Yield :func:`as_export_files` rows in ordered batches of ``FILES_PER_LOAD``. Empty input yields one empty batch."""
    min_id, max_id = aggregate(
        files, first="coalesce(min(file_id), 0)", last="coalesce(max(file_id), 0)"
    ).first()
    for start in range(min_id, max_id + 1, FILES_PER_LOAD):
        yield files.filter(f"file_id >= {start} AND file_id < {start + FILES_PER_LOAD}")


def with_file_content(files: DataFrame) -> DataFrame:
    """Add each file's full binary ``content``, reading only the listed files."""
    if not (
        paths := [literal_path(path) for (path,) in files.select("path").collect()]
    ):
        return derive(files.limit(0), content="binary(NULL)")
    content_df = project(
        files.sparkSession.read.format("binaryFile").load(paths),
        "content",
        path="_metadata.file_path",
    )
    return join_lookup(content_df, files, "path", "inner", hot=NO_HOT_KEYS)


def to_quarantine_records(files: DataFrame) -> DataFrame:
    """Build quarantine records for manual review, with each file's ``content``, or only its ``path`` if it is large."""
    if "content" in files.columns:
        files = derive(files, path="string(NULL)")
    else:
        files = union_all(
            with_file_content(files.filter(_is_small(files))),
            files.filter(f"NOT {_is_small(files)}"),
        )
    return files.select("file_id", "folder", *_FILE_METADATA_COLUMNS, "content", "path")


def read_exports(
    files: DataFrame,
    file_format: str,
    wanted: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read records like :func:`read_records`, from either the ``export_files`` table or :func:`as_export_files` output.

    Record 0 has the file's name, drop time and ``content_md5``. For drop folder files larger than
    ``spark.funnelmart.wholeFileBytes``, the hash is computed from the length and records, or is null for non-CSV files.
    """
    aliases = aliases or {}
    if "content" in files.columns:
        return read_records(
            files,
            file_format,
            wanted,
            aliases,
            [*_FILE_METADATA_COLUMNS, "md5(content) AS content_md5"],
        )
    files, is_small = derive(files, format=file_format), _is_small(files)
    max_length = files.sparkSession.conf.get("spark.sql.sources.binaryFile.maxLength")
    non_csv_df = files.filter("NOT format <=> 'csv'")
    should_load = f"IF(format IS NULL, {is_small}, length <= {max_length})"
    non_csv_df = union_all(
        with_file_content(non_csv_df.filter(should_load)),
        non_csv_df.filter(f"NOT {should_load}"),
    )
    return union_all(
        read_exports(non_csv_df, "format", wanted, aliases),
        _read_csv_records(files.filter("format = 'csv'"), wanted, aliases),
    )


def _is_small(files: DataFrame) -> str:
    return f"length <= {int(files.sparkSession.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)))}"


def _read_csv_records(
    files: DataFrame, wanted: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    sniffed_df = checkpoint(_sniff_csv_files(files))
    raw_df = save(_scan_csv_files(sniffed_df))

    name_expr = trimmed("cell")
    alias_map_expr = f"map_from_arrays({array_of(aliases, 'string')}, {array_of(aliases.values(), 'string')})"
    column_names_expr = f"transform(cells, cell -> coalesce({alias_map_expr}[{name_expr}], {name_expr}))"
    positions_expr = f"transform({array_of(wanted, 'string')}, name -> int(array_position(names, name)))"
    header_positions_df = aggregate(raw_df, ["path"], position="min(position)").drop(
        "path"
    )
    headers_df = project(
        derive(raw_df.join(header_positions_df, "position"), names=column_names_expr),
        "path",
        first="position",
        places=positions_expr,
    )
    headers_df = checkpoint(
        files.join(headers_df, "path", "left").join(
            sniffed_df.select("path", "flaws"), "path", "left"
        )
    )

    cell_exprs = (
        f"IF(places[{i}] > 0, coalesce(get(cells, places[{i}] - 1), ''), NULL)"
        for i in range(len(wanted))
    )
    selected_cells_expr = f"array({', '.join(cell_exprs)})"
    numbered_df = derive(
        join_lookup(raw_df, headers_df, "path", "inner", spread_by="position"),
        record_no="position - first",
    )
    hashes_df = union_all(
        project(
            with_file_content(files.filter(_is_small(files))),
            "file_id",
            content_md5="md5(content)",
        ),
        _compute_content_hashes(numbered_df.filter(f"NOT {_is_small(files)}")),
    )
    metadata_df = derive(
        headers_df.join(hashes_df, "file_id", "left"), cells="array('')"
    )
    return union_all(
        project(
            metadata_df,
            "file_id",
            *_FILE_METADATA_COLUMNS,
            "content_md5",
            "flaws",
            record_no="0L",
            cells=selected_cells_expr,
        ),
        project(
            numbered_df.filter("record_no > 0"),
            "file_id",
            "record_no",
            cells=selected_cells_expr,
        ),
    )


def _sniff_csv_files(files: DataFrame) -> DataFrame:
    """Detect each file's ``flaws``, and the ``width`` and ``line_end`` to scan it with, from its raw text lines."""
    paths = [literal_path(path) for (path,) in files.select("path").collect()]
    lines_df = project(
        files.sparkSession.read.schema("value string").text(paths, lineSep="\n"),
        "value",
        path="_metadata.file_path",
        place=r"IF(value IN ('', '\r'), NULL, struct(_metadata.file_block_start, monotonically_increasing_id()))",
        quotes="""octet_length(value) - octet_length(replace(value, '"'))""",
        commas="octet_length(value) - octet_length(replace(value, ','))",
    )
    file_stats_df = aggregate(
        lines_df,
        ["path"],
        not_utf8="bool_or(NOT is_valid_utf8(value))",
        stray_quote=r"""sum(quotes) % 2 = 1 OR bool_or(quotes > 0 AND value RLIKE r'[^,"\r]"[^,"\r]')""",
        # Pad the count for a multiline header, since only its first line is measured.
        header_commas=f"coalesce(min_by(commas + quotes % 2 * {_SCAN_WIDTHS[0]}, place), 0)",
        line_end=r"IF(count(*) = 1 AND bool_or(value RLIKE r'\r.'), '\r', '\n')",
        commas="max(commas)",
    )
    width_cases = "".join(
        f"WHEN header_commas < {width} THEN {width} " for width in _SCAN_WIDTHS
    )
    parse_issues_expr = "concat_ws(',', IF(not_utf8, 'not_utf8', NULL), IF(stray_quote, 'stray_quote', NULL))"
    return derive(
        file_stats_df,
        width=f"CASE {width_cases}ELSE {_SCAN_WIDTHS[1]} END",
        flaws=parse_issues_expr,
    )


def _scan_csv_files(sniffed_df: DataFrame) -> DataFrame:
    """Read each record's ``path``, ``cells`` and ``position``. One task reads a file, so its positions are consecutive."""
    spark = sniffed_df.sparkSession
    scan_dfs = [project(spark.range(0), path="''", cells="array('')")]
    file_groups_df = aggregate(
        sniffed_df,
        ["width", "line_end", "stray_quote"],
        paths="collect_list(path)",
        commas="max(commas)",
    )
    for group in file_groups_df.collect():
        reader = spark.read.options(
            **READ_OPTIONS | {"header": "false"}, lineSep=group.line_end
        )
        if group.stray_quote:
            reader = reader.options(
                maxCharsPerColumn=_RUNAWAY_CELL, ignoreCorruptFiles=True
            )
        reader = reader.option("maxColumns", group.commas + 4 * _SCAN_WIDTHS[-1])
        reader = reader.schema(", ".join(f"_c{i} string" for i in range(group.width)))
        raw_df = reader.csv(list(map(literal_path, group.paths)))
        scan_dfs.append(project(raw_df, path="_metadata.file_path", cells="array(*)"))
    return derive(
        _strip_carriage_returns(union_all(*scan_dfs)),
        position="monotonically_increasing_id()",
    )


def _strip_carriage_returns(records: DataFrame) -> DataFrame:
    """Strip the CR that CRLF leaves on the last cell, since records are split on LF to support mixed line endings."""
    last_index_expr = "size(cells) - array_position(reverse(transform(cells, cell -> cell IS NOT NULL)), true)"
    non_blank_df = derive_once(records, "last", last_index_expr).filter(
        r"NOT (last = 0 AND cells[0] = '\r')"
    )
    stripped_expr = (
        r"IF(at = last AND endswith(cell, '\r'), left(cell, length(cell) - 1), cell)"
    )
    return derive(
        non_blank_df,
        cells=f"transform(slice(cells, 1, last + 1), (cell, at) -> {stripped_expr})",
    ).drop("last")


def _compute_content_hashes(records: DataFrame) -> DataFrame:
    hash_exprs = (
        f"bit_xor(xxhash64({salt}, record_no, to_json(cells)))" for salt in (1, 2)
    )
    return aggregate(
        records,
        ["file_id"],
        content_md5=f"md5(concat_ws('/', max(length), {', '.join(hash_exprs)}))",
    )
