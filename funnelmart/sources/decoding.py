"""Decode the raw bytes of CSV and XLSX files into rows of strings, which Spark has no built-in for.

This module is pickled by value and shipped to the executors, so it imports nothing from the package.
"""

import csv
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import islice
from urllib.parse import quote
from xml.etree import ElementTree

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 20_000
HEAD_BYTES = 1 << 18
_BUILT_IN_DATE_FORMATS = range(14, 23)
_MAX_DATE_SERIAL = 2_900_000
# Maximum worksheet dimensions in the XLSX format.
_MAX_ROWS, _MAX_COLUMNS = 1 << 20, 1 << 14
_FIRST_RECORD_PATTERN = re.compile(
    r'[\r\n]*((?:(?<![^,\r\n])"(?:[^"]|"")*+"|[^\r\n])*+)(\r\n|\r|\n|\Z)'
)


def iter_csv_rows(content: bytes, parse_issues: list[str]) -> Iterator[list[str]]:
    """Yield the records of a UTF-8 CSV file, with or without a byte order mark, skipping empty lines.

    Malformed files are parsed best-effort, and ``not_utf8`` or ``stray_quote`` is appended to ``parse_issues``.
    """

    def parse_records(strict: bool) -> Iterator[list[str]]:
        stream = io.TextIOWrapper(
            io.BytesIO(content), encoding="utf-8-sig", errors="replace", newline=""
        )
        return filter(None, csv.reader(stream, strict=strict))

    csv.field_size_limit(sys.maxsize)
    try:
        content.decode()
    except UnicodeDecodeError:
        parse_issues.append("not_utf8")
    parsed_count = 0
    try:
        for parsed_count, record in enumerate(parse_records(strict=True), start=1):
            yield record
    except csv.Error:
        parse_issues.append("stray_quote")
        yield from islice(parse_records(strict=False), parsed_count, None)


def csv_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's ``header`` and the unquoted ``line_end`` after it, reading only the first ``HEAD_BYTES``."""
    for file in (file for batch in batches for file in batch.to_pylist()):
        if file["head"] is None:
            filesystem, path = FileSystem.from_uri(quote(file["path"], safe="%/:@"))
            with filesystem.open_input_stream(path, compression=None) as stream:
                file["head"] = stream.read(HEAD_BYTES)
        record, line_end = _FIRST_RECORD_PATTERN.match(
            file["head"].decode("utf-8-sig", "replace")
        ).groups()
        if record:
            header = next(csv.reader(io.StringIO(record, newline="")))
            yield pa.record_batch(
                {
                    "path": [file["path"]],
                    "header": [header],
                    "line_end": [line_end or "\n"],
                }
            )


def iter_workbook_rows(
    content: bytes, parse_dates: bool = False
) -> Iterator[list[str]]:
    """Yield the rows of an XLSX file's first worksheet, up to the last non-empty row. Missing cells are empty strings.

    Numbers are returned as stored. With ``parse_dates``, date-formatted numbers are converted to ISO strings.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        shared_strings = []
        if "xl/sharedStrings.xml" in workbook.namelist():
            shared_strings = [
                _extract_rich_text(item)
                for item in _iter_xml_elements(workbook, "xl/sharedStrings.xml", "si")
            ]
        style_epochs = (
            _read_date_styles(workbook)
            if parse_dates and "xl/styles.xml" in workbook.namelist()
            else {}
        )
        row_no = rows_yielded = 0
        for row in _iter_xml_elements(workbook, _get_first_sheet_path(workbook), "row"):
            row_no = int(row.get("r", row_no + 1))
            cells: list[str] = []
            for cell in row.iterfind("{*}c"):
                column_no = _parse_column_number(cell.get("r", "")) or len(cells) + 1
                if not (
                    rows_yielded < row_no <= _MAX_ROWS
                    and len(cells) < column_no <= _MAX_COLUMNS
                ):
                    raise ValueError(
                        f"impossible cell address: row {row_no}, column {column_no}"
                    )
                cells += [""] * (column_no - 1 - len(cells))
                cells.append(_read_cell_text(cell, shared_strings, style_epochs))
            if any(cells):
                yield from ([] for _ in range(row_no - 1 - rows_yielded))
                yield cells
                rows_yielded = row_no


def decode_files(
    batches: Iterator[pa.RecordBatch],
    wanted: Sequence[str] | None,
    aliases: Mapping[str, str],
):
    """Decode batches of files into batches of records; see ``export_files.read_records``."""
    for batch in batches:
        metadata = batch.drop_columns(["file_id", "format", "content"])
        buffer = []
        for index, file_format in enumerate(batch["format"].to_pylist()):
            parse_issues: list[str] = []
            for record_no, cells in _iter_records(
                _iter_rows(file_format, batch["content"][index].as_py(), parse_issues),
                wanted,
                aliases,
            ):
                header_fields = (
                    (None, None) if record_no else (index, ",".join(parse_issues))
                )
                buffer.append((index, record_no, cells, *header_fields))
                if len(buffer) == BATCH_ROWS:
                    yield _build_record_batch(batch["file_id"], metadata, buffer)
                    buffer = []
        if buffer:
            yield _build_record_batch(batch["file_id"], metadata, buffer)


def _iter_rows(
    file_format: str | None, content: bytes, parse_issues: list[str]
) -> Iterator[list[str]]:
    if file_format:
        yield from (
            iter_csv_rows(content, parse_issues)
            if file_format == "csv"
            else iter_workbook_rows(content, file_format == "xlsx_with_dates")
        )


def _iter_records(
    rows: Iterator[list[str]], wanted: Sequence[str] | None, aliases: Mapping[str, str]
):
    """Yield ``(record_no, cells)`` pairs. The header comes last because it signals whether the whole file parsed."""
    try:
        header = next(rows, [])
        column_names = [aliases.get(name.strip(), name.strip()) for name in header]
        column_indices = [
            column_names.index(name) if name in column_names else None
            for name in wanted or ()
        ]

        def select_columns(row: list[str]) -> list[str | None]:
            return (
                [
                    None if i is None else row[i] if i < len(row) else ""
                    for i in column_indices
                ]
                if wanted
                else row
            )

        yield from enumerate(map(select_columns, rows), start=1)
        yield 0, select_columns(header)
    except Exception:
        # A corrupt file can make the ZIP and XML readers raise almost any exception, and must not fail the other files.
        yield 0, None


def _build_record_batch(
    file_ids: pa.Array, metadata: pa.RecordBatch, records: list[tuple]
) -> pa.RecordBatch:
    file_indices, record_nos, cells, metadata_indices, parse_issues = zip(*records)
    columns = [
        file_ids.take(file_indices),
        pa.array(record_nos, pa.int32()),
        pa.array(cells, pa.list_(pa.string())),
    ]
    columns += [
        *metadata.take(pa.array(metadata_indices, pa.int32())).columns,
        pa.array(parse_issues, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(
        columns, ["file_id", "record_no", "cells", *metadata.schema.names, "flaws"]
    )


def _iter_xml_elements(
    workbook: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with workbook.open(member) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _get_first_sheet_path(workbook: zipfile.ZipFile) -> str:
    sheets = [
        dict(sheet.attrib)
        for sheet in _iter_xml_elements(workbook, "xl/workbook.xml", "sheet")
    ]
    relationship_id = [
        value for name, value in sheets[0].items() if name.endswith("}id")
    ][0]
    targets = {
        r.get("Id"): r.attrib["Target"]
        for r in _iter_xml_elements(
            workbook, "xl/_rels/workbook.xml.rels", "Relationship"
        )
    }
    return posixpath.normpath(posixpath.join("/xl", targets[relationship_id])).lstrip(
        "/"
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_rich_text(element: ElementTree.Element) -> str:
    return "".join(
        run.text or ""
        for run in [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    )


def _read_date_styles(workbook: zipfile.ZipFile) -> dict[str, datetime]:
    """Map the index of each date or time cell style to the epoch of its serial numbers."""
    uses_1904_epoch = any(
        option.get("date1904") in ("1", "true")
        for option in _iter_xml_elements(workbook, "xl/workbook.xml", "workbookPr")
    )
    styles = ElementTree.fromstring(workbook.read("xl/styles.xml"))
    date_format_ids = set(map(str, _BUILT_IN_DATE_FORMATS)) | {
        num_format.get("numFmtId")
        for num_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dyh]",
            re.sub(r'".*?"|\[.*?]|\\.', "", num_format.get("formatCode", "")),
            re.IGNORECASE,
        )
    }
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(i): epoch
        for i, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


def _read_cell_text(
    cell: ElementTree.Element,
    shared_strings: list[str],
    style_epochs: Mapping[str, datetime],
) -> str:
    if (inline_string := cell.find("{*}is")) is not None:
        return _extract_rich_text(inline_string)
    value = cell.findtext("{*}v") or ""
    cell_type = cell.get("t", "n")
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if (
        value
        and cell_type == "n"
        and cell.get("s") in style_epochs
        and 0 <= float(value) < _MAX_DATE_SERIAL
    ):
        timestamp = style_epochs[cell.get("s")] + timedelta(
            seconds=round(float(value) * 86_400)
        )
        return f"{timestamp:%H:%M}" if float(value) < 1 else str(timestamp)
    return value
