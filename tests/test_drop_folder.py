"""Test that files in a drop folder load the same way as export table rows. The malformed files are synthetic."""

import os
import random
from pathlib import Path

from funnelmart.operators import invoice_exports
from funnelmart.plans import ingest
from funnelmart.queries.defaults import SETTINGS
from funnelmart.sources import drop_folder
from funnelmart.sources.drop_folder import (
    WHOLE_FILE_SETTING,
    as_export_files,
    read_drop_folder,
    read_exports,
)
from funnelmart.sources.export_files import FORMAT_FROM_FILE_NAME
from tests import by_hand
from tests.comparing import rows
from tests.conftest import configured
from tests.samples import (
    A,
    to_csv_bytes,
    make_export_files,
    make_invoice_line,
    sources,
    table,
    to_sheet_rows_xml,
    make_pos_export,
    make_workbook,
)


def drop(spark, folder: Path, files: list[tuple[str, bytes]]):
    """Write ``files`` to a new folder with increasing modification times and read it as a drop folder."""
    folder.mkdir()
    for index, (name, content) in enumerate(files):
        (folder / name).write_bytes(content)
        os.utime(folder / name, (1_780_000_000 + index,) * 2)
    return read_drop_folder(spark, str(folder))


def test_folder_and_table_sources_yield_same_records(spark, tmp_path):
    rng = random.Random(0)
    cells = [
        "",
        "",
        " ",
        "a",
        '"',
        'say "hi", ok',
        "two\nlines",
        "cr\r\nlf",
        "#no",
        "Lễ 🌸",
        "back\\",
        "null",
        "\t",
    ]
    headers = [
        "id",
        " id",
        "name ",
        "Tên",
        "note\nfor staff",
        "",
        "ID",
        *(f"extra {n}" for n in range(40)),
    ]
    files = []
    for index in range(60):
        header = (
            rng.sample(headers[: rng.choice([7, 7, 47])], k=7)
            if index
            else headers[::-1]
        )
        data_rows = [
            rng.choices(cells, k=rng.choice([0, 1, 3, len(header), len(header), 60]))
            for _ in range(12)
        ]
        bom = rng.choice([b"", b"\xef\xbb\xbf"])
        line_end = rng.choice(["\n", "\r\n"])
        content = bom + to_csv_bytes([header, *data_rows], line_end)
        files.append(
            (
                f"tuần {index} [50%].csv",
                content.removesuffix(line_end.encode()) if index % 3 else content,
            )
        )
    files += [
        ("blank lines.csv", b"\r\n\n"),
        ("late header.csv", b"\n\r\nid,name\n1,x\r\n2,y\n"),
        ("old line ends.csv", b"id,name\r1,x\r2,y\r"),
        ("latin.csv", b"id,name\n1,It\xe9m\n"),
        ("open quote.csv", b'id,name\n1,"x\n2,y\n'),
        ("~lock.csv", b"id\n1\n"),
        ("book.xlsx", make_workbook(to_sheet_rows_xml([["name", "id"], ["x", "1"]]))),
        ("no book.xlsx", b"id\n1\n"),
    ]
    folder_df = as_export_files(drop(spark, tmp_path / "drop", files), "any")
    table_df = table(spark, "export_files", make_export_files("any", *files))
    select_exprs = (
        "file_id",
        "record_no",
        "to_json(IF(record_no = 0, transform(cells, c -> left(c, 0)), cells))",
    )
    actual, expected = (
        rows(
            read_exports(files, FORMAT_FROM_FILE_NAME, ["id", "name"], {"Tên": "name"}),
            *select_exprs,
            "content_md5",
            "flaws",
        )
        for files in (folder_df, table_df)
    )
    assert actual == expected


def test_sample_exports_read_from_folder_match_reference_validation(
    spark, data_dir, tmp_path
):
    # File names must be unique within a folder, and Spark does not list empty files.
    files = [
        row
        for row in by_hand.read(data_dir, "export_files")
        if row["folder"] == "invoices" and row["content"]
    ]
    renamed_files = [
        (
            f"{file['file_name'][:1]}{file['file_id']} {file['file_name']}",
            file["content"],
        )
        for file in files
    ]
    folder_df = as_export_files(
        drop(spark, tmp_path / "drop", renamed_files), "invoices"
    )
    records = invoice_exports.parse_invoice_files(folder_df, SETTINGS)
    columns = (
        "verdict",
        "missing",
        "content_md5",
        "rows_read",
        "first_day",
        "last_day",
    )
    expected = [
        (file_id, *map(entry.get, columns))
        for file_id, entry in enumerate(by_hand.load_invoices(files, [])[0], 1)
    ]
    assert (
        rows(invoice_exports.validate_invoice_files(records), "file_id", *columns)
        == expected
    )


def test_files_exceeding_whole_file_limit_are_ingested_and_validated(
    spark, tmp_path, monkeypatch
):
    lines = [
        make_invoice_line(f"I{n:05d}", "20/05/2026", A, 2, 'A "long",\r\nname')
        for n in range(5000)
    ]
    large_csv = make_pos_export(*lines)
    unclosed_quote_csv = (
        make_pos_export(*[make_invoice_line("J1", "20/05/2026", A, 7)] * 2)
        + b'J2,"'
        + b"swallowed\n" * 5000
    )
    files = [
        ("large.csv", large_csv),
        ("runaway.csv", unclosed_quote_csv),
        ("copy.csv", large_csv),
        ("sorted.csv", make_pos_export(*reversed(lines))),
        ("video.mp4", large_csv),
        ("small.pdf", b"not an export"),
    ]
    monkeypatch.setattr(drop_folder, "FILES_PER_LOAD", 4)
    monkeypatch.setattr(drop_folder, "_RUNAWAY_CELL", 1000)
    store = ingest.open_invoice_store(sources(spark), str(tmp_path / "store"))
    # Spark's binaryFile source fails to read the content of files larger than this limit.
    with configured(
        spark,
        {
            "spark.sql.sources.binaryFile.maxLength": "10000",
            WHOLE_FILE_SETTING: "10000",
        },
    ):
        ingest.ingest_invoice_files(
            store, drop(spark, tmp_path / "drop", files), SETTINGS
        )

    assert [
        entry[1:]
        for entry in rows(
            store.read("file_log"), "file_id", "verdict", "rows_added", "flaws"
        )
    ] == [
        ("accepted", 5000, ""),
        ("accepted", 1, "stray_quote"),
        ("duplicate", None, ""),
        ("accepted", 0, ""),
        ("not_csv", None, ""),
        ("not_csv", None, ""),
    ]
    assert rows(store.read("monthly_ledger"), "invoices", "revenue") == [(5001, 10_007)]
    assert rows(
        store.read("set_aside"),
        "file_id",
        "length(content)",
        "endswith(path, file_name)",
    ) == [(3, None, True), (5, None, True), (6, 13, True)]
