"""Test export file ingestion against a sequential Python reference. The malformed files are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from funnelmart import schemas
from funnelmart.operators import ledger
from funnelmart.plans import ingest
from funnelmart.queries.defaults import SETTINGS
from funnelmart.sources import export_files
from funnelmart.sources.drop_folder import read_drop_folder
from tests import by_hand
from tests.comparing import fetch, rows
from tests.samples import (
    ADDED_ROW_NUMBER,
    A,
    B,
    C,
    to_csv_bytes,
    make_export_files,
    make_invoice_line,
    sources,
    table,
    to_sheet_rows_xml,
    make_pos_export,
    make_workbook,
)


@pytest.fixture(scope="module")
def files(data_dir):
    return by_hand.read(data_dir, "export_files")


@pytest.fixture(scope="module")
def loaded_by_hand(data_dir, files):
    return by_hand.load_invoices(files, by_hand.read(data_dir, "invoice_lines"))


def get_readable_files(files):
    parsed_files = (
        (file, by_hand.read_file_records(file))
        for file in files
        if not file["file_name"].startswith("~")
    )
    return [(file, records) for file, records in parsed_files if records]


def test_workbook_parsing_handles_edge_cases(spark):
    sheet_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c></row>
        <row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3"/><c r="AB3"><v>370000042</v></c></row>
        <row r="9"><c r="A9" t="inlineStr"><is><t></t></is></c></row>"""
    valid_xlsx = make_workbook(
        sheet_xml,
        [
            "<t> Name </t>",
            "<r><t>Mai </t></r><r><t>&amp; Lan</t></r><rPh><t>hint</t></rPh>",
        ],
    )
    malformed_xlsx = make_workbook(
        to_sheet_rows_xml([["a"], ["b"]]) + '<row><c t="s"><v>99</v></c></row>'
    )
    workbooks = make_export_files(
        "contacts",
        ("a.xlsx", valid_xlsx),
        ("cut.xlsx", valid_xlsx[:300]),
        ("half.xlsx", malformed_xlsx),
        ("blank.xlsx", make_workbook("")),
    )
    records_df = export_files.read_records(
        table(spark, "export_files", workbooks), details=["file_name"]
    )
    assert rows(export_files.explode_non_empty_cells(records_df)) == [
        (1, 1, 1, "Name", " Name "),
        (1, 3, 1, "Name", "Mai & Lan"),
        (1, 3, 28, None, "370000042"),
    ]
    assert rows(export_files.get_unreadable_files(records_df)) == [
        (2, "cut.xlsx"),
        (3, "half.xlsx"),
    ]
    assert rows(
        export_files.profile_files(table(spark, "export_files", workbooks))
    ) == [(1, 0, " Name ", "", 3)]


def test_corrupt_workbooks_do_not_block_other_files(spark, tmp_path):
    valid_xlsx = make_workbook(to_sheet_rows_xml([["Phone"], [A]]))
    invalid_ref_files = [
        make_workbook(
            f'{to_sheet_rows_xml([["Phone"]])}<row r="{row}"><c r="{column}{row}"><v>{B}</v></c></row>'
        )
        for row, column in ((10**12, "A"), (2, "ZZZZZZZZ"), (1, "A"))
    ]
    bit_flipped_files = [
        valid_xlsx[:i] + bytes([valid_xlsx[i] ^ 4]) + valid_xlsx[i + 1 :]
        for i in range(valid_xlsx.index(b"PK\1\2"), len(valid_xlsx))
    ]
    exports = make_export_files(
        "contacts",
        *(
            ("a.xlsx", content)
            for content in (*invalid_ref_files, *bit_flipped_files, valid_xlsx)
        ),
    )
    store = ingest.open_contact_store(sources(spark), str(tmp_path))
    ingest.ingest_contact_files(store, table(spark, "export_files", exports), SETTINGS)
    verdicts = [
        verdict for _, verdict in rows(store.read("file_log"), "file_id", "verdict")
    ]
    assert (
        len(verdicts) == len(exports)
        and set(verdicts[:3]) == {"unreadable"}
        and verdicts[-1] == "accepted"
    )
    assert "unreadable" in verdicts[3:] and rows(
        store.read("contacts"), "phone_raw"
    ) == [(A,)]


def test_malformed_pos_exports_load_with_warnings_and_pos_headers_are_recognized(
    spark, tmp_path
):
    def make_export(*invoice_ids: str) -> bytes:
        return make_pos_export(
            *(
                make_invoice_line(invoice_id, "20/05/2026", A, 1, "Item")
                for invoice_id in invoice_ids
            )
        )

    exports = make_export_files(
        "invoices",
        ("latin.csv", make_export("I1", "I2").replace(b"Item", b"It\xe9m", 1)),
        ("open quote.csv", make_export("I3", "I4", "I5").replace(b"I4,", b'I4,"')),
        (
            "till.csv",
            to_csv_bytes([list(schemas.INVOICE_HEADERS)])
            + make_export("I6").partition(b"\n")[2]
            + b"\n\n",
        ),
    )
    store = ingest.open_invoice_store(sources(spark), str(tmp_path))
    ingest.ingest_invoice_files(store, table(spark, "export_files", exports), SETTINGS)
    assert rows(
        store.read("file_log"), "file_id", "verdict", "rows_added", "flaws"
    ) == [
        (1, "accepted", 2, "not_utf8"),
        (2, "accepted", 2, "stray_quote"),
        (3, "accepted", 1, ""),
    ]


def test_overlapping_exports_do_not_double_count_revenue(spark, tmp_path, as_if_large):
    existing_line = make_invoice_line("I1", "01/05/2026", A, 100)
    new_line = make_invoice_line(
        "I2", "20/05/2026", B, 20, 'A "long",\r\nname' + "x" * 200_000
    )
    first_csv = make_pos_export(
        existing_line | {"invoice_id": " I1 ", "total_raw": "999"},
        new_line,
        new_line,
        make_invoice_line("", None, None, 120),
    )
    reordered_header = [f" {name}" for name in reversed(schemas.INVOICE_FIELDS)] + [
        "branch"
    ]
    second_csv = b"\xef\xbb\xbf" + make_pos_export(
        new_line | {"total_raw": "7"},
        existing_line | {"sku": None},
        make_invoice_line("I3", None, A, 5),
        header=reordered_header,
    )
    exports = make_export_files(
        "invoices",
        ("~$a.csv", first_csv),
        ("a.xlsx", first_csv),
        ("a.CSV", first_csv),
        ("copy.csv", first_csv),
        ("nothing.csv", b""),
        ("header.csv", make_pos_export()),
        ("narrow.csv", make_pos_export(new_line, header=schemas.INVOICE_FIELDS[1:-1])),
        ("no ids.csv", make_pos_export(new_line | {"invoice_id": " "})),
        (
            "no dates.csv",
            make_pos_export(
                new_line | {"time_raw": "####"}, new_line | {"invoice_id": None}
            ),
        ),
        ("blank lines.csv", make_pos_export() + b"\n\r\n"),
        ("b.csv", second_csv),
    )
    store = ingest.open_invoice_store(
        sources(spark, invoice_lines=[existing_line]), str(tmp_path)
    )
    ingest.ingest_invoice_files(store, table(spark, "export_files", exports), SETTINGS)
    replayed_exports = exports + make_export_files(
        "invoices", ("b again.csv", second_csv), first_id=12
    )
    ingest.ingest_invoice_files(
        store, table(spark, "export_files", replayed_exports), SETTINGS
    )

    log_df = store.read("file_log")
    assert [verdict for _, verdict in rows(log_df, "file_id", "verdict")] == [
        "skipped",
        "not_csv",
        "accepted",
        "duplicate",
        "empty",
        "empty",
        "missing_columns",
        "no_invoice_ids",
        "no_dates",
        "empty",
        "accepted",
        "duplicate",
    ]
    assert rows(log_df.filter("missing IS NOT NULL"), "missing") == [
        ("invoice_id,quantity",)
    ]
    assert rows(
        log_df.filter("verdict = 'accepted'"),
        "file_id",
        "rows_read",
        "rows_added",
        "stale",
        "empty_days",
    ) == [
        (3, 3, 1, True, 18),
        (11, 3, 2, True, 18),
    ]
    lines_df = store.read("invoice_lines")
    assert rows(
        lines_df, ADDED_ROW_NUMBER, "invoice_id", "sku", "total_raw", "file_id"
    ) == [
        (0, "I1", "S1", "100", None),
        (1, "I2", "S1", "20", 3),
        (2, "I1", None, "100", 11),
        (3, "I3", "S1", "5", 11),
    ]
    assert rows(lines_df.filter("file_id = 3"), "item_name", "loaded_on") == [
        (new_line["item_name"], date(2026, 6, 1))
    ]
    assert rows(store.read("monthly_ledger")) == rows(
        ledger.compute_ledger_totals(ledger.build_ledger_entries(lines_df))
    )
    assert rows(store.read("set_aside"), "file_id") == [
        (n,) for n in (2, 4, 5, 6, 7, 8, 9, 10, 12)
    ]


def test_polls_contact_files_from_drop_folder(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    settings = replace(SETTINGS, contact_headers={"phone_raw": "SĐT", "name": "Tên"})
    store = ingest.open_contact_store(
        sources(spark, contacts=[{"phone_raw": "+84900000001"}]),
        str(tmp_path / "store"),
    )

    def poll() -> None:
        ingest.ingest_contact_files(
            store, read_drop_folder(spark, str(folder)), settings
        )

    (folder / "1 tuần+đầu 50%.csv").write_bytes(
        to_csv_bytes(
            [["Tên", "SĐT"], ["Known", A], ["New", B], ["Again", B], ["Short"]], "\r\n"
        )
    )
    (folder / "2 other.csv").write_bytes(to_csv_bytes([["Phone"], [C]]))
    poll()
    (folder / "3.xlsx").write_bytes(
        make_workbook(to_sheet_rows_xml([[" SĐT"], [B], [C]]))
    )
    (folder / "4.pdf").write_bytes(b"not a workbook")
    poll()
    assert rows(
        store.read("file_log"),
        "file_id",
        "file_name",
        "verdict",
        "rows_read",
        "rows_unusable",
        "rows_added",
    ) == [
        (1, "1 tuần+đầu 50%.csv", "accepted", 4, 1, 1),
        (2, "2 other.csv", "missing_columns", None, None, None),
        (3, "3.xlsx", "accepted", 2, 0, 1),
        (4, "4.pdf", "unreadable", None, None, None),
    ]
    assert rows(store.read("contacts"), ADDED_ROW_NUMBER, "phone_raw", "name")[1:] == [
        (1, B, "New"),
        (2, C, ""),
    ]
    with pytest.raises(ValueError, match="phone column"):
        ingest.ingest_contact_files(
            store,
            table(spark, "export_files"),
            replace(SETTINGS, contact_headers={"phone_raw": " "}),
        )
