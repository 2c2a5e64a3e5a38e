"""Builders for small test tables and files. All names, phone numbers and amounts in the tests are synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from funnelmart import schemas
from funnelmart.plans.intake import ADDED_ROW_SEQ_OFFSET
from funnelmart.plans.model import FunnelModel
from funnelmart.queries.defaults import SETTINGS
from funnelmart.sources.tables import Sources

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}
# SQL expression for a stored row's sequence number among rows appended by jobs; 0 for source rows.
ADDED_ROW_NUMBER = f"greatest(row_seq - {ADDED_ROW_SEQ_OFFSET}, 0)"
A, B, C, D, E = (f"09000000{number:02d}" for number in range(1, 6))


def make_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    """Build a raw table in Arrow. Missing fields are null, and ``row_seq`` defaults to the 1-based row number."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLES[name].columns.items()}
    )
    return pa.Table.from_pylist(
        [{"row_seq": row_seq} | record for row_seq, record in enumerate(records, 1)],
        schema,
    )


def table(spark: SparkSession, name: str, records: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), TABLES[name].schema)


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def sources(spark: SparkSession, **records: Iterable[dict]) -> Sources:
    """Build ``Sources`` with all raw tables. Tables not provided in ``records`` are empty."""
    return Sources(
        spark, **{name: table(spark, name, records.get(name, ())) for name in TABLES}
    )


def model(spark: SparkSession, **records: Iterable[dict]) -> FunnelModel:
    return FunnelModel(sources(spark, **records), SETTINGS)


def make_lead(
    day: str | None, phone: str | None, source: str | None = "Fanpage", **cells
) -> dict:
    return {"date_raw": day, "phone_raw": phone, "source": source} | cells


def make_invoice_line(
    invoice: str,
    day: str | None,
    phone: str | None,
    total: str | int | None,
    item: str | None = "Phun môi",
    **cells,
):
    raw_fields = {
        "time_raw": day,
        "phone_raw": phone,
        "total_raw": None if total is None else str(total),
        "item_name": item,
    }
    return (
        {"invoice_id": invoice, "sku": "S1", "loaded_on": date(2026, 3, 1)}
        | raw_fields
        | cells
    )


def make_submission(lead_id: str, revision: int | None = 1, **cells) -> dict:
    """Build a READY submission that passes validation against :data:`LOOKUP_TABLES`."""
    timestamp = datetime(2026, 9, 1, 9)
    return {
        **make_lead("2026-09-01", None, no_phone_reason="Not given", name="Made Up"),
        **{"group_raw": "Service", "message_type": "Inbox", "chat_page": "Main page"},
        **{
            "lead_id": lead_id,
            "revision": revision,
            "seller_id": "an",
            "status": "READY",
            "created_at": timestamp,
            "updated_at": timestamp,
        },
        **cells,
    }


LOOKUP_TABLES = {
    "sellers": [
        {"seller_id": "an", "name": "An", "active": "TRUE"},
        {"seller_id": "binh", "name": "Bình", "active": " có "},
        {"seller_id": "gone", "name": "Gone", "active": "TRUE"},
        {"seller_id": "gone", "name": "Gone", "active": "no"},
    ],
    "value_catalog": [
        {"field": field, "value": value}
        for field, value in [
            ("source", "Fanpage"),
            ("group_raw", "SERVICE"),
            ("message_type", "Inbox "),
            ("chat_page", "Main page"),
            ("contact_status", "Đặt hẹn"),
            ("process_status", "Đặt hẹn"),
            ("no_phone_reason", "Not given"),
        ]
    ],
    "source_aliases": [
        {"alias": "fanpge", "canonical": "Fanpage"},
        {"alias": "FANPAGE", "canonical": "Fanpage"},
    ],
}

# One person in each of the six standard segments. B buys an entry offer and purchases again twelve days later.
JOURNEY_TABLES = {
    "leads": [
        make_lead("05/01/2026", A, appt_date_raw="10/1"),
        make_lead("06/01/2026", B),
        make_lead("07/01/2026", C),
        make_lead("08/01/2026", D),
        make_lead("19/01/2026", None),
    ],
    "appointments": [{"phone_raw": C, "appt_date_raw": "12/01/2026"}],
    "invoice_lines": [
        make_invoice_line("I1", "15/01/2026 10:00", A, "5.000.000"),
        make_invoice_line("I2", "20/01/2026", B, "900.000", "Gói tiết kiệm"),
        make_invoice_line("I3", "01/02/2026", B, "8.000.000", "Điêu khắc mày"),
        make_invoice_line("I3", "01/02/2026", B, "8.000.000", sku="S2"),
        make_invoice_line("I4", "05/02/2026", "0", "7.000.000"),
    ],
    "ad_costs": [{"month": "1/2026", "channel": "facebook", "cost": "1.000.000"}],
}


def to_csv_bytes(
    records: Iterable[Sequence[str]], line_terminator: str = "\n"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode()


def make_pos_export(
    *lines: dict, header: Sequence[str] = schemas.INVOICE_FIELDS
) -> bytes:
    return to_csv_bytes(
        [
            header,
            *([record.get(name.strip()) or "" for name in header] for record in lines),
        ]
    )


def make_export_files(
    folder: str, *files: tuple[str, bytes], first_id: int = 1
) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "folder": folder,
            "file_name": name,
            "dropped_at": datetime(2026, 6, 1, 8),
            "content": content,
        }
        for file_id, (name, content) in enumerate(files, first_id)
    ]


def make_workbook(
    sheet_data: str, shared_strings: Sequence[str] = (), styles: str = ""
) -> bytes:
    """Build an XLSX file with the given rows in its first sheet, which is stored as ``sheet2.xml``.

    ``shared_strings`` holds the raw XML content of each ``si`` element.
    """
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    parts = {
        "xl/workbook.xml": f'<workbook {main_ns} {rels_ns}><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_ns}><sheetData>{to_sheet_rows_xml([['other']])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_ns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_ns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "xl/styles.xml": f"<styleSheet {main_ns}>{styles}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def to_sheet_rows_xml(records: Iterable[Sequence[str]]) -> str:
    def to_cells_xml(record: Sequence[str]) -> str:
        return "".join(
            f'<c t="inlineStr"><is><t>{escape(cell)}</t></is></c>' for cell in record
        )

    return "".join(f"<row>{to_cells_xml(record)}</row>" for record in records)
