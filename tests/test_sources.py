"""Tests for reading raw tables, formatting exports, and atomic store commits."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from funnelmart import schemas
from funnelmart.operators.cleaning import clean_ad_costs, clean_contacts
from funnelmart.schemas import MissingColumnsError
from funnelmart.session import (
    CHECKPOINT_SETTING,
    SCRATCH_ENV_VAR,
    checkpoint,
    new_scratch_path,
    save,
    get_shared_dir,
)
from funnelmart.sources import csv_files
from funnelmart.sources.csv_files import format_for_export, read_csv_layouts
from funnelmart.sources.store import Append, Replace, Store
from funnelmart.sources.tables import Sources, enforce_schema, read_table
from tests.comparing import rows
from tests.conftest import set_shared_dir
from tests.samples import (
    A,
    to_csv_bytes,
    make_df,
    table,
    to_sheet_rows_xml,
    make_workbook,
)

EDGE_CASE_STRINGS = [
    " padded\t",
    "0900",
    "+84",
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "Lễ 🌸",
    "null",
]


def test_reports_all_missing_columns_in_one_error(spark):
    incomplete_df = make_df(spark, row_seq=[1], phone_raw=[A], channel=["x"])
    with pytest.raises(
        MissingColumnsError,
        match="appointments lacks appt_date_raw; ad_costs lacks month, cost",
    ):
        Sources(spark, appointments=incomplete_df, ad_costs=incomplete_df).require(
            schemas.APPOINTMENTS, schemas.AD_COSTS
        )


def test_enforce_schema_adds_optional_columns_keeps_extras_and_casts_to_string(spark):
    costs_df = enforce_schema(
        make_df(spark, month=[date(2026, 1, 5)], channel=["x"], cost=[9e7], extra=[1]),
        schemas.AD_COSTS,
    )
    assert rows(costs_df, "month", "ad_id", "cost", "extra") == [
        ("2026-01-05", None, "90000000", 1)
    ]


def test_only_optional_sources_may_be_absent(spark, tmp_path):
    sources = Sources(spark, str(tmp_path))
    costs_df = clean_ad_costs(sources[schemas.AD_COSTS])
    assert (costs_df.columns, rows(costs_df)) == (list(schemas.AD_COSTS.columns), [])
    assert rows(clean_contacts(sources[schemas.CONTACTS])) == []
    assert (
        rows(
            clean_contacts(
                sources.replacing(
                    contacts=make_df(spark, row_seq=[1], name=["No phone"])
                )[schemas.CONTACTS]
            )
        )
        == []
    )
    with pytest.raises(FileNotFoundError, match="leads"):
        sources[schemas.LEADS]


def test_legacy_sheet_export_is_read_as_strings_with_normalised_headers(
    spark, tmp_path
):
    header_map = {column: header for header, column in schemas.LEAD_HEADERS.items()}
    header = [
        *(header_map[name] for name in schemas.LEADS.required),
        *[header_map["process_status"]] * 3,
        "Name",
    ]
    blanks = [""] * (len(schemas.LEADS.required) - 3)
    records = [
        ["01/02/2026", name, A, *blanks, "junk", "booked", "An", "x"]
        for name in EDGE_CASE_STRINGS
    ]
    (tmp_path / "leads.csv").write_bytes(
        b"\xef\xbb\xbf" + to_csv_bytes([header, *records])
    )
    leads_df = Sources(spark, str(tmp_path))[schemas.LEADS]
    assert rows(
        leads_df,
        "row_seq",
        "date_raw",
        "name",
        "phone_raw",
        "source",
        "ad_id",
        "process_status",
        "seller",
    ) == [
        (row_seq, "01/02/2026", name, A, None, None, "booked", "An")
        for row_seq, name in enumerate(EDGE_CASE_STRINGS, 1)
    ]


@pytest.mark.parametrize("opens_directly", [True, False])
def test_detects_line_endings_outside_quotes_and_groups_files_by_layout(
    spark, tmp_path, monkeypatch, opens_directly
):
    monkeypatch.setattr(csv_files, "_opens_directly", lambda *_: opens_directly)
    csv_bytes = (
        b'name,"two\nlines",seller\r\n"x\r\ny","a\nb",An\r\n,,\r\n\r\nlast,5" wide,\r\n'
    )
    for i in range(100):
        (tmp_path / f"tuần {i} [a].csv").write_bytes(csv_bytes)
    (layout_df,) = read_csv_layouts(spark, str(tmp_path))
    assert layout_df.columns == ["name", "two\nlines", "seller"]
    assert rows(layout_df.groupBy(layout_df.columns).count()) == [
        (None, None, None, 100),
        ("last", '5" wide', None, 100),
        ("x\r\ny", "a\nb", "An", 100),
    ]


def test_legacy_leads_schema_requires_note_columns(spark):
    without_notes_df = table(spark, "legacy_leads").drop(*schemas.LEGACY_NOTE_COLUMNS)
    with pytest.raises(
        MissingColumnsError, match="detail_note, outcome, purchased, specialist"
    ):
        enforce_schema(without_notes_df, schemas.LEGACY_LEADS)


def test_csv_files_are_unioned_by_header_and_numbered_in_filename_order(
    spark, tmp_path
):
    table_dir = tmp_path / "appointments.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_bytes(
        to_csv_bytes([["phone_raw", "appt_date_raw"], ["01", "first"]], "\r\n")
    )
    (table_dir / "b.csv").write_bytes(
        to_csv_bytes(
            [
                ["appt_date_raw", "room", "phone_raw"],
                ["second", "7", "02"],
                ["third", "", "03"],
            ]
        )
    )
    (table_dir / "c.csv").write_bytes(b"")
    assert rows(
        read_table(spark, str(table_dir), schemas.APPOINTMENTS),
        "row_seq",
        "phone_raw",
        "appt_date_raw",
        "room",
    ) == [
        (1, "01", "first", None),
        (2, "02", "second", "7"),
        (3, "03", "third", None),
    ]
    (table_dir / "d.csv").write_bytes(to_csv_bytes([["phone_raw"], ["04"]]))
    with pytest.raises(MissingColumnsError, match="appt_date_raw"):
        read_table(spark, str(table_dir), schemas.APPOINTMENTS)


def test_reads_workbook_source_and_parses_date_cells(spark, tmp_path):
    styles = """<numFmts>
        <numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/><numFmt numFmtId="165" formatCode='0 "days"'/>
    </numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
    rows_xml = "".join(
        f'<row><c><v>370000042</v></c><c s="{style}"><v>46056.5</v></c></row>'
        for style in (1, 2, 3)
    )
    (tmp_path / "appointments.xlsx").write_bytes(
        make_workbook(
            to_sheet_rows_xml([["SỐ ĐT", "NGÀY HẸN"], [A, ""]]) + rows_xml,
            styles=styles,
        )
    )
    assert rows(
        Sources(spark, str(tmp_path))[schemas.APPOINTMENTS],
        "row_seq",
        "phone_raw",
        "appt_date_raw",
    ) == [
        (1, A, None),
        (2, "370000042", "2026-02-03 12:00:00"),
        (3, "370000042", "2026-02-03 12:00:00"),
        (4, "370000042", "46056.5"),
    ]


def test_format_for_export_produces_unambiguous_strings(spark):
    typed_df = make_df(
        spark,
        day=[date(2026, 2, 3)],
        at=[datetime(2026, 2, 3, 9, 5, 59)],
        flag=[True],
        money=[2**40],
        none=[None],
    )
    assert rows(format_for_export(typed_df)) == [
        ("2026-02-03", "2026-02-03 09:05", "TRUE", "1099511627776", None)
    ]
    doubles_df = make_df(
        spark,
        x=[float("nan"), float("inf"), float("-inf"), 13.9, 12345678.25, 1e10, 1e-5],
    )
    assert [row.x for row in format_for_export(doubles_df).collect()] == [
        None,
        None,
        None,
        "13.9",
        "12345678.25",
        "10000000000",
        "0.00001",
    ]


def test_strings_round_trip_through_csv_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = make_df(
        spark, text=[*EDGE_CASE_STRINGS, None], n=range(len(EDGE_CASE_STRINGS) + 1)
    )
    store.commit(Replace("texts", df, "csv"))
    assert rows(store.read("texts")) == rows(df)


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        Replace("a", spark.range(1)), Append("b", spark.range(1)), state={"step": 1}
    )
    failing_df = spark.range(1).selectExpr(
        "IF(id = 0, raise_error('disk full'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        store.commit(
            Replace("a", spark.range(5)), Append("b", failing_df), state={"step": 2}
        )
    reader = Store(spark, str(tmp_path))
    assert (reader.state, reader.read("a").count(), reader.read("b").count()) == (
        {"step": 1},
        1,
        1,
    )

    store.commit(Replace("a", spark.range(5)), Append("b", spark.range(2)))
    assert (
        store.read("a").count(),
        store.read("b").count(),
        reader.read("a").count(),
    ) == (5, 3, 1)
    with pytest.raises(FileExistsError):
        reader.commit(state={"step": "from a second writer"})


def test_scratch_data_uses_shared_dir_instead_of_local_temp_dir(
    spark, tmp_path, monkeypatch
):
    original_dir = spark.conf.get(CHECKPOINT_SETTING)
    set_shared_dir(tmp_path.as_uri())
    try:
        assert new_scratch_path(spark, "job").startswith(tmp_path.as_uri())
        assert checkpoint(spark.range(3)).count() == 3 and any(tmp_path.rglob("part-*"))
        assert all(str(tmp_path) in file for file in save(spark.range(3)).inputFiles())
    finally:
        set_shared_dir(original_dir)
    monkeypatch.setenv(SCRATCH_ENV_VAR, str(tmp_path))
    fake_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    fake_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}, sparkContext=fake_context
    )
    assert get_shared_dir(fake_session) == "hdfs:///warehouse/funnelmart-scratch"
