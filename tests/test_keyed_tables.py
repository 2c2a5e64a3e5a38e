"""Test that keyed tables are stored as plain Parquet and that a batch reads and rewrites only a small subset."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from funnelmart import schemas
from funnelmart.plans import ingest
from funnelmart.sources.keyed_tables import (
    KeyedTable,
    Partitioning,
    partition_by_row_seq,
)
from funnelmart.sources.store import Store
from funnelmart.sources.tables import Sources
from tests.comparing import rows
from tests.plans import get_scan_metrics
from tests.samples import make_df

ROW_SEQ_TABLE = KeyedTable("t", ["row_seq"], partition_by_row_seq(100))


def test_upsert_updates_moves_and_deletes_rows_in_plain_parquet(spark, tmp_path):
    store, table, expected = (
        Store(spark, str(tmp_path)),
        KeyedTable("t", ["key"], Partitioning("n", "n")),
        {},
    )
    for batch in (
        {"a": 1, "b": 1, "z": 0},
        {"a": 2, "c": 1},
        {"a": 0, "b": 3},
        {"c": 0},
        {"a": 4},
    ):
        batch_df = make_df(spark, n=list(batch.values()), key=list(batch))
        store.commit(
            table.upsert(batch_df.filter("n > 0"), removed=batch_df.filter("n = 0"))
        )
        expected |= batch
        expected_rows = sorted((n, key) for key, n in expected.items() if n)
        assert (
            rows(store.read("t"))
            == rows(spark.read.parquet(*store.paths("t")))
            == expected_rows
        )
    assert len(store.paths("t")) == 2


def test_small_batch_rewrites_only_affected_partition(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        ROW_SEQ_TABLE.append(
            spark.range(1600).selectExpr("1599 - id AS row_seq", "id AS n")
        ),
        state={"step": 1},
    )
    original_paths = set(store.paths("t"))
    for _ in range(2):
        store.commit(ROW_SEQ_TABLE.upsert(make_df(spark, row_seq=[1599], n=[70])))
    store.commit(ROW_SEQ_TABLE.upsert(make_df(spark, row_seq=[1], n=[1]).limit(0)))

    reader = Store(spark, str(tmp_path))
    assert (
        len(original_paths & set(reader.paths("t"))) == len(reader.paths("t")) - 1 == 15
    )
    assert rows(reader.read("t"), "count(*)", "sum(n)") == [
        (1600, sum(range(1600)) + 70)
    ]
    assert reader.state == {"step": 1}
    replaced_path, first_rewrite_path = reader.unused_paths()
    assert {replaced_path} == original_paths - set(
        reader.paths("t")
    ) and "000002-" in Path(first_rewrite_path).name
    for path in reader.paths("t"):
        keys = pq.read_table(path, partitioning=None)["row_seq"].to_pylist()
        assert keys == sorted(keys)


def test_schema_evolution_fills_missing_columns_with_null(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for columns in (
        {"row_seq": [1]},
        {"row_seq": [2], "branch": ["north"]},
        {"row_seq": [3]},
    ):
        store.commit(ROW_SEQ_TABLE.append(make_df(spark, **columns)))
    assert rows(store.read("t")) == [(1, None), (2, "north"), (3, None)]


def test_non_key_lookup_reads_full_rows_from_one_partition(
    spark, tmp_path, as_if_large
):
    store = Store(spark, str(tmp_path))
    store.commit(
        ROW_SEQ_TABLE.append(
            spark.range(1600).selectExpr("id AS row_seq", "hex(id) AS code", "-id AS n")
        )
    )
    matched_df = ROW_SEQ_TABLE.matching(
        store, make_df(spark, code=["FF", "unknown", None]), "code"
    )
    assert [row.n for row in matched_df.collect()] == [-255]
    assert [
        scan["numFiles"]
        for scan in get_scan_metrics(matched_df)
        if "n" in scan["columns"]
    ] == [1]


def test_invoice_batch_lookup_scans_five_percent_of_store(spark, tmp_path, as_if_large):
    invoice_id_expr = "format_string('B%02d-%07d', id % 2, id DIV 2)"
    lines_df = spark.range(400_000).selectExpr(
        "id AS row_seq", f"{invoice_id_expr} AS invoice_id", "'05/01/2026' AS time_raw"
    )
    lines_df = lines_df.selectExpr(
        "*", *(f"'1' AS {name}" for name in schemas.INVOICE_LINES.required[2:])
    )
    store = ingest.open_invoice_store(
        Sources(spark, invoice_lines=lines_df), str(tmp_path)
    )

    matched_df = ingest.INVOICE_LINES.matching(
        store,
        spark.range(399_500, 400_500).selectExpr(f"{invoice_id_expr} AS invoice_key"),
    )
    assert len(matched_df.collect()) == 500
    (scan,) = get_scan_metrics(matched_df)
    assert (
        scan["numFiles"],
        len(store.read("invoice_lines").inputFiles()),
        scan["numOutputRows"],
    ) == (2, 40, 20_000)


def test_scattered_phone_lookup_reads_only_compact_sorted_key_column(spark, tmp_path):
    phone_expr = "format_string('09%08d', pmod(hash(id), 100000000))"
    contacts_df = spark.range(200_000).selectExpr(
        "id AS row_seq", f"{phone_expr} AS phone_raw", "hex(xxhash64(id)) AS name"
    )
    store = ingest.open_contact_store(
        Sources(spark, contacts=contacts_df), str(tmp_path)
    )

    batch_df = spark.range(199_500, 200_500).selectExpr(f"{phone_expr} AS phone")
    matched_df = ingest.CONTACTS.matching(store, batch_df).select("phone")
    assert len(matched_df.collect()) >= 500 and [
        scan["columns"] for scan in get_scan_metrics(matched_df)
    ] == [["phone"]]
    footers = [
        pq.read_metadata(urlparse(file).path)
        for file in store.read("contacts").inputFiles()
    ]
    chunks = [
        footer.row_group(0).column(i)
        for footer in footers
        for i in range(footer.num_columns)
    ]
    phone_bytes = sum(
        chunk.total_compressed_size
        for chunk in chunks
        if chunk.path_in_schema == "phone"
    )
    assert 6 * phone_bytes < sum(chunk.total_compressed_size for chunk in chunks)
