import base64
import gzip
import hashlib
import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from funnelmart.llm import queries, queries_sql, warc
from funnelmart.llm.warc import read_archives, resolve_revisits, write_archives
from funnelmart.operators.frames import derive
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import distinct, make_documents_df, with_edge_case_rows


def _make_pages_df(spark, pages):
    url_expr = r"IF(page_id = 0, 'http://example.com/é\r\nX: 1', NULL)"
    return derive(make_documents_df(spark, pages, "page_id", "html"), url=url_expr)


def _member(payload: bytes, compression_level: int = 0) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", compression_level)


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_round_trip_preserves_pages(spark, tmp_path, min_revisit_bytes):
    pages = with_edge_case_rows(
        ["<p>twin</p>", "a\r\n\r\nWARC/1.1\r\n\r\n", "<p>twin</p>", "one"]
    )
    folder = tmp_path / "with space"
    written_files = write_archives(
        _make_pages_df(spark, pages), str(folder), min_revisit_bytes
    ).collect()
    records_df = read_archives(spark, str(folder), 60_000)
    expected = []
    responses = []
    original_ids = {}
    for page_id, html in distinct(pages).items():
        payload = (html or "").encode()
        original_id = (
            original_ids.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
        url = "about:blank" if page_id else "http://example.com/é%0D%0AX:%201"
        responses.append((url, payload if original_id == page_id else b""))
    assert_same_rows(resolve_revisits(records_df), expected)
    assert_same_rows(records_df.select("url", "payload"), responses)
    assert sum(file.records for file in written_files) == len(expected)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in folder.glob("*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        write_archives(_make_pages_df(spark, pages), str(folder))


def test_each_record_is_read_once_regardless_of_split_boundaries(spark, tmp_path):
    random_bytes = random.Random(1).randbytes
    nested_archive = b"".join(_member(random_bytes(300), 6) for _ in range(400))
    payloads = [
        random_bytes(20_000),
        nested_archive,
        b"\x1f\x8b\x08" * 9000,
        *(random_bytes(n) for n in range(0, 9000, 700)),
    ]
    members = [_member(payload) for payload in payloads]
    (tmp_path / "mixed.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    for split_bytes in (len(members[0]), len(members[0]) + 1):
        actual = rows(
            read_archives(spark, str(tmp_path), split_bytes), "offset", "payload"
        )
        assert [payload for _, payload in actual] == payloads


def test_corrupt_record_at_split_start_raises(spark, tmp_path):
    valid_member = _member(b"x" * 500)
    # Deliberately corrupt the second member of this synthetic archive.
    (tmp_path / "cut.warc.gz").write_bytes(
        valid_member + valid_member.replace(b"xxxx", b"xxxy", 1) + valid_member
    )
    with pytest.raises(PythonException, match=f"at byte {len(valid_member)}"):
        read_archives(spark, str(tmp_path), len(valid_member)).collect()


def test_lenient_read_keeps_valid_records_and_flags_corrupt_ones(spark, tmp_path):
    payloads = [bytes([letter]) * 500 for letter in b"abcdefg"]
    members = [_member(payload) for payload in payloads]
    (tmp_path / "sound.warc.gz").write_bytes(b"".join(members))
    # Deliberately corrupted synthetic members: invalid magic bytes, a checksum mismatch, and a truncated file.
    corrupt_members = {
        0: b"??" + members[0][2:],
        3: members[3].replace(b"dddd", b"dddx", 1),
        6: members[6][:100],
    }
    (tmp_path / "un sound.warc.gz").write_bytes(
        b"".join(corrupt_members.get(n, member) for n, member in enumerate(members))
    )
    valid_file_rows = [
        (n * len(members[0]), "resource", payload) for n, payload in enumerate(payloads)
    ]
    corrupt_file_rows = [
        (row[0], "damaged", b"") if n in corrupt_members else row
        for n, row in enumerate(valid_file_rows)
    ]
    records_df = read_archives(spark, str(tmp_path), 900, strict=False)
    assert_same_rows(
        records_df.select("offset", "record_type", "payload"),
        valid_file_rows + corrupt_file_rows,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_archives(_make_pages_df(spark, []), str(tmp_path / "new")).collect() == []
    )
    assert resolve_revisits(read_archives(spark, str(tmp_path / "new"))).collect() == []
    assert read_archives(spark, str(tmp_path / "new"), strict=False).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), data_dir, queries_sql.ARCHIVED_PAGES
    )


def test_hadoop_uris_are_translated_or_rejected_with_uri_in_error(monkeypatch):
    # These are dummy URIs and are never opened.
    monkeypatch.setattr(warc, "FileSystem", SimpleNamespace(from_uri=str))
    assert warc.open_store("s3a://example/pages") == "s3://example/pages"
    with pytest.raises(ValueError, match="cannot open wasbs://example/pages"):
        warc.open_store("wasbs://example/pages")
