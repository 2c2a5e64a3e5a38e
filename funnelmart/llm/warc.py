"""Web archives (WARC 1.1, one gzip member per record): a deduplicating writer and a splittable reader.

Tasks open files through ``pyarrow.fs``, so archives can be stored on any filesystem it supports.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from funnelmart.llm.frames import deduplicate_by_id
from funnelmart.operators.frames import derive, project
from funnelmart.operators.groups import with_group_aggregates
from funnelmart.session import save
from funnelmart.sources.filesystem import Folder

_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_Record = tuple[int, dict[str, str], bytes]
_CORRUPT_RECORD_TYPE = "damaged"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maximum size of a stored (uncompressed) deflate block before another block header is required.
_MAX_STORED_BYTES = 65_535
# Maps supported Hadoop filesystem schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    name: name for name in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
} | {"s3a": "s3"}
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 13
_BATCH_BYTES = 8 << 20


class CorruptArchiveError(ValueError):
    """Raised when the bytes at a file offset are not a complete, valid record."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder and return the files written.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest
    ``page_id`` gets the ``response`` record and the rest get ``revisit`` records that refer to it. Each task writes one
    temporary file and renames it on completion, so failed or retried tasks leave no partial archives.

    Null HTML becomes an empty payload, HTML is never truncated, and a missing URL defaults to ``about:blank``. Rows
    with a null ``page_id`` are dropped, and the rest are deduplicated by ``page_id``, keeping the maximum HTML. Other
    columns are ignored. Empty input produces a folder with no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names(""):
        raise FileExistsError(f"{folder} is not empty")
    pages = project(
        pages,
        page_id="bigint(page_id)",
        url="string(url)",
        html="coalesce(string(html), '')",
    )
    pages = project(
        deduplicate_by_id(pages, "page_id", "html"),
        "page_id",
        "url",
        payload="binary(html)",
    )

    eligible_pages = pages.filter(f"length(payload) >= {min_revisit_bytes}")
    digests = save(
        project(eligible_pages, "page_id", digest="unhex(sha2(payload, 256))")
    )
    duplicates = with_group_aggregates(
        digests, ["digest"], "page_id", "n > 1", n="count(*)", original="min(page_id)"
    )
    revisits = save(
        duplicates.filter("page_id != original").select("page_id", "original")
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, target.create(), date, level)
    return save(
        pages.join(revisits, "page_id", "left").mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
    )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int | None = None, strict: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` into a DataFrame with one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``url``, ``headers`` (keyed by lowercase
    name) and ``payload``. For an HTTP message, the payload is the raw body.

    Files are divided into splits of ``split_bytes`` (default: ``spark.sql.files.maxPartitionBytes``). Each task finds
    the first record in its split without an index and fully reads every record that starts in the split. A corrupt
    record raises :class:`CorruptArchiveError` with its file and offset. Empty files and folders return no rows.

    If ``strict`` is false, corruption does not fail the read. A single task rereads each corrupt file from the start,
    keeping every valid record and emitting a row with ``record_type`` set to ``damaged`` for each corrupt byte range,
    with the reason under ``error`` in ``headers``. Records of an archive nested in a corrupt record may be returned.
    """
    split_bytes = split_bytes or spark._jconf.filesMaxPartitionBytes()
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    splits = project(
        files.filter("length > 0"),
        "path",
        start=f"explode(sequence(0L, length - 1, {split_bytes}))",
    )
    splits = derive(splits, end=f"start + {split_bytes}")
    if strict:
        return _read_records(splits, _ArchiveReader.records)
    records = save(_read_records(splits, _ArchiveReader.records_until_damage))
    corrupt_files = save(
        records.filter(f"record_type = '{_CORRUPT_RECORD_TYPE}'")
        .select("file")
        .distinct()
    )
    recovery_splits = project(
        files, "path", file="path", start="0L", end="length"
    ).join(corrupt_files, "file")
    return records.join(corrupt_files, "file", "left_anti").unionByName(
        _read_records(recovery_splits, _ArchiveReader.salvaged)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the full payload size and SHA-1 of each response and revisit, computed from the response payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (base32), ``record_type`` and ``refers_to``
    (for a revisit, the response's ``page_id``). The resolved columns are null if a revisit's response is missing.
    """
    captures = project(
        records.filter("record_type IN ('response', 'revisit')"),
        "record_type",
        page_id="try_cast(headers['page-id'] AS bigint)",
        response_id="coalesce(IF(record_type = 'revisit', headers['warc-refers-to'], NULL), record_id, file || offset)",
        size="IF(record_type = 'response', bigint(length(payload)), NULL)",
        sha="IF(record_type = 'response', sha1(payload), NULL)",
        place="xxhash64(file, offset)",
    )
    resolved = with_group_aggregates(
        save(captures),
        ["response_id"],
        "place",
        payload_bytes="max(size)",
        response_sha="max(sha)",
        response_page="min(IF(record_type = 'response', page_id, NULL))",
    )
    return project(
        resolved,
        "page_id",
        "payload_bytes",
        payload_digest=_base32("response_sha"),
        record_type="record_type",
        refers_to="IF(record_type = 'revisit', response_page, NULL)",
    )


def _base32(sha: str) -> str:
    """Build a SQL expression that converts a hex SHA-1 to RFC 4648 base32, 40 bits at a time."""
    parts = ", ".join(
        f"lpad(conv(substr({sha}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    return f"translate(concat({parts}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def _write_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    fs, root = open_store(folder)
    filename = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as file:
        for count, page in enumerate(chain([first_page], pages), 1):
            file.write(zlib.compress(_page_record(date, **page), level, _GZIP_FORMAT))
        size = file.tell()
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch(
        {"file": [f"{folder}/{filename}"], "records": [count], "bytes": [size]}
    )


def _page_record(
    date: str, page_id: int, url: str | None, payload: bytes, original: int | None
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original is None:
        block += payload
    else:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original, digest),
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(date: str, page_id: int, digest: str) -> str:
    """Build a deterministic record ID so that a task writing a revisit can derive the ID of its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _read_records(
    splits: DataFrame, read: Callable[..., Iterator[_Record]]
) -> DataFrame:
    return splits.repartition(splits.count() or 1).mapInArrow(
        partial(_read_splits, read), from_arrow_schema(_RECORDS_SCHEMA)
    )


def open_store(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from Spark to a PyArrow filesystem and path for use in a task."""
    scheme, _, rest = uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"tasks cannot open {uri}; keep archives under one of: {', '.join(_ARROW_SCHEMES)}"
        )
    return FileSystem.from_uri(f"{_ARROW_SCHEMES[scheme]}:{rest}")


def _read_splits(
    read: Callable[..., Iterator[_Record]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = open_store(quote(split["path"], safe="/:@"))
        with fs.open_input_file(path) as file:
            for offset, headers, block in read(
                _ArchiveReader(file, path), split["start"], split["end"]
            ):
                is_http = headers.get("content-type", "").startswith("application/http")
                header_values = (
                    headers.get(name)
                    for name in ("warc-type", "warc-record-id", "warc-target-uri")
                )
                payload = block.partition(_BLANK_LINE)[2] if is_http else block
                rows.append((split["path"], offset, *header_values, headers, payload))
                buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)


class _ArchiveReader:
    """Random-access reader for a single WARC file, using a fixed-size buffer."""

    def __init__(self, file: pa.NativeFile, name: str):
        self.file = file
        self.name = name
        self.size = file.size()
        self.buffer, self.buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[_Record]:
        """Yield the offset, headers and content block of each record that starts in the byte range."""
        end = min(end, self.size)
        offset = start and next(
            filter(self._is_record, self._candidates(start, end)), None
        )
        if offset is None:
            return
        while offset < end:
            headers, block, next_offset = self._member(offset)
            yield offset, headers, block
            offset = next_offset
        # Validate the start of the next split here, since its task would skip a corrupt record as a false positive.
        self._follow(offset)

    def records_until_damage(self, start: int, end: int) -> Iterator[_Record]:
        """Like :meth:`records`, but yield an error record and stop on corruption instead of raising."""
        try:
            yield from self.records(start, end)
        except CorruptArchiveError as error:
            yield _corrupt_record(start, error)

    def salvaged(self, offset: int, end: int) -> Iterator[_Record]:
        """Yield all records from a known record boundary, resuming at the next valid gzip member after corruption."""
        while offset < end:
            try:
                headers, block, next_offset = self._member(offset)
            except CorruptArchiveError as error:
                yield _corrupt_record(offset, error)
                offset = next(
                    (
                        pos
                        for pos in self._candidates(offset + 1, end)
                        if self._is_record(pos, reach=0)
                    ),
                    end,
                )
            else:
                yield offset, headers, block
                offset = next_offset

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for base in range(start, end, _FEED_BYTES):
            window = self._read(
                base, min(_FEED_BYTES, end - base) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                base + match.start() for match in re.finditer(_GZIP_MAGIC, window)
            )

    def _is_record(self, offset: int, reach: int = _MAX_STORED_BYTES) -> bool:
        try:
            self._follow(offset, reach)
        except CorruptArchiveError:
            return False
        return True

    def _follow(self, offset: int, reach: int = _MAX_STORED_BYTES) -> None:
        """Validate records for ``reach`` bytes past ``offset``, by default far enough to rule out a nested archive."""
        end = min(offset + reach + 1, self.size)
        while offset < end:
            offset = self._member(offset)[2]

    def _member(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = offset
        try:
            while not decompressor.eof:
                if not (chunk := self._read(position, _FEED_BYTES)):
                    raise ValueError("the file ends inside a record")
                position += len(chunk)
                content += decompressor.decompress(chunk)
                if not b"WARC/".startswith(content[:5]):
                    raise ValueError("no WARC header")
            return *_parse_record(bytes(content)), position - len(
                decompressor.unused_data
            )
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(
                f"{self.name} at byte {offset}: {error}"
            ) from error

    def _read(self, position: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self.size - position)
        if (
            not self.buffer_start
            <= position
            <= self.buffer_start + len(self.buffer) - num_bytes
        ):
            self.buffer, self.buffer_start = (
                self.file.read_at(_READ_BYTES, position),
                position,
            )
        return self.buffer[
            position - self.buffer_start : position - self.buffer_start + num_bytes
        ]


def _corrupt_record(offset: int, error: CorruptArchiveError) -> _Record:
    return offset, {"warc-type": _CORRUPT_RECORD_TYPE, "error": str(error)}, b""


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not 0 <= length <= len(body) or body[length:].strip(b"\r\n"):
        raise ValueError("the gzip member does not hold exactly one record")
    return headers, body[:length]
