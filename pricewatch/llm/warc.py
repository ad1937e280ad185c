"""Read and write web archives (WARC 1.1) as chunk tables, so that no step has to hold a whole record in memory.

A record is a sequence of rows that share a ``record_id``, with ``chunk_no`` starting at 0. Each row holds a bounded
slice of the payload in ``data`` and the cumulative ``running_digest``, so the ``is_last`` row can be used to verify
the whole record. Archives are written and read as streams, one chunk at a time. Digests are hex-encoded SHA-1.

Tasks write directly to uniquely named files, and a file becomes visible only once it is complete. The manifest
returned by ``write_archives`` lists exactly the files written by successful task attempts.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import responses
from itertools import groupby
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha1,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricewatch.errors import NoInputError
from pricewatch.llm.arrays import rows_to_batches, iter_rows
from pricewatch.operators.bloom import bloom_anti_join, bloom_semi_join
from pricewatch.operators.skew import skew_join
from pricewatch.runtime.location import Location
from pricewatch.runtime.scratch import materialize, scratch_scope
from pricewatch.runtime.task_files import resolve_uri, whole_file

CHUNK_BYTES = 1 << 16

_MANIFEST = "manifest"
_REFERENCE = ("refers_to", "payload_bytes", "payload_digest")
_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 20
_MAX_HEADER_BYTES = 32 << 20
_MAX_CONTENT_LENGTH = 2**63 - 1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})\b")
_SHA1_LABEL = re.compile(r"(?i)sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))")


class Chunk(NamedTuple):
    """A row of a chunk table. The fields before ``chunk_no`` are record-level metadata, repeated in every row.

    Filtering on those fields therefore keeps records intact. ``content_type`` describes the payload. A revisit has
    one empty chunk, with the length and digest of the payload it ``refers_to``. For a record read from an archive,
    the first chunk holds the ``header``: all raw bytes before the payload.
    """

    record_id: str
    record_type: str
    target_uri: str
    refers_to: str
    payload_bytes: int
    payload_digest: str
    date: str
    http_status: int
    content_type: str
    chunk_no: int = 0
    data: bytes = b""
    running_digest: str = None
    is_last: bool = True
    header: bytes = None
    problem: str = None


_ARROW_TYPES = {str: pa.string(), int: pa.int64(), bytes: pa.binary(), bool: pa.bool_()}
_CHUNK_SCHEMA = pa.schema(
    [(name, _ARROW_TYPES[py_type]) for name, py_type in Chunk.__annotations__.items()]
)


def mark_revisits(
    records: DataFrame, priority: Column, min_bytes: int = 1000
) -> DataFrame:
    """Return each row's ``record_id``, ``target_uri`` and ``payload``, replacing duplicate payloads with references.

    Among records with the same payload of at least ``min_bytes``, the one with the highest ``priority`` is the
    original, with ties broken by highest id. The others become revisits, with ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` instead of a payload. Rows with a null id or the same id as their original are never
    revisits. No rows are dropped, and empty input gives empty output.

    Deduplication uses only digests, to avoid shuffling payloads. One Bloom filter selects candidate revisits and
    a second selects the few false positives among them. Only those payloads go through a join.
    """
    key_cols = ["record_id", "payload_hash"]
    payload = coalesce("payload", lit(b"")).alias("payload")
    df = records.select("record_id", "target_uri", payload, priority.alias("priority"))
    df = df.withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_hash": xxhash64("payload"),
        }
    )
    is_eligible = (col("payload_bytes") >= min_bytes) & col("record_id").isNotNull()
    digest_col = {"payload_digest": when(is_eligible, sha1("payload"))}
    with scratch_scope() as persist:
        digests = materialize(df.withColumns(digest_col).drop("payload"))
        original_id = F.max(struct("priority", "record_id"))["record_id"].alias(
            "refers_to"
        )
        eligible = digests.where(is_eligible)
        originals = (
            eligible.groupBy(*digest_col)
            .agg(original_id, count("*").alias("copies"))
            .where("copies > 1")
        )
        revisits = persist(
            skew_join(eligible, originals, [*digest_col], row_id="record_id").where(
                "record_id != refers_to"
            )
        )
        revisit_keys = revisits.select(*key_cols)
        join_keys = ["record_id", *digest_col]
        false_positives = persist(
            bloom_semi_join(digests, revisit_keys)
            .join(revisits, join_keys, "left_anti")
            .select(*key_cols)
        )

    full_records = bloom_anti_join(df, revisit_keys)
    if not false_positives.isEmpty():
        candidates = bloom_semi_join(
            bloom_semi_join(df, revisit_keys), false_positives
        ).withColumns(digest_col)
        full_records = full_records.union(
            candidates.join(revisits, join_keys, "left_anti").select(*df.columns)
        )
    revisit_records = revisits.select("record_id", "target_uri", *_REFERENCE)
    return full_records.select("record_id", "target_uri", "payload").unionByName(
        revisit_records, allowMissingColumns=True
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split rows with ``record_id``, ``target_uri`` and ``payload``, or the output of ``mark_revisits``, into chunks.

    Every row becomes a record: a revisit if ``refers_to`` is set, otherwise a response. A null or empty payload
    produces one empty chunk. A null id is replaced by a random UUID.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for batch in batches:
            fields = iter_rows([batch.drop_columns("payload")])
            for (record_id, uri, refers_to, size, digest), payload in zip(
                fields, batch["payload"]
            ):
                content, record_type = memoryview(payload.as_buffer()), (
                    "response" if refers_to is None else "revisit"
                )
                if refers_to is None or digest is None:
                    size = len(content)
                    digest = hashlib.sha1(content).hexdigest()
                metadata = (
                    record_id or uuid.uuid4().urn,
                    record_type,
                    uri,
                    refers_to,
                    size,
                    digest,
                    None,
                    None,
                    None,
                )
                offsets = range(
                    0, len(content) if refers_to is None else 0, chunk_bytes
                )
                yield from _enumerate_chunks(
                    metadata,
                    (bytes(content[start : start + chunk_bytes]) for start in offsets),
                )

    missing_cols = {
        name: lit(None).cast("string")
        for name in _REFERENCE
        if name not in records.columns
    }
    df = records.withColumns(missing_cols | {"payload": coalesce("payload", lit(b""))})
    return _build_chunk_table(
        df.select("record_id", "target_uri", *_REFERENCE, "payload"), iter_chunks
    )


def sort_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Make each record's chunks contiguous and ordered after storage or a shuffle. Records must have unique ids."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame,
    folder: str,
    archive_bytes: int = 1 << 30,
    content_type: str = "text/html; charset=utf-8",
    compression_level: int = 1,
) -> DataFrame:
    """Write records as ``.warc.gz`` files, and return their manifest: ``path``, ``records`` and ``bytes``.

    Each record's chunks must be contiguous and ordered, as returned by ``chunk_records``, ``read_archives`` and
    ``sort_chunks_by_record``; a missing or out-of-order chunk fails the job. Each record is one gzip member. Output
    rolls over to a new file after ``archive_bytes``. The folder must not already contain a manifest.

    A record read from an archive keeps its ``header`` byte for byte, unless its columns no longer match it. Other
    headers are built from the columns, with nulls defaulting to the write time, status 200 and ``content_type``.
    """
    output_dir = Location(chunks.sparkSession, folder).make_folder()
    uri = output_dir.uri
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_record(
        first_chunk: Chunk, remaining_chunks: Iterator[Chunk], stream: pa.NativeFile
    ) -> None:
        compressor = zlib.compressobj(compression_level, wbits=_GZIP)
        stream.write(
            compressor.compress(
                _get_reusable_header(first_chunk)
                or _build_header(first_chunk, date, content_type)
            )
        )
        for data in _iter_validated_data(first_chunk, remaining_chunks):
            stream.write(compressor.compress(data))
        stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = map(Chunk._make, iter_rows(batches))
        first_chunk = next(rows, None)
        while first_chunk:
            name = f"{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            with whole_file(uri, name) as stream:
                while first_chunk and stream.tell() < archive_bytes:
                    write_record(first_chunk, rows, stream)
                    first_chunk, record_count = next(rows, None), record_count + 1
                size = stream.tell()
            yield pa.record_batch(
                {"path": [f"{uri}/{name}"], "records": [record_count], "bytes": [size]}
            )

    manifest = chunks.select(*Chunk._fields).mapInArrow(
        write_files, "path string, records long, bytes long"
    )
    manifest.write.parquet((output_dir / _MANIFEST).path)
    return list_archives(chunks.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of each archive in a folder's manifest, or of all its archives if there is no manifest.

    Raises ``NoInputError`` if the write to the folder failed or is still in progress.
    """
    manifest = Location(spark, folder) / _MANIFEST
    if manifest.exists():
        if (manifest / "_temporary").exists() or not manifest.last("part-*"):
            raise NoInputError(f"The archives in {folder} were not written to the end")
        return spark.read.schema("path string, records long, bytes long").parquet(
            manifest.path
        )
    return (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.{warc,warc.gz}")
        .select("path")
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives listed in ``path`` into a chunk table. Each file is streamed by one task.

    An HTTP record's payload is its raw body; for other records it is the whole content block. ``payload_digest`` is
    the digest the record declares, if it is SHA-1. Each corrupt region of a file produces one row with only
    ``problem`` set, and reading resumes at the next record or gzip member. A record truncated by corruption has
    no ``is_last`` chunk. A header larger than 32 MiB is treated as corrupt.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for (path,) in iter_rows(batches):
            file_system, name = resolve_uri(path)
            with file_system.open_input_file(name) as file:
                for is_corrupt, chunks in groupby(
                    _read_file(file, chunk_bytes), lambda chunk: bool(chunk.problem)
                ):
                    yield from (
                        [_make_error_chunk(f"{path}: {next(chunks).problem}")]
                        if is_corrupt
                        else chunks
                    )

    paths = archives.select("path").dropna()
    return _build_chunk_table(
        paths.repartition(max(1, min(paths.count(), 1 << 16))), iter_chunks
    )


def _build_chunk_table(
    df: DataFrame, iter_chunks: Callable[[Iterator[pa.RecordBatch]], Iterator[Chunk]]
) -> DataFrame:
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    return df.mapInArrow(
        lambda batches: rows_to_batches(iter_chunks(batches), _CHUNK_SCHEMA, "data"),
        schema,
    )


def _enumerate_chunks(
    metadata: tuple, parts: Iterator[bytes], header: bytes | None = None
) -> Iterator[Chunk]:
    digest = hashlib.sha1()
    chunk_no = 0
    data = next(parts, b"")
    while data is not None:
        next_data = next(parts, None)
        digest.update(data)
        yield Chunk(
            *metadata,
            chunk_no,
            data,
            digest.hexdigest(),
            next_data is None,
            None if chunk_no else header,
        )
        chunk_no, data = chunk_no + 1, next_data


def _iter_validated_data(
    first_chunk: Chunk, remaining_chunks: Iterator[Chunk]
) -> Iterator[bytes]:
    """Yield the data of one record's chunks, raising ``ValueError`` if they are incomplete or out of order."""
    chunk, chunk_no, size = first_chunk, 0, 0
    while (
        chunk
        and not chunk.problem
        and (chunk.record_id, chunk.chunk_no) == (first_chunk.record_id, chunk_no)
    ):
        yield chunk.data
        chunk_no = chunk_no + 1
        size = size + len(chunk.data)
        if chunk.is_last:
            if size == (
                0 if first_chunk.record_type == "revisit" else first_chunk.payload_bytes
            ):
                return
            break
        chunk = next(remaining_chunks, None)
    raise ValueError(
        f"The chunks of record {first_chunk.record_id} are incomplete or out of order"
    )


def _get_reusable_header(record: Chunk) -> bytes | None:
    """Return the record's original header if it still matches the record's metadata, otherwise None."""
    if not record.header:
        return None
    stream = io.BytesIO(record.header)
    metadata, _, _ = _read_header(stream.readline(), stream)
    return record.header if metadata == record[: len(metadata)] else None


def _build_header(record: Chunk, date: str, content_type: str) -> bytes:
    """Build the WARC header, plus the HTTP header for responses and revisits. Sanitizes against CRLF injection."""

    def percent_encode(value: str) -> str:
        return quote(value, safe=punctuation)

    is_revisit = record.record_type == "revisit"
    is_http = record.record_type in ("response", "revisit")
    media_type = " ".join(
        (
            record.content_type
            or (content_type if is_http else "application/octet-stream")
        ).split()
    )
    status = record.http_status or 200
    http_fields = (
        f"Content-Type: {media_type}\r\nContent-Length: {record.payload_bytes or 0}\r\n"
    )
    http_header = (
        f"HTTP/1.1 {status} {responses.get(status, '')}\r\n{http_fields}\r\n"
        if is_http
        else ""
    )
    digest = (
        record.payload_digest
        and base64.b32encode(bytes.fromhex(record.payload_digest)).decode()
    )
    fields = {
        "WARC-Type": percent_encode(record.record_type or "resource"),
        "WARC-Record-ID": f"<{percent_encode(record.record_id or '')}>",
        "WARC-Date": percent_encode(record.date) if record.date else date,
        "WARC-Target-URI": percent_encode(record.target_uri or "about:blank"),
        "WARC-Payload-Digest": digest and f"sha1:{digest}",
        "WARC-Refers-To": record.refers_to and f"<{percent_encode(record.refers_to)}>",
        "WARC-Profile": is_revisit and _REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response" if is_http else media_type,
        "Content-Length": str(
            len(http_header.encode()) + (0 if is_revisit else record.payload_bytes or 0)
        ),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


class _GzipMemberReader(io.RawIOBase):
    """Decompressing reader for a file's gzip members from a given offset. ``start`` is the current member's offset."""

    def __init__(self, file: pa.NativeFile, start: int) -> None:
        self._file = file
        self._member = None
        self._unread = memoryview(b"")
        self.start = self._fetched = start

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content:
            if not self._unread:
                self._unread = memoryview(
                    self._file.read_at(_READ_BYTES, self._fetched)
                )
                self._fetched += len(self._unread)
            if not self._member or self._member.eof:
                if not self._unread:
                    return 0
                self._member, self.start = zlib.decompressobj(
                    _GZIP
                ), self._fetched - len(self._unread)
            compressed = self._unread[: 1 << 14]
            content = self._member.decompress(compressed, len(buffer))
            if not (content or compressed or self._member.eof):
                raise EOFError("the file ends inside a gzip member")
            unconsumed = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            self._unread = self._unread[len(compressed) - len(unconsumed) :]
        buffer[: len(content)] = content
        return len(content)


def _read_file(file: pa.NativeFile, chunk_bytes: int) -> Iterator[Chunk]:
    start = 0
    if (
        file.read_at(64, 0).lstrip().startswith(b"WARC/")
        or _find_next_member(file, 0) is None
    ):
        file.seek(0)
        start = None
        try:
            yield from _parse_records(io.BufferedReader(file, _READ_BYTES), chunk_bytes)
        except EOFError as error:
            yield _make_error_chunk(error)
    while start is not None:
        reader = _GzipMemberReader(file, start)
        start = None
        try:
            yield from _parse_records(
                io.BufferedReader(reader, CHUNK_BYTES), chunk_bytes
            )
        except (EOFError, zlib.error) as error:
            yield _make_error_chunk(error)
            start = _find_next_member(file, reader.start + 1)


def _find_next_member(file: pa.NativeFile, start: int) -> int | None:
    """Return the offset of the next gzip magic bytes at or after ``start``, or None. May be a false positive."""
    for offset in range(start, file.size(), _READ_BYTES):
        if (
            index := file.read_at(_READ_BYTES + len(_GZIP_MAGIC), offset).find(
                _GZIP_MAGIC
            )
        ) >= 0:
            return offset + index
    return None


def _make_error_chunk(error: object) -> Chunk:
    return Chunk(*[None] * (len(Chunk._fields) - 1), problem=str(error))


def _parse_records(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[Chunk]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        try:
            metadata, header, length = _read_header(line, stream)
        except ValueError as error:
            yield _make_error_chunk(error)
        else:
            yield from _enumerate_chunks(
                metadata, _read_parts(stream, length, chunk_bytes), header
            )


def _read_header(
    first_line: bytes, stream: io.BufferedIOBase
) -> tuple[tuple, bytes, int]:
    """Parse a header and return the record-level ``Chunk`` fields, the raw header and the stored payload length."""
    if not first_line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {first_line[:20]!r}")
    warc_fields, warc_lines = _read_fields(stream, _MAX_HEADER_BYTES)
    if not warc_fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    record_type = warc_fields.get("warc-type")
    length = int(warc_fields["content-length"])
    media_type = warc_fields.get("content-type", "")
    if length > _MAX_CONTENT_LENGTH:
        raise ValueError("a record is longer than any file")
    http_fields, http_lines = {}, b""
    if media_type.lower().startswith("application/http"):
        http_fields, http_lines = _read_fields(stream, min(length, _MAX_HEADER_BYTES))
        length = length - len(http_lines)
        media_type = http_fields.get("content-type")
    declared_length = http_fields.get("content-length", "")
    has_valid_length = declared_length.isdecimal() and len(declared_length) < len(
        str(_MAX_CONTENT_LENGTH)
    )
    size = (
        length
        if record_type != "revisit"
        else int(declared_length) if has_valid_length else None
    )
    digest_match = _SHA1_LABEL.fullmatch(warc_fields.get("warc-payload-digest", ""))
    status_match = _STATUS_LINE.match(http_lines)
    digest = (
        digest_match
        and (
            digest_match[1] or base64.b32decode(digest_match[2], casefold=True).hex()
        ).lower()
    )
    record_id, uri, refers_to, date = (
        warc_fields.get(f"warc-{name}", "").removeprefix("<").removesuffix(">") or None
        for name in ("record-id", "target-uri", "refers-to", "date")
    )
    metadata = (
        record_id,
        record_type,
        uri,
        refers_to,
        size,
        digest,
        date,
        status_match and int(status_match[1]),
        media_type or None,
    )
    return metadata, first_line + warc_lines + http_lines, length


def _read_fields(
    stream: io.BufferedIOBase, limit: int
) -> tuple[dict[str, str], bytearray]:
    """Read header fields up to a blank line. Return them keyed by lowercase name, along with the raw bytes read."""
    fields, lines = {}, bytearray()
    while line := stream.readline(limit - len(lines)):
        lines += line
        if line.isspace():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    if len(lines) >= _MAX_HEADER_BYTES:
        raise ValueError("a header is too long")
    return fields, lines


def _read_parts(
    stream: io.BufferedIOBase, length: int, chunk_bytes: int
) -> Iterator[bytes]:
    while length:
        data = stream.read(min(length, chunk_bytes))
        if not data:
            raise EOFError("the file ends inside a record")
        length -= len(data)
        yield data
