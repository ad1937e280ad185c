"""Read and write token ids as length-delimited binary records, with an offset index for random access.

Documents are sorted by id, and each task encodes one range and writes its files. A ``.records`` file is a sequence of
frames (see ``framing``), one per document. Each payload holds the 8-byte document id, a 1-byte flag for a non-null id,
the token id width, and the token ids: 2 bytes each if all fit, otherwise 4. A sidecar ``.index`` file holds one
``INDEX_ENTRY`` per record and can be memory-mapped by a training loop. All numbers are little-endian.

A file becomes visible only once complete and is read only if the folder's manifest lists it, so failed tasks can be
retried safely.
"""

import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, left, lit, xxhash64

from pricewatch.errors import NoInputError
from pricewatch.llm.arrays import (
    binary_array,
    slice_by_bytes,
    list_array,
    lengths_to_offsets,
    iter_rows,
    slice_by_lengths,
)
from pricewatch.llm.common import (
    lean_scope,
    per_worker,
    read_tokenizer_file,
    sanitize_text,
)
from pricewatch.llm.framing import (
    CorruptRecordError,
    verify_frames,
    frame,
    read_frames,
    unframe,
)
from pricewatch.llm.text_encoder import TextEncoder
from pricewatch.runtime.location import Location
from pricewatch.runtime.scratch import materialize
from pricewatch.runtime.task_files import open_file, resolve_uri, whole_file

# A frame's byte offset and size, and the number of tokens that precede it in the same file.
INDEX_ENTRY = np.dtype([("offset", "<i8"), ("bytes", "<i8"), ("start", "<i8")])

_PAYLOAD_HEADER_FORMAT = "<q?B"
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "name string, records long, tokens long, bytes long, start long"
_FETCH_BYTES = 16 << 20
# Reads of records that start in the same file block of this size are coalesced into one request.
_REQUEST_BYTES = 1 << 20


class _Record(NamedTuple):
    frame: bytes
    tokens: int


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Encode each text, append ``eos_id``, write the records in ascending ``doc_id`` order, and return the manifest.

    The manifest lists each file's ``name``, its ``records``, ``tokens`` and ``bytes`` counts, and its global token
    offset ``start``. The writer rolls over to a new file after ``file_bytes``. The folder must not have a manifest yet.

    Each row becomes one record regardless of text length, and duplicates are kept. Rows with the same id are ordered
    by text, and null ids sort last. Null or empty text encodes to just ``eos_id``. Other columns are ignored, and empty
    input produces no record files. The texts are shuffled once, range-partitioned by id.
    """
    if not 0 <= eos_id < 2**31:
        raise ValueError("The end id must be a token id")
    spark = docs.sparkSession
    output_dir = Location(docs.sparkSession, folder).make_folder()
    uri = output_dir.uri
    get_encoder = per_worker(spark, TextEncoder, read_tokenizer_file(tokenizer_path))

    def encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[_Record]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                ids, offsets = get_encoder().encode(batch["text"][row_slice])
                sequences = [
                    np.append(ids[start:stop], np.uint32(eos_id))
                    for start, stop in pairwise(offsets)
                ]
                payloads = list(
                    map(_serialize, batch["doc_id"][row_slice].to_pylist(), sequences)
                )
                yield from map(_Record, frame(payloads), map(len, sequences))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = encode_records(batches)
        for file_number, first_record in enumerate(records):
            name = f"{TaskContext.get().partitionId():07d}-{file_number:07d}-{uuid.uuid4().hex}"
            yield pa.RecordBatch.from_pylist(
                [_write_file(uri, name, first_record, records, file_bytes)]
            )

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_key = asc_nulls_last("doc_id")
    with lean_scope(spark):
        # Partition by text prefix too, so duplicate or null ids are spread across tasks to reduce skew.
        sorted_df = texts_df.repartitionByRange(
            sort_key, left("text", lit(32))
        ).sortWithinPartitions(sort_key, "text")
        files_df = materialize(
            sorted_df.mapInArrow(
                write_files, "name string, records long, tokens long, bytes long"
            )
        )
        # The unpartitioned window is small: it has one row per file, not per document.
        start = F.sum("tokens").over(Window.orderBy("name")) - col("tokens")
        files_df.withColumn("start", start).write.parquet((output_dir / _MANIFEST).path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's file manifest. Raise ``NoInputError`` if the write failed or is still in progress."""
    manifest_dir = Location(spark, folder) / _MANIFEST
    if (manifest_dir / "_temporary").exists() or not manifest_dir.last("part-*"):
        raise NoInputError(f"There are no finished token records in {folder}")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_dir.path)


def read_token_records(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each record's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Files are streamed using their length prefixes, without the index. Every checksum is verified, and corruption fails
    the job with an error naming the file. With ``packed``, ids are returned as binary (4 bytes each), not an array.
    """
    uri = Location(spark, folder).uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, size, start in iter_rows(batches):
            with _wrap_corruption_errors(name), io.BufferedReader(
                open_file(f"{uri}/{name}.records"), 1 << 20
            ) as stream:
                for frames in read_frames(stream, size):
                    doc_ids, sequences = _deserialize(frames)
                    token_offsets = start + lengths_to_offsets(
                        [len(ids) for ids in sequences]
                    )
                    yield _to_record_batch(
                        doc_ids, token_offsets[:-1], sequences, packed
                    )
                    start = token_offsets[-1]

    return (
        _repartition_manifest(spark, folder)
        .select("name", "bytes", "start")
        .mapInArrow(read_files, _columns(packed))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's file ``name``, byte ``offset``, size in ``bytes`` and global token offset ``start``."""
    uri = Location(spark, folder).uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, num_records, start in iter_rows(batches):
            with _wrap_corruption_errors(name), io.BufferedReader(
                open_file(f"{uri}/{name}.index")
            ) as stream:
                for batch_start in range(0, num_records, 1 << 16):
                    count = min(1 << 16, num_records - batch_start)
                    entries = np.frombuffer(
                        stream.read(count * INDEX_ENTRY.itemsize), INDEX_ENTRY, count
                    )
                    columns = [
                        pa.repeat(name, count),
                        entries["offset"],
                        entries["bytes"],
                        start + entries["start"],
                    ]
                    yield pa.record_batch(columns, names=["name", *INDEX_ENTRY.names])

    files_df = _repartition_manifest(spark, folder).select("name", "records", "start")
    return files_df.mapInArrow(
        read_files, "name string, offset long, bytes long, start long"
    )


def fetch_records(index_df: DataFrame, folder: str, packed: bool = False) -> DataFrame:
    """Fetch the records for the given ``read_index`` rows, in input order, with the ``read_token_records`` schema.

    Each task fetches batches of about ``_FETCH_BYTES``, reading in file and offset order, and verifies every checksum.
    """
    uri = Location(index_df.sparkSession, folder).uri

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index_batch, frames in _fetch_frames(uri, batches):
            doc_ids, sequences = _deserialize(frames)
            yield _to_record_batch(doc_ids, index_batch["start"], sequences, packed)

    return index_df.select("name", *INDEX_ENTRY.names).mapInArrow(
        fetch_batches, _columns(packed)
    )


def find_corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``read_index`` rows whose record fails its checksum, is truncated, or belongs to a missing file.

    Records are located through the index, so even a corrupt length prefix affects only its own record.
    """
    uri = Location(spark, folder).uri
    index_df = read_index(spark, folder)

    def filter_corrupt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index_batch, frames in _fetch_frames(uri, batches):
            yield index_batch.filter(np.logical_not(verify_frames(frames)))

    return index_df.mapInArrow(filter_corrupt, index_df.schema)


def read_shuffled(
    spark: SparkSession,
    folder: str,
    seed: int,
    packed: bool = False,
    after: int | None = None,
    without: DataFrame | None = None,
) -> DataFrame:
    """Read all records in a random order determined solely by ``seed`` and the corpus. Only the index is shuffled.

    To resume an interrupted epoch, set ``after`` to the last consumed record's ``start``; earlier records are not
    fetched. ``without`` holds the ``start`` values of records to exclude, e.g. from ``find_corrupt_records``; the
    remaining records keep their order.
    """

    def build_sort_key(start: Column) -> Column:
        return F.struct(xxhash64(start, lit(seed)).alias("draw"), start.alias("start"))

    index_df = read_index(spark, folder)
    sort_key = build_sort_key(col("start"))
    if after is not None:
        index_df = index_df.filter(sort_key > build_sort_key(lit(after).cast("long")))
    if without is not None:
        index_df = index_df.join(without.select("start"), "start", "left_anti")
    return fetch_records(index_df.orderBy(sort_key["draw"], "start"), folder, packed)


def _fetch_frames(
    uri: str, index_batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield index entries with their frames, about ``_FETCH_BYTES`` at a time. Missing or truncated frames are empty."""
    file_system, root = resolve_uri(uri)
    for batch in index_batches:
        for row_slice in slice_by_lengths(batch["bytes"].to_numpy(), _FETCH_BYTES):
            byte_ranges, frames = (
                list(iter_rows([batch[row_slice].select(["name", "offset", "bytes"])])),
                {},
            )
            for name, file_ranges in groupby(
                sorted(byte_ranges), lambda byte_range: byte_range[0]
            ):
                with suppress(FileNotFoundError), file_system.open_input_file(
                    f"{root}/{name}.records"
                ) as file:
                    frames.update(_read_byte_ranges(file, file_ranges))
            yield batch[row_slice], [
                frames.get(byte_range, b"") for byte_range in byte_ranges
            ]


def _read_byte_ranges(
    file: pa.NativeFile, byte_ranges: Iterable[tuple]
) -> Iterator[tuple[tuple, bytes]]:
    """Yield each in-bounds byte range with its data, coalescing nearby reads. Ranges must be sorted by offset."""
    file_size = file.size()
    valid_ranges = (
        (name, offset, size)
        for name, offset, size in byte_ranges
        if 0 <= offset <= offset + size <= file_size
    )
    for _, group in groupby(
        valid_ranges, lambda byte_range: byte_range[1] // _REQUEST_BYTES
    ):
        block_ranges = list(group)
        read_start = block_ranges[0][1]
        data = file.read_at(
            max(offset + size for _, offset, size in block_ranges) - read_start,
            read_start,
        )
        yield from (
            (
                (name, offset, size),
                data[offset - read_start : offset - read_start + size],
            )
            for name, offset, size in block_ranges
        )


def _serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 1 << 16 else 4
    return (
        struct.pack(_PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )


def _deserialize(frames: list[bytes]) -> tuple[list[int | None], list[np.ndarray]]:
    doc_ids, sequences = [], []
    for payload in unframe(frames):
        doc_id, has_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(
                payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
            )
        )
    return doc_ids, sequences


def _write_file(
    uri: str,
    name: str,
    record: _Record,
    remaining_records: Iterator[_Record],
    file_bytes: int,
) -> dict:
    """Write records and their index, starting with ``record``, until the file is full. Return its manifest row."""
    num_records = num_tokens = size = 0
    with whole_file(uri, f"{name}.records") as data_file, whole_file(
        uri, f"{name}.index"
    ) as index_file:
        while record:
            data_file.write(record.frame)
            index_file.write(
                np.array((size, len(record.frame), num_tokens), INDEX_ENTRY).tobytes()
            )
            num_records, num_tokens, size = (
                num_records + 1,
                num_tokens + record.tokens,
                size + len(record.frame),
            )
            record = next(remaining_records, None) if size < file_bytes else None
    return {"name": name, "records": num_records, "tokens": num_tokens, "bytes": size}


def _repartition_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest_df = read_manifest(spark, folder)
    return manifest_df.repartition(max(1, min(manifest_df.count(), 1 << 16)))


def _columns(packed: bool) -> str:
    return f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"


def _to_record_batch(
    doc_ids: list,
    token_offsets: Iterable[int],
    sequences: list[np.ndarray],
    packed: bool,
) -> pa.RecordBatch:
    counts = np.array([len(ids) for ids in sequences], np.int64)
    ids = np.concatenate(sequences, dtype="<u4")
    ids_column = (
        binary_array(ids, 4 * lengths_to_offsets(counts))
        if packed
        else list_array(ids.view("<i4"), counts)
    )
    columns = [pa.array(doc_ids, pa.int64()), token_offsets, counts, ids_column]
    return pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


@contextmanager
def _wrap_corruption_errors(name: str) -> Iterator[None]:
    try:
        yield
    except ValueError as error:
        raise CorruptRecordError(f"{name} is damaged: {error}") from error
