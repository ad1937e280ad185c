"""Arrow array utilities for use within a task, chunked so that working memory is independent of batch size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
ASCII_WHITE_SPACE = b"\t\n\v\f\r "

_ROW_BYTES = 256

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(texts: pa.Array, chunk_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts whose start offsets are within ``chunk_size`` bytes of each other."""
    return slice_by_lengths(pc.binary_length(texts).to_numpy(), chunk_size)


def slice_by_lengths(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Given value lengths, yield slices of consecutive values that start within ``chunk_size`` of each other."""
    slice_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // chunk_size, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(lengths)])
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return prefix sums starting at 0: the start offset of each value, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into a single array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def get_data_and_offsets(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        memoryview(data or b"").cast("B")[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, separators: bytes = ASCII_WHITE_SPACE
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts on ASCII ``separators``. Return a flat array of non-empty words and the word count per text."""
    data, text_offsets = get_data_and_offsets(texts)
    content = data.tobytes()
    word_starts, inclusive_ends = _find_word_boundaries(
        content, text_offsets, separators
    )
    words = binary_array(
        content.translate(None, separators),
        lengths_to_offsets(inclusive_ends + 1 - word_starts),
    )
    return words, np.diff(np.searchsorted(word_starts, text_offsets))


def filter_words(texts: pa.Array, keep_mask: np.ndarray) -> pa.BinaryArray:
    """Filter texts by a mask over their ``split_words``. Dropping a word also drops the whitespace before it."""
    data, text_offsets = get_data_and_offsets(texts)
    word_ends = (
        _find_word_boundaries(data.tobytes(), text_offsets, ASCII_WHITE_SPACE)[1] + 1
    )
    span_offsets = np.union1d(text_offsets, word_ends)
    span_mask = ~np.isin(span_offsets[1:], word_ends[~keep_mask])
    lengths = np.diff(span_offsets)
    output_offsets = lengths_to_offsets(lengths * span_mask)[
        np.searchsorted(span_offsets, text_offsets)
    ]
    return binary_array(
        np.frombuffer(data, np.uint8)[np.repeat(span_mask, lengths)], output_offsets
    )


def list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each value, deterministic across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of ``window_size`` hashes."""
    windows = np.zeros(max(0, len(hashes) - window_size + 1), np.uint64)
    for offset in range(window_size):
        windows += hashes[offset : offset + len(windows)]
        windows *= _HASH_MULTIPLIER
        windows ^= windows >> np.uint64(32)
    return windows


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as Python tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches, flushing when the size estimated from ``payload_col`` hits ``SLICE_BYTES``."""
    buffer = []
    buffer_size = 0
    payload_index = schema.get_field_index(payload_col)
    for row in rows:
        buffer.append(row)
        buffer_size += _ROW_BYTES + (
            0 if row[payload_index] is None else len(row[payload_index])
        )
        if buffer_size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _find_word_boundaries(
    content: bytes, text_offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last byte index (inclusive) of each word in the texts delimited by ``text_offsets``."""
    is_word_byte = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    return np.flatnonzero(is_word_byte > continues_word[:-1]), np.flatnonzero(
        is_word_byte > continues_word[1:]
    )
