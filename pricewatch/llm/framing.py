"""Length-delimited records with masked checksums, using the framing of TensorFlow's public TFRecord format.

A frame consists of an 8-byte payload length, the length checksum, the payload and the payload checksum. Integers are
little-endian. Checksums are CRC-32C, masked by a rotation and an offset to protect data that itself contains checksums.
"""

from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np

from pricewatch.llm.arrays import SLICE_BYTES, lengths_to_offsets

# The bit-reversed Castagnoli polynomial, and the constant that TFRecord adds to mask a checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_WORDS_PER_GROUP = 16

_tables_by_level: dict[int, np.ndarray] = {}


class CorruptRecordError(ValueError):
    """A frame is cut short, or a checksum is wrong."""


def frame(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a TFRecord frame."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    return [
        b"".join(parts)
        for parts in zip(
            lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
        )
    ]


def unframe(frames: Sequence[bytes]) -> list[bytes]:
    """Extract the payload of each frame, validating its length and both checksums."""
    payloads = [record[_HEADER_BYTES:-_CHECKSUM_BYTES] for record in frames]
    if frame(payloads) != list(frames):
        raise CorruptRecordError("a record's length or checksum is wrong")
    return payloads


def verify_frames(frames: Sequence[bytes]) -> list[bool]:
    """Return whether each frame's length and both checksums are valid."""
    expected_frames = frame(
        [record[_HEADER_BYTES:-_CHECKSUM_BYTES] for record in frames]
    )
    return [actual == expected for actual, expected in zip(frames, expected_frames)]


def read_frames(stream: BinaryIO, size: int) -> Iterator[list[bytes]]:
    """Read frames from a stream of ``size`` bytes in batches of a few megabytes, without verifying checksums."""
    frames, buffered_bytes = [], 0
    while size:
        header = stream.read(_HEADER_BYTES)
        body_size = int.from_bytes(header[:_LENGTH_BYTES], "little") + _CHECKSUM_BYTES
        if _HEADER_BYTES + body_size > size:
            raise CorruptRecordError("a record runs past the end of its file")
        frames.append(header + stream.read(body_size))
        size = size - _HEADER_BYTES - body_size
        buffered_bytes = buffered_bytes + _HEADER_BYTES + body_size
        if buffered_bytes >= SLICE_BYTES or not size:
            yield frames
            frames, buffered_bytes = [], 0


def crc32c(values: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each value, vectorized across all values.

    A CRC is linear and ignores leading zeros, so each value is left-padded and groups of its 32-bit words are
    folded in parallel. The results are folded in the same way until one word remains per value.
    """
    initial_word, level = _initial_word(), 0
    padded = [bytes(-len(value) % 4) + initial_word + value for value in values]
    words = np.frombuffer(b"".join(padded), "<u4")
    counts = np.array([len(value) // 4 for value in padded], np.int64)
    while len(words) > len(values):
        padding = -counts % _WORDS_PER_GROUP
        groups = np.insert(
            words, np.repeat(lengths_to_offsets(counts)[:-1], padding), 0
        ).reshape(-1, _WORDS_PER_GROUP)
        words = groups[:, 0]
        for column in groups.T[1:]:
            words = _advance_registers(words, level) ^ column
        counts = (counts + padding) // _WORDS_PER_GROUP
        level = level + 1
    return ~_advance_registers(words, 0)


def _masked_checksums(values: Sequence[bytes]) -> Iterator[bytes]:
    checksums = crc32c(values)
    masked = (checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)
    return (
        checksum.to_bytes(_CHECKSUM_BYTES, "little") for checksum in masked.tolist()
    )


def _advance_registers(registers: np.ndarray, level: int) -> np.ndarray:
    """Advance the CRC registers by ``_WORDS_PER_GROUP ** level`` zero words."""
    if level not in _tables_by_level:
        _tables_by_level[level] = _tables(level)
    low_table, high_table = _tables_by_level[level]
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


def _tables(level: int) -> np.ndarray:
    """Build the lookup tables that ``_advance_registers`` uses for a register's low and high 16 bits."""
    registers = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    for _ in range(_WORDS_PER_GROUP if level else 32):
        registers = (
            _advance_registers(registers, level - 1)
            if level
            else registers >> 1 ^ (registers & 1) * _POLYNOMIAL
        )
    return registers


def _initial_word() -> bytes:
    """Return the word that sets a zeroed register to all ones, the standard CRC-32C initial value."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (
            (register ^ _POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
        )
    return register.to_bytes(4, "little")
