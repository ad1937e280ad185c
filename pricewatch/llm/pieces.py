"""SentencePiece encoding (streaming Viterbi) and decoding. Both run inside the scan task.

The search makes one pass over a text and stores the best path's score and last piece for each recent boundary.
Only boundaries within one piece length of the frontier can still be extended. Whenever their backpointer
paths converge on one boundary, the ids before it are final: they are committed and the window advances.

Both model types use the same search. A unigram path is scored by its pieces' log probabilities. A BPE encoding is
the only path in which every adjacent pair, re-encoded in isolation, gives the same two pieces (Berglund and van
der Merwe, "Formalizing BPE Tokenization", 2023), so a BPE transition scores 0 if that holds and -inf otherwise.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from pricewatch.errors import ConfigurationError
from pricewatch.llm.arrays import (
    SLICE_BYTES,
    slice_by_bytes,
    list_array,
    lengths_to_offsets,
)
from pricewatch.llm.common import per_worker, read_tokenizer_file, sanitize_text

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 1 << 18
_MAX_CACHED_LENGTH = 64
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")

# Field numbers and enum values from the model file's protobuf schema.
_PIECE_FIELD, _TRAINER_FIELD, _TYPE_FIELD = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5


class PieceCodec:
    """Column functions that convert between text and the token ids of a unigram or BPE SentencePiece model."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        model = read_tokenizer_file(model_path)
        self._encoder = per_worker(
            spark, _Encoder, model, *_parse_model_metadata(model)
        )
        self._decoder = per_worker(spark, _Decoder, model)

    def encode(self, text: str | Column) -> Column:
        """Encode the full text to the same ids as ``sentencepiece``. Null or empty text gives an empty array."""
        encoder = self._encoder

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                encoder().encode(texts[row_slice])
                for texts in batches
                for row_slice in slice_by_bytes(texts)
            )

        return encode_pieces(sanitize_text(text))

    def decode(self, ids: str | Column) -> Column:
        """Decode ids to text. A null or empty array gives ''; null and out-of-range ids decode as the unknown token.

        For a model with byte fallback and no normalisation, this is the inverse of ``encode``, except that a
        literal U+2581 (the space marker) decodes to a space.
        """
        decoder = self._decoder

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            decode = decoder().decode
            return pa.array(
                (
                    decode(id_list.values) if id_list.is_valid else ""
                    for id_list in id_lists
                ),
                pa.string(),
            )

        return decode_pieces(ids)

    def encode_and_check(self, text: str | Column) -> Column:
        """Return a struct of token ``ids`` and the round-trip flag ``comes_back``, computed in a single UDF pass."""
        encoder, decoder = self._encoder, self._decoder

        @arrow_udf("ids array<int>, comes_back boolean")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_by_bytes(batch)
            ):
                id_lists = encoder().encode(texts)
                checks = [
                    decoder().decode(ids.values) == original.as_py()
                    for ids, original in zip(id_lists, texts)
                ]
                yield pa.StructArray.from_arrays(
                    [id_lists, pa.array(checks)], ["ids", "comes_back"]
                )

        return encode_pieces(sanitize_text(text))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``piece_ids``, their count ``n_pieces``, and ``round_trip`` (whether they decode to the text).

    Null text has no ids and passes the round-trip check. All rows and other columns are preserved, and empty input
    produces empty output.
    """
    encoded = PieceCodec(docs.sparkSession, model_path).encode_and_check("text")
    n_pieces = F.size(encoded["ids"]).cast("long")
    return docs.withColumns(
        {
            "piece_ids": encoded["ids"],
            "n_pieces": n_pieces,
            "round_trip": encoded["comes_back"],
        }
    )


def viterbi(
    text: str,
    matches: Iterator[tuple[int, str]],
    step: Callable[[str, str], float],
    max_piece_length: int,
) -> Iterator[list[str]]:
    """Yield the pieces of the best path in groups, as soon as later text can no longer change them.

    ``matches`` yields (index of last character, piece) for every occurrence, ordered by index and then longest
    first. ``step(previous, piece)`` returns a transition score of at most 0. A character at which no piece ends is
    treated as its own piece. The window is about two piece lengths wide, and grows only while candidate paths diverge.
    """
    base = 0
    frontier = 0
    backpointers = [""]
    best = [0.0]
    next_check = 2 * max_piece_length
    for pos, piece in matches:
        if pos >= base + frontier:
            for character in text[base + frontier : pos]:
                backpointers.append(character)
                best.append(best[-1])
            if pos >= next_check:
                convergence_point = _find_convergence_point(
                    backpointers, max_piece_length
                )
                yield _backtrack(convergence_point, backpointers)
                del backpointers[:convergence_point], best[:convergence_point]
                base += convergence_point
                next_check = pos + len(backpointers)
            frontier = len(backpointers)
            backpointers.append(text[pos])
            best.append(-inf)
        start = frontier - len(piece)
        if (
            best[start] > best[frontier]
            and (total := best[start] + step(backpointers[start], piece))
            > best[frontier]
        ):
            backpointers[frontier], best[frontier] = piece, total
    backpointers.extend(text[base + frontier :])
    yield _backtrack(len(backpointers) - 1, backpointers)


def _find_convergence_point(backpointers: list[str], max_piece_length: int) -> int:
    """Return the latest boundary shared by all paths that can still be extended."""
    surviving = set(
        range(max(0, len(backpointers) - max_piece_length), len(backpointers))
    )
    while len(surviving) > 1:
        latest = max(surviving)
        surviving.remove(latest)
        surviving.add(latest - len(backpointers[latest]))
    return surviving.pop()


def _backtrack(boundary: int, backpointers: list[str]) -> list[str]:
    path = []
    while boundary:
        path.append(backpointers[boundary])
        boundary -= len(path[-1])
    path.reverse()
    return path


def _unigram_step(scores: dict[str, float]) -> Callable[[str, str], float]:
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    return lambda previous, piece: scores.get(piece, unknown_score)


def _merge_step(scores: dict[str, float]) -> Callable[[str, str], float]:
    @lru_cache(_CACHE_SIZE)
    def score_transition(previous: str, piece: str) -> float:
        symbols = list(previous + piece)
        merge_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            pos = merge_scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del merge_scores[pos]
            if pos < len(merge_scores):
                merge_scores[pos] = scores.get(symbols[pos] + symbols[pos + 1], -inf)
            if pos:
                merge_scores[pos - 1] = scores.get(
                    symbols[pos - 1] + symbols[pos], -inf
                )
        return 0.0 if symbols == ([previous, piece] if previous else [piece]) else -inf

    return score_transition


class _Encoder:
    """Splits texts at boundaries no piece can span, where all paths converge, and encodes each distinct segment."""

    def __init__(self, model: bytes, kind: int, normal_ids: list[int]) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model)
        self._ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in normal_ids
        }
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._step = (_merge_step if kind == _BPE else _unigram_step)(scores)
        self._longest = max(map(len, scores))
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._cached_search = lru_cache(_CACHE_SIZE)(self._search)

        self._automaton = ahocorasick.Automaton()
        self._joined_bytes = np.zeros((256, 256), bool)
        self._joined_bytes[:, 0x80:0xC0] = True
        for piece in {*scores, *"".join(scores)}:
            self._automaton.add_word(piece, piece)
            for byte_pair in pairwise(piece.encode()):
                self._joined_bytes[byte_pair] = True
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [self._library.normalize(text.as_py()).encode() for text in texts]
        text_starts = lengths_to_offsets([len(text) for text in normalized])
        data = b"".join(normalized)
        byte_values = np.frombuffer(data, np.uint8)
        is_segment_start = np.ones(len(data) + 1, bool)
        is_segment_start[1:-1] = ~self._joined_bytes[byte_values[:-1], byte_values[1:]]
        is_segment_start[text_starts] = True

        ids = [np.empty(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        start = 0
        while start < len(data):
            end = min(start + 2 * SLICE_BYTES, len(data))
            end += int(is_segment_start[end:].argmax())
            offsets = start + np.flatnonzero(is_segment_start[start : end + 1])
            encoded = self._encode_runs(data, offsets)
            ids.append(encoded.values.to_numpy())
            counts += np.diff(
                encoded.offsets.to_numpy()[
                    np.searchsorted(offsets, text_starts.clip(start, end))
                ]
            )
            start = end
        return self._fuse_unknown(np.concatenate(ids), counts)

    def _encode_runs(self, data: bytes, offsets: np.ndarray) -> pa.ListArray:
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        cached = self._cached_search
        search = self._search
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = [
            cached(segment) if len(segment) <= _MAX_CACHED_LENGTH else search(segment)
            for segment in distinct
        ]
        lengths = (
            np.fromiter(map(len, packed_ids), np.int64) // np.dtype(np.intc).itemsize
        )
        return list_array(np.frombuffer(b"".join(packed_ids), np.intc), lengths).take(
            segments.indices
        )

    def _search(self, segment: bytes) -> bytes:
        text = segment.decode()
        ids = array("i")
        vocab = self._ids
        for committed in viterbi(
            text, self._automaton.iter(text), self._step, self._longest
        ):
            for piece in committed:
                if piece in vocab:
                    ids.append(vocab[piece])
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def _fuse_unknown(self, ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        """Merge consecutive unknown ids in each text. Without byte fallback, unknown characters emit one per byte."""
        offsets = lengths_to_offsets(counts)
        unknown_indices = np.flatnonzero(ids == self._library.unk_id())
        repeat_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return list_array(
            np.delete(ids, repeat_indices),
            counts - np.diff(np.searchsorted(repeat_indices, offsets)),
        )


class _Decoder:
    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)

        def get_surface_bytes(piece_id: int) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return piece.encode()

        self._surfaces = pa.array(
            map(get_surface_bytes, range(len(processor))), pa.large_binary()
        )
        self._unknown = processor.unk_id()
        self._added_prefix = processor.normalize("a").removesuffix("a")

    def decode(self, ids: pa.Array) -> str:
        indices = (pc.fill_null(ids, -1) if ids.null_count else ids).to_numpy()
        pieces = self._surfaces.take(
            np.where(
                (indices >= 0) & (indices < len(self._surfaces)), indices, self._unknown
            )
        )
        _, offsets, data = pieces.buffers()
        raw = (
            data[: np.frombuffer(offsets, np.int64)[len(pieces)]].to_pybytes()
            if data
            else b""
        )
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            text = _SURROGATE_ESCAPE.sub("\ufffd", raw.decode(errors="surrogateescape"))
        return text.removeprefix(self._added_prefix).replace(_SPACE_MARK, " ")


def _parse_model_metadata(model: bytes) -> tuple[int, list[int]]:
    """Parse the model type and the ids of its normal pieces, which the ``sentencepiece`` API does not expose."""
    fields = list(_fields(model))
    trainer_spec = b"".join(
        value for number, value in fields if number == _TRAINER_FIELD
    )
    kind = dict(_fields(trainer_spec)).get(_TYPE_FIELD, _UNIGRAM)
    piece_types = [
        dict(_fields(value)).get(_TYPE_FIELD, _NORMAL)
        for number, value in fields
        if number == _PIECE_FIELD
    ]
    if kind not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(piece_types):
        raise ConfigurationError(
            "Only unigram and BPE models without user-defined or unused pieces are supported"
        )
    return kind, [
        piece_id
        for piece_id, piece_type in enumerate(piece_types)
        if piece_type == _NORMAL
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        offset += 1
        byte = message[offset - 1]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
