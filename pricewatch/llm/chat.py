"""Convert conversations to training examples: token ids and a loss mask, built from separately encoded segments.

A turn is ``<start> role \\n text <end> \\n``. The two delimiters are reserved token ids inserted between the encoded
segments, so input text cannot produce them and no token crosses a mask boundary. The mask is computed from the prefix
sums of the segment lengths. Special token strings in the text are also escaped, so a decoded example can be parsed or
re-encoded without message content being mistaken for a turn.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import chain, groupby
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricewatch.llm.arrays import rows_to_batches, lengths_to_offsets, iter_rows
from pricewatch.llm.byte_level import ByteLevelSteps
from pricewatch.llm.common import per_worker, read_tokenizer_file, sanitize_text
from pricewatch.operators.bloom import bloom_anti_join, bloom_semi_join
from pricewatch.operators.numbering import number_rows
from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import materialize

TURNS_PER_SECTION = 1024

_KEY_FIELDS = [
    ("conv_id", pa.int64()),
    ("section", pa.int64()),
    ("part", pa.int32()),
    ("is_whole", pa.bool_()),
]
_EXAMPLE_SCHEMA = pa.schema(
    [
        *_KEY_FIELDS,
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
    ]
)
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_DECODED_SCHEMA = pa.schema(
    [
        *_KEY_FIELDS,
        ("formatted", pa.string()),
        ("turns", _TURNS_TYPE),
        ("loss_text", pa.string()),
    ]
)

_TURN_FIELDS = ("role", "text")
_SEGMENTS_PER_TURN = 6
_TEXT_SEGMENT = 3
_PRETOKEN_CACHE_SIZE = 1 << 18
_MAX_CACHED_LENGTH = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, the roles whose text contributes to the loss, and whether their end tokens do too.

    A delimiter missing from the tokenizer is assigned the next available id after the vocabulary.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False


class ChatCodec:
    """Encode turns as training examples and decode them again, using a lossless byte-level BPE tokenizer.

    Encoding and decoding share one broadcast, so each worker reuses its tokenizer and cache for both.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        template: ChatTemplate = ChatTemplate(),
    ) -> None:
        self._assembler = per_worker(
            spark, _Assembler, read_tokenizer_file(tokenizer_path), *astuple(template)
        )
        self._trained_roles = template.trained_roles

    def format(
        self,
        turns: DataFrame,
        max_tokens: int = 32_768,
        turns_per_section: int = TURNS_PER_SECTION,
        read_back: bool = False,
    ) -> DataFrame:
        """Build examples with ``conv_id``, ``section``, ``part``, ``is_whole``, ``input_ids`` and ``loss_mask``.

        ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each row is one
        turn, and duplicates are kept. Rows are sorted by ``turn`` (nulls last), with role and text as tie-breakers;
        ``turn`` is only a sort key. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
        conversation. Empty input produces no examples.

        Most conversations fit in one example, flagged ``is_whole``. Longer ones are split without data loss: first
        into sections of about ``turns_per_section`` turns for parallel processing, then into parts of at most
        ``max_tokens``. Splits occur between exchanges, where an exchange is one or more prompt turns followed by the
        responses from trained roles. An exchange longer than ``max_tokens`` gets its own part. An exchange is only
        split if it fills an entire section.

        If ``read_back`` is set, return the result of ``decode`` instead, computed without moving the examples out of
        the worker.
        """
        get_assembler = self._assembler
        schema = _DECODED_SCHEMA if read_back else _EXAMPLE_SCHEMA

        def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for (*key, is_only_section), section_rows in groupby(
                iter_rows(batches), lambda row: row[:3]
            ):
                parts = get_assembler().assemble(
                    (row[3:] for row in section_rows), max_tokens
                )
                for part_index, (ids, mask, is_last) in enumerate(parts):
                    content = (
                        get_assembler().read(ids, mask) if read_back else (ids, mask)
                    )
                    yield *key, part_index, is_only_section and is_last and not part_index, *content

        cleaned_df = turns.select(
            col("conv_id").cast("long"),
            "turn",
            *(sanitize_text(name).alias(name) for name in _TURN_FIELDS),
        )
        sections_df = _assign_sections(
            cleaned_df, turns_per_section, self._trained_roles
        ).repartition("conv_id", "section")
        sorted_df = sections_df.sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), *_TURN_FIELDS
        )
        return sorted_df.select(
            "conv_id", "section", "is_only_section", *_TURN_FIELDS
        ).mapInArrow(
            lambda batches: rows_to_batches(
                build_examples(batches), schema, schema.names[len(_KEY_FIELDS)]
            ),
            from_arrow_schema(schema),
        )

    def decode(self, examples: DataFrame) -> DataFrame:
        """Decode examples using only their token ids and masks, to audit what a model would be trained on.

        Return each example's key, its ``formatted`` text including delimiters and escapes, its unescaped ``turns``,
        and the unescaped ``loss_text`` selected by the mask. The decoded turns exactly match those that were formatted.
        """
        get_assembler = self._assembler

        def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                keys = iter_rows([batch.drop_columns(["input_ids", "loss_mask"])])
                for key, ids, mask in zip(keys, batch["input_ids"], batch["loss_mask"]):
                    yield *key, *get_assembler().read(
                        ids.values.to_numpy(),
                        mask.values.to_numpy(zero_copy_only=False),
                    )

        return examples.select(*_EXAMPLE_SCHEMA.names).mapInArrow(
            lambda batches: rows_to_batches(
                decode_batches(batches), _DECODED_SCHEMA, "formatted"
            ),
            from_arrow_schema(_DECODED_SCHEMA),
        )


def _assign_sections(
    turns: DataFrame, block_size: int, trained_roles: tuple[str, ...]
) -> DataFrame:
    """Add ``section`` and ``is_only_section``, ranking only conversations with more than ``block_size`` turns.

    Their turns are bucketed into blocks of ``block_size``. Each block's section starts at its first new exchange;
    earlier turns in the block are assigned to the previous section.
    """
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > block_size)
        .select("conv_id")
    )
    single_section_cols = {"section": lit(0).cast("long"), "is_only_section": lit(True)}
    if long_conv_ids.isEmpty():
        return turns.withColumns(single_section_cols)

    sorted_df = bloom_semi_join(turns, long_conv_ids).orderBy(
        "conv_id", asc_nulls_last("turn"), *_TURN_FIELDS
    )
    ranked_df = number_rows(sorted_df, "rank").rows.withColumn("key", struct("conv_id"))
    conv_stats_df = ranked_df.groupBy("key").agg(
        F.min("rank").alias("first"), count("*").alias("turns")
    )
    block_index = floor((col("rank") - col("first")) / block_size)
    blocks_df = skew_join(ranked_df, conv_stats_df, ["key"], row_id="rank").withColumn(
        "block", block_index
    )

    block_window = Window.partitionBy("conv_id", "block")
    is_trained = col("role").isin(*trained_roles)
    blocks_df = blocks_df.withColumn(
        "opens", lag(is_trained).over(block_window.orderBy("rank")) & ~is_trained
    )
    first_exchange_rank = F.min(when(col("opens"), col("rank"))).over(block_window)
    in_prev_section = coalesce(
        col("rank") < first_exchange_rank, count("*").over(block_window) < block_size
    ) & (col("block") > 0)
    section_cols = {
        "section": col("block") - in_prev_section.cast("int"),
        "is_only_section": col("turns") <= block_size,
    }
    short_convs_df = bloom_anti_join(turns, long_conv_ids).withColumns(
        single_section_cols
    )
    return short_convs_df.union(
        blocks_df.withColumns(section_cols).select(*short_convs_df.columns)
    )


class _Assembler:
    def __init__(
        self,
        tokenizer_json: bytes,
        start: str,
        end: str,
        trained_roles: tuple,
        train_on_end: bool,
    ) -> None:
        self._steps = ByteLevelSteps(tokenizer_json.decode())
        tokenizer = self._steps.tokenizer
        tokenizer.add_special_tokens([start, end])
        token_bytes = self._steps.bytes_by_id()
        self._bytes_by_id = pa.array(
            map(token_bytes.get, range(max(token_bytes) + 1)), pa.large_binary()
        )
        self._cached_ids = lru_cache(_PRETOKEN_CACHE_SIZE)(self._ids)
        self._start = tokenizer.token_to_id(start)
        self._end = tokenizer.token_to_id(end)
        self._newline = self._encode("\n")
        self._trained_roles = trained_roles
        self._trained_segments = 2 if train_on_end else 1

        # Escape special tokens, including already escaped ones, with a backslash after the first character.
        special_tokens = [
            token.content
            for token in tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        self._escape_at = re.compile(
            "|".join(
                rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
                for token in special_tokens
            )
        )
        self._escape = re.compile(rf"(?:{self._escape_at.pattern})\\")
        self._control_tail = re.compile(
            "|".join(re.escape(token[1:]) for token in special_tokens)
        )

    def assemble(
        self, turns: Iterable[tuple[str, str]], max_tokens: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Pack exchanges into parts and yield ``(input_ids, loss_mask, is_last)`` for each part."""
        segments, is_trained, num_tokens = [], [], 0
        for exchange, exchange_is_trained in self._exchanges(turns):
            exchange_length = sum(map(len, exchange))
            if segments and num_tokens + exchange_length > max_tokens:
                yield *self._splice(segments, is_trained), False
                segments, is_trained, num_tokens = [], [], 0
            segments += exchange
            is_trained += exchange_is_trained
            num_tokens += exchange_length
        yield *self._splice(segments, is_trained), True

    def read(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[str, list[tuple[str, str]], str]:
        """Decode an example into its formatted text, its turns and the text selected by the loss mask."""
        _, offsets_buffer, data = self._bytes_by_id.take(ids).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)
        raw_bytes = data.to_pybytes()

        def decode_spans(starts: np.ndarray, ends: np.ndarray) -> Iterator[str]:
            spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
            return (
                raw_bytes[start:end].decode(errors="replace") for start, end in spans
            )

        bodies = decode_spans(
            np.flatnonzero(ids == self._start) + 1, np.flatnonzero(ids == self._end)
        )
        turns = [
            (unquote(role), self._unescaped(text))
            for role, _, text in (body.partition("\n") for body in bodies)
        ]
        mask_boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        loss_text = "".join(
            map(
                self._unescaped,
                decode_spans(mask_boundaries[::2], mask_boundaries[1::2]),
            )
        )
        return raw_bytes[: offsets[len(ids)]].decode(errors="replace"), turns, loss_text

    def _exchanges(
        self, turns: Iterable[tuple[str, str]]
    ) -> Iterator[tuple[list[list[int]], list[bool]]]:
        """Yield the encoded segments of each prompt-response exchange, with per-turn flags marking trained roles."""
        segments, is_trained = [], []
        for role, text in turns:
            if is_trained and is_trained[-1] and role not in self._trained_roles:
                yield segments, is_trained
                segments, is_trained = [], []
            text_ids = self._encode(
                self._escape_at.sub(r"\\", text)
                if self._control_tail.search(text)
                else text
            )
            segments += [
                [self._start],
                self._encode(quote(role)),
                self._newline,
                text_ids,
                [self._end],
                self._newline,
            ]
            is_trained.append(role in self._trained_roles)
        yield segments, is_trained

    def _splice(
        self, segments: list[list[int]], is_trained: list[bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets([len(segment) for segment in segments])
        trained_text_indices = (
            np.flatnonzero(is_trained) * _SEGMENTS_PER_TURN + _TEXT_SEGMENT
        )
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[trained_text_indices]] += 1
        mask_deltas[offsets[trained_text_indices + self._trained_segments]] -= 1
        return (
            np.fromiter(chain.from_iterable(segments), np.int32),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def _encode(self, text: str) -> list[int]:
        ids, encode_cached = [], self._cached_ids
        for pretoken in self._steps.pretokens(text):
            ids += (
                encode_cached(pretoken)
                if len(pretoken) <= _MAX_CACHED_LENGTH
                else self._ids(pretoken)
            )
        return ids

    def _ids(self, pretoken: str) -> tuple[int, ...]:
        return tuple([token.id for token in self._steps.tokens(pretoken)])

    def _unescaped(self, text: str) -> str:
        return self._escape.sub("", text) if self._control_tail.search(text) else text
