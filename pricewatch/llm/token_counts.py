"""Compute exact token counts for a byte-level BPE tokenizer without materializing token ids.

The tokenizer splits a text into pre-tokens and encodes each independently, so a text's token count is the sum over
its pre-tokens. The scan task looks these up in two tiers: a broadcast hash table of frequent pre-tokens, then a
bounded per-worker LRU cache that encodes on a miss. Pre-tokens are never shuffled.
"""

import re
from collections import Counter
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from pricewatch.llm.byte_level import ByteLevelSteps
from pricewatch.llm.common import per_worker, read_tokenizer_file, sanitize_text

_MISS_CACHE_SIZE = 1 << 18
_MAX_CACHED_LENGTH = 64
_MAX_SAMPLE_TEXT_LENGTH = 8192


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 1 << 17,
    sample_rows: int = 4096,
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each full text as encoded by the ``tokenizers`` library.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null or empty text has a
    count of 0. All rows and other columns are preserved, and empty input produces empty output.

    The broadcast table holds the ``table_size`` most frequent pre-tokens from at most ``sample_rows`` short texts
    sampled across the corpus. Its contents affect only which tier serves a lookup, never the counts.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path).decode()
    short_texts_df = docs.filter(
        octet_length("text") <= _MAX_SAMPLE_TEXT_LENGTH
    ).select(sanitize_text())
    sample_df = short_texts_df.sample(
        sample_rows / max(sample_rows, docs.count(), 1), seed=0
    )
    sample_texts = [text for (text,) in sample_df.limit(sample_rows).collect()]
    lookup_table = _TokenCounter(tokenizer_json, {}).frequent_lengths(
        sample_texts, table_size
    )
    get_counter = per_worker(
        docs.sparkSession, _TokenCounter, tokenizer_json, lookup_table
    )

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        count = get_counter().count
        return pa.array([count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", token_count(sanitize_text()))


class _TokenCounter(dict):
    """Mapping of pre-tokens to token counts. Misses fall back to an LRU cache through ``__missing__``."""

    def __init__(self, tokenizer_json: str, lookup_table: dict[str, int]) -> None:
        super().__init__(lookup_table)
        self._steps = ByteLevelSteps(tokenizer_json)
        special_tokens = sorted(self._steps.special_strings, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._cached_length = lru_cache(_MISS_CACHE_SIZE)(self._length)

    def __missing__(self, pretoken: str) -> int:
        return (
            self._cached_length(pretoken)
            if len(pretoken) <= _MAX_CACHED_LENGTH
            else self._length(pretoken)
        )

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        return (
            sum(
                sum(map(self.__getitem__, self._steps.pretokens(part)))
                for part in parts
            )
            + len(parts)
            - 1
        )

    def frequent_lengths(self, texts: list[str], table_size: int) -> dict[str, int]:
        frequencies = Counter(chain.from_iterable(map(self._steps.pretokens, texts)))
        return {
            key: self._length(key)
            for key, _ in frequencies.most_common(table_size)
            if len(key) <= _MAX_CACHED_LENGTH
        }

    def _length(self, pretoken: str) -> int:
        return len(self._steps.tokens(pretoken))
