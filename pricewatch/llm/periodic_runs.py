"""Detect and collapse periodic runs of repeated words, which are typical of spam and looping model output.

Every run has a Lyndon root that is the longest Lyndon word starting at its position, under one of two opposite
orderings of the words (Bannai et al., "The 'Runs' Theorem", 2017). That leaves two candidates per word. Each is
extended to the right using the suffix tree of the words, and to the left using the suffix tree of the reversed words.

Suffix trees are built only for passages that can contain a run: every word of a run lies in a word window that occurs
at least twice in its document. This prefilter misses no runs and keeps the trees small even for very long texts. Each
document is processed in the task that scans it, so there is no shuffle.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from pricewatch.llm.arrays import (
    slice_by_bytes,
    filter_words,
    list_array,
    lengths_to_offsets,
    split_words,
    window_hashes,
)
from pricewatch.llm.common import sanitize_text
from pricewatch.llm.suffix_tree import SuffixTree

_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_REPETITION = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN), "collapsed": pa.string()}
)


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run must span at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2 or self.min_words < 2:
            raise ValueError("A run has at least two words and two periods")

    @property
    def repeated_words(self) -> int:
        """The minimum number of words after the first period of any qualifying run."""
        return self.min_words - self.min_words // self.min_repeats


def find_periodic_runs(
    docs: DataFrame, rule: RunRule = RunRule(), keep_layout: bool = False
) -> DataFrame:
    """Add or replace ``repetition``, a struct of each text's ``n_words``, ``runs`` and ``collapsed`` form.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a word sequence whose smallest
    ``period`` cannot be extended in either direction. Runs may overlap or nest. They are listed with their ``start``
    and ``length``, sorted by start and then period. ``collapsed`` drops every word after the first period of a run and
    joins the rest with single spaces. With ``keep_layout``, the whitespace before each remaining word and at the end
    of the text is kept instead, which preserves paragraphs and indentation.

    Null text is treated as empty: it has no runs and collapses to ''. Texts are never truncated; memory use is about
    250 bytes per word of the longest repeated passage. All rows are preserved, including duplicates and rows with a
    null id. Empty input produces empty output.
    """

    @arrow_udf(from_arrow_type(_REPETITION))
    def repetition(texts: pa.Array) -> pa.Array:
        chunks = [
            _analyze_repetition(texts[row_slice], rule, keep_layout)
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.chunked_array(chunks, _REPETITION).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that reads a field.
    return docs.withColumn(
        "repetition", repetition.asNondeterministic()(sanitize_text())
    )


def collapse_periodic_runs(
    docs: DataFrame, rule: RunRule = RunRule(), keep_layout: bool = False
) -> DataFrame:
    """Replace each text that contains a run with its ``collapsed`` form, preserving all rows and columns.

    Null texts and texts without runs are left unchanged, including their line breaks.
    """
    runs_df = find_periodic_runs(
        docs.select(struct("*").alias("row"), "text"), rule, keep_layout
    )
    text = when(F.size("repetition.runs") > 0, col("repetition.collapsed")).otherwise(
        col("text")
    )
    return runs_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def compute_runs(words: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return a (start, length, period) row for each run in integer-encoded ``words``, sorted by start, then period."""
    symbols = np.unique(words, return_inverse=True)[1] + 1
    forward_tree = SuffixTree(symbols)
    root_starts, root_ends = _lyndon_roots(forward_tree.ranks)
    stops = root_ends + forward_tree.common_extensions(root_starts, root_ends)
    del forward_tree
    starts = root_starts - SuffixTree(symbols[::-1]).common_extensions(
        len(words) - root_starts, len(words) - root_ends
    )

    lengths = stops - starts
    periods = root_ends - root_starts
    is_valid = (lengths >= rule.min_words) & (lengths // rule.min_repeats >= periods)
    _, unique_indices = np.unique(
        starts[is_valid].astype(np.int64) * len(words) + periods[is_valid],
        return_index=True,
    )
    return np.column_stack([starts, lengths, periods])[is_valid][unique_indices]


def _lyndon_roots(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the longest Lyndon word at each position, under both orderings.

    Each such word ends where the next smaller suffix starts. The opposite ordering reverses the suffix ranks.
    """
    starts, ends = array("i"), array("i")
    for order in (ranks.data, (-ranks).data):
        stack = array("i")
        for pos, rank in enumerate(order):
            while stack and order[stack[-1]] > rank:
                starts.append(stack.pop())
                ends.append(pos)
            stack.append(pos)
    return np.asarray(starts), np.asarray(ends)


def _analyze_repetition(
    texts: pa.Array, rule: RunRule, keep_layout: bool
) -> pa.StructArray:
    words, word_counts = split_words(texts)
    offsets = lengths_to_offsets(word_counts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    passages = _find_repeated_passages(word_ids, offsets, rule)
    passage_runs = [
        compute_runs(word_ids[start:stop], rule) + [start, 0, 0]
        for start, stop in passages
    ]
    starts, lengths, periods = np.concatenate(
        [np.empty((0, 3), np.int64), *passage_runs]
    ).T

    is_kept = ~_coverage_mask(starts + periods, starts + lengths, len(words))
    if keep_layout:
        collapsed = filter_words(texts, is_kept)
    else:
        collapsed = pc.binary_join(
            list_array(
                words.filter(is_kept), np.diff(lengths_to_offsets(is_kept)[offsets])
            ),
            b" ",
        )
    runs_per_text = np.diff(np.searchsorted(starts, offsets))
    runs = pa.StructArray.from_arrays(
        [starts - np.repeat(offsets[:-1], runs_per_text), lengths, periods], type=_RUN
    )
    fields = [
        pa.array(word_counts),
        list_array(runs, runs_per_text),
        collapsed.view(pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, type=_REPETITION)


def _find_repeated_passages(
    word_ids: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int]]:
    """Return the maximal word ranges covered by windows that repeat within their text. Every run lies inside one.

    Windows are compared by hash. A collision can only lengthen a passage, which does not affect the detected runs.
    """
    text_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    hashes = window_hashes(
        text_indices << 32 | word_ids.astype(np.uint64), rule.repeated_words
    )
    hash_order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[hash_order]) == 0)
    repeat_starts = np.concatenate(
        [hash_order[duplicate_indices], hash_order[duplicate_indices + 1]]
    )
    is_covered = _coverage_mask(
        repeat_starts, repeat_starts + rule.repeated_words, len(word_ids)
    )
    bounds = np.union1d(offsets, np.flatnonzero(is_covered[1:] != is_covered[:-1]) + 1)
    return (
        (start, stop)
        for start, stop in pairwise(bounds)
        if stop - start >= rule.min_words and is_covered[start]
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions inside any [start, stop) range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        > 0
    )
