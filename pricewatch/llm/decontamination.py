"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Texts are tokenized into two views: a case-folded literal view, and a template view in which each number, name or
unit becomes one typed placeholder (slot), however many words it spans. The words and placeholders of a view are its
terms. Sliding windows of terms (n-grams) are hashed and joined with the benchmark's, and aligned matches form a
passage. A template passage counts only if its slots are consistent: each of the item's values must have the same
replacement throughout, as in a question that was reused with new values.

Items that are identical in a view form an equivalence class. A word's weight is inversely proportional to the number
of classes that share a window containing it, and placeholders have zero weight. Neither an instruction prefix common
to all items nor a table of numbers therefore counts as a leak. Candidate document-class pairs are generated only from
a class's anchor windows, at least one of which any leak must match; its other windows are then looked up by position.

A fixed-size Bloom filter of the benchmark's windows discards nearly all non-matching windows during the scan.
An exact join then removes the false positives, so the benchmark may be of any size and no text is shuffled.
"""

import logging
import math
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    bit_xor,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    lag,
    least,
    lit,
    reverse,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pricewatch.llm.arrays import (
    slice_by_bytes,
    hash_values,
    list_array,
    lengths_to_offsets,
    window_hashes,
)
from pricewatch.llm.common import lean_scope, sanitize_text
from pricewatch.operators.bloom import bloom_anti_join, bloom_semi_join
from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Tokens treated as units when adjacent to a number: currency, percentage, length, mass, volume, time and others.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros pound pounds yen real reais % percent
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs
    ml l liter liters litre litres gallon gallons cup cups
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    ° degree degrees kb mb gb tb watt watts kw kwh volt volts joule joules calorie calories
""".split()

# Chinese and Japanese are written without spaces, so each of their characters is a token.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
# These delimiters are dropped from the tokens, but a multi-word name or number cannot span them.
_SENTENCE_BREAKS = ".:?!\n"
_BREAKS = f",;{_SENTENCE_BREAKS}"
_TOKEN = re.compile(
    rf"[^\W\d_{_CJK_RANGES}]+|\d+(?:[.,]\d+)*|[$€£¥%°{_CJK_RANGES}{_BREAKS}]"
)
# Tokens never contain spaces, so long texts can be chunked at spaces to avoid building one huge list of strings.
_TEXT_CHUNK = re.compile(r"(?s).{1,262144}[^ ]*")

_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
_BLOOM_FILTER_WORDS = 1 << 20
_FULL_WEIGHT = 1 << 30
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_WINDOW_SCHEMA = """source long, text_hash long, is_template boolean, window long, place long, width long, terms long,
    first_token long, end_token long, slots array<long>, slot_mask long"""


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for classifying a passage as a leak.

    Matching windows of ``window`` terms must cover ``enough_tokens`` terms of an item, or the fraction ``enough_share``.
    The same thresholds apply to the total word weight, with ``enough_tokens`` halved for templates. Items shorter than
    a window must match in full. Items under ``shortest_item`` tokens could occur by chance, so they must appear
    verbatim as a standalone sentence or line. ``consistency`` is the minimum ratio of the item's slot values to their
    distinct replacements. Windows are aligned if insertions and deletions shift them by at most ``drift`` terms.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.6
    shortest_item: int = 5
    consistency: float = 0.8
    drift: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.window < 64 and 0 < self.enough_share <= 1):
            raise ValueError(
                "A window has 1 to 63 terms, and the share must be above 0 and at most 1"
            )


class _Tokens(NamedTuple):
    """A tokenized batch: case-folded token hashes, token types, term and sentence start flags, and text offsets."""

    hashes: np.ndarray
    types: np.ndarray
    opens_term: np.ndarray
    opens_sentence: np.ndarray
    starts: np.ndarray


class _TermView(NamedTuple):
    """Tokens as ``terms`` with their original ``values``. ``firsts`` holds each term's token offset, then the end."""

    is_template: bool
    terms: np.ndarray
    values: np.ndarray
    is_slot: np.ndarray
    firsts: np.ndarray


def find_leaked_passages(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document passage that leaks items from ``benchmark`` (``item_id``, ``text``).

    Each row has the document's ``doc_id`` and ``text_hash``, the lowest ``item_id`` in a class of ``n_items``, the
    ``first_token`` and ``end_token`` offsets in the document, the item's ``coverage``, and whether the passage is
    ``verbatim``. Texts are never truncated. Null and empty texts match nothing, and the number of items without tokens
    is logged as a warning. Duplicate rows count once, null ids are treated like any other id, and extra columns are
    ignored. The result is empty if either input is empty.
    """
    with lean_scope(docs.sparkSession) as persist_result:
        item_windows = materialize(
            _add_term_weights(_class_windows(benchmark, matching), matching)
        )
        widths, all_anchors = item_windows.agg(
            collect_set("width"), bool_and("is_anchor")
        ).first()
        doc_windows = _extract_windows(
            docs, "doc_id", widths, _build_bloom_filter(item_windows), matching
        ).withColumnRenamed("source", "doc_id")
        doc_windows = materialize(
            doc_windows.select(
                *_DOCUMENT_KEY, "window", "place", "first_token", "end_token", "slots"
            ).distinct()
        )
        matches = skew_join(
            doc_windows, item_windows.filter("is_anchor"), ["window"], row_id="doc_id"
        )
        if not all_anchors:
            matches = materialize(matches)
            matches = matches.unionByName(
                _find_supporting_matches(
                    matches, doc_windows, item_windows.filter("NOT is_anchor")
                )
            )
        return persist_result(_drop_nested_passages(_passages(matches, matching)))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a summary of leaked passages for every row of ``docs``.

    The summary has their ``item_ids``, the maximum ``coverage`` (0 if none), and whether any is ``reparameterised``.
    """
    passages_by_doc = find_leaked_passages(docs, benchmark, matching).groupBy(
        "doc_id", "text_hash"
    )
    summary = passages_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or(~col("verbatim")).alias("reparameterised"),
    )
    return _join_leaks(
        _with_text_hash(docs.select("doc_id", "text")), summary, "left"
    ).select(
        "row.doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        zeroifnull("coverage").alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows without a leaked passage, preserving duplicates and all columns.

    A Bloom filter limits the join to the few rows that may be contaminated.
    """
    hashed_docs = _with_text_hash(docs)
    leaks = find_leaked_passages(docs, benchmark, matching)
    leak_hashes = leaks.select(col("text_hash").alias("row_hash"))
    return (
        bloom_anti_join(hashed_docs, leak_hashes)
        .union(
            _join_leaks(bloom_semi_join(hashed_docs, leak_hashes), leaks, "left_anti")
        )
        .select("row.*")
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"), xxhash64("text").alias("row_hash"))


def _join_leaks(hashed_docs: DataFrame, leaks: DataFrame, how: str) -> DataFrame:
    join_condition = col("row.doc_id").eqNullSafe(col("doc_id")) & (
        col("row_hash") == col("text_hash")
    )
    return hashed_docs.join(leaks, join_condition, how)


def _class_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the windows of each class's lowest-id item, with the class key ``form`` and class size ``n_items``."""
    widths = range(1, matching.window + 1)
    windows = _extract_windows(
        benchmark,
        "item_id",
        widths,
        lambda hashes: np.ones(len(hashes), bool),
        matching,
    )
    windows = materialize(
        windows.filter(col("width") == least("terms", lit(matching.window))).distinct()
    )
    text_hashes = benchmark.select(xxhash64("text").alias("text_hash"))
    if unsearchable_count := text_hashes.join(
        windows, "text_hash", "left_anti"
    ).count():
        log.warning(
            "%d benchmark items have no word or number, and cannot be searched for",
            unsearchable_count,
        )

    item_key = struct("source", "text_hash", "is_template").alias("item")
    fingerprints = windows.groupBy(item_key).agg(
        bit_xor(xxhash64("window", "place")).alias("form")
    )
    classes = fingerprints.groupBy("form").agg(
        F.min("item").alias("item"), count("*").alias("n_items")
    )
    column_renames = {"source": "item_id", "place": "item_place", "slots": "item_slots"}
    representative_windows = (
        windows.select("*", item_key)
        .join(classes, "item")
        .withColumnsRenamed(column_renames)
    )
    return materialize(
        representative_windows.drop("item", "text_hash", "first_token", "end_token")
    )


def _add_term_weights(windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Add each window's term ``weights``, its class's weight threshold ``needed``, and an ``is_anchor`` flag."""

    def compute_weights(group: pa.Table) -> pa.Table:
        positions, window_freqs, slot_masks = (
            group[name].to_numpy()[:, None]
            for name in ("item_place", "holders", "slot_mask")
        )
        width, num_terms, is_template = (
            group[name][0].as_py() for name in ("width", "terms", "is_template")
        )
        spans = positions + np.arange(width)
        is_word = slot_masks >> np.arange(width) & 1 == 0
        class_freqs, weights = np.zeros((2, num_terms), np.int64)
        np.maximum.at(class_freqs, spans, window_freqs)
        weights[spans] = is_word * np.maximum(1, _FULL_WEIGHT // class_freqs[spans])
        absolute_threshold = (
            matching.enough_tokens * _FULL_WEIGHT // (2 if is_template else 1)
        )
        required_weight = min(
            absolute_threshold, math.ceil(matching.enough_share * weights.sum())
        )

        # Words shared by more classes than this cutoff cannot reach the required weight, even when combined.
        by_freq_desc = np.argsort(-class_freqs)
        max_anchor_freq = class_freqs[
            by_freq_desc[
                np.searchsorted(np.cumsum(weights[by_freq_desc]), required_weight)
            ]
        ]
        group = group.append_column(
            "weights", list_array(weights[spans].ravel(), [width] * len(group))
        )
        group = group.append_column("needed", pa.repeat(required_weight, len(group)))
        return group.append_column(
            "is_anchor",
            pa.array((is_word & (window_freqs <= max_anchor_freq)).any(axis=1)),
        )

    shared_windows = (
        windows.groupBy("window")
        .agg(count_distinct("form").alias("holders"))
        .filter("holders > 1")
    )
    windows_with_freq = skew_join(
        windows, shared_windows, ["window"], "left", row_id="form"
    ).fillna({"holders": 1})
    extra_schema = "holders long, weights array<long>, needed long, is_anchor boolean"
    by_class = windows_with_freq.select(*windows.columns, "holders").groupBy("form")
    return by_class.applyInArrow(
        compute_weights, f"{windows.schema.toDDL()}, {extra_schema}"
    )


def _find_supporting_matches(
    anchor_matches: DataFrame, doc_windows: DataFrame, non_anchor_windows: DataFrame
) -> DataFrame:
    """Match a class's non-anchor windows at the exact document positions implied by its anchor matches."""
    doc_key = struct(*_DOCUMENT_KEY).alias("document")
    alignments = anchor_matches.select(
        doc_key, "form", (col("place") - col("item_place")).alias("shift")
    ).distinct()
    expected = skew_join(alignments, non_anchor_windows, ["form"], row_id="document")
    expected = expected.withColumn("place", col("item_place") + col("shift")).drop(
        "shift"
    )
    return (
        doc_windows.select("*", doc_key)
        .join(expected, ["document", "window", "place"])
        .drop("document")
    )


def _passages(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    """Group matching windows into passages and keep those that meet the leak thresholds."""
    pair_key = [*_DOCUMENT_KEY, "form"]
    shift = col("place") - col("item_place")
    by_shift = Window.partitionBy(*pair_key).orderBy("shift")
    is_passage_start = col("shift") - lag("shift").over(by_shift) > matching.drift
    numbered = matches.withColumn("shift", shift).withColumn("opens", is_passage_start)
    numbered = numbered.withColumn("passage", count_if("opens").over(by_shift))

    def count_distinct_elements(array_col: Column) -> Column:
        return size(array_distinct(flatten(collect_set(array_col))))

    # Windows overlap, so in item order count only the terms that extend past the previous window.
    prev_position = lag("item_place").over(
        Window.partitionBy(*pair_key, "passage").orderBy("item_place")
    )
    numbered = numbered.withColumn(
        "added", least("width", col("item_place") - prev_position).cast("int")
    )
    added_weights = F.slice(reverse("weights"), 1, "added")
    passages = numbered.groupBy(
        *pair_key, "passage", "item_id", "n_items", "is_template", "terms", "needed"
    ).agg(
        F.min("first_token").alias("first_token"),
        F.max("end_token").alias("end_token"),
        F.sum("added").alias("covered"),
        F.sum(
            aggregate(
                added_weights, lit(0).cast("long"), lambda total, weight: total + weight
            )
        ).alias("weight"),
        count_distinct_elements(col("item_slots")).alias("values"),
        count_distinct_elements(
            zip_with(
                "item_slots",
                "slots",
                lambda item_value, doc_value: xxhash64(item_value, doc_value),
            )
        ).alias("bindings"),
    )
    meets_coverage = col("covered") >= least(
        lit(matching.enough_tokens), ceil(col("terms") * matching.enough_share)
    )
    is_consistent = col("values") >= col("bindings") * matching.consistency
    return passages.filter(
        meets_coverage & (col("weight") >= col("needed")) & is_consistent
    ).select(
        *_DOCUMENT_KEY,
        "item_id",
        "n_items",
        "first_token",
        "end_token",
        (col("covered") / col("terms")).alias("coverage"),
        (~col("is_template")).alias("verbatim"),
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages nested in another for the same item, and template passages nested in any verbatim passage.

    This is needed because both views can match the same leak.
    """
    end_token = col("end_token")
    verbatim = col("verbatim")

    def is_contained(preceding_end: Column, *partition_cols: str) -> Column:
        outer_first = Window.partitionBy(*partition_cols).orderBy(
            "first_token", end_token.desc(), verbatim.desc(), "coverage"
        )
        return (
            zeroifnull(
                F.max(preceding_end).over(
                    outer_first.rowsBetween(Window.unboundedPreceding, -1)
                )
            )
            >= end_token
        )

    is_redundant_template = ~verbatim & is_contained(
        when(verbatim, end_token), *_DOCUMENT_KEY
    )
    flagged = passages.withColumn(
        "is_inner",
        is_redundant_template | is_contained(end_token, *_DOCUMENT_KEY, "item_id"),
    )
    return flagged.filter("NOT is_inner").drop("is_inner")


def _build_bloom_filter(windows: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast an 8 MB Bloom filter and return its membership test. Each ``window`` hash sets two bits in one word."""
    word_index = shiftrightunsigned("window", 12) % _BLOOM_FILTER_WORDS
    bit_mask = expr(
        "shiftleft(1L, int(window & 63)) | shiftleft(1L, int(shiftright(window, 6) & 63))"
    )
    nonzero_words = (
        windows.groupBy(word_index.alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = windows.sparkSession.sparkContext.broadcast(
        bitset.view(np.uint64)
    )

    def may_contain(hashes: np.ndarray) -> np.ndarray:
        words = broadcast_bitset.value[(hashes >> 12) & (_BLOOM_FILTER_WORDS - 1)]
        return ((words >> (hashes & 63)) & (words >> (hashes >> 6 & 63)) & 1).astype(
            bool
        )

    return may_contain


def _normalize_and_tokenize(texts: pa.Array) -> _Tokens:
    """Tokenize a batch of texts after NFKC normalization of ligatures, full-width forms and combining accents."""
    token_arrays = []
    buffer = []
    token_counts = [0] * len(texts)
    for text_index, text in enumerate(texts.to_pylist()):
        for chunk in _TEXT_CHUNK.finditer(text):
            chunk_tokens = _TOKEN.findall(unicodedata.normalize("NFKC", chunk[0]))
            buffer += chunk_tokens
            token_counts[text_index] += len(chunk_tokens)
            if len(buffer) > 1 << 16:
                token_arrays = [*token_arrays, pa.array(buffer, pa.large_string())]
                buffer = []
    tokens = pa.concat_arrays(
        [*token_arrays, pa.array(buffer, pa.large_string())]
    ).dictionary_encode()
    vocab = tokens.dictionary.to_numpy(zero_copy_only=False)
    token_ids = tokens.indices.to_numpy()
    vocab_hashes = hash_values(map(str.encode, map(str.casefold, vocab)))

    def build_vocab_mask(words: Sequence[str]) -> np.ndarray:
        return np.isin(vocab_hashes, hash_values(map(str.encode, words)))

    is_break = build_vocab_mask(_BREAKS)[token_ids]
    is_sentence_end = build_vocab_mask(_SENTENCE_BREAKS)[token_ids]
    token_offsets = lengths_to_offsets(~is_break)
    token_ids = token_ids[~is_break]
    text_offsets = token_offsets[lengths_to_offsets(token_counts)]

    is_numeral = pc.utf8_is_decimal(
        pc.utf8_slice_codeunits(tokens.dictionary, 0, 1)
    ).to_numpy(zero_copy_only=False)
    is_number = (is_numeral | build_vocab_mask(NUMBER_WORDS))[token_ids]
    same_text = np.ones(len(token_ids) + 1, bool)
    same_text[text_offsets] = False
    adjacent_to_number = (np.roll(is_number, 1) & same_text[:-1]) | (
        np.roll(is_number, -1) & same_text[1:]
    )
    types = np.where(
        np.fromiter(map(str.istitle, vocab), bool), _NAME, _LITERAL
    ).astype(np.uint8)[token_ids]
    types[build_vocab_mask(UNITS)[token_ids] & adjacent_to_number] = _UNIT
    types[is_number] = _NUMBER

    after_break = ~same_text
    is_sentence_start = ~same_text
    after_break[token_offsets[:-1][is_break]] = is_sentence_start[
        token_offsets[:-1][is_sentence_end]
    ] = True
    is_term_start = (
        after_break[:-1] | (types == _LITERAL) | (types != np.roll(types, 1))
    )
    return _Tokens(
        vocab_hashes[token_ids], types, is_term_start, is_sentence_start, text_offsets
    )


def _build_views(tokens: _Tokens) -> tuple[_TermView, _TermView]:
    """Return the literal view, in which every token is a term, and the template view."""
    num_tokens = len(tokens.hashes)
    term_starts = np.flatnonzero(tokens.opens_term)
    types = tokens.types[term_starts]
    values = np.add.reduceat(tokens.hashes, term_starts)
    is_slot = types != _LITERAL
    return (
        _TermView(
            False,
            tokens.hashes,
            tokens.hashes,
            np.zeros(num_tokens, bool),
            np.arange(num_tokens + 1),
        ),
        _TermView(
            True,
            np.where(is_slot, types, values),
            values,
            is_slot,
            np.append(term_starts, num_tokens),
        ),
    )


def _extract_windows(
    df: DataFrame,
    id_column: str,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray],
    matching: MatchConfig,
) -> DataFrame:
    """Extract the windows that pass ``hash_filter`` from both views of each text.

    ``slots`` holds the hashes of the values replaced by placeholders, and ``slot_mask`` marks their positions.
    """

    def extract_batch_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = _normalize_and_tokenize(batch["text"])
        for width, view in product(widths, _build_views(tokens)):
            hashes = window_hashes(view.terms, width) + np.uint64(view.is_template)
            positions = np.flatnonzero(hash_filter(hashes))
            text_offsets = np.searchsorted(view.firsts, tokens.starts)
            text_indices = np.searchsorted(text_offsets, positions, "right") - 1
            is_valid = positions + width <= text_offsets[text_indices + 1]
            if width < min(matching.shortest_item, matching.window):
                is_standalone = (
                    tokens.opens_sentence[view.firsts[positions]]
                    & tokens.opens_sentence[view.firsts[positions + width]]
                )
                is_valid &= is_standalone & (not view.is_template)
            positions = positions[is_valid]
            text_indices = text_indices[is_valid]
            spans = positions[:, None] + np.arange(width)
            is_slot = view.is_slot[spans]
            yield pa.record_batch(
                {
                    "source": batch["source"].take(text_indices),
                    "text_hash": batch["text_hash"].take(text_indices),
                    "is_template": np.full(len(positions), view.is_template),
                    "window": hashes[positions].view(np.int64),
                    "place": positions - text_offsets[text_indices],
                    "width": np.full(len(positions), width),
                    "terms": np.diff(text_offsets)[text_indices],
                    "first_token": view.firsts[positions] - tokens.starts[text_indices],
                    "end_token": view.firsts[positions + width]
                    - tokens.starts[text_indices],
                    "slots": list_array(
                        view.values[spans[is_slot]].view(np.int64), is_slot.sum(axis=1)
                    ),
                    "slot_mask": is_slot @ (1 << np.arange(width)),
                }
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield from extract_batch_windows(batch[row_slice])

    texts = df.select(col(id_column).cast("long"), xxhash64("text"), sanitize_text())
    return texts.toDF("source", "text_hash", "text").mapInArrow(
        scan_partition, _WINDOW_SCHEMA
    )
