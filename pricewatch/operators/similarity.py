"""Exact Jaccard similarity self-join on word sets, using prefix filtering to prune candidate pairs.

Words are sorted by ascending document frequency. The threshold bounds how many words of a set can be
missing from a similar set, so their first ``k`` shared words lie within the first ``k + max_unmatched``
words of each. Every combination of ``k`` words from that prefix is a signature, and similar sets must share
at least one. This is prefix filtering (Chaudhuri et al., 2006) with extended prefixes (Wang et al., 2012).
With ``k`` as large as the signature budget allows, the sets in a bucket share several rare words, so
buckets stay small even when the catalog grows and the vocabulary does not.
"""

from collections.abc import Callable
from fractions import Fraction
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import materialize
from pricewatch.runtime.sizes import with_join_hint, repartition_small_input

_MAX_SIGNATURES_PER_SET = 36
_MAX_PLANNED_SET_SIZE = 100


def find_similar_sets(
    sets_df: DataFrame,
    threshold: Fraction,
    block: Callable[[Column], Column] = lambda _: lit(0),
) -> DataFrame:
    """Return all pairs of rows (``id``, ``words``) with a Jaccard similarity of at least ``threshold``.

    The result has columns ``id_a``, ``id_b``, ``words_a``, ``words_b`` and ``similarity``, with
    ``id_a < id_b`` and words sorted by ascending document frequency. ``block`` optionally maps a
    sorted word array to a blocking key that must match for both sets of a pair.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    sorted_df = materialize(
        _sort_words_by_frequency(sets_df).withColumn(
            "block", xxhash64(block(col("words")))
        )
    )
    candidates_df = _generate_candidate_pairs(
        repartition_small_input(sorted_df), threshold
    )
    # Precompute the block because it is a join key. A sort would re-evaluate an expression on every comparison.
    words_df = with_join_hint(sorted_df.select("id", "words")).withColumn(
        "block", block(col("words"))
    )
    for side in "ab":
        candidates_df = candidates_df.join(
            words_df.toDF(f"id_{side}", f"words_{side}", f"block_{side}"), f"id_{side}"
        )
    overlap = F.size(array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - overlap
    is_similar = overlap * threshold.denominator >= union_size * threshold.numerator
    return candidates_df.filter(is_similar & (col("block_a") == col("block_b"))).select(
        "id_a", "id_b", "words_a", "words_b", (overlap / union_size).alias("similarity")
    )


def _sort_words_by_frequency(sets_df: DataFrame) -> DataFrame:
    words_df = sets_df.select("id", explode("words").alias("word"))
    frequencies_df = words_df.groupBy("word").agg(count("*").alias("holders"))
    joined_df = skew_join(words_df, frequencies_df, ["word"], row_id="id")
    sorted_words = sort_array(collect_list(struct("holders", "word")))
    return joined_df.groupBy("id").agg(sorted_words["word"].alias("words"))


def _generate_candidate_pairs(sorted_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share a signature. The size of the larger set determines the signature length."""
    lengths = _signature_lengths(threshold)

    def get_length(size: Column) -> Column:
        return coalesce(try_element_at(lit(lengths), size), lit(1))

    def scale_size(size: Column, factor: Fraction) -> Column:
        return floor(size.cast("long") * factor.numerator / factor.denominator).cast(
            "int"
        )

    size = F.size("words")
    larger_sets_df = sorted_df.select(
        "id",
        size.alias("size"),
        _explode_signatures(get_length(size), scale_size(size, 1 - threshold)),
    )
    # The smaller set allows fewer unmatched words, but needs signatures of every length a larger match may use.
    candidate_lengths = array_distinct(
        transform(sequence(size, scale_size(size, 1 / threshold)), get_length)
    )
    smaller_sets_df = sorted_df.withColumn("length", explode(candidate_lengths)).select(
        col("id").alias("partner"),
        size.alias("partner_size"),
        _explode_signatures(
            col("length"), scale_size(size, (1 - threshold) / (1 + threshold))
        ),
    )
    is_smaller = struct("partner_size", "partner") < struct("size", "id")
    in_size_range = (
        col("partner_size") * threshold.denominator >= col("size") * threshold.numerator
    )
    pairs_df = skew_join(
        larger_sets_df, smaller_sets_df, ["signature"], row_id="id"
    ).filter(is_smaller & in_size_range)
    return pairs_df.select(
        least("id", "partner").alias("id_a"), greatest("id", "partner").alias("id_b")
    ).distinct()


def _signature_lengths(threshold: Fraction) -> list[int]:
    """Return the signature length for each set size from 1 to ``_MAX_PLANNED_SET_SIZE``.

    Each length is the longest within the signature budget, but at least two words if the required overlap
    allows. Larger sets fall back to one word, which keeps their signature count linear in the set size.
    """

    def get_max_length(size: int) -> int:
        min_overlap = ceil(size * threshold)
        lengths = [
            k
            for k in range(1, min_overlap + 1)
            if comb(size - min_overlap + k, k) <= _MAX_SIGNATURES_PER_SET
        ]
        return max([*lengths, min(2, min_overlap)])

    return [get_max_length(size) for size in range(1, _MAX_PLANNED_SET_SIZE + 1)]


def _explode_signatures(length: Column, max_unmatched: Column) -> Column:
    """Emit one signature row per combination of ``length`` words from the first ``length + max_unmatched``.

    Each signature is a hash of the blocking key followed by the selected words, in order.
    """

    def build_state(signature: Column, next_index: Column) -> Column:
        return struct(signature.alias("signature"), next_index.alias("following"))

    def add_word(states: Column, num_selected: Column) -> Column:
        def expand_state(state: Column) -> Column:
            indices = sequence(state["following"], num_selected + max_unmatched)
            return transform(
                indices,
                lambda i: build_state(
                    xxhash64(state["signature"], get("words", i)), i + 1
                ),
            )

        return flatten(transform(states, expand_state))

    initial_states = array(build_state(col("block"), lit(0)))
    states = aggregate(sequence(lit(0), length - 1), initial_states, add_word)
    return explode(states["signature"]).alias("signature")
