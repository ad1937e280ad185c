"""Split documents into size-balanced shards using histogram sort (Kale and Krishnan, "A Comparison Based Parallel
Sorting Algorithm", 1993).

The sort key concatenates a hash of the text and a hash of the id, which mixes sources and keeps duplicate texts
adjacent. Each pass computes the exact cumulative bytes below a set of candidate keys, across all partitions.
A split point that is not yet within tolerance is refined between its two nearest candidates. The passes read
only keys and sizes; the documents are shuffled once, after all split points are known.
"""

import json
import math
from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    from_json,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from pricewatch.runtime.scratch import materialize, scratch_scope
from pricewatch.runtime.session import get_shuffle_partitions

ROW_OVERHEAD_BYTES = 8

_HASH_DIGITS = 16
_DIGITS_PER_PASS = 2
_RANGE_BYTES = 8 << 20


class _SplitCandidate(NamedTuple):
    """A candidate split key with the exact byte and row counts below it."""

    key: str
    bytes_below: int
    rows_below: int


class _KeyRange(NamedTuple):
    """The rows between two adjacent split candidates; ``last_key`` is their maximum key."""

    low: _SplitCandidate
    high: _SplitCandidate
    last_key: str


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """Add or replace ``size``, ``shard`` and ``slot`` (a contiguous, zero-based row index within the shard).

    ``size`` is the UTF-8 length of the text (0 for null) plus ``ROW_OVERHEAD_BYTES``. Each shard boundary deviates
    from its ideal position by at most ``tolerance`` times the shard size, or half the largest row. Duplicate texts
    share a shard unless that bound forces a split between them. Rows with the same id and text always share one.

    All rows and other columns are preserved, and the result is independent of partitioning. With fewer rows than
    shards, some shards are empty. Empty input produces empty output. A large shard is sorted by several tasks, up
    to the session's shuffle partition count.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    size = (
        zeroifnull(octet_length("text")) + lit(ROW_OVERHEAD_BYTES).cast("long")
    ).alias("size")
    key = concat(
        *(lpad(F.hex(xxhash64(name)), _HASH_DIGITS, "0") for name in ("text", "doc_id"))
    ).alias("key")

    with scratch_scope():
        keys_df = materialize(docs.select(key, size))
        total_bytes, max_row_bytes = keys_df.agg(
            zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
        ).first()
        num_tasks = min(
            get_shuffle_partitions(docs.sparkSession), total_bytes / _RANGE_BYTES
        )
        ranges_per_shard = max(1, math.ceil(num_tasks / shards))
        # Split points within a shard only balance task load, so they can be approximate.
        tolerances = [
            total_bytes
            / shards
            * (0.1 / ranges_per_shard if i % ranges_per_shard else tolerance)
            for i in range(1, shards * ranges_per_shard)
        ]
        targets = [
            total_bytes * i / (shards * ranges_per_shard)
            for i in range(1, shards * ranges_per_shard)
        ]
        bounds = [
            _SplitCandidate("", 0, 0),
            *(
                _find_split_points(keys_df, targets, tolerances, max_row_bytes / 2)
                if total_bytes
                else []
            ),
        ]

    keyed_df = docs.select(struct("*").alias("row"), key, size)
    keyed_df = keyed_df.withColumn(
        "range", _binary_search_floor([bound.key for bound in bounds], col("key"))
    )
    partitioned_df = keyed_df.repartitionById(len(bounds), col("range"))
    row_index = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    slot_offsets = [
        bound.rows_below - bounds[i - i % ranges_per_shard].rows_below
        for i, bound in enumerate(bounds)
    ]
    row = (
        col("row")
        .withField("size", col("size"))
        .withField("shard", (col("range") / ranges_per_shard).cast("int"))
    )
    slot = _array_literal(slot_offsets, "long")[col("range")] + row_index
    return partitioned_df.select(row.withField("slot", slot).alias("row")).select(
        "row.*"
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, tolerance: float = 0.001
) -> None:
    """Write the output of ``assign_shards`` as Parquet to ``<path>/shard=<n>``. The path must not exist yet."""
    sharded_df = assign_shards(docs, shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


def _find_split_points(
    keys_df: DataFrame,
    targets: list[float],
    tolerances: list[float],
    duplicate_tolerance: float,
) -> list[_SplitCandidate]:
    """Find a split point within tolerance of each target byte offset, or as close as row boundaries allow.

    A group of duplicate texts is split only if both ends are more than ``duplicate_tolerance`` bytes from the target.
    """
    origin = _SplitCandidate("", 0, 0)
    resolved, pending, prefix_len = {}, dict.fromkeys(range(len(targets)), origin), 0
    while pending:
        key_ranges = _histogram(
            keys_df, {low.key[:prefix_len]: low for low in pending.values()}, prefix_len
        )
        prefix_len += _DIGITS_PER_PASS
        bytes_below, to_refine = [
            key_range.low.bytes_below for key_range in key_ranges
        ], {}
        for index in pending:
            low, high, last_key = key_range = key_ranges[
                bisect_right(bytes_below, targets[index]) - 1
            ]
            deviation, nearest = min(
                (abs(candidate.bytes_below - targets[index]), candidate)
                for candidate in (low, high)
            )
            is_same_text = low.key[:_HASH_DIGITS] == last_key[:_HASH_DIGITS]
            if (
                deviation <= tolerances[index]
                or low.key == last_key
                or (is_same_text and deviation <= duplicate_tolerance)
            ):
                resolved[index] = nearest
            else:
                to_refine[index] = key_range
        if all(
            low.key[:_HASH_DIGITS] == last_key[:_HASH_DIGITS]
            for low, _, last_key in to_refine.values()
        ):
            prefix_len = max(prefix_len, _HASH_DIGITS)
        pending = {index: key_range.low for index, key_range in to_refine.items()}
    return sorted(resolved.values())


def _histogram(
    keys_df: DataFrame, lower_bounds: dict[str, _SplitCandidate], prefix_len: int
) -> list[_KeyRange]:
    """Bucket each pending key prefix by its next digits in one pass, and return the ranges in key order."""
    matching_df = keys_df.filter(substring("key", 1, prefix_len).isin(*lower_bounds))
    bucket = substring("key", 1, prefix_len + _DIGITS_PER_PASS)
    buckets_df = matching_df.groupBy(bucket).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    key_ranges = []
    running_totals = dict(lower_bounds)
    for _, min_key, max_key, size, num_rows in sorted(buckets_df.collect()):
        low = running_totals[min_key[:prefix_len]]._replace(key=min_key)
        high = running_totals[min_key[:prefix_len]] = _SplitCandidate(
            max_key + "0", low.bytes_below + size, low.rows_below + num_rows
        )
        key_ranges.append(_KeyRange(low, high, max_key))
    return key_ranges


def _array_literal(values: list, kind: str) -> Column:
    """Build an array literal from JSON to avoid a JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{kind}>")


def _binary_search_floor(bounds: list[str], key: Column) -> Column:
    """Binary search the sorted ``bounds`` for the index of the last value less than or equal to ``key``."""
    bounds_array = _array_literal(bounds, "string")
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step) <= key, index + step).otherwise(
            index
        )

    return aggregate(lit(steps), lit(0), advance)
