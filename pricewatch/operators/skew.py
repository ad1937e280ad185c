"""Skew-resistant joins and ordered windows, for data where one key holds a large share of the rows.

Price data is naturally skewed: one product is polled all day, and two sellers make most offers.
Hot keys are detected from a fixed-size sample. The sample affects only how rows are partitioned,
never the result, and partitioning is based on row values, so task retries are deterministic.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from pricewatch.runtime.session import get_shuffle_partitions
from pricewatch.runtime.sizes import (
    fits_broadcast,
    fits_broadcast_by_estimate,
    materialize_if_computed,
    estimate_source_bytes,
    is_auto_broadcastable,
)

HOT = "_hot"
SLICE = "_slice"

_KEY_HASH = "_key_hash"
_SALT = "_salt"
_WEIGHT = "_weight"

# A key is hot once it exceeds a quarter of the average number of rows per task.
_SPLITS_PER_TASK = 4
_SAMPLE_ROWS_PER_TASK_SPLIT = 24
_MAX_SAMPLE_ROWS = 200_000
_TASKS_PER_BUCKET = 64

# Salts and slices are hash partitioned, so each must be much smaller than a partition to balance the load.
_SAMPLE_ROWS_PER_SPLIT = 4
_MAX_SLICES = 8192
# Each salt replicates its key's lookup rows, which is not worth the cost for only a few rows.
_ROWS_PER_SALT = 512


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to ``lookup_df``. ``how`` must be inner or a left join type.

    The lookup table is broadcast if it is small enough. Otherwise rows with hot keys are salted by ``row_id``, a
    column that distinguishes them, and only those keys' lookup rows are replicated to each salt. ``like`` is an
    optional DataFrame with the same hot keys that is cheaper to sample than ``rows``; it is required for streams.
    """
    lookup_df = materialize_if_computed(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    salted, replicate_to_salts = _salt_hot_keys(rows, keys, row_id, like)
    return salted.join(replicate_to_salts(lookup_df), [*keys, _SALT], how).drop(_SALT)


@contextmanager
def repeated_lookup(
    rows: DataFrame, example: DataFrame, keys: Sequence[str], *, row_id: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner ``skew_join`` for loops, accepting any table no larger than the materialized ``example``.

    If that size is too large to broadcast, ``rows`` is shuffled once and cached, so each call shuffles only its table.
    """
    if fits_broadcast(example):
        yield lambda lookup_df: rows.join(broadcast(lookup_df), list(keys))
        return
    (salted, replicate_to_salts), join_keys = _salt_hot_keys(rows, keys, row_id), [
        *keys,
        _SALT,
    ]
    cached = (
        salted.repartition(get_shuffle_partitions(rows.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda lookup_df: cached.join(
            replicate_to_salts(lookup_df), join_keys
        ).drop(_SALT)
    finally:
        cached.unpersist()


def slice_hot_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], num_tasks: int = 0
) -> DataFrame:
    """Add a ``HOT`` flag and a ``SLICE`` number that splits each hot group into ranges of roughly equal size.

    Slices are contiguous in ``order_by``, whose columns must uniquely identify rows within a group. Other groups
    get a single slice. Hot slices are capped at several thousand regardless of the data. ``num_tasks`` is
    the number of tasks that will process the groups, if that exceeds the session's shuffle partition count.
    """
    sample = _sample_by_hash_bucket(rows, keys, order_by, num_tasks).drop(_WEIGHT)
    sample_rows = sample.collect()
    hot_hashes = _find_hot_key_hashes(sample_rows, _target_split_count(rows, num_tasks))
    stride = max(_SAMPLE_ROWS_PER_SPLIT, math.ceil(len(sample_rows) / _MAX_SLICES))
    split_points = sorted(row for row in sample_rows if row[_KEY_HASH] in hot_hashes)[
        ::stride
    ]
    bounds_json = json.dumps(
        [point.asDict() for point in split_points],
        default=lambda time: time.isoformat(),
    )
    bounds = from_json(lit(bounds_json), ArrayType(sample.schema))
    sort_key = struct(xxhash64(*keys).alias(_KEY_HASH), *order_by)

    def bisect(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= sort_key, index + step).otherwise(
            index
        )

    steps = lit(
        [1 << bit for bit in reversed(range(max(1, len(split_points).bit_length())))]
    )
    slice_number = when(col(HOT), aggregate(steps, lit(0), bisect)).otherwise(0)
    return rows.withColumn(HOT, _has_hash(keys, hot_hashes)).withColumn(
        SLICE, slice_number
    )


def with_preceding_max(
    rows: DataFrame,
    output_column: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_column``: the maximum ``value`` over the preceding rows in each group, or null if there are none.

    The window runs within slices, and one aggregated row per hot slice propagates the maximum to later slices.
    The ``keys`` and ``order_by`` columns must not contain nulls.
    """

    def preceding_max(
        column: Column, partition_columns: Sequence[str], sort_columns: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max(column).over(window)

    sliced = slice_hot_groups(rows, keys, order_by)
    slice_keys = [*keys, SLICE]
    preceding_slice_max = (
        sliced.filter(col(HOT))
        .groupBy(*slice_keys)
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", preceding_max(col("_carried"), keys, [SLICE]))
    )
    return (
        sliced.withColumn(output_column, preceding_max(value, slice_keys, order_by))
        .join(broadcast(preceding_slice_max), slice_keys, "left")
        .withColumn(output_column, greatest(output_column, "_carried"))
        .drop(HOT, SLICE, "_carried")
    )


def _salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_id: str, like: DataFrame | None = None
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the salted rows and a function that replicates a lookup table's rows to every salt of their key."""
    sample_rows = (
        _sample_by_hash_bucket(rows if like is None else like, keys, [row_id])
        .select(_KEY_HASH, _WEIGHT)
        .collect()
    )
    rows_per_sample = sum(row[_WEIGHT] for row in sample_rows) / max(
        1, len(sample_rows)
    )
    salts_per_sample = min(1 / _SAMPLE_ROWS_PER_SPLIT, rows_per_sample / _ROWS_PER_SALT)
    hot_hashes = _find_hot_key_hashes(sample_rows, _target_split_count(rows))
    num_salts = _salt_counts(
        keys,
        {
            key_hash: int(count * salts_per_sample)
            for key_hash, count in hot_hashes.items()
        },
    )
    can_broadcast_rows = not rows.isStreaming and fits_broadcast_by_estimate(rows)

    def replicate_to_salts(lookup_df: DataFrame) -> DataFrame:
        replicated = lookup_df.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        # Without a hint, Spark would broadcast either side based on file size, ignoring decompression and explode.
        return (
            replicated
            if can_broadcast_rows and not is_auto_broadcastable(lookup_df)
            else replicated.hint("merge")
        )

    return rows.withColumn(_SALT, pmod(F.hash(row_id), num_salts)), replicate_to_salts


def _target_split_count(rows: DataFrame, num_tasks: int = 0) -> int:
    num_splits = _SPLITS_PER_TASK * max(
        num_tasks, get_shuffle_partitions(rows.sparkSession)
    )
    return min(num_splits, _MAX_SAMPLE_ROWS // _SAMPLE_ROWS_PER_TASK_SPLIT)


def _sample_by_hash_bucket(
    rows: DataFrame, keys: Sequence[str], id_columns: Sequence[str], num_tasks: int = 0
) -> DataFrame:
    """Take a bounded sample in one pass: hash rows into buckets and return one row and the row count per bucket.

    The more tasks a scan has, the fewer buckets each task contributes to, so the shuffle stays bounded as well.
    """
    num_buckets = _target_split_count(rows, num_tasks) * _SAMPLE_ROWS_PER_TASK_SPLIT
    row_hash = xxhash64(*keys, *id_columns)
    num_tasks = (
        1
        + estimate_source_bytes(rows)
        // rows.sparkSession._jconf.filesMaxPartitionBytes()
    )
    buckets_per_task = min(
        num_buckets, math.ceil(num_buckets * _TASKS_PER_BUCKET / num_tasks)
    )
    bucket = (
        spark_partition_id().cast("long") * buckets_per_task
        + pmod(row_hash, lit(buckets_per_task))
    ) % num_buckets
    columns = {_KEY_HASH: xxhash64(*keys), **{name: col(name) for name in id_columns}}
    return (
        rows.select(*dict.fromkeys([*keys, *id_columns]))
        .withColumn("_lot", bucket)
        .groupBy("_lot")
        .agg(
            *[min_by(column, row_hash).alias(name) for name, column in columns.items()],
            F.count("*").alias(_WEIGHT),
        )
        .drop("_lot")
    )


def _find_hot_key_hashes(sample_rows: list, num_splits: int) -> dict[int, int]:
    """Map each hot key's hash to its sampled row count. Returns at most ``num_splits`` entries."""
    counts = Counter(row[_KEY_HASH] for row in sample_rows)
    return {
        key_hash: count
        for key_hash, count in counts.items()
        if count > max(1, len(sample_rows) / num_splits)
    }


def _salt_counts(keys: Sequence[str], target_counts: dict[int, int]) -> Column:
    """Return the number of salts for a row's key: the next power of two above the target count for its hash."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in target_counts.items():
        if count:
            hashes_by_salt_count[1 << count.bit_length()].append(key_hash)
    return coalesce(
        *[
            when(_has_hash(keys, hashes), num_salts)
            for num_salts, hashes in hashes_by_salt_count.items()
        ],
        lit(1),
    )


def _has_hash(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return xxhash64(*keys).isin(sorted(hashes))
