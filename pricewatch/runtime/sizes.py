"""DataFrame size estimation and size-based optimizations. These affect query plans, never results."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    lit,
    octet_length,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from pricewatch.runtime.scratch import materialize
from pricewatch.runtime.session import get_shuffle_partitions

_SMALL_INPUT_BYTES_PER_CORE = 2 << 20
_SCANNED_BYTES_PER_SORT = 6 << 20

# Estimates are based on file sizes. Unless an estimate is below a limit by this factor, measure the actual data.
_COMPRESSION_RATIO = 8
# Sources without size statistics, such as databases, report a size above this value.
_UNKNOWN_BYTES = 1 << 56
_MAX_PUSHDOWN_VALUES = 256
_SCAN_PLAN_NODES = {"LogicalRelation", "LocalRelation", "Project", "Filter", "Union"}


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is reliable for scans but far too high after joins."""
    return _get_plan_size_bytes(_get_optimized_plan(df))


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's sources, excluding those of unknown size."""
    leaves = _get_optimized_plan(df).collectLeaves()
    sizes = (
        _get_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame automatically."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a ``measured`` DataFrame's values, uncompressed, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    if fits_broadcast_by_estimate(df):
        return True
    if _get_broadcast_threshold(df) <= 0 or not (
        is_auto_broadcastable(df) or "Filter" in _steps(_get_optimized_plan(df))
    ):
        return False
    column_sizes = df.agg(
        *[zeroifnull(F.sum(_value_bytes(field))) for field in df.schema]
    ).first()
    return sum(column_sizes) <= _get_broadcast_threshold(df)


def with_join_hint(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the table fits, otherwise a sort-merge join so neither side is broadcast.

    Expects a DataFrame returned by ``materialize_if_computed``.
    """
    return broadcast(table) if fits_broadcast(table) else table.hint("merge")


def hashed(table: DataFrame) -> DataFrame:
    """Prepare a table as the build side of a hash join, so the probe side is streamed without sorting.

    Expects a DataFrame with unique keys, returned by ``materialize_if_computed``. If it is too large to broadcast,
    hint a shuffle hash join. Spark falls back to a sort-merge join only if the per-partition size is also too large.
    """
    threshold = _get_broadcast_threshold(table)
    use_shuffle_hash = (
        threshold
        < estimate_size_bytes(table)
        <= threshold * get_shuffle_partitions(table.sparkSession)
    )
    return table.hint("shuffle_hash") if use_shuffle_hash else table


def collect_pushdown_values(df: DataFrame) -> list | None:
    """Collect a single-column DataFrame's values for predicate pushdown, or return None if there are too many."""
    values = [value for (value,) in df.limit(_MAX_PUSHDOWN_VALUES + 1).collect()]
    return values if len(values) <= _MAX_PUSHDOWN_VALUES else None


def materialize_if_computed(table: DataFrame) -> DataFrame:
    """Materialize a computed table so its size is cheap to measure.

    Plain scans of known size and tables whose estimate already fits a broadcast are returned unchanged.
    """
    is_plain_scan = estimate_size_bytes(
        table
    ) < _UNKNOWN_BYTES and _SCAN_PLAN_NODES.issuperset(
        _steps(_get_optimized_plan(table))
    )
    return (
        table
        if is_plain_scan or fits_broadcast_by_estimate(table)
        else materialize(table)
    )


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for cheap reuse if its plan has a hash shuffle; otherwise return it unchanged."""
    has_shuffle = (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )
    return materialize(df) if has_shuffle else df


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Larger inputs are already split by the scan and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) > num_cores * _SMALL_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores)


def estimate_sort_partitions(df: DataFrame) -> int:
    """Return a partition count that keeps the data per sort task roughly constant as the source size grows."""
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    if not source_bytes:
        return get_shuffle_partitions(spark)
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(source_bytes / _SCANNED_BYTES_PER_SORT),
    )


def fits_broadcast_by_estimate(df: DataFrame) -> bool:
    """Return whether the size estimate alone shows that the DataFrame can be broadcast.

    Always False for plans that explode rows, because the estimate does not account for them.
    """
    return estimate_size_bytes(df) * _COMPRESSION_RATIO <= _get_broadcast_threshold(
        df
    ) and "Generate" not in _steps(_get_optimized_plan(df))


def _value_bytes(field: StructField) -> Column:
    column = col(f"`{field.name}`")
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        return zeroifnull(octet_length(column)) + 8
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return zeroifnull(array_size(column)) * 8 + 8
    return (
        lit(8) if isinstance(data_type, AtomicType) else octet_length(to_json(column))
    )


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_plan_size_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def _steps(plan) -> Iterator[str]:
    yield plan.nodeName()
    children = plan.children()
    for index in range(children.size()):
        yield from _steps(children.apply(index))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()
