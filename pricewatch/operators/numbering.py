"""Global row numbering that avoids the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from pricewatch.runtime.scratch import materialize

# ``monotonically_increasing_id`` stores the row offset in this many low bits and the partition id in the upper bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def number_rows(
    sorted_df: DataFrame,
    output_column: str,
    after: Column | int = 0,
    condition: Column | None = None,
) -> NumberedRows:
    """Add consecutive row numbers, starting at ``after + 1``, to a DataFrame sorted with ``orderBy``.

    If ``condition`` is given, only matching rows are numbered and counted; they must sort first.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions. The rows are
    materialized between these steps, so their numbers stay stable under recomputation.
    """
    condition = lit(True) if condition is None else condition
    with_ids = materialize(
        sorted_df.withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(
        with_ids.filter(condition).groupBy(partition_id).count().collect()
    )
    starts = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_starts = expr(f"array({', '.join(f'{start}L' for start in starts)})")
    row_number = (
        partition_starts[partition_id]
        + col(output_column).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
        + after
    )
    return NumberedRows(
        with_ids.withColumn(output_column, when(condition, row_number)),
        sum(partition_sizes.values()),
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Only those rows enter the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )
