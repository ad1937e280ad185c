"""Table diffs as signed rows: ``CHANGE`` is the number of copies of a row inserted or, if negative, deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from pricewatch.operators.bloom import bloom_semi_join

CHANGE = "change"


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the signed rows that turn ``old`` into ``new``. An update appears as a delete and an insert.

    The first column must be an id. For unchanged rows, only the id and a row hash are shuffled.
    """
    columns = old.columns
    row_id = old.columns[0]
    signed_rows = _union_with_signs(old, new)
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    changed_hashes = _aggregate_net_changes(
        signed_rows, row_id, xxhash64(*columns, *map(isnull, columns))
    )
    return _aggregate_net_changes(
        bloom_semi_join(signed_rows, changed_hashes.select(row_id)), *columns
    )


def direct_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the same result as ``difference`` in one shuffle of all columns, which is cheaper if many rows differ."""
    return _aggregate_net_changes(_union_with_signs(old, new), *old.columns)


def _union_with_signs(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn(CHANGE, lit(-1)).union(new.select(*old.columns, lit(1)))


def _aggregate_net_changes(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(CHANGE).alias(CHANGE)).filter(col(CHANGE) != 0)
