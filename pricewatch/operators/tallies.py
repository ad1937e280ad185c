"""Additive listing measures (counts and sums) that can be rolled up to any coarser grain.

Every mean in the reports is derived from these measures, with each listing weighted equally. Operators
therefore work the same on raw listings, shared rollups and running totals maintained by a stream.
Spark prunes any measures that a query does not use.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from pricewatch import schemas
from pricewatch.functions.money import to_hundredths
from pricewatch.runtime.scratch import materialize

# The base grain for nearly all outputs of both reports.
DAILY_KEYS = ("id_product", "fornecedor", "date")

MEASURES = schemas.schema(
    listings=schemas.ID,
    prices=schemas.ID,
    price_cents=schemas.NUMBER,
    shipping_cents=schemas.NUMBER,
    ratings=schemas.ID,
    rating_hundredths=schemas.NUMBER,
)


def measure_expressions(df: DataFrame) -> list[Column]:
    """Return the aggregate expressions that compute ``MEASURES`` from raw or pre-aggregated listings."""
    if "price_cents" in df.columns:
        return [F.sum(name).alias(name) for name in MEASURES.names]
    return [
        count("*").alias("listings"),
        count("price").alias("prices"),
        F.sum(to_hundredths(col("price"))).alias("price_cents"),
        F.sum(to_hundredths(col("frete_price"))).alias("shipping_cents"),
        count("avaliacao").alias("ratings"),
        F.sum(to_hundredths(col("avaliacao"))).alias("rating_hundredths"),
    ]


def aggregate_measures(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``MEASURES`` by ``keys`` from raw listings or a finer-grained aggregate."""
    return df.groupBy(*keys).agg(*measure_expressions(df))


def mean_price() -> Column:
    """Return the mean price from aggregated measures, or null if there are no prices."""
    return try_divide("price_cents", col("prices") * 100)


def mean_rating() -> Column:
    """Return the mean rating from aggregated measures, or null if there are no ratings."""
    return try_divide("rating_hundredths", col("ratings") * 100)


def mean_total_price() -> Column:
    """Return the mean of price plus shipping over all aggregated listings, treating nulls as 0."""
    total_cents = coalesce("price_cents", lit(0.0)) + coalesce(
        "shipping_cents", lit(0.0)
    )
    return total_cents / (col("listings") * 100)


def materialize_aggregate(df: DataFrame, *keys: str) -> tuple[DataFrame, int]:
    """Materialize an aggregate for reuse and return it with the listing count observed during the write."""
    metrics = Observation()
    aggregated = materialize(
        aggregate_measures(df, *keys).observe(
            metrics, F.sum("listings").alias("listings")
        )
    )
    return aggregated, metrics.get["listings"] or 0
