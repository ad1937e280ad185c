"""Exact median prices for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def median_prices(listings: DataFrame, *keys: str) -> DataFrame:
    """Return each group's non-null price count (``prices``) and exact ``median_price`` as a decimal.

    Listings are pre-aggregated to a count per distinct price. A group then has at most one row per cent of its
    price range, regardless of the number of observations, and sorting those rows can spill to disk if needed.
    """
    price_counts = (
        listings.filter(col("price").isNotNull())
        .groupBy(*keys, "price")
        .agg(count("*").alias("n"))
    )
    price_window = Window.partitionBy(*keys).orderBy("price")
    cumulative = price_counts.withColumns(
        {
            "up_to": F.sum("n").over(
                price_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("n").over(
                price_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    count_below = col("up_to") - col("n")
    median_rows = cumulative.filter(
        col("total").between(2 * count_below, 2 * col("up_to"))
    )
    return median_rows.groupBy(*keys).agg(
        F.max("total").alias("prices"),
        ((F.min("price") + F.max("price")) / 2).alias("median_price"),
    )
