"""Approximate aggregations over ``tracked_listings`` that shuffle small sketches instead of rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from pricewatch.functions.text import non_empty
from pricewatch.operators.skew import skew_join
from pricewatch.operators.star import filter_dated

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_price_quantiles(
    listings: DataFrame, products: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p10, p50 and p90 prices per store and brand, with a relative rank error of at most ``1 / accuracy``."""
    prices = listings.filter(col("price").isNotNull())
    with_brand = skew_join(
        prices, products.select("id_product", "brand"), ["id_product"], row_id="id_list"
    )
    aggregated = with_brand.groupBy("fornecedor", "brand").agg(
        count("*").alias("prices"),
        percentile_approx("price", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return aggregated.select("fornecedor", "brand", "prices", *quantile_columns)


def approx_assortment(
    listings: DataFrame, days: int = 30, precision_bits: int = 14
) -> DataFrame:
    """Count listings and estimate distinct products, sellers and URLs per store and day over the last ``days`` days.

    Listings are aggregated once into daily HyperLogLog sketches, which a rolling window merges. The standard
    error is about 0.8% at 14 bits.
    """
    distinct_columns = {
        "products": col("id_product"),
        "sellers": col("id_seller"),
        "urls": non_empty(col("url")),
    }
    sketches = [
        hll_sketch_agg(value, precision_bits).alias(name)
        for name, value in distinct_columns.items()
    ]
    daily = (
        filter_dated(listings)
        .groupBy("fornecedor", "date")
        .agg(count("*").alias("listings"), *sketches)
    )
    rolling_window = (
        Window.partitionBy("fornecedor")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return daily.select(
        "fornecedor",
        "date",
        F.sum("listings").over(rolling_window).alias("listings"),
        *[
            hll_sketch_estimate(hll_union_agg(name).over(rolling_window)).alias(name)
            for name in distinct_columns
        ],
    )
