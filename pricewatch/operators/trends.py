"""Aggregations that compare the tracked stores for the store report's charts.

``listings`` is the output of ``tracked_listings`` or, unless individual prices are needed, any aggregate of it
that retains the grouping columns. Windows run over aggregates, with at most one row per store and day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    last,
    lit,
    row_number,
    try_divide,
    when,
)

from pricewatch.functions.titles import series_label
from pricewatch.operators.skew import skew_join
from pricewatch.operators.star import filter_dated, product_attributes
from pricewatch.operators.tallies import (
    mean_price,
    mean_rating,
    mean_total_price,
    measure_expressions,
    aggregate_measures,
)
from pricewatch.runtime.sizes import materialize_if_shuffled

POINT_COLUMNS = ("fornecedor", "avaliacao", "price")


def daily_price_trend(listings: DataFrame, *group_by: str) -> DataFrame:
    """Return the daily mean ``price`` per store, or per the ``group_by`` columns if given."""
    keys = [*(group_by or ["fornecedor"]), "date"]
    return aggregate_measures(filter_dated(listings), *keys).select(
        *keys, mean_price().alias("price")
    )


def daily_pct_change(listings: DataFrame) -> DataFrame:
    """Return the daily price trend with its ``pct_change`` since the store's previous observed day.

    Missing prices are forward-filled to compute the change, which is null if the previous price is 0.
    """
    store_window = Window.partitionBy("fornecedor").orderBy("date")
    last_price = last("price", ignorenulls=True)
    current = last_price.over(store_window.rowsBetween(Window.unboundedPreceding, 0))
    previous = last_price.over(store_window.rowsBetween(Window.unboundedPreceding, -1))
    return daily_price_trend(listings).withColumn(
        "pct_change", (try_divide(current, previous) - 1) * 100
    )


def store_mean_price(listings: DataFrame) -> DataFrame:
    """Return each store's all-time mean ``price`` and its rank as ``position``, cheapest first."""
    means = aggregate_measures(listings, "fornecedor").select(
        "fornecedor", mean_price().alias("price")
    )
    rank_window = Window.orderBy(asc_nulls_last("price"), "fornecedor")
    return means.withColumn("position", row_number().over(rank_window))


def total_price_share(listings: DataFrame) -> DataFrame:
    """Return each store's mean price including shipping, and its percentage of the sum of those means."""
    means = aggregate_measures(listings, "fornecedor").select(
        "fornecedor", mean_total_price().alias("total_price")
    )
    grand_total = F.sum("total_price").over(Window.partitionBy())
    return means.withColumn(
        "share_pct", try_divide(100 * col("total_price"), grand_total)
    )


def price_rating_points(listings: DataFrame) -> DataFrame:
    """Count the ``listings`` for each distinct combination of store, rating and price."""
    return aggregate_measures(
        _filter_with_price_and_rating(listings), *POINT_COLUMNS
    ).select(*POINT_COLUMNS, "listings")


def price_rating_fit(listings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on rating, from listings or ``price_rating_points``.

    Slope and intercept are null if there are fewer than two distinct ratings.
    """
    weight = col("listings") if "listings" in listings.columns else lit(1)
    # There are at most 501 distinct ratings, and the fit only needs the count and price sum for each.
    per_rating = _filter_with_price_and_rating(listings).groupBy(
        col("avaliacao").cast("double").alias("x")
    )
    per_rating = per_rating.agg(
        F.sum(weight).alias("n"), F.sum(weight * col("price").cast("double")).alias("y")
    )
    x = col("x")
    y = col("y")
    n = col("n")
    global_window = Window.partitionBy()
    centred = per_rating.withColumn(
        "dx", x - F.sum(n * x).over(global_window) / F.sum(n).over(global_window)
    )
    dx = col("dx")
    slope = when(count("*") > 1, try_divide(F.sum(dx * y), F.sum(n * dx * dx)))
    return centred.agg(
        coalesce(F.sum(n), lit(0)).alias("points"),
        slope.alias("slope"),
        ((F.sum(y) - slope * F.sum(n * x)) / F.sum(n)).alias("intercept"),
    )


def product_frequency(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Count ``listings`` per store and product code. Products that share a code are counted together."""
    counts = aggregate_measures(listings, "fornecedor", "id_product").join(
        product_attributes(products), "id_product"
    )
    return counts.groupBy("fornecedor", "product_code").agg(
        F.sum("listings").alias("listings")
    )


def most_listed_per_store(
    listings: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return each store's top ``k`` product codes by listing count. Each task emits only its local top ``k``."""
    rank_window = Window.partitionBy("fornecedor").orderBy(
        desc("listings"), "product_code"
    )
    return (
        product_frequency(listings, products)
        .select(
            "fornecedor",
            row_number().over(rank_window).alias("position"),
            "product_code",
            "listings",
        )
        .filter(col("position") <= k)
    )


def keep_most_listed(listings: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Filter listings to each store's ``k`` most listed product codes and add ``product_label``."""
    top_codes = broadcast(most_listed_per_store(listings, products, k))
    top_products = product_attributes(products).join(top_codes, "product_code")
    labels = top_products.select(
        "id_product", "fornecedor", series_label(col("model")).alias("product_label")
    )
    row_id = "id_list" if "id_list" in listings.columns else "date"
    return skew_join(listings, labels, ["id_product", "fornecedor"], row_id=row_id)


def frequent_product_trend(
    listings: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return daily mean prices for each store's ``k`` most listed products. Identical models share one series."""
    return daily_price_trend(
        keep_most_listed(materialize_if_shuffled(listings), products, k),
        "fornecedor",
        "product_label",
    )


def brand_store_summary(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize assortment, prices and ratings by brand and store, marking subtotals and the grand total '*'."""
    per_product = listings.groupBy("id_product", "fornecedor").agg(
        *measure_expressions(listings),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    with_brand = per_product.join(products.select("id_product", "brand"), "id_product")
    levels = lit(["brand_store", "brand", "store", "all"])
    summary = with_brand.cube("brand", "fornecedor").agg(
        levels[grouping_id().cast("int")].alias("level"),
        *measure_expressions(with_brand),
        count_distinct("id_product").alias("products"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    return summary.fillna("*", ["brand", "fornecedor"]).select(
        "level",
        "brand",
        "fornecedor",
        "listings",
        "products",
        mean_price().alias("mean_price"),
        "min_price",
        "max_price",
        mean_rating().alias("mean_rating"),
    )


def _filter_with_price_and_rating(listings: DataFrame) -> DataFrame:
    return listings.filter(col("price").isNotNull() & col("avaliacao").isNotNull())
