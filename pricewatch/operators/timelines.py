"""Product-level operators: the catalog, date coverage and daily price series per store.

``listings`` is the output of ``tracked_listings``, either raw or aggregated by product, store and day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    shiftright,
    unix_date,
)

from pricewatch.functions.titles import product_slug, product_title
from pricewatch.operators.numbering import number_rows, top_rows
from pricewatch.operators.skew import skew_join
from pricewatch.operators.star import PRODUCT_COLUMNS, product_attributes
from pricewatch.operators.trends import daily_price_trend

CATALOG_ORDER = ("brand", "model", "product_code", "id_product")


def with_labels(products: DataFrame) -> DataFrame:
    """Add each product's report ``title`` and output ``slug`` to its ``product_attributes``."""
    brand, model = col("brand"), col("model")
    return products.withColumns(
        {
            "title": product_title(brand, model),
            "slug": product_slug(brand, model, col("product_code")),
        }
    )


def product_labels(products: DataFrame) -> DataFrame:
    """Return each product's title and slug, flagging slugs shared with another product."""
    labels = with_labels(product_attributes(products))
    duplicate_slugs = (
        labels.groupBy("slug")
        .agg((count("*") > 1).alias("slug_shared"))
        .filter("slug_shared")
    )
    flagged = skew_join(labels, duplicate_slugs, ["slug"], "left", row_id="id_product")
    return flagged.select(
        "id_product",
        "title",
        "slug",
        col("slug_shared").isNotNull().alias("slug_shared"),
    )


def product_coverage(listings: DataFrame) -> DataFrame:
    """Count the distinct days (``n_dates``) each product was listed in any store, with or without a price."""
    # Pack days into 64-bit bitmaps before the shuffle; a distinct count would shuffle one row per day.
    epoch_day = unix_date("date")
    bitmaps = listings.groupBy("id_product", shiftright(epoch_day, 6)).agg(
        bit_or(
            call_function("shiftleft", lit(1).cast("long"), epoch_day.bitwiseAND(63))
        ).alias("days")
    )
    return bitmaps.groupBy("id_product").agg(
        coalesce(F.sum(bit_count("days")), lit(0)).alias("n_dates")
    )


def product_catalog(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Return products that have at least one listing, dated or not, with their ``n_dates``."""
    return product_attributes(products).join(product_coverage(listings), "id_product")


def number_catalog(catalog: DataFrame, min_days: int = 2) -> DataFrame:
    """Add each product's catalog ``position`` and flag whether it has enough days for a timeline."""
    flagged = catalog.select(
        *PRODUCT_COLUMNS, "n_dates", (col("n_dates") >= min_days).alias("has_timeline")
    )
    return number_rows(flagged.orderBy(*CATALOG_ORDER), "position").rows


def limit_catalog(catalog: DataFrame, max_products: int | None) -> DataFrame:
    """Return the first ``max_products`` products in catalog order, or all of them if it is None."""
    return (
        catalog
        if max_products is None
        else catalog.orderBy(*CATALOG_ORDER).limit(max_products)
    )


def best_covered_products(
    catalog: DataFrame, k: int = 5, min_days: int = 2
) -> DataFrame:
    """Return the top ``k`` products by days observed (at least ``min_days``), with their rank as ``position``."""
    return top_rows(
        catalog.filter(col("n_dates") >= min_days), [desc("n_dates"), "id_product"], k
    )


def product_timelines(
    listings: DataFrame, catalog: DataFrame, min_days: int = 2
) -> DataFrame:
    """Return labelled daily mean prices per store for catalog products observed on at least ``min_days`` days."""
    labels = with_labels(catalog.filter(col("n_dates") >= min_days)).select(
        "id_product", "title", "slug"
    )
    return daily_price_trend(listings, "id_product", "fornecedor").join(
        labels, "id_product"
    )


def best_covered_timelines(
    listings: DataFrame, catalog: DataFrame, k: int = 5, min_days: int = 2
) -> DataFrame:
    """Return titled price series for ``best_covered_products``. Other products' listings are never shuffled."""
    top_products = with_labels(best_covered_products(catalog, k, min_days))
    display_columns = ("title", "n_dates", "position")
    top_listings = listings.join(
        broadcast(top_products.select("id_product", *display_columns)), "id_product"
    )
    series = daily_price_trend(
        top_listings, "id_product", "fornecedor", *display_columns
    )
    return series.select("id_product", "fornecedor", "date", "price", *display_columns)
