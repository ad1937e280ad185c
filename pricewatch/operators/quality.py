"""Data quality checks for a warehouse without constraints: duplicates, key violations and price outliers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    when,
    xxhash64,
)

from pricewatch import schemas
from pricewatch.operators.bloom import bloom_anti_join, bloom_semi_join
from pricewatch.operators.medians import median_prices
from pricewatch.operators.skew import skew_join
from pricewatch.operators.star import filter_priced
from pricewatch.runtime.scratch import materialize
from pricewatch.schemas import StarSchema


def drop_duplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings that differ only by id, keeping the lowest id and adding the row count as ``copies``."""
    dedup_keys = [name for name in schemas.LISTINGS.names if name != "id_list"]
    deduplicated = listings.groupBy(*dedup_keys).agg(
        F.min("id_list").alias("id_list"), count("*").alias("copies")
    )
    return deduplicated.select(*schemas.LISTINGS.names, "copies")


def split_duplicate_candidates(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listings into definitely unique rows and possible duplicates. Only a hash of each row's key is shuffled."""
    visit_hash = xxhash64(
        "fk_product", "fk_seller", "fk_fornecedor", "created_at", "price"
    )
    with_hash = listings.select(*schemas.LISTINGS.names, visit_hash.alias("visit"))
    duplicate_hashes = materialize(
        with_hash.groupBy("visit").count().filter(col("count") > 1).select("visit")
    )
    return bloom_anti_join(with_hash, duplicate_hashes).drop("visit"), materialize(
        bloom_semi_join(with_hash, duplicate_hashes).drop("visit")
    )


def suspect_prices(
    listings: DataFrame, factor: int = 3, min_prices: int = 5
) -> DataFrame:
    """Return listings whose price is non-positive or more than ``factor`` times above or below the product's median.

    These outliers are mostly instalments, banners and misread digits. The median check is skipped for
    products with fewer than ``min_prices`` positive prices.
    """
    medians = median_prices(filter_priced(listings), "fk_product").filter(
        col("prices") >= min_prices
    )
    price = col("price")
    median = col("median_price")
    outlier_reason = (
        when(price <= 0, "not_positive")
        .when(price * factor < median, "too_low")
        .when(price > median * factor, "too_high")
    )
    return (
        skew_join(
            listings.filter(price.isNotNull()),
            medians.drop("prices"),
            ["fk_product"],
            row_id="id_list",
        )
        .select(
            "id_list",
            "fk_product",
            "price",
            median.cast("double"),
            outlier_reason.alias("verdict"),
        )
        .filter(col("verdict").isNotNull())
    )


def find_integrity_violations(star: StarSchema) -> DataFrame:
    """Report invalid foreign keys, duplicate keys and unused rows, one row per ``table_name``, ``id`` and ``problem``."""
    listings = star.listings
    stores = star.stores.select(
        col("id_fornecedor").alias("fk_fornecedor"), lit(True).alias("store")
    )
    products = star.products.select(
        col("id_product").alias("fk_product"), lit(True).alias("product")
    )
    sellers = star.sellers.select(
        col("id_seller").alias("fk_seller"), col("fk_fornecedor").alias("home")
    )

    joined = listings
    for dimension in (stores, products, sellers):
        joined = skew_join(
            joined,
            dimension,
            dimension.columns[:1],
            "left",
            row_id="id_list",
            like=listings,
        )
    orphaned_sellers = skew_join(
        star.sellers, stores, ["fk_fornecedor"], "left_anti", row_id="id_seller"
    )
    violations = [
        _build_violation_rows(
            joined,
            "listings",
            "id_list",
            missing_product=col("product").isNull(),
            missing_seller=col("home").isNull(),
            missing_store=col("store").isNull(),
            seller_store_mismatch=col("home") != col("fk_fornecedor"),
        ),
        _build_violation_rows(
            orphaned_sellers, "sellers", "id_seller", missing_store=lit(True)
        ),
        _find_dimension_violations(
            "fornecedores", star.stores, ["code"], listings.select("fk_fornecedor")
        ),
        _find_dimension_violations(
            "sellers",
            star.sellers,
            ["name", "fk_fornecedor"],
            listings.select("fk_seller"),
        ),
        _find_dimension_violations(
            "products", star.products, ["code"], listings.select("fk_product")
        ),
    ]
    return reduce(DataFrame.unionByName, violations)


def _find_dimension_violations(
    table_name: str,
    dimension: DataFrame,
    natural_key: Sequence[str],
    references: DataFrame,
) -> DataFrame:
    id_column = dimension.columns[0]
    key_counts = dimension.groupBy(*natural_key).agg(
        F.min(id_column).alias("first_id"), count("*").alias("holders")
    )
    referenced_ids = references.toDF(id_column).distinct().withColumn("used", lit(True))
    with_counts = skew_join(
        dimension,
        key_counts.filter(col("holders") > 1),
        natural_key,
        "left",
        row_id=id_column,
    )
    return _build_violation_rows(
        with_counts.join(referenced_ids, id_column, "left"),
        table_name,
        id_column,
        repeated_key=col(id_column) > col("first_id"),
        unused=col("used").isNull(),
    )


def _build_violation_rows(
    df: DataFrame, table_name: str, id_column: str, **conditions: Column
) -> DataFrame:
    violation_names = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    invalid_rows = df.filter(
        reduce(lambda acc, condition: acc | condition, conditions.values())
    )
    return invalid_rows.select(
        lit(table_name).alias("table_name"),
        col(id_column).alias("id"),
        explode(violation_names).alias("problem"),
    )
