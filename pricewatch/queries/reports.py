"""Queries for the store and product reports and their individual sections."""

from pyspark.sql import DataFrame, SparkSession

from pricewatch.operators import rankings, timelines, trends
from pricewatch.operators import star as joins
from pricewatch.plans.product_report import run_product_report
from pricewatch.plans.store_report import run_store_report
from pricewatch.plans.upkeep import compact_listings
from pricewatch.queries.inputs import (
    create_output_folder,
    read_preaggregated_by_product,
    read_star,
    read_tracked,
    read_preaggregated_listings,
    create_warehouse_copy,
)
from pricewatch.runtime.sizes import materialize_if_shuffled
from pricewatch.schemas import StarSchema
from pricewatch.sources.outputs import write_ranking

_EXAMPLE_CODE = "p_bcad25a47b701d9ebacd"


def denormalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listings from all stores to the store, seller and product dimensions, without cleaning."""
    return joins.denormalize_listings(read_star(spark, data_dir))


def report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, denormalized listings for the tracked stores."""
    return joins.report_view(read_star(spark, data_dir))


def store_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full store report and read its metrics back from the output files."""
    return run_store_report(
        read_star(spark, data_dir), create_output_folder(spark)
    ).digest(spark)


def filtered_store_report(
    spark: SparkSession, data_dir: str, like: str = " pro|max ", code: str | None = None
) -> DataFrame:
    """Return store report metrics for products whose model matches a search pattern."""
    return run_store_report(
        read_star(spark, data_dir), create_output_folder(spark), like=like, code=code
    ).digest(spark)


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per tracked store and day."""
    return trends.daily_price_trend(
        read_preaggregated_listings(spark, data_dir, "fornecedor", "date")
    )


def daily_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day percentage change in each tracked store's mean price."""
    return trends.daily_pct_change(
        read_preaggregated_listings(spark, data_dir, "fornecedor", "date")
    )


def store_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tracked stores by all-time mean price, cheapest first."""
    return trends.store_mean_price(
        read_preaggregated_listings(spark, data_dir, "fornecedor")
    )


def total_price_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked store's mean price including shipping, and its share of the sum of those means."""
    return trends.total_price_share(
        read_preaggregated_listings(spark, data_dir, "fornecedor")
    )


def price_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of price against rating for each tracked store."""
    return trends.price_rating_points(
        read_preaggregated_listings(spark, data_dir, *trends.POINT_COLUMNS)
    )


def price_rating_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single linear regression of price on rating across the tracked stores."""
    return trends.price_rating_fit(
        read_preaggregated_listings(spark, data_dir, *trends.POINT_COLUMNS)
    )


def product_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per product code and tracked store."""
    return trends.product_frequency(
        *read_preaggregated_by_product(spark, data_dir, "fornecedor")
    )


def most_listed_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked store's top five products by listing count."""
    return trends.most_listed_per_store(
        *read_preaggregated_by_product(spark, data_dir, "fornecedor")
    )


def frequent_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean price by model for each tracked store's five most listed products."""
    return trends.frequent_product_trend(
        *read_preaggregated_by_product(spark, data_dir, "fornecedor", "date")
    )


def latest_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current market snapshot: all listings from each product's latest observation date."""
    columns = ("id_list", "id_product", "fornecedor", "date", "price", "avaliacao")
    return rankings.latest_day_rows(
        materialize_if_shuffled(read_tracked(spark, data_dir).select(*columns))
    ).select(*columns)


def cheapest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the five products with the lowest mean price on their latest observation date."""
    listings, products = read_preaggregated_by_product(spark, data_dir, "date")
    ranking = rankings.cheapest_products(rankings.latest_day_tally(listings), products)
    return write_ranking(ranking, create_output_folder(spark), "cheapest_products")


def best_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the five products with the highest mean rating on their latest observation date."""
    listings, products = read_preaggregated_by_product(spark, data_dir, "date")
    ranking = rankings.best_rated_products(
        rankings.latest_day_tally(listings), products
    )
    return write_ranking(ranking, create_output_folder(spark), "best_rated_products")


def product_timeline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily price series per product and store, flagging the top five products by date coverage."""
    return run_product_report(
        read_star(spark, data_dir), create_output_folder(spark)
    ).series


def searched_product_timelines(
    spark: SparkSession,
    data_dir: str,
    like: str = "asus|lite",
    max_products: int = 10,
    min_days: int = 2,
) -> DataFrame:
    """Write and return price series for the first products in catalog order whose brand or model matches ``like``."""
    report = run_product_report(
        read_star(spark, data_dir),
        create_output_folder(spark),
        like=like,
        max_products=max_products,
        min_days=min_days,
    )
    return report.series.select("id_product", "fornecedor", "date", "price", "slug")


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's report title and output slug, flagging slug collisions."""
    return timelines.product_labels(read_star(spark, data_dir).products)


def product_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered product catalog for the tracked stores, with each product's count of observation dates."""
    return timelines.number_catalog(
        timelines.product_catalog(
            *read_preaggregated_by_product(spark, data_dir, "date")
        )
    )


def best_covered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the most distinct observation dates."""
    return timelines.best_covered_products(
        timelines.product_catalog(
            *read_preaggregated_by_product(spark, data_dir, "date")
        )
    )


def best_covered_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-store price series for the five products with the most distinct observation dates."""
    listings, products = read_preaggregated_by_product(
        spark, data_dir, "fornecedor", "date"
    )
    listings = materialize_if_shuffled(listings)
    return timelines.best_covered_timelines(
        listings, timelines.product_catalog(listings, products)
    )


def product_code_trend(
    spark: SparkSession, data_dir: str, code: str = _EXAMPLE_CODE
) -> DataFrame:
    """Return the daily mean price per seller for the product that exactly matches ``code``."""
    return _code_trend(read_star(spark, data_dir), code)


def compacted_code_trend(
    spark: SparkSession, data_dir: str, code: str = _EXAMPLE_CODE
) -> DataFrame:
    """Compute ``product_code_trend`` on a compacted warehouse copy, reading only that product's row groups."""
    warehouse = create_warehouse_copy(spark, data_dir)
    compact_listings(warehouse)
    return _code_trend(warehouse.read(), code)


def _code_trend(star: StarSchema, code: str) -> DataFrame:
    return trends.daily_price_trend(
        joins.report_view(joins.filter_products(star, code=code)),
        "fornecedor",
        "seller",
    )
