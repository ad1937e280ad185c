"""Price history analytics: price changes, competition, data quality and product entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from pricewatch.operators import (
    competition,
    history,
    identity,
    quality,
    sketches,
    trends,
)
from pricewatch.queries.inputs import read_star, read_tracked, read_tracked_and_products
from pricewatch.sources.tables import read_table


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's constant-price intervals, with the price change at the start of each."""
    return history.price_history_intervals(read_star(spark, data_dir).listings)


def rolling_price_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily price per product and store with the preceding 30 days to identify true lows."""
    return history.rolling_price_low(read_tracked(spark, data_dir))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no price observations per product and store, including ongoing gaps."""
    return history.collection_gaps(read_tracked(spark, data_dir))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index per store that is unaffected by watchlist changes."""
    return history.matched_price_index(read_tracked(spark, data_dir))


def store_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two tracked stores' prices for the same product on the same day."""
    return competition.store_price_gap(read_tracked(spark, data_dir))


def rival_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each observed price to the other store's latest price for the product, at most a week old."""
    return competition.rival_price_as_of(read_tracked(spark, data_dir))


def best_offer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each seller has the lowest price, including shipping, when sellers compete for a product."""
    star = read_star(spark, data_dir)
    return competition.best_offer_wins(star.listings, star.sellers)


def shipping_and_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise shipping cost, free shipping and promised delivery days by month for every store."""
    star = read_star(spark, data_dir)
    return competition.shipping_and_delivery(star.listings, star.stores)


def brand_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise assortment, prices and ratings by brand and store, with subtotals and a grand total."""
    return trends.brand_store_summary(*read_tracked_and_products(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate low, median and high price quantiles per tracked store and brand."""
    return sketches.approx_price_quantiles(*read_tracked_and_products(spark, data_dir))


def approx_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, seller and URL counts per tracked store and day over a trailing 30-day window."""
    return sketches.approx_assortment(read_tracked(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that are likely instalments, banner prices or parsing errors."""
    return quality.suspect_prices(read_star(spark, data_dir).listings)


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, duplicate natural keys and dimension rows without listings."""
    return quality.find_integrity_violations(read_star(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group differently titled records of the same product into connected components by shared URLs and codes."""
    star = read_star(spark, data_dir)
    return identity.product_identity_groups(star.listings, star.products)


def similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles, by token overlap, that have different product codes."""
    return identity.similar_title_pairs(read_table(spark, data_dir, "snapshot_rows"))
