"""Queries that fit models to the stored pages, titles and price history."""

from pyspark.sql import DataFrame, SparkSession

from pricewatch.models import (
    brands,
    forecast,
    matching,
    page_price,
    robust_fit,
    segments,
    seller_levels,
)
from pricewatch.operators.snapshots import conform_snapshot
from pricewatch.operators.watchlist import unpivot_links
from pricewatch.queries.inputs import read_star, read_tracked
from pricewatch.runtime.sizes import repartition_small_input
from pricewatch.sources.tables import read_table


def learned_page_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manually labelled pages and return each page's predicted price and lowest candidate price."""
    fetches = repartition_small_input(read_table(spark, data_dir, "page_fetches"))
    return page_price.train_and_predict_prices(
        fetches, read_table(spark, data_dir, "price_checks")
    )


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week of prices per product and tracked store from the preceding days."""
    return forecast.forecast_last_week(read_tracked(spark, data_dir))


def robust_price_rating_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression of log price on rating per tracked store, limiting the influence of misparsed prices."""
    return robust_fit.robust_price_rating_fit(read_tracked(spark, data_dir))


def seller_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's relative price level, controlling for product."""
    return seller_levels.seller_price_levels(read_star(spark, data_dir).listings)


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tracked stores' products into six segments by price level and rating."""
    return segments.product_segments(read_tracked(spark, data_dir))


def infer_missing_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a brand for each product whose brand is missing."""
    return brands.infer_missing_brands(read_star(spark, data_dir).products)


def checked_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manually labelled title pair with its label and the ``match_same_goods`` prediction."""
    return matching.score_labelled_pairs(
        repartition_small_input(read_table(spark, data_dir, "title_checks"))
    )


def learned_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled title pairs using synonyms and marketing terms learned from two thirds of them.

    Each pair is returned with its label, its prediction and whether it was held out.
    """
    return matching.score_held_out_pairs(
        repartition_small_input(read_table(spark, data_dir, "title_checks"))
    )


def match_same_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products sold under different titles across stores and compare their prices."""
    observations = conform_snapshot(
        repartition_small_input(read_table(spark, data_dir, "snapshot_rows"))
    )
    return matching.compare_matched_product_prices(
        observations, unpivot_links(read_table(spark, data_dir, "watchlist"))
    )
