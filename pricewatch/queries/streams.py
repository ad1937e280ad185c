"""Streaming queries, backfilled from stored tables in several batches with a restart between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewatch.queries.inputs import create_output_folder, read_star
from pricewatch.runtime.location import Location
from pricewatch.sources.tables import read_table
from pricewatch.streaming import landing, listings, observations, pages
from pricewatch.streaming.replay import replay_archive, replay_table


def stream_page_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest price, seller and rating per URL as pages arrive."""
    return _backfill(spark, data_dir, "page_fetches", pages.start_page_offers)


def stream_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize failed fetches into failure episodes per host as they arrive."""
    return _backfill(spark, data_dir, "page_fetches", pages.start_failure_episodes)


def stream_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned observations across repeated deliveries."""
    return _backfill(
        spark, data_dir, "snapshot_rows", observations.start_distinct_observations
    )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each new price that is at least 10% below the last known price for its URL."""
    return _backfill(
        spark, data_dir, "snapshot_rows", observations.start_price_drop_alerts
    )


def stream_daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each tracked store's daily mean price, including late-arriving listings."""
    start_stream = partial(
        listings.start_daily_price_trend, star=read_star(spark, data_dir)
    )
    return _backfill(spark, data_dir, "listings", start_stream)


def stream_cheapest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ranking of the five cheapest products as listings arrive."""
    start_stream = partial(
        listings.start_cheapest_products, star=read_star(spark, data_dir)
    )
    return _backfill(spark, data_dir, "listings", start_stream)


def _backfill(
    spark: SparkSession, data_dir: str, table_name: str, start_stream: Callable
) -> DataFrame:
    """Replay a table ordered by its first column, an ID that increases in arrival order."""
    source_df = read_table(spark, data_dir, table_name)
    return replay_table(
        source_df, source_df.columns[0], start_stream, create_output_folder(spark)
    )


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in a landing folder once with its size, including empty files and files with unusual names."""
    job_root = Location(spark, create_output_folder(spark))
    for landing_folder in replay_archive(
        read_table(spark, data_dir, "snapshot_files"), create_output_folder(spark)
    ):
        job = landing.start_file_register(job_root, landing_folder, patterns=["*"])
        job.query.awaitTermination()
    return job.table.read().select("file_name", "size")
