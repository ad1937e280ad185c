"""Sessionize failed fetches into per-host episodes, which show when a store blocks scraping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, make_dt_interval

from pricewatch import schemas
from pricewatch.functions.stores import url_host
from pricewatch.functions.times import epoch_seconds

EPISODES = schemas.schema(
    host=schemas.TEXT,
    started_at=schemas.TIME,
    ended_at=schemas.TIME,
    failures=schemas.ID,
)


def aggregate_failure_bursts(fetches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Pre-aggregate failed fetches by host and time bucket into partial episodes with the ``EPISODES`` schema.

    Buckets are too short to contain a session gap. Sessionization then sees only one row per host and bucket,
    however many fetches fail.
    """
    time_bucket = floor(epoch_seconds(col("fetched_at")) / (gap_minutes * 60))
    return (
        fetches.filter(col("html").isNull())
        .groupBy(url_host(col("url")).alias("host"), time_bucket)
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failures"),
        )
        .select(*EPISODES.names)
    )


def merge_episodes(intervals: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Merge each host's intervals that overlap or are at most ``gap_minutes`` apart."""
    return _sessionize(intervals, gap_minutes, F.sum("failures"))


def latest_episodes(versions: DataFrame) -> DataFrame:
    """Return the latest version of each episode, dropping superseded versions.

    Episodes only grow, so the latest of any overlapping versions spans the others and has the most failures.
    """
    return _sessionize(versions, 0, F.max("failures"))


def is_within_gap(intervals: DataFrame, gap_minutes: int = 30) -> Column:
    """Return whether an episode is within ``gap_minutes`` of the time range of ``intervals`` and may merge with one."""
    gap = make_dt_interval(mins=lit(gap_minutes))
    earliest, latest = (
        intervals.agg(bound).scalar()
        for bound in (F.min("started_at") - gap, F.max("ended_at") + gap)
    )
    return (col("ended_at") >= earliest) & (col("started_at") <= latest)


def _sessionize(
    intervals: DataFrame, gap_minutes: int, failures_agg: Column
) -> DataFrame:
    host_window = Window.partitionBy("host").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = col("started_at") > previous_max_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        intervals.withColumn("follows_gap", follows_gap)
        .withColumn("episode", count_if("follows_gap").over(host_window))
        .groupBy("host", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            failures_agg.alias("failures"),
        )
        .drop("episode")
    )
