"""Streaming jobs over page fetches, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricewatch.operators.episodes import (
    EPISODES,
    aggregate_failure_bursts,
    is_within_gap,
    latest_episodes,
    merge_episodes,
)
from pricewatch.operators.pages import LATEST_OFFERS, latest_offers, recent_offers
from pricewatch.runtime.location import Location
from pricewatch.runtime.scratch import materialize
from pricewatch.sources.keyed_table import KeyedTable
from pricewatch.streaming.batches import StreamJob, start_foreach_batch


def start_page_offers(
    fetches: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Upsert each URL's price, seller and rating from its latest page. Late data never overwrites newer data."""
    output_dir = Location(fetches.sparkSession, output)
    table = KeyedTable(output_dir / "table", LATEST_OFFERS, "url", latest_offers)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.update(recent_offers(batch_df), batch_id)

    return StreamJob(
        start_foreach_batch(fetches, process_batch, output_dir, every), table
    )


def start_failure_episodes(
    fetches: DataFrame, output: str, gap_minutes: int = 30, every: str | None = None
) -> StreamJob:
    """Sessionize failed fetches into episodes per host. A late-arriving failure may merge two episodes.

    Each batch reads only the episodes for its hosts and time range, and appends only new or changed ones.
    """
    output_dir = Location(fetches.sparkSession, output)
    table = KeyedTable(output_dir / "table", EPISODES, "host", latest_episodes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bursts = materialize(aggregate_failure_bursts(batch_df, gap_minutes))
        existing_episodes = materialize(
            table.read_for(bursts, is_within_gap(bursts, gap_minutes))
        )
        merged_episodes = merge_episodes(
            existing_episodes.unionByName(bursts), gap_minutes
        )
        table.update(
            merged_episodes.join(existing_episodes, EPISODES.names, "left_anti"),
            batch_id,
        )

    return StreamJob(
        start_foreach_batch(
            fetches.filter(col("html").isNull()), process_batch, output_dir, every
        ),
        table,
    )
