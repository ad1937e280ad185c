"""Streaming jobs over raw snapshot rows, which arrive in ``row_id`` order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by

from pricewatch.operators import offers
from pricewatch.operators.snapshots import (
    DEDUP_KEYS,
    conform_snapshot,
    with_natural_keys,
)
from pricewatch.operators.star import filter_priced
from pricewatch.runtime.location import Location
from pricewatch.runtime.scratch import materialize
from pricewatch.sources.keyed_table import KeyedTable
from pricewatch.sources.tables import Table
from pricewatch.streaming.batches import StreamJob, start_foreach_batch


def start_distinct_observations(
    snapshot: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Deduplicate observations, appending only the first occurrence no matter how late a duplicate arrives.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all duplicates of a key to one task.
    An aggregation keeps the lowest ``row_id`` and combines duplicates map-side, before the shuffle.
    """
    output_dir = Location(snapshot.sparkSession, output)
    # In a streaming query, current_timestamp() is the batch timestamp and stays the same on replay.
    timestamped_df = with_natural_keys(conform_snapshot(snapshot)).withColumn(
        "batch_time", current_timestamp()
    )
    deduplicated_df = timestamped_df.groupBy(*DEDUP_KEYS).agg(
        F.min("row_id").alias("row_id"),
        min_by("price", "row_id").alias("price"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    new_observations = deduplicated_df.filter("is_new").select(
        "row_id", *DEDUP_KEYS, "price"
    )
    table = Table(output_dir / "table", new_observations.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(str(batch_id)):
            # Force evaluation on replay: the state store is updated only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        table.append(batch_df, str(batch_id))
        table.merge_batches()

    return StreamJob(
        start_foreach_batch(
            new_observations, process_batch, output_dir, every, "update"
        ),
        table,
    )


def start_price_drop_alerts(
    snapshot: DataFrame, output: str, min_drop_pct: int = 10, every: str | None = None
) -> StreamJob:
    """Append an alert whenever a URL's price falls at least ``min_drop_pct`` percent below its previous price.

    The latest prices are stored in a table rather than per-group state, so a skewed URL can be spread across
    tasks. Each batch reads and appends rows only for the URLs it contains.
    """
    output_dir = Location(snapshot.sparkSession, output)
    latest_prices = KeyedTable(
        output_dir / "last_prices", offers.PRICE_EVENTS, "url", offers.newest_sightings
    )
    alerts = Table(output_dir / "table", offers.PRICE_DROPS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = materialize(batch_df)
        # Write alerts first, since they depend on the prices from before this batch.
        alerts.append(
            offers.detect_price_drops(
                batch_events,
                materialize(latest_prices.read_for(batch_events)),
                min_drop_pct,
            ),
            str(batch_id),
        )
        alerts.merge_batches()
        latest_prices.update(batch_events, batch_id)

    price_events = filter_priced(offers.to_price_events(conform_snapshot(snapshot)))
    return StreamJob(
        start_foreach_batch(price_events, process_batch, output_dir, every), alerts
    )
