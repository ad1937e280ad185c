"""Streaming reports over listings. Each job uses a snapshot of the dimensions taken at startup."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from pricewatch import schemas
from pricewatch.functions.times import calendar_columns
from pricewatch.operators.rankings import cheapest_products, latest_day_tally
from pricewatch.operators.star import (
    filter_dated,
    preaggregate_tracked_listings,
    tracked_stream,
)
from pricewatch.operators.tallies import MEASURES, mean_price, aggregate_measures
from pricewatch.runtime.location import Location
from pricewatch.schemas import StarSchema
from pricewatch.sources.keyed_table import KeyedTable
from pricewatch.sources.tables import Table
from pricewatch.streaming.batches import (
    StreamJob,
    start_foreach_batch,
    update_idempotently,
)

_LATEST_DAYS_SCHEMA = schemas.schema(
    schemas.schema(id_product=schemas.ID, date=DateType()), MEASURES
)


def start_daily_price_trend(
    listings: DataFrame, output: str, star: StarSchema, every: str | None = None
) -> StreamJob:
    """Maintain the daily listing count and mean price for each tracked store.

    Running totals live in Spark's state store. There is only one row per store and day, so each batch rewrites them all.
    """
    output_dir = Location(listings.sparkSession, output)
    daily_totals = aggregate_measures(
        filter_dated(tracked_stream(_prune_columns(listings), star)),
        "fornecedor",
        "date",
    )
    trend = daily_totals.select(
        "fornecedor", "date", "listings", mean_price().alias("price")
    )
    table = Table(output_dir / "table", trend.schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.replace(batch_df)

    return StreamJob(
        start_foreach_batch(trend, process_batch, output_dir, every, "complete"), table
    )


def start_cheapest_products(
    listings: DataFrame,
    output: str,
    star: StarSchema,
    k: int = 5,
    every: str | None = None,
) -> StreamJob:
    """Maintain a ranking of the ``k`` cheapest products, using each product's latest observed day.

    A top-ranked product's price can rise, so the ranking is recomputed from a table of each product's latest
    daily aggregates. A batch appends rows only for the products it contains; the rest are only scanned.
    """
    output_dir = Location(listings.sparkSession, output)
    latest_totals = KeyedTable(
        output_dir / "latest_days", _LATEST_DAYS_SCHEMA, "id_product", latest_day_tally
    )
    ranking = Table(
        output_dir / "table",
        cheapest_products(latest_totals.read_batches([]), star.products, k).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_totals.update(
            preaggregate_tracked_listings(
                replace(star, listings=batch_df), "id_product", "date"
            ),
            batch_id,
        )
        update_idempotently(
            ranking,
            batch_id,
            lambda _: cheapest_products(latest_totals.read(), star.products, k),
        )

    return StreamJob(
        start_foreach_batch(_prune_columns(listings), process_batch, output_dir, every),
        ranking,
    )


def _prune_columns(listings: DataFrame) -> DataFrame:
    """Add calendar columns and drop the text columns, which a micro-batch would read even when unused."""
    return listings.drop("url", "prazo_entrega").withColumns(
        calendar_columns("created_at")
    )
