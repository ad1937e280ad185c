"""Track the current price of each URL and detect price drops in new observations."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, greatest, lit, struct, when

from pricewatch import schemas
from pricewatch.operators.skew import with_preceding_max

CURRENT_OFFERS = schemas.schema(
    url=schemas.TEXT,
    price=schemas.MONEY,
    seen_at=schemas.TIME,
    action=schemas.TEXT,
    previous_price=schemas.MONEY,
)
PRICE_EVENTS = schemas.schema(
    row_id=schemas.ID, url=schemas.TEXT, seen_at=schemas.TIME, price=schemas.MONEY
)
PRICE_DROPS = schemas.schema(
    PRICE_EVENTS, previous_price=schemas.MONEY, drop_pct=schemas.NUMBER
)


def to_price_events(
    df: DataFrame, id_column: str = "row_id", time_column: str = "created_at_ts"
) -> DataFrame:
    """Convert observations or listings to ``PRICE_EVENTS``, dropping rows with no URL, timestamp or price."""
    events = df.select(id_column, "url", time_column, "price").toDF(*PRICE_EVENTS.names)
    return events.filter(
        (col("url") != "") & col("seen_at").isNotNull() & col("price").isNotNull()
    )


def newest_sightings(seen: DataFrame) -> DataFrame:
    """Return the latest price event for each URL, breaking ties by earliest arrival (lowest ``row_id``)."""
    latest = seen.groupBy("url").agg(F.max(_recency_sort_key()).alias("newest"))
    return latest.select(
        bitwise_not("newest.earliness").alias("row_id"),
        "url",
        "newest.seen_at",
        "newest.price",
    )


def build_initial_offers(listings: DataFrame) -> DataFrame:
    """Build the initial ``CURRENT_OFFERS`` table from the stored listings."""
    latest = newest_sightings(to_price_events(listings, "id_list", "created_at"))
    defaults = {"action": lit("kept"), "previous_price": lit(None).cast(schemas.MONEY)}
    return latest.withColumns(defaults).select(*CURRENT_OFFERS.names)


def merge_offers(offers: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert observations into ``CURRENT_OFFERS``. Only a strictly later observation updates a URL's row.

    ``action`` and ``previous_price`` describe a row's last change, so the merge is idempotent: replaying
    the same rows leaves the table unchanged.
    """
    incoming = newest_sightings(to_price_events(observations)).select(
        "url", col("price").alias("new_price"), col("seen_at").alias("new_seen_at")
    )
    is_insert = col("seen_at").isNull()
    is_update = col("new_seen_at") > col("seen_at")
    return offers.join(incoming, "url", "full").select(
        "url",
        when(is_insert | is_update, col("new_price"))
        .otherwise(col("price"))
        .alias("price"),
        greatest("seen_at", "new_seen_at").alias("seen_at"),
        when(is_insert, "inserted")
        .when(is_update, "updated")
        .otherwise(col("action"))
        .alias("action"),
        when(is_update, col("price"))
        .otherwise(col("previous_price"))
        .alias("previous_price"),
    )


def detect_price_drops(
    seen: DataFrame, last_known: DataFrame, min_drop_pct: int = 10
) -> DataFrame:
    """Return the price events at least ``min_drop_pct`` percent below their URL's previously accepted price.

    Events are evaluated in ``row_id`` order, after those in ``last_known``. An event is accepted only if its
    timestamp is later than all preceding ones, so late-arriving and duplicate rows never trigger a drop.
    """
    events = last_known.withColumn("is_new", lit(False)).unionByName(
        seen.withColumn("is_new", lit(True))
    )
    with_previous = with_preceding_max(
        events, "previous", _recency_sort_key(), ["url"], ["is_new", "row_id"]
    )
    price = col("price")
    previous_price = col("previous.price")
    is_accepted = col("seen_at") > col("previous.seen_at")
    price_threshold = previous_price * lit(1 - Decimal(min_drop_pct) / 100)
    return with_previous.filter(is_accepted & (price <= price_threshold)).select(
        *PRICE_EVENTS.names,
        previous_price.alias("previous_price"),
        (100 * (1 - price.cast("double") / previous_price.cast("double"))).alias(
            "drop_pct"
        ),
    )


def _recency_sort_key() -> Column:
    """Build a price event struct whose maximum has the latest timestamp and, on a tie, the lowest id."""
    return struct("seen_at", bitwise_not("row_id").alias("earliness"), "price")
