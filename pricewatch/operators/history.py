"""Price history: validity intervals, rolling lows, collection gaps and a price index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    greatest,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    unix_date,
    when,
)

from pricewatch import schemas
from pricewatch.operators.skew import HOT, SLICE, slice_hot_groups
from pricewatch.operators.star import filter_dated, filter_priced
from pricewatch.operators.tallies import aggregate_measures
from pricewatch.operators.trends import daily_price_trend
from pricewatch.runtime.sizes import estimate_sort_partitions

OFFER_KEYS = ("fk_product", "fk_fornecedor", "url")
SERIES_KEYS = ("id_product", "fornecedor")


def price_history_intervals(listings: DataFrame) -> DataFrame:
    """Collapse an offer's consecutive stored listings at the same price into one interval, with the previous price.

    Hot offer keys are split into time slices. Only the first and last interval of each slice, which may continue
    in an adjacent slice, are then merged in one task. The partition count scales with the input to bound task size.
    """
    valid_listings = listings.filter(
        col("price").isNotNull() & col("created_at").isNotNull()
    )
    num_partitions = estimate_sort_partitions(valid_listings)
    initial_runs = slice_hot_groups(
        valid_listings, OFFER_KEYS, ["created_at", "id_list"], num_partitions
    ).withColumns(
        {
            "first_id_list": col("id_list"),
            "previous_price": lit(None).cast(schemas.MONEY),
            "valid_from": col("created_at"),
            "valid_to": lit(None).cast(schemas.TIME),
            "observations": lit(1),
        }
    )
    non_hot_runs = _merge_runs(
        initial_runs.filter(~col(HOT)), OFFER_KEYS, num_partitions
    )
    is_interior = col("previous_price").isNotNull() & col("valid_to").isNotNull()
    slice_runs = _merge_runs(
        initial_runs.filter(col(HOT)), [*OFFER_KEYS, SLICE], num_partitions
    )
    salted_runs = slice_runs.withColumn(
        "alone", when(is_interior, col("first_id_list"))
    )
    hot_runs = _merge_runs(salted_runs, [*OFFER_KEYS, "alone"], num_partitions)
    columns = [
        "first_id_list",
        *OFFER_KEYS,
        "price",
        "previous_price",
        "valid_from",
        "valid_to",
        "observations",
    ]
    return non_hot_runs.select(*columns).unionByName(hot_runs.select(*columns))


def rolling_price_low(listings: DataFrame, days: int = 30) -> DataFrame:
    """Return the daily price per product and store, with the low, high and mean over the preceding ``days``."""
    lookback_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(unix_date("date"))
        .rangeBetween(-days, -1)
    )
    return (
        daily_price_trend(filter_priced(listings), *SERIES_KEYS)
        .withColumns(
            {
                "prior_days": count("price").over(lookback_window),
                "prior_low": F.min("price").over(lookback_window),
                "prior_high": F.max("price").over(lookback_window),
                "prior_mean": avg("price").over(lookback_window),
            }
        )
        .withColumn("ratio_to_low", col("price") / col("prior_low"))
    )


def collection_gaps(listings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` days without a price for a product and store, after its first price."""
    valid_listings = filter_dated(listings).filter(col("price").isNotNull())
    max_date = valid_listings.agg(F.max("date")).scalar()
    next_seen = lead("date").over(Window.partitionBy(*SERIES_KEYS).orderBy("date"))
    candidate_gaps = (
        valid_listings.select(*SERIES_KEYS, "date")
        .distinct()
        .withColumn("next_seen", next_seen)
        .withColumn("gap_end", coalesce(date_sub("next_seen", 1), max_date))
    )
    return candidate_gaps.select(
        *SERIES_KEYS,
        date_add("date", 1).alias("gap_start"),
        "gap_end",
        datediff("gap_end", "date").alias("missing_days"),
        col("next_seen").isNull().alias("still_open"),
    ).filter(col("missing_days") >= min_days)


def matched_price_index(listings: DataFrame) -> DataFrame:
    """Compute a daily chained matched-product price index per store, with base 100.

    A day's ``link`` is the geometric mean of the price ratios since the store's previous observed day. Ratios
    outside 2/3 to 3/2 are excluded as data errors; ``matched`` counts the remaining ratios.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    # Cross-multiply the sums and counts so that rounding cannot exclude a ratio exactly on a threshold.
    current_scaled = col("price_cents") * lag("prices").over(series_window)
    previous_scaled = lag("price_cents").over(series_window) * col("prices")
    log_ratios = aggregate_measures(
        filter_priced(filter_dated(listings)), *SERIES_KEYS, "date"
    ).select(
        "fornecedor",
        "date",
        lag("date").over(series_window).alias("since"),
        when(
            (3 * current_scaled >= 2 * previous_scaled)
            & (2 * current_scaled <= 3 * previous_scaled),
            log(current_scaled / previous_scaled),
        ).alias("log_ratio"),
    )
    period_totals = log_ratios.groupBy("fornecedor", "date", "since").agg(
        count("log_ratio").alias("matched"), F.sum("log_ratio").alias("log_sum")
    )

    store_window = Window.partitionBy("fornecedor").orderBy(unix_date("date"))
    previous_day = F.max("date").over(
        store_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    def sum_since_previous_day(column: str) -> Column:
        return coalesce(
            F.sum(when(col("since") == col("previous_day"), col(column))), lit(0)
        )

    links = (
        period_totals.withColumn("previous_day", previous_day)
        .groupBy("fornecedor", "date")
        .agg(
            sum_since_previous_day("matched").alias("matched"),
            sum_since_previous_day("log_sum").alias("log_sum"),
        )
    )
    log_link = col("log_sum") / greatest("matched", lit(1))
    price_index = 100 * exp(F.sum(log_link).over(store_window))
    return links.select(
        "fornecedor",
        "date",
        "matched",
        exp(log_link).alias("link"),
        price_index.alias("price_index"),
    )


def _merge_runs(
    runs: DataFrame, partition_keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Per key, fill null ``previous_price`` and ``valid_to`` from adjacent runs and merge consecutive equal prices."""
    run_window = Window.partitionBy(*partition_keys).orderBy(
        "valid_from", "first_id_list"
    )
    filled_runs = runs.repartition(num_partitions, *partition_keys).withColumns(
        {
            "previous_price": coalesce("previous_price", lag("price").over(run_window)),
            "valid_to": coalesce("valid_to", lead("valid_from").over(run_window)),
            "place": row_number().over(run_window),
        }
    )
    run_id = count_if(col("price") != col("previous_price")).over(
        run_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        filled_runs.withColumn("run", run_id)
        .groupBy(*partition_keys, "run", "price")
        .agg(
            *[
                min_by(name, "place").alias(name)
                for name in ("first_id_list", "previous_price", "valid_from")
            ],
            max_by("valid_to", "place").alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
    )
