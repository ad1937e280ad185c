"""Like-for-like comparisons of stores and sellers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from pricewatch import schemas
from pricewatch.functions.money import to_hundredths
from pricewatch.functions.stores import canonical_store
from pricewatch.functions.times import delivery_days, seconds_between
from pricewatch.operators.skew import skew_join, with_preceding_max
from pricewatch.operators.star import filter_dated, filter_priced, total_price
from pricewatch.runtime.scratch import materialize
from pricewatch.runtime.sizes import materialize_if_shuffled
from pricewatch.vocabulary import KABUM, MAGALU, TRACKED_STORES, Store


def store_price_gap(
    listings: DataFrame, first: Store = MAGALU, second: Store = KABUM
) -> DataFrame:
    """Return two stores' mean prices, their ratio and the cheaper store for each product and day priced by both."""

    def store_price(store: Store) -> Column:
        return when(col("fornecedor") == store.name, col("price"))

    by_product_day = filter_priced(filter_dated(listings)).groupBy("id_product", "date")
    daily_totals = by_product_day.agg(
        F.sum(store_price(first)).alias("first_sum"),
        count(store_price(first)).alias("first_count"),
        F.sum(store_price(second)).alias("second_sum"),
        count(store_price(second)).alias("second_count"),
    ).dropna()
    # Cross-multiply the sums and counts as decimals so that the means compare exactly at any price.
    left = col("first_sum") * col("second_count")
    right = col("second_sum") * col("first_count")
    return daily_totals.select(
        "id_product",
        "date",
        (to_hundredths(col("first_sum")) / (100 * col("first_count"))).alias(
            f"{first.site}_price"
        ),
        (to_hundredths(col("second_sum")) / (100 * col("second_count"))).alias(
            f"{second.site}_price"
        ),
        (to_hundredths(left) / to_hundredths(right)).alias("ratio"),
        when(left < right, first.name)
        .when(left > right, second.name)
        .otherwise("tie")
        .alias("cheaper"),
    )


def rival_price_as_of(
    listings: DataFrame,
    max_age_hours: int = 168,
    first: Store = MAGALU,
    second: Store = KABUM,
) -> DataFrame:
    """Join each priced listing of two stores to the other store's latest price for the product at that time.

    This as-of join never builds candidate pairs. Each listing is added to its own store's timeline as a quote
    and to the other store's as a probe row, and each probe takes the last quote that sorts before it.
    """
    store_listings = filter_priced(filter_dated(listings)).filter(
        col("fornecedor").isin(first.name, second.name)
    )
    store_listings = materialize_if_shuffled(
        store_listings.select(
            "id_product", "fornecedor", "created_at", "id_list", "price"
        )
    )
    is_probe = col("asks")
    is_first_store = col("fornecedor") == first.name
    timelines = store_listings.withColumn("asks", explode(lit([False, True]))).select(
        "id_product",
        (is_first_store != is_probe).alias("side"),
        "created_at",
        "asks",
        "id_list",
        "price",
    )
    quote = when(~is_probe, struct("created_at", "id_list", "price"))
    with_latest_quote = with_preceding_max(
        timelines,
        "rival",
        quote,
        ["id_product", "side"],
        ["created_at", "asks", "id_list"],
    )

    cutoff = col("created_at") - make_dt_interval(hours=lit(max_age_hours))
    rival_quote = when(col("rival.created_at") >= cutoff, col("rival"))
    return with_latest_quote.filter(is_probe).select(
        "id_list",
        "id_product",
        when(col("side"), second.name).otherwise(first.name).alias("fornecedor"),
        "price",
        rival_quote["id_list"].alias("rival_id_list"),
        rival_quote["price"].alias("rival_price"),
        seconds_between(rival_quote["created_at"], col("created_at")).alias(
            "age_seconds"
        ),
        (col("price") - rival_quote["price"]).cast(schemas.MONEY).alias("difference"),
    )


def best_offer_wins(listings: DataFrame, sellers: DataFrame) -> DataFrame:
    """Count how often each seller's last daily price, including shipping, was the lowest among competing sellers.

    Takes the stored listings of all stores. The winner for each product and day is found by aggregation, so
    a product may have any number of sellers.
    """
    offers = filter_priced(filter_dated(listings)).withColumnRenamed(
        "fk_seller", "id_seller"
    )
    group_keys = ["fk_product", "date"]
    offer_total = col("bid")
    seller_id = col("id_seller")
    latest_offers = materialize(
        offers.groupBy(*group_keys, seller_id)
        .agg(
            max_by(to_hundredths(total_price()), struct("created_at", "id_list")).alias(
                "bid"
            )
        )
        .join(sellers, "id_seller", "left_semi")
    )
    # The lowest total is tied if and only if ascending and descending id tie-breaks select different sellers.
    first_winner, last_winner = (
        min_by(seller_id, struct(offer_total, tie_break))
        for tie_break in (seller_id, bitwise_not(seller_id))
    )
    best_offers = (
        latest_offers.groupBy(*group_keys)
        .agg(
            F.min(offer_total).alias("lowest"),
            (first_winner != last_winner).alias("is_tied"),
            count("*").alias("bidders"),
        )
        .filter(col("bidders") > 1)
    )
    competing_offers = skew_join(
        latest_offers, best_offers, group_keys, row_id="id_seller"
    )
    is_lowest = offer_total == col("lowest")
    is_tied = col("is_tied")
    seller_stats = competing_offers.groupBy("id_seller").agg(
        count("*").alias("contests"),
        count_if(is_lowest & ~is_tied).alias("sole_wins"),
        count_if(is_lowest & is_tied).alias("shared_wins"),
        (count_if(is_lowest) / count("*")).alias("win_rate"),
    )
    return sellers.select("id_seller", col("name").alias("seller")).join(
        seller_stats, "id_seller"
    )


def shipping_and_delivery(
    listings: DataFrame,
    store_table: DataFrame,
    stores: Sequence[Store] = TRACKED_STORES,
) -> DataFrame:
    """Aggregate shipping cost, free shipping share and promised delivery days by store and month."""
    store_names = store_table.select(
        col("id_fornecedor").alias("fk_fornecedor"),
        canonical_store(col("name"), stores).alias("fornecedor"),
    )
    store_listings = skew_join(
        filter_dated(listings), store_names, ["fk_fornecedor"], row_id="id_list"
    )
    shipping_cost = col("frete_price")
    quote_count = count("frete_price")
    return (
        store_listings.withColumn("days", delivery_days(col("prazo_entrega")))
        .groupBy("fornecedor", "month")
        .agg(
            count("*").alias("listings"),
            quote_count.alias("quoted"),
            try_divide(count_if(shipping_cost == 0), quote_count).alias("free_share"),
            try_divide(F.sum(to_hundredths(shipping_cost)), 100 * quote_count).alias(
                "mean_shipping"
            ),
            count("days").alias("with_days"),
            avg("days").alias("mean_days"),
        )
    )
