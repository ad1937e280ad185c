"""Warehouse load and maintenance queries. Each query works on its own copy and reads back what it wrote."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricewatch import schemas
from pricewatch.operators import dimensions
from pricewatch.operators.snapshots import conform_snapshot, with_natural_keys
from pricewatch.operators.star import (
    OBSERVATION_COLUMNS,
    PRODUCT_COLUMNS,
    replace_ids_with_natural_keys,
)
from pricewatch.plans import collect, daily_summary, load, repair, upkeep
from pricewatch.queries.inputs import (
    create_output_folder,
    read_star,
    extract_archive_to_folder,
    create_warehouse_copy,
)
from pricewatch.runtime.scratch import materialize
from pricewatch.runtime.sizes import repartition_small_input
from pricewatch.sources import pushdown
from pricewatch.sources.database import DatabaseWarehouse
from pricewatch.sources.tables import Table, read_table
from pricewatch.sources.warehouse import Warehouse
from pricewatch.streaming.landing import (
    refresh_from_folder,
    start_folder_load,
    streamed_listings,
)
from pricewatch.streaming.replay import in_loads, replay_archive, replay_loads
from pricewatch.vocabulary import CASE_ACCENT_INSENSITIVE_COLLATION, TIME_FORMATS

_LOADED_COLUMNS = (*OBSERVATION_COLUMNS, "store_code", "seller_name", "product_code")


def load_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw snapshot rows and return the appended listings with their dimension attributes."""
    warehouse = create_warehouse_copy(spark, data_dir)
    return _resolve_natural_keys(
        warehouse, load.load_snapshot(warehouse, _rows(spark, data_dir)).listings
    )


def bucketed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two successive loads into a warehouse with bucketed keys and return the appended listings with their IDs."""
    warehouse = create_warehouse_copy(spark, data_dir)
    upkeep.index_keys(warehouse)
    for batch in in_loads(_rows(spark, data_dir), 2):
        load.load_snapshot(warehouse, batch)
    return warehouse.listings.read_batches(warehouse.listings.batches()).select(
        *schemas.LISTINGS.names
    )


def collated_seller_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with case- and accent-insensitive seller matching and return each new listing with its stored seller."""
    warehouse = create_warehouse_copy(spark, data_dir)
    rules = dimensions.LoadRules(seller_collation=CASE_ACCENT_INSENSITIVE_COLLATION)
    is_new = (col("id_seller") > warehouse.sellers.highest_id()).alias("seller_is_new")
    result = load.load_snapshot(
        warehouse, _rows(spark, data_dir), keep=["row_id"], rules=rules
    )
    enriched = _resolve_natural_keys(warehouse, result.listings, "row_id", "id_seller")
    return enriched.select(
        "row_id",
        "store_code",
        "product_code",
        "price",
        "id_seller",
        "seller_name",
        is_new,
    )


def collect_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end collection from the watchlist and stored pages, and return the appended listings."""
    warehouse = create_warehouse_copy(spark, data_dir)
    result = collect.collect_and_load(
        warehouse,
        f"{data_dir}/watchlist.parquet",
        f"{data_dir}/page_fetches.parquet",
        create_output_folder(spark),
    )
    return _resolve_natural_keys(warehouse, result.listings)


def bulk_load_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a snapshot folder, tolerating mixed layouts and corrupt files, and return the appended listings."""
    warehouse = create_warehouse_copy(spark, data_dir)
    result = load.load_folder(
        warehouse, extract_archive_to_folder(spark, data_dir, "snapshot_files")
    )
    return _resolve_natural_keys(warehouse, result.listings)


def incremental_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshot files in batches, restarting the stream for each batch, and return the appended listings."""
    warehouse = create_warehouse_copy(spark, data_dir)
    archive = read_table(spark, data_dir, "snapshot_files")
    for folder in replay_archive(archive, create_output_folder(spark)):
        start_folder_load(warehouse, folder, arrivals=archive).query.awaitTermination()
    source_cols = schemas.SOURCE.names
    return _resolve_natural_keys(
        warehouse, streamed_listings(warehouse), *source_cols
    ).select(*source_cols, *_LOADED_COLUMNS)


def periodic_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files into a database that requires listing timestamps, marking each row 'inserted' or 'refused'.

    The database is a copy of the warehouse. A load runs after each batch of files and also rewrites the rankings.
    """
    archive = read_table(spark, data_dir, "snapshot_files")
    output_dir = create_output_folder(spark)
    with DatabaseWarehouse.trial(read_star(spark, data_dir)) as database:
        database.require_times()
        for folder in replay_archive(archive, create_output_folder(spark)):
            refresh_from_folder(
                database,
                folder,
                output_dir,
                time_formats=TIME_FORMATS,
                arrivals=archive,
            )
        inserted = database.listings.traced().withColumn("outcome", lit("inserted"))
        rejected = (
            database.listings.refused()
            .drop("message")
            .withColumn("outcome", lit("refused"))
        )
        audit_cols = (*schemas.SOURCE.names, "outcome")
        return materialize(
            _resolve_natural_keys(
                database, inserted.unionByName(rejected), *audit_cols
            ).select(*audit_cols, *_LOADED_COLUMNS)
        )


def distinct_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads into a database with a unique constraint, marking each listing 'inserted' or 'refused'.

    The unique key is product, seller and timestamp. The database starts with the warehouse's dimensions and no
    listings.
    """
    star = read_star(spark, data_dir)
    with DatabaseWarehouse.trial(
        replace(star, listings=star.listings.limit(0))
    ) as database:
        database.require_distinct_visits()
        for batch in in_loads(_rows(spark, data_dir), 2):
            load.load_snapshot(database, batch)
        inserted = database.listings.read().select(
            lit("inserted").alias("outcome"), *schemas.LISTINGS.names[1:]
        )
        rejected = database.listings.refused().select(
            lit("refused"), *schemas.LISTINGS.names[1:]
        )
        return materialize(inserted.union(rejected))


def load_missing_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an idempotent load that skips observations already in the warehouse, and return the appended listings."""
    warehouse = create_warehouse_copy(spark, data_dir)
    result = load.load_missing_observations(
        warehouse, repartition_small_input(_rows(spark, data_dir))
    )
    enriched = _resolve_natural_keys(warehouse, result.listings, "row_id")
    return enriched.select(
        "row_id", "product_code", "store_code", "url", "created_at", "price"
    )


def load_and_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return both rankings it writes, covering existing and newly loaded listings."""
    warehouse = create_warehouse_copy(spark, data_dir)
    return _union_rankings(
        upkeep.load_and_rank(
            warehouse, _rows(spark, data_dir), create_output_folder(spark)
        )
    )


def upsert_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store dimension after inserting new stores from the incoming observations."""
    warehouse = create_warehouse_copy(spark, data_dir)
    return _run_upsert(
        load.upsert_stores,
        warehouse,
        warehouse.stores,
        _read_observations(spark, data_dir),
    )


def upsert_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension after inserting new (seller name, store) pairs."""
    warehouse = create_warehouse_copy(spark, data_dir)
    return _run_upsert(
        load.upsert_sellers,
        warehouse,
        warehouse.sellers,
        _read_observations(spark, data_dir),
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after inserting new products, with attributes from each one's first-seen title."""
    warehouse = create_warehouse_copy(spark, data_dir)
    return _run_upsert(
        load.upsert_products,
        warehouse,
        warehouse.products,
        _read_observations(spark, data_dir),
    )


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each observation's store, seller and product IDs before loading; null where no dimension row exists."""
    star = read_star(spark, data_dir)
    resolved = dimensions.resolve_foreign_keys(
        _read_observations(spark, data_dir),
        dimensions.store_ids(star.stores),
        dimensions.seller_ids(star.sellers),
        dimensions.product_ids(star.products),
    )
    return resolved.select("row_id", "fk_fornecedor", "fk_seller", "fk_product")


def database_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the warehouse to a relational database and push down the star join for all stores' listings.

    Uses the configured database, or an embedded one if none is configured. The tables are uniquely named and
    dropped afterwards, leaving the database unchanged.
    """
    with DatabaseWarehouse.trial(read_star(spark, data_dir)) as database:
        return materialize(pushdown.star_join(database))


def database_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return both rankings from a database copy of the warehouse, using aggregate pushdown."""
    with DatabaseWarehouse.trial(read_star(spark, data_dir)) as database:
        return _union_rankings(
            upkeep.rank_warehouse(database, create_output_folder(spark))
        )


def database_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices and ratings per product and tracked store, updated after each database load."""
    star = read_star(spark, data_dir)
    summary_dir = create_output_folder(spark)
    with DatabaseWarehouse.trial(
        replace(star, listings=star.listings.limit(0))
    ) as database:
        for batch in in_loads(star.listings, 3):
            database.listings.fill(batch)
            daily_summary.update_daily_summary(database, summary_dir)
    return daily_summary.read_daily_summary(spark, summary_dir)


def compact_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings into an empty warehouse in small batches, then compact them into daily partitions."""
    warehouse = Warehouse(spark, create_output_folder(spark))
    replay_loads(read_table(spark, data_dir, "listings"), warehouse.listings, loads=20)
    return upkeep.compact_listings(warehouse)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the warehouse and return each listing marked 'kept', 'repointed' or 'quarantined'."""
    warehouse = create_warehouse_copy(spark, data_dir)
    quarantined = repair.repair_warehouse(warehouse).quarantined_listings.read()
    valid = (
        warehouse.listings.read(schema=repair.REPAIRED_LISTINGS)
        .drop("date", "month")
        .fillna({"action": "kept"})
    )
    return valid.union(
        quarantined.drop("reason").withColumn("action", lit("quarantined"))
    )


def deduplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the listings table without the duplicates left by reloads and return it."""
    return upkeep.deduplicate_listings(create_warehouse_copy(spark, data_dir))


def purge_suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete listings whose prices are likely instalments, banner prices or parsing errors, and return the rest."""
    warehouse = create_warehouse_copy(spark, data_dir)
    upkeep.purge_suspect_prices(warehouse)
    return warehouse.listings.read().select(*schemas.LISTINGS.names)


def merge_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price per URL after upserting new observations into the warehouse's latest prices."""
    listings = read_star(spark, data_dir).listings
    return upkeep.merge_current_offers(
        listings, _rows(spark, data_dir), create_output_folder(spark)
    )


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_rows")


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_natural_keys(
        conform_snapshot(repartition_small_input(_rows(spark, data_dir)))
    )


def _resolve_natural_keys(
    warehouse: load.AnyWarehouse, listings: DataFrame, *extra_cols: str
) -> DataFrame:
    return replace_ids_with_natural_keys(
        replace(warehouse.read(), listings=listings), extra_cols
    )


def _union_rankings(rankings: dict[str, DataFrame]) -> DataFrame:
    def select_ranking(name: str, value_col: str) -> DataFrame:
        df = rankings[f"{name}_products"]
        return df.select(
            lit(name).alias("ranking"),
            "position",
            *PRODUCT_COLUMNS,
            col(value_col).alias("value"),
        )

    return select_ranking("cheapest", "price").unionByName(
        select_ranking("best_rated", "avaliacao")
    )


def _run_upsert(
    upsert: Callable, warehouse: Warehouse, table: Table, observations: DataFrame
) -> DataFrame:
    existing = table.read().withColumn("is_new", lit(False))
    upsert(warehouse, observations)
    return existing.unionByName(
        table.read_batches(table.batches()).withColumn("is_new", lit(True))
    )
