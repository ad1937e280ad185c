"""Repair a warehouse that has no enforced constraints: merge duplicate dimension rows and quarantine orphaned rows.

Audit and quarantine records are written first, then the listings, then the dimensions, starting with sellers. An
interruption at any point loses no rows and breaks no valid foreign keys, and the next run completes the repair.
"""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    lit,
    struct,
    when,
)

from pricewatch import schemas
from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import materialize, scratch_scope
from pricewatch.runtime.session import run_concurrently
from pricewatch.sources.tables import Table
from pricewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MERGED_IDS = schemas.schema(
    table_name=schemas.TEXT, id=schemas.ID, replaced_by=schemas.ID
)
REPAIRED_LISTINGS = schemas.schema(schemas.LISTINGS, action=schemas.TEXT)

_MISSING_KEY_REASONS = {
    "fk_product": "missing_product",
    "fk_seller": "missing_seller",
    "fk_fornecedor": "missing_store",
}


class RepairRecords(NamedTuple):
    """Audit tables covering all repairs of a warehouse: merged ids, and quarantined rows with their ``reason``."""

    merged_ids: Table
    quarantined_listings: Table
    quarantined_sellers: Table


def repair_warehouse(warehouse: Warehouse) -> RepairRecords:
    """Restore natural key uniqueness and referential integrity. Nothing is written if both already hold.

    Rows sharing a natural key are merged into the lowest id, stores before sellers. Sellers without a store and
    listings without a product, seller or store are quarantined. Rewritten listings have an ``action`` of
    'repointed' or 'kept'. The audit tables are stored in the warehouse's ``repairs`` folder.
    """
    repairs_dir = warehouse.location / "repairs"
    records = RepairRecords(
        Table(repairs_dir / "merged_ids", MERGED_IDS),
        Table(
            repairs_dir / "quarantined_listings",
            schemas.schema(schemas.LISTINGS, reason=schemas.TEXT),
        ),
        Table(
            repairs_dir / "quarantined_sellers",
            schemas.schema(schemas.SELLERS, reason=schemas.TEXT),
        ),
    )
    star, spark = warehouse.read(), warehouse.spark
    with scratch_scope():
        store_ids, product_ids = run_concurrently(
            spark,
            lambda: _map_to_survivor_ids(star.stores, "code"),
            lambda: _map_to_survivor_ids(star.products, "code"),
        )
        sellers = skew_join(
            star.sellers,
            store_ids.toDF("fk_fornecedor", "store"),
            ["fk_fornecedor"],
            "left",
            row_id="name",
        )
        orphaned_sellers = sellers.filter(col("store").isNull()).withColumn(
            "reason", lit("missing_store")
        )
        valid_sellers = sellers.dropna(subset="store").select(
            "id_seller", "name", col("store").alias("fk_fornecedor")
        )
        seller_ids = _map_to_survivor_ids(valid_sellers, "name", "fk_fornecedor")

        merges = [
            ids.filter("id != survivor")
            .select(lit(name), "id", "survivor")
            .toDF(*MERGED_IDS.names)
            for name, ids in {
                "fornecedores": store_ids,
                "sellers": seller_ids,
                "products": product_ids,
            }.items()
        ]
        run_concurrently(
            spark,
            lambda: _append_missing_rows(
                records.merged_ids, merges[0].union(merges[1]).union(merges[2])
            ),
            lambda: _append_missing_rows(records.quarantined_sellers, orphaned_sellers),
        )
        id_mappings = {
            "fk_product": product_ids,
            "fk_seller": seller_ids,
            "fk_fornecedor": store_ids,
        }
        _repair_listings(warehouse.listings, id_mappings, records.quarantined_listings)
        _deduplicate_dimension(warehouse.sellers, valid_sellers, seller_ids)
        run_concurrently(
            spark,
            lambda: _deduplicate_dimension(
                warehouse.products, star.products, product_ids
            ),
            lambda: _deduplicate_dimension(warehouse.stores, star.stores, store_ids),
        )
    return records


def _map_to_survivor_ids(dimension: DataFrame, *natural_key: str) -> DataFrame:
    """Map each dimension ``id`` to its ``survivor``, the lowest id with the same natural key."""
    keys = dimension.select(col(dimension.columns[0]).alias("id"), *natural_key)
    key_stats = keys.groupBy(*natural_key).agg(
        F.min("id").alias("survivor"), count("*").alias("rows")
    )
    joined = skew_join(
        keys, key_stats.filter("rows > 1"), natural_key, "left", row_id="id"
    )
    return materialize(
        joined.select("id", coalesce("survivor", "id").alias("survivor"))
    )


def _repair_listings(
    table: Table, id_mappings: dict[str, DataFrame], quarantine: Table
) -> None:
    """Remap foreign keys to their survivor ids and quarantine orphaned listings.

    The few invalid keys are found first to avoid joining the listings to the full dimensions.
    """
    schema = table.stored_schema()
    listings = table.read(schema=schema)

    def find_invalid_keys(key: str) -> DataFrame:
        referenced = (
            listings.select(col(key).alias("id"))
            .distinct()
            .join(id_mappings[key], "id", "left")
        )
        invalid = referenced.filter(~equal_null("id", "survivor")).select(
            "id", struct("survivor")
        )
        return materialize(invalid.toDF(key, f"{key}_fault"))

    def is_orphaned(key: str) -> Column:
        return col(f"{key}_fault").isNotNull() & col(f"{key}_fault.survivor").isNull()

    all_invalid_keys = run_concurrently(
        listings.sparkSession, *(partial(find_invalid_keys, key) for key in id_mappings)
    )
    if all(invalid_keys.isEmpty() for invalid_keys in all_invalid_keys):
        return
    flagged = listings
    for key, invalid_keys in zip(id_mappings, all_invalid_keys):
        flagged = flagged.join(invalid_keys, key, "left")
    reasons = (when(is_orphaned(key), _MISSING_KEY_REASONS[key]) for key in id_mappings)
    flagged = flagged.withColumn("reason", concat_ws(",", *reasons))
    is_valid = coalesce(*(f"{key}_fault" for key in id_mappings)).isNull()
    invalid_listings = materialize(flagged.filter(~is_valid))
    _append_missing_rows(quarantine, invalid_listings.filter("reason != ''"))

    def apply_repairs(df: DataFrame) -> DataFrame:
        new_keys = {key: coalesce(f"{key}_fault.survivor", key) for key in id_mappings}
        action = when(is_valid, "kept").otherwise("repointed")
        repaired = df.filter("reason = ''").withColumns(new_keys | {"action": action})
        return repaired.select(*dict.fromkeys([*schema.names, "action"]))

    _replace(
        table,
        apply_repairs(flagged),
        altered=(invalid_listings, apply_repairs(invalid_listings)),
    )


def _deduplicate_dimension(table: Table, df: DataFrame, id_mapping: DataFrame) -> None:
    deduplicated = (
        df.join(id_mapping, col(df.columns[0]) == col("id"))
        .filter("id = survivor")
        .select(*df.columns)
    )
    if not table.read().subtract(deduplicated).isEmpty():
        _replace(table, deduplicated)


def _replace(
    table: Table, df: DataFrame, altered: tuple[DataFrame, DataFrame] | None = None
) -> None:
    table.replace(df, altered=altered)
    log.info("Repaired %s", table.location.path)


def _append_missing_rows(table: Table, df: DataFrame) -> None:
    """Append rows, skipping any already recorded by an interrupted repair."""
    new_rows = materialize(df.select(*table.schema.names).subtract(table.read()))
    if not new_rows.isEmpty():
        log.info(
            "Recorded %d rows in %s", table.append(new_rows).count, table.location.path
        )
