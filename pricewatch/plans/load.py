"""Load snapshots into the warehouse.

Dimensions are written before the listings that reference them, and each write is atomic. An interrupted
load therefore leaves at most some dimension rows, which the next load reuses.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pricewatch.operators import dimensions
from pricewatch.operators.dimensions import KeyAssignment, LoadRules
from pricewatch.operators.numbering import number_rows
from pricewatch.operators.snapshots import (
    conform_snapshot,
    deduplicate_observations,
    with_natural_keys,
)
from pricewatch.runtime.scratch import materialize
from pricewatch.runtime.session import run_concurrently
from pricewatch.runtime.sizes import collect_pushdown_values
from pricewatch.sources.database import DatabaseTable, DatabaseWarehouse
from pricewatch.sources.snapshot_files import union_snapshots
from pricewatch.sources.tables import Table
from pricewatch.sources.warehouse import Warehouse, get_load_batch_prefix
from pricewatch.vocabulary import SNAPSHOT_PATTERNS

log = logging.getLogger(__name__)

AnyWarehouse = Warehouse | DatabaseWarehouse


@dataclass(frozen=True)
class LoadResult:
    """The listings appended by a load, with row counts by outcome.

    Of the rows ``read``, those with a title and a store are ``kept``. Each of these is ``inserted``,
    ``skipped`` as a duplicate, or ``failed`` because the database rejected it or its store, seller or product.
    Every failed row is recorded in the database's ``refused`` listings with its error message.
    """

    listings: DataFrame
    read: int
    kept: int
    inserted: int
    skipped: int = 0

    @property
    def failed(self) -> int:
        return self.kept - self.inserted - self.skipped

    def __str__(self) -> str:
        return (
            f"{self.read} rows read, {self.kept} kept, {self.inserted} inserted, "
            f"{self.skipped} skipped, {self.failed} failed"
        )


class _DimensionUpsertResult(NamedTuple):
    """A dimension's natural key to id mapping, inserted row count and database error for each rejected key."""

    ids: DataFrame
    count: int
    refusals: DataFrame | None = None


def upsert_stores(warehouse: AnyWarehouse, observations: DataFrame) -> int:
    """Insert missing stores from observations with natural keys and return the number inserted."""
    return _upsert_stores(warehouse, observations, "row_id").count


def upsert_sellers(
    warehouse: AnyWarehouse, observations: DataFrame, rules: LoadRules = LoadRules()
) -> int:
    """Insert missing stores, then missing sellers, and return the number of sellers inserted."""
    _, sellers = _upsert_stores_and_sellers(warehouse, observations, "row_id", rules)
    return sellers.count


def upsert_products(
    warehouse: AnyWarehouse, observations: DataFrame, rules: LoadRules = LoadRules()
) -> int:
    """Insert missing products from observations with natural keys and return the number inserted."""
    return _upsert_products(warehouse, observations, "row_id", rules).count


def load_snapshot(
    warehouse: AnyWarehouse,
    snapshot: DataFrame,
    order_by: Sequence[Column | str] = ("row_id",),
    *,
    keep: Sequence[str] = (),
    default_time: Column | None = None,
    time_formats: Sequence[str] = (),
    batch: str | None = None,
    rules: LoadRules = LoadRules(),
) -> LoadResult:
    """Append one listing for each complete snapshot row, including duplicates.

    ``order_by`` determines which spelling takes precedence and the order in which ids are assigned. Columns in
    ``keep`` are stored with the listings for lineage. Passing a ``batch`` name makes the call idempotent.
    ``rules`` defines seller name matching and the known brands. The remaining arguments are passed
    to ``conform_snapshot``.
    """
    if batch and warehouse.listings.has_batch(batch):
        return LoadResult(
            warehouse.listings.read().limit(0), read=0, kept=0, inserted=0
        )
    # Sort before cleaning so that the sort samples raw columns and each row is cleaned and counted only once.
    metrics = Observation()
    ordered = snapshot.orderBy(*order_by).observe(
        metrics, F.count(lit(1)).alias("rows")
    )
    observations = with_natural_keys(
        conform_snapshot(ordered, keep, default_time, time_formats)
    )
    result = _append_observations(warehouse, observations, keep, rules, batch)
    # If no row can be complete, the optimizer may prune the scan along with the observed count.
    return _log_load_result(
        replace(result, read=metrics.get["rows"] if result.kept else snapshot.count())
    )


def load_folder(
    warehouse: AnyWarehouse,
    folder: str,
    patterns: Sequence[str] = SNAPSHOT_PATTERNS,
    time_formats: Sequence[str] = (),
    rules: LoadRules = LoadRules(),
) -> LoadResult:
    """Union a folder's CSV and workbook snapshots by column name and load them in file name order.

    A column's fallback is used only if the column is missing from every file. If ``time_formats`` is given,
    collection timestamps may also use one of those formats or be workbook date cells.
    """
    unioned, missing_columns = union_snapshots(
        warehouse.spark, folder, patterns, date_cells=bool(time_formats)
    )
    snapshot = unioned.drop(*missing_columns)
    return load_snapshot(
        warehouse,
        snapshot,
        ["file_name", "row_no"],
        time_formats=time_formats,
        rules=rules,
    )


def load_missing_observations(
    warehouse: AnyWarehouse, snapshot: DataFrame, rules: LoadRules = LoadRules()
) -> LoadResult:
    """Deduplicate observations, keeping the lowest ``row_id``, and append those not yet in the warehouse.

    The load is idempotent, so it is safe to rerun or to retry after an interruption.
    """
    deduplicated = deduplicate_observations(
        with_natural_keys(conform_snapshot(snapshot))
    )
    metrics = Observation()
    observations = materialize(
        deduplicated.observe(metrics, F.sum("deliveries").alias("rows"))
    )
    rows_read = snapshot.count()
    rows_kept = metrics.get["rows"] or 0
    new_observations = materialize(
        dimensions.filter_new_observations(observations, warehouse.read_settled())
    )
    result = _append_observations(
        warehouse, new_observations.orderBy("row_id"), ["row_id"], rules
    )
    return _log_load_result(
        replace(result, read=rows_read, kept=rows_kept, skipped=rows_kept - result.kept)
    )


def _append_observations(
    warehouse: AnyWarehouse,
    ordered: DataFrame,
    keep: Sequence[str],
    rules: LoadRules,
    batch: str | None = None,
) -> LoadResult:
    """Load observations that already have natural keys and are sorted in load order."""
    warehouse.merge_batches()
    max_id = warehouse.listings.highest_id()
    (observations, row_count), label = number_rows(
        ordered, "id_list", after=max_id
    ), get_load_batch_prefix(max_id)
    (stores, sellers), products = run_concurrently(
        warehouse.spark,
        lambda: _upsert_stores_and_sellers(
            warehouse, observations, "id_list", rules, label
        ),
        lambda: _upsert_products(warehouse, observations, "id_list", rules, label),
    )
    rejections = [
        result.refusals
        for result in (stores, sellers, products)
        if result.refusals is not None
    ]
    lookups = stores.ids, sellers.ids, products.ids, *rejections
    resolved = dimensions.resolve_foreign_keys(observations, *lookups, row_id="id_list")
    if rejections:
        resolved = resolved.withColumn(
            "message", coalesce(*(df.columns[-1] for df in rejections))
        )
    listings = dimensions.select_listing_columns(
        resolved, [*keep, "message"] if rejections else keep
    )
    appended, inserted_count = (
        warehouse.listings.append(listings, batch)
        if row_count or batch
        else (listings, 0)
    )
    return LoadResult(appended, row_count, row_count, inserted_count)


def _upsert_stores(
    warehouse: AnyWarehouse, observations: DataFrame, order_by: str, label: str = ""
) -> _DimensionUpsertResult:
    table = warehouse.stores
    existing = _candidates(
        warehouse, table, observations.select(col("store_code").alias("code"))
    )
    return _insert_dimension_rows(
        table,
        dimensions.assign_store_ids(
            observations, existing, table.highest_id(), order_by
        ),
        label,
    )


def _upsert_stores_and_sellers(
    warehouse: AnyWarehouse,
    observations: DataFrame,
    order_by: str,
    rules: LoadRules,
    label: str = "",
) -> tuple[_DimensionUpsertResult, _DimensionUpsertResult]:
    stores = _upsert_stores(warehouse, observations, order_by, label)
    table = warehouse.sellers
    with_store = dimensions.resolve_foreign_keys(
        observations, stores.ids, row_id=order_by
    ).dropna(subset="fk_fornecedor")
    lookup_keys = with_store.select(col("seller_name").alias("name"), "fk_fornecedor")
    existing = _candidates(warehouse, table, lookup_keys, rules.seller_collation)
    sellers = dimensions.assign_seller_ids(
        with_store, existing, table.highest_id(), order_by, rules.seller_collation
    )
    return stores, _insert_dimension_rows(table, sellers, label)


def _upsert_products(
    warehouse: AnyWarehouse,
    observations: DataFrame,
    order_by: str,
    rules: LoadRules,
    label: str = "",
) -> _DimensionUpsertResult:
    table = warehouse.products
    existing = _candidates(
        warehouse, table, observations.select(col("product_code").alias("code"))
    )
    return _insert_dimension_rows(
        table,
        dimensions.assign_product_ids(
            observations, existing, table.highest_id(), order_by, rules.brands
        ),
        label,
    )


def _candidates(
    warehouse: AnyWarehouse,
    table: Table | DatabaseTable,
    lookup_keys: DataFrame,
    collation: str | None = None,
) -> DataFrame:
    """Return existing dimension rows that may match the given natural keys. Other rows are never shuffled."""
    if collation:
        return dimensions.scan_for_keys(table.read(), lookup_keys, collation)
    if isinstance(warehouse, Warehouse):
        return warehouse.key_indexes[table].candidates(lookup_keys)
    pushdown_values = collect_pushdown_values(
        lookup_keys.select(lookup_keys.columns[0]).distinct()
    )
    existing = (
        table.read()
        if pushdown_values is None
        else table.read_like(lookup_keys.columns[0], pushdown_values)
    )
    return dimensions.scan_for_keys(existing, lookup_keys)


def _insert_dimension_rows(
    table: Table | DatabaseTable, assignment: KeyAssignment, label: str
) -> _DimensionUpsertResult:
    """Insert an assignment's new rows. Keys rejected by the database map to an error message instead of an id."""
    ids, new_rows, new_count = assignment
    inserted_rows, inserted_count = (
        table.append(new_rows, label=label) if new_count else (new_rows, 0)
    )
    if inserted_count == new_count:
        return _DimensionUpsertResult(ids, inserted_count)
    *keys, foreign_key = ids.columns
    rejected = table.refused().join(
        new_rows.subtract(inserted_rows), new_rows.columns, "left_semi"
    )
    errors = rejected.groupBy(col(table.id_column).alias(foreign_key)).agg(
        F.max("message").alias("message")
    )
    with_errors = materialize(ids.join(errors, foreign_key, "left"))
    rejections = with_errors.dropna(subset="message").select(
        *keys, col("message").alias(f"{foreign_key}_message")
    )
    return _DimensionUpsertResult(
        with_errors.filter(col("message").isNull()).select(*ids.columns),
        inserted_count,
        rejections,
    )


def _log_load_result(result: LoadResult) -> LoadResult:
    log.info("Load finished: %s", result)
    return result
