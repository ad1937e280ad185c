"""Derive new store, seller and product dimension rows from observations, and resolve their foreign keys.

Observations must have their natural keys and a unique ordering column. The first observation of a new key
supplies the new row's attributes, ids continue from ``max_id``, the highest one in use, and existing rows
are never updated. A duplicated natural key resolves to its minimum id. An existing dimension only needs its
id and natural key columns, and only the rows for the keys in the current batch.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    collect_set,
    min_by,
    struct,
    substring,
    xxhash64,
)

from pricewatch import schemas
from pricewatch.functions.times import calendar_columns
from pricewatch.functions.titles import product_brand, product_model, product_variant
from pricewatch.operators.bloom import bloom_semi_join
from pricewatch.operators.brands import brands_and_models
from pricewatch.operators.numbering import number_rows
from pricewatch.operators.skew import skew_join
from pricewatch.operators.snapshots import DEDUP_KEYS
from pricewatch.runtime.scratch import materialize
from pricewatch.schemas import StarSchema


class LoadRules(NamedTuple):
    """Load options for matching seller names and looking up the brands of new products.

    ``seller_collation`` is a Spark collation, such as 'UNICODE_CI_AI' to ignore case and accents as many databases do;
    without one, names are compared exactly. ``brands`` is a table of ``brand`` and ``rank`` that overrides the built-in
    list.
    """

    seller_collation: str | None = None
    brands: DataFrame | None = None


class KeyAssignment(NamedTuple):
    """The mapping from natural key to foreign key for a batch of observations, and the dimension rows to insert."""

    ids: DataFrame
    new_rows: DataFrame
    new_count: int


def assign_store_ids(
    observations: DataFrame,
    stores: DataFrame,
    max_id: int,
    order_column: str = "row_id",
) -> KeyAssignment:
    """Assign an id to each store code. A new store takes its name from its first observation."""
    name = substring("fornecedor_name", 1, schemas.NAME_LENGTH)
    columns = {"name": name, "code": col("store_code")}
    existing_ids = stores.select("code", "id_fornecedor").toDF(
        "store_code", "fk_fornecedor"
    )
    return _assign_surrogate_keys(
        observations,
        "id_fornecedor",
        existing_ids,
        max_id,
        order_column,
        ["fornecedor_name"],
        columns,
    )


def assign_seller_ids(
    observations: DataFrame,
    sellers: DataFrame,
    max_id: int,
    order_column: str = "row_id",
    collation: str | None = None,
) -> KeyAssignment:
    """Assign an id to each (seller name, store) pair. The observations must already have ``fk_fornecedor``.

    Names that are equal under ``collation`` share an id, and a new seller takes the first spelling observed. Only
    the distinct spellings are compared under the collation. The returned ids are keyed by exact spelling, so the
    observations, in which two sellers are hot keys, can still use the usual salted join.
    """
    columns = {"name": col("seller_name"), "fk_fornecedor": col("fk_fornecedor")}
    keys = ["key", "fk_fornecedor"]
    existing_ids = sellers.select("name", "fk_fornecedor", "id_seller").toDF(
        "seller_name", "fk_fornecedor", "fk_seller"
    )
    if not collation:
        return _assign_surrogate_keys(
            observations, "id_seller", existing_ids, max_id, order_column, [], columns
        )
    spellings = materialize(
        observations.groupBy("seller_name", "fk_fornecedor").agg(
            F.min(order_column).alias(order_column)
        )
    )
    spellings, existing_ids = (
        df.withColumn("key", collate("seller_name", collation))
        for df in (spellings, existing_ids)
    )
    assignment = _assign_surrogate_keys(
        spellings,
        "id_seller",
        existing_ids.select(*keys, "fk_seller"),
        max_id,
        order_column,
        ["seller_name"],
        columns,
    )
    return assignment._replace(
        ids=spellings.join(assignment.ids, keys).select(
            "seller_name", "fk_fornecedor", "fk_seller"
        )
    )


def assign_product_ids(
    observations: DataFrame,
    products: DataFrame,
    max_id: int,
    order_column: str = "row_id",
    brands: DataFrame | None = None,
) -> KeyAssignment:
    """Assign an id to each product code. A new product's attributes come from the first title with its code."""
    title = col("produto")
    existing_ids = products.select("code", "id_product").toDF(
        "product_code", "fk_product"
    )
    columns = {
        "produto": title,
        "code": col("product_code"),
        "variante": product_variant(title),
    }
    assignment = _assign_surrogate_keys(
        observations,
        "id_product",
        existing_ids,
        max_id,
        order_column,
        ["produto"],
        columns,
    )
    if brands is None or not assignment.new_count:
        enriched = assignment.new_rows.withColumns(
            {"brand": product_brand(title), "model": product_model(title)}
        )
    else:
        enriched = brands_and_models(assignment.new_rows, brands)
    return assignment._replace(new_rows=enriched.select(*schemas.PRODUCTS.names))


def get_min_id_per_key(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum id and the key columns for each natural key in a dimension."""
    id_column = dimension.columns[0]
    return (
        dimension.groupBy(*keys)
        .agg(F.min(id_column).alias(id_column))
        .select(id_column, *keys)
    )


def scan_for_keys(
    dimension: DataFrame, lookup_keys: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return ``get_min_id_per_key`` for at least the natural keys in ``lookup_keys``, whose first column is a string.

    Intended for a dimension without an index. It is fully scanned, but filtered by key before aggregation to limit
    the shuffle.
    """
    keys = lookup_keys.columns
    if not collation:
        return get_min_id_per_key(bloom_semi_join(dimension, lookup_keys), keys)
    # Names that are equal under a collation hash differently, so use a join instead of the Bloom filter.
    collated_key = {"key": collate(keys[0], collation)}
    distinct_keys = (
        materialize(lookup_keys.distinct()).withColumns(collated_key).drop(keys[0])
    )
    matched = dimension.withColumns(collated_key).join(
        distinct_keys, distinct_keys.columns, "left_semi"
    )
    return get_min_id_per_key(matched.select(*dimension.columns), keys)


def store_ids(stores: DataFrame) -> DataFrame:
    """Return the ``fk_fornecedor`` for each existing ``store_code``."""
    return stores.groupBy(col("code").alias("store_code")).agg(
        F.min("id_fornecedor").alias("fk_fornecedor")
    )


def seller_ids(sellers: DataFrame) -> DataFrame:
    """Return the ``fk_seller`` for each existing (``seller_name``, ``fk_fornecedor``) pair."""
    by_key = sellers.groupBy(col("name").alias("seller_name"), "fk_fornecedor")
    return by_key.agg(F.min("id_seller").alias("fk_seller"))


def product_ids(products: DataFrame) -> DataFrame:
    """Return the ``fk_product`` for each existing ``product_code``."""
    return products.groupBy(col("code").alias("product_code")).agg(
        F.min("id_product").alias("fk_product")
    )


def resolve_foreign_keys(
    observations: DataFrame, *id_lookups: DataFrame, row_id: str = "row_id"
) -> DataFrame:
    """Add the foreign key from each lookup, or null for an unknown natural key. Pass the store lookup first."""
    resolved = observations
    for lookup in id_lookups:
        join_keys = lookup.columns[:-1]
        skew_reference = (
            observations if set(join_keys) <= set(observations.columns) else None
        )
        resolved = skew_join(
            resolved, lookup, join_keys, "left", row_id=row_id, like=skew_reference
        )
    return resolved


def select_listing_columns(
    resolved: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project observations that have an ``id_list`` and all three foreign keys onto the listings schema."""
    renames = {
        "avaliacao_val": "avaliacao",
        "frete_price_val": "frete_price",
        "created_at_ts": "created_at",
    }
    return resolved.withColumnsRenamed(renames).select(
        *schemas.LISTINGS.names, *extra_columns
    )


def filter_new_observations(observations: DataFrame, star: StarSchema) -> DataFrame:
    """Return the observations not yet in the listings table. The input must already be deduplicated.

    Only the batch's months are read from history, and only rows matching a URL and timestamp in the batch
    are joined to the dimensions.
    """
    months = observations.agg(
        collect_set(calendar_columns("created_at_ts")["month"].cast("string"))
    ).first()[0]
    month_filter = col("month").isNull() | col("month").cast("string").isin(months)
    visit_hashes = observations.select(
        xxhash64("url", "created_at_ts").alias("visit")
    ).distinct()
    history = star.listings.filter(month_filter).withColumn(
        "visit", xxhash64("url", "created_at")
    )
    existing = skew_join(
        history, visit_hashes, ["visit"], "left_semi", row_id="id_list"
    )
    for dimension, id_column, foreign_key, code_column in (
        (star.stores, "id_fornecedor", "fk_fornecedor", "store_code"),
        (star.products, "id_product", "fk_product", "product_code"),
    ):
        codes = dimension.select(
            col(id_column).alias(foreign_key), col("code").alias(code_column)
        )
        existing = skew_join(existing, codes, [foreign_key], row_id="id_list")
    # Struct fields are compared null-safely, so two null timestamps match.
    existing_keys = existing.withColumnRenamed("created_at", "created_at_ts").select(
        struct(*DEDUP_KEYS).alias("held")
    )
    return observations.join(
        existing_keys.distinct(), struct(*DEDUP_KEYS) == col("held"), "left_anti"
    )


def _assign_surrogate_keys(
    observations: DataFrame,
    id_column: str,
    existing_ids: DataFrame,
    max_id: int,
    order_column: str,
    source_columns: Sequence[str],
    new_columns: dict[str, Column],
) -> KeyAssignment:
    """Reuse existing ids and assign sequential ids to new natural keys.

    ``new_columns`` builds each new row from its key and the ``source_columns`` of its first observation.
    """
    *keys, foreign_key = existing_ids.columns
    first_observations = observations.groupBy(*keys).agg(
        F.min(order_column).alias("first_seen"),
        *[min_by(name, order_column).alias(name) for name in source_columns]
    )
    is_new = col(foreign_key).isNull()
    matched = (
        first_observations.join(existing_ids, keys, "left")
        .groupBy(*first_observations.columns)
        .agg(F.min(foreign_key).alias(foreign_key))
    )
    ordered = matched.orderBy(is_new.desc(), "first_seen")
    numbered, new_count = number_rows(ordered, id_column, max_id, is_new)
    return KeyAssignment(
        numbered.select(*keys, coalesce(foreign_key, id_column).alias(foreign_key)),
        numbered.filter(is_new).select(
            id_column, *[value.alias(name) for name, value in new_columns.items()]
        ),
        new_count,
    )
