"""Join listings to their dimensions and filter the stores and products that a report covers.

These joins are lazy and scan the listings once, so a caller's filters are pushed down to that scan. Spark broadcasts
dimensions that are small enough. Larger ones are the build side of a shuffled hash join, so tasks never buffer a hot
key's listings, and adaptive query execution (AQE) splits the skewed partitions.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, lit

from pricewatch import schemas
from pricewatch.functions.ratings import valid_rating
from pricewatch.functions.stores import tracked_store_name
from pricewatch.operators.skew import skew_join
from pricewatch.operators.tallies import aggregate_measures
from pricewatch.runtime.sizes import (
    collect_pushdown_values,
    hashed,
    materialize_if_computed,
    is_auto_broadcastable,
)
from pricewatch.schemas import StarSchema
from pricewatch.vocabulary import TRACKED_STORES, Store

OBSERVATION_COLUMNS = (
    "url",
    "price",
    "avaliacao",
    "frete_price",
    "prazo_entrega",
    "created_at",
)
PRODUCT_COLUMNS = ("id_product", "brand", "model", "product_code")

_JOINED_COLUMNS = (
    "id_list",
    *OBSERVATION_COLUMNS,
    "id_fornecedor",
    "fornecedor",
    "id_seller",
    "seller",
    "id_product",
    "brand",
    "product_code",
    "model",
    "variante",
)
_FOREIGN_TO_PRIMARY_KEY = {
    "fk_fornecedor": "id_fornecedor",
    "fk_seller": "id_seller",
    "fk_product": "id_product",
}


def filter_stores(
    star: StarSchema, stores: Sequence[Store] = TRACKED_STORES
) -> StarSchema:
    """Keep the tracked stores and apply their reporting names. Names are matched per store, not per listing."""
    renamed = star.stores.withColumn("name", tracked_store_name(col("name"), stores))
    return replace(star, stores=renamed.filter(col("name").isNotNull()))


def filter_products(
    star: StarSchema,
    code: str | None = None,
    pattern: str | None = None,
    search: Sequence[str] = ("model",),
) -> StarSchema:
    """Keep the products that have exactly this ``code`` and match ``pattern`` in any ``search`` column.

    ``pattern`` is a regular expression, trimmed and matched case-insensitively. Empty filters are ignored. If few
    products remain, their ids are collected eagerly and pushed down to the listings scan, which then skips the row
    groups or database rows of all other products.
    """
    products = star.products
    if code:
        products = products.filter(col("code") == code)
    if pattern:
        matches = [col(column).rlike(f"(?iU){pattern.strip()}") for column in search]
        products = products.filter(array_contains(array(*matches), True))
    product_ids = (
        collect_pushdown_values(products.select("id_product"))
        if code or pattern
        else None
    )
    listings = (
        star.listings
        if product_ids is None
        else star.listings.filter(col("fk_product").isin(product_ids))
    )
    return replace(star, products=products, listings=listings)


def product_attributes(products: DataFrame) -> DataFrame:
    """Select the product columns shown in reports."""
    return products.withColumnRenamed("code", "product_code").select(*PRODUCT_COLUMNS)


def denormalize_listings(star: StarSchema) -> DataFrame:
    """Inner join listings to the store, seller and product dimensions, without cleaning any values."""
    return _join_dimensions(star).select(*_JOINED_COLUMNS)


def replace_ids_with_natural_keys(
    star: StarSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Return listings with all surrogate keys replaced by their dimensions' names and natural keys."""
    return _join_dimensions(star).select(
        *keep,
        *OBSERVATION_COLUMNS,
        "store_code",
        col("fornecedor").alias("store_name"),
        col("seller").alias("seller_name"),
        "product_code",
        "brand",
        "model",
        "variante",
    )


def report_view(
    star: StarSchema, stores: Sequence[Store] = TRACKED_STORES
) -> DataFrame:
    """Return the tracked stores' denormalized listings, with validated ratings, ``date`` and ``total_price``."""
    joined = mask_invalid_ratings(_join_dimensions(filter_stores(star, stores)))
    return joined.select(*_JOINED_COLUMNS, "date", total_price().alias("total_price"))


def tracked_listings(
    star: StarSchema, stores: Sequence[Store] = TRACKED_STORES
) -> DataFrame:
    """Return the rows of ``report_view`` without the seller and product text columns.

    Reports aggregate these narrow rows first, then join the text columns onto the few rows that remain.
    """
    return mask_invalid_ratings(filter_tracked_aggregates(star.listings, star, stores))


def filter_tracked_aggregates(
    df: DataFrame, star: StarSchema, stores: Sequence[Store] = TRACKED_STORES
) -> DataFrame:
    """Apply the ``tracked_listings`` filter to any rows with the three foreign keys, such as listing aggregates."""
    products, sellers = map(hashed, _get_dimension_ids(star))
    with_stores = df.withColumnsRenamed(_FOREIGN_TO_PRIMARY_KEY).join(
        _store_names(star, stores), "id_fornecedor"
    )
    return with_stores.join(products, "id_product", "left_semi").join(
        sellers, "id_seller", "left_semi"
    )


def preaggregate_tracked_listings(
    star: StarSchema, *keys: str, stores: Sequence[Store] = TRACKED_STORES
) -> DataFrame:
    """Return rows that give the same aggregates as ``tracked_listings`` when grouped by ``keys`` or a subset of them.

    If a dimension is too large to broadcast, rows are pre-aggregated by the foreign keys. Only the aggregates are
    then shuffled, so hot products cause no skew.
    """
    (products, sellers), df = _get_dimension_ids(star), _join_tracked_stores(
        star, stores
    )
    if not (is_auto_broadcastable(products) and is_auto_broadcastable(sellers)):
        df = aggregate_measures(df, *dict.fromkeys([*keys, "id_product", "id_seller"]))
    df = df.join(products, "id_product", "left_semi")
    if not is_auto_broadcastable(sellers) and "id_product" not in keys:
        df = aggregate_measures(df, *dict.fromkeys([*keys, "id_seller"]))
    return df.join(sellers, "id_seller", "left_semi")


def tracked_stream(
    stream: DataFrame, star: StarSchema, stores: Sequence[Store] = TRACKED_STORES
) -> DataFrame:
    """Compute ``tracked_listings`` for a stream. Streams have no AQE, so hot keys are sampled from stored listings."""
    static_df, stream_df = (
        listings.withColumnsRenamed(_FOREIGN_TO_PRIMARY_KEY)
        for listings in (star.listings, stream)
    )
    stream_df = skew_join(
        stream_df,
        _store_names(star, stores),
        ["id_fornecedor"],
        row_id="id_list",
        like=static_df,
    )
    for ids in _get_dimension_ids(star):
        stream_df = skew_join(
            stream_df, ids, ids.columns, "left_semi", row_id="id_list", like=static_df
        )
    return mask_invalid_ratings(stream_df)


def mask_invalid_ratings(listings: DataFrame) -> DataFrame:
    """Set ratings outside 0 to 5 to null, without dropping their listings."""
    return listings.withColumn("avaliacao", valid_rating(col("avaliacao")))


def total_price() -> Column:
    """Return price plus shipping, treating nulls as 0."""
    zero = lit(0).cast(schemas.MONEY)
    return coalesce("price", zero) + coalesce("frete_price", zero)


def filter_dated(listings: DataFrame) -> DataFrame:
    """Keep the listings with a non-null collection date."""
    return listings.filter(col("date").isNotNull())


def filter_priced(listings: DataFrame) -> DataFrame:
    """Keep the listings with a positive price."""
    return listings.filter(col("price") > 0)


def _store_names(star: StarSchema, stores: Sequence[Store]) -> DataFrame:
    return materialize_if_computed(
        filter_stores(star, stores).stores.select(
            "id_fornecedor", col("name").alias("fornecedor")
        )
    )


def _get_dimension_ids(star: StarSchema) -> tuple[DataFrame, DataFrame]:
    return materialize_if_computed(
        star.products.select("id_product")
    ), materialize_if_computed(star.sellers.select("id_seller"))


def _join_tracked_stores(star: StarSchema, stores: Sequence[Store]) -> DataFrame:
    with_stores = star.listings.withColumnsRenamed(_FOREIGN_TO_PRIMARY_KEY).join(
        _store_names(star, stores), "id_fornecedor"
    )
    return mask_invalid_ratings(with_stores)


def _join_dimensions(star: StarSchema) -> DataFrame:
    # Join products last to avoid shuffling their wide text columns along with the listings.
    dimensions = {
        "id_fornecedor": star.stores.withColumnsRenamed(
            {"name": "fornecedor", "code": "store_code"}
        ),
        "id_seller": star.sellers.select("id_seller", col("name").alias("seller")),
        "id_product": star.products.withColumnRenamed("code", "product_code"),
    }
    joined = star.listings.withColumnsRenamed(_FOREIGN_TO_PRIMARY_KEY)
    for join_key, dimension in dimensions.items():
        joined = joined.join(hashed(materialize_if_computed(dimension)), join_key)
    return joined
