"""Transform raw snapshot rows into typed observations that are ready to load."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    rint,
    size,
    struct,
    substring,
    when,
)

from pricewatch import schemas
from pricewatch.functions.money import price_from_number, price_from_text
from pricewatch.functions.ratings import parse_rating
from pricewatch.functions.stores import store_code, store_name
from pricewatch.functions.text import non_empty, trim
from pricewatch.functions.times import parse_collection_time
from pricewatch.functions.titles import product_code
from pricewatch.functions.trails import STRUCTURED, read_trail

# Rows that match on these columns are duplicates of one observation, regardless of price or seller.
DEDUP_KEYS = ("product_code", "store_code", "url", "created_at_ts")

MAX_REVIEWS = 1_000_000_000


def drop_incomplete(snapshot: DataFrame) -> DataFrame:
    """Drop rows with a null title or store. Empty strings count as present, so failed visits are kept."""
    return snapshot.filter(
        _column_or_null(snapshot, "produto").isNotNull()
        & _raw_store(snapshot).isNotNull()
    )


def conform_snapshot(
    snapshot: DataFrame,
    keep: Sequence[str] = ("row_id",),
    default_time: Column | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert a snapshot's complete rows to observations, passing through ``keep`` as the leading columns.

    Three columns have a fallback: the text ``preco`` for ``preco_num``, the URL's watchlist header for
    ``fornecedor``, and ``default_time`` (the current UTC time by default) for ``data_coleta``. A fallback
    applies only to a missing column, never to a null value. Rows from files with different headers can
    list their source columns in an array column ``file_columns``. ``time_formats`` gives additional patterns
    for parsing the collection time.
    """
    if default_time is None:
        default_time = lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}").cast(schemas.TIME)

    def raw_col(name: str) -> Column:
        return _column_or_null(snapshot, name)

    store = store_name(_raw_store(snapshot))
    price = _column_or_fallback(
        snapshot,
        "preco_num",
        price_from_number(raw_col("preco_num")),
        price_from_text(raw_col("preco")),
    )
    collected_at = _column_or_fallback(
        snapshot,
        "data_coleta",
        parse_collection_time(raw_col("data_coleta"), time_formats),
        default_time,
    )
    return drop_incomplete(snapshot).select(
        *keep,
        substring(coalesce(raw_col("url"), lit("")), 1, schemas.URL_LENGTH).alias(
            "url"
        ),
        store.alias("fornecedor_name"),
        coalesce(non_empty(trim(raw_col("seller"))), store).alias("seller_name"),
        trim(raw_col("produto")).alias("produto"),
        price.alias("price"),
        parse_rating(raw_col("avaliacao")).alias("avaliacao_val"),
        price_from_text(raw_col("frete_valor")).alias("frete_price_val"),
        substring(non_empty(raw_col("frete_prazo")), 1, schemas.DELIVERY_LENGTH).alias(
            "prazo_entrega"
        ),
        collected_at.alias("created_at_ts"),
    )


def with_natural_keys(observations: DataFrame) -> DataFrame:
    """Add ``store_code`` and ``product_code``, and truncate ``seller_name`` to the warehouse column length."""
    return observations.withColumns(
        {
            "store_code": store_code(col("fornecedor_name")),
            "product_code": product_code(col("produto")),
            "seller_name": substring("seller_name", 1, schemas.NAME_LENGTH),
        }
    )


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate on ``DEDUP_KEYS``, keeping the lowest ``row_id`` and adding the row count as ``deliveries``."""
    value_columns = [name for name in observations.columns if name not in DEDUP_KEYS]
    first_row = min_by(struct(*value_columns), "row_id").alias("first")
    row_count = count("*").alias("deliveries")
    return (
        observations.groupBy(*DEDUP_KEYS)
        .agg(first_row, row_count)
        .select(*DEDUP_KEYS, "first.*", "deliveries")
    )


def load_summary(snapshot: DataFrame, group_by: str = "source_file") -> DataFrame:
    """Count each file's rows by outcome: dropped (by reason), kept, and kept with a missing value."""
    has_title = col("produto").isNotNull()
    has_store = col("fornecedor").isNotNull()
    is_complete = has_title & has_store
    return snapshot.groupBy(group_by).agg(
        count("*").alias("rows_read"),
        count_if(~has_title).alias("no_title"),
        count_if(has_title & ~has_store).alias("no_store"),
        count_if(is_complete).alias("kept"),
        count_if(is_complete & (col("status") == "erro")).alias("failed_visits"),
        count_if(is_complete & price_from_number(col("preco_num")).isNull()).alias(
            "no_price"
        ),
        count_if(is_complete & parse_rating(col("avaliacao")).isNull()).alias(
            "no_rating"
        ),
        count_if(
            is_complete & parse_collection_time(col("data_coleta")).isNull()
        ).alias("no_time"),
    )


def reprice_from_trail(snapshot: DataFrame) -> DataFrame:
    """Return rows whose audit trail shows an instalment or banner price was chosen over the page's structured price."""
    entries = col("entries")
    structured_entries = F.filter(entries, lambda entry: entry["reason"] == STRUCTURED)
    # Exploding a one-element array blocks pushdown of the final filter, so each trail is parsed only once.
    trails = snapshot.filter(col("preco_debug").contains(STRUCTURED)).select(
        "row_id", explode(array(read_trail(col("preco_debug")))).alias("entries")
    )
    return trails.select(
        "row_id",
        array_min(entries)["value"].alias("trail_price"),
        array_min(entries)["reason"].alias("reason"),
        array_min(structured_entries)["value"].alias("structured_price"),
        size(entries).alias("candidates"),
    ).filter(col("structured_price") > col("trail_price"))


def review_growth(snapshot: DataFrame) -> DataFrame:
    """Return each URL's rating and review count from its first and last observations that have both."""
    review_count = col("avaliacoes_qtd")
    valid_rows = snapshot.filter(
        review_count.between(0, MAX_REVIEWS) & (review_count == rint(review_count))
    )
    observations = conform_snapshot(
        valid_rows, keep=("row_id", "avaliacoes_qtd")
    ).filter(col("url") != "")
    collected_at = col("created_at_ts")
    rating = col("avaliacao_val")
    # Null out invalid rows so the aggregation skips them; a filter would parse the raw strings twice.
    review_stats = when(
        collected_at.isNotNull() & rating.isNotNull(),
        struct(
            collected_at.alias("at"),
            "row_id",
            rating.alias("rating"),
            review_count.cast("long").alias("reviews"),
        ),
    )
    first_and_last = (
        observations.groupBy("url")
        .agg(F.min(review_stats).alias("first"), F.max(review_stats).alias("last"))
        .dropna()
    )
    return first_and_last.select(
        "url",
        *[
            col(prefix)[field].alias(f"{prefix}_{field}")
            for field in ("at", "rating", "reviews")
            for prefix in ("first", "last")
        ],
        (col("last.reviews") - col("first.reviews")).alias("new_reviews"),
    )


def _column_or_null(snapshot: DataFrame, name: str) -> Column:
    """Return a snapshot column, or null if it is missing. Non-numeric columns are cast to string."""
    column = col(name) if name in snapshot.columns else lit(None)
    return (
        column.cast("string")
        if schemas.SNAPSHOT[name].dataType == schemas.TEXT
        else column
    )


def _column_or_fallback(
    snapshot: DataFrame, name: str, value: Column, fallback: Column
) -> Column:
    if name not in snapshot.columns:
        return fallback
    if "file_columns" not in snapshot.columns:
        return value
    return when(array_contains("file_columns", name), value).otherwise(fallback)


def _raw_store(snapshot: DataFrame) -> Column:
    return _column_or_fallback(
        snapshot,
        "fornecedor",
        _column_or_null(snapshot, "fornecedor"),
        _column_or_null(snapshot, "fonte_coluna"),
    )
