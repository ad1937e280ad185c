"""Extract the links to fetch from manually maintained watchlists (one row per product, one column per store)."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from pricewatch import schemas
from pricewatch.errors import NoInputError
from pricewatch.functions.text import any_of, clean_whitespace, contains_any, trim
from pricewatch.operators.skew import skew_join
from pricewatch.schemas import empty_frame
from pricewatch.vocabulary import LINK_HEADER_PARTS, NAME_HEADERS

LINKS = schemas.schema(
    produto=schemas.TEXT, url=schemas.TEXT, fonte_coluna=schemas.TEXT
)

# The fallback pattern for detecting link columns when no header matches, and the prefix a valid link must have.
URL_IN_TEXT = "https?://"
URL_PREFIX = "http"


class WatchlistColumns(NamedTuple):
    """Zero-based indexes of the product name column and the link columns."""

    name: int
    links: list[int]


def detect_columns(watchlist: DataFrame) -> WatchlistColumns:
    """Detect the name and link columns by header, scanning values for URLs only if no link header matches."""
    headers = [header.strip().lower() for header in watchlist.columns]
    name_index = next(
        (index for index, header in enumerate(headers) if header in NAME_HEADERS), 0
    )
    is_link = [any(part in header for part in LINK_HEADER_PARTS) for header in headers]
    if headers and not any(is_link):
        cells = _rename_columns_by_position(watchlist)
        is_link = cells.agg(
            *[bool_or(cells[column].rlike(URL_IN_TEXT)) for column in cells.columns]
        ).first()
    return WatchlistColumns(
        name_index, [index for index, matched in enumerate(is_link) if matched]
    )


def unpivot_links(watchlist: DataFrame) -> DataFrame:
    """Unpivot to one row per link cell, with ``produto``, ``url`` and the source header as ``fonte_coluna``."""
    columns = detect_columns(watchlist)
    cells = _rename_columns_by_position(watchlist)
    if not columns.links:
        return empty_frame(watchlist.sparkSession, LINKS)
    links = [
        struct(
            clean_whitespace(cells[index]).alias("url"),
            lit(watchlist.columns[index]).alias("fonte_coluna"),
        )
        for index in columns.links
    ]
    unpivoted = cells.select(
        clean_whitespace(cells[columns.name]).alias("produto"), inline(array(*links))
    )
    return unpivoted.filter(col("url").startswith(URL_PREFIX))


def require_links(links: DataFrame) -> DataFrame:
    """Return ``links`` unchanged, or raise ``NoInputError`` if it is empty."""
    if links.isEmpty():
        raise NoInputError(
            f"The watchlist has no valid link: no link cell starts with '{URL_PREFIX}'"
        )
    return links


def detect_sheet_columns(cells: DataFrame) -> DataFrame:
    """Like ``detect_columns``, but for the cells of multiple workbooks. Return one row per file and column."""
    contains_url = (col("sheet_row") > 1) & col("text").rlike(URL_IN_TEXT)
    columns = cells.groupBy("file_name", "sheet_column", "header").agg(
        bool_or(contains_url).alias("has_url")
    )

    file_window = Window.partitionBy("file_name")
    is_name_header = trim(col("header")).rlike(rf"(?iu)\A(?:{any_of(NAME_HEADERS)})\z")
    is_link_header = contains_any(col("header"), LINK_HEADER_PARTS)
    name_column = coalesce(
        F.min(when(is_name_header, col("sheet_column"))).over(file_window),
        F.min("sheet_column").over(file_window),
    )
    return columns.select(
        "file_name",
        "sheet_column",
        "header",
        (col("sheet_column") == name_column).alias("is_name"),
        when(bool_or(is_link_header).over(file_window), is_link_header)
        .otherwise(col("has_url"))
        .alias("is_link"),
    )


def sheet_links(cells: DataFrame) -> DataFrame:
    """Like ``unpivot_links``, but for the cells of multiple workbooks. Each link retains its cell coordinates."""
    roles = (
        detect_sheet_columns(cells)
        .filter(col("is_name") | col("is_link"))
        .drop("header")
    )
    joined = skew_join(
        cells.filter(col("sheet_row") > 1),
        roles,
        ["file_name", "sheet_column"],
        row_id="sheet_row",
    )
    name = F.max(when(col("is_name"), col("text"))).over(
        Window.partitionBy("file_name", "sheet_row")
    )
    return (
        joined.withColumns(
            {"produto": clean_whitespace(name), "url": clean_whitespace(col("text"))}
        )
        .filter(col("is_link") & col("url").startswith(URL_PREFIX))
        .select(
            "file_name",
            "sheet_row",
            "sheet_column",
            "produto",
            "url",
            col("header").alias("fonte_coluna"),
        )
    )


def link_fetch_status(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return fetch stats and ``state`` per watchlist URL: 'never' fetched, 'failing' on its latest fetch, or 'ok'.

    An interrupted collection resumes with the URLs that are not 'ok'.
    """
    is_failed = col("html").isNull()
    fetch_stats = fetches.groupBy("url").agg(
        count("*").alias("fetches"),
        count_if(is_failed).alias("failed"),
        F.max(when(~is_failed, col("fetched_at"))).alias("last_success_at"),
        max_by(
            when(is_failed, "failing").otherwise("ok"), struct("fetched_at", "fetch_id")
        ).alias("state"),
    )
    link_counts = links.groupBy("url").agg(count("*").alias("watch_entries"))
    return link_counts.join(fetch_stats, "url", "left").fillna(
        {"fetches": 0, "failed": 0, "state": "never"}
    )


def _rename_columns_by_position(watchlist: DataFrame) -> DataFrame:
    """Rename columns by position and cast to string. Headers may be duplicated or contain dots and backticks."""
    renamed = watchlist.toDF(
        *[f"column_{index}" for index in range(len(watchlist.columns))]
    )
    return renamed.select(
        *[renamed[column].cast("string") for column in renamed.columns]
    )
