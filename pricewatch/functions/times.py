"""Expressions for timezone-naive collection timestamps. All are independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    substring_index,
    to_date,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)

from pricewatch.functions.text import SPACE, first_match
from pricewatch.schemas import TIME

_COLLECTION_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_collection_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Strictly parse a timestamp as 'yyyy-MM-dd HH:mm:ss' or one of ``formats``. Return null if it is invalid."""

    def parse_with_format(time_format: str) -> Column:
        # Spark's null-on-error parsing only returns timezone-aware timestamps, so parse as UTC and drop the zone.
        instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
        return when(
            text.rlike(_time_format_to_regex(time_format)),
            _epoch() + unix_seconds(instant).cast("interval second"),
        )

    return coalesce(
        when(text.rlike(_COLLECTION_TIME), text.try_cast(TIME)),
        *map(parse_with_format, formats),
    )


def format_collection_time(timestamp: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return substring_index(timestamp.cast("string"), ".", 1)


def calendar_columns(timestamp_col: str) -> dict[str, Column]:
    """Derive ``date`` and ``month`` (the first day of the month) from a timestamp column."""
    return {
        "date": to_date(timestamp_col),
        "month": trunc(to_date(timestamp_col), "month"),
    }


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(_epoch(), timestamp)


def delivery_days(text: Column) -> Column:
    """Extract the number of days from a delivery estimate: 6 for '3 a 6 dias', null for 'amanhã'."""
    return first_match(text, rf"(?i)(\d+){SPACE}*dia", 1).cast("double")


def _time_format_to_regex(time_format: str) -> str:
    """Convert a datetime format to a validation regex, since Spark also accepts signed years and ignores case."""

    def token_to_regex(match: re.Match) -> str:
        if match[1] is not None:
            return re.escape(match[1] or "'")
        if match[0] in ("MM", "dd", "HH", "mm", "ss"):
            return r"\d\d"
        return {"yyyy": r"(?!0000)\d{4}", "[": "(?:", "]": ")?"}.get(
            match[0], ".+" if match[2] else re.escape(match[0])
        )

    return (
        r"\A"
        + re.sub(r"'([^']*)'|([A-Za-z])\2*|.", token_to_regex, time_format)
        + r"\z"
    )


def _epoch() -> Column:
    return lit("1970-01-01").cast(TIME)
