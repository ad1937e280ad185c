"""Shared helpers for corpus operators: text sanitization, per-worker state, and exact deduplication."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

from pricewatch.errors import ConfigurationError
from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import materialize, scratch_scope
from pricewatch.runtime.session import settings


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null with '' and invalid UTF-8 bytes with U+FFFD, so that all operators read text the same way."""
    return coalesce(make_valid_utf8(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row wherever the optimizer moves the expression."""
    return transform(array(value), lambda bound: body(bound))[0]


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    if os.path.dirname(path):
        return Path(path).read_bytes()
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            f"Give the path of {path}, or set TOKENIZER_DIR to the folder that holds it"
        )
    return Path(os.environ["TOKENIZER_DIR"], path).read_bytes()


def per_worker(spark: SparkSession, factory: Callable, *args: Any) -> Callable[[], Any]:
    """Return a getter for use in tasks that lazily builds ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. The instance, including any internal
    cache, is reused as long as all of a worker's tasks use this getter; it is rebuilt after any other task runs.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


@contextmanager
def lean_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` that also deletes each step's shuffle files as soon as its result is written."""
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ), scratch_scope() as persist_result:
        yield persist_result


class DeduplicationResult(NamedTuple):
    """Distinct ``originals`` (``id``, ``content``, ``copies``) and duplicate ``links`` (``id``, ``original``)."""

    originals: DataFrame
    links: DataFrame


def deduplicate_by_content(df: DataFrame) -> DeduplicationResult:
    """Deduplicate rows by a 128-bit hash of ``content``, keeping the lowest ``id``. Ids must be unique.

    ``links`` has a row for each id whose content occurs more than once. Map-side aggregation keeps large duplicate
    groups from skewing the shuffle. ``df`` is read several times and should be materialized.
    """
    hash_cols = ["high", "low"]
    hashed = df.withColumns(
        {"high": xxhash64("content"), "low": xxhash64(lit(1), "content")}
    )
    agg_exprs = [
        F.min("id").alias("id"),
        first("content").alias("content"),
        count("*").alias("copies"),
    ]
    originals = materialize(hashed.groupBy(*hash_cols).agg(*agg_exprs))
    duplicate_groups = originals.filter(col("copies") > 1).select(
        *hash_cols, col("id").alias("original")
    )
    links = skew_join(
        hashed.select("id", *hash_cols), duplicate_groups, hash_cols, row_id="id"
    )
    return DeduplicationResult(
        originals.drop(*hash_cols), links.select("id", "original")
    )
