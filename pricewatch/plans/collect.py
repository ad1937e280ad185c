"""Collection job: build a snapshot from a watchlist and stored pages, save it and load it into the warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from pricewatch import schemas
from pricewatch.operators.dimensions import LoadRules
from pricewatch.operators.pages import build_snapshot
from pricewatch.operators.watchlist import require_links
from pricewatch.plans.load import AnyWarehouse, LoadResult, load_snapshot
from pricewatch.sources.outputs import write_output
from pricewatch.sources.watchlists import read_links

log = logging.getLogger(__name__)


def collect_snapshot(
    spark: SparkSession, watchlist_path: str, pages_path: str, output_dir: str
) -> DataFrame:
    """Write one offer per stored fetch of each watchlist link to ``<output_dir>/snapshot`` and return the snapshot.

    Failed and missing fetches are retained with status 'erro'. Raises ``NoInputError`` if there is no valid link.
    """
    links = require_links(read_links(spark, watchlist_path))
    fetches = spark.read.schema(schemas.PAGE_FETCHES).parquet(pages_path)
    return write_output(build_snapshot(links, fetches), output_dir, "snapshot")


def collect_and_load(
    warehouse: AnyWarehouse,
    watchlist_path: str,
    pages_path: str,
    output_dir: str,
    rules: LoadRules = LoadRules(),
) -> LoadResult:
    """Save the snapshot, then load it. Failed fetches are loaded too, under the unknown store."""
    snapshot = collect_snapshot(warehouse.spark, watchlist_path, pages_path, output_dir)
    result = load_snapshot(
        warehouse, snapshot, [asc_nulls_last("fetch_id"), "produto", "url"], rules=rules
    )
    log.info(
        "%d rows collected, %d inserted, %d failed",
        result.read,
        result.inserted,
        result.failed,
    )
    return result
