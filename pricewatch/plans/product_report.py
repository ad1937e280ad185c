"""Product report job: daily price series per store, for each product and for those with the best date coverage."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from pricewatch.operators import timelines
from pricewatch.operators.star import filter_products, preaggregate_tracked_listings
from pricewatch.operators.tallies import DAILY_KEYS, materialize_aggregate
from pricewatch.runtime.scratch import materialize, scratch_scope
from pricewatch.runtime.session import run_concurrently
from pricewatch.schemas import StarSchema, empty_frame
from pricewatch.sources.outputs import write_output, write_product_series
from pricewatch.vocabulary import TRACKED_STORES, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProductReport:
    """A report's listing count, all its price series, and the series of the top five products by date coverage."""

    listings: int
    series: DataFrame
    best_covered: DataFrame


def run_product_report(
    star: StarSchema,
    output_dir: str,
    *,
    code: str | None = None,
    like: str | None = None,
    max_products: int | None = None,
    min_days: int = 2,
    stores: Sequence[Store] = TRACKED_STORES,
) -> ProductReport:
    """Write both sets of series to subfolders of ``output_dir``, unless no listings remain after filtering.

    ``code`` filters to one product code, and ``like`` filters brands or models by regular expression.
    ``max_products`` keeps the first products in catalog order, before those observed on fewer than ``min_days``
    days are dropped. It does not affect the selection of the best-covered products.
    """
    spark = star.listings.sparkSession
    with scratch_scope():
        filtered = filter_products(star, code, like, search=("brand", "model"))
        daily, listing_count = materialize_aggregate(
            preaggregate_tracked_listings(filtered, *DAILY_KEYS, stores=stores),
            *DAILY_KEYS,
        )
        catalog = materialize(timelines.product_catalog(daily, star.products))
        log.info("The product report uses %d listings", listing_count)

        top_products = timelines.best_covered_products(catalog, 5, min_days).select(
            "id_product", "position"
        )
        # Repartition by product once: the label join reuses the partitioning, and each series stays in one file.
        by_product = daily.repartition("id_product")
        series = (
            timelines.product_timelines(
                by_product, timelines.limit_catalog(catalog, max_products), min_days
            )
            .join(broadcast(top_products), "id_product", "left")
            .withColumn("in_top5", col("position").isNotNull())
            .drop("position")
        )
        best_covered = timelines.best_covered_timelines(daily, catalog, 5, min_days)
        if not listing_count:
            log.warning("No listing is left after filtering; nothing was written")
            return ProductReport(
                0,
                empty_frame(spark, series.schema),
                empty_frame(spark, best_covered.schema),
            )
        outputs = run_concurrently(
            spark,
            lambda: write_product_series(series, output_dir),
            lambda: write_output(best_covered, output_dir, "best_covered_series"),
        )
    return ProductReport(listing_count, *outputs)
