"""Reclassify existing products using a brand lookup table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from pricewatch import schemas
from pricewatch.functions.titles import product_code
from pricewatch.operators.brands import brands_and_models
from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import materialize, scratch_scope
from pricewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebrand_products(
    warehouse: Warehouse, titles: DataFrame, brands: DataFrame
) -> DataFrame:
    """Recompute each product's brand and model from its title using ``brands``, and return the resulting products.

    The warehouse does not store titles, so ``titles`` supplies ``row_id`` and ``produto`` (e.g. snapshot rows). The
    first title per product code is used. A product is updated only if its title matches a brand other than its
    current one, which is saved as ``previous_brand``. Ids, codes and variants are preserved, so listings are
    unaffected. If no product changes, nothing is written.
    """
    products = warehouse.products.read()
    with scratch_scope():
        distinct_titles = (
            titles.dropna(subset="produto")
            .groupBy("produto")
            .agg(F.min("row_id").alias("row_id"))
        )
        by_code = distinct_titles.groupBy(product_code(col("produto")).alias("code"))
        first_titles = materialize(
            by_code.agg(min_by("produto", "row_id").alias("produto"))
        )
        matches = brands_and_models(first_titles, brands).filter("has_brand")
        matches = matches.select("code", struct("brand", "model").alias("new"))
        updates = skew_join(products, matches, ["code"], row_id="id_product").filter(
            "new.brand != brand"
        )
        updates = materialize(updates.select("id_product", "new"))
        update_count = updates.count()
        log.info("%d products get another brand", update_count)
        if not update_count:
            return products.withColumn("previous_brand", lit(None).cast(schemas.TEXT))
        columns = {name: coalesce(f"new.{name}", name) for name in ("brand", "model")}
        columns["previous_brand"] = when(col("new").isNotNull(), col("brand"))
        return warehouse.products.replace(
            products.join(updates, "id_product", "left")
            .withColumns(columns)
            .drop("new")
        )
