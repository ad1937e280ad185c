"""Tests that a single-product report skips most unrelated data in a compacted warehouse."""

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit, when

from pricewatch import schemas
from pricewatch.operators.star import filter_products
from pricewatch.queries.reports import product_code_trend
from pricewatch.runtime.session import settings
from pricewatch.schemas import empty_frame
from pricewatch.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_plan_metrics, write_tables

LISTINGS, DAYS = 40_000, 8


def test_min_max_stats_and_bloom_filters_prune_row_groups(spark, tmp_path):
    def count_scanned_rows(code: str) -> int:
        return sum(
            collect_plan_metrics(
                filter_products(warehouse.read(), code).listings,
                "FileScan",
                "numOutputRows",
            )
        )

    products = [
        (product_id, "LG", f"p_{product_id}", "TV", "") for product_id in range(2000)
    ]
    data_dir = write_tables(
        tmp_path,
        fornecedores=[(1, "kabum", "kabum")],
        sellers=[(1, "Ana", 1)],
        products=products,
    )
    # Even product IDs appear every day. The only odd ID falls within their min/max range and appears once.
    columns = {
        "id_list": col("id"),
        "price": (col("id") % 97).cast(schemas.MONEY),
        "created_at": expr(
            f"make_timestamp_ntz(2025, 3, int(1 + id * {DAYS} div {LISTINGS}), 9, 0, 0)"
        ),
        "fk_product": when(col("id") == 0, 1001).otherwise(col("id") % 1000 * 2),
        **dict.fromkeys(("fk_seller", "fk_fornecedor"), lit(1).cast("long")),
    }
    listings_df = spark.range(LISTINGS).withColumns(columns).drop("id")
    warehouse = Warehouse(spark, data_dir)
    warehouse.listings.append(
        empty_frame(spark, schemas.LISTINGS).unionByName(
            listings_df, allowMissingColumns=True
        )
    )
    expected = product_code_trend(spark, data_dir, "p_700").collect()
    assert len(expected) == DAYS and count_scanned_rows("p_700") == LISTINGS

    warehouse.listings.compact()
    assert (
        sum(
            pq.read_metadata(path).num_row_groups
            for path in tmp_path.glob("listings/**/*.parquet")
        )
        >= 16 * DAYS
    )
    assert_same_rows(product_code_trend(spark, data_dir, "p_700"), expected)
    assert (
        count_scanned_rows("p_700") <= LISTINGS / 15
        and count_scanned_rows("p_1001") <= LISTINGS / 15 / DAYS
    )
    with settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert count_scanned_rows("p_1001") > LISTINGS / 20
    assert count_scanned_rows("unknown") == 0
