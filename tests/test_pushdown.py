"""Test JDBC pushdown and balanced partitioned reads using Spark's embedded Derby database."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from pricewatch import schemas
from pricewatch.sources import jdbc
from pricewatch.sources.database import DatabaseWarehouse
from pricewatch.sources.jdbc import ConnectionConfig
from pricewatch.sources.tables import Table
from tests.support import assert_same_rows, collect_plan_metrics, frame


@pytest.fixture
def database(spark, monkeypatch) -> DatabaseWarehouse:
    monkeypatch.setattr(jdbc, "_ROWS_PER_READ_TASK", 100)
    return DatabaseWarehouse(spark, ConnectionConfig.embedded(spark)).create()


def add_listings(database: DatabaseWarehouse, ids, day: int = 1, **overrides) -> None:
    foreign_keys = {"fk_product": 1, "fk_seller": 1, "fk_fornecedor": 1}
    base_row = (
        foreign_keys
        | {"price": 10, "avaliacao": 4, "created_at": f"2025-03-0{day} 23:59:59"}
        | overrides
    )
    database.listings.fill(
        frame(
            database.spark,
            schemas.LISTINGS,
            [base_row | {"id_list": listing_id} for listing_id in ids],
        )
    )


def test_read_partitions_are_balanced_with_skewed_ids(database):
    ids = [
        -(2**63),
        *range(-50, 700),
        *range(10**9, 10**9 + 3000, 3),
        *(2**bit for bit in range(40, 63)),
        2**63 - 1,
    ]
    add_listings(database, ids)
    partition_sizes = (
        database.listings.read().groupBy(spark_partition_id()).count().collect()
    )
    assert len(partition_sizes) == 8 and sum(
        size for _, size in partition_sizes
    ) == len(ids)
    assert max(size for _, size in partition_sizes) < 1.15 * len(ids) / 8


def test_small_key_lookup_is_pushed_down(spark, database):
    special_char_names = ["D'Ávila", "a_b", "50% off", "back\\slash", "𝐀 "]
    names = [*special_char_names, *(f"seller {i:03d}" for i in range(1000))]
    database.sellers.fill(
        frame(
            spark,
            schemas.SELLERS,
            [(seller_id, name, 1) for seller_id, name in enumerate(names)],
        )
    )
    matched_df = database.sellers.read_like("name", names[:256])
    assert collect_plan_metrics(matched_df, "Scan", "numOutputRows") == [256]
    assert_same_rows(matched_df.select("name"), [(name,) for name in names[:256]])
    assert database.sellers.read_like("name", [""]).count() == len(names)
