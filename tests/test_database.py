"""Tests for the JDBC-backed warehouse, run against Spark's embedded Derby database."""

import pytest
from pyspark.sql.functions import lit, regexp_extract

from pricewatch import schemas
from pricewatch.errors import ConfigurationError, NoInputError, WriteError
from pricewatch.plans.load import load_snapshot
from pricewatch.runtime.session import settings
from pricewatch.sources.database import DatabaseWarehouse
from pricewatch.sources.jdbc import ConnectionConfig
from pricewatch.sources.tables import read_table
from pricewatch.sources.warehouse import Warehouse
from tests.support import assert_same_rows, frame


@pytest.fixture
def database(spark) -> DatabaseWarehouse:
    return DatabaseWarehouse(spark, ConnectionConfig.embedded(spark))


def test_append_resumes_after_partial_write(spark, database):
    stores_df = spark.range(40).selectExpr(
        "id AS id_fornecedor", "'a' AS name", "'' AS code"
    )
    database.create().stores.append(stores_df.filter("id_fornecedor % 7 = 0"))
    database.stores.append(stores_df)
    assert_same_rows(database.stores.read(), stores_df)
    with pytest.raises(WriteError):
        database.stores.append(
            stores_df.withColumn("id_fornecedor", lit(None).cast("long"))
        )


def test_load_counts_rejected_rows_and_continues(spark, database):
    with database.create().listings.statements() as sql:
        sql.run('ALTER TABLE listings ADD CONSTRAINT positive CHECK ("price" > 0)')
        sql.run('ALTER TABLE listings ALTER COLUMN "price" NOT NULL')
        sql.run('CREATE UNIQUE INDEX one_per_price ON listings ("price")')
        sql.run(
            'ALTER TABLE products ADD CONSTRAINT short_model CHECK (LENGTH("model") < 10)'
        )
    prices = [1.0, -1.0, None, 2.0, 1.0, 0.0, 3.0]
    rows = [
        {"row_id": n, "produto": "TV", "fornecedor": "Loja", "preco_num": price}
        for n, price in enumerate(prices)
    ]
    rows[-1]["produto"] = "A very long title"
    result = load_snapshot(database, frame(spark, schemas.SNAPSHOT_ROWS, rows))
    assert (result.read, result.kept, result.inserted, result.failed) == (7, 7, 2, 5)
    assert sorted(row.price for row in database.listings.read().collect()) == [1, 2]
    reasons = {row.price: row.message for row in database.listings.refused().collect()}
    assert set(reasons) == {-1, 0, None, 1, 3} and "SHORT_MODEL" in reasons[3]
    assert (
        "POSITIVE" in reasons[-1] == reasons[0]
        and "NULL" in reasons[None]
        and "ONE_PER_PRICE" in reasons[1]
    )
    assert "SHORT_MODEL" in database.products.refused().first().message


def test_rows_are_inserted_or_quarantined_when_any_dimension_is_rejected(
    spark, database
):
    with database.create().listings.statements() as sql:
        for table, column in (
            ("fornecedores", "name"),
            ("sellers", "name"),
            ("products", "model"),
        ):
            sql.run(
                f'ALTER TABLE {table} ADD CONSTRAINT short_{table} CHECK (LENGTH("{column}") < 10)'
            )
    valid_row = {"produto": "TV", "fornecedor": "Loja", "seller": "Ana"}
    override_columns = ["url", "fornecedor", "seller", "produto"]
    rows = [
        valid_row | {"row_id": n, "preco_num": float(n), name: "far too long"}
        for n, name in enumerate(override_columns * 2)
    ]
    for _ in range(2):
        load_snapshot(
            database, frame(spark, schemas.SNAPSHOT_ROWS, rows), batch="replayed"
        )
    assert sorted(row.price for row in database.listings.read().collect()) == [0, 4]
    violations_df = database.listings.refused().select(
        "price", regexp_extract("message", "SHORT_([A-Z]+)", 1)
    )
    assert_same_rows(
        violations_df,
        [
            (n, ["FORNECEDORES", "SELLERS", "PRODUCTS"][n % 4 - 1])
            for n in range(8)
            if n % 4
        ],
    )


def test_trial_leaves_configured_database_unchanged(spark, database, empty_dir):
    with settings(
        spark, {"spark.pricewatch.jdbc.url": database.create().listings.connection.url}
    ):
        with DatabaseWarehouse.trial(
            Warehouse(spark, empty_dir).read()
        ) as temp_warehouse:
            assert temp_warehouse.listings.exists()
    assert database.listings.exists() and not temp_warehouse.listings.exists()


def test_reading_missing_tables_or_recreating_existing_tables_raises(database):
    with pytest.raises(NoInputError, match="no table"):
        database.read()
    database.create()
    with pytest.raises(Exception, match="already exists"):
        database.create()


def test_reads_connection_config_from_session_or_environment(spark, monkeypatch):
    assert ConnectionConfig.from_settings(spark) is None
    # Dummy connection settings.
    monkeypatch.setenv("PRICEWATCH_JDBC_URL", "jdbc:mysql://db.example/prices")
    monkeypatch.setenv("PRICEWATCH_JDBC_PASSWORD", "not-a-real-password")
    with settings(spark, {"spark.pricewatch.jdbc.user": "loader"}):
        config = ConnectionConfig.from_settings(spark)
    assert config.url == "jdbc:mysql://db.example/prices"
    assert config.options == {"user": "loader", "password": "not-a-real-password"}
    assert "password" not in repr(config)


def test_embedded_database_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError, match="jdbc.url"):
        ConnectionConfig.embedded(spark)
