"""Tests that batch inserts enforce constraints like row-by-row inserts, without extra statements per rejected row."""

import random

import pytest
from py4j.protocol import Py4JJavaError

from pricewatch import schemas
from pricewatch.sources import constraints, database
from pricewatch.sources.database import DatabaseTable
from pricewatch.sources.jdbc import ConnectionConfig, SqlExecutor
from tests.support import assert_same_rows, frame

PEOPLE_SCHEMA = schemas.schema(
    id=schemas.ID, name=schemas.TEXT, store=schemas.ID, badge=schemas.ID
)
COLUMNS_DDL = """"id" BIGINT PRIMARY KEY, "name" VARCHAR(4), "store" BIGINT REFERENCES stores, "badge" SMALLINT,
    CONSTRAINT {0}_name UNIQUE ("name", "store"), CONSTRAINT {0}_badge UNIQUE ("badge"), CHECK ("badge" <> 13)"""


@pytest.fixture(scope="module")
def new_table(spark):
    connection = ConnectionConfig.embedded(spark)
    tables = []

    def create_table() -> DatabaseTable:
        table = DatabaseTable(spark, connection, f"people{len(tables)}", PEOPLE_SCHEMA)
        with table.statements() as sql:
            if not tables:
                sql.run("CREATE TABLE stores (id BIGINT PRIMARY KEY)")
                sql.run("INSERT INTO stores VALUES 1, 2")
            sql.run(f"CREATE TABLE {table.name} ({COLUMNS_DDL.format(table.name)})")
        tables.append(table)
        return table

    return create_table


def insert_one_by_one(table: DatabaseTable, rows: list[tuple]) -> list[tuple]:
    """Insert rows individually and return those the database rejects."""
    rejected_rows = []
    with table.statements() as sql:
        statement = sql.connection.prepareStatement(
            f"INSERT INTO {table.name} VALUES (?, ?, ?, ?)"
        )
        for row in rows:
            try:
                for param_index, value in enumerate(row, 1):
                    statement.setObject(param_index, value)
                statement.execute()
            except Py4JJavaError:
                rejected_rows.append(row)
    return rejected_rows


def test_reads_unique_keys_from_catalog(new_table):
    assert constraints.get_unique_keys(new_table()) == [("badge",), ("name", "store")]


@pytest.mark.parametrize("seed, most_passes", [(1, 8), (2, 1)])
def test_batch_inserts_match_row_by_row_inserts(
    spark, new_table, monkeypatch, seed, most_passes
):
    monkeypatch.setattr(database, "_MOST_PASSES", most_passes)
    rng = random.Random(seed)
    table = new_table()
    reference_table = new_table()
    names = [*(f"n{i}" for i in range(25)), None, "", "ação", "too long"]
    # 10**6 overflows the badge column's SMALLINT type, which no declared constraint covers.
    badges = [*range(60), None, None, 10**6, 10**6]
    rows = [
        (
            row_id,
            rng.choice(names),
            rng.choice([1, 1, 2, 2, 3, None]),
            rng.choice(badges),
        )
        for row_id in range(200)
    ]
    counts = [
        table.append(frame(spark, PEOPLE_SCHEMA, batch), f"part{len(batch)}").count
        for batch in (rows[:80], rows[80:])
    ]
    rejected_rows = insert_one_by_one(reference_table, rows)
    assert_same_rows(table.read(), reference_table.read())
    assert_same_rows(table.refused().select(*PEOPLE_SCHEMA.names), rejected_rows)
    assert 30 < sum(counts) == len(rows) - len(rejected_rows) < 100


def test_statement_count_does_not_grow_with_rejected_rows(
    spark, new_table, monkeypatch
):
    def count_statements(size: int) -> int:
        table = new_table()
        valid_rows = [(f"{i:x}", 1, None) for i in range(size)]
        table.fill(frame(spark, PEOPLE_SCHEMA, [(-1, "old", 1, None)]))
        violating_rows = [
            ("old", 1, None),
            ("hot", 2, None),
            ("too long", 1, None),
            ("lost", 3, None),
        ]
        rows = [
            (row_id, *row)
            for row_id, row in enumerate(valid_rows * 2 + violating_rows * size)
        ]
        calls.clear()
        assert (
            table.append(frame(spark, PEOPLE_SCHEMA, rows), "batch").count == size + 1
        )
        statement_count = len(calls)
        reasons = dict(table.refused().select("name", "message").distinct().collect())
        assert all(
            f"{table.name}_name".upper() in reasons[name]
            for name in ("0", "old", "hot")
        )
        assert "truncation" in reasons["too long"] and "foreign key" in reasons["lost"]
        return statement_count

    calls = []
    original_prepared = SqlExecutor._prepared
    monkeypatch.setattr(
        SqlExecutor,
        "_prepared",
        lambda *args: calls.append(args) or original_prepared(*args),
    )
    assert count_statements(1000) == count_statements(2) < 60
