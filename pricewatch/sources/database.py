"""A warehouse backed by a relational database. Loads and reports use it just like the file-based warehouse.

Spark's JDBC writer can only fail a whole task. For loads that must tolerate rejected rows or be applied exactly once,
the executors therefore write to a staging table without constraints. A single database transaction then inserts
the valid rows into the target table, quarantines the rejected ones and records the batch name.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import StructType

from pricewatch import schemas
from pricewatch.errors import NoInputError, WriteError
from pricewatch.functions.times import calendar_columns
from pricewatch.runtime.scratch import materialize
from pricewatch.runtime.session import run_concurrently
from pricewatch.schemas import StarSchema, empty_frame
from pricewatch.sources import constraints
from pricewatch.sources.jdbc import ConnectionConfig, IdRange, JdbcTable, SqlExecutor
from pricewatch.sources.tables import AppendResult
from pricewatch.sources.warehouse import TABLE_NAMES

# SQLSTATE classes for row-level errors: invalid data, constraint violations and errors raised by triggers.
_REJECTION_SQLSTATE_CLASSES = ("22", "23", "27", "45", "P0")
# MySQL reports CHECK violations with a generic SQLSTATE and this error code.
_MYSQL_CHECK_VIOLATED = 3819
# After this many passes, rows still blocked by an earlier row with the same key are tried in id order instead.
_MOST_PASSES = 8


class DatabaseTable(JdbcTable):
    """A warehouse table. Loads also maintain ``<name>_refused``, ``<name>_sources`` and ``<name>_batches``."""

    def __init__(
        self,
        spark: SparkSession,
        connection: ConnectionConfig,
        name: str,
        schema: StructType,
    ) -> None:
        super().__init__(spark, connection, name, schema)
        self._refused = self._beside(
            "refused", schemas.schema(schema, schemas.SOURCE, message=schemas.TEXT)
        )
        self._sources = self._beside(
            "sources", schemas.schema(schema[:1], schemas.SOURCE)
        )
        self._batches = self._beside(
            "batches", schemas.schema(name_hash=schemas.ID, name=schemas.TEXT)
        )

    def has_batch(self, name: str) -> bool:
        """Return whether a batch with this name has already been appended."""
        query = (
            f"SELECT 1 FROM {self._batches.name} WHERE {self.quoted('name_hash')} = ?"
        )
        with self.statements() as sql:
            return self._batches.exists() and bool(sql.texts(query, _hash_name(name)))

    def append(
        self, df: DataFrame, batch: str | None = None, label: str = ""
    ) -> AppendResult:
        """Insert the rows that the database accepts, unless ``batch`` has already been appended.

        Rows must have new ids. Rejected rows, and rows that already have a ``message``, are quarantined in
        ``refused`` without affecting the others. Among rows that share a unique key, the first otherwise
        valid row is inserted. ``label`` is ignored for database tables.
        """
        unique_keys = constraints.get_unique_keys(self)
        # With parallel write tasks, which row wins a unique key conflict would be nondeterministic.
        if batch is None and "message" not in df.columns and not unique_keys:
            with suppress(WriteError):
                self.fill(df, attempts=1)
                return AppendResult(df, df.count())
        elif batch and self.has_batch(batch):
            return AppendResult(empty_frame(self.spark, df.schema), 0)

        for table in (self._refused, self._sources, self._batches):
            if not table.exists():
                table.create(unique_ids=table is self._batches)
        staging = self._beside(f"in_{uuid.uuid4().hex[:8]}", self._refused.schema)
        with _drop_on_exit(staging):
            self._stage(staging, df, unique_keys)
            self._admit(staging, unique_keys, batch)
            rejected_ids_df = materialize(
                staging.read().filter(col("message").isNotNull()).select(self.id_column)
            )
        accepted_df = df.join(rejected_ids_df, self.id_column, "left_anti").drop(
            "message"
        )
        return AppendResult(accepted_df, accepted_df.count())

    def refused(self) -> DataFrame:
        """Return the rejected rows with their error ``message`` and, if known, their ``SOURCE`` columns."""
        return self._read_if_any(self._refused)

    def traced(self) -> DataFrame:
        """Return the stored rows that have lineage, joined with their ``SOURCE`` columns."""
        return self.read().join(self._read_if_any(self._sources), self.id_column)

    def all_tables(self) -> list[JdbcTable]:
        return [self, self._refused, self._sources, self._batches]

    def _beside(self, suffix: str, schema: StructType) -> JdbcTable:
        return JdbcTable(self.spark, self.connection, f"{self.name}_{suffix}", schema)

    def _read_if_any(self, table: JdbcTable) -> DataFrame:
        return table.read() if table.exists() else empty_frame(self.spark, table.schema)

    def _stage(
        self, staging: JdbcTable, df: DataFrame, unique_keys: list[tuple[str, ...]]
    ) -> None:
        """Write the rows to a new staging table and index it on each of the ``unique_keys``."""
        staging.create()
        staging.fill(
            empty_frame(self.spark, staging.schema).unionByName(
                df, allowMissingColumns=True
            )
        )
        with self.statements() as sql:
            for name in sorted(
                {
                    name
                    for key in unique_keys
                    for name in key
                    if self.schema[name].dataType == schemas.TEXT
                }
            ):
                key_col, width = (
                    constraints.get_staging_key_column(staging, name),
                    df.agg(F.max(octet_length(name))).first()[0],
                )
                sql.run(
                    f"ALTER TABLE {staging.name} ADD COLUMN {key_col} VARCHAR({width or 1})"
                )
                sql.run(f"UPDATE {staging.name} SET {key_col} = {self.quoted(name)}")
            for i, key in enumerate(unique_keys):
                columns = ", ".join(
                    constraints.get_staging_key_column(staging, name)
                    for name in (*key, self.id_column)
                )
                # A key that is too wide to index falls back to an unindexed comparison.
                with suppress(Py4JJavaError):
                    sql.run(
                        f"CREATE INDEX {staging.name.split('.')[-1]}_{i} ON {staging.name} ({columns})"
                    )

    def _admit(
        self, staging: JdbcTable, unique_keys: list[tuple[str, ...]], batch: str | None
    ) -> None:
        """Atomically insert valid staged rows into the table and quarantine the rejected ones.

        The result is equivalent to inserting rows one at a time in id order. However, once the database rejects a row
        for violating a declared constraint, one statement marks all rows with that violation. Each pass tries only the
        first row per unique key; the next pass rejects the rest as duplicates or, if the first failed, tries the second.
        Other rejections, such as those raised by triggers, are isolated by bisecting the id range.
        """
        id_col = self.quoted(self.id_column)
        message_col = self.quoted("message")
        is_inserted = constraints.build_key_exists_condition(
            self, staging, [self.id_column]
        )
        is_pending = f"{message_col} IS NULL" + (
            f" AND NOT {is_inserted}" if unique_keys else ""
        )

        def build_insert(table: JdbcTable, condition: str) -> str:
            columns = self.quoted(*table.schema.names)
            return f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging.name} WHERE {condition}"

        def get_id_ranges(condition: str) -> list[IdRange]:
            return sql.id_ranges(
                f"SELECT MIN({id_col}), MAX({id_col}), COUNT(*) FROM {staging.name} WHERE {condition}"
            )

        def reject_violating_rows(violation: str) -> None:
            for id_range in get_id_ranges(f"{is_pending} AND {violation}"):
                if reason := _try_insert(
                    sql, build_insert(self, f"{id_col} = ?"), id_range.low, keep=False
                ):
                    sql.run(
                        f"UPDATE {staging.name} SET {message_col} = ? WHERE {is_pending} AND {violation}",
                        reason,
                    )

        def insert_or_bisect(condition: str, low: int, high: int) -> None:
            reason = _try_insert(
                sql,
                build_insert(self, f"{condition} AND {id_col} BETWEEN ? AND ?"),
                low,
                high,
            )
            if reason and low == high:
                sql.run(
                    f"UPDATE {staging.name} SET {message_col} = ? WHERE {id_col} = ?",
                    reason,
                    low,
                )
            elif reason:
                insert_or_bisect(condition, low, (low + high) // 2)
                insert_or_bisect(condition, (low + high) // 2 + 1, high)

        with self.statements() as sql:
            sql.run(f"DELETE FROM {staging.name} WHERE {is_inserted}")
            violations = constraints.build_violation_conditions(sql, self, staging)
            key_conflicts = constraints.filter_supported_conditions(
                sql,
                staging,
                (
                    constraints.build_key_exists_condition(self, staging, key)
                    for key in unique_keys
                ),
            )
            duplicate_conditions = constraints.filter_supported_conditions(
                sql,
                staging,
                (
                    constraints.build_duplicate_key_condition(staging, key)
                    for key in unique_keys
                ),
            )
            with sql.transaction():
                for is_eligible in [
                    " AND NOT ".join([is_pending, *duplicate_conditions])
                ] * (_MOST_PASSES if duplicate_conditions else 0) + [is_pending]:
                    for violation in [*violations, *key_conflicts]:
                        reject_violating_rows(violation)
                    violations, pending_ranges = [], get_id_ranges(is_pending)
                    if not pending_ranges:
                        break
                    insert_or_bisect(
                        is_eligible, pending_ranges[0].low, pending_ranges[0].high
                    )
                sql.run(build_insert(self._refused, f"{message_col} IS NOT NULL"))
                sql.run(
                    build_insert(
                        self._sources,
                        f"{message_col} IS NULL AND {self.quoted('row_no')} IS NOT NULL",
                    )
                )
                if batch:
                    sql.run(
                        f"INSERT INTO {self._batches.name} VALUES (?, ?)",
                        _hash_name(batch),
                        batch,
                    )


class DatabaseWarehouse:
    """The four warehouse tables in a database. ``names`` lists them in order: stores, sellers, products, listings."""

    def __init__(
        self,
        spark: SparkSession,
        connection: ConnectionConfig,
        names: tuple[str, ...] = TABLE_NAMES,
    ) -> None:
        self.spark = spark
        self._tables = [
            DatabaseTable(spark, connection, name, schemas.TABLES[logical_name])
            for name, logical_name in zip(names, TABLE_NAMES, strict=True)
        ]
        self.stores, self.sellers, self.products, self.listings = self._tables

    @classmethod
    @contextmanager
    def trial(cls, content: StarSchema) -> Iterator[DatabaseWarehouse]:
        """Yield a temporary copy of ``content`` in uniquely named tables that are dropped on exit.

        Uses the configured database, falling back to an embedded one.
        """
        spark = content.listings.sparkSession
        suffix = uuid.uuid4().hex[:8]
        connection = ConnectionConfig.from_settings(spark) or ConnectionConfig.embedded(
            spark
        )
        warehouse = cls(
            spark, connection, tuple(f"{name}_{suffix}" for name in TABLE_NAMES)
        )
        with _drop_on_exit(
            *(
                table
                for main_table in warehouse._tables
                for table in main_table.all_tables()
            )
        ):
            yield warehouse.create(content)

    def create(self, content: StarSchema | None = None) -> DatabaseWarehouse:
        """Create the tables, which must not exist yet, and populate them with ``content`` if given."""
        for table in self._tables:
            table.create()
        if content:
            dfs = (content.stores, content.sellers, content.products, content.listings)
            run_concurrently(
                self.spark,
                *[partial(table.fill, df) for table, df in zip(self._tables, dfs)],
            )
        return self

    def require_times(self) -> None:
        """Add a CHECK constraint requiring a collection time on new listings. Existing rows are exempt."""
        table = self.listings
        check_clause = f"{table.quoted('id_list')} <= {table.highest_id()} OR {table.quoted('created_at')} IS NOT NULL"
        with table.statements() as sql:
            sql.run(
                f"ALTER TABLE {table.name} ADD CONSTRAINT {table.name.split('.')[-1]}_has_time CHECK ({check_clause})"
            )

    def require_distinct_visits(self) -> None:
        """Add a unique constraint on product, seller and collection time. Existing listings must have no duplicates."""
        table = self.listings
        constraint_name = f"{table.name.split('.')[-1]}_once"
        key_columns = table.quoted("fk_product", "fk_seller", "created_at")
        with table.statements() as sql:
            sql.run(
                f"ALTER TABLE {table.name} ADD CONSTRAINT {constraint_name} UNIQUE ({key_columns})"
            )

    def read(self) -> StarSchema:
        """Read the current contents of all four tables."""
        return self.around(
            self.existing_listings().read().withColumns(calendar_columns("created_at"))
        )

    def existing_listings(self) -> DatabaseTable:
        """Return the listings table, or raise ``NoInputError`` if it does not exist."""
        if not self.listings.exists():
            raise NoInputError(f"The database has no table {self.listings.name}")
        return self.listings

    def around(self, listings: DataFrame) -> StarSchema:
        """Build a star schema from the current dimensions and previously read listings or listing aggregates."""
        return StarSchema(
            self.stores.read(), self.sellers.read(), self.products.read(), listings
        )

    def read_settled(self) -> StarSchema:
        """Delegate to ``read``, since the database cannot identify rows written by an interrupted load."""
        return self.read()

    def merge_batches(self) -> None:
        """No-op: the database manages its own storage."""


@contextmanager
def _drop_on_exit(*tables: JdbcTable) -> Iterator[None]:
    """On exit, drop any of the given tables that were created within the context."""
    new_tables = [table for table in tables if not table.exists()]
    try:
        yield
    finally:
        for table in filter(JdbcTable.exists, new_tables):
            with table.statements() as sql:
                sql.run(f"DROP TABLE {table.name}")


def _try_insert(
    sql: SqlExecutor, statement: str, *params: int, keep: bool = True
) -> str | None:
    """Try an insert within a transaction. If a row is rejected, roll back the insert and return the error message."""
    savepoint = sql.connection.setSavepoint()
    message = None
    try:
        sql.run(statement, *params)
    except Py4JJavaError as error:
        cause = error.java_exception
        if (
            str(cause.getSQLState())[:2] not in _REJECTION_SQLSTATE_CLASSES
            and cause.getErrorCode() != _MYSQL_CHECK_VIOLATED
        ):
            raise
        message = cause.getMessage()
    if message or not keep:
        sql.connection.rollback(savepoint)
    sql.connection.releaseSavepoint(savepoint)
    return message


def _hash_name(name: str) -> int:
    return int.from_bytes(hashlib.sha1(name.encode()).digest()[:8], signed=True)
