"""Basic access to relational tables. Rows move through Spark's JDBC source; only SQL statements run from the driver."""

from __future__ import annotations

import hashlib
import logging
import math
import os
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from pricewatch import schemas
from pricewatch.errors import ConfigurationError, WriteError
from pricewatch.runtime.location import Location, OwnedFolder
from pricewatch.runtime.session import is_single_process, settings
from pricewatch.schemas import empty_frame

log = logging.getLogger(__name__)

_ROWS_PER_ROUND_TRIP = 10_000
_READ_OPTIONS = {"fetchsize": str(_ROWS_PER_ROUND_TRIP), "preferTimestampNTZ": "true"}
_ROWS_PER_READ_TASK = 50_000
_HISTOGRAM_BINS = 256
# A histogram bin is split recursively while it holds more than this fraction of one task's rows.
_MAX_BIN_FRACTION = 1 / 8
_JDBC_CATALOG_CLASS = (
    "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
)


class IdRange(NamedTuple):
    """An inclusive id range and its row count."""

    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class ConnectionConfig:
    """A JDBC URL, extra options such as ``user`` and ``password``, and the connection limit."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> ConnectionConfig | None:
        """Return the configured connection settings, or None if no URL is set.

        ``url``, ``user`` and ``password`` are read from ``spark.pricewatch.jdbc.<name>``, falling back to
        the environment variable ``PRICEWATCH_JDBC_<NAME>``.
        """

        def get_setting(name: str) -> str | None:
            fallback = os.environ.get(f"PRICEWATCH_JDBC_{name.upper()}")
            return spark.conf.get(f"spark.pricewatch.jdbc.{name}", None) or fallback

        if not get_setting("url"):
            return None
        options = {
            name: get_setting(name)
            for name in ("user", "password")
            if get_setting(name)
        }
        return cls(
            get_setting("url"),
            options,
            int(get_setting("connections") or cls.max_connections),
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> ConnectionConfig:
        """Configure an embedded Derby database on local disk for trial runs. It opens no port and is deleted at exit."""
        if not is_single_process(spark):
            raise ConfigurationError(
                "Executors cannot reach an embedded database; set spark.pricewatch.jdbc.url"
            )
        db_dir = os.path.join(
            tempfile.gettempdir(), f"pricewatch-database-{uuid.uuid4().hex}"
        )
        OwnedFolder.create(Location(spark, f"file:{db_dir}")).remove_at_exit()
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        return cls(f"jdbc:derby:{db_dir}/warehouse;create=true")


class SqlExecutor:
    """Runs SQL statements on an open JDBC connection. Statements auto-commit outside a ``transaction``."""

    def __init__(self, connection) -> None:
        self.connection = connection

    def run(self, sql: str, *params: int | str) -> None:
        with self._prepared(sql, params) as statement:
            statement.execute()

    def texts(self, sql: str, *params: int | str) -> list[str | None]:
        """Return the first column of a small query result as strings."""
        with self._prepared(sql, params) as statement:
            result_set = statement.executeQuery()
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    def id_ranges(self, sql: str) -> list[IdRange]:
        """Return the sorted, non-empty ranges from a small query result of (min id, max id, row count) rows."""
        with self._prepared(sql, ()) as statement:
            result_set = statement.executeQuery()
            ranges = [
                IdRange(*map(result_set.getLong, (1, 2, 3)))
                for _ in iter(result_set.next, False)
            ]
        return sorted(id_range for id_range in ranges if id_range.rows)

    def stored_name(self, name: str) -> str:
        """Convert an unquoted identifier to the case in which the database stores it."""
        metadata = self.connection.getMetaData()
        if metadata.storesUpperCaseIdentifiers():
            return name.upper()
        return name.lower() if metadata.storesLowerCaseIdentifiers() else name

    def required_columns(self, table_name: str) -> list[str]:
        """Return the names of a table's NOT NULL columns."""
        with self._prepared(f"SELECT * FROM {table_name} WHERE 1 = 0", ()) as statement:
            metadata = statement.executeQuery().getMetaData()
            positions = range(1, metadata.getColumnCount() + 1)
            return [
                metadata.getColumnName(position)
                for position in positions
                if not metadata.isNullable(position)
            ]

    def column_widths(self, table_name: str) -> dict[str, int]:
        """Return each column's maximum length or precision, or 0 if unknown."""
        with self._prepared(f"SELECT * FROM {table_name} WHERE 1 = 0", ()) as statement:
            metadata = statement.executeQuery().getMetaData()
            positions = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(position): metadata.getPrecision(position)
                for position in positions
            }

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self.connection.setAutoCommit(False)
        try:
            yield
            self.connection.commit()
        finally:
            self.connection.rollback()
            self.connection.setAutoCommit(True)

    @contextmanager
    def _prepared(self, sql: str, params: tuple) -> Iterator:
        with closing(self.connection.prepareStatement(sql)) as statement:
            for position, value in enumerate(params, 1):
                (statement.setString if isinstance(value, str) else statement.setLong)(
                    position, value
                )
            yield statement


class JdbcTable:
    """A database table whose first column is an id."""

    def __init__(
        self,
        spark: SparkSession,
        connection: ConnectionConfig,
        name: str,
        schema: StructType,
    ) -> None:
        self.spark = spark
        self.connection = connection
        self.name = name
        self.schema = schema
        self.id_column = schema.names[0]
        self._options = {**connection.options, "url": connection.url, "dbtable": name}
        self._reading = {**connection.options, **_READ_OPTIONS, "url": connection.url}
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(connection.url)

    def exists(self) -> bool:
        with self.statements() as sql:
            try:
                sql.run(self._dialect.getTableExistsQuery(self.name))
            except Py4JJavaError as error:
                if self._dialect.isObjectNotFoundException(error.java_exception):
                    return False
                raise
        return True

    def create(self, unique_ids: bool = True) -> None:
        """Create the table with the database's native types. Fails if it already exists."""
        table_schema = StructType(
            [StructField(self.id_column, schemas.ID, nullable=False), *self.schema[1:]]
        )
        empty_frame(self.spark, table_schema).write.format("jdbc").options(
            **self._options
        ).save()
        if unique_ids:
            with self.statements() as sql:
                sql.run(
                    f"ALTER TABLE {self.name} ADD PRIMARY KEY ({self.quoted(self.id_column)})"
                )

    def highest_id(self) -> int:
        """Return the maximum id, or 0 for an empty table."""
        return self.id_range()[1]

    def id_range(self) -> tuple[int, ...]:
        """Return the minimum and maximum ids, or (0, 0) for an empty table."""
        with self.statements() as sql:
            queries = (
                f"SELECT {agg_fn}({self.quoted(self.id_column)}) FROM {self.name}"
                for agg_fn in ("MIN", "MAX")
            )
            return tuple(int(sql.texts(query)[0] or 0) for query in queries)

    def count_up_to(self, max_id: int) -> int:
        """Count the rows whose id is at most ``max_id``."""
        with self.statements() as sql:
            query = f"SELECT COUNT(*) FROM {self.name} WHERE {self.quoted(self.id_column)} <= ?"
            return int(sql.texts(query, max_id)[0])

    def even_ranges(self, after: int | None = None) -> list[IdRange]:
        """Split the ids (above ``after``, if given) into quantile ranges, at most one per connection.

        Small inputs get a single range. The database computes a histogram of the ids and oversized bins are split
        recursively, so the ranges stay balanced despite gaps or skew. Only aggregates leave the database.
        """
        id_col = self.quoted(self.id_column)
        select_stats = f"SELECT MIN({id_col}), MAX({id_col}), COUNT(*) FROM"

        def split_into_bins(id_range: IdRange, max_rows: float) -> Iterator[IdRange]:
            if id_range.rows <= max_rows or id_range.low == id_range.high:
                yield id_range
                return
            bin_expr = f"FLOOR({id_col} / {1 + (id_range.high - id_range.low) // _HISTOGRAM_BINS}) AS cell"
            binned_query = f"SELECT {id_col}, {bin_expr} FROM {self.name} WHERE {self._within(id_range)}"
            for subrange in sql.id_ranges(
                f"{select_stats} ({binned_query}) placed GROUP BY cell"
            ):
                yield from (
                    split_into_bins(subrange, max_rows)
                    if subrange != id_range
                    else [subrange]
                )

        with self.statements() as sql:
            full_range = sql.id_ranges(
                f"{select_stats} {self.name}"
                + ("" if after is None else f" WHERE {id_col} > {after}")
            )
            total_rows = sum(id_range.rows for id_range in full_range)
            num_partitions = min(
                self.connection.max_connections,
                math.ceil(total_rows / _ROWS_PER_READ_TASK),
            )
            return (
                _merge_bins(
                    list(
                        split_into_bins(
                            full_range[0],
                            total_rows / num_partitions * _MAX_BIN_FRACTION,
                        )
                    ),
                    num_partitions,
                )
                if num_partitions > 1
                else full_range
            )

    def read(self) -> DataFrame:
        """Read the current rows in parallel, partitioned by ``even_ranges``. Values that cannot be cast become null."""
        predicates = [self._within(id_range) for id_range in self.even_ranges()] or [
            "1 = 0"
        ]
        df = self.spark.read.jdbc(
            self.connection.url,
            self.name,
            predicates=predicates,
            properties=self._reading,
        )
        return self._typed(df)

    def read_like(self, column: str, values: Sequence[str]) -> DataFrame:
        """Read the rows where ``column`` equals one of a few ``values``. May include rows that only share a prefix.

        The filter is pushed down as plain prefix matches, which can use any index and work even on long text types.
        """
        prefixes = {re.match(r"[\w -]*", value)[0] for value in values}
        conditions = [
            col(column).startswith(prefix) for prefix in sorted(prefixes)
        ] or [lit(False)]
        while len(conditions) > 1:
            conditions = [*conditions[2:], conditions[0] | conditions[1]]
        df = self.spark.read.jdbc(
            self.connection.url, self.name, properties=self._reading
        )
        return self._typed(df).filter(conditions[0])

    def in_catalog(self) -> DataFrame:
        """Read the table through Spark's JDBC catalog, which also supports aggregate pushdown."""
        catalog = (
            f"pricewatch_{hashlib.sha1(repr(self._reading).encode()).hexdigest()[:12]}"
        )
        conf_key = f"spark.sql.catalog.{catalog}"
        with self.statements() as sql:
            name = sql.stored_name(self.name)
        # The session caches a catalog after first use, so the password does not need to stay in the session config.
        with settings(
            self.spark,
            {conf_key: _JDBC_CATALOG_CLASS}
            | {f"{conf_key}.{k}": v for k, v in self._reading.items()},
        ):
            return self._typed(self.spark.table(f"{catalog}.{name}"))

    def query(self, sql: str, schema: StructType) -> DataFrame:
        """Query the table's database over a single connection, renaming and casting the result to match ``schema``."""
        df = (
            self.spark.read.format("jdbc")
            .load(**self._reading, query=sql)
            .toDF(*schema.names)
        )
        return self._typed(df, schema)

    def fill(self, df: DataFrame, attempts: int = 3) -> None:
        """Insert rows with new ids exactly once, from the executors. Raises ``WriteError`` unless all are inserted.

        A task that is retried after its transaction committed fails on the primary key. The write is
        then retried with only the rows that are still missing.
        """
        missing_df = df.select(*self.schema.names)
        for attempt in range(1, attempts + 1):
            try:
                writer = missing_df.write.format("jdbc").options(
                    **self._options, batchsize=_ROWS_PER_ROUND_TRIP
                )
                writer.option("numPartitions", self.connection.max_connections).mode(
                    "append"
                ).save()
                return
            except (Py4JJavaError, PySparkException) as error:
                if attempt == attempts:
                    raise WriteError(
                        f"Could not write to the database table {self.name}"
                    ) from error
                log.warning(
                    "Writing to %s failed; resuming with the rows still missing",
                    self.name,
                )
                missing_df = df.select(*self.schema.names).join(
                    self.read(), self.id_column, "left_anti"
                )

    def quoted(self, *columns: str) -> str:
        """Quote column names for the database's SQL dialect and join them with commas."""
        return ", ".join(map(self._dialect.quoteIdentifier, columns))

    @contextmanager
    def statements(self) -> Iterator[SqlExecutor]:
        jvm = self.spark._jvm
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        connection_factory = self._dialect.createConnectionFactory(
            options_class(jvm.PythonUtils.toScalaMap(self._options))
        )
        with closing(connection_factory.apply(-1)) as connection:
            yield SqlExecutor(connection)

    def _within(self, id_range: IdRange) -> str:
        return (
            f"{self.quoted(self.id_column)} BETWEEN {id_range.low} AND {id_range.high}"
        )

    def _typed(self, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        return df.select(
            *(
                col(c.name).try_cast(c.dataType).alias(c.name)
                for c in schema or self.schema
            )
        )


def _merge_bins(bins: list[IdRange], num_partitions: int) -> list[IdRange]:
    """Merge adjacent bins into at most ``num_partitions`` ranges with roughly equal row counts."""
    cumulative_rows = list(accumulate(id_bin.rows for id_bin in bins))
    partition_by_bin = {
        id_bin: (2 * end - id_bin.rows) * num_partitions // (2 * cumulative_rows[-1])
        for id_bin, end in zip(bins, cumulative_rows)
    }
    groups = [list(group) for _, group in groupby(bins, partition_by_bin.get)]
    return [
        IdRange(group[0].low, group[-1].high, sum(id_bin.rows for id_bin in group))
        for group in groups
    ]
