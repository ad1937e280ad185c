"""Translate a database table's constraints into SQL conditions on its staging table.

Each condition lets a single statement find all rows that violate a constraint. Constraints are read from the database
catalog, so they reflect whatever the table's owner declared. Rules it does not report, such as triggers, are not covered.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError

from pricewatch import schemas
from pricewatch.sources.jdbc import JdbcTable, SqlExecutor

# Catalog queries for a table's CHECK clauses: standard SQL first, then Derby.
_CHECK_CONSTRAINT_QUERIES = (
    """SELECT k.check_clause FROM information_schema.check_constraints k JOIN information_schema.table_constraints c
       ON c.constraint_schema = k.constraint_schema AND c.constraint_name = k.constraint_name
       WHERE UPPER(c.table_name) = ?""",
    """SELECT k.checkdefinition FROM sys.syschecks k JOIN sys.sysconstraints c ON c.constraintid = k.constraintid
       JOIN sys.systables t ON t.tableid = c.tableid WHERE UPPER(t.tablename) = ?""",
)
# Derby reports the backing index of a nullable unique constraint as non-unique, so look these up in its system catalog.
_CONSTRAINT_INDEX_QUERY = """
    SELECT g.conglomeratename FROM sys.sysconstraints c JOIN sys.syskeys k ON k.constraintid = c.constraintid
    JOIN sys.sysconglomerates g ON g.conglomerateid = k.conglomerateid WHERE c.type = 'U'"""
# String length functions: standard SQL first, then Derby.
_LENGTH_FUNCTIONS = ("CHAR_LENGTH", "LENGTH")
# Columns at least this wide hold long text and overflow too rarely to justify checking each value's length.
_LONG_TEXT_THRESHOLD = 1 << 16


def get_unique_keys(table: JdbcTable) -> list[tuple[str, ...]]:
    """Return the columns of each unique key, skipping partial indexes, expression indexes and keys that include the id."""
    columns_by_index = defaultdict(tuple)
    with table.statements() as sql:
        metadata = sql.connection.getMetaData()
        constraint_indexes = (
            sql.texts(_CONSTRAINT_INDEX_QUERY)
            if "Derby" in metadata.getDatabaseProductName()
            else []
        )
        index_info = metadata.getIndexInfo(
            *_resolve_table_identifier(sql, table), False, True
        )
        entries = _fields(
            index_info, "INDEX_NAME", "NON_UNIQUE", "COLUMN_NAME", "FILTER_CONDITION"
        )
    for index, non_unique, column, condition in entries:
        if non_unique in ("false", "f", "0") or index in constraint_indexes:
            columns_by_index[index] += (
                column.lower() if column and not condition else None,
            )
    return sorted(
        {
            key
            for key in columns_by_index.values()
            if set(key) <= set(table.schema.names[1:])
        }
    )


def build_violation_conditions(
    sql: SqlExecutor, table: JdbcTable, staging: JdbcTable
) -> list[str]:
    """Build conditions for violations that do not depend on other staged rows: NOT NULL, CHECK, length and foreign key."""
    conditions = [
        f"{table.quoted(name)} IS NULL" for name in sql.required_columns(table.name)
    ]
    for query in _CHECK_CONSTRAINT_QUERIES:
        with suppress(Py4JJavaError):
            conditions += [
                f"NOT ({clause})" for clause in sql.texts(query, table.name.upper())
            ]
    string_columns = {
        field.name for field in table.schema if field.dataType == schemas.TEXT
    }
    for name, width in sql.column_widths(table.name).items():
        if 0 < width < _LONG_TEXT_THRESHOLD and name.lower() in string_columns:
            variants = (
                f"{length_fn}(RTRIM({table.quoted(name.lower())})) > {width}"
                for length_fn in _LENGTH_FUNCTIONS
            )
            conditions += filter_supported_conditions(sql, staging, variants)[:1]
    return filter_supported_conditions(
        sql,
        staging,
        [*conditions, *_build_fk_violation_conditions(sql, table, staging)],
    )


def get_staging_key_column(staging: JdbcTable, name: str) -> str:
    """Return a key column's quoted staging name. Strings use a VARCHAR copy because long text types cannot be indexed."""
    return staging.quoted(
        f"{name}_key" if staging.schema[name].dataType == schemas.TEXT else name
    )


def build_key_exists_condition(
    table: JdbcTable, staging: JdbcTable, key_columns: Iterable[str]
) -> str:
    """Build a condition matching staged rows whose key already exists in the target table. Nulls never match."""
    equalities = (
        f"t.{table.quoted(name)} = {staging.name}.{get_staging_key_column(staging, name)}"
        for name in key_columns
    )
    return f"EXISTS (SELECT 1 FROM {table.name} t WHERE {' AND '.join(equalities)})"


def build_duplicate_key_condition(
    staging: JdbcTable, key_columns: Iterable[str]
) -> str:
    """Build a condition matching staged rows that share a key with an earlier, non-rejected staged row."""
    id_col = staging.quoted(staging.id_column)
    message_col = staging.quoted("message")
    is_earlier = f"t.{id_col} < {staging.name}.{id_col} AND t.{message_col} IS NULL"
    equalities = (
        f"t.{get_staging_key_column(staging, name)} = {staging.name}.{get_staging_key_column(staging, name)}"
        for name in key_columns
    )
    return f"EXISTS (SELECT 1 FROM {staging.name} t WHERE {' AND '.join(equalities)} AND {is_earlier})"


def filter_supported_conditions(
    sql: SqlExecutor, staging: JdbcTable, conditions: Iterable[str]
) -> list[str]:
    """Return the conditions that the database can evaluate against the staging table."""
    supported = []
    for condition in conditions:
        with suppress(Py4JJavaError):
            sql.run(f"SELECT 1 FROM {staging.name} WHERE 1 = 0 AND {condition}")
            supported.append(condition)
    return supported


def _build_fk_violation_conditions(
    sql: SqlExecutor, table: JdbcTable, staging: JdbcTable
) -> Iterator[str]:
    """Yield a condition per foreign key to another table, matching staged rows with a fully non-null key but no parent."""
    identifier = _resolve_table_identifier(sql, table)
    column_pairs_by_fk = defaultdict(list)
    imported_keys = sql.connection.getMetaData().getImportedKeys(*identifier)
    labels = (
        "FK_NAME",
        "PKTABLE_CAT",
        "PKTABLE_SCHEM",
        "PKTABLE_NAME",
        "PKCOLUMN_NAME",
        "FKCOLUMN_NAME",
    )
    for fk_name, catalog, schema, parent, pk_col, fk_col in _fields(
        imported_keys, *labels
    ):
        if parent != identifier[-1]:
            qualified_name = ".".join(
                table.quoted(part) for part in (schema or catalog, parent) if part
            )
            column_pairs_by_fk[fk_name, qualified_name].append(
                (table.quoted(pk_col), f"{staging.name}.{table.quoted(fk_col.lower())}")
            )
    for (_, parent), column_pairs in column_pairs_by_fk.items():
        all_non_null = " AND ".join(
            f"{fk_col} IS NOT NULL" for _, fk_col in column_pairs
        )
        join_condition = " AND ".join(
            f"t.{pk_col} = {fk_col}" for pk_col, fk_col in column_pairs
        )
        yield f"{all_non_null} AND NOT EXISTS (SELECT 1 FROM {parent} t WHERE {join_condition})"


def _resolve_table_identifier(
    sql: SqlExecutor, table: JdbcTable
) -> tuple[str | None, str | None, str]:
    """Return a table's catalog, schema and name. In a database without schemas, the name's qualifier is the catalog."""
    catalog = sql.connection.getCatalog()
    schema = sql.connection.getSchema()
    qualifier, _, name = sql.stored_name(table.name).rpartition(".")
    return (
        (catalog, qualifier or schema, name)
        if schema
        else (qualifier or catalog, None, name)
    )


def _fields(result_set, *labels: str) -> list[tuple[str | None, ...]]:
    with closing(result_set):
        return [
            tuple(map(result_set.getString, labels))
            for _ in iter(result_set.next, False)
        ]
