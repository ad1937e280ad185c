"""Helpers for building small inputs and comparing results."""

import io
import json
import math
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pricewatch import schemas

# Plan as if every table were too large to broadcast, and keep shuffles spread over several tasks.
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_local_session(shared_dir: Path) -> SparkSession:
    """Create the test SparkSession. Its time zone observes daylight saving time, which must not affect results."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(shared_dir / "catalog"))
        .config("spark.checkpoint.dir", str(shared_dir))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, coercing timestamps and decimals. Missing columns are null."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and data_type == schemas.TIME
            else value
        )

    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    records = [
        {
            field.name: coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in row_dicts
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write each named table as ``<output_dir>/<name>.parquet``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    watchlist_columns = (
        "produto",
        "link_magalu",
        "link_kabum",
        "url_outra_loja",
        "observacao",
    )
    table_schemas = schemas.TABLES | {
        "watchlist": schemas.schema(**dict.fromkeys(watchlist_columns, schemas.TEXT))
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_schemas[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def evaluate(
    spark: SparkSession, column_fn, inputs: Iterable, input_type: str = "string"
) -> list:
    """Apply a column function to each input and return the results in input order."""
    df = frame(spark, f"place int, value {input_type}", enumerate(inputs))
    return [
        row[1] for row in sorted(df.select("place", column_fn(col("value"))).collect())
    ]


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""

    def collect_sorted(rows) -> list[tuple]:
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        row_tuples = [
            tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
        ]
        return sorted(row_tuples, key=lambda row: [sort_key(value) for value in row])

    def sort_key(value) -> tuple:
        if value != value:
            return True, math.inf
        return value is not None, (
            float(f"{value:.6g}") if isinstance(value, float) else value
        )

    def is_equal(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
                left != left and right != right
            )
        return left == right

    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(is_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df: DataFrame, node_prefix: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each plan node whose description starts with ``node_prefix``."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.simpleString(100).startswith(node_prefix)
    ]


def page(*json_ld_values, body: str = "") -> str:
    """Build a synthetic HTML page with one JSON-LD script per value. Strings are used as raw script content."""
    scripts = [
        value if isinstance(value, str) else json.dumps(value)
        for value in json_ld_values
    ]
    head = "".join(
        f'<script type="application/ld+json">{script}</script>' for script in scripts
    )
    return f"<html><head>{head}</head><body>{body}</body></html>"


def workbook(
    *rows: list,
    sheet_xml: str | None = None,
    shared_xml: str = "",
    styles_xml: str = "",
) -> bytes:
    """Build a synthetic XLSX workbook whose first sheet, stored as sheet2.xml, contains ``rows`` or ``sheet_xml``."""

    def render_cell(row_number: int, column_index: int, value) -> str:
        ref_attr = f'r="{chr(65 + column_index)}{row_number}"'
        if isinstance(value, str):
            return f'<c {ref_attr} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f"<c {ref_attr}><v>{value}</v></c>"

    xml_rows = [
        f'<row r="{row_number}">{"".join(render_cell(row_number, i, value) for i, value in enumerate(row))}</row>'
        for row_number, row in enumerate(rows, 1)
    ]
    sheet_data = sheet_xml or "".join(xml_rows)
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="rId1" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="rId3" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
        f'<Relationship Id="rId4" Type="{rels_ns}/styles" Target="styles.xml"/>'
        "</Relationships>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles_xml}</styleSheet>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
