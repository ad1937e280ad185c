"""Queries over snapshot files and watchlist workbooks extracted from their archive tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pricewatch import schemas
from pricewatch.operators.skew import skew_join
from pricewatch.operators.watchlist import detect_sheet_columns
from pricewatch.queries.inputs import create_output_folder, extract_archive_to_folder
from pricewatch.runtime.sizes import repartition_small_input
from pricewatch.sources import snapshot_files, workbooks
from pricewatch.sources.folders import list_files, stored_listing
from pricewatch.sources.tables import read_table
from pricewatch.sources.watchlists import read_workbook_links
from pricewatch.vocabulary import CSV_SNAPSHOTS, WORKBOOK_SNAPSHOTS


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells of all snapshot workbooks as text or numbers, regardless of their headers."""
    cells = workbooks.scan_workbooks(
        spark,
        extract_archive_to_folder(spark, data_dir, "snapshot_files"),
        [WORKBOOK_SNAPSHOTS],
    )
    return cells.filter(col("sheet_row") > 1).select(
        "file_name",
        "sheet_row",
        "sheet_column",
        col("header").alias("column_name"),
        when(col("number").isNull(), col("text")).alias("text_value"),
        col("number").alias("number_value"),
    )


def scan_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV snapshots, parsing each file with its own header."""
    folder = extract_archive_to_folder(spark, data_dir, "snapshot_files")
    return snapshot_files.snapshot_records(
        snapshot_files.scan_snapshot_folder(spark, folder, [CSV_SNAPSHOTS])
    )


def union_snapshot_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all CSV and workbook snapshots by column name, failing if none is readable."""
    return snapshot_files.union_snapshots(
        spark, extract_archive_to_folder(spark, data_dir, "snapshot_files")
    ).rows


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed files are ignored, are unreadable, lack required columns or contain malformed records."""
    return snapshot_files.audit_snapshot_files(
        repartition_small_input(read_table(spark, data_dir, "snapshot_files"))
    )


def write_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot rows to CSV and read them back as the loader does."""
    rows = repartition_small_input(read_table(spark, data_dir, "snapshot_rows"))
    folder = snapshot_files.write_snapshot_csv(rows, create_output_folder(spark))
    file_listing = stored_listing(list_files(spark, folder, [CSV_SNAPSHOTS]), folder)
    decoded = snapshot_files.decode_listed(file_listing, schemas.SNAPSHOT_ROWS)
    return snapshot_files.snapshot_records(decoded, schemas.SNAPSHOT_ROWS).drop(
        "file_name", "row_no"
    )


def split_snapshot_csv(
    spark: SparkSession, data_dir: str, min_splits: int = 16
) -> DataFrame:
    """Write the sorted snapshot rows to CSV, read the files in splits and add each row's global ``position``."""
    schema = schemas.SNAPSHOT_ROWS
    rows = read_table(spark, data_dir, "snapshot_rows")
    folder = snapshot_files.write_snapshot_csv(
        rows.orderBy("row_id"), create_output_folder(spark)
    )
    file_listing = stored_listing(list_files(spark, folder, [CSV_SNAPSHOTS]), folder)
    split_bytes = min(
        snapshot_files.PIECE_BYTES, max(file_listing.largest // min_splits, 64)
    )
    decoded = snapshot_files.decode_listed(
        file_listing, schema, piece_bytes=split_bytes
    )
    row_offset = F.sum("rows_read").over(Window.orderBy("file_name")) - col("rows_read")
    file_offsets = decoded.dropna(subset="rows_read").select(
        "file_name", row_offset.alias("before")
    )
    rows = skew_join(
        snapshot_files.snapshot_records(decoded, schema),
        file_offsets,
        ["file_name"],
        row_id="row_no",
    )
    return rows.select((col("before") + col("row_no")).alias("position"), *schema.names)


def detect_watchlist_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist workbook header and whether its column contains product names or links."""
    decoded = workbooks.decode_workbooks(
        repartition_small_input(read_table(spark, data_dir, "watchlist_files"))
    )
    return detect_sheet_columns(workbooks.readable_cells(decoded))


def workbook_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the product links from a folder of watchlist workbooks with different layouts."""
    return read_workbook_links(
        spark, extract_archive_to_folder(spark, data_dir, "watchlist_files")
    )
