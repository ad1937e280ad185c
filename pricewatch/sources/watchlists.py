"""Read the links to scrape from manually maintained watchlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewatch.operators.watchlist import LINKS, sheet_links, unpivot_links
from pricewatch.runtime.location import Location
from pricewatch.runtime.scratch import materialize
from pricewatch.sources.folders import read_files, warn_of_problems
from pricewatch.sources.workbooks import decode_workbooks, readable_cells


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Read links in the ``LINKS`` schema from a workbook, a folder of workbooks, a CSV file or a Parquet table."""
    if path.lower().endswith(".csv"):
        return unpivot_links(
            spark.read.csv(path, header=True, escape='"', multiLine=True)
        )
    if path.lower().endswith(".xlsx") or Location(spark, path).last("*.xlsx"):
        return read_workbook_links(spark, path).select(*LINKS.names)
    return unpivot_links(spark.read.parquet(path))


def read_workbook_links(spark: SparkSession, folder: str) -> DataFrame:
    """Read links from a folder of workbooks with varying layouts, warning about each file that yields none."""
    decoded = materialize(decode_workbooks(read_files(spark, folder)))
    links = materialize(sheet_links(readable_cells(decoded)))
    files_without_links = decoded.filter(col("sheet_row").isNull()).join(
        links.select("file_name").distinct(), "file_name", "anti"
    )
    warn_of_problems(files_without_links.fillna({"problem": "it has no valid link"}))
    return links
