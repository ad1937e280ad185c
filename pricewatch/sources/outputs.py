"""Read and write job outputs. Each output has its own subdirectory or file, which a rerun overwrites.

Nothing else in the output directory is modified.
"""

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, monotonically_increasing_id, pmod

from pricewatch.runtime.location import Location

# Spreadsheet-compatible CSV: a header row, quotes escaped by doubling, and values preserved verbatim.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

# Downstream spreadsheets link to the two rankings by these file names.
RANKING_FILES = {
    "cheapest_products": "rank_top{top}_mais_baratos.csv",
    "best_rated_products": "rank_top{top}_melhor_avaliados.csv",
}

_SERIES_OUTPUT_NAME = "product_series"
_SERIES_SHARDS = 16
_SERIES_SCHEMA = (
    "id_product long, fornecedor string, date date, price double, title string, slug string, "
    "in_top5 boolean, shard int"
)


def write_output(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write Parquet to ``<output_dir>/<name>`` and return a DataFrame that reads it back."""
    path = (Location(df.sparkSession, output_dir) / name).path
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_ranking(
    ranking_df: DataFrame, output_dir: str, name: str, top_n: int = 5
) -> DataFrame:
    """Write a ranking of ``top_n`` rows in rank order to the CSV named in ``RANKING_FILES`` and read it back.

    The first column, ``position``, is not written; it is derived from the row order in the file.
    """
    file = Location(ranking_df.sparkSession, output_dir) / RANKING_FILES[name].format(
        top=top_n
    )
    csv_schema = ranking_df.drop("position").schema
    buffer = io.StringIO()
    rows = [row[1:] for row in sorted(ranking_df.limit(top_n).collect())]
    csv.writer(buffer, lineterminator="\n").writerows([csv_schema.names, *rows])
    file.write_text(buffer.getvalue(), overwrite=True)
    written_df = (
        ranking_df.sparkSession.read.schema(csv_schema)
        .options(**CSV_FORMAT, multiLine=True)
        .csv(file.path)
    )
    return written_df.fillna("").select(
        (monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def write_product_series(series_df: DataFrame, output_dir: str) -> DataFrame:
    """Write product series for lookup by ``slug`` with ``read_product_series`` and read them back.

    Partitioning by product would create millions of small files. Instead, the data is partitioned by a hash
    of the slug and sorted by slug, so Parquet statistics can skip all but the few matching pages.
    """
    path = (Location(series_df.sparkSession, output_dir) / _SERIES_OUTPUT_NAME).path
    sharded_df = series_df.withColumn("shard", _shard(col("slug")))
    writer = sharded_df.sortWithinPartitions(
        "shard", "slug", "id_product", "fornecedor", "date"
    ).write
    writer.partitionBy("shard").option("partitionOverwriteMode", "static").mode(
        "overwrite"
    ).parquet(path)
    return (
        series_df.sparkSession.read.schema(_SERIES_SCHEMA).parquet(path).drop("shard")
    )


def read_product_series(spark: SparkSession, output_dir: str, slug: str) -> DataFrame:
    """Read the series for ``slug``. Products that share a slug are distinguished by ``id_product``."""
    series_df = spark.read.schema(_SERIES_SCHEMA).parquet(
        (Location(spark, output_dir) / _SERIES_OUTPUT_NAME).path
    )
    return series_df.filter(
        (col("shard") == _shard(lit(slug))) & (col("slug") == slug)
    ).drop("shard")


def _shard(slug: Column) -> Column:
    return pmod(crc32(slug), lit(_SERIES_SHARDS)).cast("int")
