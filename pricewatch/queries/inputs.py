"""Input readers and output locations shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from pricewatch.operators.star import preaggregate_tracked_listings, tracked_listings
from pricewatch.runtime.scratch import create_scratch_folder
from pricewatch.schemas import StarSchema
from pricewatch.sources.folders import unpack_files
from pricewatch.sources.tables import read_table
from pricewatch.sources.warehouse import Warehouse


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the four tables of the warehouse's star schema."""
    return Warehouse.existing(spark, data_dir).read()


def read_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings of the tracked stores."""
    return tracked_listings(read_star(spark, data_dir))


def read_tracked_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the tracked stores' listings and the product dimension."""
    star = read_star(spark, data_dir)
    return tracked_listings(star), star.products


def read_preaggregated_listings(
    spark: SparkSession, data_dir: str, *keys: str
) -> DataFrame:
    """Return the tracked stores' pre-aggregated listings, which are valid only for aggregations by ``keys``."""
    return preaggregate_tracked_listings(read_star(spark, data_dir), *keys)


def read_preaggregated_by_product(
    spark: SparkSession, data_dir: str, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return the tracked stores' pre-aggregated listings and the product dimension.

    The listings are valid only for aggregations by product and ``keys``.
    """
    star = read_star(spark, data_dir)
    return preaggregate_tracked_listings(star, "id_product", *keys), star.products


def create_output_folder(spark: SparkSession) -> str:
    """Create a scratch folder for job outputs and return its path."""
    return create_scratch_folder(spark, "output").path


def create_warehouse_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch copy of the warehouse that a job can safely modify."""
    return Warehouse.existing(spark, data_dir).copy_to(
        create_scratch_folder(spark, "warehouse").path
    )


def extract_archive_to_folder(
    spark: SparkSession, data_dir: str, archive_table: str
) -> str:
    """Extract an archive table's files to a new folder, which is removed when the application exits."""
    folder = create_scratch_folder(spark, "files")
    folder.remove_at_exit()
    unpack_files(read_table(spark, data_dir, archive_table), folder.path)
    return folder.path
