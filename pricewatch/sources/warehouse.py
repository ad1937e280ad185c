"""The warehouse star schema: a listings fact table with store, seller and product dimensions."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from pricewatch import schemas
from pricewatch.errors import NoInputError
from pricewatch.runtime.location import Location
from pricewatch.schemas import StarSchema
from pricewatch.sources.key_index import KeyIndex
from pricewatch.sources.tables import Table

TABLE_NAMES = ("fornecedores", "sellers", "products", "listings")

_NATURAL_KEYS = {
    "fornecedores": ["code"],
    "sellers": ["name", "fk_fornecedor"],
    "products": ["code"],
}
_LISTINGS_LAYOUT = {"time_column": "created_at", "cluster_column": "fk_product"}
_ORIGIN_FILE = "_origin.json"


def get_load_batch_prefix(last_listing_id: int) -> str:
    """Return the name prefix for a load's dimension batches, based on the last listing ID before the load."""
    return f"after-{last_listing_id}."


class Warehouse:
    """The four warehouse tables under one path.

    Listings are partitioned by month; compaction repartitions them by day and clusters them by product.

    Each table is seeded from ``<path>/<name>.parquet`` if it exists, so a plain export of the four tables
    is a valid warehouse. Jobs write new data to ``<path>/<name>/``. A new path is an empty warehouse.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        origin_file = self.location / _ORIGIN_FILE
        inherited_paths = (
            json.loads(origin_file.read_text())
            if origin_file.exists()
            else self._exports()
        )
        self._tables = {
            name: Table(
                self.location / name,
                schemas.TABLES[name],
                inherited=inherited_paths.get(name, ()),
                **(_LISTINGS_LAYOUT if name == "listings" else {}),
            )
            for name in TABLE_NAMES
        }
        self.stores, self.sellers, self.products, self.listings = self._tables.values()
        self.key_indexes = {
            self._tables[name]: KeyIndex(
                self._tables[name], keys, self.location / f"key_indexes/{name}"
            )
            for name, keys in _NATURAL_KEYS.items()
        }

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Warehouse:
        """Open a warehouse, raising if the path is missing so that a typo is not treated as an empty warehouse."""
        if not Location(spark, path).exists():
            raise NoInputError(f"There is no warehouse at {path}")
        return cls(spark, path)

    def read(self) -> StarSchema:
        """Read the current state of all four tables."""
        # Loads commit listings last, so reading them first guarantees that their dimension rows are visible.
        listings = self.listings.read()
        return StarSchema(
            self.stores.read(), self.sellers.read(), self.products.read(), listings
        )

    def read_settled(self) -> StarSchema:
        """Read the tables, excluding dimension rows that an interrupted load wrote after the last listings.

        No listing legitimately references these rows, but a dangling foreign key could match one by accident.
        """
        incomplete_prefix = get_load_batch_prefix(self.listings.highest_id())
        return StarSchema(
            *[table.read(without=incomplete_prefix) for table in self._tables.values()]
        )

    def merge_batches(self) -> None:
        """Merge small batches, skipping tables with batches from an interrupted load so those stay identifiable."""
        incomplete_prefix = f"batch={get_load_batch_prefix(self.listings.highest_id())}"
        for table in self._tables.values():
            if not any(
                folder.startswith(incomplete_prefix) for folder in table.batches()
            ):
                table.merge_batches()

    def copy_to(self, path: str) -> Warehouse:
        """Create a copy-on-write clone that can be loaded or rewritten without affecting this warehouse.

        The clone references the existing data files, so its cost is independent of the data volume.
        """
        inherited_paths = {
            name: table.paths() for name, table in reversed(self._tables.items())
        }
        (Location(self.spark, path) / _ORIGIN_FILE).write_text(
            json.dumps(inherited_paths, indent=1)
        )
        return Warehouse(self.spark, path)

    def _exports(self) -> dict[str, list[str]]:
        exports = {name: self.location / f"{name}.parquet" for name in TABLE_NAMES}
        return {
            name: [export.uri] for name, export in exports.items() if export.exists()
        }
