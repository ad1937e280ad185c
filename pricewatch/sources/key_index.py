"""A bucketed index from a dimension's natural keys to its ids, so loads can look up keys without shuffling the dimension.

Small key sets are pushed down to the scan, which prunes buckets and reads one row group per key. Large key sets are
shuffled to match the bucketing, so the index is not shuffled. The index is derived data: newer dimension batches are
read alongside it until enough accumulate to trigger a rebuild. It is also rebuilt after the dimension is rewritten.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from pricewatch.operators.bloom import bloom_semi_join
from pricewatch.operators.dimensions import get_min_id_per_key
from pricewatch.runtime.location import Location, OwnedFile, OwnedFolder
from pricewatch.runtime.sizes import collect_pushdown_values, fits_broadcast
from pricewatch.sources.tables import Table, build_data_skipping_options

_HASH_COLUMN = "key_hash"
_MIN_BUCKETS = 16
_ROWS_PER_BUCKET = 1 << 20
_ROW_GROUP_ROWS = 1 << 11
# Rebuild the index once the unindexed rows exceed both this count and this fraction of the indexed rows.
_MAX_UNINDEXED_ROWS = 100_000
_MAX_UNINDEXED_FRACTION = 1 / 16


class _IndexBuild(NamedTuple):
    """Metadata for one index build, including the dimension ``version`` and ``batches`` that it covers."""

    number: int
    folder: str
    buckets: int
    rows: int
    version: int
    batches: list[str]


class KeyIndex:
    """An index on a dimension's ``key_columns``, stored under ``location``."""

    def __init__(
        self, dimension: Table, key_columns: Sequence[str], location: Location
    ) -> None:
        self._dimension = dimension
        self._keys = list(key_columns)
        self._location = location
        self._columns = [dimension.schema.names[0], *key_columns]
        self._own: list[OwnedFile | OwnedFolder] = []

    def candidates(self, keys_df: DataFrame) -> DataFrame:
        """Return the ids and keys of candidate dimension rows, including the minimum id of each existing key in ``keys_df``.

        A dimension that is small enough to broadcast is returned in full, unless it already has an index.
        """
        index_build = self._edition()
        if not index_build and fits_broadcast(
            dimension_df := self._dimension.read().select(*self._columns)
        ):
            return broadcast(dimension_df)
        if not index_build or self._is_outdated(index_build):
            index_build = self.build()

        hashes_df = keys_df.select(xxhash64(*self._keys).alias(_HASH_COLUMN)).distinct()
        index_df = self._read(index_build)
        pushdown_hashes = collect_pushdown_values(hashes_df)
        matched_df = (
            index_df.join(hashes_df, _HASH_COLUMN, "left_semi")
            if pushdown_hashes is None
            else index_df.filter(col(_HASH_COLUMN).isin(pushdown_hashes))
        )
        unindexed_df = bloom_semi_join(
            self._dimension.read_batches(self._loose(index_build)),
            keys_df.select(*self._keys),
        )
        return get_min_id_per_key(
            matched_df.select(*self._columns).union(
                unindexed_df.select(*self._columns)
            ),
            self._keys,
        )

    def build(self) -> _IndexBuild:
        """Index the dimension's current contents. The new build becomes visible only once it is complete."""
        previous_build = self._edition()
        dimension_df = self._dimension.read()
        build_number = previous_build.number + 1 if previous_build else 1
        row_count = dimension_df.count()
        num_buckets = max(_MIN_BUCKETS, math.ceil(row_count / _ROWS_PER_BUCKET))
        build_name = f"{build_number:09d}-{uuid.uuid4().hex}"
        index_build = _IndexBuild(
            build_number,
            build_name,
            num_buckets,
            row_count,
            self._dimension.version(),
            self._dimension.batches(),
        )

        folder = OwnedFolder.create(self._location / build_name)
        hashed_df = (
            get_min_id_per_key(dimension_df, self._keys)
            .withColumn(_HASH_COLUMN, xxhash64(*self._keys))
            .repartition(num_buckets, _HASH_COLUMN)
        )
        with _temp_table_name(self._location.spark) as table_name:
            writer = (
                hashed_df.write.bucketBy(num_buckets, _HASH_COLUMN)
                .sortBy(_HASH_COLUMN)
                .options(**build_data_skipping_options(_HASH_COLUMN, _ROW_GROUP_ROWS))
            )
            writer.saveAsTable(table_name, "parquet", path=folder.uri)
        stale_artifacts, self._own = self._own, [
            OwnedFile.create(
                self._location / f"{build_name}.json", json.dumps(index_build)
            ),
            folder,
        ]
        for artifact in stale_artifacts:
            artifact.remove()
        return index_build

    def _edition(self) -> _IndexBuild | None:
        metadata_file = self._location.last("*.json")
        return metadata_file and _IndexBuild(*json.loads(metadata_file.read_text()))

    def _loose(self, index_build: _IndexBuild) -> list[str]:
        return [
            batch
            for batch in self._dimension.batches()
            if batch not in index_build.batches
        ]

    def _is_outdated(self, index_build: _IndexBuild) -> bool:
        threshold = max(_MAX_UNINDEXED_ROWS, index_build.rows * _MAX_UNINDEXED_FRACTION)
        return (
            index_build.version != self._dimension.version()
            or self._dimension.rows_in(self._loose(index_build)) > threshold
        )

    def _read(self, index_build: _IndexBuild) -> DataFrame:
        spark = self._location.spark
        schema = self._dimension.schema
        columns_ddl = ", ".join(
            f"{name} {schema[name].dataType.simpleString()}" for name in self._columns
        )
        bucket_spec = f"CLUSTERED BY ({_HASH_COLUMN}) SORTED BY ({_HASH_COLUMN}) INTO {index_build.buckets} BUCKETS"
        uri = (
            (self._location / index_build.folder)
            .uri.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}, {_HASH_COLUMN} long) USING parquet {bucket_spec} LOCATION '{uri}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as bucketing requires a catalog entry. Dropping the table keeps its files."""
    name = f"pricewatch_keys_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
