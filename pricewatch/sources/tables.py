"""Parquet tables: plain input tables, and managed tables with atomic appends and overwrites."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field
from functools import reduce
from string import digits
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType, DateType, StructType

from pricewatch import schemas
from pricewatch.errors import ConfigurationError, WriteError
from pricewatch.functions.times import calendar_columns
from pricewatch.operators.changes import CHANGE, difference, direct_difference
from pricewatch.runtime.location import Location, OwnedFile, OwnedFolder
from pricewatch.schemas import empty_frame

_COMPACTION_FAN_IN = 8
_RETAINED_VERSIONS = 2
# A change feed consumer that lags by more than this many commits must reread the full table.
_MOST_LOGGED_WRITES = 10_000
# Minimum row groups per compacted daily partition, unless their row count would fall below the lower bound.
_ROW_GROUPS_PER_DAY = 16
_ROW_GROUP_ROW_BOUNDS = (64, 1 << 18)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, using its schema if known to avoid a schema inference job."""
    reader = (
        spark.read.schema(schemas.TABLES[name])
        if name in schemas.TABLES
        else spark.read
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def build_data_skipping_options(column: str, row_group_rows: int) -> dict:
    """Return Parquet writer options that limit rows per row group and enable a Bloom filter on ``column``."""
    return {
        "parquet.block.row.count.limit": row_group_rows,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.expected.ndv#{column}": row_group_rows,
        # Parquet omits the Bloom filter for dictionary-encoded columns.
        f"parquet.enable.dictionary#{column}": False,
    }


class AppendResult(NamedTuple):
    """The appended rows and their count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class ChangeFeed:
    """A snapshot of a table's ``rows`` at a ``position``, which consumers checkpoint for incremental reads."""

    rows: DataFrame
    position: str
    _table: Table
    _contents: _Manifest
    _marker: Location

    def knows_changes_since(self, position: str | None) -> bool:
        """Return whether ``position`` belongs to this table and the change log covers every later commit."""
        writes = int((position or "#-1").rpartition("#")[2])
        is_same_table = position == self._contents.position(
            self._table.location, writes
        )
        return (
            is_same_table and self._contents.unlogged <= writes <= self._contents.writes
        )

    def changes_since(self, position: str) -> DataFrame:
        """Read only the rows inserted or deleted since a known position, each tagged with its ``CHANGE``."""
        last_consumed = int(position.rpartition("#")[2])
        folders = [
            folder
            for folder, commit_id in self._contents.write_by_change.items()
            if commit_id > last_consumed
        ]
        schema = schemas.schema(self._table.schema, **{CHANGE: schemas.ID})
        return self._table.read_batches(folders, schema).fillna({CHANGE: 1})

    def acknowledge(self) -> None:
        """Commit this consumer's offset, indicating that it no longer needs the changes up to this position."""
        self._marker.write_text(str(self._contents.writes), overwrite=True)


@dataclass
class _Manifest:
    """A table's data folders and metadata as of a commit."""

    writes: int = 0
    version: int = 0
    rows_by_folder: dict[str, int] = field(default_factory=dict)
    folder_by_day: dict[str, str] = field(default_factory=dict)
    extra_columns: dict[str, str] = field(default_factory=dict)
    highest_id: int | None = None
    # Batch names never expire. Sequences starting at 0, such as streaming batch IDs, are stored as a count per prefix.
    names: list[str] = field(default_factory=list)
    count_by_stem: dict[str, int] = field(default_factory=dict)
    # Maps change log folders to commit IDs, excluding the first ``unlogged`` commits.
    write_by_change: dict[str, int] = field(default_factory=dict)
    unlogged: int = 0
    note: dict = field(default_factory=dict)
    # Distinguishes this table from any previous table at the same location.
    identity: str = ""

    def position(self, location: Location, writes: int) -> str:
        return f"{location.uri}#{self.identity if writes else ''}#{writes}"

    def folders(self) -> list[str]:
        return [*self.folder_by_day.values(), *self.rows_by_folder]

    def top_folders(self) -> set[str]:
        return {
            folder.partition("/")[0]
            for folder in [*self.folders(), *self.write_by_change]
        }

    def knows(self, name: str) -> bool:
        prefix = name.rstrip(digits)
        number = int(name[len(prefix) :] or 0)
        return name in self.names or (
            name == f"{prefix}{number}" and number < self.count_by_stem.get(prefix, 0)
        )

    def remember(self, name: str) -> None:
        self.names.append(name)
        prefix = name.rstrip(digits)
        while (
            next_name := f"{prefix}{self.count_by_stem.get(prefix, 0)}"
        ) in self.names:
            self.names.remove(next_name)
            self.count_by_stem[prefix] = self.count_by_stem.get(prefix, 0) + 1


@dataclass
class _OwnedWrites:
    """The files and folders this run has written to a table. It may delete only these."""

    folders: dict[str, OwnedFolder] = field(default_factory=dict)
    records: list[OwnedFile] = field(default_factory=list)
    replaced: list[list[OwnedFolder]] = field(default_factory=list)


_owned_writes: dict[str, _OwnedWrites] = defaultdict(_OwnedWrites)


class Table:
    """A single-writer table stored as folders of Parquet files under one location.

    Each write goes to a new folder and is committed by a small manifest in ``_contents``. Writes are therefore
    atomic, even on object stores, and retrying a named batch is idempotent. Opening a table reads a single
    manifest, regardless of the number of batches.

    Superseded folders written by this run are deleted after a retention window for active readers. Folders from
    earlier runs are never deleted; ``leftovers`` lists them.

    ``inherited`` lists external, read-only Parquet paths that seed version 0. Setting ``time_column`` adds derived
    ``date`` and ``month`` columns. Batches are partitioned by month, since late-arriving rows would create many
    small files in daily partitions. ``compact`` repartitions them by day, sorted by ``cluster_column``.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        inherited: Sequence[str] = (),
        time_column: str | None = None,
        cluster_column: str | None = None,
    ) -> None:
        self.location = location
        self.schema = schema
        self._inherited = list(inherited)
        self._time_column = time_column
        self._cluster_column = cluster_column or schema.names[0]
        self._highest_after_writes = {} if inherited else {0: 0}

    def version(self) -> int:
        """Return the number of times the table has been overwritten or compacted."""
        return self._contents().version

    def batches(self) -> list[str]:
        """Return the batch folders written since the last compaction."""
        return list(self._contents().rows_by_folder)

    def rows_in(self, batches: Iterable[str]) -> int:
        """Return the total row count of the given batch folders."""
        return sum(map(self._contents().rows_by_folder.get, batches))

    def note(self) -> dict:
        """Return the latest ``note``. It is committed atomically with its write, so it can serve as a checkpoint."""
        return self._contents().note

    def has_batch(self, name: str) -> bool:
        """Return whether the named batch was committed, even if the table has since been rewritten."""
        return self._contents().knows(name)

    def paths(self) -> list[str]:
        """Return the current data paths and pin them so that this run never modifies or deletes them."""
        manifest = self._contents()
        for folder in manifest.top_folders():
            self._own.folders.pop(folder, None)
        data_paths = [f"{self.location.uri}/{folder}" for folder in manifest.folders()]
        return data_paths if manifest.version else self._inherited + data_paths

    def leftovers(self) -> list[str]:
        """Return the orphaned folders left by superseded or interrupted writes."""
        referenced = self._contents().top_folders()
        return [
            folder.path
            for folder in self.location.glob("{batch,days}=*")
            if folder.path.split("/")[-1] not in referenced
        ]

    def read(
        self, without: str | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current rows, excluding batches with the label given in ``without``.

        ``schema`` may include extra columns, which are null for rows written without them.
        """
        return self._rows(self._contents(), without, schema)

    def read_batches(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given batch folders."""
        return self._read(schema or self.schema, folders)

    def follow(self, consumer: str) -> ChangeFeed:
        """Register a consumer and return the current feed. Later changes are retained until it acknowledges them."""
        offset_file = self.location / f"_followers/{consumer}"
        if not offset_file.exists():
            offset_file.write_text("0")
        manifest = self._contents()
        return ChangeFeed(
            self._rows(manifest),
            manifest.position(self.location, manifest.writes),
            self,
            manifest,
            offset_file,
        )

    def highest_id(self) -> int:
        """Return the first column's high-water mark, or 0 for a new table. Only inherited data requires a scan."""
        manifest = self._contents()
        if manifest.highest_id is None:
            manifest.highest_id = (
                self.read().agg(F.max(self.schema.names[0])).first()[0] or 0
            )
            self._highest_after_writes[manifest.writes] = manifest.highest_id
        return manifest.highest_id

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        label: str = "",
        note: dict | None = None,
    ) -> AppendResult:
        """Append ``df`` unless ``batch`` is already committed. A ``label`` lets ``read`` exclude the batch."""
        manifest = self._contents()
        if batch and manifest.knows(batch):
            return AppendResult(self._read(df.schema, []), 0)
        result = self._add_batch(manifest, df, label)
        self._commit(
            manifest,
            batch,
            note=note,
            log=lambda: next(reversed(manifest.rows_by_folder)),
        )
        return result

    def replace(
        self,
        df: DataFrame,
        batch: str | None = None,
        note: dict | None = None,
        altered: tuple[DataFrame, DataFrame] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the stored rows.

        ``altered`` is an optional pair of old rows and their replacements; all other rows must be unchanged.
        If given, the change log is computed from this pair instead of a full diff of both versions.
        """
        manifest = self._contents()
        previous_manifest = copy(manifest)
        # Preserve the high-water mark so that IDs of deleted rows are never reused.
        manifest.highest_id = self.highest_id()
        manifest.version += 1
        manifest.rows_by_folder, manifest.folder_by_day, manifest.extra_columns = (
            {},
            {},
            {},
        )
        result = self._add_batch(manifest, df)

        def write_change_log() -> str:
            old_df, new_df = altered or (self._rows(previous_manifest), result.rows)
            changes = (direct_difference if altered else difference)(
                old_df.select(*self.schema.names), new_df
            )
            return self._write_batch(_Manifest(), changes, "changes.")[0]

        self._commit(manifest, batch, note=note, log=write_change_log)
        return result.rows

    def merge_batches(self) -> None:
        """Run size-tiered compaction on the batches to limit the number of folders.

        This bounds write amplification: a small batch never triggers a rewrite of a large one.
        """
        while True:
            manifest = self._contents()
            folders_by_tier = defaultdict(list)
            for folder, row_count in manifest.rows_by_folder.items():
                folders_by_tier[row_count.bit_length() // 3].append(folder)
            candidates = max(folders_by_tier.values(), key=len, default=[])
            if len(candidates) < _COMPACTION_FAN_IN:
                return
            for folder in candidates:
                del manifest.rows_by_folder[folder]
            self._add_batch(
                manifest, self._merged(self._read(self.stored_schema(), candidates))
            )
            self._commit(manifest)

    def compact(self, row_group_rows: int | None = None) -> int:
        """Compact the table into daily partitions and return the number of partitions rewritten.

        Only days with new rows since the last compaction are read and rewritten. Each is sorted by the cluster
        column and split into row groups, sized by default from the average rows per day. Min/max statistics and
        Bloom filters let scans that filter on that column skip most row groups. Superseded folders written by
        this run are deleted immediately.
        """
        manifest = self._contents()
        schema = self.stored_schema()
        uncompacted_df = self._read(
            schema, manifest.rows_by_folder, inherited=not manifest.version
        )
        partition_values = [
            coalesce(col(column).cast("string"), lit(_NULL_PARTITION))
            for column in ("month", "date")
        ]
        days = [
            f"month={month}/date={date}"
            for month, date in uncompacted_df.select(*partition_values)
            .distinct()
            .collect()
        ]
        if days or manifest.rows_by_folder:
            existing_partitions = [
                manifest.folder_by_day[day]
                for day in days
                if day in manifest.folder_by_day
            ]
            df = uncompacted_df.unionByName(self._read(schema, [], existing_partitions))
            options = build_data_skipping_options(
                self._cluster_column,
                row_group_rows or _compute_row_group_rows(df.count(), len(days)),
            )
            # Including the ID in the sort spreads a skewed key across tasks.
            clustered_df = df.orderBy(
                "month", "date", self._cluster_column, self.schema.names[0]
            )
            folder, _ = self._write(
                manifest, clustered_df, "days=", ["month", "date"], **options
            )
            manifest.rows_by_folder = {}
            manifest.folder_by_day |= {day: f"{folder}/{day}" for day in days}
            manifest.version += 1
            self._commit(manifest, replaced_days=existing_partitions)
        self._remove_replaced(kept=0)
        return len(days)

    def stored_schema(self) -> StructType:
        """Return the table schema merged with any extra columns that have been written."""
        extra_columns = {
            name: DataType.fromDDL(ddl)
            for name, ddl in self._contents().extra_columns.items()
        }
        return schemas.schema(self.schema, **extra_columns)

    @property
    def _own(self) -> _OwnedWrites:
        return _owned_writes[self.location.uri]

    def _contents(self) -> _Manifest:
        manifest_file = self.location.last("_contents/*.json")
        if not manifest_file and self.location.last("version=*"):
            raise ConfigurationError(
                f"{self.location.path} is in an older layout; export it and start from that"
            )
        manifest = (
            _Manifest(**json.loads(manifest_file.read_text()))
            if manifest_file
            else _Manifest()
        )
        if manifest.highest_id is None:
            manifest.highest_id = self._highest_after_writes.get(manifest.writes)
        return manifest

    def _merged(self, df: DataFrame) -> DataFrame:
        return (
            df.hint("rebalance", "month") if self._time_column else df.hint("rebalance")
        )

    def _add_batch(
        self, manifest: _Manifest, df: DataFrame, label: str = ""
    ) -> AppendResult:
        folder, row_count = self._write_batch(manifest, df, label)
        manifest.rows_by_folder[folder] = row_count
        return AppendResult(
            self._read(self._without_calendar(df).schema, [folder]), row_count
        )

    def _write_batch(
        self, manifest: _Manifest, df: DataFrame, label: str
    ) -> tuple[str, int]:
        partition_columns = ["month"] if self._time_column else []
        return self._write(
            manifest, self._with_calendar(df), f"batch={label}", partition_columns
        )

    def _write(
        self,
        manifest: _Manifest,
        df: DataFrame,
        prefix: str,
        partition_columns: list[str],
        **options,
    ) -> tuple[str, int]:
        """Write a new folder, record its extra columns and max ID in ``manifest``, and return its name and row count."""
        name = prefix + uuid.uuid4().hex
        first_field = self.schema[0]
        observation = Observation()
        max_id = F.max(
            first_field.name if first_field.dataType == schemas.ID else lit(0)
        )
        observed_df = df.observe(
            observation, F.count(lit(1)).alias("rows"), max_id.alias("highest")
        )
        folder = self._own.folders[name] = OwnedFolder.create(self.location / name)
        try:
            observed_df.write.options(**options).partitionBy(*partition_columns).mode(
                "append"
            ).parquet(folder.path)
        except BaseException:
            folder.remove()
            raise
        if manifest.highest_id is not None:
            manifest.highest_id = max(
                manifest.highest_id, observation.get["highest"] or 0
            )
        manifest.extra_columns |= dict(
            self._without_calendar(df).drop(*self.schema.names).dtypes
        )
        return name, observation.get["rows"]

    def _log_change(self, manifest: _Manifest, log: Callable[[], str] | None) -> None:
        """Log the folder returned by ``log`` if there are consumers, and prune expired or fully acknowledged entries."""
        offsets = [
            int(offset_file.read_text() or 0)
            for offset_file in self.location.glob("_followers/*")
        ]
        next_commit_id = manifest.writes + 1
        manifest.unlogged = max(
            manifest.unlogged,
            min(offsets, default=next_commit_id),
            next_commit_id - _MOST_LOGGED_WRITES,
        )
        change_log = manifest.write_by_change | (
            {log(): next_commit_id} if offsets and log else {}
        )
        manifest.write_by_change = {
            folder: commit_id
            for folder, commit_id in change_log.items()
            if commit_id > manifest.unlogged
        }

    def _commit(
        self,
        manifest: _Manifest,
        batch: str | None = None,
        replaced_days: Sequence[str] = (),
        note: dict | None = None,
        log: Callable[[], str] | None = None,
    ) -> None:
        self._log_change(manifest, log)
        manifest.identity = manifest.identity if manifest.writes else uuid.uuid4().hex
        manifest.note = manifest.note if note is None else note
        if self._contents().writes != manifest.writes:
            raise WriteError(
                f"Another job has written to {self.location.path} meanwhile"
            )
        owned, manifest.writes = self._own, manifest.writes + 1
        if batch:
            manifest.remember(batch)
        manifest_file = (
            self.location / f"_contents/{manifest.writes:012d}-{uuid.uuid4().hex}.json"
        )
        owned.records.append(
            OwnedFile.create(manifest_file, json.dumps(asdict(manifest)))
        )
        while len(owned.records) > _RETAINED_VERSIONS:
            owned.records.pop(0).remove()

        unreferenced = [
            owned.folders.pop(name)
            for name in owned.folders.keys() - manifest.top_folders()
        ]
        day_path_parts = (folder.partition("/") for folder in replaced_days)
        unreferenced += [
            owned.folders[root].inside(day)
            for root, _, day in day_path_parts
            if root in owned.folders
        ]
        if unreferenced:
            owned.replaced.append(unreferenced)
            self._remove_replaced(_RETAINED_VERSIONS)

    def _remove_replaced(self, kept: int) -> None:
        while len(self._own.replaced) > kept:
            for folder in self._own.replaced.pop(0):
                folder.remove()

    def _with_calendar(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumns(calendar_columns(self._time_column))
            if self._time_column
            else df
        )

    def _without_calendar(self, df: DataFrame) -> DataFrame:
        return df.drop("date", "month") if self._time_column else df

    def _rows(
        self,
        manifest: _Manifest,
        without: str | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        batches = [
            name
            for name in manifest.rows_by_folder
            if not (without and name.startswith(f"batch={without}"))
        ]
        return self._read(
            schema or self.schema,
            batches,
            manifest.folder_by_day.values(),
            not manifest.version,
        )

    def _read(
        self,
        schema: StructType,
        batches: Iterable[str],
        days: Iterable[str] = (),
        inherited: bool = False,
    ) -> DataFrame:
        spark, dfs = self.location.spark, []
        if inherited and self._inherited:
            reader = spark.read.schema(schema).option("recursiveFileLookup", True)
            dfs.append(self._with_calendar(reader.parquet(*self._inherited)))
        full_schema = (
            schemas.schema(schema, date=DateType(), month=DateType())
            if self._time_column
            else schema
        )
        for partition_column, folders in (("batch", batches), ("days", days)):
            if paths := [(self.location / folder).path for folder in folders]:
                reader = spark.read.schema(
                    schemas.schema(full_schema, **{partition_column: schemas.TEXT})
                )
                dfs.append(
                    reader.option("basePath", self.location.path)
                    .parquet(*paths)
                    .select(*full_schema.names)
                )
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else self._with_calendar(empty_frame(spark, schema))
        )


def _compute_row_group_rows(row_count: int, days: int) -> int:
    min_rows, max_rows = _ROW_GROUP_ROW_BOUNDS
    return min(max(row_count // max(1, days * _ROW_GROUPS_PER_DAY), min_rows), max_rows)
