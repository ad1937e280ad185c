"""Test tables, the warehouse directory and scratch space for atomicity, idempotency and copy isolation."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from pricewatch import schemas
from pricewatch.errors import ConfigurationError, NoInputError, WriteError
from pricewatch.runtime import scratch
from pricewatch.runtime.location import Location, OwnedFolder
from pricewatch.sources import tables
from pricewatch.sources.tables import Table
from pricewatch.sources.warehouse import Warehouse
from tests.support import assert_same_rows, frame, get_physical_plan

IDS_SCHEMA = schemas.schema(id=schemas.ID)


def read_ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def simulate_new_run() -> None:
    tables._owned_writes.clear()


def make_failing_df(spark):
    return spark.range(100, 108, numPartitions=8).withColumn(
        "id", when(col("id") < 107, col("id")).otherwise(raise_error("stopped"))
    )


def test_named_batch_append_is_idempotent(spark, tmp_path):
    table = Table(Location(spark, str(tmp_path)), IDS_SCHEMA)
    assert read_ids(table) == []
    table.append(spark.range(2), "first")
    assert table.append(spark.range(5, 9), "first").count == 0 and read_ids(table) == [
        0,
        1,
    ]
    table.append(spark.range(2))
    assert read_ids(table) == [0, 0, 1, 1]
    table.replace(table.read().distinct())
    table.append(spark.range(2), "first")
    assert read_ids(table) == [0, 1]


def test_highest_id_considers_all_batches(spark, tmp_path):
    table = Table(Location(spark, str(tmp_path)), IDS_SCHEMA)
    assert table.highest_id() == 0
    for count in (9, 3, 0):
        table.append(spark.range(count))
        assert table.highest_id() == 8


@pytest.mark.parametrize(
    "write", [lambda table, df: table.append(df, "second"), Table.replace]
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path, write):
    table = Table(Location(spark, str(tmp_path)), IDS_SCHEMA)
    table.append(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        write(table, make_failing_df(spark))
    assert read_ids(table) == [0]
    write(table, spark.range(7, 8))
    assert read_ids(table) == ([7] if write is Table.replace else [0, 7])


def test_concurrent_write_is_detected(spark, tmp_path, monkeypatch):
    table, other_writer = (
        Table(Location(spark, str(tmp_path)), IDS_SCHEMA) for _ in range(2)
    )
    monkeypatch.setattr(
        table, "_with_calendar", lambda df: other_writer.append(spark.range(1)) and df
    )
    with pytest.raises(WriteError, match="Another job"):
        table.append(spark.range(5, 7))
    assert read_ids(other_writer) == [0]


def test_only_versions_from_current_run_are_pruned(spark, tmp_path):
    Table(Location(spark, str(tmp_path)), IDS_SCHEMA).replace(spark.range(1))
    (previous_run_batch,) = tmp_path.glob("batch=*")
    simulate_new_run()
    for _ in range(5):
        table = Table(Location(spark, str(tmp_path)), IDS_SCHEMA)
        table.replace(table.read().withColumn("id", col("id") + 1))
    assert read_ids(table) == [5]
    assert sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect()) == [
        0,
        3,
        4,
        5,
    ]
    assert (
        f"file:{previous_run_batch}" in table.leftovers()
        and len(table.leftovers()) == 3
    )


def test_small_batches_are_merged_without_rewriting_large_batch(spark, tmp_path):
    table = Table(Location(spark, str(tmp_path)), IDS_SCHEMA)
    table.append(spark.range(100, 5000))
    (large_batch,) = table.batches()
    for batch_id in [9, *range(9)]:
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"load.{batch_id}"
        )
        assert not table.has_batch("load.10") and table.has_batch("load.8") == (
            batch_id == 8
        )
        table.merge_batches()
    assert large_batch in table.batches() and len(table.batches()) == 4
    assert read_ids(table) == [*range(10), *range(100, 5000)] and table.has_batch(
        "load.3"
    )


def test_compaction_partitions_by_date_without_affecting_later_loads(
    spark, tmp_path, monkeypatch
):
    def load_batch(batch_id: int, *timestamps: str | None) -> None:
        rows = [
            {"id_list": 10 * batch_id + i, "created_at": ts}
            for i, ts in enumerate(timestamps)
        ]
        table.append(
            frame(spark, schemas.LISTINGS, rows).withColumn("origin", lit(batch_id)),
            f"load.{batch_id}",
        )

    def get_partition_files() -> dict[str, Path]:
        paths = list(tmp_path.rglob("*.parquet"))
        assert len(paths) == len({path.parent.name for path in paths})
        return {path.parent.name: path for path in paths}

    table = Warehouse(spark, str(tmp_path)).listings
    for batch_id in range(3):
        load_batch(batch_id, "2025-03-01 10:00:00", "2025-04-02 10:00:00", None)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_commit", lambda *_, **__: 1 / 0)
        table.compact()
    assert table.read().count() == 9 and len(table.leftovers()) == 1

    assert table.compact() == 3 and table.leftovers() == []
    compacted_files = get_partition_files()
    assert (
        table.compact() == 0
        and get_partition_files() == compacted_files
        and len(compacted_files) == 3
    )
    assert "PartitionFilters: [isnotnull(date" in get_physical_plan(
        table.read().filter("date = '2025-03-01'")
    )

    load_batch(1, "2025-03-01 10:00:00")
    load_batch(3, "2025-03-01 11:00:00")
    assert table.read().count() == 10 and table.compact() == 1
    assert [
        partition
        for partition, path in get_partition_files().items()
        if path != compacted_files[partition]
    ] == ["date=2025-03-01"]
    actual_df = table.read(schema=table.stored_schema()).select("id_list", "origin")
    assert_same_rows(
        actual_df,
        [(10 * batch_id + i, batch_id) for batch_id in range(3) for i in range(3)]
        + [(30, 3)],
    )


def test_warehouse_copy_is_isolated_from_original(spark, tmp_path):
    def make_listing_df(listing_id: int):
        return frame(
            spark,
            schemas.LISTINGS,
            [{"id_list": listing_id, "created_at": f"2025-03-0{listing_id} 10:00:00"}],
        )

    original = Warehouse(spark, str(tmp_path / "original"))
    original.listings.append(make_listing_df(1))
    copy = original.copy_to(str(tmp_path / "copy"))
    original.listings.append(make_listing_df(2))
    copy.listings.append(make_listing_df(3))
    original.listings.compact()
    reopened_df = Warehouse(spark, str(tmp_path / "copy")).read().listings
    assert_same_rows(
        reopened_df.select("id_list", "date"),
        [(1, date(2025, 3, 1)), (3, date(2025, 3, 3))],
    )
    assert_same_rows(original.read().listings.select("id_list"), [(1,), (2,)])
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        original.read().listings.filter("month = '2025-03-01'")
    )


def test_legacy_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "version=0/batch=first").mkdir(parents=True)
    with pytest.raises(ConfigurationError, match="older layout"):
        Table(Location(spark, str(tmp_path)), IDS_SCHEMA).read()


def test_missing_warehouse_path_raises(spark, tmp_path):
    with pytest.raises(NoInputError, match="no warehouse"):
        Warehouse.existing(spark, str(tmp_path / "absent"))


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        scratch_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.parent.exists()


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.shared_root(spark)


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder.create(Location(spark, str(tmp_path)))
