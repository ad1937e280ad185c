"""Test streaming jobs with restarts, replayed batches, late data and varying batch sizes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.sources.tables import Table, read_table
from pricewatch.streaming import listings, observations, pages
from tests.support import assert_same_rows, frame


def with_write_failures(start_job, monkeypatch):
    """Wrap ``start_job`` so that the first write to each table fails and its batch is replayed.

    Runs alternate between failing just after the commit (the first run) and just before it.
    """
    attempted_paths, runs = set(), []
    original_commit = Table._commit

    def commit_with_failure(table, *args, **kwargs):
        is_first_attempt = table.location.path not in attempted_paths
        attempted_paths.add(table.location.path)
        if not is_first_attempt or len(runs) % 2:
            original_commit(table, *args, **kwargs)
        if is_first_attempt:
            raise RuntimeError("made-up crash")

    def run_with_retries(*args):
        attempted_paths.clear()
        runs.append(args)
        while True:
            job = start_job(*args)
            try:
                job.query.awaitTermination()
                return job
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)

    monkeypatch.setattr(Table, "_commit", commit_with_failure)
    return run_with_retries


def test_batch_writes_only_changed_episodes(spark, tmp_path):
    def ingest_failures(timestamps: list[str]):
        failures_df = frame(
            spark,
            schemas.PAGE_FETCHES,
            [(0, "https://a.example/", None, ts) for ts in timestamps],
        )
        failures_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = spark.readStream.schema(schemas.PAGE_FETCHES).parquet(
            str(tmp_path / "inbox")
        )
        job = pages.start_failure_episodes(stream_df, str(tmp_path / "output"))
        job.query.awaitTermination()
        return job.table

    (initial_batch,) = ingest_failures(
        [f"2025-07-{day:02d} 10:00:00" for day in range(1, 31)]
    ).batches()
    table = ingest_failures(
        [
            "2025-07-02 09:30:00",
            "2025-07-15 10:00:00",
            "2025-07-20 10:30:01",
            "2025-07-29 10:30:00",
        ]
    )
    (incremental_batch,) = set(table.batches()) - {initial_batch}
    written_df = table.read_batches([incremental_batch]).select(
        F.day("started_at"), "failures"
    )
    assert_same_rows(written_df, [(2, 2), (15, 2), (20, 1), (29, 2)])
    assert_same_rows(table.read().groupBy("failures").count(), [(1, 28), (2, 3)])


def test_small_batch_does_not_rewrite_large_state(spark, tmp_path):
    def run_batch(
        first_id: int, num_urls: int, day: int, price: float
    ) -> dict[Path, int]:
        base_row = {
            "produto": "TV",
            "fornecedor": "Loja",
            "preco_num": price,
            "data_coleta": f"2025-07-0{day} 08:00:00",
        }
        rows = [
            base_row | {"row_id": first_id + i, "url": f"https://a.example/{i}"}
            for i in range(num_urls)
        ]
        frame(spark, schemas.SNAPSHOT_ROWS, rows).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        stream_df = spark.readStream.schema(schemas.SNAPSHOT_ROWS).parquet(
            str(tmp_path / "inbox")
        )
        observations.start_price_drop_alerts(
            stream_df, str(tmp_path)
        ).query.awaitTermination()
        return {
            path: pq.read_metadata(path).num_rows
            for path in (tmp_path / "last_prices").rglob("*.parquet")
        }

    before = run_batch(0, 5000, 1, 100.0)
    after = run_batch(5000, 10, 2, 50.0)
    assert before.items() <= after.items() and sum(after.values()) == 5010
    assert spark.read.parquet(str(tmp_path / "table")).count() == 10


def test_job_with_trigger_interval_stays_active(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = spark.readStream.schema(schemas.PAGE_FETCHES).parquet(str(input_dir))
    job = pages.start_failure_episodes(
        stream_df, str(tmp_path / "output"), every="100 milliseconds"
    )
    try:
        for batch_number in (1, 2):
            failure_df = frame(
                spark,
                schemas.PAGE_FETCHES,
                [(batch_number, "https://a.example/", None, "2025-07-20 10:00:00")],
            )
            failure_df.write.mode("append").parquet(str(input_dir))
            job.query.processAllAvailable()
            assert (
                job.query.isActive and job.table.read().first().failures == batch_number
            )
    finally:
        job.query.stop()
