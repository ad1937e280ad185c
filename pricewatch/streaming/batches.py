"""Shared streaming helpers for starting queries and updating tables exactly once per micro-batch."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewatch.runtime.location import Location
from pricewatch.runtime.scratch import scratch_scope
from pricewatch.runtime.session import (
    is_single_process,
    settings,
    get_shuffle_partitions,
)
from pricewatch.sources.tables import Table

_CHECKPOINT_LOG_DIRS = ("offsets", "commits")
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: Table


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: Location,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``, checkpointing under ``output_dir``.

    If ``every`` is a trigger interval such as '1 minute', the query runs until stopped. Otherwise it
    processes the available data and terminates, which suits scheduled runs.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_cleanup).outputMode(
        output_mode
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with settings(stream.sparkSession, _get_state_store_settings(stream.sparkSession)):
        return writer.option(
            "checkpointLocation", (output_dir / "progress").path
        ).start()


def get_uncommitted_batch_id(output_dir: Location) -> int | None:
    """Return the ID of the batch that the last query in ``output_dir`` started but did not commit, if any."""
    started_ids, committed_ids = (
        {
            file.path.rpartition("/")[2]
            for file in output_dir.glob(f"progress/{log_dir}/[0-9]*")
        }
        for log_dir in _CHECKPOINT_LOG_DIRS
    )
    latest_id = max(map(int, started_ids), default=None)
    return None if str(latest_id) in committed_ids else latest_id


def update_idempotently(
    table: Table, batch_id: int, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite a small table with ``transform`` applied to its rows, unless the batch is already committed."""
    if not table.has_batch(str(batch_id)):
        table.replace(transform(table.read()), str(batch_id))


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, which are fixed in the checkpoint when a query first starts.

    State is never evicted, so it is kept on disk in RocksDB unless another provider is configured. Each shuffle
    partition has its own state store, so a single machine gains nothing from having more partitions than cores.
    """
    conf = {
        _STATE_STORE_PROVIDER_KEY: spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        )
    }
    if is_single_process(spark):
        cores = spark.sparkContext.defaultParallelism
        conf["spark.sql.shuffle.partitions"] = str(
            min(cores, get_shuffle_partitions(spark))
        )
    return conf
