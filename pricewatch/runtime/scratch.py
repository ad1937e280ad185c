"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of any
executor, and gives later steps their true size and only the columns they ask for.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pricewatch.errors import ConfigurationError
from pricewatch.runtime.location import Location, OwnedFolder
from pricewatch.runtime.session import is_single_process

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> Location:
    """Return the scratch root shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_single_process(spark):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricewatch-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create an empty, uniquely named folder under the shared root."""
    return OwnedFolder.create(
        shared_root(spark) / f"pricewatch-{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared storage and return a DataFrame that reads it back.

    The files are deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is no scope.
    """
    return _write(df, _create_step_folder(df.sparkSession, _scope.get()))


def make_rolling_materializer(
    max_retained: int = 1,
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` variant for iterative jobs that keeps only the latest ``max_retained`` results."""
    scope, folders = _scope.get(), []

    def materialize_step(df: DataFrame) -> DataFrame:
        folders.append(_create_step_folder(df.sparkSession, scope))
        materialized_df = _write(df, folders[-1])
        if len(folders) > max_retained:
            folders.pop(0).remove()
        return materialized_df

    return materialize_step


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized in this scope on exit, so long-running jobs don't accumulate scratch files.

    Yields a ``materialize`` variant for results that must outlive the scope.
    """
    parent_scope, folders = _scope.get(), []
    token = _scope.set(folders)
    try:
        yield lambda df: _write(df, _create_step_folder(df.sparkSession, parent_scope))
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _create_step_folder(
    spark: SparkSession, scope: list[OwnedFolder] | None
) -> OwnedFolder:
    folder = create_scratch_folder(spark, "step")
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


def _write(df: DataFrame, folder: OwnedFolder) -> DataFrame:
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).mode(
        "append"
    ).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
