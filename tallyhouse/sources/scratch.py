"""Intermediate results, stored in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import JobError
from tallyhouse.session import is_local, settings
from tallyhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WRITE_SETTINGS = {
    # Shuffle files are never reused once a DataFrame is materialized, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size because executors hold several off-heap copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 2**20),
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise JobError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
    return tempfile.gettempdir()


@cache
def _get_run_folder(parent: str, application_id: str) -> str:
    return files.make_temporary_folder(SparkSession.active(), parent, "tallyhouse")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application ends."""
    run_folder = _get_run_folder(
        get_shared_folder(spark), spark.sparkContext.applicationId
    )
    return f"{run_folder}/{label}-{uuid4().hex[:12]}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates its lineage in a way that survives executor loss, freezes any values that depend
    on partitioning, and gives the optimizer accurate size statistics.
    """
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, label))


@contextmanager
def temporarily_stored(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit. Intended for large DataFrames."""
    path = new_scratch_path(frame.sparkSession, label)
    try:
        yield _write_and_read(frame, path)
    finally:
        files.delete_folder(frame.sparkSession, path)


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    with settings(spark, _WRITE_SETTINGS):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
