"""Staging of intermediate results in the cluster's shared storage.

A staged result is a Parquet table under ``spark.checkpoint.dir``. Unlike a cache, it survives
executor loss, supports column pruning in later steps, and gives the planner accurate size
statistics for choosing between a broadcast and a shuffle join.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from milepost.runtime.filesystem import FileSystemPath, ManagedFolder, escape_glob

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

# For integer tables: delta encoding stores mostly ascending keys in a few bits per value.
COMPACT_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the fully qualified checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return _qualify_path(sc.applicationId, checkpoint_dir)
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="milepost-"))
    return sc.getCheckpointDir()


@functools.cache
def _qualify_path(application_id: str, path: str) -> str:
    return FileSystemPath(SparkSession.active(), path).qualified()


@functools.cache
def _create_scratch_folder(application_id: str, root: str) -> str:
    folder = ManagedFolder(SparkSession.active(), root, f"milepost-{application_id}")
    folder.remove_at_exit()
    return folder.path


def _get_application_folder(spark: SparkSession) -> str:
    return _create_scratch_folder(
        spark.sparkContext.applicationId, get_shared_folder(spark)
    )


def _get_current_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_application_folder(spark)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is deleted when the enclosing scope or application ends."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is kept until the application ends, regardless of scope."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged inside the block on exit.

    Intended for jobs that write their results to persistent storage. DataFrames staged inside
    the block can't be read after it exits.
    """
    folder = ManagedFolder(spark, _get_current_folder(spark), "job")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each query finishes.

    Otherwise they remain until the next garbage collection. The setting is session-wide, and
    re-evaluating a DataFrame repeats its shuffles.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        elif previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage(
    rows: DataFrame, compact: bool = False, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back, truncating the lineage.

    ``compact`` selects an encoding suited to integer columns. ``compression`` is a Parquet codec.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    writer = rows.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {}))
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def stage_with_metrics(
    rows: DataFrame,
    compact: bool = False,
    compression: str | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    staged_df = stage(rows.observe(observation, *metric_exprs), compact, compression)
    return staged_df, observation.get
