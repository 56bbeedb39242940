"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives the executors that computed it, cuts the lineage of iterative jobs and tells the
optimizer its true size. Results are lazy and go on reading such tables, so they stay until the caller's
:func:`temporary_workspace` ends, or for good without one.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playledger.session import session_settings
from playledger.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_WORKSPACE_SETTING = "playledger.workspace"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="playledger-"))
    return context.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    workspace = (
        spark.conf.get(_WORKSPACE_SETTING, None)
        or f"{get_shared_dir(spark)}/playledger"
    )
    return f"{workspace}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Place all :func:`make_unique_path` paths in the block under a temporary directory that is deleted on exit.

    Write or collect results inside the block.
    """
    workspace_dir = make_unique_path(spark, "run")
    file_system, location = folders.resolve(spark, workspace_dir)
    file_system.mkdirs(location)
    try:
        with session_settings(spark, {_WORKSPACE_SETTING: workspace_dir}):
            yield
    finally:
        file_system.delete(location, True)


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and return a DataFrame that reads them back."""
    path = make_unique_path(rows.sparkSession, label)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measure(rows: DataFrame, **totals: Column) -> dict[str, Any]:
    """Compute the aggregates in ``totals`` over all of ``rows``."""
    return (
        rows.agg(*(expr.alias(name) for name, expr in totals.items())).first().asDict()
    )


def materialize_and_measure(
    rows: DataFrame, label: str, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Combine :func:`materialize` and :func:`measure` in a single pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in totals.items())),
        label,
    )
    return materialized_df, observation.get


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
