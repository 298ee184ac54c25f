"""Intermediate tables, written to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from shopledger.files import ManagedDirectory

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_current_temp_dir: ContextVar[ManagedDirectory | None] = ContextVar(
    "temporary_steps", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    root_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if root_dir:
        return root_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopledger-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """Return a unique directory under the scratch root."""
    return ManagedDirectory(
        spark,
        f"{get_scratch_root(spark)}/shopledger-{spark.sparkContext.applicationId}",
        purpose,
    )


def new_temp_dir(spark: SparkSession) -> ManagedDirectory:
    """Return a new directory, removed when the enclosing ``temporary_steps`` block exits, or else at application exit."""
    return ManagedDirectory(
        spark,
        (_current_temp_dir.get() or _get_application_temp_dir(spark)).path,
        "step",
    )


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, using the ``reader`` session if given.

    This truncates the lineage. Unlike a checkpoint, the table supports column pruning and gives
    Spark accurate size statistics for choosing a join strategy. Its location comes from ``new_temp_dir``.
    """
    spark = reader or rows.sparkSession
    return _write_and_reload(rows, new_temp_dir(spark), spark)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate tables."""
    result_dir = new_temp_dir(spark)
    with temporary_steps(spark):
        return _write_and_reload(compute(), result_dir, spark)


class IterationCheckpointer:
    """Manages checkpoints for a loop in which each iteration depends only on the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[ManagedDirectory] = []

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration, retaining the previous checkpoint and removing older ones."""
        self._folders.append(new_temp_dir(self._spark))
        materialized = _write_and_reload(rows, self._folders[-1], self._spark)
        if len(self._folders) > 2:
            self._folders.pop(0).remove()
        return materialized


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Remove the tables materialized inside the block on exit. They must not be read afterwards."""
    temp_dir = new_scratch_dir(spark, "steps")
    token = _current_temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _current_temp_dir.reset(token)
        temp_dir.remove()


@lru_cache(maxsize=16)
def _get_application_temp_dir(spark: SparkSession) -> ManagedDirectory:
    temp_dir = new_scratch_dir(spark, "steps")
    temp_dir.remove_at_exit()
    return temp_dir


def _write_and_reload(
    rows: DataFrame, output_dir: ManagedDirectory, reader: SparkSession
) -> DataFrame:
    rows.write.parquet(output_dir.path)
    return reader.read.schema(rows.schema).parquet(output_dir.path)
