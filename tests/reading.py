"""Test helpers for checking and measuring a job's I/O."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def unreadable(directories: Iterable[str | Path]) -> Iterator[None]:
    """Temporarily overwrite the Parquet files in ``directories`` with zeros so that reading them fails."""
    originals = {
        file: file.read_bytes()
        for directory in directories
        for file in Path(directory).glob("*.parquet")
    }
    assert originals
    for file, content in originals.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in originals.items():
            file.write_bytes(content)


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes a local session reads from files while running ``action``."""

    def get_total_bytes() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    baseline = get_total_bytes()
    action()
    return get_total_bytes() - baseline


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes a local session writes while running ``action``."""
    context = spark.sparkContext._jsc.sc()

    def get_total_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline = get_total_bytes()
    action()
    return get_total_bytes() - baseline
