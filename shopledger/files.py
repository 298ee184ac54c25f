"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

_MAX_FOOTERS = 48


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files from plan statistics, without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def get_input_row_count(df: DataFrame) -> int | None:
    """Return the input row count from Parquet footers, or None if there are too many files or any is not Parquet."""
    paths = df.inputFiles()
    if len(paths) > _MAX_FOOTERS or not all(
        path.endswith(".parquet") for path in paths
    ):
        return None
    return sum(map(_make_parquet_row_counter(df.sparkSession), paths))


@lru_cache(maxsize=16)
def _make_parquet_row_counter(spark: SparkSession) -> Callable[[str], int]:
    """Build a cached function that returns the row count for a Parquet file URI."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    to_uri = jvm.java.net.URI
    to_path = jvm.org.apache.hadoop.fs.Path
    parquet = jvm.org.apache.parquet
    to_input_file = parquet.hadoop.util.HadoopInputFile.fromPath
    open_reader = parquet.hadoop.ParquetFileReader.open
    options = parquet.HadoopReadOptions.builder(hadoop_conf).build()

    @lru_cache(maxsize=4096)
    def count_rows(uri: str) -> int:
        with closing(
            open_reader(to_input_file(to_path(to_uri(uri)), hadoop_conf), options)
        ) as reader:
            return reader.getRecordCount()

    return count_rows


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Raise FileExistsError if the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file atomically by renaming a temporary file. Raise FileExistsError rather than overwrite."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise (
            FileExistsError(path)
            if fs.exists(hadoop_path)
            else OSError(f"cannot publish {path}")
        )


class ManagedDirectory:
    """A directory with a unique random name. These are the only directories this module can delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
