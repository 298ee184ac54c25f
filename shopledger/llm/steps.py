"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from shopledger.operators.frames import unique_column_name
from shopledger.operators.skew import HotKeys, lookup
from shopledger.scratch import materialize, materialize_result
from shopledger.session import session_setting

BROADCAST_BYTES_SETTING = "spark.shopledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 4 << 20

_RANDOM_RESOLUTION = 1 << 52


def row_key() -> Column:
    """Return a null-safe join key that distinguishes documents even when their ids are null or duplicated."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def run_and_materialize(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``compute`` and keep only its final result. Each step's shuffle files are deleted once its table is written."""
    with (
        session_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"),
        session_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        return materialize_result(spark, compute)


def adaptive_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a materialized ``lookup_df`` with few rows per key.

    Broadcasts ``lookup_df`` if its estimated size is within the threshold, and otherwise uses ``salted_join``.
    """
    threshold = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    size = (
        lookup_df.agg(F.sum(_bytes_in_memory(struct("*"), lookup_df.schema))).first()[0]
        or 0
    )
    return (
        fact_df.join(broadcast(lookup_df), on, how)
        if size <= threshold
        else salted_join(fact_df, lookup_df, on, how, hot)
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Shuffle-join ``fact_df`` to a ``lookup_df`` with few rows per key, salting hot keys by source partition id.

    Unlike a column hash, this salt also distributes duplicate rows. A retried task reads the same partition.
    """
    return lookup(fact_df, lookup_df, on, how, hot, spread_by=spark_partition_id())


def filter_documents_by_key(
    documents: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents whose ``row_key`` is in the single-column ``keys``."""
    key_col = unique_column_name(documents, "row")
    return adaptive_join(
        documents.withColumn(key_col, row_key()),
        materialize(keys.toDF(key_col).distinct()),
        key_col,
        how,
    ).drop(key_col)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(_RANDOM_RESOLUTION)) / _RANDOM_RESOLUTION


def _bytes_in_memory(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _bytes_in_memory(column[field.name], field.dataType)
                for field in data_type
            ),
            lit(8),
        )
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(column), lit(0))
    if isinstance(data_type, NumericType | BooleanType):
        return lit(8)
    raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")
