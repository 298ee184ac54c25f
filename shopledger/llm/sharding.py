"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only DataFrame functions.

Each document is hashed to an address. A bucket of depth d holds the addresses that share their first d bits,
and splits on the next bit only if it exceeds the byte limit. A directory, indexed by a fixed number of leading
bits, maps addresses to buckets. As the corpus grows, documents move only when their own bucket splits.

A prefix is encoded as an integer with a leading 1 bit: the root is 1, and bucket n splits into 2n and 2n + 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shopledger.llm.steps import adaptive_join
from shopledger.operators.frames import unique_column_name
from shopledger.scratch import materialize

DEFAULT_SHARD_BYTES = 16 << 20

_ADDRESS_BITS = 62
# Extra prefix bits per directory page, beyond what uniformly filled buckets would need.
_SPARE_BITS = 3


def assign_shards(
    documents: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Add or replace the ``shard``, ``shard_depth`` and ``shard_bytes`` columns of ``documents`` (doc_id, text).

    A document's size is the UTF-8 byte length of its text, or 0 if the text is null. No shard exceeds
    ``max_bytes``, except that an oversized document gets its own shard. The address hashes both doc_id and
    text, so null and duplicate ids do not cause skew. Duplicate rows stay together if they fit in one shard.
    All other columns are preserved regardless of name, and empty input produces no shards.
    """
    address_col = unique_column_name(documents, "address")
    bucket_col = unique_column_name(documents, "bucket")
    slot_col = unique_column_name(documents, "slot")
    entry_col = unique_column_name(documents, "entry")
    df, address_sizes = _assign_addresses(documents, address_col, max_bytes)
    df = df.withColumn(bucket_col, lit(None))
    for depth, page in _build_directory_pages(address_sizes, max_bytes):
        joined = adaptive_join(
            df.withColumn(slot_col, _address_prefix(col(address_col), depth)),
            page.toDF(slot_col, entry_col),
            slot_col,
            hot={},
        )
        df = joined.withColumn(bucket_col, coalesce(bucket_col, entry_col)).drop(
            slot_col, entry_col
        )
    shard_columns = {
        name: col(bucket_col)[name] for name in ("shard", "shard_depth", "shard_bytes")
    }
    return df.withColumns(shard_columns).drop(address_col, bucket_col)


def write_shards(
    documents: DataFrame, output_dir: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per ``shard=<number>`` partition to a new ``output_dir`` and return the written table."""
    sharded = assign_shards(documents, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(output_dir)
    return documents.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _hash_address(*columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _ADDRESS_BITS) + (
        1 << _ADDRESS_BITS
    )


def _address_prefix(address: Column, depth: int) -> Column:
    return shiftright(address, _ADDRESS_BITS - depth)


def _size_by_address(df: DataFrame, address_col: str) -> DataFrame:
    """Return the total text bytes and row count for each address."""
    text_bytes = coalesce(octet_length("text"), lit(0))
    grouped = df.select(
        col(address_col).alias("address"), text_bytes.alias("bytes")
    ).groupBy("address")
    return materialize(
        grouped.agg(F.sum("bytes").alias("bytes"), count("*").alias("rows"))
    )


def _assign_addresses(
    documents: DataFrame, address_col: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with an address column, and the size totals for each address.

    Duplicate rows have the same hash, so bucket splits cannot separate them. If together they exceed the shard
    size, each is rehashed with a unique row id and the result is materialized.
    """
    df = documents.withColumn(address_col, _hash_address("doc_id", "text"))
    address_sizes = _size_by_address(df, address_col)
    needs_rehash = (col("rows") > 1) & (col("bytes") > max_bytes)
    oversized_addresses = address_sizes.where(needs_rehash).select(
        col("address").alias(address_col)
    )
    if oversized_addresses.isEmpty():
        return df, address_sizes
    duplicates = adaptive_join(df, oversized_addresses, address_col, "left_semi")
    rehashed = materialize(
        duplicates.withColumn(
            address_col, _hash_address(address_col, monotonically_increasing_id())
        )
    )
    unchanged = adaptive_join(df, oversized_addresses, address_col, "left_anti")
    return unchanged.unionByName(rehashed), address_sizes.where(~needs_rehash).union(
        _size_by_address(rehashed, address_col)
    )


def _build_directory_pages(
    address_sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (depth, page) pairs, where each page maps the occupied prefixes of that depth to their buckets.

    One page is usually enough. Oversized slots are deferred to a deeper page, so that a few skewed
    prefixes do not repeatedly double the size of the whole directory.
    """
    max_slot_bytes = address_sizes.agg(F.sum("bytes")).first()[0] or 0
    prev_depth = 0
    aggregations = [
        F.sum("bytes").alias("bytes"),
        F.sum("addresses").alias("addresses"),
    ]
    must_split = (col("bytes") > max_bytes) & (col("addresses") > 1)
    while max_slot_bytes is not None:
        depth = min(
            _ADDRESS_BITS,
            prev_depth
            + math.ceil(max_slot_bytes / max_bytes).bit_length()
            + _SPARE_BITS,
        )
        address_sizes = address_sizes.withColumns(
            {"slot": _address_prefix(col("address"), depth), "addresses": lit(1)}
        )
        slots = materialize(address_sizes.groupBy("slot").agg(*aggregations))
        prefixes = slots.withColumn(
            "shard_depth", explode(sequence(lit(prev_depth), lit(depth)))
        )
        prefixes = prefixes.withColumn(
            "shard",
            call_function("shiftright", col("slot"), depth - col("shard_depth")),
        )
        valid_shards = (
            prefixes.groupBy("shard")
            .agg(*aggregations)
            .where(~must_split)
            .selectExpr("shard", "bytes AS shard_bytes")
        )
        candidates = adaptive_join(
            prefixes, materialize(valid_shards), "shard", "inner"
        )
        shallowest_bucket = F.min(struct("shard_depth", "shard", "shard_bytes")).alias(
            "bucket"
        )
        yield depth, materialize(candidates.groupBy("slot").agg(shallowest_bucket))
        oversized_slots = slots.where(must_split)
        max_slot_bytes = oversized_slots.agg(F.max("bytes")).first()[0]
        prev_depth = depth
        if max_slot_bytes is not None:
            address_sizes = materialize(
                adaptive_join(
                    address_sizes, oversized_slots.select("slot"), "slot", "left_semi"
                )
            )
