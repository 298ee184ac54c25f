"""Hot key detection and salted joins for skewed data.

The guest account, the best-selling product or one very large order can hold a third of a table.
Adaptive query execution handles this skew only if both join sides come directly from a shuffle, which
is not the case when one side is an aggregate, as most are here. Hot keys are therefore salted explicitly.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shopledger.files import get_input_bytes, get_input_row_count
from shopledger.operators.frames import unique_column_name
from shopledger.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

HOT_KEY_THRESHOLD_SETTING = "spark.shopledger.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 400_000
SALT_COLUMN = "_salt"

# Inputs of at least this many bytes times the row threshold are sampled without reading their file footers.
_TABLE_BYTES_PER_HOT_ROW = 40
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 4

# Maps the hash of each hot key to its estimated share of the rows.
HotKeys = dict[int, float]


def estimate_hot_keys(df: DataFrame, *keys: str, weight: int = 1) -> HotKeys:
    """Estimate which keys have too many rows for one task by sampling the key columns.

    A key is hot if its row count exceeds both the configured threshold and the average per partition, so
    there are fewer hot keys than shuffle partitions. The estimate only affects how work is distributed,
    never query results. To avoid computing an expensive input twice, pass its source table instead.
    If rows of a large key cost ``weight`` times as much as others, the average is divided by that factor.
    """
    spark = df.sparkSession
    threshold = _get_hot_key_threshold(spark)
    if _is_within_row_limit(df, threshold):
        return {}
    max_hot_keys = get_shuffle_partitions(spark) * weight
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample = df.sample(fraction, seed=0).select(xxhash64(*keys).alias("key"))
    frequent_keys = (
        sample.rollup("key").count().where(col("count") > threshold * fraction)
    )
    key_counts = dict(
        frequent_keys.orderBy(desc("count")).limit(max_hot_keys + 1).collect()
    )
    total = key_counts.pop(None, 0)
    hot = {
        key: count / total
        for key, count in key_counts.items()
        if count * max_hot_keys > total
    }
    if hot:
        _log.info(
            "%d hot values of %s hold %.0f%% of the rows",
            len(hot),
            ", ".join(keys),
            100 * sum(hot.values()),
        )
    return hot


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> HotKeys:
    """Find hot keys as ``estimate_hot_keys`` does, but from precomputed row counts per key in ``count_col``."""
    spark = counts.sparkSession
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    frequent_keys = counts.where(
        col(count_col)
        > max(_get_hot_key_threshold(spark), total / get_shuffle_partitions(spark))
    )
    return dict(frequent_keys.select(xxhash64(*keys), col(count_col) / total).collect())


def propagate_hot_keys(
    hot: HotKeys, mapping: DataFrame, key: str, parent_key: str
) -> HotKeys:
    """Map the hot values of ``key`` to the ``parent_key`` values a join makes hot. ``mapping`` has one row per ``key``."""
    shares: HotKeys = {}
    if hot:
        for key_hash, parent_hash in (
            mapping.where(is_hot_key([key], hot))
            .select(xxhash64(key), xxhash64(parent_key))
            .collect()
        ):
            shares[parent_hash] = shares.get(parent_hash, 0) + hot[key_hash]
    return shares


def merge_hot_keys(first: HotKeys, second: HotKeys) -> HotKeys:
    return {key: max(first.get(key, 0), second.get(key, 0)) for key in first | second}


def is_hot_key(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return xxhash64(*keys).isin(*hashes)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Equi-join ``facts``, which may be skewed, to a ``dimension`` that has few rows per key.

    Fact rows with a hot key are salted with a hash of ``spread_by`` (or of all their columns), which is
    deterministic across task retries, and the matching dimension rows are replicated per salt. ``how``
    is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Without hot keys this is a plain join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot = estimate_hot_keys(facts, *keys) if hot is None else hot
    if not hot:
        return facts.join(dimension, keys, how)
    # Equal keys only hash to the same value if their types match. Casting by type name keeps all fields nullable.
    dimension = dimension.withColumns(
        {key: col(key).cast(facts.schema[key].dataType.simpleString()) for key in keys}
    )
    salt_col = unique_column_name(facts.join(dimension, keys), SALT_COLUMN)
    salted = add_salt(facts, keys, hot, spread_by, salt_col)
    return salted.join(
        replicate_per_salt(dimension, keys, hot, salt_col), [*keys, salt_col], how
    ).drop(salt_col)


def add_salt(
    facts: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    spread_by: Column | str | None = None,
    salt_col: str = SALT_COLUMN,
) -> DataFrame:
    """Add each row's salt bucket as ``salt_col``. Only hot keys have more than one bucket."""
    num_buckets = _salt_bucket_count(
        keys, hot, get_shuffle_partitions(facts.sparkSession)
    )
    row_hash = F.hash(*facts.columns) if spread_by is None else F.hash(spread_by)
    return facts.withColumn(
        salt_col, when(is_hot_key(keys, hot), pmod(row_hash, num_buckets)).otherwise(0)
    )


def replicate_per_salt(
    dimension: DataFrame, keys: Sequence[str], hot: HotKeys, salt_col: str = SALT_COLUMN
) -> DataFrame:
    """Replicate each row once per salt bucket that ``add_salt`` can assign to its key."""
    num_buckets = _salt_bucket_count(
        keys, hot, get_shuffle_partitions(dimension.sparkSession)
    )
    return dimension.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1)))


def skew_aware_semi_join(
    facts: DataFrame, filter_keys: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return the facts whose ``key`` occurs in ``filter_keys``."""
    return lookup(facts, filter_keys.select(key).distinct(), key, "left_semi", hot)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(
        spark.conf.get(HOT_KEY_THRESHOLD_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD))
    )


def _is_within_row_limit(df: DataFrame, limit: int) -> bool:
    """Check if the input is known to have at most ``limit`` rows. Size alone is not enough: duplicates compress well."""
    if get_input_bytes(df) >= limit * _TABLE_BYTES_PER_HOT_ROW:
        return False
    row_count = get_input_row_count(df)
    return row_count is not None and row_count <= limit


def _salt_bucket_count(
    keys: Sequence[str], hot: HotKeys, num_partitions: int
) -> Column:
    """Return the salt bucket count for a row's key: a power of two scaled to its share, to keep the total small."""
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, share in hot.items():
        hashes_by_bucket_count[
            2
            ** math.ceil(
                math.log2(max(1, share * num_partitions * _SALTS_PER_PARTITION))
            )
        ].append(key_hash)
    return coalesce(
        *(
            when(is_hot_key(keys, hashes), count)
            for count, hashes in hashes_by_bucket_count.items()
        ),
        lit(1),
    )
