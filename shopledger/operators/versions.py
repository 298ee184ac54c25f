"""Helpers for reading and closing version rows.

A version is active from ``valid_from`` (inclusive) to ``valid_until`` (exclusive), and is open
while ``valid_until`` is null. Histories can be inconsistent, so when several rows of an entity match,
the most recently appended one (highest ``id``) takes precedence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
)

from shopledger.scratch import materialize


def is_open() -> Column:
    return col("valid_until").isNull()


def is_active_at(as_of: Column) -> Column:
    return (col("valid_from") <= as_of) & (is_open() | (col("valid_until") > as_of))


def has_positive_duration() -> Column:
    """Check whether a version's validity interval is non-empty."""
    return is_open() | (col("valid_until") > col("valid_from"))


def get_open_rows(history: DataFrame) -> DataFrame:
    return history.where(is_open())


def get_closed_rows(history: DataFrame) -> DataFrame:
    return history.where(~is_open())


def _deduplicate_by_entity(
    history: DataFrame, agg_func: Callable[[str, str], Column]
) -> DataFrame:
    # Aggregating per column allows partial aggregation before the shuffle and column pruning in the scan.
    value_cols = [name for name in history.columns if name != "entity_id"]
    return (
        history.groupBy("entity_id")
        .agg(*(agg_func(name, "id").alias(name) for name in value_cols))
        .select(history.columns)
    )


def get_first_versions(history: DataFrame) -> DataFrame:
    """Return the first version of each entity."""
    return _deduplicate_by_entity(history, min_by)


def get_last_versions(history: DataFrame) -> DataFrame:
    """Return the latest version of each entity, open or closed."""
    return _deduplicate_by_entity(history, max_by)


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the latest open version of each entity that has not been dropped."""
    return get_last_versions(get_open_rows(history))


def get_current_versions_wide(history: DataFrame) -> DataFrame:
    """Like ``get_current_versions``, but for reading all columns: finds superseded open rows using only their keys."""
    open_rows = get_open_rows(history)
    duplicate_keys = materialize(
        open_rows.groupBy("entity_id")
        .count()
        .where(col("count") > 1)
        .toDF("_entity", "_rows")
    )
    join_condition = col("entity_id").eqNullSafe(col("_entity"))
    duplicates = materialize(
        open_rows.select("id", "entity_id").join(
            duplicate_keys, join_condition, "left_semi"
        )
    )
    superseded = duplicates.join(get_last_versions(duplicates), "id", "left_anti")
    return open_rows.join(superseded, "id", "left_anti").select(history.columns)


def get_versions_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the version active at ``as_of`` for each entity that had one."""
    return get_last_versions(history.where(is_active_at(as_of)))


def get_entity_versions(history: DataFrame, entity_id: int) -> DataFrame:
    return history.where(col("entity_id") == entity_id)


def get_dropped_entities(history: DataFrame) -> DataFrame:
    """Return ``entity_id`` and ``dropped_at`` for the entities that have no open row."""
    entities = history.groupBy("entity_id").agg(
        bool_or(is_open()).alias("live"),
        max_by("valid_until", "id").alias("dropped_at"),
    )
    return entities.where(~col("live")).drop("live")


def count_versions(history: DataFrame) -> DataFrame:
    return history.groupBy("entity_id").agg(
        count("*").alias("versions"),
        count_if(is_open()).alias("open_versions"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def row_count_aggregates() -> list[Column]:
    """Return aggregates for a history's total and open row counts."""
    return [count("*").alias("total_rows"), count_if(is_open()).alias("current_rows")]


def next_key_aggregates() -> list[Column]:
    """Return aggregates for the next available keys. Closed rows are included so that keys are never reused."""
    return [
        (coalesce(F.max(key), lit(0)) + 1).alias(f"next_{key}")
        for key in ("id", "entity_id")
    ]


def update_valid_until(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Set ``valid_until`` on the rows listed in ``updates`` (``id``, ``valid_until``)."""
    joined = history.join(
        updates.select("id", col("valid_until").alias("_end")), "id", "left"
    )
    return joined.withColumn("valid_until", coalesce("_end", "valid_until")).select(
        history.columns
    )
