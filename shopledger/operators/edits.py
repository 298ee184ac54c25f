"""Compute the SCD2 versions to open and close for inserts, updates and soft deletes made outside a feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shopledger.operators.ordered import with_row_numbers
from shopledger.operators.skew import lookup
from shopledger.operators.versions import (
    get_current_versions,
    get_dropped_entities,
    get_open_rows,
)
from shopledger.scratch import materialize


def build_initial_versions(
    df: DataFrame,
    order_by: Sequence[str],
    effective_at: Column,
    first_id: int = 1,
    first_entity_id: int = 1,
) -> DataFrame:
    """Turn each row into a new entity's open version, assigning consecutive ``id`` and ``entity_id`` in ``order_by`` order."""
    numbered = with_row_numbers(df, order_by, "id", first_id)
    return numbered.withColumns(
        {
            "entity_id": col("id") - first_id + first_entity_id,
            **_open_validity_columns(effective_at),
        }
    )


def build_successor_versions(
    history: DataFrame, changes: DataFrame, effective_at: Column, first_id: int
) -> DataFrame:
    """Build the next version of each entity in ``changes``, with ``replaced_id`` referencing the version it supersedes.

    ``changes`` has one row per ``entity_id``. Its other columns overwrite the old values, even with null, and the
    remaining columns are carried forward. Entities with no current version starting by ``effective_at`` are skipped.
    """
    current = (
        get_current_versions(history)
        .where(col("valid_from") <= effective_at)
        .withColumnRenamed("id", "replaced_id")
    )
    unchanged = current.drop(*(name for name in changes.columns if name != "entity_id"))
    return with_row_numbers(
        unchanged.join(changes, "entity_id"), ["entity_id"], "id", first_id
    ).withColumns(_open_validity_columns(effective_at))


def close_dropped_versions(
    history: DataFrame, join_key: str, dropped: DataFrame, effective_at: Column
) -> DataFrame:
    """Return the open rows whose ``join_key`` matches an ``entity_id`` in ``dropped``, closed at ``effective_at``.

    Rows that are already closed or start after ``effective_at`` are excluded.
    """
    open_rows = get_open_rows(history).where(col("valid_from") <= effective_at)
    rows_to_close = lookup(
        open_rows,
        dropped.select(col("entity_id").alias(join_key)),
        join_key,
        "left_semi",
        spread_by="id",
    )
    return rows_to_close.withColumn("valid_until", effective_at)


def find_open_orphans(
    children: DataFrame, parent_key: str, parents: DataFrame, dated: bool = True
) -> DataFrame:
    """Return the open rows of ``children`` whose parent has no open row, adding the parent's ``dropped_at`` if ``dated``."""
    dropped = get_dropped_entities(parents).withColumnRenamed("entity_id", parent_key)
    # Spark estimates an aggregate at its input size, so without materializing it would shuffle all children for a few drops.
    dropped = materialize(dropped if dated else dropped.select(parent_key))
    return lookup(get_open_rows(children), dropped, parent_key, "inner", spread_by="id")


def _open_validity_columns(effective_at: Column) -> dict[str, Column]:
    return {"valid_from": effective_at, "valid_until": lit(None).cast("timestamp_ntz")}
