"""Creating, changing and dropping stored entities directly, for callers that have rows instead of a feed.

Each call is one commit. Calls inside ``with shop.store.commit():`` see each other and make one batch.
Without ``at``, a call takes effect at the store's ``present``, so that it comes after all it could meet.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopledger.functions.times import timestamp_literal
from shopledger.model import ITEMS, ORDERS, VersionedTable
from shopledger.operators.edits import (
    build_successor_versions,
    close_dropped_versions,
    build_initial_versions,
)
from shopledger.operators.events import with_captured_prices
from shopledger.scratch import materialize
from shopledger.sources.histories import (
    next_keys,
    get_default_edit_timestamp,
    record_next_keys,
    update_history,
)
from shopledger.sources.shop import Shop

_log = logging.getLogger(__name__)


def create(
    shop: Shop,
    table: VersionedTable,
    df: DataFrame,
    at: str | datetime = "",
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Insert each row of ``df`` as a new entity and return the rows with their key and validity columns.

    Keys continue the table's sequence, sorted by ``order_by`` (all columns by default). Missing
    attributes are null, except that items without a ``unit_price`` use the catalogue price.
    """
    keys = next_keys(shop, table)
    at = at or get_default_edit_timestamp(shop, table)
    versions = build_initial_versions(
        _cast_and_enrich(shop, table, df),
        order_by or df.columns,
        timestamp_literal(at),
        *keys,
    )
    with shop.store.commit():
        update_history(shop, table, added=versions)
        record_next_keys(shop, table, keys.beyond(versions))
    return versions


def update_entities(
    shop: Shop, table: VersionedTable, changes: DataFrame, at: str | datetime = ""
) -> DataFrame:
    """Close the current version of each ``entity_id``, open one with the given values, and return the new versions.

    Every column in ``changes`` is written, so a null clears the value, unlike in a feed. Items given
    a ``product_id`` without a ``unit_price`` use the catalogue price. Entities with no current version
    as of ``at`` are skipped, logged and recorded in the ``<history>_skipped_changes`` table.
    """
    if invalid_columns := set(changes.columns) - {
        "entity_id",
        *table.tracked,
        *table.captured,
    }:
        raise ValueError(
            f"a change of {table.name} cannot set {', '.join(sorted(invalid_columns))}"
        )
    changes = materialize(_cast_and_enrich(shop, table, changes))
    if (
        duplicate := changes.groupBy("entity_id")
        .count()
        .where(col("count") > 1)
        .first()
    ):
        raise ValueError(f"entity {duplicate.entity_id} is changed more than once")
    keys, at = next_keys(shop, table), timestamp_literal(
        at or get_default_edit_timestamp(shop, table)
    )
    versions = build_successor_versions(shop.open_versions(table), changes, at, keys.id)
    versions_to_close = versions.select(
        col("replaced_id").alias("id"), "entity_id", at.alias("valid_until")
    )

    def report_skipped() -> None:
        skipped = changes.join(versions, "entity_id", "left_anti").select(
            "entity_id", at.alias("chg_at")
        )
        if skipped_count := skipped.count():
            _log.warning(
                "%d changes of %s found no current version and were skipped",
                skipped_count,
                table.name,
            )
            shop.store.append(f"{table.history}_skipped_changes", skipped)

    shop.store.together(
        [
            lambda: update_history(shop, table, versions_to_close, versions),
            lambda: record_next_keys(shop, table, keys.beyond(versions)),
            report_skipped,
        ]
    )
    return versions


def drop(
    shop: Shop, table: VersionedTable, entities: DataFrame, at: str | datetime = ""
) -> dict[VersionedTable, DataFrame]:
    """Close the open rows of each ``entity_id``, cascading from orders to items, and return the closed rows by table."""
    dropped_ids = materialize(entities.select("entity_id").distinct())
    join_keys = (
        {table: "entity_id", ITEMS: ITEMS.parent_key}
        if table is ORDERS
        else {table: "entity_id"}
    )
    at = at or get_default_edit_timestamp(shop, *join_keys)

    def close_versions(target: VersionedTable, join_key: str) -> DataFrame:
        closed = materialize(
            close_dropped_versions(
                shop.open_versions(target), join_key, dropped_ids, timestamp_literal(at)
            )
        )
        update_history(shop, target, closed)
        return closed

    return dict(
        zip(
            join_keys,
            shop.store.together(
                partial(close_versions, *args) for args in join_keys.items()
            ),
        )
    )


def _cast_and_enrich(shop: Shop, table: VersionedTable, df: DataFrame) -> DataFrame:
    """Cast columns to the table's schema and, for items without a price column, look up catalogue prices."""
    column_types = table.columns
    df = df.withColumns(
        {
            name: col(name).cast(column_types[name])
            for name in df.columns
            if name in column_types
        }
    )
    if table is ITEMS and "product_id" in df.columns and "unit_price" not in df.columns:
        return with_captured_prices(df, shop.products)
    return df
