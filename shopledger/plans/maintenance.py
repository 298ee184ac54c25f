"""History table maintenance: soft deletes, interval repair, compaction, late-arriving changes, rollback and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, greatest, when

from shopledger.functions.times import as_utc, timestamp_literal, format_month
from shopledger.model import ITEMS, ORDERS, VALIDITY_COLUMNS, VersionedTable
from shopledger.operators.edits import find_open_orphans
from shopledger.operators.events import APPLIED
from shopledger.operators.ordered import with_row_numbers
from shopledger.operators.rewrites import (
    compacted,
    split_versions_at_changes,
    find_interval_repairs,
    roll_back_history,
)
from shopledger.operators.versions import (
    get_current_versions,
    is_open,
    update_valid_until,
)
from shopledger.plans.exchange import reset_processed_exports
from shopledger.scratch import materialize
from shopledger.session import run_concurrently
from shopledger.sources import entities, feeds
from shopledger.sources.histories import (
    NextKeys,
    next_keys,
    get_default_edit_timestamp,
    record_latest_timestamp,
    record_next_keys,
    update_history,
    write_history,
)
from shopledger.sources.seeding import preview_surrogate_keys
from shopledger.sources.shop import Shop, union_with_table_name

SPLICED_CHANGES_TABLE = "spliced_order_changes"


class RowCountError(RuntimeError):
    """Raised when a written table's row count does not match its source."""


def soft_drop(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    at: str = "",
    status: str = "cancelled",
) -> DataFrame:
    """Soft-delete all orders with ``status`` at timestamp ``at``, along with their open items. Return the closed rows.

    A soft delete only closes the open versions; no rows are removed or appended. ``at`` defaults to the
    latest timestamp that a job has written to the store, or 2026-01-01 if that is later.
    """
    shop = Shop(spark, source_dir, store_dir)
    at = at or get_default_edit_timestamp(shop)
    should_drop = (col("status") == status) & (
        col("valid_from") <= timestamp_literal(at)
    )
    closed_rows = entities.drop(
        shop,
        ORDERS,
        get_current_versions(shop.open_versions(ORDERS)).where(should_drop),
        at,
    )
    order_id = coalesce("order_id", "entity_id").alias("order_id")
    return union_with_table_name(closed_rows).select(
        "table_name", "id", "entity_id", order_id, "valid_from", "valid_until"
    )


def cascade_drop(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Close and return the open items of soft-deleted orders.

    Each item is closed at the later of its order's deletion time and its own ``valid_from``.
    """
    shop = Shop(spark, source_dir, store_dir)
    orphaned_items = find_open_orphans(shop.items, "order_id", shop.orders)
    valid_until = greatest("dropped_at", "valid_from").alias("valid_until")
    closed_items = materialize(
        orphaned_items.select(
            "id", "entity_id", "order_id", "valid_from", "dropped_at", valid_until
        )
    )
    update_history(shop, ITEMS, closed_items)
    return closed_items


def repair_intervals(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fix gaps and overlaps in each entity's validity intervals. Return the rows with a corrected ``valid_until``."""
    shop = Shop(spark, source_dir, store_dir)

    def repair_table(table: VersionedTable) -> DataFrame:
        repairs = materialize(find_interval_repairs(shop.history(table)))
        write_history(shop, table, update_valid_until(shop.history(table), repairs))
        return repairs

    return union_with_table_name(shop.for_each_table(repair_table))


def compact_history(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the order history to ``compacted_order_versions``, excluding zero-length and no-op versions."""
    shop = Shop(spark, source_dir, store_dir)
    return shop.store.replace(
        f"compacted_{ORDERS.history}", compacted(ORDERS, shop.orders)
    )


def splice_late_changes(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply late-arriving order changes by splitting the closed versions they fall in. Return the split versions.

    The first split keeps the original version's id and the others get new ids. Changes that have
    already been applied or spliced are skipped.
    """
    shop = Shop(spark, source_dir, store_dir)
    changes = preview_surrogate_keys(
        shop, ORDERS, shop.source(ORDERS.feed).where(col("op") == "change")
    )
    changes = changes.join(
        feeds.read_event_log(shop, ORDERS).where(col("verdict") == APPLIED),
        "change_id",
        "left_anti",
    )
    if shop.store.has(SPLICED_CHANGES_TABLE):
        changes = changes.join(
            shop.store.read(SPLICED_CHANGES_TABLE), "change_id", "left_anti"
        )
    split_versions, keys = run_concurrently(
        spark,
        [
            lambda: materialize(
                split_versions_at_changes(ORDERS, shop.orders, changes)
            ),
            lambda: next_keys(shop, ORDERS),
        ],
    )
    new_versions = with_row_numbers(
        split_versions.where(col("piece_no") > 0),
        ["valid_from", "change_id"],
        "id",
        keys.id,
    )
    truncated_versions = split_versions.where(col("piece_no") == 0).withColumnRenamed(
        "source_id", "id"
    )
    updated_history = update_valid_until(shop.orders, truncated_versions).unionByName(
        new_versions.select(*ORDERS.columns)
    )
    shop.store.together(
        [
            lambda: write_history(shop, ORDERS, updated_history),
            lambda: record_next_keys(shop, ORDERS, keys.beyond(new_versions)),
            lambda: shop.store.append(
                SPLICED_CHANGES_TABLE,
                new_versions.select("change_id", "source_id", "id"),
            ),
        ]
    )
    return split_versions.select(
        "source_id",
        "piece_no",
        "entity_id",
        "change_id",
        *ORDERS.tracked,
        *VALIDITY_COLUMNS,
    )


def rollback_history(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    to: str = "2025-12-01 00:00:00",
) -> DataFrame:
    """Roll back the three history tables to timestamp ``to``. Return the remaining rows with a ``reopened`` flag.

    Rolled-back feed events, exports and spliced changes become pending again, and their keys can be reused.
    """
    shop = Shop(spark, source_dir, store_dir)

    def restore_table(table: VersionedTable) -> DataFrame:
        restored_history = roll_back_history(shop.history(table), timestamp_literal(to))
        written_history = write_history(shop, table, restored_history)
        record_next_keys(shop, table, NextKeys.after(written_history))
        record_latest_timestamp(shop, table, as_utc(to))
        feeds.reset_events_after(shop, table, timestamp_literal(to))
        if table is ORDERS and shop.store.has(SPLICED_CHANGES_TABLE):
            spliced_changes = shop.store.read(SPLICED_CHANGES_TABLE)
            shop.store.replace(
                SPLICED_CHANGES_TABLE,
                spliced_changes.join(written_history, "id", "left_semi").select(
                    spliced_changes.columns
                ),
            )
        return restored_history.select(
            "id", "entity_id", "valid_from", "valid_until", "reopened"
        )

    with shop.store.commit():
        if last_batch := shop.store.mark(feeds.LAST_BATCH_MARK):
            shop.store.set_mark(feeds.LAST_BATCH_MARK, min(last_batch, str(as_utc(to))))
        reset_processed_exports(shop)
        return union_with_table_name(shop.for_each_table(restore_table))


def archive_closed_versions(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rewrite each history table as its current rows plus one segment per ``valid_until`` month. Return the manifest.

    This also compacts the many small directories created by batch appends. Nothing is committed unless
    the row counts of the written segments match those of the history tables.
    """
    shop = Shop(spark, source_dir, store_dir)
    closing_month = format_month(col("valid_until"))

    def archive_table(table: VersionedTable) -> DataFrame:
        history = shop.history(table)
        written_history = write_history(shop, table, history, closed=closing_month)
        if (actual_count := written_history.count()) != (
            expected_count := history.count()
        ):
            raise RowCountError(
                f"{table.history}: {actual_count} rows were archived instead of {expected_count}"
            )
        return written_history.groupBy(
            when(is_open(), "current").otherwise(closing_month).alias("segment")
        ).agg(
            count("*").alias("row_count"),
            count_distinct("entity_id").alias("entities"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("valid_from").alias("first_valid_from"),
        )

    with shop.store.commit():
        return shop.store.replace(
            "archive_manifest",
            union_with_table_name(shop.for_each_table(archive_table)),
        )
