"""Jobs that apply pending change feeds to the stored histories, or rebuild histories from the feeds alone."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from shopledger.functions.measures import MONEY_TYPE, line_amount, bigint_or_zero
from shopledger.functions.times import timestamp_literal
from shopledger.model import ITEMS, ORDERS, USERS, VERSIONED_TABLES, VersionedTable
from shopledger.operators import events
from shopledger.operators.frames import prepend_literal_columns, union_by_name
from shopledger.operators.ordered import OrderedGroups, remaining_sum
from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.operators.versions import get_current_versions, row_count_aggregates
from shopledger.scratch import materialize
from shopledger.sources import feeds
from shopledger.sources.shop import Shop, union_with_table_name


def apply_batch_users(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the pending user creates and profile changes, and return the full updated user history."""
    shop = Shop(spark, source_dir, store_dir)
    feeds.apply_feeds(shop, {USERS: feeds.get_unprocessed_events(shop, USERS)})
    return shop.users


def apply_batch_orders(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the pending order creates, changes and drops (soft deletes), and return the full updated order history."""
    shop = Shop(spark, source_dir, store_dir)
    feeds.apply_feeds(shop, {ORDERS: feeds.get_unprocessed_events(shop, ORDERS)})
    return shop.orders


def apply_batch_items(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the pending item events at catalogue prices, and return the full updated item history.

    Order drops cascade to their items whether or not they have been applied to the orders yet, so this
    job and ``apply_batch_orders`` can run in either order.
    """
    shop = Shop(spark, source_dir, store_dir)
    feeds.apply_feeds(shop, {ITEMS: feeds.get_unprocessed_events(shop, ITEMS)})
    return shop.items


def run_batches(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    batches_per_commit: int = 0,
) -> DataFrame:
    """Apply all pending batches to users, orders and items together, and report row counts after each batch.

    A batch is all events with the same ``chg_at``. By default all pending batches go into one commit; with
    ``batches_per_commit`` a long backlog is committed incrementally, so an interruption loses less work.
    """
    shop = Shop(spark, source_dir, store_dir)
    apply_pending_batches(shop, batches_per_commit)
    return compute_row_counts_per_batch(shop)


def feed_quarantine(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each pending order event by the verdict it would get if applied, without changing any history.

    The verdicts are ``applied``, ``bad_op``, ``duplicate_create``, ``unknown_entity``,
    ``closed_entity`` and ``late``. Accepted and quarantined events are written to separate tables.
    """
    shop = Shop(spark, source_dir, store_dir)
    pending = feeds.preview_pending_events(shop, ORDERS)
    verdicts = materialize(
        events.classify_events(
            ORDERS, pending, feeds.get_entity_state(shop, ORDERS, pending)
        )
    )
    is_accepted = col("verdict") == events.APPLIED
    written_tables = shop.store.together(
        [
            lambda: shop.store.replace(
                "accepted_order_events", verdicts.where(is_accepted)
            ),
            lambda: shop.store.replace(
                "quarantined_order_events", verdicts.where(~is_accepted)
            ),
        ]
    )
    return union_by_name(written_tables).select(
        "change_id", "entity_id", "deliveries", "verdict"
    )


def feed_verdicts(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the pending events of all three feeds by operation and verdict: a dry run of ``run_batches``."""
    shop = Shop(spark, source_dir, store_dir)

    def classify_pending_events(table: VersionedTable) -> DataFrame:
        pending = feeds.preview_pending_events(shop, table)
        cascades = (
            feeds.build_item_cascades(
                shop, pending, feeds.get_pending_order_drops(shop)
            )
            if table is ITEMS
            else None
        )
        state = feeds.get_entity_state(shop, table, union_by_name([pending, cascades]))
        return events.classify_events(table, pending, state, cascades)

    verdicts = union_with_table_name(shop.for_each_table(classify_pending_events))
    return verdicts.groupBy("table_name", "op", "verdict").agg(
        count("*").alias("event_count"),
        F.sum("deliveries").alias("deliveries"),
        F.min("chg_at").alias("first_at"),
        F.max("chg_at").alias("last_at"),
    )


def price_capture(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Preview the price that each pending item event captures, to find gaps in the catalogue before they are stored.

    Returns one row per create or change that references a product. ``finding`` is ``priced``,
    ``no_price`` if the catalogue has the product without a price, or ``unknown_product``.
    """
    shop = Shop(spark, source_dir, store_dir)
    pending = (
        feeds.preview_pending_events(shop, ITEMS)
        .where(col("op").isin("create", "change"))
        .dropna(subset="product_id")
    )
    item_events = pending.select(
        "change_id", "entity_id", "op", "product_id", "quantity"
    ).distinct()
    price_status = when(col("price").isNull(), "no_price").otherwise("priced")
    catalogue = (
        shop.product_values("price")
        .withColumn("finding", price_status)
        .withColumnRenamed("price", "unit_price")
    )
    priced_events = lookup(
        item_events,
        catalogue,
        "product_id",
        hot=estimate_hot_keys(pending, "product_id"),
        spread_by="change_id",
    )
    return priced_events.fillna({"finding": "unknown_product"}).select(
        *item_events.columns,
        "unit_price",
        line_amount().cast(MONEY_TYPE).alias("amount"),
        "finding",
    )


def untouched_items(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List current items whose order is not dropped by any feed event. Only these can still be changed or dropped."""
    shop = Shop(spark, source_dir, store_dir)
    order_drops = union_by_name(
        [feeds.get_pending_order_drops(shop), feeds.read_applied_drops(shop, ORDERS)]
    )
    dropped_order_ids = order_drops.select(col("entity_id").alias("order_id"))
    items = shop.open_versions(ITEMS)
    unaffected_items = lookup(
        get_current_versions(items),
        dropped_order_ids,
        "order_id",
        "left_anti",
        estimate_hot_keys(items, "order_id"),
        "entity_id",
    )
    return unaffected_items.select(*ITEMS.columns)


def build_history_users(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild a user history from the user feed alone, as table ``rebuilt_user_versions``."""
    shop = Shop(spark, source_dir, store_dir)
    return _write_rebuilt_history(
        shop, events.apply_events(USERS, shop.source(USERS.feed))
    )


def build_history_orders(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild an order history from the order feed alone, as table ``rebuilt_order_versions``."""
    shop = Shop(spark, source_dir, store_dir)
    return _write_rebuilt_history(
        shop, events.apply_events(ORDERS, shop.source(ORDERS.feed))
    )


def build_history_items(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild an item history from the feeds alone, prices and cascades included, as ``rebuilt_item_versions``."""
    shop = Shop(spark, source_dir, store_dir)
    feed = shop.source(ITEMS.feed)
    order_drops = events.effective_drops(ORDERS, shop.source(ORDERS.feed))
    cascades = events.build_cascade_events(ITEMS, order_drops, feed)
    return _write_rebuilt_history(
        shop,
        events.apply_events(ITEMS, feed, cascades=cascades, products=shop.products),
    )


def apply_pending_batches(shop: Shop, batches_per_commit: int = 0) -> None:
    """Commit the pending batches of all three feeds, oldest first, and record the last one as the high-water mark."""
    backlog = pending = shop.for_each_table(
        lambda table: feeds.get_unprocessed_events(shop, table)
    )
    for cutoff in _iter_commit_boundaries(
        union_by_name(feed.select("chg_at") for feed in backlog.values()),
        batches_per_commit,
    ):
        is_in_commit = col("chg_at") <= timestamp_literal(cutoff)
        with shop.store.commit():
            feeds.apply_feeds(
                shop,
                {table: feed.where(is_in_commit) for table, feed in pending.items()},
            )
            shop.store.set_mark(
                feeds.LAST_BATCH_MARK,
                max(str(cutoff), shop.store.mark(feeds.LAST_BATCH_MARK, "")),
            )
        pending = {table: feed.where(~is_in_commit) for table, feed in backlog.items()}


def _iter_commit_boundaries(
    timestamps: DataFrame, batches_per_commit: int
) -> Iterator[datetime]:
    """Yield the timestamp of the last batch in each commit."""
    remaining = timestamps
    while True:
        commit_batches = (
            remaining.distinct().orderBy("chg_at").limit(batches_per_commit)
            if batches_per_commit
            else remaining
        )
        cutoff = commit_batches.agg(F.max("chg_at")).first()[0]
        if cutoff is None:
            return
        yield cutoff
        if not batches_per_commit:
            return
        remaining = timestamps.where(col("chg_at") > timestamp_literal(cutoff))


def compute_row_counts_per_batch(shop: Shop) -> DataFrame:
    """Derive row counts after each batch from the current counts and the event logs, which also cover earlier runs."""
    logs = union_by_name(
        prepend_literal_columns(feeds.read_event_log(shop, table), feed_name=table.name)
        for table in VERSIONED_TABLES
    )
    applied_op = when(col("verdict") == events.APPLIED, col("op"))
    event_counts = logs.groupBy(
        col("chg_at").alias("batch_at"), "feed_name", applied_op.alias("op")
    ).count()

    def count_applied(*ops: str) -> Column:
        is_match = (col("feed_name") == col("table_name")) & col("op").isin(*ops)
        return F.sum(when(is_match, col("count")).otherwise(0))

    row_deltas = (
        event_counts.withColumn(
            "table_name", explode(lit([table.name for table in VERSIONED_TABLES]))
        )
        .groupBy("table_name", "batch_at")
        .agg(
            count_applied("create", "change").alias("added"),
            (count_applied("create") - count_applied("drop", events.CASCADE_OP)).alias(
                "opened"
            ),
        )
    )
    batches = OrderedGroups.in_slices(row_deltas, ["table_name"], ["batch_at"]).scan(
        added_later=remaining_sum("added"), opened_later=remaining_sum("opened")
    )
    current_counts = shop.across_histories(
        lambda table, history: history.agg(*row_count_aggregates())
    )
    return (
        batches.rows()
        .join(current_counts, "table_name")
        .select(
            "batch_at",
            "table_name",
            (col("total_rows") - bigint_or_zero("added_later")).alias("total_rows"),
            (col("current_rows") - bigint_or_zero("opened_later")).alias(
                "current_rows"
            ),
        )
    )


def _write_rebuilt_history(shop: Shop, result: events.ApplyResult) -> DataFrame:
    return shop.store.replace(f"rebuilt_{result.table.history}", result.versions())
