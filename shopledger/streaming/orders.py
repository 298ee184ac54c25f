"""Streaming jobs for order totals, pending order alerts and cascading drops.

Late events can invalidate these results, so the required order and item state is stored in narrow
tables rather than in executor state. Each micro-batch recomputes only the affected orders and items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from shopledger.functions.measures import line_amount, money_or_zero, bigint_or_zero
from shopledger.functions.times import interval_literal, timestamp_literal
from shopledger.model import ITEMS, ORDERS, VersionedTable
from shopledger.operators.events import get_current_state, with_captured_prices
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import OrderedGroups, running_count, running_sum
from shopledger.operators.skew import skew_aware_semi_join, estimate_hot_keys, lookup
from shopledger.scratch import materialize
from shopledger.sources.shop import Shop, union_with_table_name
from shopledger.sources.store import Store
from shopledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    is_within_allowed_lateness,
    read_stream,
    run_stream,
)
from shopledger.streaming.tables import LiveTable

TOTALS = LiveTable(
    "order_totals",
    "order_id",
    "change_id bigint, order_id bigint, user_id bigint, placed_at timestamp_ntz, "
    "item_count bigint, units bigint, order_value decimal(38,2)",
)
ALERTS = LiveTable(
    "pending_order_alerts",
    "order_id",
    "order_id bigint, user_id bigint, payment_method string, created_at timestamp_ntz, deadline timestamp_ntz",
)
CASCADED_ITEMS = LiveTable(
    "cascaded_items",
    "entity_id",
    "entity_id bigint, order_id bigint, closed_at timestamp_ntz",
)

_CREATE_EVENTS = LiveTable(
    "order_total_events",
    "order_id",
    "table_name string, change_id bigint, chg_at timestamp_ntz, order_id bigint, user_id bigint, "
    "quantity int, unit_price decimal(18,2)",
)
# Per order: its first create event and the timestamps of any settling events up to the deadline.
_ORDER_STATE = LiveTable(
    "pending_order_events",
    "order_id",
    "order_id bigint, is_create boolean, chg_at timestamp_ntz, change_id bigint, status string, user_id bigint, "
    "payment_method string",
)
# Unsettled orders whose deadline has not yet passed.
_WATCHED_ORDERS_TABLE = "pending_orders_watched"
_FEED_CLOCK_MARK = f"{ALERTS.name}/clock"
# Per item: one row for its origin (a stored version or a create event), and one per timestamp of its own drop events.
_ITEM_STATE = LiveTable(
    "cascade_item_events",
    "entity_id",
    "entity_id bigint, dropped_at timestamp_ntz, "
    "origin struct<from_feed: boolean, start: timestamp_ntz, change_id: bigint, order_id: bigint>",
)
_ORDER_ITEMS = LiveTable(
    "cascade_order_items", "order_id", "order_id bigint, entity_id bigint"
)
_FIRST_DROPS = LiveTable(
    "cascade_order_drops", "order_id", "order_id bigint, closed_at timestamp_ntz"
)


def stream_order_totals(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    hours: int = 24,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each new order's total value over the items created in its first ``hours`` hours.

    Either the order or its items may arrive first. An order appears immediately, and its total grows as items arrive.
    Each item keeps the catalogue price captured when its event was first delivered.
    """
    shop = Shop(spark, source_dir, store_dir)

    def read_create_events(table: VersionedTable, *columns: str | Column) -> DataFrame:
        feed = read_stream(shop, table.feed, pace)
        return feed.where(
            (col("op") == "create") & is_within_allowed_lateness()
        ).select("change_id", "chg_at", *columns)

    def process_batch(batch_df: DataFrame) -> None:
        events_slice = _CREATE_EVENTS.part(shop.store, batch_df)
        totals_slice = TOTALS.part(shop.store, batch_df)
        new_events = batch_df.distinct()
        if events_slice.rows is not None:
            new_events = new_events.join(
                events_slice.rows, ["table_name", "change_id"], "left_anti"
            )
        priced_events = with_captured_prices(
            new_events, shop.products, estimate_hot_keys(batch_df, "product_id")
        ).drop("product_id")
        events = materialize(union_by_name([priced_events, events_slice.rows]))
        shop.store.together(
            [
                lambda: events_slice.replace(events),
                lambda: totals_slice.replace(compute_order_totals(events, hours)),
            ]
        )

    orders = read_create_events(ORDERS, col("entity_id").alias("order_id"), "user_id")
    items = read_create_events(ITEMS, "order_id", "product_id", "quantity").dropna(
        subset="order_id"
    )
    run_stream(
        shop,
        TOTALS.name,
        union_with_table_name({ORDERS: orders, ITEMS: items}),
        process_batch,
        pace,
    )
    return TOTALS.read(shop.store)


def stream_pending_alerts(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    hours: int = 48,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an alert for each order that was still pending ``hours`` hours after its creation.

    Deadlines are evaluated in event time, against the latest ``chg_at`` in the feed. A drop or status
    change dated within the deadline retracts the alert, no matter how late it arrives.
    """
    shop = Shop(spark, source_dir, store_dir)
    store = shop.store

    def process_batch(batch_df: DataFrame) -> None:
        max_event_time = batch_df.agg(F.max("chg_at")).first()[0]
        if max_event_time is None:
            return
        high_watermark = max(str(max_event_time), store.mark(_FEED_CLOCK_MARK, ""))
        store.set_mark(_FEED_CLOCK_MARK, high_watermark)
        is_create = col("op") == "create"
        is_settling = (col("op") == "drop") | (
            (col("op") == "change") & (col("status") != "pending")
        )
        relevant_events = batch_df.where(is_create | is_settling).withColumn(
            "is_create", is_create
        )
        state_slice = _ORDER_STATE.part(store, relevant_events)
        watched_orders = store.read_if_any(_WATCHED_ORDERS_TABLE)
        order_state = materialize(
            aggregate_order_state(
                union_by_name([relevant_events, state_slice.rows]), hours
            )
        )
        if watched_orders is not None:
            watched_orders = watched_orders.join(
                relevant_events.select("order_id").distinct(), "order_id", "left_anti"
            )
        unsettled = materialize(
            union_by_name([find_unsettled_orders(order_state, hours), watched_orders])
        )
        is_overdue = col("deadline") < timestamp_literal(high_watermark)
        store.together(
            [
                lambda: state_slice.replace(order_state),
                lambda: store.replace(
                    _WATCHED_ORDERS_TABLE, unsettled.where(~is_overdue)
                ),
                lambda: ALERTS.part(
                    store, union_by_name([relevant_events, unsettled.where(is_overdue)])
                ).replace(unsettled.where(is_overdue)),
            ]
        )

    feed = read_stream(shop, ORDERS.feed, pace).withColumnRenamed(
        "entity_id", "order_id"
    )
    events = feed.select(
        "order_id", "op", "chg_at", "change_id", "status", "user_id", "payment_method"
    )
    run_stream(shop, ALERTS.name, events, process_batch, pace)
    return ALERTS.read(store)


def stream_cascade_items(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the table of items closed by an order's drop, whether the item or the drop arrives first.

    Items are read from the source item history and the item feed. Items that were dropped
    individually before their order are excluded.
    """
    shop = Shop(spark, source_dir, store_dir)
    store = shop.store
    initial_items = get_current_state(shop.source(ITEMS.history))
    store.together(
        [
            lambda: _ITEM_STATE.start_with(
                store,
                initial_items.withColumn(
                    "origin", _origin_sort_key(False, "valid_from", "id")
                ),
            ),
            lambda: _ORDER_ITEMS.start_with(
                store, initial_items.dropna(subset="order_id")
            ),
        ]
    )

    def process_batch(batch_df: DataFrame) -> None:
        item_events, order_drops = (
            batch_df.where(col("table_name") == table.name) for table in (ITEMS, ORDERS)
        )
        dropped_order_items = _update_order_state(store, item_events, order_drops)
        affected_item_ids = materialize(
            union_by_name([item_events, dropped_order_items])
            .select("entity_id")
            .distinct()
        )
        item_state = _update_item_state(store, item_events, affected_item_ids)
        first_drops = union_by_name(
            [
                _FIRST_DROPS.part(store, item_state.select("origin.order_id")).rows,
                _FIRST_DROPS.empty(store),
            ]
        )
        CASCADED_ITEMS.part(store, affected_item_ids).replace(
            find_cascaded_items(item_state, first_drops)
        )

    items = read_stream(shop, ITEMS.feed, pace).where(col("op").isin("create", "drop"))
    orders = read_stream(shop, ORDERS.feed, pace).where(col("op") == "drop")
    streams_by_table = {
        ITEMS: items.select("entity_id", "order_id", "op", "chg_at", "change_id"),
        ORDERS: orders.select(col("entity_id").alias("order_id"), "chg_at"),
    }
    run_stream(
        shop,
        CASCADED_ITEMS.name,
        union_with_table_name(streams_by_table),
        process_batch,
        pace,
    )
    return CASCADED_ITEMS.read(shop.store)


def compute_order_totals(events: DataFrame, hours: int) -> DataFrame:
    """For each order event, aggregate the item events with the same ``order_id`` over the next ``hours`` hours.

    A join would cause a row explosion when an order has many order and item events. Instead, each
    total is the difference between the running sums at the end and the start of the order's window.
    """
    is_item = col("table_name") == ITEMS.name
    boundary_sign = col("side")
    exploded = events.withColumn(
        "side", explode(when(is_item, lit([0])).otherwise(lit([-1, 1])))
    )
    timeline = exploded.withColumn(
        "at",
        col("chg_at")
        + when(boundary_sign == 1, interval_literal(hours=hours)).otherwise(
            interval_literal()
        ),
    )
    running_totals = OrderedGroups.of(
        timeline,
        ["order_id"],
        ["at", "side", "change_id"],
        estimate_hot_keys(events, "order_id"),
    ).scan(
        item_count=running_count(is_item),
        units=running_sum("quantity"),
        order_value=running_sum(line_amount()),
    )
    window_bounds = (
        running_totals.rows().where(~is_item).withColumnRenamed("chg_at", "placed_at")
    )
    return window_bounds.groupBy("change_id", "order_id", "user_id", "placed_at").agg(
        *(
            bigint_or_zero(F.sum(boundary_sign * col(name))).alias(name)
            for name in ("item_count", "units")
        ),
        money_or_zero(F.sum(boundary_sign * col("order_value"))).alias("order_value"),
    )


def aggregate_order_state(events: DataFrame, hours: int) -> DataFrame:
    """Reduce create and settling events to each order's first create and the timestamps that can still settle it.

    A late-arriving create can only move the deadline earlier, so timestamps after the current deadline are discarded.
    """
    first_create = F.min(
        struct("chg_at", "change_id", "status", "user_id", "payment_method")
    ).alias("first")
    creates = (
        events.where("is_create")
        .groupBy("order_id", "is_create")
        .agg(first_create)
        .select("*", "first.*")
        .drop("first")
    )
    deadlines = creates.select(
        "order_id", (col("chg_at") + interval_literal(hours=hours)).alias("deadline")
    )
    settling_events = (
        events.where("NOT is_create")
        .select("order_id", "is_create", "chg_at")
        .distinct()
    )
    with_deadlines = lookup(
        settling_events,
        deadlines,
        "order_id",
        hot=estimate_hot_keys(events, "order_id"),
    )
    return union_by_name(
        [
            creates,
            with_deadlines.where(col("chg_at") <= coalesce("deadline", "chg_at")).drop(
                "deadline"
            ),
        ]
    )


def find_unsettled_orders(order_state: DataFrame, hours: int) -> DataFrame:
    """Return the orders from ``aggregate_order_state`` that were first created as pending and not settled since."""
    settled_times = (
        order_state.where("NOT is_create")
        .groupBy("order_id")
        .agg(F.max("chg_at").alias("settled_at"))
    )
    pending_orders = order_state.where(
        col("is_create") & (col("status") == "pending")
    ).join(settled_times, "order_id", "left")
    deadline = col("chg_at") + interval_literal(hours=hours)
    return pending_orders.where(
        col("settled_at").isNull() | (col("settled_at") < col("chg_at"))
    ).select(
        "order_id",
        "user_id",
        "payment_method",
        col("chg_at").alias("created_at"),
        deadline.alias("deadline"),
    )


def find_cascaded_items(item_state: DataFrame, first_drops: DataFrame) -> DataFrame:
    """Return the items that existed at their order's first drop and had not already been dropped individually."""
    items = item_state.select("entity_id", "origin.start", "origin.order_id").dropna()
    candidates = lookup(items, first_drops, "order_id", "inner").where(
        col("closed_at") >= col("start")
    )
    item_drops = lookup(
        item_state.select("entity_id", "dropped_at").dropna(),
        candidates,
        "entity_id",
        "inner",
    )
    is_prior_drop = (col("dropped_at") >= col("start")) & (
        col("dropped_at") < col("closed_at")
    )
    return candidates.join(
        item_drops.where(is_prior_drop).select("entity_id").distinct(),
        "entity_id",
        "left_anti",
    )


def _update_order_state(
    store: Store, item_events: DataFrame, order_drops: DataFrame
) -> DataFrame | None:
    """Upsert each order's first drop and item IDs, and return the previously stored items of the dropped orders."""
    new_order_items = (
        item_events.where(col("op") == "create")
        .select("order_id", "entity_id")
        .dropna()
    )
    drops_slice = _FIRST_DROPS.part(store, order_drops)
    items_slice = _ORDER_ITEMS.part(
        store, union_by_name([new_order_items, order_drops])
    )
    all_drops = union_by_name(
        [order_drops.withColumnRenamed("chg_at", "closed_at"), drops_slice.rows]
    )
    store.together(
        [
            lambda: drops_slice.replace(
                all_drops.groupBy("order_id").agg(F.min("closed_at").alias("closed_at"))
            ),
            lambda: items_slice.replace(
                union_by_name([new_order_items, items_slice.rows]).distinct()
            ),
        ]
    )
    return (
        None
        if items_slice.rows is None
        else skew_aware_semi_join(items_slice.rows, order_drops, "order_id")
    )


def _update_item_state(
    store: Store, item_events: DataFrame, affected_item_ids: DataFrame
) -> DataFrame:
    """Upsert each item's origin and its own drop events, and return the state for ``affected_item_ids``."""
    state_slice = _ITEM_STATE.part(store, affected_item_ids)
    is_create = col("op") == "create"
    origin = when(is_create, _origin_sort_key(True, "chg_at", "change_id"))
    updates = item_events.withColumns(
        {"origin": origin, "dropped_at": when(~is_create, col("chg_at"))}
    )
    merged = (
        union_by_name([updates, state_slice.rows])
        .groupBy("entity_id", "dropped_at")
        .agg(F.min("origin").alias("origin"))
    )
    item_state = materialize(merged)
    state_slice.replace(item_state)
    return item_state


def _origin_sort_key(from_feed: bool, start_column: str, id_column: str) -> Column:
    """Build a sort key whose minimum is the item's origin: stored versions sort first, then creates by event time."""
    sort_fields = (
        lit(from_feed).alias("from_feed"),
        col(start_column).alias("start"),
        col(id_column).alias("change_id"),
    )
    return struct(*sort_fields, "order_id")
