"""Streaming jobs that apply change feeds to the stored history tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shopledger.functions.times import timestamp_literal
from shopledger.model import ITEMS, ORDERS, VERSIONED_TABLES, VersionedTable
from shopledger.operators.events import BY_ARRIVAL
from shopledger.operators.frames import union_by_name
from shopledger.scratch import temporary_steps
from shopledger.sources import feeds
from shopledger.sources.seeding import is_seeded
from shopledger.sources.shop import Shop, union_with_table_name
from shopledger.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

_log = logging.getLogger(__name__)


def stream_apply_orders(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally apply the order feed to the order history and return the history.

    Events are applied in arrival order regardless of micro-batch boundaries: those with the latest arrival
    time are buffered until a later event arrives or the backlog is drained. An event older than its order's
    current version is quarantined as late; ``splice_late_changes`` can merge it in afterwards. Events from a file
    with out-of-order arrival times are applied as they are received and recorded in ``order_feed_out_of_turn``.
    """
    shop = Shop(spark, source_dir, store_dir)
    _apply_in_arrival_order(shop, "apply_orders", [ORDERS], pace)
    return shop.orders


def stream_apply_all_tables(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update all three history tables in one commit per micro-batch and return their union.

    Items capture catalogue prices, and an order's drop cascades to its items, including those that arrive later.
    Events are buffered as in ``stream_apply_orders``; order and item events wait until both feeds advance past them.
    In a seeded store, events wait for all three feeds, and a parent whose create arrives after its child's is unknown.
    """
    shop = Shop(spark, source_dir, store_dir)
    _apply_in_arrival_order(shop, "apply_all_tables", VERSIONED_TABLES, pace)
    return shop.across_histories(lambda table, history: history)


def _apply_in_arrival_order(
    shop: Shop, stream_name: str, tables: Sequence[VersionedTable], pace: Pace
) -> None:
    store = shop.store
    buffer_table = f"{stream_name}_waiting"
    watermarks_key = f"{stream_name}/newest_landings"

    def process_batch(batch_df: DataFrame) -> None:
        events = union_by_name([batch_df, store.read_if_any(buffer_table)])
        if pace == AVAILABLE_NOW:
            # This micro-batch contains all available data, so no buffering is needed to preserve arrival order.
            _apply_events(shop, tables, events)
            store.clear(buffer_table)
            return
        watermarks = dict(store.mark(watermarks_key, {}))
        for table_name, landed_at in (
            batch_df.groupBy("table_name").agg(F.max("landed_at")).collect()
        ):
            watermarks[table_name] = max(str(landed_at), watermarks.get(table_name, ""))
        store.set_mark(watermarks_key, watermarks)
        is_ready = _is_ready_to_apply(
            tables, watermarks, VERSIONED_TABLES if is_seeded(shop) else (ORDERS, ITEMS)
        )
        if events.where(is_ready).isEmpty():
            store.append(buffer_table, batch_df)
        else:
            _apply_events(shop, tables, events.where(is_ready))
            store.replace(buffer_table, events.where(~is_ready))

    run_stream(
        shop,
        stream_name,
        union_with_table_name(
            {table: read_stream(shop, table.feed, pace) for table in tables}
        ),
        process_batch,
        pace,
    )
    if store.segments(buffer_table) and not pace.every:
        with temporary_steps(shop.spark), store.commit():
            _apply_events(shop, tables, store.read(buffer_table))
            store.clear(buffer_table)


def _is_ready_to_apply(
    tables: Sequence[VersionedTable],
    watermarks: Mapping[str, str],
    related_tables: Sequence[VersionedTable],
) -> Column:
    """Return a predicate for events that arrived before the arrival-time watermark of every feed they depend on."""
    is_ready = lit(False)
    linked_tables = set(related_tables).intersection(tables)
    for table in tables:
        if min_watermark := min(
            watermarks.get(other.name, "")
            for other in (linked_tables if table in linked_tables else [table])
        ):
            is_ready |= (col("table_name") == table.name) & (
                col("landed_at") < timestamp_literal(min_watermark)
            )
    return is_ready


def _apply_events(
    shop: Shop, tables: Sequence[VersionedTable], events: DataFrame
) -> None:
    def get_pending_events(table: VersionedTable) -> DataFrame:
        table_events = events.where(col("table_name") == table.name).select(
            *table.feed_columns
        )
        return feeds.get_unprocessed_events(shop, table, table_events)

    pending_by_table = shop.for_each_table(get_pending_events, tables)
    shop.store.together(
        [
            lambda: feeds.apply_feeds(shop, pending_by_table, BY_ARRIVAL),
            lambda: shop.for_each_table(
                lambda table: _report_out_of_order_events(
                    shop, table, pending_by_table[table]
                ),
                tables,
            ),
        ]
    )


def _report_out_of_order_events(
    shop: Shop, table: VersionedTable, pending_events: DataFrame
) -> None:
    """Record new events whose arrival time is at or before the latest one already applied."""
    store = shop.store
    watermark_key = f"{table.feed}/landings_applied"
    report_table = f"{table.feed}_out_of_turn"
    (min_landed_at, max_landed_at), watermark = pending_events.agg(
        F.min("landed_at"), F.max("landed_at")
    ).first(), store.mark(watermark_key, "")
    if min_landed_at is None:
        return
    if str(min_landed_at) <= watermark:
        _log.warning(
            "%s went back to %s after %s had been applied; see table %s",
            table.feed,
            min_landed_at,
            watermark,
            report_table,
        )
        store.append(
            report_table,
            pending_events.where(
                col("landed_at") <= timestamp_literal(watermark)
            ).distinct(),
        )
    store.set_mark(watermark_key, max(str(max_landed_at), watermark))
