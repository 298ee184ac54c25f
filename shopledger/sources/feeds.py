"""Apply change feeds to the store with exactly-once semantics.

Each history table has a log of processed events and a quarantine table of rejected events.
All three are updated in one commit, and events whose ``change_id`` is already in the log
are skipped, so a job can be rerun or resumed at any point.

A batch reads only the open rows and dropped keys in its entities' key ranges, never closed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from shopledger.model import EVENT_HEADER_COLUMNS, ITEMS, ORDERS, USERS, VersionedTable
from shopledger.operators import events
from shopledger.operators.deliveries import find_seen_keys
from shopledger.operators.frames import union_by_name
from shopledger.operators.ranges import KeyRangeBounds, key_range_bucket
from shopledger.scratch import materialize, temporary_steps
from shopledger.session import run_concurrently
from shopledger.sources.histories import (
    NextKeys,
    next_keys,
    record_next_keys,
    update_history,
)
from shopledger.sources.seeding import (
    Feeds,
    assign_surrogate_keys,
    release_keys_after,
    preview_surrogate_keys,
)
from shopledger.sources.shop import Shop

LAST_BATCH_MARK = "last_batch"

# Applied drop events in the log are partitioned by entity id range.
_DROPS_PARTITION_PREFIX = "drops-"
# Applied order drops that have not yet been cascaded to items.
_PENDING_CASCADES_TABLE = "order_drops_to_cascade"


def read_event_log(shop: Shop, table: VersionedTable) -> DataFrame:
    """Return the processed events and applied cascades, each with its ``verdict``."""
    if shop.store.has(table.log):
        return shop.store.read(table.log)
    return (
        shop.source(table.feed)
        .select(*EVENT_HEADER_COLUMNS, lit(events.APPLIED).alias("verdict"))
        .limit(0)
    )


def get_unprocessed_events(
    shop: Shop, table: VersionedTable, feed: DataFrame | None = None
) -> DataFrame:
    """Return the unprocessed events in ``feed`` (by default the whole landed feed), with their source keys."""
    feed = shop.source(table.feed) if feed is None else feed
    if shop.store.has(table.log):
        processed_ids = find_seen_keys(feed, shop.store.read(table.log), "change_id")
        feed = materialize(
            feed.join(materialize(processed_ids), "change_id", "left_anti")
        )
    return feed


def preview_pending_events(shop: Shop, table: VersionedTable) -> DataFrame:
    """Return the landed feed's unprocessed events mapped to surrogate keys, for a dry run."""
    return preview_surrogate_keys(shop, table, get_unprocessed_events(shop, table))


def read_applied_drops(
    shop: Shop, table: VersionedTable, bounds: KeyRangeBounds | None = None
) -> DataFrame | None:
    """Read the applied drops, optionally pruned to the key ranges in ``bounds``. Return None before the first batch."""
    if not shop.store.has(table.log):
        return None
    partitions = (
        shop.store.segments(table.log)
        if bounds is None
        else [f"{_DROPS_PARTITION_PREFIX}{name}" for name in bounds.ranges]
    )
    return events.get_applied_drops(
        shop.store.read(
            table.log,
            [name for name in partitions if name.startswith(_DROPS_PARTITION_PREFIX)],
        )
    )


def get_entity_state(shop: Shop, table: VersionedTable, batch: DataFrame) -> DataFrame:
    """Return the stored state of the entities in ``batch``, as defined by ``events.get_current_state``."""
    if not shop.store.has(table.history):
        return events.get_current_state(shop.history(table), batch)
    bounds = KeyRangeBounds.of(batch, "entity_id")
    open_versions = shop.open_versions(table, bounds.ranges)
    dropped_keys = shop.store.read(table.dropped_keys, bounds.ranges)
    return events.build_entity_states(
        open_versions, dropped_keys, read_applied_drops(shop, table, bounds), batch
    )


def get_pending_order_drops(shop: Shop) -> DataFrame:
    """Return the drops that pending order events will apply, so that items can be processed before orders."""
    pending = preview_pending_events(shop, ORDERS)
    return events.effective_drops(
        ORDERS,
        pending,
        get_entity_state(shop, ORDERS, pending.where(col("op") == "drop")),
    )


def build_item_cascades(
    shop: Shop, pending: DataFrame, order_drops: DataFrame
) -> DataFrame:
    """Build events that cascade new ``order_drops`` to open and pending items, and earlier drops to pending items."""
    new_drops = union_by_name(
        [order_drops, shop.store.read_if_any(_PENDING_CASCADES_TABLE)]
    )
    open_items = shop.open_versions(ITEMS)
    if shop.store.has(ITEMS.history):
        new_drops = materialize(new_drops)
        open_items = open_items.where(
            KeyRangeBounds.of(new_drops, "entity_id").covers("order_id")
        )
    prior_drops = (
        read_applied_drops(shop, ORDERS, KeyRangeBounds.of(pending, "order_id"))
        if shop.store.has(ORDERS.log)
        else None
    )
    return events.build_cascade_events(
        ITEMS, new_drops, pending, open_items, prior_drops
    )


def apply_feeds(
    shop: Shop, source_feeds: Feeds, order_by: Sequence[str] = events.BY_EVENT_TIME
) -> None:
    """Apply ``get_unprocessed_events`` output for users, orders or items in one commit. Order drops cascade to items."""
    store = shop.store

    def apply_users() -> None:
        if USERS in pending:
            _write_outcome(
                shop, *_compute_outcome(shop, USERS, pending[USERS], order_by)
            )

    def apply_orders_then_items() -> None:
        if ORDERS in pending:
            outcome, keys = _compute_outcome(shop, ORDERS, pending[ORDERS], order_by)
            drops = events.get_applied_drops(outcome.verdicts())
            propagate_drops = (
                apply_items
                if ITEMS in pending
                else partial(store.append, _PENDING_CASCADES_TABLE)
            )
            store.together(
                [
                    partial(_write_outcome, shop, outcome, keys),
                    partial(propagate_drops, drops),
                ]
            )
        elif ITEMS in pending:
            apply_items(get_pending_order_drops(shop))

    def apply_items(order_drops: DataFrame) -> None:
        cascades = build_item_cascades(shop, pending[ITEMS], order_drops)
        _write_outcome(
            shop, *_compute_outcome(shop, ITEMS, pending[ITEMS], order_by, cascades)
        )
        store.clear(_PENDING_CASCADES_TABLE)

    with temporary_steps(shop.spark), store.commit():
        pending = assign_surrogate_keys(shop, source_feeds, order_by)
        store.together([apply_users, apply_orders_then_items])


def reset_events_after(shop: Shop, table: VersionedTable, cutoff: Column) -> None:
    """Mark events with an event time after ``cutoff`` as unprocessed."""
    release_keys_after(shop, table, cutoff)
    partition_exprs = {table.log: _event_log_partition(), table.quarantine: None} | (
        {_PENDING_CASCADES_TABLE: None} if table is ORDERS else {}
    )
    for name, partition_expr in partition_exprs.items():
        if shop.store.has(name):
            shop.store.replace(
                name,
                shop.store.read(name).where(col("chg_at") <= cutoff),
                partition_expr,
            )


def _compute_outcome(
    shop: Shop,
    table: VersionedTable,
    pending: DataFrame,
    order_by: Sequence[str],
    cascades: DataFrame | None = None,
) -> tuple[events.ApplyResult, NextKeys]:
    """Return the result of applying the events and the next available keys for the new versions."""

    def apply_pending_events() -> events.ApplyResult:
        state = get_entity_state(shop, table, union_by_name([pending, cascades]))
        return events.apply_events(
            table,
            pending,
            state,
            order_by,
            cascades,
            shop.products if table.captured else None,
        )

    return tuple(
        run_concurrently(
            shop.spark, [apply_pending_events, partial(next_keys, shop, table)]
        )
    )


def _write_outcome(shop: Shop, outcome: events.ApplyResult, keys: NextKeys) -> None:
    table = outcome.table
    verdicts = outcome.verdicts()
    rejected_events = verdicts.where(
        col("verdict") != events.APPLIED
    ).withColumnRenamed("verdict", "reason")
    shop.store.together(
        [
            lambda: update_history(
                shop, table, outcome.closings(), outcome.versions(keys.id)
            ),
            lambda: record_next_keys(
                shop, table, keys.after_numbering(outcome.openings())
            ),
            lambda: shop.store.append(table.quarantine, rejected_events),
            lambda: shop.store.append(
                table.log,
                verdicts.select(*EVENT_HEADER_COLUMNS, "verdict"),
                _event_log_partition(),
            ),
        ]
    )


def _event_log_partition() -> Column:
    return when(
        events.is_applied_drop(),
        concat(lit(_DROPS_PARTITION_PREFIX), key_range_bucket("entity_id")),
    ).otherwise("others")
