"""Tests for batch feed processing: event rules and store state after reruns and interruptions."""

from collections import defaultdict
from decimal import Decimal
from pathlib import Path
from unittest import mock

from shopledger.model import ITEMS, ORDERS, VERSIONED_TABLES
from shopledger.operators import events
from shopledger.operators.ranges import RANGE_BITS
from shopledger.plans import batches
from shopledger.sources import feeds
from shopledger.sources.histories import NextKeys, next_keys
from shopledger.sources.shop import CLOSED_PARTITION, CURRENT_PARTITION_PREFIX, Shop
from tests.comparing import assert_same_rows, rows
from tests.reading import unreadable
from tests.replaying import replay_shop
from tests.shops import make_event, hour, append_source_file, version, write_shop
from tests.stopping import stopped_at_commit

# Each case: (entity already exists and is open since hour 0, operations at hour 5, expected validity intervals).
NET_EFFECTS = [
    (False, ["create"], [(5, None)]),
    (False, ["create", "change"], [(5, 5), (5, None)]),
    (False, ["create", "drop"], [(5, 5)]),
    (False, ["create", "change", "drop"], [(5, 5), (5, 5)]),
    (False, ["change", "drop"], []),
    (True, ["change"], [(0, 5), (5, None)]),
    (True, ["drop"], [(0, 5)]),
    (True, ["change", "drop"], [(0, 5), (5, 5)]),
    (True, ["create", "CHANGE"], [(0, None)]),
]


def get_validity_intervals(history):
    """Return each entity's validity intervals as hour offsets, in append order."""
    hour_offsets = {hour(offset): offset for offset in range(20)}
    intervals = defaultdict(list)
    for row in history.orderBy("id").collect():
        intervals[row.entity_id].append(
            (hour_offsets[row.valid_from], hour_offsets.get(row.valid_until))
        )
    return intervals


def assert_store_matches_replay(shop, tables):
    for table, expected in replay_shop(tables).items():
        assert_same_rows(shop.history(table).collect(), expected.history)
        rejected = [
            verdict for verdict in expected.verdicts.items() if verdict[1] != "applied"
        ]
        quarantine_df = shop.store.read(table.quarantine)
        assert_same_rows(
            quarantine_df.select("change_id", "reason").collect(), rejected
        )
        assert next_keys(shop, table) == NextKeys.after(shop.history(table))


def test_net_effect_of_events_in_one_batch(spark, source):
    cases = list(enumerate(NET_EFFECTS, start=1))
    existing_versions = [
        version(entity, entity, 0, user_id=1)
        for entity, (exists, _, _) in cases
        if exists
    ]
    # Change IDs descend to verify that they do not determine the processing order.
    feed = [
        make_event(10 * entity - index, op, entity, 5)
        for entity, (_, ops, _) in cases
        for index, op in enumerate(ops)
    ]
    intervals = get_validity_intervals(
        batches.apply_batch_orders(
            spark, write_shop(source, order_versions=existing_versions, order_feed=feed)
        )
    )
    assert [intervals[entity] for entity, _ in cases] == [
        expected for _, _, expected in NET_EFFECTS
    ]


def test_order_drop_cascades_between_item_creates_and_item_changes(
    spark, source, store
):
    write_shop(
        source,
        products=[{"id": 7, "price": Decimal("2.50")}],
        order_versions=[version(1, 1, 0, user_id=1), version(2, 2, 0, user_id=1)],
        item_versions=[
            version(1, 1, 0, order_id=1),
            version(2, 2, 0, order_id=2, unit_price=Decimal(9)),
        ],
        order_feed=[make_event(1, "drop", 1, 5)],
        item_feed=[
            make_event(1, "change", 1, 5, quantity=2),
            make_event(2, "create", 3, 5, order_id=1, product_id=7),
            make_event(3, "change", 2, 5, quantity=3),
            make_event(4, "change", 2, 6, product_id=7),
            make_event(5, "change", 2, 7, product_id=8),
        ],
    )
    batches.apply_batch_orders(spark, source, store)
    items_df = batches.apply_batch_items(spark, source, store)
    assert get_validity_intervals(items_df) == {
        1: [(0, 5)],
        2: [(0, 5), (5, 6), (6, 7), (7, None)],
        3: [(5, 5)],
    }
    prices = [
        row.unit_price
        for row in items_df.where("entity_id = 2").orderBy("id").collect()
    ]
    assert prices == [9, 9, Decimal("2.50"), None]


def test_dry_run_verdict_counts_match_sequential_replay(
    hot_spark, tangled, tangled_dir
):
    groups = defaultdict(list)
    for table, replayed in replay_shop(tangled).items():
        for row in tangled[table.feed]:
            groups[table.name, row["op"], replayed.verdicts[row["change_id"]]].append(
                (row["chg_at"], row["change_id"])
            )
    expected = [
        (*group, len(set(changes)), len(changes), min(changes)[0], max(changes)[0])
        for group, changes in groups.items()
    ]
    assert_same_rows(batches.feed_verdicts(hot_spark, tangled_dir).collect(), expected)


def test_interrupted_backlog_resumes_and_matches_sequential_replay(
    spark, tangled, tangled_dir, store
):
    with stopped_at_commit(2):
        batches.run_batches(spark, tangled_dir, store, batches_per_commit=14)
    interrupted_shop = Shop(spark, tangled_dir, store)
    watermark = interrupted_shop.store.mark(feeds.LAST_BATCH_MARK)
    processed_feeds = {
        t.feed: [row for row in tangled[t.feed] if str(row["chg_at"]) <= watermark]
        for t in VERSIONED_TABLES
    }
    assert 0 < len(processed_feeds[ITEMS.feed]) < len(tangled[ITEMS.feed])
    assert_store_matches_replay(interrupted_shop, tangled | processed_feeds)

    report = rows(batches.run_batches(spark, tangled_dir, store))
    completed_shop = Shop(spark, tangled_dir, store)
    assert_store_matches_replay(completed_shop, tangled)

    assert rows(batches.run_batches(spark, tangled_dir, store)) == report
    assert Shop(spark, tangled_dir, store).store.version == completed_shop.store.version


def test_incremental_run_applies_only_new_events_and_is_readable_as_plain_parquet(
    spark, source, store
):
    existing_versions = [
        version(1, 1, 0, 1, user_id=1),
        version(2, 1, 1, user_id=1),
        version(3, 2, 0, 1, user_id=1),
    ]
    change = make_event(1, "change", 1, 2, status="paid")
    batches.apply_batch_orders(
        spark,
        write_shop(source, order_versions=existing_versions, order_feed=[change]),
        store,
    )
    (closed_dir,) = Shop(spark, source, store).store.folders(
        ORDERS.history, [CLOSED_PARTITION]
    )
    original_contents = {file: file.read_bytes() for file in Path(closed_dir).iterdir()}

    append_source_file(
        source,
        ORDERS.feed,
        [
            change,
            make_event(2, "drop", 1, 3),
            make_event(3, "create", 2, 3),
            make_event(4, "create", 3, 3),
        ],
    )
    orders_df = batches.apply_batch_orders(spark, source, store)

    assert get_validity_intervals(orders_df) == {
        1: [(0, 1), (1, 2), (2, 3)],
        2: [(0, 1)],
        3: [(3, None)],
    }
    assert sorted(row.id for row in orders_df.collect()) == [1, 2, 3, 4, 5]
    history_dirs = Shop(spark, source, store).store.folders(ORDERS.history)
    assert (
        closed_dir in history_dirs
        and {file: file.read_bytes() for file in Path(closed_dir).iterdir()}
        == original_contents
    )
    assert rows(spark.read.parquet(*history_dirs)) == rows(orders_df)


def test_incremental_batch_validates_orders_once_and_prunes_closed_and_unaffected_partitions(
    spark, source, store
):
    unaffected_key = 5 << RANGE_BITS
    orders = [
        version(1, 1, 0),
        version(2, 2, 0, 1),
        version(3, 3, 0),
        version(4, unaffected_key, 0),
    ]
    items = [version(1, 1, 0, order_id=1), version(2, 2, 0, 1, order_id=1)]
    write_shop(
        source,
        order_versions=orders,
        item_versions=items,
        order_feed=[make_event(1, "drop", 3, 4)],
    )
    batches.run_batches(spark, source, store)
    append_source_file(
        source,
        ORDERS.feed,
        [make_event(2, "drop", 1, 5), make_event(3, "create", 2, 5)],
    )
    append_source_file(
        source,
        ITEMS.feed,
        [
            make_event(1, "create", 2, 5, order_id=9),
            make_event(2, "create", 3, 2, landed=5, order_id=3),
        ],
    )

    shop = Shop(spark, source, store)
    pruned_dirs = shop.store.folders(
        ORDERS.history, [CLOSED_PARTITION, f"{CURRENT_PARTITION_PREFIX}5"]
    ) + shop.store.folders(ITEMS.history, [CLOSED_PARTITION])
    with unreadable(pruned_dirs), mock.patch.object(
        events, "effective_drops", side_effect=AssertionError
    ):
        batches.apply_pending_batches(shop)

    assert len(pruned_dirs) == 3
    assert get_validity_intervals(shop.orders) == {
        1: [(0, 5)],
        2: [(0, 1)],
        3: [(0, 4)],
        unaffected_key: [(0, None)],
    }
    assert get_validity_intervals(shop.items) == {1: [(0, 5)], 2: [(0, 1)], 3: [(2, 4)]}
