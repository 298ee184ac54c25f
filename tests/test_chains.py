"""Integration tests that run several jobs in sequence on one store. The exported rows are synthetic."""

import json
from decimal import Decimal

import pytest

from shopledger.functions.times import timestamp_literal
from shopledger.jobs import JOBS
from shopledger.model import ITEMS, ORDERS, VERSIONED_TABLES
from shopledger.plans import mart
from shopledger.sources.shop import Shop
from tests.comparing import assert_same_rows, rows
from tests.reading import measure_bytes_read
from tests.replaying import simulate_seeding, replay_shop
from tests.shops import make_event, hour, append_source_file, version, write_shop


def test_seed_then_two_batches(spark, tangled, source, store):
    def filter_feeds(is_early):
        return {
            t.feed: [e for e in tangled[t.feed] if (e["chg_at"] < hour(20)) == is_early]
            for t in VERSIONED_TABLES
        }

    JOBS["seed_load"](
        spark, write_shop(source, **tangled | filter_feeds(is_early=True)), store
    )
    JOBS["run_batches"](spark, source, store)
    for table, events in filter_feeds(is_early=False).items():
        append_source_file(source, table, events)
    JOBS["run_batches"](spark, source, store)
    for table, expected in replay_shop(simulate_seeding(tangled)[0]).items():
        assert_same_rows(
            Shop(spark, source, store).history(table).collect(), expected.history
        )
    with pytest.raises(ValueError, match="seeded"):
        JOBS["store_version_exports"](spark, source, store)


def test_corrections_apply_to_batch_output(spark, source, store, caplog):
    write_shop(
        source,
        products=[{"id": 7, "price": Decimal(10)}],
        item_versions=[
            version(1, 1, 0, order_id=1, product_id=7, unit_price=Decimal(5))
        ],
        user_feed=[make_event(1, "create", 1, 3, city="tartu ")],
        order_feed=[make_event(1, "create", 1, 9, status="pending")],
        item_feed=[make_event(1, "change", 1, 4, quantity=2)],
    )
    JOBS["run_batches"](spark, source, store)

    assert JOBS["reprice_open_orders"](spark, source, store, at=str(hour(2))).isEmpty()
    assert rows(Shop(spark, source, store).table("item_versions_skipped_changes")) == [
        (1, hour(2))
    ]
    assert "1 changes of order_items" in caplog.text

    JOBS["reprice_open_orders"](spark, source, store)
    JOBS["correct_spellings"](spark, source, store)
    shop = Shop(spark, source, store)
    assert rows(
        shop.open_versions(ITEMS).select("quantity", "unit_price", "valid_from")
    ) == [(2, 10, hour(9))]
    assert rows(shop.users.select("id", "city", "valid_until")) == [
        (1, "tartu ", hour(9)),
        (2, "Tartu", None),
    ]


def test_exports_and_late_changes_are_reapplied_after_rollback(spark, source, store):
    def make_export(export_id, version_id, start, end):
        validity = {
            "valid_from": f"{hour(start).isoformat()}Z",
            "valid_until": end and f"{hour(end).isoformat()}Z",
        }
        payload = json.dumps(
            {"id": version_id, "entity_id": 1, "status": "delivered", **validity}
        )
        return {
            "export_id": export_id,
            "exported_at": hour(20),
            "table_name": "orders",
            "payload": payload,
        }

    def store_and_splice():
        JOBS["store_version_exports"](spark, source, store)
        JOBS["splice_late_changes"](spark, source, store)
        return rows(
            Shop(spark, source, store).orders.select(
                "id", "status", "valid_from", "valid_until"
            )
        )

    source_tables = {
        "version_exports": [make_export(1, 1, 0, 9), make_export(2, 2, 9, None)]
    }
    source_tables |= {"order_feed": [make_event(1, "change", 1, 6, status="paid")]}
    write_shop(
        source, order_versions=[version(1, 1, 0, status="pending")], **source_tables
    )
    expected = [
        (1, "pending", hour(0), hour(6)),
        (2, "delivered", hour(9), None),
        (3, "paid", hour(6), hour(9)),
    ]
    assert store_and_splice() == expected
    assert JOBS["rollback_history"](spark, source, store, to=str(hour(5))).count() == 1
    assert store_and_splice() == expected


def test_incremental_mart_refresh_reads_fewer_bytes_than_full_rebuild(
    spark, source, store
):
    session = spark.newSession()
    # Vectored reads bypass the file system's counters.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    valid_from_expr = (
        "if(id < 199000, TIMESTAMP_NTZ '2025-01-01', TIMESTAMP_NTZ '2025-12-15')"
    )
    shared = {"id": "id * 7", "entity_id": "id", "valid_from": valid_from_expr}
    exprs_by_table = {
        ORDERS: {
            "order_date": "date_add('2024-01-01', pmod(hash(id), 300))",
            "shipping_city": "hash(id, 1) % 3",
        },
        ITEMS: {
            "order_id": "id",
            "quantity": "pmod(hash(id), 5)",
            "unit_price": "pmod(hash(id, 2), 5000) / 100",
        },
    }
    for table, exprs in exprs_by_table.items():
        columns = [
            f"CAST({(shared | exprs).get(name, 'NULL')} AS {dtype}) {name}"
            for name, dtype in table.columns.items()
        ]
        session.range(200_000, numPartitions=20).selectExpr(*columns).write.parquet(
            f"{source}/{table.history}.parquet"
        )
    mart.incremental_sales_mart(session, source, store, to="2025-12-01 00:00:00")

    shop, rebuilt_rows = Shop(session, source), []
    daily_sales_df = mart.aggregate_daily_sales(
        shop.orders, shop.items, timestamp_literal(hour(0))
    )
    refresh_bytes = measure_bytes_read(
        session, lambda: mart.incremental_sales_mart(session, source, store)
    )
    assert (
        0
        < refresh_bytes
        < measure_bytes_read(
            session, lambda: rebuilt_rows.extend(daily_sales_df.collect())
        )
    )
    assert_same_rows(
        Shop(session, source, store).table(mart.MART_TABLE).collect(), rebuilt_rows
    )
