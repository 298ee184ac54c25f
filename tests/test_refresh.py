"""Tests that refresh steps share their large shuffles and produce the same tables as the standalone jobs."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from shopledger.model import ITEMS, ORDERS
from shopledger.operators.versions import (
    get_closed_rows,
    get_current_versions,
    get_open_rows,
    get_current_versions_wide,
    update_valid_until,
)
from shopledger.plans import audits, refresh, sales
from shopledger.scratch import materialize
from shopledger.sources.histories import update_history
from shopledger.sources.shop import Shop
from tests.comparing import assert_same_rows, rows
from tests.reading import measure_shuffle_bytes
from tests.shops import version, write_shop


@pytest.fixture
def large_shop(spark, data_dir):
    """Return a shop with automatic broadcast joins disabled to simulate very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Shop(session, str(data_dir / "sf0.01"))


def measure_single_shuffle_bytes(df, partition_key):
    """Return the size in bytes of one full shuffle of the DataFrame."""
    return measure_shuffle_bytes(
        df.sparkSession,
        df.repartition(partition_key).write.format("noop").mode("append").save,
    )


def assert_matches_standalone_builds(shop, builders, *args):
    for name, build in builders.items():
        stored_df = shop.store.read(name)
        standalone_df = build(shop, *args)
        assert stored_df.dtypes == standalone_df.dtypes, name
        assert_same_rows(stored_df.collect(), standalone_df.collect())


def test_refresh_matches_standalone_jobs(hot_spark, tangled_dir):
    shop = Shop(hot_spark, tangled_dir)
    refresh.audit_histories(shop)
    refresh.rebuild_reports(shop)
    checks = {
        "interval_faults": audits.interval_faults,
        "altered_fixed_columns": audits.altered_fixed_columns,
    }
    assert_matches_standalone_builds(shop, checks)
    assert_matches_standalone_builds(shop, refresh.REPORTS, shop.sales())


def test_reports_handle_empty_orders_null_keys_and_duplicate_products(spark, source):
    products = [
        {"id": key, "category": name}
        for key, name in [(1, "toys"), (1, "books"), (2, "toys"), (2, "toys")]
    ]
    orders = [
        version(version_id, key, 0, user_id=1)
        for version_id, key in enumerate([1, 2, 3, None, None])
    ]
    order_products = [(1, 1), (1, 1), (1, 2), (1, None), (2, 9), (8, 1), (None, 1)]
    items = [
        version(
            key,
            key,
            0,
            order_id=order,
            product_id=product,
            quantity=2,
            unit_price=Decimal("1.50"),
        )
        for key, (order, product) in enumerate(order_products)
    ]
    write_shop(
        source,
        products=products,
        user_versions=[version(1, 1, 0)],
        order_versions=orders,
        item_versions=items,
    )
    shop = Shop(spark, source)
    refresh.rebuild_reports(shop)
    assert rows(
        shop.store.read("customer_behaviour").select("order_count", "spend")
    ) == [(4, Decimal("15.00"))]
    assert_matches_standalone_builds(shop, refresh.REPORTS, shop.sales())


def test_wide_current_versions_match_current_versions(spark, tangled_dir):
    items_df = Shop(spark, tangled_dir).items
    assert get_open_rows(items_df).count() > get_current_versions(items_df).count()
    assert rows(get_current_versions_wide(items_df)) == rows(
        get_current_versions(items_df)
    )


def test_additional_report_does_not_reshuffle_items(large_shop, monkeypatch):
    def measure_rebuild_shuffle_bytes(reports):
        monkeypatch.setattr(refresh, "REPORTS", reports)
        return measure_shuffle_bytes(
            large_shop.spark, lambda: refresh.rebuild_reports(large_shop)
        )

    extra_bytes = measure_rebuild_shuffle_bytes(
        sales.STAR_SCHEMA_BUILDERS | {"sales_rollup": sales.rollup_report}
    ) - measure_rebuild_shuffle_bytes(sales.STAR_SCHEMA_BUILDERS)
    assert extra_bytes < 0.5 * measure_single_shuffle_bytes(
        get_open_rows(large_shop.items), "order_id"
    )


def test_combined_audits_shuffle_less_than_standalone_audits(large_shop):
    checks = [
        audits.orphan_counts,
        audits.interval_faults,
        audits.altered_fixed_columns,
    ]
    standalone_bytes = measure_shuffle_bytes(
        large_shop.spark, lambda: [check(large_shop).collect() for check in checks]
    )
    assert (
        measure_shuffle_bytes(
            large_shop.spark, lambda: refresh.audit_histories(large_shop)
        )
        < 0.9 * standalone_bytes
    )


@pytest.mark.parametrize("table", [ORDERS, ITEMS], ids=lambda table: table.name)
def test_first_update_shuffles_open_rows_once_and_only_keys_of_closed_rows(
    table, large_shop
):
    history_df = large_shop.history(table)
    updates_df = materialize(
        get_open_rows(history_df)
        .where("id % 100 = 0")
        .withColumn("valid_until", col("valid_from"))
    )
    shuffle_bytes = measure_shuffle_bytes(
        large_shop.spark, lambda: update_history(large_shop, table, updates_df)
    )
    assert shuffle_bytes < 1.3 * measure_single_shuffle_bytes(
        get_open_rows(history_df), "id"
    ) + 0.3 * measure_single_shuffle_bytes(get_closed_rows(history_df), "id")
    assert rows(large_shop.history(table)) == rows(
        update_valid_until(history_df, updates_df)
    )
