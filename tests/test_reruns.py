"""Tests for the stored output and idempotency of jobs that write to the store."""

import json
import os
from datetime import timezone
from decimal import Decimal
from pathlib import Path

import pytest

from shopledger.jobs import JOBS
from shopledger.model import ORDERS, TABLES, VERSIONED_TABLES
from shopledger.operators.versions import get_open_rows
from shopledger.plans import audits, catalogue, loading, maintenance, mart, refresh
from shopledger.sources.histories import NextKeys, next_keys
from shopledger.sources.shop import Shop
from tests.comparing import assert_same_rows, rows, fetch_sql_rows
from tests.replaying import replay_shop
from tests.shops import make_event, hour, version, write_shop
from tests.stopping import stopped_at_commit


def get_violated_rules(shop):
    return {row.rule_name for row in audits.interval_faults(shop).collect()}


def assert_sound_keys(shop, *_):
    for table in VERSIONED_TABLES:
        history = shop.history(table)
        assert history.select("id").distinct().count() == history.count()
        assert next_keys(shop, table) == NextKeys.after(history)


def assert_reasons_for_rejects(shop, result):
    reasons = {
        row.reason for row in shop.store.read(catalogue.QUARANTINE_TABLE).collect()
    }
    assert reasons == {
        "no_status",
        "error_status",
        "bad_json",
        "not_an_array",
        "not_an_object",
        "bad_id",
        "bad_price",
    }


def assert_catalogue_is_result(shop, result):
    assert shop.products.dtypes == shop.source("products").dtypes
    assert rows(shop.products.select("*", "rating.*").drop("rating")) == rows(
        result.drop("outcome")
    )


def assert_seeded_with_attributes(shop, result):
    assert_sound_keys(shop)
    expected_sql = "SELECT row_number() OVER (ORDER BY entity_id), product_id, quantity, unit_price FROM current_items"
    actual_df = shop.items.select("id", "product_id", "quantity", "unit_price")
    assert_same_rows(actual_df.collect(), fetch_sql_rows(shop.source_dir, expected_sql))


def assert_only_closed(shop, result):
    before = shop.source(ORDERS.history)
    after = shop.orders
    assert after.count() == before.count()
    assert (
        get_open_rows(before).count() - get_open_rows(after).count()
        == result.where("table_name = 'orders'").count()
        > 0
    )


def assert_no_items_left_behind(shop, result):
    assert (
        not result.isEmpty()
        and "open_under_dropped_order" not in get_violated_rules(shop)
    )


def assert_one_open_row_each(shop, result):
    for table in VERSIONED_TABLES:
        assert (
            get_open_rows(shop.history(table))
            .groupBy("entity_id")
            .count()
            .where("count > 1")
            .isEmpty()
        )


def assert_pieces_added(shop, result):
    assert_sound_keys(shop)
    assert (
        shop.orders.count() - shop.source(ORDERS.history).count()
        == result.where("piece_no > 0").count()
        > 0
    )


def assert_histories_are_result(shop, result):
    columns = ["table_name", "id", "entity_id", "valid_from", "valid_until"]
    assert rows(
        shop.across_histories(lambda table, history: history).select(columns)
    ) == rows(result.select(columns))
    assert_sound_keys(shop)


def assert_archived_unchanged(shop, result):
    assert all(
        rows(shop.history(table)) == rows(shop.source(table.history))
        for table in VERSIONED_TABLES
    )
    december_df = shop.store.read(ORDERS.history, ["2025-12"])
    assert {f"{row.valid_until:%Y-%m}" for row in december_df.collect()} == {"2025-12"}


def assert_json_lines(shop, result):
    (folder,) = shop.store.folders("order_export")
    lines = [
        line
        for file in Path(folder).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert len(lines) == shop.orders.count() and any(
        "Jõhvi".encode() in line for line in lines
    )
    assert all(list(json.loads(line)) == list(ORDERS.columns) for line in lines)


def assert_one_row_per_dimension_key(shop, result):
    assert shop.store.read("dim_products").count() == shop.products.count()
    users = shop.store.read("dim_users").select("user_id").collect()
    assert_same_rows(
        users, fetch_sql_rows(shop.source_dir, "SELECT entity_id FROM current_users")
    )


def assert_mart_is_result(shop, result):
    columns = ["order_date", "shipping_city", "units", "revenue"]
    remaining_df = result.where("outcome <> 'deleted'")
    assert rows(shop.store.read(mart.MART_TABLE).select(columns)) == rows(
        remaining_df.select(columns)
    )
    assert shop.store.mark(mart.MART_HIGH_WATER_MARK) == str(hour(0))


STORE_CHECKS = {
    "ingest_products": assert_reasons_for_rejects,
    "upsert_products": assert_catalogue_is_result,
    "seed_load": assert_seeded_with_attributes,
    "apply_batch_users": assert_sound_keys,
    "apply_batch_items": assert_sound_keys,
    "store_version_exports": assert_histories_are_result,
    "soft_drop": assert_only_closed,
    "cascade_drop": assert_no_items_left_behind,
    "repair_intervals": assert_one_open_row_each,
    "splice_late_changes": assert_pieces_added,
    "rollback_history": assert_histories_are_result,
    "archive_closed_versions": assert_archived_unchanged,
    "reprice_open_orders": assert_sound_keys,
    "correct_spellings": assert_sound_keys,
    "export_order_rows": assert_json_lines,
    "current_star": assert_one_row_per_dimension_key,
    "incremental_sales_mart": assert_mart_is_result,
}


@pytest.mark.parametrize("job", STORE_CHECKS)
def test_job_writes_expected_output_and_is_idempotent(
    job, spark, tangled_dir, tmp_path, with_other_cases
):
    def snapshot_store(shop):
        return {table: rows(shop.store.read(table)) for table in shop.store.tables()}

    def check(job):
        store = str(tmp_path / job)
        result = JOBS[job](spark, tangled_dir, store)
        first_run_shop = Shop(spark, tangled_dir, store)
        STORE_CHECKS[job](first_run_shop, result)
        JOBS[job](spark, tangled_dir, store)
        assert snapshot_store(Shop(spark, tangled_dir, store)) == snapshot_store(
            first_run_shop
        )

    with_other_cases(check)


@pytest.mark.parametrize(
    "job",
    [
        "upsert_products",
        "seed_load",
        "store_version_exports",
        "soft_drop",
        "repair_intervals",
    ],
)
def test_multi_table_job_commits_once(
    job, spark, tangled_dir, tmp_path, with_other_cases
):
    def check(job):
        JOBS[job](spark, tangled_dir, str(tmp_path / job))
        assert Shop(spark, tangled_dir, str(tmp_path / job)).store.version == 1

    with_other_cases(check)


def test_response_files_are_merged_in_modification_time_order(
    hot_spark, empty_dir, store, tmp_path
):
    folder = tmp_path / "responses"
    folder.mkdir()
    bodies = {
        "new.json": [{"id": 1, "price": 695}],
        "old.json": [{"id": 1, "price": 1}, {"id": 2, "price": 109.95}],
    }
    for age_hours, (name, body) in enumerate(bodies.items()):
        (folder / name).write_text(json.dumps(body, indent=2))
        mtime = hour(-age_hours).replace(tzinfo=timezone.utc).timestamp()
        os.utime(folder / name, (mtime, mtime))
    merged_df = catalogue.upsert_products(
        hot_spark, empty_dir, store, json_files=str(folder)
    )
    assert rows(merged_df.select("id", "price")) == [(1, 695), (2, Decimal("109.95"))]
    documents_df = catalogue.ingest_products(
        hot_spark, empty_dir, store, json_files=str(folder)
    )
    assert rows(documents_df.select("id", "fetched_at")) == [
        (1, hour(-1)),
        (1, hour(0)),
        (2, hour(-1)),
    ]


def test_seed_load_rejects_store_with_existing_histories(spark, tangled_dir, store):
    maintenance.cascade_drop(spark, tangled_dir, store)
    with pytest.raises(ValueError, match="cannot be seeded"):
        loading.seed_load(spark, tangled_dir, store)


def test_rolled_back_events_can_be_reapplied(spark, source, store):
    feed = [
        make_event(1, "change", 1, 1, status="paid"),
        make_event(2, "change", 1, 3),
        make_event(3, "drop", 1, 4),
    ]
    write_shop(source, order_versions=[version(1, 1, 0, user_id=1)], order_feed=feed)
    applied_rows = rows(JOBS["apply_batch_orders"](spark, source, store))
    restored_df = maintenance.rollback_history(spark, source, store, to=str(hour(1)))
    assert rows(restored_df.select("id", "valid_until", "reopened")) == [
        (1, hour(1), False),
        (2, None, True),
    ]
    assert rows(JOBS["apply_batch_orders"](spark, source, store)) == applied_rows


def test_mart_includes_late_events_before_high_water_mark(spark, source, store):
    orders = [
        version(key, key, 0, shipping_city=city)
        for key, city in enumerate(["Narva", "Tartu"])
    ]
    items = [version(key, key, 0, order_id=key, quantity=2) for key in range(2)]
    write_shop(
        source,
        order_versions=orders,
        item_versions=items,
        order_feed=[make_event(1, "drop", 0, 1, landed=9)],
    )
    mart.incremental_sales_mart(spark, source, store, to=str(hour(5)))
    JOBS["apply_batch_orders"](spark, source, store)
    mart_df = mart.incremental_sales_mart(spark, source, store, to=str(hour(10)))
    assert rows(mart_df.select("shipping_city", "units", "outcome")) == [
        ("Narva", None, "deleted"),
        ("Tartu", 2, "kept"),
    ]


def test_interrupted_refresh_resumes_from_next_step(spark, tangled, tangled_dir, store):
    with stopped_at_commit(2, published=True):
        refresh.end_to_end_refresh(spark, tangled_dir, store)
    interrupted = Shop(spark, tangled_dir, store)
    assert not interrupted.store.has("fact_sales")

    summary_df = refresh.end_to_end_refresh(spark, tangled_dir, store)
    shop = Shop(spark, tangled_dir, store)
    assert all(
        shop.store.folders(table) == interrupted.store.folders(table)
        for table in interrupted.store.tables()
    )
    assert sorted(row.table_name for row in summary_df.collect()) == shop.store.tables()

    products = [row.asDict(recursive=True) for row in shop.products.collect()]
    replayed = replay_shop(tangled | {"products": products})
    for table, expected in replayed.items():
        assert_same_rows(shop.history(table).collect(), expected.history)
    histories = {
        t.history: [dict(zip(TABLES[t.history], row)) for row in r.history]
        for t, r in replayed.items()
    }
    refreshed_dir = write_shop(
        Path(store).parent / "refreshed", products=products, **histories
    )
    facts_df = shop.store.read("fact_sales").select("item_id", "user_id", "amount")
    assert_same_rows(
        facts_df.collect(),
        fetch_sql_rows(refreshed_dir, "SELECT item_id, user_id, amount FROM lines"),
    )
