"""Row-level tests for quarantine tables and pre-publish validation. The malformed payloads are synthetic."""

from datetime import date

import pytest

from shopledger.jobs import JOBS
from shopledger.plans import maintenance
from shopledger.plans.exchange import EXPORT_QUARANTINE_TABLE
from shopledger.sources.store import Store
from shopledger.streaming.products import PRICE_QUARANTINE_TABLE
from tests.comparing import assert_same_rows, rows
from tests.shops import make_event, hour, version, write_shop


def test_domain_failures_record_table_row_rule_and_value(spark, source, store):
    write_shop(
        source,
        user_versions=[
            version(1, 1, 0, city="Tartu", age=18),
            version(2, 2, 0, city="tartu", age=81),
        ],
        order_versions=[version(5, 1, 0, status="paid", order_date=date(1970, 1, 1))],
        item_versions=[version(8, 1, 0, quantity=0), version(9, 2, 0)],
    )
    JOBS["domain_audit"](spark, source, store)
    assert rows(Store(spark, store).read("domain_failures")) == [
        ("order_items", 8, "quantity", "0"),
        ("orders", 5, "order_date", "1970-01-01"),
        ("users", 2, "age", "81"),
        ("users", 2, "city", "tartu"),
    ]


def test_accepted_and_quarantined_events_are_written_to_separate_tables(
    spark, source, store
):
    cases = [
        ("change", 1, 3),
        ("change", 1, 1),
        ("create", 1, 3),
        ("drop", 2, 3),
        ("drop", 3, 3),
        ("upsert", 1, 3),
    ]
    feed = [make_event(change_id, *case) for change_id, case in enumerate(cases)]
    write_shop(
        source, order_versions=[version(1, 1, 2), version(2, 2, 0, 1)], order_feed=feed
    )
    JOBS["feed_quarantine"](spark, source, store)
    reader = Store(spark, store)
    assert rows(
        reader.read("accepted_order_events").select("change_id", "verdict")
    ) == [(0, "applied")]
    assert rows(
        reader.read("quarantined_order_events").select("change_id", "verdict")
    ) == list(
        enumerate(
            ["late", "duplicate_create", "closed_entity", "unknown_entity", "bad_op"],
            start=1,
        )
    )


def test_invalid_exports_are_quarantined_with_payload_and_reason(spark, source, store):
    cases = [
        ("orders", '{"id": 1, "entity_id": 1}', None),
        ("Orders", '{"id": 2, "entity_id": 1}', "unknown_table"),
        ("users", '{"id": 3', "bad_json"),
        ("orders", '{"id": "4", "entity_id": 1}', "bad_key"),
        ("order_items", '{"id": 5, "entity_id": 1, "valid_from": "soon"}', "bad_stamp"),
    ]
    exports = [
        {
            "export_id": export_id,
            "exported_at": hour(1),
            "table_name": table,
            "payload": payload,
        }
        for export_id, (table, payload, _) in enumerate(cases)
    ]
    JOBS["store_version_exports"](
        spark, write_shop(source, version_exports=exports * 2), store
    )
    quarantined_df = (
        Store(spark, store)
        .read(EXPORT_QUARANTINE_TABLE)
        .select("table_name", "payload", "reason")
    )
    assert_same_rows(quarantined_df.collect(), cases[1:])


def test_price_stream_quarantines_failed_responses_and_invalid_documents(
    spark, source, store
):
    responses = [
        (None, None),
        (500, "[]"),
        (200, "<html>"),
        (200, "{}"),
        (200, '[{"id":1,"price":2},7,{},{"id":3}]'),
    ]
    fetches = [
        {
            "fetch_id": fetch_id,
            "fetched_at": hour(1),
            "http_status": status,
            "body": body,
        }
        for fetch_id, (status, body) in enumerate(responses)
    ]
    JOBS["stream_product_prices"](
        spark, write_shop(source, product_fetches=fetches * 2), store
    )
    assert rows(
        Store(spark, store).read(PRICE_QUARANTINE_TABLE).drop("fetched_at")
    ) == [
        (0, None, "no_status", None),
        (1, None, "error_status", "[]"),
        (2, None, "bad_json", "<html>"),
        (3, None, "not_an_array", "{}"),
        (4, 2, "not_an_object", "7"),
        (4, 3, "bad_id", "{}"),
        (4, 4, "bad_price", '{"id":3}'),
    ]


def test_archive_is_not_published_on_row_count_mismatch(
    spark, source, store, monkeypatch
):
    original_write_history = maintenance.write_history

    def write_with_missing_row(shop, table, versions, closed):
        return original_write_history(shop, table, versions.where("id <> 2"), closed)

    monkeypatch.setattr(maintenance, "write_history", write_with_missing_row)
    write_shop(source, order_versions=[version(1, 1, 0, 1), version(2, 1, 1)])
    with pytest.raises(
        maintenance.RowCountError, match="1 rows were archived instead of 2"
    ):
        maintenance.archive_closed_versions(spark, source, store)
    assert Store(spark, store).tables() == []
