"""Tests for incrementally merging API responses into the catalogue. The responses are synthetic."""

import json

from shopledger.plans import catalogue
from shopledger.sources.shop import Shop
from tests.comparing import rows
from tests.reading import unreadable
from tests.shops import hour, append_source_file, write_shop


def make_fetch(fetch_id, fetch_hour, prices):
    body = json.dumps(
        [{"id": product_id, "price": price} for product_id, price in prices.items()]
    )
    return {
        "fetch_id": fetch_id,
        "fetched_at": hour(fetch_hour),
        "http_status": 200,
        "body": body,
    }


def test_incremental_merge_reads_only_new_documents_and_ignores_stale_updates(
    spark, source, store
):
    catalogue.upsert_products(
        spark,
        write_shop(source, product_fetches=[make_fetch(1, 5, {1: 10, 2: 20})]),
        store,
    )
    append_source_file(
        source,
        "product_fetches",
        [make_fetch(2, 4, {1: 9, 3: 30}), make_fetch(3, 6, {2: 21})],
    )
    catalogue.ingest_products(spark, source, store)
    shop = Shop(spark, source, store)
    with unreadable(shop.store.folders(catalogue.DOCUMENTS_TABLE)):
        merged = rows(
            catalogue.merge_into_catalogue(shop).select("id", "price", "outcome")
        )
    assert merged == [(1, 10, "unchanged"), (2, 21, "updated"), (3, 30, "inserted")]
