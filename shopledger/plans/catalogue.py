"""Product catalogue pipeline: parse raw API responses, upsert the catalogue and build the price history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from shopledger.model import TABLES
from shopledger.operators.deliveries import deduplicate_arrivals
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    lag_value,
    running_count,
)
from shopledger.scratch import materialize, temporary_steps
from shopledger.sources.responses import (
    PRODUCT_FIELDS,
    get_valid_documents,
    parse_responses,
    recency_key,
    get_rejected_responses,
    read_response_files,
)
from shopledger.sources.shop import Shop

DOCUMENTS_TABLE = "product_documents"
QUARANTINE_TABLE = "product_quarantine"
# Created by the first merge: the latest document per product as of the last merge, and documents ingested since.
LATEST_DOCUMENTS_TABLE = "product_documents_newest"
UNMERGED_DOCUMENTS_TABLE = "product_documents_unmerged"

_VALUE_COLUMNS = [name for name, _, _ in PRODUCT_FIELDS if name != "id"]


def ingest_products(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    json_files: str = "",
) -> DataFrame:
    """Store one typed row per valid product document in the raw responses, and quarantine the rest.

    Responses are read from the ``product_fetches`` table, or from the ``json_files`` folder (one file
    per response). Previously ingested responses are skipped, so reruns are idempotent.
    """
    return ingest_responses(Shop(spark, source_dir, store_dir), json_files)


def upsert_products(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    json_files: str = "",
) -> DataFrame:
    """Ingest the responses and upsert each product's latest document into the catalogue, replacing the entire row.

    Returns the merged catalogue with an ``outcome``: inserted, updated, unchanged, or kept if it was not fetched.
    """
    shop = Shop(spark, source_dir, store_dir)
    with shop.store.commit():
        ingest_responses(shop, json_files)
        return merge_into_catalogue(shop)


def product_price_history(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 price history, with one version per run of consecutive fetches at the same price."""
    shop = Shop(spark, source_dir, store_dir)
    documents = get_valid_documents(
        parse_responses(shop.source("product_fetches").distinct())
    )
    observed_prices = materialize(
        documents.groupBy(
            col("id").alias("product_id"), col("fetched_at").alias("valid_from")
        ).agg(max_by("price", recency_key()).alias("price"))
    )
    versions = (
        OrderedGroups.of(observed_prices, ["product_id"], ["valid_from"])
        .scan(
            old_price=lag_value("price"),
            seen_before=running_count(before=True),
            seen=group_sum(lit(1)),
        )
        .where(~col("price").eqNullSafe(col("old_price")))
        .scan(
            version_no=running_count(),
            valid_until=lead_value("valid_from"),
            seen_by_end=lead_value("seen_before"),
        )
    )
    history = versions.rows().select(
        "product_id",
        col("version_no").cast("int"),
        "price",
        "valid_from",
        "valid_until",
        (coalesce("seen_by_end", "seen") - col("seen_before")).alias("observations"),
    )
    return shop.store.replace("product_price_history", history)


def ingest_responses(shop: Shop, json_files: str = "") -> DataFrame:
    """Append new responses to the documents and quarantine tables, and return all stored documents."""
    fetches = (
        read_response_files(shop.spark, json_files)
        if json_files
        else shop.source("product_fetches")
    )
    ingested = (
        union_by_name(map(shop.store.read, (DOCUMENTS_TABLE, QUARANTINE_TABLE)))
        if shop.store.has(DOCUMENTS_TABLE)
        else None
    )
    with temporary_steps(shop.spark):
        responses = materialize(
            parse_responses(deduplicate_arrivals(fetches, ingested, "fetch_id"))
        )
        rows_by_table = {
            DOCUMENTS_TABLE: get_valid_documents(responses),
            QUARANTINE_TABLE: get_rejected_responses(responses),
        }
        if shop.store.has(LATEST_DOCUMENTS_TABLE):
            rows_by_table[UNMERGED_DOCUMENTS_TABLE] = rows_by_table[DOCUMENTS_TABLE]
        shop.store.together(
            partial(shop.store.append, name, df) for name, df in rows_by_table.items()
        )
    return shop.store.read(DOCUMENTS_TABLE)


def merge_into_catalogue(shop: Shop) -> DataFrame:
    """Merge the ingested documents into the stored catalogue, and return the result with an ``outcome`` per row.

    The merge is incremental: documents processed by an earlier merge are not rescanned.
    """
    merged = merge_documents(shop.products, _refresh_latest_documents(shop))
    rate = col("rating_rate")
    count = col("rating_count")
    rating = when(
        rate.isNotNull() | count.isNotNull(),
        struct(rate.alias("rate"), count.alias("count")),
    )
    rating = when(col("outcome").isin("kept", "unchanged"), col("rating")).otherwise(
        rating
    )
    shop.store.replace(
        "products", merged.withColumn("rating", rating).select(*TABLES["products"])
    )
    return merged.drop("rating")


def merge_documents(products: DataFrame, latest_documents: DataFrame) -> DataFrame:
    """Return one row per stored or fetched product, with flattened values, its ``outcome`` and its stored ``rating``.

    ``latest_documents`` must have one document per fetched product.
    """
    flattened = products.withColumns(
        {"rating_rate": col("rating.rate"), "rating_count": col("rating.count")}
    )
    stored = flattened.select("id", "rating", struct(*_VALUE_COLUMNS).alias("old"))
    fetched = latest_documents.select("id", struct(*_VALUE_COLUMNS).alias("new"))
    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
    )
    return stored.join(fetched, "id", "full").select(
        "id",
        *(coalesce(new, old)[name].alias(name) for name in _VALUE_COLUMNS),
        outcome.otherwise("updated").alias("outcome"),
        "rating",
    )


def _refresh_latest_documents(shop: Shop) -> DataFrame:
    """Refresh and return the table holding the latest document per product."""
    store = shop.store
    documents = (
        union_by_name(
            map(store.read, (LATEST_DOCUMENTS_TABLE, UNMERGED_DOCUMENTS_TABLE))
        )
        if store.has(LATEST_DOCUMENTS_TABLE)
        else store.read(DOCUMENTS_TABLE)
    )
    latest_documents = documents.groupBy("id").agg(
        max_by(struct(*documents.columns), recency_key()).alias("document")
    )
    with store.commit():
        store.replace(UNMERGED_DOCUMENTS_TABLE, documents.limit(0))
        return store.replace(
            LATEST_DOCUMENTS_TABLE, latest_documents.select("document.*")
        )
