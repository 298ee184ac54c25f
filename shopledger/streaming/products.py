"""Streaming jobs that track product prices from API responses and rank trending products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    transform,
)

from shopledger.model import ITEMS
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import top_n_per_group
from shopledger.scratch import materialize
from shopledger.sources.responses import (
    get_valid_documents,
    parse_responses,
    recency_key,
    get_rejected_responses,
)
from shopledger.sources.shop import Shop
from shopledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    is_within_allowed_lateness,
    read_stream,
    run_stream,
)
from shopledger.streaming.tables import LiveTable, deduplicate_batch

PRICES = LiveTable(
    "product_prices",
    "product_id",
    "product_id bigint, price decimal(18,2), min_price decimal(18,2), max_price decimal(18,2), documents bigint, "
    "first_seen timestamp_ntz, recency struct<fetched_at: timestamp_ntz, fetch_id: bigint, place: int>",
)
PRICE_QUARANTINE_TABLE = "product_prices_quarantine"
TRENDING = LiveTable(
    "trending_products",
    "window_start",
    "window_start date, place int, product_id bigint, units bigint, item_count bigint",
)

_DAILY_UNITS = LiveTable(
    "trending_daily_units",
    "day",
    "day date, product_id bigint, units bigint, item_count bigint",
)
_SEEN_FETCHES_TABLE = "product_price_fetches"
_SEEN_ITEMS_TABLE = "trending_item_events"


def stream_product_prices(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each product's latest price and price range. A stale response never overwrites a newer price.

    Failed responses and invalid documents are quarantined. A response can be redelivered at any time, so
    seen fetch IDs are stored in a table rather than in executor state, which would grow without bound.
    """
    shop = Shop(spark, source_dir, store_dir)
    store = shop.store

    def process_batch(batch_df: DataFrame) -> None:
        responses = materialize(
            parse_responses(
                deduplicate_batch(store, _SEEN_FETCHES_TABLE, batch_df, "fetch_id")
            )
        )
        price_updates = _to_price_rows(get_valid_documents(responses))
        prices_slice = PRICES.part(store, price_updates)
        store.together(
            [
                lambda: prices_slice.replace(
                    _merge_prices(union_by_name([price_updates, prices_slice.rows]))
                ),
                lambda: store.append(
                    PRICE_QUARANTINE_TABLE, get_rejected_responses(responses)
                ),
            ]
        )

    run_stream(
        shop,
        PRICES.name,
        read_stream(shop, "product_fetches", pace),
        process_batch,
        pace,
    )
    return (
        PRICES.read(store)
        .withColumn("last_seen", col("recency.fetched_at"))
        .drop("recency")
    )


def stream_trending_products(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    days: int = 7,
    top_n: int = 10,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the top products in each sliding window of ``days`` days, ranked by the units of new items.

    Items that arrive more than a week after their event time are ignored; file order does not affect the result.
    Units are pre-aggregated by day and product, and each micro-batch re-ranks only the windows covering its days.
    """
    shop = Shop(spark, source_dir, store_dir)
    store = shop.store
    sum_exprs = [F.sum(name).alias(name) for name in ("units", "item_count")]

    def explode_date_range(start_date: Column) -> Column:
        return explode(
            transform(
                sequence(lit(0), lit(days - 1)),
                lambda offset: date_add(start_date, offset),
            )
        )

    def process_batch(batch_df: DataFrame) -> None:
        new_items = deduplicate_batch(store, _SEEN_ITEMS_TABLE, batch_df, "change_id")
        daily_slice = _DAILY_UNITS.part(store, batch_df)
        daily_slice.replace(
            union_by_name([new_items, daily_slice.rows])
            .groupBy("day", "product_id")
            .agg(*sum_exprs)
        )
        window_start = explode_date_range(date_sub("day", days - 1))
        affected_windows = (
            batch_df.select("day")
            .distinct()
            .select(window_start.alias("window_start"))
            .distinct()
        )
        daily_units = _DAILY_UNITS.part(
            store,
            affected_windows.select(
                explode_date_range(col("window_start")).alias("day")
            ),
        ).rows
        if daily_units is not None:
            window_totals = (
                daily_units.withColumn("window_start", window_start)
                .groupBy("window_start", "product_id")
                .agg(*sum_exprs)
            )
            top_products = top_n_per_group(
                window_totals,
                ["window_start"],
                [desc("units"), col("product_id")],
                top_n,
            )
            TRENDING.part(store, affected_windows).replace(
                top_products.join(affected_windows, "window_start", "left_semi")
            )

    is_eligible = (
        (col("op") == "create")
        & col("product_id").isNotNull()
        & (col("quantity") > 0)
        & is_within_allowed_lateness()
    )
    daily_columns = (
        col("chg_at").cast("date").alias("day"),
        col("quantity").alias("units"),
        lit(1).alias("item_count"),
    )
    items = (
        read_stream(shop, ITEMS.feed, pace)
        .where(is_eligible)
        .select("change_id", "product_id", *daily_columns)
    )
    run_stream(shop, TRENDING.name, items, process_batch, pace)
    return TRENDING.read(store)


def _to_price_rows(documents: DataFrame) -> DataFrame:
    """Map product documents to the price table schema."""
    return documents.select(
        col("id").alias("product_id"),
        *(col("price").alias(name) for name in ("price", "min_price", "max_price")),
        lit(1).alias("documents"),
        col("fetched_at").alias("first_seen"),
        recency_key().alias("recency"),
    )


def _merge_prices(prices: DataFrame) -> DataFrame:
    return prices.groupBy("product_id").agg(
        max_by("price", "recency").alias("price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("documents").alias("documents"),
        F.min("first_seen").alias("first_seen"),
        F.max("recency").alias("recency"),
    )
