"""Streaming metrics for monitoring the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from shopledger.functions.times import seconds_between
from shopledger.model import VERSIONED_TABLES
from shopledger.operators.frames import prepend_literal_columns, union_by_name
from shopledger.sources.shop import Shop
from shopledger.sources.store import Store
from shopledger.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream
from shopledger.streaming.tables import LiveTable, record_keys_and_find_duplicates

FEED_COUNTS = LiveTable(
    "feed_counts",
    "event_date",
    "feed_name string, event_date date, op string, "
    "event_count bigint, redeliveries bigint, late_events bigint, max_delay_seconds bigint",
)

_SEEN_EVENTS_TABLE = "feed_count_events"
_EVENT_KEY_COLUMNS = ["feed_name", "change_id"]
_GROUP_COLUMNS = ["feed_name", "event_date", "op"]


def stream_feed_counts(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    late_hours: int = 24,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count events, redeliveries and late arrivals per feed, event date and operation.

    Duplicates are detected no matter how late they arrive, so all event IDs are retained. They are stored
    in a table rather than in executor state, and each micro-batch reads only the IDs in its own key range.
    """
    shop = Shop(spark, source_dir, store_dir)
    store = shop.store

    def process_batch(batch_df: DataFrame) -> None:
        batch_metrics = _to_event_metrics(_flag_new_events(store, batch_df), late_hours)
        counts_slice = FEED_COUNTS.part(store, batch_df)
        counts_slice.replace(
            _aggregate_metrics(union_by_name([batch_metrics, counts_slice.rows]))
        )

    feeds = union_by_name(
        prepend_literal_columns(
            read_stream(shop, table.feed, pace), feed_name=table.name
        )
        for table in VERSIONED_TABLES
    )
    delay_seconds = seconds_between(col("chg_at"), col("landed_at"))
    deliveries = feeds.select(
        *_EVENT_KEY_COLUMNS,
        col("chg_at").cast("date").alias("event_date"),
        "op",
        delay_seconds.alias("delay"),
    )
    run_stream(shop, FEED_COUNTS.name, deliveries, process_batch, pace)
    return FEED_COUNTS.read(store)


def _flag_new_events(store: Store, batch_df: DataFrame) -> DataFrame:
    """Deduplicate a micro-batch, adding a delivery ``count`` and an ``is_new`` flag for previously unseen events."""
    events = batch_df.groupBy(*batch_df.columns).count()
    duplicates = record_keys_and_find_duplicates(
        store, _SEEN_EVENTS_TABLE, batch_df, "change_id", ["feed_name"]
    ).withColumn("is_new", lit(False))
    return events.join(duplicates, _EVENT_KEY_COLUMNS, "left").fillna({"is_new": True})


def _to_event_metrics(events: DataFrame, late_hours: int) -> DataFrame:
    new_event_count = col("is_new").cast("int")
    return events.select(
        *_GROUP_COLUMNS,
        new_event_count.alias("event_count"),
        (col("count") - new_event_count).alias("redeliveries"),
        when(col("delay") > late_hours * 3600, new_event_count)
        .otherwise(0)
        .alias("late_events"),
        floor("delay").cast("bigint").alias("max_delay_seconds"),
    )


def _aggregate_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*_GROUP_COLUMNS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("event_count", "redeliveries", "late_events")
        ),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
