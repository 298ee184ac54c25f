"""Tests that outbound change feeds and exports round-trip without data loss."""

from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from shopledger.model import ORDERS, VERSIONED_TABLES
from shopledger.operators.events import apply_events
from shopledger.plans.batches import build_history_orders
from shopledger.plans.exchange import build_change_feed
from shopledger.sources.exports import to_export_rows, parse_exports
from shopledger.sources.shop import Shop
from tests.comparing import assert_same_rows, rows


def test_valid_history_round_trips_through_change_feed(spark, tangled_dir):
    history_df = build_history_orders(spark, tangled_dir)
    change_id = col("version_id") * 2 + (col("op") == "drop").cast("int")
    feed_df = build_change_feed(ORDERS, history_df).withColumns(
        {"change_id": change_id, "landed_at": col("chg_at")}
    )
    assert rows(
        apply_events(ORDERS, feed_df.select(*ORDERS.feed_columns)).versions()
    ) == rows(history_df)


def test_export_round_trip_preserves_all_attributes(hot_spark, tangled, tangled_dir):
    def build_exports(table, history_df):
        payload = to_json(struct("*")).alias("payload")
        return to_export_rows(table, history_df).select(
            xxhash64("id", lit(table.name)).alias("export_id"), payload
        )

    def truncate_to_seconds(table, row):
        truncated = {
            name: row[name].replace(microsecond=0)
            for name in ("valid_from", "valid_until")
            if row[name]
        }
        return tuple((row | truncated)[name] for name in table.columns)

    exports_df = Shop(hot_spark, tangled_dir).across_histories(build_exports)
    parsed_df = parse_exports(
        exports_df.withColumn("exported_at", lit(None).cast("timestamp_ntz")),
        VERSIONED_TABLES,
    )
    for table in VERSIONED_TABLES:
        valid_df = parsed_df.where(
            (col("table_name") == table.name) & col("problem").isNull()
        ).select(*table.columns)
        assert_same_rows(
            valid_df.collect(),
            [truncate_to_seconds(table, row) for row in tangled[table.history]],
        )
