"""Incremental refresh of the daily sales mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, year, zeroifnull

from shopledger.functions.measures import units_and_revenue_aggs
from shopledger.functions.times import as_utc, timestamp_literal
from shopledger.model import CLOSING_TIME, ITEMS, ORDERS
from shopledger.operators.frames import prepend_literal_columns, union_by_name
from shopledger.operators.ranges import KeyRangeBounds
from shopledger.operators.skew import skew_aware_semi_join, estimate_hot_keys, lookup
from shopledger.operators.versions import is_active_at, get_versions_as_of
from shopledger.scratch import materialize, temporary_steps
from shopledger.session import run_concurrently
from shopledger.sources.histories import acknowledge_changes, get_earliest_change
from shopledger.sources.shop import Shop

MART_TABLE = "daily_sales"
MART_CHANGES_TABLE = "daily_sales_refresh"
MART_HIGH_WATER_MARK = "daily_sales/reached"

_GRAIN_COLUMNS = ("order_date", "shipping_city")
_MEASURE_COLUMNS = ("line_count", "units", "revenue")


def incremental_sales_mart(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    built_at: str = "2025-12-01 00:00:00",
    to: str = CLOSING_TIME,
) -> DataFrame:
    """Incrementally refresh ``daily_sales`` (units and revenue per order date and city) up to timestamp ``to``.

    If the table does not exist, it is first built as of ``built_at``. A refresh reaggregates only the items
    affected by a change or soft delete since the high-water mark, and overwrites only the year partitions
    that changed. If late events or repairs have altered the state as of the high-water mark, all items
    are reaggregated. Returns every mart row with its old and new measures and its ``outcome``.
    """
    shop = Shop(spark, source_dir, store_dir)
    store = shop.store
    high_water_mark = store.mark(MART_HIGH_WATER_MARK, built_at)
    since = timestamp_literal(high_water_mark)
    until = timestamp_literal(to)
    if not store.has(MART_TABLE):
        with store.commit():
            store.replace(
                MART_TABLE,
                aggregate_daily_sales(shop.orders, shop.items, since),
                _year_partition(),
            )
            _record_progress(shop, high_water_mark)
    is_incremental = all(
        get_earliest_change(shop, table) > as_utc(high_water_mark)
        for table in (ORDERS, ITEMS)
    )
    if not (
        is_incremental
        and as_utc(high_water_mark) == as_utc(to)
        and store.has(MART_CHANGES_TABLE)
    ):
        with temporary_steps(spark), store.commit():
            orders, items = (
                _find_affected_versions(shop, since, until)
                if is_incremental
                else (shop.orders, shop.items)
            )
            before = (
                aggregate_daily_sales(orders, items, since)
                if is_incremental
                else store.read(MART_TABLE)
            )
            _merge_deltas(
                shop, before, after=aggregate_daily_sales(orders, items, until)
            )
            _record_progress(shop, to)
    return store.read(MART_CHANGES_TABLE).select(
        *_GRAIN_COLUMNS, "old_units", "old_revenue", "units", "revenue", "outcome"
    )


def aggregate_daily_sales(
    orders: DataFrame, items: DataFrame, as_of: Column
) -> DataFrame:
    """Aggregate line count, units and revenue by order date and shipping city as of a timestamp."""
    orders_snapshot = get_versions_as_of(orders, as_of).select(
        col("entity_id").alias("order_id"), *_GRAIN_COLUMNS
    )
    hot_keys = estimate_hot_keys(items.where(is_active_at(as_of)), "order_id")
    lines = lookup(
        get_versions_as_of(items, as_of),
        orders_snapshot,
        "order_id",
        "inner",
        hot_keys,
        spread_by="entity_id",
    )
    return lines.groupBy(*_GRAIN_COLUMNS).agg(
        count("*").alias("line_count"), *units_and_revenue_aggs()
    )


def _record_progress(shop: Shop, high_water_mark: str) -> None:
    shop.store.set_mark(MART_HIGH_WATER_MARK, high_water_mark)
    for table in (ORDERS, ITEMS):
        acknowledge_changes(shop, table)


def _merge_deltas(shop: Shop, before: DataFrame, after: DataFrame) -> None:
    """Update the stored aggregates by subtracting the affected items' ``before`` totals and adding ``after``."""
    inputs = {"stored": shop.store.read(MART_TABLE), "before": before, "after": after}

    def sum_measure(measure: str, label: str) -> Column:
        return F.sum(when(col("part") == label, col(measure)))

    def apply_delta(measure: str) -> Column:
        stored, before, after = (
            zeroifnull(sum_measure(measure, label)) for label in inputs
        )
        return stored - before + after

    aggregates = (
        union_by_name(
            prepend_literal_columns(df, part=label) for label, df in inputs.items()
        )
        .groupBy(*_GRAIN_COLUMNS)
        .agg(
            *(
                sum_measure(measure, "stored").alias(f"old_{measure}")
                for measure in _MEASURE_COLUMNS
            ),
            *(
                when(apply_delta("line_count") > 0, apply_delta(measure)).alias(measure)
                for measure in _MEASURE_COLUMNS
            ),
        )
    )
    has_changed = {
        measure: ~col(measure).eqNullSafe(col(f"old_{measure}"))
        for measure in _MEASURE_COLUMNS
    }
    outcome = (
        when(col("old_units").isNull(), "inserted")
        .when(col("units").isNull(), "deleted")
        .when(has_changed["units"] | has_changed["revenue"], "updated")
        .otherwise("kept")
    )
    refreshed_rows = shop.store.replace(
        MART_CHANGES_TABLE, aggregates.withColumn("outcome", outcome)
    )
    changed_rows = refreshed_rows.where(
        (col("outcome") != "kept") | has_changed["line_count"]
    )
    changed_years = [
        row[0] for row in changed_rows.select(_year_partition()).distinct().collect()
    ]
    replacement_rows = (
        refreshed_rows.where(_year_partition().isin(changed_years))
        .dropna(subset="line_count")
        .select(*_GRAIN_COLUMNS, *_MEASURE_COLUMNS)
    )
    shop.store.append(
        MART_TABLE, replacement_rows, _year_partition(), replacing=changed_years
    )


def _find_affected_versions(
    shop: Shop, since: Column, until: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the order and item versions needed to reaggregate every item whose contribution may have changed.

    One scan of the key and timestamp columns finds the changed entities. Other columns are read only for key
    ranges covering them. Items are selected by entity, since an invalid history can move an item between orders.
    """

    def find_changed_keys(history: DataFrame) -> DataFrame:
        return materialize(
            history.where(is_active_at(since) != is_active_at(until))
            .select("entity_id")
            .distinct()
        )

    def filter_by_keys(
        history: DataFrame, join_key: str, keys_df: DataFrame
    ) -> DataFrame:
        keys_df = keys_df.toDF(join_key)
        candidates = history.where(
            KeyRangeBounds.of(keys_df, join_key).covers(join_key)
            & (is_active_at(since) | is_active_at(until))
        )
        return skew_aware_semi_join(candidates, keys_df, join_key)

    changed_order_ids, changed_item_ids = run_concurrently(
        shop.spark,
        [lambda: find_changed_keys(shop.orders), lambda: find_changed_keys(shop.items)],
    )
    child_item_ids = materialize(
        filter_by_keys(shop.items, "order_id", changed_order_ids).select("entity_id")
    )
    items = materialize(
        filter_by_keys(shop.items, "entity_id", changed_item_ids.union(child_item_ids))
    )
    return (
        materialize(filter_by_keys(shop.orders, "entity_id", items.select("order_id"))),
        items,
    )


def _year_partition() -> Column:
    return coalesce(year("order_date").cast("string"), lit("undated"))
