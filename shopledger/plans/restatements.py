"""Revenue as reported at each month end, compared with revenue restated for later changes and soft deletes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_sub, when

from shopledger.functions.measures import MONEY_TYPE, line_amount, money_or_zero
from shopledger.functions.times import date_literal, ceil_to_date, month_start
from shopledger.model import FIRST_DAY, LAST_DAY
from shopledger.operators.frames import union_by_name
from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.operators.temporal import build_timeline
from shopledger.operators.versions import is_active_at
from shopledger.session import run_concurrently
from shopledger.sources.shop import Shop


def revenue_restatement(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Compare each month's revenue as of its own month end with its revenue as of the final month end.

    Covers every month from ``first_day`` to ``last_day``. Each version is reduced to the ranges of month ends
    at which it is effective, so one pass over each history table handles any number of months.
    """
    first_month, last_month = (
        date.fromisoformat(date_str).replace(day=1)
        for date_str in (first_day, last_day)
    )
    if last_month < first_month:
        raise ValueError(f"{last_day} lies before {first_day}")
    shop = Shop(spark, source_dir, store_dir)
    orders, items = run_concurrently(
        spark,
        [
            lambda: _get_month_end_versions(shop.orders, ["order_date"]),
            lambda: _get_month_end_versions(
                shop.items, ["order_id", "quantity", "unit_price"]
            ),
        ],
    )
    month = month_start(col("order_date"))
    cutoffs = {
        "reported": _month_end(month),
        "restated": _month_end(date_literal(last_month)),
    }
    orders_in_range = orders.where(
        month.between(date_literal(first_month), date_literal(last_month))
    ).select(
        col("entity_id").alias("order_id"),
        month.alias("order_month"),
        *(
            when(is_active_at(cutoff), cutoff).alias(name)
            for name, cutoff in cutoffs.items()
        ),
    )
    hot_keys = estimate_hot_keys(items, "order_id")
    lines = lookup(
        items,
        orders_in_range.dropna("all", subset=list(cutoffs)),
        "order_id",
        "inner",
        hot_keys,
        spread_by="entity_id",
    )
    num_months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )
    month_spine = spark.range(num_months, numPartitions=1).select(
        add_months(date_literal(first_month), col("id").cast("int"))
    )
    revenue_aggs = (
        money_or_zero(F.sum(when(is_active_at(col(name)), line_amount()))).alias(name)
        for name in cutoffs
    )
    report = (
        union_by_name([lines, month_spine.toDF("order_month")])
        .groupBy("order_month")
        .agg(*revenue_aggs)
    )
    return report.withColumn(
        "difference", (col("restated") - col("reported")).cast(MONEY_TYPE)
    )


def _month_end(month: Column) -> Column:
    return add_months(month, 1).cast("timestamp_ntz")


def _get_month_end_versions(
    history: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return non-overlapping versions that preserve each entity's effective values at every month end."""

    def ceil_to_month_end(timestamp_col: str) -> Column:
        return _month_end(month_start(date_sub(ceil_to_date(col(timestamp_col)), 1)))

    rounded_history = history.withColumns(
        {
            timestamp_col: ceil_to_month_end(timestamp_col)
            for timestamp_col in ("valid_from", "valid_until")
        }
    )
    intervals = build_timeline(rounded_history, value_columns).dropna(subset="version")
    validity_columns = col("at").alias("valid_from"), col("next_at").alias(
        "valid_until"
    )
    return intervals.select(
        "entity_id", *validity_columns, *(f"version.{name}" for name in value_columns)
    )
