"""Demand forecasting by product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
)

from shopledger.functions.measures import bigint_or_zero
from shopledger.functions.times import date_literal
from shopledger.model import QUANTITY_RANGE
from shopledger.operators.frames import union_by_name
from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.operators.versions import get_first_versions
from shopledger.scratch import materialize
from shopledger.sources.shop import Shop

# Weekly exponential decay factors: the level changes quickly, weekday seasonality slowly.
_LEVEL_DECAY = 0.85
_WEEKDAY_DECAY = 0.96
# A category needs about this many units before its own weekday pattern outweighs the shop-wide prior.
_WEEKDAY_PRIOR_UNITS = 20_000


def forecast_category_demand(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    first_day: str = "2025-10-01",
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual units ordered per category for ``days`` days starting at ``first_day``.

    The forecast is the category's smoothed weekly level times its weekday share, both estimated
    only from data before ``first_day``.
    """
    shop = Shop(spark, source_dir, store_dir)
    categories = shop.product_values("category").dropna()
    items = get_first_versions(shop.items).where(
        col("quantity").between(*QUANTITY_RANGE)
    )
    sales = lookup(
        items,
        categories,
        "product_id",
        "inner",
        estimate_hot_keys(shop.items, "product_id"),
        spread_by="entity_id",
    )
    offset = datediff(col("valid_from").cast("date"), date_literal(first_day))
    forecast_offsets = explode(sequence(lit(0), lit(days - 1)))
    horizon = (
        categories.select("category").distinct().withColumn("offset", forecast_offsets)
    )
    demand = materialize(
        union_by_name(
            [sales.select("category", offset.alias("offset"), "quantity"), horizon]
        )
        .where(col("offset") < days)
        .groupBy("category", "offset")
        .agg(bigint_or_zero(F.sum("quantity")).alias("units"))
        .withColumn("weekday", pmod("offset", lit(7)))
    )
    return (
        demand.withColumn("forecast_units", _weekly_level() * _weekday_share(demand))
        .where(col("offset") >= 0)
        .select(
            "category",
            date_add(date_literal(first_day), "offset").alias("forecast_date"),
            col("units").alias("actual_units"),
            "forecast_units",
        )
    )


def _weeks_back() -> Column:
    """Return the lag in weeks: 0 for the seven days before the forecast starts, null within the horizon."""
    return when(col("offset") < 0, floor((-col("offset") - 1) / 7))


def _decayed_units_sum(decay: float) -> Column:
    return F.sum(coalesce(col("units") * F.pow(lit(decay), _weeks_back()), lit(0.0)))


def _weekly_level() -> Column:
    """Return the exponentially weighted mean of weekly units since the category's first sale.

    Each window partition holds only one row per day.
    """
    window = Window.partitionBy("category")
    weeks = coalesce(F.max(_weeks_back()).over(window), lit(0)) + 1
    return (
        _decayed_units_sum(_LEVEL_DECAY).over(window)
        * (1 - _LEVEL_DECAY)
        / (1 - F.pow(lit(_LEVEL_DECAY), weeks))
    )


def _weekday_share(demand: DataFrame) -> Column:
    """Return the weekday's share of the category's weekly demand, shrunk towards the shop-wide share."""
    units = _decayed_units_sum(_WEEKDAY_DECAY)
    by_weekday = dict(demand.groupBy("weekday").agg(units).collect())
    prior_shares = lit(
        [
            (by_weekday.get(weekday, 0.0) + 1) / (sum(by_weekday.values()) + 7)
            for weekday in range(7)
        ]
    )
    weekday_units, total_units = (
        units.over(Window.partitionBy(*keys))
        for keys in (["category", "weekday"], ["category"])
    )
    return (weekday_units + _WEEKDAY_PRIOR_UNITS * prior_shares[col("weekday")]) / (
        total_units + _WEEKDAY_PRIOR_UNITS
    )
