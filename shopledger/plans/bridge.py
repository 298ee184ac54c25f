"""Year-over-year revenue bridge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, when

from shopledger.functions.measures import MONEY_TYPE, line_amount, money_or_zero
from shopledger.sources.shop import Shop


def revenue_bridge(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    year: int = 2025,
) -> DataFrame:
    """Break down the year-over-year revenue change per category and month into volume, price and assortment effects.

    For a product sold in both periods, valuing this year's units at last year's average price splits the change into
    ``volume_effect`` and ``price_effect``. Revenue from products sold in only one period is ``gained`` or ``lost``.
    """
    shop = Shop(spark, source_dir, store_dir)
    order_year = F.year("order_date")
    month = make_date(lit(year), F.month("order_date"), lit(1))
    priced_lines = shop.sales().lines().dropna(subset=["product_id", "unit_price"])
    lines = priced_lines.where((col("quantity") > 0) & order_year.isin(year - 1, year))
    aggregates = [
        F.sum(when(order_year == period_year, value)).alias(f"{prefix}{name}")
        for prefix, period_year in (("old_", year - 1), ("", year))
        for name, value in (("units", col("quantity")), ("revenue", line_amount()))
    ]
    product_totals = lines.groupBy(month.alias("order_month"), "product_id").agg(
        *aggregates
    )
    prior_revenue = col("old_revenue")
    current_revenue = col("revenue")
    revenue_at_prior_price = _prorate_amount(
        prior_revenue, col("units"), col("old_units")
    )
    measures = {
        "old_revenue": prior_revenue,
        "revenue": current_revenue,
        "volume_effect": revenue_at_prior_price - prior_revenue,
        "price_effect": current_revenue - revenue_at_prior_price,
        "gained": when(prior_revenue.isNull(), current_revenue),
        "lost": when(current_revenue.isNull(), prior_revenue),
    }
    by_category = product_totals.join(
        shop.product_values("category"), "product_id", "left"
    ).groupBy("order_month", "category")
    return by_category.agg(
        *(
            money_or_zero(F.sum(measure)).alias(name)
            for name, measure in measures.items()
        )
    )


def _prorate_amount(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Multiply an amount by a positive fraction using integer arithmetic, rounding to cents (half away from zero)."""
    dividend = (F.abs(amount) * 200).cast("decimal(38,0)") * numerator + denominator
    cents = (dividend - dividend % (2 * denominator)) / (2 * denominator)
    return (when(amount < 0, -cents).otherwise(cents) / 100).cast(MONEY_TYPE)
