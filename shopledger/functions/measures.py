"""Sales metrics shared by all reports. Monetary values stay decimal, and sums ignore nulls and default to 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_TYPE = "decimal(38,2)"


def line_amount() -> Column:
    """Return a line item's quantity times its captured unit price."""
    return col("quantity") * col("unit_price")


def money_or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0)).cast(MONEY_TYPE)


def bigint_or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0)).cast("bigint")


def units_and_revenue_aggs() -> list[Column]:
    """Return expressions that aggregate line items into ``units`` and ``revenue``."""
    return [
        bigint_or_zero(F.sum("quantity")).alias("units"),
        money_or_zero(F.sum(line_amount())).alias("revenue"),
    ]


def units_and_revenue_rollup_aggs() -> list[Column]:
    """Return expressions that roll up pre-aggregated ``units`` and ``revenue``."""
    return [
        bigint_or_zero(F.sum("units")).alias("units"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
    ]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    numerator, denominator = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
