"""Sales performance: the star schema and the reports by month, day, category and buyer profile.

Measures are computed over order lines (the current items of current orders) at the unit prices recorded on the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    grouping,
    grouping_id,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    when,
    year,
)

from shopledger.functions.measures import (
    MONEY_TYPE,
    line_amount,
    money_or_zero,
    safe_divide,
    units_and_revenue_rollup_aggs,
    units_and_revenue_aggs,
)
from shopledger.functions.times import date_literal, month_index, month_start
from shopledger.model import FIRST_DAY, LAST_DAY
from shopledger.operators.sales import Sales
from shopledger.operators.temporal import asof_join
from shopledger.operators.versions import get_closed_rows, is_open, get_last_versions
from shopledger.scratch import materialize
from shopledger.sources.shop import Shop

_DAYS_IN_52_WEEKS = 364
_ROLLUP_COLUMNS = ("category", "shipping_city", "status")


def current_star(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the star schema (``fact_sales``, ``dim_users`` and ``dim_products``) and return the fact table.

    The fact table has one row per order line. Lines with an unknown user or product are kept with null attributes.
    """
    shop = Shop(spark, source_dir, store_dir)
    shop.rebuild(STAR_SCHEMA_BUILDERS, shop.sales())
    return shop.store.read("fact_sales")


def sales_monthly(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report orders, buyers, units and revenue per month, with month-over-month revenue growth."""
    shop = Shop(spark, source_dir, store_dir)
    return shop.store.replace("sales_monthly", monthly_report(shop, shop.sales()))


def sales_rollup(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report sales by category, shipping city and status, with subtotals (levels 1 and 2) and a grand total (3)."""
    shop = Shop(spark, source_dir, store_dir)
    return shop.store.replace("sales_rollup", rollup_report(shop, shop.sales()))


def daily_sales_trend(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Report daily revenue per category, with a rolling 7-day sum, a year-to-date total and a 52-week lag."""
    shop = Shop(spark, source_dir, store_dir)
    lookback_start = date_sub(date_literal(first_day), 366)
    categories = shop.product_values("category").dropna()
    sales = shop.sales()
    lines = sales.lines().where(
        col("order_date").between(lookback_start, date_literal(last_day))
    )
    category_sales = sales.with_product(lines, categories, "inner").select(
        "category", col("order_date").alias("sales_date"), line_amount().alias("amount")
    )
    dates = explode(sequence(lookback_start, date_literal(last_day)))
    date_spine = (
        categories.select("category").distinct().withColumn("sales_date", dates)
    )
    daily_revenue = (
        category_sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("category", "sales_date")
        .agg(money_or_zero(F.sum("amount")).alias("revenue"))
    )
    category_window = Window.partitionBy("category").orderBy("sales_date")
    ytd_window = Window.partitionBy("category", year("sales_date")).orderBy(
        "sales_date"
    )
    trend = daily_revenue.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(category_window.rowsBetween(-6, 0)),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
            "revenue_year_ago": lag("revenue", _DAYS_IN_52_WEEKS).over(category_window),
        }
    )
    return trend.where(col("sales_date") >= date_literal(first_day))


def sales_by_buyer_profile(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report sales by the buyer's city, gender and ten-year age band as of the time the order was placed."""
    shop = Shop(spark, source_dir, store_dir)
    placed_orders = shop.orders.groupBy(col("entity_id").alias("order_id")).agg(
        min_by("valid_from", "id").alias("placed_at"),
        max_by("user_id", when(is_open(), col("id"))).alias("user_id"),
        bool_or(is_open()).alias("live"),
    )
    sales = shop.sales()
    orders = placed_orders.where("live").join(sales.item_totals(), "order_id")
    hot_keys = sales.hot("user_id")
    if hot_keys:
        orders = materialize(orders)
    enriched_orders = asof_join(
        orders, shop.users, "user_id", "placed_at", ["city", "gender", "age"], hot_keys
    )
    age_band = col("version.age") - pmod("version.age", lit(10))
    return enriched_orders.groupBy(
        "version.city", "version.gender", age_band.alias("age_band")
    ).agg(count("*").alias("order_count"), *units_and_revenue_rollup_aggs())


def dropped_revenue(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report monthly revenue lost to soft deletes, split into order-level and item-level deletes."""
    shop = Shop(spark, source_dir, store_dir)
    item_drops = (
        get_closed_rows(get_last_versions(shop.items))
        .groupBy("order_id", "valid_until")
        .agg(count("*").alias("item_count"), *units_and_revenue_aggs())
    )
    order_drops = get_closed_rows(get_last_versions(shop.orders)).select(
        col("entity_id").alias("order_id"),
        "valid_until",
        lit("order_drop").alias("cause"),
    )
    drops = item_drops.join(order_drops, ["order_id", "valid_until"], "left").fillna(
        {"cause": "item_drop"}
    )
    return drops.groupBy(
        month_start(col("valid_until")).alias("drop_month"), "cause"
    ).agg(
        F.sum("item_count").alias("item_count"),
        count_distinct("order_id").alias("order_count"),
        *units_and_revenue_rollup_aggs(),
    )


def user_dimension(shop: Shop, sales: Sales) -> DataFrame:
    return sales.users


def product_dimension(shop: Shop, sales: Sales) -> DataFrame:
    return shop.products.withColumnRenamed("id", "product_id")


def get_product_attributes(shop: Shop) -> DataFrame:
    """Return the catalogue columns included in the fact table."""
    return shop.product_values("title", "category")


def sales_facts(shop: Shop, sales: Sales) -> DataFrame:
    return sales.described_lines(get_product_attributes(shop)).select(
        *("item_id", "order_id", "user_id", "product_id"),
        *("order_date", "status", "payment_method", "shipping_city"),
        *(col("city").alias("user_city"), "gender", "age"),
        *("title", "category"),
        *("quantity", "unit_price", line_amount().cast(MONEY_TYPE).alias("amount")),
    )


STAR_SCHEMA_BUILDERS = {
    "fact_sales": sales_facts,
    "dim_users": user_dimension,
    "dim_products": product_dimension,
}


def monthly_report(shop: Shop, sales: Sales) -> DataFrame:
    month = col("order_month")
    monthly_sales = (
        sales.order_totals()
        .groupBy(month_start(col("order_date")).alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("buyers"),
            *units_and_revenue_rollup_aggs(),
        )
    )
    # The window partition stays small: one row per calendar month.
    prev_month_window = (
        Window.partitionBy(month.isNull())
        .orderBy(month_index(month))
        .rangeBetween(-1, -1)
    )
    growth = when(
        month.isNotNull(),
        safe_divide("revenue", F.max("revenue").over(prev_month_window)) - 1,
    )
    return monthly_sales.withColumns(
        {"mean_order_value": safe_divide("revenue", "order_count"), "growth": growth}
    )


def rollup_report(shop: Shop, sales: Sales) -> DataFrame:
    # An order has one city and one status, so flagging its first item overall and per category makes
    # distinct order counts additive at every level. The rollup then only needs the finest-grain aggregates.
    lines = sales.marked_lines(shop.product_values("category"))
    base_aggregates = lines.groupBy(*_ROLLUP_COLUMNS).agg(
        count_if("first_in_order").alias("orders"),
        count_if("first_of_category").alias("orders_in_category"),
        *units_and_revenue_aggs(),
    )
    order_count = when(grouping("category") == 1, F.sum("orders")).otherwise(
        F.sum("orders_in_category")
    )
    rollup_df = base_aggregates.rollup(*_ROLLUP_COLUMNS).agg(
        bit_count(grouping_id()).alias("subtotal_level"),
        order_count.alias("order_count"),
        *units_and_revenue_rollup_aggs(),
    )
    return rollup_df.select(
        "subtotal_level", *_ROLLUP_COLUMNS, "order_count", "units", "revenue"
    )
