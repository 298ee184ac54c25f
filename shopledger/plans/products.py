"""Product performance, pricing and market basket analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from shopledger.functions.measures import (
    line_amount,
    money_or_zero,
    safe_divide,
    units_and_revenue_rollup_aggs,
    units_and_revenue_aggs,
    bigint_or_zero,
)
from shopledger.functions.times import month_start
from shopledger.operators.baskets import find_frequent_itemsets, format_itemset
from shopledger.operators.centrality import page_rank
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import (
    OrderedGroups,
    group_sum,
    running_count,
    running_sum,
    top_n_per_group,
)
from shopledger.operators.sales import Sales
from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.session import run_concurrently
from shopledger.sources.shop import Shop

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
_ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def product_performance(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report units, revenue, orders and buyers for every catalogue product, ranked by revenue within its category."""
    shop = Shop(spark, source_dir, store_dir)
    return shop.store.replace(
        "product_performance", performance_report(shop, shop.sales())
    )


def top_products(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    places: int = 5,
) -> DataFrame:
    """List the products with the highest revenue in each category and month."""
    shop = Shop(spark, source_dir, store_dir)
    lines = shop.sales().lines().dropna(subset="order_date")
    month = month_start(col("order_date")).alias("order_month")
    monthly_sales = lines.groupBy(month, "product_id").agg(*units_and_revenue_aggs())
    enriched_sales = monthly_sales.join(
        shop.product_values("category", "title"), "product_id"
    )
    top_ranked = top_n_per_group(
        enriched_sales,
        ["order_month", "category"],
        [desc("revenue"), col("product_id")],
        places,
    )
    return top_ranked.select(
        "order_month", "category", "place", "product_id", "title", "units", "revenue"
    )


def product_abc(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    lines = (
        Shop(spark, source_dir, store_dir).sales().lines().dropna(subset="product_id")
    )
    revenue = col("revenue")
    product_revenue = (
        lines.groupBy("product_id")
        .agg(money_or_zero(F.sum(line_amount())).alias("revenue"))
        .where(revenue > 0)
    )
    ranked = OrderedGroups.in_slices(
        product_revenue.withColumn("shortfall", -revenue),
        [],
        ["shortfall", "product_id"],
    ).scan(
        place=running_count(), so_far=running_sum("revenue"), total=group_sum("revenue")
    )
    preceding_revenue = col("so_far") - revenue
    class_exprs = (
        when(preceding_revenue * 100 < col("total") * threshold, label)
        for label, threshold in _ABC_CLASS_THRESHOLDS.items()
    )
    return ranked.rows().select(
        "product_id",
        "revenue",
        "place",
        safe_divide("so_far", "total").alias("cumulative_share"),
        coalesce(*class_exprs).alias("abc_class"),
    )


def price_drift(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the unit prices recorded on current items with each product's current list price."""
    shop = Shop(spark, source_dir, store_dir)
    sales = shop.sales()
    sales_by_price = (
        sales.items.dropna(subset="unit_price")
        .groupBy("product_id", "unit_price")
        .agg(count("*").alias("items"), F.sum("quantity").alias("units"))
    )
    list_prices = (
        shop.product_values("price").dropna().withColumnRenamed("price", "list_price")
    )
    markup = col("unit_price") - col("list_price")

    def count_items_where(condition: Column) -> Column:
        return bigint_or_zero(F.sum(when(condition, col("items"))))

    return (
        lookup(
            sales_by_price,
            list_prices,
            "product_id",
            "inner",
            sales.hot("product_id"),
            spread_by="unit_price",
        )
        .groupBy("product_id", "list_price")
        .agg(
            F.sum("items").alias("item_count"),
            count("*").alias("distinct_prices"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            count_items_where(markup < 0).alias("below_list"),
            count_items_where(markup > 0).alias("above_list"),
            money_or_zero(F.sum(col("units") * markup)).alias("revenue_gap"),
        )
    )


def basket_pairs(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    min_baskets: int = 3,
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` orders, with their confidence and lift."""
    basket_items = Shop(spark, source_dir, store_dir).sales().basket_members()
    pairs, total_baskets, hot_keys = run_concurrently(
        spark,
        [
            lambda: next(find_frequent_itemsets(basket_items, min_baskets, max_size=2)),
            lambda: basket_items.select("order_id").distinct().count(),
            lambda: estimate_hot_keys(basket_items, "product_id"),
        ],
    )
    support_counts = basket_items.groupBy("product_id").count()
    pairs = pairs.withColumnsRenamed(
        {"product_id": "product_a", "partner_id": "product_b", "baskets": "together"}
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            support_counts.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
            "inner",
            hot_keys,
        )
    return pairs.select(
        *("product_a", "product_b", "together", "baskets_a", "baskets_b"),
        safe_divide("together", "baskets_a").alias("confidence_ab"),
        safe_divide("together", "baskets_b").alias("confidence_ba"),
        (
            safe_divide("together", "baskets_a")
            * safe_divide(lit(total_baskets), "baskets_b")
        ).alias("lift"),
    )


def frequent_baskets(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find candidate bundles: itemsets of up to ``max_size`` products that occur in at least ``min_baskets`` orders."""
    basket_items = Shop(spark, source_dir, store_dir).sales().basket_members()
    itemsets = union_by_name(
        find_frequent_itemsets(basket_items, min_baskets, max_size)
    )
    return itemsets.select(format_itemset().alias("product_set"), "set_size", "baskets")


def product_centrality(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run PageRank on the co-purchase graph to identify the most central products."""
    return page_rank(Shop(spark, source_dir, store_dir).sales().basket_members())


def performance_report(shop: Shop, sales: Sales) -> DataFrame:
    # Pre-aggregating by order and then by buyer gives both distinct counts without expanding the line rows.
    buyer_totals = sales.purchases()
    product_sales = buyer_totals.groupBy("product_id").agg(
        *units_and_revenue_rollup_aggs(),
        F.sum("orders").alias("order_count"),
        count("*").alias("buyers"),
    )
    products = (
        shop.product_values("category", "rating")
        .join(product_sales, "product_id", "left")
        .select(
            "product_id",
            "category",
            col("rating.rate").alias("rating_rate"),
            bigint_or_zero("units").alias("units"),
            money_or_zero("revenue").alias("revenue"),
            bigint_or_zero("order_count").alias("order_count"),
            bigint_or_zero("buyers").alias("buyers"),
            (-money_or_zero("revenue")).alias("shortfall"),
        )
    )
    hot_keys = estimate_hot_keys(shop.products, "category")
    category_groups = OrderedGroups.of(
        products, ["category"], ["shortfall", "product_id"], hot_keys, costly=True
    )
    return category_groups.scan(category_rank=running_count()).rows().drop("shortfall")
