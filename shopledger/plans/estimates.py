"""Approximate aggregations using sketches, whose size does not grow with the data."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    ntile,
    pmod,
    xxhash64,
)

from shopledger.functions.times import month_start, format_month
from shopledger.operators.ordered import OrderedGroups
from shopledger.operators.quantiles import value_at, with_positions
from shopledger.operators.versions import get_open_rows
from shopledger.session import get_shuffle_partitions
from shopledger.sources.shop import Shop

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 500
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_buyers(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each category's distinct buyers per month, per year and overall.

    One HyperLogLog sketch per category and month is stored in the ``buyer_sketches`` table. Longer
    periods are unions of the stored sketches and need no further pass over the sales.
    """
    shop = Shop(spark, source_dir, store_dir)
    sales = shop.sales()
    lines = sales.lines().dropna(subset="order_date")
    monthly_sketches = (
        sales.with_product(lines, shop.product_values("category").dropna(), "inner")
        .groupBy("category", month_start(col("order_date")).alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("buyers"),
        )
    )
    stored = shop.store.replace("buyer_sketches", monthly_sketches)
    periods = array(
        format_month(col("order_month")), date_format("order_month", "yyyy"), lit("all")
    )
    return (
        stored.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month and payment method.

    Each estimate is an actual order value, to the cent. Each group is salted into as many buckets as there are
    shuffle partitions, each bucket is summarized by a fixed-size equi-depth histogram, and the histograms are merged.
    """
    orders = (
        Shop(spark, source_dir, store_dir)
        .sales()
        .order_totals()
        .dropna(subset="order_date")
    )
    salt = pmod(xxhash64("order_id"), lit(get_shuffle_partitions(spark)))
    salted = orders.withColumns(
        {"order_month": month_start(col("order_date")), "part": salt}
    )
    group_keys = ["order_month", "payment_method"]
    bin_no = ntile(_QUANTILE_ACCURACY).over(
        Window.partitionBy(*group_keys, "part").orderBy("revenue")
    )
    bins = salted.withColumn("step", bin_no).groupBy(*group_keys, "part", "step")
    sketches = bins.agg(F.max("revenue").alias("revenue"), count("*").alias("count"))
    ranked = with_positions(
        OrderedGroups.of(sketches, group_keys, ["revenue", "part", "step"], hot={}),
        "count",
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum("count").alias("order_count"),
        *(
            value_at("revenue", floor(col("positions") * quantile)).alias(name)
            for name, quantile in _QUANTILES.items()
        ),
    )


def approx_best_sellers(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    min_share: float = 0.0005,
) -> DataFrame:
    """Find the products that account for at least ``min_share`` of the open item rows, without counting all products.

    A frequent-items sketch returns at most ``1 / min_share`` candidates, with no false negatives.
    A second scan counts only those candidates, which avoids a catalogue-sized shuffle.
    """
    products = (
        get_open_rows(Shop(spark, source_dir, store_dir).items)
        .select("product_id")
        .dropna()
    )
    total_rows = products.count()
    sketch = products.freqItems(["product_id"], min_share)
    candidates = sketch.select(explode("product_id_freqItems").alias("product_id"))
    counts = (
        products.join(broadcast(candidates), "product_id", "left_semi")
        .groupBy("product_id")
        .count()
    )
    return counts.where(
        col("count") >= math.ceil(Fraction(str(min_share)) * total_rows)
    ).select(
        "product_id",
        col("count").alias("estimated_rows"),
        lit(total_rows).cast("bigint").alias("total_rows"),
    )
