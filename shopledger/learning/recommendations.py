"""Product recommendations based on purchase history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from shopledger.functions.measures import safe_divide
from shopledger.functions.times import timestamp_literal
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import (
    OrderedGroups,
    group_sum,
    with_row_numbers,
    running_count,
    top_n_per_group,
)
from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.operators.versions import get_first_versions
from shopledger.scratch import materialize
from shopledger.sources.shop import Shop

# Weight of the global popularity prior, as an equivalent number of the user's own purchases.
_PRIOR_PURCHASES = 4.0


def recommend_products(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: str = "2025-10-01 00:00:00",
    top_n: int = 10,
) -> DataFrame:
    """Recommend ``top_n`` unpurchased products to each buyer, based on purchases before ``cutoff``.

    A user is modelled as a mixture of categories: ``score`` is the user's affinity for a product's
    category times the product's share of that category's buyers. In any ranking, the best unpurchased
    products fall within ``top_n`` plus the number the user bought from it, so the exact top N
    can be found without scoring every user-product pair.
    """
    shop = Shop(spark, source_dir, store_dir)
    # Wrap the category in a struct to make it a null-safe join key.
    catalogue = shop.product_values("category").select(
        "product_id", struct("category").alias("shelf")
    )
    purchases = materialize(_get_past_purchases(shop, catalogue, cutoff))
    ranking = _rank_by_popularity(catalogue, purchases)

    global_candidates = _get_top_candidates(
        purchases, [], ranking.withColumnRenamed("overall_place", "depth"), top_n
    )
    category_candidates = _get_top_candidates(
        purchases, ["shelf"], ranking.withColumnRenamed("shelf_place", "depth"), top_n
    )
    signals = union_by_name(
        [
            global_candidates.select("user_id", "product_id", "overall_share"),
            category_candidates.select(
                "user_id",
                "product_id",
                "overall_share",
                (col("purchases") * col("shelf_share")).alias("own_taste"),
            ),
            purchases.select("user_id", "product_id", lit(True).alias("owned")),
        ]
    )
    score = _PRIOR_PURCHASES * F.max("overall_share") + coalesce(
        F.max("own_taste"), lit(0.0)
    )
    scored = signals.groupBy("user_id", "product_id").agg(
        score.alias("score"), count("owned").alias("owned")
    )
    top_products = top_n_per_group(
        scored.where(col("owned") == 0),
        ["user_id"],
        [desc("score"), col("product_id")],
        top_n,
    )
    return top_products.select("user_id", "place", "product_id", "score")


def _get_past_purchases(shop: Shop, catalogue: DataFrame, cutoff: str) -> DataFrame:
    """Return distinct (user, product, category) purchases before ``cutoff``, using each order item's first version."""
    items = get_first_versions(shop.items).where(
        col("valid_from") < timestamp_literal(cutoff)
    )
    orders = get_first_versions(shop.orders).select(
        col("entity_id").alias("order_id"), "user_id"
    )
    for table, key in ((catalogue, "product_id"), (orders, "order_id")):
        items = lookup(
            items,
            table,
            key,
            "inner",
            estimate_hot_keys(shop.items, key),
            spread_by="entity_id",
        )
    return items.select("user_id", "product_id", "shelf").distinct()


def _rank_by_popularity(catalogue: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each product's rank and share by buyer count, within its category and overall."""
    buyer_count = col("count")
    products = catalogue.join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    ).fillna({"count": 0})
    order_by = ["shortfall", "product_id"]
    by_category = OrderedGroups.of(
        products.withColumn("shortfall", -buyer_count),
        ["shelf"],
        order_by,
        estimate_hot_keys(catalogue, "shelf"),
    )
    ranked = by_category.scan(
        shelf_place=running_count(), shelf_buyers=group_sum(buyer_count)
    ).rows()
    shares = {
        "shelf_share": safe_divide(buyer_count, "shelf_buyers"),
        "overall_share": safe_divide(buyer_count, lit(purchases.count())),
    }
    return with_row_numbers(ranked.withColumns(shares), order_by, "overall_place")


def _get_top_candidates(
    purchases: DataFrame, group_cols: Sequence[str], ranking: DataFrame, top_n: int
) -> DataFrame:
    """Return the top-ranked products per user and ``group_cols``: ``top_n`` plus one per purchase in that group."""
    numbered = OrderedGroups.of(
        purchases, ["user_id", *group_cols], ["product_id"]
    ).scan(number=running_count(), purchases=group_sum(lit(1)))
    max_rank = col("number") + top_n
    ranks = explode(sequence(when(col("number") == 1, 1).otherwise(max_rank), max_rank))
    candidate_ranks = numbered.rows().select(
        "user_id", *group_cols, "purchases", ranks.alias("depth")
    )
    # Every user joins to the top ranks, which makes them hot keys.
    return lookup(
        candidate_ranks, ranking, [*group_cols, "depth"], "inner", spread_by="user_id"
    )
