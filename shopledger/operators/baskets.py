"""Exact frequent itemset mining over orders, without enumerating the pairs in the largest baskets.

A basket of n products has O(n^2) pairs, so a single outlier order could dominate the job.
Baskets are therefore split by size. Small baskets yield a bounded number of pairs per product. Among
large baskets, each product's ``min_baskets - 1`` largest are excluded from pair generation: a frequent
pair must also occur in another basket, so the excluded ones are only probed for candidates found
elsewhere (prefix filtering). Larger itemsets are mined by pairing products that are frequent with a common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import top_n_per_group
from shopledger.operators.skew import find_hot_keys_from_counts, lookup
from shopledger.scratch import materialize

LARGE_BASKET_THRESHOLD = 64

_BASKET_KEY = ["stem", "order_id"]
_PAIR_KEY = ["stem", "product_id", "partner_id"]


def split_by_size(
    items: DataFrame, basket_key: Sequence[str], large: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return small-basket items, and items of baskets larger than ``large`` with their ``size`` (None if there are none)."""
    large_sizes = (
        items.groupBy(*basket_key)
        .agg(count("*").alias("size"))
        .where(col("size") > large)
    )
    if large_sizes.isEmpty():
        return items, None
    items_with_size = materialize(
        lookup(items, large_sizes, basket_key, spread_by="product_id")
    )
    return items_with_size.where(col("size").isNull()).drop(
        "size"
    ), items_with_size.dropna(subset="size")


def pair_small_baskets(items: DataFrame, basket_key: Sequence[str]) -> DataFrame:
    """Self-join small baskets to pair each product with every other product (``partner_id``) in its basket."""
    partners = items.withColumnRenamed("product_id", "partner_id")
    return items.join(partners, list(basket_key)).where(
        col("product_id") != col("partner_id")
    )


def pair_large_baskets(
    items: DataFrame, partners: DataFrame, basket_key: Sequence[str], tile_size: int
) -> DataFrame:
    """Join two sets of large-basket items, salting the join key by tile to spread each basket across tasks."""
    num_tiles = ceil(col("size") / tile_size)
    tile = pmod(F.hash("product_id"), num_tiles)
    salted_partners = partners.select(
        *basket_key, col("product_id").alias("partner_id"), tile.alias("tile")
    )
    replicated_items = items.select(
        *basket_key,
        "product_id",
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
    )
    return (
        replicated_items.hint("shuffle_merge")
        .join(salted_partners, [*basket_key, "tile"])
        .drop("tile")
    )


def find_frequent_itemsets(
    items: DataFrame,
    min_baskets: int,
    max_size: int,
    large: int = LARGE_BASKET_THRESHOLD,
) -> Iterator[DataFrame]:
    """Yield the itemsets that occur in at least ``min_baskets`` baskets, one DataFrame per size from 2 to ``max_size``.

    An itemset is encoded as ``stem`` (a prefix string of all but its two highest ids, each followed by
    a comma), ``product_id`` and the higher ``partner_id``. ``baskets`` is its support count. Infrequent
    products are pruned before pair generation.
    """
    frequent_products = (
        items.groupBy("product_id").count().where(col("count") >= min_baskets)
    )
    items = materialize(
        lookup(items, frequent_products, "product_id", "left_semi")
    ).withColumn("stem", lit(""))
    for size in range(2, max_size + 1):
        occurrences = _generate_candidate_pairs(items, min_baskets, large)
        counts = (
            occurrences.groupBy(*_PAIR_KEY)
            .agg(count("*").alias("baskets"))
            .where(col("baskets") >= min_baskets)
        )
        if size < max_size:
            counts = materialize(counts)
            frequent = lookup(
                occurrences,
                counts,
                _PAIR_KEY,
                "left_semi",
                find_hot_keys_from_counts(counts, _PAIR_KEY, "baskets"),
            )
            extended = frequent.select(_extend_prefix(), "order_id", "partner_id")
            items = materialize(extended.toDF("stem", "order_id", "product_id"))
        yield counts.withColumn("set_size", lit(size))


def format_itemset() -> Column:
    """Format an itemset as comma-separated product ids in ascending order."""
    return concat(_extend_prefix(), col("partner_id").cast("string"))


def _extend_prefix() -> Column:
    return concat("stem", col("product_id").cast("string"), lit(","))


def _generate_candidate_pairs(
    items: DataFrame, min_baskets: int, large: int
) -> DataFrame:
    """Return one row per basket and candidate pair, covering every occurrence of each potentially frequent pair."""
    is_ascending = col("product_id") < col("partner_id")
    small_baskets, large_baskets = split_by_size(items, _BASKET_KEY, large)
    pairs = pair_small_baskets(small_baskets, _BASKET_KEY).where(is_ascending)
    if large_baskets is None:
        return pairs

    largest_first = [desc("size"), col("order_id")]
    deferred = top_n_per_group(
        large_baskets, ["stem", "product_id"], largest_first, min_baskets - 1
    )
    deferred = materialize(deferred.select(*_BASKET_KEY, "product_id"))
    remaining = large_baskets.join(deferred, [*_BASKET_KEY, "product_id"], "left_anti")
    pairs = materialize(
        union_by_name(
            [
                pairs,
                pair_large_baskets(remaining, remaining, _BASKET_KEY, large).where(
                    is_ascending
                ),
            ]
        )
    )

    candidates = (
        pairs.select(*_PAIR_KEY)
        .distinct()
        .withColumn("member", explode(array("product_id", "partner_id")))
    )
    probes = lookup(
        candidates,
        deferred.withColumnRenamed("product_id", "member"),
        ["stem", "member"],
        "inner",
    )
    other_product = when(
        col("member") == col("product_id"), col("partner_id")
    ).otherwise(col("product_id"))
    memberships = large_baskets.select(*_BASKET_KEY, col("product_id").alias("member"))
    deferred_pairs = probes.withColumn("member", other_product).join(
        memberships, [*_BASKET_KEY, "member"], "left_semi"
    )
    return union_by_name([pairs, deferred_pairs.drop("member").distinct()])
