"""PageRank on the product co-purchase graph.

Only small baskets are expanded into edges. A large basket acts as a hyperedge: its contribution to a
product is the basket total minus that product's own value. The graph is undirected, so the
PageRank equations are symmetric in ``score / weight`` and are solved with the conjugate gradient
method, which needs far fewer passes over the edges than power iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from shopledger.operators.baskets import (
    LARGE_BASKET_THRESHOLD,
    pair_small_baskets,
    split_by_size,
    pair_large_baskets,
)
from shopledger.operators.frames import union_by_name
from shopledger.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    estimate_hot_keys,
    lookup,
    replicate_per_salt,
    add_salt,
)
from shopledger.scratch import IterationCheckpointer, materialize
from shopledger.session import get_shuffle_partitions

_MAX_PASSES = 200


def _edge_partition_columns(hot_products: HotKeys) -> list[str]:
    """Return the edge partition columns, omitting a constant salt, which Spark would fold away and lose the partitioning."""
    return ["partner_id", SALT_COLUMN] if hot_products else ["partner_id"]


@dataclass(frozen=True)
class _CoPurchaseGraph:
    """Bidirectional ``edges`` weighted by small-basket count, plus the items of large baskets.

    Edges are cached partitioned by partner, with hot products salted, so each iteration shuffles only node values.
    """

    edges: DataFrame
    hot_products: HotKeys
    in_large: DataFrame | None
    hot_baskets: HotKeys

    def nodes(self, tile_size: int) -> DataFrame:
        """Return each connected product with its total edge ``weight`` and degree (``neighbours``)."""
        parts = [self.edges.select("product_id", "weight", lit(1).alias("neighbours"))]
        if self.in_large is not None:
            parts.append(
                self.in_large.select("product_id", (col("size") - 1).alias("weight"))
            )
            parts.append(self._further_neighbours(tile_size))
        return (
            union_by_name(parts)
            .groupBy("product_id")
            .agg(*(F.sum(name).alias(name) for name in ("weight", "neighbours")))
        )

    def inflows(self, node_values: DataFrame) -> DataFrame:
        """Return ``inflow`` contributions that add up, per product, to the weighted sum of its neighbours' ``value``."""
        partner_values = replicate_per_salt(
            node_values.toDF("partner_id", "value"), ["partner_id"], self.hot_products
        )
        edge_inflows = self.edges.join(
            partner_values, _edge_partition_columns(self.hot_products)
        )
        edge_inflows = edge_inflows.select(
            "product_id", (col("weight") * col("value")).alias("inflow")
        )
        if self.in_large is None:
            return edge_inflows
        items = self.in_large.join(node_values, "product_id")
        basket_totals = items.groupBy("order_id").agg(F.sum("value").alias("total"))
        with_totals = lookup(
            items,
            basket_totals,
            "order_id",
            "inner",
            self.hot_baskets,
            spread_by="product_id",
        )
        return union_by_name(
            [
                edge_inflows,
                with_totals.select(
                    "product_id", (col("total") - col("value")).alias("inflow")
                ),
            ]
        )

    def _further_neighbours(self, tile_size: int) -> DataFrame:
        """Return partial ``neighbours`` counts that add up, per product, to the neighbours found only in large baskets.

        Products in the same set of large baskets co-occur with the same products there, so pairs are generated
        for one representative per group. Identical basket sets are detected with a 128-bit fingerprint.
        """
        hashes = [
            bit_xor(xxhash64("order_id", lit(half))).alias(half)
            for half in ("high", "low")
        ]
        fingerprints = materialize(
            self.in_large.groupBy("product_id").agg(struct(*hashes).alias("kind"))
        )
        representatives = fingerprints.groupBy("kind").agg(
            F.min("product_id").alias("scout")
        )
        product_groups = materialize(
            lookup(fingerprints, representatives, "kind").drop("kind")
        )
        representative_items = self.in_large.join(
            product_groups.where("product_id = scout"), "product_id", "left_semi"
        )
        pairs = pair_large_baskets(
            representative_items, self.in_large, ["order_id"], tile_size
        )
        distinct_pairs = materialize(
            pairs.select(col("product_id").alias("scout"), "partner_id").distinct()
        )
        degrees = lookup(
            product_groups,
            distinct_pairs.groupBy("scout").agg((F.count("*") - 1).alias("neighbours")),
            "scout",
        )
        edges = lookup(
            self.edges.drop(SALT_COLUMN),
            product_groups,
            "product_id",
            "inner",
            self.hot_products,
            "partner_id",
        )
        double_counted = edges.join(
            distinct_pairs, ["scout", "partner_id"], "left_semi"
        )
        return union_by_name(
            [
                degrees.drop("scout"),
                double_counted.select("product_id", lit(-1).alias("neighbours")),
            ]
        )


def page_rank(
    items: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    large: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Compute the degree (``neighbours``) and PageRank ``score`` of each product that shares a basket with another.

    ``items`` holds distinct (``order_id``, ``product_id``) pairs. Iteration stops once the relative
    error of every score is guaranteed to be within ``tolerance``.
    """
    small_baskets, large_baskets = split_by_size(items, ["order_id"], large)
    pairs = pair_small_baskets(small_baskets, ["order_id"]).groupBy(
        "product_id", "partner_id"
    )
    edges = materialize(pairs.agg(F.count("*").alias("weight")))
    hot_products = estimate_hot_keys(edges, "partner_id")
    salted = add_salt(edges, ["partner_id"], hot_products, "product_id")
    partition_key = _edge_partition_columns(hot_products)
    cached = (
        salted.repartition(get_shuffle_partitions(items.sparkSession), *partition_key)
        .sortWithinPartitions(*partition_key)
        .persist()
    )
    try:
        graph = _CoPurchaseGraph(
            cached,
            hot_products,
            large_baskets,
            (
                {}
                if large_baskets is None
                else estimate_hot_keys(large_baskets, "order_id")
            ),
        )
        nodes = materialize(graph.nodes(large))
        count, total_weight = nodes.agg(F.count("*"), F.sum("weight")).first()
        if not count:
            return nodes.select("product_id", "neighbours", lit(0.0).alias("score"))
        solution = _solve(graph, nodes, count, total_weight, damping, tolerance)
        return solution.select(
            "product_id", "neighbours", (col("x") * col("weight")).alias("score")
        )
    finally:
        cached.unpersist()


def _solve(
    graph: _CoPurchaseGraph,
    nodes: DataFrame,
    count: int,
    total_weight: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve ``weight * x - damping * inflow(x) = (1 - damping) / count``.

    Uses the Chronopoulos-Gear conjugate gradient variant, which needs one pass over the edges and one
    global aggregation per iteration. The initial scores sum to 1, and every iteration preserves that invariant.
    """
    x = col("x")
    weight = col("weight")
    residual = col("residual")
    scaled_residual = residual / weight
    matvec = residual - damping * col("inflow")
    state = nodes.withColumns(
        {
            "x": lit(1 / total_weight),
            "residual": (1 - damping) * (1 / count - weight / total_weight),
            "direction": lit(0.0),
            "direction_image": lit(0.0),
        }
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in state.columns if name != "product_id"
    ]
    # Either term bounds the relative error of every score, because inflow(x) / weight is a weighted average of x.
    error = least(
        F.max(F.abs(residual)) * count,
        try_divide(F.max(F.abs(scaled_residual)), greatest(F.min(x), lit(0))),
    )
    prev_norm = prev_alpha = None
    checkpointer = IterationCheckpointer(nodes.sparkSession)
    for _ in range(_MAX_PASSES):
        inflows = graph.inflows(
            state.select("product_id", scaled_residual.alias("value"))
        )
        grouped = union_by_name([state, inflows]).groupBy("product_id")
        state = checkpointer.materialize(
            grouped.agg(*passthrough_aggs, F.sum("inflow").alias("inflow"))
        )
        norm, curvature, error_bound = state.agg(
            F.sum(residual * scaled_residual), F.sum(matvec * scaled_residual), error
        ).first()
        if error_bound <= tolerance * (1 - damping):
            return state
        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (
            curvature - beta * norm / prev_alpha if prev_norm else curvature
        )
        state = (
            state.withColumn("direction", scaled_residual + beta * col("direction"))
            .withColumn("direction_image", matvec + beta * col("direction_image"))
            .withColumns(
                {
                    "x": x + alpha * col("direction"),
                    "residual": residual - alpha * col("direction_image"),
                }
            )
            .drop("inflow")
        )
        prev_norm, prev_alpha = norm, alpha
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_PASSES} passes"
    )
