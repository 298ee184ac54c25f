"""Tests comparing market basket and graph algorithms with brute-force reference results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shopledger.operators import centrality
from shopledger.operators.baskets import find_frequent_itemsets, format_itemset
from shopledger.operators.centrality import page_rank
from shopledger.operators.components import CHUNK_EDGES, find_connected_components
from shopledger.operators.frames import union_by_name
from shopledger.plans.products import product_centrality
from shopledger.scratch import materialize
from tests.comparing import assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def members():
    """Return (order, product) pairs for baskets of varied size, with overlapping large baskets and an isolated pair."""
    rng = random.Random(5)
    sizes = [*(rng.choice([1, 2, 2, 3, 4]) for _ in range(150)), 7, 7, 9, 12, 14, 22]
    sampled = [
        (order, product)
        for order, size in enumerate(sizes)
        for product in rng.sample(range(-2, 22), size)
    ]
    return [*sampled, (900, 70), (900, 71), (901, 72)]


def build_baskets(order_products):
    orders = {order for order, _ in order_products}
    return [
        sorted(product for item_order, product in order_products if item_order == order)
        for order in orders
    ]


def assert_exact_page_rank(actual_df, order_products):
    edges = Counter(
        pair
        for basket in build_baskets(order_products)
        for pair in combinations(basket, 2)
    )
    node_index = {
        product: index
        for index, product in enumerate({product for pair in edges for product in pair})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for (a, b), weight in edges.items():
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(node_index), 0.15 / len(node_index))
    )
    expected = {
        p: (np.count_nonzero(weights[i]), pytest.approx(scores[i], rel=1e-3))
        for p, i in node_index.items()
    }
    actual = {
        row.product_id: (row.neighbours, row.score) for row in actual_df.collect()
    }
    assert actual == expected
    assert sum(score for _, score in actual.values()) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("large", [5, 100])
def test_frequent_itemsets_match_brute_force(large, spark, members, with_other_cases):
    def check(large):
        counts = Counter(
            ids
            for basket in build_baskets(members)
            for size in (2, 3, 4)
            for ids in combinations(basket, size)
        )
        expected = [
            (",".join(map(str, ids)), len(ids), count)
            for ids, count in counts.items()
            if count >= 3
        ]
        order_products_df = materialize(
            spark.createDataFrame(members, ["order_id", "product_id"])
        )
        itemsets_df = union_by_name(
            find_frequent_itemsets(
                order_products_df, min_baskets=3, max_size=4, large=large
            )
        )
        assert_same_rows(
            itemsets_df.select(format_itemset(), "set_size", "baskets").collect(),
            expected,
        )

    with_other_cases(check)


def test_page_rank_with_large_baskets(spark, members):
    order_products_df = materialize(
        spark.createDataFrame(members, ["order_id", "product_id"])
    )
    assert_exact_page_rank(page_rank(order_products_df, large=5), members)


@pytest.mark.parametrize("has_best_seller", [False, True])
def test_page_rank_iteration_does_not_shuffle_edges(
    has_best_seller, hot_spark, monkeypatch, capsys
):
    def explain_iteration(graph, nodes, *_):
        graph.inflows(nodes.select("product_id", "weight")).explain()
        return nodes.withColumn("x", nodes.weight)

    monkeypatch.setattr(centrality, "_solve", explain_iteration)
    pair_expr = (
        f"explode(array(id, {-1 if has_best_seller else 'id + 1'})) AS product_id"
    )
    page_rank(materialize(hot_spark.range(40).selectExpr("id AS order_id", pair_expr)))
    plan_above_cache, cache_scan, _ = capsys.readouterr().out.partition(
        "InMemoryTableScan"
    )
    assert cache_scan and "Exchange" not in plan_above_cache


@pytest.mark.parametrize("is_faulty", [False, True])
def test_product_centrality(is_faulty, spark, data_dir, tangled_dir):
    source = tangled_dir if is_faulty else str(data_dir / "sf0.001")
    assert_exact_page_rank(
        product_centrality(spark, source), fetch_sql_rows(source, "FROM members")
    )


@pytest.mark.parametrize("chunk_edges", [CHUNK_EDGES, 40])
def test_connected_components_of_long_chain_and_large_star(chunk_edges, hot_spark):
    chain = random.Random(6).sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (7001, 7000),
    ]
    edges_df = hot_spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], ["node", "parent"]
    ).repartition(7)
    expected = [(node, -300) for node in range(-299, 300)] + [
        (node, 1000) for node in (*range(1001, 1400), 5000)
    ]
    assert_same_rows(
        find_connected_components(edges_df, chunk_edges).collect(),
        [*expected, (7001, 7000)],
    )
