"""Tests that compare approximate aggregates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from shopledger.plans import estimates
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["faulty", "large"])
def tables(request, tangled_dir, data_dir):
    return tangled_dir if request.param == "faulty" else str(data_dir / "sf0.1")


def test_distinct_buyers(spark, tables):
    query = """
        SELECT category, period, count(*), count(DISTINCT user_id)
        FROM lines JOIN products p ON p.id = product_id,
             unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS periods(period)
        WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    expected = {
        (category, period): (line_count, pytest.approx(buyer_count, rel=0.05, abs=2))
        for category, period, line_count, buyer_count in fetch_sql_rows(tables, query)
    }
    assert {
        row[:2]: row[2:] for row in estimates.approx_buyers(spark, tables).collect()
    } == expected


def test_order_value_quantiles(spark, tables):
    query = """
        SELECT order_month, payment_method, list(total ORDER BY total)
        FROM (SELECT order_month, payment_method, order_id, coalesce(sum(amount), 0) AS total FROM lines GROUP BY ALL)
        WHERE order_month IS NOT NULL GROUP BY ALL"""
    groups = {
        (month, method): values
        for month, method, values in fetch_sql_rows(tables, query)
    }
    actual = estimates.approx_order_value_quantiles(spark, tables).collect()
    assert {row[:2]: row.order_count for row in actual} == {
        group: len(values) for group, values in groups.items()
    }
    for row in actual:
        values = groups[row[:2]]
        for quantile, value in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            assert value in values
            assert bisect_left(values, value) / len(values) <= quantile + 0.005
            assert bisect_right(values, value) / len(values) >= quantile - 0.005


def test_best_sellers(spark, tables):
    query = """
        SELECT product_id, count(*) FROM item_versions
        WHERE valid_until IS NULL AND product_id IS NOT NULL GROUP BY ALL"""
    counts = dict(fetch_sql_rows(tables, query))
    total = sum(counts.values())
    actual = estimates.approx_best_sellers(spark, tables).collect()
    assert {row.product_id for row in actual} >= {
        product for product, count in counts.items() if count * 2000 >= total
    }
    for row in actual:
        assert row.total_rows == total and counts[row.product_id] >= 0.0004 * total
        assert abs(row.estimated_rows - counts[row.product_id]) <= math.ceil(
            0.0001 * total
        )
