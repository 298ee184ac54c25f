"""Tests for model quality on held-out data and for leakage of future data."""

import string
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice, permutations

import numpy as np
import pytest

from shopledger.jobs import JOBS
from shopledger.model import VERSIONED_TABLES
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.shops import write_shop

REPEAT_BUYERS_SQL = """
    SELECT user_id, count(*) FILTER (valid_from < '2025-10-01') AS past_orders,
           bool_or(valid_from >= '2025-10-01' AND valid_from < '2026-01-01')
    FROM first_orders GROUP BY ALL HAVING past_orders > 0"""
CANCELLATIONS_SQL = """
    SELECT entity_id, entity_id IN (SELECT entity_id FROM order_versions WHERE status = 'cancelled')
    FROM first_orders WHERE valid_from >= '2025-07-01'"""
PURCHASES_SQL = """
    SELECT user_id, product_id, bool_or(i.valid_from < '2025-10-01')
    FROM first_items i JOIN first_orders o ON o.entity_id = order_id JOIN products p ON p.id = product_id
    GROUP BY ALL"""
DEMAND_SQL = """
    SELECT category, valid_from::DATE, sum(quantity) FROM first_items JOIN products p ON p.id = product_id
    WHERE quantity BETWEEN 1 AND 5 GROUP BY ALL"""


def area_under_curve(predictions_pdf, label_col):
    num_positives = predictions_pdf[label_col].sum()
    rank_sum = predictions_pdf.score.rank()[predictions_pdf[label_col]].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(predictions_pdf) - num_positives)
    )


def check_repeat_purchase(result, source, is_large):
    assert_same_rows(
        result.drop("score").collect(), fetch_sql_rows(source, REPEAT_BUYERS_SQL)
    )
    predictions_pdf = result.toPandas()
    assert predictions_pdf.score.between(0, 1).all()
    if is_large:
        assert area_under_curve(predictions_pdf, "ordered_again") >= 0.75
        assert (
            abs(predictions_pdf.score.mean() - predictions_pdf.ordered_again.mean())
            <= 0.1
        )


def check_cancellation(result, source, is_large):
    assert_same_rows(
        result.drop("score").collect(), fetch_sql_rows(source, CANCELLATIONS_SQL)
    )
    predictions_pdf = result.toPandas()
    assert predictions_pdf.score.between(0, 1).all()
    assert not is_large or area_under_curve(predictions_pdf, "cancelled") >= 0.6


def check_recommendations(result, source, is_large):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, product, is_train in fetch_sql_rows(source, PURCHASES_SQL):
        (train if is_train else holdout)[user].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    catalogue = {
        product for (product,) in fetch_sql_rows(source, "SELECT id FROM products")
    }
    by_popularity = sorted(
        catalogue, key=lambda product: (-buyer_counts[product], product)
    )
    for row in sorted(result.collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() == train.keys()

    hits = baseline_hits = 0
    for user, recs in recs_by_user.items():
        _, ranks, products, scores = map(list, zip(*recs))
        assert ranks == list(range(1, min(10, len(catalogue) - len(train[user])) + 1))
        assert len((set(products) & catalogue) - train[user]) == len(recs)
        assert scores == sorted(scores, reverse=True)
        hits += not holdout[user].isdisjoint(products)
        baseline_hits += not holdout[user].isdisjoint(
            islice((p for p in by_popularity if p not in train[user]), 10)
        )
    assert not is_large or hits > baseline_hits


def check_forecast(result, source, is_large):
    demand = Counter(
        {
            (category, day): units
            for category, day, units in fetch_sql_rows(source, DEMAND_SQL)
        }
    )
    categories = fetch_sql_rows(
        source, "SELECT DISTINCT category FROM products WHERE category IS NOT NULL"
    )
    days = [date(2025, 10, 1) + timedelta(days=offset) for offset in range(28)]
    forecasts = result.collect()
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(c, day, demand[c, day]) for (c,) in categories for day in days],
    )
    assert all(0 <= row.forecast_units < np.inf for row in forecasts)
    if is_large:
        baseline_days = {
            day: days[offset % 7] - timedelta(days=7) for offset, day in enumerate(days)
        }
        seasonal_naive_error = sum(
            abs(actual - demand[category, baseline_days[day]])
            for category, day, actual, _ in forecasts
        )
        assert (
            sum(abs(row.actual_units - row.forecast_units) for row in forecasts)
            < seasonal_naive_error
        )


def check_segments(result, source, is_large):
    assert_same_rows(
        result.drop("segment").collect(), fetch_sql_rows(source, "FROM buyer_figures")
    )
    actual = np.array([row[1:] for row in result.collect()], dtype=float)
    features, segments = np.log1p(actual[:, :3].clip(0)), actual[:, 3].astype(int)
    assert set(segments) <= set(range(5))
    if is_large:
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (
            features**2
        ).sum()


def check_categories(result, source, is_large):
    predictions = result.collect()
    expected = fetch_sql_rows(
        source, "SELECT id, category FROM products WHERE category IS NULL OR id % 5 = 0"
    )
    assert_same_rows([row[:2] for row in predictions], expected)
    train_labels = fetch_sql_rows(
        source,
        "SELECT category FROM products WHERE category IS NOT NULL AND id % 5 <> 0",
    )
    assert {row[2:] for row in predictions} <= set(train_labels)
    assert (
        not is_large
        or np.mean(
            [
                row.category == row.predicted_category
                for row in predictions
                if row.category
            ]
        )
        >= 0.8
    )


CHECKS = {
    "predict_repeat_purchase": check_repeat_purchase,
    "predict_cancellation": check_cancellation,
    "recommend_products": check_recommendations,
    "forecast_category_demand": check_forecast,
    "customer_clusters": check_segments,
    "predict_product_category": check_categories,
}
# Key columns and prediction column for each job.
PREDICTIONS = {
    "predict_repeat_purchase": (["user_id"], "score"),
    "predict_cancellation": (["order_id"], "score"),
    "recommend_products": (["user_id", "place", "product_id"], "score"),
    "forecast_category_demand": (["category", "forecast_date"], "forecast_units"),
}


@pytest.mark.parametrize("job", CHECKS)
@pytest.mark.parametrize("is_large", [True, False], ids=["large", "faulty"])
def test_output_rows_and_holdout_accuracy(
    job, is_large, spark, hot_spark, data_dir, tangled_dir, with_other_cases
):
    def check(job, is_large):
        session, source = (
            (spark, str(data_dir / "sf0.1")) if is_large else (hot_spark, tangled_dir)
        )
        CHECKS[job](JOBS[job](session, source), source, is_large)

    with_other_cases(check)


def test_category_prediction_uses_rarest_term_in_large_vocabulary(spark, source):
    common_terms = " ".join(
        map("".join, islice(permutations(string.ascii_lowercase, 4), 270_000))
    )
    categories = {1: "rakes", 2: "lamps"}
    labelled = [
        {"id": key, "category": name, "description": f"{common_terms} {name}"}
        for key, name in categories.items()
    ]
    unlabelled = [{"id": 5, "description": "LAMPS"}, {"id": 10, "description": "rakes"}]
    predictions_df = JOBS["predict_product_category"](
        spark, write_shop(source, products=labelled + unlabelled)
    )
    assert_same_rows(
        predictions_df.collect(), [(5, None, "lamps"), (10, None, "rakes")]
    )


@pytest.fixture(scope="module")
def then_and_today(tangled, tmp_path_factory):
    """Write two snapshots of the same shop: one as of 1 October and one with the full history.

    Version IDs increase over time, and no item predates its order.
    """
    cutoff = datetime(2025, 10, 1)
    newest_first = sorted(
        tangled["order_versions"], key=lambda row: row["valid_from"], reverse=True
    )
    placed_at = {row["entity_id"]: row["valid_from"] for row in newest_first}
    items = [
        row
        for row in tangled["item_versions"]
        if row["valid_from"] >= placed_at.get(row["order_id"], datetime.min)
    ]
    cutoff_tables = dict(tangled)
    full_tables = tangled | {"item_versions": items}
    for table in VERSIONED_TABLES:
        sorted_versions = sorted(
            full_tables[table.history], key=lambda row: (row["valid_from"], row["id"])
        )
        full_tables[table.history] = [
            row | {"id": version_id} for version_id, row in enumerate(sorted_versions)
        ]
        cutoff_tables[table.history] = [
            (
                row
                if (row["valid_until"] or cutoff) < cutoff
                else row | {"valid_until": None}
            )
            for row in full_tables[table.history]
            if row["valid_from"] < cutoff
        ]
    return [
        write_shop(tmp_path_factory.mktemp("shop"), **tables)
        for tables in (cutoff_tables, full_tables)
    ]


@pytest.mark.parametrize("job", PREDICTIONS)
def test_predictions_do_not_leak_future_data(
    job, spark, then_and_today, with_other_cases
):
    def check(job):
        key_cols, prediction_col = PREDICTIONS[job]
        cutoff_predictions, full_predictions = (
            {
                row[:-1]: row[-1]
                for row in JOBS[job](spark, source_dir)
                .select(*key_cols, prediction_col)
                .collect()
            }
            for source_dir in then_and_today
        )
        assert cutoff_predictions and cutoff_predictions == pytest.approx(
            {key: full_predictions[key] for key in cutoff_predictions}, abs=1e-4
        )

    with_other_cases(check)
