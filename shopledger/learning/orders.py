"""Repeat purchase and order cancellation models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    make_ym_interval,
    min_by,
    when,
)

from shopledger.functions.measures import line_amount
from shopledger.functions.times import (
    interval_literal,
    timestamp_literal,
    seconds_between,
)
from shopledger.learning.probability import fit_and_score
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import OrderedGroups, last_non_null, running_count
from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.operators.versions import get_first_versions
from shopledger.scratch import materialize
from shopledger.sources.shop import Shop

_LOOKBACK_DAYS = (30, 90, 180, 365)
# The previous quarter captures recent behaviour, and the same quarter last year captures seasonality.
_TRAINING_MONTHS_BACK = (3, 12)
# Orders placed this close to the cutoff may still be cancelled, so they are excluded from training.
_LABEL_MATURITY_DAYS = 7


def predict_repeat_purchase(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: str = "2025-10-01 00:00:00",
) -> DataFrame:
    """Predict the probability that each buyer orders again in the quarter after ``cutoff``.

    The model is trained on quarters completed by the cutoff, using order frequency and recency as of the
    start of each. ``ordered_again`` is the actual outcome and does not affect the score.
    """
    orders = get_first_versions(Shop(spark, source_dir, store_dir).orders)
    placed_at = col("valid_from")
    start = col("quarter_start")
    snapshots = orders.withColumn(
        "months_back", explode(lit([0, *_TRAINING_MONTHS_BACK]))
    ).withColumn(
        "quarter_start",
        timestamp_literal(cutoff) - make_ym_interval(months=col("months_back")),
    )
    age_days = when(
        placed_at < start, seconds_between(placed_at, start).cast("double") / 86_400
    )
    features = {
        "all_orders": count(age_days),
        "days_since_last": F.min(age_days),
        "days_since_first": F.max(age_days),
        **{
            f"orders_in_{days}_days": count_if(age_days <= days)
            for days in _LOOKBACK_DAYS
        },
    }
    buyers = materialize(
        snapshots.groupBy("user_id", "months_back")
        .agg(
            count(age_days).alias("past_orders"),
            bool_or(
                (placed_at >= start) & (placed_at < start + expr("INTERVAL 3 MONTH"))
            ).alias("ordered_again"),
            *(log1p(value).alias(name) for name, value in features.items()),
        )
        .where(col("past_orders") > 0)
    )
    is_inference = col("months_back") == 0
    scored_df = fit_and_score(
        buyers.where(~is_inference),
        buyers.where(is_inference),
        list(features),
        "ordered_again",
    )
    return scored_df.select("user_id", "past_orders", "ordered_again", "score")


def predict_cancellation(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: str = "2025-07-01 00:00:00",
) -> DataFrame:
    """Predict the cancellation probability of orders placed at or after ``cutoff``, using features as of order time.

    The model is trained on orders and cancellations before the cutoff. ``cancelled`` is the actual
    outcome and does not affect the order's own score.
    """
    shop = Shop(spark, source_dir, store_dir)
    categorical_cols = ["status", "payment_method", "shipping_city"]
    orders = materialize(
        shop.orders.groupBy(col("entity_id").alias("order_id")).agg(
            *(
                min_by(name, "id").alias(name)
                for name in ("user_id", *categorical_cols)
            ),
            min_by("valid_from", "id").alias("placed_at"),
            F.min(when(col("status") == "cancelled", col("valid_from"))).alias(
                "cancelled_at"
            ),
        )
    )
    baskets = _initial_basket_features(orders, shop.items)
    features_df = materialize(
        _with_user_history_features(orders, shop.users).join(
            baskets, "order_id", "left"
        )
    )
    mature_df = features_df.where(
        col("placed_at")
        < timestamp_literal(cutoff) - interval_literal(days=_LABEL_MATURITY_DAYS)
    )
    train_df = mature_df.withColumn(
        "cancelled", (col("cancelled_at") < timestamp_literal(cutoff)).eqNullSafe(True)
    )
    inference_df = features_df.where(col("placed_at") >= timestamp_literal(cutoff))
    feature_cols = [
        *categorical_cols,
        "ships_home",
        "cancel_rate",
        "basket_size",
        "basket_value",
    ]
    scored_df = fit_and_score(train_df, inference_df, feature_cols, "cancelled")
    return scored_df.select(
        "order_id", col("cancelled_at").isNotNull().alias("cancelled"), "score"
    )


def _with_user_history_features(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add features as of order time: whether the order ships to the user's city, and their log cancellation rate."""

    def build_event_cols(event_type: int, time_col: str, id_col: str) -> list[Column]:
        return [
            lit(event_type).alias("kind"),
            col(time_col).alias("at"),
            col(id_col).alias("row"),
        ]

    # To prevent label leakage, a cancellation sorts last within its timestamp and never before its own order.
    cancellations = orders.dropna(subset="cancelled_at").withColumn(
        "at", greatest("cancelled_at", "placed_at")
    )
    user_event, order_event, cancel_event = range(3)
    events = union_by_name(
        [
            users.select(
                col("entity_id").alias("user_id"),
                "city",
                *build_event_cols(user_event, "valid_from", "id"),
            ),
            orders.select("*", *build_event_cols(order_event, "placed_at", "order_id")),
            cancellations.select(
                "user_id", *build_event_cols(cancel_event, "at", "order_id")
            ),
        ]
    )
    running_stats = OrderedGroups.of(events, ["user_id"], ["at", "kind", "row"]).scan(
        home=last_non_null("city"),
        orders_so_far=running_count(col("kind") == order_event),
        cancellations=running_count(col("kind") == cancel_event),
    )
    # Smooth the rate with a prior of one cancellation in ten orders.
    cancel_rate = log((col("cancellations") + 1) / (col("orders_so_far") + 9))
    ships_home = col("home") == col("shipping_city")
    placed_orders = running_stats.rows().where(col("kind") == order_event)
    return placed_orders.select(
        *orders.columns,
        ships_home.alias("ships_home"),
        cancel_rate.alias("cancel_rate"),
    )


def _initial_basket_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the log-transformed basket size and value of each order at the time it was placed."""
    hot_keys = estimate_hot_keys(items, "order_id")
    line_items = lookup(
        get_first_versions(items),
        orders.select("order_id", "placed_at"),
        "order_id",
        "inner",
        hot_keys,
        "entity_id",
    )
    return (
        line_items.where(col("valid_from") <= col("placed_at"))
        .groupBy("order_id")
        .agg(
            log1p(count("*")).alias("basket_size"),
            log1p(greatest(F.sum(line_amount()), lit(0))).alias("basket_value"),
        )
    )
