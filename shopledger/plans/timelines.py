"""Order timelines: status history, value history and bitemporal history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    min_by,
    sequence,
    when,
)

from shopledger.functions.measures import line_amount, money_or_zero, safe_divide
from shopledger.functions.times import (
    date_literal,
    ceil_to_date,
    month_start,
    seconds_between,
)
from shopledger.model import CLOSING_DAY, FIRST_DAY, ORDERS, VALIDITY_COLUMNS
from shopledger.operators.bitemporal import (
    LARGE_ENTITY_WEIGHT,
    build_bitemporal_periods,
)
from shopledger.operators.ordered import (
    OrderedGroups,
    lead_value,
    lag_value,
    running_sum,
)
from shopledger.operators.quantiles import quantile, with_positions
from shopledger.operators.skew import estimate_hot_keys
from shopledger.operators.temporal import (
    overlap_join,
    build_timeline,
    get_validity_boundaries,
)
from shopledger.scratch import materialize
from shopledger.sources.shop import Shop

_SECONDS_PER_HOUR = 3600
_FUNNEL_STATUSES = ("paid", "shipped", "delivered", "cancelled")


def order_item_timeline(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join item versions to order versions, returning one row per overlapping validity period."""
    shop = Shop(spark, source_dir, store_dir)
    items = shop.items.select(
        col("id").alias("item_version_id"),
        "order_id",
        "product_id",
        "quantity",
        *VALIDITY_COLUMNS,
    )
    orders = shop.orders.select(
        col("id").alias("order_version_id"),
        col("entity_id").alias("order_id"),
        "status",
        *VALIDITY_COLUMNS,
    )
    return overlap_join(items, orders, "order_id").select(
        "item_version_id",
        "order_version_id",
        "order_id",
        "product_id",
        "quantity",
        "status",
        *VALIDITY_COLUMNS,
    )


def order_value_history(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each order's item count and total value, with one row per period in which both are constant."""
    items = Shop(spark, source_dir, store_dir).items
    signed_amount = col("step").cast("tinyint") * line_amount()
    deltas = (
        get_validity_boundaries(items)
        .groupBy("order_id", "at")
        .agg(
            F.sum("step").alias("more_items"),
            money_or_zero(F.sum(signed_amount)).alias("more_value"),
        )
        .where((col("more_items") != 0) | (col("more_value") != 0))
    )
    periods = OrderedGroups.of(
        deltas, ["order_id"], ["at"], estimate_hot_keys(items, "order_id"), costly=True
    ).scan(
        valid_until=lead_value("at"),
        item_count=running_sum("more_items"),
        order_value=running_sum("more_value"),
    )
    non_empty_periods = periods.rows().where(col("item_count") > 0)
    return non_empty_periods.select(
        "order_id",
        col("at").alias("valid_from"),
        "valid_until",
        "item_count",
        "order_value",
    )


def daily_status_backlog(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = CLOSING_DAY,
) -> DataFrame:
    """Count the orders in each status at the start of each day.

    To avoid exploding versions into one row per day, each version emits a delta on its start
    and end dates. A running sum of the deltas by date gives the daily counts.
    """
    orders = Shop(spark, source_dir, store_dir).orders
    end_exclusive = date_add(date_literal(last_day), 1)
    day_aligned_orders = orders.withColumns(
        {
            "valid_from": greatest(
                ceil_to_date(col("valid_from")), date_literal(first_day)
            ).cast("timestamp_ntz"),
            "valid_until": ceil_to_date(col("valid_until")).cast("timestamp_ntz"),
        }
    )
    status_periods = (
        build_timeline(day_aligned_orders, ["status"])
        .dropna(subset="version")
        .select(
            "version.status",
            col("at").alias("valid_from"),
            col("next_at").alias("valid_until"),
        )
    )
    change_date = col("at").cast("date").alias("since")
    deltas = (
        get_validity_boundaries(status_periods)
        .groupBy("status", change_date)
        .agg(F.sum("step").alias("more"))
    )
    window = Window.partitionBy("status").orderBy("since")
    running_counts = deltas.where(col("since") < end_exclusive).withColumns(
        {
            "order_count": F.sum("more").over(window),
            "until": coalesce(lead("since").over(window), end_exclusive),
        }
    )
    dates = explode(sequence("since", date_sub("until", 1)))
    return running_counts.where(col("order_count") > 0).select(
        dates.alias("snapshot_date"), "status", "order_count"
    )


def status_transitions(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count order status transitions and measure the time spent in the previous status."""
    orders = (
        Shop(spark, source_dir, store_dir)
        .orders.select("id", "entity_id", "status", "valid_from")
        .dropna()
    )
    status_changes = (
        OrderedGroups.of(orders, ["entity_id"], ["id"])
        .scan(from_status=lag_value("status"))
        .where(~col("status").eqNullSafe(col("from_status")))
        .scan(stay_start=lag_value("valid_from"))
    )
    dwell_seconds = seconds_between(col("stay_start"), col("valid_from"))
    transitions = (
        status_changes.rows()
        .dropna(subset="from_status")
        .groupBy("from_status", col("status").alias("to_status"))
        .agg(
            count("*").alias("moves"),
            F.sum(dwell_seconds).alias("seconds"),
            F.max(dwell_seconds).alias("longest"),
        )
    )
    return transitions.select(
        "from_status",
        "to_status",
        "moves",
        safe_divide(
            "moves", F.sum("moves").over(Window.partitionBy("from_status"))
        ).alias("share"),
        (safe_divide("seconds", "moves") / _SECONDS_PER_HOUR).alias("mean_hours"),
        safe_divide("longest", lit(_SECONDS_PER_HOUR)).alias("max_hours"),
    )


def order_funnel(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report how many orders reached each status, and exact delivery lead time quantiles, by month and payment method."""
    created_at = min_by("valid_from", "id")
    delivered_at = F.min(when(col("status") == "delivered", col("valid_from")))
    orders = (
        Shop(spark, source_dir, store_dir)
        .orders.groupBy("entity_id")
        .agg(
            month_start(created_at).alias("start_month"),
            min_by("payment_method", "id").alias("payment_method"),
            seconds_between(created_at, delivered_at).alias("lead_seconds"),
            *(
                bool_or(col("status") == status).alias(status)
                for status in _FUNNEL_STATUSES
            ),
        )
    )
    group_keys = ["start_month", "payment_method"]
    lead_times = materialize(
        orders.groupBy(*group_keys, "lead_seconds").agg(
            count("*").alias("created"),
            *(count_if(status).alias(status) for status in _FUNNEL_STATUSES),
        )
    )
    ranked_lead_times = with_positions(
        OrderedGroups.of(lead_times, group_keys, ["lead_seconds"]), "delivered"
    )
    return ranked_lead_times.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in ("created", *_FUNNEL_STATUSES)),
        (quantile("lead_seconds", 0.5) / _SECONDS_PER_HOUR).alias("median_hours"),
        (quantile("lead_seconds", 0.9) / _SECONDS_PER_HOUR).alias("p90_hours"),
    )


def bitemporal_status_history(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each order's bitemporal status history, as of every landing time in the order feed.

    ``valid_from`` and ``valid_until`` give the valid time (when a status applied). ``known_from`` and ``known_until``
    give the system time (when that was known), so late-arriving events add rows without overwriting history.
    """
    feed = Shop(spark, source_dir, store_dir).source(ORDERS.feed)
    status_feed = feed.where(
        (col("op") == "drop")
        | (col("op").isin(*ORDERS.ops) & col("status").isNotNull())
    )
    events = status_feed.select(
        "entity_id",
        "change_id",
        "chg_at",
        "landed_at",
        array_position(lit(list(ORDERS.ops)), col("op")).alias("phase"),
        when(col("op") != "drop", col("status")).alias("status"),
    ).distinct()
    hot_keys = estimate_hot_keys(status_feed, "entity_id", weight=LARGE_ENTITY_WEIGHT)
    periods = build_bitemporal_periods(
        events,
        ["chg_at", "phase", "change_id"],
        ["change_id", "status", "chg_at"],
        hot_keys,
    )
    statuses = periods.dropna(subset="status").withColumnRenamed("chg_at", "valid_from")
    return statuses.select(
        "change_id",
        "known_from",
        "known_until",
        "entity_id",
        "status",
        *VALIDITY_COLUMNS,
    )
