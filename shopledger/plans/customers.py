"""Customer behaviour analytics and detection of duplicate or linked accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
)

from shopledger.functions.contacts import normalize_email, normalize_telephone
from shopledger.functions.measures import (
    MONEY_TYPE,
    money_or_zero,
    safe_divide,
    bigint_or_zero,
)
from shopledger.functions.times import month_index, month_start
from shopledger.model import LAST_DAY
from shopledger.operators.components import find_connected_components
from shopledger.operators.ordered import OrderedGroups, group_first, group_sum
from shopledger.operators.quantiles import value_at, with_positions
from shopledger.operators.sales import Sales
from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.operators.versions import get_current_versions, get_open_rows
from shopledger.scratch import materialize
from shopledger.sources.shop import Shop

_NUM_SCORE_BUCKETS = 5


def customer_behaviour(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report order count, spend, first and last order dates and mean days between orders for every current user."""
    shop = Shop(spark, source_dir, store_dir)
    return shop.store.replace(
        "customer_behaviour", behaviour_report(shop, shop.sales())
    )


def cohort_retention(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the share of each monthly registration cohort that ordered in each month since registering."""
    sales = Shop(spark, source_dir, store_dir).sales()
    user_cohorts = sales.users.select(
        "user_id", month_start(col("registration_date")).alias("cohort_month")
    ).dropna()
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    # Pre-aggregate to one row per user and month, so users with many orders do not inflate the join.
    order_month = month_index(col("order_date")).alias("month")
    monthly_orders = sales.orders.groupBy("user_id", order_month).count()
    month_no = col("month") - month_index(col("cohort_month"))
    activity = (
        monthly_orders.join(user_cohorts, "user_id")
        .where(month_no >= 0)
        .groupBy("cohort_month", month_no.alias("month_no"))
        .agg(count("*").alias("active_users"), F.sum("count").alias("order_count"))
    )
    retention = safe_divide("active_users", "cohort_size").alias("retention")
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_no",
        "cohort_size",
        "active_users",
        "order_count",
        retention,
    )


def rfm_scores(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    as_of: str = LAST_DAY,
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend, by the share of buyers who rank strictly lower.

    Instead of ranking all buyers, this computes the four exact quintile thresholds of each metric
    and compares every buyer against them.
    """
    buyers = materialize(
        Shop(spark, source_dir, store_dir).sales().buyer_figures(as_of)
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("spend"),
    }
    values = buyers.select(
        *(metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items())
    )
    counts = (
        values.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    bucket_end_positions = [
        expr(f"(positions * {bucket} - 1) div {_NUM_SCORE_BUCKETS}")
        for bucket in range(1, _NUM_SCORE_BUCKETS)
    ]
    thresholds = dict(
        with_positions(OrderedGroups.in_slices(counts, ["score"], ["merit"]), "count")
        .groupBy("score")
        .agg(array(*(value_at("merit", position) for position in bucket_end_positions)))
        .collect()
    )

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def duplicate_emails(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the current users who share an email address, ignoring letter case and surrounding spaces."""
    users = Shop(spark, source_dir, store_dir).users

    def select_emails(df: DataFrame) -> DataFrame:
        return df.select(
            "entity_id", "email", normalize_email(col("email")).alias("email_key")
        ).dropna()

    hot_keys = estimate_hot_keys(select_emails(get_open_rows(users)), "email_key")
    grouped = OrderedGroups.of(
        select_emails(get_current_versions(users)),
        ["email_key"],
        ["entity_id"],
        hot_keys,
        costly=True,
    ).scan(accounts=group_sum(lit(1)), first_entity_id=group_first("entity_id"))
    return grouped.rows().where(col("accounts") > 1)


def linked_accounts(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by any current or past email or telephone number.

    For each contact, edges go only to the account with the lowest id, which avoids generating all pairs.
    """
    users = Shop(spark, source_dir, store_dir).users
    contact_keys = explode(
        array(normalize_email(col("email")), normalize_telephone(col("telephone")))
    )
    contacts = users.select(
        col("entity_id").alias("node"), contact_keys.alias("contact")
    ).dropna()
    contact_groups = OrderedGroups.of(
        contacts.distinct(),
        ["contact"],
        ["node"],
        estimate_hot_keys(contacts, "contact"),
        costly=True,
    )
    edges = (
        contact_groups.scan(parent=group_first("node"))
        .rows()
        .where(col("node") != col("parent"))
    )
    members = find_connected_components(edges).select(
        col("node").alias("entity_id"), col("parent").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    accounts = users.select("entity_id").distinct().join(members, "entity_id", "left")
    grouped = accounts.withColumn("group_id", coalesce("group_id", "entity_id"))
    with_group_size = lookup(
        grouped, group_sizes, "group_id", hot=estimate_hot_keys(members, "group_id")
    ).fillna({"group_size": 1})
    return with_group_size.select("entity_id", "group_id", "group_size")


def behaviour_report(shop: Shop, sales: Sales) -> DataFrame:
    first_date = F.min("order_date")
    last_date = F.max("order_date")
    dated_order_count = count("order_date")
    buyers = (
        sales.order_totals(with_empty_orders=True)
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"),
            first_date.alias("first_order_date"),
            last_date.alias("last_order_date"),
            F.sum("revenue").alias("spend"),
            safe_divide(datediff(last_date, first_date), dated_order_count - 1).alias(
                "mean_gap_days"
            ),
        )
    )
    return sales.users.join(buyers, "user_id", "left").select(
        "user_id",
        bigint_or_zero("order_count").alias("order_count"),
        "first_order_date",
        "last_order_date",
        money_or_zero("spend").alias("spend"),
        (bigint_or_zero("order_count") > 1).alias("is_repeat"),
        "mean_gap_days",
    )
