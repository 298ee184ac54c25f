"""Queries over the history tables: point-in-time snapshots, entity versions and changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    max_by,
    md5,
    min_by,
    row_number,
    struct,
    when,
)

from shopledger.functions.times import date_literal, timestamp_literal, is_recent
from shopledger.model import (
    LAST_DAY,
    ORDERS,
    RECENT_DAYS,
    VersionedTable,
    get_versioned_table,
)
from shopledger.operators import temporal, versions
from shopledger.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    lag_value,
    running_count,
    running_sum,
)
from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.sources.shop import Shop, union_with_table_name


def history_summary(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report each history table's row, open row and entity counts, and the next keys after its current maximums."""
    return Shop(spark, source_dir, store_dir).across_histories(
        lambda table, history: history.agg(
            *versions.row_count_aggregates(),
            count_distinct("entity_id").alias("entities"),
            *versions.next_key_aggregates(),
        )
    )


def current_rows(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read every open order row. A cancelled order is still current; a dropped one is not."""
    return versions.get_open_rows(Shop(spark, source_dir, store_dir).orders)


def snapshot_asof(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    at: str = "2025-07-01 00:00:00",
) -> DataFrame:
    """Read a snapshot of the order items as of timestamp ``at``, with one version per item."""
    return versions.get_versions_as_of(
        Shop(spark, source_dir, store_dir).items, timestamp_literal(at)
    )


def latest_version(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read the latest version and creation timestamp of every order, including dropped orders."""
    orders = Shop(spark, source_dir, store_dir).orders
    latest = orders.groupBy("entity_id").agg(
        *(
            max_by(name, "id").alias(name)
            for name in orders.columns
            if name != "entity_id"
        ),
        min_by("valid_from", "id").alias("created_at"),
    )
    return latest.select(
        *orders.columns, (~versions.is_open()).alias("is_dropped"), "created_at"
    )


def entity_history(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    table: str = "users",
    entity_id: int = 1,
) -> DataFrame:
    """List all versions of one user, order or item in append order. The filter is pushed down to the file scan."""
    history = Shop(spark, source_dir, store_dir).history(get_versioned_table(table))
    return versions.get_entity_versions(history, entity_id).orderBy("id")


def version_counts(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count users, orders and items by their number of versions."""
    shop = Shop(spark, source_dir, store_dir)
    counts_per_entity = shop.across_histories(
        lambda table, history: versions.count_versions(history)
    )
    return counts_per_entity.groupBy("table_name", "versions").agg(
        count("*").alias("entities"),
        count_if(col("open_versions") == 0).alias("dropped_entities"),
        F.min("entity_id").alias("first_entity_id"),
    )


def multi_version_entities(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the users, orders and items that have more than one version."""
    return Shop(spark, source_dir, store_dir).across_histories(
        lambda table, history: _find_multi_version_entities(history)
    )


def first_multi_version(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List all versions of the first user, in append order, that has more than one version."""
    users = Shop(spark, source_dir, store_dir).users
    first_user = _find_multi_version_entities(users).orderBy("first_id").first()
    user_versions = (
        versions.get_entity_versions(users, first_user.entity_id)
        if first_user
        else users.limit(0)
    )
    return user_versions.select(
        "id", "entity_id", "email", "city", "valid_from", "valid_until"
    )


def version_numbers(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Number each user's versions in append order and add the previous and next version ids."""
    users = Shop(spark, source_dir, store_dir).users.select("id", "entity_id")
    numbered = OrderedGroups.of(users, ["entity_id"], ["id"]).scan(
        version_no=running_count(),
        versions=group_sum(lit(1)),
        previous_id=lag_value("id"),
        next_id=lead_value("id"),
    )
    return numbered.rows().withColumn("is_latest", col("next_id").isNull())


def version_diff(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each order version's status and shipping city with the previous version, and flag no-op versions."""
    orders = Shop(spark, source_dir, store_dir).orders.select(
        "id", "entity_id", "valid_from", *ORDERS.tracked
    )
    with_previous = OrderedGroups.of(orders, ["entity_id"], ["id"]).scan(
        old_id=lag_value("id"),
        old_status=lag_value("status"),
        old_shipping_city=lag_value("shipping_city"),
    )
    status_changed, city_changed = (
        ~col(name).eqNullSafe(col(f"old_{name}")) for name in ORDERS.tracked
    )
    return (
        with_previous.rows()
        .where(col("old_id").isNotNull())
        .select(
            "id",
            "entity_id",
            "valid_from",
            "old_status",
            "status",
            "old_shipping_city",
            "shipping_city",
            status_changed.alias("status_changed"),
            city_changed.alias("city_changed"),
            (~status_changed & ~city_changed).alias("is_noop"),
        )
    )


def noop_versions(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the user, order and item versions whose attributes all match the previous version."""
    shop = Shop(spark, source_dir, store_dir)

    def find_noops(table: VersionedTable) -> DataFrame:
        values = struct(*table.attributes)
        grouped = OrderedGroups.of(
            shop.history(table).drop("valid_until"), ["entity_id"], ["id"]
        )
        with_previous = grouped.scan(
            previous_id=lag_value("id"), old_values=lag_value(values)
        ).rows()
        return with_previous.where(values == col("old_values")).select(
            "id", "entity_id", "previous_id", "valid_from"
        )

    return union_with_table_name(shop.for_each_table(find_noops))


def snapshot_diff(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    old: str = "2025-07-01 00:00:00",
    new: str = "2025-10-01 00:00:00",
) -> DataFrame:
    """List the orders that were added, removed or changed between two timestamps, in one pass over the history."""
    orders = Shop(spark, source_dir, store_dir).orders
    snapshot_filters = {
        "old": versions.is_active_at(timestamp_literal(old)),
        "new": versions.is_active_at(timestamp_literal(new)),
    }
    aggregates = {
        f"{side}_{name}": max_by(name, when(is_active, col("id")))
        for side, is_active in snapshot_filters.items()
        for name in ("id", *ORDERS.tracked)
    }
    snapshots = (
        orders.where(snapshot_filters["old"] | snapshot_filters["new"])
        .groupBy("entity_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    old_values, new_values = (
        struct(*(col(f"{side}_{c}").alias(c) for c in ORDERS.tracked))
        for side in snapshot_filters
    )
    difference = (
        when(col("old_id").isNull(), "added")
        .when(col("new_id").isNull(), "removed")
        .when(old_values != new_values, "changed")
    )
    return snapshots.select(
        "entity_id", difference.alias("difference"), *aggregates
    ).dropna(subset="difference")


def asof_join(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join every order version to its user's email and city as of the order version's ``valid_from``."""
    shop = Shop(spark, source_dir, store_dir)
    orders = shop.orders.select("id", "entity_id", "user_id", "valid_from")
    joined = temporal.asof_join(
        orders, shop.users, "user_id", "valid_from", ["email", "city"]
    )
    return joined.select(
        *orders.columns,
        col("version.id").alias("user_version_id"),
        "version.email",
        "version.city",
    )


def recent_orders(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    as_of: str = LAST_DAY,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """List the current orders from the last ``days`` days, and flag those whose user registered in that period."""
    shop = Shop(spark, source_dir, store_dir)
    orders = versions.get_current_versions(shop.orders).where(
        is_recent(col("order_date"), as_of, days)
    )
    new_users = (
        versions.get_current_versions(shop.users)
        .where(is_recent(col("registration_date"), as_of, days))
        .select(col("entity_id").alias("user_id"), lit(True).alias("new_user"))
    )
    hot_keys = estimate_hot_keys(
        versions.get_open_rows(shop.orders).where(
            is_recent(col("order_date"), as_of, days)
        ),
        "user_id",
    )
    return lookup(
        orders, new_users, "user_id", hot=hot_keys, spread_by="entity_id"
    ).select(
        col("entity_id").alias("order_id"),
        "user_id",
        "order_date",
        "status",
        datediff(date_literal(as_of), "order_date").alias("days_ago"),
        col("new_user").isNotNull().alias("new_user"),
    )


def sample_n(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    n: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Sample ``n`` current orders without replacement. Sampling is hash-based, so it is deterministic for a given seed."""
    orders = versions.get_current_versions(Shop(spark, source_dir, store_dir).orders)
    hashed = orders.withColumn(
        "draw", md5(concat(lit(f"{seed}:"), col("entity_id").cast("string")))
    )
    sampled = hashed.orderBy("draw", "entity_id").limit(max(n, 0))
    sample_rank = row_number().over(Window.orderBy("draw", "entity_id"))
    return sampled.select(
        "entity_id", sample_rank.alias("pick_no"), "id", "user_id", "status"
    )


def batch_activity(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconstruct how many entities each past batch created, changed and dropped, and how many were active after it."""
    events = Shop(spark, source_dir, store_dir).across_histories(
        lambda table, history: _derive_history_events(history)
    )
    batches = events.groupBy("table_name", "batch_at").agg(
        *(
            count_if(col("event") == event).alias(event)
            for event in ("written", "created", "dropped")
        )
    )
    running_totals = OrderedGroups.in_slices(
        batches, ["table_name"], ["batch_at"]
    ).scan(live_entities=running_sum(col("created") - col("dropped")))
    changed_count = col("written") - col("created")
    return running_totals.rows().select(
        "table_name",
        "batch_at",
        "created",
        changed_count.alias("changed"),
        "dropped",
        "live_entities",
    )


def _find_multi_version_entities(history: DataFrame) -> DataFrame:
    return versions.count_versions(history).where(col("versions") > 1)


def _derive_history_events(history: DataFrame) -> DataFrame:
    """Derive a timestamped event for each row written and each entity created or dropped. No window is needed."""

    def build_event(event_type: str, timestamp: Column) -> Column:
        return struct(lit(event_type).alias("event"), timestamp.alias("batch_at"))

    lifecycle_events = array(
        build_event("created", min_by("valid_from", "id")),
        build_event("dropped", max_by("valid_until", "id")),
    )
    entity_events = history.groupBy("entity_id").agg(lifecycle_events.alias("events"))
    write_events = history.select(
        lit("written").alias("event"), col("valid_from").alias("batch_at")
    )
    return write_events.unionByName(entity_events.select(inline("events")).dropna())
