"""Data quality checks for the stored histories: allowed values, foreign keys, validity intervals and fixed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from shopledger import model
from shopledger.functions.measures import bigint_or_zero
from shopledger.functions.times import date_literal
from shopledger.model import ITEMS, ORDERS, USERS, VersionedTable
from shopledger.operators.edits import find_open_orphans
from shopledger.operators.frames import prepend_literal_columns, union_by_name
from shopledger.operators.ordered import OrderedGroups, lead_value, group_first
from shopledger.operators.versions import is_open, get_open_rows
from shopledger.scratch import materialize
from shopledger.sources.shop import Shop, union_with_table_name

InvalidVersions = dict[VersionedTable, DataFrame]


def domain_audit(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    last_day: str = model.LAST_DAY,
) -> DataFrame:
    """Count the versions with a missing or invalid value per checked column. Dates after ``last_day`` are invalid.

    Failing rows are written to table ``domain_failures`` with their table, id, rule and value.
    """
    shop = Shop(spark, source_dir, store_dir)
    rules = build_domain_rules(last_day)
    shop.store.replace("domain_failures", domain_failures(shop, last_day))

    def count_violations(table: VersionedTable, history: DataFrame) -> DataFrame:
        rule_counts = [
            struct(
                lit(name).alias("rule_name"),
                count("*").alias("checked"),
                count_if(col(name).isNull()).alias("missing"),
                count_if(~is_valid).alias("failed"),
            )
            for name, is_valid in rules[table].items()
        ]
        return history.agg(array(*rule_counts).alias("rules")).select(inline("rules"))

    return shop.across_histories(count_violations).drop("table_name")


def orphan_audit(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count, per foreign key, the open rows whose key is null, whose parent is unknown, or whose parent is closed."""
    return orphan_counts(Shop(spark, source_dir, store_dir))


def interval_audit(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the rows whose validity interval violates a rule. The result is empty for valid histories.

    The rules are ``negative_length``, ``left_open``, ``overlap`` and ``gap`` (the last three checked against
    the entity's next row), and ``open_under_dropped_order`` for items.
    """
    return interval_faults(Shop(spark, source_dir, store_dir))


def fixed_column_audit(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the entities in which a fixed (immutable) column differs from its value in the first version."""
    return altered_fixed_columns(Shop(spark, source_dir, store_dir))


def build_domain_rules(last_day: str) -> dict[VersionedTable, dict[str, Column]]:
    """Build the validation predicate for each checked column, grouped by table."""

    def is_in_business_date_range(name: str) -> Column:
        return col(name).between(
            date_literal(model.FIRST_BUSINESS_DAY), date_literal(last_day)
        )

    return {
        USERS: {
            "city": col("city").isin(*model.CITIES),
            "gender": col("gender").isin(*model.GENDERS),
            "age": col("age").between(*model.AGE_RANGE),
            "registration_date": is_in_business_date_range("registration_date"),
        },
        ORDERS: {
            "order_date": is_in_business_date_range("order_date"),
            "shipping_city": col("shipping_city").isin(*model.SHIPPING_CITIES),
            "status": col("status").isin(*model.STATUSES),
            "payment_method": col("payment_method").isin(*model.PAYMENT_METHODS),
        },
        ITEMS: {"quantity": col("quantity").between(*model.QUANTITY_RANGE)},
    }


def domain_failures(shop: Shop, last_day: str) -> DataFrame:
    """Return one row per version and violated domain rule."""
    rules = build_domain_rules(last_day)

    def find_violations(table: VersionedTable, history: DataFrame) -> DataFrame:
        violations = [
            when(
                ~is_valid,
                struct(
                    lit(name).alias("rule_name"),
                    col(name).cast("string").alias("value"),
                ),
            )
            for name, is_valid in rules[table].items()
        ]
        return history.select("id", inline(array(*violations))).dropna(
            subset="rule_name"
        )

    return shop.across_histories(find_violations)


def orphan_counts(shop: Shop) -> DataFrame:
    """Return one row per foreign key, counting open child rows by type of referential integrity violation."""

    def get_parent_status(history: DataFrame) -> DataFrame:
        return history.groupBy(col("entity_id").alias("key")).agg(
            bool_or(is_open()).alias("live")
        )

    def count_children(condition: Column) -> Column:
        return bigint_or_zero(F.sum(when(condition, col("count"))))

    def check_foreign_key(
        history: DataFrame, foreign_key: str, parents: DataFrame
    ) -> DataFrame:
        # Pre-aggregate by key so that a parent with very many children does not skew the join.
        child_counts = (
            get_open_rows(history).groupBy(col(foreign_key).alias("key")).count()
        )
        return child_counts.join(parents, "key", "left").agg(
            count_children(lit(True)).alias("child_rows"),
            count_children(col("key").isNull()).alias("null_keys"),
            count_children(col("key").isNotNull() & col("live").isNull()).alias(
                "unknown_parent"
            ),
            count_children(~col("live")).alias("closed_parent"),
        )

    products = shop.products.select(col("id").alias("key"), lit(True).alias("live"))
    relations = {
        "orders_to_users": check_foreign_key(
            shop.orders, "user_id", get_parent_status(shop.users)
        ),
        "items_to_orders": check_foreign_key(
            shop.items, "order_id", get_parent_status(shop.orders)
        ),
        "items_to_products": check_foreign_key(shop.items, "product_id", products),
    }
    return union_by_name(
        prepend_literal_columns(counts, relation=name)
        for name, counts in relations.items()
    )


def find_invalid_versions(shop: Shop) -> InvalidVersions:
    """Find invalid versions in one pass and materialize them for ``interval_faults`` and ``altered_fixed_columns``."""
    is_invalid = size(concat("broken_rules", "altered_columns")) > 0
    return shop.for_each_table(
        lambda table: materialize(_validate_versions(shop, table).where(is_invalid))
    )


def interval_faults(shop: Shop, faulty: InvalidVersions | None = None) -> DataFrame:
    """Return one row per version and violated interval rule. Pass ``faulty`` to reuse ``find_invalid_versions`` output."""

    def find_violations(table: VersionedTable) -> DataFrame:
        versions = faulty[table] if faulty else _validate_versions(shop, table)
        violations = versions.select(
            "id", explode("broken_rules").alias("rule_name"), "entity_id"
        )
        if table is not ITEMS:
            return violations
        orphans = find_open_orphans(shop.items, "order_id", shop.orders, dated=False)
        return union_by_name(
            [
                violations,
                prepend_literal_columns(
                    orphans.select("id", "entity_id"),
                    rule_name="open_under_dropped_order",
                ),
            ]
        )

    return union_with_table_name(shop.for_each_table(find_violations))


def altered_fixed_columns(
    shop: Shop, faulty: InvalidVersions | None = None
) -> DataFrame:
    """Return one row per entity and fixed column in which any version differs from the first."""

    def find_altered_columns(table: VersionedTable) -> DataFrame:
        versions = faulty[table] if faulty else _validate_versions(shop, table)
        return (
            versions.select(
                "id", "entity_id", explode("altered_columns").alias("column_name")
            )
            .groupBy("entity_id", "column_name")
            .agg(count("*").alias("differing_rows"), F.min("id").alias("first_bad_id"))
        )

    return union_with_table_name(shop.for_each_table(find_altered_columns))


def _validate_versions(shop: Shop, table: VersionedTable) -> DataFrame:
    """Return each version's keys, its interval violations (``broken_rules``) and its ``altered_columns``."""
    end = col("valid_until")
    next_start = col("next_start")
    rules = {
        "negative_length": end < col("valid_from"),
        "left_open": is_open() & next_start.isNotNull(),
        "overlap": end > next_start,
        "gap": end < next_start,
    }
    first_values = {f"first_{name}": group_first(name) for name in table.fixed}
    differs_from_first = {
        name: ~col(name).eqNullSafe(col(f"first_{name}")) for name in table.fixed
    }
    history = shop.history(table).select(
        "id", "entity_id", "valid_from", "valid_until", *table.fixed
    )
    versions = (
        OrderedGroups.of(history, ["entity_id"], ["id"])
        .scan(next_start=lead_value("valid_from"), **first_values)
        .rows()
    )
    return versions.select(
        "id",
        "entity_id",
        _true_condition_names(rules).alias("broken_rules"),
        _true_condition_names(differs_from_first).alias("altered_columns"),
    )


def _true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
