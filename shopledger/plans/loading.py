"""Surrogate key allocation for the initial load of an empty store and for entities created by later batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from shopledger.functions.times import as_utc, timestamp_literal
from shopledger.model import (
    CLOSING_TIME,
    KEY_COLUMNS,
    VALIDITY_COLUMNS,
    VERSIONED_TABLES,
    VersionedTable,
)
from shopledger.operators.edits import build_initial_versions
from shopledger.operators.frames import prepend_literal_columns, union_by_name
from shopledger.operators.ordered import with_row_numbers
from shopledger.operators.skew import lookup
from shopledger.operators.versions import get_current_versions
from shopledger.plans.batches import apply_pending_batches, compute_row_counts_per_batch
from shopledger.scratch import temporary_steps
from shopledger.sources.histories import (
    NextKeys,
    next_keys,
    record_latest_timestamp,
    record_next_keys,
    write_history,
)
from shopledger.sources.seeding import (
    is_from_seed,
    is_seeded,
    record_seed_keys,
    source_keys,
)
from shopledger.sources.shop import Shop, union_with_table_name

ROW_COUNTS_TABLE = "table_sizes"

_SEEDED_AT_MARK = "seeded_at"


def seed_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    at: str = CLOSING_TIME,
) -> DataFrame:
    """Seed an empty store with one open version, valid from ``at``, per current user, order and item in the source.

    Keys are assigned from 1 in source entity id order, and foreign keys are remapped; a foreign key whose
    parent is not loaded becomes null. Returns each new version's keys with its source entity id.
    An already seeded store is left unchanged. Feeds can keep using the source ids, which are
    remapped when the feeds are applied.
    """
    shop = Shop(spark, source_dir, store_dir)
    _seed_if_needed(shop, at)

    def get_seeded_versions(table: VersionedTable, history: DataFrame) -> DataFrame:
        parent_id = col(table.parent_key) if table.parent else lit(None).cast("bigint")
        key_mapping = (
            source_keys(shop, table)
            .where(is_from_seed())
            .select(col("entity_id").alias("id"), "source_entity_id")
        )
        seeded = history.join(key_mapping, "id").withColumn("parent_id", parent_id)
        return seeded.select(
            "id",
            "entity_id",
            "source_entity_id",
            "parent_id",
            "valid_from",
            "valid_until",
        )

    return shop.across_histories(get_seeded_versions)


def seed_then_batches(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    at: str = CLOSING_TIME,
    batches_per_commit: int = 0,
) -> DataFrame:
    """Seed the store if needed, then apply the pending batches, which use the source's keys.

    A new entity gets its table's next entity id, without gaps. Its foreign key is permanently null unless the parent
    was seeded or created no later than the entity. Ignored events are quarantined, and ``table_sizes`` records the
    total and current row counts after the seed and each batch. Returns every version with its ``source_entity_id``.
    """
    shop = Shop(spark, source_dir, store_dir)
    _seed_if_needed(shop, at)
    apply_pending_batches(shop, batches_per_commit)
    row_counts = [
        prepend_literal_columns(_get_seed_row_counts(shop), step="seed"),
        prepend_literal_columns(compute_row_counts_per_batch(shop), step="batch"),
    ]
    shop.store.replace(ROW_COUNTS_TABLE, union_by_name(row_counts))

    def with_source_key(table: VersionedTable, history: DataFrame) -> DataFrame:
        return lookup(history, source_keys(shop, table), "entity_id", spread_by="id")

    attributes = (name for table in VERSIONED_TABLES for name in table.attributes)
    versions = shop.across_histories(with_source_key)
    return versions.select(
        "table_name", *KEY_COLUMNS, "source_entity_id", *attributes, *VALIDITY_COLUMNS
    )


def allocate_keys(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign each create event in the three feeds the next ``id`` and ``entity_id`` of its table, without gaps."""
    shop = Shop(spark, source_dir, store_dir)

    def allocate_table_keys(table: VersionedTable) -> DataFrame:
        start_keys = next_keys(shop, table)
        create_events = (
            shop.source(table.feed)
            .where(col("op") == "create")
            .select("chg_at", "change_id")
            .distinct()
        )
        return with_row_numbers(
            create_events, ["chg_at", "change_id"], "offset", first=0
        ).select(
            "change_id",
            (col("offset") + start_keys.id).alias("id"),
            (col("offset") + start_keys.entity_id).alias("entity_id"),
        )

    return union_with_table_name(shop.for_each_table(allocate_table_keys))


def _get_seed_row_counts(shop: Shop) -> DataFrame:
    aggregates = [
        count_if(is_from_seed()).alias(name) for name in ("total_rows", "current_rows")
    ]
    row_counts = union_with_table_name(
        {table: source_keys(shop, table).agg(*aggregates) for table in VERSIONED_TABLES}
    )
    return row_counts.select(
        timestamp_literal(shop.store.mark(_SEEDED_AT_MARK)).alias("batch_at"), "*"
    )


def _seed_if_needed(shop: Shop, at: str) -> None:
    if is_seeded(shop):
        return
    if any(shop.store.has(table.history) for table in VERSIONED_TABLES):
        raise ValueError(
            f"{shop.store.root} already holds histories and cannot be seeded"
        )
    with temporary_steps(shop.spark):
        _seed(shop, at)


def _seed(shop: Shop, at: str) -> None:
    def build_seed_versions(table: VersionedTable) -> DataFrame:
        entities = get_current_versions(shop.source(table.history)).withColumnRenamed(
            "entity_id", "source_entity_id"
        )
        source_rows = entities.select("source_entity_id", *table.attributes)
        return build_initial_versions(
            source_rows, ["source_entity_id"], timestamp_literal(at)
        )

    def load_table(table: VersionedTable) -> None:
        df = seed_versions[table]
        if table.parent:
            foreign_key = table.parent_key
            parent_keys = seed_versions[table.parent].select(
                col("source_entity_id").alias(foreign_key), col("id").alias("parent")
            )
            df = lookup(df, parent_keys, foreign_key, spread_by="id").withColumn(
                foreign_key, col("parent")
            )
        write_history(shop, table, df)

    def record_keys(table: VersionedTable) -> None:
        row_count = record_seed_keys(shop, table, seed_versions[table])
        record_next_keys(shop, table, NextKeys(row_count + 1, row_count + 1))
        record_latest_timestamp(shop, table, as_utc(at))

    seed_versions = shop.for_each_table(build_seed_versions)
    with shop.store.commit():
        shop.store.together(
            [
                lambda: shop.for_each_table(load_table),
                lambda: shop.for_each_table(record_keys),
            ]
        )
        shop.store.set_mark(_SEEDED_AT_MARK, at)
