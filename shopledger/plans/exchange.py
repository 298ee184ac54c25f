"""Data exchange with other systems: parse and ingest their version exports, and export rows or a change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from shopledger.functions.json_values import (
    json_type,
    json_object_as_map,
    with_parsed_json,
)
from shopledger.model import ORDERS, VERSIONED_TABLES, VersionedTable
from shopledger.operators.deliveries import deduplicate_arrivals
from shopledger.operators.frames import prepend_literal_columns, union_by_name
from shopledger.operators.ordered import OrderedGroups, lead_value, running_count
from shopledger.operators.versions import is_open
from shopledger.scratch import materialize
from shopledger.sources.exports import to_export_rows, parse_exports
from shopledger.sources.histories import next_keys, record_next_keys, update_history
from shopledger.sources.seeding import is_seeded
from shopledger.sources.shop import Shop

EXPORT_LOG_TABLE = "version_exports_log"
EXPORT_QUARANTINE_TABLE = "version_exports_quarantine"


def parse_order_exports(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse order exports into typed rows with UTC timestamps, reporting validation errors in ``problem``."""
    exports = Shop(spark, source_dir, store_dir).source("version_exports")
    parsed = parse_exports(
        exports.where(col("table_name") == ORDERS.name).distinct(), [ORDERS]
    )
    return parsed.select("export_id", *ORDERS.columns, "problem")


def store_version_exports(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge exported rows into the three history tables: new ids are appended, and stored open rows can be closed.

    A version takes its values from its first valid export and is closed by the first with a ``valid_until``; a
    closed version is never reopened or closed again. Returns every version's keys and validity interval with
    an ``outcome``: appended, closed or kept. Invalid exports are quarantined, and previously processed
    exports are skipped. Raises ``ValueError`` for a seeded store, because exports reference the source's version ids.
    """
    shop = Shop(spark, source_dir, store_dir)
    if is_seeded(shop):
        raise ValueError(
            f"{shop.store.root} was seeded with new ids, which the exports do not know"
        )
    new_exports = deduplicate_arrivals(
        shop.source("version_exports"),
        shop.store.read_if_any(EXPORT_LOG_TABLE),
        "export_id",
    )
    is_invalid = col("problem").isNotNull()
    exports = materialize(
        parse_exports(new_exports, VERSIONED_TABLES).withColumn(
            "payload", when(is_invalid, col("payload"))
        )
    )
    quarantined = exports.where(is_invalid).select(
        *new_exports.columns, col("problem").alias("reason")
    )
    *merged, _, _ = shop.store.together(
        [
            *(
                partial(_merge_exports, shop, table, exports.where(~is_invalid))
                for table in VERSIONED_TABLES
            ),
            lambda: shop.store.append(EXPORT_QUARANTINE_TABLE, quarantined),
            lambda: shop.store.append(
                EXPORT_LOG_TABLE, exports.select("export_id", "problem")
            ),
        ]
    )
    return union_by_name(merged)


def payload_schema_drift(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each top-level key and JSON type in the exported rows, with first-seen and last-seen timestamps.

    A payload that is not a JSON object is counted under the empty key with type ``invalid``.
    """
    exports = Shop(spark, source_dir, store_dir).source("version_exports").distinct()
    fields = coalesce(
        json_object_as_map(col("row")), create_map(lit(""), lit(None).cast("variant"))
    )
    exploded = with_parsed_json(exports, "payload", "row").select(
        "table_name", "exported_at", explode(fields).alias("json_key", "value")
    )
    value_type = when(col("value").isNull(), "invalid").otherwise(
        json_type(col("value"))
    )
    return exploded.groupBy(
        "table_name", "json_key", value_type.alias("json_type")
    ).agg(
        count("*").alias("exports"),
        F.min("exported_at").alias("first_seen"),
        F.max("exported_at").alias("last_seen"),
    )


def export_order_rows(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the order history as JSON Lines in the exchange format, and return the written rows."""
    shop = Shop(spark, source_dir, store_dir)
    return shop.store.replace(
        "order_export", to_export_rows(ORDERS, shop.orders), file_format="json"
    )


def history_to_feed(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Convert the order history to a change feed of create, change and drop events, sequenced per order."""
    return build_change_feed(ORDERS, Shop(spark, source_dir, store_dir).orders)


def reset_processed_exports(shop: Shop) -> None:
    """Mark all valid exports as pending again. Reprocessing an export that is still applied is a no-op."""
    if shop.store.has(EXPORT_LOG_TABLE):
        shop.store.replace(
            EXPORT_LOG_TABLE, shop.store.read(EXPORT_LOG_TABLE).dropna(subset="problem")
        )


def build_change_feed(table: VersionedTable, history: DataFrame) -> DataFrame:
    """Emit a create for each entity's first version, a change for each later one, and a drop if the last is closed."""
    numbered = (
        OrderedGroups.of(history, ["entity_id"], ["id"])
        .scan(number=running_count(), next_id=lead_value("id"))
        .rows()
    )
    version_no = col("number")

    def build_event(seq: Column, op: Column, timestamp_column: str) -> Column:
        return struct(
            seq.alias("seq"), op.alias("op"), col(timestamp_column).alias("chg_at")
        )

    upsert_event = build_event(
        version_no, when(version_no == 1, "create").otherwise("change"), "valid_from"
    )
    drop_event = build_event(version_no + 1, lit("drop"), "valid_until")
    events = when(
        col("next_id").isNull() & ~is_open(), array(upsert_event, drop_event)
    ).otherwise(array(upsert_event))
    ops_by_attribute = {
        name: ["create"] if name in table.fixed else ["create", "change"]
        for name in table.attributes
    }
    return numbered.select("*", inline(events)).select(
        "entity_id",
        "seq",
        "op",
        "chg_at",
        col("id").alias("version_id"),
        *(
            when(col("op").isin(ops), col(name)).alias(name)
            for name, ops in ops_by_attribute.items()
        ),
    )


def _merge_exports(
    shop: Shop, table: VersionedTable, valid_exports: DataFrame
) -> DataFrame:
    versions = (
        valid_exports.where(col("table_name") == table.name)
        .groupBy("id")
        .agg(
            *(
                min_by(name, "export_id").alias(name)
                for name in ("entity_id", *table.attributes, "valid_from")
            ),
            min_by("valid_until", when(~is_open(), col("export_id"))).alias(
                "valid_until"
            ),
        )
    )
    stored = shop.history(table).select(
        "id", is_open().alias("stored_open"), col("entity_id").alias("stored_entity")
    )
    outcome = when(col("stored_open").isNull(), "appended").when(
        col("stored_open") & ~is_open(), "closed"
    )
    changes = materialize(
        versions.join(stored, "id", "left")
        .withColumn("outcome", outcome)
        .dropna(subset="outcome")
    )
    rows_to_append = changes.where(col("outcome") == "appended")
    record_next_keys(shop, table, next_keys(shop, table).beyond(rows_to_append))
    rows_to_close = changes.where(col("outcome") == "closed").withColumn(
        "entity_id", col("stored_entity")
    )
    update_history(shop, table, rows_to_close, rows_to_append)
    merged = (
        shop.history(table)
        .join(changes.select("id", "outcome"), "id", "left")
        .fillna({"outcome": "kept"})
    )
    return prepend_literal_columns(
        merged.select("id", "entity_id", "valid_from", "valid_until", "outcome"),
        table_name=table.name,
    )
