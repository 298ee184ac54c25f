"""Erasure of PII (names and contact details) for long-inactive users."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, regexp_extract, struct, when
from pyspark.sql.types import StructField, StructType

from shopledger.functions.times import timestamp_literal
from shopledger.model import ORDERS, PERSONAL_COLUMNS, USERS
from shopledger.operators.frames import union_by_name
from shopledger.operators.skew import lookup
from shopledger.plans.exchange import EXPORT_QUARANTINE_TABLE
from shopledger.scratch import materialize
from shopledger.sources.histories import write_history
from shopledger.sources.seeding import preview_surrogate_keys, is_seeded, source_keys
from shopledger.sources.shop import Shop
from shopledger.streaming.users import CONTACTS

_log = logging.getLogger(__name__)

# Name suffixes of the streaming tables that identify users by source key, even in a seeded store.
_SOURCE_KEYED_TABLE_PATTERNS = ("_waiting", "_out_of_turn", CONTACTS.name)


def erase_inactive_users(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: str = "2025-01-01 00:00:00",
) -> DataFrame:
    """Erase names and contact details from every version of the users last active before ``cutoff``.

    Keys, validity intervals and orders are preserved. The same commit erases these users' PII from all other tables:
    quarantine, dimension and streaming tables. Returns the user history with ``last_active_at`` and ``erased``.

    Directories from earlier commits still contain the old values, since the library never deletes from a store.
    They are listed in a warning and must be removed to complete the erasure. The source directory is not modified.
    """
    shop = Shop(spark, source_dir, store_dir)
    store = shop.store
    activity = materialize(
        get_last_activity(shop).withColumn(
            "erased", col("last_active_at") < timestamp_literal(cutoff)
        )
    )
    inactive_users = activity.where("erased").select("entity_id")
    pii_tables = [
        name
        for name in store.tables()
        if name == EXPORT_QUARANTINE_TABLE or _has_pii_columns(store.read(name).schema)
    ]
    with store.commit():
        if not inactive_users.isEmpty():
            store.together(
                partial(_erase_in_table, shop, name, inactive_users)
                for name in pii_tables
            )
        if not store.has(USERS.history):
            write_history(
                shop, USERS, without_personal_data(shop.users, inactive_users)
            )
    if stale_dirs := [
        path for path in store.unused_folders() if path.split("/")[-2] in pii_tables
    ]:
        _log.warning(
            "remove these folders of earlier commits to complete the erasure: %s",
            " ".join(stale_dirs),
        )
    return lookup(shop.users, activity, "entity_id", spread_by="id").select(
        *USERS.columns, "last_active_at", "erased"
    )


def get_last_activity(shop: Shop) -> DataFrame:
    """Return the latest ``valid_from`` or event timestamp for each user in the history, including their orders."""
    activity_dfs = []
    for table, key in ((USERS, "entity_id"), (ORDERS, "user_id")):
        user_id = col(key).alias("entity_id")
        feed = preview_surrogate_keys(shop, table, shop.source(table.feed))
        activity_dfs.append(
            shop.history(table).select(
                user_id, "valid_from", lit(table is USERS).alias("is_stored")
            )
        )
        activity_dfs.append(feed.select(user_id, col("chg_at").alias("valid_from")))
    last_active_at = F.max("valid_from").alias("last_active_at")
    users = (
        union_by_name(activity_dfs)
        .groupBy("entity_id")
        .agg(last_active_at, bool_or("is_stored").alias("is_stored"))
    )
    return users.where("is_stored").drop("is_stored")


def without_personal_data(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Null out PII columns, including nested fields, where ``entity_id`` (``user_id`` if absent) is in ``users``."""
    flagged_df = _add_erased_flag(
        rows, col("entity_id" if "entity_id" in rows.columns else "user_id"), users
    )
    return flagged_df.select(
        *(
            _redact_field(col(field.name), field).alias(field.name)
            for field in rows.schema
        )
    )


def _erase_in_table(shop: Shop, name: str, users: DataFrame) -> None:
    if is_seeded(shop):
        source_user_ids = (
            source_keys(shop, USERS)
            .join(users, "entity_id")
            .select(col("source_entity_id").alias("entity_id"))
        )
        if name.endswith(_SOURCE_KEYED_TABLE_PATTERNS):
            users = source_user_ids
        elif name == USERS.quarantine:
            # Events that arrived before the user's create event are quarantined under the negative source key.
            users = users.union(source_user_ids.select(-F.abs("entity_id"))).distinct()
    redact = (
        _redact_payloads if name == EXPORT_QUARANTINE_TABLE else without_personal_data
    )
    shop.store.rewrite(name, lambda rows: redact(rows, users))


def _redact_payloads(exports: DataFrame, users: DataFrame) -> DataFrame:
    """Null out payloads that contain a PII field and either belong to one of ``users`` or have no parsable user id.

    Quarantined payloads may not be valid JSON, so they are matched as text.
    """
    user_id = regexp_extract(
        "payload", r'"entity_id"\s*:\s*"?(-?\d+)"?\s*[,}]', 1
    ).try_cast("bigint")
    should_redact = col("payload").rlike("|".join(PERSONAL_COLUMNS)) & (
        col("_erased") | user_id.isNull()
    )
    flagged_df = _add_erased_flag(exports, user_id, users)
    return flagged_df.withColumn(
        "payload", when(~should_redact, col("payload"))
    ).select(exports.columns)


def _add_erased_flag(rows: DataFrame, user_id: Column, users: DataFrame) -> DataFrame:
    users_to_erase = users.select(
        col("entity_id").alias("_user"), lit(True).alias("_erased")
    )
    return lookup(rows.withColumn("_user", user_id), users_to_erase, "_user").fillna(
        {"_erased": False}
    )


def _has_pii_columns(schema: StructType) -> bool:
    return any(name in PERSONAL_COLUMNS for name in schema.names)


def _redact_field(column: Column, field: StructField) -> Column:
    if field.name in PERSONAL_COLUMNS:
        return when(~col("_erased"), column)
    if isinstance(field.dataType, StructType) and _has_pii_columns(field.dataType):
        redacted_fields = (
            _redact_field(column[subfield.name], subfield).alias(subfield.name)
            for subfield in field.dataType
        )
        return when(column.isNotNull(), struct(*redacted_fields))
    return column
