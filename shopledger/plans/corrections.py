"""Bulk corrections initiated by the shop. Like any update, they append versions, so old values remain in the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shopledger import model
from shopledger.functions.spelling import normalize_spelling
from shopledger.model import ITEMS, ORDERS, USERS, VersionedTable
from shopledger.operators.versions import get_current_versions
from shopledger.sources import entities
from shopledger.sources.histories import get_default_edit_timestamp
from shopledger.sources.shop import Shop, union_with_table_name

_CANONICAL_VALUES = {
    USERS: {"city": model.CITIES},
    ORDERS: {"status": model.STATUSES, "shipping_city": model.SHIPPING_CITIES},
}


def reprice_open_orders(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    at: str = "",
    status: str = "pending",
) -> DataFrame:
    """Update the items of unpaid orders to current list prices, and return their new versions.

    Items whose product has no positive list price keep their existing unit price. Reruns are idempotent.
    ``at`` defaults to the store's latest timestamp. Items that cannot be updated at an earlier timestamp
    are recorded in ``item_versions_skipped_changes``.
    """
    shop = Shop(spark, source_dir, store_dir)
    sales = shop.sales()
    unpaid_lines = sales.lines().where(col("status") == status)
    priced_lines = sales.with_product(
        unpaid_lines, shop.product_values("price").where(col("price") > 0), "inner"
    )
    outdated_lines = priced_lines.where(~col("unit_price").eqNullSafe(col("price")))
    changes = outdated_lines.select(
        col("item_id").alias("entity_id"), col("price").alias("unit_price")
    )
    return entities.update_entities(shop, ITEMS, changes, at).select(
        *ITEMS.columns, "replaced_id"
    )


def correct_spellings(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, *, at: str = ""
) -> DataFrame:
    """Normalize the city and status spellings of current users and orders, and return their new versions.

    Reports group by exact string, so whitespace or case variants split a group. Values that differ
    from every allowed value by more than case, surrounding spaces or Unicode form are left unchanged.
    ``at`` defaults to the store's latest timestamp. Entities that cannot be updated at an earlier timestamp
    are recorded in ``<history>_skipped_changes``.
    """
    shop = Shop(spark, source_dir, store_dir)
    at = at or get_default_edit_timestamp(shop, *_CANONICAL_VALUES)

    def correct_table(table: VersionedTable) -> DataFrame:
        allowed_by_column = _CANONICAL_VALUES[table]
        normalized_columns = [
            normalize_spelling(col(name), allowed).alias(name)
            for name, allowed in allowed_by_column.items()
        ]
        misspelled = get_current_versions(shop.open_versions(table)).where(
            struct(*normalized_columns) != struct(*allowed_by_column)
        )
        versions = entities.update_entities(
            shop, table, misspelled.select("entity_id", *normalized_columns), at
        )
        return versions.select("id", "entity_id", "replaced_id", *allowed_by_column)

    return union_with_table_name(shop.for_each_table(correct_table, _CANONICAL_VALUES))
