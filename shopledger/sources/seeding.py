"""Map the source keys used by change feeds to the surrogate keys of a seeded store.

Each history table has a mapping table from ``source_entity_id`` to ``entity_id``. It also holds the
timestamps of each entity's create event, which are null for seeded entities. An unseeded store
uses the source keys directly, so no mapping is stored or applied.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from shopledger.model import EVENT_HEADER_COLUMNS, USERS, VersionedTable
from shopledger.operators.events import BY_EVENT_TIME
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import with_row_numbers
from shopledger.operators.ranges import KeyRangeBounds
from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.scratch import materialize
from shopledger.sources.histories import next_keys, record_next_keys
from shopledger.sources.shop import Shop

Feeds = Mapping[VersionedTable, DataFrame]

_TIMESTAMP_COLUMNS = ("landed_at", "chg_at")


def is_seeded(shop: Shop) -> bool:
    return shop.store.has(USERS.source_keys)


def source_keys(shop: Shop, table: VersionedTable) -> DataFrame:
    return shop.store.read(table.source_keys)


def is_from_seed() -> Column:
    """Return a predicate matching the ``source_keys`` rows of seeded entities."""
    return col("chg_at").isNull()


def record_seed_keys(
    shop: Shop, table: VersionedTable, seeded_entities: DataFrame
) -> int:
    """Store the ``source_entity_id`` to ``entity_id`` mapping and return the number of entities."""
    null_timestamps = (
        lit(None).cast(EVENT_HEADER_COLUMNS[name]).alias(name)
        for name in _TIMESTAMP_COLUMNS
    )
    return shop.store.replace(
        table.source_keys,
        seeded_entities.select("source_entity_id", "entity_id", *null_timestamps),
    ).count()


def assign_surrogate_keys(shop: Shop, feeds: Feeds, order_by: Sequence[str]) -> Feeds:
    """Record surrogate keys for newly created entities and return the feeds mapped to surrogate keys.

    A parent table missing from ``feeds`` gets keys for all its landed create events, so its feed can be applied later.
    """
    if not is_seeded(shop):
        return feeds
    feeds_with_parents = {
        table.parent: shop.source(table.parent.feed) for table in feeds if table.parent
    } | dict(feeds)

    def record_new_keys(table: VersionedTable) -> None:
        new_keys = _generate_surrogate_keys(
            shop, table, feeds_with_parents[table], order_by
        )
        shop.store.append(table.source_keys, new_keys)
        _reserve_keys(shop, table, new_keys)

    shop.for_each_table(record_new_keys, feeds_with_parents)
    return shop.for_each_table(
        lambda table: _map_to_surrogate_keys(
            table, feeds[table], partial(source_keys, shop), order_by
        ),
        feeds,
    )


def preview_surrogate_keys(
    shop: Shop, table: VersionedTable, events: DataFrame
) -> DataFrame:
    """Map events to the surrogate keys they would get if all landed feeds were applied now, without recording them."""

    def build_key_mapping(key_table: VersionedTable) -> DataFrame:
        return union_by_name(
            [
                source_keys(shop, key_table),
                _generate_surrogate_keys(
                    shop, key_table, shop.source(key_table.feed), BY_EVENT_TIME
                ),
            ]
        )

    return (
        _map_to_surrogate_keys(table, events, build_key_mapping, BY_EVENT_TIME)
        if is_seeded(shop)
        else events
    )


def release_keys_after(shop: Shop, table: VersionedTable, cutoff: Column) -> None:
    """Release the surrogate keys of entities created after ``cutoff``."""
    if is_seeded(shop):
        retained_keys = source_keys(shop, table).where(
            is_from_seed() | (col("chg_at") <= cutoff)
        )
        _reserve_keys(shop, table, shop.store.replace(table.source_keys, retained_keys))


def _generate_surrogate_keys(
    shop: Shop, table: VersionedTable, feed: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Generate the next consecutive entity ids for unmapped source keys, ordered by their first create event."""
    sort_columns = [name for name in order_by if name in EVENT_HEADER_COLUMNS]
    creates = feed.where(col("op") == "create").withColumnRenamed(
        "entity_id", "source_entity_id"
    )
    first_creates = creates.groupBy("source_entity_id").agg(
        F.min(struct(*dict.fromkeys([*sort_columns, *_TIMESTAMP_COLUMNS]))).alias(
            "first"
        )
    )
    existing_keys = source_keys(shop, table).where(
        KeyRangeBounds.of(creates, "source_entity_id").covers("source_entity_id")
    )
    unmapped_keys = first_creates.select("source_entity_id", "first.*").join(
        existing_keys, "source_entity_id", "left_anti"
    )
    return with_row_numbers(
        unmapped_keys, sort_columns, "entity_id", next_keys(shop, table).entity_id
    ).select(existing_keys.columns)


def _reserve_keys(shop: Shop, table: VersionedTable, keys: DataFrame) -> None:
    next_available = next_keys(shop, table)
    max_entity_id = keys.agg(F.max("entity_id")).first()[0] or 0
    record_next_keys(
        shop,
        table,
        next_available._replace(
            entity_id=max(next_available.entity_id, max_entity_id + 1)
        ),
    )


def _map_to_surrogate_keys(
    table: VersionedTable,
    feed: DataFrame,
    get_key_mapping: Callable[[VersionedTable], DataFrame],
    order_by: Sequence[str],
) -> DataFrame:
    """Replace the feed's source keys with surrogate keys and materialize the result.

    Unmapped ids are made negative so that they cannot collide with stored ids and remain identifiable in the
    quarantine table. A foreign key becomes null unless its parent was seeded, or created no later than the event.
    """

    def join_key_mapping(
        df: DataFrame, join_key: str, key_table: VersionedTable
    ) -> DataFrame:
        pruned_mapping = get_key_mapping(key_table).where(
            KeyRangeBounds.of(feed, join_key).covers("source_entity_id")
        )
        key_lookup = pruned_mapping.select(
            col("source_entity_id").alias(join_key),
            struct("entity_id", *_TIMESTAMP_COLUMNS).alias("found"),
        )
        return lookup(df, key_lookup, join_key, hot=estimate_hot_keys(feed, join_key))

    unmapped_id = when(col("entity_id") > 0, -col("entity_id")).otherwise(
        col("entity_id")
    )
    mapped = join_key_mapping(feed, "entity_id", table).withColumn(
        "entity_id", coalesce("found.entity_id", unmapped_id)
    )
    if table.parent:
        parent_created_later = array(
            *(
                col("found")[name] > col(name)
                for name in _TIMESTAMP_COLUMNS
                if name in order_by
            )
        )
        parent_id = when(array_contains(parent_created_later, True), None).otherwise(
            col("found.entity_id")
        )
        mapped = join_key_mapping(
            mapped.drop("found"), table.parent_key, table.parent
        ).withColumn(table.parent_key, parent_id)
    return materialize(mapped.select(feed.columns))
