"""Write versioned history tables to the store.

Closed rows are append-only. Open rows are partitioned by entity id range, and an update rewrites
only the affected partitions, so any reader can use the listed files without a merge step.
A narrow table of dropped keys lets batches avoid scanning closed rows.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, greatest, least, lit, when

from shopledger.model import CLOSING_TIME, VERSIONED_TABLES, VersionedTable
from shopledger.operators.frames import union_by_name
from shopledger.operators.ranges import KeyRangeBounds, key_range_bucket
from shopledger.operators.skew import SALT_COLUMN, estimate_hot_keys, add_salt
from shopledger.operators.versions import (
    get_closed_rows,
    get_dropped_entities,
    is_open,
    next_key_aggregates,
    get_open_rows,
)
from shopledger.sources.shop import (
    CLOSED_PARTITION,
    CURRENT_PARTITION_PREFIX,
    Shop,
    get_current_partitions,
)


class NextKeys(NamedTuple):
    """The next available version id and entity id for a table."""

    id: int
    entity_id: int

    @classmethod
    def after(cls, versions: DataFrame) -> NextKeys:
        return cls(*versions.agg(*next_key_aggregates()).first())

    def beyond(self, versions: DataFrame) -> NextKeys:
        """Return these keys advanced past the highest keys in ``versions``."""
        return NextKeys(*map(max, self, NextKeys.after(versions)))

    def after_numbering(self, versions: DataFrame) -> NextKeys:
        """Return the next available keys after assigning sequential ids to ``versions``."""
        count, max_entity_id = versions.agg(F.count("*"), F.max("entity_id")).first()
        return NextKeys(
            self.id + count,
            max(self.entity_id, max_entity_id + 1) if count else self.entity_id,
        )


def next_keys(shop: Shop, table: VersionedTable) -> NextKeys:
    """Return the next available keys, scanning the history only if no job has recorded them yet."""
    recorded_keys = shop.store.mark(f"next_keys/{table.name}")
    return (
        NextKeys(**recorded_keys)
        if recorded_keys
        else NextKeys.after(shop.history(table))
    )


def record_next_keys(shop: Shop, table: VersionedTable, keys: NextKeys) -> None:
    """Record the next available keys. Every job that adds versions must call this in the same commit."""
    shop.store.set_mark(f"next_keys/{table.name}", keys._asdict())


def get_default_edit_timestamp(shop: Shop, *tables: VersionedTable) -> str:
    """Return the default timestamp for an edit, independent of wall-clock time.

    It is never earlier than any timestamp written by a job or the ``valid_from`` of any open row in ``tables``.
    """
    latest_timestamps = [
        shop.store.mark(f"newest_stamp/{table.name}") for table in VERSIONED_TABLES
    ]
    latest_starts = [
        shop.open_versions(table).agg(F.max("valid_from")).first()[0]
        for table in tables
    ]
    return max(
        str(timestamp)
        for timestamp in (CLOSING_TIME, *latest_timestamps, *latest_starts)
        if timestamp
    )


def get_earliest_change(shop: Shop, table: VersionedTable) -> datetime:
    """Return the earliest timestamp affected by changes to the history since the last ``acknowledge_changes``."""
    return datetime.fromisoformat(
        shop.store.mark(f"earliest_change/{table.name}") or str(datetime.max)
    )


def acknowledge_changes(shop: Shop, table: VersionedTable) -> None:
    shop.store.set_mark(f"earliest_change/{table.name}", None)


def write_history(
    shop: Shop,
    table: VersionedTable,
    versions: DataFrame,
    closed: Column | str = CLOSED_PARTITION,
) -> DataFrame:
    """Overwrite a history table and return the stored rows. ``closed`` sets the partition for closed rows."""
    with shop.store.commit():
        stored_history = shop.store.replace(
            table.history, versions.select(*table.columns), _history_partition(closed)
        )
        shop.store.clear(table.dropped_keys)
        _add_dropped_keys(shop, table, stored_history)
        shop.store.set_mark(f"earliest_change/{table.name}", str(datetime.min))
    return stored_history


def update_history(
    shop: Shop,
    table: VersionedTable,
    versions_to_close: DataFrame | None = None,
    added: DataFrame | None = None,
) -> None:
    """Close the open rows listed in ``versions_to_close`` (``id``, ``entity_id``, ``valid_until``) and append ``added``.

    The first update also imports the source rows into the store.
    """
    store, history = shop.store, shop.history(table)
    end_times = (
        None
        if versions_to_close is None
        else versions_to_close.select("id", "entity_id", "valid_until")
    )
    changes = union_by_name([end_times, added, history.limit(0)])
    key_ranges, imported_partitions = [], {CLOSED_PARTITION: get_closed_rows(history)}
    if store.has(table.history):
        key_ranges, imported_partitions = (
            KeyRangeBounds.of(changes, "entity_id").ranges,
            {},
        )
        if not key_ranges:
            return
    # Closed rows all go to one storage partition, so only open rows need a shuffle.
    added_open, added_closed = (
        (None, None)
        if added is None
        else (get_open_rows(added), get_closed_rows(added))
    )
    open_rows = union_by_name(
        [shop.open_versions(table, key_ranges), added_open]
    ).select(*table.columns)
    output_rows = union_by_name(
        [_repartition_by_key_range(open_rows, end_times), added_closed]
    ).select(*table.columns)

    def write_versions() -> None:
        store.append_unshuffled(
            table.history,
            output_rows,
            _history_partition(),
            get_current_partitions(key_ranges),
            imported_partitions,
        )
        _add_dropped_keys(
            shop, table, shop.history(table) if imported_partitions else changes
        )

    store.together(
        [write_versions, lambda: _record_change_timestamps(shop, table, changes)]
    )


def record_latest_timestamp(
    shop: Shop, table: VersionedTable, timestamp: datetime | str
) -> None:
    shop.store.set_mark(f"newest_stamp/{table.name}", str(timestamp))


def _history_partition(closed: Column | str = CLOSED_PARTITION) -> Column:
    return when(
        is_open(), concat(lit(CURRENT_PARTITION_PREFIX), key_range_bucket("entity_id"))
    ).otherwise(closed)


def _repartition_by_key_range(
    versions: DataFrame, end_times: DataFrame | None
) -> DataFrame:
    """Repartition the open ``versions`` by key range, salting hot ranges across several tasks.

    ``end_times`` are applied with a union and a window in the same shuffle. A join would shuffle every row again.
    """
    df = union_by_name(
        [versions.withColumn("_is_version", lit(True)), end_times]
    ).withColumn("_range", key_range_bucket("entity_id"))
    partition_keys = ["_range"]
    if hot_keys := estimate_hot_keys(df, *partition_keys):
        df = add_salt(df, partition_keys, hot_keys, spread_by="id")
        partition_keys = [*partition_keys, SALT_COLUMN]
    valid_until = F.max("valid_until").over(Window.partitionBy(*partition_keys, "id"))
    return (
        df.repartition(*partition_keys)
        .withColumn("valid_until", valid_until)
        .where("_is_version")
        .select(versions.columns)
    )


def _add_dropped_keys(shop: Shop, table: VersionedTable, versions: DataFrame) -> None:
    shop.store.append(
        table.dropped_keys,
        get_dropped_entities(versions).select("entity_id"),
        key_range_bucket("entity_id"),
    )


def _record_change_timestamps(
    shop: Shop, table: VersionedTable, changes: DataFrame
) -> None:
    validity_columns = "valid_from", "valid_until"
    earliest, latest = changes.agg(
        F.min(least(*validity_columns)), F.max(greatest(*validity_columns))
    ).first()
    if earliest is not None:
        shop.store.set_mark(
            f"earliest_change/{table.name}",
            str(min(earliest, get_earliest_change(shop, table))),
        )
        record_latest_timestamp(
            shop,
            table,
            max(str(latest), shop.store.mark(f"newest_stamp/{table.name}", "")),
        )
