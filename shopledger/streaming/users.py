"""Streaming jobs on the user change feed: latest contact details per user and profile change bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shopledger.functions.measures import bigint_or_zero
from shopledger.functions.times import interval_literal
from shopledger.model import USERS
from shopledger.operators.events import get_current_state
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import OrderedGroups, last_non_null, running_max
from shopledger.operators.skew import HotKeys, estimate_hot_keys, lookup
from shopledger.scratch import materialize
from shopledger.sources.shop import Shop
from shopledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    is_within_allowed_lateness,
    read_stream,
    run_stream,
)
from shopledger.streaming.tables import LiveTable, deduplicate_batch

# Per user: the origin (initial history version or create event) and the latest change to each contact column.
CONTACTS = LiveTable(
    "user_contacts",
    "entity_id",
    "entity_id bigint, changes bigint, changed_at timestamp_ntz, origin struct<from_feed: boolean, "
    "start: timestamp_ntz, change_id: bigint, email: string, telephone: string, city: string>, "
    + ", ".join(
        f"{name} struct<chg_at: timestamp_ntz, change_id: bigint, value: string>"
        for name in USERS.tracked
    ),
)
SESSIONS = LiveTable(
    "profile_change_sessions",
    "entity_id",
    "entity_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, changes bigint, email_changes bigint",
)

_BUFFERED_CHANGES = LiveTable(
    "user_contact_changes_waiting",
    "entity_id",
    "entity_id bigint, chg_at timestamp_ntz, change_id bigint, email string, telephone string, city string",
)
_SEEN_EVENTS_TABLE = "user_contact_events"
_SEEN_CHANGES_TABLE = "profile_change_events"


def stream_current_users(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's latest email, telephone and city. Late-arriving changes never overwrite newer values.

    Users are initialized from the source's user history, or else from their first create event. Changes are
    merged into the table as they arrive. A change with no preceding origin is buffered if an earlier create
    event may still arrive, and dropped if the user came from the history.
    """
    shop = Shop(spark, source_dir, store_dir)
    store = shop.store
    CONTACTS.start_with(store, _get_origins_from_history(shop.source(USERS.history)))

    def process_batch(batch: DataFrame) -> None:
        new_changes = deduplicate_batch(
            store, _SEEN_EVENTS_TABLE, batch.where(col("op") == "change"), "change_id"
        )
        contacts = CONTACTS.part(store, batch)
        buffered = _BUFFERED_CHANGES.part(store, batch)
        users = materialize(
            _merge_contacts(
                union_by_name(
                    [
                        contacts.rows,
                        _get_origins_from_creates(batch),
                        CONTACTS.empty(store),
                    ]
                )
            )
        )
        origins = users.select("entity_id", "origin.start", "origin.from_feed")
        hot_keys = estimate_hot_keys(union_by_name([batch, buffered.rows]), "entity_id")
        changes = lookup(
            union_by_name([new_changes, buffered.rows]),
            origins,
            "entity_id",
            hot=hot_keys,
            spread_by="change_id",
        )
        should_apply = (col("chg_at") >= col("start")).eqNullSafe(True)
        should_buffer = ~should_apply & ~col("from_feed").eqNullSafe(False)
        store.together(
            [
                lambda: contacts.replace(
                    _merge_contacts(
                        union_by_name(
                            [users, _to_contact_rows(changes.where(should_apply))]
                        )
                    )
                ),
                lambda: buffered.replace(changes.where(should_buffer)),
            ]
        )

    feed = read_stream(shop, USERS.feed, pace).where(col("op").isin(*USERS.ops))
    run_stream(
        shop,
        CONTACTS.name,
        feed.select("entity_id", "op", "chg_at", "change_id", *USERS.tracked),
        process_batch,
        pace,
    )
    initialized_users = CONTACTS.read(store).where(col("origin.start").isNotNull())
    return initialized_users.select(
        "entity_id",
        *(
            coalesce(f"{name}.value", f"origin.{name}").alias(name)
            for name in USERS.tracked
        ),
        bigint_or_zero("changes").alias("changes"),
        coalesce("changed_at", "origin.start").alias("updated_at"),
    )


def stream_change_bursts(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    gap_hours: int = 6,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Detect bursts: two or more profile changes to one account, each within ``gap_hours`` of the previous one.

    Sessions are stored in a table and merged with each micro-batch, so a burst is visible while still
    in progress, and a late change that bridges two sessions merges them. Changes that arrive more
    than a week after their event time are ignored.
    """
    shop = Shop(spark, source_dir, store_dir)
    store = shop.store

    def process_batch(batch: DataFrame) -> None:
        new_changes = deduplicate_batch(store, _SEEN_CHANGES_TABLE, batch, "change_id")
        stored_sessions = SESSIONS.part(store, batch)
        hot_keys = estimate_hot_keys(
            union_by_name([batch, stored_sessions.rows]), "entity_id"
        )
        stored_sessions.replace(
            merge_sessions(
                union_by_name([new_changes, stored_sessions.rows]), gap_hours, hot_keys
            )
        )

    feed = read_stream(shop, USERS.feed, pace)
    changes = feed.where((col("op") == "change") & is_within_allowed_lateness()).select(
        "change_id",
        "entity_id",
        col("chg_at").alias("first_at"),
        col("chg_at").alias("last_at"),
        lit(1).alias("changes"),
        col("email").isNotNull().cast("int").alias("email_changes"),
    )
    run_stream(shop, SESSIONS.name, changes, process_batch, pace)
    return SESSIONS.read(store).where(col("changes") > 1)


def merge_sessions(sessions: DataFrame, gap_hours: int, hot_keys: HotKeys) -> DataFrame:
    """Merge each account's sessions that overlap or are at most ``gap_hours`` apart."""
    aggregations = [
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in ("changes", "email_changes")),
    ]
    sessions_by_start = sessions.groupBy("entity_id", "first_at").agg(*aggregations)
    is_within_gap = col("first_at") <= col("reached") + interval_literal(
        hours=gap_hours
    )
    sessionized = (
        OrderedGroups.of(
            sessions_by_start, ["entity_id"], ["first_at"], hot_keys, costly=True
        )
        .scan(reached=running_max("last_at", before=True))
        .scan(start=last_non_null(when(is_within_gap, None).otherwise(col("first_at"))))
    )
    return (
        sessionized.rows()
        .groupBy("entity_id", col("start").alias("first_at"))
        .agg(*aggregations)
    )


def _origin_sort_key(from_feed: bool, start: Column, change_id: Column) -> Column:
    """Build the origin struct. The minimum takes precedence: history first, then the earliest create event."""
    sort_fields = (
        lit(from_feed).alias("from_feed"),
        start.alias("start"),
        change_id.alias("change_id"),
    )
    return struct(*sort_fields, *USERS.tracked).alias("origin")


def _get_origins_from_history(history: DataFrame) -> DataFrame:
    """Return an origin for each user in the history, with a null ``start`` if the user has no current version."""
    start = when(col("id").isNotNull(), col("valid_from"))
    return get_current_state(history).select(
        "entity_id", _origin_sort_key(False, start, lit(None).cast("bigint"))
    )


def _get_origins_from_creates(events: DataFrame) -> DataFrame:
    return events.where(col("op") == "create").select(
        "entity_id", _origin_sort_key(True, col("chg_at"), col("change_id"))
    )


def _to_contact_rows(changes: DataFrame) -> DataFrame:
    def to_versioned_value(name: str) -> Column:
        return when(
            col(name).isNotNull(),
            struct("chg_at", "change_id", col(name).alias("value")),
        ).alias(name)

    audit_cols = lit(1).alias("changes"), col("chg_at").alias("changed_at")
    return changes.select(
        "entity_id", *audit_cols, *map(to_versioned_value, USERS.tracked)
    )


def _merge_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("entity_id").agg(
        F.sum("changes").alias("changes"),
        F.min("origin").alias("origin"),
        *(F.max(name).alias(name) for name in ("changed_at", *USERS.tracked)),
    )
