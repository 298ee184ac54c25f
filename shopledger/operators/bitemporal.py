"""Bitemporal history: each event's ``valid_until`` as known at each arrival time.

An event is valid until the next event known at that time. An arriving event therefore takes its
``valid_until`` from its nearest known successor and revises that of its nearest known
predecessor. Both neighbours are found by merge-sort-style divide and conquer: in blocks of 2, 4, 8, ...
events, each half is matched against the other in arrival order. This costs O(n log n) for an
entity with n events, compared with O(n^2) for a self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from shopledger.functions.bits import bit_length, is_odd, shift_right
from shopledger.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    lag_value,
    running_count,
    running_max,
    running_min,
)
from shopledger.operators.skew import HotKeys
from shopledger.scratch import materialize

# Events of a very large entity go through roughly this many times as many block levels as typical events.
LARGE_ENTITY_WEIGHT = 10


def build_bitemporal_periods(
    events: DataFrame,
    order_by: Sequence[str],
    value_columns: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return one row per event and maximal period (``known_from`` to ``known_until``) with an unchanged ``valid_until``.

    ``events`` must have ``entity_id``, ``chg_at``, ``landed_at`` and ``value_columns``. ``order_by`` must start
    with ``chg_at`` and be unique within an entity. ``hot_keys`` identifies the skewed entities.
    """
    indexed = OrderedGroups.of(
        events, ["entity_id"], order_by, hot_keys, costly=True
    ).scan(place=running_count(before=True), events=group_sum(lit(1)))
    revisions = _compute_valid_until_revisions(
        materialize(indexed.rows()) if hot_keys else indexed.rows(),
        value_columns,
        hot_keys,
    )
    revision = struct("place", "valid_until")
    deduplicated = (
        OrderedGroups.of(
            revisions, ["entity_id"], ["place", "known_from"], hot_keys, costly=True
        )
        .scan(before=lag_value(revision))
        .where(~revision.eqNullSafe(col("before")))
        .scan(after=lead_value(struct("place", "known_from")))
    )
    known_until = when(col("after.place") == col("place"), col("after.known_from"))
    periods = deduplicated.rows().withColumn("known_until", known_until)
    event_fields = (f"event.{name}" for name in value_columns)
    return periods.select(
        "entity_id", *event_fields, "valid_until", "known_from", "known_until"
    )


def _compute_valid_until_revisions(
    indexed: DataFrame, value_columns: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Compute each event's ``valid_until`` as of every arrival time that affects it."""
    level = explode(sequence(lit(0), bit_length(col("events") - 1) - 1))
    blocks = indexed.withColumns(
        {"event": struct("place", *value_columns), "level": level}
    ).withColumn("block", shift_right(col("place"), col("level") + 1))
    in_second_half = is_odd(shift_right(col("place"), col("level")))
    scanned = OrderedGroups.of(
        blocks,
        ["entity_id", "level", "block"],
        ["landed_at", "place"],
        None if hot_keys else {},
    ).scan(
        last_of_first_half=running_max(when(~in_second_half, col("event"))),
        start_of_second_half=running_min(when(in_second_half, col("chg_at"))),
    )
    neighbours = (
        scanned.rows()
        .groupBy("entity_id", "event", "chg_at", "landed_at")
        .agg(
            F.max(when(in_second_half, col("last_of_first_half"))).alias("predecessor"),
            F.min(when(~in_second_half, col("start_of_second_half"))).alias(
                "valid_until"
            ),
        )
    )
    event_revision = struct("event", "valid_until")
    predecessor_revision = struct(
        col("predecessor").alias("event"), col("chg_at").alias("valid_until")
    )
    revisions = inline(array(event_revision, predecessor_revision))
    return (
        neighbours.select("entity_id", col("landed_at").alias("known_from"), revisions)
        .where(col("event").isNotNull())
        .groupBy("entity_id", "event", "known_from")
        .agg(F.min("valid_until").alias("valid_until"))
        .withColumn("place", col("event.place"))
    )
