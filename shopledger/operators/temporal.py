"""Temporal joins for histories in which versions may overlap and one entity may have very many of them.

A join on the entity with a range condition compares every fact of an entity with every one of its
versions. These operators sort or block by time instead, so their cost scales with the size of their
input and output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from shopledger.functions.bits import bit_length, is_odd, shift_right
from shopledger.functions.times import (
    timestamp_literal,
    microseconds_between,
    min_timestamp,
)
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    running_max,
    running_sum,
)
from shopledger.operators.skew import (
    HotKeys,
    merge_hot_keys,
    skew_aware_semi_join,
    estimate_hot_keys,
    is_hot_key,
    lookup,
)
from shopledger.operators.versions import has_positive_duration, is_open
from shopledger.scratch import materialize

BLOCK_JOIN_THRESHOLD = 256

# Sentinel offset in microseconds, later than any timestamp.
_MAX_TICK = 1 << 60


def get_validity_boundaries(versions: DataFrame) -> DataFrame:
    """Emit a row ``at`` the start (``step`` 1) and, if closed, the end (-1) of each version with a positive duration."""
    steps = when(is_open(), array(lit(1))).otherwise(array(lit(1), lit(-1)))
    boundaries = versions.where(has_positive_duration()).withColumn(
        "step", explode(steps)
    )
    return boundaries.withColumn(
        "at", when(col("step") == 1, col("valid_from")).otherwise(col("valid_until"))
    )


def build_timeline(
    history: DataFrame, value_cols: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Build a non-overlapping timeline with one row per entity and timestamp ``at`` where a version starts or ends.

    ``version`` is a struct of the ``id`` and ``value_cols`` of the version active from then until
    ``next_at``: the one with the highest id if there are several, and null if there is none.
    """
    hot = estimate_hot_keys(history, "entity_id") if hot is None else hot
    fields = dict.fromkeys(["id", "valid_until", *value_cols])
    versions = history.where(has_positive_duration()).withColumn(
        "version", struct(*fields)
    )
    starting_version = when(col("step") == 1, col("version"))
    boundaries = get_validity_boundaries(versions).select(
        "entity_id", "at", "id", "step", starting_version.alias("version")
    )
    scanned = OrderedGroups.of(boundaries, ["entity_id"], ["at", "id"], hot).scan(
        newest=running_max("version"),
        in_force=running_sum("step"),
        next_at=lead_value("at"),
    )
    # Use the latest version so far while it is active. A search is only needed if an older one ends after it.
    is_latest_active = col("newest.valid_until").isNull() | (
        col("newest.valid_until") > col("at")
    )
    change_points = materialize(
        scanned.rows()
        .where(~col("at").eqNullSafe(col("next_at")))
        .select(
            "entity_id",
            "at",
            "next_at",
            when(is_latest_active, col("newest")).alias("version"),
            (~is_latest_active & (col("in_force") > 0)).alias("outlived"),
        )
    )
    unresolved = change_points.where("outlived").select("entity_id", "at", "next_at")
    resolved = (
        None
        if unresolved.isEmpty()
        else materialize(_add_highest_active_version(unresolved, versions, hot))
    )
    return union_by_name(
        [change_points.where(~col("outlived")).drop("outlived"), resolved]
    )


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``version`` to each fact: the ``id`` and ``value_cols`` of entity ``key``'s version active at ``time_col``.

    Facts and version changes are unioned and sorted per entity, and the latest change is forward-filled
    onto each fact. ``hot`` holds the hot keys of the facts.
    """
    hot_entities = estimate_hot_keys(history, "entity_id")
    hot = estimate_hot_keys(facts, key) if hot is None else hot
    changes = build_timeline(history, value_cols, hot_entities).select(
        col("entity_id").alias(key),
        col("at").alias(time_col),
        struct("version").alias("_change"),
    )
    # Changes sort before facts with the same timestamp. The hash lets tied facts be split across slices.
    combined = union_by_name(
        [facts.withColumn("_turn", xxhash64(*facts.columns)), changes]
    )
    filled = OrderedGroups.of(
        combined, [key], [time_col, "_turn"], merge_hot_keys(hot, hot_entities)
    ).scan(_last=last_non_null("_change"))
    return (
        filled.rows()
        .where(col("_turn").isNotNull())
        .select(*facts.columns, "_last.version")
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    crowded_versions: int = BLOCK_JOIN_THRESHOLD,
) -> DataFrame:
    """Join versions on ``key`` where their validity intervals overlap. Each pair is valid for the intersection.

    The two sides must share no column names except ``key``, ``valid_from`` and ``valid_until``. A key with
    few versions on either side uses an equi-join, which is salted if the other side has very many.
    Keys with more than ``crowded_versions`` versions on both sides are joined by time block.
    """
    left, right = (
        side.where(has_positive_duration()).withColumnsRenamed(
            {"valid_from": f"_{name}_from", "valid_until": f"_{name}_until"}
        )
        for name, side in (("left", left), ("right", right))
    )
    many_to_many_keys = _find_many_to_many_keys(left, right, key, crowded_versions)
    hot = [estimate_hot_keys(side, key) for side in (left, right)]
    if many_to_many_keys is None:
        pairs = _two_sided_salted_join(left, right, key, *hot)
    else:
        equi_join_inputs, block_join_inputs = (
            [
                lookup(side, many_to_many_keys, key, how, side_hot_keys)
                for side, side_hot_keys in zip((left, right), hot)
            ]
            for how in ("left_anti", "left_semi")
        )
        pairs = union_by_name(
            [
                _two_sided_salted_join(*equi_join_inputs, key, *hot),
                _block_join(*map(materialize, block_join_inputs), key),
            ]
        )
    intersections = pairs.withColumns(
        {
            "valid_from": greatest("_left_from", "_right_from"),
            "valid_until": least("_left_until", "_right_until"),
        }
    )
    return intersections.where(has_positive_duration()).drop(
        "_left_from", "_left_until", "_right_from", "_right_until"
    )


def _add_highest_active_version(
    change_points: DataFrame, versions: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add the highest ``version`` active at each change point, regardless of how the versions overlap.

    Uses a centred interval tree: time is bisected recursively, and each version is split at the first
    midpoint it crosses. Each segment then extends from within a block to that block's inner edge, so a
    running maximum towards the edge finds the highest version covering a point.
    """

    def locate_in_block(tick: Column) -> Column:
        block = shift_right(tick, col("level"))
        return struct(
            block.alias("block"),
            when(is_odd(block), -tick).otherwise(tick).alias("position"),
        )

    def to_ticks(time_col: str) -> Column:
        return coalesce(
            microseconds_between(min_timestamp(), col(time_col)), lit(_MAX_TICK)
        )

    first, last = col("first"), col("last")
    segments = materialize(
        skew_aware_semi_join(
            versions.select("entity_id", "valid_from", "valid_until", "version"),
            change_points,
            "entity_id",
            hot,
        )
        .withColumns(
            {"first": to_ticks("valid_from"), "last": to_ticks("valid_until") - 1}
        )
        .withColumn("level", bit_length(first.bitwiseXOR(last)) - 1)
        .select(
            "entity_id",
            "version",
            "version.id",
            "level",
            inline(array(locate_in_block(first), locate_in_block(last))),
        )
    )
    levels = segments.select("entity_id", "level").distinct()
    probes = lookup(
        change_points.withColumn("tick", to_ticks("at")),
        levels,
        "entity_id",
        "inner",
        hot,
    ).select(
        *change_points.columns, "level", inline(array(locate_in_block(col("tick"))))
    )
    partition_cols = ["entity_id", "level", "block"]
    order_cols = ["position", "at", "id"]
    scanned = OrderedGroups.of(
        union_by_name([segments, probes]),
        partition_cols,
        order_cols,
        None if hot else {},
    ).scan(best=running_max("version"))
    return (
        scanned.rows()
        .dropna(subset="at")
        .groupBy(*change_points.columns)
        .agg(F.max("best").alias("version"))
    )


def _find_many_to_many_keys(
    left: DataFrame, right: DataFrame, key: str, threshold: int
) -> DataFrame | None:
    """Return keys with over ``threshold`` rows on both sides, or None. Checking the right side is usually enough."""
    frequent_left, frequent_right = (
        side.groupBy(key).count().where(col("count") > threshold)
        for side in (left, right)
    )
    if frequent_right.isEmpty():
        return None
    many_to_many_keys = materialize(
        frequent_left.join(frequent_right, key, "left_semi").select(key)
    )
    return None if many_to_many_keys.isEmpty() else many_to_many_keys


def _two_sided_salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_left: HotKeys, hot_right: HotKeys
) -> DataFrame:
    """Equi-join inputs where a key may be hot on either side, provided it has few rows on the other."""
    if not hot_right:
        return lookup(left, right, key, "inner", hot_left)
    is_hot_on_right = is_hot_key([key], hot_right)
    return union_by_name(
        [
            lookup(left, right.where(~is_hot_on_right), key, "inner", hot_left),
            lookup(
                right.where(is_hot_on_right),
                left.where(is_hot_on_right),
                key,
                "inner",
                hot_right,
            ),
        ]
    )


def _block_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join intervals by time block. Each overlapping pair, where one contains the other's start, is found exactly once."""
    starts = union_by_name(
        side.select(col(f"_{name}_from").alias("at"))
        for name, side in (("left", left), ("right", right))
    )
    min_start, max_start = starts.agg(F.min("at"), F.max("at")).first()
    span_seconds = int((max_start - min_start).total_seconds()) + 1

    def to_offset_seconds(time_col: str) -> Column:
        return least(
            floor(
                microseconds_between(timestamp_literal(min_start), col(time_col))
                / 1_000_000
            ),
            lit(span_seconds),
        )

    def join_starts_to_intervals(
        points: DataFrame, intervals: DataFrame, point_side: str, interval_side: str
    ) -> DataFrame:
        # An interval is the union of at most two aligned blocks per power of two, and a point lies in one of each size.
        start = col("_start")
        end = col("_end")
        level = col("_level")
        low = -shift_right(-start, level)
        high = shift_right(end, level)
        blocks = (
            intervals.withColumns(
                {
                    "_start": to_offset_seconds(f"_{interval_side}_from"),
                    "_end": to_offset_seconds(f"_{interval_side}_until") + 1,
                }
            )
            .withColumn(
                "_level", explode(sequence(lit(0), bit_length(end - start) - 1))
            )
            .where(low < high)
            .withColumn(
                "_block",
                explode(array(when(is_odd(low), low), when(is_odd(high), high - 1))),
            )
            .dropna(subset="_block")
            .drop("_start", "_end")
        )
        probes = (
            points.withColumn("_start", to_offset_seconds(f"_{point_side}_from"))
            .withColumn(
                "_level", explode(sequence(lit(0), lit(span_seconds.bit_length())))
            )
            .withColumn("_block", shift_right(start, level))
        )
        # Force a sort-merge join: Spark's size estimate ignores the fan-out and would lead to a broadcast.
        pairs = lookup(
            probes, blocks.hint("shuffle_merge"), [key, "_level", "_block"], "inner"
        )
        return pairs.drop("_start", "_level", "_block")

    left_is_later = col("_left_from") >= col("_right_from")
    return union_by_name(
        [
            join_starts_to_intervals(left, right, "left", "right").where(left_is_later),
            join_starts_to_intervals(right, left, "right", "left").where(
                ~left_is_later
            ),
        ]
    )
