"""Full-history rewrites that repair, compact, split and roll back versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from shopledger.model import VersionedTable
from shopledger.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    lag_value,
    running_count,
)
from shopledger.operators.skew import skew_aware_semi_join, estimate_hot_keys
from shopledger.operators.temporal import asof_join
from shopledger.operators.versions import get_closed_rows, has_positive_duration
from shopledger.scratch import materialize


def find_interval_repairs(history: DataFrame) -> DataFrame:
    """Return versions with an incorrect end time, with their ``old_valid_until`` and corrected ``valid_until``.

    A version should end where the entity's next one starts. The last version keeps its end, unless it precedes its start.
    """
    intervals = history.select(
        "id", "entity_id", "valid_from", col("valid_until").alias("old_valid_until")
    )
    windowed_df = (
        OrderedGroups.of(intervals, ["entity_id"], ["valid_from", "id"])
        .scan(next_start=lead_value("valid_from"))
        .rows()
    )
    old_end = col("old_valid_until")
    expected_end = coalesce(
        "next_start", when(old_end.isNotNull(), greatest(old_end, "valid_from"))
    )
    return windowed_df.select(
        *intervals.columns, expected_end.alias("valid_until")
    ).where(~old_end.eqNullSafe(col("valid_until")))


def compacted(table: VersionedTable, history: DataFrame) -> DataFrame:
    """Merge each run of contiguous versions with identical attributes into one row (gaps and islands).

    Versions without a positive duration are excluded. ``merged_rows`` is the number of versions in the run.
    """
    start_state, end_state = (
        struct(col(bound).alias("at"), *table.attributes)
        for bound in ("valid_from", "valid_until")
    )
    starts_run = col("starts_run")
    ends_run = col("ends_run")
    boundary = struct("id", "valid_from", "number")
    # Once interior rows are filtered out, a run's first row is either its last row or the one immediately before it.
    run_boundaries = (
        OrderedGroups.of(history.where(has_positive_duration()), ["entity_id"], ["id"])
        .scan(
            before=lag_value(end_state),
            after=lead_value(start_state),
            number=running_count(),
        )
        .with_columns(
            starts_run=~start_state.eqNullSafe(col("before")),
            ends_run=~end_state.eqNullSafe(col("after")),
        )
        .where(starts_run | ends_run)
        .scan(edge_before=lag_value(boundary))
    )
    run_start = when(starts_run, boundary).otherwise(col("edge_before"))
    merged_cols = {
        "id": run_start["id"],
        "valid_from": run_start["valid_from"],
        "merged_rows": col("number") - run_start["number"] + 1,
    }
    return (
        run_boundaries.rows()
        .where(ends_run)
        .withColumns(merged_cols)
        .select(*table.columns, "merged_rows")
    )


def roll_back_history(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the history as of a timestamp. ``reopened`` flags the versions that were closed after it."""
    is_reopened = coalesce(col("valid_until") > as_of, lit(False))
    retained_df = history.where(col("valid_from") <= as_of)
    return retained_df.withColumns(
        {"valid_until": when(~is_reopened, col("valid_until")), "reopened": is_reopened}
    )


def split_versions_at_changes(
    table: VersionedTable, history: DataFrame, changes: DataFrame
) -> DataFrame:
    """Split closed versions at change events within their validity interval, omitting unmatched versions and events.

    Each output row is a full version keyed by ``source_id`` and ``piece_no``. Segment 0 is the truncated
    original. Each later segment has the ``change_id`` that starts it and forward-filled attribute values.
    """
    events = changes.select(
        "entity_id", "chg_at", "change_id", *table.tracked
    ).distinct()
    closed_versions = materialize(
        skew_aware_semi_join(get_closed_rows(history), changes, "entity_id")
    )
    hot_keys = estimate_hot_keys(changes, "entity_id")
    matched_df = asof_join(
        events,
        closed_versions,
        "entity_id",
        "chg_at",
        [*table.attributes, "valid_from", "valid_until"],
        hot_keys,
    )
    matched_df = matched_df.withColumn("source_id", col("version.id")).dropna(
        subset="source_id"
    )
    if hot_keys:
        matched_df = materialize(matched_df)
    split_points = OrderedGroups.of(
        matched_df,
        ["entity_id", "source_id"],
        ["chg_at", "change_id"],
        None if hot_keys else {},
    ).scan(
        number=running_count(),
        next_cut=lead_value("chg_at"),
        **{f"set_{name}": last_non_null(name) for name in table.tracked},
    )
    original = col("version")
    truncated_original = original.withField("valid_until", col("chg_at"))
    segment = original.withField("valid_from", col("chg_at"))
    segment = segment.withField(
        "valid_until", coalesce("next_cut", original["valid_until"])
    )
    for name in table.tracked:
        segment = segment.withField(name, coalesce(f"set_{name}", original[name]))
    split_number = col("number").cast("int")
    segment_numbers = when(split_number == 1, array(lit(0), split_number)).otherwise(
        array(split_number)
    )
    is_new_segment = col("piece_no") > 0
    return (
        split_points.rows()
        .withColumn("piece_no", explode(segment_numbers))
        .withColumn(
            "version", when(is_new_segment, segment).otherwise(truncated_original)
        )
        .withColumn("change_id", when(is_new_segment, col("change_id")))
        .select("source_id", "piece_no", "entity_id", "change_id", "version.*")
        .drop("id")
    )
