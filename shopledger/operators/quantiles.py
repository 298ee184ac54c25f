"""Exact quantiles from cumulative counts. Spark's built-in ``percentile`` collects all of a group's values in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from shopledger.operators.ordered import OrderedGroups, group_sum, running_sum


def with_positions(value_counts: OrderedGroups, count_col: str) -> DataFrame:
    """Add each value's position range within its sorted group, given its frequency in ``count_col``.

    The range is zero-based, from ``first_position`` (inclusive) to ``end_position`` (exclusive).
    ``positions`` is the group's total count.
    """
    cumulative_df = value_counts.scan(
        end_position=running_sum(count_col), positions=group_sum(count_col)
    ).rows()
    return cumulative_df.withColumn(
        "first_position", col("end_position") - col(count_col)
    )


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate over ``with_positions`` output that selects the value at ``position``."""
    return F.max(
        when(
            (col("first_position") <= position) & (position < col("end_position")),
            col(value_col),
        )
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate over ``with_positions`` output that computes a linearly interpolated quantile."""
    position = (col("positions") - 1) * probability
    lower, upper = (
        value_at(value_col, round_fn(position)).cast("double")
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(position - floor(position))
