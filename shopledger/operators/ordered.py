"""Skew-aware window functions that distribute a hot key's rows across tasks.

Non-skewed groups use a standard window. Rows with hot keys are range-partitioned into slices. Each
slice is evaluated independently, then joined with a carry value from the other slices, such as the
running sum or the preceding value. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from shopledger.operators.frames import union_by_name
from shopledger.operators.skew import HotKeys, estimate_hot_keys, is_hot_key
from shopledger.scratch import materialize

_SLICE_COLUMN = "_slice"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_ROWS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class WindowStep:
    """A window calculation and the logic to merge it across slices.

    ``local`` evaluates it within a window. ``summary`` aggregates a slice, given the sort key.
    ``carry`` computes a slice's carry value from a window over the summaries, and ``stitch`` merges
    that with the local value. ``backward`` steps run in reverse sort order.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    stitch: Callable[[Column, Column, WindowSpec], Column]
    backward: bool = False


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _running_aggregate(
    value: Column | str, agg_fn: Callable, merge_fn: Callable, before: bool
) -> WindowStep:
    return WindowStep(
        local=lambda window: agg_fn(value).over(
            window.rowsBetween(*(_PRECEDING_FRAME if before else _CUMULATIVE_FRAME))
        ),
        summary=lambda sort_key: agg_fn(value),
        carry=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        stitch=lambda local, carry, window: coalesce(
            merge_fn(local, carry), local, carry
        ),
    )


def running_sum(value: Column | str, before: bool = False) -> WindowStep:
    """Compute the cumulative sum, excluding the current row if ``before`` is set. Null until a value is non-null."""
    return _running_aggregate(value, F.sum, lambda local, carry: local + carry, before)


def remaining_sum(value: Column | str) -> WindowStep:
    """Sum the rows following the current row. Null if they have no non-null value."""
    return replace(running_sum(value, before=True), backward=True)


def running_count(condition: Column | None = None, before: bool = False) -> WindowStep:
    """Count rows so far that match ``condition`` (all by default), excluding the current row if ``before`` is set."""
    indicator = lit(1) if condition is None else when(condition, 1)
    step = running_sum(indicator, before)
    return replace(step, local=lambda window: coalesce(step.local(window), lit(0)))


def running_max(value: Column | str, before: bool = False) -> WindowStep:
    return _running_aggregate(value, F.max, greatest, before)


def running_min(value: Column | str, before: bool = False) -> WindowStep:
    return _running_aggregate(value, F.min, least, before)


def group_sum(value: Column | str) -> WindowStep:
    """Compute the sum over the row's entire group."""
    return WindowStep(
        local=lambda window: F.sum(value).over(window.rowsBetween(*_FULL_FRAME)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_FULL_FRAME)
        ),
        stitch=lambda local, carry, window: carry,
    )


def group_first(value: Column | str) -> WindowStep:
    """Get the value from the group's first row, even if it is null."""
    return WindowStep(
        local=lambda window: F.first(value).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda summary, window: F.first(summary).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        stitch=lambda local, carry, window: carry,
    )


def _offset_step(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> WindowStep:
    return WindowStep(
        local=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_fn(value, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        stitch=lambda local, carry, window: when(
            offset_fn(_SLICE_COLUMN).over(window).isNull(), carry
        ).otherwise(local),
    )


def lag_value(value: Column | str) -> WindowStep:
    """Get the value from the previous row."""
    return _offset_step(value, lag, max_by)


def lead_value(value: Column | str) -> WindowStep:
    """Get the value from the next row."""
    return _offset_step(value, lead, min_by)


def _non_null_step(
    value: Column | str,
    window_fn: Callable,
    boundary_fn: Callable,
    frame: tuple[int, int],
    merge_fn: Callable,
) -> WindowStep:
    return WindowStep(
        local=lambda window: window_fn(value, ignorenulls=True).over(
            window.rowsBetween(*frame)
        ),
        summary=lambda sort_key: boundary_fn(
            value, when(_to_column(value).isNotNull(), sort_key)
        ),
        carry=lambda summary, window: window_fn(summary, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        stitch=merge_fn,
    )


def last_non_null(value: Column | str) -> WindowStep:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return _non_null_step(
        value,
        last,
        max_by,
        _CUMULATIVE_FRAME,
        lambda local, carry, window: coalesce(local, carry),
    )


def first_non_null(value: Column | str) -> WindowStep:
    """Get the first non-null value among the rows preceding the current row."""
    return _non_null_step(
        value,
        F.first,
        min_by,
        _PRECEDING_FRAME,
        lambda local, carry, window: coalesce(carry, local),
    )


def next_non_null(value: Column | str) -> WindowStep:
    """Get the first non-null value following the current row."""

    def lead_ignoring_nulls(column: Column) -> Column:
        return call_function("lead", column, lit(1), lit(None), lit(True))

    return WindowStep(
        local=lambda window: lead_ignoring_nulls(_to_column(value)).over(window),
        summary=lambda sort_key: min_by(
            value, when(_to_column(value).isNotNull(), sort_key)
        ),
        carry=lambda summary, window: lead_ignoring_nulls(summary).over(window),
        stitch=lambda local, carry, window: coalesce(local, carry),
    )


def _build_window(
    keys: Sequence[str], order_by: Sequence[str], step: WindowStep
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(desc(name) if step.backward else name for name in order_by)
    )


def _count_written_slices(materialized_df: DataFrame) -> int:
    """Count the range partitions left after adaptive query execution. Each was written as one file."""
    return max(1, len(materialized_df.inputFiles()))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Chained scans share one shuffle of the non-skewed groups."""

    keys: Sequence[str]
    order: Sequence[str]
    plain: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot: HotKeys | None = None,
        costly: bool = False,
    ) -> OrderedGroups:
        """Group by high-cardinality keys, a few of which may be hot. ``order_by`` is ascending and should have no ties per group.

        Isolating hot keys reads ``df`` three times. Set ``costly`` to materialize it first when there are any.
        """
        hot = estimate_hot_keys(df, *keys) if hot is None else hot
        if not hot:
            return cls(keys, order_by, df, None)
        if costly:
            df = materialize(df)
        hot_groups = cls.in_slices(df.where(is_hot_key(keys, hot)), keys, order_by)
        return replace(hot_groups, plain=df.where(~is_hot_key(keys, hot)))

    @classmethod
    def in_slices(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition a bounded number of groups that may all be large. Empty ``keys`` means one global group."""
        return cls(
            keys,
            order_by,
            None,
            df.repartitionByRange(*keys, *order_by).withColumn(
                _SLICE_COLUMN, spark_partition_id()
            ),
        )

    def scan(self, **steps: WindowStep) -> OrderedGroups:
        """Add one column per window step."""
        plain = sliced = None
        if self.plain is not None:
            plain = self._scan_groups(self.plain, self.keys, steps)
        if self.sliced is not None:
            sliced = self._scan_slices(steps)
        return replace(self, plain=plain, sliced=sliced)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return self._map(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> OrderedGroups:
        return self._map(lambda df: df.where(condition))

    def rows(self) -> DataFrame:
        return union_by_name(
            [
                self.plain,
                None if self.sliced is None else self.sliced.drop(_SLICE_COLUMN),
            ]
        )

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        plain, sliced = (
            None if df is None else transform(df) for df in (self.plain, self.sliced)
        )
        return replace(self, plain=plain, sliced=sliced)

    def _scan_groups(
        self, df: DataFrame, keys: Sequence[str], steps: dict[str, WindowStep]
    ) -> DataFrame:
        return df.withColumns(
            {
                name: step.local(_build_window(keys, self.order, step))
                for name, step in steps.items()
            }
        )

    def _scan_slices(self, steps: dict[str, WindowStep]) -> DataFrame:
        # Range boundaries are resampled on each evaluation, so materialize the slices before reading them twice.
        df = materialize(self.sliced)
        slice_keys = [*self.keys, _SLICE_COLUMN]
        num_slices = _count_written_slices(df)
        if num_slices == 1:
            return self._scan_groups(df, slice_keys, steps)
        summary_df = df.groupBy(*slice_keys).agg(
            *(
                step.summary(struct(*self.order)).alias(f"_carry_{name}")
                for name, step in steps.items()
            )
        )
        carry_df = summary_df.select(
            struct(*slice_keys).alias("_piece"),
            *(
                step.carry(
                    col(f"_carry_{name}"),
                    _build_window(self.keys, [_SLICE_COLUMN], step),
                ).alias(f"_carry_{name}")
                for name, step in steps.items()
            ),
        )
        # Partition directly by slice id, since hash partitioning would put some slices in the same task.
        partitioned_df = df.repartitionById(num_slices, _SLICE_COLUMN)
        # Safe to broadcast: each key spans consecutive slices, so there are at most (slices + hot keys) carry rows.
        joined_df = partitioned_df.join(
            broadcast(carry_df), struct(*slice_keys) == col("_piece")
        )
        output_cols = {}
        for name, step in steps.items():
            window = _build_window(slice_keys, self.order, step)
            output_cols[name] = step.stitch(
                step.local(window), col(f"_carry_{name}"), window
            )
        return joined_df.withColumns(output_cols).drop(*carry_df.columns)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers starting at ``first``, ordered by ``order_by``. The result is materialized.

    Each range partition numbers its own rows, and only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    row_counts = (
        dict(indexed_df.groupBy(_SLICE_COLUMN).count().collect())
        if _count_written_slices(indexed_df) > 1
        else {}
    )
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=first,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col(_SLICE_COLUMN)
    ]
    return indexed_df.withColumn(
        output_col, partition_offset + col(output_col) % _ROWS_PER_PARTITION
    ).drop(_SLICE_COLUMN)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank as ``place``. Spark limits each group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)
