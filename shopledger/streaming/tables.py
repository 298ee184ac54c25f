"""Streaming state tables, partitioned by key range so that a micro-batch rewrites only the ranges it affects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_date

from shopledger.operators.frames import union_by_name
from shopledger.operators.ranges import RANGE_BITS, KeyRangeBounds, key_range_bucket
from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.sources.store import Store

# Date keys are bucketed into ranges of eight days.
_DAY_RANGE_BITS = 3


@dataclass(frozen=True)
class LiveTable:
    """A table whose rows are read and replaced by ``key``, a non-null integer or date column."""

    name: str
    key: str
    schema: str

    def read(self, store: Store) -> DataFrame:
        return store.read(self.name) if store.has(self.name) else self.empty(store)

    def empty(self, store: Store) -> DataFrame:
        return store.spark.read.schema(self.schema).parquet()

    def part(self, store: Store, keys_df: DataFrame) -> TableSlice:
        """Return the slice of the table for the keys in ``keys_df``."""
        return TableSlice(self, store, keys_df.select(self.key).distinct())

    def start_with(self, store: Store, initial_df: DataFrame) -> None:
        """Initialize the table from ``initial_df`` if it does not exist yet."""
        if not store.has(self.name):
            self.part(store, initial_df).replace(initial_df)


class TableSlice:
    """A subset of a ``LiveTable``'s keys. ``rows`` holds their stored rows, or None if their key ranges are empty."""

    def __init__(self, table: LiveTable, store: Store, keys: DataFrame):
        self._table, self._store = table, store
        is_date = keys.dtypes == [(table.key, "date")]
        self._number: Column = unix_date(table.key) if is_date else col(table.key)
        self._bits = _DAY_RANGE_BITS if is_date else RANGE_BITS
        self._ranges = set(store.segments(table.name))
        if self._ranges:
            self._ranges &= set(
                KeyRangeBounds.of(keys, self._number, self._bits).ranges
            )
        self.rows = self._neighbours = None
        if self._ranges:
            stored_df = store.read(table.name, self._ranges)
            hot_keys = estimate_hot_keys(stored_df, table.key)
            self.rows = lookup(stored_df, keys, table.key, "left_semi", hot_keys)
            self._neighbours = lookup(stored_df, keys, table.key, "left_anti", hot_keys)

    def replace(self, df: DataFrame) -> None:
        """Overwrite all rows for this slice's keys with ``df``. Missing columns are filled with nulls."""
        empty_df = self._table.empty(self._store)
        merged_df = union_by_name([df, self._neighbours, empty_df]).select(
            empty_df.columns
        )
        self._store.append(
            self._table.name,
            merged_df,
            key_range_bucket(self._number, self._bits),
            replacing=self._ranges,
        )


def record_keys_and_find_duplicates(
    store: Store,
    table: str,
    batch: DataFrame,
    id_col: str,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Record a micro-batch's keys in ``table`` and return those seen before. Recorded keys never expire.

    A key consists of the sender-assigned ``id_col`` and any ``scope_cols``.
    """
    keys = batch.select(*scope_cols, id_col)
    seen = LiveTable(table, id_col, keys.schema.toDDL()).part(store, keys)
    seen.replace(union_by_name([keys, seen.rows]).distinct())
    return keys.limit(0) if seen.rows is None else seen.rows


def deduplicate_batch(
    store: Store, table: str, batch: DataFrame, id_col: str
) -> DataFrame:
    """Return the distinct rows whose ``id_col`` is new to ``table``. Rows sharing an ID must be exact duplicates."""
    return batch.distinct().join(
        record_keys_and_find_duplicates(store, table, batch, id_col),
        id_col,
        "left_anti",
    )
