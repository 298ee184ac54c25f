"""Access to the source and stored tables for a single job run."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopledger.model import (
    ITEMS,
    ORDERS,
    TABLES,
    USERS,
    VERSIONED_TABLES,
    VersionedTable,
    to_ddl,
)
from shopledger.operators.frames import prepend_literal_columns, union_by_name
from shopledger.operators.sales import Sales
from shopledger.operators.versions import get_open_rows
from shopledger.scratch import new_scratch_dir
from shopledger.session import Result
from shopledger.sources.store import Store

# A stored history table has one partition of closed rows, plus one partition of open rows per entity ID range.
CURRENT_PARTITION_PREFIX = "current-"
CLOSED_PARTITION = "closed"


class Shop:
    """Reads each table from the store if a job has written it, falling back to the source directory.

    The source directory is read-only and holds one Parquet file or directory per table, ``<table>.parquet``.
    If ``store_dir`` is omitted, the run uses a new, empty store under the shared scratch directory.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.source_dir = str(source_dir).rstrip("/")
        self.store = Store(spark, store_dir or new_scratch_dir(spark, "store").path)

    def source(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLES[name])).parquet(
            f"{self.source_dir}/{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        return self.store.read(name) if self.store.has(name) else self.source(name)

    def history(self, table: VersionedTable) -> DataFrame:
        return self.table(table.history)

    def open_versions(
        self, table: VersionedTable, key_ranges: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the open rows, covering at least ``key_ranges`` if given, without scanning the closed partition."""
        if not self.store.has(table.history):
            return get_open_rows(self.source(table.history))
        partitions = (
            self.store.segments(table.history)
            if key_ranges is None
            else get_current_partitions(key_ranges)
        )
        return self.store.read(
            table.history,
            [name for name in partitions if name.startswith(CURRENT_PARTITION_PREFIX)],
        )

    @property
    def users(self) -> DataFrame:
        return self.history(USERS)

    @property
    def orders(self) -> DataFrame:
        return self.history(ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.history(ITEMS)

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    def sales(self) -> Sales:
        return Sales(self.history)

    def product_values(self, *columns: str) -> DataFrame:
        """Select product catalogue columns, with ``product_id`` as the join key for items."""
        return self.products.withColumnRenamed("id", "product_id").select(
            "product_id", *columns
        )

    def across_histories(
        self, transform: Callable[[VersionedTable, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each history table and union the results with a leading ``table_name`` column."""
        return union_with_table_name(
            {table: transform(table, self.history(table)) for table in VERSIONED_TABLES}
        )

    def for_each_table(
        self,
        func: Callable[[VersionedTable], Result],
        tables: Collection[VersionedTable] = VERSIONED_TABLES,
    ) -> dict[VersionedTable, Result]:
        """Run ``func`` concurrently on each table (users, orders and items by default) in a single commit."""
        return dict(
            zip(tables, self.store.together(partial(func, table) for table in tables))
        )

    def rebuild(
        self, builders: Mapping[str, Callable[..., DataFrame]], *builder_args: object
    ) -> list[str]:
        """Overwrite each table with ``builder(shop, *builder_args)`` in a single commit and return the table names."""

        def rebuild_table(name: str) -> None:
            self.store.replace(name, builders[name](self, *builder_args))

        self.store.together(partial(rebuild_table, name) for name in builders)
        return list(builders)


def get_current_partitions(key_ranges: Iterable[str]) -> list[str]:
    return [f"{CURRENT_PARTITION_PREFIX}{key_range}" for key_range in key_ranges]


def union_with_table_name(
    dfs_by_table: Mapping[VersionedTable, DataFrame],
) -> DataFrame:
    """Union per-table DataFrames, adding a leading ``table_name`` column."""
    return union_by_name(
        prepend_literal_columns(df, table_name=table.name)
        for table, df in dfs_by_table.items()
    )
