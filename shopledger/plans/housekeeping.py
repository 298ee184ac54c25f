"""Store maintenance: inspect its contents and compact the files produced by many small commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.sources.shop import Shop


def stored_table(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    table: str = "products",
) -> DataFrame:
    """Read one table as of the latest commit, for example to export it to a database or another file format."""
    return Shop(spark, source_dir, store_dir).table(table)


def store_contents(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every folder in the store with its table and segment.

    Folders without a table belong to earlier or incomplete commits. The library never deletes
    them; they may be removed once no job is running on the store.
    """
    store = Shop(spark, source_dir, store_dir).store
    folders = [
        (table, segment, folder)
        for table in store.tables()
        for segment in store.segments(table)
        for folder in store.folders(table, [segment])
    ]
    folders += [(None, None, folder) for folder in store.unused_folders()]
    return spark.createDataFrame(
        folders, "table_name string, segment string, folder string"
    )


def gather_folders(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    max_folders: int = 32,
) -> DataFrame:
    """Compact each segment with more than ``max_folders`` folders into one folder, and list the store's folders.

    Every batch appends a folder to the logs, quarantine tables and closed versions. Compaction does not affect results.
    """
    store = Shop(spark, source_dir, store_dir).store
    for table in store.tables():
        for segment in store.segments(table):
            if len(store.folders(table, [segment])) > max_folders:
                store.gather(table, segment)
    return store_contents(spark, source_dir, store.root)
