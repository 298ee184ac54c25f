"""Helpers for running streaming queries that commit each micro-batch to the store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shopledger import files
from shopledger.functions.times import interval_literal
from shopledger.model import TABLES, to_ddl
from shopledger.scratch import materialize, temporary_steps
from shopledger.sources.shop import Shop

MAX_DELAY_DAYS = 7


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    Without ``every``, the query processes all available files and stops; with an interval such as
    ``"5 minutes"``, it keeps running. ``files_per_batch`` limits the files per micro-batch, oldest first.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(shop: Shop, table: str, pace: Pace) -> DataFrame:
    """Read a table's source files as a streaming DataFrame."""
    reader = shop.spark.readStream.schema(to_ddl(TABLES[table]))
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # Use a glob pattern so the path can match either a single file or a directory.
    return reader.parquet(f"{shop.source_dir}/{{{table}}}.parquet")


def is_within_allowed_lateness() -> Column:
    """Return a predicate for events that arrived at most ``MAX_DELAY_DAYS`` days after their event time."""
    return col("landed_at") <= col("chg_at") + interval_literal(days=MAX_DELAY_DAYS)


def run_stream(
    shop: Shop,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    pace: Pace,
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream_df`` inside a commit, until the query terminates.

    Spark replays unfinished batches after a restart, so each commit records its batch ID and batches
    that are already committed are skipped. The checkpoint is kept inside the store directory.
    """
    spark = shop.spark
    store = shop.store
    batch_id_key = f"streams/{stream_name}"
    checkpoint_dir = f"{store.root}/checkpoints/{stream_name}"
    if store.mark(batch_id_key) is not None and not files.exists(spark, checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so new micro-batches would be taken for repeated ones"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id > store.mark(batch_id_key, -1):
            with temporary_steps(spark), store.commit():
                process_batch(materialize(batch_df, reader=spark))
                store.set_mark(batch_id_key, batch_id)

    trigger_options = (
        {"processingTime": pace.every} if pace.every else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger_options)
        .start(checkpointLocation=checkpoint_dir)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
