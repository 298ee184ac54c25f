"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopledger.llm.arrays import sizes_to_offsets, run_offsets

# Intermediate arrays are many times larger than their input; at this chunk size they still fit in the CPU cache.
CHUNK_BYTES = 1 << 18

Columns = Sequence[Sequence]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``chunk_bytes``. ``func`` must yield lists of columns matching ``schema``."""
    build_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, chunk_bytes):
                yield from map(build_batch, func(chunk))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but chunks hold complete groups of the bigint ``key``, and ``func`` also receives their offsets.

    This batches many small groups into one call. The caller must ensure that group sizes are bounded.
    """
    build_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            for chunk in split_batch(
                batch, chunk_bytes, run_offsets(batch[key].to_numpy())
            ):
                yield from map(
                    build_batch, func(chunk, run_offsets(chunk[key].to_numpy()))
                )

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def split_batch(
    batch: pa.RecordBatch,
    chunk_bytes: int = CHUNK_BYTES,
    split_points: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of about ``chunk_bytes``, only at ``split_points`` if given.

    A chunk may exceed the target by less than the size of its last row or group.
    """
    row_sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.binary(),
            pa.string(),
            pa.large_binary(),
            pa.large_string(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    split_points = np.arange(len(batch) + 1) if split_points is None else split_points
    for start, end in pairwise(
        split_points[
            run_offsets(sizes_to_offsets(row_sizes)[split_points[:-1]] // chunk_bytes)
        ]
    ):
        yield batch.slice(start, end - start)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch
