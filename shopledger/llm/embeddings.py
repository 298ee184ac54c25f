"""Near-duplicate embedding detection using exact, tiled comparison with PCA-based pruning.

Unit vectors are rotated so that their leading dimensions carry the most variance. Each tile (a pair of
blocks) accumulates dot products over those dimensions first. The remainder is bounded by the product of
the two suffix norms, so vectors that can no longer reach the threshold are pruned. Vectors are sorted
into blocks by their first principal component, and block pairs too far apart on it are skipped.

Every similar pair is found, but pairs are never emitted: a tile returns a link count and a connected component
per vector. The cost is quadratic in the number of distinct vectors where the first principal component does
not separate them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    exists,
    explode,
    first,
    floor,
    forall,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shopledger.llm.arrays import column_to_matrix, union_edges
from shopledger.llm.steps import (
    adaptive_join,
    run_and_materialize,
    deterministic_uniform,
)
from shopledger.llm.tasks import Columns, map_chunks
from shopledger.operators.components import find_connected_components
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import with_row_numbers
from shopledger.scratch import materialize
from shopledger.session import get_shuffle_partitions

# Fractions of the dimensions after which vectors that cannot reach the threshold are pruned.
_PRUNING_STAGES = (0, 0.125, 0.375, 0.625)
# Margin for rounding error, since the bounds are computed in single precision.
_PRUNING_TOLERANCE = 1e-3
_SUBTILE_SIZE = 512


def find_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_size: int = 8192,
    sample_size: int = 10_000,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. Each connected
    component is identified by its lowest vec_id, and that vector is kept. Vectors that are null, empty or zero, or
    contain a null or non-finite value, have no links. Rows with a null vec_id have no links or component and are kept.
    Vectors of different lengths never link. Duplicate rows count as one vector, and different vectors with the same
    vec_id share a component. Other columns are ignored, and empty input returns no rows. The rotation is fitted on at
    most ``sample_size`` vectors; like ``block_size``, this affects performance but not the result.
    """
    content_hash = struct(
        xxhash64("embedding").alias("high"), xxhash64(lit(1), "embedding").alias("low")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    node = col("vec_id").cast("bigint").alias("node")
    hashed = vectors.select(
        node, "embedding", when(is_valid, content_hash).alias("content")
    )

    def assign_components() -> DataFrame:
        node_hashes = materialize(hashed.drop("embedding"))
        by_hash = hashed.dropna(subset="content").groupBy("content")
        unique_vectors = by_hash.agg(
            F.min("node").alias("first"), first("embedding").alias("embedding")
        )
        copy_counts = node_hashes.groupBy("content").agg(
            count_distinct("node").alias("copies")
        )
        unique_vectors = materialize(unique_vectors.join(copy_counts, "content"))
        tile_links = materialize(
            _compare_blocks(unique_vectors, threshold, block_size, sample_size)
        )
        duplicate_links = unique_vectors.select(
            "content", "first", (col("copies") - 1).alias("links")
        ).where("links > 0")
        link_counts = (
            union_by_name([tile_links, duplicate_links])
            .groupBy("content", "first")
            .agg(F.sum("links").alias("links"))
        )
        nodes = materialize(
            adaptive_join(node_hashes, materialize(link_counts), "content")
        )
        edges = (
            nodes.select("node", "first")
            .union(tile_links.select("first", "parent"))
            .toDF("node", "parent")
        )
        with_components = adaptive_join(
            nodes,
            find_connected_components(edges.where(col("node") != col("parent"))),
            "node",
        )
        return with_components.select(
            col("node").alias("vec_id"),
            coalesce("links", lit(0)).alias("n_links"),
            coalesce("parent", "node").alias("component_id"),
            col("parent").isNull().alias("kept"),
        )

    return run_and_materialize(vectors.sparkSession, assign_components)


def _compare_blocks(
    unique_vectors: DataFrame, threshold: float, block_size: int, sample_size: int
) -> DataFrame:
    """Return the link count and lowest connected id of each linked vector, per tile."""
    axes = _compute_principal_axes(unique_vectors, sample_size)
    fields = ", ".join(f"{name} {dtype}" for name, dtype in unique_vectors.dtypes)
    projected = map_chunks(
        unique_vectors, partial(_project, axes), f"{fields}, length int, lead double"
    )
    numbered = with_row_numbers(
        materialize(projected), ["length", "lead", "content"], "number", first=0
    )
    blocked = numbered.withColumn("block", floor(col("number") / block_size))
    tiles = _build_tiles(
        blocked, reach=math.sqrt(max(0, 2 - 2 * threshold)) + _PRUNING_TOLERANCE
    )
    tile_blocks = materialize(
        tiles.withColumn("block", explode(array_distinct(array("left", "right"))))
    )
    tile_vectors = adaptive_join(
        blocked.drop("lead", "number"),
        tile_blocks,
        ["length", "block"],
        "inner",
        hot={},
    )
    tile_keys = ["length", "left", "right"]
    schema = "content struct<high: bigint, low: bigint>, first bigint, links bigint, parent bigint"
    repartitioned = tile_vectors.repartition(
        get_shuffle_partitions(unique_vectors.sparkSession), *tile_keys
    )
    return repartitioned.groupBy(*tile_keys).applyInArrow(
        lambda tile: _compare_tile(tile, axes, threshold), schema
    )


def _compute_principal_axes(unique_vectors: DataFrame, sample_size: int) -> np.ndarray:
    """Fit principal axes to vectors of the most common length. Returns them as columns, by descending second moment."""
    length_counts = unique_vectors.groupBy(size("embedding").alias("length")).count()
    length, count = length_counts.orderBy(desc("count"), "length").first() or (0, 1)
    sampled = unique_vectors.where(
        (size("embedding") == length)
        & (deterministic_uniform("content") < sample_size / count)
    )
    embeddings = (
        sampled.select("embedding")
        .limit(sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(embeddings):
        return np.eye(length)
    unit_vectors = _Vectors(
        column_to_matrix(embeddings), np.eye(length)
    ).rotated.astype(float)
    return np.linalg.eigh(unit_vectors.T @ unit_vectors)[1][:, ::-1]


def _project(axes: np.ndarray, chunk: pa.RecordBatch) -> Iterator[Columns]:
    lengths = pc.list_value_length(chunk["embedding"]).to_numpy()
    for length in np.unique(lengths):
        rows = chunk.filter(lengths == length)
        yield [
            *rows.columns,
            np.full(len(rows), length),
            _Vectors(column_to_matrix(rows["embedding"]), axes).rotated[:, 0],
        ]


def _build_tiles(blocked: DataFrame, reach: float) -> DataFrame:
    """Pair each block with itself and any later block that may start within distance ``reach`` of its end."""
    blocks = blocked.groupBy("length", "block").agg(
        ceil(F.max("lead") * 1e6).alias("end")
    )
    length_window = Window.partitionBy("length")
    range_window = length_window.orderBy("end").rangeBetween(
        Window.unboundedPreceding, math.ceil(reach * 1e6)
    )
    last_block = least(
        F.max("block").over(range_window) + 1, F.max("block").over(length_window)
    )
    ranges = materialize(
        blocks.select("length", col("block").alias("left"), last_block.alias("last"))
    )
    return ranges.repartition("left").select(
        "length", "left", explode(sequence("left", "last")).alias("right")
    )


class _Vectors:
    """Exact vectors (scaled by a power of two to avoid overflow) and their unit-norm rotations onto the principal axes.

    Vectors whose dimensionality does not match the axes are not rotated.
    """

    def __init__(self, values: np.ndarray, axes: np.ndarray):
        values = values.astype(float)
        self.exact = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.exact, axis=1)
        unit_vectors = self.exact / self.norms[:, None]
        self.rotated = (
            unit_vectors @ axes if len(axes) == unit_vectors.shape[1] else unit_vectors
        ).astype(np.float32)
        self.cuts = sorted(
            {
                math.ceil(fraction * unit_vectors.shape[1])
                for fraction in _PRUNING_STAGES
            }
        )
        self.suffix_norms = {
            start: np.linalg.norm(self.rotated[:, start:], axis=1)
            for start in self.cuts
        }

    def links(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs, with ``left`` < ``right``, whose cosine similarity is at least ``threshold``."""
        dot_products = np.zeros((len(left), len(right)), np.float32)
        for start, end in pairwise(self.cuts):
            dot_products += (
                self.rotated[left, start:end] @ self.rotated[right, start:end].T
            )
            upper_bound = np.multiply.outer(
                self.suffix_norms[end][left], self.suffix_norms[end][right]
            )
            upper_bound += dot_products
            is_candidate = upper_bound >= threshold - _PRUNING_TOLERANCE
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            if not rows.any():
                return left[:0], right[:0]
            if rows.sum() * columns.sum() < is_candidate.size // 2:
                left = left[rows]
                right = right[columns]
                dot_products = dot_products[rows][:, columns]
        similarities = (
            self.exact[left]
            @ self.exact[right].T
            / np.multiply.outer(self.norms[left], self.norms[right])
        )
        rows, columns = np.nonzero(
            (similarities >= threshold) & (left[:, None] < right)
        )
        return left[rows], right[columns]


def _compare_tile(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    tile = tile.sort_by("block")
    vectors = _Vectors(column_to_matrix(tile["embedding"].combine_chunks()), axes)
    ids, copy_counts, blocks = (
        tile[name].to_numpy() for name in ("first", "copies", "block")
    )
    side_indices = [
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    ]
    link_counts = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for left, right in product(
        *(
            np.split(side, range(_SUBTILE_SIZE, len(side), _SUBTILE_SIZE))
            for side in side_indices
        )
    ):
        if left[0] <= right[0]:
            left, right = vectors.links(left, right, threshold)
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            root = union_edges(root, left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, root, ids)
    result = pa.table(
        {
            "content": tile["content"],
            "first": ids,
            "links": link_counts,
            "parent": min_ids[root],
        }
    )
    return result.filter(link_counts > 0)
