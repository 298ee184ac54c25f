"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

Documents with identical shingle sets are deduplicated first. LSH banding assigns the rest to
buckets; the lowest bits of the MinHash values, packed into a signature, estimate the Jaccard
similarity of candidates; and each edge is verified on the full sets. Only connectivity matters,
so no step materializes all pairs in a bucket:

1. Each document is compared within a bounded partition of its two largest buckets. That connects a
   duplicate cluster of any size in linear time.
2. In buckets that still contain several components, all signatures from different components are
   compared, tile by tile, and the likely matches are grouped for exact verification. No candidate is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shopledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_column,
    sizes_to_offsets,
    flatten_binary_column,
    to_list_column,
    matrix_to_column,
    mix64,
    ranges,
    run_offsets,
    hash_spans,
    find_true_spans,
)
from shopledger.llm.steps import (
    adaptive_join,
    run_and_materialize,
    filter_documents_by_key,
    row_key,
)
from shopledger.llm.tasks import Columns, map_chunks, map_groups
from shopledger.operators.components import find_connected_components
from shopledger.operators.frames import union_by_name, unique_column_name
from shopledger.scratch import materialize

_SKETCH_SCHEMA = (
    "row struct<doc_id: bigint, text_hash: bigint>, load bigint, n_shingles bigint, "
    "set_hash binary, signature binary, buckets array<bigint>"
)
# When sizing blocks, a text counts as one document plus one for each full multiple of this many bytes.
_BYTES_PER_LOAD_UNIT = 4096
_SMALL_BUCKET_SIZE = 8
_STANDARD_ERRORS = 5
_COMPARISON_BATCH_SIZE = 16


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. With the defaults, a pair at exactly 80% is missed about 5 times in a million, and one at 85% a
    thousand times less often. ``bits`` is 1, 2, 4 or 8. Blocks and tiles hold about ``block_size`` documents.
    """

    shingle_words: int = 5
    percent: int = 80
    minima: int = 256
    band_size: int = 6
    bits: int = 2
    block_size: int = 512

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.minima * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill whole 64-bit words"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text as a flat array, with per-text offsets."""
        data, offsets = flatten_binary_column(texts)
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
        starts, ends = find_true_spans(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
        )
        word_hashes = hash_spans(data, starts, ends)
        word_offsets = np.searchsorted(starts, offsets)
        n_words = np.diff(word_offsets)
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        shingle_starts = ranges(word_offsets[:-1], n_shingles)
        available_words = np.repeat(n_words, n_shingles)
        shingles = word_hashes[shingle_starts]
        for i in range(1, self.shingle_words):
            extended = mix64(
                shingles * GOLDEN_RATIO_64
                + word_hashes.take(shingle_starts + i, mode="clip")
            )
            shingles = np.where(i < available_words, extended, shingles)
        offsets = sizes_to_offsets(n_shingles)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        is_first = np.zeros(len(shingles) + 1, bool)
        is_first[run_offsets(shingles)] = is_first[offsets] = True
        return shingles[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]

    def minima_of(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set with its minimum under each multiply-shift hash function. Empty sets get zeros."""
        values = (shingles >> 32).astype(np.uint32)
        non_empty = np.diff(offsets) > 0
        factors = (
            mix64(
                np.arange(1, self.minima + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        starts = offsets[:-1][non_empty]
        products = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=products), starts)
            for factor in factors
        ]
        minima = np.zeros((len(non_empty), self.minima), np.uint64)
        minima[non_empty] = np.transpose(min_hashes) >> 4
        return minima

    def buckets_of(self, minima: np.ndarray) -> np.ndarray:
        """Hash each band of MinHash values to an LSH bucket."""
        n_bands = self.minima // self.band_size
        buckets = np.arange(1, n_bands + 1, dtype=np.uint64)
        for start in range(0, n_bands * self.band_size, n_bands):
            buckets = mix64(
                buckets * GOLDEN_RATIO_64 + minima[:, start : start + n_bands]
            )
        return buckets.view(np.int64)

    def signatures_of(self, minima: np.ndarray) -> np.ndarray:
        """Pack the lowest ``bits`` of each MinHash value into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minima & (1 << self.bits) - 1).reshape(len(minima), -1, len(shifts))
        return np.bitwise_or.reduce(low_bits << shifts, axis=2)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each left and right signature pair, corrected for random collisions."""
        low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        mismatches = np.empty((len(left), len(right)), np.float32)
        for start in range(0, len(left), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            diff_bits = left.T[:, batch, None] ^ right.T[:, None, :]
            for step in range(self.bits.bit_length() - 1):
                diff_bits |= diff_bits >> (1 << step)
            mismatches[batch] = np.bitwise_count(diff_bits & low_bit_mask).sum(
                axis=0, dtype=np.uint32
            )
        return 1 - mismatches / (self.minima * (1 - 0.5**self.bits))

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose estimated similarity is high enough to need exact verification."""
        threshold = self.percent / 100
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - threshold) * no_collision_prob
        std_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.minima)
            / no_collision_prob
        )
        return self.similarity(left, right) >= threshold - _STANDARD_ERRORS * std_error


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return doc_id, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``documents`` (doc_id, text).

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle is one
    shingle; a null or blank text matches nothing. The component ID is the lowest doc_id in the connected
    component, and that document is kept. Rows that share a doc_id are one document, matched through any of its
    texts. A row with a null doc_id matches nothing, has no component and is kept. Other columns are ignored.
    """
    return _cluster_documents(documents, minhash).select(
        "row.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns, deduplicated on doc_id and text."""
    kept_counts = (
        _cluster_documents(documents, minhash)
        .groupBy("row")
        .agg(count_if("kept").alias("kept_rows"))
    )
    duplicate_keys = materialize(kept_counts.where(col("kept_rows") != 1))
    unique_rows = filter_documents_by_key(
        documents, duplicate_keys.select("row"), "left_anti"
    )
    repeated_keys = duplicate_keys.where(col("kept_rows") > 1).select("row")
    if repeated_keys.isEmpty():
        return unique_rows
    key_col = unique_column_name(documents, "row")
    repeated_rows = filter_documents_by_key(
        documents, repeated_keys, "left_semi"
    ).withColumn(key_col, row_key())
    return unique_rows.union(repeated_rows.dropDuplicates([key_col]).drop(key_col))


def _cluster_documents(documents: DataFrame, minhash: MinHash) -> DataFrame:
    texts = documents.select(row_key().alias("row"), col("text").cast("binary"))

    def assign_components() -> DataFrame:
        sketches = materialize(
            map_chunks(
                texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA, 1 << 19
            )
        )
        sketches = sketches.withColumn("node", col("row.doc_id"))
        eligible = sketches.where(col("node").isNotNull() & (col("n_shingles") > 0))
        exact_edges = _link_identical_sets(eligible)
        representatives = adaptive_join(
            eligible, exact_edges.drop("parent"), ["node", "set_hash"], "left_anti"
        )
        forest = find_connected_components(
            union_by_name(
                [
                    exact_edges.drop("set_hash"),
                    _find_duplicate_edges(texts, representatives, minhash),
                ]
            )
        )
        labelled = adaptive_join(
            sketches.select("row", "node", "n_shingles"), forest, "node"
        )
        component_id = coalesce("parent", "node").alias("component_id")
        return labelled.select(
            "row", "n_shingles", component_id, col("parent").isNull().alias("kept")
        )

    return run_and_materialize(documents.sparkSession, assign_components)


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return an edge from each ``node`` to the lowest node with the same shingle set, excluding self-loops."""
    set_hashes = sketches.select("set_hash", "node")
    groups = set_hashes.groupBy("set_hash").agg(
        F.min("node").alias("parent"), count("*").alias("size")
    )
    parents = materialize(groups.where(col("size") > 1).drop("size"))
    return materialize(
        adaptive_join(set_hashes, parents, "set_hash", "inner").where(
            col("node") != col("parent")
        )
    )


def _find_duplicate_edges(
    texts: DataFrame, representatives: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges that form the same connected components as all verified candidate pairs would."""
    members = _get_bucket_members(representatives, minhash)
    primary_cells = members.where(col("rank") == 1).select("node", "home")
    signatures = adaptive_join(
        representatives.select("node", "row", "load", "signature"),
        primary_cells,
        "node",
        "inner",
    )
    signatures = materialize(signatures.distinct())
    candidate_texts = adaptive_join(
        texts, signatures.select("row"), "row", "left_semi"
    ).dropDuplicates(["row"])
    candidates = materialize(
        candidate_texts.join(signatures, "row").select("node", "signature", "text")
    )

    def verify_cells(assignments: DataFrame) -> DataFrame:
        cells = adaptive_join(candidates, assignments, "node", "inner")
        # Materialize the edges first, or each task needs a second Python process to compute their components.
        return materialize(
            map_groups(
                cells,
                "cell",
                partial(_verify_candidates, minhash),
                "node bigint, parent bigint",
            )
        )

    in_first_pass = (col("rank") == 1) | (col("rank") == 2) & (
        col("size") > _SMALL_BUCKET_SIZE
    )
    forest = find_connected_components(
        verify_cells(
            members.where(in_first_pass).select(
                "node", "cell", col("node").alias("component")
            )
        )
    )
    unresolved = _get_unresolved_members(members, forest, minhash)
    if unresolved.isEmpty():
        return forest
    tiles = _assign_tiles(
        adaptive_join(
            unresolved, _assign_blocks(unresolved, signatures, minhash), "node", "inner"
        )
    )
    screened = map_groups(
        tiles,
        "tile",
        partial(_screen_candidates, minhash),
        "node bigint, component bigint, cells array<bigint>",
    )
    node_cells = screened.groupBy("node", "component").agg(
        flatten(collect_set("cells")).alias("cells")
    )
    assignments = node_cells.select(
        "node", "component", explode(array_distinct("cells")).alias("cell")
    )
    return union_by_name([forest, verify_cells(materialize(assignments))])


def _get_bucket_members(representatives: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of all buckets with more than one member.

    Each bucket is partitioned into cells of bounded load. A node's buckets are ranked by descending size, and
    its cell in the largest one is its primary cell (``home``).
    """
    members = representatives.select("node", "load", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("load").alias("load")
    )
    collisions = adaptive_join(
        members.drop("load"),
        materialize(buckets.where(col("size") > 1)),
        "bucket",
        "inner",
    )
    cells = collisions.select(
        "bucket", "node", "size", _subgroup_id("bucket", minhash).alias("cell")
    ).distinct()
    largest_first = Window.partitionBy("node").orderBy(desc("size"), "bucket")
    rank_cols = {
        "rank": row_number().over(largest_first),
        "home": first("cell").over(largest_first),
    }
    return materialize(cells.withColumns(rank_cols))


def _subgroup_id(group_col: str, minhash: MinHash) -> Column:
    """Return the node's hash partition ID within a group, whose total ``load`` sets the number of partitions."""
    return xxhash64(
        group_col,
        pmod(xxhash64(group_col, "node"), ceil(col("load") / minhash.block_size)),
    )


def _get_unresolved_members(
    members: DataFrame, forest: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members of buckets that span multiple components and primary cells, with their ``component``.

    In a large bucket, the ``main`` component is split into ``main_parts`` partitions and the rest into ``parts``.
    """
    labelled = adaptive_join(
        members.select("bucket", "node", "rank", "home"), forest, "node"
    )
    labelled = labelled.withColumn("component", coalesce("parent", "node")).drop(
        "parent"
    )
    components = labelled.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.min("home").alias("lowest"),
        F.max("home").alias("highest"),
    )
    is_large = F.sum("size") > minhash.block_size
    buckets = components.groupBy("bucket").agg(
        ((count("*") > 1) & (F.min("lowest") < F.max("highest"))).alias("unsettled"),
        max_by("component", struct("size", "component")).alias("main"),
        when(is_large, ceil(F.max("size") / minhash.block_size))
        .otherwise(0)
        .alias("main_parts"),
        when(is_large, ceil((F.sum("size") - F.max("size")) / minhash.block_size))
        .otherwise(1)
        .alias("parts"),
    )
    unresolved = materialize(buckets.where("unsettled").drop("unsettled"))
    return materialize(adaptive_join(labelled, unresolved, "bucket", "inner"))


def _assign_blocks(
    unresolved: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each node's ``signature`` and ``block``, co-locating nodes whose buckets share a main component."""
    nodes = signatures.join(
        unresolved.groupBy("node").agg(min_by("main", "rank").alias("family")), "node"
    )
    nodes = materialize(nodes.select("node", "signature", "family", "load"))
    group_loads = materialize(nodes.groupBy("family").agg(F.sum("load").alias("load")))
    with_loads = adaptive_join(nodes.drop("load"), group_loads, "family", "inner")
    return materialize(
        with_loads.select(
            "node", "signature", _subgroup_id("family", minhash).alias("block")
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each bucket's members to tiles, one per partition pair. Pairs within the main component are skipped."""
    in_main = (col("component") == col("main")) & (col("main_parts") > 0)
    node_hash = xxhash64("node")
    part = when(in_main, col("parts") + pmod(node_hash, "main_parts")).otherwise(
        pmod(node_hash, "parts")
    )
    paired_parts = sequence(
        lit(0), col("parts") - 1 + when(in_main, 0).otherwise(col("main_parts"))
    )
    tiles = transform(
        paired_parts,
        lambda other: xxhash64("bucket", least(part, other), greatest(part, other)),
    )
    return members.select(
        explode(tiles).alias("tile"), "node", "home", "block", "component", "signature"
    )


def _compute_sketches(minhash: MinHash, chunk: pa.RecordBatch) -> Iterator[Columns]:
    shingles, offsets = minhash.shingle_sets(chunk["text"])
    minima = minhash.minima_of(shingles, offsets)
    checksums = [
        np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])
        for values in (shingles, mix64(shingles))
    ]
    yield [
        chunk["row"],
        np.diff(flatten_binary_column(chunk["text"])[1]) // _BYTES_PER_LOAD_UNIT + 1,
        np.diff(offsets),
        _pack_uint64(np.stack(checksums, axis=1)),
        _pack_uint64(minhash.signatures_of(minima)),
        matrix_to_column(minhash.buckets_of(minima)),
    ]


def _screen_candidates(
    minhash: MinHash, chunk: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[Columns]:
    """Yield, for each node, the cells in which it has a candidate match to verify. A cell is a pair of blocks."""
    nodes, primary_cells, blocks, components = (
        chunk[name].to_numpy() for name in ("node", "home", "block", "component")
    )
    signatures = _unpack_uint64(chunk["signature"])
    rows = []
    other_blocks = []
    for start, end in pairwise(tile_offsets):
        tile = start + np.argsort(blocks[start:end])
        is_unresolved = (components[tile, None] != components[tile]) & (
            primary_cells[tile, None] != primary_cells[tile]
        )
        is_candidate = (
            minhash.plausible(signatures[tile], signatures[tile]) & is_unresolved
        )
        block_starts = run_offsets(blocks[tile])[:-1]
        row_idx, block_idx = np.nonzero(
            np.logical_or.reduceat(is_candidate, block_starts, axis=1)
        )
        rows.append(tile[row_idx])
        other_blocks.append(blocks[tile[block_starts[block_idx]]])
    rows = np.concatenate(rows)
    other_blocks = np.concatenate(other_blocks)
    min_blocks, max_blocks = np.sort([blocks[rows], other_blocks], axis=0).view(
        np.uint64
    )
    offsets = run_offsets(rows)
    cells = to_list_column(
        mix64(min_blocks * GOLDEN_RATIO_64 + max_blocks).view(np.int64), offsets
    )
    yield [nodes[rows[offsets[:-1]]], components[rows[offsets[:-1]]], cells]


def _verify_candidates(
    minhash: MinHash, chunk: pa.RecordBatch, cells: np.ndarray
) -> Iterator[Columns]:
    """Check the exact Jaccard similarity of each cell's unconnected candidate pairs, and yield a spanning forest."""
    shingles, offsets = minhash.shingle_sets(chunk["text"])
    sizes = np.diff(offsets)
    signatures = _unpack_uint64(chunk["signature"])
    old_labels = chunk["component"].to_numpy()
    labels = old_labels.copy()
    for start, end in pairwise(cells):
        vocabulary, shingle_ids = np.unique(
            shingles[offsets[start] : offsets[end]], return_inverse=True
        )
        last_seen_row = np.full(len(vocabulary), -1, np.int32)
        cell_labels = labels[start:end]
        for row in range(start, end - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 : end] != labels[row])
            candidates = candidates[
                minhash.plausible(signatures[row : row + 1], signatures[candidates])[0]
            ]
            if not len(candidates):
                continue
            last_seen_row[
                shingle_ids[
                    offsets[row] - offsets[start] : offsets[row + 1] - offsets[start]
                ]
            ] = row
            in_row = (
                last_seen_row[
                    shingle_ids[
                        ranges(offsets[candidates] - offsets[start], sizes[candidates])
                    ]
                ]
                == row
            )
            overlap = np.add.reduceat(
                in_row, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= minhash.percent * (sizes[row] + sizes[candidates] - overlap)
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[row])
                cell_labels[np.isin(cell_labels, labels_to_merge)] = (
                    labels_to_merge.min()
                )
    yield [old_labels[old_labels != labels], labels[old_labels != labels]]


def _pack_uint64(words: np.ndarray) -> pa.Array:
    return to_binary_column(
        words.ravel().view(np.uint8), np.arange(len(words) + 1) * 8 * words.shape[1]
    )


def _unpack_uint64(column: pa.Array) -> np.ndarray:
    return flatten_binary_column(column)[0].view(np.uint64).reshape(len(column), -1)
