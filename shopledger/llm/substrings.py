"""Exact substring deduplication with partitioned suffix arrays, keeping only the first occurrence.

A window is the first ``min_length`` bytes of a suffix. Its anchor (minimizer) is the minimum hash of its
n-grams, so equal windows have equal anchors. Adjacent windows usually share an anchor and are shuffled
together as one piece of text. Spark groups the pieces by anchor, and a task sorts their suffixes by
bucket-pointer refinement. Hashes are used only for partitioning; duplicates are matched on their bytes.

Pieces with a unique anchor are never shuffled. A hot anchor that is too large for one task is split into
salted groups. The earliest windows of each group are then re-anchored with longer n-grams and compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shopledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_column,
    sizes_to_offsets,
    sliding_uint64,
    flatten_binary_column,
    to_list_column,
    mix64,
    ranges,
    run_offsets,
    find_true_spans,
)
from shopledger.llm.steps import adaptive_join, run_and_materialize
from shopledger.llm.suffix_array import compute_bucket_pointers
from shopledger.llm.tasks import Columns, split_batch, map_chunks, map_groups
from shopledger.operators.frames import union_by_name
from shopledger.scratch import materialize

# Document sort key: the doc_id, then a text hash to break ties between texts with the same id.
_DOCUMENT_KEY = ["turn", "text_hash"]
_PIECE_SCHEMA = (
    "anchor bigint, turn bigint, text_hash bigint, start bigint, bytes binary"
)
_RANGE_SCHEMA = "turn bigint, text_hash bigint, start bigint, end bigint, bytes binary"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_MAX_SORT_KEY = (1 << 63) - 1
# N-gram lengths for the first passes, as fractions of the window length. Later passes use the full window.
_GRAM_LENGTH_RATIOS = (0.32, 0.8)
_PIECE_WINDOWS = 512
_CACHED_BYTES = 1 << 16
_COMBINED_BYTES = 4 << 20


def drop_repeated_substrings(
    documents: DataFrame, min_length: int = 100, max_anchor_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Returns doc_id, ``n_bytes``, the ``removed`` spans (start and end offsets into the UTF-8 text) and the
    ``kept`` bytes for each row of ``documents`` (doc_id, text). A span may split a multi-byte character.
    "Earlier" means a lower doc_id, or a lower offset in the same text. Substrings may overlap, never cross
    document boundaries, and are matched against the original input.

    Null text is treated as empty. Null doc_ids sort last, texts that share a doc_id are ordered by hash, and
    duplicate rows count as one document. Other columns are ignored. Long texts are not truncated, and empty
    input returns no rows. ``max_anchor_bytes`` is an approximate limit on how much of one anchor's data is
    sorted at once; it does not affect the result.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"),
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_SORT_KEY)).alias("turn"),
        xxhash64("text").alias("text_hash"),
        col("text").cast("binary").alias("bytes"),
    )
    ngram_sizes = [max(1, round(ratio * min_length)) for ratio in _GRAM_LENGTH_RATIOS]

    def find_repeats_by_document() -> DataFrame:
        pieces = _find_shared_pieces(texts, min_length, ngram_sizes[0])
        repeats = union_by_name(
            _iter_repeated_ranges(
                pieces,
                min_length,
                ngram_sizes[1:],
                max(max_anchor_bytes, 4 * min_length),
            )
        )
        return repeats.groupBy(*_DOCUMENT_KEY).agg(
            sort_array(collect_set(struct("start", "end"))).alias("repeats")
        )

    with_repeats = texts.join(
        run_and_materialize(documents.sparkSession, find_repeats_by_document),
        _DOCUMENT_KEY,
        "left",
    )
    return map_chunks(with_repeats.drop(*_DOCUMENT_KEY), _remove_spans, _CLEANED_SCHEMA)


class _AnchoredPieces:
    """Texts split into pieces, which are runs of consecutive windows with the same anchor.

    ``rows``, ``starts``, ``windows`` and ``anchors`` hold each piece's row index, offset in ``data``, window
    count and anchor. ``periodic`` flags pieces that contain their anchor more than once; only these can
    contain the same window twice.
    """

    def __init__(self, texts: pa.Array, length: int, ngram_size: int):
        self.data, self.bounds = flatten_binary_column(texts)
        hashes = _hash_ngrams(self.data, ngram_size)
        min_hashes = _sliding_minima(hashes, length - ngram_size + 1)
        n_windows = np.maximum(np.diff(self.bounds) - length + 1, 0)
        n_blocks = -(-n_windows // _PIECE_WINDOWS)
        ends = self.bounds[:-1] + n_windows
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[
            np.repeat(self.bounds[:-1], n_blocks) + ranges(0, n_blocks) * _PIECE_WINDOWS
        ] = True
        is_boundary[run_offsets(min_hashes)] = is_boundary[ends] = True
        piece_bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(self.bounds, piece_bounds[:-1], side="right") - 1
        is_valid = piece_bounds[:-1] < ends[rows]
        self.rows = rows[is_valid]
        self.starts = piece_bounds[:-1][is_valid]
        self.windows = np.diff(piece_bounds)[is_valid]
        self.anchors = mix64(min_hashes[self.starts]).view(np.int64)
        anchor_recurs = (hashes[: len(min_hashes)] == min_hashes) & ~is_boundary[
            1 : len(min_hashes) + 1
        ]
        self.periodic = (
            np.diff(np.searchsorted(np.flatnonzero(anchor_recurs), piece_bounds))[
                is_valid
            ]
            > 0
        )

    def numbers(self) -> np.ndarray:
        """Return the index of each piece within its text."""
        return ranges(0, np.diff(run_offsets(self.rows)))


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes starting at each position."""
    hashed_len = min(8, ngram_size)
    hashes = mix64(sliding_uint64(data) << 8 * (8 - hashed_len))
    while hashed_len < ngram_size:
        step = min(hashed_len, ngram_size - hashed_len)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * GOLDEN_RATIO_64 + hashes[
            step:
        ]
        hashed_len = hashed_len + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_shared_pieces(texts: DataFrame, length: int, ngram_size: int) -> DataFrame:
    """Return the pieces that may contain a duplicate. Identifying them shuffles only anchors and piece indices."""
    keyed_texts = texts.withColumn("owner", coalesce("doc_id", "text_hash"))
    schema = "anchor bigint, owner bigint, number int, shared boolean"
    anchors = map_chunks(
        keyed_texts.select("owner", "bytes"),
        partial(_list_anchors, length, ngram_size),
        schema,
        _COMBINED_BYTES,
    )
    sorted_anchors = anchors.repartition("anchor").sortWithinPartitions("anchor")
    shared = map_chunks(
        sorted_anchors,
        _filter_shared_anchors,
        "owner bigint, number int",
        _COMBINED_BYTES,
    )
    candidates = materialize(
        shared.groupBy("owner").agg(sort_array(collect_set("number")).alias("wanted"))
    )
    return _split_into_pieces(
        keyed_texts.join(candidates, "owner").withColumn("start", lit(0)),
        length,
        ngram_size,
    )


def _list_anchors(
    length: int, ngram_size: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each piece's anchor. Only its first occurrence in the batch must match other batches; the rest are salted."""
    chunk_results = []
    for chunk in split_batch(batch, _CACHED_BYTES):
        pieces = _AnchoredPieces(chunk["bytes"], length, ngram_size)
        chunk_results.append(
            (
                pieces.anchors,
                chunk["owner"].to_numpy()[pieces.rows],
                pieces.numbers(),
                pieces.periodic,
            )
        )
    anchors, doc_keys, piece_indices, is_periodic = map(
        np.concatenate, zip(*chunk_results)
    )
    _, first_indices, counts = np.unique(anchors, return_index=True, return_counts=True)
    salts = mix64(
        doc_keys.view(np.uint64) * GOLDEN_RATIO_64
        + np.arange(len(doc_keys), dtype=np.uint64)
    ).view(np.int64)
    is_shared = np.ones(len(anchors), bool)
    salts[first_indices], is_shared[first_indices] = 0, counts > 1
    yield [anchors ^ salts, doc_keys, piece_indices, is_shared | is_periodic]


def _filter_shared_anchors(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Keep the sorted anchors that equal an adjacent anchor or are already flagged as shared.

    The first and last rows are always kept, as they may match an adjacent chunk. False positives are harmless.
    """
    anchors = chunk["anchor"].to_numpy()
    equals_previous = np.concatenate([[True], anchors[1:] == anchors[:-1], [True]])
    shared = chunk.filter(
        equals_previous[:-1] | equals_previous[1:] | np.asarray(chunk["shared"])
    )
    yield [shared["owner"], shared["number"]]


def _split_into_pieces(texts: DataFrame, length: int, ngram_size: int) -> DataFrame:
    """Split ``bytes``, located at document offset ``start``, into pieces. Keep those in ``wanted``, or all if it is null."""

    def extract_pieces(chunk: pa.RecordBatch) -> Iterator[Columns]:
        pieces = _AnchoredPieces(chunk["bytes"], length, ngram_size)
        index_lists = chunk["wanted"]
        selected_keys = (
            pc.list_parent_indices(index_lists).to_numpy() << 32
            | index_lists.flatten().to_numpy()
        )
        is_selected = (
            np.isin(pieces.rows << 32 | pieces.numbers(), selected_keys)
            | np.asarray(index_lists.is_null())[pieces.rows]
        )
        rows = pieces.rows[is_selected]
        starts = pieces.starts[is_selected]
        sizes = pieces.windows[is_selected] + length - 1
        offsets = chunk["start"].to_numpy()[rows] + starts - pieces.bounds[rows]
        content = to_binary_column(
            pieces.data[ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        yield [
            pieces.anchors[is_selected],
            *(chunk[name].take(rows) for name in _DOCUMENT_KEY),
            offsets,
            content,
        ]

    return materialize(
        map_chunks(
            texts.select(*_DOCUMENT_KEY, "start", "bytes", "wanted"),
            extract_pieces,
            _PIECE_SCHEMA,
            1 << 17,
        )
    )


def _iter_repeated_ranges(
    pieces: DataFrame, length: int, ngram_sizes: list[int], max_anchor_bytes: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass with the byte ranges covered by duplicate windows. Ranges may overlap.

    The loop terminates because, once the n-gram spans the full window, each salted group emits a single candidate.
    """
    for ngram_size in chain(ngram_sizes, repeat(length)):
        salt_counts = pieces.groupBy("anchor").agg(
            ceil(F.sum(octet_length("bytes")) / max_anchor_bytes).alias("parts")
        )
        hot_anchors = materialize(salt_counts.where(col("parts") > 1))
        # Include the file name so that the salt also distributes duplicate rows.
        salt = F.hash(*_DOCUMENT_KEY, "start", "_metadata.file_name")
        salted = adaptive_join(pieces.withColumn("salt", salt), hot_anchors, "anchor")
        group_key = xxhash64("anchor", pmod("salt", "parts")).alias("group")
        keyed_pieces = salted.select(
            group_key,
            col("parts").isNotNull().alias("is_part"),
            *_DOCUMENT_KEY,
            "start",
            "bytes",
        )
        spans = materialize(
            map_groups(
                keyed_pieces, "group", partial(_find_repeats, length), _RANGE_SCHEMA
            )
        )
        yield spans.where(col("bytes").isNull()).drop("bytes")
        if hot_anchors.isEmpty():
            return
        unresolved = spans.dropna(subset="bytes").withColumn(
            "wanted", lit(None).cast("array<int>")
        )
        pieces = _split_into_pieces(unresolved, length, ngram_size)


def _find_repeats(
    length: int, chunk: pa.RecordBatch, _group_bounds: np.ndarray
) -> Iterator[Columns]:
    """Sort the suffixes of the distinct pieces and mark all but the earliest occurrence of each window as duplicates.

    Yields duplicate ranges with null bytes. In a hot anchor's salted group, the earliest occurrences are still
    unresolved, so they are yielded with their bytes for the next pass.
    """
    pieces = chunk["bytes"].dictionary_encode()
    data, bounds = flatten_binary_column(pieces.dictionary)
    n_windows = np.diff(bounds)[pieces.indices] - length + 1
    suffixes = ranges(bounds[pieces.indices], n_windows)
    window_bounds = sizes_to_offsets(n_windows)
    buckets = compute_bucket_pointers(data, bounds, length)[suffixes]
    sort_keys, hashes, starts = (
        chunk[name].to_numpy() for name in (*_DOCUMENT_KEY, "start")
    )
    order = np.lexsort((hashes, sort_keys))
    doc_ranks = np.zeros(len(chunk), np.int64)
    doc_ranks[order[1:]] = np.cumsum(
        (np.diff(sort_keys[order]) != 0) | (np.diff(hashes[order]) != 0)
    )
    positions = ranges(doc_ranks << 32 | starts, n_windows)
    min_positions = np.full(len(data), _MAX_SORT_KEY)
    np.minimum.at(min_positions, buckets, positions)
    is_repeat = positions > min_positions[buckets]

    def build_ranges(window_mask: np.ndarray, with_bytes: bool) -> Columns:
        run_starts, run_ends = find_true_spans(window_mask, window_bounds)
        rows = np.searchsorted(window_bounds, run_starts, side="right") - 1
        sizes = run_ends - run_starts + length - 1
        offsets = starts[rows] + run_starts - window_bounds[rows]
        content = (
            to_binary_column(
                data[ranges(suffixes[run_starts], sizes)], sizes_to_offsets(sizes)
            )
            if with_bytes
            else None
        )
        return [
            sort_keys[rows],
            hashes[rows],
            offsets,
            offsets + sizes,
            content or pa.nulls(len(rows)),
        ]

    yield build_ranges(is_repeat, with_bytes=False)
    if chunk["is_part"].true_count:
        candidates = np.flatnonzero(
            ~is_repeat & np.repeat(np.asarray(chunk["is_part"]), n_windows)
        )
        is_unresolved = np.zeros(len(positions), bool)
        is_unresolved[
            candidates[np.unique(buckets[candidates], return_index=True)[1]]
        ] = True
        yield build_ranges(is_unresolved, with_bytes=True)


def _remove_spans(chunk: pa.RecordBatch) -> Iterator[Columns]:
    data, bounds = flatten_binary_column(chunk["bytes"])
    repeats = chunk["repeats"].flatten()
    offsets = bounds[pc.list_parent_indices(chunk["repeats"]).to_numpy()]
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, offsets + repeats.field("start").to_numpy(), 1)
    np.add.at(coverage_deltas, offsets + repeats.field("end").to_numpy(), -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    starts, ends = find_true_spans(is_removed, bounds)
    span_bounds = np.searchsorted(starts, bounds)
    offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    cleaned_bytes = to_binary_column(
        data[~is_removed], bounds - sizes_to_offsets(ends - starts)[span_bounds]
    )
    yield [
        chunk["doc_id"],
        np.diff(bounds),
        to_list_column(spans, span_bounds),
        cleaned_bytes,
    ]
