"""Cross-document line deduplication using a sharded minimal perfect hash.

Spark computes the document frequency of each 128-bit line hash. Repeated hashes are partitioned into shards,
and each shard's perfect hash function indexes three flat arrays: the fingerprint, the document count, and the
doc_id that retains the line. Documents then probe those arrays, so lines are shuffled and joined only as hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shopledger.llm.arrays import sizes_to_offsets
from shopledger.llm.perfect_hash import PerfectHash
from shopledger.llm.steps import adaptive_join, run_and_materialize
from shopledger.llm.tasks import Columns, map_chunks
from shopledger.scratch import materialize

_SHARD_SCHEMA = "shard bigint, marks binary, levels binary, fingerprints binary, counts binary, keepers binary"
_CLEANED_SCHEMA = "doc_id bigint, text binary, n_lines bigint, n_dropped bigint"
_BYTES_PER_KEY = 21
_CHUNK_BYTES = 4 << 20
# Deleting these bytes from UTF-8 text leaves one byte per code point.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class LineDedupConfig:
    """A line is repeated if it has at least ``min_length`` code points and occurs in ``min_documents`` or more documents.

    The other fields only affect performance. Each shard indexes about ``shard_keys`` lines. An index of up to
    ``broadcast_bytes`` is broadcast. For a larger index, the probes are shuffled to their shards instead,
    about ``shard_keys`` per task.
    """

    min_length: int = 20
    min_documents: int = 3
    shard_keys: int = 100_000
    broadcast_bytes: int = 32 << 20


def drop_repeated_lines(
    documents: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return doc_id, the cleaned ``text``, ``n_lines`` and ``n_dropped`` for each row of ``documents`` (doc_id, text).

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    Only the highest doc_id containing a repeated line retains it, with all of its occurrences. A null or
    empty text is one empty line. Rows that share a doc_id count as one document. Rows with a null doc_id are
    not counted, but their repeated lines are still removed. Other columns are ignored. Long texts are not
    truncated, and empty input returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("doc_id", "text").alias("row"),
        col("text").cast("binary"),
    )
    index = run_and_materialize(
        documents.sparkSession, lambda: _build_index(texts, rule)
    )
    n_keys = index.agg(F.sum(octet_length("fingerprints") / 8)).first()[0] or 0
    n_shards = _shard_count(n_keys, rule)
    clean = (
        _clean_with_broadcast
        if n_keys * _BYTES_PER_KEY <= rule.broadcast_bytes
        else _clean_with_shuffle
    )
    return clean(texts, index, n_shards, rule).withColumn(
        "text", col("text").cast("string")
    )


class _LineBatch:
    """The lines of a chunk of documents, with hash keys and row indices for those that meet the minimum length."""

    def __init__(self, chunk: pa.RecordBatch, rule: LineDedupConfig):
        self.of_rows = [
            (text or b"").split(b"\n") for text in chunk["text"].to_pylist()
        ]
        self.bounds = sizes_to_offsets([len(lines) for lines in self.of_rows])
        normalized = [line.strip().lower() for lines in self.of_rows for line in lines]
        sufficient_bytes = 4 * rule.min_length
        eligible = [
            len(line) >= sufficient_bytes
            or len(line.translate(None, _UTF8_CONTINUATION_BYTES)) >= rule.min_length
            for line in normalized
        ]
        self.keys = np.frombuffer(
            b"".join(map(xxh3_128_digest, compress(normalized, eligible))), np.int64
        ).reshape(-1, 2)
        self.numbers = np.flatnonzero(eligible)
        self.rows = np.searchsorted(self.bounds, self.numbers, side="right") - 1


class _IndexShard:
    """One row of the index, deserialized for lookups."""

    def __init__(self, row: Mapping[str, bytes]):
        self._function = PerfectHash(
            np.frombuffer(row["marks"], np.uint64),
            np.frombuffer(row["levels"], np.int64),
        )
        self._fingerprints = np.frombuffer(row["fingerprints"], np.int64)
        self._counts = np.frombuffer(row["counts"], np.uint32)
        self._keepers = np.frombuffer(row["keepers"], np.int64)

    def drops(
        self, keys: np.ndarray, doc_ids: pa.Array, rule: LineDedupConfig
    ) -> np.ndarray:
        """Return a mask of the (key, doc_id) pairs whose line should be dropped."""
        slots = self._function.slots(keys.view(np.uint64))
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        is_retained = np.asarray(doc_ids.is_valid()) & (
            self._keepers[slots] == doc_ids.fill_null(0).to_numpy()
        )
        return is_indexed & (self._counts[slots] >= rule.min_documents) & ~is_retained


def _hash_lines(texts: DataFrame, rule: LineDedupConfig) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        lines = _LineBatch(chunk, rule)
        yield [
            chunk["doc_id"].take(lines.rows),
            chunk["row"].take(lines.rows),
            *lines.keys.T,
        ]

    return map_chunks(
        texts,
        hash_chunk,
        "doc_id bigint, row bigint, hash bigint, fingerprint bigint",
        _CHUNK_BYTES,
    )


def _build_index(texts: DataFrame, rule: LineDedupConfig) -> DataFrame:
    doc_counts = (
        _hash_lines(texts, rule)
        .groupBy("hash", "fingerprint")
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
    )
    repeated = materialize(
        doc_counts.where(col("documents") >= min(2, rule.min_documents))
    )
    shard_id = pmod("hash", lit(_shard_count(repeated.count(), rule)))
    return (
        repeated.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )


def _shard_count(n_keys: int, rule: LineDedupConfig) -> int:
    return max(1, math.ceil(n_keys / rule.shard_keys))


def _extract_keys(lines: pa.Table) -> np.ndarray:
    return np.stack([lines["hash"].to_numpy(), lines["fingerprint"].to_numpy()], axis=1)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_keys(lines).view(np.uint64)
    perfect_hash = PerfectHash.over(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "marks": perfect_hash.marks,
        "levels": perfect_hash.levels,
        "fingerprints": keys[slot_order, 1],
        "counts": lines["documents"]
        .to_numpy()[slot_order]
        .clip(max=np.iinfo(np.uint32).max)
        .astype(np.uint32),
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    return pa.table(
        {
            "shard": lines["shard"][:1],
            **{name: [values.tobytes()] for name, values in arrays.items()},
        }
    )


def _clean_with_broadcast(
    texts: DataFrame, index: DataFrame, n_shards: int, rule: LineDedupConfig
) -> DataFrame:
    """Remove repeated lines using a broadcast index, which avoids shuffling the texts."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        [row.asDict() for row in index.collect()]
    )

    def get_drop_mask(chunk: pa.RecordBatch, lines: _LineBatch) -> np.ndarray:
        drop_mask = np.zeros(len(lines.keys), bool)
        shard_ids = lines.keys[:, 0] % n_shards
        for row in broadcast_index.value:
            in_shard = shard_ids == row["shard"]
            drop_mask[in_shard] = _IndexShard(row).drops(
                lines.keys[in_shard], chunk["doc_id"].take(lines.rows[in_shard]), rule
            )
        return drop_mask

    return map_chunks(
        texts, partial(_clean_chunk, rule, get_drop_mask), _CLEANED_SCHEMA, _CHUNK_BYTES
    )


def _clean_with_shuffle(
    texts: DataFrame, index: DataFrame, n_shards: int, rule: LineDedupConfig
) -> DataFrame:
    """Remove repeated lines by shuffling the line hashes to their shards.

    To handle skew, such as a very common line, a shard with many probes is replicated and its probes are salted.
    """

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        candidates = probes.select(["row", "fingerprint"])
        if not len(probes) or not len(shard):
            return candidates.slice(0, 0)
        doc_ids = probes["doc_id"].combine_chunks()
        return candidates.filter(
            _IndexShard(shard.to_pylist()[0]).drops(
                _extract_keys(probes), doc_ids, rule
            )
        )

    def find_lines_to_drop() -> DataFrame:
        probes = materialize(
            _hash_lines(texts, rule)
            .distinct()
            .withColumn("shard", pmod("hash", lit(n_shards)))
        )
        replica_counts = materialize(
            probes.groupBy("shard").agg(
                ceil(count("*") / rule.shard_keys).alias("copies")
            )
        )
        salted_probes = adaptive_join(
            probes, replica_counts, "shard", "inner"
        ).withColumn("copy", pmod("row", "copies"))
        replicas = index.join(replica_counts, "shard").withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        cogrouped = salted_probes.groupBy("shard", "copy").cogroup(
            replicas.drop("copies").groupBy("shard", "copy")
        )
        lines_to_drop = cogrouped.applyInArrow(
            probe_shard, "row bigint, fingerprint bigint"
        )
        return lines_to_drop.groupBy("row").agg(
            collect_set("fingerprint").alias("lost")
        )

    def get_drop_mask(chunk: pa.RecordBatch, lines: _LineBatch) -> np.ndarray:
        to_drop = [
            set(fingerprints or ()) for fingerprints in chunk["lost"].to_pylist()
        ]
        return np.array(
            [
                key in to_drop[row]
                for row, key in zip(lines.rows, lines.keys[:, 1].tolist())
            ],
            bool,
        )

    annotated_texts = texts.join(
        run_and_materialize(texts.sparkSession, find_lines_to_drop), "row", "left"
    )
    return map_chunks(
        annotated_texts,
        partial(_clean_chunk, rule, get_drop_mask),
        _CLEANED_SCHEMA,
        _CHUNK_BYTES,
    )


def _clean_chunk(
    rule: LineDedupConfig,
    dropped: Callable[[pa.RecordBatch, _LineBatch], np.ndarray],
    chunk: pa.RecordBatch,
) -> Iterator[Columns]:
    lines = _LineBatch(chunk, rule)
    keep_mask = np.ones(lines.bounds[-1], bool)
    keep_mask[lines.numbers[dropped(chunk, lines)]] = False
    spans = pairwise(lines.bounds)
    texts = [
        b"\n".join(compress(row_lines, keep_mask[start:end]))
        for row_lines, (start, end) in zip(lines.of_rows, spans)
    ]
    yield [
        chunk["doc_id"],
        texts,
        np.diff(lines.bounds),
        np.diff(sizes_to_offsets(~keep_mask)[lines.bounds]),
    ]
