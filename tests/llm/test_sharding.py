"""Tests for sharding, compared with a reference implementation that splits buckets recursively."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from shopledger.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpora import preserves_extra_columns, random_text, table


def corpus():
    rng = random.Random(13)
    texts = [random_text(rng, rng.randrange(60)) for _ in range(200)] + [
        "a copy " * 30
    ] * 100
    texts += [random_text(rng, 30_000), None, ""]
    return [
        *enumerate(texts),
        (None, "no id"),
        (None, None),
        (0, "a second text"),
        (400, "twice"),
        (400, "twice"),
    ]


def split(bucket, max_bytes, shard=1, depth=0):
    """Recursively split ``bucket``, a list of (doc_id, text, 64-bit hash) rows, into shards by hash prefix."""
    size = sum(len((text or "").encode()) for _, text, _ in bucket)
    if size <= max_bytes or len({doc_hash for *_, doc_hash in bucket}) == 1:
        yield from ((doc_id, text, shard, depth, size) for doc_id, text, _ in bucket)
        return
    for bit in (0, 1):
        child_bucket = [row for row in bucket if row[2] >> 63 - depth & 1 == bit]
        yield from split(child_bucket, max_bytes, 2 * shard + bit, depth + 1)


@pytest.mark.parametrize(
    "max_bytes, as_if_huge", [(10**7, False), (5000, False), (300, True)]
)
def test_splits_only_oversized_buckets(
    max_bytes, as_if_huge, session, with_other_cases
):
    def check(max_bytes, as_if_huge):
        documents_df = table(session(as_if_huge), corpus())
        sharded_df = assign_shards(
            documents_df.withColumn("shard", lit("old")), max_bytes
        )
        expected = split(
            documents_df.select("doc_id", "text", xxhash64("doc_id", "text")).collect(),
            max_bytes,
        )
        assert_same_rows(
            sharded_df.select(
                "doc_id", "text", "shard", "shard_depth", "shard_bytes"
            ).collect(),
            expected,
        )
        assert preserves_extra_columns(sharded_df)

    with_other_cases(check)


def test_shard_files_respect_size_limit_with_heavily_duplicated_row(session, tmp_path):
    documents = [*corpus()[:50], *[(None, "the same row " * 9)] * 150]
    written_rows = write_shards(
        table(session(), documents), str(tmp_path / "shards"), 3000
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in written_rows], documents)
    shard_sizes = defaultdict(int)
    for row in written_rows:
        shard_sizes[row.shard] += len(row.text.encode())
    assert all(
        row.shard_bytes == shard_sizes[row.shard] <= 3000 for row in written_rows
    )
    partition_dirs = [file.parent.name for file in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == sorted(f"shard={shard}" for shard in shard_sizes)
