"""Key-range partitioning for tables, so that a batch reads and rewrites only the ranges containing its keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

RANGE_BITS = 16
NUM_RANGE_BUCKETS = 1024

_MAX_SPANS = 32


def key_range_bucket(key: Column | str, bits: int = RANGE_BITS) -> Column:
    """Return the bucket id for a key's range of ``2 ** bits`` values. Ids wrap around to bound the bucket count."""
    return pmod(shiftright(key, bits), lit(NUM_RANGE_BUCKETS)).cast("string")


@dataclass(frozen=True)
class KeyRangeBounds:
    """The bucket ids (``ranges``) of a set of keys, and the minimum and maximum key per bucket (``spans``)."""

    ranges: list[str]
    spans: list[tuple[int, int]]

    @classmethod
    def of(
        cls, df: DataFrame, key: Column | str, bits: int = RANGE_BITS
    ) -> KeyRangeBounds:
        bucket_stats = (
            df.groupBy(key_range_bucket(key, bits))
            .agg(F.min(key), F.max(key))
            .dropna()
            .collect()
        )
        return cls(
            [bucket for bucket, _, _ in bucket_stats],
            sorted((min_key, max_key) for _, min_key, max_key in bucket_stats),
        )

    def covers(self, key: str) -> Column:
        """Return a range predicate that matches at least these keys and enables file skipping."""
        spans = self.spans
        gap_indices = range(1, len(self.spans))
        widest_gaps = sorted(gap_indices, key=lambda i: spans[i - 1][1] - spans[i][0])[
            : _MAX_SPANS - 1
        ]
        groups = (
            spans[start:end]
            for start, end in pairwise([0, *sorted(widest_gaps), len(spans)])
            if end
        )
        conditions = (
            col(key).between(group[0][0], max(max_key for _, max_key in group))
            for group in groups
        )
        return reduce(lambda acc, condition: acc | condition, conditions, lit(False))
