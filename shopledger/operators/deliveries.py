"""Detect and deduplicate redelivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def find_seen_keys(
    arrivals: DataFrame,
    log: DataFrame,
    sequence_column: str,
    scope_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct keys (``scope_columns`` plus ``sequence_column``) of ``arrivals`` that are already in ``log``.

    The log grows much larger than any batch, so it is only filtered: first by sequence number range, which
    skips most of its files because producers assign increasing numbers, and then by a semi join on the keys.
    """
    keys = [*scope_columns, sequence_column]
    min_sequence, max_sequence = arrivals.agg(
        F.min(sequence_column), F.max(sequence_column)
    ).first()
    keys_in_range = (
        log.where(col(sequence_column).between(min_sequence, max_sequence))
        .select(keys)
        .distinct()
    )
    return keys_in_range.join(arrivals.select(keys).distinct(), keys, "left_semi")


def deduplicate_arrivals(
    arrivals: DataFrame, log: DataFrame | None, sequence_column: str
) -> DataFrame:
    """Return the distinct ``arrivals`` whose sequence number is not in ``log``. Rows sharing a number must be identical."""
    distinct = arrivals.distinct()
    return (
        distinct
        if log is None
        else distinct.join(
            find_seen_keys(arrivals, log, sequence_column), sequence_column, "left_anti"
        )
    )
