"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopledger.scratch import materialize

# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = (
    "row row_ Key place node parent bucket cell size end start position language score kept address slot entry "
    "queue bytes first content digest payload toxic"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Materialize ``rows`` as three files, adding any missing ``CLASHING_COLUMNS`` with their names as values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    extra_cols = {
        name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns
    }
    return materialize(df.withColumns(extra_cols).repartition(3))


def preserves_extra_columns(df: DataFrame) -> bool:
    return df.select(CLASHING_COLUMNS).distinct().collect() == [tuple(CLASHING_COLUMNS)]


def random_words(
    rng: random.Random, count: int, letters: str = "abcdefghiklmnoprstué"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, letters: str = "abcdefghiklmnoprstué"
) -> str:
    return " ".join(random_words(rng, count, letters))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node ID in its connected component."""
    components: dict[int, set[int]] = defaultdict(set)
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b] | {a, b}
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
