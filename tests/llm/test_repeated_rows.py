"""Test operators on a corpus skewed by one heavily duplicated row, with edge-case column names and types."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, greatest, lit, spark_partition_id

from shopledger.llm.decontamination import drop_contaminated
from shopledger.llm.minhash import drop_near_duplicates
from shopledger.llm.mixing import mix_sources
from shopledger.llm.queries import cyclic_weights
from shopledger.llm.sharding import assign_shards
from shopledger.llm.steps import adaptive_join
from shopledger.llm.toxicity import train_toxicity_model
from shopledger.scratch import materialize
from tests.llm.corpora import random_text, table

OTHERS, REPEATS = 120, 90
TEXTS = [random_text(random.Random(doc_id), 30) for doc_id in range(OTHERS + 1)]


def corpus(spark):
    rows = [
        (doc_id, TEXTS[doc_id], "web")
        for doc_id in [*range(1, OTHERS + 1), *[0] * REPEATS]
    ]
    edge_case_cols = {
        "_salt": lit("own"),
        "meta.url": lit("own"),
        "tags": create_map(lit("kind"), lit("own")),
    }
    return table(spark, rows, "doc_id bigint, text string, source string").withColumns(
        edge_case_cols
    )


def decontaminate(documents):
    return drop_contaminated(
        documents,
        table(documents.sparkSession, [(1, TEXTS[0])], "item_id bigint, text string"),
    )


def mix(documents):
    return mix_sources(documents, cyclic_weights(documents), position=None)


def shard(documents):
    return assign_shards(documents, max_bytes=2000)


@pytest.mark.parametrize(
    "operator, repeats_left",
    [(drop_near_duplicates, 1), (decontaminate, 0), (mix, REPEATS), (shard, REPEATS)],
)
def test_salted_joins_preserve_all_columns(
    operator, repeats_left, session, with_other_cases
):
    def check(operator, repeats_left):
        documents = corpus(session(as_if_huge=True))
        result = operator(documents)
        result_rows = result.collect()
        assert result.columns[: len(documents.columns)] == documents.columns
        assert Counter(row.doc_id for row in result_rows) == Counter(
            [*range(1, OTHERS + 1), *[0] * repeats_left]
        )
        assert all(
            (row["_salt"], row["meta.url"], row["tags"])
            == ("own", "own", {"kind": "own"})
            for row in result_rows
        )

    with_other_cases(check)


def test_duplicate_rows_count_as_one_training_example(session):
    spark = session(as_if_huge=True)
    labels = table(
        spark,
        [(doc_id, int(doc_id == 0)) for doc_id in range(OTHERS + 1)],
        "doc_id bigint, toxic int",
    )
    model, baseline_model = (
        train_toxicity_model(df, labels)
        for df in (corpus(spark), table(spark, list(enumerate(TEXTS))))
    )
    assert (model.weights.tolist(), model.bias) == (
        baseline_model.weights.tolist(),
        baseline_model.bias,
    )


def test_join_spreads_hot_key_across_partitions(session):
    spark = session(as_if_huge=True)
    facts = spark.range(0, 2400, numPartitions=24).select(
        greatest(col("id") - 2300, lit(0)).alias("key")
    )
    joined = adaptive_join(
        facts, materialize(spark.range(100).toDF("key")), "key", "inner"
    )
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2400 and max(partition_sizes) < 1600
