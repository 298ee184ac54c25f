"""Corpus preprocessing pipeline: language ID, deduplication, decontamination, source mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and returns the
retained documents with all input columns, regardless of their names. Text is never truncated, and empty
input produces empty output.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT`` to write one directory per shard.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shopledger.llm.decontamination import drop_contaminated
from shopledger.llm.language import filter_by_language, train_language_model
from shopledger.llm.minhash import drop_near_duplicates
from shopledger.llm.mixing import mix_sources
from shopledger.llm.queries import cyclic_weights, read_table
from shopledger.llm.sharding import assign_shards
from shopledger.scratch import IterationCheckpointer, temporary_steps
from shopledger.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on ``lang`` and drop documents with no letters or no matching language.

    Null and empty texts are dropped. Rows with a null id or lang, and duplicate rows, are each evaluated by their text.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates (80% overlap of five-word shingles).

    Rows with a null id, null text or no words are kept without clustering. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with benchmark passages reaches 5% of their words.

    Rows are evaluated independently, even with a null or duplicate id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights, preserving total size. A document appears at most three times.

    Null counts as its own source, and duplicate rows as separate documents. Null texts and texts with no words
    are dropped.
    """
    return mix_sources(docs, cyclic_weights(docs), position=None)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a shard, then repartition and sort by shard.

    All rows are kept; null text has zero weight. The shard columns overwrite existing columns of the same name.
    """
    return assign_shards(docs).repartition("shard").sortWithinPartitions("shard")


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    with build_session() as spark, temporary_steps(spark):
        run(spark, args.tables).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
