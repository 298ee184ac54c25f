"""Queries that apply each corpus operator to a full table and return one compact report row per input row.

``source_dir`` contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each as
``<table>.parquet``. Reference SQL (DuckDB dialect) for the reports with exact results is in ``sql/``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from shopledger.llm.decontamination import measure_contamination
from shopledger.llm.embeddings import find_similar_embeddings
from shopledger.llm.language import train_language_model
from shopledger.llm.lines import drop_repeated_lines
from shopledger.llm.minhash import MinHash, find_near_duplicates
from shopledger.llm.mixing import plan_mix
from shopledger.llm.sharding import DEFAULT_SHARD_BYTES, write_shards
from shopledger.llm.substrings import drop_repeated_substrings
from shopledger.llm.toxicity import train_toxicity_model
from shopledger.llm.warc import read_warc, write_warc
from shopledger.operators.ordered import with_row_numbers
from shopledger.scratch import materialize, new_temp_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def load_report_sql(report_name: str) -> str:
    """Return the reference SQL for the named report."""
    return (Path(__file__).parent / "sql" / f"{report_name}.sql").read_text(
        encoding="utf-8"
    )


def cyclic_weights(documents: DataFrame, period: int = 3) -> DataFrame:
    """Assign repeating weights 1, 2, ... ``period`` to the sources, sorted by code point with nulls last."""
    sources = materialize(
        documents.select("source", col("source").isNull().alias("is_null")).distinct()
    )
    numbered = with_row_numbers(sources, ["is_null", "source"], "number", first=0)
    return numbered.select("source", (col("number") % period + 1).alias("weight"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents with at least 80% Jaccard similarity on word bigrams, and keep the first of each cluster."""
    return find_near_duplicates(
        read_table(spark, source_dir, "documents"), MinHash(shingle_words=2)
    )


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines that occur in three or more documents; report the counts and a digest of the cleaned text."""
    cleaned = drop_repeated_lines(read_table(spark, source_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_language_model(documents.where(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents as shards under the shared directory, and report each document's shard from those files."""
    shards = write_shards(
        read_table(spark, source_dir, "documents"), new_temp_dir(spark).path
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes")
    max_bytes = lit(DEFAULT_SHARD_BYTES).cast("bigint").alias("max_bytes")
    return shards.select(
        "doc_id", n_bytes, "shard", "shard_depth", "shard_bytes", max_bytes
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of a fifth of the documents are held out from training."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        documents, read_table(spark, source_dir, "labels").where(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the pages as WARC archives under the shared directory, then read them back and report the records."""
    output_dir = new_temp_dir(spark).path
    write_warc(read_table(spark, source_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.9, and keep the first of each cluster."""
    return find_similar_embeddings(read_table(spark, source_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report a digest of the matched item IDs."""
    contamination = measure_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("bigint").alias("n_items")
    digest = sha2(item_ids, 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan a mix the same size as the corpus with cyclic weights, and report the words sampled from each document."""
    documents = read_table(spark, source_dir, "documents")
    plan = plan_mix(documents, cyclic_weights(documents))
    return plan.withColumn("first_position", get("positions", 0)).drop("positions")


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove later occurrences of any 100-byte substring; report the counts and a digest of the cleaned text."""
    cleaned = drop_repeated_substrings(read_table(spark, source_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether doc_id hashes to ``fold``, where ``of`` is the number of folds. A null doc_id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
