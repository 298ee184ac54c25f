"""End-to-end tests of the reports and pipeline on sample tables, empty tables and a corpus with known cases."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shopledger.llm import queries
from shopledger.scratch import materialize
from tests.comparing import assert_same_rows, get_sql_schema
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    preserves_extra_columns,
    random_text,
    table,
)

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")
QUERIES_WITH_SQL = [
    queries.near_duplicate_documents,
    queries.repeated_lines,
    queries.archived_pages,
    queries.near_duplicate_embeddings,
    queries.benchmark_contamination,
]
QUERIES_WITHOUT_SQL = [
    queries.document_languages,
    queries.document_shards,
    queries.document_toxicity,
    queries.source_mix,
    queries.repeated_substrings,
]


@pytest.mark.parametrize("report", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_matches_sql_on_sample_tables(report, session, data_dir, with_other_cases):
    def check(report):
        source_dir = data_dir / "sf0.001"
        connection = duckdb.connect()
        for name in TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{source_dir}/{name}.parquet')"
            )
        result = report(session(), str(source_dir))
        query = "SELECT doc_id FROM documents"
        if report in QUERIES_WITH_SQL:
            query = queries.load_report_sql(report.__name__)
        columns = get_sql_schema(connection, query)
        assert result.dtypes[: len(columns)] == columns
        assert_same_rows(
            [row[: len(columns)] for row in result.collect()],
            connection.sql(query).fetchall(),
        )

    with_other_cases(check)


@pytest.mark.parametrize(
    "report", [corpus_pipeline.run, *QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL]
)
def test_returns_no_rows_on_empty_tables(
    report, session, data_dir, tmp_path, with_other_cases
):
    for name in TABLES:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    def check(report):
        assert report(session(), str(tmp_path)).collect() == []

    with_other_cases(check)


def test_each_pipeline_stage_produces_expected_documents(session, tmp_path):
    rng, spark = random.Random(14), session()
    clean_texts = [random_text(rng, 150, "aeiklmnst") for _ in range(60)]
    benchmark_text = random_text(rng, 30, "aeiklmnst")
    texts = [
        *clean_texts,
        None,
        "12345",
        clean_texts[0],
        clean_texts[1] + " tail",
        f"{clean_texts[2][:300]} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, "north", None if doc_id < 3 else "large")
        for doc_id, text in enumerate(texts)
    ]
    docs = table(
        spark,
        [*rows, rows[5]],
        "doc_id bigint, text string, lang string, source string",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    doc_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source", *CLASHING_COLUMNS]
        docs = materialize(stage(spark, docs, str(tmp_path)))
        doc_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    language_filtered, deduplicated, decontaminated, mixed, sharded = (
        doc_counts_by_stage
    )
    assert language_filtered == Counter([*range(60), 62, 63, 64, 5])
    assert deduplicated == Counter([*range(60), 64])
    assert decontaminated == Counter(range(60))
    assert [mixed[doc_id] for doc_id in range(3)] == [3, 3, 3] and mixed.total() == 60
    assert (
        sharded == mixed and "shard" in docs.columns and preserves_extra_columns(docs)
    )
