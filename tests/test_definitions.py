"""Tests that every job with an SQL definition returns the same result as that query."""

import pytest

from shopledger.definitions import load_sql_definitions
from shopledger.jobs import JOBS
from tests.comparing import assert_matches_sql

DEFINITIONS = load_sql_definitions()


def comparison(spark, source_dir):
    return lambda job: assert_matches_sql(
        JOBS[job](spark, source_dir), source_dir, DEFINITIONS[job]
    )


@pytest.mark.parametrize("job", DEFINITIONS)
def test_matches_sql_on_sample_tables(job, spark, data_dir, with_other_cases):
    with_other_cases(comparison(spark, str(data_dir / "sf0.001")))


@pytest.mark.parametrize("job", DEFINITIONS)
def test_matches_sql_on_dirty_tables_with_hot_keys(
    job, hot_spark, tangled_dir, with_other_cases
):
    with_other_cases(comparison(hot_spark, tangled_dir))


def test_revenue_restatement_matches_sql_over_six_years(spark, data_dir):
    source = str(data_dir / "sf0.001")
    query = DEFINITIONS["revenue_restatement"]
    restated_df = JOBS["revenue_restatement"](spark, source, first_day="2020-01-01")
    assert restated_df.count() == 72
    assert_matches_sql(
        restated_df,
        source,
        query.replace("TIMESTAMP '2024-02-01'", "TIMESTAMP '2020-02-01'"),
    )


@pytest.mark.parametrize("job", JOBS)
def test_handles_empty_tables(job, spark, empty_dir, with_other_cases):
    def check(job):
        if job in DEFINITIONS:
            comparison(spark, empty_dir)(job)
        elif job == "end_to_end_refresh":
            assert (
                JOBS[job](spark, empty_dir)
                .where("row_count > 0 AND table_name <> 'orphan_counts'")
                .isEmpty()
            )
        else:
            assert JOBS[job](spark, empty_dir).isEmpty()

    with_other_cases(check)
