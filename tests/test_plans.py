"""Tests for physical plan properties that matter at scale: predicate pushdown, column pruning and shuffle count."""

import re

from shopledger.jobs import JOBS


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_filters_are_pushed_down_to_scan(spark, tangled_dir, capsys):
    expected_filters = {
        "current_rows": "IsNull(valid_until)",
        "snapshot_asof": "LessThanOrEqual(valid_from",
        "entity_history": "EqualTo(entity_id,1)",
        "parse_order_exports": "EqualTo(table_name,orders)",
    }
    for job, predicate in expected_filters.items():
        assert re.search(
            f"PushedFilters: .*{re.escape(predicate)}",
            get_query_plan(JOBS[job](spark, tangled_dir), capsys),
        )


def test_current_versions_prune_unused_columns(spark, tangled_dir, capsys):
    schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            get_query_plan(JOBS["top_products"](spark, tangled_dir), capsys),
        )
    )
    assert "order_date" in schemas and not re.search(
        "description|status|payment_method|user_id", schemas
    )


def test_per_entity_jobs_shuffle_once(spark, tangled_dir, capsys):
    for job in (
        "latest_version",
        "version_diff",
        "snapshot_diff",
        "history_to_feed",
        "version_numbers",
    ):
        assert (
            len(
                re.findall(
                    r"\(\d+\) Exchange",
                    get_query_plan(JOBS[job](spark, tangled_dir), capsys),
                )
            )
            == 1
        ), job
