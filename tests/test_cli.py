"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from shopledger import cli
from shopledger.jobs import JOBS
from shopledger.scratch import SCRATCH_DIR_SETTING
from tests.shops import make_event, version, write_shop


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(args))


def test_jobs_share_store_and_write_output(spark, source, store, tmp_path, capsys):
    feed = [make_event(1, "change", 1, 1, status="paid")]
    write_shop(
        source,
        order_versions=[version(1, 1, 0, status="pending"), version(2, 2, 0)],
        order_feed=feed,
    )

    run(spark, "stream_apply_orders", source, store, "--files-per-batch", "1")
    assert "paid" in capsys.readouterr().out

    output_dir = str(tmp_path / "result")
    output_args = [
        "--output",
        output_dir,
        "--format",
        "csv",
        "--write-option",
        "header=true",
    ]
    run(
        spark,
        "entity_history",
        source,
        store,
        "--table",
        "orders",
        "--entity-id",
        "1",
        *output_args
    )
    versions_df = spark.read.csv(output_dir, header=True).select("id", "status")
    assert sorted(versions_df.collect()) == [("1", "pending"), ("3", "paid")]


def test_help_lists_and_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


@pytest.mark.parametrize(
    "words", [["no_such_job", "in"], ["sample_n", "in", "--n", "many"], ["sample_n"]]
)
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(words)


def test_run_cleans_up_intermediate_tables(spark, tangled_dir, store):
    scratch_dir = Path(spark.conf.get(SCRATCH_DIR_SETTING))
    paths_before = set(scratch_dir.glob("*/*"))
    run(spark, "product_abc", tangled_dir, store)
    assert set(scratch_dir.glob("*/*")) == paths_before
