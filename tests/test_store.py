"""Tests for store commits and intermediate tables in the shared scratch directory."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, when

from shopledger import scratch
from shopledger.operators.ranges import KeyRangeBounds
from shopledger.plans import housekeeping
from shopledger.sources.store import ConcurrentCommitError, Store
from shopledger.streaming import tables
from tests.comparing import rows


def test_commits_are_atomic(spark, store):
    writer = Store(spark, store)
    with writer.commit():
        writer.replace("a", spark.range(2))
        writer.set_mark("reached", 5)
        assert Store(spark, store).tables() == []
        writer.replace("b", spark.range(3))
    reader = Store(spark, store)
    assert (reader.version, reader.tables(), reader.mark("reached")) == (
        1,
        ["a", "b"],
        5,
    )

    with pytest.raises(ZeroDivisionError), writer.commit():
        writer.replace("a", spark.range(9))
        writer.set_mark("reached", 1 / 0)
    assert writer.read("a").count() == Store(spark, store).read("a").count() == 2
    assert len(writer.unused_folders()) == 1


def test_concurrent_writes_conflict_only_on_same_table(spark, store):
    first, second, third = (Store(spark, store) for _ in range(3))
    first.replace("a", spark.range(1))
    second.replace("b", spark.range(2))
    with pytest.raises(ConcurrentCommitError):
        third.replace("a", spark.range(3))
    assert [Store(spark, store).read(name).count() for name in "ab"] == [1, 2]


def test_segments_are_replaced_and_compacted_independently(spark, empty_dir, store):
    writer = Store(spark, store)
    parity = when(col("id") % 2 == 0, "even").otherwise("odd")
    writer.append("numbers", spark.range(4), parity)
    writer.append("numbers", spark.range(4, 6), parity, replacing=["odd"])
    assert len(writer.folders("numbers")) == 3

    folders_df = housekeeping.gather_folders(spark, empty_dir, store, max_folders=1)
    writer.refresh()
    assert rows(folders_df.dropna().select("segment")) == [("even",), ("odd",)]
    assert rows(writer.read("numbers")) == [(0,), (2,), (4,), (5,)]
    assert rows(writer.read("numbers", ["odd"])) == [(5,)]
    assert writer.read("numbers", ["missing"]).isEmpty()


def test_live_table_rewrites_only_affected_key_ranges(spark, store):
    table = tables.LiveTable("live", "key", "key int, value string")
    writer = Store(spark, store)

    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), table.schema)

    table.start_with(writer, make_df((1, "a"), (2, "a"), (3, "a"), (-1, "a")))
    original_folders = writer.folders("live")
    table_slice = table.part(writer, make_df((1, None), (2, None), (4, None)))
    assert rows(table_slice.rows) == [(1, "a"), (2, "a")]
    table_slice.replace(make_df((1, "b"), (1, "c"), (4, None)))
    assert rows(table.read(writer)) == [
        (-1, "a"),
        (1, "b"),
        (1, "c"),
        (3, "a"),
        (4, None),
    ]
    assert sorted(folder in original_folders for folder in writer.folders("live")) == [
        False,
        True,
    ]


def test_key_range_bounds_cover_all_keys_and_exclude_largest_gaps(spark):
    keys_df = spark.range(-100, 100).select(
        (col("id") * col("id") * col("id") * 30).alias("key")
    )
    in_bounds = KeyRangeBounds.of(keys_df, "key").covers("key")
    assert keys_df.where(~in_bounds).isEmpty()
    assert (
        spark.range(1).select(lit(29_000_000).alias("key")).where(in_bounds).isEmpty()
    )
    assert keys_df.where(
        KeyRangeBounds.of(keys_df.limit(0), "key").covers("key")
    ).isEmpty()


def get_single_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_iteration_checkpointer_retains_only_last_two_checkpoints(spark):
    checkpointer = scratch.IterationCheckpointer(spark)
    files = [
        get_single_input_file(checkpointer.materialize(spark.range(1)))
        for _ in range(4)
    ]
    assert [file.exists() for file in files] == [False, False, True, True]


def test_temporary_steps_remove_only_their_own_tables(spark):
    retained_file = get_single_input_file(scratch.materialize(spark.range(1)))
    with scratch.temporary_steps(spark):
        temp_file = get_single_input_file(scratch.materialize(spark.range(1)))
    assert retained_file.exists() and not temp_file.exists()
    assert retained_file.is_relative_to(spark.conf.get(scratch.SCRATCH_DIR_SETTING))


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.SCRATCH_DIR_SETTING):
        scratch.get_scratch_root(session)
