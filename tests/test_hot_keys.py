"""Tests that skew-aware operators match standard windows and joins while distributing hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from shopledger.files import get_input_bytes
from shopledger.operators import ordered
from shopledger.operators.ordered import OrderedGroups
from shopledger.operators.skew import (
    find_hot_keys_from_counts,
    estimate_hot_keys,
    propagate_hot_keys,
    lookup,
)
from shopledger.scratch import materialize
from tests.comparing import rows

ROWS = 3000


@pytest.fixture(scope="module")
def skewed(hot_spark):
    """Return data with a third of the rows each on key 0 and the null key, and many null values including a long run."""
    return hot_spark.range(ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 + 1 END AS key",
        "if(id % 5 < 2 OR id BETWEEN 900 AND 2600, NULL, hash(id) % 50) AS value",
    )


def max_partition_fraction(df):
    return (
        max(row[1] for row in df.groupBy(spark_partition_id()).count().collect())
        / df.count()
    )


def test_only_overrepresented_keys_are_hot(skewed):
    hashes = skewed.where("id IN (0, 2)").select(xxhash64("key")).collect()
    assert estimate_hot_keys(skewed, "key") == {
        key_hash: 1 / 3 for (key_hash,) in hashes
    }
    assert estimate_hot_keys(skewed, "id") == {}


def test_detects_hot_key_in_highly_compressed_table(spark):
    single_key_df = materialize(spark.range(3_000_000).select(lit(7).alias("key")))
    assert get_input_bytes(single_key_df) < 100_000
    assert list(estimate_hot_keys(single_key_df, "key").values()) == [1.0]


def test_hot_keys_from_counts_match_estimate(skewed):
    assert find_hot_keys_from_counts(
        skewed.groupBy("key").count(), ["key"], "count"
    ) == estimate_hot_keys(skewed, "key")


def test_hot_key_propagates_to_parent_key(skewed, hot_spark):
    owners_df = hot_spark.range(5).selectExpr("id AS key", "id + 70 AS owner")
    (owner_hash,) = owners_df.where("key = 0").select(xxhash64("owner")).first()
    assert propagate_hot_keys(
        estimate_hot_keys(skewed, "key"), owners_df, "key", "owner"
    ) == {owner_hash: 1 / 3}


def test_scan_steps_match_window_functions_across_slices(skewed):
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    cases = [
        (ordered.running_sum("value"), F.sum("value").over(window)),
        (ordered.running_sum("value", before=True), F.sum("value").over(preceding)),
        (ordered.remaining_sum("value"), F.sum("value").over(following)),
        (ordered.running_count(), row_number().over(window)),
        (
            ordered.running_count(col("value") > 40, before=True),
            count_if(col("value") > 40).over(preceding),
        ),
        (ordered.running_max("value"), F.max("value").over(window)),
        (ordered.running_min("value", before=True), F.min("value").over(preceding)),
        (ordered.group_sum("value"), F.sum("value").over(Window.partitionBy("key"))),
        (ordered.group_first("value"), first("value").over(window)),
        (ordered.lag_value("value"), lag("value").over(window)),
        (ordered.lead_value("value"), lead("value").over(window)),
        (ordered.last_non_null("value"), last("value", ignorenulls=True).over(window)),
        (
            ordered.first_non_null("value"),
            first("value", ignorenulls=True).over(preceding),
        ),
        (
            ordered.next_non_null("value"),
            first("value", ignorenulls=True).over(following),
        ),
    ]
    steps = {f"step_{index}": step for index, (step, _) in enumerate(cases)}
    expected = rows(skewed.select("*", *(window_expr for _, window_expr in cases)))
    assert (
        rows(OrderedGroups.of(skewed, ["key"], ["id"]).scan(**steps).rows()) == expected
    )
    assert (
        rows(OrderedGroups.in_slices(skewed, ["key"], ["id"]).scan(**steps).rows())
        == expected
    )


def test_hot_key_scan_is_distributed_across_tasks(skewed):
    single_key_df = skewed.where("key = 0")
    scanned = OrderedGroups.of(single_key_df, ["key"], ["id"]).scan(
        number=ordered.running_count()
    )
    assert max_partition_fraction(scanned.rows().where("number > 0")) < 0.4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(how, skewed, hot_spark):
    lookup_df = hot_spark.range(300).selectExpr("int(id div 2) AS key", "id AS label")
    assert rows(lookup(skewed, lookup_df, "key", how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_hot_key_join_is_distributed_across_tasks(skewed, hot_spark):
    lookup_df = hot_spark.range(9).selectExpr("id AS key", "id AS label")
    assert (
        max_partition_fraction(
            lookup(skewed.where("key < 1"), lookup_df, "key", "inner")
        )
        < 0.5
    )


def test_rows_are_numbered_without_gaps(skewed):
    numbered_df = ordered.with_row_numbers(
        skewed, ["value", "id"], "number", first=2**40
    )
    expected = [row.id for row in skewed.orderBy("value", "id").collect()]
    assert sorted(numbered_df.select("number", "id").collect()) == list(
        enumerate(expected, start=2**40)
    )
