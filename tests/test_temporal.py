"""Tests for temporal joins against a brute-force reference implementation."""

import random

import pytest

from shopledger.model import VALIDITY_COLUMNS, to_ddl
from shopledger.operators.temporal import asof_join, overlap_join
from tests.comparing import assert_same_rows
from tests.shops import hour

FAR_FUTURE = hour(10**6)


def random_versions(seed, count):
    """Generate (key, id, start, end) tuples with overlapping, nested, adjacent, zero-length and inverted intervals."""
    rng = random.Random(seed)

    def random_timestamp():
        return hour(
            rng.choice(
                [
                    rng.randrange(40),
                    rng.randrange(40) + 1e-4,
                    rng.randrange(-9000, 9000),
                ]
            )
        )

    return [
        (
            rng.choice([1, 1, 2, id]),
            id,
            random_timestamp(),
            rng.choice([None, random_timestamp(), random_timestamp()]),
        )
        for id in range(count)
    ]


@pytest.fixture(params=["spark", "hot_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def make_versions_df(session, versions, key_col, id_col):
    return session.createDataFrame(
        versions, f"{key_col} long, {id_col} long, {to_ddl(VALIDITY_COLUMNS)}"
    )


def test_asof_join_selects_active_version_with_highest_id(session):
    history = random_versions(1, 120)
    facts = random_versions(2, 300)

    def get_active_ids(entity_id, as_of):
        return [
            id
            for key, id, start, end in history
            if key == entity_id and start <= as_of < (end or FAR_FUTURE)
        ]

    expected = [
        (fact_id, max(get_active_ids(key, as_of), default=None))
        for key, fact_id, as_of, _ in facts
    ]
    input_dfs = make_versions_df(session, facts, "owner", "fact"), make_versions_df(
        session, history, "entity_id", "id"
    )
    joined_df = asof_join(*input_dfs, "owner", "valid_from", [])
    assert_same_rows(joined_df.select("fact", "version.id").collect(), expected)


@pytest.mark.parametrize("crowded_versions", [3, 1000])
def test_overlap_join_finds_each_pair_once(spark, crowded_versions):
    left = random_versions(3, 150)
    right = random_versions(4, 150)
    same_key_pairs = [(a, b) for a in left for b in right if a[0] == b[0]]
    intersections = [
        (a[1], b[1], max(a[2], b[2]), min(a[3] or FAR_FUTURE, b[3] or FAR_FUTURE))
        for a, b in same_key_pairs
    ]
    expected = [
        (a, b, start, None if end == FAR_FUTURE else end)
        for a, b, start, end in intersections
        if start < end
    ]
    joined_df = overlap_join(
        make_versions_df(spark, left, "key", "a"),
        make_versions_df(spark, right, "key", "b"),
        "key",
        crowded_versions,
    )
    assert_same_rows(
        joined_df.select("a", "b", "valid_from", "valid_until").collect(), expected
    )


def test_time_block_joins_use_sort_merge_instead_of_broadcast(spark, capsys):
    left, right = (
        make_versions_df(spark, random_versions(5, 30), "key", id_col)
        for id_col in "ab"
    )
    overlap_join(left, right, "key", crowded_versions=3).explain()
    join_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join" in line and "_block" in line
    ]
    assert join_lines and all("SortMergeJoin" in line for line in join_lines)
