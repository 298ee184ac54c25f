"""Shared fixtures for Spark sessions and source directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shopledger.operators.skew import HOT_KEY_THRESHOLD_SETTING
from shopledger.scratch import SCRATCH_DIR_SETTING
from shopledger.session import build_session
from tests.shops import generate_dirty_tables, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # On inputs this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        SCRATCH_DIR_SETTING: str(scratch_dir / "shared"),
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def hot_spark(spark):
    """Return a session that forces large-scale query plans on small tables, in a time zone with daylight saving.

    The hot key threshold is only a few rows, and automatic broadcast joins and partition coalescing are disabled.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_THRESHOLD_SETTING, "5")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled():
    return generate_dirty_tables(seed=1)


@pytest.fixture(scope="session")
def tangled_dir(tangled, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("tangled"), **tangled)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path) -> str:
    return str(tmp_path / "source")


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture(scope="session")
def running_cases(spark):
    pool, futures = ThreadPoolExecutor(6), {}
    yield pool, futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def with_other_cases(request, running_cases):
    """Run ``check`` concurrently for all selected cases of a parametrized test and wait for the current one.

    Jobs on small tables are dominated by single-threaded query planning, so several can run in parallel.
    """
    pool, futures = running_cases

    def run(check):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        return futures[request.node.nodeid].result()

    return run
