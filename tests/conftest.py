"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from depthline.session import BROADCAST_BYTES, HOT_GROUP_ROWS, build_session
from tests import odd_tables
from tests.support import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Tests run many tiny queries, for which the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task, so that a test can make tasks fail once.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark):
    """Return a session that forces large-table code paths on small data: a low skew threshold and no broadcast joins.

    It also uses a time zone far from UTC. None of these settings should affect results.
    """
    settings = {
        HOT_GROUP_ROWS: 16,
        BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return create_session(spark, settings)


@pytest.fixture(params=["spark", "crowded"])
def session(request):
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_input_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the large sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ahead(request):
    """Yield a function that submits `run_case(case)` for each selected case of a parametrized test and returns futures by case.

    Tiny Spark jobs leave most cores idle, so running them concurrently makes the slow test modules much faster.
    """
    pool = ThreadPoolExecutor(5)

    def submit_cases(test, param_name, run_case):
        cases = [
            item.callspec.params[param_name]
            for item in request.session.items
            if item.function is test
        ]
        return {case: pool.submit(run_case, case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
