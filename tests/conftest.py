"""Shared Spark fixtures and the check for the synthetic test data directory."""

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fitloom.runtime.session import build_session
from tests.support import settings

_OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[6]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs run like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def together(request, query):
    """Run a test's check concurrently for all of its selected ``query`` parameters.

    On small tables, planning dominates query time, so running several at once saves minutes.
    Each test case still passes or fails based only on its own query.
    """

    def run_check(check):
        if _OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(4) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[_OUTCOME_KEY] = pool.submit(
                            check, item.callspec.params["query"]
                        )
        request.node.stash[_OUTCOME_KEY].result()

    return run_check
