"""Shared fixtures for Spark sessions and input tables."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest

from kinfold import limits
from kinfold.jobs import all_jobs
from kinfold.session import build_session, local_settings
from tests import made_up

# Low thresholds let small inputs exercise the code paths for hot keys and very large tables.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES: 0,
    limits.HOT_KEY_ROWS: 7,
    limits.TILE_SIZE: 4,
    limits.SMALL_CLUSTER_LINKS: 7,
    limits.MAX_FOLDERS: 3,
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        **local_settings(cores=4, memory="4g", short_run=True),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.crossJoin.enabled": "false",
        "spark.default.parallelism": "3",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    session = spark.newSession()
    for limit, value in TIGHT_LIMITS.items():
        session.conf.set(limit.setting, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


@pytest.fixture(params=["spark", "tight_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to input directories. 'crowded' (same data as 'odd') and 'disputed' use TIGHT_LIMITS."""
    edge_case_dir = made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )
    return {
        "small": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "medium": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": edge_case_dir,
        "crowded": edge_case_dir,
        "disputed": made_up.write_tables(
            tmp_path_factory.mktemp("disputed"), made_up.generate_disputed_tables()
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


def pytest_collection_modifyitems(items):
    """Run tests that wait on job results last, so the jobs execute concurrently with the other tests."""
    items.sort(
        key=lambda test: ("idle" in test.fixturenames, "result" in test.fixturenames)
    )


@pytest.fixture(scope="session", autouse=True)
def job_runs(request, spark, tight_spark, folders):
    """Run the jobs for all selected tests in a thread pool, since one small job cannot saturate the cores."""
    jobs = all_jobs()

    def run_job(name: str, tables: str) -> list[dict]:
        df = jobs[name](
            tight_spark if tables in ("crowded", "disputed") else spark, folders[tables]
        )
        return [row.asDict() for row in df.collect()]

    pool = ThreadPoolExecutor(6)
    futures: dict[tuple[str, str], Future] = {}
    for test in request.session.items:
        if "result" in test.fixturenames:
            run_key = test.callspec.params["name"], test.callspec.params["tables"]
            if run_key not in futures:
                futures[run_key] = pool.submit(run_job, *run_key)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, name, tables) -> list[dict]:
    """Return the output rows of job `name` on dataset `tables`. The test must parametrize both."""
    return job_runs[name, tables].result()


@pytest.fixture
def idle(job_runs) -> None:
    """Wait for all background jobs to finish, so they do not affect tests that measure Spark's workload."""
    wait(job_runs.values())
