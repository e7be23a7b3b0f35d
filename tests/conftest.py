"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lanewise.jobs import all_jobs
from tests.support.awkward import make_edge_case_tables
from tests.support.records import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone far from UTC to expose date logic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset of a few thousand realistic matches."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_dir):
    """Return the path to a dataset ten times the size of the sample."""
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the path to a few hundred matches covering every expected data quality issue."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def job_results(request, spark):
    """Yield job result futures for a module's tests, keyed by their ``(name, data)`` parameters.

    ``name`` is a job name and ``data`` names a data directory fixture. Query planning dominates
    jobs this small, so several run concurrently, each in its own session.
    """
    jobs = all_jobs()
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}

    def run_job(name, data):
        return jobs[name](spark.newSession(), data_dirs[data]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)
