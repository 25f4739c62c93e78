"""Shared fixtures for the Spark session and source tables."""

from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from residuum.catalog import Job
from residuum.session import create_session
from tests.odd_tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
    }
    session = create_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of multi-file tables with missing values, duplicates, ties and parcel key skew."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


class JobRun(NamedTuple):
    """A job's result DataFrame and the directory containing any other outputs."""

    result: DataFrame
    output_dir: str


@pytest.fixture(scope="module")
def started_runs(
    request, spark, odd_dir, tmp_path_factory
) -> Iterator[dict[Job, Future]]:
    """Run the jobs for the module's selected tests concurrently, as small jobs are mostly idle."""

    def run_job(job: Job, output_dir: str) -> JobRun:
        writes_output = "output_dir" in inspect.signature(job).parameters
        return JobRun(
            job(spark, odd_dir, output_dir) if writes_output else job(spark, odd_dir),
            output_dir,
        )

    tests = [item for item in request.session.items if item.path == request.path]
    jobs = [mark.kwargs["job"] for test in tests for mark in test.iter_markers("runs")]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            job: pool.submit(run_job, job, str(tmp_path_factory.mktemp("run")))
            for job in jobs
        }


@pytest.fixture
def run(request, started_runs) -> JobRun:
    """Result of running the job in the test's ``runs`` marker on the edge-case tables."""
    return started_runs[request.node.get_closest_marker("runs").kwargs["job"]].result()
