"""Test every job against its SQL definition on sample, edge-case and empty tables.

Broadcast joins are disabled for the edge-case tables to exercise the salted code paths.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from residuum.catalog import get_all_jobs
from residuum.definitions import get_sql_definition, has_sql_definition
from tests.support import (
    NO_BROADCASTS,
    assert_same_table,
    recorded_plans,
    run_sql,
    find_unscalable_operators,
)

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not has_sql_definition(name)]

# Jobs without a SQL definition that return a fixed number of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_iqr_filter": 4,
    "approx_quantiles": 78,
    "feature_subset_search": 255,
    "model_selection": 8,
    "penalty_search": 12,
    "study_run_resumable": 7,
}


# Session config key that attributes executed plans to a job, even in streaming threads.
JOB_SETTING = "tests.job"


class JobResult(NamedTuple):
    plans: list[str]
    rows: pa.Table


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected tests' jobs, keyed by data fixture and job name.

    The jobs run concurrently because small jobs spend most of their time waiting.
    """

    def run_job(tables: str, input_dir: str, name: str) -> JobResult:
        session = spark.newSession() if tables == "odd_dir" else spark
        if tables == "odd_dir":
            for key, value in (NO_BROADCASTS | {JOB_SETTING: name}).items():
                session.conf.set(key, value)
        rows = JOBS[name](session, input_dir).toArrow()
        return JobResult([plan for job, plan in plans if job == name], rows)

    def get_job_name(df: DataFrame) -> str | None:
        return df.sparkSession.conf.get(JOB_SETTING, None)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    futures: dict[tuple[str, str], Future] = {}
    pool = ThreadPoolExecutor(max_workers=6)
    with recorded_plans(get_job_name) as plans:
        for tables, name in dict.fromkeys(
            (case["tables"], case["name"]) for case in cases
        ):
            futures[tables, name] = pool.submit(
                run_job, tables, request.getfixturevalue(tables), name
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_job_output_matches_sql_definition(request, outcomes, tables, name):
    expected = run_sql(request.getfixturevalue(tables), get_sql_definition(name))
    assert_same_table(outcomes[tables, name].result().rows, expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_without_sql_definition_handles_empty_tables(outcomes, tables, name):
    assert outcomes[tables, name].result().rows.num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["odd_dir"])
def test_executed_plans_have_no_unscalable_operators(outcomes, tables, name):
    plans = outcomes[tables, name].result().plans
    assert (
        plans
        and [operator for plan in plans for operator in find_unscalable_operators(plan)]
        == []
    )
