"""Test that each job with a reference SQL query returns exactly the same columns, types and rows."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeferry.queries.index import JOBS
from tests.support import (
    LARGE_LAKE_CONF,
    assert_matches_sql,
    get_executed_plan,
    settings,
)

SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}

# Maps each lake fixture name to the Spark config used to run jobs against it.
SPARK_CONF_BY_LAKE = {
    "sample_dir": {},
    "awkward_dir": LARGE_LAKE_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty_dir": {},
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=SPARK_CONF_BY_LAKE)
def runs(request, spark):
    """Yield the lake directory and a future per selected job. Jobs run concurrently because one barely uses a core."""
    lake_dir = request.getfixturevalue(request.param)
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]

    def run_job(name):
        result_df = JOBS[name](spark, lake_dir)
        return get_executed_plan(result_df), result_df.toArrow()

    with settings(spark, SPARK_CONF_BY_LAKE[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield lake_dir, {
            name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(runs, name):
    lake_dir, futures = runs
    plan, result_table = futures[name].result()
    assert_matches_sql(result_table, lake_dir, SQL_BY_JOB[name])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
