"""Run every job on sample, edge-case and empty data. Compare with reference SQL if available; otherwise smoke-test."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoplens.plans.catalog import all_jobs
from tests.comparing import assert_matches_sql, collect_rows, get_reference_sql

JOBS = all_jobs()


def check(spark, job, data_dir, needs_rows):
    result_df = job(spark, data_dir)
    assert not (needs_rows and result_df.isEmpty()), "an empty result proves nothing"
    if sql := get_reference_sql(job):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert all(
            value == value for row in collect_rows(result_df) for value in row
        ), "the result holds a NaN"


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def checks(request, spark):
    """Run the selected jobs concurrently, since query planning dominates runtime on small inputs."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    job_names = [case["name"] for case in cases if case["checks"] == request.param]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            check, spark, JOBS[name], data_dir, request.param == "sample_dir"
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()
