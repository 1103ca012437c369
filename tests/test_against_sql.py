"""Test every job with an exact result against its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from citeflow import catalog
from citeflow.crosscheck import get_reference_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in catalog.discover_jobs().items() if get_reference_sql(job)
}

SCENARIOS = {
    "sample": ("spark", "small_dir"),
    "odd_and_skewed": ("strained_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def checks(request):
    """Yield a future per selected job. Checks run concurrently because each mostly waits on query planning."""
    spark, data_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["checks"] == request.param
    }

    def check_job(job) -> None:
        assert_matches_sql(job(spark, data_dir), job, data_dir)

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(check_job, job)
            for name, job in JOBS_WITH_SQL.items()
            if name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()
