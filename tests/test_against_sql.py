"""Check jobs with exact results against their DuckDB reference SQL, and check that all jobs handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closebell.cli import jobs
from tests.comparison import assert_same_rows, run_duckdb_query, get_reference_sql

JOBS = jobs()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the jobs for all selected tests concurrently, since one small job leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_job_matches_reference_sql(request, results, folder, name):
    expected = run_duckdb_query(
        request.getfixturevalue(folder), get_reference_sql(JOBS[name])
    )
    assert expected.num_rows > 0
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_job_returns_no_rows_for_empty_tables(results, folder, name):
    assert results[name, folder].result().num_rows == 0
