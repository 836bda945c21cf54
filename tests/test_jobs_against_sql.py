"""Compare each job that has a reference SQL query with that query's result, row by row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spendloom.plans import catalog, sql
from tests.support import collect_multiset, columns, run_sql

JOBS = {
    name: job for name, job in catalog.discover_jobs().items() if name in sql.names()
}

# Maps each dataset fixture to the Spark session fixture it runs in.
SESSION_FIXTURE_BY_DATASET = {
    "small_dir": "spark",
    "awkward_dir": "skewed_spark",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected jobs concurrently, since query planning dominates on tiny tables."""

    def run_job(name, spark, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == "test_job_equals_its_sql"
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(
            run_job,
            name,
            get_fixture(SESSION_FIXTURE_BY_DATASET[dataset]),
            get_fixture(dataset),
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_job_equals_its_sql(request, results, tables, name):
    actual = results[name, tables].result()
    expected = run_sql(request.getfixturevalue(tables), sql.render_query(name))
    assert columns(actual) == columns(expected)
    assert collect_multiset(actual) == collect_multiset(expected)
