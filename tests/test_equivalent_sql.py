"""Test that each job with an equivalent SQL query returns the same schema and rows as the query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tillbook import catalog

JOBS = catalog.jobs()
STATEMENTS = catalog.equivalent_sql()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently, as a small job leaves cores idle."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if getattr(item, "function", None) is test_job_agrees_with_sql
    }

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in sorted(selected_jobs)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_agrees_with_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
