"""Test that every job with a reference SQL query returns the same schema and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from guildbook.jobs import all_jobs
from guildbook.plain_sql import plain_sql
from tests.support.tables import query_duckdb, to_multiset

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if plain_sql(job)}


@pytest.fixture(scope="module", params=["sample_export", "odd_export"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, source, request):
    """Run the selected jobs concurrently, since no single job saturates the CPU cores."""
    items = (item for item in request.session.items if item.module is request.module)
    job_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    with ThreadPoolExecutor(4) as pool:
        yield {
            n: pool.submit(lambda job: job(spark, source).toArrow(), JOBS_WITH_SQL[n])
            for n in job_names
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(source, results, name):
    result = results[name].result()
    expected = query_duckdb(source, plain_sql(JOBS_WITH_SQL[name]))
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(result) == to_multiset(expected)
