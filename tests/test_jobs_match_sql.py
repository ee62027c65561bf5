"""Test that every job expressible in SQL returns the same columns, types and rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.sql_cases import SQL_CASES
from tests.support import assert_rows_equal, query


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures keyed by selected job and source directory. Jobs run concurrently, as they mostly wait on small inputs."""

    def run_job(job, source_dir):
        return job(spark, source_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_sql"
    ]
    cases = [
        (params["job"], request.getfixturevalue(f"{params['source_dir']}_dir"))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def get_column_types(table):
    return [
        (f.name, f.type.value_type if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


@pytest.mark.parametrize(
    ("job", "sql"), SQL_CASES, ids=[job.__name__ for job, _ in SQL_CASES]
)
def test_job_matches_sql(results, source_dir, job, sql):
    result = results[job, source_dir].result()
    expected = query(source_dir, sql)
    assert get_column_types(result) == get_column_types(expected)
    assert_rows_equal(result, expected)
