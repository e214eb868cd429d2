"""Test that each query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, stated
from tickloom.catalog import named_queries
from tickloom.statements import statement_files

SQL_QUERY_NAMES = [name for name in named_queries() if name in statement_files()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for the selected tests. Queries run concurrently, as a small one leaves most cores idle."""

    def run_query(name, data_dir):
        return named_queries()[name](spark, data_dir).toArrow()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["data_dir"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = stated(name, data_dir)
    assert expected.num_rows > 0
    assert_same_table(results[name, data_dir].result(), expected)
