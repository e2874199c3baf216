"""Test each catalog query on empty tables and against its reference SQL, where it has one."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from ratewell import plans
from tests.support import assert_same_rows, collect_rows, run_sql

QUERIES = plans.catalog()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
CASES = [
    (name, tables)
    for name in QUERIES
    for tables in (["awkward", "sample", "empty"] if SQL_BY_QUERY[name] else ["empty"])
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
        result_df = QUERIES[name](spark.newSession(), data_dir)
        return result_df.columns, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(f"{case['tables']}_dir")
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(request, results, name, tables):
    columns, rows = results.pop((name, tables)).result()
    if SQL_BY_QUERY[name] is None:
        assert rows == []
    else:
        expected_columns, expected_rows = run_sql(
            SQL_BY_QUERY[name], request.getfixturevalue(f"{tables}_dir")
        )
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
        assert rows or tables == "empty"
