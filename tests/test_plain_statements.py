"""Compare every named query with its reference SQL statement on fleet tables that include malformed rows."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fleetloom.plans.catalog import get_named_queries
from fleetloom.plans.statements import load_sql_statements
from tests.helpers import assert_same_rows, duckdb_over, collect_rows

STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield a (columns, rows) future per selected query. They run concurrently, as one small query leaves most cores idle."""

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        result_df = get_named_queries()[name](spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    reference = duckdb_over(data_dir).sql(STATEMENTS[name])
    expected = reference.fetchall()
    assert expected, "these tables give the query nothing to find"
    columns, rows = results[name].result()
    assert columns == reference.columns
    assert_same_rows(rows, expected)
