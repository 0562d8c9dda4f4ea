"""Check that every query expressible in SQL matches its reference SQL statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.registry import get_all_queries, get_package_queries
from orderloom.statements import statement
from tests.comparing import assert_distinct_ids, assert_matches_sql, assert_merged_ids
from tests.conftest import DATASET_KINDS, tables_of_kind

# These queries have no single correct result; their own test modules evaluate them.
QUERIES_WITHOUT_REFERENCE_SQL = {
    *get_package_queries("models"),
    "customer_record_linkage",
    "approx_distinct_buyers",
    "approx_heavy_keys",
}
MAX_CONCURRENT_QUERIES = 6


def compare_with_statement(spark, folder: str, name: str) -> None:
    result_df = get_all_queries()[name](spark, folder)
    connection = assert_matches_sql(result_df, statement(name), folder)

    first_column = result_df.columns[0]
    if first_column not in connection.table("expected").columns:
        if stored_columns := [
            column for column in result_df.columns if column.startswith("stored_")
        ]:
            assert_merged_ids(connection, first_column, *stored_columns)
        else:
            assert_distinct_ids(connection, first_column)


@pytest.fixture(scope="module", params=DATASET_KINDS)
def comparisons(request, spark):
    """Return a comparison future per selected query. Each uses only one core on tiny tables, so they run concurrently."""
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with tables_of_kind(request, spark) as folder, ThreadPoolExecutor(
        MAX_CONCURRENT_QUERIES
    ) as pool:
        return {
            name: pool.submit(compare_with_statement, spark, folder, name)
            for name in query_names
        }


def test_unknown_statement_raises_key_error():
    with pytest.raises(KeyError, match="no_such_query"):
        statement("no_such_query")
