"""Helpers for comparing Spark results with reference SQL that DuckDB runs on the same files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as an unordered multiset of tuples. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df: DataFrame, columns: str, *expected: tuple) -> None:
    assert collect_rows(df, *columns.split()) == Counter(expected)


def assert_matches_sql(
    result: DataFrame, sql: str, input_dir: str, unstated: Collection[str] = ()
) -> duckdb.DuckDBPyConnection:
    """Assert that rows and column types match the reference SQL, which may omit only id and `unstated` columns.

    Returns a connection with `result` registered as a view, for further assertions.
    """
    connection = connect(input_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    connection.register("result", result.toArrow())
    expected = connection.table("expected")
    actual = connection.view("result")
    expected_types = dict(zip(expected.columns, map(str, expected.types)))
    assert {
        name: str(dtype)
        for name, dtype in zip(actual.columns, actual.types)
        if name in expected_types
    } == expected_types
    assert all(
        name in ("id", *unstated) or name.endswith("_id")
        for name in actual.columns
        if name not in expected_types
    )

    columns = ", ".join(
        f"round({name}, 12)" if dtype == "DOUBLE" else name
        for name, dtype in expected_types.items()
    )

    def sample_diff(left: str, right: str) -> list[dict]:
        diff = connection.sql(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} ORDER BY ALL"
        )
        return diff.limit(3).to_arrow_table().to_pylist()

    assert (sample_diff("result", "expected"), sample_diff("expected", "result")) == (
        [],
        [],
    )
    return connection


def assert_distinct_ids(connection: duckdb.DuckDBPyConnection, id_column: str) -> None:
    valid_id_count = f"count(DISTINCT {id_column}) FILTER ({id_column} > 0)"
    assert connection.sql(
        f"SELECT count(*) - {valid_id_count} FROM result"
    ).fetchall() == [(0,)]


def assert_merged_ids(
    connection: duckdb.DuckDBPyConnection, id_column: str, stored_id_column: str
) -> None:
    """Assert that existing rows keep their ids and new rows get unique ids above the existing maximum."""
    is_valid_id = f"if({stored_id_column} IS NULL, {id_column} > (SELECT coalesce(max({stored_id_column}), 0) FROM result), {id_column} = {stored_id_column})"
    valid_id_count = f"count(DISTINCT {id_column}) FILTER ({is_valid_id})"
    assert connection.sql(
        f"SELECT count(*) - {valid_id_count} FROM result"
    ).fetchall() == [(0,)]
