"""Helpers for comparing results regardless of row order and running the jobs' reference SQL."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from citeflow.catalog import Job
from citeflow.crosscheck import prepend_shared_ctes, get_reference_sql
from citeflow.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
    return connection


def query_with_shared_sql(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return connect_duckdb(data_dir).sql(prepend_shared_ctes(query)).fetchall()


def _drop_timezones(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    return _to_tuples(_drop_timezones(df.toArrow()))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def exact_match_key(row: Sequence) -> str:
        return repr([float if isinstance(value, float) else value for value in row])

    def extract_floats(row: Sequence) -> list[float]:
        return [value for value in row if isinstance(value, float)]

    actual, expected = (
        sorted((exact_match_key(row), extract_floats(row)) for row in rows)
        for rows in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(key for key, _ in rows) for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"surplus {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"
    for (key, actual_floats), (_, expected_floats) in zip(actual, expected):
        for actual_value, expected_value in zip(actual_floats, expected_floats):
            assert math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            ), key


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str | Path) -> None:
    """Assert that the result has the same columns, types and rows as the job's reference SQL."""
    assert_matches_query(result_df, get_reference_sql(job), data_dir)


def assert_matches_query(
    result_df: DataFrame, query: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    actual = _drop_timezones(result_df.toArrow())
    expected = _drop_timezones(connect_duckdb(data_dir).sql(query).to_arrow_table())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
