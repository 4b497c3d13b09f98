"""Compare Spark query results against reference SQL executed in DuckDB."""

import json
from collections.abc import Callable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom.sources.schemas import SCHEMAS
from starloom.specs import with_shared_definitions
from tests.support.frames import sort_rows, collect_sorted_rows

RESULT_COLUMNS = json.loads(
    Path(__file__).with_name("result_columns.json").read_bytes()
)


def assert_result_schema(result_df: DataFrame, query_name: str) -> None:
    """Assert that column names, order and types match the schema that consumers rely on."""
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_COLUMNS[query_name]


def run_sql(
    folder: str, statement: str, columns: list[str] | None = None
) -> list[tuple]:
    """Run self-contained SQL in DuckDB over a folder of source tables and return sorted rows."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in (*SCHEMAS, "load_control", "events"):
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = connection.sql(statement).to_arrow_table()
    if columns:
        assert sorted(result.column_names) == sorted(columns)
        result = result.select(columns)
    return sort_rows(zip(*(column.to_pylist() for column in result.columns)))


def run_sql_with_definitions(folder: str, statement: str) -> list[tuple]:
    """Run SQL that may reference the shared definitions and return sorted rows."""
    return run_sql(folder, with_shared_definitions(statement))


def assert_matches_sql(result_df: DataFrame, folder: str, statement: str) -> None:
    """Assert that rows match the SQL result: doubles to a 1e-9 tolerance, other types exactly."""
    double_columns = [
        name for name, data_type in result_df.dtypes if data_type == "double"
    ]
    exact_columns = [name for name in result_df.columns if name not in double_columns]
    actual = collect_sorted_rows(result_df, *exact_columns, *double_columns)
    expected = run_sql(folder, statement, exact_columns + double_columns)
    num_exact = len(exact_columns)
    assert [row[:num_exact] for row in actual] == [row[:num_exact] for row in expected]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[num_exact:] == pytest.approx(
            expected_row[num_exact:], rel=1e-9, abs=1e-9
        ), actual_row


def collect_query_result(
    query: Callable, spark: SparkSession, folder: str, **options: object
) -> list[tuple]:
    """Run a query, validate its result schema and return sorted rows."""
    result_df = query(spark, folder, **options)
    assert_result_schema(result_df, query.__name__)
    return collect_sorted_rows(result_df)
