"""Convert between tuples and small DataFrames. Timestamps are timezone-aware in both directions."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.schemas import SCHEMAS


def day(number: float) -> datetime:
    """Return the UTC timestamp ``number`` days after 2026-01-01."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=number)


def create_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(table_or_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, given a source table name or a DDL schema."""
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return SparkSession.active().createDataFrame(
        create_arrow_table(schema, rows), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=nulls_first)


def nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def values(df: DataFrame, column: str) -> list:
    """Return one column's values, sorted with nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    actual_counts = Counter(collect_sorted_rows(actual))
    expected_counts = Counter(collect_sorted_rows(expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {actual_counts - expected_counts}; missing: {expected_counts - actual_counts}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
