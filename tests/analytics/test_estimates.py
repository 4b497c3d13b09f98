"""Check that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starloom.audits import queries as audits
from starloom.reports import queries as reports
from starloom.sources.schemas import SCHEMAS
from tests.support.statements import (
    run_sql_with_definitions,
    run_sql,
    collect_query_result,
)


@pytest.fixture(params=["larger_sample_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert that the last column, a distinct count, is within tolerance and the rest are equal."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    exact_counts = [row[-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_column_profile(spark, folder):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{table}', '{field.name}', count(*), count(*) - count({field.name}),
                   count(*) FILTER (trim({string_expr}, ' ') = ''), max(length({string_expr})),
                   count(DISTINCT {field.name})
            FROM {table}"""
        for table, schema in SCHEMAS.items()
        for field in schema
        for string_expr in [
            field.name if field.dataType.typeName() == "string" else "NULL::VARCHAR"
        ]
    )
    profile = collect_query_result(audits.approx_column_profile, spark, folder)
    assert_close_counts(profile, run_sql(folder, exact_sql))


def test_buyers_per_month_and_year(spark, folder):
    exact_sql = """
        SELECT category_name, month(order_date) AS month, count(*), count(DISTINCT customer_id)
        FROM lines WHERE year(order_date) = 2026 GROUP BY category_name, ROLLUP (month)
    """
    buyers = collect_query_result(
        reports.approx_buyers_by_category_month, spark, folder
    )
    assert_close_counts(buyers, run_sql_with_definitions(folder, exact_sql))


def test_hot_keys(spark, folder):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{table}', '{column}', {column}, count(*), (SELECT count(*) FROM {table})
            FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
        for table, columns in audits.JOIN_KEYS.items()
        for column in columns
    )
    hot_keys = {
        row[:3]: row[3]
        for row in collect_query_result(audits.approx_hot_keys, spark, folder)
    }
    for *key, row_count, total in run_sql(folder, exact_sql):
        estimate = hot_keys.pop(tuple(key), None)
        if estimate is None:
            assert row_count < 0.005 * total
        else:
            assert row_count >= 0.0025 * total >= abs(estimate - row_count)
    assert not hot_keys


def test_order_value_quantiles(spark, folder):
    exact_sql = """
        SELECT order_month, list(worth ORDER BY worth)
        FROM (SELECT order_month, order_id, sum(line_total) AS worth FROM lines GROUP BY ALL)
        WHERE order_month IS NOT NULL GROUP BY order_month
    """
    values_by_month = dict(run_sql_with_definitions(folder, exact_sql))
    estimates = collect_query_result(
        reports.approx_order_value_quantiles, spark, folder
    )
    assert [row[:2] for row in estimates] == [
        (month, len(values_by_month[month])) for month in values_by_month
    ]
    for month, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values_by_month[month]
            assert (
                bisect_left(values_by_month[month], value)
                <= (probability + 0.005) * count
            )
            assert (
                bisect_right(values_by_month[month], value)
                >= (probability - 0.005) * count
            )


def test_balanced_pull_ranges(spark, folder):
    pending_sql = """
        SELECT order_item_id, count(*)
        FROM src_order_items JOIN load_control ON source_table = 'src_order_items'
        WHERE order_item_id IS NOT NULL AND updated_at > last_loaded_ts GROUP BY order_item_id
    """
    counts_by_id = dict(run_sql(folder, pending_sql))
    total = sum(counts_by_id.values())
    ranges = collect_query_result(audits.balanced_pull_ranges, spark, folder)
    assert [range_id for range_id, *_ in ranges] == list(range(1, len(ranges) + 1))
    assert sum(count for *_, count in ranges) == total
    for _, low, high, count in ranges:
        assert count == sum(
            row_count for key, row_count in counts_by_id.items() if low <= key <= high
        )
        assert abs(count - total / 4) <= total / 100 + 2 * max(counts_by_id.values())


def test_hot_keys_rejects_min_share_below_sketch_resolution(spark, empty_dir):
    with pytest.raises(ValueError, match="min_share"):
        audits.approx_hot_keys(spark, empty_dir, min_share=1e-6)
