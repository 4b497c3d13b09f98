from unittest.mock import patch

import pytest

from starloom.functions.instants import MICROSECOND
from starloom.sources.base import Increment, SchemaMismatchError
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import CATEGORIES
from starloom.storage.scratch import pin
from tests.support.frames import day, create_dataframe, collect_sorted_rows, values
from tests.support.plans import find_plan_nodes
from tests.support.shops import deliver


def between(after=None, before=None):
    return Increment(CATEGORIES, "category_id", "updated_at", after, before)


def test_pull_excludes_both_bounds_and_null_timestamps(source, landing):
    timestamps = [None, day(1) - MICROSECOND, day(1), day(1) + MICROSECOND, day(2)]
    deliver(landing, CATEGORIES, [(None, "Home", ts) for ts in timestamps])
    assert values(source.pull(between(day(1), day(2))), "updated_at") == [timestamps[3]]
    assert values(source.pull(between()), "updated_at") == timestamps[1:]
    assert source.first_change(between(day(1))) == timestamps[3]
    assert source.first_change(between(day(2))) is None


def test_pull_uses_single_scan_with_watermark_pushdown(source, landing):
    deliver(landing, CATEGORIES, [(1, "Home", day(1))])
    with patch("starloom.sources.folder.pin", wraps=pin) as mock_pin:
        source.pull(between(day(0)))
    ((scan, _),) = find_plan_nodes(*mock_pin.call_args.args, "Scan parquet")
    assert "GreaterThan(updated_at" in scan.metadata().apply("PushedFilters")


def test_pull_preserves_values_equal_to_missing_column_sentinels(source, landing):
    rows = [(None, None, day(1)), (-9223372036854775803, "\x01gap", day(1))]
    deliver(landing, CATEGORIES, rows)
    pulled_df = source.pull(between())
    assert (collect_sorted_rows(pulled_df), pulled_df.schema) == (
        rows,
        source.declared_schema(CATEGORIES),
    )


def test_pull_is_isolated_from_later_writes(source, landing):
    deliver(landing, CATEGORIES, [(1, "Home", day(1))])
    pulled_df = source.pull(between())
    deliver(landing, CATEGORIES, [(2, "Garden", day(2))])
    assert collect_sorted_rows(pulled_df) == [(1, "Home", day(1))]


@pytest.mark.parametrize(
    "columns",
    [
        "category_id string, category_name string, updated_at timestamp",
        "category_id bigint, updated_at timestamp",
    ],
)
def test_verify_rejects_schema_mismatch(source, columns):
    create_dataframe(columns, []).write.parquet(source.path(CATEGORIES))
    with pytest.raises(SchemaMismatchError, match=CATEGORIES):
        source.verify(CATEGORIES)


def test_read_uses_source_table_name_mapping(spark, landing):
    create_dataframe(CATEGORIES, [(1, "Home", day(1))]).write.parquet(
        f"{landing}/aisles.parquet"
    )
    source = FolderSource(spark, landing, names={CATEGORIES: "aisles"})
    assert collect_sorted_rows(source.read(CATEGORIES)) == [(1, "Home", day(1))]


def test_read_rejects_undeclared_table(source):
    with pytest.raises(SchemaMismatchError, match="src_coupons"):
        source.read("src_coupons")


def test_snapshot_is_isolated_from_later_writes(source, landing):
    rows = [(None, None, day(1)), (-9223372036854775803, "\x01gap", day(1))]
    deliver(landing, CATEGORIES, [*rows, (1, "Home", day(0)), (1, "House", None)])
    snapshot_df = source.snapshot(between(day(0)))
    deliver(landing, CATEGORIES, [(2, "Garden", day(2))])
    assert (collect_sorted_rows(snapshot_df), snapshot_df.schema) == (
        rows,
        source.declared_schema(CATEGORIES),
    )


@pytest.mark.parametrize("column", ["category_id", "category_name", "updated_at"])
def test_snapshot_rejects_file_with_missing_column(source, landing, column):
    deliver(landing, CATEGORIES, [(1, "Home", day(1))])
    incomplete_df = create_dataframe(CATEGORIES, [(2, "Garden", day(2))]).drop(column)
    incomplete_df.write.parquet(source.path(CATEGORIES), mode="append")
    with pytest.raises(SchemaMismatchError, match=column):
        source.snapshot(between())
