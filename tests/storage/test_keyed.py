import pytest
from pyspark.sql import functions as F

from starloom.settings import MIN_RANGE_BITS
from starloom.sources.schemas import CATEGORIES, ORDER_ITEMS
from starloom.storage.keyed import KeyedTable
from starloom.storage.layout import Layout
from tests.support.frames import day, create_dataframe, collect_sorted_rows, values
from tests.support.plans import noting_writes, find_plan_nodes
from tests.support.sessions import settings
from tests.support.shops import (
    split_into_random_batches,
    generate_messy_source_data,
    get_latest_records,
)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "categories", "category_id")


def upsert(keyed, *rows):
    return keyed.upsert(create_dataframe(CATEGORIES, rows))


def test_upsert_is_idempotent_and_order_independent(spark, tmp_path, any_size):
    versions = generate_messy_source_data()[ORDER_ITEMS]
    first, second, third = split_into_random_batches(versions, 3)
    keyed = KeyedTable(spark, tmp_path / "items", "order_item_id")
    for batch in (second, third, first, second):
        result = keyed.upsert(create_dataframe(ORDER_ITEMS, batch))
    assert collect_sorted_rows(keyed.read()) == get_latest_records(versions)
    assert (result.keys_inserted, result.keys_updated) == (
        0,
        len(get_latest_records(second)),
    )
    assert result.target_rows == len(get_latest_records(versions))


def test_upsert_reports_batch_metrics(keyed, any_size):
    upsert(keyed, (1, "a", day(1)), (2, "b", day(1)))
    result = upsert(
        keyed, (2, None, day(2)), *[(3, "c", day(3))] * 2, (None, "", day(4))
    )
    assert collect_sorted_rows(keyed.read()) == [
        (1, "a", day(1)),
        (2, None, day(2)),
        (3, "c", day(3)),
    ]
    assert (result.keys_inserted, result.keys_updated, result.target_rows) == (1, 1, 3)
    batch_stats = result.delivery
    assert (batch_stats.rows, batch_stats.unplaceable_rows) == (4, 1)
    assert (batch_stats.earliest, batch_stats.latest) == (day(2), day(4))


def test_empty_upsert_creates_table_and_is_otherwise_noop(keyed):
    upsert(keyed)
    upsert(keyed)
    assert keyed.table.current().number == 1
    assert keyed.read().dtypes == create_dataframe(CATEGORIES, []).dtypes


@pytest.mark.parametrize("delivery_rows", [800, 200])
def test_small_upsert_rewrites_one_key_range_regardless_of_load_history(
    spark, tmp_path, any_size, delivery_rows
):
    with settings(spark, {MIN_RANGE_BITS: "7"}):
        keyed = KeyedTable(spark, tmp_path, "category_id")
    old_rows = [(key, "old", day(1)) for key in range(800)]
    new_rows = [(key, "new", day(2)) for key in range(790, 801)]
    for batch in split_into_random_batches(old_rows, 800 // delivery_rows):
        upsert(keyed, *batch)
    files_before = set(keyed.read().inputFiles())
    assert upsert(keyed, *new_rows).target_rows == 801
    assert len(files_before) > 4
    assert len(files_before - set(keyed.read().inputFiles())) == 1
    assert collect_sorted_rows(keyed.read()) == get_latest_records(old_rows + new_rows)


def test_key_ranges_widen_as_table_grows(spark, tmp_path, as_if_large):
    keyed = KeyedTable(spark, tmp_path, "category_id")
    rows = [(n, "a", day(1)) for n in range(200)]
    upsert(keyed, *rows[:10])
    assert upsert(keyed, *rows[5:]).keys_inserted == 190
    assert (
        keyed.table.current().layout.range_bits
        > keyed.table.version(1).layout.range_bits
    )
    assert len(keyed.table.current().folders) <= 8
    assert collect_sorted_rows(keyed.read()) == rows


def test_upsert_supports_string_key_in_non_leading_column(spark, tmp_path):
    keyed_by_name = KeyedTable(spark, tmp_path, "category_name")
    upsert(keyed_by_name, (1, "Home", day(1)), (2, "Garden", day(1)))
    upsert(keyed_by_name, (3, "Home", day(1)), (4, None, day(2)))
    assert collect_sorted_rows(keyed_by_name.read()) == [
        (2, "Garden", day(1)),
        (3, "Home", day(1)),
    ]


def test_changes_exclude_replayed_and_stale_rows(keyed, any_size):
    upsert(keyed, (1, "same", day(5)), (2, "newer", day(5)), (3, "old", day(5)))
    start_version = keyed.table.current()
    upsert(keyed, (1, "same", day(5)), (2, "stale", day(1)), (3, "passing", day(6)))
    upsert(keyed, (3, "new", day(7)), (4, "added", day(7)))
    changes = keyed.changes(start_version, keyed.table.current())
    assert values(changes.keys, "category_id") == [3, 4]
    assert collect_sorted_rows(changes.before) == [(3, "old", day(5))]
    assert collect_sorted_rows(changes.after) == [
        (3, "new", day(7)),
        (4, "added", day(7)),
    ]


def test_missing_keys_are_soft_deleted_until_they_reappear(keyed, any_size):
    def sync_deletes(*source_keys):
        return keyed.sync_deletes(
            create_dataframe("category_id bigint", [(key,) for key in source_keys])
        )

    upsert(keyed, *((key, "name", day(1)) for key in (1, 2, 3)))
    assert sync_deletes(1, 1, None) == 2
    assert sync_deletes(1, None) == 0
    delete_flags = collect_sorted_rows(
        keyed.read_with_deleted(), "category_id", "is_deleted"
    )
    assert delete_flags == [(1, False), (2, True), (3, True)]

    upsert(keyed, (2, "name", day(1)), (3, "written again", day(2)))
    assert values(keyed.read(), "category_id") == [1, 3]
    assert sync_deletes(1, 2, 3) == 1
    assert values(keyed.read(), "category_id") == [1, 2, 3]


def test_initial_load_and_forced_upsert_each_shuffle_once(keyed, any_size):
    with noting_writes() as shuffles:
        upsert(keyed, *((key, "zebra", day(1)) for key in range(100)))
        keyed.upsert(
            create_dataframe(CATEGORIES, [(key, "ant", day(1)) for key in range(5)]),
            overrule=True,
        )
    assert len(shuffles) == 2
    assert values(keyed.read(), "category_name") == ["ant"] * 5 + ["zebra"] * 95


def test_hot_key_versions_are_partially_aggregated_before_shuffle(spark, keyed):
    versions_df = spark.range(400_000).select(
        F.least("id", F.lit(2)).alias("category_id"),
        F.timestamp_seconds("id").alias("updated_at"),
    )
    with noting_writes() as shuffles:
        keyed.upsert(versions_df)
    assert shuffles[-1][:2] == ["category_id", "max"]
    result_df = keyed.read().select("category_id", F.unix_seconds("updated_at"))
    assert collect_sorted_rows(result_df) == [(0, 0), (1, 1), (2, 399_999)]


def test_upsert_skips_per_key_aggregation_for_balanced_ranges(keyed, any_size):
    existing_rows = [(key, "m", day(2)) for key in range(-20, 20, 2)]
    versions = [
        ("a", day(1)),
        (None, day(2)),
        ("m", day(2)),
        ("z", day(2)),
        ("a", day(3)),
    ]
    incoming_rows = [
        (key, *version) for key in range(-20, 20) for version in versions[: key % 7]
    ]
    upsert(keyed, *existing_rows)
    with noting_writes(
        lambda df: list(find_plan_nodes(df, "SortAggregate"))
    ) as aggregates:
        result = upsert(keyed, *incoming_rows)
    assert not aggregates
    assert collect_sorted_rows(keyed.read()) == get_latest_records(
        existing_rows + incoming_rows
    )
    existing_keys, incoming_keys = (
        {key for key, *_ in rows} for rows in (existing_rows, incoming_rows)
    )
    assert (result.keys_inserted, result.keys_updated) == (
        len(incoming_keys - existing_keys),
        len(incoming_keys & existing_keys),
    )


def test_skew_check_reuses_range_summaries_without_rescanning(spark):
    df = spark.range(1_000_000)
    layout, summaries = Layout.by_key(spark, "id").fitted(df)
    assert max(summary.range for summary in summaries) == 999_999 >> layout.range_bits
    failing_df = df.where(F.isnull(F.assert_true(F.col("id") < 0)))
    assert layout.is_even(failing_df, 1_000_000, summaries)


def test_gather_scales_partition_count_with_row_count(spark):
    layout = Layout.by_key(spark, "id")
    df = spark.range(10)

    def get_partition_count(row_count):
        ((exchange, _),) = find_plan_nodes(layout.gather(df, row_count), "Exchange")
        return exchange.numPartitions()

    assert get_partition_count(600_000_000) == 6 * get_partition_count(100_000_000)
