"""Test that incremental merges match full rebuilds. All names and locations are fictional."""

from decimal import Decimal
from functools import partial
from unittest.mock import patch

import pytest

from starloom.jobs.fact import fill_missing_keys, rebuild_day_partition
from starloom.jobs.merge import MERGEABLE_TABLES, merge_layers, merge_table
from starloom.jobs.refresh import refresh_gold, refresh_silver
from starloom.jobs.warehouse import Warehouse
from starloom.parallel import run_parallel
from starloom.plans.layers import SUMMARIES, get_source_tables
from starloom.settings import MIN_RANGE_BITS
from starloom.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    INVENTORY_LOG,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from starloom.storage.scratch import ScratchFolder
from starloom.storage.table import Table
from tests.support.frames import (
    assert_same_rows,
    day,
    create_dataframe,
    collect_sorted_rows,
    values,
)
from tests.support.plans import shuffled_whole
from tests.support.sessions import settings
from tests.support.shops import split_into_random_batches, generate_messy_source_data

TEN = Decimal(10)


def upsert(warehouse, source_data):
    def upsert_table(table):
        warehouse.bronze(table).upsert(create_dataframe(table, source_data[table]))

    run_parallel(warehouse.spark, upsert_table, source_data)


def assert_equal_to_rebuild(warehouse, *table_names):
    rebuilt_layers = warehouse.layers(stored=())
    run_parallel(
        warehouse.spark,
        lambda name: assert_same_rows(
            warehouse.table(name).read(), rebuilt_layers[name]
        ),
        table_names,
    )


@pytest.fixture
def by_day(spark, tmp_path):
    """Build a warehouse with six daily fact partitions of one row each; customer 6 is missing."""
    warehouse = Warehouse(spark, tmp_path / "by_day", partition_fact=True)
    ids = range(1, 7)
    source_data = {
        CATEGORIES: [],
        PRODUCTS: [(1, "Lamp", None, day(0))],
        CUSTOMERS: [(n, "ana", "ebbing", day(0)) for n in ids[:-1]],
        ORDERS: [(n, n, day(n - 1).date(), "placed", day(0)) for n in ids],
        ORDER_ITEMS: [(n, n, 1, 1, TEN, day(0)) for n in ids],
        PAYMENTS: [(1, 1, TEN, "card", day(0))],
    }
    upsert(warehouse, source_data)
    merge_table(warehouse, "fact_orders")
    return warehouse


def get_rewritten_days(fact):
    replaced_folders = set(fact.version(1).folders) - set(fact.current().folders)
    return sorted(int(folder[-2:]) for folder in replaced_folders)


def test_merge_applies_upserts_and_deletes_after_refresh(warehouse, any_size):
    source_data = generate_messy_source_data(seed=4)
    source_tables = {
        table for name in MERGEABLE_TABLES for table in get_source_tables(name)
    }
    batches_by_table = {
        table: split_into_random_batches(source_data[table], 4)
        for table in source_tables
    }
    upsert(
        warehouse,
        {table: sum(batches[1:], []) for table, batches in batches_by_table.items()},
    )
    refresh_silver(warehouse)
    refresh_gold(warehouse)
    for name in SUMMARIES:
        merge_table(warehouse, name)

    def delete_rows(table):
        remaining_rows = [row for row in source_data[table] if row[0] and row[0] % 7]
        warehouse.bronze(table).sync_deletes(create_dataframe(table, remaining_rows))

    upsert(
        warehouse, {table: batches[0] for table, batches in batches_by_table.items()}
    )
    run_parallel(warehouse.spark, delete_rows, source_tables)
    merge_layers(warehouse)
    for name in SUMMARIES:
        merge_table(warehouse, name)
    assert_equal_to_rebuild(warehouse, *MERGEABLE_TABLES)


def test_fact_merge_rewrites_only_affected_partitions(by_day):
    changes = {
        PAYMENTS: [(1, 2, TEN, "card", day(9))],
        ORDERS: [(3, 3, day(20).date(), "placed", day(9))],
        ORDER_ITEMS: [(4, 4, 1, 0, TEN, day(9))],
        CUSTOMERS: [(5, "ana", "lowmoor", day(9))],
        PRODUCTS: [(1, "Desk lamp", None, day(9))],
    }
    upsert(by_day, changes)
    fact = by_day.table("fact_orders")
    version = merge_table(by_day, "fact_orders")
    assert get_rewritten_days(fact) == [1, 2, 3, 4]
    assert collect_sorted_rows(
        fact.read(), "order_id", "order_date_sk", "total_paid"
    ) == [
        (1, 20260101, 0),
        (2, 20260102, 10),
        (3, 20260121, 0),
        (5, 20260105, 0),
        (6, 20260106, 0),
    ]
    assert merge_table(by_day, "fact_orders") == version
    upsert(by_day, changes)
    assert merge_table(by_day, "fact_orders").folders == version.folders


def test_concurrent_fact_merges_do_not_lose_updates(by_day):
    changes = {
        PAYMENTS: [(2, 1, TEN, "cash", day(9))],
        ORDER_ITEMS: [(1, 1, 1, 5, TEN, day(9))],
        ORDERS: [(1, 1, day(0).date(), "shipped", day(9))],
    }

    def load_and_merge(table):
        upsert(by_day, {table: changes[table]})
        merge_table(by_day, "fact_orders")

    run_parallel(by_day.spark, load_and_merge, changes)
    assert_equal_to_rebuild(by_day, "fact_orders")


def test_repairs_rewrite_only_affected_partitions(by_day):
    upsert(by_day, {CUSTOMERS: [(6, "late", "ebbing", day(9))]})
    fact = by_day.table("fact_orders")
    layers = by_day.layers(stored=())
    fill_missing_keys(fact, layers)
    rebuild_day_partition(fact, layers, day(0).date())
    assert get_rewritten_days(fact) == [1, 6]
    assert_equal_to_rebuild(by_day, "fact_orders")


def test_category_rename_propagates_to_unchanged_products(warehouse):
    products = [(1, "Lamp", 7, day(0)), (2, "Rake", 8, day(0))]
    upsert(warehouse, {PRODUCTS: products, CATEGORIES: [(7, "Home", day(0))]})
    merge_table(warehouse, "dim_product")
    upsert(warehouse, {CATEGORIES: [(7, "Living", day(1)), (8, "Garden", day(1))]})
    merge_table(warehouse, "dim_product")
    assert values(warehouse.table("dim_product").read(), "category_name") == [
        "Garden",
        "Living",
    ]


def test_dimension_is_not_rewritten_when_cleaned_values_are_unchanged(
    warehouse, as_if_large
):
    dimension = warehouse.table("dim_customer")
    for row in [(1, "ana", "ebbing", day(0)), (1, " ANA", "Ebbing ", day(1))]:
        upsert(warehouse, {CUSTOMERS: [row]})
        merge_table(warehouse, "dim_customer")
    assert dimension.current().folders == dimension.version(1).folders


def test_repair_does_not_overwrite_concurrent_merge(by_day):
    upsert(by_day, {CUSTOMERS: [(6, "late", "ebbing", day(9))]})
    fact = by_day.table("fact_orders")
    layers = by_day.layers(stored=())

    def merge_then_replace(*args, **kwargs):
        upsert(by_day, {ORDER_ITEMS: [(6, 6, 1, 3, TEN, day(9))]})
        if fact.current().number == 1:
            merge_table(by_day, "fact_orders")
        return Table.replace(fact, *args, **kwargs)

    with patch.object(fact, "replace", merge_then_replace):
        fill_missing_keys(fact, layers)
    assert_equal_to_rebuild(by_day, "fact_orders")


def test_small_merge_avoids_full_table_shuffle_and_skips_unaffected_partitions(
    spark, warehouse
):
    def make_source_data(ids, label, updated_at):
        return {
            CATEGORIES: [(n, label, updated_at) for n in ids],
            PRODUCTS: [(n, label, n, updated_at) for n in ids],
            CUSTOMERS: [(n, label, "ebbing", updated_at) for n in ids],
            ORDERS: [(n, n, updated_at.date(), "placed", updated_at) for n in ids],
            ORDER_ITEMS: [(n, n, n, 1, TEN, updated_at) for n in ids],
            PAYMENTS: [(n, n, TEN, label, updated_at) for n in ids],
            INVENTORY_LOG: [(n, n, 5, updated_at) for n in ids],
        }

    def record_shuffles(write):
        def wrapper(target, df, *args):
            shuffled_scans.extend(
                scan for scan in shuffled_whole(df) if warehouse.root in scan
            )
            return write(target, df, *args)

        return wrapper

    shuffled_scans = []
    merge = partial(merge_table, warehouse)
    with settings(
        spark, {MIN_RANGE_BITS: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        upsert(warehouse, make_source_data(range(47), "old", day(0)))
        initial_versions = run_parallel(spark, merge, MERGEABLE_TABLES)
        upsert(warehouse, make_source_data([46, 47], "new", day(1)))
        with (
            patch.object(Table, "_write", record_shuffles(Table._write)),
            patch.object(ScratchFolder, "hold", record_shuffles(ScratchFolder.hold)),
        ):
            merged_versions = run_parallel(spark, merge, MERGEABLE_TABLES)
        assert shuffled_whole(warehouse.layers(stored=())["fact_orders"])
    assert shuffled_scans == []
    for name in MERGEABLE_TABLES:
        assert (
            len(
                set(initial_versions[name].folders) & set(merged_versions[name].folders)
            )
            == 2
        ), name
    assert_equal_to_rebuild(warehouse, *MERGEABLE_TABLES)
