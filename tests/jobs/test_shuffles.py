"""Test shuffle behavior when there are too many changed keys to broadcast. All data is synthetic."""

from decimal import Decimal

import pytest

from starloom.jobs.layer_queries import late_dimension_repair
from starloom.jobs.merge import merge_table
from starloom.jobs.refresh import (
    SALES_WIDE,
    refresh_gold,
    refresh_sales_wide,
    refresh_silver,
)
from starloom.jobs.warehouse import Warehouse
from starloom.parallel import run_parallel
from starloom.settings import BROADCAST_KEYS, MIN_RANGE_BITS
from starloom.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from tests.support.frames import (
    assert_same_rows,
    day,
    create_dataframe,
    collect_sorted_rows,
)
from tests.support.plans import noting_writes, shuffled_whole
from tests.support.sessions import settings
from tests.support.shops import get_latest_records, write_source_data


def items(ids, qty):
    return [(n, n % 50, n % 7, qty, Decimal(10), day(qty)) for n in ids]


# Order 49, product 6 and customers 40 and above are referenced but missing from their tables.
SOURCE_ROWS = {
    CATEGORIES: [],
    PRODUCTS: [(n, f"Lamp {n}", None, day(0)) for n in range(6)],
    CUSTOMERS: [(n, f"ana {n}", "ebbing", day(0)) for n in range(40)],
    ORDERS: [(n, n, day(n % 3).date(), "placed", day(0)) for n in range(49)],
    ORDER_ITEMS: items(range(100), qty=1),
    PAYMENTS: [(n, n // 2, Decimal(5), "card", day(0)) for n in range(20)],
}


@pytest.fixture(autouse=True)
def few_broadcasts(spark):
    limits = {BROADCAST_KEYS: "10", MIN_RANGE_BITS: "4"}
    with settings(spark, limits | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def upsert(warehouse, source_data):
    def upsert_table(table):
        warehouse.bronze(table).upsert(create_dataframe(table, source_data[table]))

    run_parallel(warehouse.spark, upsert_table, source_data)


def get_fact_merge_shuffle_columns(warehouse):
    upsert(warehouse, SOURCE_ROWS)
    merge_table(warehouse, "fact_orders")
    upsert(warehouse, {ORDER_ITEMS: items(range(0, 300, 2), qty=2)})
    with noting_writes() as shuffles:
        merge_table(warehouse, "fact_orders")
    rebuilt_df = warehouse.layers(stored=())["fact_orders"]
    assert_same_rows(warehouse.table("fact_orders").read(), rebuilt_df)
    return set().union(*shuffles)


def test_large_merge_does_not_shuffle_existing_fact_rows_when_key_ranges_widen(
    warehouse,
):
    assert not get_fact_merge_shuffle_columns(warehouse) & {"customer_sk", "product_sk"}
    fact = warehouse.table("fact_orders")
    assert fact.current().layout.range_bits > fact.version(1).layout.range_bits


def test_large_date_partitioned_merge_does_not_shuffle_derived_columns(spark, tmp_path):
    shuffled_columns = get_fact_merge_shuffle_columns(
        Warehouse(spark, tmp_path, partition_fact=True)
    )
    assert "price" in shuffled_columns
    assert not shuffled_columns & {"customer_sk", "product_sk", "line_total"}


def test_wide_table_join_does_not_shuffle_surrogate_keys(warehouse):
    upsert(warehouse, SOURCE_ROWS)
    refresh_silver(warehouse)
    refresh_gold(warehouse)
    with noting_writes() as shuffles:
        refresh_sales_wide(warehouse)
    assert shuffles
    assert not set().union(*shuffles) & {"customer_sk", "product_sk"}
    wide_df = warehouse.table(SALES_WIDE).read()
    assert collect_sorted_rows(wide_df, "order_item_id", "name", "product_name") == [
        (
            n,
            f"Ana {n % 50}" if n % 50 < 40 else None,
            f"Lamp {n % 7}" if n % 7 < 6 else None,
        )
        for n in range(100)
        if n % 50 != 49
    ]


@pytest.mark.parametrize("step", [1, 10**15])
def test_refresh_shuffles_order_items_once_regardless_of_id_distribution(
    warehouse, step
):
    rekeyed_items = [((n - 50) * step, *rest) for n, *rest in SOURCE_ROWS[ORDER_ITEMS]]
    upsert(warehouse, SOURCE_ROWS | {ORDER_ITEMS: rekeyed_items})
    refresh_silver(warehouse)
    with noting_writes() as shuffles:
        refresh_gold(warehouse)
    assert sum("price" in columns for columns in shuffles) == 1
    rebuilt_df = warehouse.layers(stored=())["fact_orders"]
    assert_same_rows(warehouse.table("fact_orders").read(), rebuilt_df)


def test_late_dimension_repair_lists_rows_without_shuffling_fact_table(spark, tmp_path):
    late_data = {PRODUCTS: [*SOURCE_ROWS[PRODUCTS], (6, "Lamp 6", None, day(9))]}
    repaired_df = late_dimension_repair(
        spark, write_source_data(tmp_path, SOURCE_ROWS | late_data), cutoff=day(5)
    )
    assert not any("fact_orders" in scan for scan in shuffled_whole(repaired_df))
    assert collect_sorted_rows(
        repaired_df, "order_item_id", "keys_filled", "is_complete"
    ) == [
        (n, int(n % 7 == 6), n % 50 < 40)
        for n in range(100)
        if n % 50 != 49 and (n % 7 == 6 or n % 50 >= 40)
    ]


def test_large_merge_with_sparse_keys_does_not_shuffle_existing_silver_rows(warehouse):
    table_name = "silver_order_items"
    upsert(warehouse, {ORDER_ITEMS: SOURCE_ROWS[ORDER_ITEMS]})
    merge_table(warehouse, table_name)
    zero_qty_row = (7, 7, 0, 0, Decimal(10), day(2))
    upsert(
        warehouse, {ORDER_ITEMS: [zero_qty_row, *items(range(0, 10_000, 50), qty=2)]}
    )
    with noting_writes(shuffled_whole) as scans:
        merge_table(warehouse, table_name)
    assert not any(table_name in scan for scan in scans)
    assert_same_rows(
        warehouse.table(table_name).read(), warehouse.layers(stored=())[table_name]
    )


def test_large_upsert_uses_one_shuffle_for_incoming_and_existing_rows(warehouse):
    bronze = warehouse.bronze(ORDER_ITEMS)
    incoming_rows = items(range(0, 10_000, 50), qty=2)
    bronze.upsert(create_dataframe(ORDER_ITEMS, SOURCE_ROWS[ORDER_ITEMS]))
    with noting_writes() as shuffles:
        result = bronze.upsert(create_dataframe(ORDER_ITEMS, incoming_rows))
    assert len(shuffles) == 1
    assert (result.keys_inserted, result.keys_updated) == (198, 2)
    assert collect_sorted_rows(bronze.read()) == get_latest_records(
        SOURCE_ROWS[ORDER_ITEMS] + incoming_rows
    )
