"""Tests for the star schema, using synthetic data small enough to verify by hand."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans.gold import (
    Calendar,
    build_dim_date,
    build_fact_orders,
    aggregate_fact_by_order,
)
from starloom.plans.layers import GOLD, Layers
from starloom.plans.sales import allocate_payments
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

SOURCE_DATA = {
    CUSTOMERS: [(1, "ilse varga", None)],
    CATEGORIES: [(5, "Home")],
    PRODUCTS: [(10, "Lamp", 5)],
    ORDERS: [
        (100, 1, date(2026, 3, 9), "placed"),
        (101, 2, None, "lost"),
        (102, None, date(2026, 3, 9), "placed"),
        (103, 1, date(2026, 3, 9), "placed"),
    ],
    ORDER_ITEMS: [
        (1, 100, 10, 2, Decimal("5.00")),
        (2, 100, 10, 1, Decimal("10.00")),
        (3, 100, 11, 1, Decimal("10.00")),
        (4, 101, 10, 3, Decimal("0.10")),
        (5, 102, 10, 1, Decimal("1.00")),
        (6, 999, 10, 1, Decimal("1.00")),
    ],
    PAYMENTS: [
        (1, 100, Decimal("0.50"), "card"),
        (2, 100, Decimal("0.50"), "card"),
        (3, 100, Decimal("-0.50"), "card"),
        (4, 103, Decimal("9.00"), "cash"),
    ],
}


def key(natural_key):
    return hashlib.sha256(str(natural_key).encode()).hexdigest()


@pytest.fixture
def layers():
    return Layers.of_versions(
        lambda table: create_dataframe(
            table, [(*row, day(1)) for row in SOURCE_DATA[table]]
        )
    )


def test_dimensions(layers):
    assert collect_sorted_rows(layers["dim_customer"]) == [
        (key(1), 1, "Ilse Varga", None, True)
    ]
    assert collect_sorted_rows(layers["dim_product"]) == [
        (key(10), 10, "Lamp", 5, "Home")
    ]


def test_fact_orders_has_one_row_per_line_of_valid_order(layers):
    assert collect_sorted_rows(layers["fact_orders"]) == [
        (100, 1, key(1), key(10), 20260309, "PLACED", 2, 5, 10, 1),
        (100, 2, key(1), key(10), 20260309, "PLACED", 1, 10, 10, 1),
        (100, 3, key(1), None, 20260309, "PLACED", 1, 10, 10, 1),
        (
            101,
            4,
            None,
            key(10),
            None,
            "UNKNOWN",
            3,
            Decimal("0.10"),
            Decimal("0.30"),
            0,
        ),
    ]


def test_order_aggregation_counts_paid_total_once(layers):
    assert collect_sorted_rows(aggregate_fact_by_order(layers["fact_orders"])) == [
        (100, 20260309, 3, 1, 30, 1),
        (101, None, 1, 1, Decimal("0.30"), 0),
    ]


@pytest.mark.parametrize("hot_orders", [[], [100]])
def test_rounding_remainder_is_allocated_to_first_tied_line(layers, hot_orders):
    inputs = (
        layers[f"silver_{name}"] for name in ("orders", "order_items", "payments")
    )
    shares = collect_sorted_rows(
        allocate_payments(*inputs, hot_orders), "order_item_id", "paid_share"
    )
    assert shares == [
        (1, Decimal("0.34")),
        (2, Decimal("0.33")),
        (3, Decimal("0.33")),
        (4, 0),
    ]


def test_dim_date_includes_both_bounds_and_leap_days(spark):
    assert collect_sorted_rows(
        build_dim_date(spark, Calendar(date(2024, 2, 29), date(2024, 3, 4)))
    ) == [
        (20240229, date(2024, 2, 29), 2024, 2, 29, "Thursday", False),
        (20240301, date(2024, 3, 1), 2024, 3, 1, "Friday", False),
        (20240302, date(2024, 3, 2), 2024, 3, 2, "Saturday", True),
        (20240303, date(2024, 3, 3), 2024, 3, 3, "Sunday", True),
        (20240304, date(2024, 3, 4), 2024, 3, 4, "Monday", False),
    ]
    assert (
        build_dim_date(spark, Calendar(date(2026, 5, 1), date(2026, 5, 1))).count() == 1
    )
    assert build_dim_date(spark).count() == 365


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before"):
        Calendar(date(2026, 1, 2), date(2026, 1, 1))


def test_fact_orders_can_be_built_directly_from_dataframes(layers):
    inputs = (layers[name] for name in GOLD["fact_orders"].inputs)
    assert_same_rows(build_fact_orders(*inputs), layers["fact_orders"])


def test_skewed_order_is_split_across_partitions(spark, layers):
    template_df = layers[ORDER_ITEMS].where("order_item_id = 1").drop("order_item_id")
    items_df = spark.range(600_000).toDF("order_item_id").crossJoin(template_df)
    fact_df = layers.with_bronze({ORDER_ITEMS: items_df}).unfinished("fact_orders")
    partition_sizes = [
        size for _, size in fact_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 500_000
