"""Tests for the silver layer cleaning rules. All names and places are fictional."""

from decimal import Decimal

from starloom.plans import silver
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
    values,
)


def test_clean_customers_keeps_and_standardises_latest_record():
    rows = [
        (1, "  ilse VARGA ", " port vey ", day(5)),
        (1, "Ilse Moor", "Ebbing", day(1)),
    ]
    cleaned_df = silver.clean_customers(create_dataframe(CUSTOMERS, rows))
    assert collect_sorted_rows(cleaned_df) == [
        (1, "Ilse Varga", "Port Vey", day(5), False)
    ]


def test_clean_customers_flags_null_city_and_optionally_blank_city():
    customers_df = create_dataframe(
        CUSTOMERS, [(1, "a", None, day(1)), (2, "b", "  ", day(1))]
    )
    columns = ("customer_id", "city", "is_city_missing")
    assert collect_sorted_rows(silver.clean_customers(customers_df), *columns) == [
        (1, None, True),
        (2, "", False),
    ]
    blank_as_null_df = silver.clean_customers(customers_df, blank_as_null=True)
    assert collect_sorted_rows(blank_as_null_df, *columns) == [
        (1, None, True),
        (2, None, True),
    ]


def test_clean_products_keeps_products_with_missing_category():
    categories_df = create_dataframe(
        CATEGORIES, [(1, " Home ", day(0)), (2, None, day(0)), (3, " ", day(0))]
    )
    products = [
        (n, " Lamp ", category_id, day(1))
        for n, category_id in enumerate([None, 1, 2, 3, 4])
    ]
    assert collect_sorted_rows(
        silver.clean_products(create_dataframe(PRODUCTS, products), categories_df)
    ) == [
        (None, 0, "Lamp", day(1), "Uncategorized"),
        (1, 1, "Lamp", day(1), "Home"),
        (2, 2, "Lamp", day(1), "Uncategorized"),
        (3, 3, "Lamp", day(1), ""),
        (4, 4, "Lamp", day(1), "Uncategorized"),
    ]


def test_clean_orders_requires_customer_id_and_normalises_status():
    statuses = [" shipped ", "Returned", "lost", "PLACED\t", "", None]
    rows = [(1, 7, None, status, None) for status in statuses] + [
        (2, None, None, "PLACED", None)
    ]
    cleaned_df = silver.clean_orders(create_dataframe(ORDERS, rows))
    assert values(cleaned_df, "status") == ["RETURNED", "SHIPPED", *["UNKNOWN"] * 4]
    assert_same_rows(silver.clean_orders(cleaned_df), cleaned_df)


def test_clean_order_items_requires_positive_qty_and_price_and_computes_exact_total():
    max_qty = 2**31 - 1
    max_price = Decimal("99999999.99")
    unit_price = Decimal(1)
    amounts = [
        (max_qty, max_price),
        (3, Decimal("0.07")),
        (0, unit_price),
        (-1, -unit_price),
        (None, unit_price),
        (1, None),
    ]
    cleaned_df = silver.clean_order_items(
        create_dataframe(ORDER_ITEMS, [(1, 1, 1, *a, None) for a in amounts])
    )
    assert values(cleaned_df, "line_total") == [Decimal("0.21"), max_qty * max_price]
    assert cleaned_df.dtypes[-1] == ("line_total", "decimal(22,2)")


def test_clean_payments_requires_positive_amount():
    payments = [
        (Decimal(5), " card "),
        (Decimal(1), None),
        (Decimal(0), "cash"),
        (None, "cash"),
    ]
    cleaned_df = silver.clean_payments(
        create_dataframe(PAYMENTS, [(1, 1, *payment, None) for payment in payments])
    )
    assert collect_sorted_rows(cleaned_df, "amount", "payment_method") == [
        (1, None),
        (5, "CARD"),
    ]
