"""Silver and gold tables, computed directly from a folder of source tables.

Queries that need only current rows also accept a warehouse and read its stored layers.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.keys import surrogate_key
from starloom.jobs.warehouse import is_warehouse, open_layers
from starloom.operators.hot_keys import find_hot_keys
from starloom.plans import gold, history, sales, silver
from starloom.plans.layers import Layers
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each customer, with name and city standardised."""
    return silver.clean_customers(_read_raw_rows(spark, data_dir, CUSTOMERS))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current product with a trimmed name and its category name."""
    return open_layers(spark, data_dir)["silver_products"]


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order versions with a non-null customer id, with status standardised."""
    return silver.clean_orders(_read_raw_rows(spark, data_dir, ORDERS))


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item versions with a positive quantity and price, adding ``line_total``."""
    return silver.clean_order_items(_read_raw_rows(spark, data_dir, ORDER_ITEMS))


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payment versions with a positive amount, with the method upper-cased."""
    return silver.clean_payments(_read_raw_rows(spark, data_dir, PAYMENTS))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the customer dimension."""
    return open_layers(spark, data_dir)["dim_customer"]


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the product dimension."""
    return open_layers(spark, data_dir)["dim_product"]


def dim_date_for_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension covering every year that has a silver order."""
    return gold.dim_date_for_orders(open_layers(spark, data_dir)["silver_orders"])


def payments_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and count of each order's current positive payments."""
    payments = open_layers(spark, data_dir)["silver_payments"]
    return gold.payments_by_order(payments).drop("last_paid_at")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-line fact table."""
    return open_layers(spark, data_dir)["fact_orders"]


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension, tracking name and city."""
    periods = history.build_customer_history(
        FolderSource(spark, data_dir).read(CUSTOMERS)
    )
    return periods.select(surrogate_key("customer_id").alias("customer_sk"), "*")


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 product dimension, tracking product changes and category renames."""
    source = FolderSource(spark, data_dir)
    return history.build_product_history(source.read(PRODUCTS), source.read(CATEGORIES))


def fact_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with the customer city and product category as of the order date."""
    source = FolderSource(spark, data_dir)
    layers = Layers.of_versions(source.read)
    return history.lines_as_of_order_date(
        layers["silver_orders"],
        layers["silver_order_items"],
        source.read(CUSTOMERS),
        source.read(PRODUCTS),
    )


def fact_payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with their pro rata share of the order's payments, to the cent."""
    layers = open_layers(spark, data_dir)
    return sales.allocate_payments(
        layers["silver_orders"],
        layers["silver_order_items"],
        layers["silver_payments"],
        find_hot_keys(_read_raw_rows(spark, data_dir, ORDER_ITEMS), "order_id"),
    )


def order_lifecycle_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its payment, shipment, return and refund metrics."""
    layers = open_layers(spark, data_dir)
    return sales.build_order_lifecycle(layers["order_receipts"], layers[SHIPMENTS])


def _read_raw_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all row versions from a source folder, or only the current rows from a warehouse."""
    if is_warehouse(spark, data_dir):
        return open_layers(spark, data_dir)[table]
    return FolderSource(spark, data_dir).read(table)
