"""Slowly changing dimensions (SCD Type 2) and point-in-time facts.

These read every version of the source rows, not just the current ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import trim_title
from starloom.operators.history import (
    join_as_of_day,
    overlay_periods,
    build_validity_periods,
)
from starloom.operators.hot_keys import find_hot_keys
from starloom.operators.latest import deduplicate_versions
from starloom.operators.lookup import lookup
from starloom.plans.silver import UNCATEGORIZED, category_label, standardise_customers
from starloom.sources.schemas import CHANGED_AT

CUSTOMER_TRACKED_COLUMNS = ("name", "city")


def customer_observations(versions: DataFrame) -> DataFrame:
    """Return each customer's cleaned name and city at every source change timestamp."""
    cleaned = standardise_customers(deduplicate_versions(versions, "customer_id"))
    return cleaned.select("customer_id", CHANGED_AT, *CUSTOMER_TRACKED_COLUMNS)


def build_customer_history(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods per customer, tracking the cleaned name and city."""
    return build_validity_periods(
        customer_observations(versions),
        "customer_id",
        CHANGED_AT,
        CUSTOMER_TRACKED_COLUMNS,
        find_hot_keys(versions, "customer_id"),
    )


def build_product_history(
    product_versions: DataFrame, category_versions: DataFrame
) -> DataFrame:
    """Build SCD Type 2 validity periods per product, tracking name, category and category name.

    A product's validity period is split at each rename of its category during that period.
    """
    product_periods = build_validity_periods(
        deduplicate_versions(product_versions, "product_id").withColumn(
            "product_name", F.trim("product_name")
        ),
        "product_id",
        CHANGED_AT,
        ["product_name", "category_id"],
        find_hot_keys(product_versions, "product_id"),
    )
    category_periods = _build_category_periods(category_versions)
    periods = overlay_periods(
        product_periods.drop("version_no"), category_periods, "category_id"
    )
    return periods.select(
        "product_id",
        "product_name",
        "category_id",
        category_label().alias("category_name"),
        "valid_from",
        "valid_to",
        "is_current",
    )


def lines_as_of_order_date(
    orders: DataFrame,
    items: DataFrame,
    customer_versions: DataFrame,
    product_versions: DataFrame,
) -> DataFrame:
    """Join order lines to the customer city and product category as of the end of the order day.

    ``customer_known`` and ``product_known`` flag whether the source row existed at that time.
    """
    city = F.struct(trim_title("city").alias("city"))
    category = F.struct("category_id")
    headers = orders.select("order_id", "customer_id", "order_date")
    headers = join_as_of_day(
        headers, customer_versions, "customer_id", "order_date", city, "customer"
    )
    lines = lookup(items, headers, "order_id", "inner")
    lines = join_as_of_day(
        lines, product_versions, "product_id", "order_date", category, "product"
    )
    return lines.select(
        "order_item_id",
        "order_date",
        "customer_id",
        "product_id",
        F.isnotnull("customer").alias("customer_known"),
        F.isnotnull("product").alias("product_known"),
        "customer.city",
        "product.category_id",
        "line_total",
    )


def _build_category_periods(versions: DataFrame) -> DataFrame:
    """Build category name periods, dropping an unnamed first one as equivalent to no category."""
    labelled = deduplicate_versions(versions, "category_id").withColumn(
        "category_name", category_label()
    )
    hot_keys = find_hot_keys(versions, "category_id")
    periods = build_validity_periods(
        labelled, "category_id", CHANGED_AT, ["category_name"], hot_keys
    )
    return periods.where(
        (F.col("version_no") > 1) | (F.col("category_name") != UNCATEGORIZED)
    )
