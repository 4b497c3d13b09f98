"""Silver layer: clean each entity and filter out invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import blank_to_null, trim_title, trim_upper, whitelist
from starloom.operators.latest import latest_by_key
from starloom.operators.lookup import lookup
from starloom.operators.validity import is_valid, require_positive, require_present
from starloom.sources.schemas import CHANGED_AT, ORDER_ITEMS, ORDERS, PAYMENTS

# Valid order statuses, and the fallback labels for an unknown status or category.
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
UNKNOWN_STATUS = "UNKNOWN"
UNCATEGORIZED = "Uncategorized"

VALIDITY_RULES = {
    ORDERS: require_present("customer_id", reason="null_customer"),
    ORDER_ITEMS: require_positive("qty") + require_positive("price"),
    PAYMENTS: require_positive("amount"),
}


def standardise_status() -> Column:
    """Trim and upper-case ``status``, mapping unrecognised values to ``UNKNOWN_STATUS``."""
    return whitelist(trim_upper("status"), ORDER_STATUSES, UNKNOWN_STATUS)


def category_label() -> Column:
    """Return the trimmed ``category_name``, or ``UNCATEGORIZED`` if it is null."""
    return F.ifnull(F.trim("category_name"), F.lit(UNCATEGORIZED))


def line_total() -> Column:
    """Return ``qty * price``, rounded to two decimal places."""
    return F.round(F.col("qty") * F.col("price"), 2)


def standardise_customers(
    customers: DataFrame, blank_as_null: bool = False
) -> DataFrame:
    """Title-case names and cities, and flag a missing city rather than dropping the customer.

    A blank city counts as missing only with ``blank_as_null``.
    """
    city = blank_to_null(F.col("city")) if blank_as_null else F.col("city")
    return customers.withColumns(
        {
            "name": trim_title("name"),
            "city": trim_title(city),
            "is_city_missing": city.isNull(),
        }
    )


def clean_customers(versions: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """Deduplicate customers to the latest version per id, then standardise them."""
    latest = latest_by_key(versions, ["customer_id"], [CHANGED_AT])
    return standardise_customers(latest, blank_as_null)


def clean_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Trim product names and join category names, keeping products with no matching category."""
    joined = lookup(
        products, categories.select("category_id", "category_name"), "category_id"
    )
    cleaned = joined.withColumns(
        {"product_name": F.trim("product_name"), "category_name": category_label()}
    )
    return cleaned.select(
        "category_id", *(col for col in cleaned.columns if col != "category_id")
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null ``customer_id``, and standardise their status."""
    return orders.where(is_valid(VALIDITY_RULES[ORDERS])).withColumn(
        "status", standardise_status()
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and price, and add their ``line_total``."""
    valid = items.where(is_valid(VALIDITY_RULES[ORDER_ITEMS]))
    return valid.withColumn("line_total", line_total())


def clean_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a positive amount, and upper-case their method."""
    valid = payments.where(is_valid(VALIDITY_RULES[PAYMENTS]))
    return valid.withColumn("payment_method", trim_upper("payment_method"))
