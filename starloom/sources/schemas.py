"""Schemas of the shop's source tables.

Each row is one version of the record identified by its first column, written at ``updated_at``.
The sources enforce no constraints: any column can be null and any row can be duplicated.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMERS = "src_customers"
PRODUCTS = "src_products"
CATEGORIES = "src_categories"
ORDERS = "src_orders"
ORDER_ITEMS = "src_order_items"
PAYMENTS = "src_payments"
SHIPMENTS = "src_shipments"
RETURNS = "src_returns"
REFUNDS = "src_refunds"
INVENTORY_LOG = "src_inventory_log"

CHANGED_AT = "updated_at"

_ID = LongType()
_TEXT = StringType()
_UNITS = IntegerType()
_MONEY = DecimalType(10, 2)


def _versioned_schema(**columns: DataType) -> StructType:
    columns[CHANGED_AT] = TimestampType()
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    CUSTOMERS: _versioned_schema(customer_id=_ID, name=_TEXT, city=_TEXT),
    PRODUCTS: _versioned_schema(product_id=_ID, product_name=_TEXT, category_id=_ID),
    CATEGORIES: _versioned_schema(category_id=_ID, category_name=_TEXT),
    ORDERS: _versioned_schema(
        order_id=_ID, customer_id=_ID, order_date=DateType(), status=_TEXT
    ),
    ORDER_ITEMS: _versioned_schema(
        order_item_id=_ID, order_id=_ID, product_id=_ID, qty=_UNITS, price=_MONEY
    ),
    PAYMENTS: _versioned_schema(
        payment_id=_ID, order_id=_ID, amount=_MONEY, payment_method=_TEXT
    ),
    SHIPMENTS: _versioned_schema(
        shipment_id=_ID, order_id=_ID, carrier=_TEXT, shipped_at=TimestampType()
    ),
    RETURNS: _versioned_schema(return_id=_ID, order_id=_ID, reason=_TEXT),
    REFUNDS: _versioned_schema(refund_id=_ID, return_id=_ID, amount=_MONEY),
    INVENTORY_LOG: _versioned_schema(log_id=_ID, product_id=_ID, change_qty=_UNITS),
}

# Load order: master data, then sales, then post-sale events.
TIERS = {
    1: (CUSTOMERS, PRODUCTS, CATEGORIES),
    2: (ORDERS, ORDER_ITEMS, PAYMENTS),
    3: (SHIPMENTS, RETURNS, REFUNDS, INVENTORY_LOG),
}


def get_primary_key(table: str) -> str:
    """Return the name of a source table's primary key column."""
    return SCHEMAS[table].names[0]


def get_foreign_keys() -> list[tuple[str, str]]:
    """Return all (child, parent) table pairs where the child has the parent's key column."""
    return [
        (child, parent)
        for child, schema in SCHEMAS.items()
        for parent in SCHEMAS
        if get_primary_key(parent) in schema.names[1:]
    ]
