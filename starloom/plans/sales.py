"""Order-line facts with natural keys, and related order facts.

Reports use these rather than the star schema, because shuffling 8-byte ids costs far less
than shuffling 64-character surrogate keys.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import (
    ORDER_MONEY_TYPE,
    money_sum,
    coalesce_zero,
    mul_divmod,
)
from starloom.operators.hot_keys import find_hot_keys
from starloom.operators.lookup import lookup
from starloom.operators.ordered import OrderedGroups, row_number, total
from starloom.plans.gold import payments_by_order, with_total_paid
from starloom.plans.silver import UNCATEGORIZED
from starloom.storage.scratch import pin


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner-join silver items to silver orders, adding the order's customer, date and status."""
    headers = orders.select("order_id", "customer_id", "order_date", "status")
    return lookup(items.drop("updated_at"), headers, "order_id", "inner")


def categorised_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the silver product's ``category_name`` to each line, defaulting to ``UNCATEGORIZED``."""
    joined = lookup(lines, products.select("product_id", "category_name"), "product_id")
    return joined.fillna({"category_name": UNCATEGORIZED})


def order_totals(items: DataFrame) -> DataFrame:
    """Sum the line totals of each order's silver items as ``order_total``."""
    return items.groupBy("order_id").agg(money_sum("line_total").alias("order_total"))


def sold_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the silver orders that have silver items, each with its ``order_total``."""
    return orders.join(order_totals(items), "order_id")


def order_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order, excluding those with a null ``order_id``."""
    return payments_by_order(payments.where(F.isnotnull("order_id")))


def order_receipts(
    orders: DataFrame, payments: DataFrame, returns: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Add ``total_paid``, ``return_count`` and ``total_refunded`` to silver orders.

    Each child table is aggregated to one row per order first, which avoids join fan-out and lets
    the joins share the partitioning by order.
    """
    refunded = (
        refunds.where("amount > 0")
        .groupBy("return_id")
        .agg(F.sum("amount").alias("amount"))
    )
    returns_by_order = (
        returns.join(refunded, "return_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("return_count"), F.sum("amount").alias("total_refunded")
        )
    )
    return (
        with_total_paid(orders, payments)
        .join(returns_by_order, "order_id", "left")
        .withColumn("return_count", coalesce_zero("return_count"))
        .withColumn("total_refunded", coalesce_zero("total_refunded", ORDER_MONEY_TYPE))
    )


def build_order_lifecycle(receipts: DataFrame, shipments: DataFrame) -> DataFrame:
    """Build one row per order with its payment, shipment, return and refund metrics."""
    shipments_by_order = shipments.groupBy("order_id").agg(
        F.count("*").alias("shipment_count"),
        F.min("shipped_at").alias("first_shipped_at"),
        F.max("shipped_at").alias("last_shipped_at"),
    )
    return receipts.join(shipments_by_order, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "total_paid",
        coalesce_zero("shipment_count").alias("shipment_count"),
        "first_shipped_at",
        "last_shipped_at",
        "return_count",
        "total_refunded",
    )


def allocate_payments(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    hot_keys: list | None = None,
) -> DataFrame:
    """Allocate each order's paid total to its lines in proportion to their value, to the cent.

    Uses the largest remainder method so the shares sum exactly to the paid total: round each down,
    then give one leftover cent each to the lines with the largest remainders (ties: lower item id).
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(items, "order_id")
    paid_totals = with_total_paid(orders, payments).select(
        "order_id", _to_cents("total_paid").cast("bigint").alias("paid")
    )
    lines = items.select("order_item_id", "order_id", "line_total")
    # Without hot keys, the join and both windows share one shuffle.
    if hot_keys:
        lines = pin(lookup(lines, paid_totals, "order_id", "inner"))
    else:
        lines = lines.join(paid_totals, "order_id")

    cents, remainder = mul_divmod(
        F.col("paid"), _to_cents("line_total"), _to_cents("worth")
    )
    shares = (
        OrderedGroups.of(lines, "order_id", ["order_item_id"], hot_keys)
        .with_columns(worth=total(F.col("line_total")))
        .rows()
        .withColumns({"cents": cents, "queue_order": -remainder})
    )
    ranked = (
        OrderedGroups.of(shares, "order_id", ["queue_order", "order_item_id"], hot_keys)
        .with_columns(handed_out=total(F.col("cents")), place=row_number())
        .rows()
    )
    extra_cent = (F.col("place") <= F.col("paid") - F.col("handed_out")).cast("int")
    share = (F.col("cents") + extra_cent) * Decimal("0.01")
    return ranked.select(
        "order_item_id",
        "order_id",
        "line_total",
        share.cast(ORDER_MONEY_TYPE).alias("paid_share"),
    )


def _to_cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("decimal(34,0)")
