"""Reports that reconcile payments against order totals and refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import (
    REPORT_MONEY_TYPE,
    money_sum,
    coalesce_zero,
    ratio,
)
from starloom.operators.lookup import lookup
from starloom.plans.gold import with_total_paid
from starloom.plans.sales import order_totals


def order_balances(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each silver order's total, amount paid, balance and payment state."""
    balance = F.col("order_total") - F.col("total_paid")
    is_unpaid = F.col("total_paid") == 0
    state = (
        F.when((balance == 0) & is_unpaid, "empty")
        .when(balance == 0, "settled")
        .when(is_unpaid, "unpaid")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        with_total_paid(orders, payments)
        .join(order_totals(items), "order_id", "left")
        .select(
            "order_id",
            coalesce_zero("order_total", REPORT_MONEY_TYPE).alias("order_total"),
            "total_paid",
        )
        .withColumns(
            {"balance": balance.cast(REPORT_MONEY_TYPE), "payment_state": state}
        )
    )


def method_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each payment method's share of the amount paid for each month's silver orders."""
    order_months = orders.where(F.isnotnull("order_date")).select(
        "order_id", F.trunc("order_date", "month").alias("order_month")
    )
    method_totals = (
        lookup(payments, order_months, "order_id", "inner")
        .groupBy("order_month", "payment_method")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("amount").alias("paid"),
        )
    )
    monthly_totals = method_totals.groupBy("order_month").agg(
        F.sum("paid").alias("month_paid")
    )
    joined = lookup(method_totals, monthly_totals, "order_month")
    return joined.withColumn("paid_share", ratio("paid", "month_paid")).drop(
        "month_paid"
    )


def net_receipts(receipts: DataFrame) -> DataFrame:
    """Compute payments net of refunds and the count of over-refunded orders per order month."""
    return receipts.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("order_count"),
        money_sum("total_paid").alias("paid"),
        money_sum("total_refunded").alias("refunded"),
        money_sum(F.col("total_paid") - F.col("total_refunded")).alias("net_receipts"),
        F.count_if(F.col("total_refunded") > F.col("total_paid")).alias(
            "over_refunded_orders"
        ),
    )
