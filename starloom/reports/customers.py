"""Reports on customer lifetime value, cohort retention and distinct buyer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import REPORT_MONEY_TYPE, money_sum, coalesce_zero
from starloom.functions.sketches import distinct_sketch
from starloom.plans.gold import with_total_paid


def lifetime_value(
    customers: DataFrame, sold_orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate lifetime purchase metrics per customer, with zeros for those with no purchases."""
    order_metrics = (
        with_total_paid(sold_orders, payments)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("order_count"),
            F.sum("order_total").alias("revenue"),
            F.sum("total_paid").alias("paid"),
        )
    )
    product_counts = lines.groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("products")
    )
    return (
        customers.select("customer_id")
        .join(order_metrics, "customer_id", "left")
        .join(product_counts, "customer_id", "left")
        .select(
            "customer_id",
            "first_order_date",
            "last_order_date",
            coalesce_zero("order_count").alias("order_count"),
            coalesce_zero("products").alias("product_count"),
            coalesce_zero("revenue", REPORT_MONEY_TYPE).alias("revenue"),
            coalesce_zero("paid", REPORT_MONEY_TYPE).alias("paid"),
        )
    )


def cohort_retention(sold_orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    active_months = (
        sold_orders.where(F.isnotnull("order_date"))
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("order_total").alias("revenue"))
    )
    # In both windows, a partition has at most one row per calendar month.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("retention", F.col("active_customers") / cohort_size)
        .select(
            "cohort_month", "months_since", "active_customers", "retention", "revenue"
        )
    )


def build_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build a fixed-size HLL sketch of buyers per category and month from categorised lines."""
    month = F.trunc("order_date", "month").alias("order_month")
    return lines.groupBy("category_name", month).agg(
        F.count("*").alias("line_count"), distinct_sketch("customer_id").alias("buyers")
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category, year and month; a null month marks the yearly total.

    Sketches merge without double-counting buyers, so longer periods need no rescan of the lines.
    """
    monthly = sketches.withColumns(
        {"year": F.year("order_month"), "month": F.month("order_month")}
    )
    group_cols = ["category_name", "year", "month"]
    return monthly.groupingSets([group_cols, group_cols[:2]], *group_cols).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
    )
