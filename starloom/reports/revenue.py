"""Revenue by category, city and day. Orders are included regardless of status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import REPORT_MONEY_TYPE, money_sum, coalesce_zero
from starloom.plans.gold import Calendar, build_dim_date, with_total_paid
from starloom.storage.scratch import pin

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000


def by_category_month(order_lines: DataFrame, date_range: Calendar) -> DataFrame:
    """Aggregate revenue, units and order count by category and month within the date range."""
    return (
        _join_dim_date(order_lines, date_range)
        .groupBy("category_name", "year", "month")
        .agg(
            money_sum("line_total").alias("revenue"),
            F.sum("qty").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


def by_city(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, orders, revenue and payments by city (null for unknown customers)."""
    customer_totals = (
        with_total_paid(orders, payments)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("order_total").alias("revenue"),
            F.sum("total_paid").alias("paid"),
        )
    )
    return (
        customer_totals.join(
            customers.select("customer_id", "city"), "customer_id", "left"
        )
        .groupBy("city")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("order_count").alias("order_count"),
            money_sum("revenue").alias("revenue"),
            money_sum("paid").alias("paid"),
        )
    )


def daily_revenue(orders: DataFrame, date_range: Calendar) -> DataFrame:
    """Return zero-filled daily order counts and revenue, with rolling 7-day and YTD revenue."""
    dim_date = build_dim_date(orders.sparkSession, date_range)
    in_range = orders.where(date_range.covers("order_date"))
    daily_totals = in_range.groupBy(F.col("order_date").alias("full_date")).agg(
        F.count("*").alias("order_count"), F.sum("order_total").alias("takings")
    )
    # These windows process one row per calendar day, regardless of order volume.
    window_7d = Window.partitionBy(F.lit(True)).orderBy("full_date").rowsBetween(-6, 0)
    window_ytd = Window.partitionBy("year").orderBy("full_date")
    return dim_date.join(daily_totals, "full_date", "left").select(
        "full_date",
        "is_weekend",
        coalesce_zero("order_count").alias("order_count"),
        coalesce_zero("takings", REPORT_MONEY_TYPE).alias("revenue"),
        coalesce_zero(F.sum("takings").over(window_7d), REPORT_MONEY_TYPE).alias(
            "revenue_7d"
        ),
        coalesce_zero(F.sum("takings").over(window_ytd), REPORT_MONEY_TYPE).alias(
            "revenue_ytd"
        ),
    )


def cube(order_lines: DataFrame, date_range: Calendar) -> DataFrame:
    """Aggregate categorised order lines by every subset of category, status and weekend flag.

    An order has one status and one date, so order counts are additive across those dimensions.
    Only category needs two passes over the orders. The other subtotals are rolled up from those
    small aggregates, which avoids expanding every order line into eight rows.
    """
    order_cols = ("order_id", "status", "is_weekend")
    sums = (
        money_sum("revenue").alias("revenue"),
        F.sum("line_count").alias("line_count"),
    )
    order_category_totals = (
        _join_dim_date(order_lines, date_range)
        .groupBy(*order_cols, "category_name")
        .agg(money_sum("line_total").alias("revenue"), F.count("*").alias("line_count"))
    )
    order_totals = order_category_totals.groupBy(*order_cols).agg(*sums)
    category, status, weekend = dims = ("category_name", "status", "is_weekend")
    cells = (
        order_category_totals.unionByName(order_totals, allowMissingColumns=True)
        .groupBy(*dims)
        .agg(*sums, F.count("*").alias("order_count"))
    )
    subsets = [
        [category, status, weekend],
        [category, status],
        [category, weekend],
        [category],
    ]
    return cells.groupingSets(subsets, *dims).agg(
        *sums, F.sum("order_count").alias("order_count")
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of order value per month.

    Each result is an actual order value, with a relative rank error of at most 1/10,000.
    """
    order_values = orders.where(F.isnotnull("order_date")).select(
        F.trunc("order_date", "month").alias("order_month"),
        "order_total",
        F.col("order_total").cast("double").alias("rounded"),
    )
    order_values = pin(order_values)
    quantiles = order_values.groupBy("order_month").agg(
        F.percentile_approx(
            "rounded", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("at")
    )
    # percentile_approx uses doubles, which lose cents on large amounts; look up the exact values.
    exact_values = (
        F.min(
            F.when(F.col("rounded") == F.col("at")[index], F.col("order_total"))
        ).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    # Safe to broadcast: there is one row of quantiles per month, regardless of order volume.
    by_month = order_values.join(F.broadcast(quantiles), "order_month").groupBy(
        "order_month"
    )
    return by_month.agg(F.count("*").alias("order_count"), *exact_values)


def _join_dim_date(order_lines: DataFrame, date_range: Calendar) -> DataFrame:
    """Filter order lines to the date range and join them to the date dimension.

    The join alone would return the same rows, but the explicit filter is pushed down to the orders
    before they are shuffled.
    """
    dim_date = F.broadcast(build_dim_date(order_lines.sparkSession, date_range))
    in_range = order_lines.where(date_range.covers("order_date"))
    return in_range.join(dim_date, F.col("order_date") == F.col("full_date"))
