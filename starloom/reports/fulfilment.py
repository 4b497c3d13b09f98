"""Reports on order status transitions, month-end status snapshots and carrier lead times."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.instants import MICROS_PER_HOUR, micros_between, utc_date
from starloom.functions.text import trim_upper
from starloom.operators.history import filter_state_changes
from starloom.operators.hot_keys import find_hot_keys
from starloom.operators.latest import (
    deduplicate_versions,
    has_key_and_timestamp,
    latest_by_key,
)
from starloom.operators.lookup import lookup
from starloom.operators.ordered import OrderedGroups, next_value
from starloom.plans.silver import clean_orders, standardise_status
from starloom.sources.schemas import CHANGED_AT


def status_transitions(order_versions: DataFrame) -> DataFrame:
    """Count the transitions between each pair of statuses, with the mean hours to transition."""
    statuses = deduplicate_versions(order_versions, "order_id").select(
        "order_id", CHANGED_AT, standardise_status().alias("status")
    )
    hot_keys = find_hot_keys(order_versions, "order_id")
    timelines = OrderedGroups.of(statuses, "order_id", [CHANGED_AT], hot_keys)
    status_changes = filter_state_changes(timelines, ["status"])
    next_change = next_value(F.struct("status", CHANGED_AT))
    transitions = (
        status_changes.with_columns(next=next_change).rows().dropna(subset="next")
    )
    hours = micros_between(CHANGED_AT, f"next.{CHANGED_AT}") / MICROS_PER_HOUR
    return transitions.groupBy(
        F.col("status").alias("from_status"), F.col("next.status").alias("to_status")
    ).agg(
        F.count("*").alias("transition_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.avg(hours).alias("mean_hours"),
    )


def status_at_month_ends(order_versions: DataFrame, year: int) -> DataFrame:
    """Count silver orders by status as of each month end in ``year``."""
    day = utc_date(CHANGED_AT)
    # Versions from earlier years first appear in the January snapshot.
    month = F.when(F.year(day) < year, 1).otherwise(F.month(day))
    versions = order_versions.where(
        has_key_and_timestamp("order_id") & (F.year(day) <= year)
    )
    monthly = latest_by_key(
        versions.withColumn("first", month), ["order_id", "first"], [CHANGED_AT]
    )
    # After deduplication, each order's window partition has at most twelve rows.
    replaced_in = F.lead("first", default=13).over(
        Window.partitionBy("order_id").orderBy("first")
    )
    month_ranges = (
        clean_orders(monthly.withColumn("last", replaced_in - 1))
        .groupBy("first", "last", "status")
        .agg(F.count("*").alias("orders"), F.min("order_date").alias("oldest"))
    )
    month_end = F.last_day(F.add_months(F.lit(date(year, 1, 1)), F.col("month") - 1))
    return (
        month_ranges.withColumn("month", F.explode(F.sequence("first", "last")))
        .groupBy(month_end.alias("month_end"), "status")
        .agg(
            F.sum("orders").alias("order_count"),
            F.min("oldest").alias("oldest_order_date"),
        )
    )


def carrier_lead_times(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute days from order to shipment per carrier: mean, exact median and exact p95.

    Shipments dated before their order are counted but excluded from the statistics, which use a
    histogram with one row per carrier and lead time to avoid sorting individual shipments.
    """
    shipped = shipments.where(F.isnotnull("shipped_at"))
    order_dates = orders.select("order_id", "order_date").where(
        F.isnotnull("order_date")
    )
    lead_days = F.datediff(utc_date("shipped_at"), "order_date")
    histogram = (
        lookup(shipped, order_dates, "order_id", "inner")
        .groupBy(trim_upper("carrier").alias("carrier"), lead_days.alias("days"))
        .agg(F.count("*").alias("shipments"))
        .withColumn("usable", F.when(F.col("days") >= 0, F.col("shipments")))
    )
    carrier_window = Window.partitionBy("carrier")
    cumulative = histogram.withColumns(
        {
            "up_to_here": F.sum("usable").over(carrier_window.orderBy("days")),
            "in_all": F.sum("usable").over(carrier_window),
        }
    )
    return cumulative.groupBy("carrier").agg(
        F.sum("shipments").alias("shipment_count"),
        (F.sum("shipments") - F.zeroifnull(F.sum("usable"))).alias("negative_count"),
        (F.sum(F.col("usable") * F.col("days")) / F.sum("usable")).alias("mean_days"),
        _lead_time_percentile(50).alias("median_days"),
        _lead_time_percentile(95).alias("p95_days"),
    )


def _lead_time_percentile(percent: int) -> Column:
    return F.min(
        F.when(F.col("up_to_here") * 100 >= F.col("in_all") * percent, F.col("days"))
    )
