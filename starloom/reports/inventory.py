"""Reports on stock levels over time, from the bronze inventory log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.instants import utc_date
from starloom.operators.ordered import OrderedGroups, previous_non_null, running_sum
from starloom.plans.stock import filter_valid_movements
from starloom.sources.schemas import CHANGED_AT
from starloom.storage.scratch import pin


def daily_balance(inventory_log: DataFrame) -> DataFrame:
    """Compute each product's inflow, outflow and closing stock for every UTC day with movements."""
    change = F.col("change_qty").cast("bigint")
    daily_totals = (
        filter_valid_movements(inventory_log)
        .groupBy("product_id", utc_date(CHANGED_AT).alias("stock_date"))
        .agg(
            F.sum(F.greatest(change, F.lit(0))).alias("units_in"),
            F.sum(F.greatest(-change, F.lit(0))).alias("units_out"),
        )
    )
    # A product's window partition has at most one row per day, regardless of movement volume.
    running_window = Window.partitionBy("product_id").orderBy("stock_date")
    net_change = F.col("units_in") - F.col("units_out")
    return daily_totals.withColumn(
        "closing_stock", F.sum(net_change).over(running_window)
    )


def stockout_periods(inventory_log: DataFrame) -> DataFrame:
    """Return each product's periods of zero or negative stock, with the lowest level in each."""
    net_changes = pin(
        filter_valid_movements(inventory_log)
        .groupBy("product_id", CHANGED_AT)
        .agg(F.sum("change_qty").alias("change"))
    )
    in_stock = F.col("stock") > 0
    stock_levels = (
        OrderedGroups.of(net_changes, "product_id", [CHANGED_AT])
        .with_columns(stock=running_sum(F.col("change")))
        .with_columns(
            last_in_stock=previous_non_null(F.when(in_stock, F.col(CHANGED_AT)))
        )
        .rows()
    )
    # Gaps and islands: a stockout's rows and the restock that ends it share the same last_in_stock.
    return (
        stock_levels.groupBy("product_id", "last_in_stock")
        .agg(
            F.min(F.when(~in_stock, F.col(CHANGED_AT))).alias("out_from"),
            F.min(F.when(in_stock, F.col(CHANGED_AT))).alias("out_until"),
            F.min("stock").alias("lowest_stock"),
        )
        .where(F.isnotnull("out_from"))
        .drop("last_in_stock")
    )
