"""Stock levels from the inventory log. Stock starts at zero and may go negative."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_movements(inventory_log: DataFrame) -> DataFrame:
    """Keep bronze log rows with a non-null ``product_id`` and ``change_qty``."""
    return inventory_log.where(F.isnotnull("product_id") & F.isnotnull("change_qty"))


def stock_on_hand(inventory_log: DataFrame) -> DataFrame:
    """Return each product's current stock level and out-of-stock flag."""
    return (
        filter_valid_movements(inventory_log)
        .groupBy("product_id")
        .agg(
            F.sum("change_qty").alias("on_hand"),
            F.count("*").alias("movement_count"),
            F.max("updated_at").alias("last_moved_at"),
        )
        .transform(flag_stockouts)
    )


def flag_stockouts(stock: DataFrame) -> DataFrame:
    """Add ``is_out``, which is true when ``on_hand`` is zero or negative."""
    return stock.withColumn("is_out", F.col("on_hand") <= 0)
