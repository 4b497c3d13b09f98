"""Session-level tuning settings. They affect performance and data distribution, never results."""

from pyspark.sql import SparkSession

BROADCAST_KEYS = "spark.starloom.broadcastKeys"
HOT_GROUP_ROWS = "spark.starloom.hotGroupRows"
MIN_RANGE_BITS = "spark.starloom.minRangeBits"


def get_max_broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of fixed-width keys to broadcast."""
    return int(spark.conf.get(BROADCAST_KEYS, "1000000"))


def get_hot_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is always sorted in a single task."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "20000"))


def get_min_range_bits(spark: SparkSession) -> int:
    """Return the minimum key range width in bits: a range spans at least ``2 ** bits`` keys."""
    return int(spark.conf.get(MIN_RANGE_BITS, "13"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
