"""Fixed-size sketches that approximate aggregates whose exact result would require a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**15 registers: a standard error of about 0.6% in at most 32 KB.
_REGISTER_BITS = 15
_MERGE_SALT_BUCKETS = 512


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def sketch_merge_salt() -> Column:
    """Return a salt column to pre-aggregate by, so that no single task merges every sketch."""
    return (F.spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")
