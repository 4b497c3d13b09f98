"""Detect hot keys that cause data skew. They affect how work is distributed, never the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.settings import get_hot_group_rows, get_shuffle_partitions

# Expected sample size for the smallest hot group, enough to estimate its size to within 10%.
_SAMPLES_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys with at least about half as many rows as an average shuffle partition.

    Groups of up to ``spark.starloom.hotGroupRows`` rows are not hot. Sizes are estimated from a
    sample of the key column, as Spark does for range boundaries. By definition there are at most
    two hot keys per shuffle partition, regardless of the row count.
    """
    threshold = get_hot_group_rows(df.sparkSession)
    partitions = get_shuffle_partitions(df.sparkSession)
    fraction = _SAMPLES_PER_HOT_KEY / max(threshold, _SAMPLES_PER_HOT_KEY)
    sample = df.select(key).sample(fraction, seed=0)
    key_counts = (
        sample.groupBy(key).count().where(F.col("count") > threshold * fraction)
    )
    top_keys = key_counts.orderBy(F.desc("count")).take(2 * partitions)
    samples_per_partition = sample.count() / partitions if top_keys else 0
    return [value for value, count in top_keys if count >= samples_per_partition / 2]


def is_hot_key(key: str, hot_keys: Sequence) -> Column:
    """Return whether a row's key is in ``hot_keys``, which may include None."""
    in_list = F.col(key).isin([value for value in hot_keys if value is not None])
    return in_list | F.isnull(key) if None in hot_keys else in_list & F.isnotnull(key)
