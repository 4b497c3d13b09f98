"""Many-to-one joins that tolerate key skew on the many side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

from starloom.settings import get_max_broadcast_keys

_FIXED_WIDTH_TYPES = (IntegralType, DateType, TimestampType)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup_df`` on ``key``. Null keys never match.

    If ``lookup_df`` has several rows per key, the ``where`` condition must narrow them to one.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise adaptive query execution
    splits a skewed partition of ``df`` across tasks, but only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join adjacent to an
    aggregate on the same key fails both conditions and leaves the hot key in one task. Also joining
    on the key's hash gives the join its own partitioning, which satisfies both.
    """
    renamed = lookup_df.withColumnRenamed(key, "_entry_key")
    keys_match = F.col(key) == F.col("_entry_key")
    # Equal values of different types have different hashes.
    if dict(df.dtypes)[key] == dict(lookup_df.dtypes)[key]:
        keys_match &= F.hash(key) == F.hash("_entry_key")
    condition = keys_match if where is None else keys_match & where
    return df.join(renamed, condition, how).drop("_entry_key")


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``lookup_df``."""
    existing_keys = lookup_df.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup(df, existing_keys, key).withColumn(flag_col, F.isnotnull(flag_col))


def semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``."""
    return lookup(df, lookup_df.select(key).distinct(), key, "left_semi")


def fits_broadcast(keys: DataFrame, key_count: int) -> bool:
    """Return whether ``key_count`` keys are guaranteed to be small enough to broadcast.

    Spark estimates a filtered scan from its file sizes, so it would shuffle an entire table to
    join it against a few keys read from large files.
    """
    is_fixed_width = all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in keys.schema
    )
    return is_fixed_width and key_count <= get_max_broadcast_keys(keys.sparkSession)
