"""Deduplicate versioned records to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep each key's row with the greatest ``order_by`` values. Null keys form one group.

    Ties are broken by the greatest remaining columns in schema order, with nulls lowest, so the
    result does not depend on row order. Partial aggregation shuffles only one row per key and
    task, regardless of the number of versions. Additional ``aggregates`` are computed over all of
    a key's rows and added as columns.
    """
    remaining_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *remaining_cols)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = (name if name in keys else f"_winner.{name}" for name in df.columns)
    return latest.select(*columns, *aggregates)


def has_key_and_timestamp(key: str, changed_at: str = "updated_at") -> Column:
    """Return whether a row has the non-null key and change timestamp that a keyed load requires."""
    return F.isnotnull(key) & F.isnotnull(changed_at)


def get_current_rows(
    versions: DataFrame, key: str, changed_at: str = "updated_at"
) -> DataFrame:
    """Return the latest version of each key, ignoring rows with a null key or change timestamp."""
    return latest_by_key(
        versions.where(has_key_and_timestamp(key, changed_at)), [key], [changed_at]
    )


def deduplicate_versions(
    versions: DataFrame, key: str, changed_at: str = "updated_at"
) -> DataFrame:
    """Deduplicate by key and change timestamp, keeping the version that took effect."""
    return latest_by_key(
        versions.where(has_key_and_timestamp(key, changed_at)), [key, changed_at], []
    )
