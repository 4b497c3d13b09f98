"""Compare two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

_NUM_BUCKETS = 1024


def join_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots, packing non-key columns into ``old`` and ``new`` structs.

    A struct is null if the key is missing from that snapshot.
    """
    values = F.struct(*(name for name in after.columns if name not in keys))
    old = before.select(*keys, values.alias("old"))
    new = after.select(*keys, values.alias("new"))
    return old.join(new, list(keys), "full")


def column_changed(name: str) -> Column:
    """Return whether a column differs between the joined snapshots, using null-safe equality."""
    return ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))


def label_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Label every row of either snapshot as ``inserted``, ``updated``, ``deleted`` or ``kept``.

    Deleted rows carry their old values; all other rows carry their new values.
    """
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("kept")
    )
    labelled = join_snapshots(before, after, keys).select(
        *keys, F.coalesce("new", "old").alias("shown"), change_type.alias(label_col)
    )
    return labelled.select(*keys, "shown.*", label_col).select(
        *after.columns, label_col
    )


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns that is sensitive to the position of nulls."""
    values = (
        (
            F.col(name)
            if isinstance(field.dataType, AtomicType)
            else F.col(name).cast("string")
        )
        for name, field in zip(df.columns, df.schema, strict=True)
    )
    return F.xxhash64(*(part for value in values for part in (value.isNull(), value)))


def count_mismatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the rows in the symmetric difference, including duplicates, as a one-value DataFrame.

    Rows are hashed into a fixed number of buckets, whose counts and checksums are compared in one
    pass. Only rows in mismatched buckets are shuffled for a column-by-column comparison.
    """
    combined = left.withColumn("_side", F.lit(1)).unionByName(
        right.withColumn("_side", F.lit(-1))
    )
    bucket = F.pmod(F.hash(*left.columns), _NUM_BUCKETS)
    bucket_diffs = combined.groupBy(bucket.alias("lot")).agg(
        F.sum("_side").alias("size"),
        F.sum(row_hash(left).cast("decimal(19,0)") * F.col("_side")).alias("checksum"),
    )
    mismatched_buckets = [
        row.lot for row in bucket_diffs.where("size != 0 OR checksum != 0").collect()
    ]
    candidates = combined.where(bucket.isin(mismatched_buckets))
    count_diffs = candidates.groupBy(*left.columns).agg(
        F.abs(F.sum("_side")).alias("_surplus")
    )
    return count_diffs.agg(F.zeroifnull(F.sum("_surplus")))
