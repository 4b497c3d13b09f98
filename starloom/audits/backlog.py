"""Backlog metrics and key ranges for the next incremental load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.frames import union_all
from starloom.functions.instants import seconds_between
from starloom.functions.numbers import coalesce_zero
from starloom.jobs.control import ControlEntry, collect_control_entries
from starloom.operators.ranges import balanced_cuts, range_number
from starloom.sources.base import Source


def compute_load_backlog(control_df: DataFrame, source: Source) -> DataFrame:
    """Report pending rows and keys, lag, and unloadable null-timestamp rows per control row."""
    unloaded_df = union_all(
        _get_unloaded_rows(source, entry)
        for entry in collect_control_entries(control_df).values()
    )
    backlog_df = unloaded_df.groupBy("source_table").agg(
        F.count("changed_at").alias("pending_rows"),
        F.count_distinct(F.when(F.isnotnull("changed_at"), F.col("key"))).alias(
            "pending_keys"
        ),
        F.max("changed_at").alias("latest"),
        F.count_if(F.isnull("changed_at")).alias("undated_rows"),
    )
    next_watermark = F.coalesce("latest", "last_loaded_ts")
    return control_df.join(backlog_df, "source_table", "left").select(
        "source_table",
        "is_active",
        coalesce_zero("pending_rows").alias("pending_rows"),
        coalesce_zero("pending_keys").alias("pending_keys"),
        next_watermark.alias("next_watermark"),
        seconds_between("last_loaded_ts", next_watermark).alias("lag_seconds"),
        coalesce_zero("undated_rows").alias("undated_rows"),
    )


def compute_balanced_ranges(df: DataFrame, key: str, range_count: int) -> DataFrame:
    """Split rows into key ranges with similar row counts to avoid skew in parallel reads."""
    non_null_df = df.where(F.isnotnull(key))
    boundaries = balanced_cuts(non_null_df, key, range_count)
    return non_null_df.groupBy(range_number(key, boundaries).alias("range_no")).agg(
        F.min(key).alias("low_id"),
        F.max(key).alias("high_id"),
        F.count("*").alias("row_count"),
    )


def _get_unloaded_rows(source: Source, entry: ControlEntry) -> DataFrame:
    source_df = source.read(entry.source_table)
    return source_df.where(
        entry.pending().condition() | F.isnull(entry.watermark_col)
    ).select(
        F.lit(entry.source_table).alias("source_table"),
        F.col(entry.primary_key).cast("string").alias("key"),
        F.col(entry.watermark_col).alias("changed_at"),
    )
