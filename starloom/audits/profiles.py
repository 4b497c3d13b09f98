"""Data profiling for raw source tables, keyed by name. Each table's first column must be its id."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from starloom.frames import records_to_df, union_all
from starloom.functions.instants import utc_date
from starloom.functions.sketches import distinct_sketch, sketch_merge_salt
from starloom.operators.frequent import find_frequent_values
from starloom.operators.latest import has_key_and_timestamp
from starloom.sources.schemas import CHANGED_AT


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check uniqueness of (id, change timestamp) by counting duplicates, versions and conflicts.

    A conflicting tie is an id and change timestamp shared by rows that differ in other columns.
    """
    distinct_dfs = {
        name: df.groupBy(*df.columns).agg(F.count("*").alias("rows"))
        for name, df in tables.items()
    }
    version_counts_df = (
        _union_table_keys(distinct_dfs, "rows")
        .groupBy("table_no", "id", CHANGED_AT)
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("variants"))
    )
    id_counts_df = version_counts_df.groupBy("table_no", "id").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.col("variants")).alias("repeats"),
        F.count_if(has_key_and_timestamp("id") & (F.col("variants") > 1)).alias("ties"),
    )
    rows_per_id = F.when(F.isnotnull("id"), F.col("rows"))
    table_stats_df = id_counts_df.groupBy("table_no").agg(
        F.sum("rows").alias("row_count"),
        F.sum("repeats").alias("repeated_rows"),
        F.count("id").alias("distinct_ids"),
        F.count_if(rows_per_id > 1).alias("multi_row_ids"),
        F.max(rows_per_id).alias("max_rows_per_id"),
        F.sum("ties").alias("conflicting_ties"),
    )
    audit_df = _build_table_name_lookup(tables).join(table_stats_df, "table_no", "left")
    return audit_df.drop("table_no").fillna(0)


def compute_daily_change_volume(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows written, ids inserted and ids updated per table and UTC day."""
    changes_df = (
        _union_table_keys(tables)
        .where(has_key_and_timestamp("id"))
        .withColumn("day", utc_date(CHANGED_AT))
    )
    counts_df = changes_df.groupBy("table_no", "day").agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("keys")
    )
    first_seen_df = changes_df.groupBy("table_no", "id").agg(F.min("day").alias("day"))
    new_keys_df = first_seen_df.groupBy("table_no", "day").agg(
        F.count("*").alias("new_keys")
    )
    daily_df = counts_df.join(new_keys_df, ["table_no", "day"], "left").join(
        _build_table_name_lookup(tables), "table_no"
    )
    # Window partitions stay small: each table has one row per calendar day.
    cumulative_window = Window.partitionBy("table_no").orderBy("day")
    keys_inserted = F.zeroifnull("new_keys")
    return daily_df.select(
        "source_table",
        F.col("day").alias("change_date"),
        "row_count",
        keys_inserted.alias("keys_inserted"),
        (F.col("keys") - keys_inserted).alias("keys_updated"),
        F.sum(keys_inserted).over(cumulative_window).alias("keys_total"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's nulls, blanks, max length and cardinality in one scan per table."""
    partial_stats_df = union_all(
        df.select("*", sketch_merge_salt())
        .groupBy("lane")
        .agg(F.array(*map(_profile_field, df.schema.fields)).alias("columns"))
        .select(F.lit(name).alias("source_table"), F.inline("columns"))
        for name, df in tables.items()
    )
    count_cols = ["row_count", "null_count", "blank_count"]
    profiles_df = partial_stats_df.groupBy("source_table", "column_name").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.max("max_length").alias("max_length"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("distinct_estimate"),
    )
    column_records = (
        {"source_table": table, "column_name": column}
        for table, df in tables.items()
        for column in df.columns
    )
    columns_df = records_to_df(
        partial_stats_df.sparkSession,
        column_records,
        "source_table string, column_name string",
    )
    return columns_df.join(profiles_df, columns_df.columns, "left").fillna(
        0, [*count_cols, "distinct_estimate"]
    )


def hot_keys(
    tables: Mapping[str, DataFrame],
    key_columns: Mapping[str, Sequence[str]],
    min_share: float,
) -> DataFrame:
    """Find non-null key values that account for at least ``min_share`` of a table's rows."""
    frequent_values_df = union_all(
        find_frequent_values(tables[name], columns, min_share).select(
            F.lit(name).alias("source_table"),
            "column_name",
            F.col("value").alias("key_value"),
            F.col("rows").alias("rows_estimate"),
        )
        for name, columns in key_columns.items()
    )
    return frequent_values_df.where(F.isnotnull("key_value"))


def _union_table_keys(tables: Mapping[str, DataFrame], *extra_cols: str) -> DataFrame:
    """Union the ids and change timestamps of all tables so they can share shuffles.

    Tables are identified by ``table_no``, which is much cheaper to group by than a name.
    """
    return union_all(
        df.select(
            F.lit(table_no).alias("table_no"),
            df[0].alias("id"),
            CHANGED_AT,
            *extra_cols,
        )
        for table_no, df in enumerate(tables.values())
    )


def _build_table_name_lookup(tables: Mapping[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    records = (
        {"table_no": table_no, "source_table": name}
        for table_no, name in enumerate(tables)
    )
    return records_to_df(spark, records, "table_no int, source_table string")


def _profile_field(field: StructField) -> Column:
    is_string = isinstance(field.dataType, StringType)
    string_col = F.col(field.name) if is_string else F.lit(None).cast("string")
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(field.name)).alias("null_count"),
        F.count_if(F.trim(string_col) == "").alias("blank_count"),
        F.max(F.length(string_col)).alias("max_length"),
        distinct_sketch(field.name).alias("values"),
    )
