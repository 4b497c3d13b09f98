"""Repair changes that watermark loads miss: late commits and updates with unchanged timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.frames import union_all
from starloom.jobs.control import ControlEntry
from starloom.jobs.load import publish_bronze_table
from starloom.jobs.warehouse import Warehouse
from starloom.operators.diff import column_changed, join_snapshots
from starloom.operators.latest import get_current_rows
from starloom.parallel import run_parallel
from starloom.sources.base import Source
from starloom.storage.scratch import materialise_result


def repair_table(
    warehouse: Warehouse, source: Source, entry: ControlEntry
) -> DataFrame:
    """Reconcile a bronze table with its full source, upsert mismatched rows, and report them.

    The ``fault`` is ``missing``, ``stale`` if bronze had an older timestamp, or else ``altered``.
    The watermark is not advanced, and a table with no mismatches is left unchanged. Keys that
    exist only in bronze are handled by ``sync_deletes``.
    """
    bronze = warehouse.bronze_for(entry)
    key = entry.primary_key
    watermark_col = entry.watermark_col
    bronze_df = bronze.read()

    def find_mismatches() -> DataFrame:
        source_df = warehouse.declarations.applied_to(source).pull(
            entry.increment(after=None)
        )
        joined_df = join_snapshots(
            bronze_df, get_current_rows(source_df, key, watermark_col), [key]
        )
        return joined_df.where("new IS NOT NULL AND NOT old <=> new")

    mismatched_df = materialise_result(warehouse.spark, find_mismatches)
    bronze.upsert(
        mismatched_df.select(key, "new.*").select(*bronze_df.columns), overrule=True
    )
    publish_bronze_table(warehouse, entry)

    is_stale = F.col(f"old.{watermark_col}") < F.col(f"new.{watermark_col}")
    mismatch_type = (
        F.when(F.isnull("old"), "missing").when(is_stale, "stale").otherwise("altered")
    )
    changed_cols = [
        F.when(column_changed(name), name) for name in bronze_df.columns if name != key
    ]
    return mismatched_df.select(
        F.lit(entry.source_table).alias("source_table"),
        F.col(key).alias("row_id"),
        mismatch_type.alias("fault"),
        F.when(F.isnotnull("old"), F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        F.col(f"new.{watermark_col}").alias("updated_at"),
    )


def repair_bronze(warehouse: Warehouse, source: Source) -> DataFrame:
    """Repair every registered table that has been loaded, active or not, and report mismatches.

    If the tables' key types differ, ``row_id`` is cast to string.
    """
    entries = warehouse.control.entries().values()
    loaded_entries = [
        entry for entry in entries if warehouse.bronze_for(entry).table.exists()
    ]
    results = run_parallel(
        warehouse.spark,
        lambda entry: repair_table(warehouse, source, entry),
        loaded_entries,
    )
    report_dfs = results.values()
    if len({df.schema["row_id"].dataType for df in report_dfs}) > 1:
        report_dfs = [
            df.withColumn("row_id", F.col("row_id").cast("string")) for df in report_dfs
        ]
    return union_all(report_dfs)
