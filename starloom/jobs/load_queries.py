"""Queries that run load jobs on a folder of source tables, each in a temporary warehouse."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.frames import records_to_df, union_all
from starloom.functions.numbers import REPORT_MONEY_TYPE, money_sum
from starloom.jobs.control import (
    collect_control_entries,
    select_tier,
    build_default_control,
    read_source_control,
    serialize_tier_control_rows,
)
from starloom.jobs.load import load_in_batches, load_control_row, load_table
from starloom.jobs.quarantine import quarantine_unloadable, union_rejects
from starloom.jobs.refresh import refresh_gold, refresh_silver
from starloom.jobs.run import run_warehouse, set_up, take_over
from starloom.jobs.tiers import load_all_tiers
from starloom.jobs.warehouse import STAR_TABLES, Warehouse
from starloom.operators.diff import count_mismatched_rows, label_changes, row_hash
from starloom.parallel import run_parallel
from starloom.plans.gold import build_dim_date
from starloom.plans.layers import KEYS, SILVER, get_final_transform
from starloom.sources.base import Source
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import ORDER_ITEMS, ORDERS
from starloom.storage.table import Table


def create_empty_warehouse(source: Source, source_tables: Iterable[str]) -> Warehouse:
    """Create a temporary warehouse with the given shop tables registered for an initial load."""
    warehouse = Warehouse.temporary(source.spark)
    warehouse.control.register(build_default_control(source.spark, source_tables))
    return warehouse


def create_loaded_warehouse(
    source: FolderSource, only: str | None = None, partition_fact: bool = False
) -> Warehouse:
    """Create a temporary warehouse loaded up to the watermarks in the folder's control table."""
    control_df = read_source_control(source.spark, source.folder)
    if only:
        control_df = control_df.where(F.col("source_table") == only)
    warehouse = Warehouse.temporary(source.spark, partition_fact=partition_fact)
    take_over(warehouse, source, control_df)
    return warehouse


def setup_layers_and_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse and return its control table with each source's column names."""
    warehouse = Warehouse.temporary(spark)
    source = FolderSource(spark, data_dir)
    set_up(warehouse, source, read_source_control(spark, data_dir))
    records = (
        {"source_table": table, "source_columns": ",".join(schema.names)}
        for table, schema in source.schemas.items()
    )
    columns_df = records_to_df(
        spark, records, "source_table string, source_columns string"
    )
    return warehouse.control.read().join(columns_df, "source_table")


def select_tier_tables(spark: SparkSession, data_dir: str, tier: int = 3) -> DataFrame:
    """Return a tier's active tables, parsed from the JSON control rows passed to the loader."""
    control_df = read_source_control(spark, data_dir)
    records = (
        {"control_row": row} for row in serialize_tier_control_rows(control_df, tier)
    )
    fields = F.from_json("control_row", select_tier(control_df, tier).schema)
    return records_to_df(spark, records, "control_row string").select(
        F.inline(F.array(fields))
    )


def incremental_pull(
    spark: SparkSession, data_dir: str, table: str = ORDER_ITEMS
) -> DataFrame:
    """Return the raw source rows that changed after the stored watermark."""
    entry = collect_control_entries(read_source_control(spark, data_dir))[table]
    return FolderSource(spark, data_dir).scan(entry.pending())


def bronze_first_load(
    spark: SparkSession, data_dir: str, table: str = ORDER_ITEMS
) -> DataFrame:
    """Run a source's initial load and return its bronze table."""
    source = FolderSource(spark, data_dir)
    warehouse = create_empty_warehouse(source, [table])
    entry = warehouse.control.entry(table)
    load_table(warehouse, source, entry)
    return warehouse.bronze_for(entry).read()


def bronze_incremental_load(
    spark: SparkSession, data_dir: str, table: str = ORDERS
) -> DataFrame:
    """Load one source from its JSON control row and return bronze with each row's load action."""
    source = FolderSource(spark, data_dir)
    warehouse = create_loaded_warehouse(source, only=table)
    entry = warehouse.control.entry(table)
    bronze = warehouse.bronze_for(entry)
    before_df = bronze.read()
    load_control_row(warehouse, source, entry.to_json())
    return label_changes(before_df, bronze.read(), [bronze.key], "load_action")


def tiered_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every active source from its stored watermark, tier by tier, and report each load."""
    source = FolderSource(spark, data_dir)
    warehouse = create_loaded_warehouse(source)
    counts_df = records_to_df(
        spark,
        map(vars, load_all_tiers(warehouse, source)),
        "source_table string, rows_loaded bigint, rows_rejected bigint, keys_inserted bigint, "
        "keys_updated bigint, target_rows bigint",
    )
    loads_df = counts_df.join(warehouse.control.read(), "source_table")
    return loads_df.select(
        "source_table", "tier", *counts_df.columns[1:], "last_loaded_ts"
    )


def catch_up_load(
    spark: SparkSession,
    data_dir: str,
    table: str = ORDERS,
    span: timedelta = timedelta(days=90),
) -> DataFrame:
    """Backfill a source's full history one ``span`` at a time, and report each batch."""
    source = FolderSource(spark, data_dir)
    loads = load_in_batches(
        create_empty_warehouse(source, [table]), source, table, span
    )
    return records_to_df(
        spark,
        (
            {"round_no": batch_no, **vars(load)}
            for batch_no, load in enumerate(loads, start=1)
        ),
        "round_no int, first_ts timestamp, last_loaded_ts timestamp, rows_loaded bigint, "
        "keys_inserted bigint, keys_updated bigint, target_rows bigint",
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the source rows with a null primary key or change timestamp."""
    rejects = quarantine_unloadable(
        Warehouse.temporary(spark), FolderSource(spark, data_dir)
    )
    return union_rejects(rejects).select(
        "source_table", "reason", "row_id", "updated_at"
    )


def warehouse_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on an empty warehouse and return the stored fact table."""
    warehouse = Warehouse.temporary(spark)
    source = FolderSource(spark, data_dir)
    set_up(warehouse, source, read_source_control(spark, data_dir))
    run_warehouse(warehouse, source)
    return warehouse.table("fact_orders").read()


def warehouse_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the stored watermarks and return per-table metrics."""
    source = FolderSource(spark, data_dir)
    warehouse = create_loaded_warehouse(source)
    report = run_warehouse(warehouse, source)

    entries = warehouse.control.entries()
    loaded = {
        entries[load.source_table].target_table: load.rows_loaded
        for load in report.loads
    }
    defaults = {entry.target_table: 0 for entry in entries.values()}
    metrics = (
        {
            "table_name": name,
            "row_count": row_count,
            "rows_loaded": (defaults | loaded).get(name),
        }
        for name, row_count in report.row_counts.items()
    )
    revenue_df = union_all(
        warehouse.table(name)
        .read()
        .agg(F.lit(name).alias("table_name"), money_sum("line_total").alias("revenue"))
        for name in ("silver_order_items", "fact_orders")
    )
    counts_df = records_to_df(
        spark, metrics, "table_name string, row_count bigint, rows_loaded bigint"
    )
    return counts_df.join(revenue_df, "table_name", "left")


def warehouse_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load from the stored watermarks, merge silver and gold, and compare with a full rebuild."""
    source = FolderSource(spark, data_dir)
    warehouse = create_loaded_warehouse(source, partition_fact=True)
    refresh_silver(warehouse)
    refresh_gold(warehouse)
    run_warehouse(warehouse, source, merge=True)

    def reconcile_table(name: str) -> DataFrame:
        if name == "dim_date":
            rebuilt_df = build_dim_date(spark, warehouse.calendar)
        else:
            rebuilt_df = (
                warehouse.layers(stored=())
                .unfinished(name)
                .transform(get_final_transform(name))
            )
        return _summarize_merge(name, warehouse.table(name), rebuilt_df)

    return union_all(
        run_parallel(spark, reconcile_table, (*SILVER, *STAR_TABLES)).values()
    )


def _summarize_merge(name: str, table: Table, rebuilt_df: DataFrame) -> DataFrame:
    """Summarize how a table differs from its first version and from a full rebuild."""
    initial = table.version(1)
    current = table.current()
    key = KEYS.get(name, "date_sk")
    # Data files are immutable, so folders shared by both versions contain no changed rows.
    old_dirs = set(initial.folders)
    new_dirs = set(current.folders)
    before_df, after_df = (
        df.select(key, row_hash(df).alias("content"))
        for df in (
            table.read(initial, old_dirs - new_dirs),
            table.read(current, new_dirs - old_dirs),
        )
    )
    actions = ("inserted", "updated", "deleted")
    change_counts_df = label_changes(before_df, after_df, [key], "fate").agg(
        F.lit(name).alias("table_name"),
        *(
            F.count_if(F.col("fate") == action).alias(f"rows_{action}")
            for action in actions
        ),
    )
    merged_df = table.read(current)
    amount_cols = {"line_total", "amount"} & {*merged_df.columns}
    total = (
        money_sum(*amount_cols) if amount_cols else F.lit(None).cast(REPORT_MONEY_TYPE)
    )
    totals_df = merged_df.agg(
        F.count("*").alias("row_count"), total.alias("amount_total")
    )
    mismatch_count = count_mismatched_rows(merged_df, rebuilt_df).scalar()
    return change_counts_df.crossJoin(totals_df).withColumn(
        "rows_differing", mismatch_count
    )
