"""Run the silver and gold jobs on a directory of source tables, each in a temporary warehouse.

The merge queries replay the source in two steps: an initial build from the rows written before
``cutoff``, followed by an incremental merge of the later rows.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.frames import create_empty_df, records_to_df, union_all
from starloom.functions.instants import timestamp_literal
from starloom.functions.numbers import money_sum, coalesce_zero
from starloom.jobs.fact import fill_missing_keys, rebuild_day_partition
from starloom.jobs.history import CUSTOMER_HISTORY, merge_customer_history
from starloom.jobs.merge import merge_table
from starloom.jobs.quarantine import quarantine_invalid, union_rejects
from starloom.jobs.refresh import (
    SALES_WIDE,
    refresh_gold,
    refresh_sales_wide,
    refresh_silver,
)
from starloom.jobs.warehouse import Warehouse, open_layers
from starloom.operators.diff import column_changed, label_changes, join_snapshots
from starloom.operators.lookup import flag_key_exists
from starloom.operators.selection import Selection
from starloom.parallel import run_parallel
from starloom.plans.gold import Calendar, aggregate_fact_by_order, lacks_dimension_key
from starloom.plans.layers import (
    SILVER,
    Layers,
    is_range_partitioned,
    get_final_transform,
    get_source_tables,
)
from starloom.plans.silver import UNKNOWN_STATUS
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import (
    CATEGORIES,
    CHANGED_AT,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SCHEMAS,
)
from starloom.storage.scratch import pin
from starloom.storage.table import Table

DEFAULT_CUTOFF = datetime(2026, 12, 1, tzinfo=UTC)
TWO_YEAR_CALENDAR = Calendar(date(2026, 1, 1), date(2027, 12, 31))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze and report row count, flagged rows and total amount per table."""
    warehouse = Warehouse.temporary(spark)
    _upsert_bronze(warehouse, FolderSource(spark, data_dir), SILVER, F.lit(True))
    refresh_silver(warehouse)

    layers = warehouse.layers()
    named_categories_df = layers[CATEGORIES].where(F.isnotnull("category_name"))
    products_df = flag_key_exists(
        layers["silver_products"], named_categories_df, "category_id", "is_named"
    )
    no_flag, zero_amount = F.lit(False), F.lit(0)
    metric_inputs = {
        "silver_customers": (
            layers["silver_customers"],
            F.col("is_city_missing"),
            zero_amount,
        ),
        "silver_products": (products_df, ~F.col("is_named"), zero_amount),
        "silver_orders": (
            layers["silver_orders"],
            F.col("status") == UNKNOWN_STATUS,
            zero_amount,
        ),
        "silver_order_items": (
            layers["silver_order_items"],
            no_flag,
            F.col("line_total"),
        ),
        "silver_payments": (layers["silver_payments"], no_flag, F.col("amount")),
    }
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_flagged).alias("flagged_rows"),
            money_sum(amount).alias("amount_total"),
        )
        for name, (df, is_flagged, amount) in metric_inputs.items()
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from persisted silver and report per-table row counts and fact table totals."""
    warehouse = _create_silver_warehouse(spark, data_dir)
    count_records = (
        {"table_name": name, "row_count": row_count}
        for name, row_count in refresh_gold(warehouse).items()
    )
    counts_df = records_to_df(
        spark, count_records, "table_name string, row_count bigint"
    )
    totals_df = aggregate_fact_by_order(warehouse.table("fact_orders").read()).agg(
        F.lit("fact_orders").alias("table_name"),
        coalesce_zero(F.sum("unmatched_lines")).alias("unmatched_rows"),
        money_sum("revenue").alias("revenue"),
        money_sum("total_paid").alias("paid"),
    )
    return counts_df.join(totals_df, "table_name", "left")


def sales_wide_table(
    spark: SparkSession, data_dir: str, calendar: Calendar = TWO_YEAR_CALENDAR
) -> DataFrame:
    """Write the star schema using ``calendar``, then denormalise it and return the wide table."""
    warehouse = _create_silver_warehouse(spark, data_dir)
    refresh_gold(Warehouse(spark, warehouse.root, calendar=calendar))
    refresh_sales_wide(warehouse)
    return warehouse.table(SALES_WIDE).read()


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the current orders, items and payments that fail silver validation."""
    quarantined = quarantine_invalid(
        Warehouse.temporary(spark), open_layers(spark, data_dir)
    )
    return union_rejects(quarantined)


def silver_orders_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge changed orders into silver; return rows with their merge action, including deletes."""
    warehouse = Warehouse.temporary(spark)
    source = FolderSource(spark, data_dir)
    _build_then_merge(warehouse, source, "silver_orders", cutoff)
    return _get_merge_actions(warehouse, "silver_orders", "order_id")


def dim_customer_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge new and changed customers into the dimension; return rows with their merge action."""
    warehouse = Warehouse.temporary(spark)
    source = FolderSource(spark, data_dir)
    _build_then_merge(warehouse, source, "dim_customer", cutoff)
    return _get_merge_actions(warehouse, "dim_customer", "customer_id")


def dim_product_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge product and category changes into the dimension; return rows with their merge action."""
    warehouse = Warehouse.temporary(spark)
    source = FolderSource(spark, data_dir)
    _build_then_merge(warehouse, source, "dim_product", cutoff)
    return _get_merge_actions(warehouse, "dim_product", "product_id")


def dim_customer_history_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge an increment into the customer history; label periods as opened, closed or kept."""
    warehouse = Warehouse.temporary(spark)
    versions_df = FolderSource(spark, data_dir).read(CUSTOMERS)
    for batch_filter in (_before(cutoff), ~_before(cutoff)):
        merge_customer_history(warehouse, versions_df.where(batch_filter))
    actions_df = _get_merge_actions(
        warehouse, CUSTOMER_HISTORY, "customer_id", "version_no"
    )
    return actions_df.replace(
        {"inserted": "opened", "updated": "closed"}, subset="merge_action"
    )


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge changes from all five inputs into the date-partitioned fact table and return it."""
    warehouse = Warehouse.temporary(spark, partition_fact=True)
    _build_then_merge(warehouse, FolderSource(spark, data_dir), "fact_orders", cutoff)
    return warehouse.table("fact_orders").read()


def fact_partitioned_write(
    spark: SparkSession, data_dir: str, day: date = date(2026, 10, 17)
) -> DataFrame:
    """Write the fact table partitioned by order date, rebuild ``day`` and summarise each date."""
    fact_table = Warehouse.temporary(spark, partition_fact=True).table("fact_orders")
    layers = open_layers(spark, data_dir)
    fact_table.overwrite(layers["fact_orders"])
    rebuild_day_partition(fact_table, layers, day)
    return (
        aggregate_fact_by_order(fact_table.read())
        .groupBy("order_date_sk")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("order_count"),
            money_sum("revenue").alias("revenue"),
        )
    )


def late_dimension_repair(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Repair the fact table as of ``cutoff`` using late-arriving customers and products.

    Returns the post-repair state of the order lines that were missing a surrogate key.
    """
    source = FolderSource(spark, data_dir)
    cutoff_layers = Layers.of_versions(
        lambda table: source.read(table).where(_before(cutoff))
    )
    # Both the build and the repair read these tables, so materialise their current rows once.
    pinned_dfs = run_parallel(
        spark,
        lambda table: pin(cutoff_layers[table].drop(CHANGED_AT)),
        [ORDERS, ORDER_ITEMS],
    )
    current_layers = Layers.of_versions(source.read)
    fact_table = Warehouse.temporary(spark).table("fact_orders")
    # Payments do not affect surrogate keys, so skip reading them.
    input_layers = cutoff_layers.with_bronze(
        {**pinned_dfs, PAYMENTS: create_empty_df(spark, SCHEMAS[PAYMENTS])}
    )
    initial_version = fact_table.overwrite(
        input_layers.unfinished("fact_orders"),
        finish=lambda df: df.transform(get_final_transform("fact_orders")).drop(
            "total_paid"
        ),
        in_order=is_range_partitioned("fact_orders"),
        keys=input_layers.possible_keys("fact_orders"),
    )
    current_dim_sources = {
        table: current_layers[table] for table in (CUSTOMERS, PRODUCTS)
    }
    fill_missing_keys(fact_table, input_layers.with_bronze(current_dim_sources))

    incomplete_lines = Selection.pinned(
        fact_table.read(initial_version).where(lacks_dimension_key())
    )
    repaired_df = incomplete_lines.pick(fact_table.read(), "order_item_id")
    joined_df = join_snapshots(incomplete_lines.rows, repaired_df, ["order_item_id"])
    keys_filled = column_changed("customer_sk").cast("int") + column_changed(
        "product_sk"
    ).cast("int")
    return joined_df.select(
        "order_item_id",
        "new.order_id",
        "new.customer_sk",
        "new.product_sk",
        keys_filled.alias("keys_filled"),
    ).withColumn("is_complete", ~lacks_dimension_key())


def _create_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary silver-only warehouse. No merges run on it, so it needs no key ranges."""
    warehouse = Warehouse.temporary(spark)
    layers = open_layers(spark, data_dir)
    tables = {name: Table(spark, warehouse.table(name).path) for name in SILVER}
    run_parallel(spark, lambda name: tables[name].overwrite(layers[name]), SILVER)
    return warehouse


def _before(cutoff: datetime) -> Column:
    return F.col(CHANGED_AT) < timestamp_literal(cutoff)


def _upsert_bronze(
    warehouse: Warehouse,
    source: FolderSource,
    targets: Iterable[str],
    batch_filter: Column,
) -> None:
    """Upsert rows matching ``batch_filter`` into the bronze tables that ``targets`` depend on."""
    run_parallel(
        warehouse.spark,
        lambda table: warehouse.bronze(table).upsert(
            source.read(table).where(batch_filter)
        ),
        {table for target in targets for table in get_source_tables(target)},
    )


def _build_then_merge(
    warehouse: Warehouse, source: FolderSource, name: str, cutoff: datetime
) -> None:
    for batch_filter in (_before(cutoff), ~_before(cutoff)):
        _upsert_bronze(warehouse, source, [name], batch_filter)
        merge_table(warehouse, name)


def _get_merge_actions(warehouse: Warehouse, name: str, *keys: str) -> DataFrame:
    """Diff the current table against its first version, labelling rows with their merge action."""
    table = warehouse.table(name)
    return label_changes(
        table.read(table.version(1)), table.read(), keys, "merge_action"
    )
