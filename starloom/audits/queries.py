"""Audit queries that run on a directory of source tables.

Audits that need only current rows also accept a warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.audits import backlog, integrity, profiles
from starloom.functions.instants import timestamp_literal
from starloom.jobs.control import collect_control_entries, read_source_control
from starloom.jobs.layer_queries import DEFAULT_CUTOFF
from starloom.jobs.warehouse import resolve_artifact_warehouse, open_layers
from starloom.operators.latest import get_current_rows
from starloom.plans.gold import Calendar
from starloom.plans.layers import Layers
from starloom.plans.silver import VALIDITY_RULES
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import (
    CHANGED_AT,
    CUSTOMERS,
    INVENTORY_LOG,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)

# Join and merge keys of the large tables.
JOIN_KEYS = {
    CUSTOMERS: ("customer_id",),
    ORDERS: ("customer_id",),
    ORDER_ITEMS: ("order_id", "product_id"),
    PAYMENTS: ("order_id",),
    INVENTORY_LOG: ("product_id",),
}


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions, duplicate rows and conflicting ties in each source table."""
    return profiles.audit_keys(FolderSource(spark, data_dir).read_each())


def daily_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows written and keys inserted or updated per source table and day."""
    return profiles.compute_daily_change_volume(
        FolderSource(spark, data_dir).read_each()
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, max length and approximate distinct count for every source column."""
    return profiles.profile_columns(FolderSource(spark, data_dir).read_each())


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find key values frequent enough to skew a table's merges and joins."""
    tables = FolderSource(spark, data_dir).read_each(JOIN_KEYS)
    return profiles.hot_keys(tables, JOIN_KEYS, min_share)


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load lag and pending row count for each source table."""
    return backlog.compute_load_backlog(
        read_source_control(spark, data_dir), FolderSource(spark, data_dir)
    )


def balanced_pull_ranges(
    spark: SparkSession, data_dir: str, table: str = ORDER_ITEMS, range_count: int = 4
) -> DataFrame:
    """Split a source table's pending rows into key ranges with similar row counts."""
    entry = collect_control_entries(read_source_control(spark, data_dir))[table]
    pending_df = FolderSource(spark, data_dir).scan(entry.pending())
    return backlog.compute_balanced_ranges(pending_df, entry.primary_key, range_count)


def snapshot_changes(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return column-level changes to order items made at or after ``since``."""
    key = "order_item_id"
    versions_df = FolderSource(spark, data_dir).read(ORDER_ITEMS)
    is_before_cutoff = F.col(CHANGED_AT) < timestamp_literal(since)
    # Items without a later version cannot have changed, so exclude them from both snapshots.
    after_df = get_current_rows(versions_df.where(~is_before_cutoff), key)
    before_df = get_current_rows(versions_df.where(is_before_cutoff), key).join(
        after_df, key, "left_semi"
    )
    return integrity.diff_snapshots(before_df, after_df, key, shown=["qty", "price"])


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts for orders, items and payments from source to fact table."""
    source = FolderSource(spark, data_dir)
    return integrity.reconcile(
        source.read_each(VALIDITY_RULES), Layers.of_versions(source.read)
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the bronze tables."""
    return integrity.audit_orphan_references(open_layers(spark, data_dir))


def star_integrity_audit(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Report fact rows missing a dimension row, and their revenue, by month."""
    layers = open_layers(spark, data_dir)
    calendar = calendar or resolve_artifact_warehouse(spark, data_dir).calendar
    return integrity.audit_star_integrity(
        layers["order_lines"], layers[CUSTOMERS], layers[PRODUCTS], calendar
    )


def fact_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple fact rows for the same product."""
    return integrity.find_grain_violations(open_layers(spark, data_dir)["order_lines"])
