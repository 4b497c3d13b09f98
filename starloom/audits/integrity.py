"""Row count reconciliation and referential integrity checks from sources to the fact table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.frames import union_all
from starloom.functions.numbers import money_sum
from starloom.operators.diff import column_changed, join_snapshots
from starloom.operators.latest import has_key_and_timestamp
from starloom.operators.lookup import flag_key_exists
from starloom.operators.validity import is_valid
from starloom.plans.gold import Calendar
from starloom.plans.layers import Layers
from starloom.plans.silver import VALIDITY_RULES
from starloom.sources.schemas import (
    CHANGED_AT,
    ORDER_ITEMS,
    ORDERS,
    get_foreign_keys,
    get_primary_key,
)


def reconcile(source_dfs: Mapping[str, DataFrame], layers: Layers) -> DataFrame:
    """Reconcile source row counts for orders, items and payments across layers.

    Each row counts as unloadable, superseded by another version, invalid, valid but unmatched, or
    in the fact table. Reaching the fact table requires both a valid order row and a valid item.
    """
    source_counts_df = union_all(
        df.agg(
            F.lit(name).alias("source_table"),
            F.count("*").alias("source_rows"),
            F.count_if(has_key_and_timestamp(get_primary_key(name))).alias("loadable"),
        )
        for name, df in source_dfs.items()
    )
    bronze_df = union_all(
        layers[name].select(
            F.lit(name).alias("source_table"),
            "order_id",
            is_valid(rules).alias("is_valid"),
        )
        for name, rules in VALIDITY_RULES.items()
    )
    per_order_df = bronze_df.groupBy("order_id").agg(
        *map(_count_current_and_valid, VALIDITY_RULES)
    )
    is_in_fact = (F.col(f"{ORDERS}.valid") > 0) & (F.col(f"{ORDER_ITEMS}.valid") > 0)
    totals = (
        F.struct(
            F.lit(name).alias("source_table"),
            F.sum(f"{name}.current").alias("current"),
            F.sum(f"{name}.valid").alias("valid"),
            F.sum(F.when(is_in_fact, F.col(f"{name}.valid"))).alias("in_fact_rows"),
        )
        for name in VALIDITY_RULES
    )
    layer_counts_df = per_order_df.agg(F.array(*totals).alias("tables")).select(
        F.inline("tables")
    )
    return (
        source_counts_df.join(layer_counts_df, "source_table")
        .fillna(0)
        .selectExpr(
            "source_table",
            "source_rows",
            "source_rows - loadable AS unloadable_rows",
            "loadable - current AS superseded_rows",
            "current - valid AS invalid_rows",
            "valid - in_fact_rows AS unmatched_rows",
            "in_fact_rows",
        )
    )


def audit_orphan_references(layers: Layers) -> DataFrame:
    """Count null and orphaned references for each foreign key between bronze tables."""
    return union_all(
        count_orphans(layers[child], layers[parent], get_primary_key(parent)).select(
            F.lit(child).alias("child_table"),
            F.lit(get_primary_key(parent)).alias("child_column"),
            "*",
        )
        for child, parent in get_foreign_keys()
    )


def count_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting all child rows, those with a null ``key``, and orphans.

    Child rows are pre-aggregated by key, so a hot key contributes only one row to the join.
    """
    child_counts_df = child_df.groupBy(key).agg(F.count("*").alias("rows"))
    parent_keys_df = parent_df.select(key, F.lit(True).alias("exists"))
    is_orphan = F.isnotnull(key) & F.isnull("exists")
    counts_df = child_counts_df.join(parent_keys_df, key, "left").agg(
        F.sum("rows").alias("child_rows"),
        F.sum(F.when(F.isnull(key), F.col("rows"))).alias("null_rows"),
        F.sum(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("missing_parents"),
    )
    return counts_df.fillna(0)


def audit_star_integrity(
    order_lines_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Report order lines missing a dimension row, and revenue lost to inner joins, by month."""
    flagged_df = flag_key_exists(
        order_lines_df, customers_df, "customer_id", "has_customer"
    )
    flagged_df = flag_key_exists(flagged_df, products_df, "product_id", "has_product")
    no_customer = ~F.col("has_customer")
    no_product = ~F.col("has_product")
    no_date = ~calendar.covers("order_date").eqNullSafe(True)
    revenue_at_risk = F.when(no_customer | no_product | no_date, F.col("line_total"))
    return flagged_df.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("line_count"),
        F.count_if(no_customer).alias("no_customer"),
        F.count_if(no_product).alias("no_product"),
        F.count_if(no_date).alias("no_date"),
        money_sum("line_total").alias("revenue"),
        money_sum(revenue_at_risk).alias("revenue_at_risk"),
    )


def find_grain_violations(order_lines_df: DataFrame) -> DataFrame:
    """Return the (order, product) pairs that appear on more than one order line."""
    return (
        order_lines_df.where(F.isnotnull("product_id"))
        .groupBy("order_id", "product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("price").alias("distinct_prices"),
            F.sum("qty").alias("units"),
            money_sum("line_total").alias("revenue"),
            F.min("order_item_id").alias("first_item_id"),
        )
        .where("line_count > 1")
    )


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, key: str, shown: Sequence[str]
) -> DataFrame:
    """Return the keys inserted, updated or deleted between two snapshots of a bronze table.

    Updates list their ``changed_columns``; a new change timestamp alone is not an update. The
    output includes the old and new values of the ``shown`` columns.
    """
    compare_cols = [name for name in after_df.columns if name not in (key, CHANGED_AT)]
    changed_cols = F.concat_ws(
        ",", *(F.when(column_changed(name), name) for name in compare_cols)
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(changed_cols != "", "update")
    )
    value_cols = (
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in shown
        for side in ("old", "new")
    )
    return (
        join_snapshots(before_df, after_df, [key])
        .withColumn("change_type", change_type)
        .where(F.isnotnull("change_type"))
        .withColumn(
            "changed_columns", F.when(F.col("change_type") == "update", changed_cols)
        )
        .select(key, "change_type", "changed_columns", *value_cols, f"new.{CHANGED_AT}")
    )


def _count_current_and_valid(source_table: str) -> Column:
    in_table = F.col("source_table") == source_table
    return F.struct(
        F.count_if(in_table).alias("current"),
        F.count_if(in_table & F.col("is_valid")).alias("valid"),
    ).alias(source_table)
