"""Update silver and gold incrementally by merging bronze changes instead of rebuilding.

Every silver or gold row derives from one row of a driving bronze table. A merge finds the driving
rows affected by the changes, recomputes their output with the same plan as a full rebuild, and
upserts the result. If a driving row no longer produces output, such as an order whose customer is
now missing, its old target row is deleted. Large tables are only filtered by key sets of known
size, so a small change does not shuffle them.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.frames import union_all
from starloom.jobs.feed import BronzeChangeFeed
from starloom.jobs.publish import refresh_catalog_entry
from starloom.jobs.refresh import refresh_dim_date
from starloom.jobs.warehouse import Warehouse
from starloom.operators.diff import join_snapshots
from starloom.operators.selection import Selection
from starloom.parallel import run_parallel
from starloom.plans.layers import (
    GOLD,
    KEYS,
    SILVER,
    is_range_partitioned,
    get_final_transform,
    get_source_tables,
)
from starloom.plans.stock import flag_stockouts
from starloom.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    INVENTORY_LOG,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from starloom.storage.pointer import retry_when_overtaken
from starloom.storage.scratch import pin, scratch_scope
from starloom.storage.table import Version

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _MergeContext:
    """A target table and its pending bronze changes. ``stored`` reads the existing rows."""

    name: str
    feed: BronzeChangeFeed
    stored: Callable[[], DataFrame]

    def derive(self, bronze_overrides: dict[str, DataFrame]) -> DataFrame:
        """Compute the table's rows with the given bronze overrides, before the final transform."""
        return self.feed.layers.with_bronze(bronze_overrides).unfinished(self.name)


# The keys whose rows may have changed, and the recomputed rows for those keys.
_ChangeSet = tuple[DataFrame, DataFrame]


@retry_when_overtaken
@scratch_scope()
def merge_table(warehouse: Warehouse, name: str) -> Version:
    """Merge bronze changes into one silver or gold table, building it in full on the first run.

    The result matches a full rebuild, even when several jobs merge the table concurrently. Nothing
    is read or written if there are no new bronze versions.
    """
    target = warehouse.table(name)
    finalize = get_final_transform(name)
    range_partitioned = is_range_partitioned(name)
    version = target.current_or_blank(StructType())
    feed = BronzeChangeFeed(warehouse, get_source_tables(name), version.marks)
    if feed.is_first:
        df = feed.layers.unfinished(name)
        input_versions = feed.versions.values()
        version = target.overwrite(
            df, feed.marks, version, input_versions, finalize, range_partitioned
        )
    elif feed.changed_tables:
        keys_df, df = _CHANGE_SET_BUILDERS[name](
            _MergeContext(name, feed, partial(target.read, version))
        )
        version = target.replace(
            keys_df, df, feed.marks, version, finalize, range_partitioned
        )
    refresh_catalog_entry(warehouse, target)
    return version


def merge_layers(warehouse: Warehouse) -> dict[str, int]:
    """Merge all silver tables, then all gold tables, and return their row counts."""
    row_counts = {}
    for layer in (SILVER, GOLD):
        versions = run_parallel(warehouse.spark, partial(merge_table, warehouse), layer)
        row_counts |= {name: version.row_count for name, version in versions.items()}
    row_counts["dim_date"] = refresh_dim_date(warehouse)
    logger.info("silver and gold merged: %s", row_counts)
    return row_counts


def _get_row_changes(source_table: str, merge: _MergeContext) -> _ChangeSet:
    changes = merge.feed.changes[source_table]
    return changes.keys, merge.derive({source_table: changes.after})


def _get_product_changes(merge: _MergeContext) -> _ChangeSet:
    bronze = merge.feed.layers
    changes = merge.feed.changes
    category_changed_df = Selection.pinned(changes[CATEGORIES].keys).pick(
        bronze[PRODUCTS], "category_id"
    )
    products = Selection.pinned(
        changes[PRODUCTS].after.unionByName(category_changed_df).distinct()
    )
    categories_df = products.pick(bronze[CATEGORIES], "category_id")
    keys_df = changes[PRODUCTS].keys.union(products.rows.select("product_id"))
    return keys_df, merge.derive({PRODUCTS: products.rows, CATEGORIES: categories_df})


def _get_order_line_changes(merge: _MergeContext) -> _ChangeSet:
    bronze = merge.feed.layers
    changes = merge.feed.changes[ORDER_ITEMS]
    items, keys_df = changes.live, changes.keys
    if merge.feed.changed_tables != {ORDER_ITEMS}:
        affected = Selection.pinned(_get_items_with_changed_parents(merge.feed))
        items = items.union(affected)
        keys_df = keys_df.union(affected.rows.select("order_item_id"))
    orders = Selection.pinned(items.pick(bronze[ORDERS], "order_id"))
    filtered_bronze = {
        ORDER_ITEMS: items.rows,
        ORDERS: orders.rows,
        PAYMENTS: orders.pick(bronze[PAYMENTS], "order_id"),
        CUSTOMERS: orders.pick(bronze[CUSTOMERS], "customer_id"),
        PRODUCTS: items.pick(bronze[PRODUCTS], "product_id"),
        CATEGORIES: bronze[CATEGORIES].limit(0),
    }
    return keys_df, merge.derive(filtered_bronze)


def _get_items_with_changed_parents(feed: BronzeChangeFeed) -> DataFrame:
    """Return the distinct unchanged items whose fact rows may be affected by a parent change."""

    def get_inserted_or_deleted_keys(source_table: str) -> Selection:
        """Select inserted or deleted keys. Updates don't affect the fact's surrogate keys."""
        changes = feed.changes[source_table]
        (key,) = changes.keys.columns
        if source_table not in feed.changed_tables:
            return Selection(changes.keys, 0)
        key_counts_df = changes.values(key).groupBy(key).count()
        return Selection.pinned(key_counts_df.where("count = 1").select(key))

    items_df = feed.unchanged(ORDER_ITEMS)
    customers, products = run_parallel(
        items_df.sparkSession, get_inserted_or_deleted_keys, [CUSTOMERS, PRODUCTS]
    ).values()
    order_ids_df = union_all(
        [
            feed.changes[ORDERS].keys,
            feed.changes[PAYMENTS].values("order_id"),
            customers.pick(feed.layers[ORDERS], "customer_id").select("order_id"),
        ]
    )
    orders = Selection.pinned(order_ids_df.distinct())
    product_items_df = orders.spare(products.pick(items_df, "product_id"), "order_id")
    return orders.pick(items_df, "order_id").unionByName(product_items_df)


def _drop_unchanged_rows(
    revise: Callable[[_MergeContext], _ChangeSet], merge: _MergeContext
) -> _ChangeSet:
    """Drop rows identical to the stored ones, e.g. when cleaning cancels out a source change."""
    key, (keys_df, recomputed_df) = KEYS[merge.name], revise(merge)
    joined_df = join_snapshots(
        Selection.pinned(keys_df).pick(merge.stored(), key), recomputed_df, [key]
    )
    changed_df = pin(joined_df.where(~F.col("old").eqNullSafe(F.col("new"))))
    return changed_df.select(key), changed_df.where(F.isnotnull("new")).select(
        key, "new.*"
    )


@dataclass(frozen=True)
class _IncrementalAggregator:
    """Incrementally updates each group's ``total``, ``count`` and ``latest`` change timestamp.

    Subtracts the changed rows' old contributions and adds their new ones, which avoids rescanning
    a large group's history. A group is only fully re-aggregated if its latest row was removed and
    no later one was added.
    """

    source_table: str
    total: str
    count: str
    latest: str
    complete: Callable[[DataFrame], DataFrame] = lambda df: df

    def __call__(self, merge: _MergeContext) -> _ChangeSet:
        key = KEYS[merge.name]
        changes = merge.feed.changes[self.source_table]
        stored_df = merge.stored()
        affected_groups = Selection.pinned(changes.values(key).distinct())
        aggs = {
            "stored": affected_groups.pick(stored_df, key),
            "before": merge.derive({self.source_table: changes.before}),
            "after": merge.derive({self.source_table: changes.after}),
        }
        sign = F.when(F.col("part") == "before", -1).otherwise(1)
        max_ts = {
            name: F.max(F.when(F.col("part") == name, F.col(self.latest)))
            for name in aggs
        }
        latest_removed = max_ts["before"].eqNullSafe(F.max(self.latest))
        latest_replaced = (max_ts["after"] >= max_ts["stored"]).eqNullSafe(True)
        adjusted_df = pin(
            union_all(df.withColumn("part", F.lit(name)) for name, df in aggs.items())
            .groupBy(key)
            .agg(
                F.sum(sign * F.col(self.total)).alias(self.total),
                F.sum(sign * F.col(self.count)).alias(self.count),
                F.greatest(max_ts["stored"], max_ts["after"]).alias(self.latest),
                (latest_removed & ~latest_replaced).alias("is_unsure"),
            )
            .where(F.col(self.count) > 0)
        )
        groups_to_recompute = Selection.pinned(
            adjusted_df.where("is_unsure").select(key)
        )
        source_df = groups_to_recompute.pick(merge.feed.layers[self.source_table], key)
        incremental_df = self.complete(adjusted_df.where("NOT is_unsure")).to(
            stored_df.schema
        )
        return affected_groups.rows, incremental_df.unionByName(
            merge.derive({self.source_table: source_df})
        )


_CHANGE_SET_BUILDERS: dict[str, Callable[[_MergeContext], _ChangeSet]] = {
    "silver_customers": partial(_get_row_changes, CUSTOMERS),
    "silver_products": _get_product_changes,
    "silver_orders": partial(_get_row_changes, ORDERS),
    "silver_order_items": partial(_get_row_changes, ORDER_ITEMS),
    "silver_payments": partial(_get_row_changes, PAYMENTS),
    "dim_customer": partial(_drop_unchanged_rows, partial(_get_row_changes, CUSTOMERS)),
    "dim_product": partial(_drop_unchanged_rows, _get_product_changes),
    "fact_orders": _get_order_line_changes,
    "order_payments": _IncrementalAggregator(
        PAYMENTS, "total_paid", "payment_count", "last_paid_at"
    ),
    "stock_on_hand": _IncrementalAggregator(
        INVENTORY_LOG, "on_hand", "movement_count", "last_moved_at", flag_stockouts
    ),
}
MERGEABLE_TABLES = tuple(_CHANGE_SET_BUILDERS)
