"""Targeted repairs of the fact table."""

from datetime import date

from pyspark.sql import functions as F

from starloom.functions.keys import date_key
from starloom.operators.lookup import semi_join, lookup
from starloom.plans.gold import lacks_dimension_key
from starloom.plans.layers import Layers
from starloom.sources.schemas import ORDER_ITEMS, ORDERS, PAYMENTS
from starloom.storage.pointer import retry_when_overtaken
from starloom.storage.scratch import pin, scratch_scope
from starloom.storage.table import Table, Version


def rebuild_day_partition(fact: Table, layers: Layers, order_date: date) -> Version:
    """Recompute the fact rows for one order date from bronze and overwrite them."""
    orders_df = layers[ORDERS].where(F.col("order_date") == order_date)
    payments_df = semi_join(layers[PAYMENTS], orders_df, "order_id")
    lines_df = layers.with_bronze({ORDERS: orders_df, PAYMENTS: payments_df})[
        "fact_orders"
    ]
    return fact.replace_where(
        F.col("order_date_sk") == date_key(F.lit(order_date)), lines_df
    )


@retry_when_overtaken
def fill_missing_keys(fact: Table, layers: Layers) -> Version:
    """Backfill null surrogate keys for late-arriving customers and products.

    Existing keys never change, and only partitions with repaired rows are rewritten. If another
    job modifies the fact table concurrently, the repair is retried against the new version.
    """
    base_version = fact.current()
    fact_df = fact.read(base_version)
    lines_df = fact_df.where(lacks_dimension_key()).join(
        layers[ORDER_ITEMS].select("order_item_id", "product_id"),
        "order_item_id",
        "left",
    )
    lines_df = lookup(
        lines_df, layers[ORDERS].select("order_id", "customer_id"), "order_id"
    )
    is_repaired = F.lit(False)
    filled_keys = {}
    for dimension in ("customer", "product"):
        natural_key = f"{dimension}_id"
        sk_col = f"{dimension}_sk"
        lookup_col = f"{dimension}_found"
        dim_keys_df = layers[f"dim_{dimension}"].select(
            natural_key, F.col(sk_col).alias(lookup_col)
        )
        lines_df = lookup(lines_df, dim_keys_df, natural_key)
        is_repaired |= F.isnull(sk_col) & F.isnotnull(lookup_col)
        filled_keys[sk_col] = F.coalesce(sk_col, lookup_col)
    with scratch_scope():
        repaired_df = pin(
            lines_df.where(is_repaired)
            .withColumns(filled_keys)
            .select(*fact_df.columns)
        )
        return fact.replace(
            repaired_df.select("order_item_id"), repaired_df, base=base_version
        )
