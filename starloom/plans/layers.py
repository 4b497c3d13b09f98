"""Which table is made from which, so that any of them can be asked for by name."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.operators.latest import get_current_rows
from starloom.plans import gold, sales, silver, stock
from starloom.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    INVENTORY_LOG,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REFUNDS,
    RETURNS,
    get_primary_key,
)


@dataclass(frozen=True)
class Derivation:
    """``build`` combines the ``inputs``; ``finish`` widens single rows, after the last shuffle.

    ``build_in_order`` gives the rows of ``build`` so that a table in key ranges can take them as
    they come. Unlike ``build``, it may run jobs.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows
    build_in_order: Callable[..., DataFrame] | None = None


SILVER = {
    "silver_customers": Derivation(silver.standardise_customers, (CUSTOMERS,)),
    "silver_products": Derivation(silver.clean_products, (PRODUCTS, CATEGORIES)),
    "silver_orders": Derivation(silver.clean_orders, (ORDERS,)),
    "silver_order_items": Derivation(silver.clean_order_items, (ORDER_ITEMS,)),
    "silver_payments": Derivation(silver.clean_payments, (PAYMENTS,)),
}
GOLD = {
    "dim_customer": Derivation(gold.build_dim_customer, ("silver_customers",)),
    "dim_product": Derivation(gold.build_dim_product, ("silver_products",)),
    "fact_orders": Derivation(
        gold.join_fact_lines,
        (
            "silver_orders",
            "silver_order_items",
            "silver_payments",
            "dim_customer",
            "dim_product",
        ),
        gold.with_surrogate_keys,
        gold.join_fact_lines_in_order,
    ),
}
SUMMARIES = {
    "order_payments": Derivation(sales.order_payments, ("silver_payments",)),
    "stock_on_hand": Derivation(stock.stock_on_hand, (INVENTORY_LOG,)),
}
_VIEWS = {
    "order_lines": Derivation(
        sales.order_lines, ("silver_orders", "silver_order_items")
    ),
    "categorised_lines": Derivation(
        sales.categorised_lines, ("order_lines", "silver_products")
    ),
    "sold_orders": Derivation(
        sales.sold_orders, ("silver_orders", "silver_order_items")
    ),
    "order_receipts": Derivation(
        sales.order_receipts, ("silver_orders", "silver_payments", RETURNS, REFUNDS)
    ),
}
_DERIVED = SILVER | GOLD | SUMMARIES | _VIEWS

# The column by which each stored table is merged into.
KEYS = {
    "silver_customers": "customer_id",
    "silver_products": "product_id",
    "silver_orders": "order_id",
    "silver_order_items": "order_item_id",
    "silver_payments": "payment_id",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "fact_orders": "order_item_id",
    "order_payments": "order_id",
    "stock_on_hand": "product_id",
    "dim_customer_history": "customer_id",
    "hourly_order_changes": "hour_start",
}


def get_source_tables(name: str) -> list[str]:
    """The source tables on which a table depends."""
    if name not in _DERIVED:
        return [name]
    return sorted(
        {
            source
            for parent in _DERIVED[name].inputs
            for source in get_source_tables(parent)
        }
    )


def get_final_transform(name: str) -> Callable[[DataFrame], DataFrame]:
    """The last step of a derived table, which works on single rows."""
    return _DERIVED[name].finish


def is_range_partitioned(name: str) -> bool:
    """Whether a derived table's unfinished rows are already distributed by key range."""
    return _DERIVED[name].build_in_order is not None


class Layers:
    """Lazy access to every table by name. A source table's name stands for its bronze rows.

    ``read`` supplies the bronze tables and those listed in ``stored``; the rest are derived.
    """

    def __init__(self, read: Callable[[str], DataFrame], stored: Collection[str] = ()):
        self._read = read
        self._stored = stored
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of_versions(cls, read_versions: Callable[[str], DataFrame]) -> "Layers":
        """Layers derived straight from raw source rows, with nothing stored in between."""
        return cls(
            lambda table: get_current_rows(read_versions(table), get_primary_key(table))
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._resolve(name)
        return self._frames[name]

    def with_bronze(self, replacements: Mapping[str, DataFrame]) -> "Layers":
        """Layers derived from the same bronze tables, except for the given ones."""
        return Layers(
            lambda table: replacements[table] if table in replacements else self[table]
        )

    def unfinished(self, name: str) -> DataFrame:
        """A derived table's rows before ``finish_of`` it, for a writer that arranges them."""
        derivation = _DERIVED[name]
        return (derivation.build_in_order or derivation.build)(*self._inputs(name))

    def possible_keys(self, name: str) -> DataFrame:
        """The keys that a derived table can have, found without joining its inputs."""
        key = KEYS[name]
        return next(rows for rows in self._inputs(name) if key in rows.columns).select(
            key
        )

    def _inputs(self, name: str) -> list[DataFrame]:
        return [self[parent] for parent in _DERIVED[name].inputs]

    def _resolve(self, name: str) -> DataFrame:
        if name in self._stored or name not in _DERIVED:
            return self._read(name)
        return (
            _DERIVED[name]
            .build(*self._inputs(name))
            .transform(get_final_transform(name))
        )
