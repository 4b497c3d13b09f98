"""Full refresh of the silver and gold layers."""

import logging
from collections import ChainMap

from pyspark.sql import DataFrame

from starloom.jobs.feed import BronzeChangeFeed
from starloom.jobs.publish import refresh_catalog_entry
from starloom.jobs.warehouse import STAR_TABLES, Warehouse
from starloom.parallel import run_parallel
from starloom.plans.gold import build_dim_date, flatten_star
from starloom.plans.layers import (
    GOLD,
    SILVER,
    Layers,
    is_range_partitioned,
    get_final_transform,
    get_source_tables,
)
from starloom.settings import get_max_broadcast_keys

SALES_WIDE = "sales_wide"
# A dimension row, including its string columns, uses about as much memory as this many keys.
_KEYS_PER_DIMENSION_ROW = 20

logger = logging.getLogger(__name__)


def refresh_silver(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild every silver table from stored bronze, and return the row counts written."""

    def rebuild_table(name: str) -> int:
        feed = BronzeChangeFeed(warehouse, get_source_tables(name))
        df = feed.layers[name]
        input_versions = feed.versions.values()
        return _replace(warehouse, name, df, marks=feed.marks, inputs=input_versions)

    row_counts = run_parallel(warehouse.spark, rebuild_table, SILVER)
    logger.info("silver refreshed: %s", row_counts)
    return row_counts


def refresh_gold(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild the dimension and fact tables from stored silver, and return their row counts."""
    versions = {name: warehouse.table(name).current() for name in SILVER}
    layers = Layers(
        lambda name: warehouse.table(name).read(versions[name]), stored=SILVER
    )
    # Gold reflects the same bronze versions as silver, so a later merge can start from them.
    bronze_versions = ChainMap(*(version.marks for version in versions.values()))

    def rebuild_table(name: str) -> int:
        if name == "dim_date":
            return refresh_dim_date(warehouse)
        input_versions = [
            versions[table] for table in GOLD[name].inputs if table in versions
        ]
        return _replace(
            warehouse,
            name,
            layers.unfinished(name),
            marks=bronze_versions,
            inputs=input_versions,
            finish=get_final_transform(name),
            in_order=is_range_partitioned(name),
            keys=layers.possible_keys(name),
        )

    row_counts = run_parallel(warehouse.spark, rebuild_table, STAR_TABLES)
    logger.info("gold refreshed: %s", row_counts)
    return row_counts


def refresh_dim_date(warehouse: Warehouse) -> int:
    """Rebuild the date dimension for the warehouse's date range, and return its row count."""
    dates_df = build_dim_date(warehouse.spark, warehouse.calendar)
    return _replace(warehouse, "dim_date", dates_df)


def refresh_sales_wide(warehouse: Warehouse) -> int:
    """Rebuild the denormalized order lines from the stored star schema; return the row count."""
    star_dfs = {name: warehouse.table(name).read() for name in STAR_TABLES}
    # Spark decides whether to broadcast from file size, which is several times below memory size.
    max_broadcast_rows = (
        get_max_broadcast_keys(warehouse.spark) // _KEYS_PER_DIMENSION_ROW
    )
    for name in ("dim_customer", "dim_product"):
        if warehouse.table(name).current().row_count > max_broadcast_rows:
            star_dfs[name] = star_dfs[name].hint("merge")
    return _replace(warehouse, SALES_WIDE, flatten_star(**star_dfs))


def _replace(warehouse: Warehouse, name: str, df: DataFrame, **options) -> int:
    table = warehouse.table(name)
    version = table.overwrite(df, **options)
    refresh_catalog_entry(warehouse, table)
    return version.row_count
