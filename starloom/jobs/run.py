"""Set up a warehouse and run the pipeline from the sources to the star schema."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.instants import timestamp_literal
from starloom.jobs.control import (
    INITIAL_WATERMARK,
    ControlEntry,
    collect_control_entries,
    build_default_control,
)
from starloom.jobs.load import LoadReport, restore_bronze, verified_source
from starloom.jobs.merge import merge_layers
from starloom.jobs.refresh import refresh_dim_date, refresh_gold, refresh_silver
from starloom.jobs.tiers import EXPECTED_TIERS, load_all_tiers
from starloom.jobs.warehouse import Warehouse
from starloom.parallel import run_parallel
from starloom.plans.gold import DEFAULT_DATE_RANGE
from starloom.sources.base import Source


@dataclass(frozen=True)
class RunReport:
    """A run's bronze load reports and the resulting row count of every table."""

    loads: list[LoadReport]
    row_counts: dict[str, int]


def set_up(
    warehouse: Warehouse,
    source: Source,
    control: DataFrame | None = None,
    catalog_prefix: str | None = None,
) -> None:
    """Create the layers and register each source as active, with the initial watermark.

    ``control`` lists the sources and defaults to the shop tables. Nothing is written unless all
    sources match their declared schemas, which are stored for later jobs. With a
    ``catalog_prefix``, every job keeps its tables current in the schemas ``<prefix>_bronze``,
    ``_silver`` and ``_gold``. Rerunning setup replaces the control rows and preserves loaded data.
    """
    if control is None:
        control = build_default_control(warehouse.spark)
    initial_control_df = control.withColumns(
        {
            "last_loaded_ts": timestamp_literal(INITIAL_WATERMARK),
            "is_active": F.lit(True),
        }
    )
    _register_sources(warehouse, source, initial_control_df, catalog_prefix)


def take_over(
    warehouse: Warehouse,
    source: Source,
    control: DataFrame,
    catalog_prefix: str | None = None,
) -> None:
    """Like ``set_up``, but keep the control rows' watermarks and backfill bronze up to them."""
    entries = _register_sources(warehouse, source, control, catalog_prefix)
    run_parallel(warehouse.spark, partial(restore_bronze, warehouse, source), entries)


def run_warehouse(
    warehouse: Warehouse,
    source: Source,
    *,
    merge: bool = False,
    lookback: timedelta = timedelta(0),
    expected_tiers: Collection[int] = EXPECTED_TIERS,
) -> RunReport:
    """Load every tier into bronze, then update silver followed by gold.

    Silver and gold are fully rebuilt, or updated incrementally if ``merge`` is set. A failing
    stage raises before the next one starts, and a rerun resumes from the stored state.
    """
    loads = load_all_tiers(
        warehouse, source, lookback=lookback, expected_tiers=expected_tiers
    )
    row_counts = {
        name: bronze.table.current().row_count
        for name, bronze in warehouse.bronze_tables().items()
    }
    if merge:
        row_counts |= merge_layers(warehouse)
    else:
        row_counts |= refresh_silver(warehouse)
        row_counts |= refresh_gold(warehouse)
    return RunReport(loads, row_counts)


def _register_sources(
    warehouse: Warehouse, source: Source, control: DataFrame, catalog_prefix: str | None
) -> list[ControlEntry]:
    entries = collect_control_entries(control)
    verified = run_parallel(
        warehouse.spark, partial(verified_source, source), entries.values()
    )
    schemas = {
        table: verified[entry].declared_schema(table)
        for table, entry in entries.items()
    }
    warehouse.create_layers()
    warehouse.declarations.store(source.declaring(schemas), entries, catalog_prefix)
    warehouse.control.register(control)
    if warehouse.calendar != DEFAULT_DATE_RANGE:
        refresh_dim_date(warehouse)
    return list(entries.values())
