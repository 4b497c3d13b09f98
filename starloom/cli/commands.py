"""Subcommand handlers. Their docstrings are used as help text, and results are printed as JSON."""

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.audits import queries as audits
from starloom.jobs import control, load, publish, refresh, tiers
from starloom.jobs.history import load_customer_history
from starloom.jobs.merge import merge_layers
from starloom.jobs.quarantine import quarantine_invalid, quarantine_unloadable
from starloom.jobs.repair import repair_bronze
from starloom.jobs.run import RunReport, run_warehouse, set_up, take_over
from starloom.jobs.warehouse import Warehouse
from starloom.matching import queries as matching
from starloom.models import queries as models
from starloom.plans import queries as plans
from starloom.plans.gold import Calendar
from starloom.reports import queries as reports
from starloom.sources.base import Source
from starloom.sources.catalog import CatalogSource
from starloom.sources.database import DatabaseSource, ReadPlan
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, SCHEMAS
from starloom.streaming.change_log import follow_customer_history, log_changes
from starloom.streaming.job import StreamJob
from starloom.streaming.monitoring import count_hourly_changes, match_prompt_payments
from starloom.streaming.tables import build_upsert_stream

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, reports, audits, matching, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@dataclass(frozen=True)
class Invocation:
    """The Spark session, parsed arguments, and configured warehouse and source for a command."""

    spark: SparkSession
    options: Namespace

    @property
    def calendar(self) -> Calendar | None:
        return self.options.calendar and Calendar(*self.options.calendar)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark,
            self.options.warehouse,
            calendar=self.calendar,
            partition_fact=self.options.partition_fact,
        )

    @cached_property
    def source(self) -> Source:
        options = self.options
        custom_schemas = {
            name: StructType.fromDDL(ddl) for name, ddl in options.schemas.items()
        }
        source_kwargs = {"schemas": SCHEMAS | custom_schemas, "names": options.names}
        if options.source.startswith("jdbc:"):
            return DatabaseSource(
                self.spark,
                options.source,
                options.jdbc_properties,
                namespace=options.jdbc_schema,
                plan=ReadPlan(
                    options.connections, options.fetch_size, options.balanced
                ),
                **source_kwargs,
            )
        if options.source.startswith("catalog:"):
            return CatalogSource(
                self.spark, options.source.removeprefix("catalog:"), **source_kwargs
            )
        return FolderSource(self.spark, options.source, **source_kwargs)

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over a table's files in the landing directory."""
        landing_source = FolderSource(self.spark, self.options.landing)
        landing_source = self.warehouse.declarations.applied_to(landing_source)
        return landing_source.stream(table, self.options.files_per_batch)

    def keep_up(self, job: StreamJob) -> None:
        """Run a streaming job until stopped, or until caught up if no trigger interval is set."""
        job.start(self.options.every).awaitTermination()

    def deliver(self, df: DataFrame) -> None:
        """Write all rows to the output directory, or show the first few if none is given."""
        if self.options.output:
            df.write.format(self.options.format).option("header", True).save(
                self.options.output
            )
        else:
            df.show(self.options.show, truncate=False)


def setup(call: Invocation) -> list[control.ControlEntry]:
    """Create the layers and register sources for the initial load (default: the shop tables)."""
    control_df = control.build_default_control(call.spark)
    if call.options.control:
        control_df = control.read_control(call.spark, call.options.control)
    setup_fn = take_over if call.options.keep_watermarks else set_up
    setup_fn(call.warehouse, call.source, control_df, call.options.catalog_prefix)
    return status(call)


def add_source(call: Invocation) -> list[control.ControlEntry]:
    """Register a new source from its control row; its schema is recorded on the first load."""
    call.warehouse.control.add(control.ControlEntry.from_json(call.options.control_row))
    return status(call)


def status(call: Invocation) -> list[control.ControlEntry]:
    """List the control rows with their watermarks."""
    return list(call.warehouse.control.entries().values())


def configure(call: Invocation) -> control.ControlEntry:
    """Enable or disable a source, or rewind its watermark."""
    control_table = call.warehouse.control
    options = call.options
    if options.active is not None:
        control_table.set_active(options.table, options.active)
    if options.rewind_to:
        control_table.rewind(options.table, options.rewind_to)
    return control_table.entry(options.table)


def run(call: Invocation) -> RunReport:
    """Load every tier into bronze, then update silver and gold."""
    return run_warehouse(
        call.warehouse,
        call.source,
        merge=call.options.merge,
        lookback=call.options.lookback,
        expected_tiers=call.options.tiers,
    )


def tier_tables(call: Invocation) -> list[str]:
    """List a tier's active tables as JSON control rows, one per load-table call."""
    return control.serialize_tier_control_rows(
        call.warehouse.control.read(), call.options.tier
    )


def load_tier(call: Invocation) -> list[load.LoadReport]:
    """Load the active tables of one tier into bronze."""
    options = call.options
    return tiers.load_tier(
        call.warehouse, call.source, options.tier, lookback=options.lookback
    )


def load_table(call: Invocation) -> dict[str, object]:
    """Load the table specified by a JSON control row into bronze."""
    control_row = call.options.control_row
    lookback = call.options.lookback
    return json.loads(
        load.load_control_row(
            call.warehouse, call.source, control_row, lookback=lookback
        )
    )


def catch_up(call: Invocation) -> list[load.LoadReport]:
    """Load a source's backlog in batches, committing each batch with its watermark."""
    return list(
        load.load_in_batches(
            call.warehouse, call.source, call.options.table, call.options.span
        )
    )


def sync_deletes(call: Invocation) -> dict[str, int]:
    """Soft-delete bronze rows whose keys no longer exist in the source."""
    return {
        "marks_changed": load.sync_deletes(
            call.warehouse, call.source, call.options.table
        )
    }


def repair(call: Invocation) -> None:
    """Run a full comparison of bronze with the sources, then repair and list mismatched rows."""
    call.deliver(repair_bronze(call.warehouse, call.source))


def refresh_silver(call: Invocation) -> dict[str, int]:
    """Rebuild the silver tables from bronze."""
    return refresh.refresh_silver(call.warehouse)


def refresh_gold(call: Invocation) -> dict[str, int]:
    """Rebuild the dimension and fact tables from silver."""
    return refresh.refresh_gold(call.warehouse)


def merge(call: Invocation) -> dict[str, int]:
    """Merge bronze changes into silver and gold."""
    return merge_layers(call.warehouse)


def flatten(call: Invocation) -> dict[str, int]:
    """Rebuild the denormalized table of order lines with customer, product and date attributes."""
    return {refresh.SALES_WIDE: refresh.refresh_sales_wide(call.warehouse)}


def merge_history(call: Invocation) -> dict[str, int]:
    """Merge source changes since the last run into the SCD Type 2 customer history."""
    version = load_customer_history(call.warehouse, call.source, call.options.lookback)
    return {"periods": version.row_count}


def quarantine(call: Invocation) -> dict[str, dict[str, int]]:
    """Quarantine unloadable source rows and bronze rows that fail silver validation."""
    rejects_by_stage = {
        "source": quarantine_unloadable(call.warehouse, call.source),
        "silver": quarantine_invalid(call.warehouse, call.warehouse.layers()),
    }
    return {
        stage: {table: df.count() for table, df in rejects.items()}
        for stage, rejects in rejects_by_stage.items()
    }


def follow(call: Invocation) -> None:
    """Stream a table's incoming files into bronze and its derived tables."""
    table = call.options.table
    call.keep_up(
        build_upsert_stream(
            call.warehouse, call.stream(table), table, call.options.derive
        )
    )


def follow_log(call: Invocation) -> None:
    """Stream a table's incoming files into a deduplicated change log."""
    table = call.options.table
    call.keep_up(log_changes(call.warehouse, call.stream(table), table))


def follow_history(call: Invocation) -> None:
    """Stream customer changes into the customer history, handling late-arriving records."""
    call.keep_up(follow_customer_history(call.warehouse, call.stream(CUSTOMERS)))


def monitor_orders(call: Invocation) -> None:
    """Count streamed order changes per hour and status."""
    call.keep_up(count_hourly_changes(call.warehouse, call.stream(ORDERS)))


def monitor_payments(call: Invocation) -> None:
    """Join the order and payment streams to identify orders paid within an hour."""
    call.keep_up(
        match_prompt_payments(
            call.warehouse, call.stream(ORDERS), call.stream(PAYMENTS)
        )
    )


def query(call: Invocation) -> None:
    """Run a report, audit or model on a warehouse or a directory of source tables."""
    options = call.options
    query_fn = QUERIES[call.options.name]
    optional_args = dict(
        calendar=call.calendar, year=options.year, model_folder=options.model_folder
    )
    query_kwargs = {
        name: value for name, value in optional_args.items() if value is not None
    }
    if (
        unsupported_args := query_kwargs.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        raise SystemExit(
            f"starloom: {options.name} takes no {', '.join(sorted(unsupported_args))}"
        )
    call.deliver(query_fn(call.spark, options.folder, **query_kwargs))


def sql(call: Invocation) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    publish.create_views(call.warehouse)
    call.deliver(call.spark.sql(call.options.statement))


def publish_layer(call: Invocation) -> list[str]:
    """Register the current snapshots of a layer's tables as views in the session catalog."""
    return publish.publish_layer(
        call.warehouse, call.options.layer, call.options.namespace
    )
