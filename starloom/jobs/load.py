"""Generic incremental loader: extract changed rows, upsert them and advance the watermark."""

import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from starloom.functions.instants import END_OF_TIME, MICROSECOND
from starloom.jobs.catalog_target import (
    bootstrap_from_catalog,
    is_catalog_target,
    sync_catalog_table,
)
from starloom.jobs.control import ControlEntry, UnknownSourceError
from starloom.jobs.publish import refresh_catalog_entry
from starloom.jobs.quarantine import unplaceable_rows
from starloom.jobs.warehouse import Warehouse
from starloom.sources.base import Increment, SchemaMismatchError, Source
from starloom.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load.

    ``rows_loaded`` counts every extracted row, including duplicates and the ``rows_rejected`` for a
    null key. ``first_ts`` is the earliest change timestamp extracted, and ``last_loaded_ts`` is the
    watermark after the load.
    """

    source_table: str
    rows_loaded: int
    rows_rejected: int
    keys_inserted: int
    keys_updated: int
    target_rows: int
    first_ts: datetime | None
    last_loaded_ts: datetime

    def to_json(self) -> str:
        return json.dumps(vars(self), default=datetime.isoformat)


def load_table(
    warehouse: Warehouse,
    source: Source,
    entry: ControlEntry,
    *,
    lookback: timedelta = timedelta(0),
    before: datetime | None = None,
) -> LoadReport:
    """Load the rows that changed after the entry's watermark, and before ``before`` if given.

    ``lookback`` re-reads a window before the watermark to pick up late-arriving rows. The watermark
    is committed last and upserts are idempotent, so a load that fails at any point can be rerun.
    A source that does not match its declared schema is rejected before anything is written.
    """
    increment = entry.increment(entry.last_loaded_ts - lookback, before)
    report = store_increment(warehouse, source, entry, increment)
    if report.last_loaded_ts > entry.last_loaded_ts:
        warehouse.control.advance(entry.source_table, report.last_loaded_ts)
    logger.info("loaded: %s", report.to_json())
    return report


def load_control_row(
    warehouse: Warehouse,
    source: Source,
    control_row: str,
    *,
    lookback: timedelta = timedelta(0),
) -> str:
    """Load one table from a scheduler's JSON control row and return the report as JSON.

    The source must be registered in the control table so that its watermark can be saved.
    """
    entry = ControlEntry.from_json(control_row)
    if entry.source_table not in warehouse.control.entries():
        raise UnknownSourceError(entry.source_table)
    return load_table(warehouse, source, entry, lookback=lookback).to_json()


def load_in_batches(
    warehouse: Warehouse, source: Source, source_table: str, span: timedelta
) -> Iterator[LoadReport]:
    """Process a backlog in batches, each covering ``span`` from the earliest pending change.

    Each batch and its watermark are committed before the report is yielded, so the caller can stop
    at any point and resume with a later call.
    """
    if span <= timedelta(0):
        raise ValueError("span must be positive")
    while True:
        entry = warehouse.control.entry(source_table)
        batch_start = resolve_declared_source(warehouse, source, entry).first_change(
            entry.pending()
        )
        if batch_start is None:
            return
        batch_end = batch_start + span if span <= END_OF_TIME - batch_start else None
        yield load_table(warehouse, source, entry, before=batch_end)


def restore_bronze(warehouse: Warehouse, source: Source, entry: ControlEntry) -> None:
    """Backfill bronze with the source rows up to and including the entry's watermark.

    Used to bootstrap a new warehouse from an existing control table.
    """
    backfill_increment = entry.increment(
        after=None, before=entry.last_loaded_ts + MICROSECOND
    )
    with scratch_scope():
        backfill_df = resolve_declared_source(warehouse, source, entry).snapshot(
            backfill_increment
        )
        warehouse.bronze_for(entry).upsert(backfill_df)


def sync_deletes(warehouse: Warehouse, source: Source, source_table: str) -> int:
    """Soft-delete bronze rows whose keys are no longer in the source, reading only its key column.

    Returns the number of delete flags that changed.
    """
    bronze = warehouse.bronze(source_table)
    source = warehouse.declarations.applied_to(source)
    with scratch_scope():
        changed_count = bronze.sync_deletes(source.keys(source_table, bronze.key))
    publish_bronze_table(warehouse, warehouse.sources()[source_table])
    return changed_count


def publish_bronze_table(warehouse: Warehouse, entry: ControlEntry) -> None:
    """Publish a bronze table's current rows to each of its catalog entries."""
    refresh_catalog_entry(warehouse, warehouse.bronze_for(entry).table)
    if is_catalog_target(entry):
        sync_catalog_table(warehouse, entry)


def verified_source(source: Source, entry: ControlEntry) -> Source:
    """Validate the table's schema, primary key and watermark column, and return the source.

    A table with no declared schema is declared using its current schema.
    """
    table = entry.source_table
    if table not in source.schemas:
        source = source.declaring({table: source.actual_schema(table)})
    source.verify(table)
    for column in (entry.primary_key, entry.watermark_col):
        if column not in source.declared_schema(table).names:
            raise SchemaMismatchError(f"{table} has no column {column}", column)
    return source


def resolve_declared_source(
    warehouse: Warehouse, source: Source, entry: ControlEntry
) -> Source:
    """Apply the stored declarations to the source, registering the table's schema if it is new."""
    source = warehouse.declarations.applied_to(source)
    if entry.source_table not in source.schemas:
        source = verified_source(source, entry)
        warehouse.declarations.store(source, [entry.source_table])
    return source


@scratch_scope()
def store_increment(
    warehouse: Warehouse, source: Source, entry: ControlEntry, increment: Increment
) -> LoadReport:
    """Upsert a source increment into bronze and quarantine rows with a null key.

    The control table is not updated, so this can also be used to replay a past time range.
    """
    increment_df = resolve_declared_source(warehouse, source, entry).pull(increment)
    if is_catalog_target(entry):
        bootstrap_from_catalog(warehouse, entry)
    upsert_result = warehouse.bronze_for(entry).upsert(increment_df)
    batch_stats = upsert_result.delivery
    if batch_stats.unplaceable_rows:
        # Overwrite the increment's time range so that a rerun does not duplicate rejected rows.
        warehouse.quarantine("load", entry.source_table).replace_where(
            increment.condition(),
            unplaceable_rows(increment_df, increment.key, increment.changed_at),
        )
    publish_bronze_table(warehouse, entry)
    return LoadReport(
        source_table=entry.source_table,
        rows_loaded=batch_stats.rows,
        rows_rejected=batch_stats.unplaceable_rows,
        keys_inserted=upsert_result.keys_inserted,
        keys_updated=upsert_result.keys_updated,
        target_rows=upsert_result.target_rows,
        first_ts=batch_stats.earliest,
        last_loaded_ts=max(
            entry.last_loaded_ts, batch_stats.latest or entry.last_loaded_ts
        ),
    )
