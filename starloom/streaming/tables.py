"""Keep a bronze table and its derived tables in sync with a change stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.jobs.merge import merge_table
from starloom.jobs.publish import refresh_catalog_entry
from starloom.jobs.warehouse import Warehouse
from starloom.streaming.job import MicroBatch, StreamJob


def build_upsert_stream(
    warehouse: Warehouse,
    changes: DataFrame,
    source_table: str,
    derived_tables: Sequence[str] = (),
) -> StreamJob:
    """Build a job that upserts each batch into bronze and merges changes into ``derived_tables``.

    Bronze retains the latest version of every key, valid or not, so a late or replayed row never
    overwrites a newer one or restores a line that a later version has voided. Any other bronze
    tables that a derived table depends on must already be loaded.
    """
    bronze = warehouse.bronze(source_table)

    def process_batch(batch: MicroBatch) -> None:
        batch.set_aside_unplaceable(source_table, bronze.key, bronze.changed_at)
        bronze.upsert(batch.rows)
        refresh_catalog_entry(warehouse, bronze.table)
        for table_name in derived_tables:
            merge_table(warehouse, table_name)

    return StreamJob(warehouse, f"follow_{source_table}", changes, process_batch)
