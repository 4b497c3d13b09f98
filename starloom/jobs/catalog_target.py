"""Load into a catalog table created by another job without disrupting its readers.

A control row identifies such a target as ``schema.table``. Its existing rows are imported into the
warehouse once. After each load, the current rows are written to a new directory in the table's file
format and the table location is updated to point to it. Previous data files are left in place.
"""

import uuid

from pyspark.sql import SparkSession

from starloom.jobs.control import ControlEntry
from starloom.jobs.publish import quote_sql_literal, quote_qualified_name
from starloom.jobs.quarantine import unplaceable_rows
from starloom.jobs.warehouse import Warehouse

_FILE_FORMATS = ("parquet", "orc")


class UnsupportedTargetError(ValueError):
    """Raised when a catalog table's data cannot be replaced by changing its location."""


def is_catalog_target(entry: ControlEntry) -> bool:
    return "." in entry.target_table


def bootstrap_from_catalog(warehouse: Warehouse, entry: ControlEntry) -> None:
    """Seed a new bronze table from the catalog, quarantining rows with a null key or timestamp."""
    bronze = warehouse.bronze_for(entry)
    if not bronze.table.exists():
        _get_format_and_location(warehouse.spark, entry.target_table)
        catalog_df = warehouse.spark.table(quote_qualified_name(entry.target_table))
        rejected_df = unplaceable_rows(
            catalog_df, entry.primary_key, entry.watermark_col
        )
        warehouse.quarantine("takeover", entry.source_table).overwrite(rejected_df)
        bronze.upsert(catalog_df)


def sync_catalog_table(warehouse: Warehouse, entry: ControlEntry) -> None:
    """Publish the current bronze version to the catalog table, unless it is already up to date."""
    spark = warehouse.spark
    bronze = warehouse.bronze_for(entry)
    quoted_name = quote_qualified_name(entry.target_table)
    version = bronze.table.current()
    file_format, location = _get_format_and_location(spark, entry.target_table)
    version_prefix = f"/catalog/version-{version.number}-"
    if version_prefix not in location:
        new_location = f"{bronze.table.path}{version_prefix}{uuid.uuid4().hex}"
        bronze.read(version).write.format(file_format).save(new_location)
        spark.sql(
            f"ALTER TABLE {quoted_name} SET LOCATION {quote_sql_literal(new_location)}"
        )
        spark.catalog.refreshTable(quoted_name)


def _get_format_and_location(spark: SparkSession, table_name: str) -> tuple[str, str]:
    metadata_rows = spark.sql(
        f"DESCRIBE TABLE EXTENDED {quote_qualified_name(table_name)}"
    ).collect()
    metadata = {row.col_name: row.data_type for row in metadata_rows}
    if metadata.get("Provider", "").lower() not in _FILE_FORMATS or (
        metadata.keys() & {"# Partition Information", "Num Buckets"}
    ):
        raise UnsupportedTargetError(
            f"{table_name} is not a plain folder of Parquet or ORC files"
        )
    return metadata["Provider"], metadata["Location"]
