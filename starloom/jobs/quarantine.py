"""Quarantine the rows a layer rejects, with all their columns and a reject reason."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.frames import union_all
from starloom.jobs.warehouse import Warehouse
from starloom.operators.latest import has_key_and_timestamp
from starloom.operators.validity import get_rejected_rows
from starloom.parallel import run_parallel
from starloom.plans.layers import Layers
from starloom.plans.silver import VALIDITY_RULES
from starloom.sources.base import Source
from starloom.sources.schemas import CHANGED_AT


def unplaceable_rows(
    df: DataFrame, key: str, watermark_col: str = CHANGED_AT
) -> DataFrame:
    """Return rows with a null key or change timestamp, with a ``reject_reason`` saying which."""
    reason = (
        F.when(F.isnotnull(watermark_col), "null_id")
        .when(F.isnotnull(key), "null_watermark")
        .otherwise("null_both")
    )
    return df.where(~has_key_and_timestamp(key, watermark_col)).withColumn(
        "reject_reason", reason
    )


def quarantine_unloadable(warehouse: Warehouse, source: Source) -> dict[str, DataFrame]:
    """Quarantine each source table's unloadable rows, overwriting previous results.

    Loads never extract rows with a null change timestamp, so only this full scan detects them.
    Returns the quarantined rows by source table.
    """
    source = warehouse.declarations.applied_to(source)

    def quarantine_rejects(source_table: str) -> DataFrame:
        bronze = warehouse.bronze(source_table)
        rejected_df = unplaceable_rows(
            source.read(source_table), bronze.key, bronze.changed_at
        )
        quarantine = warehouse.quarantine("source", source_table)
        return quarantine.read(quarantine.overwrite(rejected_df))

    return run_parallel(warehouse.spark, quarantine_rejects, source.schemas)


def quarantine_invalid(warehouse: Warehouse, layers: Layers) -> dict[str, DataFrame]:
    """Quarantine bronze rows that fail silver validation, overwriting previous results.

    Returns the quarantined rows by source table.
    """

    def quarantine_rejects(source_table: str) -> DataFrame:
        rejected_df = get_rejected_rows(
            layers[source_table], VALIDITY_RULES[source_table]
        )
        quarantine = warehouse.quarantine("silver", source_table)
        return quarantine.read(quarantine.overwrite(rejected_df))

    return run_parallel(warehouse.spark, quarantine_rejects, VALIDITY_RULES)


def union_rejects(rejects: Mapping[str, DataFrame]) -> DataFrame:
    """Union the quarantined rows of several source tables under a common schema."""
    return union_all(
        df.select(
            F.lit(source_table).alias("source_table"),
            F.col(df.columns[0]).alias("row_id"),
            F.col("reject_reason").alias("reason"),
            CHANGED_AT,
        )
        for source_table, df in rejects.items()
    )
