"""Maintain the customer history table (SCD Type 2)."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.instants import from_micros
from starloom.jobs.publish import refresh_catalog_entry
from starloom.jobs.warehouse import Warehouse
from starloom.operators.diff import label_changes
from starloom.operators.history import find_affected_periods, rebuild_periods
from starloom.operators.selection import Selection
from starloom.plans.history import (
    CUSTOMER_TRACKED_COLUMNS,
    build_customer_history,
    customer_observations,
)
from starloom.sources.base import Increment, Source
from starloom.sources.schemas import CHANGED_AT, CUSTOMERS
from starloom.storage.scratch import pin, scratch_scope
from starloom.storage.table import Version

CUSTOMER_HISTORY = "dim_customer_history"
# Source rows can be committed weeks after their change timestamp.
HISTORY_LOOKBACK = timedelta(days=60)

_PERIOD_KEY = ["customer_id", "version_no"]
_WATERMARK_KEY = "merged_until_micros"


@scratch_scope()
def load_customer_history(
    warehouse: Warehouse, source: Source, lookback: timedelta | None = HISTORY_LOOKBACK
) -> Version:
    """Merge customer rows written to the source since the last run into the history table.

    Bronze keeps only current rows, so the history reads from the source using its own watermark,
    which is committed with its validity periods. All rows after the watermark minus ``lookback``
    are replayed, so late-arriving rows are inserted between existing periods. Pass
    ``lookback=None`` to replay the entire source.
    """
    marks = warehouse.table(CUSTOMER_HISTORY).marks()
    is_incremental = _WATERMARK_KEY in marks and lookback is not None
    lower_bound = (
        from_micros(marks[_WATERMARK_KEY]) - lookback if is_incremental else None
    )
    source = warehouse.declarations.applied_to(source)
    versions_df = source.pull(
        Increment(CUSTOMERS, "customer_id", CHANGED_AT, lower_bound)
    )
    (latest_micros,) = versions_df.agg(F.unix_micros(F.max(CHANGED_AT))).first()
    if latest_micros is not None:
        marks[_WATERMARK_KEY] = max(
            latest_micros, marks.get(_WATERMARK_KEY, latest_micros)
        )
    return merge_customer_history(warehouse, versions_df, marks)


@scratch_scope()
def merge_customer_history(
    warehouse: Warehouse, versions: DataFrame, marks: Mapping[str, int] | None = None
) -> Version:
    """Close outdated validity periods and open new ones for the customers in an increment.

    For each customer, ``versions`` must contain every source row from the earliest one included
    onwards, as a watermark-based extract does. The merge is idempotent.
    """
    history_table = warehouse.table(CUSTOMER_HISTORY)
    table_version = history_table.latest()
    if table_version is None:
        table_version = history_table.overwrite(
            pin(build_customer_history(versions)), marks
        )
    else:
        changes = _get_changed_periods(history_table.read(table_version), versions)
        if changes.count or not (marks or {}).items() <= table_version.marks.items():
            upserts_df = changes.rows.where("change != 'deleted'").drop("change")
            table_version = history_table.replace(
                changes.rows.select(*_PERIOD_KEY), upserts_df, marks, table_version
            )
    refresh_catalog_entry(warehouse, history_table)
    return table_version


def _get_changed_periods(history_df: DataFrame, versions: DataFrame) -> Selection:
    observations = Selection.pinned(customer_observations(versions))
    existing_df = observations.pick(history_df, "customer_id")
    affected_df = pin(
        find_affected_periods(existing_df, observations.rows, "customer_id", CHANGED_AT)
    )
    rebuilt_df = rebuild_periods(
        affected_df,
        observations.rows,
        "customer_id",
        CHANGED_AT,
        CUSTOMER_TRACKED_COLUMNS,
    )
    diff_df = label_changes(affected_df, rebuilt_df, _PERIOD_KEY, "change")
    return Selection.pinned(diff_df.where("change != 'kept'"))
