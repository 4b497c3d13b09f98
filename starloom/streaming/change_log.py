"""Append-only change logs that deduplicate redelivered rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.frames import create_empty_df
from starloom.functions.instants import MICROSECOND, utc_date
from starloom.jobs.history import merge_customer_history
from starloom.jobs.warehouse import Warehouse
from starloom.operators.latest import has_key_and_timestamp
from starloom.operators.lookup import lookup
from starloom.sources.schemas import CHANGED_AT, get_primary_key
from starloom.storage.layout import Layout
from starloom.streaming.job import MicroBatch, StreamJob

_DAY = "change_date"
_MONTH = "change_month"


class ChangeLog:
    """A log of distinct rows with their UTC change date, partitioned by month.

    A duplicate has the same change timestamp as the original, so a batch is deduplicated only
    against the dates it covers, regardless of the log's size or how late the duplicate arrives.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.log(name, Layout(partition_by=_MONTH))

    def read(self) -> DataFrame:
        """Return all logged rows, including their ``change_date``."""
        return self.table.read().drop(_MONTH)

    def near(self, rows: DataFrame, margin: timedelta = timedelta(0)) -> DataFrame:
        """Return the logged rows for all dates within ``margin`` of a change in ``rows``."""
        if not self.table.exists():
            return create_empty_df(rows.sparkSession, rows.schema)
        changed_us = F.unix_micros(CHANGED_AT)
        margin_us = margin // MICROSECOND
        date_bounds = (
            utc_date(F.timestamp_micros(bound))
            for bound in (changed_us - margin_us, changed_us + margin_us)
        )
        dates_df = rows.select(
            F.explode(F.sequence(*date_bounds)).alias(_DAY)
        ).distinct()
        days = [
            f"DATE '{day}'"
            for (day,) in dates_df.select(F.col(_DAY).cast("string")).collect()
        ]
        months = [f"trunc({day}, 'month')" for day in days]
        return self._logged(_isin_literals(_MONTH, months) & _isin_literals(_DAY, days))

    def since(self, rows: DataFrame) -> DataFrame:
        """Return the logged rows from the month of the earliest change in ``rows`` onwards."""
        first_month = rows.agg(F.trunc(utc_date(F.min(CHANGED_AT)), "month")).scalar()
        return self._logged(F.col(_MONTH) >= first_month)

    def add(self, rows: DataFrame) -> None:
        """Deduplicate ``rows`` against the log and append the new ones."""
        self.append(get_new_rows(rows, self.near(rows)))

    def append(self, new_rows: DataFrame) -> None:
        """Append rows that are already known to be distinct and absent from the log."""
        change_date = utc_date(CHANGED_AT)
        self.table.append(
            new_rows.withColumns(
                {_DAY: change_date, _MONTH: F.trunc(change_date, "month")}
            )
        )

    def _logged(self, date_filter: Column) -> DataFrame:
        return self.table.read().where(date_filter).drop(_DAY, _MONTH)


def get_new_rows(rows: DataFrame, logged_df: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``logged_df``, using null-safe equality."""
    return rows.distinct().subtract(logged_df)


def log_changes(
    warehouse: Warehouse, changes: DataFrame, source_table: str
) -> StreamJob:
    """Build a job that appends each distinct row version to the log named ``source_table``."""
    log = ChangeLog(warehouse, source_table)
    key = get_primary_key(source_table)

    def process_batch(batch: MicroBatch) -> None:
        batch.set_aside_unplaceable(source_table, key)
        log.add(batch.rows.where(has_key_and_timestamp(key)))

    return StreamJob(warehouse, f"log_{source_table}", changes, process_batch)


def follow_customer_history(warehouse: Warehouse, changes: DataFrame) -> StreamJob:
    """Build a job that maintains the SCD Type 2 customer history, including late changes.

    The history omits no-op updates, but a late-arriving row can turn one into a real change. All
    rows are therefore logged, and each customer is replayed from their earliest row in the batch.
    """
    log = ChangeLog(warehouse, "customer_history_rows")

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.where(has_key_and_timestamp("customer_id"))
        log.add(valid_df)
        earliest_df = valid_df.groupBy("customer_id").agg(
            F.min(CHANGED_AT).alias("earliest")
        )
        logged_df = lookup(log.since(valid_df), earliest_df, "customer_id", "inner")
        replay_df = logged_df.where(F.col(CHANGED_AT) >= F.col("earliest")).select(
            *valid_df.columns
        )
        merge_customer_history(warehouse, replay_df)

    return StreamJob(warehouse, "customer_history", changes, process_batch)


def _isin_literals(column: str, literals: list[str]) -> Column:
    """Build an ``IN`` predicate from SQL literals, avoiding the per-value JVM call of ``isin``."""
    return F.expr(f"{column} IN ({', '.join(literals)})") if literals else F.lit(False)
