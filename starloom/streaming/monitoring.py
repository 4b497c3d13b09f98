"""Monitoring jobs for the order and payment streams."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.instants import seconds_between
from starloom.jobs.warehouse import Warehouse
from starloom.operators.intervals import join_within
from starloom.plans.silver import clean_payments, standardise_status
from starloom.sources.schemas import CHANGED_AT
from starloom.storage.scratch import pin
from starloom.streaming.change_log import ChangeLog, get_new_rows
from starloom.streaming.job import MicroBatch, StreamJob

HOURLY_CHANGES = "hourly_order_changes"
PROMPT_PAYMENTS = "prompt_payments"


def count_hourly_changes(warehouse: Warehouse, order_changes: DataFrame) -> StreamJob:
    """Build a job that counts order changes per UTC hour and status.

    Late rows are counted in their event-time window. The state holds one row per hour and status,
    so it stays small without a watermark.
    """
    counts_df = (
        order_changes.groupBy(
            F.window(CHANGED_AT, "1 hour"), standardise_status().alias("status")
        )
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(F.isnull("customer_id")).alias("no_customer_count"),
        )
        .select(F.col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
    table = warehouse.table(HOURLY_CHANGES)

    def process_batch(batch: MicroBatch) -> None:
        # Materialise the batch, because re-evaluating it would update the state a second time.
        updated_df = pin(batch.rows)
        table.replace(updated_df.select("hour_start", "status"), updated_df)

    return StreamJob(
        warehouse, HOURLY_CHANGES, counts_df, process_batch, output_mode="update"
    )


def match_prompt_payments(
    warehouse: Warehouse,
    order_changes: DataFrame,
    payment_changes: DataFrame,
    within: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Build a job that records payments made up to ``within`` after order placement, once each.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict its state.
    Both event types are written to one log instead, and a match is emitted by the batch in which
    its second event arrives.
    """
    placements_df = order_changes.where(standardise_status() == "PLACED").select(
        "order_id", CHANGED_AT
    )
    payments_df = clean_payments(payment_changes).drop("payment_method")
    events_df = payments_df.dropna().unionByName(
        placements_df.dropna(), allowMissingColumns=True
    )
    log = ChangeLog(warehouse, "placements_and_payments")
    matches_table = warehouse.table(PROMPT_PAYMENTS)

    def process_batch(batch: MicroBatch) -> None:
        logged_df = log.near(batch.rows, within)
        new_df = pin(get_new_rows(batch.rows, logged_df))
        matched_df = _join_orders_to_payments(
            new_df, logged_df.union(new_df), within
        ).union(_join_orders_to_payments(logged_df, new_df, within))
        # Write matches first: once the events are logged, a replay no longer treats them as new.
        batch.append_once(matches_table, matched_df)
        log.append(new_df)

    return StreamJob(warehouse, PROMPT_PAYMENTS, events_df, process_batch)


def _join_orders_to_payments(
    placement_side: DataFrame, payment_side: DataFrame, within: timedelta
) -> DataFrame:
    is_payment = F.isnotnull("payment_id")
    placements_df = placement_side.where(~is_payment).selectExpr(
        "order_id", f"{CHANGED_AT} AS placed_at"
    )
    payments_df = payment_side.where(is_payment).withColumnRenamed(
        CHANGED_AT, "paid_at"
    )
    return join_within(
        placements_df, payments_df, "order_id", "placed_at", "paid_at", within
    ).select(
        "order_id",
        "placed_at",
        "payment_id",
        "paid_at",
        "amount",
        seconds_between("placed_at", "paid_at").alias("delay_seconds"),
    )
