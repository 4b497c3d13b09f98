"""Each job reads shuffled rows in three micro-batches, fails after writing the second, and restarts."""

import os
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.functions.instants import MICROSECOND
from starloom.jobs.history import CUSTOMER_HISTORY
from starloom.plans.history import build_customer_history
from starloom.plans.layers import Layers, get_source_tables
from starloom.plans.silver import ORDER_STATUSES
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import (
    CUSTOMERS,
    INVENTORY_LOG,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SCHEMAS,
    SHIPMENTS,
)
from starloom.streaming.change_log import (
    ChangeLog,
    follow_customer_history,
    log_changes,
)
from starloom.streaming.monitoring import (
    HOURLY_CHANGES,
    PROMPT_PAYMENTS,
    count_hourly_changes,
    match_prompt_payments,
)
from starloom.streaming.tables import build_upsert_stream
from tests.support.frames import (
    create_arrow_table,
    assert_same_rows,
    day,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
)
from tests.support.shops import (
    split_into_random_batches,
    deliver,
    generate_messy_source_data,
    get_latest_records,
)

SOURCE_DATA = generate_messy_source_data(seed=6)


@pytest.fixture
def stream(source, landing):
    def run(build_job, source_data):
        for table, rows in source_data.items():
            for batch in split_into_random_batches(rows, 3):
                deliver(landing, table, batch)

        def create_job():
            return build_job(
                *(source.stream(table, files_per_batch=1) for table in source_data)
            )

        failing_job = create_job()
        restarted_job = create_job()
        batch_ids_after_restart = []

        def apply_then_fail(batch):
            failing_job.apply(batch)
            if batch.number == 1:
                raise OSError("power cut")

        def apply_and_record(batch):
            restarted_job.apply(batch)
            batch_ids_after_restart.append(batch.number)

        with pytest.raises(StreamingQueryException, match="power cut"):
            replace(failing_job, apply=apply_then_fail).drain()
        replace(restarted_job, apply=apply_and_record).drain()
        assert batch_ids_after_restart == [1, 2]

    return run


def get_expected_rejected_rows(table):
    return sort_rows(
        row for row in SOURCE_DATA[table] if row[0] is None or row[-1] is None
    )


def read_quarantined_rows(warehouse, job_name, table):
    return collect_sorted_rows(
        warehouse.quarantine(job_name, table).read().drop("reject_reason")
    )


def test_upsert_stream_keeps_latest_records_in_bronze(warehouse, stream):
    stream(
        lambda df: build_upsert_stream(warehouse, df, ORDERS),
        {ORDERS: SOURCE_DATA[ORDERS]},
    )
    assert collect_sorted_rows(warehouse.bronze(ORDERS).read()) == get_latest_records(
        SOURCE_DATA[ORDERS]
    )
    assert read_quarantined_rows(
        warehouse, f"follow_{ORDERS}", ORDERS
    ) == get_expected_rejected_rows(ORDERS)


@pytest.mark.parametrize(
    ("table", "derived"),
    [
        (ORDER_ITEMS, ["silver_order_items", "fact_orders"]),
        (PAYMENTS, ["order_payments"]),
        (INVENTORY_LOG, ["stock_on_hand"]),
    ],
)
def test_derived_tables_match_batch_build(warehouse, stream, table, derived):
    for static_table in set(get_source_tables(derived[-1])) - {table}:
        warehouse.bronze(static_table).upsert(
            create_dataframe(static_table, SOURCE_DATA[static_table])
        )
    stream(
        lambda df: build_upsert_stream(warehouse, df, table, derived),
        {table: SOURCE_DATA[table]},
    )
    batch_layers = Layers.of_versions(
        lambda name: create_dataframe(name, SOURCE_DATA[name])
    )
    for name in derived:
        assert_same_rows(warehouse.table(name).read(), batch_layers[name])


def test_reads_new_file_with_old_modification_time(warehouse, source, landing):
    deliver(landing, CUSTOMERS, [(1, "a", "b", day(9))])
    existing_files = set(landing.rglob("*/*.parquet"))
    build_upsert_stream(warehouse, source.stream(CUSTOMERS), CUSTOMERS).drain()
    deliver(landing, CUSTOMERS, [(2, "a", "b", day(1))])
    (new_file,) = set(landing.rglob("*/*.parquet")) - existing_files
    os.utime(new_file, (10**9, 10**9))
    build_upsert_stream(warehouse, source.stream(CUSTOMERS), CUSTOMERS).drain()
    assert warehouse.bronze(CUSTOMERS).read().count() == 2


def test_change_log_deduplicates_rows(warehouse, stream):
    stream(
        lambda df: log_changes(warehouse, df, SHIPMENTS),
        {SHIPMENTS: SOURCE_DATA[SHIPMENTS]},
    )
    distinct_rows = set(SOURCE_DATA[SHIPMENTS]) - set(
        get_expected_rejected_rows(SHIPMENTS)
    )
    logged_rows = collect_sorted_rows(ChangeLog(warehouse, SHIPMENTS).read())
    assert logged_rows == sort_rows((*row, row[-1].date()) for row in distinct_rows)
    assert read_quarantined_rows(
        warehouse, f"log_{SHIPMENTS}", SHIPMENTS
    ) == get_expected_rejected_rows(SHIPMENTS)


def test_late_rows_are_merged_into_customer_history(warehouse, stream):
    stream(
        partial(follow_customer_history, warehouse), {CUSTOMERS: SOURCE_DATA[CUSTOMERS]}
    )
    expected_df = build_customer_history(
        create_dataframe(CUSTOMERS, SOURCE_DATA[CUSTOMERS])
    )
    assert_same_rows(warehouse.table(CUSTOMER_HISTORY).read(), expected_df)


def test_late_changes_are_counted_by_event_time_hour(warehouse, stream):
    stream(partial(count_hourly_changes, warehouse), {ORDERS: SOURCE_DATA[ORDERS]})
    change_counts = Counter()
    null_customer_counts = Counter()
    for _, customer_id, _, raw_status, changed_at in SOURCE_DATA[ORDERS]:
        if changed_at:
            status = (raw_status or "").strip(" ").upper()
            hour = changed_at.replace(minute=0, second=0, microsecond=0)
            key = hour, status if status in ORDER_STATUSES else "UNKNOWN"
            change_counts[key] += 1
            null_customer_counts[key] += customer_id is None
    expected = sorted(
        (*key, count, null_customer_counts[key]) for key, count in change_counts.items()
    )
    assert collect_sorted_rows(warehouse.table(HOURLY_CHANGES).read()) == expected


def test_payments_join_orders_regardless_of_arrival_order(warehouse, stream):
    hour, amount = timedelta(hours=1), Decimal(5)
    placed_at = day(31) - hour / 2
    delays = [-MICROSECOND, timedelta(0), hour - MICROSECOND, hour, hour + MICROSECOND]
    orders = [
        (n, None, None, " placed" if n else "shipped", placed_at) for n in range(9)
    ]
    payments = [
        (1, n, amount, "card", placed_at + delay) for n in range(9) for delay in delays
    ]
    invalid_payments = [
        (None, 1, amount, "card", placed_at),
        (2, 1, -amount, "card", placed_at),
    ]
    source_data = {
        ORDERS: orders + orders[:4],
        PAYMENTS: payments * 2 + invalid_payments,
    }
    stream(partial(match_prompt_payments, warehouse), source_data)
    assert collect_sorted_rows(warehouse.table(PROMPT_PAYMENTS).read()) == [
        (n, placed_at, 1, placed_at + delay, amount, delay.seconds)
        for n in range(1, 9)
        for delay in delays[1:4]
    ]


def test_new_checkpoint_does_not_skip_initial_batches(warehouse, source, landing):
    def ingest(rows, folder):
        deliver(folder, ORDERS, rows)
        build_upsert_stream(
            warehouse, FolderSource(source.spark, folder).stream(ORDERS), ORDERS
        ).drain()

    first_batch = [(None, 1, None, "placed", day(1))]
    second_batch = [(None, 2, None, "placed", day(2))]
    ingest(first_batch, landing / "old")
    Path(warehouse.root, "streams").rename(Path(warehouse.root, "former_streams"))
    ingest(second_batch, landing / "new")
    assert (
        read_quarantined_rows(warehouse, f"follow_{ORDERS}", ORDERS)
        == first_batch + second_batch
    )


@pytest.mark.parametrize("column", ["customer_id", "city", "updated_at"])
def test_missing_column_fails_stream_until_file_is_fixed(
    warehouse, source, landing, column
):
    def run_stream():
        build_upsert_stream(warehouse, source.stream(CUSTOMERS), CUSTOMERS).drain()

    original_row = (1, "Ana", "Lowmoor", day(1))
    updated_row = (1, "Ana", "Port Vey", day(2))
    deliver(landing, CUSTOMERS, [original_row])
    run_stream()

    file_path = Path(source.path(CUSTOMERS), "moved.parquet")
    update_table = create_arrow_table(SCHEMAS[CUSTOMERS], [updated_row])
    pq.write_table(update_table.rename_columns({column: "renamed"}), file_path)
    with pytest.raises(
        StreamingQueryException, match=f"{column} is missing in .*moved.parquet"
    ):
        run_stream()
    assert collect_sorted_rows(warehouse.bronze(CUSTOMERS).read()) == [original_row]

    pq.write_table(update_table, file_path)
    run_stream()
    assert collect_sorted_rows(warehouse.bronze(CUSTOMERS).read()) == [updated_row]


def test_filter_does_not_mask_missing_column_error(warehouse, source, landing):
    deliver(landing, ORDERS, [])
    deliver(landing, PAYMENTS, [])
    orders = create_arrow_table(
        SCHEMAS[ORDERS], [(1, 1, day(1).date(), "PLACED", day(1))]
    )
    pq.write_table(
        orders.drop_columns("status"), Path(source.path(ORDERS), "placed.parquet")
    )
    with pytest.raises(StreamingQueryException, match="status is missing"):
        match_prompt_payments(
            warehouse, source.stream(ORDERS), source.stream(PAYMENTS)
        ).drain()
