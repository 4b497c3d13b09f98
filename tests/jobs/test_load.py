import json
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starloom.functions.instants import END_OF_TIME
from starloom.jobs.control import (
    INITIAL_WATERMARK,
    ControlEntry,
    UnknownSourceError,
    build_default_control,
)
from starloom.jobs.load import (
    load_in_batches,
    load_control_row,
    load_table,
    sync_deletes,
)
from starloom.jobs.warehouse import Warehouse
from starloom.sources.base import SchemaMismatchError
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import CATEGORIES, ORDERS
from tests.support.frames import day, create_dataframe, collect_sorted_rows, values
from tests.support.shops import deliver


@pytest.fixture(autouse=True)
def registered(spark, warehouse):
    warehouse.control.register(build_default_control(spark, [CATEGORIES]))


def load(warehouse, source, **options):
    return load_table(warehouse, source, warehouse.control.entry(CATEGORIES), **options)


def get_watermark(warehouse):
    return warehouse.control.entry(CATEGORIES).last_loaded_ts


def bronze(warehouse):
    return collect_sorted_rows(warehouse.bronze(CATEGORIES).read())


def test_incremental_load_reads_only_rows_after_watermark(warehouse, source, landing):
    deliver(landing, CATEGORIES, [(1, "a", day(1)), (1, "b", day(2)), (2, "c", None)])
    assert load(warehouse, source).rows_loaded == 2

    deliver(
        landing, CATEGORIES, [(1, None, day(3)), (3, "d", day(3)), (None, "e", day(4))]
    )
    control_row = warehouse.control.entry(CATEGORIES).to_json()
    report = json.loads(load_control_row(warehouse, source, control_row))
    assert report["source_table"] == CATEGORIES
    assert (report["rows_loaded"], report["rows_rejected"]) == (3, 1)
    assert bronze(warehouse) == [(1, None, day(3)), (3, "d", day(3))]
    assert get_watermark(warehouse) == day(4)


def test_load_control_row_rejects_unregistered_source(warehouse, source):
    with pytest.raises(UnknownSourceError, match=ORDERS):
        load_control_row(warehouse, source, ControlEntry.standard(ORDERS).to_json())


def test_empty_load_creates_bronze_table_and_rerun_is_noop(warehouse, source, landing):
    deliver(landing, CATEGORIES, [])
    for _ in range(2):
        assert load(warehouse, source).rows_loaded == 0
    assert warehouse.bronze(CATEGORIES).table.current().number == 1
    assert get_watermark(warehouse) == INITIAL_WATERMARK


def test_retry_after_failed_watermark_update_is_idempotent(
    spark, warehouse, source, landing
):
    deliver(landing, CATEGORIES, [(1, "a", day(1)), *[(None, "keyless", day(2))] * 2])
    with patch.object(warehouse.control, "advance", side_effect=OSError), pytest.raises(
        OSError
    ):
        load(warehouse, source)
    restarted = Warehouse(spark, warehouse.root)
    assert get_watermark(restarted) == INITIAL_WATERMARK

    load(restarted, source)
    assert bronze(restarted) == [(1, "a", day(1))]
    assert get_watermark(restarted) == day(2)
    rejects_df = restarted.quarantine("load", CATEGORIES).read()
    assert collect_sorted_rows(rejects_df) == [(None, "keyless", day(2), "null_id")] * 2


def test_rows_written_during_load_are_deferred_to_next_load(warehouse, source, landing):
    def pull_then_append_to_source(increment):
        batch = FolderSource.pull(source, increment)
        deliver(landing, CATEGORIES, [(2, "meanwhile", day(2))])
        return batch

    deliver(landing, CATEGORIES, [(1, "a", day(1))])
    with patch.object(source, "pull", pull_then_append_to_source):
        assert load(warehouse, source).rows_loaded == 1
    assert get_watermark(warehouse) == day(1)
    assert load(warehouse, source).target_rows == 2


def test_late_arriving_rows_load_only_within_lookback_window(
    warehouse, source, landing
):
    deliver(landing, CATEGORIES, [(1, "a", day(10))])
    load(warehouse, source)
    deliver(landing, CATEGORIES, [(2, "late", day(9)), (3, "too late", day(7))])
    assert load(warehouse, source).rows_loaded == 0
    load(warehouse, source, lookback=timedelta(days=3))
    assert bronze(warehouse) == [(1, "a", day(10)), (2, "late", day(9))]
    assert get_watermark(warehouse) == day(10)


def test_batched_load_skips_gaps_and_resumes_after_interruption(
    spark, warehouse, source, landing
):
    deliver(landing, CATEGORIES, [(n, "a", day(n)) for n in (0, 9, 10, 300)])
    batch_interval = timedelta(days=10)
    assert next(
        load_in_batches(warehouse, source, CATEGORIES, batch_interval)
    ).last_loaded_ts == day(9)
    resumed = load_in_batches(
        Warehouse(spark, warehouse.root), source, CATEGORIES, batch_interval
    )
    assert [(result.first_ts, result.target_rows) for result in resumed] == [
        (day(10), 3),
        (day(300), 4),
    ]


def test_batched_load_includes_row_with_max_timestamp(warehouse, source, landing):
    deliver(landing, CATEGORIES, [(1, "a", END_OF_TIME)])
    (result,) = load_in_batches(warehouse, source, CATEGORIES, timedelta(days=10))
    assert result.last_loaded_ts == get_watermark(warehouse) == END_OF_TIME


def test_sync_deletes_propagates_source_deletes_to_bronze(
    spark, warehouse, source, landing
):
    deliver(landing, CATEGORIES, [(1, "a", day(1)), (2, "b", day(1))])
    load(warehouse, source)
    deliver(landing / "purged", CATEGORIES, [(2, "b", None)])
    assert (
        sync_deletes(warehouse, FolderSource(spark, landing / "purged"), CATEGORIES)
        == 1
    )
    assert values(warehouse.bronze(CATEGORIES).read(), "category_id") == [2]


@pytest.mark.parametrize(
    ("spoil", "column"),
    [
        (lambda df: df.withColumnRenamed("category_name", "title"), "category_name"),
        (lambda df: df.drop("category_name"), "category_name"),
        (lambda df: df.drop("updated_at"), "updated_at"),
        (lambda df: df.withColumn("category_id", F.lit(1)), "category_id"),
        (lambda df: df.withColumn("colour", F.lit("red")), "colour"),
    ],
    ids=["renamed", "dropped", "undated", "retyped", "added"],
)
def test_schema_mismatch_in_one_file_fails_load(
    warehouse, source, landing, spoil, column
):
    warehouse.bronze(CATEGORIES).upsert(
        create_dataframe(CATEGORIES, [(1, "a", day(1))])
    )
    for n in (2, 3):
        deliver(landing, CATEGORIES, [(n, "intact", day(n))])
    mismatched_df = spoil(create_dataframe(CATEGORIES, [(1, "b", day(2))]))
    mismatched_df.write.parquet(source.path(CATEGORIES), mode="append")
    for operation in (
        lambda: source.verify(CATEGORIES),
        lambda: load(warehouse, source),
    ):
        with pytest.raises(SchemaMismatchError, match=f"{CATEGORIES}.{column}"):
            operation()
    assert (bronze(warehouse), get_watermark(warehouse)) == (
        [(1, "a", day(1))],
        INITIAL_WATERMARK,
    )


def test_load_does_not_reread_source_after_pull(warehouse, source, landing):
    def pull_then_simulate_outage(increment):
        batch = FolderSource.pull(source, increment)
        landing.rename(landing.with_name("unreachable"))
        return batch

    deliver(landing, CATEGORIES, [(1, "a", day(1)), (None, "keyless", day(2))])
    with patch.object(source, "pull", pull_then_simulate_outage):
        assert load(warehouse, source).rows_rejected == 1
    assert (bronze(warehouse), get_watermark(warehouse)) == ([(1, "a", day(1))], day(2))
