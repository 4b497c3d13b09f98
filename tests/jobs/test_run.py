from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starloom.functions.instants import timestamp_literal
from starloom.jobs.control import INITIAL_WATERMARK, build_default_control
from starloom.jobs.quarantine import (
    quarantine_invalid,
    quarantine_unloadable,
    union_rejects,
)
from starloom.jobs.refresh import refresh_gold
from starloom.jobs.run import run_warehouse, set_up, take_over
from starloom.jobs.tiers import LoadFailedError
from starloom.jobs.warehouse import Warehouse, open_layers
from starloom.plans.layers import GOLD, SILVER, Layers
from starloom.sources.base import SchemaMismatchError
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import CATEGORIES, ORDERS, PAYMENTS, SCHEMAS, SHIPMENTS
from starloom.storage.files import write_parquet
from starloom.storage.table import MissingTableError
from tests.support.frames import (
    assert_same_rows,
    day,
    create_dataframe,
    collect_sorted_rows,
)
from tests.support.shops import deliver


class FailingPaymentsSource(FolderSource):
    def pull(self, increment):
        if increment.table == PAYMENTS:
            raise ConnectionError("refused")
        return super().pull(increment)


def test_failed_run_resumes_and_matches_uninterrupted_run(spark, warehouse, messy_dir):
    source = FolderSource(spark, messy_dir)
    set_up(warehouse, source)
    with pytest.raises(LoadFailedError, match=PAYMENTS):
        run_warehouse(warehouse, FailingPaymentsSource(spark, messy_dir))
    assert warehouse.control.entry(ORDERS).last_loaded_ts > INITIAL_WATERMARK
    for pending_table in (PAYMENTS, SHIPMENTS):
        assert (
            warehouse.control.entry(pending_table).last_loaded_ts == INITIAL_WATERMARK
        )
    assert warehouse.tables("silver") == warehouse.tables("gold") == {}

    report = run_warehouse(Warehouse(spark, warehouse.root), source)
    loaded_counts = {load.source_table: load.rows_loaded for load in report.loads}
    assert loaded_counts[ORDERS] == 0 < loaded_counts[PAYMENTS]
    assert len(report.row_counts) == 19
    is_after_watermark = F.col("updated_at") > timestamp_literal(INITIAL_WATERMARK)
    expected_layers = Layers.of_versions(
        lambda table: source.read(table).where(is_after_watermark)
    )
    stored_layers = open_layers(spark, warehouse.root)
    for name in (*SILVER, *GOLD):
        assert_same_rows(stored_layers[name], expected_layers[name])
        assert report.row_counts[name] == stored_layers[name].count()


def test_rerunning_set_up_resets_only_control_rows(spark, warehouse, empty_dir):
    set_up(warehouse, FolderSource(spark, empty_dir))
    warehouse.bronze(CATEGORIES).upsert(
        create_dataframe(CATEGORIES, [(1, "Home", day(1))])
    )
    warehouse.control.advance(CATEGORIES, day(1))
    set_up(warehouse, FolderSource(spark, empty_dir))
    assert warehouse.control.read().count() == len(SCHEMAS)
    assert warehouse.control.entry(CATEGORIES).last_loaded_ts == INITIAL_WATERMARK
    assert warehouse.bronze(CATEGORIES).read().count() == 1


@pytest.mark.parametrize("register", [set_up, take_over])
def test_source_schema_mismatch_aborts_setup(spark, warehouse, empty_dir, register):
    source = FolderSource(spark, empty_dir, SCHEMAS | {ORDERS: SCHEMAS[PAYMENTS]})
    with pytest.raises(SchemaMismatchError, match=ORDERS):
        register(warehouse, source, build_default_control(spark, [ORDERS, PAYMENTS]))
    assert not warehouse.control.table.exists()


def test_gold_is_not_built_without_silver(warehouse):
    with pytest.raises(MissingTableError, match="silver"):
        refresh_gold(warehouse)
    assert warehouse.tables("gold") == {}


def test_quarantine_is_idempotent(spark, warehouse, messy_dir):
    source = FolderSource(spark, messy_dir, {ORDERS: SCHEMAS[ORDERS]})

    def run_quarantine():
        unloadable = quarantine_unloadable(warehouse, source)
        invalid = quarantine_invalid(warehouse, open_layers(spark, messy_dir))
        for rejects in (unloadable, invalid):
            assert rejects[ORDERS].columns == [*SCHEMAS[ORDERS].names, "reject_reason"]
        return collect_sorted_rows(union_rejects(unloadable)), collect_sorted_rows(
            union_rejects(invalid)
        )

    first_result = run_quarantine()
    assert all(first_result)
    assert run_quarantine() == first_result


def test_take_over_does_not_copy_folder_source_history(
    spark, warehouse, source, landing
):
    rows = [
        (1, "Hom", day(1)),
        (1, "Home", day(2)),
        (1, "House", day(3)),
        (None, "Toys", day(1)),
    ]
    deliver(landing, CATEGORIES, rows)
    control_df = build_default_control(spark, [CATEGORIES]).withColumn(
        "last_loaded_ts", timestamp_literal(day(2))
    )
    with patch(
        "starloom.storage.scratch.write_parquet", wraps=write_parquet
    ) as write_spy:
        take_over(warehouse, source, control_df)
    assert not write_spy.called
    bronze_df = warehouse.bronze(CATEGORIES).read()
    assert (collect_sorted_rows(bronze_df), bronze_df.schema) == (
        [rows[1]],
        SCHEMAS[CATEGORIES],
    )
