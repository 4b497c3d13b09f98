import json

import pytest

from starloom.functions.instants import MICROSECOND
from starloom.jobs.control import (
    INITIAL_WATERMARK,
    ControlEntry,
    ControlTable,
    EmptyTierError,
    UnknownSourceError,
    build_default_control,
    serialize_tier_control_rows,
)
from starloom.parallel import run_parallel
from starloom.sources.schemas import CATEGORIES, CUSTOMERS, ORDERS, PRODUCTS, TIERS
from tests.support.frames import day


@pytest.fixture
def control(spark, warehouse):
    warehouse.control.register(build_default_control(spark, TIERS[1]))
    return warehouse.control


def test_tier_serializes_to_json_excluding_inactive_tables(control):
    control.set_active(PRODUCTS, False)
    control.advance(CUSTOMERS, day(1) + 120 * MICROSECOND)
    categories_json, customers_json = serialize_tier_control_rows(control.read(), 1)
    assert json.loads(categories_json)["last_loaded_ts"] == "1900-01-01 00:00:00"
    assert json.loads(customers_json) == {
        "source_table": CUSTOMERS,
        "target_table": "bronze_customers",
        "watermark_col": "updated_at",
        "primary_key": "customer_id",
        "last_loaded_ts": "2026-01-02 00:00:00.00012",
    }
    assert ControlEntry.from_json(customers_json) == control.entry(CUSTOMERS)


def test_empty_tier_and_unknown_source_raise_descriptive_errors(control):
    with pytest.raises(EmptyTierError, match="tier 2"):
        serialize_tier_control_rows(control.read(), 2)
    with pytest.raises(UnknownSourceError, match=ORDERS):
        control.entry(ORDERS)


def test_only_rewind_moves_watermark_backward(control):
    control.advance(CUSTOMERS, day(5))
    control.advance(CUSTOMERS, day(2))
    assert control.entry(CUSTOMERS).last_loaded_ts == day(5)
    control.rewind(CUSTOMERS, day(1))
    assert control.entry(CUSTOMERS).last_loaded_ts == day(1)
    assert control.entry(CATEGORIES).last_loaded_ts == INITIAL_WATERMARK


def test_concurrent_writers_do_not_lose_watermark_updates(spark, control):
    def advance_watermark(table):
        ControlTable(spark, control.table.path).advance(table, day(3))

    run_parallel(spark, advance_watermark, TIERS[1])
    assert [entry.last_loaded_ts for entry in control.entries().values()] == [
        day(3)
    ] * 3
