import time
from itertools import accumulate
from unittest.mock import patch

import pytest

from starloom.jobs import tiers
from starloom.jobs.control import EmptyTierError, build_default_control
from starloom.sources.schemas import ORDER_ITEMS, ORDERS, PAYMENTS, SCHEMAS, TIERS


@pytest.fixture(autouse=True)
def registered(spark, warehouse):
    warehouse.control.register(build_default_control(spark))


def test_tiers_run_sequentially_with_up_to_three_concurrent_loads(warehouse, source):
    tier_by_table = {table: tier for tier, tables in TIERS.items() for table in tables}
    events = []

    def slow_load(warehouse, source, entry, **options):
        events.append((tier_by_table[entry.source_table], 1))
        time.sleep(0.5)
        events.append((tier_by_table[entry.source_table], -1))
        return entry.source_table

    with patch.object(tiers, "load_table", slow_load):
        assert sorted(tiers.load_all_tiers(warehouse, source)) == sorted(SCHEMAS)
    tier_order, concurrency_deltas = zip(*events)
    assert list(tier_order) == sorted(tier_order)
    assert max(accumulate(concurrency_deltas)) == 3


def test_load_failure_finishes_current_tier_and_skips_later_tiers(warehouse, source):
    def failing_load(warehouse, source, entry, **options):
        if entry.source_table == ORDERS:
            raise ConnectionError("timed out")
        return entry.source_table

    raises_load_error = pytest.raises(
        tiers.LoadFailedError, match=f"{ORDERS}: timed out"
    )
    with patch.object(tiers, "load_table", failing_load), raises_load_error as exc_info:
        tiers.load_all_tiers(warehouse, source)
    assert set(exc_info.value.finished) == {*TIERS[1], ORDER_ITEMS, PAYMENTS}


def test_tier_without_active_tables_raises(warehouse, source):
    with pytest.raises(EmptyTierError, match="tier 4"):
        tiers.load_tier(warehouse, source, 4)


def test_expected_tier_without_control_rows_raises(spark, warehouse, source):
    warehouse.control.register(build_default_control(spark, [*TIERS[1], *TIERS[3]]))
    with patch.object(tiers, "load_table"):
        with pytest.raises(EmptyTierError, match="tier 2"):
            tiers.load_all_tiers(warehouse, source)
        assert len(tiers.load_all_tiers(warehouse, source, expected_tiers=[1])) == 7
