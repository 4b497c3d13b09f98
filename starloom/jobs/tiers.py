"""Load sources into bronze tier by tier, so that parent tables load before child tables."""

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta

from starloom.jobs.control import ControlEntry, serialize_tier_control_rows
from starloom.jobs.load import LoadReport, load_table
from starloom.jobs.warehouse import Warehouse
from starloom.parallel import try_run_parallel
from starloom.sources.base import Source
from starloom.sources.schemas import TIERS

# Maximum number of table loads in a tier that query the source system concurrently.
MAX_CONCURRENT_LOADS = 3
EXPECTED_TIERS = tuple(TIERS)


class LoadFailedError(RuntimeError):
    """Some tables failed to load. The ``finished`` loads are committed and need no retry."""

    def __init__(
        self, failures: Mapping[str, BaseException], finished: Sequence[LoadReport]
    ):
        messages = (
            f"could not load {table}: {failures[table]}" for table in sorted(failures)
        )
        super().__init__("\n".join(messages))
        self.failures = dict(failures)
        self.finished = list(finished)


def load_tier(
    warehouse: Warehouse,
    source: Source,
    tier: int,
    *,
    lookback: timedelta = timedelta(0),
    at_a_time: int = MAX_CONCURRENT_LOADS,
) -> list[LoadReport]:
    """Load the active tables of one tier. A failing table does not stop the others."""
    entries = map(
        ControlEntry.from_json,
        serialize_tier_control_rows(warehouse.control.read(), tier),
    )
    futures = try_run_parallel(
        warehouse.spark,
        lambda entry: load_table(warehouse, source, entry, lookback=lookback),
        entries,
        at_a_time,
    )
    reports = [
        future.result() for future in futures.values() if future.exception() is None
    ]
    failures = {
        entry.source_table: error
        for entry, future in futures.items()
        if (error := future.exception()) is not None
    }
    if failures:
        raise LoadFailedError(failures, reports) from next(iter(failures.values()))
    return reports


def load_all_tiers(
    warehouse: Warehouse,
    source: Source,
    *,
    lookback: timedelta = timedelta(0),
    expected_tiers: Collection[int] = EXPECTED_TIERS,
) -> list[LoadReport]:
    """Load every tier in ascending order; a tier starts only after the previous one succeeds.

    Raises an error if an expected or registered tier has no active tables.
    """
    reports: list[LoadReport] = []
    registered_tiers = {entry.tier for entry in warehouse.control.entries().values()}
    for tier in sorted(registered_tiers.union(expected_tiers)):
        try:
            reports += load_tier(warehouse, source, tier, lookback=lookback)
        except LoadFailedError as error:
            error.finished = reports + error.finished
            raise
    return reports
