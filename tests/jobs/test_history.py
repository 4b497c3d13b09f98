from starloom.jobs.history import (
    CUSTOMER_HISTORY,
    load_customer_history,
    merge_customer_history,
)
from starloom.plans.history import build_customer_history
from starloom.sources.schemas import CUSTOMERS
from tests.support.frames import assert_same_rows, day, create_dataframe
from tests.support.shops import deliver, generate_messy_source_data


def test_incremental_merge_matches_rebuild_and_is_idempotent(
    warehouse, source, landing, any_size
):
    versions = [row for row in generate_messy_source_data()[CUSTOMERS] if row[-1]]
    increments = [
        [row for row in versions if start <= row[-1] < end]
        for start, end in [
            (day(-99), day(100)),
            (day(100), day(300)),
            (day(300), day(999)),
        ]
    ]
    for increment in increments:
        deliver(landing, CUSTOMERS, increment)
        table_version = load_customer_history(warehouse, source)
    assert load_customer_history(warehouse, source) == table_version
    history = warehouse.table(CUSTOMER_HISTORY)
    rebuilt_df = build_customer_history(source.read(CUSTOMERS))
    assert_same_rows(history.read(), rebuilt_df)

    merge_customer_history(warehouse, create_dataframe(CUSTOMERS, increments[1]))
    assert_same_rows(history.read(), rebuilt_df)


def test_late_arriving_row_is_merged_into_history(warehouse, source, landing):
    # The customer name and locations are fictional.
    deliver(
        landing,
        CUSTOMERS,
        [(1, "Ana", "Ebbing", day(1)), (1, "Ana", "Ebbing", day(30))],
    )
    assert load_customer_history(warehouse, source).row_count == 1
    deliver(landing, CUSTOMERS, [(1, "Ana", "Lowmoor", day(10))])
    assert load_customer_history(warehouse, source).row_count == 3
    rebuilt_df = build_customer_history(source.read(CUSTOMERS))
    assert_same_rows(warehouse.table(CUSTOMER_HISTORY).read(), rebuilt_df)
