from starloom.operators.latest import (
    get_current_rows,
    deduplicate_versions,
    latest_by_key,
)
from starloom.sources.schemas import CUSTOMERS, ORDER_ITEMS
from tests.support.frames import (
    day,
    get_executed_plan,
    create_dataframe,
    collect_sorted_rows,
)
from tests.support.shops import generate_messy_source_data, get_latest_records


def test_ties_break_on_remaining_columns_descending_with_nulls_last():
    rows = [(1, None, "z", day(2)), (1, "B", "z", day(2)), (1, "a", None, day(2))]
    older_row = (1, "z", "z", day(1))
    for input_rows in (rows, rows[::-1]):
        current_df = get_current_rows(
            create_dataframe(CUSTOMERS, [*input_rows, older_row]), "customer_id"
        )
        assert collect_sorted_rows(current_df) == [(1, "a", None, day(2))]


def test_latest_by_key_groups_null_keys_and_ranks_null_timestamps_last():
    rows = [(None, "a", "", day(1)), (None, "b", "", None), (2, "c", "", None)]
    latest_df = latest_by_key(
        create_dataframe(CUSTOMERS, rows), ["customer_id"], ["updated_at"]
    )
    assert collect_sorted_rows(latest_df) == [rows[0], rows[2]]


def test_current_rows_match_reference_implementation():
    rows = generate_messy_source_data()[ORDER_ITEMS]
    assert collect_sorted_rows(
        get_current_rows(create_dataframe(ORDER_ITEMS, rows), "order_item_id")
    ) == get_latest_records(rows)


def test_deduplicate_versions_keeps_one_row_per_timestamp():
    rows = [
        (1, "a", "", day(1)),
        (1, "b", "", day(1)),
        (1, "a", "", day(2)),
        (1, "c", "", None),
    ]
    assert collect_sorted_rows(
        deduplicate_versions(create_dataframe(CUSTOMERS, rows), "customer_id")
    ) == sorted(rows[1:3])


def test_versions_are_partially_aggregated_before_shuffle():
    plan = get_executed_plan(
        get_current_rows(
            create_dataframe(CUSTOMERS, generate_messy_source_data()[CUSTOMERS]),
            "customer_id",
        )
    )
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]
