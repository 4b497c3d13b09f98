import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.hot_keys import find_hot_keys
from starloom.operators.ordered import (
    OrderedGroups,
    next_value,
    row_number,
    previous_non_null,
    running_sum,
    total,
)
from tests.support.frames import create_dataframe, sort_rows, collect_sorted_rows

EVENT_SCHEMA = "key string, position int, amount int, note string"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    keys = ["hot"] * 40 + [None] * 20 + [f"quiet {i}" for i in range(40)]
    notes = [None] * 12 + ["x", "y"]
    return [
        (rng.choice(keys), position, rng.randint(-9, 9), rng.choice(notes))
        for position in range(500)
    ]


def compute_expected_window_rows(events):
    for key in {event[0] for event in events}:
        group = [event for event in events if event[0] == key]
        for index, event in enumerate(group):
            previous_notes = [note for *_, note in group[:index] if note]
            yield (
                *event,
                sum(amount for _, _, amount, _ in group[: index + 1]),
                sum(amount for _, _, amount, _ in group),
                previous_notes[-1] if previous_notes else None,
                group[index + 1][1] if group[index + 1 :] else None,
            )


def apply_window_functions(groups):
    with_sums = groups.with_columns(
        so_far=running_sum(F.col("amount")), in_all=total(F.col("amount"))
    )
    return with_sums.with_columns(
        last_note=previous_non_null(F.col("note")),
        next_position=next_value(F.col("position")),
    ).rows()


@pytest.mark.parametrize("hot_keys", [[], ["hot"], ["hot", None, "quiet 1", "absent"]])
def test_splitting_hot_keys_preserves_window_results(events, hot_keys):
    groups = OrderedGroups.of(
        create_dataframe(EVENT_SCHEMA, events), "key", ["position"], hot_keys
    )
    assert collect_sorted_rows(apply_window_functions(groups)) == sort_rows(
        compute_expected_window_rows(events)
    )


def test_window_functions_span_slices_emptied_by_filter(events):
    groups = OrderedGroups.of(
        create_dataframe(EVENT_SCHEMA, events), "key", ["position"], ["hot"]
    )
    filtered_groups = groups.where(~F.col("position").between(50, 450))
    expected = compute_expected_window_rows(
        [event for event in events if not 50 <= event[1] <= 450]
    )
    assert collect_sorted_rows(apply_window_functions(filtered_groups)) == sort_rows(
        expected
    )


def test_hot_keys_include_null(events, as_if_large):
    assert set(find_hot_keys(create_dataframe(EVENT_SCHEMA, events), "key")) == {
        "hot",
        None,
    }


def test_hot_keys_require_minimum_row_count(events):
    assert find_hot_keys(create_dataframe(EVENT_SCHEMA, events), "key") == []


def test_hot_keys_require_minimum_share_of_rows(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 20).alias("key")
    assert find_hot_keys(spark.range(1_000_000).select(key), "key") == [-1]


def test_hot_group_sort_is_distributed_across_partitions(spark, as_if_large):
    ranked_df = (
        OrderedGroups.single(spark.range(4_000), ["id"])
        .with_columns(rank=row_number())
        .rows()
    )
    rows = ranked_df.select(
        "id", "rank", F.spark_partition_id().alias("task")
    ).collect()
    assert all(row["rank"] == row.id + 1 for row in rows)
    assert len({row.task for row in rows}) >= 4
