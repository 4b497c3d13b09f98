import random

import pytest
from pyspark.sql import functions as F

from starloom.functions.instants import MICROSECOND
from starloom.operators.history import (
    join_as_of,
    join_as_of_day,
    overlay_periods,
    build_validity_periods,
)
from tests.support.frames import day, create_dataframe, sort_rows, collect_sorted_rows

OBSERVATION_SCHEMA = "key int, state string, updated_at timestamp"


def periods_of(observations, hot_keys=()):
    return build_validity_periods(
        create_dataframe(OBSERVATION_SCHEMA, observations),
        "key",
        "updated_at",
        ["state"],
        hot_keys,
    )


@pytest.mark.parametrize("hot_keys", [[], [1]])
def test_validity_periods_merge_consecutive_equal_states(hot_keys):
    states = [None, None, "a", "a", "b", "a"]
    observations = [(1, state, day(offset)) for offset, state in enumerate(states)]
    assert collect_sorted_rows(periods_of(observations, hot_keys)) == [
        (1, 1, None, day(0), day(2), False),
        (1, 2, "a", day(2), day(4), False),
        (1, 3, "b", day(4), day(5), False),
        (1, 4, "a", day(5), None, True),
    ]


@pytest.mark.parametrize("hot_keys", [[], [1, None]])
def test_join_as_of_matches_brute_force_search(hot_keys):
    rng = random.Random(5)
    observations = [
        (key, f"{key}@{offset}", day(offset))
        for key in (1, 2)
        for offset in range(3, 40, 3 * key)
    ]
    timestamps = [None, *map(day, range(45))]
    probes = [
        (rng.choice([1, 1, 2, 3, None]), rng.choice(timestamps)) for _ in range(200)
    ]

    def get_expected_state(key, as_of):
        prior_states = [
            state for k, state, ts in observations if k == key and as_of and ts <= as_of
        ]
        return prior_states[-1] if prior_states else None

    probes_df = create_dataframe("key int, at timestamp", probes)
    states_df = create_dataframe(OBSERVATION_SCHEMA, observations)
    joined_df = join_as_of(
        probes_df, states_df, "key", F.col("at"), "updated_at", "then", hot_keys
    )
    expected = ((*probe, get_expected_state(*probe)) for probe in probes)
    assert collect_sorted_rows(joined_df, "key", "at", "then.state") == sort_rows(
        expected
    )


def test_join_as_of_day_includes_versions_through_end_of_day():
    versions = [
        (1, "morning", day(5)),
        (1, "night", day(6) - MICROSECOND),
        (1, "next", day(6)),
    ]
    days_df = create_dataframe(
        "key int, day date", [(1, None), *((1, day(n).date()) for n in (4, 5, 6, 90))]
    )
    joined_df = join_as_of_day(
        days_df,
        create_dataframe(OBSERVATION_SCHEMA, versions),
        "key",
        "day",
        F.col("state"),
        "then",
    )
    assert [state for *_, state in collect_sorted_rows(joined_df)] == [
        None,
        None,
        "night",
        "next",
        "next",
    ]


def test_overlay_periods_splits_at_parent_changes():
    parents_df = periods_of(
        [(1, "old", day(2)), (1, "new", day(4)), (1, "last", day(6))]
    )
    periods_df = create_dataframe(
        "child int, key int, valid_from timestamp, valid_to timestamp, is_current boolean",
        [
            (7, 1, day(1), day(6), False),
            (7, 9, day(6), None, True),
            (8, 1, day(4), None, True),
        ],
    )
    split_df = overlay_periods(periods_df, parents_df, "key")
    assert collect_sorted_rows(
        split_df, "child", "valid_from", "valid_to", "state", "is_current"
    ) == [
        (7, day(1), day(2), None, False),
        (7, day(2), day(4), "old", False),
        (7, day(4), day(6), "new", False),
        (7, day(6), None, None, True),
        (8, day(4), day(6), "new", False),
        (8, day(6), None, "last", True),
    ]
