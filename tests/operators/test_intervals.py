from datetime import timedelta

from starloom.functions.instants import MICROSECOND
from starloom.operators.intervals import join_within
from tests.support.frames import day, create_dataframe, collect_sorted_rows


def test_join_within_includes_both_bounds_for_any_start_time():
    duration = timedelta(hours=1)
    starts = [(1, day(0)), (1, day(0) + duration / 3), (2, day(-30_000) - MICROSECOND)]
    offsets = [
        -MICROSECOND,
        timedelta(0),
        duration / 2,
        duration,
        duration + MICROSECOND,
    ]
    events = [(key, start + offset) for key, start in starts for offset in offsets]
    joined_df = join_within(
        create_dataframe("key int, started timestamp", starts),
        create_dataframe("key int, happened timestamp", events),
        "key",
        "started",
        "happened",
        duration,
    )
    assert collect_sorted_rows(joined_df) == sorted(
        (key, start, event_time)
        for key, start in starts
        for event_key, event_time in events
        if key == event_key and start <= event_time <= start + duration
    )
