from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions.instants import (
    MICROSECOND,
    from_micros,
    timestamp_literal,
    parse_instant,
    seconds_between,
    utc_date,
    format_utc_timestamp,
)
from tests.support.frames import day, collect_sorted_rows
from tests.support.sessions import NON_UTC_TIME_ZONE_CONF, settings


@pytest.fixture(autouse=True)
def far_time_zone(spark):
    with settings(spark, NON_UTC_TIME_ZONE_CONF):
        yield


@pytest.mark.parametrize(
    "text",
    ["1900-01-01 00:00:00", "1969-12-31 23:59:59.999999", "2026-03-08 02:30:00.25"],
)
def test_timestamp_round_trips_through_spark(spark, text):
    ts_col = timestamp_literal(parse_instant(text))
    converted_df = spark.range(1).select(
        format_utc_timestamp(ts_col), F.unix_micros(ts_col), utc_date(ts_col)
    )
    ((formatted, micros, calendar_date),) = collect_sorted_rows(converted_df)
    assert formatted == text
    assert from_micros(micros) == parse_instant(text)
    assert calendar_date == date.fromisoformat(text[:10])


def test_parse_instant_assumes_utc_unless_offset_is_given():
    assert parse_instant("2026-01-01") == datetime(2026, 1, 1, tzinfo=UTC)
    assert parse_instant("2026-01-01T05:30:00+05:30") == datetime(
        2026, 1, 1, tzinfo=UTC
    )


def test_elapsed_seconds_are_rounded_down(spark):
    start = timestamp_literal(day(0))
    end = timestamp_literal(day(1) - MICROSECOND)
    elapsed_df = spark.range(1).select(
        seconds_between(start, end), seconds_between(end, start)
    )
    assert collect_sorted_rows(elapsed_df) == [(86_399, -86_400)]
