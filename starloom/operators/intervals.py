"""Time-bounded interval joins."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.instants import MICROSECOND, micros_between
from starloom.functions.numbers import floor_div


def join_within(
    starts: DataFrame,
    events: DataFrame,
    key: str,
    start_at: str,
    event_at: str,
    duration: timedelta,
) -> DataFrame:
    """Join each start to its key's events from the start time to ``duration`` later, inclusive.

    Timestamps are bucketed by ``duration`` and the bucket is added to the join key. This spreads a
    hot key across buckets and compares each start with the events of only two buckets.
    """
    duration_micros = duration // MICROSECOND

    def to_bucket(timestamp_col: str) -> Column:
        return floor_div(F.unix_micros(timestamp_col), duration_micros)

    bucketed = starts.withColumn(
        "_slot", F.explode(F.array(to_bucket(start_at), to_bucket(start_at) + 1))
    )
    candidates = bucketed.join(
        events.withColumn("_slot", to_bucket(event_at)), [key, "_slot"]
    )
    return candidates.where(
        micros_between(start_at, event_at).between(0, duration_micros)
    ).drop("_slot")
