"""Validity periods (SCD Type 2 history) and as-of joins.

An *observation* records a key's state effective from a timestamp. There is at most one per key and
timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.instants import END_OF_TIME, timestamp_literal, utc_date
from starloom.operators.hot_keys import find_hot_keys
from starloom.operators.latest import has_key_and_timestamp, latest_by_key
from starloom.operators.lookup import lookup
from starloom.operators.ordered import (
    OrderedGroups,
    next_value,
    row_number,
    previous_non_null,
)
from starloom.operators.ranges import expand_range
from starloom.storage.scratch import pin


def filter_state_changes(
    observations: OrderedGroups, state_cols: Sequence[str]
) -> OrderedGroups:
    """Keep each key's first observation and those that differ from the previous one."""
    state = F.struct(*state_cols)
    return observations.with_columns(_before=previous_non_null(state)).where(
        ~state.eqNullSafe(F.col("_before"))
    )


def build_validity_periods(
    observations: DataFrame,
    key: str,
    observed_at: str,
    state_cols: Sequence[str],
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Return one row per key and contiguous period of unchanged ``state_cols`` (null-safe).

    Periods are numbered from 1 in ``version_no``. They run from ``valid_from`` (inclusive) to
    ``valid_to`` (exclusive), which is null for the period flagged ``is_current``.
    """
    changes = filter_state_changes(
        OrderedGroups.of(observations, key, [observed_at], hot_keys), state_cols
    )
    periods = changes.with_columns(
        version_no=row_number(), valid_to=next_value(F.col(observed_at))
    )
    return periods.rows().select(
        key,
        F.col("version_no").cast("int"),
        *state_cols,
        F.col(observed_at).alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def find_affected_periods(
    periods: DataFrame, observations: DataFrame, key: str, observed_at: str
) -> DataFrame:
    """Return each observed key's periods that had not ended before its earliest observation."""
    earliest = observations.groupBy(key).agg(F.min(observed_at).alias("_earliest"))
    is_affected = F.col("is_current") | (F.col("valid_to") >= F.col("_earliest"))
    return lookup(periods, earliest, key, "inner").where(is_affected).drop("_earliest")


def rebuild_periods(
    affected: DataFrame,
    observations: DataFrame,
    key: str,
    observed_at: str,
    state_cols: Sequence[str],
) -> DataFrame:
    """Merge ``observations`` into the ``affected`` periods and return the replacement periods.

    The start of a stored period counts as an observation, unless a new one has the same timestamp.
    The result matches a full rebuild if the observations are complete between each key's earliest
    and latest timestamps, and either extend to the present or have been merged before.
    """
    stored = affected.select(key, F.col("valid_from").alias(observed_at), *state_cols)
    timeline = stored.withColumn("_is_new", F.lit(False)).unionByName(
        observations.select(key, observed_at, *state_cols, F.lit(True).alias("_is_new"))
    )
    deduplicated = latest_by_key(timeline, [key, observed_at], ["_is_new"])
    periods = build_validity_periods(
        deduplicated, key, observed_at, state_cols, find_hot_keys(timeline, key)
    )
    version_offsets = affected.groupBy(key).agg(
        (F.min("version_no") - 1).alias("_untouched")
    )
    return (
        lookup(periods, version_offsets, key)
        .withColumn("version_no", F.col("version_no") + F.zeroifnull("_untouched"))
        .drop("_untouched")
    )


def join_as_of(
    df: DataFrame,
    observations: DataFrame,
    key: str,
    as_of: Column,
    observed_at: str,
    output_col: str,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Add the key's latest observation at or before each row's ``as_of`` as struct ``output_col``.

    The struct is null if there is no such observation, or if the key or ``as_of`` is null. Both
    inputs are sorted into one timeline, so cost scales with their combined size, not their product.
    """
    events = observations.dropna(subset=[key, observed_at]).select(
        key,
        F.col(observed_at).alias("_moment"),
        F.struct(*(column for column in observations.columns if column != key)).alias(
            "_observed"
        ),
    )
    # Observations have a null position, so they sort first within a timestamp. The position also
    # acts as a salt, letting rows with the same key and timestamp span several slices.
    probes = df.withColumns({"_moment": as_of, "_position": F.xxhash64(*df.columns)})
    timeline = probes.unionByName(events, allowMissingColumns=True)
    groups = OrderedGroups.of(timeline, key, ["_moment", "_position"], hot_keys)
    forward_filled = groups.with_columns(
        **{output_col: previous_non_null(F.col("_observed"))}
    ).rows()
    return forward_filled.where(F.isnotnull("_position")).select(
        *df.columns, output_col
    )


def join_as_of_day(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    state: Column,
    output_col: str,
) -> DataFrame:
    """Add the key's non-null ``state`` at the end of each row's ``date_col`` as ``output_col``.

    The result is null if no version existed by then. Versions are first reduced to the UTC days
    whose end-of-day state differs from the previous day's. The per-key sort and the comparisons
    per row are therefore bounded by the number of days, however often the key is updated.
    """
    dated = versions.where(has_key_and_timestamp(key)).withColumn(
        "_from", utc_date("updated_at")
    )
    daily_latest = latest_by_key(dated, [key, "_from"], ["updated_at"])
    window = Window.partitionBy(key).orderBy("_from")
    periods = (
        daily_latest.select(key, "_from", state.alias(output_col))
        .withColumn(
            "_is_change", ~F.lag(output_col).over(window).eqNullSafe(F.col(output_col))
        )
        .where("_is_change")
        .select(key, output_col, "_from", F.lead("_from").over(window).alias("_until"))
    )
    in_period = (F.col(date_col) >= F.col("_from")) & (
        F.isnull("_until") | (F.col(date_col) < F.col("_until"))
    )
    return lookup(df, periods, key, where=in_period).drop("_from", "_until")


def overlay_periods(periods: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Split periods at each change of the parent referenced by ``key``, and add its state.

    ``parents`` holds the validity periods for that key. A parent's state is null before its first
    period. Two as-of joins find the range of parent versions overlapping each period, so periods
    are never compared with non-overlapping versions.
    """
    periods, parents = pin(periods), pin(parents)
    hot_keys = find_hot_keys(periods.select(key).union(parents.select(key)), key)
    starts = parents.select(key, "valid_from", "version_no")
    end = F.ifnull(
        F.timestamp_micros(F.unix_micros("valid_to") - 1),
        timestamp_literal(END_OF_TIME),
    )
    spans = join_as_of(
        periods, starts, key, F.col("valid_from"), "valid_from", "_first", hot_keys
    )
    spans = join_as_of(spans, starts, key, end, "valid_from", "_last", hot_keys)
    first = F.zeroifnull("_first.version_no")
    last = F.zeroifnull("_last.version_no")

    # Version 0 is a placeholder for the time before a parent's first period.
    placeholders = parents.groupBy(key).agg(
        F.lit(0).alias("version_no"), F.min("valid_from").alias("valid_to")
    )
    metadata_cols = (key, "version_no", "valid_from", "valid_to", "is_current")
    state_cols = [name for name in parents.columns if name not in metadata_cols]
    version_key = F.struct(key, "version_no")
    versions = parents.unionByName(placeholders, allowMissingColumns=True).select(
        version_key.alias("_version"),
        F.struct("valid_from", "valid_to", *state_cols).alias("_parent"),
    )
    segments = expand_range(spans, "version_no", first, last).withColumn(
        "_version", version_key
    )
    valid_to = F.least("valid_to", "_parent.valid_to")
    return (
        lookup(segments, versions, "_version")
        .where(F.isnotnull("_parent") | (F.col("version_no") == 0))
        .withColumns(
            {
                "valid_from": F.greatest("valid_from", "_parent.valid_from"),
                "valid_to": valid_to,
                "is_current": valid_to.isNull(),
            }
        )
        .select(*periods.columns, *(f"_parent.{name}" for name in state_cols))
    )
