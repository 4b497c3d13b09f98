"""Find the values that account for a large share of a table, in one scan without shuffling rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.sketches import sketch_merge_salt

# This many counters per potentially frequent value bounds the estimation error to about a tenth
# of the requested share. Spark's sketch supports at most one million counters.
_COUNTERS_PER_VALUE = 25
_MAX_COUNTERS = 1_000_000


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values of same-typed columns that occur in at least ``min_share`` of the rows.

    Output columns are ``column_name``, ``value`` (nullable) and ``rows`` (the estimated count).
    Counts are never underestimated, so no frequent value is missed, but values slightly below the
    threshold may be included. Raises ``ValueError`` if ``min_share`` is too small to guarantee this.
    """
    max_values = math.ceil(1 / min_share)
    if _COUNTERS_PER_VALUE * max_values > _MAX_COUNTERS:
        raise ValueError(
            f"min_share must be at least {_COUNTERS_PER_VALUE / _MAX_COUNTERS}"
        )

    def apply_to_columns(function: str, size: int) -> list[Column]:
        return [
            F.call_function(function, F.col(name), F.lit(size)).alias(name)
            for name in columns
        ]

    counters = _COUNTERS_PER_VALUE * max_values
    return (
        df.select(*columns, sketch_merge_salt())
        .groupBy("lane")
        .agg(
            F.count("*").alias("_total"),
            *apply_to_columns("approx_top_k_accumulate", counters),
        )
        .groupBy(F.lit("all lanes"))
        .agg(
            F.sum("_total").alias("_total"),
            *apply_to_columns("approx_top_k_combine", counters),
        )
        .select("_total", *apply_to_columns("approx_top_k_estimate", 2 * max_values))
        .unpivot("_total", list(columns), "column_name", "leaders")
        .select("_total", "column_name", F.inline("leaders").alias("value", "rows"))
        .where(F.col("rows") / F.col("_total") >= min_share)
        .drop("_total")
    )
