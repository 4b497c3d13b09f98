"""Skew-tolerant window functions over groups of any size.

A standard window processes each group in one task. Here, oversized groups are range-partitioned
into consecutive slices. Each slice is windowed independently, and one summary row per slice
propagates state to the other slices. All remaining groups use a standard window, so without hot
keys the query plan is the same as Spark's default.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.operators.hot_keys import find_hot_keys, is_hot_key
from starloom.settings import get_shuffle_partitions
from starloom.storage.scratch import pin

_SLICES_PER_PARTITION = 2
_SLICE = "_slice"
_ORDER = "_order"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed for evaluation over slices.

    ``within`` evaluates it over one slice or unsliced group. ``summary`` aggregates a slice,
    ``across`` derives each slice's carry-over value from the slice summaries, and ``combine``
    merges the slice-local result with that carry-over.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column) -> WindowMeasure:
    """Return the group's cumulative sum of a non-null ``value``, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: F.coalesce(local + carry, local),
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def total(value: Column) -> WindowMeasure:
    """Return the sum of ``value`` over all rows of the group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda _, carry: carry,
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Return the last non-null ``value`` among the group's preceding rows."""
    return WindowMeasure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(_ORDER))),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def next_value(value: Column) -> WindowMeasure:
    """Return the next row's ``value``, or null for a group's last row. Values must be non-null."""
    return WindowMeasure(
        within=lambda window: F.lead(value).over(window),
        summary=F.min_by(value, F.col(_ORDER)),
        across=lambda summary, window: F.lead(summary).over(window),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted ascending by ``order``, which must be unique per group."""

    key: str
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        hot_keys: Sequence | None = None,
    ) -> "OrderedGroups":
        """Group and sort ``df``.

        ``hot_keys`` only affects load balancing, never results. Pass it when it can be computed
        from a cheaper DataFrame than ``df``.
        """
        if hot_keys is None:
            hot_keys = find_hot_keys(df, key)
        if not hot_keys:
            return cls(key, order_by, df, None)
        is_hot = is_hot_key(key, hot_keys)
        slice_count = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        partitioned = df.where(is_hot).repartitionByRange(slice_count, key, *order_by)
        # Range boundaries vary between evaluations, so materialize the slices.
        sliced = pin(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        return cls(key, order_by, df.where(~is_hot), sliced)

    @classmethod
    def single(cls, df: DataFrame, order_by: Sequence[str]) -> "OrderedGroups":
        """Sort all rows as one group, identified by a constant ``_group`` column."""
        return cls.of(
            df.withColumn("_group", F.lit(0)), "_group", order_by, hot_keys=[0]
        )

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE))

    def where(self, condition: Column) -> "OrderedGroups":
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def with_columns(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add a column for each measure. Measures in the same call share passes over the data."""
        whole = self._windowed(self.whole, [self.key], measures)
        if self.sliced is None:
            return replace(self, whole=whole)

        summaries = (
            self.sliced.withColumn(_ORDER, F.struct(*self.order))
            .groupBy(self.key, _SLICE)
            .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        )
        window = Window.partitionBy(self.key).orderBy(_SLICE)
        carry_cols = (
            m.across(F.col(name), window).alias(name) for name, m in measures.items()
        )
        # A struct join key is null-safe. Each slice and each hot key adds at most one row, so the
        # broadcast is bounded by the number of shuffle partitions, not by the data size.
        slice_key = F.struct(self.key, _SLICE)
        carry_df = summaries.select(
            slice_key.alias("_piece"), F.struct(*carry_cols).alias("_carried")
        )
        combined_cols = {
            name: measure.combine(F.col(name), F.col("_carried")[name])
            for name, measure in measures.items()
        }
        sliced = (
            self._windowed(self.sliced, [self.key, _SLICE], measures)
            .join(F.broadcast(carry_df), slice_key == F.col("_piece"))
            .withColumns(combined_cols)
            .drop("_piece", "_carried")
        )
        return replace(self, whole=whole, sliced=sliced)

    def _windowed(
        self, df: DataFrame, partition_by: list[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self.order)
        return df.withColumns({name: m.within(window) for name, m in measures.items()})


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
