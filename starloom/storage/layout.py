"""Table partitioning schemes. A partition is the unit that is rewritten when data changes."""

import math
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from starloom.settings import get_min_range_bits

MAX_RANGES = 4096
_FEW_RANGES = 8
_KEY_RANGE = "starloom_range"
_BLOCK_BITS = 4
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Layout:
    """Partitioning by value of ``partition_by``, by range of the key ``cluster_by``, or none.

    A range spans ``2 ** range_bits`` integers, or seconds for timestamp keys. Keys of other types
    are hashed first.
    """

    partition_by: str | None = None
    cluster_by: str | None = None
    range_bits: int = 0

    @classmethod
    def by_key(cls, spark: SparkSession, key: str) -> "Layout":
        """Create a table's initial key range layout, using the minimum range width."""
        return cls(cluster_by=key, range_bits=get_min_range_bits(spark))

    @property
    def folder_column(self) -> str | None:
        """The partition column used in directory names."""
        return _KEY_RANGE if self.cluster_by else self.partition_by

    def with_folder_column(self, df: DataFrame) -> DataFrame:
        if not self.cluster_by:
            return df
        return df.withColumn(_KEY_RANGE, F.zeroifnull(self._range_of(df)))

    def arrange(self, df: DataFrame, is_range_partitioned: bool = False) -> DataFrame:
        """Rebalance rows for writing; Spark splits an oversized partition across several tasks.

        Set ``is_range_partitioned`` if each task already holds contiguous key ranges.
        """
        if not self.folder_column or (is_range_partitioned and self.cluster_by):
            return df
        return (
            self.with_folder_column(df)
            .hint("rebalance", self.folder_column)
            .drop(_KEY_RANGE)
        )

    def gather(self, df: DataFrame, estimated_rows: int) -> DataFrame:
        """Add the key range column and repartition by it, so each range is in a single task.

        For large inputs, the partition count scales with ``estimated_rows`` so that no task sorts
        more than a few ranges.
        """
        with_range = self.with_folder_column(df)
        num_partitions = estimated_rows // _ROWS_PER_TASK
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
            return with_range.repartition(
                min(num_partitions, 4 * MAX_RANGES), _KEY_RANGE
            )
        return with_range.repartition(_KEY_RANGE)

    def block_of(self, df: DataFrame) -> Column:
        """Return a block ID shared by only a few adjacent keys, as a selective sort prefix."""
        return replace(self, range_bits=_BLOCK_BITS)._range_of(df)

    def fitted(
        self,
        df: DataFrame,
        stored_ranges: Collection[int] = (),
        stored_count: int = 0,
        aggregates: Sequence[Column] = (),
    ) -> tuple["Layout", list[Row]]:
        """Return a layout sized for the table with ``df`` added, and per-range summaries of ``df``.

        Each summary has the ``range`` ID (null for null keys), the ``rows`` count and the
        ``aggregates``. The number of ranges and the rows per range both grow with the square root
        of the table size, up to ``MAX_RANGES``. Ranges are therefore widened roughly each time the
        table quadruples, in which case one range may have several summaries.
        """
        layout = self
        while len(summaries := layout._summarise(df, aggregates)) > MAX_RANGES:
            layout = layout._widened(4)
        ranges = {
            range_id >> (layout.range_bits - self.range_bits)
            for range_id in stored_ranges
        }
        ranges |= {summary.range for summary in summaries} - {None}
        row_count = stored_count + sum(summary.rows for summary in summaries)
        range_limit = min(max(math.isqrt(row_count) // 32, _FEW_RANGES), MAX_RANGES)
        summarised_bits = layout.range_bits
        if len(ranges) > range_limit:
            while len(ranges) > range_limit // 2:
                ranges, layout = {
                    range_id >> 1 for range_id in ranges
                }, layout._widened(1)
        added_bits = layout.range_bits - summarised_bits
        return layout, [
            _coarsen_range_summary(summary, added_bits) for summary in summaries
        ]

    def is_even(
        self, df: DataFrame, stored_count: int, incoming_summaries: Sequence[Row]
    ) -> bool:
        """Return True if no range is skewed to several times the size that ``fitted`` targets.

        ``df`` holds the stored rows, one per key, plus the rows that ``fitted`` summarised as
        ``incoming_summaries``. It is scanned only if the counts alone cannot rule out skew.
        """
        incoming_counts = Counter()
        for summary in incoming_summaries:
            incoming_counts[summary.range] += summary.rows
        skew_threshold = 512 * math.isqrt(stored_count + incoming_counts.total())
        is_integral = isinstance(df.schema[self.cluster_by].dataType, IntegralType)
        max_stored = (
            min(stored_count, 2**self.range_bits) if is_integral else stored_count
        )
        if max_stored + max(incoming_counts.values(), default=0) <= skew_threshold:
            return True
        return all(
            summary.rows <= skew_threshold for summary in self._summarise(df, ())
        )

    def _summarise(self, df: DataFrame, aggregates: Sequence[Column]) -> list[Row]:
        by_range = df.groupBy(self._range_of(df).alias("range"))
        return by_range.agg(F.count("*").alias("rows"), *aggregates).take(
            MAX_RANGES + 1
        )

    def _widened(self, bits: int) -> "Layout":
        return replace(self, range_bits=min(self.range_bits + bits, 63))

    def _range_of(self, df: DataFrame) -> Column:
        is_ordered = isinstance(
            df.schema[self.cluster_by].dataType, IntegralType | TimestampType
        )
        numeric_key = (
            F.col(self.cluster_by).cast("long")
            if is_ordered
            else F.xxhash64(self.cluster_by)
        )
        return F.shiftright(numeric_key, self.range_bits)


def _coarsen_range_summary(summary: Row, added_bits: int) -> Row:
    if summary.range is None:
        return summary
    return Row(**summary.asDict() | {"range": summary.range >> added_bits})
