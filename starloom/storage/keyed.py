"""A table with one row per key, where upserts keep the latest version of each row."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.instants import from_micros
from starloom.operators.latest import has_key_and_timestamp, latest_by_key
from starloom.operators.selection import Selection
from starloom.storage.layout import Layout
from starloom.storage.pointer import retry_when_overtaken
from starloom.storage.scratch import scratch_scope
from starloom.storage.table import RewriteScope, Table, Version

# Metadata columns stored with the source columns: the table version that last changed the row,
# and a soft-delete flag for keys that are no longer in the source.
CHANGED_IN = "_changed_in"
DELETED = "_deleted"


@dataclass(frozen=True)
class BatchStats:
    """Row counts and change timestamp range of an upsert batch; timestamps are None if empty."""

    rows: int
    unplaceable_rows: int
    earliest: datetime | None
    latest: datetime | None


@dataclass(frozen=True)
class UpsertResult:
    """Upsert metrics: input batch stats, inserted and matched key counts, and final row count."""

    delivery: BatchStats
    keys_inserted: int
    keys_updated: int
    target_rows: int


@dataclass(frozen=True)
class ChangeSet:
    """The keys that changed between two versions, and their active rows before and after."""

    keys: DataFrame
    before: DataFrame
    live: Selection

    @property
    def after(self) -> DataFrame:
        return self.live.rows

    def values(self, column: str) -> DataFrame:
        """Return the column's values from both the before and after images of the changed rows."""
        return self.before.select(column).union(self.after.select(column))


class KeyedTable:
    """The current rows of one source table, partitioned by key range.

    When keys increase over time and changes mostly affect recent rows, an upsert rewrites only a
    few partitions regardless of table size.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, changed_at: str = "updated_at"
    ):
        self.table = Table(spark, path, Layout.by_key(spark, key))
        self.key = key
        self.changed_at = changed_at

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the active rows, without the metadata columns."""
        return _get_active_rows(self.table.read(version))

    def read_with_deleted(self) -> DataFrame:
        """Read all rows, with ``is_deleted`` flagging keys that are no longer in the source."""
        return (
            self.table.read().drop(CHANGED_IN).withColumnRenamed(DELETED, "is_deleted")
        )

    @retry_when_overtaken
    def upsert(self, df: DataFrame, overrule: bool = False) -> UpsertResult:
        """Insert new keys and replace rows with newer versions, creating the table if needed.

        Stored and incoming rows are deduplicated by the same rule, so increments may arrive out of
        order or be replayed. With ``overrule``, incoming rows always take precedence over stored
        ones. Rows with a null key or change timestamp are dropped. ``df`` is evaluated more than
        once and must return the same rows each time.
        """
        base = self.table.current_or_blank(_with_change_metadata(df, 0).schema)
        scope, summaries, stats = self._measure(base, df)
        if base.number and stats.rows == stats.unplaceable_rows:
            return UpsertResult(stats, 0, 0, base.row_count)

        incoming = _with_change_metadata(
            df.where(has_key_and_timestamp(self.key, self.changed_at)), base.number + 1
        )
        merged = self._merged(
            scope, Selection(incoming, stats.rows), summaries, overrule
        )
        match_metrics = Observation()
        merged = merged.observe(match_metrics, F.count_if("_was_known").alias("keys"))
        row_count = self.table.swap(scope, merged.drop("_was_known")).row_count
        return UpsertResult(
            stats, row_count - base.row_count, match_metrics.get["keys"], row_count
        )

    @scratch_scope()
    def sync_deletes(self, source_keys: DataFrame) -> int:
        """Soft-delete rows whose key is not in ``source_keys``, and restore keys that reappear.

        Watermark-based loads cannot detect deletes. Soft-deleted rows are retained for auditing
        but are no longer active. Returns the number of rows whose delete flag changed.
        """
        base = self.table.current()
        present_keys = (
            source_keys.select(self.key).distinct().withColumn("_present", F.lit(True))
        )
        joined = self.table.read(base).join(present_keys, self.key, "left")
        mismatched = joined.where(F.col(DELETED) != F.isnull("_present"))
        keys_to_toggle = Selection.pinned(mismatched.select(self.key))
        if keys_to_toggle.count:
            scope, _ = self.table.covering(base, keys_to_toggle.rows)
            toggled = keys_to_toggle.pick(scope.rows, self.key).withColumns(
                {DELETED: ~F.col(DELETED), CHANGED_IN: F.lit(base.number + 1)}
            )
            rewritten = toggled.unionByName(keys_to_toggle.spare(scope.rows, self.key))
            self.table.swap(scope, scope.layout.arrange(rewritten))
        return keys_to_toggle.count

    def changes(self, since: Version, until: Version) -> ChangeSet:
        """Return before and after images of the rows changed after ``since``, up to ``until``.

        Only the partitions rewritten between the two versions are read.
        """
        old, new = set(since.folders), set(until.folders)
        changed_df = self.table.read(until, new - old).where(
            F.col(CHANGED_IN) > since.number
        )
        changed = (
            Selection.pinned(changed_df) if new - old else Selection(changed_df, 0)
        )
        before = changed.pick(
            _get_active_rows(self.table.read(since, old - new)), self.key
        )
        after = replace(changed, rows=_get_active_rows(changed.rows))
        return ChangeSet(changed.rows.select(self.key), before, after)

    def unchanged(self, since: Version, until: Version) -> DataFrame:
        """Return the active rows that did not change between the two versions."""
        return _get_active_rows(
            self.table.read(until).where(F.col(CHANGED_IN) <= since.number)
        )

    def _measure(
        self, base: Version, df: DataFrame
    ) -> tuple[RewriteScope, list[Row], BatchStats]:
        """Compute batch statistics and find the affected partitions in a single pass."""
        valid_key = F.when(
            has_key_and_timestamp(self.key, self.changed_at), F.col(self.key)
        )
        scope, summaries = self.table.covering(
            base,
            df.withColumn(self.key, valid_key),
            F.unix_micros(F.min(self.changed_at)).alias("earliest"),
            F.unix_micros(F.max(self.changed_at)).alias("latest"),
        )
        timestamps = {
            micros for row in summaries for micros in (row.earliest, row.latest)
        } - {None}
        stats = BatchStats(
            rows=sum(row.rows for row in summaries),
            unplaceable_rows=sum(row.rows for row in summaries if row.range is None),
            earliest=from_micros(min(timestamps, default=None)),
            latest=from_micros(max(timestamps, default=None)),
        )
        return scope, summaries, stats

    def _merged(
        self,
        scope: RewriteScope,
        incoming: Selection,
        summaries: list[Row],
        overrule: bool,
    ) -> DataFrame:
        """Merge incoming rows into the rewrite scope and distribute the result for writing.

        A single shuffle by key range serves both deduplication and the write. If a range is skewed,
        for example by a key with many versions, rows are deduplicated first and then rebalanced.
        """
        layout, base = scope.layout, scope.base
        combined = incoming.rows.unionByName(scope.rows)
        if layout.is_even(combined, base.row_count, summaries):
            estimated_scope_rows = (
                base.row_count * len(scope.folders) // max(len(base.folders), 1)
            )
            partitioned = layout.gather(combined, incoming.count + estimated_scope_rows)
            return self._winners_in_place(partitioned, scope, overrule).drop(
                layout.folder_column
            )
        candidates = incoming.rows.unionByName(incoming.pick(scope.rows, self.key))
        rewritten = self._winners(candidates, [self.key], overrule).unionByName(
            incoming.spare(scope.rows, self.key), allowMissingColumns=True
        )
        return layout.arrange(rewritten)

    def _winners_in_place(
        self, df: DataFrame, scope: RewriteScope, overrule: bool
    ) -> DataFrame:
        """Deduplicate range-partitioned rows like ``_winners``: sort and keep each key's last row.

        Most keys have a single row, so a ``lead`` comparison is cheaper than an aggregation.
        """
        range_col = scope.layout.folder_column
        order_cols = [CHANGED_IN, self.changed_at] if overrule else [self.changed_at]
        tiebreakers = [
            col for col in df.columns if col not in (range_col, self.key, *order_cols)
        ]
        window = Window.partitionBy(scope.layout.block_of(df), range_col).orderBy(
            self.key,
            *order_cols,
            *(-F.col(col) if col == CHANGED_IN else col for col in tiebreakers)
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        key = F.col(self.key)
        is_stored = F.col(CHANGED_IN) <= scope.base.number
        has_stored, has_incoming = (
            key.eqNullSafe(
                F.last(F.when(predicate, key), ignorenulls=True).over(running_window)
            )
            for predicate in (is_stored, ~is_stored)
        )
        is_last = ~key.eqNullSafe(F.lead(key).over(window))
        flagged = df.withColumns(
            {"_was_known": has_stored & has_incoming, "_wins": is_last}
        )
        return flagged.where("_wins").drop("_wins")

    def _winners(self, df: DataFrame, keys: list[str], overrule: bool) -> DataFrame:
        is_matched = F.min(CHANGED_IN) != F.max(CHANGED_IN)
        if overrule:
            order_cols = [CHANGED_IN, self.changed_at]
            return latest_by_key(df, keys, order_cols, _was_known=is_matched)
        # Prefer the stored row over an identical incoming one, so a replay is not seen as a change.
        negated_version = -F.col(CHANGED_IN)
        candidates = df.withColumn(CHANGED_IN, negated_version)
        latest = latest_by_key(
            candidates, keys, [self.changed_at], _was_known=is_matched
        )
        return latest.withColumn(CHANGED_IN, negated_version)


def _with_change_metadata(df: DataFrame, version_number: int) -> DataFrame:
    return df.withColumns({CHANGED_IN: F.lit(version_number), DELETED: F.lit(False)})


def _get_active_rows(df: DataFrame) -> DataFrame:
    return df.where(~F.col(DELETED)).drop(CHANGED_IN, DELETED)
