"""A versioned Parquet table with atomic commits.

Spark can neither merge into plain Parquet nor overwrite files that it is reading. Each write
therefore goes to a new directory, and a version record lists the table's partition directories::

    <table>/data/write_id=<random>/<partition>/     immutable Parquet files, never deleted
    <table>/versions/<n>/version.json               the directories that make up version n

A write that fails before its version is committed is never visible to readers. An update rewrites
only the affected partitions and leaves the others in place.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.frames import create_empty_df
from starloom.operators.selection import Selection
from starloom.storage.files import Location, write_parquet
from starloom.storage.layout import Layout
from starloom.storage.pointer import VersionPointer
from starloom.storage.scratch import scratch_scope

_WRITE_ID = "write_id"
_PARTITION = "_partition"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when reading a table that has never been written."""


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot.

    ``marks`` holds the high-water mark of each input. The marks are committed atomically with
    the data, so a restarted job knows exactly where to resume.
    """

    number: int
    schema_json: str
    layout: Layout
    folders: list[str]
    row_count: int
    marks: dict[str, int]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))


@dataclass(frozen=True)
class RewriteScope:
    """The ``folders`` of a version to rewrite, their existing ``rows``, and the target layout."""

    base: Version
    folders: list[str]
    rows: DataFrame
    layout: Layout


class Table:
    """A versioned Parquet table. ``layout`` applies when the table is created or overwritten.

    Writes use optimistic concurrency control: a write passes the version it was computed from as
    ``base``, and fails if that is no longer the latest version.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.data_path = f"{self.path}/data"
        self._layout = layout
        self._pointer = VersionPointer(spark, f"{self.path}/versions")

    def latest(self) -> Version | None:
        """Return the latest version, or None if the table has never been written."""
        version_number = self._pointer.highest()
        return self.version(version_number) if version_number else None

    def current(self) -> Version:
        """Return the latest version, raising ``MissingTableError`` if there is none."""
        version = self.latest()
        if version is None:
            raise MissingTableError(f"no table has been written at {self.path}")
        return version

    def current_or_blank(self, schema: StructType) -> Version:
        """Return the latest version, or an empty version 0 as the base for the first write."""
        empty_version = Version(
            0, schema.toNullable().json(), self._layout or Layout(), [], 0, {}
        )
        return self.latest() or empty_version

    def version(self, version_number: int) -> Version:
        record = self._pointer.read(version_number)
        return Version(**{**record, "layout": Layout(**record["layout"])})

    def exists(self) -> bool:
        return self._pointer.highest() > 0

    def marks(self) -> dict[str, int]:
        """Return the latest high-water marks, or an empty dict if the table does not exist."""
        version = self.latest()
        return version.marks if version else {}

    def read(
        self, version: Version | None = None, folders: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally restricted to ``folders``.

        The returned DataFrame is a snapshot and is unaffected by later writes.
        """
        version = version or self.current()
        folders = version.folders if folders is None else folders
        if not folders:
            return create_empty_df(self.spark, version.schema)
        return self._scan(version, folders).select(*version.schema.names)

    def overwrite(
        self,
        rows: DataFrame,
        marks: Mapping[str, int] | None = None,
        base: Version | None = None,
        inputs: Collection[Version] = (),
        finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        in_order: bool = False,
        keys: DataFrame | None = None,
    ) -> Version:
        """Replace all rows and high-water marks. ``rows`` may be derived from the table itself.

        ``inputs`` are the upstream versions of ``rows``. If one has the same clustering key, its
        key ranges are reused, and if it is the only input, the shuffle is skipped. The shuffle is
        also skipped when ``in_order`` indicates that the rows are already ordered by range.
        Without a matching input, the ranges are computed from ``keys`` if given, or from ``rows``.

        A table partitioned by a column keeps that partitioning. ``finish`` transforms the rows
        after they have been partitioned for the layout.
        """
        base = base or self.current_or_blank(rows.schema)
        layout = (
            base.layout if base.layout.partition_by else self._layout or base.layout
        )
        matching_layouts = [
            v.layout for v in inputs if v.layout.cluster_by == layout.cluster_by
        ]
        if layout.cluster_by:
            layout = (
                matching_layouts[0]
                if matching_layouts
                else layout.fitted(rows if keys is None else keys)[0]
            )
        is_partitioned = [v.layout for v in inputs] == [layout]
        rows = finish(rows if is_partitioned else layout.arrange(rows, in_order))
        folders, row_count = self._write(rows, layout)
        schema_json = rows.schema.toNullable().json()
        return self._publish(
            Version(
                base.number + 1,
                schema_json,
                layout,
                folders,
                row_count,
                dict(marks or {}),
            )
        )

    def append(
        self, rows: DataFrame, marks: Mapping[str, int] | None = None
    ) -> Version:
        """Append rows, creating the table if it does not exist."""
        base = self.current_or_blank(rows.schema)
        return self.swap(self._portion(base, ()), base.layout.arrange(rows), marks)

    @scratch_scope()
    def replace(
        self,
        keys: DataFrame,
        rows: DataFrame,
        marks: Mapping[str, int] | None = None,
        base: Version | None = None,
        finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        in_order: bool = False,
    ) -> Version:
        """Delete the rows that match ``keys`` on all of its columns and insert ``rows``.

        Every key in ``rows`` must be present in ``keys``. See ``overwrite`` for the options.
        """
        base = base or self.current_or_blank(finish(rows).schema)
        if base.layout.cluster_by in keys.columns:
            scope, range_stats = self.covering(base, keys)
            stale_keys = Selection(keys, sum(stats.rows for stats in range_stats))
            if not stale_keys.is_broadcast(*keys.columns):
                # Shuffle only the key columns; the existing keys are often few enough to broadcast.
                existing_keys_df = scope.rows.select(*keys.columns)
                stale_keys = Selection.pinned(
                    stale_keys.pick(existing_keys_df, *keys.columns)
                )
        else:
            # Most keys are usually new, so the matched keys are few enough to broadcast.
            matched_df = Selection.pinned(keys).pick(
                self._with_partitions(base), *keys.columns
            )
            stale_keys = Selection.pinned(matched_df.select(*keys.columns, _PARTITION))
            scope = self._holding(base, stale_keys.rows)
        retained_df = stale_keys.spare(scope.rows, *keys.columns)
        # A widened range is a union of whole old ranges, so only shuffled rows need repartitioning.
        if not stale_keys.is_broadcast(*keys.columns):
            retained_df = scope.layout.arrange(retained_df)
        inserted_df = finish(scope.layout.arrange(rows, in_order))
        return self.swap(scope, retained_df.unionByName(inserted_df), marks)

    def replace_where(self, condition: Column, rows: DataFrame) -> Version:
        """Replace the rows that match ``condition`` with the matching subset of ``rows``."""
        base = self.current_or_blank(rows.schema)
        scope = self._holding(base, self._with_partitions(base).where(condition))
        retained_df = scope.rows.where(~condition.eqNullSafe(True))
        return self.swap(
            scope, base.layout.arrange(retained_df.unionByName(rows.where(condition)))
        )

    def whole(self, base: Version) -> RewriteScope:
        """Return a rewrite scope that covers every partition of ``base``."""
        return RewriteScope(base, base.folders, self.read(base), base.layout)

    def covering(
        self, base: Version, keys: DataFrame, *aggregates: Column
    ) -> tuple[RewriteScope, list[Row]]:
        """Return a rewrite scope for the ranges that contain ``keys``, without a table scan.

        Also returns key statistics for each range. If the ranges have to be widened, the scope
        covers the whole table.
        """
        existing_ranges = {
            int(_parse_partition_value(folder)) for folder in base.folders
        }
        layout, range_stats = base.layout.fitted(
            keys, existing_ranges, base.row_count, aggregates
        )
        if layout != base.layout:
            return (
                RewriteScope(base, base.folders, self.read(base), layout),
                range_stats,
            )
        return (
            self._portion(base, {str(stats.range) for stats in range_stats}),
            range_stats,
        )

    def swap(
        self,
        scope: RewriteScope,
        rows: DataFrame,
        marks: Mapping[str, int] | None = None,
    ) -> Version:
        """Commit a new version that replaces the data in ``scope`` with ``rows``.

        ``rows`` must already be partitioned for the scope's layout.
        """
        base, schema = scope.base, scope.base.schema
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise TypeError(
                f"{self.path} holds {schema.simpleString()}, not {rows.dtypes}"
            )
        new_folders, row_count = self._write(rows.select(*schema.names), scope.layout)
        if retained_folders := sorted(set(base.folders) - set(scope.folders)):
            row_count += base.row_count - (scope.rows.count() if scope.folders else 0)
        folders = sorted(retained_folders + new_folders)
        marks = {**base.marks, **(marks or {})}
        return self._publish(
            Version(
                base.number + 1,
                base.schema_json,
                scope.layout,
                folders,
                row_count,
                marks,
            )
        )

    def _with_partitions(self, base: Version) -> DataFrame:
        """Read ``base`` with a partition value column, using the write ID if unpartitioned."""
        if not base.folders:
            return create_empty_df(self.spark, base.schema.add(_PARTITION, "string"))
        partition_value = F.col(base.layout.folder_column or _WRITE_ID).cast("string")
        return self._scan(base, base.folders).withColumn(_PARTITION, partition_value)

    def _holding(self, base: Version, matched_df: DataFrame) -> RewriteScope:
        partition_values = matched_df.select(_PARTITION).distinct().collect()
        return self._portion(
            base, {value or _NULL_PARTITION for (value,) in partition_values}
        )

    def _portion(self, base: Version, partitions: Collection[str]) -> RewriteScope:
        folders = [
            folder
            for folder in base.folders
            if _parse_partition_value(folder) in partitions
        ]
        return RewriteScope(base, folders, self.read(base, folders), base.layout)

    def _scan(self, version: Version, folders: Collection[str]) -> DataFrame:
        paths = (f"{self.data_path}/{folder}" for folder in sorted(folders))
        reader = self.spark.read.schema(version.schema.add(_WRITE_ID, "string"))
        return reader.option("basePath", self.data_path).parquet(*paths)

    def _write(self, rows: DataFrame, layout: Layout) -> tuple[list[str], int]:
        folder = f"{_WRITE_ID}={uuid.uuid4().hex}"
        partition_column = layout.folder_column
        target = Location(self.spark, f"{self.data_path}/{folder}")
        # Observe the row count in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        observed_df = layout.with_folder_column(rows).observe(
            observation, F.count("*").alias("rows")
        )
        write_parquet(observed_df, target.path, partition_column, compact=True)
        if partition_column:
            folders = [
                f"{folder}/{name}" for name in target.child_names() if "=" in name
            ]
        else:
            folders = [folder] if observation.get["rows"] else []
        return folders, observation.get["rows"]

    def _publish(self, version: Version) -> Version:
        self._pointer.publish(version.number, asdict(version))
        return version


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
