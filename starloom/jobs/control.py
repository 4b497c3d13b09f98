"""Control table that tracks which sources to load, along with their tiers and watermarks."""

import json
import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.frames import records_to_df
from starloom.functions.instants import (
    timestamp_literal,
    parse_instant,
    format_utc_timestamp,
)
from starloom.sources.base import Increment
from starloom.sources.schemas import CHANGED_AT, SCHEMAS, TIERS, get_primary_key
from starloom.storage.files import Location
from starloom.storage.pointer import retry_when_overtaken
from starloom.storage.table import Table

CONTROL_COLUMNS = (
    "source_table string, target_table string, tier int, watermark_col string, "
    "primary_key string, last_loaded_ts timestamp, is_active boolean"
)

# The watermark of a source that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)


class EmptyTierError(ValueError):
    """Raised when a tier has no active tables, which indicates a misconfigured control table."""


class UnknownSourceError(LookupError):
    """Raised when a source table is not registered in the control table."""

    def __init__(self, source_table: str):
        super().__init__(f"{source_table} is not a registered source")


@dataclass(frozen=True)
class ControlEntry:
    """Load configuration and watermark for one source table."""

    source_table: str
    target_table: str
    watermark_col: str
    primary_key: str
    last_loaded_ts: datetime = INITIAL_WATERMARK
    tier: int = 1
    is_active: bool = True

    @classmethod
    def standard(cls, source_table: str) -> "ControlEntry":
        """Build the default entry for one of the shop's source tables."""
        target_table = f"bronze_{source_table.removeprefix('src_')}"
        tier = next(tier for tier, tables in TIERS.items() if source_table in tables)
        return cls(
            source_table,
            target_table,
            CHANGED_AT,
            get_primary_key(source_table),
            tier=tier,
        )

    @classmethod
    def of(cls, fields: Mapping[str, object]) -> "ControlEntry":
        """Build an entry from control row fields, parsing the optional ISO 8601 watermark."""
        watermark = parse_instant(str(fields.get("last_loaded_ts", INITIAL_WATERMARK)))
        return cls(**{**fields, "last_loaded_ts": watermark})

    @classmethod
    def from_json(cls, control_row: str) -> "ControlEntry":
        return cls.of(json.loads(control_row))

    def to_json(self) -> str:
        return json.dumps(vars(self), default=datetime.isoformat)

    def increment(
        self, after: datetime | None, before: datetime | None = None
    ) -> Increment:
        """Return the increment for rows changed between ``after`` and ``before``, exclusive."""
        return Increment(
            self.source_table, self.primary_key, self.watermark_col, after, before
        )

    def pending(self) -> Increment:
        """Return the increment for rows changed after the watermark."""
        return self.increment(self.last_loaded_ts)


def build_default_control(
    spark: SparkSession, source_tables: Iterable[str] = SCHEMAS
) -> DataFrame:
    """Build default control rows for the given shop tables, or for all of them if omitted."""
    entries = map(ControlEntry.standard, source_tables)
    return records_to_df(spark, map(vars, entries), CONTROL_COLUMNS)


def read_control(spark: SparkSession, path: str) -> DataFrame:
    """Read control rows from Parquet, or from a ``.json`` file containing an array of rows."""
    if path.endswith(".json"):
        records = json.loads(Location(spark, path).read_text())
        return records_to_df(
            spark, map(vars, map(ControlEntry.of, records)), CONTROL_COLUMNS
        )
    return spark.read.schema(CONTROL_COLUMNS).parquet(path)


def read_source_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the control rows stored alongside the source tables in ``data_dir``."""
    return read_control(spark, f"{data_dir}/load_control.parquet")


def collect_control_entries(control_df: DataFrame) -> dict[str, ControlEntry]:
    """Collect entries keyed by source table. Safe to collect, as there is one row per table."""
    formatted_df = control_df.withColumn(
        "last_loaded_ts", format_utc_timestamp("last_loaded_ts")
    )
    return {
        entry.source_table: entry
        for entry in map(ControlEntry.from_json, _to_json_rows(formatted_df))
    }


def select_tier(control_df: DataFrame, tier: int) -> DataFrame:
    """Select load parameters for a tier's active tables, with the watermark as a UTC string."""
    return control_df.where((F.col("tier") == tier) & F.col("is_active")).select(
        "source_table",
        "target_table",
        "watermark_col",
        "primary_key",
        format_utc_timestamp("last_loaded_ts").alias("last_loaded_ts"),
    )


def serialize_tier_control_rows(control_df: DataFrame, tier: int) -> list[str]:
    """Return one JSON control row per active table in a tier, as input for the loader."""
    control_rows = _to_json_rows(select_tier(control_df, tier))
    if not control_rows:
        raise EmptyTierError(f"tier {tier} has no active tables")
    return control_rows


class ControlTable:
    """A warehouse's persisted control table. Concurrent writes do not cause lost updates."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)
        self._lock = threading.Lock()
        self._entries_version = 0
        self._entries: dict[str, ControlEntry] = {}

    def read(self) -> DataFrame:
        return self.table.read()

    def register(self, control_df: DataFrame) -> None:
        """Replace all control rows."""
        self.table.overwrite(control_df.coalesce(1))

    @retry_when_overtaken
    def add(self, entry: ControlEntry) -> None:
        """Upsert the control row for one source, leaving other rows unchanged."""
        entry_df = records_to_df(self.table.spark, [vars(entry)], CONTROL_COLUMNS)
        with self._lock:
            snapshot = self.table.whole(self.table.current())
            other_entries_df = snapshot.rows.where(
                F.col("source_table") != entry.source_table
            )
            self.table.swap(
                snapshot, other_entries_df.unionByName(entry_df).coalesce(1)
            )

    def entries(self) -> dict[str, ControlEntry]:
        """Return the current entries, keyed by source table."""
        with self._lock:
            version = self.table.current()
            if version.number != self._entries_version:
                self._entries = collect_control_entries(self.table.read(version))
                self._entries_version = version.number
            return self._entries

    def entry(self, source_table: str) -> ControlEntry:
        """Return the current entry for one source table."""
        entries = self.entries()
        if source_table not in entries:
            raise UnknownSourceError(source_table)
        return entries[source_table]

    def advance(self, source_table: str, watermark: datetime) -> None:
        """Advance a source's watermark, unless the stored one is already later."""
        max_watermark = F.greatest("last_loaded_ts", timestamp_literal(watermark))
        self._update(source_table, "last_loaded_ts", max_watermark)

    def rewind(
        self, source_table: str, watermark: datetime = INITIAL_WATERMARK
    ) -> None:
        """Move a source's watermark back so that the next load reprocesses the rows after it."""
        self._update(
            source_table,
            "last_loaded_ts",
            F.least("last_loaded_ts", timestamp_literal(watermark)),
        )

    def set_active(self, source_table: str, is_active: bool) -> None:
        """Enable or disable a source in its tier's loads."""
        self._update(source_table, "is_active", F.lit(is_active))

    @retry_when_overtaken
    def _update(self, source_table: str, column: str, value: Column) -> None:
        updated_col = F.when(F.col("source_table") == source_table, value).otherwise(
            F.col(column)
        )
        with self._lock:
            snapshot = self.table.whole(self.table.current())
            self.table.swap(snapshot, snapshot.rows.withColumn(column, updated_col))


def _to_json_rows(control_df: DataFrame) -> list[str]:
    return sorted(
        json_row
        for (json_row,) in control_df.select(F.to_json(F.struct("*"))).collect()
    )
