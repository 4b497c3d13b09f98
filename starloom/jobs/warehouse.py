"""Warehouse storage layout and table access."""

from collections.abc import Collection
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.control import ControlEntry, ControlTable, UnknownSourceError
from starloom.jobs.declarations import SourceDeclarations
from starloom.plans.gold import DEFAULT_DATE_RANGE, Calendar
from starloom.plans.layers import GOLD, KEYS, SILVER, Layers
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import SCHEMAS
from starloom.storage.files import Location
from starloom.storage.keyed import KeyedTable
from starloom.storage.layout import Layout
from starloom.storage.scratch import create_scratch_folder
from starloom.storage.table import Table

LAYERS = ("control", "bronze", "silver", "gold")
STAR_TABLES = (*GOLD, "dim_date")


class Warehouse:
    """Provides access to the layers under one root folder.

    ``calendar`` overrides the date dimension's range. Merge targets are partitioned by key range.
    With ``partition_fact`` the fact table is partitioned by order date instead, so that individual
    days can be read or overwritten. Once applied, that partitioning persists.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        calendar: Calendar | None = None,
        partition_fact: bool = False,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.control = ControlTable(spark, f"{self.root}/control/load_control")
        self.declarations = SourceDeclarations(spark, f"{self.root}/declarations")
        self._new_calendar = calendar
        self._partition_fact = partition_fact

    @classmethod
    def temporary(
        cls, spark: SparkSession, *, partition_fact: bool = False
    ) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, kept until the application ends."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            partition_fact=partition_fact,
        )

    @property
    def calendar(self) -> Calendar:
        """The configured date range, falling back to the stored date dimension's, then to 2026."""
        dim_date = self.table("dim_date")
        if self._new_calendar or not dim_date.exists():
            return self._new_calendar or DEFAULT_DATE_RANGE
        return Calendar(
            *dim_date.read().agg(F.min("full_date"), F.max("full_date")).first()
        )

    def create_layers(self) -> None:
        """Create any missing layer folders without modifying existing tables."""
        for layer in LAYERS:
            Location(self.spark, f"{self.root}/{layer}").make_folder()

    def sources(self) -> dict[str, ControlEntry]:
        """Return control entries by source table, with defaults for unregistered shop tables."""
        defaults = {table: ControlEntry.standard(table) for table in SCHEMAS}
        return (
            defaults | self.control.entries()
            if self.control.table.exists()
            else defaults
        )

    def bronze_for(self, entry: ControlEntry) -> KeyedTable:
        """Return the target bronze table for a control entry."""
        path = f"{self.root}/bronze/{entry.target_table}"
        return KeyedTable(self.spark, path, entry.primary_key, entry.watermark_col)

    def bronze(self, source_table: str) -> KeyedTable:
        """Return the bronze table for a source table."""
        sources = self.sources()
        if source_table not in sources:
            raise UnknownSourceError(source_table)
        return self.bronze_for(sources[source_table])

    def table(self, name: str) -> Table:
        """Return a silver or gold table by name."""
        layer = "silver" if name in SILVER else "gold"
        layout = Layout.by_key(self.spark, KEYS[name]) if name in KEYS else None
        if name == "fact_orders" and self._partition_fact:
            layout = Layout(partition_by="order_date_sk")
        return Table(self.spark, f"{self.root}/{layer}/{name}", layout)

    def log(self, name: str, layout: Layout | None = None) -> Table:
        """Return an append-only table of raw events."""
        return Table(self.spark, f"{self.root}/logs/{name}", layout)

    def quarantine(self, stage: str, source_table: str) -> Table:
        """Return the quarantine table for a stage and source; each row has a ``reject_reason``."""
        return Table(self.spark, f"{self.root}/quarantine/{stage}/{source_table}")

    def layers(self, stored: Collection[str] | None = None) -> Layers:
        """Return all tables by name, reading those in ``stored`` and deriving the rest from bronze.

        By default, every existing silver or gold table is read from storage.
        """
        if stored is None:
            stored = {*self.tables("silver"), *self.tables("gold")}

        def read_table(name: str) -> DataFrame:
            return (self.table(name) if name in stored else self.bronze(name)).read()

        return Layers(read_table, stored)

    def tables(self, layer: str) -> dict[str, Table]:
        """Return a layer's existing tables by name."""
        folder = Location(self.spark, f"{self.root}/{layer}")
        tables = {
            name: Table(self.spark, (folder / name).path)
            for name in folder.child_names()
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def bronze_tables(self) -> dict[str, KeyedTable]:
        """Return the existing bronze tables by name."""
        tables = {
            entry.target_table: self.bronze_for(entry)
            for entry in self.sources().values()
        }
        return {
            name: bronze for name, bronze in tables.items() if bronze.table.exists()
        }


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    return Location(spark, f"{folder}/bronze").exists()


def resolve_artifact_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Return the warehouse that stores a folder's calendar, models and sketches.

    A warehouse stores its own artifacts. Source folders are never written to, so their artifacts
    go under ``spark.sql.warehouse.dir``, in a subfolder named after the source path.
    """
    if is_warehouse(spark, folder):
        return Warehouse(spark, folder)
    encoded_path = quote(str(folder).strip("/"), safe="").replace("%", "-")
    return Warehouse(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/starloom/{encoded_path}"
    )


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Return a folder's tables, either read from a warehouse or derived from source tables."""
    if is_warehouse(spark, folder):
        return Warehouse(spark, folder).layers()
    return Layers.of_versions(FolderSource(spark, folder).read)
