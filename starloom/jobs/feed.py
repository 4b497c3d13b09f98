"""Bronze change feed for silver and gold: a snapshot plus the changes since it was last consumed."""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from starloom.jobs.warehouse import Warehouse
from starloom.parallel import run_parallel
from starloom.plans.layers import Layers
from starloom.storage.keyed import ChangeSet
from starloom.storage.table import Version


class BronzeChangeFeed:
    """Snapshot of bronze tables at their current versions, isolated from concurrent loads.

    A consumer saves ``marks`` with its output as a checkpoint and passes it back as
    ``consumed_versions`` on the next run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source_tables: Iterable[str],
        consumed_versions: Mapping[str, int] | None = None,
    ):
        self._spark = warehouse.spark
        self._tables = {name: warehouse.bronze(name) for name in source_tables}
        self.versions = {
            name: bronze.table.current() for name, bronze in self._tables.items()
        }
        self._consumed = dict(consumed_versions or {})
        self.marks = {name: version.number for name, version in self.versions.items()}
        self.layers = Layers(lambda name: self._tables[name].read(self.versions[name]))

    @property
    def is_first(self) -> bool:
        """Whether any table lacks a checkpoint, so that the consumer needs a full build."""
        return not self.marks.keys() <= self._consumed.keys()

    @property
    def changed_tables(self) -> set[str]:
        """Names of the tables whose current version has not been consumed yet."""
        return {name for name, _ in self.marks.items() - self._consumed.items()}

    @cached_property
    def changes(self) -> dict[str, ChangeSet]:
        """Changes to each bronze table since its last consumed version."""
        return run_parallel(self._spark, self._changes_of, self._tables)

    def unchanged(self, source_table: str) -> DataFrame:
        """Return the rows of a bronze table that are unchanged since its last consumed version."""
        return self._tables[source_table].unchanged(*self._period(source_table))

    def _changes_of(self, source_table: str) -> ChangeSet:
        return self._tables[source_table].changes(*self._period(source_table))

    def _period(self, source_table: str) -> tuple[Version, Version]:
        start_version = self._tables[source_table].table.version(
            self._consumed[source_table]
        )
        return start_version, self.versions[source_table]
