"""Persisted warehouse metadata: source schemas, source table names and the catalog prefix."""

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom.sources.base import Source
from starloom.storage.pointer import VersionPointer, retry_when_overtaken


class SourceDeclarations:
    """Source metadata saved during setup, so that later jobs only need the source location."""

    def __init__(self, spark: SparkSession, path: str):
        self._pointer = VersionPointer(spark, path)

    @property
    def catalog_prefix(self) -> str | None:
        """Name prefix of the catalog schemas that tables are published to."""
        return self._record(self._pointer.highest())["catalog_prefix"]

    def applied_to(self, source: Source) -> Source:
        """Return the source with the stored schemas applied, using stored names as defaults."""
        metadata = self._record(self._pointer.highest())
        schemas = {
            table: StructType.fromJson(schema_json)
            for table, schema_json in metadata["schemas"].items()
        }
        return source.declaring(schemas, metadata["names"])

    @retry_when_overtaken
    def store(
        self, source: Source, tables: Iterable[str], catalog_prefix: str | None = None
    ) -> None:
        """Persist each table's declared schema and source name, and the catalog prefix if given."""
        version_number = self._pointer.highest()
        metadata = self._record(version_number)
        for table in tables:
            metadata["schemas"][table] = source.declared_schema(table).jsonValue()
            metadata["names"][table] = source.own_name(table)
        metadata["catalog_prefix"] = catalog_prefix or metadata["catalog_prefix"]
        self._pointer.publish(version_number + 1, metadata)

    def _record(self, version_number: int) -> dict:
        defaults = {"schemas": {}, "names": {}, "catalog_prefix": None}
        return self._pointer.read(version_number) if version_number else defaults
