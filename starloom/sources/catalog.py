"""Source tables registered in a Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources.base import Source
from starloom.sources.schemas import SCHEMAS


class CatalogSource(Source):
    """The tables or views of one namespace, given as ``schema`` or ``catalog.schema``."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        schemas: Mapping[str, StructType] = SCHEMAS,
        names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, schemas, names)
        self.namespace = namespace

    def read(self, table: str) -> DataFrame:
        # Refresh so that a long-lived session sees files added by other processes.
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table)).to(self.declared_schema(table))

    def actual_schema(self, table: str) -> StructType:
        return self.spark.table(self._qualified(table)).schema

    def create_missing_tables(self) -> None:
        """Create the namespace and an empty table for each declared schema, if they are missing."""
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": self.namespace}
        )
        for table, schema in self.schemas.items():
            if not self.spark.catalog.tableExists(self._qualified(table)):
                self.spark.catalog.createTable(self._qualified(table), schema=schema)

    def _qualified(self, table: str) -> str:
        return f"{self.namespace}.{self.own_name(table)}"
