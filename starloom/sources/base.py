"""The source interface used by the loader."""

import copy
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from starloom.functions.instants import (
    from_micros,
    timestamp_literal,
    format_utc_timestamp,
)
from starloom.sources.schemas import SCHEMAS
from starloom.storage.scratch import pin


class SchemaMismatchError(ValueError):
    """A table has no declared schema or does not match it; ``column`` is the first mismatch."""

    def __init__(self, message: str, column: str | None = None):
        super().__init__(message)
        self.column = column


@dataclass(frozen=True)
class Increment:
    """The rows of a table changed between two exclusive timestamps; None means unbounded."""

    table: str
    key: str
    changed_at: str
    after: datetime | None = None
    before: datetime | None = None

    def condition(self, schema: StructType | None = None) -> Column:
        """Build the increment's filter predicate. Rows with a null change timestamp never match.

        If the change timestamp is ``timestamp_ntz`` in ``schema``, it is compared as UTC.
        """
        is_ntz = schema and schema[self.changed_at].dataType == TimestampNTZType()

        def to_literal(timestamp: datetime) -> Column:
            value = timestamp_literal(timestamp)
            return (
                format_utc_timestamp(value).cast("timestamp_ntz") if is_ntz else value
            )

        condition = F.isnotnull(self.changed_at)
        if self.after:
            condition &= F.col(self.changed_at) > to_literal(self.after)
        if self.before:
            condition &= F.col(self.changed_at) < to_literal(self.before)
        return condition


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast ``timestamp_ntz`` columns to ``timestamp``, interpreting their values as UTC."""
    ntz_cols = [name for name, data_type in df.dtypes if data_type == "timestamp_ntz"]
    utc_strings = {
        name: F.concat(F.col(name).cast("string"), F.lit("Z")) for name in ntz_cols
    }
    return df.withColumns(
        {name: col.cast("timestamp") for name, col in utc_strings.items()}
    )


class Source(ABC):
    """A source system whose tables have declared schemas, defaulting to the shop schemas.

    ``names`` maps logical table names to their names in the source system, where these differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        schemas: Mapping[str, StructType] = SCHEMAS,
        names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.schemas = schemas
        self._names = dict(names or {})

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the full table with its declared schema."""

    @abstractmethod
    def actual_schema(self, table: str) -> StructType:
        """Return the table's schema as found in the source system."""

    def read_each(self, tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read tables into a dict keyed by name, defaulting to all declared tables."""
        return {table: self.read(table) for table in tables or self.schemas}

    def own_name(self, table: str) -> str:
        """Return the table's name in the source system."""
        return self._names.get(table, table)

    def declared_schema(self, table: str) -> StructType:
        """Return the declared schema used to read the table."""
        if table not in self.schemas:
            raise SchemaMismatchError(f"{table} has no declared schema")
        return self.schemas[table]

    def declaring(
        self, schemas: Mapping[str, StructType], names: Mapping[str, str] | None = None
    ) -> Self:
        """Return a copy of this source with ``schemas`` as overrides and ``names`` as defaults."""
        clone = copy.copy(self)
        clone.schemas, clone._names = {**self.schemas, **schemas}, {
            **(names or {}),
            **self._names,
        }
        return clone

    def mismatch(
        self, table: str, actual_schema: StructType
    ) -> SchemaMismatchError | None:
        """Return an error if column names, types or order differ from the declared schema."""
        declared_types, actual_types = (
            {field.name.lower(): field.dataType.simpleString() for field in schema}
            for schema in (self.declared_schema(table), actual_schema)
        )
        for name in declared_types | actual_types:
            if declared_types.get(name) != actual_types.get(name):
                expected = declared_types.get(name, "absent")
                actual = actual_types.get(name, "missing")
                return SchemaMismatchError(
                    f"{table}.{name} is declared {expected} but is {actual}", name
                )
        if list(declared_types) != list(actual_types):
            return SchemaMismatchError(
                f"{table} has its columns in the order {', '.join(actual_types)}"
            )
        return None

    def verify(self, table: str) -> None:
        """Raise if the table's column names, order or types differ from its declared schema."""
        if error := self.mismatch(table, self.actual_schema(table)):
            raise error

    def pull(self, increment: Increment) -> DataFrame:
        """Validate the schema and materialise the increment, isolating it from source changes.

        A load counts and writes this DataFrame and derives its watermark from it. If rows could
        arrive between those steps, the watermark would advance past rows that were never written.
        """
        self.verify(increment.table)
        return pin(self.scan(increment), compact=True)

    def snapshot(self, increment: Increment) -> DataFrame:
        """Return the same rows as ``pull``. Sources with immutable data may skip the copy."""
        return self.pull(increment)

    def keys(self, table: str, key: str) -> DataFrame:
        """Return the key column of every row currently in the table."""
        return self.read(table).select(key)

    def first_change(self, increment: Increment) -> datetime | None:
        """Return the earliest change timestamp in the increment, or None if it is empty."""
        (micros,) = (
            self.scan(increment).agg(F.unix_micros(F.min(increment.changed_at))).first()
        )
        return from_micros(micros)

    def scan(self, increment: Increment) -> DataFrame:
        """Read the increment lazily, so each action sees the source's state at that time."""
        df = self.read(increment.table)
        return with_utc_timestamps(df.where(increment.condition(df.schema)))
