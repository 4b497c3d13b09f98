"""Source tables delivered as files."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from starloom.frames import union_all
from starloom.sources.base import Increment, Source, with_utc_timestamps
from starloom.sources.schemas import SCHEMAS
from starloom.storage.scratch import pin

# Sentinel values by type. Spark fills a column missing from a file with its default, normally null.
# With these unlikely values as defaults, the data scan also identifies which files to validate.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775803",
    "int": "-2147483643",
    "smallint": "-32763",
    "double": "-1.7e308",
    "float": "-3.4e38",
    "string": "\x01gap",
    "date": "1583-01-03",
    "timestamp": "1901-01-03 00:00:00.000003Z",
    "timestamp_ntz": "1901-01-03 00:00:00.000003",
}
_NO_SENTINEL = "NULL"


class FolderSource(Source):
    """A directory with one Parquet file or subdirectory per table, named ``<table>.parquet``.

    The source is append-only: producers add files and never modify existing ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType] = SCHEMAS,
        names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, schemas, names)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{self.own_name(table)}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(self.declared_schema(table)).parquet(
            self.path(table)
        )

    def actual_schema(self, table: str) -> StructType:
        return self.spark.read.parquet(self.path(table)).schema

    def verify(self, table: str) -> None:
        """Raise if any of the table's files does not match the declared schema."""
        self._verified(table)

    def pull(self, increment: Increment) -> DataFrame:
        """Materialise the increment and validate its files' schemas in a single data scan."""
        table = increment.table
        df = self._read_marking_gaps(table)
        schema = self.declared_schema(table)
        self._verify_footers(table, df)
        predicate = increment.condition(schema)
        sentinel_metrics = Observation()
        observed = df.where(
            predicate | _is_column_missing(schema[increment.changed_at])
        ).observe(
            sentinel_metrics, F.count_if(_any_column_missing(schema)).alias("rows")
        )
        increment_df = pin(
            with_utc_timestamps(_without_defaults(observed.where(predicate))),
            compact=True,
        )
        if sentinel_metrics.get["rows"]:
            self._verify_no_gaps(table, df)
        return increment_df

    def snapshot(self, increment: Increment) -> DataFrame:
        """Return the increment without copying it. The DataFrame reads only the validated files."""
        df = self._verified(increment.table)
        return with_utc_timestamps(
            _without_defaults(df.where(increment.condition(df.schema)))
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's directory as a stream that picks up files as they arrive.

        A micro-batch fails if a file is missing a declared column or contains the sentinel value
        itself. Once the file is fixed, restarting the query replays the batch.
        """
        schema = self.declared_schema(table)
        # By default, Spark ignores files modified more than a week before the newest file.
        reader = self.spark.readStream.schema(_with_sentinel_defaults(schema)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.parquet(self.path(table)).where(
            _assert_columns_present(table, schema)
        )
        return with_utc_timestamps(_without_defaults(df))

    def _read_marking_gaps(self, table: str) -> DataFrame:
        schema = _with_sentinel_defaults(self.declared_schema(table))
        # Dictionary filtering on IDs or timestamps costs more than reading the column itself.
        reader = self.spark.read.option("parquet.filter.dictionary.enabled", "false")
        return reader.schema(schema).parquet(self.path(table))

    def _verified(self, table: str) -> DataFrame:
        df = self._read_marking_gaps(table)
        self._verify_footers(table, df)
        self._verify_no_gaps(table, df)
        return df

    def _verify_footers(self, table: str, df: DataFrame) -> None:
        """Detect added, renamed and retyped columns by merging Parquet footers on the executors.

        On a mismatch, bisect the file list to find an offending file to report.
        """
        if self._footers_agree(table, [self.path(table)]):
            return
        candidates = sorted(map(unquote, df.inputFiles()))
        while len(candidates) > 1:
            left = candidates[: len(candidates) // 2]
            right = candidates[len(candidates) // 2 :]
            candidates = right if self._footers_agree(table, left) else left
        for file_path in candidates:
            self._verify_file(table, file_path)

    def _footers_agree(self, table: str, paths: Sequence[str]) -> bool:
        try:
            merged_schema = self.spark.read.parquet(*paths, mergeSchema=True).schema
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
                return False
            raise
        return self.mismatch(table, merged_schema) is None

    def _verify_no_gaps(self, table: str, df: DataFrame) -> None:
        """Detect columns missing from only some files, which the merged schema does not reveal.

        Parquet statistics rarely rule out the string sentinel, so string columns are scanned
        separately to preserve data skipping for the other columns.
        """
        string_fields = [
            field for field in df.schema if isinstance(field.dataType, StringType)
        ]
        other_fields = [field for field in df.schema if field not in string_fields]
        flagged_files = union_all(
            df.where(_any_column_missing(fields)).select("_metadata.file_path")
            for fields in (string_fields, other_fields)
            if fields
        )
        for (file_path,) in flagged_files.distinct().toLocalIterator():
            self._verify_file(table, unquote(file_path))

    def _verify_file(self, table: str, file_path: str) -> None:
        if error := self.mismatch(table, self.spark.read.parquet(file_path).schema):
            error.add_note(f"Found in {file_path}")
            raise error


def _sentinel_sql(field: StructField) -> str:
    data_type = field.dataType
    sentinel = _MISSING_COLUMN_SENTINELS.get(data_type.simpleString())
    if isinstance(data_type, DecimalType):
        sentinel = f"-{10**data_type.precision - 3}e-{data_type.scale}"
    return (
        f"CAST('{sentinel}' AS {data_type.simpleString()})"
        if sentinel
        else _NO_SENTINEL
    )


def _with_sentinel_defaults(schema: StructType) -> StructType:
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _sentinel_sql(field)},
        )
        for field in schema
    ]
    return StructType(fields)


def _without_defaults(df: DataFrame) -> DataFrame:
    return df.select(
        *(F.col(name).cast(data_type).alias(name) for name, data_type in df.dtypes)
    )


def _is_column_missing(field: StructField) -> Column:
    return F.col(field.name).eqNullSafe(F.expr(_sentinel_sql(field)))


def _any_column_missing(fields: Iterable[StructField]) -> Column:
    return reduce(operator.or_, map(_is_column_missing, fields))


def _assert_columns_present(table: str, schema: StructType) -> Column:
    """Build a predicate that is true or raises an error naming the missing column and its file.

    Types without a sentinel always pass.
    """
    check = F.lit(True)
    for field in reversed(schema.fields):
        if _sentinel_sql(field) != _NO_SENTINEL:
            message = F.concat(
                F.lit(f"{table}.{field.name} is missing in "), "_metadata.file_path"
            )
            check = F.when(_is_column_missing(field), F.raise_error(message)).otherwise(
                check
            )
    return check
