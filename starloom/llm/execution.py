"""Helpers to run Python over size-bounded Arrow batch slices and materialize intermediate results."""

import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.storage.scratch import (
    pin,
    materialise_result,
    create_scratch_folder,
    scratch_scope,
)

ColumnBatch = Mapping[str, object]

# Hashing produces several 64-bit values per input byte; at this size they fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 64
_LOW_DISK_CONF = {
    # Otherwise Spark keeps shuffle files until garbage collection, so they accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_library_lock = Lock()


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` of ``column`` each."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it yields column dicts matching ``schema_ddl``."""
    distribute_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema_ddl: str,
    sized_by: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows with about ``max_bytes`` of column ``sized_by``."""
    return map_batches(
        df,
        lambda batches: map(func, slice_batches(batches, sized_by, max_bytes)),
        schema_ddl,
    )


def select_batch_columns(
    batch: pa.RecordBatch, names: Iterable[str], row_indices: np.ndarray | None = None
) -> dict:
    """Return the named columns of a batch as a dict, optionally taking only ``row_indices``."""
    return {
        name: batch[name] if row_indices is None else batch[name].take(row_indices)
        for name in names
    }


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and clean up its shuffle files."""
    with _use_low_disk_conf(df.sparkSession):
        return pin(df)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` like ``store``, then delete its stored intermediates."""
    with _use_low_disk_conf(spark):
        return materialise_result(spark, compute)


def materialize_parts(spark: SparkSession, parts: Iterator[DataFrame]) -> DataFrame:
    """Materialize the union of ``parts`` like ``materialize_result``, computing one at a time."""
    folder = create_scratch_folder(spark, "parts")
    with _use_low_disk_conf(spark), scratch_scope():
        for part in parts:
            part.write.parquet(folder, mode="append")
    return spark.read.schema(part.schema).parquet(folder)


@contextmanager
def _use_low_disk_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _LOW_DISK_CONF}
    changed_keys = [
        key for key, value in _LOW_DISK_CONF.items() if original_conf[key] != value
    ]
    for key in changed_keys:
        spark.conf.set(key, _LOW_DISK_CONF[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_conf[key])


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so they need not install it.

    Spark also serves the archive to executors that join later, as with ``--py-files``. If the
    library was itself imported from an archive, assume it was already shipped with the job.
    """
    package_dir = Path(__file__).parents[1]
    with _library_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(), f"{package_dir.name}-modules.zip"
        )
        with zipfile.ZipFile(archive_path, "x") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))
        _contexts_with_library.add(spark.sparkContext)
