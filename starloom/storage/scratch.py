"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet rather than cached on executors, so an executor
failure cannot lose or change them. The only directories the library ever deletes are the
randomly named ones that this module created in the same process.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.files import Location, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class ScratchFolder:
    """A temporary directory that is deleted on release, scope exit or application shutdown."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = f"{get_checkpoint_dir(spark)}/starloom-{label}-{uuid.uuid4().hex}"
        self._own = Location(spark, self.path)
        self._own.make_folder()
        self._own.file_system.deleteOnExit(self._own.hadoop_path)
        scope = _current_scope.get()
        if scope is not None:
            scope.append(self)

    def hold(self, rows: DataFrame, compact: bool = False) -> DataFrame:
        """Write ``rows`` to the directory and return a DataFrame that reads them back."""
        write_parquet(rows, f"{self.path}/rows", compact=compact)
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{self.path}/rows")

    def release(self) -> None:
        self._own.file_system.delete(self._own.hadoop_path, True)
        self._own.file_system.cancelDeleteOnExit(self._own.hadoop_path)


_current_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the SQL warehouse in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] == "local":
        checkpoint_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not checkpoint_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory and return its path."""
    return ScratchFolder(spark, label).path


def pin(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialise ``rows`` in scratch storage and return the result with its lineage truncated.

    If ``compact`` is true, use the same compression as for tables.
    """
    return ScratchFolder(rows.sparkSession, "pinned").hold(rows, compact)


def materialise_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute`` and delete its intermediate scratch data."""
    result_folder = ScratchFolder(spark, "pinned")
    with scratch_scope():
        return result_folder.hold(compute())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    Long-running processes wrap each unit of work in a scope to keep scratch usage bounded.
    """
    folders: list[ScratchFolder] = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.release()
