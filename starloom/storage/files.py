"""Minimal file system utilities that use the session's Hadoop configuration."""

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, TimestampType


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, compact: bool = False
) -> None:
    """Write Parquet to a new directory, omitting the ``_SUCCESS`` marker the library never reads.

    ``compact`` enables zstd, which halves the size of hex keys that the default codec cannot
    compress. It also disables dictionary encoding for IDs and timestamps, which have high
    cardinality and compress better without it.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    if compact:
        writer = writer.option("compression", "zstd")
        for field in rows.schema:
            if isinstance(field.dataType, LongType | TimestampType):
                writer = writer.option(
                    f"parquet.enable.dictionary#{field.name}", "false"
                )
    writer.parquet(path, partitionBy=partition_by)


class Location:
    """A file or directory, accessed with the same URI schemes and credentials as Spark reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child.hadoop_path = f"{self.path}/{name}", self.hadoop_path.suffix(
            f"/{name}"
        )
        return child

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def child_names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it is missing."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        """Create the directory and its parents if they are missing."""
        self.file_system.mkdirs(self.hadoop_path)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, raising an error if it already exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
