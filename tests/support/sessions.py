"""Local SparkSession setup and temporary configuration overrides for tests."""

import os
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.session import build_session
from starloom.settings import BROADCAST_KEYS, HOT_GROUP_ROWS, MIN_RANGE_BITS

# Lowers thresholds so a few hundred rows exercise the code paths for large tables and hot keys.
LARGE_DATA_CONF = {
    BROADCAST_KEYS: "2",
    HOT_GROUP_ROWS: "3",
    MIN_RANGE_BITS: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Disables shuffle partition coalescing so even a small write produces multiple files.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Lets adaptive query execution treat kilobyte-sized partitions as skewed.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    **NO_COALESCE_CONF,
}
NON_UTC_TIME_ZONE_CONF = {"spark.sql.session.timeZone": "Asia/Kathmandu"}


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a session that writes only under ``base_dir`` and retries failed tasks like a cluster.

    Also sets the process time zone to a non-UTC zone.
    """
    os.environ["TZ"] = "America/Los_Angeles"
    time.tzset()
    # Test queries are too short to benefit from the JVM's optimising JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    spark = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Checksum files would double the number of small files the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={base_dir}",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration inside the block and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
