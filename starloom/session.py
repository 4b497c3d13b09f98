"""Recommended Spark session settings for the library. They do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles more plans than the default codegen cache holds, and every load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions well below the default thresholds (5x the median and 256 MB).
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default, file listing launches one task per partition directory or file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with ``settings``, using the recommended values for any unset keys.

    Leave ``master`` unset under ``spark-submit``, which supplies it.
    """
    builder_conf = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("starloom").config(map=builder_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    context_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in builder_conf and not context_conf.contains(key):
            spark.conf.set(key, value)
    return spark
