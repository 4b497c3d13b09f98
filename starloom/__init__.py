"""Incremental loads, layered tables and a star schema on Apache Spark."""

__version__ = "0.2.0"
