"""Read-only data quality checks for sources before a load and warehouse layers after it."""
