"""Star schema keys. Each is derived only from its natural key, so it is stable across runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(natural_key: str) -> Column:
    """Return the lowercase hex SHA-256 of the key cast to string, or null for a null key."""
    return F.sha2(F.col(natural_key).cast("string"), 256)


def compact_key(surrogate_col: str) -> Column:
    """Hash a surrogate key to 16 bytes to reduce shuffle size. Null keys stay null."""
    return F.unhex(F.md5(surrogate_col))


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
