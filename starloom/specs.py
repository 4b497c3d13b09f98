"""Reference SQL that specifies each query's expected result, in DuckDB's dialect.

Each statement is stored in the ``sql`` directory of its query's package and reads the source tables
as views of the same name. The statements favour clarity over scalability; tests compare the Spark
jobs' output against them.
"""

from pathlib import Path

_ROOT = Path(__file__).parent
_SHARED_DEFINITIONS = _ROOT / "plans" / "sql" / "shared_definitions.sql"


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared CTEs for current rows, silver tables and order lines to a statement."""
    return f"{_SHARED_DEFINITIONS.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"


def load_spec_sql(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` as a self-contained statement with the shared CTEs."""
    sql_path = _ROOT / package / "sql" / f"{name}.sql"
    return with_shared_definitions(sql_path.read_text(encoding="utf-8"))
