"""Expose warehouse tables as SQL views."""

from starloom.jobs.warehouse import Warehouse
from starloom.storage.keyed import CHANGED_IN, DELETED
from starloom.storage.table import Table, Version

PUBLISHED_LAYERS = ("bronze", "silver", "gold")


def create_views(warehouse: Warehouse) -> list[str]:
    """Register each table's current rows as a temp view of the same name, and return the names."""
    dfs = {name: bronze.read() for name, bronze in warehouse.bronze_tables().items()}
    for layer in ("control", "silver", "gold"):
        dfs |= {name: table.read() for name, table in warehouse.tables(layer).items()}
    for name, df in dfs.items():
        df.createOrReplaceTempView(quoted(name))
    return sorted(dfs)


def refresh_catalog_entry(warehouse: Warehouse, table: Table) -> None:
    """Refresh a table's catalog view if the warehouse was set up with a catalog prefix.

    Every job calls this for the tables it writes. The view is named ``<prefix>_<layer>.<table>``.
    """
    if prefix := warehouse.declarations.catalog_prefix:
        _publish(table, f"{prefix}_{table.path.split('/')[-2]}")


def publish_layer(warehouse: Warehouse, layer: str, namespace: str) -> list[str]:
    """Register a layer's tables as views pinned to their current versions, and return the names.

    ``namespace`` is a ``schema`` or ``catalog.schema``, created if it does not exist.
    """
    return [_publish(table, namespace) for table in warehouse.tables(layer).values()]


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a dot-separated identifier."""
    return ".".join(map(quoted, name.split(".")))


def quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _publish(table: Table, namespace: str) -> str:
    """Create or atomically update a view over the table's data folders, without copying rows."""
    *_, layer, table_name = table.path.split("/")
    view_name = f"{namespace}.{table_name.rpartition('.')[2].removeprefix(f'{layer}_')}"
    spark, published_version = table.spark, None
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_qualified_name(namespace)}")
    # Republish after a concurrent commit, since we may have overwritten that job's newer view.
    while published_version != (version := table.current()):
        command = (
            "ALTER"
            if spark.catalog.tableExists(quote_qualified_name(view_name))
            else "CREATE OR REPLACE"
        )
        spark.sql(
            f"{command} VIEW {quote_qualified_name(view_name)} AS {_build_select_sql(table, version)}"
        )
        published_version = version
    return view_name


def _build_select_sql(table: Table, version: Version) -> str:
    fields = [
        field for field in version.schema if field.name not in (CHANGED_IN, DELETED)
    ]
    select_list = ", ".join(
        f"CAST({quoted(field.name) if version.folders else 'NULL'}"
        f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in fields
    )
    if not version.folders:
        return f"SELECT {select_list} LIMIT 0"
    path_glob = quoted(f"{table.data_path}/{{{','.join(version.folders)}}}")
    relation = (
        f"parquet.{path_glob} WITH (basePath = {quote_sql_literal(table.data_path)})"
    )
    not_deleted = f"NOT {DELETED}" if DELETED in version.schema.names else "TRUE"
    return f"SELECT {select_list} FROM {relation} WHERE {not_deleted}"
