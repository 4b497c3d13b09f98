"""Inspect physical plans before execution."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from starloom.storage.table import Table


def find_plan_nodes(
    rows: DataFrame, prefix: str
) -> Iterator[tuple[JavaObject, list[str]]]:
    """Yield each node whose name starts with ``prefix`` and its ancestors' names, nearest first."""

    def walk(
        node: JavaObject, ancestors: list[str]
    ) -> Iterator[tuple[JavaObject, list[str]]]:
        node_name = node.nodeName()
        children = node.children()
        if node_name.startswith(prefix):
            yield node, ancestors
        for index in range(children.size()):
            yield from walk(children.apply(index), [node_name, *ancestors])

    plan = rows._jdf.queryExecution().executedPlan()
    return walk(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, []
    )


def shuffled_whole(rows: DataFrame) -> list[str]:
    """Return the paths of Parquet scans that are shuffled before any broadcast join filters them."""
    return [
        scan.relation().location().rootPaths().toString()
        for scan, ancestors in find_plan_nodes(rows, "Scan parquet")
        if "Exchange" in ancestors
        and "BroadcastHashJoin" not in ancestors[: ancestors.index("Exchange")]
    ]


def shuffled_columns(rows: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle exchange."""
    return [
        list(exchange.schema().names())
        for exchange, _ in find_plan_nodes(rows, "Exchange")
    ]


@contextmanager
def noting_writes(
    inspect: Callable[[DataFrame], list] = shuffled_columns,
) -> Iterator[list]:
    """Capture the results of ``inspect`` for each DataFrame written to a table inside the block."""
    results, original_write = [], Table._write

    def inspect_and_write(table, rows, layout):
        results.extend(inspect(rows))
        return original_write(table, rows, layout)

    with patch.object(Table, "_write", inspect_and_write):
        yield results
