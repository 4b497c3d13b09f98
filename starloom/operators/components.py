"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the path length, and no step increases the edge count.
Minimum neighbours are aggregated and joined back, so a high-degree node never overloads one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import lookup
from starloom.storage.scratch import ScratchFolder, pin, scratch_scope


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node id in its component.

    ``input_edges`` has two columns of node ids. Root nodes have no row of their own in the result.
    """
    oriented_edges = input_edges.dropna().select(
        F.greatest(*input_edges.columns), F.least(*input_edges.columns)
    )
    checkpoint = ScratchFolder(input_edges.sparkSession, "edges")
    edges = checkpoint.hold(
        oriented_edges.toDF("high", "low").where("high > low").distinct()
    )
    while not _is_star_forest(edges):
        previous_checkpoint = checkpoint
        checkpoint = ScratchFolder(input_edges.sparkSession, "edges")
        with scratch_scope():
            edges = checkpoint.hold(_small_star(pin(_large_star(edges))))
        previous_checkpoint.release()
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = lookup(
        edges, _find_min_neighbours(edges).toDF("low", "lowest"), "low"
    )
    return with_min_neighbour.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    with_min_neighbour = lookup(edges, _find_min_neighbours(edges), "high", "inner")
    return with_min_neighbour.select(
        high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("links"),
            F.bool_or(F.col("end") == "high").alias("is_leaf"),
        )
        .where("is_leaf AND links > 1")
        .isEmpty()
    )
