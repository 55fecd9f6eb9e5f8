"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from offerlens.operators.skew import join_summary
from offerlens.workspace import drop_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns, the endpoints of an undirected edge.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    directed_edges = materialize(
        directed_edges.filter(col("node") != col("root")).distinct(), "edges"
    )
    while not _has_converged(directed_edges):
        previous_edges = directed_edges
        directed_edges = materialize(_small_star(_large_star(directed_edges)), "edges")
        drop_materialized(previous_edges)
    return directed_edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    next_hops = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_summary(edges, next_hops, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = join_summary(edges, _smallest_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        bool_or(col("side") == 0).alias("points"), count("*").alias("edges")
    )
    return degrees.filter(col("points") & (col("edges") > 1)).isEmpty()
