"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.frames import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of a two-column edge list. A root is its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of iterations for a chain is logarithmic in its length. No step materializes
    a node's adjacency list.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    edges = stage(oriented.where("node != root").distinct(), "edges")
    while not _has_converged(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    # The hint lets Spark split the skewed partition of a high-degree node in the downstream join.
    return edges.groupBy("node").agg(F.min("root").alias("smallest")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_smallest_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every `node` has exactly one root and is not itself a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "end")
    )
    node_status = endpoints.groupBy("end").agg(
        ((F.max("is_node") == 1) & (F.count("*") > 1)).alias("tangled")
    )
    return node_status.where("tangled").count() == 0
