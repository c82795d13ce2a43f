"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in component size, and no iteration increases the edge count or collects
a whole component in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from stridebook.operators.frames import skew_join
from stridebook.sinks.tables import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Root nodes have no row of their own in the result.
    """
    larger_id = greatest(*edges.columns)
    smaller_id = least(*edges.columns)
    directed_edges = edges.select(larger_id.alias("node"), smaller_id.alias("peer"))
    edges = materialize(directed_edges.filter("node != peer").distinct())
    while not _has_converged(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
    return edges.withColumnRenamed("peer", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("peer").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    peer_minimums = _min_neighbours(edges).withColumnRenamed("node", "peer")
    joined = skew_join(edges, peer_minimums, ["peer"], "left", spread_by="node")
    return joined.select("node", coalesce("least", "peer").alias("peer")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum id among them."""
    source_node = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    joined = skew_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("peer")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller id has degree 1."""
    endpoints = edges.select(
        posexplode(array("peer", "node")).alias("points_down", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points_down").alias("down"), count("*").alias("all")
    )
    return degrees.filter((col("down") == 1) & (col("all") > 1)).isEmpty()
