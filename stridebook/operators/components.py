"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step reconnects
nodes to the minimum node of a neighbourhood, so a path of length n converges in about log n iterations and the edge
count never grows. A node's neighbours are only aggregated or joined, never collected into a list.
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

from stridebook.operators.lookup import lookup_join
from stridebook.session import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each node to the minimum node id in its component, as columns `node` and `component`.

    The minimum node of each component is omitted from the result, as are isolated nodes.
    """
    endpoints = (
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("lower"),
    )
    oriented_edges = materialize(
        edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.withColumnRenamed("lower", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("lower")).agg(
        F.min("lower").alias("lowest")
    )
    joined_df = lookup_join(edges, min_neighbours, "lower", spread_by="node")
    return joined_df.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    source_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    joined_df = lookup_join(edges, min_neighbours, "node", spread_by="lower")
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("lower", "node")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return degrees.filter((col("points_down") == 1) & (col("degree") > 1)).isEmpty()
