"""Graph utilities that group verified duplicate pairs into connected components.

Tasks never emit the full edge list, which is quadratic in the group size. Each task reduces its edges to a spanning
forest with at most one edge per node, and only those edges feed the distributed connected components algorithm.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from stridebook.llm.batches import coalesce_batches
from stridebook.llm.staging import stage
from stridebook.operators.components import connected_components
from stridebook.operators.lookup import lookup_join

_EDGES_PER_BATCH = 500_000


class UnionFind:
    """Vectorised union-find over `range(size)`. `roots` maps each element to the smallest element in its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for each `i`."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, nodes: pa.Array) -> pa.RecordBatch:
        """Return the edges (`node`, `root`) of a spanning forest over `nodes` that preserves the current sets."""
        non_root_indices = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return pa.record_batch(
            {
                "node": nodes.take(non_root_indices),
                "root": nodes.take(self.roots[non_root_indices]),
            }
        )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to `component`, its smallest node reachable via (`node`, `root`) edges. Omit self-mappings."""
    # Merge edges within each partition first, which saves most iterations of the distributed algorithm.
    rebalanced_df = edges_df.select("node", "root").hint("rebalance", "root")
    return connected_components(
        rebalanced_df.mapInArrow(_merge_edges, rebalanced_df.schema), "node", "root"
    )


def with_component(
    df: DataFrame, components_df: DataFrame, spread_by: str
) -> DataFrame:
    """Add the `component` of each row's `node`, using the output of `find_connected_components`."""
    return lookup_join(df, components_df, "node", spread_by).withColumn(
        "component", coalesce("component", "node")
    )


def with_representatives(
    df: DataFrame, components_df: DataFrame, rank_column: str
) -> DataFrame:
    """Add each component's minimum `rank_column` value as `leader` and its row count as `group_size`.

    Multiple rows may share a `node`. A row with a null node forms a singleton group.
    """
    assigned_df = stage(with_component(df, components_df, rank_column))
    groups_df = assigned_df.groupBy("component").agg(
        F.min(rank_column).alias("leader"), count("*").alias("group_size")
    )
    joined_df = lookup_join(
        assigned_df,
        stage(groups_df.filter(col("group_size") > 1)),
        "component",
        rank_column,
    )
    return joined_df.withColumns(
        {
            "leader": coalesce("leader", rank_column),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        endpoints = pa.concat_arrays(edges["node"].chunks + edges["root"].chunks)
        nodes = pc.unique(endpoints).sort()
        union_find = UnionFind(len(nodes))
        union_find.link(*pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1))
        yield union_find.links(nodes)
