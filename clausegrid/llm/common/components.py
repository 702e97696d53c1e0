"""Distributed connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.llm.common.frames import save
from clausegrid.operators.common.parallelism import get_task_count

_EDGES_PER_PARTITION = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets linked by each (left, right) pair using vectorized union-find.

    Both `roots` and the result map each index to the smallest index in its set.
    """
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root), labeling each node with the smallest node in its component.

    `edges` has columns (node, parent), where parent < node.

    Nodes are partitioned by ID. In each iteration, every partition finds the components of its incident edges and
    rewrites them as two-level trees: nodes point to the smallest connected node in their own partition, and only
    those point to the root. Path lengths shrink geometrically, and even the root of a giant component receives
    just one edge from each other partition.
    """
    edges = save(edges)
    num_partitions = (
        max(get_task_count(edges.sparkSession), edges.count() // _EDGES_PER_PARTITION)
        | 1
    )
    endpoint_partitions = F.array_distinct(
        F.array(
            F.pmod("node", F.lit(num_partitions)),
            F.pmod("parent", F.lit(num_partitions)),
        )
    )
    while True:
        partitioned_edges = _prune_cross_partition_edges(edges, num_partitions).select(
            F.explode(endpoint_partitions).alias("share"), "node", "parent"
        )
        trees = partitioned_edges.groupBy("share").applyInArrow(
            lambda partition: _rewrite_partition_edges(partition, num_partitions),
            "node long, parent long, root long, own boolean, settled boolean",
        )
        trees = save(trees)
        if trees.filter("NOT settled").isEmpty():
            return trees.filter("own").select("node", "root")
        edges = trees.filter("node <> parent")


def _prune_cross_partition_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate edges and keep at most one edge to each parent from every other partition.

    The smallest child in that partition keeps its edge, and its siblings there are redirected to it.
    """
    partition_id = F.pmod("node", F.lit(num_partitions))
    sibling_window = Window.partitionBy("parent", partition_id).orderBy("node")
    with_siblings = edges.withColumns(
        {
            "least": F.first("node").over(sibling_window),
            "before": F.lag("node").over(sibling_window),
        }
    )
    is_redirected = (
        partition_id != F.pmod("parent", F.lit(num_partitions))
    ) & F.isnotnull("before")
    parent = F.when(is_redirected, F.col("least")).otherwise(F.col("parent"))
    return with_siblings.filter("NOT node <=> before").select(
        "node", parent.alias("parent")
    )


def _rewrite_partition_edges(edges: pa.Table, num_partitions: int) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, (children, parents) = np.unique(endpoints, return_inverse=True)
    indices = np.arange(len(nodes))
    roots = union_sets(indices.copy(), children, parents)
    _, local_roots, subtree_ids = np.unique(
        roots * num_partitions + nodes % num_partitions,
        return_index=True,
        return_inverse=True,
    )
    new_parents = np.where(
        local_roots[subtree_ids] == indices, roots, local_roots[subtree_ids]
    )
    return pa.table(
        {
            "node": nodes,
            "parent": nodes[new_parents],
            "root": nodes[roots],
            "own": nodes % num_partitions == edges["share"][0].as_py(),
            "settled": np.full(
                len(nodes), np.array_equal(new_parents[children], parents)
            ),
        }
    )
