"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.joins import join_summary
from stockwright.session import (
    checkpoint,
    checkpoint_and_count,
    add_package_to_worker_path,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with the representative node of its `component`.

    Each partition contracts its local components to single nodes. Nodes that appear in multiple
    partitions link these into a smaller graph for the next iteration. Roots are chosen at random,
    so even a long chain converges in a logarithmic number of iterations.
    """
    add_package_to_worker_path(edges.sparkSession)
    parent_mappings = []
    edge_count = None
    while edge_count != 0:
        roots = checkpoint(_contract_partitions(edges, seed=len(parent_mappings)))
        parents = roots.groupBy("node").agg(F.min("root").alias("component"))
        parent_mappings.append(parents)
        edges, edge_count = checkpoint_and_count(
            roots.join(parents, "node")
            .where(F.col("root") != F.col("component"))
            .select(F.col("root").alias("a"), F.col("component").alias("b"))
            .distinct()
        )

    labels = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        component_merges = labels.toDF("component", "merged_into")
        labels = join_summary(parents, component_merges, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges `(src, dst)`."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its local component `root`, once per partition it appears in."""

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_arrays = [batch.to_numpy() for batch in batches]
        if not edge_arrays:
            return
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        priority_order = np.argsort(pd.util.hash_array(nodes ^ seed))
        src, dst = np.argsort(priority_order)[node_indices].reshape(-1, 2).T
        nodes = nodes[priority_order]
        yield pd.DataFrame(
            {"node": nodes, "root": nodes[find_local_roots(src, dst, len(nodes))]}
        )

    # Rebalancing co-locates a node's edges, but splits those of a high-degree node across tasks.
    bidirectional_edges = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    partitioned_edges = edges.select(F.inline(bidirectional_edges)).hint(
        "rebalance", "a"
    )
    return partitioned_edges.mapInPandas(contract, "node bigint, root bigint")
