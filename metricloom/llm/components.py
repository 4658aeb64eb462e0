"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.joins import LookupTable
from metricloom.sources.storage import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each non-root `node` to `root`, the minimum node in its component.

    In each iteration, a node picks its smallest neighbour as its parent and shortcuts to its
    grandparent, and all other edges are relinked to their endpoints' parents (Liu and Tarjan,
    2019). In practice, this converges to star graphs in a logarithmic number of iterations. The
    edge count never grows, each iteration is checkpointed, and the neighbours of a high-degree
    node are never collected into a single task.
    """
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    edges = materialize(_orient_edges(input_edges, F.col("a"), F.col("b"), F.lit(True)))
    while edges.filter("moved").count():
        parents = LookupTable(edges.groupBy(node).agg(F.min(root)))
        edges = parents.add("parent", edges, "node", salt_by="root")
        edges = parents.add("above_root", edges, "root", salt_by="node")
        src = F.when(root == parent, node).otherwise(parent)
        changed = (root != parent) | F.col("above_root").isNotNull()
        edges = materialize(
            _orient_edges(edges, src, F.coalesce("above_root", root), changed)
        )
    return edges.select(node, root).distinct()


def spanning_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to one `(node, root)` edge per non-root node, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger endpoint to the smaller and drop self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints, changed.alias("moved"))
