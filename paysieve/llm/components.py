"""Connected components for clustering near-duplicate pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import salted_join
from paysieve.operators.networks import connected_components
from paysieve.workspace import CheckpointFn


def assign_component_ids(edges: DataFrame, checkpoint_fn: CheckpointFn) -> DataFrame:
    """Map each ``node`` of the undirected ``edges`` (``a``, ``b``) to ``component_id``, its smallest reachable node."""
    labels = checkpoint_fn(
        connected_components(checkpoint_fn(edges.select("a", "b")), checkpoint_fn)
    )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    return salted_join(labels, component_ids, ["label"], "inner").select(
        "node", "component_id"
    )


def find_local_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return each node's smallest reachable node within a task. One edge per node to this root can replace a clique."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
