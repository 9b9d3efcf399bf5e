"""Connected components, computed within each task first so it emits only a spanning forest, then across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.graph import connected_components
from filinglens.operators.keyed import lookup_join


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return updated `roots` after adding edges from `left` to `right`. A root is its component's smallest node."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the (`src`, `dst`) edges with the smallest node in its component as `component_id`."""
    nodes = connected_components(edges)
    component_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(nodes, component_ids, ["component"]).drop("component")
