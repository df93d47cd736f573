"""Reference connected components (depth-first search) for validating the distributed versions."""

import numpy as np


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    """Return the smallest node ID in each node's component, given a symmetric adjacency matrix."""
    component_ids = [None] * len(adjacency)
    for start in range(len(adjacency)):
        stack = [start]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = start
                stack.extend(np.flatnonzero(adjacency[node]))
    return component_ids
