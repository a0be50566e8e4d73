"""Vectorized traversal of successor arrays, using pointer jumping to avoid a Python iteration per link."""

import numpy as np


def follow_chain(successors: np.ndarray, start: int) -> np.ndarray:
    """Return the indices visited from `start`. Links must point forward; a link to `len(successors)` ends the chain."""
    end = len(successors)
    visited = np.array([start])
    jumps = np.append(successors, end)
    while visited[-1] < end:
        visited = np.append(visited, jumps[visited])
        jumps = jumps[jumps]
    return visited[visited < end]


def find_chain_ends(successors: np.ndarray) -> np.ndarray:
    """Return the last index that `follow_chain` would visit from each starting index."""
    indices = np.arange(len(successors))
    chain_ends = np.where(successors < len(successors), successors, indices)
    for _ in range(len(successors).bit_length()):
        chain_ends = chain_ends[chain_ends]
    return chain_ends
