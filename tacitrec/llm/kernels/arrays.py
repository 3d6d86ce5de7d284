"""Array utilities shared by several kernels."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def batch_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive batches whose cost exceeds ``limit`` by at most one item."""
    batch_ids = (np.cumsum(costs) - costs) // limit
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return (
        slice(int(start), int(end)) for start, end in pairwise([*starts, len(costs)])
    )


def run_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's run index and offset within the run, given consecutive run ``lengths``."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(lengths) - lengths)[run_ids]


def spanning_edges(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Return a spanning forest of the graph whose edges are given as index pairs into ``nodes``."""
    roots = _find_roots(len(nodes), src, dst)
    non_roots = np.flatnonzero(nodes[roots] != nodes)
    return pa.record_batch({"node": nodes[non_roots], "other": nodes[roots[non_roots]]})


def _find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents
