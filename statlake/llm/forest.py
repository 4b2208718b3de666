"""A forest of random-projection trees over vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Inner nodes of all trees in one table; a negative child -1 - k is leaf k."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: np.ndarray
    n_leaves: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, one row per vector."""
        found = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                node = at[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.normals[node]) > self.offsets[node]
                at[inner] = self.children[node, side.astype(int)]
            found[:, tree] = -1 - at
        return found

    def search(self, vector: np.ndarray, visits: int) -> list[int]:
        """The ``visits`` leaves nearest to a vector over all trees.

        One queue holds the branches of all trees, by how far the vector is
        from their side of the planes above them.
        """
        margins = self.normals @ vector - self.offsets
        queue, found = [(0.0, int(root)) for root in self.roots], []
        while queue and len(found) < visits:
            far, node = heapq.heappop(queue)
            while node >= 0:
                margin = margins[node]
                near = int(margin > 0)
                heapq.heappush(queue, (max(far, abs(margin)), int(self.children[node, 1 - near])))
                node = int(self.children[node, near])
            found.append(-1 - node)
        return found


def grow_forest(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 5) -> Forest:
    """Split the sample by planes halfway between two random vectors, down to ``leaf_size``."""
    draw = np.random.default_rng(seed)
    normals, offsets, children, leaves = [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        for _ in range(5 if len(rows) > leaf_size else 0):
            one, other = sample[draw.choice(rows, 2, replace=False)]
            normal = one - other
            size = np.linalg.norm(normal)
            if size == 0:
                continue
            normal = normal / size
            offset = float(normal @ (one + other) / 2)
            side = sample[rows] @ normal > offset
            if 0.05 < side.mean() < 0.95:
                node = len(normals)
                normals.append(normal)
                offsets.append(offset)
                children.append([0, 0])
                children[node] = [grow(rows[~side]), grow(rows[side])]
                return node
        leaves += 1
        return -leaves

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(np.array(normals).reshape(-1, width), np.array(offsets), np.array(children, int).reshape(-1, 2),
                  np.array(roots), leaves)
