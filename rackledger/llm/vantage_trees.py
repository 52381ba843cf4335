"""Vantage-point trees that assign 64-bit fingerprints to cells so that every near-duplicate pair shares a cell.

Each node routes points near its vantage point to one branch and the rest to the other. By the triangle inequality, two
fingerprints within `radius` of each other differ by at most `radius` in their distance from the vantage point. Only
points within `radius` of the boundary are therefore routed to both branches; for all others one branch is pruned.

Over all 64 bits, Hamming distances concentrate so tightly around 32 that a radius of 4 would prune almost nothing. The
bits are therefore partitioned across a few trees. A pair that exceeds the radius on every tree's bits cannot be within
the overall distance, so each tree can use a radius of 1 or 0 without false negatives.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np

from rackledger.llm.feistel import splitmix64_hash

_VANTAGE_TRIALS = 4
# A split must reduce the number of comparisons to at most this fraction.
_MAX_SPLIT_FRACTION = 0.9
_COMPARISON_BATCH_SIZE = 384


class _Leaf(NamedTuple):
    first_cell: int
    tiles: int


class _Node(NamedTuple):
    vantage: np.uint64
    boundary: int
    inner: "_Node | _Leaf"
    outer: "_Node | _Leaf"


class VantageForest:
    """Trees fitted to `points` with a target of `leaf_size` points per leaf. A fitted forest can route any fingerprints.

    A dense cluster that no vantage point can split is hash-partitioned into tiles, and each pair of tiles forms a cell.
    `interleaved` assigns bits to trees round-robin, to further split the cells produced by a first forest.
    """

    def __init__(
        self,
        points: np.ndarray,
        max_distance: int,
        leaf_size: int,
        *,
        interleaved: bool = False,
    ):
        self._leaf_size = leaf_size
        self._cells = 0
        self._trees = []
        num_trees = max_distance // 2 + 1
        for tree in range(num_trees):
            bits = (
                range(tree, 64, num_trees)
                if interleaved
                else range(64 * tree // num_trees, 64 * (tree + 1) // num_trees)
            )
            mask = np.uint64(sum(1 << bit for bit in bits))
            radius = min(1, max_distance - 2 * tree)
            self._trees.append((self._grow(points & mask, radius), mask, radius))

    def cells(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the cell id and member indices of each cell that `points` are routed to."""
        for root, mask, radius in self._trees:
            masked = points & mask
            stack = [(root, np.arange(len(points)))]
            while stack:
                node, members = stack.pop()
                if not len(members):
                    continue
                if isinstance(node, _Node):
                    distances = np.bitwise_count(masked[members] ^ node.vantage)
                    stack.append(
                        (node.inner, members[distances <= node.boundary + radius])
                    )
                    stack.append((node.outer, members[distances > node.boundary]))
                elif node.tiles == 2:
                    yield node.first_cell, members
                else:
                    tile_ids = splitmix64_hash(points[members]) % node.tiles
                    tiles = [members[tile_ids == tile] for tile in range(node.tiles)]
                    yield from enumerate(
                        map(np.concatenate, combinations(tiles, 2)), node.first_cell
                    )

    def _grow(self, points: np.ndarray, radius: int) -> _Node | _Leaf:
        size = len(points)
        for vantage in (
            points[:: size // _VANTAGE_TRIALS + 1] if size > self._leaf_size else ()
        ):
            distances = np.bitwise_count(points ^ vantage)
            cumulative_counts = np.bincount(distances, minlength=65 + radius).cumsum()
            comparisons = (
                cumulative_counts[radius:] ** 2 + (size - cumulative_counts[:65]) ** 2
            )
            boundary = int(comparisons.argmin())
            if comparisons[boundary] <= _MAX_SPLIT_FRACTION * size**2:
                inner = points[distances <= boundary + radius]
                outer = points[distances > boundary]
                return _Node(
                    vantage,
                    boundary,
                    self._grow(inner, radius),
                    self._grow(outer, radius),
                )
        leaf = _Leaf(self._cells, max(2, -(-size // self._leaf_size)))
        self._cells += comb(leaf.tiles, 2)
        return leaf


def cluster_fingerprints(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Link a shard's fingerprints within `max_distance` bits and label each with its component's smallest index."""
    parents = np.arange(len(points))
    for _, members in VantageForest(
        points, max_distance, _COMPARISON_BATCH_SIZE, interleaved=True
    ).cells(points):
        cell = points[members]
        roots = _find_roots(parents, members)
        # Members of the same component need not be compared with each other, which skips most of a dense cluster.
        outside_component = roots != np.sort(roots)[len(roots) // 2 :][:1]
        matches = np.flatnonzero(
            np.bitwise_count(cell[outside_component, None] ^ cell) <= max_distance
        )
        edges = np.array(
            [roots[outside_component][matches // len(cell)], roots[matches % len(cell)]]
        )
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            edges = _find_roots(parents, edges)
    return _find_roots(parents, np.arange(len(points)))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return grandparents
