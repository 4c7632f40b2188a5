"""Cover trees over unit vectors, with dual-tree traversal to find all pairs within a distance.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (2013). Cosine similarity is not a metric, so the trees use
the Euclidean distance between unit vectors, which decreases as cosine similarity increases.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spokehouse.llm.arrays import concat_ranges
from spokehouse.llm.vectors import inner_products

# Error margin for distances derived from cosines. Borderline pairs are resolved at the leaves.
TOLERANCE = 1e-6

_RADII = [2.0**-level for level in range(6)]
_NODE_BATCH_SIZE = 128


class Level(NamedTuple):
    """The nodes at one tree level. Node i covers the points in ``[bounds[i], bounds[i + 1])``."""

    bounds: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


class MatchRanges(NamedTuple):
    """Pairs of index ranges in which every left point matches every right point."""

    left_starts: np.ndarray
    left_ends: np.ndarray
    right_starts: np.ndarray
    right_ends: np.ndarray


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two and return the scaled vectors and their norms.

    Power-of-two scaling prevents overflow without losing precision.
    """
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    indices = np.arange(len(scaled))
    return scaled, np.sqrt(inner_products(scaled, scaled, indices, indices))


class CoverTree:
    """A cover tree whose radius halves at each level, from a single root to one leaf per point.

    A node's centre is one of its points and remains a centre at all lower levels (nesting). Every
    point is within the level's radius of its centre (covering), and sibling centres are more than
    that radius apart (separation). ``order`` permutes the input rows so that each node covers a
    contiguous range; all other attributes use this order.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        scaled, norms = rescale_vectors(vectors)
        points = scaled / norms[:, None]
        centres = [np.zeros(len(points), np.int64)]
        for radius in _RADII:
            centres.append(_split_nodes(points, centres[-1], radius))
        centres.append(np.arange(len(points)))

        self.order = np.lexsort(centres[::-1])
        self.points, self._scaled, self._norms = (
            x[self.order] for x in (points, scaled, norms)
        )
        inverse_order = np.argsort(self.order)
        self.levels = [
            self._level(inverse_order[centre_ids[self.order]]) for centre_ids in centres
        ]

    def children(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the children of ``nodes`` at level ``depth + 1``."""
        bounds = self.levels[depth].bounds
        child_bounds = self.levels[depth + 1].bounds
        return concat_ranges(
            child_bounds.searchsorted(bounds[nodes]),
            child_bounds.searchsorted(bounds[nodes + 1]),
        )

    def cosines(
        self, other: "CoverTree", indices: np.ndarray, other_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of each pair of points from the unnormalized vectors."""
        products = inner_products(self._scaled, other._scaled, indices, other_indices)
        return products / (self._norms[indices] * other._norms[other_indices])

    def _level(self, centre_ids: np.ndarray) -> Level:
        starts = np.flatnonzero(np.diff(centre_ids, prepend=-1))
        distances = np.linalg.norm(self.points - self.points[centre_ids], axis=1)
        radii = np.maximum.reduceat(distances, starts)
        return Level(np.append(starts, len(centre_ids)), centre_ids[starts], radii)


def traverse(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[MatchRanges]:
    """Yield every left-right pair of points with cosine similarity >= ``threshold`` exactly once.

    Both trees are traversed together. A node pair is pruned if its distance lower bound exceeds
    the maximum distance, and is emitted as a pair of ranges if its upper bound is within it. A
    dense cluster of near-duplicates therefore costs no more than a single pair.
    """
    max_distance = cosine_to_distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [(0, root, root)]
    while stack:
        depth, node, candidates = stack.pop()
        left_level = left.levels[depth + 1]
        right_level = right.levels[depth + 1]
        left_children = left.children(depth, node)
        right_children = right.children(depth, candidates)
        right_centres = right.points[right_level.centres[right_children]].T
        for start in range(0, len(left_children), _NODE_BATCH_SIZE):
            nodes = left_children[start : start + _NODE_BATCH_SIZE]
            distances = cosine_to_distance(
                left.points[left_level.centres[nodes]] @ right_centres
            )
            radius_sums = (
                left_level.radii[nodes, None]
                + right_level.radii[right_children]
                + TOLERANCE
            )
            rows, columns = np.nonzero(distances - radius_sums <= max_distance)
            a, b = nodes[rows], right_children[columns]
            matches = (
                distances[rows, columns] + radius_sums[rows, columns] <= max_distance
            )

            unresolved = np.flatnonzero(~matches)
            if depth + 2 == len(left.levels):
                matches[unresolved] = (
                    left.cosines(right, a[unresolved], b[unresolved]) >= threshold
                )
            elif len(unresolved):
                for pairs in np.split(
                    unresolved, np.flatnonzero(np.diff(a[unresolved])) + 1
                ):
                    stack.append((depth + 1, a[pairs[:1]], b[pairs]))
            if matches.any():
                a, b = a[matches], b[matches]
                yield MatchRanges(
                    left_level.bounds[a],
                    left_level.bounds[a + 1],
                    right_level.bounds[b],
                    right_level.bounds[b + 1],
                )


def sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` unit vectors farthest-first, so every prefix is an epsilon-net."""
    selected, max_similarity = [0], points @ points[0]
    while len(selected) < min(count, len(points)):
        selected.append(int(max_similarity.argmin()))
        max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
    return points[selected]


def _split_nodes(
    points: np.ndarray, parent_ids: np.ndarray, radius: float
) -> np.ndarray:
    """Assign each point a centre at the next level. A node's centre is always its first point."""
    centre_ids = parent_ids.copy()
    is_outside = np.linalg.norm(points - points[parent_ids], axis=1) > radius
    for parent in np.unique(parent_ids[is_outside]):
        uncovered = np.flatnonzero(is_outside & (parent_ids == parent))
        while len(uncovered):
            coverage = (
                points[uncovered[:_NODE_BATCH_SIZE]] @ points[uncovered].T
                >= 1 - radius**2 / 2
            )
            is_unassigned = np.ones(len(uncovered), bool)
            for row, is_covered in enumerate(coverage):
                if is_unassigned[row]:
                    centre_ids[uncovered[is_covered & is_unassigned]] = uncovered[row]
                    is_unassigned &= ~is_covered
            uncovered = uncovered[is_unassigned]
    return centre_ids
