"""Cover trees over unit vectors, with dual-tree traversal (Beygelzimer, Kakade and Langford, 2006).

The metric is Euclidean (chord) distance, which decreases as cosine similarity increases. A node's children
cover its points with balls of the next smaller radius in the series 2.5, 1.25, 0.625 and so on. Their
centres are more than that radius apart, and the first child shares its parent's centre.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import concat_ranges, run_offsets

# Chosen so the first level's radius is just below sqrt(2), the distance between orthogonal vectors.
_ROOT_RADIUS = 2.5
# Exceeds the rounding error of a distance. Bounds are relaxed by this much, so exact cosines decide borderline pairs.
DISTANCE_TOLERANCE = 1e-6
_COSINE_BATCH_SIZE = 1 << 19


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in float64, rescaling first so squaring cannot overflow or underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _greedy_cover(
    points: np.ndarray, members: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, float]]:
    """Greedily cover ``members`` with balls. Yield each ball's members (centre first) and its actual radius."""
    while len(members):
        distances = cosine_to_distance(points[members] @ points[members[0]])
        distances[0] = 0
        in_ball = distances <= radius
        yield members[in_ball], distances[in_ball].max()
        members = members[~in_ball]


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree rooted at node 0. A node holds the points ``order[start : start + size]``, centre first.

    All of a node's points are within ``radius`` of its centre. Its children are the ``fanout`` consecutive nodes
    starting at ``first_child``. A leaf holds one point and is its own child.
    """

    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    fanout: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Build a tree from one or more unit vectors, skipping levels at which a node would not split."""
        ((order, root_radius),) = _greedy_cover(
            points, np.arange(len(points)), _ROOT_RADIUS
        )
        nodes = [(0, len(points), root_radius)]
        children = []
        for node_id, (start, size, radius) in enumerate(nodes):
            if size == 1:
                children.append((node_id, 1))
                continue
            members = order[start : start + size].copy()
            if radius <= DISTANCE_TOLERANCE:
                balls = [(member, 0.0) for member in members[:, None]]
            else:
                balls = list(
                    _greedy_cover(
                        points,
                        members,
                        _ROOT_RADIUS / 2 ** int(math.log2(_ROOT_RADIUS / radius) + 1),
                    )
                )
            children.append((len(nodes), len(balls)))
            for ball, ball_radius in balls:
                order[start : start + len(ball)] = ball
                nodes.append((start, len(ball), ball_radius))
                start += len(ball)
        return cls(order, *map(np.array, zip(*nodes)), *map(np.array, zip(*children)))

    def to_bytes(self) -> bytes:
        """Serialise the tree structure, excluding the vectors."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        """Deserialise a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def widened(self, point_radii: np.ndarray) -> CoverTree:
        """Return a copy with node radii expanded to cover a ball of the given radius around each point."""
        ordered_radii = point_radii[self.order]
        max_radii = [
            ordered_radii[start : start + size].max()
            for start, size in zip(self.start, self.size)
        ]
        return replace(self, radius=self.radius + max_radii)

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the index of each node's centre point."""
        return self.order[self.start[nodes]]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated children of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.fanout[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point indices of the given nodes, grouped by node."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]


def find_candidate_node_pairs(
    left: CoverTree,
    left_points: np.ndarray,
    right: CoverTree,
    right_points: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) node pairs that cover each point pair with similarity >= ``min_cosine`` exactly once.

    Both trees are traversed together. A node pair is pruned when its radii prove that no point pair matches,
    and yielded without descending when they prove that all match, so a tight cluster costs only its top
    nodes. Widened leaves are yielded if their balls may contain matching points.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        parent, candidates = stack.pop()
        left_children = left.children(parent)
        right_children = right.children(candidates)
        right_centres = right_points[right.centres(right_children)].T
        max_right_radius = right.radius[right_children].max()
        batch_size = max(1, _COSINE_BATCH_SIZE // len(right_children))
        for batch_start in range(0, len(left_children), batch_size):
            left_batch = left_children[batch_start : batch_start + batch_size]
            cosines = left_points[left.centres(left_batch)] @ right_centres
            # Prefilter with one bound per row to avoid most square roots.
            row_bound = (
                max_distance
                + DISTANCE_TOLERANCE
                + max_right_radius
                + left.radius[left_batch, None]
            )
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= 1 - row_bound**2 / 2), len(right_children)
            )
            left_ids, right_ids, cosine = (
                left_batch[rows],
                right_children[columns],
                cosines[rows, columns],
            )
            distance = cosine_to_distance(cosine)
            radius_sum = left.radius[left_ids] + right.radius[right_ids]
            may_match = distance - radius_sum <= max_distance + DISTANCE_TOLERANCE
            are_leaves = left.size[left_ids] + right.size[right_ids] == 2
            leaves_match = np.where(radius_sum > 0, may_match, cosine >= min_cosine)
            is_match = np.where(
                are_leaves,
                leaves_match,
                distance + radius_sum <= max_distance - DISTANCE_TOLERANCE,
            )
            if is_match.any():
                yield left_ids[is_match], right_ids[is_match]
            if (undecided := may_match & ~is_match & ~are_leaves).any():
                left_ids, right_ids = left_ids[undecided], right_ids[undecided]
                stack += [
                    (left_ids[start : start + 1], right_ids[start:stop])
                    for start, stop in pairwise(run_offsets(left_ids))
                ]
