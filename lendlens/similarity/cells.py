"""k-d tree partitioning, used to distribute work across tasks and to index points within a task."""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np

# Caps memory use in `SpatialPartitioner.touched`, even if every query overlaps every cell.
_MAX_PAIRS_PER_BATCH = 8_000_000


def euclidean_norms(differences: Iterable[np.ndarray]) -> np.ndarray:
    """Compute Euclidean norms from per-axis differences, summing in the same order as Spark."""
    return np.sqrt(sum(np.square(difference) for difference in differences))


def _find_split(points: np.ndarray, min_points: int) -> tuple[int, float] | None:
    """Find a near-median split on the highest-variance axis that leaves ``min_points`` per side."""
    for axis in np.argsort(-points.std(axis=0)):
        values = np.sort(points[:, axis])
        splits = np.flatnonzero(values[1:] > values[:-1]) + 1
        splits = splits[(splits >= min_points) & (splits <= len(values) - min_points)]
        if len(splits):
            split = splits[np.abs(2 * splits - len(values)).argmin()]
            midpoint = values[split - 1] / 2 + values[split] / 2
            return axis, midpoint if midpoint < values[split] else values[split - 1]
    return None


class SpatialPartitioner:
    """A k-d tree that partitions space into cells of up to roughly ``max_points`` input points.

    Set ``complete`` if ``points`` is the full dataset rather than a sample. Each cell's bounds then
    shrink to the bounding box of its points, so radius queries can skip empty space.
    """

    def __init__(
        self, points: np.ndarray, max_points: int, min_points: int, complete: bool
    ):
        unbounded = np.full(points.shape[1], np.inf)
        queue = deque([(points, -unbounded, unbounded)])
        nodes = []
        while queue:
            left_child = len(nodes) + len(queue)
            node_points, lo, hi = queue.popleft()
            if complete:
                lo = node_points.min(axis=0)
                hi = node_points.max(axis=0)
            split = (
                _find_split(node_points, min_points)
                if len(node_points) > max_points
                else None
            )
            axis, threshold = split or (-1, np.nan)
            nodes.append((axis, threshold, left_child, lo, hi))
            if split:
                axis_mask = np.arange(len(lo)) == axis
                is_left = node_points[:, axis] <= threshold
                queue.append(
                    (node_points[is_left], lo, np.where(axis_mask, threshold, hi))
                )
                queue.append(
                    (node_points[~is_left], np.where(axis_mask, threshold, lo), hi)
                )
        columns = map(np.array, zip(*nodes, strict=True))
        self._axis, self._cut, self._left, self._lo, self._hi = columns

    def containing(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while len(rows := rows[self._axis[nodes[rows]] >= 0]):
            parents = nodes[rows]
            nodes[rows] = self._left[parents] + (
                points[rows, self._axis[parents]] > self._cut[parents]
            )
        return nodes

    def touched(self, queries: np.ndarray, radii: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (row indices, cell ids) batches pairing each query with the cells in its radius."""
        batch_size = max(1, _MAX_PAIRS_PER_BATCH // len(self._axis))
        for start in range(0, len(queries), batch_size):
            rows = np.arange(start, min(start + batch_size, len(queries)))
            nodes, pairs = np.zeros_like(rows), []
            while len(rows):
                offsets = queries[rows] - queries[rows].clip(
                    self._lo[nodes], self._hi[nodes]
                )
                in_radius = euclidean_norms(offsets.T) <= radii[rows]
                rows, nodes = rows[in_radius], nodes[in_radius]
                is_leaf = self._axis[nodes] < 0
                pairs.append(np.stack([rows[is_leaf], nodes[is_leaf]]))
                left = self._left[nodes[~is_leaf]]
                rows = np.tile(rows[~is_leaf], 2)
                nodes = np.concatenate([left, left + 1])
            yield np.hstack(pairs)
