"""Executor-side processing of Arrow batches for the kNN join."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from lendlens.similarity.cells import SpatialPartitioner, euclidean_norms

_LEAF_SIZE = 320
_NO_MATCHES = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def _group_by_leaf(rows: np.ndarray, leaves: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    leaf_ids, starts = np.unique(leaves[order], return_index=True)
    return dict(zip(leaf_ids, np.split(rows[order], starts)[1:], strict=True))


class _BlockIndex:
    """A k-d tree over a block's points, with leaves small enough for vectorized comparison."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, k: int):
        self._points, self._ids, self._k = points, ids, k
        self._leaves = SpatialPartitioner(
            points, max(_LEAF_SIZE, 4 * k), min_points=k, complete=True
        )
        id_order = np.argsort(ids)
        self._members = _group_by_leaf(
            id_order, self._leaves.containing(points[id_order])
        )

    def _compare(self, queries: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's distances to a leaf's points and to the leaf's k-th nearest id."""
        members = self._members[leaf]
        distances = euclidean_norms(
            map(np.subtract.outer, queries.T, self._points[members].T.copy())
        )
        starts = np.unique(self._ids[members], return_index=True)[1]
        if len(starts) < self._k:
            return distances, np.full(len(queries), np.inf)
        has_duplicate_ids = len(starts) < len(members)
        min_per_id = (
            np.minimum.reduceat(distances, starts, axis=1)
            if has_duplicate_ids
            else distances
        )
        return distances, np.partition(min_per_id, self._k - 1, axis=1)[:, self._k - 1]

    def radii(self, queries: np.ndarray) -> np.ndarray:
        """Bound each query's distance to its k-th nearest id, searching only its own leaf."""
        radii = np.empty(len(queries))
        query_leaves = self._leaves.containing(queries)
        for leaf, rows in _group_by_leaf(np.arange(len(queries)), query_leaves).items():
            radii[rows] = self._compare(queries[rows], leaf)[1]
        return radii

    def nearest(self, queries: np.ndarray, radii: np.ndarray) -> Iterator[pd.DataFrame]:
        """Yield the row indices and distances of each query's k nearest ids within its radius."""
        for pairs in self._leaves.touched(queries, radii):
            matches = [_NO_MATCHES]
            for leaf, rows in _group_by_leaf(*pairs).items():
                distances, kth_distances = self._compare(queries[rows], leaf)
                query_idx, point_idx = np.nonzero(
                    distances <= np.minimum(kth_distances, radii[rows])[:, None]
                )
                matches.append(
                    (
                        rows[query_idx],
                        self._members[leaf][point_idx],
                        distances[query_idx, point_idx],
                    )
                )
            query_idx, point_idx, distance = map(
                np.concatenate, zip(*matches, strict=True)
            )
            candidates = pd.DataFrame(
                {
                    "query": query_idx,
                    "point": point_idx,
                    "distance": distance,
                    "id": self._ids[point_idx],
                }
            ).sort_values(["distance", "id"])
            yield candidates.drop_duplicates(["query", "id"]).groupby("query").head(
                self._k
            )


@dataclass(frozen=True)
class KnnSearch:
    """A search for the ``k`` nearest distinct ``point_id`` values for each ``query_key``."""

    axes: tuple[str, ...]
    query_key: tuple[str, ...]
    point_id: str
    k: int

    def matrix(self, table: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the coordinate columns as a NumPy matrix."""
        return np.column_stack([table[axis].to_numpy() for axis in self.axes])

    def _block(self, points: pa.Table) -> _BlockIndex:
        return _BlockIndex(
            self.matrix(points), points[self.point_id].to_numpy(), self.k
        )

    def route(
        self, partitioner: SpatialPartitioner, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add each row's ``cell``, replicating rows with a ``radius`` to every cell within it."""
        for batch in batches:
            if "radius" not in batch.column_names:
                yield batch.append_column(
                    "cell", pa.array(partitioner.containing(self.matrix(batch)))
                )
                continue
            for rows, cell_ids in partitioner.touched(
                self.matrix(batch), batch["radius"].to_numpy()
            ):
                yield batch.take(rows).append_column("cell", pa.array(cell_ids))

    def add_radius(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """First pass: add ``radius``, an upper bound on the distance to the k-th nearest id."""
        radii = np.full(len(queries), np.inf)
        if len(queries) and len(points):
            radii = self._block(points).radii(self.matrix(queries))
        return queries.append_column("radius", pa.array(radii))

    def find(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Second pass: pair each query key with its nearest points and their ``distance``."""
        query_idx, point_idx, distance = _NO_MATCHES
        if len(queries) and len(points):
            radii = queries["radius"].to_numpy()
            matches = pd.concat(
                self._block(points).nearest(self.matrix(queries), radii)
            )
            query_idx, point_idx, distance = (
                matches[name].values for name in ("query", "point", "distance")
            )
        left = queries.select(self.query_key).take(query_idx)
        right = points.drop_columns(self.axes).take(point_idx)
        names = [*left.column_names, *right.column_names, "distance"]
        return pa.table([*left.columns, *right.columns, distance], names=names)
