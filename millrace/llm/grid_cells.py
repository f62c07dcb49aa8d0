"""Exact nearest-centroid search over a codebook, with the candidate centroids cached per grid cell."""

import numpy as np
import pyarrow as pa

from millrace.llm.ragged import Ragged

_CACHED_CELLS = 100_000


class CellSearch:
    """Finds the nearest centroid to each integer point by squared distance, breaking ties by lowest index.

    A centroid is dominated in a cell if its minimum distance to the cell's bounding box exceeds another centroid's
    maximum distance, so it cannot be nearest to any point in the cell. The remaining candidates are computed once per
    cell and cached in a bounded hash table, and points are compared only against them. The grid affects run time but
    never the result.
    """

    def __init__(self, entries: np.ndarray, cell_width: int | None = None):
        self._entries = entries
        self._width = cell_width or max(1, int(entries.std(axis=0).mean() / 2))
        self._cells = pa.array([], pa.binary())
        self._contenders = pa.array([], pa.list_(pa.int32()))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centroid and the squared distance to it."""
        candidates = self.contenders(points)
        diffs = (
            np.repeat(points, candidates.sizes, axis=0)
            - self._entries[candidates.values]
        )
        distances = np.einsum("ij,ij->i", diffs, diffs)
        starts = candidates.offsets[:-1]
        min_distances = np.minimum.reduceat(distances, starts)
        min_indices = np.flatnonzero(
            distances == np.repeat(min_distances, candidates.sizes)
        )
        return (
            candidates.values[min_indices[min_indices.searchsorted(starts)]],
            min_distances,
        )

    def contenders(self, points: np.ndarray) -> Ragged:
        """Return the indices of the non-dominated centroids for each point's cell, in ascending order."""
        corners = np.ascontiguousarray(points // self._width * self._width)
        n_cached = len(self._cells)
        keys = Ragged.of_sizes(
            corners.ravel(), np.full(len(corners), corners.shape[1])
        ).to_binary()
        encoded = pa.concat_arrays([self._cells, keys]).dictionary_encode()
        new_corners = (
            Ragged.of_bytes(encoded.dictionary[n_cached:])
            .values.view(np.int64)
            .reshape(-1, corners.shape[1])
        )
        table = pa.concat_arrays(
            [self._contenders, self._undominated(new_corners).to_lists()]
        )
        # Cells are stored in first-seen order, so dense cells tend to come first and survive truncation.
        self._cells, self._contenders = (
            encoded.dictionary[:_CACHED_CELLS],
            table[:_CACHED_CELLS],
        )
        candidates = table.take(encoded.indices[n_cached:])
        return Ragged(candidates.values.to_numpy(), candidates.offsets.to_numpy())

    def _undominated(self, corners: np.ndarray) -> Ragged:
        min_distances, max_distances = np.zeros(
            (2, len(corners), len(self._entries)), np.int64
        )
        for lower_bounds, centroid_coords in zip(corners.T, self._entries.T):
            below = lower_bounds[:, None] - centroid_coords
            above = 1 - self._width - below
            min_distances += np.maximum(np.maximum(below, above), 0) ** 2
            max_distances += np.minimum(below, above) ** 2
        is_candidate = min_distances <= max_distances.min(axis=1, keepdims=True)
        return Ragged.of_sizes(
            is_candidate.nonzero()[1].astype(np.int32), is_candidate.sum(axis=1)
        )
