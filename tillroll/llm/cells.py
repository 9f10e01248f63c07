"""An inverted multi-index (Babenko and Lempitsky, 2012) that assigns likely nearest neighbours to the same cell.

Each half of a vector is quantised against its own small codebook, and a cell is a pair of centres. The cell count can
therefore scale with the number of vectors, while the codebooks sent to every task grow only with its square root.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_CENTRES = 8192
SAMPLE_PER_CENTRE = 40

_KMEANS_ITERATIONS = 5
_MAX_DISTANCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Cells:
    """The k-means centres for both vector halves, and the number of nearest cells each vector is assigned to."""

    centres: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample_fn: Callable[[int], np.ndarray], num_vectors: int, cell_rows: int
    ) -> "Cells":
        """Fit k-means on a sample, sizing the index for ``num_vectors`` vectors at about ``cell_rows`` per cell.

        ``sample_fn(n)`` returns up to ``n`` vectors in random order. Finer cells separate neighbours more often, so
        the probe count grows logarithmically with the number of vectors.
        """
        probes = max(1, math.ceil(0.75 * math.log2(num_vectors)))
        target_centres = min(
            math.ceil(math.sqrt(num_vectors * probes / cell_rows)), MAX_CENTRES
        )
        halves = np.split(
            sample_fn(SAMPLE_PER_CENTRE * target_centres).astype(np.float32), 2, axis=1
        )
        num_centres = min(target_centres, len(halves[0]))
        return cls(
            np.array([_fit_kmeans(half, num_centres) for half in halves]),
            min(probes, num_centres**2),
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the ``probes`` nearest cells for each vector."""
        num_centres = self.centres.shape[1]
        halves = zip(
            np.split(vectors.astype(np.float32), 2, axis=1), self.centres, strict=True
        )
        top_k = min(self.probes, num_centres)
        (first_ids, first_dists), (second_ids, second_dists) = (
            _find_nearest_centres(half, centres, top_k) for half, centres in halves
        )
        cell_ids = (
            first_ids[:, :, None] * num_centres + second_ids[:, None, :]
        ).reshape(len(vectors), top_k**2)
        distances = (first_dists[:, :, None] + second_dists[:, None, :]).reshape(
            cell_ids.shape
        )
        return np.take_along_axis(
            cell_ids, distances.argpartition(self.probes - 1)[:, : self.probes], axis=1
        )


def _fit_kmeans(points: np.ndarray, num_centres: int) -> np.ndarray:
    centres = points[:num_centres].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centres(points, centres, 1)[0][:, 0]
        cluster_sizes = np.bincount(assignments, minlength=num_centres)
        sums = np.column_stack(
            [np.bincount(assignments, values, num_centres) for values in points.T]
        )
        centres[cluster_sizes > 0] = (
            sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centres


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``n`` nearest centre indices, and their squared distances minus the point's squared norm."""
    indices = np.empty((len(points), n), np.int32)
    distances = np.empty((len(points), n), np.float32)
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(centres))
    squared_norms = (centres**2).sum(axis=1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(points), batch_size)
    ):
        batch_distances = squared_norms - 2 * points[batch] @ centres.T
        indices[batch] = batch_distances.argpartition(n - 1)[:, :n]
        distances[batch] = np.take_along_axis(batch_distances, indices[batch], axis=1)
    return indices, distances
