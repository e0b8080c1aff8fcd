"""Inverted file (IVF) index that compares each unit vector only with those in its nearest cells."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_CELLS, _MIN_CELL_VECTORS = 1024, 64
_K_MEANS_STEPS = 6
_MAX_PRODUCTS_PER_BATCH = 1 << 18


def _split_row_batches(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) * n_columns // _MAX_PRODUCTS_PER_BATCH + 1)


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    if n >= len(centroids):
        return np.tile(np.arange(len(centroids)), (len(vectors), 1))
    batches = _split_row_batches(vectors, len(centroids))
    return np.vstack(
        [np.argpartition(batch @ centroids.T, -n)[:, -n:].copy() for batch in batches]
    )


@dataclass(frozen=True)
class Filing:
    """Inverted lists: the indices of the vectors assigned to each cell, stored contiguously."""

    vectors: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    def in_cell(self, cell: int) -> np.ndarray:
        return self.numbers[self.bounds[cell] : self.bounds[cell + 1]]

    def close_pairs(
        self, queries: "Filing", min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, vector indices and cosines of same-cell pairs >= ``min_cosine``."""
        for cell in np.flatnonzero(np.diff(self.bounds) * np.diff(queries.bounds)):
            vec_idx = self.in_cell(cell)
            cell_matrix = self.vectors[vec_idx].T
            for query_idx in _split_row_batches(queries.in_cell(cell), len(vec_idx)):
                sims = (queries.vectors[query_idx] @ cell_matrix).ravel()
                if len(hits := np.flatnonzero(sims >= min_cosine)):
                    yield query_idx[hits // len(vec_idx)], vec_idx[
                        hits % len(vec_idx)
                    ], sims[hits]


@dataclass(frozen=True)
class Cells:
    """The cell centroids of the index, fitted with spherical k-means."""

    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_vectors: int, n_probes: int) -> "Cells":
        """Fit centroids, with a cell count that balances centroid lookup and cell scan costs."""
        n_cells = min(
            math.isqrt(n_probes * n_vectors), n_vectors // _MIN_CELL_VECTORS, _MAX_CELLS
        )
        if n_cells <= n_probes:
            return cls(sample[:1].copy())
        centroids = np.random.default_rng(0).permutation(sample)[:n_cells].copy()
        for _ in range(_K_MEANS_STEPS):
            np.add.at(centroids, _nearest_centroids(sample, centroids, 1)[:, 0], sample)
            centroids /= np.maximum(
                np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
            )
        return cls(centroids)

    def file(self, vectors: np.ndarray, n_cells: int = 1) -> Filing:
        """Assign each vector to its ``n_cells`` nearest cells."""
        nearest = _nearest_centroids(vectors, self.centres, n_cells)
        order = np.argsort(nearest.astype(np.int16), axis=None, kind="stable")
        offsets = np.searchsorted(
            nearest.ravel()[order], np.arange(len(self.centres) + 1)
        )
        return Filing(vectors, order // nearest.shape[1], offsets)
