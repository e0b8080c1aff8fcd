"""Exact top-k inner product search that prunes pairs using per-segment summary statistics.

Split two vectors into segments of ``n`` components. On each segment their inner product is ``n``
times the product of their means plus ``n`` times their covariance, and the absolute covariance is
at most the product of their standard deviations. Summing over segments gives lower and upper bounds
on the score. Shorter segments give tighter bounds but cost more, so long ones are checked first.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from rosterspark.llm.words import lengths_to_offsets, run_starts

# Upper bound on any score, provided no vector's squared norm exceeds it.
MAX_SCORE = 2**62

# Bounds are widened by this fraction of the product of the norms to absorb rounding error.
_TOLERANCE = 1e-6
# Doubles represent all integers up to this limit, so a fast float64 matrix product is exact.
_EXACT_IN_DOUBLES = 2**52
# Above this fraction of all pairs, a dense matrix product is cheaper than gathering the candidates.
_DENSE_FRACTION = 1 / 32

# Pairs are given as (anchor indices, row indices), or as this sentinel for the full matrix.
ALL_PAIRS = (np.s_[:, None], np.s_[:])


def segment_lengths(dim: int, fan_out: int) -> list[int]:
    """Return the segment length for each level, in descending order and ending with two."""
    lengths = [2]
    while lengths[0] * fan_out < dim:
        lengths.insert(0, lengths[0] * fan_out)
    return lengths


def _segment_sizes(dim: int, length: int) -> np.ndarray:
    return np.minimum(length, dim - np.arange(0, dim, length))


def summarise_segments(
    vectors: np.ndarray, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's segment means and standard deviations, concatenated across levels."""
    values = vectors.astype(np.float64)
    means = []
    stds = []
    for length in lengths:
        sizes = _segment_sizes(values.shape[1], length)
        starts = lengths_to_offsets(sizes)[:-1]
        means.append(np.add.reduceat(values, starts, axis=1) / sizes)
        centred = values - np.repeat(means[-1], sizes, axis=1)
        stds.append(np.sqrt(np.add.reduceat(centred**2, starts, axis=1) / sizes))
    return np.hstack(means, dtype=np.float32), np.hstack(stds, dtype=np.float32)


class Vectors(NamedTuple):
    """Labelled integer vectors, with per-level summaries scaled by ``sqrt(segment size)``."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        values: np.ndarray,
        summaries: Sequence[np.ndarray],
        lengths: Sequence[int],
    ) -> "Vectors":
        sizes = [_segment_sizes(values.shape[1], length) for length in lengths]
        level_offsets = np.cumsum(list(map(len, sizes)))[:-1]
        weights = np.sqrt(np.concatenate(sizes))
        levels = zip(
            *(np.hsplit(summary * weights, level_offsets) for summary in summaries)
        )
        return cls(ids, labels, values, np.linalg.norm(values, axis=1), list(levels))

    def part(self, rows: slice | np.ndarray) -> "Vectors":
        *arrays, levels = self
        return Vectors(
            *(a[rows] for a in arrays),
            [(mean[rows], std[rows]) for mean, std in levels]
        )


def _dot_products(left: np.ndarray, right: np.ndarray, pairs: tuple) -> np.ndarray:
    if pairs is ALL_PAIRS:
        return left @ right.T
    return np.einsum("ij,ij->i", left[pairs[0]], right[pairs[1]])


def _prune_pairs(
    is_candidate: np.ndarray, predicate: Callable[[tuple], np.ndarray]
) -> None:
    """Clear the pairs that fail ``predicate`` from an anchors-by-rows mask, in place."""
    if np.count_nonzero(is_candidate) > _DENSE_FRACTION * is_candidate.size:
        is_candidate &= predicate(ALL_PAIRS)
    else:
        pairs = np.nonzero(is_candidate)
        is_candidate[pairs] = predicate(pairs)


def score_bounds(
    anchors: Vectors, rows: Vectors, pairs: tuple, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's score from one level's summaries.

    After the last level, both bounds equal the exact score.
    """
    if level == len(rows.levels):
        return (_exact_scores(anchors, rows, pairs),) * 2
    centre, margin = map(
        _dot_products, anchors.levels[level], rows.levels[level], (pairs, pairs)
    )
    margin += _TOLERANCE * anchors.norms.max() * rows.norms.max()
    return centre - margin, centre + margin


def _exact_scores(anchors: Vectors, rows: Vectors, pairs: tuple) -> np.ndarray:
    fits_double = anchors.norms.max() * rows.norms.max() < _EXACT_IN_DOUBLES
    left, right = (
        v.values.astype(np.float64 if fits_double else np.int64)
        for v in (anchors, rows)
    )
    return _dot_products(left, right, pairs).astype(np.int64)


class BandSearch:
    """Track the running top ``k`` rows for each anchor and score band.

    ``low`` and ``high`` are inclusive bounds with one row per anchor and one column per band. Rows
    must be passed to ``offer`` in id order, so that a later row never wins a tie. ``n_pairs``
    counts the pairs that reached each level, with exact scoring as an extra final level.
    """

    def __init__(
        self,
        anchors: Vectors,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        same_label: bool,
    ):
        self._anchors = anchors
        self._k = k
        self._same_label = same_label
        self._low, self._high = low.copy(), high
        self._slots, self._ids, self._scores = (np.zeros(0, np.int64) for _ in range(3))
        self.n_pairs = Counter()

    def offer(self, rows: Vectors) -> None:
        anchor, row = pairs = self._within_reach(rows)
        scores = _exact_scores(self._anchors, rows, pairs)
        in_band = (self._low[anchor] <= scores[:, None]) & (
            scores[:, None] <= self._high[anchor]
        )
        hit, band = np.nonzero(in_band)
        self._keep_best(
            anchor[hit] * self._low.shape[1] + band, rows.ids[row[hit]], scores[hit]
        )

    def found(self) -> dict[str, np.ndarray]:
        anchor, band = np.divmod(self._slots, self._low.shape[1])
        return {
            "anchor_id": self._anchors.ids[anchor],
            "band": band,
            "vec_id": self._ids,
            "score": self._scores,
        }

    def _within_reach(self, rows: Vectors) -> tuple:
        """Return label-eligible pairs whose bounds overlap the anchor's band range at every level."""
        anchors = self._anchors
        is_active = self._low <= self._high
        low = np.where(is_active, self._low, MAX_SCORE).min(axis=1)
        high = np.where(is_active, self._high, -MAX_SCORE).max(axis=1)

        def overlaps_band_range(level: int, pairs: tuple) -> np.ndarray:
            lower_bound, upper_bound = score_bounds(anchors, rows, pairs, level)
            return (upper_bound >= low[pairs[0]]) & (lower_bound <= high[pairs[0]])

        is_candidate = (anchors.labels[:, None] == rows.labels) == self._same_label
        is_candidate &= anchors.ids[:, None] != rows.ids
        for level in range(len(rows.levels) + 1):
            self.n_pairs[level] += np.count_nonzero(is_candidate)
            _prune_pairs(is_candidate, partial(overlaps_band_range, level))
        return np.nonzero(is_candidate)

    def _keep_best(self, *hits: np.ndarray) -> None:
        """Merge hits into the top k and raise each full band's lower bound above its k-th score."""
        slots, ids, scores = map(
            np.append, (self._slots, self._ids, self._scores), hits
        )
        order = np.lexsort((ids, -scores, slots))
        positions = np.arange(len(order))
        rank = positions - np.maximum.accumulate(positions * run_starts(slots[order]))
        top_k = order[rank < self._k]
        kth = order[rank == self._k - 1]
        self._slots, self._ids, self._scores = slots[top_k], ids[top_k], scores[top_k]
        self._low.flat[slots[kth]] = scores[kth] + 1
