"""N-gram sets, MinHash LSH band hashes, and selection of band and row counts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rosterspark.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    chunk_slices,
    mix64,
    lengths_to_offsets,
    run_starts,
)

# Number of n-grams per matrix product when computing set intersections.
_NGRAMS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding of ``bands * rows`` MinHash values. Sets are candidates if any band matches."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that reaches ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            match_prob = threshold**rows
            min_bands = (
                math.log1p(-recall) / math.log1p(-match_prob)
                if 0 < match_prob < 1
                else 1
            )
            if match_prob > 0 and min_bands <= max_hashes // rows:
                return cls(math.ceil(min_bands), rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of band hashes per non-empty set. Each band has its own hash seed."""
        values = np.concatenate(sets).astype(np.uint32) | 1
        starts = lengths_to_offsets([len(ngram_set) for ngram_set in sets])[:-1]
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        minhashes = np.stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers], axis=1
        )
        hashes = mix64(np.arange(1, self.bands + 1))
        for row in range(self.rows):
            hashes = mix64(hashes * GOLDEN_RATIO_64 + minhashes[:, row :: self.rows])
        return hashes.view(np.int64)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes.

    A non-blank text with fewer than ``n`` words yields a single n-gram.
    """
    sets = []
    for rows in chunk_slices(texts):
        words = Words.of(texts[rows])
        ngrams = words.ngrams(n)
        counts = np.maximum(words.counts - n + 1, np.minimum(words.counts, 1))
        for start, count in zip(words.offsets.tolist(), counts.tolist()):
            sorted_ngrams = np.sort(ngrams[start : start + count])
            sets.append(sorted_ngrams[run_starts(sorted_ngrams)])
    return sets


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets indexed by ``left`` and ``right``."""
    sizes = np.array([len(ngram_set) for ngram_set in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_run_start = run_starts(values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    ngram_ids = np.cumsum(is_run_start[is_shared]) - 1

    overlap = np.zeros((len(left), len(right)))
    for start in range(0, ngram_ids.max(initial=-1) + 1, _NGRAMS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(ngram_ids, [start, start + _NGRAMS_PER_PRODUCT]))
        incidence = np.zeros((len(sets), ngram_ids[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], ngram_ids[chunk] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    common_ids, row, column = np.intersect1d(left, right, return_indices=True)
    overlap[row, column] = sizes[common_ids]
    return overlap


def jaccard_matrix(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise Jaccard similarities between the sets indexed by ``left`` and ``right``."""
    sizes = np.array(list(map(len, sets)))
    overlap = intersection_sizes(sets, left, right)
    return overlap / (sizes[left, None] + sizes[right] - overlap)
