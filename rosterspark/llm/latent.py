"""Latent semantic analysis of passages using hashed TF-IDF and a distributed randomised SVD."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspark.llm.scaling import shuffle_cleanup, materialize
from rosterspark.llm.shared_arrays import SharedMatrix
from rosterspark.llm.words import (
    Words,
    chunk_slices,
    iter_chunks,
    lengths_to_offsets,
    expand_runs,
)
from rosterspark.session import distribute_library

# Per-task partial sums are split into this many slabs (contiguous slices), reduced in parallel.
_N_SLABS = 64
_N_OVERSAMPLES = 8
_PASSAGE_BATCH_SIZE = 512
_HALVES_PER_SUM = 24_576
_WORD_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class LatentSettings:
    """Settings for splitting texts into passages and fitting the latent space.

    Passages start every ``stride`` words and are ``2 * stride`` words long. Words are hashed into
    ``n_terms`` buckets, with IDF weights computed over the whole corpus. The ``rank`` singular
    vectors are fitted in ``passes`` passes over all passages.
    """

    stride: int = 16
    n_terms: int = 1 << 14
    rank: int = 128
    passes: int = 2


def hashed_terms(hashes: np.ndarray, settings: LatentSettings) -> np.ndarray:
    """Map word hashes to 1-based term IDs."""
    return ((hashes >> 32) * (settings.n_terms - 1) >> 32) + 1


class Passages:
    """Overlapping passages from a chunk of texts, each made of two adjacent rows of ``halves``.

    The last passage of a text is padded with term 0. ``owner`` holds the index of each passage's
    text, and ``start`` the offset of its first word within that text.
    """

    def __init__(self, words: Words, settings: LatentSettings):
        stride = settings.stride
        n_halves = np.where(
            words.counts > 0, np.maximum(-(-words.counts // stride), 2), 0
        )
        half_offsets = lengths_to_offsets(n_halves)
        self.halves = np.zeros((half_offsets[-1], stride), np.int32)
        shift = np.repeat((half_offsets * stride - words.offsets)[:-1], words.counts)
        self.halves.ravel()[np.arange(len(words)) + shift] = hashed_terms(
            words.hashes, settings
        )
        self.owner, position = expand_runs(np.maximum(n_halves - 1, 0))
        self.first = half_offsets[self.owner] + position
        self.start = position * stride

    def __len__(self) -> int:
        return len(self.first)

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.hstack(
            [self.halves[self.first[indices]], self.halves[self.first[indices] + 1]]
        )


def distinct_terms(terms: np.ndarray) -> np.ndarray:
    """Sort each row and replace duplicate terms with padding."""
    terms = np.sort(terms, axis=1)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = 0
    return terms


def _sum_rows(matrix: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """For each row of ``terms``, sum the rows of ``matrix`` that it indexes."""
    total = matrix.take(terms[:, 0], axis=0)
    for column in terms.T[1:]:
        total += matrix.take(column, axis=0)
    return total


@dataclass(frozen=True)
class LatentSpace:
    """An embedding space spanned by the top ``rank`` right singular vectors.

    ``directions`` loads the vectors as matrix columns. They are excluded from pickling, so each
    task loads them itself.
    """

    directions: Callable[[], np.ndarray]
    weights: np.ndarray
    rank: int

    def __reduce__(self) -> tuple:
        return LatentSpace, (self.directions, self.weights, self.rank)

    @cached_property
    def term_vectors(self) -> np.ndarray:
        """The singular vector matrix with each row scaled by its term's weight."""
        return self.directions()[:, : self.rank] * self.weights[:, None]

    def embed(self, passages: Passages, indices: slice = slice(None)) -> np.ndarray:
        """Embed consecutive passages as unit vectors, projecting each shared half only once."""
        first = passages.first[indices]
        half_vectors = _sum_rows(
            self.term_vectors, passages.halves[first[0] : first[-1] + 2]
        )
        vectors = (half_vectors[:-1] + half_vectors[1:])[first - first[0]]
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        return vectors / np.maximum(norms, 1e-12)[:, None]

    def embed_all(self, passages: Passages, indices: range | None = None) -> np.ndarray:
        """Embed a range of passages (all by default) in batches that fit in the CPU cache."""
        indices = indices or range(len(passages))
        starts = indices[::_PASSAGE_BATCH_SIZE]
        batches = map(slice, starts, [*starts[1:], indices.stop])
        return np.vstack([self.embed(passages, batch) for batch in batches])

    def cosine(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the cosine similarity of two term sequences of any length."""
        a, b = (self.term_vectors[terms].sum(axis=0) for terms in (left, right))
        return float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-12))


def _sum_over_tasks(
    dfs: Sequence[DataFrame],
    accumulate: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    dtype: type,
) -> DataFrame:
    """For each DataFrame, sum the fixed-size arrays that ``accumulate`` returns per task.

    The result has one row per ``part`` (the index into ``dfs``) and ``slab``.
    """

    def make_slab_batch(part: int, slab: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"part": [part], "slab": [slab], "values": [values.tobytes()]}
        )

    def emit_slabs(
        batches: Iterator[pa.RecordBatch], part: int
    ) -> Iterator[pa.RecordBatch]:
        slabs = np.array_split(accumulate(batches).astype(dtype).ravel(), _N_SLABS)
        yield from map(partial(make_slab_batch, part), range(_N_SLABS), slabs)

    def sum_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(value.as_buffer(), dtype) for value in batch["values"]
            )
        yield make_slab_batch(batch["part"][0].as_py(), batch["slab"][0].as_py(), total)

    distribute_library(dfs[0].sparkSession)
    schema = "part BIGINT, slab BIGINT, values BINARY"
    slabs = (
        df.mapInArrow(partial(emit_slabs, part=part), schema)
        for part, df in enumerate(dfs)
    )
    return (
        reduce(DataFrame.union, slabs)
        .groupBy("part", "slab")
        .applyInArrow(sum_slabs, schema)
    )


def _collect_totals(
    slab_sums: Iterable[pa.RecordBatch], dtype: type
) -> Iterator[np.ndarray]:
    """Concatenate the slabs of each part into a flat array. Parts with no tasks are omitted."""
    parts = {}
    for batch in slab_sums:
        for row in batch.to_pylist():
            parts.setdefault(row["part"], [b""] * _N_SLABS)[row["slab"]] = row["values"]
    return (np.frombuffer(b"".join(parts.pop(part)), dtype) for part in sorted(parts))


def _hashed(texts: DataFrame, settings: LatentSettings) -> DataFrame:
    """Hash each text into terms, serialised as binary ``halves``. Drop texts with no terms."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            if len(passages := Passages(Words.normalised(chunk["text"]), settings)):
                halves = passages.halves.astype(
                    np.min_scalar_type(settings.n_terms - 1)
                )
                terms_by_text = np.split(
                    halves, passages.first[passages.start == 0][1:]
                )
                yield pa.record_batch(
                    {"halves": [terms.tobytes() for terms in terms_by_text]}
                )

    if texts.columns == ["halves"]:
        return texts
    return texts.select("text").mapInArrow(hash_texts, "halves BINARY")


def hashed_corpus(docs: DataFrame, settings: LatentSettings) -> DataFrame:
    """Materialise the texts as hashed terms to speed up ``term_weights`` and ``fit_space``."""
    distribute_library(docs.sparkSession)
    return materialize(_hashed(docs, settings))


def _unpack_halves(
    batches: Iterator[pa.RecordBatch], settings: LatentSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the half passages in each chunk of hashed texts, with a mask of passage starts."""
    term_dtype = np.min_scalar_type(settings.n_terms - 1)
    half_bytes = settings.stride * term_dtype.itemsize
    for batch in batches:
        for rows in chunk_slices(
            batch["halves"], _HALVES_PER_SUM * half_bytes * 3 // 4
        ):
            texts = batch["halves"][rows].to_pylist()
            halves = np.frombuffer(b"".join(texts), term_dtype).reshape(
                -1, settings.stride
            )
            is_start = np.ones(len(halves), bool)
            is_start[np.cumsum(list(map(len, texts))) // half_bytes - 1] = False
            yield halves, is_start


def term_weights(docs: DataFrame, settings: LatentSettings) -> np.ndarray:
    """Compute each term's smoothed IDF, treating every half passage as a document."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(settings.n_terms, np.int64)
        n_halves = 0
        for halves, _ in _unpack_halves(batches, settings):
            terms = distinct_terms(halves.astype(np.int32))
            counts += np.bincount(terms.ravel(), minlength=settings.n_terms)
            n_halves += len(halves)
        counts[0] = n_halves
        return counts

    with shuffle_cleanup(docs.sparkSession):
        sums = _sum_over_tasks(
            [_hashed(docs, settings)], count_terms, np.int64
        ).toArrow()
    counts = sum(
        _collect_totals(sums.to_batches(), np.int64),
        np.zeros(settings.n_terms, np.int64),
    )
    weights = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    weights[0] = 0
    return weights


def _squared_norms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the squared norm of each row's TF-IDF vector.

    Successive occurrences of a term contribute 1, 3, 5, ... times its squared weight.
    """
    terms = np.sort(terms.astype(np.int32), axis=1).T.copy()
    factors = np.ones(terms.shape, np.float32)
    for i in range(1, len(terms)):
        factors[i] += (terms[i] == terms[i - 1]) * (factors[i - 1] + 1)
    return np.einsum("ij,ij->j", (weights**2).take(terms), factors)


def _scatter_add(matrix: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
    """Add each ``values[i]`` in place to the rows of ``matrix`` indexed by ``terms[i]``."""
    source_rows = np.argsort(terms.ravel(), kind="stable") // terms.shape[1]
    counts = np.bincount(terms.ravel())
    offsets = lengths_to_offsets(counts)
    term_ids = np.argsort(counts)[-np.count_nonzero(counts) :]
    # Terms with equal counts form a rectangular index array, so their sums can be vectorised.
    for group in np.split(term_ids, np.flatnonzero(np.diff(counts[term_ids])) + 1):
        count = counts[group[0]]
        row_indices = source_rows[offsets[group] + np.arange(count)[:, None]]
        ones = np.ones(count, values.dtype)
        step = max(_WORD_BATCH_SIZE // count, 1)
        for i in range(0, len(group), step):
            total = ones @ values.take(row_indices[:, i : i + step], axis=0).reshape(
                count, -1
            )
            matrix[group[i : i + step]] += total.reshape(-1, matrix.shape[1])


def _scores(
    halves: np.ndarray, is_start: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """For each half in a contiguous slice, sum the scores of the slice's passages containing it.

    A passage's score is the sum of its terms' rows in ``matrix``, divided by the squared norm of
    its TF-IDF vector.
    """
    squared_norms = _squared_norms(np.hstack([halves[:-1], halves[1:]]), weights)
    factors = is_start[:-1] / np.maximum(squared_norms, 1e-12)
    scores = np.zeros((len(halves), matrix.shape[1]), np.float32)
    step = _PASSAGE_BATCH_SIZE // 2
    for i in range(0, len(factors), step):
        half_sums = _sum_rows(matrix, halves[i : i + step + 1])
        passage_scores = (half_sums[:-1] + half_sums[1:]) * factors[i : i + step, None]
        scores[i : i + len(passage_scores)] += passage_scores
        scores[i + 1 : i + 1 + len(passage_scores)] += passage_scores
    return scores


def _gram_products(
    dfs: Sequence[DataFrame],
    weights: np.ndarray,
    load_basis: Callable[[], np.ndarray],
    settings: LatentSettings,
) -> DataFrame:
    """Compute ``A.T @ A @ basis`` in slabs, where ``A`` holds each DataFrame's unit TF-IDF vectors.

    The output rows still need to be scaled by their term weights. Row 0 holds the passage count.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        term_vectors = load_basis() * weights[:, None]
        product = np.zeros(term_vectors.shape)
        n_passages = 0
        for batch in batches:
            batch_product = np.zeros_like(term_vectors)
            for halves, is_start in _unpack_halves([batch], settings):
                n_passages += is_start.sum()
                for start in range(0, len(halves) - 1, _HALVES_PER_SUM):
                    rows = slice(start, start + _HALVES_PER_SUM + 1)
                    scores = _scores(
                        halves[rows], is_start[rows], weights, term_vectors
                    )
                    _scatter_add(batch_product, halves[rows], scores)
            product += batch_product
        # The padding term has zero weight, so its row can store the passage count.
        product[0] = n_passages
        return product

    # Each task emits a full matrix, so coalesce each input to at most one partition per core.
    n_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    hashed_dfs = [_hashed(df, settings).coalesce(n_cores) for df in dfs]
    return _sum_over_tasks(hashed_dfs, accumulate, np.float32)


def _random_directions(settings: LatentSettings) -> np.ndarray:
    shape = (settings.n_terms, settings.rank + _N_OVERSAMPLES)
    return np.random.default_rng(0).standard_normal(shape, np.float32)


def _orthonormalise(
    products: Iterator[pa.RecordBatch], weights: np.ndarray
) -> np.ndarray:
    """Return an orthonormal basis for the ``_gram_products`` output, leading vectors first.

    All parts are weighted equally.
    """
    sketch = 0
    for total in _collect_totals(products, np.float32):
        mean = total.reshape(len(weights), -1) * weights[:, None] / max(total[0], 1)
        sketch += mean.astype(np.float64)
    eigvals, eigvecs = np.linalg.eigh(sketch.T @ sketch)
    leading = np.flatnonzero(eigvals > 1e-10 * eigvals[-1])[::-1]
    return (sketch @ (eigvecs[:, leading] / np.sqrt(eigvals[leading]))).astype(
        np.float32
    )


def fit_space(
    docs: DataFrame, queries: DataFrame, weights: np.ndarray, settings: LatentSettings
) -> LatentSpace:
    """Fit a latent space to all corpus and query passages by randomised SVD (Halko et al., 2011).

    Starting from a random basis, each pass runs one power iteration and re-orthonormalises. The
    query passages get the same total weight as the corpus, so the space distinguishes them even
    when their words are rare in the corpus.

    The matrices have one row per term regardless of corpus size, and are fitted on the executors.
    """
    load_basis = partial(_random_directions, settings)
    for _ in range(settings.passes):
        products = _gram_products((docs, queries), weights, load_basis, settings)
        load_basis = SharedMatrix(
            products, partial(_orthonormalise, weights=weights)
        ).open
    return LatentSpace(load_basis, weights, settings.rank)
