"""Calibrated logistic regression on hashed word and character n-grams.

A model is fitted on a bounded sample of labelled documents, and then scores whole texts in Arrow
batches. From four million hashed features, it selects those that best explain the residuals, a few
at a time until none improves the fit (grafting; Perkins et al., 2003). This keeps a sparse signal,
such as one insult in a long text, from being masked by accumulated noise from the other words.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, length, lit, xxhash64

from rosterspark.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Words,
    chunk_slices,
    mix64,
)
from rosterspark.session import distribute_library

FEATURE_BITS = 22
# Byte lengths of the character n-grams and word prefixes, respectively.
CHARACTER_NGRAMS = (3, 5)
WORD_OPENINGS = (5, 6, 7, 8)
# Each byte of text produces several features, so chunks are smaller here than elsewhere.
FEATURE_CHUNK_BYTES = 1 << 18

_MODELS_SCHEMA = (
    "name STRING, features ARRAY<BIGINT>, weights ARRAY<DOUBLE>, base_rate DOUBLE"
)
_N_FEATURES = 1 << FEATURE_BITS
_NO_FEATURE, _DOUBLED_WORD = 0, 1
_FEATURES_PER_STEP, _SHORTLIST = 30, 256
_MIN_TEXTS = 3
_MIN_GAIN = 10.0
_MAX_LIKENESS = 0.6
_RIDGE_PENALTY = 0.3
_CALIBRATION_INTERVAL = 5
_MAX_LOG_ODDS = 12.0


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the labelled rows and total characters in the training sample."""

    max_rows: int = 5_000
    max_chars: int = 16_000_000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def hashed_ngrams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the feature ID at each position and the text offsets, for each n-gram type.

    The types are case-sensitive word unigrams and bigrams, lowercased UTF-8 byte n-grams, and
    longer lowercased word prefixes. Each type hashes into its own quarter of the feature space, so
    the many rare bigrams cannot collide with other types. All bigrams of a repeated word share one
    feature.
    """

    def to_feature_ids(hashes: np.ndarray, quarter: int) -> np.ndarray:
        return (hashes >> (66 - FEATURE_BITS)).view(
            np.int64
        ) + quarter * _N_FEATURES // 4

    bigrams = to_feature_ids(words.ngrams(2), 0)
    bigrams[(words.hashes == np.roll(words.hashes, -1)) & (words.remaining > 1)] = (
        _DOUBLED_WORD
    )
    feature_groups = [
        (to_feature_ids(words.hashes, 1), words.offsets),
        (bigrams, words.offsets),
    ]

    lowercased = words.data.tobytes().lower() + bytes(8)
    byte_windows = np.ndarray(len(words.data), "<u8", lowercased, strides=(1,))
    for n in CHARACTER_NGRAMS:
        ngrams = to_feature_ids((byte_windows & LOW_BYTE_MASKS[n]) * GOLDEN_RATIO_64, 2)
        cross_boundary_starts = words.text_bounds[1:, None] - np.arange(1, n)
        ngrams[np.maximum(cross_boundary_starts, 0)] = _NO_FEATURE
        feature_groups.append((ngrams, words.text_bounds))
    prefixes = (
        byte_windows[words.starts]
        & LOW_BYTE_MASKS[np.minimum(words.ends - words.starts, 8)]
    )
    feature_groups += [
        (to_feature_ids(mix64(prefixes & LOW_BYTE_MASKS[n]), 3), words.offsets)
        for n in WORD_OPENINGS
    ]
    return feature_groups


def _design_matrix(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the design matrix from the intercept, text length, and feature counts and densities."""
    lengths = np.maximum(n_words, 1)[:, None] / 100
    terms = (
        np.ones_like(lengths),
        np.log(lengths),
        np.log1p(counts),
        np.sqrt(counts / lengths),
    )
    return np.hstack(terms)


def _fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Minimize log loss using damped Newton steps, with an L2 penalty centred on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        margin = x @ weights
        log_loss = (np.logaddexp(0, margin) - y * margin).sum()
        return log_loss + _RIDGE_PENALTY / 2 * ((weights - prior) ** 2).sum()

    weights = prior
    for _ in range(50):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) + _RIDGE_PENALTY * (weights - prior)
        scaled = x * np.sqrt(p * (1 - p))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights = min(
            (weights - step * damping for damping in (1, 1 / 2, 1 / 8, 1 / 64)),
            key=loss,
        )
        if gradient @ step < 1e-2:
            break
    return weights


@dataclass(frozen=True)
class NgramModel:
    """The selected hashed ``features``, their ``weights``, and the positive label rate."""

    features: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def constant(cls, prediction: bool) -> "NgramModel":
        log_odds = np.array([_MAX_LOG_ODDS if prediction else -_MAX_LOG_ODDS, 0.0])
        return cls(np.zeros(0, np.int64), log_odds, float(sigmoid(log_odds)[0]))

    @cached_property
    def _column_of(self) -> np.ndarray:
        return _feature_index_table(self.features)

    def log_odds(
        self, words: Words, ngrams: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return each text's log odds of a positive label, given ``hashed_ngrams(words)``."""
        n_texts = len(words.counts)
        n_features = len(self.features)
        counts = np.zeros(n_texts * n_features, np.int64)
        for features, offsets in ngrams:
            column = self._column_of.take(features)
            hits = np.flatnonzero(column >= 0)
            row = np.repeat(np.arange(n_texts), np.diff(np.searchsorted(hits, offsets)))
            counts += np.bincount(
                row * n_features + column[hits], minlength=len(counts)
            )
        return (
            _design_matrix(counts.reshape(n_texts, n_features), words.counts)
            * self.weights
        ).sum(axis=1)


def _feature_index_table(features: np.ndarray) -> np.ndarray:
    table = np.full(_N_FEATURES, -1, np.min_scalar_type(-1 - len(features)))
    table[features] = np.arange(len(features))
    return table


class _SparseFeatureCounts:
    """A sparse document-feature count matrix for a sample, stored in chunks.

    Only ``features`` found in at least ``_MIN_TEXTS`` texts are kept. Column indices refer to them.
    """

    def __init__(self, texts: pa.Array):
        self.n_words = np.zeros(len(texts))
        self._chunks = []
        doc_freq = np.zeros(_N_FEATURES, np.int32)
        for rows in chunk_slices(texts, FEATURE_CHUNK_BYTES):
            words = Words.of(texts[rows])
            row_starts = np.arange(len(words.counts)) << FEATURE_BITS
            cells = [
                np.repeat(row_starts, np.diff(offsets)) + f
                for f, offsets in hashed_ngrams(words)
            ]
            cell, count = np.unique(
                np.concatenate(cells).astype(np.uint32), return_counts=True
            )
            np.add.at(doc_freq, cell % _N_FEATURES, np.int32(1))
            self.n_words[rows] = words.counts
            self._chunks.append(
                (rows, cell, count.astype(np.min_scalar_type(count.max())))
            )

        doc_freq[_NO_FEATURE] = 0
        self.features = np.flatnonzero(doc_freq >= _MIN_TEXTS)
        feature_to_column = _feature_index_table(self.features)
        for i, (rows, cell, count) in enumerate(self._chunks):
            column = feature_to_column[cell % _N_FEATURES]
            is_frequent = column >= 0
            row_nnz = np.bincount(
                cell[is_frequent] >> FEATURE_BITS, minlength=rows.stop - rows.start
            )
            self._chunks[i] = rows, row_nnz, column[is_frequent], count[is_frequent]

    def columns(self, indices: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(self.n_words), len(indices)))
        output_index = _feature_index_table(indices)
        for rows, row_nnz, column, count in self._chunks:
            hits = np.flatnonzero(output_index.take(column) >= 0)
            row = rows.start + np.searchsorted(np.cumsum(row_nnz), hits, "right")
            counts[row, output_index[column[hits]]] = count[hits]
        return counts

    def gains(self, residuals: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Return the score test statistic of each column's log counts against the residuals."""
        score, weighted_sum, weighted_sum_sq = sums = np.zeros((3, len(self.features)))
        for rows, row_nnz, column, count in self._chunks:
            log_count = np.log1p(count, dtype=np.float32)
            column = column.astype(np.intp)
            weighted = np.repeat(curvature[rows], row_nnz) * log_count
            terms = (
                np.repeat(residuals[rows], row_nnz) * log_count,
                weighted,
                weighted * log_count,
            )
            for acc, term in zip(sums, terms):
                np.add.at(acc, column, term)
        return score**2 / (1 + weighted_sum_sq - weighted_sum**2 / curvature.sum())


def _select_diverse_features(
    sample: _SparseFeatureCounts, gains: np.ndarray
) -> np.ndarray:
    """Select the highest-gain features, keeping at most two of any that occur in the same texts.

    Keeping two prevents a single hash collision from determining a prediction. Ties in gain go to
    the most frequent features, which are the least likely to be missing from unseen text.
    """
    eligible = np.flatnonzero(gains > max(_MIN_GAIN, gains.max() / 4))
    shortlist = eligible[np.argsort(-gains[eligible], kind="stable")[:_SHORTLIST]]
    counts = sample.columns(shortlist)
    normalized_presence = (counts > 0) / np.sqrt((counts > 0).sum(axis=0))
    similarity = normalized_presence.T @ normalized_presence
    selected = []
    for candidate in np.lexsort((-counts.sum(axis=0), -gains[shortlist])):
        if (similarity[candidate, selected] >= _MAX_LIKENESS).sum() < 2:
            selected.append(candidate)
    return shortlist[selected[:_FEATURES_PER_STEP]]


def _fit(sample: _SparseFeatureCounts, labels: np.ndarray) -> NgramModel:
    """Fit on 80% of the labelled rows and calibrate on the rest (Platt, 1999)."""
    is_labelled = ~np.isnan(labels)
    is_holdout = is_labelled & (np.cumsum(is_labelled) % _CALIBRATION_INTERVAL == 0)
    is_train = is_labelled & ~is_holdout
    selected = np.zeros(0, np.int64)
    while True:
        x = _design_matrix(sample.columns(selected), sample.n_words)
        weights = _fit_logistic(x[is_train], labels[is_train], np.zeros(x.shape[1]))
        p = sigmoid(x @ weights)
        gains = sample.gains(np.where(is_train, labels - p, 0), is_train * p * (1 - p))
        gains[selected] = 0
        if gains.max(initial=0) <= _MIN_GAIN:
            break
        selected = np.concatenate([selected, _select_diverse_features(sample, gains)])

    margins = np.column_stack([np.ones(is_holdout.sum()), x[is_holdout] @ weights])
    intercept, slope = _fit_logistic(
        margins, labels[is_holdout], prior=np.array([0.0, 1.0])
    )
    calibrated = slope * weights
    calibrated[0] += intercept
    base_rate = float((labels[is_labelled].sum() + 1) / (is_labelled.sum() + 2))
    return NgramModel(sample.features[selected], calibrated, base_rate)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, columns: Sequence[str], limits: SampleLimits
) -> DataFrame:
    """Sample full texts and their labels in ``doc_id`` hash order, up to ``limits``.

    Multiple labels for a document are averaged. Labels without a matching document are ignored, as
    are texts longer than one eighth of the character limit.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(*(avg(col(name).cast("double")).alias(name) for name in columns))
        .dropna(how="all", subset=list(columns))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limits.max_rows)
    )
    n_chars = coalesce(length("text"), lit(0))
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", *columns)
        .agg(F.min("text").alias("text"))
        .filter(n_chars <= limits.max_chars // 8)
        .withColumn("n_chars_so_far", F.sum(n_chars).over(Window.orderBy("draw")))
        .filter(col("n_chars_so_far") <= limits.max_chars)
        .select("text", *columns)
    )


def fit_models(
    docs: DataFrame,
    labels: DataFrame,
    defaults: Mapping[str, bool],
    limits: SampleLimits = SampleLimits(),
) -> dict[str, NgramModel]:
    """Fit one model per label column in ``defaults``, in a single task on the bounded sample.

    A column with fewer than two distinct labels cannot be fitted, so it gets a constant model that
    always predicts its default.
    """
    columns = list(defaults)

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        rows = pa.concat_batches(batches)
        sample = _SparseFeatureCounts(rows["text"])
        for name in columns:
            if len(rows[name].drop_null().unique()) > 1:
                model = _fit(sample, rows[name].to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_pylist([{"name": name, **asdict(model)}])

    distribute_library(docs.sparkSession)
    models = (
        sample_labelled_docs(docs, labels, columns, limits)
        .coalesce(1)
        .mapInArrow(fit_all, _MODELS_SCHEMA)
    )
    return {
        name: NgramModel.constant(default) for name, default in defaults.items()
    } | {
        name: NgramModel(np.array(features, np.int64), np.array(weights), base_rate)
        for name, features, weights, base_rate in models.collect()
    }
