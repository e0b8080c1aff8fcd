"""Filter documents with fixed quality rules: two on counts and two on calibrated probabilities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from rosterspark.llm.ngram_model import (
    FEATURE_CHUNK_BYTES,
    NgramModel,
    SampleLimits,
    fit_models,
    hashed_ngrams,
    sigmoid,
)
from rosterspark.llm.words import Words, chunk_slices, mix64, run_starts
from rosterspark.session import distribute_library

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_SYMBOL_FLAGS = bytes(byte in SYMBOLS for byte in range(256))
_RESULT_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, p_quality DOUBLE, p_toxic DOUBLE, reason STRING"""


@dataclass(frozen=True)
class Thresholds:
    """Limits a document must meet to be kept. A ``max_toxic`` of 1 disables the toxicity filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_quality: float = 0.5
    max_toxic: float = 0.5


def _count_marked_bytes(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_bounds))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of that text."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_codes = pc.dictionary_encode(lines).indices.to_numpy()
    keys = np.sort((text_indices * len(lines) + line_codes)[has_word])
    return np.bincount(keys[~run_starts(keys)] // len(lines), minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by n-grams that occur more than once in that text."""
    ngram_starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    keys = (
        words.ngrams(REPEAT_WINDOW) + mix64(np.arange(len(words.counts)))[words.owner]
    )[ngram_starts]
    order = np.argsort(keys)
    is_run_start = run_starts(keys[order])
    repeat_starts = ngram_starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    return words.count_per_text(
        words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW)
    )


def _count(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    is_separator_or_continuation = ~words.in_word | ((words.data & 0xC0) == 0x80)
    is_symbol = np.frombuffer(words.data.tobytes().translate(_SYMBOL_FLAGS), bool)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.text_bounds)
        - _count_marked_bytes(words, is_separator_or_continuation),
        "n_symbols": _count_marked_bytes(words, is_symbol),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


@dataclass(frozen=True)
class QualityRules:
    """Document filtering rules, with the models that predict quality and toxicity probabilities.

    Each row is evaluated on its full ``text`` alone, without a shuffle. Duplicate rows therefore
    get the same result, null or empty text has no words and is rejected as too short, a null
    ``doc_id`` has no effect, and empty input gives empty output.
    """

    quality: NgramModel
    toxic: NgramModel
    thresholds: Thresholds = Thresholds()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        thresholds: Thresholds = Thresholds(),
        sample_limits: SampleLimits = SampleLimits(),
    ) -> "QualityRules":
        """Train the models on ``(doc_id, quality, toxic)`` labels.

        A model whose labels do not include both classes rejects no documents.
        """
        models = fit_models(
            docs, labels, {"quality": True, "toxic": False}, sample_limits
        )
        return cls(models["quality"], models["toxic"], thresholds)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` with counts, probabilities and rule results, dropping other columns.

        ``base_failed`` is true if a count-based rule failed, ``reason`` names the first rule that
        failed, and ``kept`` is true if all rules passed.
        """
        return docs.select("doc_id", self._verdict(docs).alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with all columns unchanged."""
        return docs.filter(self._verdict(docs)["kept"])

    def _verdict(self, docs: DataFrame) -> Column:
        def evaluate_batch(texts: pa.Array) -> pa.Array:
            chunks = chunk_slices(texts, FEATURE_CHUNK_BYTES)
            return pa.concat_arrays([self._judge(texts[chunk]) for chunk in chunks])

        distribute_library(docs.sparkSession)
        return arrow_udf(evaluate_batch, _RESULT_SCHEMA)(docs["text"])

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        thresholds = self.thresholds
        counts = _count(texts, words)
        ngrams = hashed_ngrams(words)
        p_quality = sigmoid(self.quality.log_odds(words, ngrams))
        p_toxic = sigmoid(self.toxic.log_odds(words, ngrams))
        failed = {
            "too_short": words.counts < thresholds.min_words,
            "repetitive": 100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * words.counts,
            "low_quality": p_quality < thresholds.min_quality,
            "toxic": p_toxic > thresholds.max_toxic,
        }
        reason = np.select(list(failed.values()), list(failed), "")
        results = {
            "base_failed": failed["too_short"] | failed["repetitive"],
            "kept": reason == "",
            "p_quality": p_quality,
            "p_toxic": p_toxic,
            "reason": pa.array(reason, pa.string(), mask=reason == ""),
        }
        return pa.record_batch(counts | results).to_struct_array()
