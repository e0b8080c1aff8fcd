"""Classify document quality from text and source site using hierarchical empirical Bayes.

A text classifier gives each document a likelihood ratio. Its probabilities, summed per path and per
host, are soft counts for a two-level beta-binomial model: a host's rate of good documents has a
prior centred on the corpus rate, and a path's on its host's rate. Prior strength is estimated from
the between-site variance. Small sites are shrunk towards the parent level, while large sites are
dominated by their own data. The path posterior is then the prior for each document's own evidence.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    zeroifnull,
)

from rosterspark.llm.ngram_model import (
    FEATURE_CHUNK_BYTES,
    NgramModel,
    SampleLimits,
    fit_models,
    hashed_ngrams,
)
from rosterspark.llm.scaling import salted_join_groups, materialize
from rosterspark.llm.words import Words, chunk_slices
from rosterspark.session import distribute_library

# Bounds on prior strength, expressed as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 10_000.0

_EPSILON = 1e-6


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's lowercase host, without ``www.``, and the first directory of its path."""
    authority_pattern = (
        r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]*)[^/?#]*"
    )
    first_dir = regexp_extract(url, authority_pattern + r"/([^/?#]*)/", 2)
    return lower(regexp_extract(url, authority_pattern, 1)), first_dir


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(_EPSILON)), lit(1 - _EPSILON))
    return log(clipped / (1 - clipped))


def estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the parent prior's strength, as a document pseudo-count, by the method of moments.

    ``groups`` has the soft counts ``n`` and ``good`` of each group, and ``parent_n`` and
    ``parent_good`` of its parent. Overdispersion between sibling groups weakens the prior
    (Kleinman, 1973). Returns ``MAX_STRENGTH`` if there is no overdispersion.
    """
    n = col("n")
    rate = col("parent_good") / col("parent_n")
    sampling_var = rate * (1 - rate) * (1 - n / col("parent_n"))
    excess_var, scale = groups.agg(
        F.sum(n * (col("good") / n - rate) ** 2 - sampling_var),
        F.sum(sampling_var * (n - 1)),
    ).first()
    if not scale or excess_var <= 0:
        return MAX_STRENGTH
    return min(max(scale / excess_var - 1, MIN_STRENGTH), MAX_STRENGTH)


def with_site_posteriors(scored: DataFrame, base_rate: float) -> DataFrame:
    """Add ``p_text``, ``host_rate``, ``path_rate`` and ``p_quality`` to scored documents.

    ``scored`` has ``doc_id``, ``host``, ``path`` and ``evidence``, a log likelihood ratio from a
    classifier trained with a ``base_rate`` fraction of good documents. The two rates are
    leave-one-out posterior means, so that a document's own evidence is not counted twice.
    """
    p_text = _sigmoid(zeroifnull("evidence") + math.log(base_rate / (1 - base_rate)))
    scored = materialize(
        scored.fillna("", ["host", "path"]).withColumn("p_text", p_text)
    )
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            count("*").alias("n"), F.sum("p_text").alias("good")
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("parent_n"),
        F.sum("good").alias("parent_good"),
        count("*").alias("n_paths"),
    )
    n_docs, n_good = path_stats.agg(F.sum("n"), F.sum("good")).fillna(1).first()
    site_stats = materialize(
        salted_join_groups(path_stats, host_stats, ["host"], "n_paths", "path")
    )
    host_groups = host_stats.select("parent_n", "parent_good", lit(n_docs), lit(n_good))
    host_strength = estimate_prior_strength(
        host_groups.toDF("n", "good", "parent_n", "parent_good")
    )
    path_strength = estimate_prior_strength(site_stats)

    def posterior_mean(
        n_col: str, good_col: str, prior: Column, strength: float
    ) -> Column:
        return (col(good_col) - col("p_text") + strength * prior) / (
            col(n_col) - 1 + strength
        )

    host_rate = posterior_mean(
        "_site.parent_n", "_site.parent_good", lit(n_good / n_docs), host_strength
    )
    path_rate = posterior_mean("_site.n", "_site.good", host_rate, path_strength)
    p_quality = _sigmoid(zeroifnull("evidence") + _logit(path_rate))
    site_lookup = site_stats.select("host", "path", struct("*").alias("_site"))
    return (
        salted_join_groups(scored, site_lookup, ["host", "path"], "_site.n", "doc_id")
        .select(*scored.columns, "_site")
        .withColumns(
            {"host_rate": host_rate, "path_rate": path_rate, "p_quality": p_quality}
        )
        .drop("_site")
    )


def fit_text_models(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> dict[str, NgramModel]:
    """Fit the ``quality`` and ``toxic`` classifiers. Without labels, they reject nothing."""
    return fit_models(docs, labels, {"quality": True, "toxic": False}, limits)


def classify_quality(
    docs: DataFrame,
    models: dict[str, NgramModel],
    host: Column,
    path: Column,
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
) -> DataFrame:
    """Return one row per row of ``docs``, with its site, probabilities and ``kept`` flag.

    Toxicity depends only on the text, regardless of site quality. Null text is scored as an empty
    string, and long text is not truncated. Null hosts or paths are grouped under the empty string,
    and duplicate rows each count towards their site. ``doc_id`` may be null, other columns are
    ignored, and empty input returns no rows.
    """

    def score_chunk(texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        ngrams = hashed_ngrams(words)
        scores = {
            name: models[name].log_odds(words, ngrams) for name in ("quality", "toxic")
        }
        return pa.record_batch(scores).to_struct_array()

    def score(texts: pa.Array) -> pa.Array:
        slices = chunk_slices(texts, FEATURE_CHUNK_BYTES)
        return pa.concat_arrays([score_chunk(texts[rows]) for rows in slices])

    distribute_library(docs.sparkSession)
    base_rate = models["quality"].base_rate
    log_odds = arrow_udf(score, "quality DOUBLE, toxic DOUBLE")("text")
    scored = docs.select(
        "doc_id", host.alias("host"), path.alias("path"), log_odds.alias("log_odds")
    )
    scored = scored.withColumns(
        {
            "p_toxic": _sigmoid(col("log_odds.toxic")),
            "evidence": col("log_odds.quality") - math.log(base_rate / (1 - base_rate)),
        }
    )
    is_accepted = (col("p_quality") >= min_quality) & (col("p_toxic") <= max_toxic)
    return with_site_posteriors(scored.drop("log_odds"), base_rate).withColumn(
        "kept", is_accepted
    )
