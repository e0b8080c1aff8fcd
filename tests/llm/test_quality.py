"""Tests for quality rules and the site-level classifier. Spam and toxic text are synthetic."""

import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col

from rosterspark.llm import queries, site_quality
from rosterspark.llm.ngram_model import NgramModel, SampleLimits, sample_labelled_docs
from rosterspark.llm.quality_rules import QualityRules
from rosterspark.llm.tables import read_table
from tests.llm.support import generate_text, table, split_words

LENIENT_RULES = QualityRules(NgramModel.constant(True), NgramModel.constant(False))


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, failed, not failed


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents, training labels (even ids) and held-out labels (odd ids)."""
    rng, rows, labels = random.Random(7), [], []
    for doc_id in range(1200):
        words = generate_text(rng, rng.randint(20, 400)).split()
        good = rng.random() < 0.8
        toxic = rng.random() < 0.15
        if toxic:
            words.insert(
                rng.randrange(len(words)),
                "grumbl" + rng.choice(["er", "ing", "ish", "o", "y"]),
            )
        separator = " " if good else rng.choice([" | ", "$$$ "])
        rows.append((doc_id, separator.join(words), "en", f"site{doc_id % 7}"))
        labels.append((doc_id, int(good), int(toxic)))
    return (
        table(spark, "documents", rows),
        table(spark, "labels", labels[::2]),
        labels[1::2],
    )


def test_counts_match_python_reference_on_edge_cases(spark):
    rng = random.Random(8)
    fragments = ["a", "b", "é😀", "#|", "\xa0", " ", " ", " ", "\n", "\n", "\r\n", "\t"]
    ngram = "v w x y z"
    texts = [
        *("".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(200)),
        *(f"{ngram} {' '.join(map(str, range(n)))} {ngram}" for n in (39, 40)),
        *[
            generate_text(rng, 9),
            generate_text(rng, 10),
            generate_text(rng, 300_000),
            "x" * 100_000,
            "la " * 6,
            "",
            None,
            None,
        ],
    ]
    docs = table(spark, "documents", list(enumerate(texts)))
    assert [
        tuple(row[1:8]) for row in sorted(LENIENT_RULES.judge(docs).collect())
    ] == list(map(plain_counts, texts))
    assert LENIENT_RULES.keep(docs).columns == docs.columns
    assert LENIENT_RULES.keep(docs).count() == sum(
        plain_counts(text)[-1] for text in texts
    )


def test_held_out_predictions_are_accurate_and_calibrated(labelled):
    docs, train_labels, held_out = labelled
    predictions = {
        row.doc_id: row
        for row in QualityRules.fit(docs, train_labels).judge(docs).collect()
    }
    assert (
        np.mean(
            [predictions[n].kept == (good and not toxic) for n, good, toxic in held_out]
        )
        >= 0.98
    )
    for column, label_index in (("p_quality", 1), ("p_toxic", 2)):
        errors = np.array(
            [predictions[label[0]][column] - label[label_index] for label in held_out]
        )
        assert abs(errors.mean()) < 0.02 and (errors**2).mean() < 0.02


def test_learns_hundreds_of_unrelated_toxic_words(spark):
    rng = random.Random(22)
    toxic_words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(200)]
    markers = toxic_words * 12 + [""] * 2600 + toxic_words + [""] * 200
    rows = [
        (n, f"{generate_text(rng, 20)} {marker or generate_text(rng, 1)}")
        for n, marker in enumerate(markers)
    ]
    labels = [(n, 1, int(bool(marker))) for n, marker in enumerate(markers[:5000])]
    docs = table(spark, "documents", rows)
    rules = QualityRules.fit(docs, table(spark, "labels", labels))
    held_out = rules.judge(docs.filter("doc_id >= 5000")).collect()
    rejected = Counter(bool(markers[row.doc_id]) for row in held_out if not row.kept)
    assert rejected[True] >= 196 and rejected[False] <= 4, rejected


def test_held_out_accuracy_on_the_sample_corpus(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    rules = QualityRules.fit(docs, labels.filter("doc_id % 4 != 0"))
    predictions = (
        rules.judge(docs.filter("doc_id % 4 = 0")).join(labels, "doc_id").collect()
    )
    assert (
        np.mean([(row.p_quality >= 0.5) == row.quality for row in predictions]) >= 0.98
    )
    assert np.mean([row.p_toxic > 0.5 for row in predictions if row.toxic]) >= 0.9
    assert np.mean([row.p_toxic > 0.5 for row in predictions if not row.toxic]) <= 0.01


def test_sample_respects_limits_without_truncating_texts(spark, labelled):
    docs, train_labels, _ = labelled
    sample = sample_labelled_docs(
        docs.union(docs), train_labels, ["quality"], SampleLimits(50, 20_000)
    )
    texts = [row.text for row in sample.collect()]
    assert 0 < len(texts) <= 50 and sum(map(len, texts)) <= 20_000
    assert set(texts) <= {row.text for row in docs.collect()}


def test_null_duplicate_and_missing_labels_cause_no_rejections(spark):
    text = generate_text(random.Random(9), 30)
    docs = table(spark, "documents", [(1, text), (1, text), (None, text), (2, None)])
    labels = table(
        spark,
        "labels",
        [(1, 1, None), (1, 1, None), (2, None, None), (None, 0, 1), (9, 0, 1)],
    )
    predictions = QualityRules.fit(docs, labels).judge(docs).collect()
    assert Counter(row.reason for row in predictions) == {None: 3, "too_short": 1}


def test_ambiguous_documents_use_site_priors_with_shrinkage_for_sparse_sites(spark):
    def make_site_rows(host, path, n_good, n_bad):
        return [
            (host, path, evidence)
            for evidence in [9.0] * n_good + [-9.0] * n_bad + [0.0]
        ]

    rows = [
        *make_site_rows("good", "a", 95, 5),
        *make_site_rows("spam", "a", 5, 95),
        *make_site_rows("mixed", "news", 48, 2),
        *make_site_rows("mixed", "ads", 2, 48),
        *make_site_rows("sparse", "a", 0, 1),
        *make_site_rows("good", "new", 0, 0),
        *make_site_rows(None, None, 0, 0),
    ]
    scored_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id INT, host STRING, path STRING, evidence DOUBLE",
    )
    result = site_quality.with_site_posteriors(scored_df, base_rate=0.5).collect()
    assert len(result) == len(rows)
    ambiguous = {
        (row.host, row.path): row.p_quality for row in result if row.evidence == 0
    }
    assert ambiguous["spam", "a"] < 0.1
    # High between-site variance gives a prior strength of two documents, so one bad document
    # lowers the rate by a third at each level.
    assert ambiguous["sparse", "a"] == pytest.approx(0.5 * (2 / 3) ** 2, abs=0.01)
    assert ambiguous["", ""] == pytest.approx(0.5, abs=0.02)
    assert (
        ambiguous["mixed", "ads"] < 0.1
        and min(ambiguous["mixed", "news"], ambiguous["good", "new"]) > 0.9
    )
    assert all(
        (row.p_quality > 0.5) == (row.evidence > 0) for row in result if row.evidence
    )


def test_posteriors_match_python_reference(spark):
    rng, rows = random.Random(28), []
    for host, path in [(f"h{h}", f"p{p}") for h in range(8) for p in range(3)] + [
        ("", "")
    ]:
        mean_evidence = len(host) and int(host[1]) / 2 - 2 + rng.gauss(0, 1.5)
        rows += [
            (host, path, rng.gauss(mean_evidence, 3))
            for _ in range(rng.choice([1, 5, 40]))
        ]
    p_text = [1 / (1 + np.exp(-evidence) * 0.3 / 0.7) for *_, evidence in rows]

    def get_site_probs(site: tuple) -> list[float]:
        return [p for row, p in zip(rows, p_text) if row[: len(site)] == site]

    def estimate_strength(depth: int) -> float:
        excess = scale = 0
        for site in {row[:depth] for row in rows}:
            probs = get_site_probs(site)
            parent_probs = get_site_probs(site[:-1])
            sampling_var = (
                np.mean(parent_probs)
                * (1 - np.mean(parent_probs))
                * (1 - len(probs) / len(parent_probs))
            )
            excess += (
                len(probs) * (np.mean(probs) - np.mean(parent_probs)) ** 2
                - sampling_var
            )
            scale += sampling_var * (len(probs) - 1)
        return scale / excess - 1

    strengths = {depth: estimate_strength(depth) for depth in (1, 2)}
    expected = []
    assert site_quality.MIN_STRENGTH < min(strengths.values())
    for row, doc_prob in zip(rows, p_text):
        rate = np.mean(p_text)
        for depth, weight in strengths.items():
            site_probs = get_site_probs(row[:depth])
            rate = (sum(site_probs) - doc_prob + weight * rate) / (
                len(site_probs) - 1 + weight
            )
        expected.append(1 / (1 + np.exp(-row[2]) * (1 - rate) / rate))

    indexed_rows = [
        (n, host or None, path or None, e) for n, (host, path, e) in enumerate(rows)
    ]
    scored_df = spark.createDataFrame(
        indexed_rows, ["doc_id", "host", "path", "evidence"]
    )
    actual = (
        site_quality.with_site_posteriors(scored_df, base_rate=0.7)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.p_quality for row in actual] == pytest.approx(expected)


def test_recovers_prior_strength_from_simulated_sites(spark):
    rng = np.random.default_rng(10)
    n = rng.integers(5, 200, 2000)
    n_good = rng.binomial(n, rng.beta(16, 4, len(n)))
    groups = [
        (int(a), float(b), int(n.sum()), float(n_good.sum())) for a, b in zip(n, n_good)
    ]
    df = spark.createDataFrame(
        groups, "n INT, good DOUBLE, parent_n INT, parent_good DOUBLE"
    )
    assert site_quality.estimate_prior_strength(df) == pytest.approx(20, rel=0.15)


def test_classifier_is_accurate_on_held_out_documents_and_handles_edge_cases(
    spark, labelled
):
    docs, train_labels, held_out = labelled
    edge_case_docs = table(
        spark,
        "documents",
        [(None, "", None, None), (-1, None), (-1, None), (-2, "long " * 99_999)],
    )
    models = site_quality.fit_text_models(docs, train_labels)
    result = site_quality.classify_quality(
        docs.union(edge_case_docs), models, col("source"), col("lang")
    ).collect()
    assert len(result) == 1204 and all(0 <= row.p_quality <= 1 for row in result)
    kept_by_id = {row.doc_id: row.kept for row in result}
    assert (
        np.mean([kept_by_id[n] == (good and not toxic) for n, good, toxic in held_out])
        >= 0.98
    )


def test_page_scores_use_site_parsed_from_url(spark, small_dir):
    urls = {
        row.page_id: row.url for row in read_table(spark, small_dir, "pages").collect()
    }
    for row in queries.page_quality_scores(spark, small_dir).collect():
        assert (
            f"{row.host}/{row.path}/" in urls.pop(row.page_id)
            and 0 <= row.p_quality <= 1
        )
    assert not urls


def test_parse_site_extracts_host_and_path(spark):
    expected = {
        "https://user@WWW.Example.test:8080/news/a.html?x=/y/": (
            "example.test",
            "news",
        ),
        "http://m.example.test/a.html#b/c/": ("m.example.test", ""),
        "no address": ("", ""),
        None: (None, None),
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url STRING")
    assert {
        row[0]: row[1:]
        for row in urls.select("url", *site_quality.parse_site("url")).collect()
    } == expected
