import pickle
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterspark.llm import latent, queries
from rosterspark.llm.decontamination import (
    LeakSearch,
    LeakSettings,
    flag_contamination,
    drop_contaminated,
    find_leaks,
    lcs_length,
)
from rosterspark.llm.tables import read_table
from rosterspark.llm.vector_cells import Cells
from rosterspark.llm.words import Words
from tests.llm.support import (
    write_corpus_tables,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import collect_stage_metrics

LETTERS = st.lists(st.integers(0, 3), max_size=70)


@settings(database=None, deadline=None)
@given(first=LETTERS, second=LETTERS)
def test_lcs_length_matches_recursive_reference(first, second):
    @cache
    def reference_lcs(i: int, j: int) -> int:
        if i == len(first) or j == len(second):
            return 0
        if first[i] == second[j]:
            return 1 + reference_lcs(i + 1, j + 1)
        return max(reference_lcs(i + 1, j), reference_lcs(i, j + 1))

    assert lcs_length(first, second) == reference_lcs(0, 0)


def test_recall_against_brute_force_on_sample_corpus_and_paraphrases(spark, medium_dir):
    rng = random.Random(4)
    benchmark = read_table(spark, medium_dir, "benchmark")
    items = benchmark.collect()
    rows = read_table(spark, medium_dir, "documents").collect()
    verbatim = {
        (row.doc_id, item.item_id)
        for row in rows
        for item in items
        if item.text in row.text
    }
    clean_texts = [
        row.text for row in rows if not any(item.text in row.text for item in items)
    ]
    paraphrases = {}
    for i in range(200):
        item, doc_words = rng.choice(items), rng.choice(clean_texts).split(" ")
        words = re.findall(r"\w+", item.text)
        doc_words.insert(
            rng.randint(0, len(doc_words)),
            replace_random_words(rng, " ".join(words).title(), len(words) // 4),
        )
        paraphrases[-1 - i, item.item_id] = " ".join(doc_words)

    texts = [row[:2] for row in rows] + [
        (doc_id, text) for (doc_id, _), text in paraphrases.items()
    ]
    leaks = find_leaks(table(spark, "documents", texts), benchmark).collect()
    actual = {(leak.doc_id, leak.item_id) for leak in leaks}
    assert verbatim and verbatim <= actual
    assert len(actual & set(paraphrases)) >= 0.95 * len(paraphrases)
    assert len(actual - verbatim - set(paraphrases)) <= 0.02 * len(actual)


def test_handles_answers_long_texts_edge_cases_and_multiple_blocks(spark):
    rng = random.Random(5)
    question = generate_text(rng, 40)
    essay = generate_text(rng, 300)
    paraphrase = replace_random_words(rng, question, 17)
    benchmark = spark.createDataFrame(
        [
            (1, question, "forty two"),
            (1, question, "forty two"),
            (2, essay, None),
            (3, None, "x"),
            (4, "?!", ""),
        ],
        "item_id BIGINT, text STRING, answer STRING",
    )
    rows = [
        (
            1,
            f"{generate_text(rng, 30)} {paraphrase} Answer: Forty-two. {generate_text(rng, 30)}",
        ),
        (2, f"{generate_text(rng, 30)} {paraphrase} {generate_text(rng, 30)}"),
        (3, f"{generate_text(rng, 50_000)} {replace_random_words(rng, essay, 30)}"),
        (4, " ".join(sorted(question.split()))),
        (5, "forty two " + generate_text(rng, 80)),
        *[(6, question)] * 2,
        (None, question),
        (7, None),
        (8, ""),
    ]
    docs = table(spark, "documents", rows)
    leaks = find_leaks(docs, benchmark, LeakSettings(block_chars=1200))
    items_by_doc = {
        row.doc_id: row.item_ids for row in flag_contamination(docs, leaks).collect()
    }
    assert items_by_doc == {
        1: [1],
        2: [],
        3: [2],
        4: [],
        5: [],
        6: [1],
        None: [1],
        7: [],
        8: [],
    }
    assert abs(leaks.filter("doc_id = 3").first().position - 50_000) <= 32
    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [2, 4, 5, 7, 8]


def test_detects_excerpts_of_long_item_but_ignores_short_phrases(spark):
    rng = random.Random(18)
    essay = generate_text(rng, 2_000).split()

    def generate_doc(n_words: int, n_changes: int) -> str:
        start = rng.randint(0, len(essay) - n_words)
        excerpt = replace_random_words(
            rng, " ".join(essay[start : start + n_words]), n_changes
        )
        return f"{generate_text(rng, rng.randint(0, 90))} {excerpt} {generate_text(rng, rng.randint(0, 90))}"

    excerpt_specs = (
        [(30, 0)] * 50 + [(80, 12)] * 50 + [(len(essay), 0)] + [(10, 0)] * 100
    )
    docs = table(
        spark,
        "documents",
        [(n, generate_doc(*spec)) for n, spec in enumerate(excerpt_specs)],
    )
    leaks = find_leaks(
        docs, table(spark, "benchmark", [(1, " ".join(essay))])
    ).collect()
    lcs_ratios = {leak.doc_id: leak.lcs_share for leak in leaks}
    assert sorted(lcs_ratios) == list(range(101))
    assert lcs_ratios.pop(100) == 1 and max(lcs_ratios.values()) < 0.1


def test_detects_short_items_in_large_benchmark(spark):
    rng = random.Random(19)
    items = [generate_text(rng, n_words) for n_words in (8, 12, 16, 40) * 600]

    def pad_text(text: str) -> str:
        return f"{generate_text(rng, rng.randint(0, 60))} {text} {generate_text(rng, rng.randint(0, 60))}"

    # Simulate paraphrases by replacing a quarter of each item's words.
    paraphrases = [
        replace_random_words(rng, item, len(item.split()) // 4)
        for item in items[400:800]
    ]
    docs = table(
        spark, "documents", list(enumerate(map(pad_text, items[:400] + paraphrases)))
    )
    leaks = find_leaks(
        docs, table(spark, "benchmark", list(enumerate(items)))
    ).collect()
    actual = {leak[:2] for leak in leaks}
    expected = {(n, n) for n in range(800)}
    assert len(expected - actual) == 0
    assert len(actual - expected) <= 0.02 * len(actual)


def test_ignores_stop_word_overlap_with_short_item(spark):
    rng = random.Random(20)
    item = "it is in the harbour of a lighthouse"
    phrases = [item, "it is in the garden of a neighbour", *[""] * 50]
    rows = [
        (n, f"{generate_text(rng, 50)} {phrase} {generate_text(rng, 50)}")
        for n, phrase in enumerate(phrases)
    ]
    leaks = find_leaks(
        table(spark, "documents", rows), table(spark, "benchmark", [(1, item)])
    )
    assert [leak.doc_id for leak in leaks.collect()] == [0]


def test_detects_excerpts_at_any_offset(spark):
    rng = random.Random(21)
    item = [f"word{n}" for n in range(59)]
    excerpts = [
        item[start : start + n]
        for n in (22, 23, 28)
        for start in range(len(item) - n + 1)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 60))} {' '.join(excerpt)} {generate_text(rng, 40)}"
        for excerpt in excerpts
    ]
    docs = table(spark, "documents", list(enumerate(texts)))
    leaks = find_leaks(docs, table(spark, "benchmark", [(1, " ".join(item))])).collect()
    assert Counter(len(excerpts[leak.doc_id]) for leak in leaks) == {23: 37, 28: 32}


def embed_in_random_text(rng: random.Random, text: str) -> str:
    return f"{generate_text(rng, rng.randint(0, 60))} {text} {generate_text(rng, rng.randint(0, 60))}"


def test_multiple_blocks_preserve_recall_without_extra_scans(spark):
    rng = random.Random(22)
    items = [generate_text(rng, rng.choice([15, 30, 60])) for _ in range(500)]
    items += [replace_random_words(rng, item, 2) for item in items[:100]]
    sampled = (rng.choice(items) for _ in range(250))
    texts = [
        embed_in_random_text(
            rng, replace_random_words(rng, item, rng.randint(0, len(item.split()) // 2))
        )
        for item in sampled
    ]
    lcs_ratios = {
        (doc_id, item_id): lcs_length(item.split(), text.split()) / len(item.split())
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair for pair, ratio in lcs_ratios.items() if ratio >= LeakSettings.min_lcs
    }

    def has_window_match(doc_id: int, item_id: int) -> bool:
        words = texts[doc_id].split()
        item = items[item_id].split()
        windows = (
            words[start : start + 3 * len(item) // 2] for start in range(len(words))
        )
        return any(
            lcs_length(item, window) / len(item) >= LeakSettings.min_lcs
            for window in windows
        )

    docs = table(spark, "documents", list(enumerate(texts)))
    rows_read = []
    for config in (LeakSettings(), LeakSettings(block_chars=25_000, n_probes=4)):
        row_counter = spark.sparkContext.accumulator(0)
        instrumented = docs.mapInArrow(
            lambda batches: (row_counter.add(len(b)) or b for b in batches), docs.schema
        )
        leaks = find_leaks(
            instrumented, table(spark, "benchmark", list(enumerate(items))), config
        )
        actual = {leak[:2] for leak in leaks.collect()}
        assert len(expected) > 150 and len(actual & expected) >= 0.95 * len(expected)
        assert not any(has_window_match(*missed) for missed in expected - actual)
        assert all(lcs_ratios[pair] >= 0.38 for pair in actual)
        rows_read.append(row_counter.value)
    assert rows_read[0] == rows_read[1]


def test_vector_search_has_high_recall_when_probing_under_a_tenth_of_cells():
    rng = np.random.default_rng(0)
    index_vecs = rng.standard_normal((16_000, 128), np.float32)
    query_vecs = index_vecs[:1000] + 0.9 * rng.standard_normal((1000, 128), np.float32)
    index_vecs, query_vecs = (
        v / np.linalg.norm(v, axis=1, keepdims=True) for v in (index_vecs, query_vecs)
    )
    cells = Cells.fit(index_vecs, len(index_vecs), LeakSettings.n_probes)
    matches = cells.file(index_vecs).close_pairs(
        cells.file(query_vecs, LeakSettings.n_probes), 0.6
    )
    actual = {pair for rows, columns, _ in matches for pair in zip(rows, columns)}
    expected = set(zip(*np.nonzero(query_vecs @ index_vecs.T >= 0.6)))
    assert len(cells.centres) > 10 * LeakSettings.n_probes
    assert actual <= expected and len(actual) >= 0.9 * len(expected)


def test_detects_items_with_reordered_segments(spark):
    rng = random.Random(23)
    items = [generate_text(rng, rng.choice([24, 36, 60])).split() for _ in range(200)]
    thirds = (
        [item[k * len(item) // 3 :][: len(item) // 3] for k in (2, 1, 0)]
        for item in items
    )
    texts = [embed_in_random_text(rng, " ".join(sum(parts, []))) for parts in thirds]
    benchmark = table(
        spark, "benchmark", [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    leaks = find_leaks(
        table(spark, "documents", list(enumerate(texts))), benchmark
    ).collect()
    assert all(leak.doc_id == leak.item_id for leak in leaks) and len(leaks) >= 190


def test_reports_common_items_without_flagging_and_detects_unsegmented_text(spark):
    # A synthetic Chinese question, embedded in surrounding text.
    rng = random.Random(24)
    question = "一列火车每小时行驶八十公里，三小时后它走了多远？"
    texts = [generate_text(rng, 80) for _ in range(100)]
    texts += [
        f"老师在课堂上提问{question}同学们纷纷举手回答。",
        "今天的火车晚点了三小时，旅客们都很着急。",
    ]
    items = [(1, "The"), (2, "it is in the"), (3, question), (4, None)]
    docs = table(spark, "documents", list(enumerate(texts)))
    search = LeakSearch(docs, table(spark, "benchmark", items))
    assert [leak[:2] for leak in search.leaks().collect()] == [(100, 3)]
    assert sorted(row.item_id for row in search.common_items().collect()) == [1, 2, 4]


def test_benchmark_leaks_query_uses_answers(spark, tmp_path):
    rng = random.Random(25)
    question = generate_text(rng, 40)
    paraphrase = replace_random_words(rng, question, 17)
    rows = [
        (1, embed_in_random_text(rng, f"{paraphrase} forty two")),
        (2, embed_in_random_text(rng, paraphrase)),
    ]
    data_dir = write_corpus_tables(
        tmp_path, documents=rows, benchmark=[(7, question, "Forty-two")]
    )
    result = queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_ids")
    assert dict(result.collect()) == {1: "7", 2: ""}


def test_randomised_svd_captures_nearly_as_much_energy_as_exact_svd(spark):
    rng = random.Random(6)
    config = latent.LatentSettings(n_terms=512, rank=16, passes=3)
    texts = [generate_text(rng, 32) for _ in range(200)]
    docs = table(spark, "documents", list(enumerate(texts)))
    terms = latent.Passages(Words.normalised(pa.array(texts)), config).terms()
    weights = latent.term_weights(docs, config)
    space = latent.fit_space(docs, docs, weights, config)

    matrix = np.stack([np.bincount(row, minlength=512) * weights for row in terms])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_energy = (np.linalg.svd(matrix, compute_uv=False)[:16] ** 2).sum()
    captured_energy = (
        (matrix @ (space.term_vectors / np.maximum(weights, 1e-9)[:, None])) ** 2
    ).sum()
    assert 0.9 * exact_energy <= captured_energy <= 1.001 * exact_energy


def test_latent_space_is_fitted_on_all_document_and_query_passages(spark):
    rng = random.Random(7)
    config = latent.LatentSettings(n_terms=24, rank=16, passes=3)
    corpus = [generate_text(rng, n_words) for n_words in (70_000, 3, 40, 500)] + [
        None,
        "",
        "echo " * 90,
    ]
    query_texts = [generate_text(rng, n_words) for n_words in (20, 100)]
    docs, items = (
        table(spark, "documents", list(enumerate(t))) for t in (corpus, query_texts)
    )
    weights = latent.term_weights(docs, config)
    space = latent.fit_space(docs, items, weights, config)

    def compute_gram_matrix(texts):
        terms = latent.Passages(Words.normalised(pa.array(texts)), config).terms()
        matrix = np.stack([np.bincount(row, minlength=24) * weights for row in terms])[
            :, 1:
        ]
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix.T @ matrix / len(matrix)

    expected = np.linalg.eigh(
        compute_gram_matrix(corpus) + compute_gram_matrix(query_texts)
    )[1][:, -16:]
    actual = space.term_vectors[1:] / weights[1:, None]
    assert np.allclose(actual @ actual.T, expected @ expected.T, atol=1e-3)


def test_latent_space_is_fitted_and_pickled_without_collect_or_broadcast(
    spark, monkeypatch
):
    rng = random.Random(8)
    config = latent.LatentSettings()
    docs = table(spark, "documents", [(n, generate_text(rng, 300)) for n in range(100)])
    weights = latent.term_weights(docs, config)
    spaces = []
    broadcasts = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcasts.append(1) or broadcast(value),
    )
    stages = collect_stage_metrics(
        spark, lambda: spaces.append(latent.fit_space(docs, docs, weights, config))
    )

    vectors = spaces[0].term_vectors
    pickled_space = pickle.dumps(spaces[0])
    assert vectors.shape == (config.n_terms, config.rank)
    assert sum(stage.resultSize() for stage in stages) < vectors.nbytes / 10
    assert not broadcasts
    assert len(pickled_space) < vectors.nbytes / 10
    assert np.array_equal(pickle.loads(pickled_space).term_vectors, vectors)
