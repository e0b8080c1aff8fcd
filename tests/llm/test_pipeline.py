"""End-to-end pipeline and query tests. The email address and the toxic term are fictional."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rosterspark.llm import queries
from rosterspark.llm.html_text import extract_main_text
from rosterspark.llm.ngram_model import NgramModel
from rosterspark.llm.pii import redact_pii
from rosterspark.llm.quality_rules import QualityRules
from rosterspark.llm.scaling import materialize
from tests.llm.support import (
    write_corpus_tables,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import get_physical_plan


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(16)
    benchmark_text = generate_text(rng, 30)
    clean = [generate_text(rng, 150) for _ in range(200)]
    clean[0] += " write to someone@mail.test"
    clean[1] = generate_text(rng, 40_000)
    groups = {
        "clean": clean,
        "junk": [generate_text(rng, 60).replace(" ", "### ") for _ in range(40)],
        "toxic": [
            f"{generate_text(rng, 60)} grumblewit {generate_text(rng, 60)}"
            for _ in range(40)
        ],
        "short": ["", None, "too few words"],
        "copy": [clean[2], replace_random_words(rng, clean[3], 1)],
        "leak": [f"{generate_text(rng, 70)} {benchmark_text} {generate_text(rng, 70)}"],
    }
    kinds, texts = zip(
        *((kind, text) for kind, group in groups.items() for text in group)
    )
    rows = [
        (n, text, None, rng.choice(["a", "b", None])) for n, text in enumerate(texts)
    ]
    labels = [
        (n, int(kind != "junk"), int(kind == "toxic"))
        for n, kind in enumerate(kinds)
        if n % 5
    ]
    corpus_dir = write_corpus_tables(
        tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs = input_df = table(spark, "documents", [*rows, rows[4]])
    remaining = set(groups)
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, [{"junk", "toxic", "short"}, {"copy"}, {"leak"}, set()]
    ):
        docs, remaining = (
            materialize(stage(spark, docs, corpus_dir)),
            remaining - removed,
        )
        assert docs.columns == input_df.columns
        assert {row.doc_id for row in docs.collect()} == {
            n for n, kind in enumerate(kinds) if kind in remaining
        }

    redacted = [clean[0].replace("someone@mail.test", "[EMAIL]"), *clean[1:]]
    assert [(row.text, row.n_chars) for row in docs.orderBy("doc_id").collect()] == [
        (t, len(t)) for t in redacted
    ]
    blocks = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    n_words = sum(len(text.split()) for text in redacted)
    assert sum(len(block.text.split()) for block in blocks) == pytest.approx(
        1.5 * n_words, abs=2
    )


def test_completed_stage_deletes_intermediate_files_but_keeps_input(
    spark, tmp_path, monkeypatch
):
    read_paths = []

    def copy_stage(_, docs, sf_dir):
        copy_df = materialize(docs)
        read_paths.extend(
            Path(df.inputFiles()[0].removeprefix("file://")) for df in (docs, copy_df)
        )
        return copy_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_stage)] * 2)
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(tmp_path, documents=[(1, "a")])
        ).count()
        == 1
    )
    assert [path.exists() for path in read_paths] == [True, False, False, False]


def test_operators_chain_without_intermediate_materialization(spark):
    rules = QualityRules(NgramModel.constant(True), NgramModel.constant(False))
    page = "<article><p>one two three four five six seven eight nine someone@mail.test"
    docs = extract_main_text(table(spark, "pages", [(1, None, page)])).withColumn(
        "doc_id", lit(1)
    )
    assert rules.judge(redact_pii(rules.keep(docs))).first().word_chars == 43


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.document_licenses,
        queries.source_mix,
        queries.page_texts,
        queries.repeated_passages,
        queries.personal_data,
        queries.benchmark_leaks,
        queries.near_duplicates,
        queries.quality_verdicts,
        queries.common_lines,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("query", [queries.personal_data, queries.document_licenses])
def test_text_scans_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
