import random

import numpy as np
import pyarrow as pa
import pytest

from rosterspark.llm import queries
from rosterspark.llm.substring_dedup import (
    TreeLayout,
    plan_prefixes,
    remove_repeats,
    find_repeated_spans,
)
from rosterspark.llm.suffix_tree import SuffixTree
from rosterspark.llm.words import Words
from tests.llm.support import (
    write_corpus_tables,
    digest,
    replace_random_words,
    generate_text,
    table,
    split_words,
)


def brute_force_dedup(rows: list[tuple], window: int) -> dict[int, list[str]]:
    """Return each document's words after removing every previously seen n-gram."""
    seen, deduped = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return deduped


def corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 9)
    long_text = generate_text(rng, 30_000)
    texts = [
        *(f"{line}\n{generate_text(rng, 40)}" for _ in range(60)),
        *(
            f"{generate_text(rng, 10)} {passage}\t\t{generate_text(rng, 10)}"
            for _ in range(30)
        ),
        *(replace_random_words(rng, passage, 2) for _ in range(10)),
        *(" ".join(rng.choices("ab", k=400)) for _ in range(8)),
        *(f"start{n} {' '.join(passage.split()[:n])} end{n}" for n in (19, 20, 21)),
        *[
            "echo " * 100,
            long_text,
            long_text + " tail",
            passage.upper(),
            "",
            " \n",
            None,
            "😀 one",
        ],
    ]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "window, layout",
    [
        (20, TreeLayout(group_size=64, waves=3)),
        (4, TreeLayout(group_size=2000, waves=1)),
    ],
    ids=["crowded prefixes", "window shorter than a seed"],
)
def test_dedup_matches_brute_force_across_layouts(spark, window, layout):
    rows = corpus()
    result = remove_repeats(
        table(spark, "documents", rows).repartition(3), window, layout
    ).collect()
    assert {row.doc_id: split_words(row.text) for row in result} == brute_force_dedup(
        rows, window
    )
    for row in result:
        assert row.n_removed == sum(span.end - span.start for span in row.repeats)
        assert all(a.end < b.start for a, b in zip(row.repeats, row.repeats[1:]))


def test_subtree_size_is_bounded_when_few_hot_prefixes_are_tracked(spark):
    rng = random.Random(2)
    phrase = generate_text(rng, 12)
    rows = corpus() + [
        (n, f"{generate_text(rng, 9)} {phrase} {generate_text(rng, 9)}")
        for n in range(600, 1600)
    ]
    rows += [(n, f"{rows[-1][1]} again {n}") for n in range(1600, 1603)]
    layout = TreeLayout(group_size=100, max_prefixes=1, waves=1)
    spans = find_repeated_spans(table(spark, "documents", rows), 20, layout).collect()
    assert 50 < max(row.subtree_leaves or 0 for row in spans) <= 200
    removed = {(row.doc_id, row.start + k) for row in spans for k in range(row.n_words)}
    assert brute_force_dedup(rows, 20) == {
        doc_id: [
            word
            for i, word in enumerate(split_words(text))
            if (doc_id, i) not in removed
        ]
        for doc_id, text in rows
    }


def test_repeated_passages_returns_digest_of_deduplicated_text(spark, tmp_path):
    rows = corpus()
    deduped = brute_force_dedup(rows, 20)
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in rows}
    result = queries.repeated_passages(
        spark, write_corpus_tables(tmp_path, documents=rows)
    ).collect()
    assert sorted(row[:4] for row in result) == [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(words),
            digest(" ".join(words)),
        )
        for doc_id, words in deduped.items()
    ]


def test_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "a b c d"),
        (2, " x\na  b c\ny "),
        (3, None),
    ]
    result = remove_repeats(
        table(spark, "documents", rows), 3, TreeLayout(waves=1)
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == [
        *[(1, "a b c d")] * 2,
        (2, " x\ny "),
        (3, None),
        (None, "a b c d"),
    ]


def test_extends_only_hot_prefixes(spark):
    texts = table(spark, "documents", corpus()).select("doc_id", "text")
    plan = plan_prefixes(texts, 20, 5, TreeLayout(group_size=160))
    words = Words.of(pa.array(["unseen echo", "echo echo unseen", "echo " * 5]))
    starts = words.offsets[:-1]
    prefixes, hot_indices = plan.shortest_prefixes(words, starts)
    assert prefixes.tolist() == [
        words.ngrams(n)[start] for n, start in zip((1, 3, 5), starts)
    ]
    assert hot_indices.tolist() == [2]
    assert plan.n_groups > 30


def test_suffix_tree_internal_nodes():
    tree = SuffixTree.of(
        np.array([[1, 2, 3], [4, 0, 0], [1, 2, 5], [4, 0, 0], [1, 2, 3]])
    )
    assert tree.branch_depth.tolist() == [0, 3, 2, 0, 1]
    assert sorted(tree.below(2).leaves) == [0, 2, 4]
    assert sorted(tree.below(3).leaves) == [0, 4]
