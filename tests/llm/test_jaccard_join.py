import random
from collections import Counter
from itertools import combinations

import pytest

from rosterspark.llm import jaccard_join
from rosterspark.llm.jaccard_join import (
    JaccardJoin,
    JaccardSettings,
    drop_near_duplicates,
)
from rosterspark.llm.minhash import Banding
from tests.llm.support import replace_random_words, generate_text, table, split_words


def brute_force_links(rows: list[tuple]) -> dict[tuple[int, int], float]:
    def ngrams(words: list[str]) -> set[tuple]:
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingles = {
        doc_id: ngrams(split_words(text))
        for doc_id, text in sorted(rows)
        if split_words(text)
    }
    similarities = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(shingles, 2)
    }
    return {pair: jaccard for pair, jaccard in similarities.items() if jaccard >= 0.8}


def corpus() -> list[tuple]:
    rng = random.Random(2)
    frequent_text = generate_text(rng, 150)
    long_text = generate_text(rng, 6_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    threshold_words = generate_text(rng, 14).split()
    texts = [
        *(
            replace_random_words(rng, frequent_text, rng.randint(1, 3))
            for _ in range(50)
        ),
        *[frequent_text] * 70,
        frequent_text.replace(" ", "\n "),
        *edit_chain,
        *(" ".join(threshold_words[:n]) for n in (10, 12, 14)),
        *(generate_text(rng, 50) for _ in range(20)),
        *[
            long_text,
            replace_random_words(rng, long_text, 40),
            "two words",
            "two  words",
            "two",
            "",
            "",
            None,
        ],
    ]
    return list(zip(rng.sample(range(-20, 900), len(texts)), texts))


def brute_force_classes(rows: list[tuple], links: dict) -> dict[int, int]:
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    while any(cluster_ids[a] != cluster_ids[b] for a, b in links):
        for a, b in links:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    return cluster_ids


def arbitrary_families(seated):
    """Assign two families spanning all candidate groups, omitting a third of the documents."""
    window = "OVER (PARTITION BY doc_id % 3)"
    members = seated.filter("doc_id % 3 > 0")
    return members.selectExpr(
        "*", f"min(doc_id) {window} AS family", f"count(*) {window} AS family_size"
    )


@pytest.mark.parametrize("families", [jaccard_join._in_families, arbitrary_families])
def test_links_match_brute_force_for_large_near_duplicate_groups(
    spark, monkeypatch, families
):
    monkeypatch.setattr(jaccard_join, "_in_families", families)
    rng = random.Random(4)
    base = generate_text(rng, 160)
    template = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    variant = replace_random_words(rng, base, 3)
    texts = [replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(300)]
    texts += [replace_random_words(rng, variant, rng.randint(0, 2)) for _ in range(80)]
    texts += [
        f"{template} number{n} of kind{n % 3} {generate_text(rng, n % 14)}"
        for n in range(150)
    ]
    texts += [f"{passage} {generate_text(rng, 20)}" for _ in range(100)]
    texts += [replace_random_words(rng, text, 1) for text in texts[-20:]] + rng.sample(
        texts, 40
    )
    rows = list(zip(rng.sample(range(5000), len(texts)), texts))
    links = brute_force_links(rows)
    cluster_ids = brute_force_classes(rows, links)
    n_links = Counter(n for pair in links for n in pair)
    settings = JaccardSettings(block_docs=16, block_shapes=24)
    join = JaccardJoin(table(spark, "documents", rows), settings)
    assert sorted(map(tuple, join.links().collect())) == [
        (doc_id, cluster_ids[doc_id], n_links[doc_id]) for doc_id in sorted(cluster_ids)
    ]


def test_clusters_links_and_pairs_match_brute_force_across_blocks(spark):
    rows = corpus()
    links = brute_force_links(rows)
    assert 0.8 in links.values()
    cluster_ids = brute_force_classes(rows, links)

    join = JaccardJoin(
        table(spark, "documents", rows),
        JaccardSettings(block_docs=8, block_ngrams=5000),
    )
    assert sorted(map(tuple, join.links().collect())) == [
        (doc_id, cluster_ids[doc_id], sum(doc_id in pair for pair in links))
        for doc_id in sorted(cluster_ids)
    ]
    assert dict(join.classes().collect()) == cluster_ids
    representatives = {row.representative for row in join.membership().collect()}
    assert sorted(map(tuple, join.pairs().collect())) == [
        (*pair, jaccard)
        for pair, jaccard in links.items()
        if representatives.issuperset(pair)
    ]


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = generate_text(random.Random(3), 80)
    rows = [
        (5, text),
        (4, text + " more"),
        (4, text + " more"),
        (None, text),
        (6, None),
        (7, None),
    ]
    docs = table(spark, "documents", rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        4,
        6,
        7,
        None,
    ]


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.999)]
)
def test_banding_reaches_target_recall_within_hash_budget(threshold, recall):
    banding = Banding.for_recall(threshold, recall, max_hashes=192)
    assert banding.bands * banding.rows <= 192
    assert (
        banding.recall(threshold)
        >= recall
        > Banding(banding.bands - 1, banding.rows).recall(threshold)
    )


def test_unreachable_recall_raises_value_error():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.01, 0.9999, max_hashes=16)
