import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rosterspark.llm.mixing import MixSettings, SourceMix, cyclic_weights, permute_index
from tests.llm.support import table, split_words

SETTINGS = MixSettings(volume=1.5, block_tokens=8, shard_blocks=32)
SOURCES = ["", "Z", "a", "hot", "tiny", "void", "ｚ", "😀", None]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return documents in which each token encodes its document ID and position."""
    rng = random.Random(14)
    sizes = [
        (
            rng.choice(["hot", "hot", "hot", "", "Z", "a", "ｚ", "😀", None]),
            rng.randint(0, 40),
        )
        for _ in range(300)
    ]
    sizes += [("tiny", 3), ("void", 0), ("a", 2000)]
    doc_rows = [
        (n, "\t".join(f"{n}:{k}" for k in range(size)), None, source)
        for n, (source, size) in enumerate(sizes)
    ]
    return [*doc_rows, (-1, None, None, "a")]


@pytest.fixture(scope="module")
def mix(spark, rows) -> SourceMix:
    docs = table(spark, "documents", rows)
    return SourceMix(docs, cyclic_weights(docs, [3, 1, 2]), SETTINGS)


@pytest.fixture(scope="module")
def taken(mix) -> list:
    return mix.taken().collect()


def reference_targets(sizes: Counter) -> dict:
    """Allocate tokens by weight, redistributing the excess until no source exceeds its cap."""
    weights = {source: [3, 1, 2][n % 3] for n, source in enumerate(SOURCES)}
    capped = {}
    while True:
        remaining = 1.5 * sizes.total() - sum(capped.values())
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return allocations | capped
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def test_sources_meet_token_targets_within_epoch_limit(rows, taken):
    sizes, sampled = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert sorted((row.doc_id, row.size) for row in taken) == sorted(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for row in taken:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[source] - target) <= 0.5 + 1e-9
        for source, target in targets.items()
    )


def test_blocks_pack_exactly_the_sampled_tokens_into_full_shards(mix, taken):
    blocks = mix.blocks().collect()
    token_counts = Counter(token for block in blocks for token in block.text.split())
    assert max(token_counts.values()) == 2
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == Counter({row.doc_id: row.taken for row in taken})
    assert sorted(block.shard * 32 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(block.n_tokens < 8 for block in blocks) <= 2 * len(SOURCES)
    for block in blocks:
        doc_ids = [int(token.split(":")[0]) for token in block.text.split()]
        assert (len(doc_ids), list(dict.fromkeys(doc_ids))) == (
            block.n_tokens,
            block.doc_ids,
        )

    hot_block_counts = Counter(block.shard for block in blocks if block.source == "hot")
    hot_fraction = hot_block_counts.total() / len(blocks)
    variance = np.var([hot_block_counts[shard] for shard in range(len(blocks) // 32)])
    assert 0.4 < variance / (32 * hot_fraction * (1 - hot_fraction)) < 2


def test_block_spans_locate_documents_and_preserve_whitespace(spark):
    rng = random.Random(27)
    texts = [
        "".join(
            rng.choice([" ", "\n", "\n\n  ", "\t"]) + f"😀{n}:{k}" for k in range(n)
        )
        for n in range(1, 30)
    ]
    docs = table(spark, "documents", list(enumerate(texts)))
    chunks = {}
    for block in (
        SourceMix(docs, cyclic_weights(docs, [1]), SETTINGS).blocks().collect()
    ):
        span_texts = [block.text[span.start : span.end] for span in block.pieces]
        assert SETTINGS.separator.join(span_texts) == block.text
        for span, text in zip(block.pieces, span_texts):
            tokens = split_words(texts[span.doc_id])[span.first_token :][
                : span.n_tokens
            ]
            assert split_words(text) == tokens
            if block.epoch == 0:
                chunks[span.doc_id, span.first_token] = text
    assert "".join(chunks[key] for key in sorted(chunks)) == "".join(texts)


def test_mix_is_deterministic_across_partitionings(spark, rows, taken):
    docs = table(spark, "documents", rows[::-1]).repartition(7)
    assert sorted(
        SourceMix(docs, cyclic_weights(docs, [3, 1, 2]), SETTINGS).taken().collect()
    ) == sorted(taken)


def test_mix_of_many_sources_is_independent_of_ranking_block_size(spark, monkeypatch):
    rows = [(n, "word " * (n % 37), None, f"host{n % 400}") for n in range(600)]
    docs = table(spark, "documents", rows)

    def collect_mix() -> list:
        weights = cyclic_weights(docs, [0.3, 0.1, 1 / 3])
        return sorted(SourceMix(docs, weights, SETTINGS).taken().collect())

    single_block_mix = collect_mix()
    monkeypatch.setattr("rosterspark.operators.ordered.BLOCK_ROWS", 40)
    assert collect_mix() == single_block_mix
    targets = {row.source: row.target for row in single_block_mix}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in single_block_mix)
    )


def test_handles_duplicate_rows_null_ids_and_missing_weights(spark):
    rows = [
        *[(1, "a b", None, "s")] * 2,
        *[(None, "", None, "s")] * 2,
        (2, "c d e", None, "unlisted"),
    ]
    weights = spark.createDataFrame(
        [("s", 1.0), ("s", None), ("absent", 5.0)], "source STRING, weight DOUBLE"
    )
    result = (
        SourceMix(table(spark, "documents", rows), weights, SETTINGS).taken().collect()
    )
    assert Counter((row.doc_id, row.taken) for row in result) == {
        (1, 4): 2,
        (None, 0): 2,
        (2, 0): 1,
    }


def test_permute_index_is_bijective_and_depends_on_key(spark):
    indices_df = spark.sql(
        "SELECT n, explode(sequence(0, n - 1)) AS i FROM VALUES (1), (2), (7), (1000) AS t(n)"
    )
    permutations = [permute_index(col("i"), col("n"), lit(key)) for key in "ab"]
    result = indices_df.select("n", "i", *permutations).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (row[0], row[2]) for row in result
    )
    correlations = np.corrcoef(np.array([row[1:] for row in result if row.n == 1000]).T)
    assert np.abs(correlations - np.eye(3)).max() < 0.1
