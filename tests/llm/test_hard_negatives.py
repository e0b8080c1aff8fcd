import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from rosterspark.llm.hard_negatives import MiningSettings, mine_hard_negatives
from rosterspark.llm.segment_bounds import (
    ALL_PAIRS,
    MAX_SCORE,
    BandSearch,
    Vectors,
    score_bounds,
    segment_lengths,
    summarise_segments,
)
from tests.llm.support import table


def brute_force_triples(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    """Mine ``(vec_id, embedding, label)`` rows with default settings by scoring every pair."""
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triples = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        label, anchor_vector = valid_rows[anchor]
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                other_label == label,
            )
            for vec_id, (other_label, vector) in valid_rows.items()
            if vec_id != anchor
        )
        for p, positive in [(-score, i) for score, i, same in ranked if same][:5]:
            band = [
                (-n, i)
                for n, i, same in ranked
                if not same and 30 * p <= -100 * n <= 90 * p
            ]
            triples += [
                (anchor, positive, r, i, p, n) for r, (n, i) in enumerate(band[:10], 1)
            ]
    return sorted(triples)


def collect_mined_triples(
    spark, rows: list[tuple], anchor_stride: int, **settings
) -> list[tuple]:
    embeddings = table(spark, "embeddings", rows)
    is_anchor = col("vec_id") % anchor_stride == 0
    triples = mine_hard_negatives(embeddings, is_anchor, MiningSettings(**settings))
    return sorted(map(tuple, triples.collect()))


def build_vectors(values: np.ndarray, labels: np.ndarray) -> Vectors:
    lengths = segment_lengths(values.shape[1], 4)
    return Vectors.of(
        np.arange(len(values)),
        labels,
        values,
        summarise_segments(values, lengths),
        lengths,
    )


@pytest.mark.parametrize("block_components", [MiningSettings.block_components, 500])
def test_mined_triples_match_brute_force(spark, block_components):
    rng = random.Random(1)
    rows = [
        (i, [rng.gauss(0, 0.3) for _ in range(19)], rng.randrange(4))
        for i in range(-50, 400)
    ]
    rows += [(i, rows[50][1], rng.randrange(4)) for i in range(400, 620)]
    expected = brute_force_triples(rows, 20)
    assert len(expected) > 1000
    assert (
        collect_mined_triples(spark, rows, 20, block_components=block_components)
        == expected
    )


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (i, rng.choices([-1, 0, 0.5, 1], k=rng.randrange(4)), i % 3) for i in range(90)
    ]
    rows += [
        (100, None, 1),
        (102, [1.0], None),
        (104, [1.0, None], 1),
        (None, [1.0], 1),
    ]
    rows += [
        (106, [math.nan], 1),
        (108, [-math.inf], 1),
        (110, [1.0], 7),
        rows[4],
        (6, [-2.0], 0),
    ]
    rows += [(111, [0.5] * 200_000, 1)]
    # These scores are too large to represent exactly as doubles.
    rows += [(200 + i, [4e6 - 6e5 * i, 1 / 256, i / 256], 8 + i // 2) for i in range(5)]
    overflow_rows = [(300, [3e38, 1.0], 1)]
    assert collect_mined_triples(spark, rows + overflow_rows, 2) == brute_force_triples(
        rows, 2
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1), (3, [1.0], 2)], [(0, [], 1)]])
def test_returns_no_triples_without_rows_anchors_or_positives(spark, rows):
    assert collect_mined_triples(spark, rows, 2) == []


@pytest.mark.parametrize("width", [1, 2, 7, 64, 100])
def test_bounds_contain_all_scores_and_tighten_at_each_level(width):
    values = np.random.default_rng(width).integers(-300, 300, (40, width))
    vectors = build_vectors(values, np.zeros(40))
    scores, gap = values @ values.T, np.inf
    for level in range(len(vectors.levels)):
        lower, upper = score_bounds(vectors, vectors, ALL_PAIRS, level)
        assert (lower <= scores).all() and (scores <= upper).all()
        assert (upper - lower <= gap + 1).all()
        gap = upper - lower


def test_each_level_prunes_pairs_of_smooth_vectors():
    rng = np.random.default_rng(0)
    values = rng.normal(0, 20, (4096, 64)).cumsum(axis=1).astype(np.int64)
    vectors = build_vectors(values, np.zeros(4096))
    max_scores = np.full((8, 1), MAX_SCORE)
    search = BandSearch(
        vectors.part(slice(8)), -max_scores, max_scores, k=5, same_label=True
    )
    for start in range(0, 4096, 256):
        search.offer(vectors.part(slice(start, start + 256)))
    n_pairs = [search.n_pairs[level] for level in range(len(vectors.levels) + 1)]
    assert (
        n_pairs == sorted(set(n_pairs), reverse=True) and n_pairs[-1] < n_pairs[0] / 10
    )
    top_ids = [i for i in np.argsort(-(values @ values[0]), kind="stable") if i != 0][
        :5
    ]
    assert search.found()["vec_id"][:5].tolist() == top_ids
