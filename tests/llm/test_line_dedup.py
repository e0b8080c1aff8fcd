import random
import string
from collections import Counter, defaultdict

import pytest

from rosterspark.llm.line_dedup import (
    LineSettings,
    remove_common_lines,
    find_candidate_lines,
)
from rosterspark.llm.queries import common_lines
from tests.llm.support import digest, generate_text, table
from tests.support import to_multiset, read_rows

NOTICE = "All prices include Émile's tax"
SHUFFLE_JOIN_SETTINGS = {"max_broadcast_bytes": 0, "shard_lines": 200}


def key_of(line: str) -> str:
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return line.strip(" \t\n\v\f\r").translate(lowercase_map)


def reference_line_dedup(rows: list[tuple], settings: LineSettings) -> list[tuple]:
    """Compute ``(doc_id, text, n_lines, dropped_lines)`` from an in-memory index of line keys."""
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in map(key_of, (text or "").split("\n")):
            if doc_id is not None and len(key) >= settings.min_chars:
                doc_ids_by_key[key].add(doc_id)
    select_id = min if settings.keep == "first" else max
    canonical_ids = {
        key: select_id(ids)
        for key, ids in doc_ids_by_key.items()
        if len(ids) >= settings.min_docs
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            doc_id in (None, canonical_ids.get(key_of(line), doc_id)) for line in lines
        ]
        deduplicated_text = text and "\n".join(
            line for line, keep in zip(lines, keep_mask) if keep
        )
        dropped = tuple(index for index, keep in enumerate(keep_mask) if not keep)
        results.append((doc_id, deduplicated_text, len(lines), dropped))
    return results


def assert_matches_reference(spark, rows: list[tuple], settings: LineSettings) -> None:
    docs = table(spark, "documents", rows)
    actual = remove_common_lines(docs.repartition(3), settings).collect()
    assert Counter(
        (r.doc_id, r.text, r.n_lines, tuple(r.dropped_lines)) for r in actual
    ) == Counter(reference_line_dedup(rows, settings))
    assert all(row["row"] == row["rank"] == "extra" for row in actual)


@pytest.mark.parametrize(
    "settings",
    [
        LineSettings(),
        LineSettings(keep="last", **SHUFFLE_JOIN_SETTINGS),
        LineSettings(min_chars=5, min_docs=2),
    ],
)
def test_line_deduplication_matches_reference(spark, settings):
    rng = random.Random(1)
    pool = (
        [generate_text(rng, rng.randint(1, 7)) for _ in range(500)]
        + [NOTICE] * 100
        + [""] * 30
    )
    transforms = (str, str, str.upper, " {}\r".format, "\v{}\t".format, "\xa0{}".format)
    rows = [
        (
            i,
            "\n".join(
                rng.choice(transforms)(line) for line in rng.choices(pool, k=i % 9)
            ),
        )
        for i in range(-20, 300)
    ]
    assert_matches_reference(spark, rows, settings)


@pytest.mark.parametrize("way", [{}, SHUFFLE_JOIN_SETTINGS])
def test_edge_case_rows_match_reference(spark, way):
    rare_line = "This line is in two documents"
    boundary_text = "é" * 19 + "\n" + "🙂" * 20
    long_text = "\n".join(
        NOTICE if i % 2 else f"line number {i} of a long text" for i in range(100_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (None, NOTICE),
        (None, rare_line),
        (9, long_text),
    ]
    rows += [(4, f"{NOTICE}\n{rare_line}\n{NOTICE}")] * 3 + [
        (5, rare_line),
        (5, f"x\n{NOTICE}\n"),
    ]
    rows += [(6, NOTICE), *((doc_id, boundary_text) for doc_id in (10, 11, 12))]
    assert_matches_reference(spark, rows, LineSettings(**way))
    assert_matches_reference(spark, [(1, "short")], LineSettings(**way))
    assert_matches_reference(spark, [], LineSettings(**way))


@pytest.mark.parametrize("way", [{}, {"max_broadcast_bytes": 0}])
def test_candidate_lines_have_low_false_positive_rate(spark, way):
    rows = [
        (i, f"only in the document {i}\nshared by the ten of {i // 10}")
        for i in range(9000)
    ]
    candidates_df = find_candidate_lines(
        table(spark, "documents", rows), LineSettings(**way)
    )
    prefix_counts = Counter(
        bytes(row.key).split()[0] for row in candidates_df.collect()
    )
    assert prefix_counts[b"shared"] == 9000 and prefix_counts[b"only"] < 180


def test_common_lines_query_matches_reference_on_sample_corpus(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    expected = reference_line_dedup(rows, LineSettings(keep="last"))
    assert any(dropped for *_, dropped in expected)
    assert to_multiset(common_lines(spark, medium_dir)) == Counter(
        (doc_id, n, len(dropped), digest(text or ""))
        for doc_id, text, n, dropped in expected
    )
