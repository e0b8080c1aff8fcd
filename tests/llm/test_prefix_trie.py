import random
from collections import Counter, defaultdict

import pytest

from rosterspark.llm.list_ranking import END, rank_list
from rosterspark.llm.prefix_trie import PrefixTrie
from rosterspark.llm.queries import summarise_trie
from tests.llm.support import digest, table, split_words
from tests.support import to_multiset


def reference_trie_summary(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    """Compute the expected ``summarise_trie`` rows by aggregating an in-memory trie bottom-up."""
    edges = {}
    node_conv_ids = defaultdict(list)
    terminal_ids = defaultdict(list)
    node_info = {0: (None, 0, "")}
    for conv_id, turns in sorted(conversations.items()):
        node = 0
        node_conv_ids[node].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            parent = node
            node = edges.setdefault((node, turn), len(node_info))
            node_info[node] = (parent, depth, turn[1])
            node_conv_ids[node].append(conv_id)
        terminal_ids[node].append(str(conv_id))
    rows = Counter()
    child_counts = Counter()
    leaf_counts = Counter()
    words_saved = Counter()
    for node in sorted(node_conv_ids, reverse=True):
        (parent, depth, text), conv_ids = node_info[node], node_conv_ids[node]
        leaf_counts[node] += not child_counts[node]
        words_saved[node] += (len(conv_ids) - 1) * len(split_words(text))
        parent_conv_id = None if parent is None else node_conv_ids[parent][0]
        totals = (child_counts[node], leaf_counts[node], words_saved[node])
        rows[
            conv_ids[0],
            depth,
            parent_conv_id,
            len(conv_ids),
            *totals,
            digest(",".join(terminal_ids[node])),
        ] += 1
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[node]
        words_saved[parent] += words_saved[node]
    return rows


def summary(
    spark, conversations: dict[int, list[tuple[str, str]]], **options
) -> Counter:
    rows = [
        (c, i, *turn)
        for c, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    conv_ids_df = table(
        spark, "conversations", [(conv_id,) for conv_id in conversations]
    )
    return to_multiset(
        summarise_trie(
            PrefixTrie(table(spark, "conversations", rows), conv_ids_df, **options)
        )
    )


def test_summary_matches_hand_computed_trie(spark):
    # Synthetic chat turns.
    hello = ("user", "good morning all")
    yes = ("assistant", "yes please")
    no = ("assistant", "no")
    assert summary(
        spark, {1: [hello, yes], 2: [hello, no], 10: [hello, yes], 4: []}
    ) == Counter(
        [
            (1, 0, None, 4, 1, 2, 8, digest("4")),
            (1, 1, 1, 3, 2, 2, 8, digest("")),
            (1, 2, 1, 2, 0, 1, 2, digest("1,10")),
            (2, 2, 1, 1, 0, 1, 0, digest("2")),
        ]
    )


@pytest.mark.parametrize("block_arcs", [1_000_000, 150])
def test_wide_deep_and_duplicate_conversations_match_reference(
    spark, monkeypatch, block_arcs
):
    monkeypatch.setattr(
        "rosterspark.operators.ordered.BLOCK_ROWS", min(block_arcs, 50_000)
    )
    rng = random.Random(1)
    # Synthetic chat turns.
    turns = [
        (role, text) for role in ("user", "bot") for text in ("", "a b", "a\tb c", "é")
    ]
    ids = iter(rng.sample(range(-400_000, 400_000), 700))
    conversations = {
        next(ids): rng.choices(turns, k=rng.randrange(6)) for _ in range(200)
    }
    conversations |= {next(ids): turns[1:4] for _ in range(200)}
    conversations |= {next(ids): [turns[1], ("bot", f"answer {i}")] for i in range(200)}
    long_conversation = rng.choices(turns, k=2500)
    conversations |= {
        next(ids): long_conversation,
        next(ids): long_conversation[:2000] + turns,
    }
    assert summary(
        spark, conversations, block_arcs=block_arcs
    ) == reference_trie_summary(conversations)


def test_handles_nulls_duplicates_and_long_turns(spark):
    # Synthetic chat turns.
    rows = [
        (1, 5, "user", "b"),
        (1, None, None, "a"),
        (1, 5, "bot", None),
        (None, 0, "user", "x"),
    ]
    rows += [
        (2, 0, "", "a"),
        (2, 0, "", "a"),
        (3, 0, "a", ""),
        (4, 0, "user", "word " * 300_000),
    ]
    rows += [(5, 9, "user", "word " * 300_000)]
    expected = {
        1: [("", "a"), ("bot", ""), ("user", "b")],
        2: [("", "a")] * 2,
        3: [("a", "")],
    }
    expected |= {conv_id: [("user", "word " * 300_000)] for conv_id in (4, 5)}
    trie = PrefixTrie(table(spark, "conversations", rows))
    assert to_multiset(summarise_trie(trie)) == reference_trie_summary(expected)


@pytest.mark.parametrize("conversations", [{}, {7: [], 3: []}])
def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(
    spark, conversations
):
    assert summary(spark, conversations) == reference_trie_summary(conversations)


def test_rank_list_handles_adjacent_nodes_in_different_blocks(spark):
    ids = random.Random(2).sample(range(10**12), 900)
    rows = [
        (node, next_node, i % 9)
        for i, (node, next_node) in enumerate(zip(ids, [*ids[1:], END]))
    ]
    nodes_df = spark.createDataFrame(rows, "id BIGINT, next BIGINT, block BIGINT")
    assert dict(rank_list(nodes_df, 9, 100).collect()) == {
        node: i for i, node in enumerate(ids)
    }
