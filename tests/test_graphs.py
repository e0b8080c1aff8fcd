import random
from collections import defaultdict

import pytest

from rosterspark.operators import graphs
from tests.support import to_multiset


def walk(links: dict[int, int], start: int) -> tuple[int | None, int]:
    node, visited = start, {start}
    while node in links:
        node = links[node]
        if node in visited:
            return None, len(visited) - 1
        visited.add(node)
    return node, len(visited) - 1


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    long_chain = {n: n + 1 for n in range(300)}
    cyclic_chain = {n: n + 1 for n in range(1_000, 1_200)} | {1_200: 1_073}
    random_links = {n: rng.randrange(2_000, 2_420) for n in range(2_000, 2_400)}
    links = (
        long_chain
        | cyclic_chain
        | random_links
        | {3_000: 3_000, 3_001: 3_002, 3_002: 3_001}
    )
    chains = graphs.resolve_chains(
        spark.createDataFrame(links.items(), "node LONG, next LONG")
    )
    assert to_multiset(chains) == {(node, *walk(links, node)): 1 for node in links}


@pytest.mark.parametrize("task_edges", [0, 100, graphs.TASK_EDGES])
def test_connected_components_handles_long_chains_and_hubs(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(graphs, "TASK_EDGES", task_edges)
    shuffled = random.Random(3).sample(range(1_000, 1_300), 300)
    edges = [(n, n + 1) for n in range(299)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2_150, n) for n in range(2_000, 2_300)] + [
        (3_000, 3_001),
        (3_001, 3_000),
    ]
    nodes_by_component = defaultdict(set)
    components = graphs.connected_components(
        spark.createDataFrame(edges, "a LONG, b LONG")
    )
    for row in components.collect():
        nodes_by_component[row.component].add(row.node)
    expected = [set(range(start, start + 300)) for start in (0, 1_000, 2_000)] + [
        {3_000, 3_001}
    ]
    assert sorted(nodes_by_component.values(), key=min) == expected
