"""Join-based graph algorithms: chain resolution, connected components and PageRank.

Every iteration is materialized, so query plans stay short and losing an executor costs at most one
iteration.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, pmod, xxhash64, zeroifnull

from rosterspark.operators.keyed import semi_join, join_on, lacking, aggregate_by_key
from rosterspark.session import rematerialize, staged

# Maximum number of edges for a graph processed in a single task. Larger graphs use joins.
TASK_EDGES = 250_000


def _find_cycles(links: DataFrame) -> DataFrame:
    """Return ``(node, circle_size)`` for each node on a cycle.

    Each iteration doubles the distance of every node's pointer. A node is dropped when it points
    past the end of its chain or when no node points to it, which eventually leaves only cycles. A
    cycle is identified by its minimum node id, once that has propagated to all its nodes.
    """
    active = links.selectExpr("node", "next AS ahead", "node AS lowest")
    n_active = None
    while True:
        target = active.selectExpr(
            "node AS ahead", "ahead AS further", "lowest AS lowest_ahead"
        )
        referenced = active.join(
            active.selectExpr("ahead AS node"), "node", "left_semi"
        )
        active = rematerialize(
            active,
            referenced.join(target, "ahead").selectExpr(
                "node",
                "further AS ahead",
                "least(lowest, lowest_ahead) AS lowest",
                "lowest != lowest_ahead AS unsettled",
            ),
        )
        n_previous = n_active
        n_active, n_unconverged = active.selectExpr(
            "count(*)", "count_if(unsettled)"
        ).first()
        if n_active == 0 or (n_active == n_previous and n_unconverged == 0):
            cycle_sizes = aggregate_by_key(active, ["lowest"], circle_size=F.count("*"))
            return join_on(active, cycle_sizes, ["lowest"]).select(
                "node", "circle_size"
            )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve ``(node, next)`` links, at most one per node, to their terminal nodes.

    Returns each linked ``node`` with ``last``, its terminal node (null if the chain enters a
    cycle), and ``reached``, the number of other nodes reachable from it. Pointer doubling makes the
    number of iterations logarithmic in the length of the longest chain.
    """
    links = staged(links)
    cycles = _find_cycles(links)
    chains = links.join(cycles, "node", "left_anti")
    chains = chains.selectExpr("node", "next AS last", "1L AS reached")
    while True:
        target = chains.selectExpr(
            "node AS last", "last AS further", "reached AS reached_further"
        )
        chains = rematerialize(
            chains,
            chains.join(target, "last", "left").selectExpr(
                "node",
                "coalesce(further, last) AS last",
                "reached + coalesce(reached_further, 0) AS reached",
                "further IS NOT NULL AS moved",
            ),
        )
        if chains.where("moved").isEmpty():
            break
    resolved = chains.drop("moved").union(cycles.selectExpr("node", "node", "0L"))
    return join_on(
        resolved, cycles.withColumnRenamed("node", "last"), ["last"], "left"
    ).selectExpr(
        "node",
        "if(circle_size IS NULL, last, NULL) AS last",
        "reached + coalesce(circle_size - 1, 0) AS reached",
    )


def _components_in_task(edges: DataFrame) -> DataFrame:
    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node: object) -> object:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        columns = (
            pa.array(nodes, batch["a"].type)
            for nodes in ([*parent], [*map(find_root, parent)])
        )
        yield pa.record_batch(list(columns), ["a", "b"])

    return (
        edges.coalesce(1)
        .mapInArrow(run_union_find, edges.schema)
        .toDF("node", "component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(a, b)`` edges; labels are arbitrary.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, then rewrites
    the edges between those representatives. Iterations alternate between ranking by id, which
    contracts a star centred on a low id in one pass, and ranking by hash, which shrinks any graph,
    even one long chain, by a constant fraction (randomised contraction; Bögeholz, Brand and Todor,
    2020). Once at most ``TASK_EDGES`` edges remain, they are processed in a single task.
    """
    mappings = []
    edges = staged(edges)
    for iteration in count():
        endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS node")
        candidates = endpoints.selectExpr("node", "explode(array(a, b)) AS option")
        rank = xxhash64("option", lit(iteration)) if iteration % 2 else col("option")
        mapping = staged(
            aggregate_by_key(candidates, ["node"], component=min_by("option", rank))
        )
        mappings.append(mapping)
        edges = rematerialize(
            edges,
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .where("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct(),
        )
        if (n_edges := edges.count()) <= TASK_EDGES:
            break
    labels = _components_in_task(edges) if n_edges else mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank per graph from distinct ``(graph, source, target, weight)`` rows.

    Returns ``(graph, node, weight_in, weight_out, score)``. The score of a dangling node (one with
    no outgoing edges) is distributed evenly across its graph, so each graph's scores sum to 1.

    Small graphs are shuffled once and iterated in memory, many per task. Only graphs with more
    than ``TASK_EDGES`` edges require a join in every iteration.
    """
    edges = staged(edges)
    graph_sizes = aggregate_by_key(edges, ["graph"], n_edges=F.count("*"))
    n_edges, max_edges = (
        graph_sizes.agg(F.sum("n_edges"), F.max("n_edges")).fillna(0).first()
    )
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_edges / TASK_EDGES), parallelism)
    if max_edges <= TASK_EDGES:
        return _pagerank_in_tasks(edges, n_tasks, iterations, damping)
    large_graphs = graph_sizes.where(col("n_edges") > TASK_EDGES)
    small_graph_scores = _pagerank_in_tasks(
        lacking(edges, large_graphs, ["graph"]), n_tasks, iterations, damping
    )
    large_graph_scores = _pagerank_by_joins(
        semi_join(edges, large_graphs, ["graph"]), iterations, damping
    )
    return small_graph_scores.unionByName(large_graph_scores)


def _pagerank_in_tasks(
    edges: DataFrame, n_tasks: int, iterations: int, damping: float
) -> DataFrame:
    def compute_scores(batch: pd.DataFrame) -> pd.DataFrame:
        endpoints = [
            np.tile(batch["graph"], 2),
            np.concatenate([batch["source"], batch["target"]]),
        ]
        codes, nodes = pd.MultiIndex.from_arrays(endpoints).factorize()
        source, target = np.split(codes, 2)
        graph = pd.factorize(nodes.get_level_values(0))[0]
        weight = batch["weight"].to_numpy()
        weight_out = np.bincount(source, weight, len(nodes))
        n_nodes = np.bincount(graph)[graph]
        score = 1 / n_nodes
        for _ in range(iterations):
            inflow = np.bincount(
                target, score[source] * weight / weight_out[source], len(nodes)
            )
            dangling_mass = np.bincount(graph, score * (weight_out == 0))[graph]
            score = (1 - damping) / n_nodes + damping * (
                inflow + dangling_mass / n_nodes
            )
        return nodes.to_frame(index=False, name=["graph", "node"]).assign(
            weight_in=np.bincount(target, weight, len(nodes)).astype("int64"),
            weight_out=weight_out.astype("int64"),
            score=score,
        )

    return edges.groupBy(pmod(xxhash64("graph"), lit(n_tasks))).applyInPandas(
        compute_scores,
        "graph STRING, node STRING, weight_in BIGINT, weight_out BIGINT, score DOUBLE",
    )


def _pagerank_by_joins(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    node_key = ("graph", "node")
    endpoints = edges.selectExpr(
        "graph", "source AS node", "0L AS weight_in", "weight AS weight_out"
    )
    endpoints = endpoints.union(edges.selectExpr("graph", "target", "weight", "0L"))
    nodes = aggregate_by_key(
        endpoints,
        node_key,
        weight_in=F.sum("weight_in"),
        weight_out=F.sum("weight_out"),
    )
    nodes = staged(
        join_on(
            nodes, aggregate_by_key(nodes, ["graph"], n_nodes=F.count("*")), ["graph"]
        )
    )
    normalized_edges = staged(
        join_on(edges.withColumnRenamed("source", "node"), nodes, node_key).selectExpr(
            *node_key, "target", "weight / weight_out AS share"
        )
    )
    incoming_score = zeroifnull("inflow") + col("stranded") / col("n_nodes")
    score = (1 - damping) / col("n_nodes") + damping * incoming_score
    scores = nodes.withColumn("score", 1 / col("n_nodes"))
    for _ in range(iterations):
        contributions = join_on(normalized_edges, scores, node_key).withColumn(
            "node", col("target")
        )
        inflow = aggregate_by_key(
            contributions, node_key, inflow=expr("sum(score * share)")
        )
        dangling_mass = aggregate_by_key(
            scores, ["graph"], stranded=expr("sum(if(weight_out = 0, score, 0))")
        )
        joined = join_on(
            join_on(nodes, inflow, node_key, "left"), dangling_mass, ["graph"]
        )
        scores = rematerialize(
            scores, joined.select(*nodes.columns, score.alias("score"))
        )
    return scores.drop("n_nodes")
