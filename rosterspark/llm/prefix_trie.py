"""Build a prefix trie of conversations and count the tokens saved by prefix sharing.

Each node represents a sequence of turns and is keyed by their 128-bit hash, so no text is shuffled.
Subtree sums use an Euler tour (Tarjan and Vishkin, 1985): every node has an entry arc and an exit
arc, and each arc points to its successor. After list ranking, a subtree is the range between its
root's two arcs. The number of steps is independent of the trie's depth.

No single task holds all children of a node, all conversations through a node or all turns of a long
conversation.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    lead,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sha2,
    shiftright,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from rosterspark.llm.expressions import WORD_PATTERN, text_or_empty
from rosterspark.llm.list_ranking import END, rank_list
from rosterspark.llm.scaling import materialize, shuffle_partitions
from rosterspark.operators.ordered import (
    BlockWindowFunction,
    split_large_groups,
    sum_preceding,
    with_window_columns,
)

_HALVES = ("high", "low")

# Nodes share a block if their conversation ids and depths differ only in this many low-order bits.
_NEAR_ID_BITS, _NEAR_DEPTH_BITS = 5, 10


def _xor_preceding(value: Column) -> BlockWindowFunction:
    return BlockWindowFunction(
        value,
        lambda v, window: bit_xor(v).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda v, _: bit_xor(v),
        lambda in_block, prior_blocks: zeroifnull(in_block).bitwiseXOR(
            zeroifnull(prior_blocks)
        ),
    )


def _visits(turns: DataFrame) -> DataFrame:
    """Map each turn to its trie node and parent, as ``(conv_id, depth, n_words, prefix, parent)``.

    A prefix is the XOR of one hash per (turn, depth) pair, so blocks can be computed independently.
    """
    role = text_or_empty("role")
    text = text_or_empty("text")
    turn_digests = turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        unhex(sha2(text, 256)).alias("digest"),
        regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    order_cols = ["turn", "role", "digest"]
    blocks = split_large_groups(materialize(turn_digests), ["conv_id"], order_cols)
    numbered_turns = with_window_columns(
        blocks, ["conv_id"], order_cols, depth=sum_preceding(lit(1))
    )
    turn_hash = md5(concat_ws(" ", "depth", F.hex("digest"), "role"))
    hashed_turns = numbered_turns.withColumns(
        {
            half: conv(substring(turn_hash, 16 * i + 1, 16), 16, -10).cast("long")
            for i, half in enumerate(_HALVES)
        }
    )
    running_xors = {f"{half}_before": _xor_preceding(col(half)) for half in _HALVES}
    return with_window_columns(
        materialize(hashed_turns.drop(*order_cols)),
        ["conv_id"],
        ["depth"],
        **running_xors,
    ).selectExpr(
        "conv_id",
        "depth + 1 AS depth",
        "n_words",
        "struct(high ^ high_before AS high, low ^ low_before AS low) AS prefix",
        "struct(high_before AS high, low_before AS low) AS parent",
    )


def _with_tree_links(nodes: DataFrame) -> DataFrame:
    """Add each node's parent, next sibling, first child and number of children.

    Siblings are linked within each block first, then across the blocks of the same parent.
    """
    sibling_keys = ["parent", "block"]
    block_window = Window.partitionBy("parent").orderBy("block")
    parents = nodes.selectExpr(
        "prefix AS parent", "id AS parent_id", "conv_id AS parent_conv_id"
    )
    sibling_groups = materialize(
        nodes.groupBy(*sibling_keys)
        .agg(F.min("id").alias("eldest"), count("*").alias("size"))
        .withColumn("next_eldest", lead("eldest").over(block_window))
        .join(parents, "parent")
    )
    child_stats = sibling_groups.groupBy(col("parent_id").alias("id")).agg(
        min_by("eldest", "block").alias("first_child"),
        F.sum("size").alias("n_children"),
    )
    return (
        nodes.withColumn(
            "younger", lead("id").over(Window.partitionBy(*sibling_keys).orderBy("id"))
        )
        .join(sibling_groups, sibling_keys, "left")
        .join(child_stats, "id", "left")
        .select(
            *nodes.drop("parent").columns,
            "parent_id",
            "parent_conv_id",
            coalesce("younger", "next_eldest").alias("next_sibling"),
            "first_child",
            zeroifnull("n_children").alias("n_children"),
        )
    )


def _build_euler_tour_arcs(nodes: DataFrame) -> DataFrame:
    """Build an entry arc (``2 * id``) and an exit arc (``2 * id + 1``) for each node.

    The entry arc carries the node's own leaf count and saved tokens.
    """
    return nodes.selectExpr(
        "block",
        f"""stack(2,
            2 * id, coalesce(2 * first_child, 2 * id + 1),
                if(n_children = 0, 1L, 0L), (n_convs - 1) * n_words,
            2 * id + 1, coalesce(2 * next_sibling, 2 * parent_id + 1, {END}), 0L, 0L
        ) AS (id, next, n_leaves, saved_tokens)""",
    )


class PrefixTrie:
    """A prefix trie built from a table with one ``(conv_id, turn, role, text)`` row per turn.

    ``conversations`` may supply additional ``conv_id`` values; those without turns belong only to
    the root. ``block_arcs`` is the approximate maximum number of arcs per block and does not affect
    the result.

    Turns are ordered by ``turn`` (nulls first), then by role and the SHA-256 of their text. A
    duplicate row counts as an additional turn. A null role or text is treated as an empty string,
    text is never truncated, and rows with a null ``conv_id`` are dropped. Other columns are
    ignored. With no conversations, the trie has no nodes, not even a root.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        block_arcs: int = 1_000_000,
    ):
        self._block_arcs = block_arcs
        visits = materialize(_visits(turns))
        conv_ids = visits.filter("depth = 1").select("conv_id")
        if conversations is not None:
            extra_conv_ids = conversations.select(col("conv_id").cast("long")).dropna()
            conv_ids = conv_ids.union(extra_conv_ids).distinct()
        root_exprs = ("0L", "0L", "struct(0L AS high, 0L AS low)", "NULL")
        self._visits = visits.union(conv_ids.selectExpr("conv_id", *root_exprs))

    def ends(self) -> DataFrame:
        """Return each conversation's terminal node as ``(conv_id, prefix)``.

        Duplicate conversations share the same terminal node.
        """
        return self._visits.groupBy("conv_id").agg(
            max_by("prefix", "depth").alias("prefix")
        )

    def nodes(self) -> DataFrame:
        """Return one row per node, uniquely keyed by ``prefix`` or by ``(conv_id, depth)``.

        ``conv_id`` is the minimum id of the ``n_convs`` conversations that pass through the node,
        and ``parent_conv_id`` is the same for its parent. Over the node's subtree, including the
        node itself, ``n_leaves`` counts the leaves and ``saved_tokens`` counts the words that need
        no reprocessing when conversations share a prefix.
        """
        node_stats = self._visits.groupBy("prefix", "parent", "depth", "n_words").agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
        )
        # Materialize the generated ids immediately so they stay stable across retries.
        nodes = materialize(node_stats.withColumn("id", monotonically_increasing_id()))
        n_arcs = 2 * nodes.count()
        n_blocks = max(
            math.ceil(n_arcs / self._block_arcs), shuffle_partitions(nodes.sparkSession)
        )
        locality_keys = (
            shiftright("conv_id", _NEAR_ID_BITS),
            shiftright("depth", _NEAR_DEPTH_BITS),
        )
        block = pmod(xxhash64(*locality_keys), lit(n_blocks))
        nodes = materialize(_with_tree_links(nodes.withColumn("block", block)))

        return nodes.join(
            self._subtree_sums(_build_euler_tour_arcs(nodes), n_arcs, n_blocks), "id"
        ).select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "prefix",
        )

    def _subtree_sums(self, arcs: DataFrame, n_arcs: int, n_blocks: int) -> DataFrame:
        """Compute subtree totals per node ``id``: the tour's running sum at exit minus at entry."""
        weight_cols = ("n_leaves", "saved_tokens")
        tour = arcs.join(rank_list(arcs, n_blocks, self._block_arcs), "id").selectExpr(
            "id",
            "position",
            *weight_cols,
            "true AS _is_cut",
            f"position DIV {n_arcs // n_blocks + 1} AS _block",
        )
        running_sums = {
            f"{name}_before": sum_preceding(col(name)) for name in weight_cols
        }
        return (
            with_window_columns(materialize(tour), [], ["position"], **running_sums)
            .groupBy(expr("id DIV 2").alias("id"))
            .agg(
                *(
                    expr(f"sum(if(id % 2 = 1, 1, -1) * {w}_before) AS {w}")
                    for w in weight_cols
                )
            )
        )
