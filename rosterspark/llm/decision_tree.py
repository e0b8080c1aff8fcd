"""A decision tree classifier that compiles to a SQL expression, so it can score array elements."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

# Pruning penalty: each extra leaf must reduce the misclassified row count by more than this.
LEAF_COST = 2.5


@dataclass(frozen=True)
class Split:
    """An internal node. Rows with ``feature <= threshold`` go to ``low``. Leaves are booleans."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def tree_to_sql(tree: Split | bool, features: Mapping[str, str]) -> str:
    """Compile the tree to a SQL expression, given the SQL expression for each feature."""
    if isinstance(tree, bool):
        return str(tree)
    branches = ", ".join(
        tree_to_sql(branch, features) for branch in (tree.low, tree.high)
    )
    return f"if({features[tree.feature]} <= {tree.threshold!r}D, {branches})"


def _find_best_split(
    ranks: np.ndarray, labels: np.ndarray, constraint: int
) -> tuple[float, int, int]:
    """Return the best split's Gini-based purity score and the ranks on either side of it."""
    counts = np.bincount(ranks)
    unique_ranks = np.flatnonzero(counts)
    if len(unique_ranks) < 2:
        return -np.inf, 0, 0
    n_low, n_pos_low = (
        np.cumsum(c[unique_ranks])[:-1] for c in (counts, np.bincount(ranks, labels))
    )
    purity = n_pos_low**2 / n_low + (labels.sum() - n_pos_low) ** 2 / (
        len(labels) - n_low
    )
    purity[constraint * (labels.mean() - n_pos_low / n_low) < 0] = -np.inf
    best_index = purity.argmax()
    return purity[best_index], unique_ranks[best_index], unique_ranks[best_index + 1]


def grow_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    monotone_constraints: Mapping[str, int],
    max_depth: int,
) -> Split | bool:
    """Grow a tree with greedy splits, then apply cost-complexity pruning (Breiman, 1984)."""
    ranked = {
        name: np.unique(v.round(2), return_inverse=True) for name, v in features.items()
    }

    def grow_subtree(rows: np.ndarray, depth: int) -> tuple[Split | bool, float]:
        node_labels = labels[rows]
        majority = bool(2 * node_labels.sum() >= len(node_labels))
        leaf_result = majority, (node_labels != majority).sum() + LEAF_COST
        if depth == max_depth or leaf_result[1] <= 2 * LEAF_COST:
            return leaf_result
        best_splits = {
            name: _find_best_split(
                ranks[rows], node_labels, monotone_constraints.get(name, 0)
            )
            for name, (_, ranks) in ranked.items()
        }
        name = max(best_splits, key=lambda candidate: best_splits[candidate][0])
        (levels, ranks), (purity, low_rank, high_rank) = ranked[name], best_splits[name]
        if purity == -np.inf:
            return leaf_result
        child_rows = (rows[ranks[rows] <= low_rank], rows[ranks[rows] > low_rank])
        branches, costs = zip(
            *(grow_subtree(subset, depth + 1) for subset in child_rows)
        )
        split = Split(name, float(levels[low_rank] + levels[high_rank]) / 2, *branches)
        return (split, sum(costs)) if sum(costs) < leaf_result[1] else leaf_result

    return grow_subtree(np.arange(len(labels)), 0)[0]


def fit_tree(
    df: DataFrame,
    label_col: str,
    monotone_constraints: Mapping[str, int] | None = None,
    max_depth: int = 14,
    max_rows: int = 100_000,
) -> Split | bool:
    """Fit a tree on up to ``max_rows`` complete rows. All non-label columns are numeric features.

    ``monotone_constraints`` marks a feature's effect on the label as increasing (1) or decreasing
    (-1). Splits in the opposite direction are rejected, which reduces overfitting.
    """
    sample = df.dropna().orderBy(xxhash64(*df.columns)).limit(max_rows).toArrow()
    features = {
        name: sample[name].to_numpy() for name in df.columns if name != label_col
    }
    return grow_tree(
        features,
        sample[label_col].to_numpy().astype(bool),
        monotone_constraints or {},
        max_depth,
    )
