"""Build the suffix subtree of one prefix group and find repeated spans from its internal nodes.

A leaf is a suffix plus its left context: ``words`` holds ``n_words`` space-terminated words of
document ``doc_id``, beginning at position ``start``, and the suffix begins at word index
``anchor``. A row without ``words`` is a span that is already known to be a duplicate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterspark.llm.words import run_starts


@dataclass(frozen=True)
class SuffixTree:
    """A compacted trie stored as a suffix array and a longest common prefix (LCP) array.

    ``leaves`` holds the suffix indices in sorted order, and ``branch_depth`` holds the length in
    words of the prefix that each suffix shares with the previous one.
    """

    leaves: np.ndarray
    branch_depth: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray) -> "SuffixTree":
        """Build a tree from a matrix with one suffix per row; 0 is padding and never matches."""
        n_leaves, width = suffixes.shape
        padded = np.zeros((n_leaves, width + 1), np.int32)
        padded[:, :width] = suffixes
        leaves = np.argsort(padded.view(f"S{4 * (width + 1)}").ravel())
        padded = padded[leaves]
        mismatches = (padded[1:] != padded[:-1]) | (padded[1:] == 0)
        return cls(leaves, np.concatenate([[0], mismatches.argmax(axis=1)])[:n_leaves])

    def below(self, depth: int) -> "SuffixTree":
        """Prune the tree to the leaves under internal nodes at least ``depth`` words deep."""
        keep_mask = self.branch_depth >= depth
        keep_mask[:-1] |= self.branch_depth[1:] >= depth
        return SuffixTree(self.leaves[keep_mask], self.branch_depth[keep_mask])

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the ID of each leaf's highest ancestor that is at least ``depth`` words deep."""
        return np.cumsum(self.branch_depth < depth)


def _corpus_order(leaves: pa.RecordBatch) -> np.ndarray:
    """Return the dense rank of each leaf, ordered by document and position."""
    doc_id = leaves["doc_id"].to_numpy()
    start = leaves["start"].to_numpy()
    suffix_pos = start + leaves["anchor"].to_numpy()
    order = np.lexsort((suffix_pos, doc_id))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(run_starts(doc_id[order]) | run_starts(suffix_pos[order]))
    return rank


def _has_earlier_occurrence(group_ids: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose rank exceeds the minimum rank of their group."""
    min_rank = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_rank, group_ids, rank)
    return rank > min_rank[group_ids]


def split_duplicate_leaves(
    leaves: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate leaves on ``words``, returning the first occurrences and the later duplicates."""
    text_ids = pc.dictionary_encode(leaves["words"]).indices.to_numpy()
    is_duplicate = _has_earlier_occurrence(text_ids, _corpus_order(leaves))
    first_idx = np.flatnonzero(~is_duplicate)
    first_idx = first_idx[np.unique(text_ids[first_idx], return_index=True)[1]]
    return leaves.take(first_idx), leaves.filter(is_duplicate)


def _word_matrix(leaves: pa.RecordBatch, max_context: int, window: int) -> np.ndarray:
    """Encode leaves as rows of positive word IDs, aligning suffixes at column ``max_context``."""
    data = np.frombuffer(b"".join(leaves["words"].to_pylist()), np.uint8)
    offsets = np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    first_col = max_context - leaves["anchor"].to_numpy()[:, None]
    columns = np.arange(max_context + window, dtype=np.int32)
    mask = (columns >= first_col) & (
        columns < first_col + leaves["n_words"].to_numpy()[:, None]
    )
    matrix = np.zeros(mask.shape, np.int32)
    matrix[mask] = pc.dictionary_encode(words).indices.to_numpy() + 1
    return matrix


def find_later_repeats(
    leaves: pa.RecordBatch, window: int, seed: int
) -> pa.RecordBatch:
    """Return ``(doc_id, start, n_words)`` for spans whose windows all occur at an earlier leaf.

    Leaves under an internal node of depth ``d`` share a full window if they also match on the
    ``window - d`` words before the suffix. This is checked with a second tree, built from the
    reversed left contexts. Each span is extended in both directions within the bounds of its leaf.
    """
    max_context = window - seed
    word_ids = _word_matrix(leaves, max_context, window)
    tree = SuffixTree.of(word_ids[:, max_context:]).below(seed)
    context_tree = SuffixTree.of(word_ids[tree.leaves, :max_context][:, ::-1])
    context_pos = np.argsort(context_tree.leaves)
    rank = _corpus_order(leaves)[tree.leaves]

    is_duplicate = np.zeros((len(rank), max_context + 1), bool)
    for context_len in range(max_context + 1):
        node_ids = tree.nodes_at(window - context_len)
        context_ids = context_tree.nodes_at(context_len)[context_pos]
        window_ids = np.unique(
            node_ids * (len(rank) + 1) + context_ids, return_inverse=True
        )[1]
        is_duplicate[:, max_context - context_len] = _has_earlier_occurrence(
            window_ids, rank
        )

    rows, edges = np.nonzero(np.diff(is_duplicate, axis=1, prepend=False, append=False))
    leaf_idx = tree.leaves[rows[0::2]]
    starts = edges[0::2]
    stops = edges[1::2]
    suffix_pos = (leaves["start"].to_numpy() + leaves["anchor"].to_numpy())[leaf_idx]
    return pa.record_batch(
        {
            "doc_id": leaves["doc_id"].take(leaf_idx),
            "start": pa.array(suffix_pos - max_context + starts, pa.int32()),
            "n_words": pa.array(stops - 1 - starts + window, pa.int32()),
        }
    )
