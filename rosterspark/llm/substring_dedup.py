"""Exact substring deduplication using prefix-partitioned suffix trees.

A corpus's suffix tree is too large for one node, so it is built as subtrees (Mansour et al., 2011):

1. Count the prefixes of the suffixes, extending any hot prefix (one shared by too many suffixes)
   word by word. Pack the resulting variable-length prefixes into groups that fit in memory.
2. Shuffle suffixes by group and build each group's subtree from the actual words. Oversized groups
   are repartitioned by a longer prefix.
3. Read repeats from the deep internal nodes of each subtree, then merge them into maximal spans
   per document.

The trees are sparse. Each window of words is represented by the suffix starting at its minimizer,
the ``seed``-word n-gram with the lowest hash (Roberts et al., 2004). Identical windows select the
same minimizer, so no repeat is missed. Adjacent windows usually share a suffix, so about three
copies of the text are shuffled rather than ``window`` copies. Hashes and counts only affect
partitioning: the result is exact under any settings.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from rosterspark.llm.scaling import materialize, shuffle_partitions
from rosterspark.llm.suffix_tree import split_duplicate_leaves, find_later_repeats
from rosterspark.llm.words import (
    Words,
    chunk_slices,
    iter_chunks,
    mix64,
    lengths_to_offsets,
    run_starts,
)
from rosterspark.session import distribute_library

_LEAF_SCHEMA = (
    "group BIGINT, doc_id BIGINT, start INT, n_words INT, anchor INT, words BINARY"
)
# Holds repeated spans, with the size of the subtree that found them, and leaves to repartition.
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(("start", "n_words", "subtree_leaves", "anchor"), pa.int32()),
        "words": pa.binary(),
    }
)
_DEDUP_RESULT_SCHEMA = "text STRING, n_words BIGINT, n_removed BIGINT, repeats ARRAY<STRUCT<start: INT, end: INT>>"

# Hash partitioning only balances load over many small keys, both within groups and within tasks.
_PREFIXES_PER_GROUP = 32
_GROUPS_PER_TASK = 6
# Prefix counts are quantized into this many steps up to the hot-prefix threshold.
_COUNT_STEPS = 16


@dataclass(frozen=True)
class TreeLayout:
    """Partitioning settings. None of them changes the result.

    ``group_size`` is the number of suffixes per subtree, at about 2 KB of memory each; a group of
    more than twice that size is repartitioned. At most ``max_prefixes`` hot prefixes of each length
    are broadcast, at 8 bytes each, and less frequent ones are handled by that repartitioning.
    Groups are built in ``waves`` passes, each of which scans the corpus once and cleans up its
    shuffle files before the next.
    """

    seed: int = 5
    group_size: int = 32_768
    max_prefixes: int = 1 << 20
    waves: int = 2


@dataclass(frozen=True)
class PrefixPlan:
    """The hashes of the crowded prefixes of one word, two words and so on, each list sorted."""

    crowded: tuple[np.ndarray, ...]
    n_groups: int

    def is_crowded(self, length: int, prefixes: np.ndarray) -> np.ndarray:
        hot_hashes = self.crowded[length - 1]
        return np.searchsorted(hot_hashes, prefixes, "right") > np.searchsorted(
            hot_hashes, prefixes
        )

    def shortest_prefixes(
        self, words: Words, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-hot prefix, and indices of those with none in the seed."""
        prefix = np.zeros(len(starts), np.uint64)
        unresolved = np.arange(len(starts))
        for length in range(1, len(self.crowded) + 1):
            prefix[unresolved] = words.ngrams(length, starts[unresolved])
            unresolved = unresolved[self.is_crowded(length, prefix[unresolved])]
        return prefix, unresolved


def _anchor_runs(words: Words, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Return each minimizer's position, first window and number of windows."""
    minimizers = words.ngrams(seed) << 32 | np.arange(len(words), dtype=np.uint64)
    n_covered, n_seeds = 1, window - seed + 1
    while n_covered < n_seeds:
        step = min(n_covered, n_seeds - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    windows = np.flatnonzero(words.remaining >= window)
    anchor = minimizers[windows].astype(np.uint32).astype(np.int64)
    runs = np.flatnonzero(run_starts(anchor))
    return anchor[runs], windows[runs], np.diff(runs, append=len(windows))


def _count_prefixes(
    batches: Iterator[pa.RecordBatch], window: int, seed: int, step: int
) -> Iterator[pa.RecordBatch]:
    """Count the selected suffixes by prefix, for each prefix length up to ``seed``.

    Counts are stochastically rounded to a multiple of ``step``. This keeps their sums unbiased
    and drops most rare prefixes before the shuffle.
    """
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        anchors = _anchor_runs(words, window, seed)[0]
        rng = np.random.default_rng(int(words.hashes.sum()))
        for length in range(1, seed + 1):
            prefix, count = np.unique(words.ngrams(length, anchors), return_counts=True)
            count = (count + rng.integers(step, size=len(count))) // step * step
            columns = [np.full(len(count), length), prefix.view(np.int64), count]
            yield pa.record_batch(columns, ["length", "prefix", "count"]).filter(
                count > 0
            )


def plan_prefixes(
    texts: DataFrame, window: int, seed: int, layout: TreeLayout
) -> PrefixPlan:
    """Find the hot prefixes and choose the number of groups."""
    distribute_library(texts.sparkSession)
    threshold = layout.group_size / _PREFIXES_PER_GROUP
    count_prefixes = partial(
        _count_prefixes,
        window=window,
        seed=seed,
        step=math.ceil(threshold / _COUNT_STEPS),
    )
    counts = texts.mapInArrow(
        count_prefixes, "length BIGINT, prefix BIGINT, count BIGINT"
    )
    counts = materialize(
        counts.groupBy("length", "prefix").agg(F.sum("count").alias("count"))
    )
    n_suffixes = (
        counts.groupBy("length")
        .agg(F.sum("count").alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )
    n_suffixes = n_suffixes or 0
    hot_prefixes = counts.where(
        col("count") > max(threshold, n_suffixes / layout.max_prefixes)
    ).toArrow()
    length = hot_prefixes["length"].to_numpy()
    prefix = hot_prefixes["prefix"].to_numpy().view(np.uint64)
    min_groups = (
        _GROUPS_PER_TASK * layout.waves * shuffle_partitions(texts.sparkSession)
    )
    return PrefixPlan(
        crowded=tuple(np.sort(prefix[length == n]) for n in range(1, seed + 1)),
        n_groups=max(math.ceil(n_suffixes / layout.group_size), min_groups),
    )


def _partition_suffixes(
    words: Words, window: int, plan: PrefixPlan
) -> tuple[np.ndarray, ...]:
    """Return the group, anchor, start position and length of every leaf.

    If the entire seed is a hot prefix, each window becomes a separate suffix keyed by all of its
    words. This avoids skew by partitioning a common phrase on its surrounding context.
    """
    anchor, start, n_windows = _anchor_runs(words, window, len(plan.crowded))
    prefix, hot_idx = plan.shortest_prefixes(words, anchor)
    hot_windows = np.flatnonzero(
        words.covered(start[hot_idx], start[hot_idx] + n_windows[hot_idx])
    )
    per_anchor = (prefix, anchor, start, n_windows + window - 1)
    per_window = (
        words.ngrams(window, hot_windows),
        hot_windows,
        hot_windows,
        np.full(len(hot_windows), window),
    )
    prefix, *rest = (
        np.concatenate([np.delete(a, hot_idx), b])
        for a, b in zip(per_anchor, per_window)
    )
    return (prefix % plan.n_groups).astype(np.int64), *rest


def _emit_leaves(
    batches: Iterator[pa.RecordBatch],
    window: int,
    plan: Broadcast,
    wave: int,
    waves: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the leaves of the groups assigned to ``wave``."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        partitioned = _partition_suffixes(words, window, plan.value)
        group, anchor, start, n_words = (
            column[partitioned[0] % waves == wave] for column in partitioned
        )
        text, bounds = words.spaced()
        slices = map(slice, bounds[start].tolist(), bounds[start + n_words].tolist())
        doc_idx = np.searchsorted(words.offsets, start, "right") - 1
        leaves = {
            "group": group,
            "doc_id": chunk["doc_id"].take(doc_idx),
            "start": pa.array(start - words.offsets[doc_idx], pa.int32()),
            "n_words": pa.array(n_words, pa.int32()),
            "anchor": pa.array(anchor - start, pa.int32()),
            "words": pa.array([text[span] for span in slices], pa.binary()),
        }
        yield from _deduplicate_leaf_batches(
            pa.record_batch(leaves), plan.value.n_groups
        )


def _deduplicate_leaf_batches(
    leaves: pa.RecordBatch, n_groups: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct leaves, then their duplicates with ``words`` set to null.

    Duplicates need no tree search, so they can be assigned to any group.
    """
    distinct, duplicates = split_duplicate_leaves(leaves)
    position_hash = mix64(duplicates["doc_id"].to_numpy()) ^ mix64(
        duplicates["start"].to_numpy()
    )
    duplicates = duplicates.set_column(
        0, "group", pa.array(position_hash % n_groups, pa.int64())
    )
    yield distinct
    yield duplicates.set_column(5, "words", pa.nulls(len(duplicates), pa.binary()))


def _regroup(
    batches: Iterator[pa.RecordBatch], length: int, window: int, n_groups: int
) -> Iterator[pa.RecordBatch]:
    """Regroup leaves by a ``length``-word prefix, with one leaf per window at full window length."""
    for leaves in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["words"])
    ):
        words = Words.of(leaves["words"])
        anchor = words.offsets[:-1] + leaves["anchor"].to_numpy()
        if length == window:
            anchor, (text, bounds) = (
                np.flatnonzero(words.remaining >= window),
                words.spaced(),
            )
            leaf_idx = words.owner[anchor]
            start = (
                leaves["start"].to_numpy()[leaf_idx] + anchor - words.offsets[leaf_idx]
            )
            slices = map(
                slice, bounds[anchor].tolist(), bounds[anchor + window].tolist()
            )
            int_columns = (
                start,
                np.full(len(leaf_idx), window),
                np.zeros_like(leaf_idx),
            )
            columns = [
                leaves["doc_id"].take(leaf_idx),
                *int_columns,
                [text[span] for span in slices],
            ]
            leaves = pa.record_batch(columns, leaves.schema)
        group = pa.array(mix64(words.ngrams(length, anchor)) % n_groups, pa.int64())
        regrouped = pa.record_batch(
            [group, *leaves.columns], ["group", *leaves.column_names]
        )
        yield from _deduplicate_leaf_batches(regrouped, n_groups)


def _to_result_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    by_name = dict(zip(rows.column_names, rows.columns))
    columns = [
        by_name.get(field.name, pa.nulls(len(rows), field.type))
        for field in _SEARCH_RESULT_SCHEMA
    ]
    return pa.record_batch(columns, _SEARCH_RESULT_SCHEMA)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into batches of about ``n_rows`` rows."""
    while buffered := list(islice(batches, 1)):
        while sum(map(len, buffered)) < n_rows and (
            fetched := list(islice(batches, 1))
        ):
            buffered += fetched
        yield pa.concat_batches(buffered)


def _search_groups(
    leaves: DataFrame, window: int, seed: int, capacity: int, is_last: bool = False
) -> DataFrame:
    """Search each group for repeated spans.

    Unless ``is_last`` is set, a group with more than ``capacity`` distinct leaves is returned for
    repartitioning instead.
    """

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        coalesced = _coalesce_batches(iter(batches), capacity)
        for batch in coalesced:
            yield _to_result_batch(batch.filter(batch["words"].is_null()))
            distinct, duplicates = split_duplicate_leaves(
                pa.concat_batches([*buffered, batch.drop_null()])
            )
            buffered = [distinct]
            yield _to_result_batch(duplicates.drop_columns("words"))
            if len(distinct) > capacity and not is_last:
                yield from map(_to_result_batch, chain(buffered, coalesced))
                return
        repeats = find_later_repeats(buffered[0], window, seed)
        subtree_size = pa.array(np.full(len(repeats), len(buffered[0]), np.int32))
        yield _to_result_batch(repeats.append_column("subtree_leaves", subtree_size))

    return materialize(
        leaves.groupBy("group").applyInArrow(
            search_group, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )
    )


def _search_wave(
    leaves: DataFrame, window: int, seed: int, layout: TreeLayout
) -> Iterator[DataFrame]:
    """Search the planned groups, repartitioning oversized ones by full seed, then by full window.

    Leaves that can match each other share these prefixes, so they stay in the same group. Distinct
    windows hash evenly, so no group is oversized after the final repartition.
    """
    n_tasks = shuffle_partitions(leaves.sparkSession)
    capacity = 2 * layout.group_size
    result = _search_groups(leaves, window, seed, capacity)
    for length in sorted({seed, window}):
        overflow = result.where("words IS NOT NULL").drop("subtree_leaves")
        leaves_per_row = col("n_words") - window + 1 if length == window else lit(1)
        if not (n_leaves := overflow.agg(F.sum(leaves_per_row)).first()[0]):
            break
        yield result.where("words IS NULL")
        n_groups = max(math.ceil(n_leaves / layout.group_size), n_tasks)
        regroup = partial(_regroup, length=length, window=window, n_groups=n_groups)
        regrouped = overflow.mapInArrow(regroup, _LEAF_SCHEMA)
        result = _search_groups(
            regrouped, window, seed, capacity, is_last=length == window
        )
    yield result


def find_repeated_spans(
    docs: DataFrame, window: int = 20, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Return ``(doc_id, start, n_words)`` spans that cover exactly the repeated windows.

    Spans may overlap. ``subtree_leaves`` is the size of the subtree that found the span, or null
    if the span duplicates an entire leaf.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    seed = min(layout.seed, window)
    plan = docs.sparkSession.sparkContext.broadcast(
        plan_prefixes(texts, window, seed, layout)
    )
    results = []
    for wave in range(layout.waves):
        emit = partial(
            _emit_leaves, window=window, plan=plan, wave=wave, waves=layout.waves
        )
        results += _search_wave(
            texts.mapInArrow(emit, _LEAF_SCHEMA), window, seed, layout
        )
    return reduce(DataFrame.union, results).drop("anchor", "words")


def _remove_chunk_spans(texts: pa.Array, stretches: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    spans = stretches.flatten()
    doc_idx = np.repeat(np.arange(len(texts)), stretches.value_lengths().fill_null(0))
    start = words.offsets[doc_idx] + spans.field("start").to_numpy()
    doc_end = words.offsets[doc_idx + 1]
    end = start + spans.field("n_words").to_numpy()
    is_removed = words.covered(np.minimum(start, doc_end), np.minimum(end, doc_end))

    is_run_start = run_starts(is_removed) | run_starts(words.owner)
    first = np.flatnonzero(is_removed & is_run_start)
    last = np.flatnonzero(is_removed & np.roll(is_run_start, -1))
    doc_idx = words.owner[first]
    next_word = np.append(words.starts, len(words.data))[last + 1]
    drop_mask = np.zeros(len(words.data), bool)
    for a, b in zip(
        words.starts[first], np.minimum(next_word, words.text_bounds[doc_idx + 1])
    ):
        drop_mask[a:b] = True
    text_ranges = map(slice, words.text_bounds[:-1], words.text_bounds[1:] - 1)
    deduplicated = [
        words.data[part][~drop_mask[part]].tobytes() for part in text_ranges
    ]

    span_bounds = [
        pa.array(pos - words.offsets[doc_idx], pa.int32()) for pos in (first, last + 1)
    ]
    repeats = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts))),
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
    )
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    text = pa.array(deduplicated, pa.binary(), mask=is_null).view(pa.string())
    return pa.StructArray.from_arrays(
        [text, words.counts, words.count_per_text(is_removed), repeats],
        ["text", "n_words", "n_removed", "repeats"],
    )


def _remove_spans(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_chunk_spans(texts[r], stretches[r]) for r in chunk_slices(texts)]
    )


def remove_repeats(
    docs: DataFrame, window: int = 20, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Remove every word in a ``window``-word sequence that also starts at an earlier position.

    Earlier means a smaller ``doc_id``, or a lower offset in the same document, in the original
    input. Returns one row per input row: ``doc_id``, the ``text`` without those words and their
    trailing whitespace, its original ``n_words``, ``n_removed``, and the maximal ``repeats`` as
    half-open ranges of word positions. Other columns are ignored.

    Null, empty or short text is returned unchanged, as are rows with a null ``doc_id``, which
    cannot be ordered. Rows sharing a ``doc_id`` are treated as one document: they are not
    deduplicated against each other, and the same positions are removed from each. Each text is
    processed in full by a single task, regardless of length. Empty input returns no rows.
    """
    spans_by_doc = (
        find_repeated_spans(docs, window, layout)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "n_words")).alias("stretches"))
    )
    docs_with_spans = docs.select("doc_id", "text").join(spans_by_doc, "doc_id", "left")
    deduplicated = arrow_udf(_remove_spans, _DEDUP_RESULT_SCHEMA)("text", "stretches")
    return docs_with_spans.select("doc_id", deduplicated.alias("cut")).select(
        "doc_id", "cut.*"
    )
