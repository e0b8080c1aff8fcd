"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

1. Documents and items are split into overlapping passages of lower-case words and projected into a
   latent space fitted to their TF-IDF vectors with randomised SVD.
2. Item passages are clustered into cells. Within its input partition, each document passage is
   compared by cosine similarity with the item passages in its nearest cells. A similar pair becomes
   a candidate if it also shares enough of the item passage's weighted terms.
3. The full item is aligned with the document around each candidate. It counts as a leak if their
   longest common subsequence (LCS) meets a threshold, if it meets a lower threshold and the item's
   answer is also present, or if the item appears reordered. Otherwise, the candidate passage is
   aligned on its own to detect excerpts of long items.
4. Surrounding words can dilute a short item in a passage's embedding, increasingly so as more items
   share the space. Each item is therefore also looked up by its rarest words and aligned with
   windows sized to its length, as is every passage-length span of a longer item, at any offset.
   This lexical search is exact and applies no cosine threshold.

The corpus is never shuffled. Items are indexed in blocks of bounded size, which share one latent
space and are all searched in the same scan.
"""

import heapq
import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    pmod,
    xxhash64,
)

from rosterspark.llm.latent import (
    LatentSettings,
    LatentSpace,
    Passages,
    distinct_terms,
    fit_space,
    hashed_corpus,
    hashed_terms,
    term_weights,
)
from rosterspark.llm.scaling import materialize, materialize_sequentially
from rosterspark.llm.shared_arrays import SharedArrays
from rosterspark.llm.vector_cells import Cells, Filing
from rosterspark.llm.word_index import Probe, WordIndex
from rosterspark.llm.words import Words, iter_chunks

log = logging.getLogger(__name__)

_LEAKS_SCHEMA = """
    doc_id BIGINT, item_id BIGINT, position BIGINT, cosine DOUBLE, lcs_share DOUBLE,
    answer_found BOOLEAN"""
_PASSAGE_BATCH_SIZE = 16_384
_PAIR_BATCH_SIZE = 2_048
_TARGET_CACHE_SIZE = 512


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for candidate retrieval and leak detection.

    A candidate requires a latent cosine similarity of ``min_cosine`` and ``min_overlap`` of the
    item passage's squared term weights. A leak requires ``min_lcs`` of the item's words in order.
    If the answer is present, ``min_lcs_with_answer`` is enough, provided that at least
    ``min_words_with_answer`` words match. Items without an answer use their last ``closing_words``
    words instead. An item of any length also counts as leaked if ``min_excerpt_words`` words of any
    passage-length span appear in order within twice that length. So does an item with at least
    ``min_words_with_answer`` distinct trigrams, if ``min_lcs`` of them occur close together in any
    order.

    An item with fewer than ``min_words_with_answer`` distinct words is skipped as too generic if
    their total weight is below both ``min_information`` and the weight of one unseen word.

    Each passage is compared with the items in its ``n_probes`` nearest cells. A block holds about
    ``block_chars`` characters of items. One scan covers up to ``scan_chars`` characters, and its
    index uses roughly ten bytes per character on each executor's disk.

    The cosine threshold does not apply when the matching words fall within twice the item's length,
    or 1.25 times its length plus one passage, whichever is smaller. In that case ``min_overlap``
    applies only to matches shorter than ``min_words_with_answer``, which common words can produce
    by chance. If such a short match is spread over a wider window, it must also cover ``min_lcs``
    of the item's squared weights.
    """

    min_cosine: float = 0.4
    min_overlap: float = 0.3
    min_lcs: float = 0.7
    min_lcs_with_answer: float = 0.5
    min_words_with_answer: int = 12
    min_excerpt_words: int = 23
    closing_words: int = 3
    min_information: float = 16.0
    n_probes: int = 24
    block_chars: int = 2_000_000
    scan_chars: int = 500_000_000
    latent: LatentSettings = LatentSettings()


def _make_lcs_scorer(first: list) -> Callable[[list], int]:
    """Return an ``lcs_length`` function that reuses precomputed bit masks for ``first``."""
    position_masks = {}
    full_mask = (1 << len(first)) - 1
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position

    def score(second: list) -> int:
        row = full_mask
        for mask in filter(None, map(position_masks.get, second)):
            matched = row & mask
            row = ((row + matched) | (row - matched)) & full_mask
        return len(first) - row.bit_count()

    return score


def lcs_length(first: list, second: list) -> int:
    """Return the longest common subsequence length, using bit vectors (Crochemore et al., 2001)."""
    return _make_lcs_scorer(first)(second)


def _shared_term_mask(terms: np.ndarray, other_terms: np.ndarray) -> np.ndarray:
    """Return a mask of the terms that also occur in the same row of ``other_terms``."""
    min_dtype = np.min_scalar_type(max(terms.max(), other_terms.max()))
    columns = terms.T.astype(min_dtype, order="C")
    mask = np.zeros(terms.T.shape, bool)
    for column in other_terms.T.astype(min_dtype, order="C"):
        mask |= columns == column
    return mask.T


def _best_window(
    scorer: Callable[[list], int], words: list, span: int, min_score: int
) -> int | None:
    """Return the end of the first best window of up to ``span`` words, or None below ``min_score``.

    Uses branch and bound: adding words never lowers the score, so scoring a range of windows as a
    whole gives an upper bound before the range is bisected.
    """

    def score_range(first_end: int, last_end: int) -> tuple[int, int, int]:
        return -scorer(words[max(first_end - span, 0) : last_end]), first_end, last_end

    heap = [score_range(1, len(words))]
    while -heap[0][0] >= min_score:
        _, first_end, last_end = heapq.heappop(heap)
        if first_end == last_end:
            return last_end
        middle = (first_end + last_end) // 2
        heapq.heappush(heap, score_range(first_end, middle))
        heapq.heappush(heap, score_range(middle + 1, last_end))
    return None


def _weighted_overlap(words: list, weights: np.ndarray, window: list) -> float:
    """Return the fraction of the words' squared weights covered by ``window``."""
    squares = weights**2
    present = list(map(set(window).__contains__, words))
    return squares[present].sum() / squares.sum() if squares.any() else 1.0


def _contains_sequence(words: list, phrase: list) -> bool:
    return any(
        words[i : i + len(phrase)] == phrase
        for i, word in enumerate(words)
        if word == phrase[0]
    )


def _slice_with_margin(
    document: np.ndarray, start: int, length: int, margin: int
) -> list[int]:
    return document[max(start - margin, 0) : max(start + length + margin, 0)].tolist()


def _trigrams(words: list[int]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:]))


def _generic_item_mask(
    texts: pa.Array, weights: np.ndarray, settings: LeakSettings
) -> np.ndarray:
    """Return a mask of the items generic enough to match unrelated text by chance."""
    words = Words.normalised(texts)
    terms = hashed_terms(words.hashes, settings.latent).astype(np.int64)
    item_idx, term_idx = np.divmod(
        np.unique(words.owner * len(weights) + terms), len(weights)
    )
    is_short = (
        np.bincount(item_idx, minlength=len(texts)) < settings.min_words_with_answer
    )
    information = np.bincount(item_idx, weights[term_idx], len(texts))
    return is_short & (information < min(settings.min_information, weights.max()))


class _PackedWordHashes:
    """Word hashes for multiple texts, stored in one flat array and returned as lists."""

    def __init__(self, words: Words):
        self._hashes = words.hashes
        self._offsets = words.offsets

    def part(self, text: int, start: int, length: int) -> list[int]:
        return self._hashes[self._offsets[text] + start : self._offsets[text + 1]][
            :length
        ].tolist()

    def __getitem__(self, text: int) -> list[int]:
        return self._hashes[self._offsets[text] : self._offsets[text + 1]].tolist()


class _Alignment(NamedTuple):
    lcs_share: float
    answer_found: bool
    is_leak: bool
    # Whether the matched words are too numerous or too rare to occur in a wide window by chance.
    is_telling: bool


class _Target(NamedTuple):
    """A lexical search target covering an item's words from offset ``start``."""

    probe: Probe
    lcs_length: Callable[[list], int]
    item: int
    start: int
    is_excerpt: bool


class _SearchModel(NamedTuple):
    """The latent space and cells shared by all item blocks."""

    space: LatentSpace
    cells: Cells


class _ItemIndex:
    """An index over one block of benchmark items, used to search document chunks."""

    def __init__(
        self,
        items: pa.Table,
        model: _SearchModel,
        weights: np.ndarray,
        settings: LeakSettings,
    ):
        words = Words.normalised(items["text"].combine_chunks())
        self.settings, self.weights = settings, weights
        self.ids = items["item_id"].combine_chunks()
        self.items = _PackedWordHashes(words)
        self.answers = _PackedWordHashes(
            Words.normalised(items["answer"].combine_chunks())
        )
        self.passages = Passages(words, settings.latent)
        self.terms = distinct_terms(self.passages.terms())
        squares = weights[self.terms] ** 2
        self.term_shares = squares / squares.sum(axis=1, keepdims=True)
        self.filing = model.cells.file(model.space.embed_all(self.passages))
        self.targets = np.array(
            [t for item in range(len(items)) for t in self._targets(item)]
        )
        self.word_index = WordIndex(
            [self._probe(*spec) for spec in self.targets.tolist()]
        )

    def _terms_of(self, words: list[int]) -> np.ndarray:
        return hashed_terms(np.array(words, np.uint64), self.settings.latent)

    def _rarity(self, words: list[int]) -> np.ndarray:
        return self.weights[self._terms_of(words)]

    def _slack(self, n_words: int) -> int:
        return 2 * self.settings.latent.stride + n_words // 4

    def _whole(self, item_words: list[int]) -> Probe:
        """Build a full-item probe requiring the fewest matching words that can count as a leak."""
        settings, n_words = self.settings, len(item_words)
        ratios = np.arange(n_words + 1) / max(n_words, 1)
        n_without_answer, n_with_answer = np.searchsorted(
            ratios, [settings.min_lcs, settings.min_lcs_with_answer]
        )
        min_matches = max(
            min(n_without_answer, max(n_with_answer, settings.min_words_with_answer)), 1
        )
        span = n_words + min(n_words, self._slack(n_words))
        return Probe(item_words, self._rarity(item_words), int(min_matches), span)

    def _targets(self, item: int) -> Iterator[tuple[int, int, bool]]:
        """Yield a full-item target, then excerpt targets covering every passage-length span."""
        n_words = len(self.items[item])
        stride = self.settings.latent.stride
        yield item, 0, False
        if n_words >= self.settings.min_excerpt_words:
            for start in range(0, max(n_words - 2 * stride, 0) + 1, stride):
                yield item, start, True

    def _probe(self, item: int, start: int, is_excerpt: bool) -> Probe:
        if not is_excerpt:
            return self._whole(self.items[item])
        stride = self.settings.latent.stride
        excerpt = self.items.part(item, start, 3 * stride - 1)
        return Probe(
            excerpt, self._rarity(excerpt), self.settings.min_excerpt_words, 4 * stride
        )

    @cached_property
    def _target(self) -> Callable[[int], _Target]:
        """A lookup of targets by index, backed by a per-task LRU cache."""

        def build_target(target_idx: int) -> _Target:
            spec = self.targets[target_idx].tolist()
            probe = self._probe(*spec)
            return _Target(probe, _make_lcs_scorer(probe.words), *spec)

        return lru_cache(_TARGET_CACHE_SIZE)(build_target)

    def candidates(
        self, passages: Passages, first: int, cell_assignments: Filing
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage, item passage, cosine)`` candidates for the batch at offset ``first``."""
        for rows, queries, cosines in self.filing.close_pairs(
            cell_assignments, self.settings.min_cosine
        ):
            for offset in range(0, len(rows), _PAIR_BATCH_SIZE):
                row, query, cosine = (
                    a[offset : offset + _PAIR_BATCH_SIZE]
                    for a in (rows, queries, cosines)
                )
                present = _shared_term_mask(
                    self.terms[query], passages.terms(first + row)
                )
                overlap = (self.term_shares[query] * present).sum(axis=1)
                mask = overlap >= self.settings.min_overlap
                yield from zip(first + row[mask], query[mask], cosine[mask].tolist())

    def _is_reordered(self, item_words: list[int], window: list[int]) -> bool:
        trigrams = _trigrams(item_words)
        settings = self.settings
        is_long = len(trigrams) >= settings.min_words_with_answer
        return is_long and len(trigrams & _trigrams(window)) >= settings.min_lcs * len(
            trigrams
        )

    def _align(self, document: np.ndarray, position: int, item: int) -> _Alignment:
        """Align a full item with the document window starting near ``position``."""
        item_words = self.items[item]
        settings = self.settings
        answer = self.answers[item] or item_words[-settings.closing_words :]
        window = _slice_with_margin(
            document,
            position,
            len(item_words) + len(answer),
            self._slack(len(item_words)),
        )
        n_matched = lcs_length(item_words, window)
        answer_found = _contains_sequence(window, answer)
        lcs_share = n_matched / len(item_words)
        has_answer_support = (
            answer_found and n_matched >= settings.min_words_with_answer
        )
        threshold = (
            settings.min_lcs_with_answer if has_answer_support else settings.min_lcs
        )
        is_significant = (
            n_matched >= settings.min_words_with_answer
            or _weighted_overlap(item_words, self._rarity(item_words), window)
            >= settings.min_lcs
        )
        if lcs_share < threshold and self._is_reordered(item_words, window):
            return _Alignment(lcs_share, answer_found, is_leak=True, is_telling=True)
        return _Alignment(
            lcs_share, answer_found, lcs_share >= threshold, is_significant
        )

    def _is_excerpt(self, document: np.ndarray, position: int, query: int) -> bool:
        """Check whether an item passage occurs in the document starting near ``position``."""
        stride = self.settings.latent.stride
        start = self.passages.start[query]
        excerpt = self.items.part(self.passages.owner[query], start, 2 * stride)
        window = _slice_with_margin(document, position, len(excerpt), stride)
        return lcs_length(excerpt, window) >= self.settings.min_excerpt_words

    def _in_order(self, target: _Target, window: list[int]) -> int:
        """Return the LCS length of the probe and window, or 0 for a short match of common words."""
        probe = target.probe
        n_matched = target.lcs_length(window)
        settings = self.settings
        is_short = probe.needed <= n_matched < settings.min_words_with_answer
        if (
            is_short
            and _weighted_overlap(probe.words, probe.rarity, window)
            < settings.min_overlap
        ):
            return 0
        return n_matched

    def _locate(self, target: _Target, region: list[int]) -> tuple[int, int] | None:
        """Return the match's end offsets in the probe and the region, or None if nothing matches."""
        probe = target.probe
        passage_length = 2 * self.settings.latent.stride
        end = _best_window(
            partial(self._in_order, target), region, probe.span, probe.needed
        )
        if end is None:
            return None
        if not target.is_excerpt:
            return len(probe.words), end
        for probe_end in range(probe.needed, len(probe.words) + 1):
            scorer = partial(
                lcs_length, probe.words[max(probe_end - passage_length, 0) : probe_end]
            )
            if end := _best_window(scorer, region, probe.span, probe.needed):
                return probe_end, end
        return None

    def _looked_up(
        self, words: Words, best_matches: dict, space: LatentSpace
    ) -> Iterator[tuple[int, int, tuple]]:
        """Yield ``(row, item, match)`` for word index hits that may improve ``best_matches``."""
        for target_idx, row, start, stop in self.word_index.regions(words):
            target = self._target(target_idx)
            if (existing := best_matches.get((row, target.item))) and (
                target.is_excerpt or existing[0] == 1
            ):
                continue
            document = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            region = document[start:stop].tolist()
            if not (end_offsets := self._locate(target, region)):
                continue
            n_words, end = end_offsets
            position = start + end - n_words - target.start
            lcs_share, answer_found, is_leak, _ = self._align(
                document, position, target.item
            )
            if is_leak or target.is_excerpt:
                sequences = target.probe.words[:n_words], region[:end][-n_words:]
                cosine = space.cosine(*map(self._terms_of, sequences))
                yield row, target.item, (
                    lcs_share,
                    answer_found,
                    cosine,
                    max(position, 0),
                )

    def leaks(
        self,
        words: Words,
        passages: Passages,
        candidates: list[tuple],
        space: LatentSpace,
    ) -> list[tuple]:
        """Return the best alignment for each leaked item in each row of a chunk."""
        alignments, best_matches = {}, {}
        for passage, query, cosine in candidates:
            row, item = passages.owner[passage], self.passages.owner[query]
            position = int(passages.start[passage] - self.passages.start[query])
            document = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            # Cache alignments, since a long item's passages all map to the same few positions.
            if (row, item, position) not in alignments:
                alignments[row, item, position] = self._align(document, position, item)
            lcs_share, answer_found, is_leak, is_significant = alignments[
                row, item, position
            ]
            if (
                is_leak
                and is_significant
                or self._is_excerpt(document, passages.start[passage], query)
            ):
                match = (lcs_share, answer_found, cosine, max(position, 0))
                best_matches[row, item] = max(
                    match, best_matches.get((row, item), match)
                )
        for row, item, match in self._looked_up(words, best_matches, space):
            if match[0] > best_matches.get((row, item), (0,))[0]:
                best_matches[row, item] = match
        return [
            (row, self.ids[item].as_py(), position, cosine, lcs_share, answer_found)
            for (row, item), (
                lcs_share,
                answer_found,
                cosine,
                position,
            ) in best_matches.items()
        ]


def _search_chunk(
    chunk: pa.RecordBatch,
    model: _SearchModel,
    indexes: list[_ItemIndex],
    settings: LeakSettings,
) -> Iterator[tuple]:
    """Yield a chunk's leaks across all item blocks, splitting and embedding its documents once."""
    words = Words.normalised(chunk["text"])
    passages = Passages(words, settings.latent)
    candidates = [[] for _ in indexes]
    for offset in range(0, len(passages), _PASSAGE_BATCH_SIZE):
        batch_range = range(len(passages))[offset : offset + _PASSAGE_BATCH_SIZE]
        cell_assignments = model.cells.file(
            model.space.embed_all(passages, batch_range), settings.n_probes
        )
        for index, block_candidates in zip(indexes, candidates):
            block_candidates += index.candidates(passages, offset, cell_assignments)
    for index, block_candidates in zip(indexes, candidates):
        for row, *leak in index.leaks(words, passages, block_candidates, model.space):
            yield chunk["doc_id"][row].as_py(), *leak


def _scan(
    batches: Iterator[pa.RecordBatch],
    shared: list[SharedArrays],
    settings: LeakSettings,
) -> Iterator[pa.RecordBatch]:
    model, *indexes = (arrays.open() for arrays in shared)
    types = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.bool_()]
    names = [column.split()[0] for column in _LEAKS_SCHEMA.split(",")]
    for chunk in iter_chunks(batches):
        if leaks := list(_search_chunk(chunk, model, indexes, settings)):
            yield pa.record_batch(list(map(pa.array, zip(*leaks), types)), names)


class LeakSearch:
    """Search ``docs`` for ``benchmark`` items with ``item_id``, ``text`` and optional ``answer``.

    Texts are searched in full, regardless of length. Null texts and texts without words match
    nothing. Items are deduplicated, null ids are preserved, and other columns are ignored. If
    either input is empty, the result is empty.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        settings: LeakSettings = LeakSettings(),
    ):
        self._texts = docs.select(col("doc_id").cast("long"), "text")
        self._settings = settings
        self._hashed = hashed_corpus(self._texts, settings.latent)
        self._weights = term_weights(self._hashed, settings.latent)
        answer = col("answer") if "answer" in benchmark.columns else lit(None)
        self._items = benchmark.select(
            col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
        )

    def common_items(self) -> DataFrame:
        """Return the items excluded from the search because they could match any text by chance."""
        return self._distinct_items(common=True)

    def _distinct_items(self, common: bool) -> DataFrame:
        is_common = partial(
            _generic_item_mask, weights=self._weights, settings=self._settings
        )
        return self._items.distinct().mapInArrow(
            lambda batches: (
                c.filter(is_common(c["text"]) == common) for c in iter_chunks(batches)
            ),
            self._items.schema,
        )

    def leaks(self) -> DataFrame:
        """Return one row per ``docs`` row and item found in it, whether full, reordered or excerpted.

        Each row has both ids, the item's approximate word ``position``, the latent ``cosine``
        similarity at that position, the fraction of its words matched in order (``lcs_share``),
        and ``answer_found``.
        """
        spark = self._texts.sparkSession
        settings = self._settings
        n_chars = self._items.agg(
            F.sum(F.length(concat_ws("", "text", "answer")))
        ).first()[0]
        n_blocks = math.ceil((n_chars or 0) / settings.block_chars)
        blocks = self._blocks(n_blocks)
        if (first_block := next(blocks, None)) is None:
            return spark.createDataFrame([], _LEAKS_SCHEMA)
        model = self._fit(first_block, n_blocks)
        indexes = (
            _ItemIndex(b, model, self._weights, settings)
            for b in chain([first_block], blocks)
        )
        shared_model = SharedArrays(spark, model)
        shared_indexes = (SharedArrays(spark, i) for i in indexes)

        def iter_scans() -> Iterator[DataFrame]:
            while index_batch := list(
                islice(shared_indexes, -(-settings.scan_chars // settings.block_chars))
            ):
                scan = partial(
                    _scan, shared=[shared_model, *index_batch], settings=settings
                )
                yield self._texts.mapInArrow(scan, _LEAKS_SCHEMA)

        return materialize_sequentially(iter_scans())

    def _blocks(self, n_blocks: int) -> Iterator[pa.Table]:
        """Yield distinct, non-generic items in hash-partitioned blocks, collected one at a time."""
        partitioned_df = self._items.withColumn(
            "block", pmod(xxhash64("*"), lit(max(n_blocks, 1)))
        )
        if n_blocks > 1:
            partitioned_df = materialize(
                partitioned_df.repartitionByRange(n_blocks, "block")
            )
        for block in range(n_blocks):
            items = partitioned_df.filter(col("block") == block).distinct().toArrow()
            is_common = _generic_item_mask(
                items["text"].combine_chunks(), self._weights, self._settings
            )
            if is_common.any():
                log.warning(
                    "%d benchmark items are too common to search for", is_common.sum()
                )
            if len(items := items.filter(pa.array(~is_common))):
                yield items.sort_by(
                    [(name, "ascending") for name in items.column_names]
                )

    def _fit(self, items: pa.Table, n_blocks: int) -> _SearchModel:
        """Fit the latent space on all documents and items, and the cell centroids on one block."""
        latent = self._settings.latent
        passages = Passages(Words.normalised(items["text"].combine_chunks()), latent)
        space = fit_space(
            self._hashed, self._distinct_items(common=False), self._weights, latent
        )
        vectors = space.embed_all(passages)
        return _SearchModel(
            space, Cells.fit(vectors, n_blocks * len(vectors), self._settings.n_probes)
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Find benchmark items that leaked into ``docs``. See ``LeakSearch.leaks``."""
    return LeakSearch(docs, benchmark, settings).leaks()


def flag_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, leaked ``item_ids`` and maximum ``lcs_share`` per ``docs`` row.

    Rows with the same ``doc_id``, including null, count as one document and get the same result.
    """
    leak_summary_df = leaks.groupBy(col("doc_id").alias("leaking_id")).agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        F.max("lcs_share").alias("lcs_share"),
    )
    joined_df = docs.select("doc_id").join(
        leak_summary_df, expr("doc_id <=> leaking_id"), "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "lcs_share IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "lcs_share",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` appears in ``leaks``, keeping all columns."""
    leak_ids_df = leaks.select("doc_id").distinct()
    return docs.join(
        leak_ids_df, docs["doc_id"].eqNullSafe(leak_ids_df["doc_id"]), "left_anti"
    )
