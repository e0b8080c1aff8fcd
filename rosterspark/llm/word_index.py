"""Find candidate regions for approximate matches of a word sequence, using its rarest words."""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rosterspark.llm.words import Words, lengths_to_offsets, run_starts, expand_runs

_MAX_HITS_PER_BATCH = 1 << 17
_MIN_ANCHORS = 3


class Probe(NamedTuple):
    """A query that matches when ``needed`` of its ``words`` occur in a window of ``span`` words."""

    words: list[int]
    rarity: np.ndarray
    needed: int
    span: int


class WordIndex:
    """A prefix filter (Chaudhuri et al., 2006) with no false negatives.

    If ``m`` of a probe's words are dropped, a match still contains ``needed - m`` of the remaining
    words, called anchors. Dropping the most frequent words avoids nearly all the work.
    """

    def __init__(self, probes: Sequence[Probe]):
        min_overlap = np.array([probe.needed for probe in probes])
        self.quorum = np.minimum(
            min_overlap, np.maximum(min_overlap // 4, _MIN_ANCHORS)
        )
        self.span = np.array([probe.span for probe in probes])
        anchors = [
            Counter(
                probe.words[i]
                for i in np.argsort(probe.rarity, kind="stable")[n_dropped:]
            )
            for probe, n_dropped in zip(probes, min_overlap - self.quorum)
        ]
        self.bounds = lengths_to_offsets([len(counts) for counts in anchors])
        self.probe, _ = expand_runs(np.diff(self.bounds))
        self.repeats = np.array([n for counts in anchors for n in counts.values()])
        self.vocabulary, self.word = np.unique(
            np.array([w for counts in anchors for w in counts], np.uint64),
            return_inverse=True,
        )

    def regions(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(probe index, text index, start, stop)`` word ranges that cover every match."""
        order = np.argsort(words.hashes)
        hashes = words.hashes[order]
        starts = np.searchsorted(hashes, self.vocabulary)[self.word]
        n_hits = np.searchsorted(hashes, self.vocabulary, "right")[self.word] - starts
        batch_id = lengths_to_offsets(n_hits)[self.bounds[:-1]] // _MAX_HITS_PER_BATCH
        for anchors in np.split(
            np.arange(len(starts)), self.bounds[:-1][run_starts(batch_id)][1:]
        ):
            run_ids, hit_offsets = expand_runs(n_hits[anchors])
            anchor = anchors[run_ids]
            yield from self._crowded(words, anchor, order[starts[anchor] + hit_offsets])

    def _crowded(
        self, words: Words, anchor: np.ndarray, pos: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the regions where at least ``quorum`` anchors of a probe occur within its span."""
        # Map hits onto one axis, padded so that no span can cross a probe or text boundary.
        gap, probe = self.span.max(), self.probe[anchor]
        flat_pos = (
            probe * (len(words) + gap * len(words.counts))
            + words.owner[pos] * gap
            + pos
        )
        order = np.argsort(flat_pos)
        flat_pos = np.append(flat_pos[order], np.iinfo(np.int64).max)
        quorum_idx = np.minimum(np.arange(len(pos)) + self.quorum[probe] - 1, len(pos))
        has_quorum = flat_pos[quorum_idx] - flat_pos[:-1] < self.span[probe]
        if not has_quorum.any():
            return
        max_end = np.maximum.accumulate(
            np.where(has_quorum, flat_pos[:-1] + self.span[probe], 0)
        )
        hits = np.flatnonzero(flat_pos[:-1] < max_end)
        is_start = np.append(True, flat_pos[hits[1:]] >= max_end[hits[:-1]])
        probe = probe[hits[is_start]]
        anchor = anchor[order[hits]]
        pos = pos[order[hits]]

        # Count each distinct anchor by its frequency in the probe, not its frequency in the text.
        pair_keys = np.sort((np.cumsum(is_start) - 1) * len(self.word) + anchor)
        region, anchor = np.divmod(pair_keys[run_starts(pair_keys)], len(self.word))
        valid = np.bincount(region, self.repeats[anchor]) >= self.quorum[probe]
        probe = probe[valid]
        first = pos[is_start][valid]
        last = pos[np.roll(is_start, -1)][valid]
        text_idx = words.owner[first]
        start = np.maximum(first - words.offsets[text_idx] - self.span[probe] + 1, 0)
        stop = last - words.offsets[text_idx] + self.span[probe]
        yield from zip(probe.tolist(), text_idx.tolist(), start.tolist(), stop.tolist())
