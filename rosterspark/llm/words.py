"""Vectorised word tokenisation and hashing with NumPy, for operators on Arrow batches."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process batches in chunks to keep the intermediate arrays small.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

# Masks that keep the first n bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_SPACE = ord(" ")
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)

# Scripts that are written without spaces, and their punctuation.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_WIDE_PUNCTUATION = (
    r"[\x{3000}-\x{3003}\x{3008}-\x{301F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices that split a text column into chunks of about ``n_bytes`` each."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_size = int(np.searchsorted(offsets, offsets[start] + n_bytes))
        stop = min(stop_by_size, start + CHUNK_ROWS, len(texts))
        yield slice(start, stop)
        start = stop


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]


def _terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts, each terminated by a space, and their byte offsets."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    joined = pc.binary_join_element_wise(
        texts.cast(empty.type).fill_null(empty), empty, space
    )
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8)[: offsets[-1]], offsets


class Words:
    """A tokenised chunk of texts, with words indexed consecutively across all texts."""

    def __init__(self, data: np.ndarray, text_bounds: np.ndarray):
        self.data = data
        self.text_bounds = text_bounds
        self.in_word = (data != _SPACE) & ((data < 0x09) | (data > 0x0D))
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.offsets)

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace, without normalisation."""
        return cls(*_terminated_bytes(texts))

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Lowercase and split on whitespace and punctuation, or by character if unspaced."""
        if pc.any(pc.match_substring_regex(texts, _UNSPACED_SCRIPTS)).as_py():
            texts = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
            texts = pc.replace_substring_regex(
                texts, _UNSPACED_SCRIPTS + r"\p{M}*", r" \0 "
            )
        data, offsets = _terminated_bytes(pc.utf8_lower(texts))
        data = np.frombuffer(bytearray(data).translate(_PUNCTUATION_TO_SPACE), np.uint8)
        # In UTF-8, Latin-1 punctuation begins with C2 and general punctuation with E2 80.
        latin = np.flatnonzero(data == 0xC2)
        general = np.flatnonzero(data == 0xE2)
        general = general[data[general + 1] == 0x80]
        data[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
            _SPACE
        )
        return cls(data, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            block = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(block + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        run_ids, block_pos = expand_runs(
            (self.ends[long_words] - self.starts[long_words] - 1) // 8
        )
        idx = long_words[run_ids]
        np.add.at(
            hashes,
            idx,
            hash_blocks(self.starts[idx] + 8 * (block_pos + 1), self.ends[idx]),
        )
        return hashes

    def ngrams(self, n: int, pos: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash the n-gram starting at each position in ``pos``, truncated at the end of a text."""
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        combined = self.hashes[pos].copy()
        remaining = self.remaining[pos]
        for step in range(1, n):
            combined *= GOLDEN_RATIO_64
            np.add(
                combined,
                padded[step : step + len(self)][pos],
                combined,
                where=remaining > step,
            )
        return mix64(combined)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words in any of the given half-open ranges."""
        size = len(self) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words as bytes, each followed by exactly one space, and their byte offsets."""
        keep_mask = self.in_word.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = _SPACE
        return data.tobytes(), offsets
