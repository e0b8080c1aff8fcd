"""Find candidate duplicate hashes at scale with a pair of sharded Bloom filters.

A hash already in the seen-once filter is added to the seen-twice filter. Only the second filter is
kept: it contains every duplicate hash plus some false positives, and uses two bits per input hash.
Each shard of the pair is built by one task, which receives a four-byte fingerprint per hash, as in
the distributed filter of Sanders, Schlag and Müller (2013). All bits of a hash fall in one 64-bit
cell, so the filter can be probed with a join as well as in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterspark.llm.scaling import salted_join_groups, materialize
from rosterspark.llm.words import mix64, run_starts

# Bits allocated per hash in each filter, and the number of bits each hash sets.
_ONCE_BITS, _TWICE_BITS, _BITS_SET = 12, 2, 4
# Target number of hashes per batch.
_BATCH_SIZE = 1 << 21


def _cells_and_masks(
    fingerprints: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash 32-bit fingerprints to cell indices and bit masks, using the filter size as the seed."""
    mixed = mix64(fingerprints.astype(np.uint64) | np.uint64(n_cells << 32))
    masks = np.zeros(len(fingerprints), np.uint64)
    for bit in range(_BITS_SET):
        masks |= np.uint64(1) << ((mixed >> 6 * bit) & 63)
    return ((mixed >> 32) % n_cells).view(np.int64), masks.view(np.int64)


def _iter_distinct_batches(
    arrays: Iterator[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's distinct values and a mask of those duplicated within the batch."""
    while True:
        batch, n_values = [], 0
        while n_values < _BATCH_SIZE and (array := next(arrays, None)) is not None:
            batch.append(array)
            n_values += len(array)
        if not n_values:
            return
        values, counts = np.unique(np.concatenate(batch), return_counts=True)
        yield values, counts > 1


@dataclass(frozen=True)
class FilterShape:
    """The number of filter shards and the capacity of each shard, in hashes."""

    n_shards: int
    shard_hashes: int

    @classmethod
    def for_hashes(cls, hashes: DataFrame, max_shard_hashes: int) -> "FilterShape":
        n_hashes = hashes.count()
        n_cores = hashes.sparkSession.sparkContext.defaultParallelism
        n_shards = max(math.ceil(n_hashes / max_shard_hashes), n_cores)
        return cls(n_shards, math.ceil(n_hashes / n_shards))

    @property
    def n_bytes(self) -> int:
        """The size of the seen-twice filter across all shards."""
        return 8 * self.n_shards * self.shard_cells(_TWICE_BITS)

    def shard_cells(self, bits_per_hash: int) -> int:
        return self.shard_hashes * bits_per_hash // 64 + bits_per_hash

    def shards_and_prints(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 32) % self.n_shards, hashes.astype(np.uint32)

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's global cell index and bit mask in the seen-twice filter."""
        (shards, fingerprints), n_cells = self.shards_and_prints(
            hashes
        ), self.shard_cells(_TWICE_BITS)
        cells, masks = _cells_and_masks(fingerprints, n_cells)
        return shards * n_cells + cells, masks

    def holds(self, bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership in the seen-twice filter stored in ``bits``."""
        cells, masks = self.locate(hashes)
        return bits[cells] & masks == masks


def _address(
    batches: Iterator[pa.RecordBatch], shape: FilterShape
) -> Iterator[pa.RecordBatch]:
    """Pack fingerprints by shard, emitting each hash at most twice per batch to limit skew."""
    for hashes, is_duplicate in _iter_distinct_batches(
        batch["hash"].to_numpy() for batch in batches
    ):
        shards, fingerprints = shape.shards_and_prints(
            np.append(hashes, hashes[is_duplicate])
        )
        order = np.argsort(shards)
        starts = np.flatnonzero(run_starts(shards[order]))
        packed = [
            chunk.tobytes() for chunk in np.split(fingerprints[order], starts[1:])
        ]
        yield pa.record_batch({"shard": shards[order[starts]], "prints": packed})


def _locate(
    batches: Iterator[pa.RecordBatch], shape: FilterShape
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, masks = map(pa.array, shape.locate(batch["hash"].to_numpy()))
        yield batch.append_column("cell", cells).append_column("mask", masks)


class RepeatFilter:
    """A seen-twice Bloom filter over the ``hash`` column of a materialized DataFrame."""

    def __init__(self, hashes: DataFrame, max_shard_hashes: int):
        self.shape = shape = FilterShape.for_hashes(hashes, max_shard_hashes)

        def build_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            seen_once, seen_twice = (
                np.zeros(shape.shard_cells(bits), np.int64)
                for bits in (_ONCE_BITS, _TWICE_BITS)
            )
            buffers = (b"".join(batch["prints"].to_pylist()) for batch in batches)
            for fingerprints, is_duplicate in _iter_distinct_batches(
                np.frombuffer(data, np.uint32) for data in buffers
            ):
                cells, masks = _cells_and_masks(fingerprints, len(seen_once))
                is_duplicate |= seen_once[cells] & masks == masks
                np.bitwise_or.at(seen_once, cells, masks)
                np.bitwise_or.at(
                    seen_twice,
                    *_cells_and_masks(fingerprints[is_duplicate], len(seen_twice)),
                )
            yield pa.record_batch(
                {"first_cell": [key[0].as_py() * len(seen_twice)], "bits": [seen_twice]}
            )

        packed = hashes.select("hash").mapInArrow(
            partial(_address, shape=shape), "shard BIGINT, prints BINARY"
        )
        self._hashes = hashes
        self._shards = (
            packed.repartition(shape.n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(build_shard, "first_cell BIGINT, bits ARRAY<BIGINT>")
        )

    def bits(self) -> np.ndarray:
        """Collect all cells for ``FilterShape.holds``. Check that ``shape.n_bytes`` fits first."""
        shards = self._shards.toArrow()
        bits = np.zeros(self.shape.n_bytes // 8, np.int64)
        for offset, shard_bits in zip(shards["first_cell"].to_pylist(), shards["bits"]):
            bits[offset : offset + len(shard_bits)] = shard_bits.values.to_numpy()
        return bits

    def suspects(self, salt_col: str) -> DataFrame:
        """Return candidate duplicate rows, probing the filter with a join salted by ``salt_col``."""
        probe_schema = self._hashes.withColumns(
            dict.fromkeys(("cell", "mask"), col("hash"))
        ).schema
        probes = materialize(
            self._hashes.mapInArrow(partial(_locate, shape=self.shape), probe_schema)
        )
        cells = self._shards.selectExpr(
            "first_cell", "posexplode(bits) AS (offset, bits)"
        )
        cells = cells.selectExpr("first_cell + offset AS cell", "bits")
        probed_cells = materialize(probes.groupBy("cell").count().join(cells, "cell"))
        joined = salted_join_groups(probes, probed_cells, ["cell"], "count", salt_col)
        return joined.filter("bits & mask = mask").select(self._hashes.columns)
