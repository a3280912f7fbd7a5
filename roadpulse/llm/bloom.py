"""Blocked Bloom filters of 64-bit hashes, built by many tasks and sent to all executors.

Each value sets four bits in each of two 64-bit blocks, so a question touches two places in
memory, and the second only where the first says yes. A filter never denies a value that
it holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import map_arrow
from roadpulse.llm.words import mixed

#: Bits for each value, at which one stranger in some 10,000 passes.
BITS = 24
#: Parts of a filter, each built by one task from the hashes that end in its number.
PARTS = 64


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Four bits of a block for each hash."""
    out = np.zeros(len(hashes), np.uint64)
    for shift in (6, 12, 18, 24):
        out |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return out


def _again(hashes: np.ndarray) -> np.ndarray:
    """The hash by which a value chooses its second block."""
    return mixed(hashes ^ np.uint64(0x5851F42D4C957F2D))


class BloomFilter:
    """Membership of hashed values in a filter of PARTS equal parts, with false positives."""

    def __init__(self, blocks: np.ndarray):
        self.blocks, self.width = blocks, np.uint64(len(blocks) // PARTS)

    @classmethod
    def of_size(cls, values: int, most_bytes: int) -> BloomFilter:
        """An empty filter for so many values, of about `most_bytes` at most."""
        return cls(np.zeros(PARTS * max(1, min(-(-values * BITS // (64 * PARTS)), most_bytes // (8 * PARTS))), np.uint64))

    def _block(self, part: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return ((part & np.uint64(PARTS - 1)) * self.width + ((hashes >> np.uint64(32)) * self.width >> np.uint64(32))).astype(np.int64)

    def add(self, hashes: np.ndarray) -> None:
        for chosen in (hashes, _again(hashes)):
            at = self._block(hashes, chosen)
            order = np.argsort(at)
            at = at[order]
            starts = np.flatnonzero(np.diff(at, prepend=-1))
            if len(starts):
                self.blocks[at[starts]] |= np.bitwise_or.reduceat(_bits(chosen)[order], starts)

    def holding(self, hashes: np.ndarray) -> np.ndarray:
        """The places in `hashes` of the values that the filter seems to hold."""
        bits = _bits(hashes)
        found = np.flatnonzero(self.blocks[self._block(hashes, hashes)] & bits == bits)
        first, second = hashes[found], _again(hashes[found])
        bits = _bits(second)
        return found[self.blocks[self._block(first, second)] & bits == bits]


def build_filters(hashes: DataFrame, sizes: dict[int, int], most_bytes: int) -> dict[int, BloomFilter]:
    """A filter for each shard of the values in `hashes` (shard int, hash long).

    `sizes` has the number of values of each shard. All filters together take about
    `most_bytes` at most, so they can be sent to every executor however large the data
    are; beyond the number of values that this is made for, more strangers pass.
    """
    total = max(1, sum(sizes.values()))
    empty = {shard: (n, most_bytes * n // total) for shard, n in sizes.items()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: dict[int, tuple[BloomFilter, set[int]]] = {}
        for batch in batches:
            shards, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for shard in np.unique(shards).tolist():
                own = values[shards == shard]
                made, parts = built.setdefault(shard, (BloomFilter.of_size(*empty[shard]), set()))
                made.add(own)
                parts.update(np.unique(own & np.uint64(PARTS - 1)).tolist())
        for shard, (made, parts) in built.items():
            for part in sorted(parts):
                blocks = made.blocks.reshape(PARTS, -1)[part].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([part], pa.int32()), pa.array([blocks], pa.binary())], names=["shard", "part", "blocks"])

    filters = {shard: BloomFilter.of_size(*size) for shard, size in empty.items()}
    # As signed numbers the last bits are the same.
    dealt = hashes.repartition(F.col("hash").bitwiseAND(PARTS - 1))
    for row in map_arrow(dealt, run, "shard int, part int, blocks binary").collect():
        filters[row.shard].blocks.reshape(PARTS, -1)[row.part] = np.frombuffer(bytes(row.blocks), np.uint64)
    return filters
