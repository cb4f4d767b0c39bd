"""Find the hashes that several documents share, and keep them in a Bloom filter that every task can ask."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfspark.llm.batches import by_size

# The filter is built in this many independent segments, chosen by the first bits of a hash.
SEGMENTS = 256
PROBES = 4
HASHES = "segment int, n bigint, seen binary, again binary"


def _probes(keys: np.ndarray, size: int) -> np.ndarray:
    """The bits that each key has in a Bloom filter of `size` bits, one row per probe."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    low, high = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
    return (low + np.arange(PROBES, dtype=np.uint64)[:, None] * high) % np.uint64(size)


def _segment(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(56)).astype(np.int64)


def _key(hashes: np.ndarray) -> np.ndarray:
    """The 32 bits that stand for a hash within its segment; of a billion hashes, one in a thousand shares them with another."""
    return (hashes >> np.uint64(24)).astype(np.uint32)


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, which are small: first the high bytes of all, last the low ones."""
    steps = np.diff(keys, prepend=np.uint32(0)).astype(">u4")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(">u4").ravel(), dtype=np.uint32)


def by_segment(seen: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    """The sorted hashes of a batch of documents, and those that two of them share, as one row (HASHES) per segment."""
    borders = np.arange(SEGMENTS + 1)
    cuts = np.searchsorted(_segment(seen), borders)
    parts = [[_pack(keys[a:b]) if a < b else b"" for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
             for keys, at in ((_key(seen), cuts), (_key(again), np.searchsorted(_segment(again), borders)))]
    return pa.RecordBatch.from_arrays([pa.array(borders[:-1], pa.int32()), pa.array(np.diff(cuts), pa.int64()),
                                       *(pa.array(part, pa.binary()) for part in parts)], names=["segment", "n", "seen", "again"])


class TwiceSeen:
    """A filter of the hashes that a table of hashes (HASHES) holds twice, each row from other documents than the others.

    `expected` hashes get `bits` bits each, within `largest` bytes: a fuller filter holds more hashes that were seen once.
    Those never enter it: each segment is sorted by the task that owns it, and only what stands there twice fills the filter.
    """

    def __init__(self, hashed: DataFrame, expected: int, bits: int = 16, largest: int = 64 << 20):
        wanted = max(1024, expected * bits // SEGMENTS)
        self.size = size = min(1 << int(wanted - 1).bit_length(), largest * 8 // SEGMENTS)

        def fill(segment: int, seen: list[bytes], again: list[bytes]) -> pa.RecordBatch:
            once, more = (np.concatenate([np.zeros(0, np.uint32), *(_unpack(part) for part in parts if part)]) for parts in (seen, again))
            once.sort()
            twice = np.zeros(size, bool)
            for found in (once[1:][once[1:] == once[:-1]], more):
                twice[_probes(found, size)] = True
            packed = np.packbits(twice, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([packed])], names=["segment", "bits"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, seen, again = None, [], []
            for batch in by_size(batches, 2):
                for segment, _, once, twice in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    if segment != current and seen:
                        yield fill(current, seen, again)
                        seen, again = [], []
                    current = segment
                    seen.append(once)
                    again.append(twice)
            if seen:
                yield fill(current, seen, again)

        found = np.zeros((SEGMENTS, size // 8), np.uint8)
        for segment, packed in hashed.repartition("segment").sortWithinPartitions("segment").mapInArrow(run, "segment int, bits binary").collect():
            found[segment] = np.frombuffer(packed, np.uint8)
        self.bits = hashed.sparkSession.sparkContext.broadcast(found.ravel())

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes may have been seen twice; those that were always are."""
        # Each segment is a filter of its own; its bits start at segment * size.
        at = _probes(_key(hashes), self.size) + _segment(hashes).astype(np.uint64) * np.uint64(self.size)
        return ((self.bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
