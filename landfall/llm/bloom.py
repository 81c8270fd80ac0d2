"""Bloom filters for keys that a table holds, or holds at least twice.

Each task fills two filters, for keys seen once and keys seen twice.  Merging
tasks joins the bits of the filters, and bits that two tasks have seen once
count as seen twice.  The filters' size is fixed, so what is collected and
broadcast never grows with the table; with too many keys a filter just
suspects more of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from landfall.llm.words import mix

SLICES = 16
PROBES = 3


def probes(keys: np.ndarray, n_bytes: int) -> np.ndarray:
    """Bit positions of 64-bit keys in a filter, one row per key."""
    step = mix(keys) | np.uint64(1)
    return ((keys[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(8 * n_bytes)).astype(np.int64)


def contains(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each row of bit positions is set."""
    return ((bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1).all(axis=1)


def add(bitmap: np.ndarray, bits: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, bits.ravel() >> 3, np.uint8(1) << (bits.ravel() & 7).astype(np.uint8))


def seen(table: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], megabytes: int, times: int = 2) -> np.ndarray:
    """Filter of the keys that at least ``times`` rows of ``table`` hold, one or two.

    ``keys`` gives arrays of 64-bit keys for a batch, in which each row names
    a key at most once.
    """
    size = megabytes << 20
    part = size // SLICES
    bitmap = np.zeros(size, np.uint8)
    unpack = zstandard.ZstdDecompressor().decompress
    for i, bits in merged_slices(table, keys, megabytes, times).collect():
        bitmap[i * part : (i + 1) * part] = np.frombuffer(unpack(bits), np.uint8)
    return bitmap


def merged_slices(table: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], megabytes: int, times: int = 2) -> DataFrame:
    """The filter of :func:`seen` in slices, ``slice, bits``, packed so that few keys take little of the driver's memory."""
    size = megabytes << 20
    part = size // SLICES

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for found in keys(batch):
                if len(found):
                    found = np.sort(found)
                    again = np.zeros(len(found), bool)
                    again[1:] = found[1:] == found[:-1]
                    bits = probes(found, size)
                    add(twice, bits[again | contains(once, bits)])
                    add(once, bits)
        pack = zstandard.ZstdCompressor(level=1).compress
        for i in range(SLICES):
            cut = slice(i * part, (i + 1) * part)
            if once[cut].any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "once": [pack(once[cut].tobytes())], "twice": [pack(twice[cut].tobytes())]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i, *packed in zip(*[c.to_pylist() for c in batch.columns]):
                more_once, more_twice = (np.frombuffer(unpack(p), np.uint8) for p in packed)
                once, twice = held.setdefault(i, (np.zeros(part, np.uint8), np.zeros(part, np.uint8)))
                twice |= more_twice | (once & more_once)
                once |= more_once
        pack = zstandard.ZstdCompressor(level=1).compress
        for i, both in held.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "bits": [pack(both[times - 1].tobytes())]})

    local = table.mapInArrow(build, "slice int, once binary, twice binary")
    return local.repartition(SLICES, "slice").mapInArrow(merge, "slice int, bits binary")
