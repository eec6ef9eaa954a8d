"""A Bloom filter of the 64-bit keys that a corpus holds twice or more.

Every task notes the filter places that its keys hit once and more than once;
merged, a place counts as seen twice if two tasks or one task hit it twice. A key
outside the filter certainly occurs once. The filter has a fixed size: a corpus
that overfills it gets more false suspects, never a missed repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from poststream.llm.repeated_lines import _BLOCK_BITS, FILTER_BITS, _merged_filters
from poststream.llm.wordarrays import mixed

_HELD_KEYS = 2_000_000

__all__ = ["FILTER_BITS", "in_filter", "partial_filters", "seen_twice_filter"]


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """Two filter places of each key."""
    shift = np.uint64(64 - bits)
    return np.stack([mixed(keys) >> shift, mixed(keys + np.uint64(1)) >> shift]).astype(np.int64)


def partial_filters(keys: Iterator[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Places that a task's keys hit once, and more than once, by filter block;
    handed on whenever ``_HELD_KEYS`` keys have gathered."""
    held: list[np.ndarray] = []
    for part in keys:
        held.append(part)
        if sum(map(len, held)) >= _HELD_KEYS:
            yield from _counted(np.concatenate(held), bits)
            held = []
    if held:
        yield from _counted(np.concatenate(held), bits)


def _counted(keys: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    hits, counts = np.unique(_places(keys, bits), return_counts=True)
    for seen, places in ((1, hits), (2, hits[counts > 1])):
        number, first = np.unique(places >> _BLOCK_BITS, return_index=True)
        if len(number):
            parts = np.split((places & (2**_BLOCK_BITS - 1)).astype(np.uint16), first[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), pa.array(np.full(len(number), seen)),
                 pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "seen", "places"])


def seen_twice_filter(partials: DataFrame, bits: int) -> Broadcast:
    """Merge the tasks' places and send the filter, 2**bits bits, to all tasks."""
    merged = partials.repartition("block").mapInArrow(_merged_filters, "block long, bits binary")
    filled, size = bytearray(2 ** (bits - 3)), 2 ** (_BLOCK_BITS - 3)
    for block, part in merged.collect():
        filled[block * size:(block + 1) * size] = part
    return partials.sparkSession.sparkContext.broadcast(bytes(filled))


def in_filter(keys: np.ndarray, filled: bytes, bits: int) -> np.ndarray:
    """Whether each key may occur twice or more."""
    places = _places(keys, bits)
    return ((np.frombuffer(filled, np.uint8)[places >> 3] >> (7 - (places & 7))) & 1).all(axis=0)
