"""Texts of an Arrow batch as flat NumPy arrays of word hashes.

A batch's texts are cut into words in one vectorised pass over their UTF-8
bytes, so that shingles, windows and fingerprints of millions of words cost a
few array operations instead of a Python step per word. Batches are worked on
in blocks of bounded size; a text is never cut, so one very long text makes
one larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1000

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII letters in lower case, ASCII punctuation as white space, the rest kept.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 0x20
_powers = np.ones(1, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.full(max(n, 2 * len(_powers)), _STEP, dtype=np.uint64)
        _powers[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
    return _powers[:n]


_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_inverse_powers = np.ones(1, dtype=np.uint64)


def _inverse_powers_to(n: int) -> np.ndarray:
    global _inverse_powers
    if len(_inverse_powers) < n:
        _inverse_powers = np.full(max(n, 2 * len(_inverse_powers)), _INVERSE, dtype=np.uint64)
        _inverse_powers[0] = 1
        np.multiply.accumulate(_inverse_powers, out=_inverse_powers)
    return _inverse_powers[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span, equal for equal content."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_to(len(values)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _inverse_powers_to(len(values) + 1)[starts])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values (whatever row they lie in)."""
    starts = np.arange(max(0, len(values) - size + 1))
    return span_hashes(values, starts, starts + size)


@dataclass
class Words:
    """Words of several texts, one after the other."""

    data: np.ndarray      #: UTF-8 bytes of all texts
    starts: np.ndarray    #: first byte of each word
    ends: np.ndarray      #: byte after each word
    hashes: np.ndarray    #: 64-bit hash of each word
    offsets: np.ndarray   #: words before each text, and at the end their number

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def words_left(self) -> np.ndarray:
        """For each word, the words from it to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(self.offsets[-1])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) and each text's limits in them."""
    column = column.cast(pa.large_string()).fill_null("")
    limits = np.frombuffer(column.buffers()[1], dtype=np.int64)
    limits = limits[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None or limits[0] == limits[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[limits[0]:limits[-1]], limits - limits[0]


def words_of(column: pa.Array, plain: bool = False) -> Words:
    """Cut texts at ASCII white space; ``plain`` also folds ASCII case and
    takes ASCII punctuation as white space."""
    data, limits = text_buffers(column)
    if plain:
        data = _PLAIN[data]
    word = ~_SPACE[data]
    before, after = np.empty_like(word), np.empty_like(word)
    if len(word):
        before[0], before[1:] = True, ~word[:-1]
        after[-1], after[:-1] = True, ~word[1:]
        edges = limits[(limits > 0) & (limits < len(word))]
        before[edges] = True
        after[edges - 1] = True
    starts = np.flatnonzero(word & before)
    ends = np.flatnonzero(word & after) + 1
    hashes = span_hashes(_BYTE_VALUE[data], starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, limits))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of at most ``BLOCK_ROWS`` texts that hold about
    ``most`` bytes.

    After each batch Arrow returns the memory that it no longer uses, which
    would otherwise stay with the Python worker for as long as it lives.
    """
    for batch in batches:
        limits = text_buffers(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(limits, limits[at] + most, side="right")) - 1
            end = min(max(end, at + 1), at + BLOCK_ROWS, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end
        del batch, limits
        pa.default_memory_pool().release_unused()
