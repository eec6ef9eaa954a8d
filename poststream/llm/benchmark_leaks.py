"""Find documents that contain benchmark items.

Every document is read in sliding windows as long as a benchmark item. A
window's SimHash sums one vote per word pair and bit, so that similar windows
differ in few of the 64 bits. Items are looked up by a multi-index: the
fingerprint is cut into four blocks of 16 bits, and if two fingerprints differ
in at most ``RADIUS`` bits, they differ in at most a quarter of that in some
block. A table per block marks all values that near an item's, so no
fingerprint within the radius is missed. What is found is verified by the exact
similarity of weighted shingles.

Item lengths are grouped so that a corpus pass needs few window sizes: an item
is looked up by its first and its last words, as many as its group's window has.
Documents shorter than that window are looked up by the shingles that they share
with an item.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from poststream.llm.wordarrays import Words, blocks, window_hashes, words_of

SHINGLE = 5
SIMILARITY = 0.8
#: Differing bits followed up. One changed word in forty moves about six.
RADIUS = 11
_BLOCKS = 4
#: Window sizes grow by this factor from the shortest item to the longest.
_SIZE_STEP = 1.3
#: Items are broadcast; more than this are refused.
MAX_ITEM_BYTES = 64 << 20
_ROWS = 1 << 13


def _near_values(most: int) -> np.ndarray:
    """All 16-bit masks with at most ``most`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(most + 1)
                     for bits in combinations(range(16), n)], np.uint16)


def _votes(words: np.ndarray) -> np.ndarray:
    """The 64 bits of each word pair's hash as a row of 0 and 1."""
    return np.unpackbits(window_hashes(words, 2).view(np.uint8).reshape(-1, 8), axis=1)


def _fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each run of ``size`` pairs from running sums of votes.

    Sums are kept modulo 2**16, which differences of nearby sums survive.
    """
    votes = sums[size:] - sums[:-size]
    return np.packbits(votes > size // 2, axis=1).view(np.uint64).ravel()


def _running_sums(votes: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(votes) + 1, votes.shape[1]), np.uint16)
    np.cumsum(votes, axis=0, dtype=np.uint16, out=sums[1:])
    return sums


class ItemIndex:
    """Fingerprints of benchmark items by window size, with their shingles."""

    def __init__(self, items: list[tuple[object, str | None]]):
        column = pa.array([text or "" for _, text in items], pa.string())
        words = words_of(column, plain=True)
        self.ids = [item for item, _ in items]
        texts = [words.hashes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:])]
        self.shingles = [window_hashes(text, SHINGLE) for text in texts]
        # Shingles that many items share say less about any one of them.
        distinct = [np.unique(s) for s in self.shingles]
        listed = np.concatenate([np.zeros(0, np.uint64), *distinct])
        every, found = np.unique(listed, return_counts=True)
        self._holders = np.repeat(np.arange(len(texts)), [len(s) for s in distinct])[
            np.argsort(listed, kind="stable")]
        self._holders_end = np.cumsum(found)
        self._known, self._weights = every, 1 / np.maximum(found, 1)
        lengths = np.array([len(s) and len(text) for s, text in zip(self.shingles, texts)])
        self.sizes: dict[int, tuple] = {}
        self._window = np.zeros(len(texts), np.int64)
        masks = _near_values(RADIUS // _BLOCKS)
        size = int(lengths[lengths > 0].min()) if (lengths > 0).any() else 0
        while size and size <= lengths.max():
            following = max(size + 1, int(size * _SIZE_STEP))
            members = np.flatnonzero((lengths >= size) & (lengths < following))
            if len(members):
                prints, owners = [], []
                for item in members:
                    for part in (texts[item][:size], texts[item][-size:]):
                        prints.append(_fingerprints(_running_sums(_votes(part)), size - 1)[0])
                        owners.append(item)
                prints = np.array(prints, np.uint64)
                near = np.zeros((_BLOCKS, 1 << 16), bool)
                for block, values in enumerate(prints.view(np.uint16).reshape(-1, _BLOCKS).T):
                    near[block][(values[:, None] ^ masks).ravel()] = True
                self.sizes[size] = (near, prints, np.array(owners))
                self._window[members] = size
            size = following

    def weigh(self, shingles: np.ndarray) -> dict[int, float]:
        """Weight of each distinct shingle: its occurrences times its rarity."""
        values, counts = np.unique(shingles, return_counts=True)
        at = np.minimum(np.searchsorted(self._known, values), max(0, len(self._known) - 1))
        weight = np.where(self._known[at] == values, self._weights[at], 1.0)
        return dict(zip(values.tolist(), (counts * weight).tolist()))

    def similarity(self, item: int, text: np.ndarray, place: int) -> float:
        """Best weighted-shingle similarity of an item with a stretch of its own
        length that begins near ``place``."""
        own, length = self.shingles[item], len(self.shingles[item])
        low, high = max(0, place - length // 4), place + length + length // 4
        hits = low + np.flatnonzero(np.isin(text[low:high], own))
        best, want = 0.0, self.weigh(own)
        if len(hits) < length * SIMILARITY / 2:
            return best
        for start in {int(hits[0]), max(0, int(hits[-1]) - length + 1), place}:
            have = self.weigh(text[start:start + length])
            both = sum(min(w, have.get(s, 0.0)) for s, w in want.items())
            best = max(best, both / (sum(want.values()) + sum(have.values()) - both))
        return best

    def leaks(self, words: Words) -> dict[tuple[int, int], float]:
        """Similarity by (text, item) for all items found in the texts."""
        found: dict[tuple[int, int], float] = {}
        if len(words.hashes) < SHINGLE:
            return found
        shingles, left, rows = (window_hashes(words.hashes, SHINGLE), words.words_left(),
                                words.row_of_word())
        self._find_in_short(words, shingles, left, rows, found)
        for at in range(0, len(words.hashes), _ROWS):
            sums = _running_sums(_votes(words.hashes[at:at + _ROWS + max(self.sizes, default=0)]))
            for size, (near, prints, owners) in self.sizes.items():
                if len(sums) < size:
                    continue
                windows = _fingerprints(sums, size - 1)[:_ROWS]
                parts = windows.view(np.uint16).reshape(-1, _BLOCKS)
                hit = near[0][parts[:, 0]]
                for block in range(1, _BLOCKS):
                    hit |= near[block][parts[:, block]]
                starts = np.flatnonzero(hit & (left[at:at + len(windows)] >= size))
                windows = windows[starts]
                for number, mark in enumerate(prints):
                    bits = np.bitwise_count(windows ^ mark)
                    close = np.flatnonzero(bits <= RADIUS)
                    if not len(close):
                        continue
                    # Of windows side by side, the nearest one is verified.
                    for run in np.split(close, np.flatnonzero(np.diff(starts[close]) > 2) + 1):
                        start = int(starts[run[bits[run].argmin()]]) + at
                        self._verify(int(owners[number]), start, words, shingles,
                                     int(rows[start]), found)
        return found

    def _find_in_short(self, words: Words, shingles: np.ndarray, left: np.ndarray,
                       rows: np.ndarray, found: dict[tuple[int, int], float]) -> None:
        """Items whose window is longer than the whole text."""
        if not self.sizes:
            return
        n = len(shingles)
        places = np.flatnonzero((left[:n] >= SHINGLE) & (words.counts[rows[:n]] < max(self.sizes)))
        at = np.minimum(np.searchsorted(self._known, shingles[places]), len(self._known) - 1)
        known = self._known[at] == shingles[places]
        at, places = at[known], places[known]
        lengths = np.array([len(s) for s in self.shingles])
        texts, first = np.unique(rows[places], return_index=True)
        for row, shared in zip(texts.tolist(), np.split(at, first[1:])):
            ends = self._holders_end[shared]
            starts = np.where(shared > 0, self._holders_end[shared - 1], 0)
            items = np.concatenate([self._holders[a:b] for a, b in zip(starts, ends)])
            counts = np.bincount(items, minlength=len(lengths))
            likely = (counts >= np.maximum(1, lengths * SIMILARITY / 2)) & (
                self._window > words.counts[row])
            for item in np.flatnonzero(likely).tolist():
                self._verify(item, int(words.offsets[row]), words, shingles, row, found)

    def _verify(self, item: int, start: int, words: Words, shingles: np.ndarray, row: int,
                found: dict[tuple[int, int], float]) -> None:
        first, end = words.offsets[row], max(words.offsets[row + 1] - SHINGLE + 1, 0)
        score = self.similarity(item, shingles[first:end], int(start - first))
        if score >= SIMILARITY - 1e-9:
            found[row, item] = max(score, found.get((row, item), 0.0))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity`` for each benchmark item in a document.

    An item counts as contained if a stretch of its length reaches a weighted
    similarity of 0.8 on five-word shingles; case and ASCII punctuation are
    ignored. Items of fewer than five words and null texts match nothing. Rows
    of ``docs`` that repeat are reported each. The benchmark is the query set
    and is broadcast; more than 64 MB of it are refused.
    """
    spark = docs.sparkSession
    size = benchmark.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; pass it in parts")
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    shared = spark.sparkContext.broadcast(ItemIndex(items))
    kinds = (docs.schema["doc_id"].dataType.simpleString(),
             benchmark.schema["item_id"].dataType.simpleString())
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for block in blocks(batches):
            found = index.leaks(words_of(block.column("text"), plain=True))
            rows = pa.array([row for row, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(rows),
                 pa.array([index.ids[item] for _, item in found], item_type),
                 pa.array(list(found.values()), pa.float64())], ["doc_id", "item_id", "similarity"])

    return docs.select("doc_id", "text").mapInArrow(
        leaks, f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double")


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
