"""Remove passages that already occur earlier in the corpus.

A passage is any run of ``WINDOW`` words. Repeats are found by recompression:
each text's words are rewritten in rounds that name runs of one word and then
pairs of neighbouring symbols. A name is a hash of what it stands for, so every
round names equal runs and pairs alike in all documents without a shared
dictionary. Where a symbol begins depends on at most ``REACH`` words on either
side, so a repeated passage holds the same symbols inside wherever it occurs.

Every window is filed under one of its inner borders, the one with the lowest key:
a hash of the symbols next to it and of the words they were made from. Two filters of fixed size, for keys seen once and seen twice,
tell which keys may repeat; only these are shuffled and counted. Windows under a
repeated key are then compared as a whole, by 96 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from poststream.llm.joins import join_by_id, skew_safe_join
from poststream.llm.seen_twice import FILTER_BITS, in_filter, partial_filters, seen_twice_filter
from poststream.llm.wordarrays import Words, blocks, mixed, span_hashes, window_hashes, words_of

WINDOW = 20
ROUNDS = 2
#: Words on one side of a border that can decide its fate in two rounds.
REACH = 3
#: Words on either side of a border whose symbols are part of its key.
AROUND = 3


def recompressed(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all texts after some rounds: their names, and the first
    word and the word after each."""
    names, rows = words.hashes, words.row_of_word()
    n = len(names)
    first = np.ones(n, dtype=bool)                # not equal to the word before it
    first[1:] = (names[1:] != names[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], n)[:len(starts)]
    # A run becomes one symbol, named by its word and length, which later rounds leave alone.
    closed = ends - starts > 1
    names, rows = mixed(names[starts] + (ends - starts).astype(np.uint64)), rows[starts]
    for number in range(rounds):
        right = (mixed(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:] & (rows[:-1] == rows[1:])
                              & ~closed[:-1] & ~closed[1:])
        names, ends = names.copy(), ends.copy()
        names[pair] = mixed(names[pair] * np.uint64(3) + names[pair + 1])
        ends[pair] = ends[pair + 1]
        keep = np.ones(len(names), dtype=bool)
        keep[pair + 1] = False
        names, starts, ends, rows, closed = (a[keep] for a in (names, starts, ends, rows, closed))
    return names, starts, ends


def _sliding(func, values: np.ndarray, width: int) -> np.ndarray:
    """``func`` (minimum or maximum) over every run of ``width`` values."""
    have = 1
    while have * 2 <= width:
        values = func(values[:-have], values[have:])
        have *= 2
    return func(values[:len(values) - (width - have)], values[width - have:])


def border_keys(words: Words, window: int = WINDOW
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key that each window is filed under (0 where its text ends first),
    and the place and key of every border that some window uses."""
    n, margin = len(words.hashes), AROUND + REACH
    places = window - 2 * margin + 1
    filed = np.zeros(n, np.uint64)
    if n < window:
        return filed, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    top = np.uint64(2**63)
    # Only within a run of one word does a window lack a border; it is filed under its words.
    nearby = window_hashes(words.hashes, 2 * margin)
    keys = nearby | top
    names, starts, ends = recompressed(words)
    inner = starts[(starts >= margin) & (starts <= n - margin)]
    around = span_hashes(names, np.searchsorted(starts, inner - AROUND),
                         np.searchsorted(ends, inner + AROUND, side="right"))
    keys[inner - margin] = (mixed(around ^ nearby[inner - margin]) | np.uint64(1)) & ~top
    least = _sliding(np.minimum, keys, places)
    filed[:len(least)] = np.where(words.words_left()[:len(least)] >= window, least, 0)
    padded = np.concatenate([np.zeros(places - 1, np.uint64), filed])
    used = np.flatnonzero(_sliding(np.maximum, padded, places)[:len(keys)] == keys)
    return filed, used, keys[used]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for block in blocks(batches):
        yield border_keys(words_of(block.column("text")))[2]


def _borders(batches: Iterator[pa.RecordBatch], seen_twice, bits: int) -> Iterator[pa.RecordBatch]:
    """The border keys that may repeat, with their documents."""
    for block in blocks(batches):
        words = words_of(block.column("text"))
        _, at, keys = border_keys(words)
        likely = in_filter(keys, seen_twice.value, bits)
        ids = block.column("doc_id").take(pa.array(words.row_of_word()[at[likely] + AROUND + REACH]))
        yield pa.RecordBatch.from_arrays([pa.array(keys[likely].view(np.int64)), ids],
                                         ["border", "doc_id"])


def _suspects(block: pa.RecordBatch, words: Words) -> np.ndarray:
    """Flags the windows filed under one of their document's repeated keys."""
    filed, suspect = border_keys(words)[0].view(np.int64), np.zeros(len(words.hashes), bool)
    listed = block.column("borders")
    for row in np.flatnonzero(np.asarray(listed.is_valid())):
        part = slice(words.offsets[row], words.offsets[row + 1])
        suspect[part] = np.isin(filed[part], listed[int(row)].values.to_numpy())
    return suspect


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = words_of(block.column("text"))
        at = np.flatnonzero(_suspects(block, words))
        if not len(at):
            continue
        rows = words.row_of_word()[at]
        one, two = (window_hashes(h, WINDOW)[at]
                    for h in (words.hashes, mixed(words.hashes + np.uint64(1))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(one.view(np.int64)), pa.array(two.astype(np.uint32).view(np.int32)), block.column("doc_id").take(pa.array(rows)),
             pa.array((at - words.offsets[rows]).astype(np.int32))],
            ["passage_a", "passage_b", "doc_id", "start"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = words_of(block.column("text"))
        repeat, firsts = _suspects(block, words), block.column("firsts")
        for row in np.flatnonzero(np.asarray(firsts.is_valid())):
            at = firsts[int(row)].values.to_numpy() + words.offsets[row]
            repeat[at[at < words.offsets[row + 1]]] = False
        # A word goes if any of the WINDOW windows that cover it repeats.
        change = np.zeros(len(repeat) + WINDOW + 1, np.int32)
        starts = np.flatnonzero(repeat)
        change[starts] += 1
        change[starts + WINDOW] -= 1
        gone = np.cumsum(change)[:len(repeat)] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.offsets])
        texts = []
        for row, text in enumerate(block.column("text").fill_null("")):
            split = text.as_buffer().to_pybytes().split()
            if removed[row]:
                part = gone[words.offsets[row]:words.offsets[row + 1]]
                split = [split[i] for i in np.flatnonzero(~part)]
            texts.append(b" ".join(split))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(words.counts), pa.array(removed),
             pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Drop every word covered by a 20-word window seen earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further up in
    the same one. Windows are judged on the input, not on what is left.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, n_words, n_removed, kept_text`` for every row, kept words being
    joined by one space. Null and empty texts have no words. A null id counts
    as the smallest; rows that share an id share their places, so exact
    repeats of a row both stay.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = seen_twice_filter(docs.select("text").mapInArrow(
        lambda batches: partial_filters(_keys(batches), filter_bits), "block long, seen long, places binary"),
        filter_bits)
    borders = docs.mapInArrow(partial(_borders, seen_twice=shared, bits=filter_bits),
                              f"border long, doc_id {id_type}")
    repeated = borders.groupBy("border").count().where("count > 1").select("border")
    suspects = (skew_safe_join(borders, repeated, ["border"])
                .groupBy("doc_id").agg(F.collect_set("border").alias("borders")))
    windows = join_by_id(docs, suspects, "doc_id", "inner").mapInArrow(
        _windows, f"passage_a long, passage_b int, doc_id {id_type}, start int")
    firsts = (windows.groupBy("passage_a", "passage_b").agg(F.min(F.struct("doc_id", "start")).alias("first"))
              .groupBy("first.doc_id").agg(F.collect_list("first.start").alias("firsts")))
    marked = join_by_id(join_by_id(docs, suspects, "doc_id"), firsts, "doc_id")
    return marked.mapInArrow(
        _kept, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """Every document with its repeated 20-word passages removed, as a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
