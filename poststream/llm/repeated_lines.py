"""Drop lines that many documents share, keeping each in one document.

Two Bloom filters of fixed size are built over all documents: one holds the
line hashes seen at least once, the other those seen at least twice. Lines
outside the second filter are certainly unique and never leave their task.
Only suspected repeats are shuffled, counted exactly and, where enough
documents hold them, dropped everywhere but in the last document. The filter
size bounds what is broadcast; on a corpus that overfills it more lines are
suspected and shuffled, and the result stays exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from poststream.llm.joins import join_by_id, skew_safe_join

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
#: Bits per filter: 2**28 bits are 32 MB, the size of the broadcast.
FILTER_BITS = 28
PROBES = 2
_BLOCK_BITS = 16
_STRIPPED = b" \t\n\x0b\x0c\r"


def line_hashes(text: str | None, min_length: int = MIN_LENGTH) -> list[bytes | None]:
    """A 128-bit hash per line of a text, None for lines too short to judge.

    Lines are compared without white space at their ends and without ASCII case.
    """
    out: list[bytes | None] = []
    for line in (text or "").encode().split(b"\n"):
        key = line.strip(_STRIPPED).lower()
        long = len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length)
        out.append(hashlib.blake2b(key, digest_size=16).digest() if long else None)
    return out


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Filter positions of (n, 2) hashes, one column per probe."""
    return (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def _distinct(text: str | None) -> np.ndarray:
    found = b"".join(dict.fromkeys(h for h in line_hashes(text) if h))
    return np.frombuffer(found, dtype=np.int64).reshape(-1, PROBES)


def _partial_filters(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Positions that this task's documents hit once and more than once, by block."""
    once = np.zeros(0, np.int64)
    twice = np.zeros(0, np.int64)
    for batch in batches:
        hashes = [_distinct(t.as_py()) for t in batch.column("text")]
        hits, counts = np.unique(_places(np.concatenate([np.zeros((0, PROBES), np.int64), *hashes]),
                                         bits).ravel(), return_counts=True)
        twice = np.union1d(np.union1d(twice, hits[counts > 1]), np.intersect1d(once, hits))
        once = np.union1d(once, hits)
    for kind, places in ((1, once), (2, twice)):
        number, first = np.unique(places >> _BLOCK_BITS, return_index=True)
        parts = np.split((places & (2**_BLOCK_BITS - 1)).astype(np.uint16), first[1:])
        if len(number):
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), pa.array(np.full(len(number), kind)),
                 pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "seen", "places"])


def _merged_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of the seen-twice filter, merged over all tasks."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, seen, places in zip(*(c.to_pylist() for c in batch.columns)):
            bits = np.zeros(2**_BLOCK_BITS, dtype=bool)
            bits[np.frombuffer(places, np.uint16)] = True
            bits = np.packbits(bits)
            if seen == 1:
                have = once.setdefault(block, np.zeros_like(bits))
                bits, have[:] = have & bits, have | bits
            twice[block] = twice.get(block, 0) | bits
    if twice:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(twice), pa.int64()),
             pa.array([b.tobytes() for b in twice.values()], pa.binary())], ["block", "bits"])


def _suspected(batches: Iterator[pa.RecordBatch], seen_twice, bits: int
               ) -> Iterator[pa.RecordBatch]:
    filled = np.frombuffer(seen_twice.value, np.uint8)
    for batch in batches:
        hashes = [_distinct(t.as_py()) for t in batch.column("text")]
        rows = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        flat = np.concatenate([np.zeros((0, PROBES), np.int64), *hashes])
        places = _places(flat, bits)
        hit = ((filled[places >> 3] >> (7 - (places & 7))) & 1).all(axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(flat[hit, 0]), pa.array(flat[hit, 1]),
             batch.column("doc_id").take(pa.array(rows[hit]))], ["line_a", "line_b", "doc_id"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, dropped, kept = [], [], []
        for text, repeats in zip(batch.column("text").to_pylist(),
                                 batch.column("repeats").to_pylist()):
            lines = (text or "").split("\n")
            total.append(len(lines))
            if repeats:
                gone = {a.to_bytes(8, "little", signed=True) + b.to_bytes(8, "little", signed=True)
                        for a, b in ((r["line_a"], r["line_b"]) for r in repeats)}
                lines = [line for line, key in zip(lines, line_hashes(text)) if key not in gone]
            dropped.append(total[-1] - len(lines))
            kept.append("\n".join(lines))
        own = [n for n in batch.schema.names if n not in ("text", "repeats")]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, own), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()),
             pa.array(kept, pa.string())], [*own, "n_lines", "n_dropped", "kept_text"])


def drop_repeated_lines(docs: DataFrame, filter_bits: int = FILTER_BITS,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop lines of 20 or more characters that three or more documents hold.

    Such a line stays only in the document with the largest ``doc_id`` that
    holds it (there with all its occurrences). ``docs`` needs ``doc_id`` and
    ``text``; of other columns, those named in ``carry`` are handed through.
    Returns ``doc_id``, these, and ``n_lines, n_dropped, kept_text`` for every row. A null or empty text is one empty line. Rows
    that share an id count as documents of their own but keep and lose the
    same lines; a null id counts as the smallest.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", *carry, "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = (docs.select("text")
              .mapInArrow(partial(_partial_filters, bits=filter_bits),
                          "block long, seen long, places binary")
              .repartition("block").mapInArrow(_merged_filters, "block long, bits binary"))
    seen_twice = bytearray(2 ** (filter_bits - 3))
    size = 2 ** (_BLOCK_BITS - 3)
    for block, bits in blocks.collect():
        seen_twice[block * size:(block + 1) * size] = bits
    shared = spark.sparkContext.broadcast(bytes(seen_twice))
    lines = docs.select("doc_id", "text").mapInArrow(partial(_suspected, seen_twice=shared, bits=filter_bits),
                            f"line_a long, line_b long, doc_id {id_type}")
    key = ["line_a", "line_b"]
    repeated = (lines.groupBy(key).agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
                .where(F.col("n") >= MIN_DOCUMENTS).drop("n"))
    dropped = (skew_safe_join(lines, repeated, key)
               .where(~F.col("doc_id").eqNullSafe(F.col("last")))
               .groupBy("doc_id").agg(F.collect_list(F.struct(key)).alias("repeats")))
    schema = docs.drop("text").selectExpr(
        "*", "0L AS n_lines", "0L AS n_dropped", "'' AS kept_text").schema
    return join_by_id(docs, dropped, "doc_id").mapInArrow(_without_lines, schema)


def repeated_lines(spark, sf_dir: str) -> DataFrame:
    """Every document without the lines that many documents share, as a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
