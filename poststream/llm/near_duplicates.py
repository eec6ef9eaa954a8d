"""Group near-duplicate documents by order MinHash and banded alignment.

A text's k-mers are its runs of five words, each labelled with its occurrence
number. Each of several hash orders picks the text's smallest k-mers and keeps
them in text order, so that two texts agree in a sketch if they share these
k-mers and have them in the same order: this follows edit similarity, where
plain MinHash ignores order. Texts that agree in a sketch are compared by a
banded alignment of their k-mers.

Exact copies are folded into one text first. In a group of equal sketches each
text is aligned with one pivot, which unites most groups at the cost of one
alignment per text. Where that leaves texts apart, all texts of the group are
compared with each other in blocks of bounded size. Such a task skips texts that
are united already and those that share too few k-mers, and hands on no more
links than it unites texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from poststream.llm.components import connected_components
from poststream.llm.joins import join_by_id, skew_safe_join, split_by_ids
from poststream.llm.saved import saved
from poststream.llm.wordarrays import Words, blocks, mixed, span_hashes, words_of

SHINGLE = 5
SIMILARITY = 0.8
ORDERS = 10
#: Smallest k-mers that make up a sketch.
DEPTH = 2
#: Words in a block of texts that are compared with each other.
BLOCK_WORDS = 1 << 18


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's five-word shingles and the shingles before each
    text. A text of one to four words is one shingle."""
    n = np.where(words.counts >= SHINGLE, words.counts - SHINGLE + 1, words.counts > 0)
    offsets = np.concatenate([[0], np.cumsum(n)])
    rows = np.repeat(np.arange(len(n)), n)
    starts = np.arange(offsets[-1]) - offsets[rows] + words.offsets[rows]
    return span_hashes(words.hashes, starts,
                       np.minimum(starts + SHINGLE, words.offsets[rows + 1])), offsets


def _occurrences(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many equal values precede each one in its row."""
    keyed = values ^ mixed(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keyed, kind="stable")
    ranked = keyed[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(ranked) else ranked
    start = np.maximum.accumulate(np.where(first, np.arange(len(ranked)), 0))
    out = np.empty(len(values), np.uint64)
    out[order] = np.arange(len(ranked)) - start
    return out


def _labelled(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """K-mers that differ by how often they occurred before in their text."""
    return mixed(values + _occurrences(values, rows) * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sketches of each text with k-mers: (texts, orders) 64-bit hashes."""
    full = np.flatnonzero(np.diff(offsets))
    starts, sizes = offsets[full], np.diff(offsets)[full]
    rows = np.repeat(np.arange(len(full)), sizes)
    labelled = _labelled(values, rows)
    out = np.zeros((len(full), ORDERS), np.uint64)
    none = np.uint64(2**64 - 1)
    for number in range(ORDERS if len(full) else 0):
        left = mixed(labelled + np.uint64(number * 0x632BE59BD9B4E019 % 2**64)) >> np.uint64(1)
        places = np.zeros((len(full), DEPTH), np.int64)
        for rank in range(DEPTH):
            hit = np.flatnonzero(left == np.repeat(np.minimum.reduceat(left, starts), sizes))
            places[rows[hit], rank] = hit
            left[hit] = none
        for kmers in labelled[np.sort(places, axis=1)].T:
            out[:, number] = mixed(out[:, number] * np.uint64(3) + kmers)
    return out


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = words_of(block.column("text"))
        full = np.flatnonzero(words.counts)
        sketches = order_sketches(*shingles(words)).view(np.int64)
        limits = words.offsets[full], words.offsets[full + 1]
        same = [span_hashes(h, *limits).view(np.int64)
                for h in (words.hashes, mixed(words.hashes + np.uint64(1)))]
        lists = pa.FixedSizeListArray.from_arrays(sketches.ravel(), ORDERS)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id").take(pa.array(full)), *map(pa.array, same),
             pa.array(words.counts[full].astype(np.int64)), lists.cast(pa.list_(pa.int64()))],
            ["doc_id", "text_a", "text_b", "n_words", "sketches"])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared part of two k-mer sequences in a common order: matches of the best
    alignment over all k-mers of both. Alignments further off the diagonal than
    similarity ``least`` allows are not followed; below it the value is a lower
    bound."""
    total = len(a) + len(b)
    need = least / (1 + least) * total
    if min(len(a), len(b)) < need - 1e-9:
        return 0.0
    differ = np.flatnonzero(a[:min(len(a), len(b))] != b[:min(len(a), len(b))])
    head = int(differ[0]) if len(differ) else min(len(a), len(b))
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - short:] != b[len(b) - short:])
    tail = short - 1 - int(differ[-1]) if len(differ) else short
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    matches = head + tail
    if len(a) and len(b):
        common = np.isin(b, a)
        if matches + min(common.sum(), np.isin(a, b).sum()) < need - 1e-9:
            return 0.0
        band = int(total - 2 * need) + 1
        places: dict[int, list[int]] = {}
        for i, kmer in enumerate(a.tolist()):
            places.setdefault(kmer, []).append(i)
        # One bit per column of the alignment table; a cleared bit is a match gained.
        full = row = (1 << len(a)) - 1
        kmers = b.tolist()
        for j in np.flatnonzero(common).tolist():
            hits = sum(1 << i for i in places[kmers[j]] if abs(i - j) <= band) & row
            row = ((row + hits) | (row - hits)) & full
        matches += len(a) - row.bit_count()
    return matches / (total - matches)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with both texts: those similar enough."""
    for block in blocks(batches):
        one, two = (shingles(words_of(block.column(c))) for c in ("text", "pivot_text"))
        similar = [aligned_similarity(one[0][one[1][i]:one[1][i + 1]],
                                      two[0][two[1][i]:two[1][i + 1]]) >= SIMILARITY - 1e-9
                   for i in range(block.num_rows)]
        yield block.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _united(group: pa.Table) -> pa.Table:
    """Pairs that unite components, from the texts of two blocks of a group (or
    of one)."""
    group = group.combine_chunks()
    low, high, first = (group.column(c).to_numpy() for c in ("low", "high", "first"))
    values, offsets = shingles(words_of(group.column("text").chunk(0)))
    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    _, kmers, holders = np.unique(_labelled(values, rows), return_inverse=True, return_counts=True)
    held_by, ends = rows[np.argsort(kmers, kind="stable")], np.cumsum(holders)
    root = group.column("component").chunk(0).dictionary_encode().indices.to_numpy().copy()
    waiting, links = np.ones(len(sizes), bool), []
    # Of two texts in different components, one at least is outside the largest.
    for i in np.flatnonzero(root != np.bincount(root).argmax()).tolist():
        waiting[i] = False
        likely = waiting & (root != root[i])
        if low[0] != high[0]:
            likely &= first != first[i]
        if not likely.any():
            continue
        own = kmers[offsets[i]:offsets[i + 1]]
        n = holders[own]
        shared = np.bincount(held_by[np.repeat(ends[own] - np.cumsum(n), n) + np.arange(n.sum())],
                             minlength=len(sizes))
        likely &= shared >= SIMILARITY / (1 + SIMILARITY) * (sizes + sizes[i]) - 1e-9
        for j in np.flatnonzero(likely).tolist():
            if root[j] != root[i] and aligned_similarity(
                    values[offsets[i]:offsets[i + 1]],
                    values[offsets[j]:offsets[j + 1]]) >= SIMILARITY - 1e-9:
                root[root == root[j]] = root[i]
                links.append((i, j))
    one, two = (pa.array([pair[side] for pair in links], pa.int64()) for side in (0, 1))
    return pa.table({"a": group.column("a").take(one), "b": group.column("a").take(two)})


def _still_apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Texts of the groups that hold several components, dealt to pairs of blocks."""
    keys = ["order", "sketch"]
    members = members.join(components.toDF("a", "component"), "a", "left").withColumn(
        "component", F.coalesce("component", "a"))
    # A group of two was compared when one was the other's pivot.
    groups = (members.groupBy(keys).agg(
        F.ceil(F.sum("n_words") / BLOCK_WORDS).alias("blocks"), F.count("*").alias("n"),
        F.min("component").alias("least"), F.max("component").alias("most"))
        .where("n > 2 AND least != most").select(*keys, "blocks"))
    own = F.pmod(F.xxhash64("a"), F.col("blocks"))
    return (skew_safe_join(members, groups, keys).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(*keys, F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"),
                    (F.col("own") <= F.col("other")).cast("int").alias("first"), "a", "component"))


def _links(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that tie each distinct text to all that it resembles;
    ``texts`` has their sketches."""
    keys = ["order", "sketch"]
    every = texts.select(F.col("doc_id").alias("a"), "n_words",
                         F.posexplode("sketches").alias("order", "sketch"))
    groups = (every.groupBy(keys).agg(F.min("a").alias("b"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    members = saved(skew_safe_join(every, groups, keys), "near-groups")
    involved = saved(members.select("a").distinct(), "near-involved")
    likely, _ = split_by_ids(docs, involved, "doc_id")
    bodies = saved(likely.join(involved, likely["doc_id"] == involved["a"], "left_semi"), "near-texts")
    pairs = members.where("a != b").select("a", "b").distinct()
    alike = (pairs.join(bodies.toDF("a", "text"), "a").join(bodies.toDF("b", "pivot_text"), "b")
             .mapInArrow(_aligned, pairs.schema))
    components = saved(connected_components(alike), "near-components")
    apart = saved(_still_apart(members.drop("b"), components), "near-apart")
    more = (apart.join(bodies.toDF("a", "text"), "a").groupBy(*keys, "low", "high")
            .applyInArrow(_united, pairs.schema))
    return components.toDF("a", "b").union(more)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, group_id, kept`` for every document.

    Documents are near duplicates if their five-word shingles, aligned in
    order, agree to 0.8 or more; groups join all that are linked by such pairs.
    ``group_id`` is the smallest ``doc_id`` of the group and ``kept`` marks that
    document. Texts that differ only in white space are copies. Texts without
    words (null, empty) and rows with a null id stand alone; for a null id
    ``group_id`` is null. Rows that share an id share its group. Columns of
    ``docs`` other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    named = docs.where("doc_id IS NOT NULL")
    sketched = saved(named.mapInArrow(
        _sketched, f"doc_id {id_type}, text_a long, text_b long, n_words long, "
                   "sketches array<long>"), "sketches")
    same = ["text_a", "text_b"]
    texts = saved(sketched.groupBy(same).agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_words").alias("n_words"),
        F.any_value("sketches").alias("sketches")), "texts")
    groups = connected_components(_links(texts, named))
    of_text = texts.select(*same, "doc_id").join(
        groups, texts["doc_id"] == groups["node"], "left").select(
        *same, F.coalesce("component", "doc_id").alias("group_id"))
    found = (skew_safe_join(sketched.select("doc_id", *same), of_text, same)
             .groupBy("doc_id").agg(F.min("group_id").alias("group_id")))
    out = join_by_id(docs.select("doc_id"), found, "doc_id")
    group = F.coalesce("group_id", "doc_id")
    return out.select("doc_id", group.alias("group_id"),
                      group.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
