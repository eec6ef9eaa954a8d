"""Link near-duplicate embeddings found in a forest of random projections.

Each tree splits the vectors at the median of a random projection, again and
again. Vectors close to a split go to both sides, so that near neighbours are
rarely parted, and several trees make up for those that are. Within a leaf
every vector is compared in double precision. Pairs stay in their task: it hands
on a count of links per vector and one link that ties the vector to its group,
so a dense group costs as many rows as it has vectors. Split points are taken from a
bounded sample; every vector is put into every tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from poststream.llm.components import connected_components
from poststream.llm.joins import join_by_id, skew_safe_join
from poststream.llm.saved import saved

COSINE = 0.95
TREES = 8
LEAF_VECTORS = 1000
#: Vectors for finding split points, at every corpus size.
SAMPLE = 20_000
#: Half-width of the overlap at a split, as a share of the projections' deviation.
SPILL = 0.16
#: Vectors compared with a block at once, and pairs looked up at once.
_ROWS = 250
_PAIRS = 1 << 16


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(
        len(column), -1)


def _units(column: pa.Array) -> np.ndarray:
    rows = _matrix(column)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Tree:
    """A binary tree of random projections with overlapping halves."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        rng = np.random.default_rng(seed)
        self.axes = rng.standard_normal((depth, sample.shape[1]))
        self.cuts = [np.zeros(2**level) for level in range(depth)]
        self.spill = SPILL * (sample @ self.axes.T).std(axis=0) if len(sample) else np.zeros(depth)
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            side = sample @ self.axes[level]
            for at in np.unique(node):
                self.cuts[level][at] = np.median(side[node == at])
            node = 2 * node + (side > self.cuts[level][node])

    def leaves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf of every vector's places in the tree."""
        rows, node = np.arange(len(units)), np.zeros(len(units), np.int64)
        for level, axis in enumerate(self.axes):
            side = (units @ axis)[rows] - self.cuts[level][node]
            left, right = side <= self.spill[level], side > -self.spill[level]
            rows = np.concatenate([rows[left], rows[right]])
            node = np.concatenate([2 * node[left], 2 * node[right] + 1])
        return rows, node


def _placed(batches: Iterator[pa.RecordBatch], forest) -> Iterator[pa.RecordBatch]:
    """Every vector once per leaf that it falls in, with the list of all its leaves."""
    for batch in batches:
        units = _units(batch.column("embedding"))
        found = [tree.leaves(units) for tree in forest.value]
        rows = np.concatenate([r for r, _ in found])
        leaves = np.concatenate([leaf * TREES + n for n, (_, leaf) in enumerate(found)])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(units)))])
        every = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                         pa.array(leaves[np.argsort(rows, kind="stable")]))
        for number, (rows, leaf) in enumerate(found):
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf * TREES + number), every.take(at),
                 *(c.take(at) for c in batch.columns)], ["leaf", "leaves", *batch.schema.names])


def _marks(leaves: pa.ListArray, before: int) -> np.ndarray:
    """Per vector, one bit for each leaf below ``before`` that several of them share."""
    rows = np.repeat(np.arange(len(leaves)), leaves.value_lengths().to_numpy())
    flat = leaves.flatten().to_numpy()
    rows, flat = rows[flat < before], flat[flat < before]
    _, at, count = np.unique(flat, return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    shared = count[at] > 1
    bits = np.zeros((len(leaves), 64 * (1 + int((count > 1).sum()) // 64)), bool)
    bits[rows[shared], column[at[shared]]] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of all pairs; ``root`` names each vector's group."""
    while True:
        one, two = root[a], root[b]
        apart = one != two
        if not apart.any():
            return root
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root = root[root]


def _linked(group: pa.Table) -> pa.Table:
    """Links between two blocks of a leaf (or within one): per vector a, their
    number and a vector b of the group they tie it to. Two vectors can meet in
    several leaves; their link is counted in the first."""
    group = group.combine_chunks()
    ids, copies, low, high = (group.column(c).to_numpy() for c in ("vec_id", "copies", "low", "high"))
    units = _units(group.column("embedding").chunk(0))
    marks = _marks(group.column("leaves").chunk(0), group.column("leaf")[0].as_py())
    first = group.column("first").to_numpy().astype(bool)
    within = low[0] == high[0]
    one, two = np.flatnonzero(first), np.flatnonzero(first if within else ~first)
    root, links = np.arange(len(ids)), np.zeros(len(ids))
    for at in range(0, len(one), _ROWS):
        a, b = np.nonzero(units[one[at:at + _ROWS]] @ units[two].T >= COSINE)
        a, b = one[at + a], two[b]
        a, b = a[a != b], b[a != b]
        root = _unite(root, a, b)
        for part in range(0, len(a), _PAIRS):
            i, j = a[part:part + _PAIRS], b[part:part + _PAIRS]
            new = ~(marks[i] & marks[j]).any(axis=1)
            links += np.bincount(i[new], copies[j[new]], len(ids))
            if not within:
                links += np.bincount(j[new], copies[i[new]], len(ids))
    found = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
    return pa.table({"a": ids[found], "code": group.column("code").take(pa.array(found)),
                     "b": ids[root[found]], "links": links[found].astype(np.int64)})


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors with a cosine of 0.95 or more are linked. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest ``vec_id``
    reachable by links and ``kept`` marks that vector. Vectors that are null,
    zero or hold null, NaN or infinite components link with nothing, nor do
    vectors of another length than most. Equal vectors are compared once and
    counted as often as they occur. A row without ``vec_id`` has no links and
    a null component. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    size = F.size("embedding")
    usable = vectors.where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x != 0) AND "
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < 1e150)")
    common = usable.groupBy(size.alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(size == (common.n if common else 0))
    copies = saved(usable.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("code", F.xxhash64("embedding")), "vectors")
    total = copies.count()
    sample = copies.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    sample = _units(sample.column(0).combine_chunks()) if total else np.zeros((0, 1))
    depth = max(0, ceil(log2(max(total, 1) / LEAF_VECTORS)))
    # No more leaves than the sample can place; larger leaves are cut into blocks.
    depth = min(depth, int(log2(SAMPLE / 20)))
    forest = spark.sparkContext.broadcast([Tree(sample, depth, seed) for seed in range(TREES)])
    schema = ("leaf long, leaves array<long>, vec_id long, code long, copies long, "
              "embedding array<double>")
    placed = (copies.select("vec_id", "code", "copies", "embedding")
              .mapInArrow(partial(_placed, forest=forest), schema))
    # A leaf of b blocks makes b * (b + 1) / 2 tasks of two blocks each.
    blocks = (placed.groupBy("leaf").count()
              .select("leaf", F.ceil(F.col("count") / (4 * LEAF_VECTORS)).alias("blocks")))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    dealt = (placed.join(blocks, "leaf").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("leaf", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "leaves", "vec_id", "code",
                     "copies", "embedding", (F.col("own") <= F.col("other")).alias("first")))
    links = saved(dealt.groupBy("leaf", "low", "high").applyInArrow(
        _linked, "a long, code long, b long, links long"), "vector-links")
    others = (links.groupBy(F.col("a").alias("vec_id"), "code")
              .agg(F.sum("links").alias("linked")))
    groups = connected_components(links.select("a", "b")).toDF("vec_id", "component")
    facts = (copies.join(others, ["vec_id", "code"], "left").join(groups, "vec_id", "left")
             .select("embedding", F.coalesce("component", "vec_id").alias("component_id"),
                     (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = (skew_safe_join(usable, facts, ["embedding"]).groupBy("vec_id")
             .agg(F.min("component_id").alias("component_id"), F.max("n_links").alias("n_links")))
    component = F.coalesce("component_id", "vec_id")
    return join_by_id(vectors.select("vec_id"), found, "vec_id").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def similar_embeddings(spark, sf_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its component."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
