"""k-means over hashed character bigrams: fit, save, load and score.

A model is a small table ``(cluster INT, center ARRAY<DOUBLE>, num_features
INT)``: cluster ids are stored with the centres, never implied by file or row
order. Its size is ``k * num_features`` doubles, so scoring ships the whole
model to every task as one constant folded into the plan (checked against
:data:`MAX_MODEL_VALUES`), and each row is scored where it lies, with no
shuffle and no join. Distances use the sparse bucket counts of a text:
``|x - c|^2 = |c|^2 + sum_b tf_b * (tf_b - 2 c_b)`` over its non-zero buckets.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from poststream.functions.text import NUM_FEATURES, char_bigrams, gram_buckets, with_bucket_counts
from poststream.schemas import SAVED_CENTER

#: Partitions of the training vectors: one for so many texts, but not too few.
TEXTS_PER_PART, MIN_TRAINING_PARTS = 50_000, 16
#: Training vectors that are compared with the centres at once.
BLOCK_VECTORS = 512
#: Largest model (centres times width) that is shipped to tasks as a constant.
MAX_MODEL_VALUES = 50_000_000


@dataclass(frozen=True)
class CenterModel:
    """Cluster ids and centres of a k-means model, as held by the driver."""

    clusters: tuple[int, ...]
    centers: tuple[tuple[float, ...], ...]
    num_features: int

    @property
    def k(self) -> int:
        return len(self.clusters)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, list(v), self.num_features) for c, v in zip(self.clusters, self.centers)]
        return spark.createDataFrame(rows, SAVED_CENTER)


#: The model fitted on no texts.
NO_MODEL = CenterModel((), (), NUM_FEATURES)


def model_from_frame(centers: DataFrame) -> CenterModel:
    """Collect a model table after checking it is a valid, bounded model.

    Rejects duplicate or null cluster ids, a width that differs between rows
    or from the length of any centre, and models above the size bound.
    """
    stats = centers.agg(F.count(F.lit(1)).alias("k"),
                        F.max("num_features").alias("width")).first()
    if stats["k"] == 0:
        raise ValueError("model has no centres")
    if stats["k"] * (stats["width"] or 0) > MAX_MODEL_VALUES:
        raise ValueError("model too large to ship to tasks")
    rows = sorted(centers.select("cluster", "center", "num_features").collect(),
                  key=lambda r: (r["cluster"] is None, r["cluster"]))
    ids = [r["cluster"] for r in rows]
    if None in ids or len(set(ids)) != len(ids):
        raise ValueError("cluster ids must be unique and non-null")
    widths = {r["num_features"] for r in rows}
    if len(widths) != 1:
        raise ValueError("centres disagree on num_features")
    width = widths.pop()
    for r in rows:
        if r["center"] is None or len(r["center"]) != width:
            raise ValueError(f"centre of cluster {r['cluster']} does not have {width} entries")
    return CenterModel(tuple(ids), tuple(tuple(float(x) for x in r["center"]) for r in rows),
                       int(width))


def load_model(spark: SparkSession, path: str) -> CenterModel:
    """Load a saved model; the numbering comes from the stored cluster ids."""
    saved = spark.read.parquet(path)
    if "version" in saved.columns:
        saved = saved.where(F.col("version") == saved.agg(F.max("version")).first()[0])
    return model_from_frame(saved)


def model_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:  # an absent path is reported as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def save_model(spark: SparkSession, model: CenterModel | DataFrame, path: str,
               overwrite: bool = False) -> bool:
    """Save centres with their ids and width unless a model is already there.

    Returns whether the model was written; one without centres never is. With ``overwrite`` a new version is
    stored beside the existing one and loaded from then on, so a failed write
    leaves a usable model; otherwise an existing model is left untouched (the
    write uses mode ``ignore``, so two writers racing for an empty location
    cannot both win).
    """
    if isinstance(model, DataFrame):
        model = model_from_frame(model)
    if not model.k:
        return False
    exists = model_exists(spark, path)
    if exists and not overwrite:
        return False
    version = spark.read.parquet(path).agg(F.max("version")).first()[0] + 1 if exists else 0
    model.to_frame(spark).coalesce(1).write.mode("ignore").parquet(f"{path}/version={version}")
    return True


# ----------------------------------------------------------- features ----

def featurize(df: DataFrame, text_col: str = "text", num_features: int = NUM_FEATURES,
              out_col: str = "features") -> DataFrame:
    """Add the hashed bigram counts of ``text_col`` (null for null text)."""
    return with_bucket_counts(df, text_col, out_col, num_features)


def _model_constant(model: CenterModel) -> tuple[Column, Column, Column]:
    """Doubled centres, their squared lengths and their cluster ids."""
    doubled = F.from_json(F.lit(json.dumps([[2.0 * x for x in c] for c in model.centers])),
                          "array<array<double>>")
    norms = F.from_json(F.lit(json.dumps([sum(x * x for x in c) for c in model.centers])),
                        "array<double>")
    ids = F.array(*[F.lit(c) for c in model.clusters])
    return doubled, norms, ids


def nearest_center(buckets, counts, model: CenterModel) -> Column:
    """``struct<sq_distance double, cluster int>`` of the centre nearest to the
    vector that has these ``counts`` (doubles) in these ``buckets``.

    Ties go to the lowest cluster id. Null buckets give null. The innermost steps
    run once per bucket and centre, so they read plain numbers, not structs.
    """
    if model.k * model.num_features > MAX_MODEL_VALUES:
        raise ValueError("model too large to ship to tasks")
    doubled, norms, ids = _model_constant(model)

    def distance(center, j):
        terms = F.zip_with(counts, buckets, lambda tf, bucket: tf * (tf - center[bucket]))
        return norms[j] + F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    scored = F.transform(doubled, lambda center, j: F.struct(
        distance(center, j).alias("sq_distance"), ids[j].alias("cluster")))
    return F.when(F.col(buckets).isNotNull(), F.array_min(scored))


def assign_clusters(df: DataFrame, model: CenterModel, text_col: str = "text",
                    keep_features: bool = False) -> DataFrame:
    """Add ``cluster`` and ``sq_distance`` for the text of every row; null
    text gives null for both.

    The score is produced by a one-row generator rather than a projection.
    A later filter on the cluster then stays above it: the optimizer does not
    copy the scoring expression into the filter, so each row is featurized
    and scored exactly once. A model without centres gives null to every row.
    """
    feats = featurize(df, text_col, model.num_features, "_features")
    no_score = F.struct(F.lit(None).cast("double").alias("sq_distance"),
                        F.lit(None).cast("int").alias("cluster"))
    if model.k:
        feats = feats.select("*", F.col("_features.bucket").alias("_buckets"),
                             F.col("_features.tf").cast("array<double>").alias("_counts"))
        nearest = F.coalesce(nearest_center("_buckets", "_counts", model), no_score)
    else:
        nearest = no_score
    out = feats.select("*", F.inline(F.array(nearest))).drop("_buckets", "_counts")
    return out if keep_features else out.drop("_features")


def _model_zeros(spark: SparkSession, model: CenterModel) -> DataFrame:
    """One row per model cluster with zero posts and zero cost."""
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in model.clusters])).alias("cluster"),
        F.lit(0).cast("bigint").alias("posts"), F.lit(0.0).alias("cost"))


def _per_cluster(spark: SparkSession, scored: DataFrame, model: CenterModel) -> DataFrame:
    """Posts and summed squared distance per cluster, every model cluster
    present. Zero rows are added by a union rather than a join, so no
    predicate on the cluster is pushed back into the scoring step."""
    sums = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("posts"),
                                         F.sum("sq_distance").alias("cost"))
    return (sums.unionByName(_model_zeros(spark, model)).groupBy("cluster")
            .agg(F.sum("posts").cast("bigint").alias("posts"), F.sum("cost").alias("cost")))


def cluster_sizes(spark: SparkSession, posts: DataFrame, model: CenterModel) -> DataFrame:
    """Rows per model cluster (0 when none), plus a null-cluster row for
    rows without text when there are any."""
    scored = assign_clusters(posts.select("text"), model)
    return _per_cluster(spark, scored, model).select("cluster", "posts")


def cluster_cost(spark: SparkSession, posts: DataFrame, model: CenterModel) -> DataFrame:
    """Per cluster: rows assigned, their summed and mean squared distance."""
    scored = assign_clusters(posts.filter(F.col("text").isNotNull()).select("text"), model)
    totals = _per_cluster(spark, scored, model)
    return totals.select("cluster", "posts", F.coalesce("cost", F.lit(0.0)).alias("cost"),
                         F.when(F.col("posts") > 0, F.col("cost") / F.col("posts"))
                         .alias("mean_cost"))


def total_costs(posts: DataFrame, *models: CenterModel) -> tuple[int, list[float]]:
    """Number of rows with a text, and for each model the sum of their squared
    distances to its nearest centre (0 for a model without centres).

    The posts are read once for all models. Each partition counts the buckets of
    its texts and sums their distances, a batch of texts at a time.
    """
    texts = posts.filter(F.col("text").isNotNull())
    buckets = texts.select(*[gram_buckets(char_bigrams("text"), width).alias(str(width))
                             for width in sorted({m.num_features for m in models})])
    sums = buckets.mapInArrow(partial(_sum_of_distances, models=models), "texts long, costs array<double>")
    row = sums.agg(F.coalesce(F.sum("texts"), F.lit(0)),
                   *[F.coalesce(F.sum(F.col("costs")[i]), F.lit(0.0)) for i in range(len(models))]).first()
    return row[0], list(row[1:])


def total_cost(posts: DataFrame, model: CenterModel) -> tuple[int, float]:
    """:func:`total_costs` of one model."""
    texts, (cost,) = total_costs(posts, model)
    return texts, cost


def cluster_language_mix(posts: DataFrame, model: CenterModel) -> DataFrame:
    """Rows per (cluster, author language as stored)."""
    scored = assign_clusters(posts.select("text", F.col("user.lang").alias("lang")), model)
    return scored.groupBy("cluster", "lang").agg(F.count(F.lit(1)).alias("posts"))


def cluster_representatives(posts: DataFrame, model: CenterModel, n: int = 10) -> DataFrame:
    """The ``n`` distinct posts nearest to each centre.

    A post counts once, from its earliest arrival. Rows are scored where the
    scan left them; only ids, times and scores are shuffled to find the
    nearest posts, and their texts (at most ``n`` per cluster) are looked up
    at the end.
    """
    with_text = posts.filter(F.col("text").isNotNull()).select("post_id", "received_at", "text")
    scored = assign_clusters(with_text, model).withColumn("text_key", F.xxhash64("text"))
    first = scored.groupBy("post_id").agg(
        F.min(F.struct("received_at", "text_key", "cluster", "sq_distance")).alias("_f"))
    w = Window.partitionBy("cluster").orderBy("sq_distance", "post_id")
    ranked = (first.select("post_id", "_f.*").withColumn("rank", F.row_number().over(w))
              .filter(F.col("rank") <= n).withColumnsRenamed({"post_id": "_id", "received_at": "_at"}))
    same = (F.col("post_id").eqNullSafe(F.col("_id")) & F.col("received_at").eqNullSafe(F.col("_at"))
            & (F.xxhash64("text") == F.col("text_key")))
    found = with_text.join(F.broadcast(ranked), same)
    return (found.groupBy("cluster", F.col("rank").cast("int").alias("rank"), "post_id", "sq_distance")
            .agg(F.first("text").alias("text"))
            .select("cluster", "rank", "post_id", "text", "sq_distance"))


def cluster_examples(posts: DataFrame, model: CenterModel, n: int = 100,
                     per_cluster: bool = False) -> DataFrame:
    """The first ``n`` posts with text by ``(received_at, post_id)`` with
    their cluster; with ``per_cluster`` the first ``n`` of every cluster."""
    order = ["received_at", "post_id"]
    with_text = posts.filter(F.col("text").isNotNull()).select("post_id", "received_at", "text")
    if not per_cluster:
        scored = assign_clusters(with_text.orderBy(*order).limit(n), model)
    else:
        scored = assign_clusters(with_text, model)
        w = Window.partitionBy("cluster").orderBy(*order)
        scored = scored.withColumn("_seq", F.row_number().over(w)).filter(F.col("_seq") <= n)
    return scored.select("cluster", "post_id", "received_at", "text")


# ------------------------------------------------------------ training ----

def _by_content(texts: DataFrame, column: str) -> DataFrame:
    """Each distinct text with its number of rows as ``weight``, laid out by content.

    The number of partitions, the partition and the place of a text depend on
    the texts alone, not on how they were stored or how large the cluster is.
    """
    distinct = texts.groupBy(F.col(column).alias("text")).agg(F.count("*").cast("double").alias("weight"))
    parts = max(MIN_TRAINING_PARTS, texts.count() // TEXTS_PER_PART)
    return distinct.repartition(parts, "text").sortWithinPartitions("text")


def training_vectors(posts: DataFrame, text_col: str = "text",
                     num_features: int = NUM_FEATURES) -> DataFrame:
    """Sparse count vectors (``features``) of the distinct texts with their
    ``weight``, the number of rows that hold the text, and the ``buckets`` that
    the vector counts.

    Bucket ids become tokens for a count vectorizer whose vocabulary is the
    bucket ids themselves, so the vectors are built in the JVM.
    """
    from pyspark.ml.feature import CountVectorizerModel

    texts = _by_content(posts.select(text_col).filter(F.col(text_col).isNotNull()), text_col)
    buckets = texts.select(gram_buckets(char_bigrams("text"), num_features).alias("buckets"), "weight")
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(num_features)], inputCol="_tokens", outputCol="features")
    return (vectorizer.transform(buckets.withColumn("_tokens", F.col("buckets").cast("array<string>")))
            .select("features", "weight", "buckets"))


def fit_kmeans_each(vectors: DataFrame, ks: Iterable[int], max_iter: int = 100, seed: int = 42,
                    tol: float = 1e-4, num_features: int = NUM_FEATURES) -> list[tuple[CenterModel, float]]:
    """Fit k-means (k-means|| start, Euclidean) on :func:`training_vectors` for each k.

    Returns ``(CenterModel, training_cost)`` per k. All fits share each pass over the
    vectors, and one that has converged leaves the passes that follow. The start is
    drawn by partition and row, so for vectors laid out by content one seed gives one
    start, however the posts are partitioned. A corpus with fewer distinct vectors
    than ``k`` yields fewer centres; without any vector a model has no centres.
    """
    from pyspark.ml.clustering import KMeans

    ks = list(ks)
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    blocks = (vectors.select("buckets", "weight").rdd
              .mapPartitions(partial(_vector_blocks, width=num_features)).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        squares = blocks.map(lambda block: float(block[2] @ block[3])).sum()
        if vectors.isEmpty():
            return [(CenterModel((), (), num_features), 0.0) for _ in ks]
        start = KMeans(maxIter=0, seed=seed, featuresCol="features", weightCol="weight",
                       initMode="k-means||", solver="row")
        # A selection is kept by the trainer in its own form, which it reads faster.
        plain = vectors.select("features", "weight")
        centers = [np.array(start.copy({start.k: k}).fit(plain).clusterCenters()) for k in ks]
        vectors.unpersist()
        # One task a core: each sends back the sums of all its blocks.
        blocks_by_core = blocks.coalesce(vectors.sparkSession.sparkContext.defaultParallelism)
        costs, moving = [0.0] * len(ks), list(range(len(ks)))
        for _ in range(max_iter):
            if not moving:
                break
            step = partial(_sums_of_nearest, fits=[centers[i] for i in moving])
            sums = blocks_by_core.mapPartitions(step).treeReduce(np.add)
            ends = np.cumsum([len(centers[i]) for i in moving])[:-1]
            for i, of_fit in zip(list(moving), np.split(sums, ends)):
                old, total, weight = centers[i], of_fit[:, :-1], of_fit[:, -1:]
                costs[i] = max(0.0, float(squares - 2 * (old * total).sum() + (weight * old ** 2).sum()))
                centers[i] = np.where(weight > 0, total / np.maximum(weight, 1), old)
                if ((centers[i] - old) ** 2).sum(axis=1).max() <= tol ** 2:
                    moving.remove(i)
    finally:
        vectors.unpersist()
        blocks.unpersist()
    return [(CenterModel(tuple(range(len(c))), tuple(map(tuple, c.tolist())), num_features), cost)
            for c, cost in zip(centers, costs)]


def fit_kmeans(vectors: DataFrame, k: int = 10, max_iter: int = 100, seed: int = 42,
               tol: float = 1e-4, num_features: int = NUM_FEATURES) -> tuple[CenterModel, float]:
    """:func:`fit_kmeans_each` for one k."""
    return fit_kmeans_each(vectors, (k,), max_iter, seed, tol, num_features)[0]


def kmeans_train(spark: SparkSession, posts: DataFrame, k: int = 10, max_iter: int = 100,
                 seed: int = 42) -> DataFrame:
    """Fit k-means on the hashed bigram vectors of all texts; the centres."""
    model, _ = fit_kmeans(training_vectors(posts), k, max_iter, seed)
    return model.to_frame(spark).select("cluster", "center")


def kmeans_cost_by_k(spark: SparkSession, posts: DataFrame, ks=(2, 4, 6, 8, 10, 12),
                     max_iter: int = 100, seed: int = 42) -> DataFrame:
    """Total within-cluster cost of a fit for each k, to choose k."""
    ks = list(ks)
    fits = fit_kmeans_each(training_vectors(posts), ks, max_iter, seed)
    rows = [(int(k), model.k, cost) for k, (model, cost) in zip(ks, fits)]
    return spark.createDataFrame(rows, "k int, clusters int, cost double")


# The Python steps below are shipped to executors by value, so they need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _vector_blocks(rows: Iterator[Row], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Vectors in blocks: the places of the counts above zero in the block's matrix,
    these counts, and each vector's weight, squared length and number of places."""
    while block := list(islice(rows, BLOCK_VECTORS)):
        row = np.repeat(np.arange(len(block)), [len(r["buckets"]) for r in block])
        buckets = np.fromiter(chain.from_iterable(r["buckets"] for r in block), np.int64, len(row))
        at, counts = np.unique(row * width + buckets, return_counts=True)
        squares = np.bincount(at // width, counts.astype(float) ** 2, len(block))
        yield (at.astype(np.min_scalar_type(len(block) * width)),
               counts.astype(np.min_scalar_type(counts.max(initial=0))),
               np.array([r["weight"] for r in block]), squares, np.bincount(at // width, minlength=len(block)))


def _sums_of_nearest(blocks: Iterator[tuple[np.ndarray, ...]], fits: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For the centres of all fits, one below the other: the weighted sum of the
    vectors to which a centre is the nearest of its fit, and in the last column their weight.

    Distances are compared in single precision. Where that cannot tell the nearest
    centre for sure, they are computed again in double precision.
    """
    centers = np.concatenate(fits)
    norms, width = (centers ** 2).sum(axis=1)[:, None], centers.shape[1]
    lengths = np.sqrt(norms)
    ends = np.cumsum([len(c) for c in fits])
    parts = [slice(end - len(c), end) for c, end in zip(fits, ends)]
    sums = np.zeros((len(centers), width + 1))
    for at, counts, weights, squares, places in blocks:
        # Sums of whole numbers are exact in single precision up to 2 ** 24.
        largest = float(counts.max(initial=0)) * weights.sum()
        kind = np.float32 if max(largest, weights.sum()) < 2 ** 24 else np.float64
        vectors = np.zeros((len(weights), width), kind)
        vectors.ravel()[at] = counts
        distances = norms.astype(kind) - 2 * (centers.astype(kind) @ vectors.T)
        # What rounding can change in a distance grows with both vectors' lengths.
        reach = (2 * np.finfo(np.float32).eps * (places + 4) * np.sqrt(squares)).astype(kind)
        error = lengths.astype(kind) * reach + (2 * np.finfo(np.float32).eps * norms).astype(kind)
        lowest, highest = distances - error, distances + error
        nearest = np.empty(distances.shape, kind)
        for part in parts:
            near = lowest[part] <= highest[part].min(axis=0)
            again = np.flatnonzero(near.sum(axis=0) > 1)
            if len(again):
                exact = norms[part] - 2 * (centers[part] @ vectors[again].T.astype(float))
                near[:, again] = np.arange(len(exact))[:, None] == exact.argmin(axis=0)
            nearest[part] = near
        nearest *= weights.astype(kind)
        sums[:, :-1] += nearest @ vectors
        sums[:, -1] += nearest.sum(axis=1)
    yield sums


def _sum_of_distances(batches: Iterator[pa.RecordBatch], models: tuple[CenterModel, ...]
                      ) -> Iterator[pa.RecordBatch]:
    """Number of texts, given as the buckets of their bigrams for each width, and
    per model their summed squared distance to the nearest centre."""
    centers = [np.array(m.centers) for m in models]
    texts, costs = 0, np.zeros(len(models))
    for batch in batches:
        n = batch.num_rows
        texts += n
        entries = {}
        for name, buckets in zip(batch.schema.names, batch.columns):
            width, row = int(name), np.repeat(np.arange(n), buckets.value_lengths().to_numpy())
            at, tf = np.unique(row * width + buckets.flatten().to_numpy(), return_counts=True)
            entries[width] = at // width, at % width, tf.astype(float)
        for i, model in enumerate(models):
            if model.k:
                row, bucket, tf = entries[model.num_features]
                distances = [(c ** 2).sum() - 2 * np.bincount(row, tf * c[bucket], n) for c in centers[i]]
                costs[i] += np.min(distances, axis=0).sum() + (tf ** 2).sum()
    yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([costs.tolist()], pa.list_(pa.float64()))],
                                     ["texts", "costs"])


def _sums_per_cluster(batches: Iterator[pa.RecordBatch], model: CenterModel
                      ) -> Iterator[pa.RecordBatch]:
    """Sum of the vectors nearest to each centre, by bucket. Bucket -1 holds
    their number."""
    ids, centers = (np.array(part) for part in zip(*sorted(zip(model.clusters, model.centers))))
    norms, width = (centers ** 2).sum(axis=1), model.num_features
    sums, members = np.zeros(len(ids) * width), np.zeros(len(ids), np.int64)
    for batch in batches:
        buckets, counts = (c.flatten().to_numpy() for c in batch.columns)
        row = np.repeat(np.arange(batch.num_rows), batch.column(0).value_lengths().to_numpy())
        products = np.stack([np.bincount(row, counts * center[buckets], batch.num_rows)
                             for center in centers], axis=1)
        nearest = (norms - 2 * products).argmin(axis=1)     # the lowest id of equals
        sums += np.bincount(nearest[row] * width + buckets, counts, len(sums))
        members += np.bincount(nearest, minlength=len(ids))
    at = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids, ids[at // width]]), pa.int32()),
         pa.array(np.concatenate([np.full(len(ids), -1), at % width]), pa.int32()),
         pa.array(np.concatenate([members, sums[at]]), pa.float64())], ["cluster", "bucket", "mass"])


def kmeans_warm_start(spark: SparkSession, posts: DataFrame, model: CenterModel,
                      rounds: int = 5) -> DataFrame:
    """Refine a model by ``rounds`` assign-and-average rounds on the feed.

    Bucket counts are computed once and kept. Each round scores them against
    the current centres in place and sums them per partition, so the shuffle
    carries at most ``k * num_features`` rows per partition. A centre with no
    vectors is kept unchanged.
    """
    vectors = featurize(posts.filter(F.col("text").isNotNull()).select("text"),
                        "text", model.num_features).select("features.bucket", "features.tf")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    members = {c: 0 for c in model.clusters}
    try:
        for _ in range(rounds):
            sums = (vectors.mapInArrow(partial(_sums_per_cluster, model=model),
                                       "cluster int, bucket int, mass double")
                    .groupBy("cluster", "bucket").agg(F.sum("mass").alias("mass")).collect())
            sizes: dict[int, int] = {}
            totals: dict[int, list[float]] = {}
            for r in sums:
                if r["bucket"] < 0:
                    sizes[r["cluster"]] = int(r["mass"])
                else:
                    totals.setdefault(r["cluster"], [0.0] * model.num_features)[r["bucket"]] = \
                        float(r["mass"])
            centers = []
            for c, old in zip(model.clusters, model.centers):
                n = sizes.get(c, 0)
                if n == 0:
                    centers.append(old)
                else:
                    mass = totals.get(c, [0.0] * model.num_features)
                    centers.append(tuple(m / n for m in mass))
            model = CenterModel(model.clusters, tuple(centers), model.num_features)
            members = {c: sizes.get(c, 0) for c in model.clusters}
    finally:
        vectors.unpersist()
    rows = [(c, list(v), int(members[c])) for c, v in zip(model.clusters, model.centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, members bigint")


#: Reference SQL (DuckDB): a saved model as stored.
SAVED_MODEL_SQL = "SELECT cluster, center, num_features FROM saved_centers"
