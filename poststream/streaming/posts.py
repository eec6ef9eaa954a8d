"""Streaming jobs over the post stream.

Batches are cut on arrival time (``received_at``) exactly as in
:mod:`poststream.operators.batches`, inside each micro-batch, so a stream
replayed from recorded data gives the same batches as the live feed. State
that must outlive a micro-batch (the collector's running total, rows already
kept from a batch) is kept in a small ledger table next to the output and
keyed by micro-batch id, so a restart from the checkpoint neither rewrites
nor skips a batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poststream.functions import jsonx
from poststream.operators import batches as B
from poststream.operators.clustering import CenterModel, assign_clusters
from poststream.operators.feed import post_struct
from poststream.sources.keyed import KeyedTable
from poststream.sources.topics import TopicSink
from poststream.streaming.runner import (path_exists, read_parquet_or_empty, start,
                                         write_epoch)


class BatchLedger:
    """Rows written per arrival batch, for totals and caps.

    Batches are kept in parts of ``part_batches`` consecutive numbers (a day of
    2-second batches). A micro-batch reads and rewrites the parts that its rows
    fall in, and a table with one total per part, so its cost does not grow with
    the age of the stream. Two folders take turns for that table and for each
    part: a micro-batch reads what its predecessors left in one and writes to the
    other. A replay therefore starts from the same totals.
    """

    def __init__(self, path: str, part_batches: int = 43_200):
        self.path = path
        self.part_batches = part_batches

    def _parts(self, batches: DataFrame) -> DataFrame:
        return batches.withColumn("part", F.floor(F.col("batch_id") / self.part_batches))

    def _totals(self, spark: SparkSession, epoch_id: int) -> dict[int, tuple[int, int]]:
        """Rows, and the folder in use, of every part before this micro-batch."""
        held = read_parquet_or_empty(spark, f"{self.path}/totals/turn={(epoch_id + 1) % 2}",
                                     "part bigint, rows bigint, folder int")
        return {r["part"]: (r["rows"], r["folder"]) for r in held.collect()}

    def _held(self, spark: SparkSession, parts: dict[int, tuple[int, int]]) -> DataFrame:
        schema = "batch_id bigint, rows bigint"
        folders = [f"{self.path}/batches/part={p}/folder={f}" for p, (_, f) in parts.items()]
        return spark.read.schema(schema).parquet(*folders) if folders else \
            spark.createDataFrame([], schema)

    def earlier(self, batches: DataFrame, epoch_id: int) -> DataFrame:
        """``batch_id, rows`` that earlier micro-batches wrote, for the parts that
        ``batches`` (``batch_id``) fall in; each other part is a single row."""
        spark = batches.sparkSession
        totals = self._totals(spark, epoch_id)
        mine = {r["part"] for r in self._parts(batches).select("part").distinct().collect()}
        others = [((part + 1) * self.part_batches - 1, rows)
                  for part, (rows, _) in totals.items() if part not in mine]
        held = self._held(spark, {p: t for p, t in totals.items() if p in mine})
        return held.unionByName(spark.createDataFrame(others, "batch_id bigint, rows bigint"))

    def record(self, counts: DataFrame, epoch_id: int) -> None:
        """Add this micro-batch's ``batch_id, rows``."""
        spark = counts.sparkSession
        counts = counts.select("batch_id", "rows")
        totals = self._totals(spark, epoch_id)
        added = {r["part"]: r["n"] for r in
                 self._parts(counts).groupBy("part").agg(F.sum("rows").alias("n")).collect()}
        held = self._held(spark, {p: t for p, t in totals.items() if p in added})
        for part, rows in added.items():
            before, folder = totals.get(part, (0, 1))
            totals[part] = (before + rows, 1 - folder)
        if added:
            folder = F.create_map(*[F.lit(x) for p in added for x in (p, totals[p][1])])
            (self._parts(held.unionByName(counts).groupBy("batch_id").agg(F.sum("rows").alias("rows")))
             .withColumn("folder", folder[F.col("part")]).repartition("part")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("part", "folder").parquet(f"{self.path}/batches"))
        (spark.createDataFrame([(p, *t) for p, t in totals.items()], "part bigint, rows bigint, folder int")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.path}/totals/turn={epoch_id % 2}"))


def archive_line(posts: DataFrame) -> DataFrame:
    return posts.withColumn("line", jsonx.post_json(post_struct(posts)))


class ArchiveCollector:
    """foreachBatch handler that archives whole arrival batches until the
    running total passes the quota; see :func:`collect_posts_to_archive`."""

    def __init__(self, archive_dir: str, ledger_dir: str, quota: int,
                 interval_seconds: float, origin: dt.datetime):
        self.archive_dir = archive_dir
        self.ledger = BatchLedger(ledger_dir)
        self.quota = quota
        self.interval = interval_seconds
        self.origin = origin
        self.quota_passed = False

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = B.with_batch(batch, self.interval, self.origin)
        sizes = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).persist()
        # An arrival batch is judged by the rows of the batches before it only, so
        # one that a micro-batch boundary cuts is written whole.
        so_far = (self.ledger.earlier(sizes, epoch_id).unionByName(sizes)
                  .groupBy("batch_id").agg(F.sum("rows").alias("rows")))
        within = B.batches_within_quota(so_far, self.quota).select("batch_id")
        allowed = sizes.join(within, "batch_id", "left_semi").persist()
        kept = rows.join(allowed, "batch_id", "left_semi")
        # Each micro-batch has its own folder within an arrival batch; a replay
        # replaces what it wrote. Rebalancing spreads the folders over tasks.
        (archive_line(kept).select("batch_id", F.lit(epoch_id).alias("epoch"), "line")
         .hint("rebalance", "batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "epoch").text(self.archive_dir))
        self.ledger.record(allowed, epoch_id)
        if allowed.count() < sizes.count():
            self.quota_passed = True
        allowed.unpersist()
        sizes.unpersist()


def collect_posts_to_archive(posts: DataFrame, archive_dir: str, checkpoint: str,
                             quota: int = 10_000, interval_seconds: float = 2.0,
                             origin: dt.datetime = B.DEFAULT_ORIGIN,
                             trigger: str | None = None) -> tuple[StreamingQuery, ArchiveCollector]:
    """Collect a post stream into a JSON-lines archive.

    Rows are grouped into arrival batches of ``interval_seconds``; each
    non-empty batch goes, whole, to its own folder ``batch_id=N`` as one
    compact JSON object per line with null fields left out. A batch is
    written while the rows of the batches before it number at most ``quota``;
    the batch that lifts the total above the quota is the last one, and the
    collector is done when a later batch arrives. The caller stops the query
    once ``collector.quota_passed`` is set (see :func:`run_collector`).
    """
    collector = ArchiveCollector(archive_dir, f"{checkpoint}-ledger", quota,
                                 interval_seconds, origin)
    query = start(posts.writeStream.foreachBatch(collector), checkpoint, trigger,
                  "collect_posts_to_archive")
    return query, collector


def run_collector(query: StreamingQuery, collector: ArchiveCollector,
                  poll_seconds: float = 1.0) -> None:
    """Wait until the stream ends or the quota is passed, then stop it."""
    while query.isActive and not collector.quota_passed:
        query.awaitTermination(poll_seconds)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"collector failed: {query.exception()}")


def read_archive(spark: SparkSession, archive_dir: str, interval_seconds: float = 2.0,
                 origin: dt.datetime = B.DEFAULT_ORIGIN) -> DataFrame:
    """Lines of a collected archive with the start of their batch."""
    if not path_exists(spark, archive_dir, "text"):
        return spark.createDataFrame([], "batch_start timestamp, line string")
    lines = spark.read.text(archive_dir)
    return lines.select(B.batch_start(F.col("batch_id"), interval_seconds, origin)
                        .alias("batch_start"), F.col("value").alias("line"))


class CappedBatches:
    """Keeps the first ``cap`` rows of every arrival batch of a micro-batch,
    counting rows of the same batch kept by earlier micro-batches."""

    def __init__(self, ledger_dir: str, cap: int, interval_seconds: float,
                 origin: dt.datetime):
        self.ledger = BatchLedger(ledger_dir)
        self.cap = cap
        self.interval = interval_seconds
        self.origin = origin

    def kept(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        rows = B.with_batch(batch, self.interval, self.origin)
        earlier = self.ledger.earlier(rows, epoch_id).withColumnRenamed("rows", "_done")
        ranked = B.first_per_batch(rows, self.cap)
        ranked = ranked.join(earlier, "batch_id", "left")
        return ranked.filter(F.col("_seq") + F.coalesce("_done", F.lit(0)) <= self.cap) \
            .drop("_seq", "_done")

    def record(self, kept: DataFrame, epoch_id: int) -> None:
        self.ledger.record(kept.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")), epoch_id)


def relay_messages(kept: DataFrame, topic: str) -> DataFrame:
    """Null-keyed messages whose value is the post as indented JSON."""
    return kept.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                       jsonx.post_json(post_struct(kept), pretty=True).alias("value"))


def relay_posts_to_topic(posts: DataFrame, sink: TopicSink, checkpoint: str,
                         topic: str = "spark-streaming", cap: int = B.DEFAULT_CAP,
                         interval_seconds: float = 2.0, origin: dt.datetime = B.DEFAULT_ORIGIN,
                         trigger: str | None = None) -> StreamingQuery:
    """Publish the first ``cap`` posts of every arrival batch to ``topic``.

    A failed publish raises, failing the micro-batch, so a restart from the
    checkpoint retries it rather than skipping it.
    """
    capper = CappedBatches(f"{checkpoint}-ledger", cap, interval_seconds, origin)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        kept = capper.kept(batch, epoch_id).persist()
        try:
            sink.publish(relay_messages(kept, topic), str(epoch_id))
            capper.record(kept, epoch_id)
        finally:
            kept.unpersist()
            batch.unpersist()

    return start(posts.writeStream.foreachBatch(publish), checkpoint, trigger,
                 "relay_posts_to_topic")


def stream_posts_to_keyed_table(posts: DataFrame, table: KeyedTable, checkpoint: str,
                                cap: int = B.DEFAULT_CAP, interval_seconds: float = 3.0,
                                origin: dt.datetime = B.DEFAULT_ORIGIN,
                                trigger: str | None = None) -> StreamingQuery:
    """Upsert the first ``cap`` posts of every arrival batch into a table
    keyed by post id; the value is the post as indented JSON and a later
    arrival of the same id replaces an earlier one. ``table`` is keyed on
    ``id`` with version ``received_at``."""
    capper = CappedBatches(f"{checkpoint}-ledger", cap, interval_seconds, origin)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        kept = capper.kept(batch, epoch_id).persist()
        try:
            rows = kept.select(F.col("post_id").cast("string").alias("id"), "received_at",
                               jsonx.post_json(post_struct(kept), pretty=True).alias("tweet_text"))
            table.write(rows, epoch_id)
            capper.record(kept, epoch_id)
        finally:
            kept.unpersist()
            batch.unpersist()

    return start(posts.writeStream.foreachBatch(upsert), checkpoint, trigger,
                 "stream_posts_to_keyed_table")


def posts_keyed_table(path: str | None, format: str = "parquet",
                      options: dict[str, str] | None = None) -> KeyedTable:
    """The keyed post table written by :func:`stream_posts_to_keyed_table`: a log
    at ``path``, or a database table named by ``format`` and ``options``."""
    return KeyedTable(path, ["id"], ["received_at"], ["tweet_text"], format, options or {})


def score_stream_by_cluster(posts: DataFrame, model: CenterModel, cluster: int, out_dir: str,
                            checkpoint: str, preview_rows: int = 10,
                            trigger: str | None = None) -> StreamingQuery:
    """Keep the posts whose nearest saved centre is ``cluster``.

    The model is checked and shipped once, before the stream starts; a
    cluster id that is not in the model is refused before any row is read.
    Every micro-batch prints its first ``preview_rows`` matching texts.
    """
    if cluster not in model.clusters:
        raise ValueError(f"cluster {cluster} is not in the model (ids {list(model.clusters)})")
    scored = assign_clusters(posts, model)
    matches = scored.filter(F.col("cluster") == cluster).select("post_id", "received_at", "text")

    def emit(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            write_epoch(batch, out_dir, epoch_id)
            batch.select("text").show(preview_rows, truncate=False)
        finally:
            batch.unpersist()

    return start(matches.writeStream.foreachBatch(emit), checkpoint, trigger,
                 "score_stream_by_cluster")


def label_posts(posts: DataFrame, model: CenterModel, collected: DataFrame, out_dir: str,
                checkpoint: str, interval_seconds: float = 2.0,
                origin: dt.datetime = B.DEFAULT_ORIGIN, trigger: str | None = None
                ) -> StreamingQuery:
    """Label every post with its cluster and with whether it was collected.

    ``collected`` lists the ``batch_start`` of the archived arrival batches, each
    of which the collector writes whole; its quota bounds their number.
    """
    start_time = B.batch_start(F.col("batch_id"), interval_seconds, origin)
    rows = B.with_batch(posts, interval_seconds, origin).withColumn("batch_start", start_time)
    held = F.broadcast(collected.withColumn("held", F.lit(True)))
    labelled = assign_clusters(
        rows.join(held, "batch_start", "left").select(
            "post_id", "received_at", "text", F.col("held").isNotNull().alias("collected")), model)
    return start(labelled.drop("sq_distance").writeStream.format("parquet").option("path", out_dir),
                 checkpoint, trigger, "label_posts")


def dedupe_redelivered_posts(posts: DataFrame, table: KeyedTable, checkpoint: str,
                             trigger: str | None = None) -> StreamingQuery:
    """Keep each post id's first arrival.

    The checkpoint holds the ids and arrival times seen, no texts: a row that is
    read again, in whatever micro-batch, is dropped there. What is left goes to
    ``table`` (see :func:`first_arrivals_table`), where the earliest arrival of
    an id wins over copies delivered later.
    """
    fresh = posts.dropDuplicates(["post_id", "received_at"]).select(
        "post_id", (-F.unix_micros("received_at")).alias("earliness"), "received_at", "created_at", "text")
    return start(fresh.writeStream.foreachBatch(table.write), checkpoint, trigger,
                 "dedupe_redelivered_posts")


def first_arrivals_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["post_id"], ["earliness"], ["received_at", "created_at", "text"])


def _running_counts(rows: DataFrame, keys: list[str], table: KeyedTable, checkpoint: str,
                    trigger: str | None, name: str) -> StreamingQuery:
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        table.write(batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")), epoch_id)

    return start(rows.writeStream.outputMode("update").foreachBatch(upsert), checkpoint,
                 trigger, name)


def language_counts_stream(posts: DataFrame, table: KeyedTable, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    """Running post counts per author language; every micro-batch upserts the
    updated totals into ``table`` (key ``lang``, version ``epoch``)."""
    counts = posts.groupBy(F.col("user.lang").alias("lang")).agg(F.count(F.lit(1)).alias("cnt"))
    return _running_counts(counts, ["lang"], table, checkpoint, trigger, "language_counts_stream")


def counts_table(path: str, keys: list[str], value: str) -> KeyedTable:
    return KeyedTable(path, keys, ["epoch"], [value])


def _window_counts(rows: DataFrame, out_dir: str, checkpoint: str, window: str,
                   trigger: str | None, name: str) -> StreamingQuery:
    """Write every micro-batch's counts per arrival window and key to a folder
    of its own, which a replay overwrites. No state is kept between
    micro-batches and no row is too late to count."""
    key = next(c for c in rows.columns if c != "received_at")

    def add(batch: DataFrame, epoch_id: int) -> None:
        counts = (batch.groupBy(F.window("received_at", window).start.alias("window_start"), key)
                  .agg(F.count(F.lit(1)).alias("rows")))
        write_epoch(counts.coalesce(1), out_dir, epoch_id)

    return start(rows.writeStream.foreachBatch(add), checkpoint, trigger, name)


def read_window_counts(spark: SparkSession, out_dir: str, key: str, value: str,
                       key_type: str = "string") -> DataFrame:
    """The counts of all micro-batches added up: ``window_start``, key and count."""
    parts = read_parquet_or_empty(spark, out_dir,
                                  f"window_start timestamp, {key} {key_type}, rows long")
    return parts.groupBy("window_start", key).agg(F.sum("rows").alias(value))


def language_counts_per_window(posts: DataFrame, out_dir: str, checkpoint: str,
                               window: str = "1 hour",
                               trigger: str | None = None) -> StreamingQuery:
    """Post counts per author language in arrival-time windows, late rows
    included; :func:`read_window_counts` gives the totals."""
    return _window_counts(posts.select("received_at", F.col("user.lang").alias("lang")), out_dir,
                          checkpoint, window, trigger, "language_counts_per_window")


def cluster_counts_stream(posts: DataFrame, model: CenterModel, out_dir: str, checkpoint: str,
                          window: str = "1 hour", trigger: str | None = None) -> StreamingQuery:
    """Posts per saved-model cluster in arrival-time windows (null cluster
    for posts without text); the model is shipped once at start."""
    scored = assign_clusters(posts.select("received_at", "text"), model)
    return _window_counts(scored.select("received_at", "cluster"), out_dir, checkpoint, window,
                          trigger, "cluster_counts_stream")


def post_stream(posts: DataFrame, out_dir: str, checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Deliver every row of the stream, unfiltered, to Parquet files."""
    return start(posts.writeStream.format("parquet").option("path", out_dir), checkpoint,
                 trigger, "post_stream")


def post_text_stream(posts: DataFrame, out_dir: str, checkpoint: str,
                     trigger: str | None = None) -> StreamingQuery:
    """The text of every post, as a stream."""
    return start(posts.select("post_id", "received_at", "text").writeStream.format("parquet")
                 .option("path", out_dir), checkpoint, trigger, "post_text")
