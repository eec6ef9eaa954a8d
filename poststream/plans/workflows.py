"""Whole workflows, each run on its own: ``python -m poststream run NAME``.

Each takes a session, the folder of input tables and an output folder (by
default a new one under the session's shared checkpoint folder), and returns
what it produced as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.operators import archive, clustering, keyed
from poststream.operators import topics as topic_ops
from poststream.plans.explore import explore_and_train
from poststream.session import work_dir
from poststream.sources.archive import read_archive_folder
from poststream.sources.keyed import KeyedTable
from poststream.sources.tables import read_table, read_table_stream, spread, table_path
from poststream.sources.topics import TopicLog, TopicSink
from poststream.streaming import posts as post_jobs
from poststream.streaming import topics as topic_jobs
from poststream.streaming.runner import await_done, read_parquet_or_empty

POST_TOPICS = ("post-stream", "post-archive")


def collect_train_and_score(spark: SparkSession, base: str, out: str | None = None,
                            quota: int = 10_000, interval: float = 2.0, k: int = 10,
                            max_iter: int = 100, seed: int = 42) -> DataFrame:
    """Collect the feed into an archive, explore it and train on it, then label
    every row of the feed with its cluster and whether the archive holds it."""
    out = out or work_dir(spark, "collect_train_and_score")
    query, collector = post_jobs.collect_posts_to_archive(
        read_table_stream(spark, base, "post_feed"), f"{out}/archive", f"{out}/collecting",
        quota=quota, interval_seconds=interval)
    post_jobs.run_collector(query, collector)
    lines = read_archive_folder(spark, f"{out}/archive", interval)
    explore_and_train(spark, lines, f"{out}/model", f"{out}/reports", k=k, max_iter=max_iter,
                      seed=seed, fields=archive.FEED_FIELDS)
    collected = lines.select(F.col("batch_time").alias("batch_start"))
    model = (clustering.load_model(spark, f"{out}/model")
             if clustering.model_exists(spark, f"{out}/model") else clustering.NO_MODEL)
    await_done(post_jobs.label_posts(
        read_table_stream(spark, base, "post_feed"), model,
        collected.distinct(), f"{out}/labelled", f"{out}/labelling", interval))
    return read_parquet_or_empty(
        spark, f"{out}/labelled",
        "post_id bigint, received_at timestamp, text string, collected boolean, cluster int")


def retrain_and_promote(spark: SparkSession, base: str, out: str | None = None, k: int = 10,
                        max_iter: int = 100, seed: int = 42) -> DataFrame:
    """Train a new model on the archive and let it replace the saved one if it
    fits the feed better (a lower sum of squared distances)."""
    out = out or work_dir(spark, "retrain_and_promote")
    clustering.save_model(spark, read_table(spark, base, "saved_centers"), f"{out}/model")
    saved = clustering.load_model(spark, f"{out}/model")
    records = archive.parse_records(spread(read_table(spark, base, "archive_lines")))
    new, _ = clustering.fit_kmeans(clustering.training_vectors(records), k, max_iter, seed)
    posts = spread(read_table(spark, base, "post_feed").select("text"))
    texts, (saved_cost, new_cost) = clustering.total_costs(posts, saved, new)
    replaced = new.k > 0 and new_cost < saved_cost
    if replaced:
        clustering.save_model(spark, new, f"{out}/model", overwrite=True)
    return spark.createDataFrame(
        [(texts, saved_cost, new_cost, replaced)],
        "texts bigint, saved_cost double, new_cost double, replaced boolean")


def publish_post_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store the latest archived copy of each post as typed columns, in one
    folder per creation day; lines that are not posts are set aside."""
    out = out or work_dir(spark, "publish_post_table")
    latest, rejected = archive.compact_archive(spread(read_table(spark, base, "archive_lines")))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    posts = archive.typed_posts(latest)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86_400).cast("int"))
    (posts.withColumn("day", day).hint("rebalance", "day")
     .write.mode("overwrite").partitionBy("day").parquet(f"{out}/posts"))
    return read_parquet_or_empty(spark, f"{out}/posts", posts.schema).select(posts.columns)


def push_writes_to_database(spark: SparkSession, base: str, out: str | None = None,
                            format: str = "parquet", write_time: str | None = "writetime",
                            **options: str) -> DataFrame:
    """Upsert the writes that are newer than the stored posts into a database.

    ``format`` and ``options`` name a Spark data source with native upserts, and
    ``write_time`` its option for the column of write times (see
    :class:`KeyedTable`); the default is a keyed table in ``out``. Writes without
    an id are set aside.
    """
    out = out or work_dir(spark, "push_writes_to_database")
    writes = read_table(spark, base, "post_writes")
    keyed.rejected_writes(writes).write.mode("overwrite").parquet(f"{out}/rejected")
    newer = keyed.newer_writes(read_table(spark, base, "stored_posts"), writes)
    newer.write.mode("overwrite").parquet(f"{out}/sent")
    sent = spark.read.schema(newer.schema).parquet(f"{out}/sent")
    KeyedTable(f"{out}/table", ["id"], ["written_at"], ["tweet_text"], format,
               options, write_time=write_time).write(sent, "sent")
    return sent


def catch_up_keyed_table(spark: SparkSession, base: str, out: str | None = None,
                         group: str = "archiver", topics=POST_TOPICS,
                         log: TopicLog | None = None) -> DataFrame:
    """Apply the topic posts that a consumer group has not committed yet to the
    keyed post table, then commit them.

    ``log`` is where the topics are read, by default the table of records.
    ``out`` holds the table and the group's own commit log; run again with the
    same folder to continue. A run that fails before its commit is repeated.
    """
    out = out or work_dir(spark, "catch_up_keyed_table")
    table = KeyedTable(f"{out}/table", ["id"],
                       ["written_at", "is_write", "offset", "partition", "topic"], ["tweet_text"])
    commits = read_table(spark, base, "committed_offsets")
    commits = commits.unionByName(
        read_parquet_or_empty(spark, f"{out}/commits", commits.schema).select(commits.columns))
    run = uuid.uuid4().hex
    pending = topic_ops.pending_records(log or TopicLog(path=table_path(base, "topic_records")),
                                        commits, group, list(topics))
    pending.write.parquet(f"{out}/records/{run}")
    pending = spark.read.schema(pending.schema).parquet(f"{out}/records/{run}")

    posts, rejected = topic_ops.keyed_posts_from_topics(pending)
    rejected.write.parquet(f"{out}/rejected/{run}")
    table.write(read_table(spark, base, "stored_posts").selectExpr(
        "*", "0 AS is_write", "CAST(NULL AS BIGINT) AS offset", "CAST(NULL AS INT) AS partition",
        "CAST(NULL AS STRING) AS topic"), "stored")
    table.write(posts.withColumnRenamed("timestamp", "written_at").withColumn("is_write", F.lit(1)),
                run)
    topic_ops.commits_after(pending, group).select(commits.columns).write.mode("append").parquet(
        f"{out}/commits")
    return table.scan(spark, with_version=True).select("id", "tweet_text", "written_at")


def route_topic_posts_by_cluster(spark: SparkSession, base: str, out: str | None = None,
                                 topics=POST_TOPICS) -> DataFrame:
    """Forward each post of the topics to the topic of its cluster
    (``cluster-N``) and list where each went."""
    out = out or work_dir(spark, "route_topic_posts_by_cluster")
    model = clustering.model_from_frame(read_table(spark, base, "saved_centers"))
    await_done(topic_jobs.route_posts_by_cluster(
        read_table_stream(spark, base, "topic_records"), model, TopicSink("parquet", f"{out}/topics"),
        f"{out}/routed", f"{out}/rejected", f"{out}/progress", list(topics)))
    return read_parquet_or_empty(
        spark, f"{out}/routed", "topic string, partition int, offset bigint, out_topic string, "
        "key binary, value binary").drop("epoch")
