"""Named jobs that write as well as read: streams, archives, keyed tables
and models.

Each takes a session and the folder of tables, runs the job end to end
(streams run until the recorded input is consumed) into a fresh folder under
the session's shared checkpoint folder, and returns what the job wrote, read
back as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from poststream.operators import archive, clustering, keyed
from poststream.operators import topics as topic_ops
from poststream.session import work_dir
from poststream.sources.keyed import KeyedTable
from poststream.sources.tables import read_table, read_table_stream, spread, table_path
from poststream.sources.topics import TopicLog, TopicSink
from poststream.streaming import posts as post_jobs
from poststream.streaming import topics as topic_jobs
from poststream.streaming.runner import await_done, read_parquet_or_empty


def _stream(spark, base, name, spread_rows: bool = False):
    """Stream a table. With ``spread_rows`` the rows of each micro-batch are
    dealt over all cores before per-row scoring; the recorded tables are
    single files, which a file source reads as one partition."""
    stream = read_table_stream(spark, base, name)
    return stream.repartition(spark.sparkContext.defaultParallelism) if spread_rows else stream


def _saved_model(spark, base):
    return clustering.model_from_frame(read_table(spark, base, "saved_centers"))


# ------------------------------------------------------------- streams --

def post_stream(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "post_stream")
    await_done(post_jobs.post_stream(_stream(spark, base, "post_feed"), f"{run}/out", f"{run}/cp"))
    return spark.read.parquet(f"{run}/out")


def post_text_stream(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "post_text")
    await_done(post_jobs.post_text_stream(_stream(spark, base, "post_feed"), f"{run}/out",
                                          f"{run}/cp"))
    return spark.read.parquet(f"{run}/out")


def collect_posts_to_archive(spark: SparkSession, base: str, quota: int = 10_000) -> DataFrame:
    run = work_dir(spark, "collect_posts_to_archive")
    query, collector = post_jobs.collect_posts_to_archive(
        _stream(spark, base, "post_feed"), f"{run}/archive", f"{run}/cp", quota=quota)
    post_jobs.run_collector(query, collector)
    return post_jobs.read_archive(spark, f"{run}/archive")


def relay_posts_to_topic(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "relay_posts_to_topic")
    sink = TopicSink("parquet", f"{run}/topic")
    await_done(post_jobs.relay_posts_to_topic(_stream(spark, base, "post_feed"), sink,
                                              f"{run}/cp"))
    return read_parquet_or_empty(spark, f"{run}/topic", "topic string, key binary, value string") \
        .select("topic", "key", "value")


def stream_posts_to_keyed_table(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "stream_posts_to_keyed_table")
    table = post_jobs.posts_keyed_table(f"{run}/table")
    await_done(post_jobs.stream_posts_to_keyed_table(_stream(spark, base, "post_feed"), table,
                                                     f"{run}/cp"))
    return table.scan(spark).select("id", "tweet_text")


def score_stream_by_cluster(spark: SparkSession, base: str, cluster: int = 0) -> DataFrame:
    run = work_dir(spark, "score_stream_by_cluster")
    model = _saved_model(spark, base)
    await_done(post_jobs.score_stream_by_cluster(_stream(spark, base, "post_feed", True), model,
                                                 cluster, f"{run}/out", f"{run}/cp"))
    return read_parquet_or_empty(spark, f"{run}/out",
                                 "post_id bigint, received_at timestamp, text string") \
        .select("post_id", "received_at", "text")


def dedupe_redelivered_posts(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "dedupe_redelivered_posts")
    table = post_jobs.first_arrivals_table(f"{run}/table")
    await_done(post_jobs.dedupe_redelivered_posts(_stream(spark, base, "post_feed"), table,
                                                  f"{run}/cp"))
    return table.scan(spark).select("post_id", "received_at", "created_at", "text")


def language_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "language_counts_stream")
    table = post_jobs.counts_table(f"{run}/table", ["lang"], "cnt")
    await_done(post_jobs.language_counts_stream(_stream(spark, base, "post_feed"), table,
                                                f"{run}/cp"))
    return table.scan(spark).select("lang", "cnt")


def language_counts_per_window(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "language_counts_per_window")
    await_done(post_jobs.language_counts_per_window(_stream(spark, base, "post_feed"),
                                                    f"{run}/counts", f"{run}/cp"))
    return post_jobs.read_window_counts(spark, f"{run}/counts", "lang", "cnt")


def cluster_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "cluster_counts_stream")
    await_done(post_jobs.cluster_counts_stream(_stream(spark, base, "post_feed", True),
                                               _saved_model(spark, base), f"{run}/counts",
                                               f"{run}/cp"))
    return post_jobs.read_window_counts(spark, f"{run}/counts", "cluster", "posts", "int")


def odd_value_filter_stream(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "odd_value_filter")
    await_done(topic_jobs.odd_value_stream(_stream(spark, base, "ring_events"), f"{run}/out",
                                           f"{run}/cp"))
    return read_parquet_or_empty(spark, f"{run}/out", "seq bigint, value bigint") \
        .select("seq", "value")


def topic_source(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "topic_source")
    await_done(topic_jobs.topic_source(_stream(spark, base, "topic_records"), f"{run}/out",
                                       f"{run}/cp"))
    return spark.read.parquet(f"{run}/out").select(
        "topic", "partition", "offset", "timestamp", "timestampType", "key", "value")


def consume_topic_to_console(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "consume_topic_to_console")
    await_done(topic_jobs.consume_topic_to_console(_stream(spark, base, "topic_records"),
                                                   f"{run}/out", f"{run}/cp"))
    return read_parquet_or_empty(spark, f"{run}/out",
                                 "topic string, partition int, offset bigint, envelope string") \
        .select("topic", "partition", "offset", "envelope")


def count_topic_polls_and_commit(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "count_topic_polls_and_commit")
    await_done(topic_jobs.count_topic_polls_and_commit(_stream(spark, base, "topic_records"),
                                                       f"{run}/out", f"{run}/cp"))
    return topic_jobs.read_poll_counts(spark, f"{run}/out")


def topic_to_archive(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "topic_to_archive")
    await_done(topic_jobs.topic_to_archive(_stream(spark, base, "topic_records"),
                                           f"{run}/archive", f"{run}/quarantine", f"{run}/cp"))
    return topic_jobs.read_topic_archive(spark, f"{run}/archive")


def topic_to_keyed_table(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "topic_to_keyed_table")
    table = topic_jobs.topic_keyed_table(f"{run}/table")
    await_done(topic_jobs.topic_to_keyed_table(_stream(spark, base, "topic_records"), table,
                                               f"{run}/quarantine", f"{run}/cp"))
    return table.scan(spark, with_version=True).select("id", "tweet_text", "topic", "partition",
                                                       "offset")


def stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    run = work_dir(spark, "stream_upsert")
    table = topic_jobs.post_writes_table(f"{run}/table")
    await_done(topic_jobs.stream_upsert(_stream(spark, base, "post_writes"),
                                        read_table(spark, base, "stored_posts"), table,
                                        f"{run}/quarantine", f"{run}/cp"))
    return table.scan(spark, with_version=True).select("id", "tweet_text", "written_at")


# ------------------------------------------------------- batch writers --

def json_reformat(spark: SparkSession, base: str) -> DataFrame:
    """Indent the archive's JSON lines; lines that are not JSON are also
    written, as they are, to a quarantine folder of the run."""
    lines = spread(read_table(spark, base, "archive_lines"))
    archive.json_quarantine(lines).write.parquet(
        f"{work_dir(spark, 'json_reformat')}/quarantine")
    return archive.json_reformat(lines)


def resume_from_offsets(spark: SparkSession, base: str, group: str = "archiver",
                        progress: str | None = None, log: TopicLog | None = None) -> DataFrame:
    """Process what a consumer group has not committed yet, then commit it.

    ``log`` is where the topics are read, by default the table of records.
    ``progress`` names the folder that holds the runs' output and the group's
    own commit log (a new one by default). A run starts after the group's
    latest commit in the table or the log, writes the pending records and only
    then commits, so a failed run is repeated and a finished one is not.
    """
    progress = progress or work_dir(spark, "resume_from_offsets")
    commits = read_table(spark, base, "committed_offsets")
    commits = commits.unionByName(
        read_parquet_or_empty(spark, f"{progress}/commits", commits.schema).select(commits.columns))
    log = log or TopicLog(path=table_path(base, "topic_records"))
    pending = topic_ops.resume_from_offsets(log, commits, group)
    out = f"{progress}/records/{uuid.uuid4().hex}"
    pending.write.parquet(out)
    done = spark.read.schema(pending.schema).parquet(out)
    topic_ops.commits_after(done, group).select(commits.columns).write.mode("append").parquet(
        f"{progress}/commits")
    return done


def replay_archive_to_topic(spark: SparkSession, base: str, n: int = 5,
                            topic: str = "poc") -> DataFrame:
    """Publish the first ``n`` non-blank archived lines, in archive order,
    as null-keyed messages: valid JSON re-indented, other lines unchanged."""
    run = work_dir(spark, "replay_archive_to_topic")
    messages = archive.replay_messages(read_table(spark, base, "archive_lines"), n, topic)
    TopicSink("parquet", f"{run}/topic").publish(messages, "0")
    messages.write.mode("overwrite").parquet(f"{run}/published")
    return spark.read.parquet(f"{run}/published")


def kv_upsert_and_scan(spark: SparkSession, base: str) -> DataFrame:
    """Write every key-value write into a keyed table, then scan it back."""
    run = work_dir(spark, "kv_upsert_and_scan")
    table = KeyedTable(f"{run}/table", ["key"], ["write_id"], ["value"])
    table.write(read_table(spark, base, "kv_writes"), "0")
    return table.scan(spark)


def merge_post_writes(spark: SparkSession, base: str) -> DataFrame:
    """Merge the incoming writes into the keyed post table and write the
    result as the table's new version; rejected writes are set aside."""
    run = work_dir(spark, "merge_post_writes")
    stored = read_table(spark, base, "stored_posts")
    writes = read_table(spark, base, "post_writes")
    keyed.rejected_writes(writes).write.mode("overwrite").parquet(f"{run}/rejected")
    keyed.merge_post_writes(stored, writes).write.mode("overwrite").parquet(f"{run}/version=1")
    return spark.read.parquet(f"{run}/version=1")


def compact_archive(spark: SparkSession, base: str) -> DataFrame:
    """Write the compacted archive and its quarantine as new folders."""
    run = work_dir(spark, "compact_archive")
    compacted, quarantined = archive.compact_archive(spread(read_table(spark, base, "archive_lines")))
    compacted.write.mode("overwrite").parquet(f"{run}/compacted")
    quarantined.write.mode("overwrite").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/compacted")


def topic_payload_check(spark: SparkSession, base: str) -> DataFrame:
    """Payload kinds per topic; bad payloads are written to a quarantine."""
    run = work_dir(spark, "topic_payload_check")
    counts, bad = topic_ops.payload_check(read_table(spark, base, "topic_records"))
    bad.write.mode("overwrite").parquet(f"{run}/quarantine")
    return counts


def model_save(spark: SparkSession, base: str, overwrite: bool = False) -> DataFrame:
    """Save the model to a new location (so it is written) and read it back."""
    run = work_dir(spark, "model_save")
    model = _saved_model(spark, base)
    wrote = clustering.save_model(spark, model, f"{run}/model", overwrite=overwrite)
    print(f"model written: {wrote}")
    return spark.read.parquet(f"{run}/model").select("cluster", "center", "num_features")


def model_load(spark: SparkSession, base: str) -> DataFrame:
    """Save the model, load it back by its stored ids, and return it."""
    run = work_dir(spark, "model_load")
    clustering.save_model(spark, _saved_model(spark, base), f"{run}/model")
    return clustering.load_model(spark, f"{run}/model").to_frame(spark)


def keyed_scan(spark: SparkSession, base: str) -> DataFrame:
    """Load the keyed post table into a versioned log and scan it back."""
    run = work_dir(spark, "keyed_scan")
    table = KeyedTable(f"{run}/table", ["id"], ["written_at"], ["tweet_text"])
    table.write(read_table(spark, base, "stored_posts"), "0")
    return table.scan(spark, with_version=True).select("id", "tweet_text", "written_at")


def explore_and_train(spark: SparkSession, base: str, model_dir: str | None = None,
                      k: int = 10, max_iter: int = 100, seed: int = 42) -> DataFrame:
    """Explore the archive, fit k-means, save the model if absent, and list
    the first 100 records with a text and their cluster."""
    from poststream.plans.explore import explore_and_train as run_job

    run = work_dir(spark, "explore_and_train")
    return run_job(spark, read_table(spark, base, "archive_lines"), model_dir or f"{run}/model",
                   f"{run}/reports", k=k, max_iter=max_iter, seed=seed)

