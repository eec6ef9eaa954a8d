"""Streaming jobs that consume message topics, apply keyed writes, or filter
numeric events.

Progress is the query checkpoint: a micro-batch's source offsets are
committed only after its handler returns, so a failed handler (a failed
write, a failed commit) fails the batch and a restart replays it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poststream.operators import topics as ops
from poststream.operators.clustering import CenterModel, assign_clusters
from poststream.operators.events import odd_value_filter
from poststream.operators.keyed import post_write_candidates, rejected_writes
from poststream.sources.keyed import KeyedTable
from poststream.sources.topics import TopicSink
from poststream.streaming.runner import start, write_epoch


def topic_source(records: DataFrame, out_dir: str, checkpoint: str,
                 topics: list[str] | None = None, trigger: str | None = None) -> StreamingQuery:
    """Decode the key and value of every record of ``topics`` as text."""
    decoded = ops.decode_records(ops.subscribe(records, topics))
    return start(decoded.writeStream.format("parquet").option("path", out_dir), checkpoint,
                 trigger, "topic_source")


def consume_topic_to_console(records: DataFrame, out_dir: str, checkpoint: str,
                             topics: list[str] | None = ("post-stream",),
                             preview_rows: int = 10, trigger: str | None = None) -> StreamingQuery:
    """Render every record of ``topics`` as one JSON envelope; each
    micro-batch prints its first ``preview_rows`` envelopes and writes all."""
    docs = ops.envelopes(ops.subscribe(records, list(topics) if topics else None))

    def emit(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            write_epoch(batch, out_dir, epoch_id)
            batch.select("envelope").show(preview_rows, truncate=False)
        finally:
            batch.unpersist()

    return start(docs.writeStream.foreachBatch(emit), checkpoint, trigger,
                 "consume_topic_to_console")


def count_topic_polls_and_commit(records: DataFrame, out_dir: str, checkpoint: str,
                                 topic: str = "post-stream", poll_seconds: int = 1,
                                 trigger: str | None = None) -> StreamingQuery:
    """Count messages per poll of ``poll_seconds`` of record time; the
    counts of a micro-batch are written before its offsets are committed."""
    def count(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(ops.poll_counts(batch, topic, poll_seconds), out_dir, epoch_id)

    return start(records.writeStream.foreachBatch(count), checkpoint, trigger,
                 "count_topic_polls_and_commit")


def read_poll_counts(spark, out_dir: str) -> DataFrame:
    """Counts per poll over all micro-batches (a poll cut by a micro-batch
    boundary is summed)."""
    return (spark.read.parquet(out_dir).groupBy("poll_start")
            .agg(F.sum("messages").cast("bigint").alias("messages")))


def topic_to_archive(records: DataFrame, archive_dir: str, quarantine_dir: str,
                     checkpoint: str, topics: list[str] = ("post-stream", "post-archive"),
                     trigger: str | None = None) -> StreamingQuery:
    """Archive every JSON-object payload of ``topics`` as one compact line,
    one folder per micro-batch; other payloads go to the quarantine."""
    mine = ops.subscribe(records, list(topics))

    def archive(batch: DataFrame, epoch_id: int) -> None:
        lines, rejected = ops.archive_lines_from_topics(batch)
        write_epoch(lines, archive_dir, epoch_id)
        write_epoch(rejected, quarantine_dir, epoch_id)

    return start(mine.writeStream.foreachBatch(archive), checkpoint, trigger, "topic_to_archive")


def read_topic_archive(spark, archive_dir: str) -> DataFrame:
    """Archived lines, one per record identity."""
    return spark.read.parquet(archive_dir).dropDuplicates(ops.IDENTITY).select(
        *ops.IDENTITY, "line")


def topic_keyed_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["id"], ["timestamp", "offset", "partition", "topic"], ["tweet_text"])


def topic_to_keyed_table(records: DataFrame, table: KeyedTable, quarantine_dir: str,
                         checkpoint: str, topics: list[str] = ("post-stream", "post-archive"),
                         trigger: str | None = None) -> StreamingQuery:
    """Upsert every post of ``topics`` into a table keyed by post id; the
    latest record (timestamp, offset, partition, topic) wins. Records
    without a usable id go to the quarantine."""
    mine = ops.subscribe(records, list(topics))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        candidates, rejected = ops.keyed_posts_from_topics(batch)
        table.write(candidates, epoch_id)
        write_epoch(rejected, quarantine_dir, epoch_id)

    return start(mine.writeStream.foreachBatch(upsert), checkpoint, trigger,
                 "topic_to_keyed_table")


def post_writes_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["id"], ["written_at", "is_write", "write_id"], ["tweet_text"])


def stream_upsert(writes: DataFrame, stored: DataFrame, table: KeyedTable, quarantine_dir: str,
                  checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Apply a stream of post writes to the keyed post table.

    The table starts from ``stored``. Every micro-batch quarantines writes
    with a null key and upserts the rest; since the latest write per key
    wins whatever the grouping of writes, the table after the last batch is
    the merge of all writes at once, and a replayed batch changes nothing.
    """
    spark = stored.sparkSession
    empty = spark.createDataFrame([], writes.schema)
    table.write(post_write_candidates(stored, empty), "base")

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(rejected_writes(batch), quarantine_dir, epoch_id)
        table.write(post_write_candidates(batch.sparkSession.createDataFrame([], stored.schema),
                                          batch), epoch_id)

    return start(writes.writeStream.foreachBatch(upsert), checkpoint, trigger, "stream_upsert")


def route_posts_by_cluster(records: DataFrame, model: CenterModel, sink: TopicSink, routed_dir: str,
                           quarantine_dir: str, checkpoint: str, topics: list[str],
                           trigger: str | None = None) -> StreamingQuery:
    """Publish each post of ``topics`` unchanged to topic ``cluster-N`` of its
    nearest centre and note its route; other records go to the quarantine.

    A record read twice is forwarded once. A failed publish fails the batch.
    """
    unique = ops.subscribe(records, topics).dropDuplicates(ops.IDENTITY)

    def route(batch: DataFrame, epoch_id: int) -> None:
        scored = assign_clusters(batch.withColumn("text", ops.post_text("value")), model).persist()
        try:
            posts = scored.where("text IS NOT NULL").withColumn(
                "out_topic", F.concat(F.lit("cluster-"), "cluster"))
            sink.publish(posts.select(F.col("out_topic").alias("topic"), "key", "value"), str(epoch_id))
            write_epoch(posts.select(*ops.IDENTITY, "out_topic", "key", "value"), routed_dir, epoch_id)
            write_epoch(scored.where("text IS NULL").select(*ops.IDENTITY, "value"), quarantine_dir,
                        epoch_id)
        finally:
            scored.unpersist()

    return start(unique.writeStream.foreachBatch(route), checkpoint, trigger, "route_posts_by_cluster")


def odd_value_stream(events: DataFrame, out_dir: str, checkpoint: str,
                     trigger: str | None = None) -> StreamingQuery:
    """Keep the events whose value leaves remainder 1 on division by 2."""
    return start(odd_value_filter(events).writeStream.format("parquet").option("path", out_dir),
                 checkpoint, trigger, "odd_value_filter")
