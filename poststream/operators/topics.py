"""Operators over message-topic records (the Kafka source row layout).

A record is identified by ``(topic, partition, offset)``; a record read twice
is one record. Payloads are bytes and are decoded as UTF-8 text, with invalid
sequences replaced, before any JSON test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poststream.functions import jsonx
from poststream.sources.topics import TopicLog

IDENTITY = ["topic", "partition", "offset"]

#: Offsets are counted in blocks of 2**BLOCK_BITS.
BLOCK_BITS = 16
#: Tasks that share the pairing of consumer groups with topic partitions.
PAIR_BUCKETS = 64


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text; metadata unchanged."""
    return records.select("topic", "partition", "offset", "timestamp", "timestampType",
                          jsonx.utf8_text("key").alias("key"),
                          jsonx.utf8_text("value").alias("value"))


def subscribe(records: DataFrame, topics: list[str] | None) -> DataFrame:
    """Records of the given topics (all when ``topics`` is None)."""
    return records if not topics else records.filter(F.col("topic").isin(list(topics)))


def envelopes(records: DataFrame) -> DataFrame:
    """Each record, metadata and payload, as one JSON document. Key and
    value are kept as JSON strings, not parsed; null ones are left out."""
    decoded = decode_records(records)
    doc = F.to_json(F.struct("topic", "partition", "offset", "timestamp", "timestampType",
                             "key", "value"),
                    {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return decoded.select("topic", "partition", "offset", doc.alias("envelope"))


def payload_kinds(records: DataFrame) -> DataFrame:
    """Each record with the kind of its payload.

    ``null``; ``empty`` (no bytes); ``object`` (exactly one JSON object,
    white space around it allowed); ``broken`` (starts with ``{`` or ``[``
    but is not one JSON object, so JSON arrays count here); ``text``
    otherwise.
    """
    text = jsonx.utf8_text("value")
    decoded = records.withColumn("_text", text)
    start = jsonx.first_char("_text")
    kind = (F.when(F.col("value").isNull(), "null")
            .when(F.length("value") == 0, "empty")
            .when(jsonx.is_json_object(F.col("_text")), "object")
            .when(start.isin("{", "["), "broken")
            .otherwise("text"))
    return decoded.withColumn("kind", kind).drop("_text")


def payload_check(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts per (topic, kind), and the quarantine of broken, empty and
    null payloads with their identity."""
    kinds = payload_kinds(records)
    counts = kinds.groupBy("topic", "kind").agg(F.count(F.lit(1)).alias("records"))
    bad = kinds.filter(F.col("kind").isin("broken", "empty", "null")).select(
        "topic", "partition", "offset", "kind", jsonx.utf8_text("value").alias("value"))
    return counts, bad


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity (copies of a record are identical)."""
    return records.dropDuplicates(IDENTITY)


def object_payloads(records: DataFrame) -> DataFrame:
    """Records whose payload is one JSON object, with its text and parse."""
    decoded = records.withColumn("_text", jsonx.utf8_text("value"))
    wrapped = decoded.withColumn("_w", jsonx.wrapped_variant("_text"))
    return wrapped.filter(jsonx.is_json_object(F.col("_text"), F.col("_w")))


def archive_lines_from_topics(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct record with a JSON-object payload as one compact line,
    and the records set aside because their payload is not an object."""
    unique = distinct_records(records)
    objects = object_payloads(unique)
    lines = objects.select(*IDENTITY, jsonx.compact_json("_text").alias("line"))
    rejected = (unique.withColumn("_text", jsonx.utf8_text("value"))
                .filter(~jsonx.is_json_object(F.col("_text")))
                .select(*IDENTITY, F.col("_text").alias("value")))
    return lines, rejected


def keyed_posts_from_topics(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert candidates ``(id, tweet_text, timestamp, offset, partition,
    topic)`` from object payloads with a usable id, and the records set aside
    for lack of one."""
    objects = object_payloads(records).withColumn("id", jsonx.id_text("_w", "$[0].id"))
    candidates = objects.filter(F.col("id").isNotNull()).select(
        "id", F.col("_text").alias("tweet_text"), "timestamp", "offset", "partition", "topic")
    decoded = records.withColumn("_text", jsonx.utf8_text("value"))
    with_id = decoded.withColumn("_w", jsonx.wrapped_variant("_text")).withColumn(
        "_id", F.when(jsonx.is_json_object(F.col("_text"), F.col("_w")), jsonx.id_text("_w", "$[0].id")))
    rejected = with_id.filter(F.col("_id").isNull()).select(
        *IDENTITY, F.col("_text").alias("value"))
    return candidates, rejected


def post_text(value) -> F.Column:
    """The top-level ``text`` of a payload that is one JSON object, if it is a
    string; null otherwise."""
    wrapped = jsonx.wrapped_variant(jsonx.utf8_text(value))
    text = F.try_variant_get(wrapped, "$[0].text", "variant")
    is_post = (jsonx.is_json_object(jsonx.utf8_text(value), wrapped)
               & (F.schema_of_variant(text) == "STRING"))
    return F.when(is_post, F.try_variant_get(wrapped, "$[0].text", "string"))


def topic_to_keyed_table(records: DataFrame) -> DataFrame:
    """Per post id, the winning record: latest timestamp, then larger
    offset, larger partition and later topic."""
    candidates, _ = keyed_posts_from_topics(records)
    best = candidates.groupBy("id").agg(
        F.max(F.struct("timestamp", "offset", "partition", "topic", "tweet_text")).alias("_b"))
    return best.select("id", F.col("_b.tweet_text").alias("tweet_text"),
                       F.col("_b.topic").alias("topic"), F.col("_b.partition").alias("partition"),
                       F.col("_b.offset").alias("offset"))


def resume_points(commits: DataFrame, group: str) -> dict[tuple[str, int], int]:
    """The group's resume offset per topic and partition: its latest commit by
    ``committed_at``, ties to the larger offset; resets count as commits. There
    is one per partition, so they fit in the driver."""
    last = (commits.filter((F.col("group_id") == group) & F.col("offset").isNotNull())
            .groupBy("topic", "partition").agg(F.max(F.struct("committed_at", "offset")).alias("_c")))
    return {(r["topic"], r["partition"]): r["offset"]
            for r in last.select("topic", "partition", "_c.offset").collect()}


def commits_after(records: DataFrame, group: str) -> DataFrame:
    """The group's commits once ``records`` are processed: per partition, the
    offset after the last one."""
    return records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "offset",
        F.current_timestamp().alias("committed_at"))


def pending_records(log: TopicLog, commits: DataFrame, group: str,
                    topics: list[str] | None = None) -> DataFrame:
    """The distinct records at or after the group's resume points; partitions
    it never committed start at their earliest record. Committed records are not
    read again."""
    return distinct_records(log.read_from(commits.sparkSession, resume_points(commits, group), topics))


def resume_from_offsets(log: TopicLog, commits: DataFrame, group: str) -> DataFrame:
    """Identity and decoded value of the group's :func:`pending_records`."""
    return pending_records(log, commits, group).select(*IDENTITY, jsonx.utf8_text("value").alias("value"))


def _every_pair(groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Every (group, partition) pair. Partitions are dealt into buckets and the
    groups copied to each, so the pairs are made in many tasks."""
    bucket = F.pmod(F.hash("topic", "partition"), F.lit(PAIR_BUCKETS))
    copies = groups.withColumn(
        "_bucket", F.explode(F.sequence(F.lit(0), F.lit(PAIR_BUCKETS - 1))))
    return partitions.withColumn("_bucket", bucket).join(copies, "_bucket").drop("_bucket")


def _offsets_from(offsets: DataFrame, marks: DataFrame) -> DataFrame:
    """``topic, partition, offset, pending``: for each of ``marks``, the number
    of ``offsets`` in its partition at or after it.

    Offsets are counted in blocks. Only within a block are single offsets put
    in order, so neither a long partition nor many marks meet in one task.
    """
    points = (offsets.withColumn("read", F.lit(1))
              .unionByName(marks.withColumn("read", F.lit(0)))
              .groupBy(*IDENTITY).agg(F.max("read").alias("read"), F.min("read").alias("_first"))
              .withColumn("block", F.shiftright("offset", BLOCK_BITS)))
    keys = ["topic", "partition", "block"]
    later_blocks = (Window.partitionBy("topic", "partition").orderBy(F.desc("block"))
                    .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (points.groupBy(*keys).agg(F.sum("read").alias("total"))
              .select(*keys, F.coalesce(F.sum("total").over(later_blocks), F.lit(0)).alias("later")))
    within = Window.partitionBy(*keys).orderBy(F.desc("offset"))
    marked = points.withColumn("here", F.sum("read").over(within)).filter("_first = 0")
    return marked.join(blocks, keys).select(*IDENTITY, (F.col("here") + F.col("later")).alias("pending"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """For every consumer group and topic partition: last commit, log end and
    the number of distinct offsets at or after the commit (all of them where
    the group never committed)."""
    offsets = records.select(*IDENTITY).distinct()
    partitions = offsets.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("_all"))
    last = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "offset")).alias("_c")).select(
        "group_id", "topic", "partition", F.col("_c.offset").alias("offset"))
    pending = _offsets_from(offsets, last.select(*IDENTITY).filter("offset IS NOT NULL").distinct())
    grid = _every_pair(commits.select("group_id").distinct(), partitions)
    out = grid.join(last.join(pending, IDENTITY, "left"), ["group_id", "topic", "partition"], "left")
    return out.select("group_id", "topic", "partition", F.col("offset").alias("committed_offset"),
                      "end_offset", F.coalesce("pending", "_all").alias("pending"))


def poll_counts(records: DataFrame, topic: str = "post-stream", poll_seconds: int = 1) -> DataFrame:
    """Messages per poll of ``poll_seconds`` seconds of record time; polls
    that return nothing give no row."""
    mine = records.filter(F.col("topic") == topic)
    start = F.timestamp_seconds(
        F.floor(F.unix_micros("timestamp") / F.lit(poll_seconds * 1_000_000)) * poll_seconds)
    return mine.groupBy(start.alias("poll_start")).agg(F.count(F.lit(1)).alias("messages"))


# Reference SQL (DuckDB, tables registered as views under their names).

#: Every record with key and value decoded.
DECODED_RECORDS_SQL = """
SELECT topic, "partition", "offset", "timestamp", timestampType,
       decode(key) AS key, decode(value) AS value
FROM topic_records
"""

#: Records at or after the archiver group's resume point.
RESUME_FROM_OFFSETS_SQL = """
WITH points AS (
  SELECT topic, "partition", "offset" AS resume FROM committed_offsets
  WHERE group_id = 'archiver'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition"
                             ORDER BY committed_at DESC, "offset" DESC) = 1),
records AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_records)
SELECT r.topic, r."partition", r."offset", decode(r.value) AS value
FROM records r LEFT JOIN points p ON r.topic = p.topic AND r."partition" = p."partition"
WHERE p.resume IS NULL OR r."offset" >= p.resume
"""

#: Commit lag of every group on every topic partition.
CONSUMER_LAG_SQL = """
WITH offs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
parts AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM offs GROUP BY 1, 2),
groups AS (SELECT DISTINCT group_id FROM committed_offsets),
last AS (
  SELECT group_id, topic, "partition", "offset" AS committed_offset FROM committed_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, "offset" DESC) = 1)
SELECT g.group_id, p.topic, p."partition", l.committed_offset, p.end_offset,
       (SELECT count(*) FROM offs o WHERE o.topic = p.topic AND o."partition" = p."partition"
          AND (l.committed_offset IS NULL OR o."offset" >= l.committed_offset)) AS pending
FROM groups g CROSS JOIN parts p
LEFT JOIN last l ON l.group_id = g.group_id AND l.topic = p.topic AND l."partition" = p."partition"
"""

#: Messages per one-second poll of the post-stream topic.
POLL_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch("timestamp"))) AS poll_start, count(*) AS messages
FROM topic_records WHERE topic = 'post-stream' GROUP BY 1
"""

_TEXT = "decode(value)"
_OBJECT = f"(coalesce(json_valid({_TEXT}), false) AND json_type({_TEXT}) = 'OBJECT')"

#: Payload kinds per topic.
PAYLOAD_KINDS_SQL = f"""
SELECT topic, kind, count(*) AS records FROM (
  SELECT topic, CASE WHEN value IS NULL THEN 'null'
                     WHEN octet_length(value) = 0 THEN 'empty'
                     WHEN {_OBJECT} THEN 'object'
                     WHEN regexp_matches({_TEXT}, '^[ \\t\\n\\r]*[{{\\[]') THEN 'broken'
                     ELSE 'text' END AS kind
  FROM topic_records)
GROUP BY 1, 2
"""

#: The latest post per id over the post topics.
TOPIC_KEYED_POSTS_SQL = f"""
SELECT id, tweet_text, topic, "partition", "offset" FROM (
  SELECT json_extract_string({_TEXT}, '$.id') AS id, {_TEXT} AS tweet_text,
         topic, "partition", "offset", "timestamp"
  FROM topic_records
  WHERE topic IN ('post-stream', 'post-archive') AND {_OBJECT}
    AND json_type({_TEXT}, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR'))
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC,
                                    topic DESC) = 1
"""
