"""Declared schemas of the data the package reads and writes.

Streams never infer a schema: a streaming reader refuses to start without
one, so every streamed table has its ``StructType`` here.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Author of a post as the feed delivers it.
AUTHOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("verified", T.BooleanType()),
])

#: One row of the live post feed.
POST_FEED = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", AUTHOR),
    T.StructField("source", T.StringType()),
    T.StructField("reply_to_post_id", T.LongType()),
])

#: Post fields written to archives, topics and keyed tables, in this order.
POST_JSON_FIELDS = ["post_id", "received_at", "created_at", "text", "lang",
                    "user", "source", "reply_to_post_id"]

#: One stored line of the JSON-lines archive with its location.
ARCHIVE_LINE = T.StructType([
    T.StructField("batch_time", T.TimestampType()),
    T.StructField("part_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

#: The row layout of a message-topic reader (the Kafka source schema).
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: A consumer group's commit log.
COMMITTED_OFFSET = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

#: The keyed post table.
STORED_POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("tweet_text", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

#: Incoming writes to the keyed post table.
POST_WRITE = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("tweet_text", T.StringType()),
    T.StructField("batch_time", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
])

#: Writes to a key-value table.
KV_WRITE = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
])

#: Numeric events from a publisher.
RING_EVENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])

#: A saved k-means model: one row per centre.
SAVED_CENTER = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("num_features", T.IntegerType()),
])

#: Declared schema of each named table, for streaming reads.
TABLE_SCHEMAS = {
    "post_feed": POST_FEED,
    "archive_lines": ARCHIVE_LINE,
    "topic_records": TOPIC_RECORD,
    "committed_offsets": COMMITTED_OFFSET,
    "stored_posts": STORED_POST,
    "post_writes": POST_WRITE,
    "kv_writes": KV_WRITE,
    "ring_events": RING_EVENT,
    "saved_centers": SAVED_CENTER,
}
