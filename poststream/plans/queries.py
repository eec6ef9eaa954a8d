"""Named batch jobs over a folder of tables.

Each function takes a session and the folder that holds the tables
(``post_feed.parquet``, ``archive_lines.parquet``, ...) and returns the
result as a DataFrame, leaving the action to the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from poststream.operators import (archive, batches, bigrams, clustering, events, feed, keyed,
                                  replies, topics)
from poststream.sources.tables import read_table, spread

#: Default moment of the key-value time travel.
DEFAULT_AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def _feed(spark, base):
    return read_table(spark, base, "post_feed")


def _lines(spark, base):
    return read_table(spark, base, "archive_lines")


def _feed_texts(spark, base):
    """The feed, spread over all cores for per-row text work."""
    return spread(_feed(spark, base))


def _lines_spread(spark, base):
    return spread(_lines(spark, base))


def _records(spark, base):
    return archive.parse_records(_lines_spread(spark, base))


def _model(spark, base):
    return clustering.model_from_frame(read_table(spark, base, "saved_centers"))


# ------------------------------------------------------------- archive --

def text_scan(spark: SparkSession, base: str) -> DataFrame:
    return archive.text_scan(_lines(spark, base))


def json_scan(spark: SparkSession, base: str) -> DataFrame:
    return _records(spark, base)


def schema_report(spark: SparkSession, base: str) -> DataFrame:
    return archive.schema_report(spark, _lines_spread(spark, base))


def post_fields(spark: SparkSession, base: str) -> DataFrame:
    return archive.post_fields(_lines(spark, base), 1000)


def head_sample(spark: SparkSession, base: str) -> DataFrame:
    return archive.head_sample(_lines(spark, base), 5)


def language_counts(spark: SparkSession, base: str) -> DataFrame:
    return archive.language_counts(_records(spark, base))


def top_languages(spark: SparkSession, base: str) -> DataFrame:
    return archive.top_languages(archive.language_counts(_records(spark, base)), 1000)


def post_sql(spark: SparkSession, base: str) -> DataFrame:
    """Authors' languages and names of the archived posts through SQL."""
    (langs,) = archive.post_sql(spark, _records(spark, base), [
        f"SELECT user.lang AS lang, COUNT(*) AS cnt FROM {archive.POSTS_VIEW} GROUP BY user.lang"])
    return langs


def archive_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return archive.archive_quarantine(_lines_spread(spark, base))


# ---------------------------------------------------------------- feed --

def post_text(spark: SparkSession, base: str) -> DataFrame:
    return feed.post_text(_feed(spark, base))


def posts_to_json(spark: SparkSession, base: str) -> DataFrame:
    return feed.posts_to_json(_feed(spark, base))


def row_keys(spark: SparkSession, base: str) -> DataFrame:
    return feed.row_keys(_feed(spark, base))


def language_text_stats(spark: SparkSession, base: str) -> DataFrame:
    return feed.language_text_stats(_feed_texts(spark, base))


def top_authors(spark: SparkSession, base: str) -> DataFrame:
    return feed.top_authors(_feed(spark, base), 100)


def source_client_counts(spark: SparkSession, base: str) -> DataFrame:
    return feed.source_client_counts(_feed(spark, base))


def hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    return feed.hashtag_counts(_feed_texts(spark, base), 10)


def mention_counts(spark: SparkSession, base: str) -> DataFrame:
    return feed.mention_counts(_feed_texts(spark, base), 10)


def language_pairs(spark: SparkSession, base: str) -> DataFrame:
    return feed.language_pairs(_feed(spark, base))


def burst_accounts(spark: SparkSession, base: str) -> DataFrame:
    return feed.burst_accounts(_feed(spark, base), 2, 20)


def reply_depth(spark: SparkSession, base: str) -> DataFrame:
    return replies.reply_depth(_feed(spark, base))


def approx_distinct_authors_by_language(spark: SparkSession, base: str) -> DataFrame:
    return feed.approx_distinct_authors_by_language(_feed(spark, base))


def approx_text_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return feed.approx_text_length_quantiles(_feed_texts(spark, base))


# ------------------------------------------------------------- batches --

def micro_batches(spark: SparkSession, base: str) -> DataFrame:
    return batches.micro_batches(_feed(spark, base))


def batch_counts(spark: SparkSession, base: str) -> DataFrame:
    return batches.batch_counts(_feed(spark, base))


def batch_cap(spark: SparkSession, base: str) -> DataFrame:
    return batches.batch_cap(_feed(spark, base))


def batch_cap_loss(spark: SparkSession, base: str) -> DataFrame:
    return batches.batch_cap_loss(_feed(spark, base))


def stream_preview(spark: SparkSession, base: str) -> DataFrame:
    return batches.stream_preview(_feed(spark, base))


# ------------------------------------------------------------- bigrams --

def char_bigrams(spark: SparkSession, base: str) -> DataFrame:
    return bigrams.char_bigrams_of(_feed_texts(spark, base))


def hashed_tf(spark: SparkSession, base: str) -> DataFrame:
    return bigrams.hashed_tf(_feed_texts(spark, base))


def bigram_bucket_totals(spark: SparkSession, base: str) -> DataFrame:
    return bigrams.bigram_bucket_totals(_feed_texts(spark, base))


def top_bigrams(spark: SparkSession, base: str) -> DataFrame:
    return bigrams.top_bigrams(_feed_texts(spark, base), 100)


def approx_top_bigrams(spark: SparkSession, base: str) -> DataFrame:
    return bigrams.approx_top_bigrams(_feed_texts(spark, base), 100, 0.001)


# ---------------------------------------------------------- clustering --

def cluster_assign(spark: SparkSession, base: str) -> DataFrame:
    scored = clustering.assign_clusters(_feed_texts(spark, base), _model(spark, base))
    return scored.select("post_id", "received_at", "cluster", "sq_distance")


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    return clustering.cluster_sizes(spark, _feed_texts(spark, base), _model(spark, base))


def cluster_cost(spark: SparkSession, base: str) -> DataFrame:
    return clustering.cluster_cost(spark, _feed_texts(spark, base), _model(spark, base))


def cluster_language_mix(spark: SparkSession, base: str) -> DataFrame:
    return clustering.cluster_language_mix(_feed_texts(spark, base), _model(spark, base))


def cluster_representatives(spark: SparkSession, base: str) -> DataFrame:
    return clustering.cluster_representatives(_feed_texts(spark, base), _model(spark, base), 10)


def cluster_examples(spark: SparkSession, base: str) -> DataFrame:
    return clustering.cluster_examples(_feed(spark, base), _model(spark, base), 100)


def kmeans_train(spark: SparkSession, base: str) -> DataFrame:
    return clustering.kmeans_train(spark, _feed_texts(spark, base), k=10, max_iter=100, seed=42)


def kmeans_warm_start(spark: SparkSession, base: str) -> DataFrame:
    return clustering.kmeans_warm_start(spark, _feed_texts(spark, base), _model(spark, base), 5)


def kmeans_cost_by_k(spark: SparkSession, base: str) -> DataFrame:
    return clustering.kmeans_cost_by_k(spark, _feed_texts(spark, base))


def model_load(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).to_frame(spark)


# --------------------------------------------------------------- keyed --

def keyed_scan(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_posts").select("id", "tweet_text", "written_at")


def kv_as_of(spark: SparkSession, base: str) -> DataFrame:
    return keyed.kv_as_of(read_table(spark, base, "kv_writes"), DEFAULT_AS_OF)


# -------------------------------------------------------------- topics --

def topic_payload_check(spark: SparkSession, base: str) -> DataFrame:
    counts, _ = topics.payload_check(read_table(spark, base, "topic_records"))
    return counts


def topic_to_keyed_table(spark: SparkSession, base: str) -> DataFrame:
    records = topics.subscribe(read_table(spark, base, "topic_records"),
                               ["post-stream", "post-archive"])
    return topics.topic_to_keyed_table(records)


def topic_consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    return topics.consumer_lag(read_table(spark, base, "topic_records"),
                               read_table(spark, base, "committed_offsets"))


def odd_value_filter(spark: SparkSession, base: str) -> DataFrame:
    return events.odd_value_filter(read_table(spark, base, "ring_events"))
