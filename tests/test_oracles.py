"""Every query with reference SQL gives exactly the SQL's rows."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_dir
from poststream.operators import (archive, batches, bigrams, clustering, events, feed, keyed,
                                  replies, topics)
from poststream.plans import jobs, queries as q

CASES = [
    (jobs.post_stream, feed.POST_FEED_ROWS_SQL),
    (q.text_scan, archive.TEXT_SCAN_SQL),
    (q.json_scan, archive.ARCHIVE_RECORDS_SQL),
    (q.post_fields, archive.POST_FIELDS_SQL),
    (q.post_text, feed.POST_TEXT_SQL),
    (q.language_counts, archive.LANGUAGE_COUNTS_SQL),
    (q.top_languages, archive.TOP_LANGUAGES_SQL),
    (q.head_sample, archive.HEAD_SAMPLE_SQL),
    (q.archive_quarantine, archive.ARCHIVE_QUARANTINE_SQL),
    (jobs.compact_archive, archive.COMPACT_ARCHIVE_SQL),
    (q.top_authors, feed.TOP_AUTHORS_SQL),
    (q.language_text_stats, feed.LANGUAGE_TEXT_STATS_SQL),
    (q.row_keys, feed.ROW_KEYS_SQL),
    (q.source_client_counts, feed.SOURCE_CLIENT_COUNTS_SQL),
    (q.hashtag_counts, feed.HASHTAG_COUNTS_SQL),
    (q.mention_counts, feed.MENTION_COUNTS_SQL),
    (q.language_pairs, feed.LANGUAGE_PAIRS_SQL),
    (q.burst_accounts, feed.BURST_ACCOUNTS_SQL),
    (q.reply_depth, replies.REPLY_DEPTH_SQL),
    (jobs.dedupe_redelivered_posts, feed.FIRST_ARRIVALS_SQL),
    (jobs.language_counts_stream, feed.LANGUAGE_COUNTS_STREAM_SQL),
    (jobs.language_counts_per_window, feed.LANGUAGE_COUNTS_PER_WINDOW_SQL),
    (q.micro_batches, batches.MICRO_BATCHES_SQL),
    (q.batch_counts, batches.BATCH_COUNTS_SQL),
    (q.batch_cap, batches.BATCH_CAP_SQL),
    (q.batch_cap_loss, batches.BATCH_CAP_LOSS_SQL),
    (q.stream_preview, batches.STREAM_PREVIEW_SQL),
    (q.top_bigrams, bigrams.TOP_BIGRAMS_SQL),
    (q.char_bigrams, bigrams.CHAR_BIGRAMS_SQL),
    (jobs.model_save, clustering.SAVED_MODEL_SQL),
    (jobs.model_load, clustering.SAVED_MODEL_SQL),
    (jobs.kv_upsert_and_scan, keyed.KV_LATEST_SQL),
    (q.kv_as_of, keyed.KV_AS_OF_SQL),
    (jobs.merge_post_writes, keyed.MERGED_POSTS_SQL),
    (jobs.stream_upsert, keyed.MERGED_POSTS_SQL),
    (jobs.keyed_scan, keyed.STORED_POSTS_SQL),
    (jobs.odd_value_filter_stream, events.ODD_VALUES_SQL),
    (jobs.topic_source, topics.DECODED_RECORDS_SQL),
    (jobs.resume_from_offsets, topics.RESUME_FROM_OFFSETS_SQL),
    (q.topic_consumer_lag, topics.CONSUMER_LAG_SQL),
    (jobs.count_topic_polls_and_commit, topics.POLL_COUNTS_SQL),
    (jobs.topic_payload_check, topics.PAYLOAD_KINDS_SQL),
    (jobs.topic_to_keyed_table, topics.TOPIC_KEYED_POSTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, query, sql):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    odd = data_dir("odd")
    assert_same(query(spark, odd), odd, sql)
