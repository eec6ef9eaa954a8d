"""Reference SQL for the named queries, collected from the operator modules.

Each statement runs on DuckDB with the tables registered as views under
their names and states exactly what the query of that name returns.
"""

from poststream.operators import (archive, batches, bigrams, clustering, events, feed, keyed,
                                  replies, topics)

ORACLE_SQL: dict[str, str] = {
    "post_stream": feed.POST_FEED_ROWS_SQL,
    "text_scan": archive.TEXT_SCAN_SQL,
    "json_scan": archive.ARCHIVE_RECORDS_SQL,
    "post_fields": archive.POST_FIELDS_SQL,
    "post_text": feed.POST_TEXT_SQL,
    "language_counts": archive.LANGUAGE_COUNTS_SQL,
    "top_languages": archive.TOP_LANGUAGES_SQL,
    "head_sample": archive.HEAD_SAMPLE_SQL,
    "archive_quarantine": archive.ARCHIVE_QUARANTINE_SQL,
    "compact_archive": archive.COMPACT_ARCHIVE_SQL,
    "top_authors": feed.TOP_AUTHORS_SQL,
    "language_text_stats": feed.LANGUAGE_TEXT_STATS_SQL,
    "row_keys": feed.ROW_KEYS_SQL,
    "source_client_counts": feed.SOURCE_CLIENT_COUNTS_SQL,
    "hashtag_counts": feed.HASHTAG_COUNTS_SQL,
    "mention_counts": feed.MENTION_COUNTS_SQL,
    "language_pairs": feed.LANGUAGE_PAIRS_SQL,
    "burst_accounts": feed.BURST_ACCOUNTS_SQL,
    "reply_depth": replies.REPLY_DEPTH_SQL,
    "dedupe_redelivered_posts": feed.FIRST_ARRIVALS_SQL,
    "language_counts_stream": feed.LANGUAGE_COUNTS_STREAM_SQL,
    "language_counts_per_window": feed.LANGUAGE_COUNTS_PER_WINDOW_SQL,
    "micro_batches": batches.MICRO_BATCHES_SQL,
    "batch_counts": batches.BATCH_COUNTS_SQL,
    "batch_cap": batches.BATCH_CAP_SQL,
    "batch_cap_loss": batches.BATCH_CAP_LOSS_SQL,
    "stream_preview": batches.STREAM_PREVIEW_SQL,
    "top_bigrams": bigrams.TOP_BIGRAMS_SQL,
    "char_bigrams": bigrams.CHAR_BIGRAMS_SQL,
    "model_save": clustering.SAVED_MODEL_SQL,
    "model_load": clustering.SAVED_MODEL_SQL,
    "kv_upsert_and_scan": keyed.KV_LATEST_SQL,
    "kv_as_of": keyed.KV_AS_OF_SQL,
    "merge_post_writes": keyed.MERGED_POSTS_SQL,
    "stream_upsert": keyed.MERGED_POSTS_SQL,
    "keyed_scan": keyed.STORED_POSTS_SQL,
    "odd_value_filter": events.ODD_VALUES_SQL,
    "topic_source": topics.DECODED_RECORDS_SQL,
    "resume_from_offsets": topics.RESUME_FROM_OFFSETS_SQL,
    "topic_consumer_lag": topics.CONSUMER_LAG_SQL,
    "count_topic_polls_and_commit": topics.POLL_COUNTS_SQL,
    "topic_payload_check": topics.PAYLOAD_KINDS_SQL,
    "topic_to_keyed_table": topics.TOPIC_KEYED_POSTS_SQL,
}
