"""Keyed tables: upserts where the latest write per key wins.

Upserts are expressed as "latest version per key", a max aggregate over a
struct whose leading fields are the version. The aggregate is associative
and commutative, so it is combined map-side (a key written a million times
ships one row per map partition), it gives the same table whatever the
order or grouping of the writes, and replaying writes changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: list[str],
                   values: list[str]) -> DataFrame:
    """For each key, the values of its row with the greatest version.

    ``version`` columns are compared in order; they must break every tie for
    the result to be deterministic.
    """
    best = df.groupBy(*keys).agg(F.max(F.struct(*version, *values)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in version + values])


def kv_upsert(writes: DataFrame) -> DataFrame:
    """The key-value table after applying writes in ``write_id`` order: each
    key holds the value of its last write, null included."""
    return latest_per_key(writes, ["key"], ["write_id"], ["value"]).select("key", "value")


def kv_as_of(writes: DataFrame, at: dt.datetime) -> DataFrame:
    """The key-value table as it stood at ``at``: per key, its write with the
    greatest ``write_id`` among those written at or before ``at``."""
    upto = writes.filter(F.col("written_at") <= F.lit(at))
    return latest_per_key(upto, ["key"], ["write_id"], ["value"]).select("key", "value", "write_id")


def post_write_candidates(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Stored rows and keyed writes as upsert candidates with their version.

    The version is ``(written_at, is_write, write_id)``: the newest write
    wins, a write beats the stored row on equal time, and the larger write id
    breaks the remaining ties.
    """
    base = stored.select("id", "written_at", F.lit(0).alias("is_write"),
                         F.lit(None).cast("bigint").alias("write_id"), "tweet_text")
    new = writes.filter(F.col("id").isNotNull()).select(
        "id", "written_at", F.lit(1).alias("is_write"), "write_id", "tweet_text")
    return base.unionByName(new)


def merge_post_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """The keyed post table after merging ``writes`` into ``stored``.

    Writes with a null id are rejected (see :func:`rejected_writes`). Keys
    compare exactly. A null ``tweet_text`` from a winning write clears the
    text and keeps the key.
    """
    merged = latest_per_key(post_write_candidates(stored, writes), ["id"],
                            ["written_at", "is_write", "write_id"], ["tweet_text"])
    return merged.select("id", "tweet_text", "written_at")


def newer_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Per id, its winning row if that is a write, and whether the id is new.

    Put in place of the stored rows they give :func:`merge_post_writes`, so a
    table that keeps no versions can take them in any order, and again.
    """
    best = post_write_candidates(stored, writes).groupBy("id").agg(
        F.max(F.struct("written_at", "is_write", "write_id", "tweet_text")).alias("last"),
        (F.min("is_write") == 1).alias("is_new"))
    return best.where("last.is_write = 1").select("id", "last.tweet_text", "last.written_at",
                                                  "is_new")


def rejected_writes(writes: DataFrame) -> DataFrame:
    """Writes that cannot be applied because their key is null."""
    return writes.filter(F.col("id").isNull())


# Reference SQL (DuckDB, tables registered as views under their names).

#: The key-value table after all writes.
KV_LATEST_SQL = """
SELECT key, value FROM kv_writes
QUALIFY row_number() OVER (PARTITION BY key ORDER BY write_id DESC) = 1
"""

#: The key-value table as of 2026-03-15 00:00 UTC.
KV_AS_OF_SQL = """
SELECT key, value, write_id FROM kv_writes
WHERE written_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY key ORDER BY write_id DESC) = 1
"""

#: The keyed post table after merging all writes.
MERGED_POSTS_SQL = """
SELECT id, tweet_text, written_at FROM (
  SELECT id, tweet_text, written_at, 0 AS is_write, CAST(NULL AS BIGINT) AS write_id
  FROM stored_posts
  UNION ALL
  SELECT id, tweet_text, written_at, 1, write_id FROM post_writes WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY written_at DESC, is_write DESC, write_id DESC NULLS LAST) = 1
"""

#: Every row of the keyed post table.
STORED_POSTS_SQL = "SELECT id, tweet_text, written_at FROM stored_posts"
