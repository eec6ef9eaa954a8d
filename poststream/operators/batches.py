"""Micro-batches cut on arrival time, and what is done per batch.

A row belongs to batch ``floor((received_at - origin) / interval)``; the
same rule runs on a table and inside a streaming job, so both give the same
batches. Per-batch work (counts, caps, previews) is a group-by or a windowed
top-n on the batch id; the top-n is planned as a partial limit before the
shuffle, so only ``n`` rows per batch and map partition move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Start of the first batch.
DEFAULT_ORIGIN = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)

#: Rows kept per batch by the cap, as the relays and table writers use it.
DEFAULT_CAP = 50

#: Rows per block of the distributed running total.
_RUNNING_BLOCK = 1 << 16


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(round(ts.timestamp() * 1_000_000))


def batch_id(ts, interval_seconds: float = 2.0, origin: dt.datetime = DEFAULT_ORIGIN) -> Column:
    """Batch of an arrival time; a row on a boundary goes to the later batch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = int(round(interval_seconds * 1_000_000))
    return F.floor((F.unix_micros(ts) - F.lit(_micros(origin))) / F.lit(step)).cast("bigint")


def batch_start(batch: Column, interval_seconds: float = 2.0,
                origin: dt.datetime = DEFAULT_ORIGIN) -> Column:
    step = int(round(interval_seconds * 1_000_000))
    return F.timestamp_micros(F.lit(_micros(origin)) + batch.cast("bigint") * F.lit(step))


def micro_batches(posts: DataFrame, interval_seconds: float = 2.0,
                  origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """Each post with its batch id and batch start."""
    b = batch_id("received_at", interval_seconds, origin)
    return (posts.select("post_id", "received_at", b.alias("batch_id"))
            .withColumn("batch_start", batch_start(F.col("batch_id"), interval_seconds, origin)))


def with_batch(posts: DataFrame, interval_seconds: float = 2.0,
               origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    return posts.withColumn("batch_id", batch_id("received_at", interval_seconds, origin))


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str,
                  inclusive: bool = True) -> DataFrame:
    """Add the running sum of ``value_col`` in ``order_col`` order.

    A global running sum would put every row in one task. Rows are grouped
    into blocks of consecutive ``order_col`` values; each block gets the total
    of all earlier blocks from a small per-block table, and the running sum
    inside a block is a window over that block alone. ``order_col`` must be
    an integer that is unique per row.
    """
    block = F.floor(F.col(order_col) / F.lit(_RUNNING_BLOCK))
    blocked = df.withColumn("_block", block)
    per_block = blocked.groupBy("_block").agg(F.sum(value_col).alias("_block_sum"))
    offsets = per_block.select(
        "_block",
        (F.sum("_block_sum").over(Window.orderBy("_block")) - F.col("_block_sum"))
        .alias("_before"))
    frame = Window.partitionBy("_block").orderBy(order_col)
    frame = frame.rowsBetween(Window.unboundedPreceding,
                              Window.currentRow if inclusive else -1)
    inner = F.coalesce(F.sum(value_col).over(frame), F.lit(0))
    return (blocked.join(offsets, "_block")
            .withColumn(out_col, (F.col("_before") + inner).cast("bigint"))
            .drop("_block", "_before"))


def batch_sizes(posts: DataFrame, interval_seconds: float = 2.0,
                origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """Rows per non-empty batch."""
    return (with_batch(posts, interval_seconds, origin).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def batch_counts(posts: DataFrame, interval_seconds: float = 2.0,
                 origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """Rows per non-empty batch with the running total up to that batch."""
    sizes = batch_sizes(posts, interval_seconds, origin)
    totals = running_total(sizes, "batch_id", "rows", "running_total")
    return totals.select("batch_id", batch_start(F.col("batch_id"), interval_seconds, origin)
                         .alias("batch_start"), "rows", "running_total")


def first_per_batch(batched: DataFrame, n: int, order=("received_at", "post_id"),
                    seq_col: str = "_seq") -> DataFrame:
    """The first ``n`` rows of each batch in ``order``, numbered from 1."""
    w = Window.partitionBy("batch_id").orderBy(*order)
    return (batched.withColumn(seq_col, F.row_number().over(w))
            .filter(F.col(seq_col) <= n))


def batch_cap(posts: DataFrame, cap: int = DEFAULT_CAP, interval_seconds: float = 2.0,
              origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """The first ``cap`` rows of every batch by ``(received_at, post_id)``."""
    kept = first_per_batch(with_batch(posts, interval_seconds, origin), cap)
    return kept.select("batch_id", "post_id", "received_at", "text")


def batch_cap_loss(posts: DataFrame, cap: int = DEFAULT_CAP, interval_seconds: float = 2.0,
                   origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """Rows, kept and dropped rows per batch under a cap of ``cap``."""
    sizes = batch_sizes(posts, interval_seconds, origin)
    kept = F.least(F.col("rows"), F.lit(cap)).cast("bigint")
    return sizes.select("batch_id", "rows", kept.alias("kept"),
                        (F.col("rows") - kept).alias("dropped"))


def stream_preview(posts: DataFrame, n: int = 10, interval_seconds: float = 2.0,
                   origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """The first ``n`` rows of every batch, numbered within the batch."""
    first = first_per_batch(with_batch(posts, interval_seconds, origin), n, seq_col="seq")
    return first.select("batch_id", F.col("seq").cast("int").alias("seq"), "post_id", "text")


def batches_within_quota(sizes: DataFrame, quota: int) -> DataFrame:
    """The batches a collector writes before it stops.

    A batch is written when the rows of all earlier batches number at most
    ``quota``; the first batch that lifts the total above the quota is the
    last one written. ``sizes`` has ``batch_id`` and ``rows``.
    """
    before = running_total(sizes, "batch_id", "rows", "_before", inclusive=False)
    return before.filter(F.col("_before") <= quota).drop("_before")


# Reference SQL (DuckDB, tables registered as views under their names).

_BATCH_2S = ("CAST(floor((epoch_us(received_at) - epoch_us(TIMESTAMPTZ '2026-03-14 00:00:00+00'))"
             " / 2000000.0) AS BIGINT)")

#: Arrival batch of every post.
MICRO_BATCHES_SQL = f"""
SELECT post_id, received_at, batch_id,
       TIMESTAMPTZ '2026-03-14 00:00:00+00' + batch_id * INTERVAL 2 SECOND AS batch_start
FROM (SELECT post_id, received_at, {_BATCH_2S} AS batch_id FROM post_feed)
"""

#: Rows per batch with the running total.
BATCH_COUNTS_SQL = f"""
SELECT batch_id, TIMESTAMPTZ '2026-03-14 00:00:00+00' + batch_id * INTERVAL 2 SECOND AS batch_start,
       rows, CAST(sum(rows) OVER (ORDER BY batch_id) AS BIGINT) AS running_total
FROM (SELECT {_BATCH_2S} AS batch_id, count(*) AS rows FROM post_feed GROUP BY 1)
"""

#: The first 50 rows of every batch.
BATCH_CAP_SQL = f"""
SELECT batch_id, post_id, received_at, text FROM (
  SELECT {_BATCH_2S} AS batch_id, post_id, received_at, text FROM post_feed)
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY received_at, post_id) <= 50
"""

#: Rows a cap of 50 keeps and drops per batch.
BATCH_CAP_LOSS_SQL = f"""
SELECT batch_id, rows, least(rows, 50) AS kept, rows - least(rows, 50) AS dropped
FROM (SELECT {_BATCH_2S} AS batch_id, count(*) AS rows FROM post_feed GROUP BY 1)
"""

#: The first ten rows of every batch, numbered.
STREAM_PREVIEW_SQL = f"""
SELECT batch_id, CAST(seq AS INTEGER) AS seq, post_id, text FROM (
  SELECT {_BATCH_2S} AS batch_id, post_id, text,
         row_number() OVER (PARTITION BY {_BATCH_2S} ORDER BY received_at, post_id) AS seq
  FROM post_feed)
WHERE seq <= 10
"""
