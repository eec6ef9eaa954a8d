"""Corpus-wide bigram statistics.

Grams are exploded per row and counted with hash aggregates that combine
map-side: a partition ships one row per distinct gram (or bucket), never one
per occurrence, so frequent grams cannot skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poststream.functions.text import NUM_FEATURES, char_bigrams, gram_bucket, with_bucket_counts


def char_bigrams_of(posts: DataFrame) -> DataFrame:
    """Each row's overlapping two-character grams."""
    return posts.select("post_id", "received_at", char_bigrams("text").alias("bigrams"))


def hashed_tf(posts: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Each row's bigram counts hashed into ``num_features`` buckets, as a
    sorted list of ``(bucket, tf)`` with ``tf > 0``."""
    counted = with_bucket_counts(posts.select("post_id", "received_at", "text"), "text",
                                 "features", num_features)
    return counted.select("post_id", "received_at", "features")


def _grams(posts: DataFrame) -> DataFrame:
    return posts.select(F.explode(char_bigrams("text")).alias("gram"))


def bigram_bucket_totals(posts: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Per bucket: gram occurrences, rows using it and distinct grams in it.

    One scan and one generator feed one aggregate: every row emits each of
    its grams (for occurrences and distinct grams) and each distinct bucket
    it uses (for the row count). The aggregate combines map-side, so a
    partition ships one row per distinct gram or bucket; a second, tiny
    aggregate folds grams into their buckets. There is no join, so no
    inferred filter can be copied below the featurizer.
    """
    grams = posts.select(char_bigrams("text").alias("g"))
    as_gram = F.transform("g", lambda x: F.struct(x.alias("gram"),
                                                  F.lit(None).cast("int").alias("bucket")))
    as_bucket = F.transform(
        F.array_distinct(F.transform("g", lambda x: gram_bucket(x, num_features))),
        lambda b: F.struct(F.lit(None).cast("string").alias("gram"), b.alias("bucket")))
    tagged = grams.select(F.explode(F.concat(as_gram, as_bucket)).alias("t")).select("t.*")
    counted = tagged.groupBy("gram", "bucket").agg(F.count(F.lit(1)).alias("n"))
    is_gram = F.col("gram").isNotNull()
    folded = counted.select(
        F.coalesce(F.col("bucket"), gram_bucket("gram", num_features)).alias("bucket"),
        F.when(is_gram, F.col("n")).otherwise(F.lit(0)).alias("occurrences"),
        F.when(is_gram, F.lit(0)).otherwise(F.col("n")).alias("texts"),
        F.when(is_gram, F.lit(1)).otherwise(F.lit(0)).alias("distinct_grams"))
    return folded.groupBy("bucket").agg(
        F.sum("occurrences").cast("bigint").alias("occurrences"),
        F.sum("texts").cast("bigint").alias("texts"),
        F.sum("distinct_grams").cast("bigint").alias("distinct_grams")).select(
        F.col("bucket").cast("int").alias("bucket"), "occurrences", "texts", "distinct_grams")


def top_bigrams(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent grams; ties by gram in code-point order."""
    counts = _grams(posts).groupBy("gram").agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.col("occurrences").desc(), F.col("gram").asc()]
    return (counts.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                    "gram", "occurrences"))


def approx_top_bigrams(posts: DataFrame, k: int = 100, error: float = 0.001) -> DataFrame:
    """Estimated top ``k`` grams in one pass with bounded memory.

    Uses a frequent-items sketch per partition, merged across partitions.
    Its estimates never fall below the true count and exceed it by at most
    3.5 / capacity of all grams, so the capacity is chosen from ``error``.
    All grams that the sketch holds are drawn, so that ties at the cut are
    ordered by gram.
    """
    capacity = 1
    while 3.5 / capacity > error:
        capacity *= 2
    top = _grams(posts).agg(F.expr(f"approx_top_k(gram, {capacity}, {capacity})").alias("top"))
    rows = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("gram"), F.col("t.count").cast("bigint").alias("estimate"))
    order = [F.col("estimate").desc(), F.col("gram").asc()]
    return rows.orderBy(*order).limit(k)


# Reference SQL (DuckDB, tables registered as views under their names). The
# overlapping grams of a text are the pairs starting at odd positions plus
# the pairs starting at even ones.

#: The 100 most frequent character bigrams.
TOP_BIGRAMS_SQL = """
WITH grams AS (
  SELECT unnest(regexp_extract_all(text, '(?s)..')) AS gram FROM post_feed WHERE length(text) >= 2
  UNION ALL
  SELECT unnest(regexp_extract_all(substr(text, 2), '(?s)..')) FROM post_feed WHERE length(text) >= 3
  UNION ALL
  SELECT text FROM post_feed WHERE length(text) = 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, gram) AS INTEGER) AS rank,
         gram, occurrences
  FROM (SELECT gram, count(*) AS occurrences FROM grams GROUP BY gram))
WHERE rank <= 100
"""

#: Every row's overlapping grams, taken by code-point position.
CHAR_BIGRAMS_SQL = """
SELECT post_id, received_at,
       CASE WHEN length(text) = 1 THEN [text]
            ELSE list_transform(range(1, length(text)), lambda i: substr(text, i, 2)) END AS bigrams
FROM post_feed
"""
