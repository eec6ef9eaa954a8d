"""Text features as column expressions: character bigrams and hashed counts.

Everything here is a built-in Spark expression (regex, hash and
higher-order array functions), so featurizing runs inside the JVM on each
partition with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of hash buckets of the text features.
NUM_FEATURES = 1000

# One match per code point that starts a two-code-point window; the trailing
# "." moves the match one whole code point on, so a character outside the
# Basic Multilingual Plane is never split.
_BIGRAM_PATTERN = r"(?s)(?=(..))."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_bigrams(text) -> Column:
    """Overlapping two-character grams of ``text``.

    Characters are Unicode code points. Case, white space and repeats are
    kept; a one-character text gives itself, an empty text an empty list and
    a null text null.
    """
    text = _col(text)
    return (F.when(F.length(text) == 1, F.array(text))
            .otherwise(F.regexp_extract_all(text, F.lit(_BIGRAM_PATTERN), F.lit(1))))


def gram_bucket(gram, num_features: int = NUM_FEATURES) -> Column:
    """Hash bucket of a gram: 32-bit Murmur3 (seed 42) of its UTF-8 bytes,
    taken non-negative modulo ``num_features``; Spark's ``hash`` is exactly
    that function."""
    return F.pmod(F.hash(_col(gram)), F.lit(num_features))


def gram_buckets(grams, num_features: int = NUM_FEATURES) -> Column:
    """The bucket of every gram in an array of grams, in order."""
    return F.transform(_col(grams), lambda g: gram_bucket(g, num_features))


def _run_starts(sorted_buckets: Column) -> Column:
    """``(bucket, previous, pos)`` where a run of equal ids starts in a sorted id array.

    Run starts are found by zipping the array with itself shifted one place. No
    lambda reads an array other than its own argument, so the cost stays linear
    in the number of grams even where the optimizer copies the expression into a
    pushed-down filter.
    """
    s = sorted_buckets
    last = F.greatest(F.size(s) - 1, F.lit(0))
    previous = F.concat(F.array(F.lit(-1)), F.slice(s, 1, last))
    places = F.arrays_zip(s.alias("bucket"), previous.alias("previous"),
                          F.sequence(F.lit(0), last).alias("pos"))
    return F.filter(places, lambda e: e["bucket"] != e["previous"])


def _run_counts(starts: Column, n: Column) -> Column:
    """``(bucket, tf)`` per run of an array of ``n`` ids: a run's length is the
    distance from its start to the next one."""
    pos = starts["pos"]
    next_pos = F.slice(F.concat(pos, F.array(n)), 2, F.size(starts))
    tf = F.zip_with(next_pos, pos, lambda end, start: (end - start).cast("bigint"))
    return F.arrays_zip(starts["bucket"].alias("bucket"), tf.alias("tf"))


def bucket_counts(grams, num_features: int = NUM_FEATURES) -> Column:
    """Term counts of hashed grams: ``array<struct<bucket:int, tf:bigint>>``.

    Buckets are sorted ascending and only buckets with a count above zero
    appear; a null gram list gives null. The cost per row is n log n in its
    number of grams.
    """
    ids = F.sort_array(gram_buckets(grams, num_features))
    return _run_counts(_run_starts(ids), F.size(ids))


def code_points(text) -> Column:
    """Length of a text in Unicode code points."""
    return F.char_length(_col(text))


def with_bucket_counts(df: DataFrame, text_col: str = "text", out_col: str = "features",
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the term counts of :func:`bucket_counts` of ``text_col``'s
    bigrams as ``out_col``.

    The sorted bucket ids, and then the starts of their runs, are materialized
    in their own projections first, so the regex, the hash and the search for
    runs are done once per row however often the later steps read them.
    """
    b, starts = "_sorted_buckets", "_run_starts"
    ids = df.withColumn(b, F.sort_array(gram_buckets(char_bigrams(text_col), num_features)))
    runs = ids.withColumn(starts, _run_starts(F.col(b)))
    return runs.withColumn(out_col, _run_counts(F.col(starts), F.size(b))).drop(b, starts)
