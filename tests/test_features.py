"""Bigrams and hashed counts on small hand-made rows, and against a plain
Python version over a whole table."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from poststream.functions.text import bucket_counts, char_bigrams, gram_bucket
from poststream.operators import bigrams
from poststream.sources.tables import read_table


def python_bigrams(text):
    if text is None:
        return None
    if len(text) == 1:
        return [text]
    return [text[i:i + 2] for i in range(len(text) - 1)]


ODD_TEXTS = ["abab", "a", "", None, "a\nb", "é日本", "a😀b", "[ab]", "  ", "ée", "AbAb",
             "x" * 3000]


def test_char_bigrams_cases(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    got = [r[0] for r in df.select(char_bigrams("text")).collect()]
    assert got == [python_bigrams(t) for t in ODD_TEXTS]


def test_known_buckets(spark):
    df = spark.createDataFrame([("a",), ("ab",), ("ba",), ("a\n",), ("\nb",)], "g string")
    got = [r[0] for r in df.select(gram_bucket("g")).collect()]
    assert got == [170, 683, 220, 126, 705]


def test_bucket_counts_cases(spark):
    rows = [("abab",), ("a",), ("",), (None,), ("a\nb",), ("é日本",), ("a😀b",), ("[ab]",)]
    df = spark.createDataFrame(rows, "text string")
    got = [r[0] for r in df.select(bucket_counts(char_bigrams("text"))).collect()]
    as_pairs = [None if g is None else [(x["bucket"], x["tf"]) for x in g] for g in got]
    assert as_pairs == [[(220, 1), (683, 2)], [(170, 1)], [], None, [(126, 1), (705, 1)],
                        [(337, 1), (791, 1)], [(49, 1), (343, 1)], [(420, 1), (428, 1), (683, 1)]]


def test_bigrams_match_python_on_feed(spark, sf001):
    feed = read_table(spark, sf001, "post_feed")
    got = bigrams.char_bigrams_of(feed).select("bigrams").collect()
    texts = [r[0] for r in feed.select("text").collect()]
    assert [r[0] for r in got] == [python_bigrams(t) for t in texts]


def test_hashed_tf_sums_to_gram_count(spark, sf001):
    feed = read_table(spark, sf001, "post_feed")
    out = bigrams.hashed_tf(feed).select(
        F.aggregate("features", F.lit(0).cast("bigint"), lambda a, f: a + f["tf"]).alias("n"),
        F.size(char_bigrams(F.lit(None).cast("string"))).alias("z"))
    lengths = feed.select(F.size(char_bigrams("text")).alias("g"))
    got = [r["n"] for r in out.collect()]
    want = [None if r["g"] in (None, -1) else r["g"] for r in lengths.collect()]
    assert got == want


def test_bucket_totals_law(spark, sf001):
    feed = read_table(spark, sf001, "post_feed")
    totals = bigrams.bigram_bucket_totals(feed)
    occurrences = totals.agg(F.sum("occurrences")).first()[0]
    grams = feed.select(F.explode(char_bigrams("text"))).count()
    assert occurrences == grams
    grams_per_bucket = Counter()
    for r in feed.select(F.explode(char_bigrams("text")).alias("g")).distinct() \
            .select(gram_bucket("g").alias("b")).collect():
        grams_per_bucket[r["b"]] += 1
    assert {r["bucket"]: r["distinct_grams"] for r in totals.collect()} == dict(grams_per_bucket)


@pytest.mark.parametrize("k", [100])
def test_approx_top_bigrams_bounds(spark, sf001, k):
    feed = read_table(spark, sf001, "post_feed")
    exact = {r["gram"]: r["occurrences"] for r in bigrams.top_bigrams(feed, 10_000_000).collect()}
    n = sum(exact.values())
    approx = bigrams.approx_top_bigrams(feed, k, 0.001).collect()
    assert len(approx) == min(k, len(exact))
    for r in approx:
        assert exact[r["gram"]] <= r["estimate"] <= exact[r["gram"]] + 0.001 * n
    kth = sorted(exact.values(), reverse=True)[k - 1]
    listed = {r["gram"] for r in approx}
    assert all(g in listed for g, c in exact.items() if c > kth + 0.001 * n)


def test_approx_top_bigrams_orders_all_ties(spark):
    grams = [chr(0x4E00 + i) + "x" for i in range(1500)]
    feed = spark.createDataFrame([(i, None, g) for i, g in enumerate(reversed(grams))],
                                 "post_id long, received_at timestamp, text string")
    assert [tuple(r) for r in bigrams.approx_top_bigrams(feed, 100).collect()] == \
        [(g, 1) for g in grams[:100]]


def test_two_forms_of_bucket_counts_agree(spark, sf001):
    from poststream.functions.text import with_bucket_counts
    feed = read_table(spark, sf001, "post_feed").select("post_id", "received_at", "text")
    one = feed.select("post_id", "received_at", bucket_counts(char_bigrams("text")).alias("f"))
    two = with_bucket_counts(feed, "text", "f").select("post_id", "received_at", "f")
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_runs_of_buckets_are_searched_once(spark):
    from poststream.functions.text import with_bucket_counts
    df = spark.createDataFrame([("abab",), ("",), (None,), ("a",), ("a",)], "text string").coalesce(1)
    counted = with_bucket_counts(df, "text", "f")
    got = [None if r["f"] is None else [(x["bucket"], x["tf"]) for x in r["f"]] for r in counted.collect()]
    assert got == [[(220, 1), (683, 2)], [], None, [(170, 1)], [(170, 1)]]
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("filter(") == 1 and plan.count("regexp_extract_all(") == 1
    assert "array_sort(" not in plan       # it compares numbers with a lambda function


def test_bucket_runs_match_python_counts_on_random_texts(spark):
    """Both forms of the per-row counts equal a plain count of each text's
    grams by bucket, over random made-up texts of mixed scripts."""
    import random
    from poststream.functions.text import with_bucket_counts

    rng = random.Random(7)
    alphabet = ["a", "b", "A", " ", "\t", "\n", "é", "é", "日", "本", "😀", "🌔", "#", "a"]
    texts = [None, "", "a", "aa", "😀", "😀😀"]
    for _ in range(300):
        texts.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 400))))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    grams = sorted({g for t in texts if t is not None for g in python_bigrams(t)})
    gdf = spark.createDataFrame([(g,) for g in grams], "g string")
    bucket_of = {r["g"]: r["b"] for r in gdf.select("g", gram_bucket("g").alias("b")).collect()}
    want = {}
    for i, t in enumerate(texts):
        if t is None:
            want[i] = None
        else:
            want[i] = sorted(Counter(bucket_of[g] for g in python_bigrams(t)).items())
    one = df.select("i", bucket_counts(char_bigrams("text")).alias("f")).collect()
    two = with_bucket_counts(df, "text", "f").select("i", "f").collect()
    for rows in (one, two):
        got = {r["i"]: None if r["f"] is None else [(x["bucket"], x["tf"]) for x in r["f"]]
               for r in rows}
        assert got == want
