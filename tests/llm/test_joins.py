"""The filter that keeps most rows out of a join."""

from __future__ import annotations

from pyspark.sql import functions as F

from poststream.llm import joins


def test_split_by_ids(spark, monkeypatch):
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"),
                                      F.lit("t").alias("text")).repartition(5)
    ids = spark.range(5, 20_000, 40).toDF("a")
    likely, others = joins.split_by_ids(docs, ids, "doc_id")
    found = {r.doc_id for r in likely.collect()}
    assert {r.a for r in ids.collect()} <= found and len(found) < 3000
    assert len(found) + others.count() == 20_000
    monkeypatch.setattr(joins, "_MOST_BITS", 1 << 15)          # overfilled: still no id is missed
    likely, _ = joins.split_by_ids(docs, spark.range(0, 20_000, 2), "doc_id")
    assert likely.where("doc_id % 2 = 0").count() == 9999
    assert joins.split_by_ids(docs, ids.limit(0), "doc_id")[0].count() == 0
