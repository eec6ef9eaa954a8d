"""The corpus pipeline on a small corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus import documents, words


def test_stages(spark, tmp_path):
    rng = random.Random(13)
    text = [" ".join(words(rng, 80)).replace("w", "wo ra ") for _ in range(30)]
    item, notice = " ".join(words(rng, 40)), "this line stands in many documents"
    texts = [None, "", "123 !", *text, text[0] + " x", text[1], text[2] + " " + item]
    texts += [f"{t}\n{notice}" for t in text[4:8]] + [notice]
    docs = documents(spark, texts).repartition(4)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (spark.createDataFrame([(1, item)], "item_id int, text string")
     .write.parquet(f"{tmp_path}/benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.dtypes == documents(spark, []).dtypes
    # Kept: the thirty texts, once each, and the notice where it was kept as a line.
    assert sorted(r.doc_id for r in docs.collect()) == [*range(3, 33), len(texts) - 1]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*range(3, 33), len(texts) - 1}


def test_odd_corpora(spark, tmp_path):
    """No labels, columns named like those that stages add, repeated and null ids."""
    text = [" ".join(words(random.Random(i), 60)).replace("w", "wo ra ") for i in range(3)]
    rows = [(0, text[0], None, 5.5, "x"), (1, text[1], None, None, "y"), (1, text[2], None, 1.5, None),
            (None, text[2] + " more", None, 2.5, "z"), (4, None, None, 0.0, "n"), (5, "1 2", None, 0.0, "n")]
    schema = "doc_id long, text string, lang string, score double, lang_pred string"
    (spark.createDataFrame([(1, "an item of the benchmark")], "item_id int, text string")
     .write.parquet(f"{tmp_path}/benchmark.parquet"))
    for labelled in (False, True):
        docs = spark.createDataFrame(rows, schema)
        if labelled:
            docs = docs.selectExpr("doc_id", "text", "'en' AS lang", "score", "lang_pred")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.dtypes == [tuple(c.split()) for c in schema.replace("long", "bigint").split(", ")]
        kept = {(r.doc_id, r.score, r.lang_pred) for r in docs.collect()}
        assert {(0, 5.5, "x"), (1, None, "y")} <= kept <= {(0, 5.5, "x"), (1, None, "y"), (1, 1.5, None), (None, 2.5, "z")}
        assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == len(kept)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path)).cache()
        assert empty.count() == 0
