"""Language identification: held-out accuracy on invented languages."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from poststream.llm.languages import _presence_rows, fit_languages, identify_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "ne", "ru", "ta"], "bb": ["sch", "ein", "ung", "der", "ich"],
             "cc": ["é", "eau", "que", "tion", "les"]}


def sentence(rng: random.Random, lang: str) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))).capitalize()
                    for _ in range(rng.randint(3, 60)))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang), lang, 7) for i, lang in
            enumerate(rng.choices(sorted(SYLLABLES), weights=[8, 1, 1], k=900))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = fit_languages(df.where("doc_id % 2 = 0"))
    got = identify_languages(df.where("doc_id % 2 = 1").repartition(5), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    assert all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None, None, 1), (None, "", "aa", 1), (1, "12 !?", None, 1),
                                 (1, "kalomi " * 50_000, None, 1)], df.schema)
    assert [(r.lang_pred, r.score > 0) for r in identify_languages(odd.coalesce(1), model)
            .collect()] == [("und", False)] * 3 + [("aa", True)]
    empty = fit_languages(df.limit(0))
    assert {r.lang_pred for r in identify_languages(df.limit(3), empty).collect()} == {"und"}


def test_memory_for_many_texts_is_bounded():
    texts = [sentence(random.Random(i), "aa") * 8 for i in range(2000)]
    batch = pa.record_batch([pa.array(texts), pa.array(["aa"] * 2000), pa.array(range(2000))],
                            ["text", "lang", "rank"])
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in _presence_rows([batch])) == 2000
        assert tracemalloc.get_traced_memory()[1] < 32e6
    finally:
        tracemalloc.stop()
