"""Benchmark leaks: planted items, whole and edited, and clean documents."""

from __future__ import annotations

import random

from corpus import documents, words

from poststream.llm.benchmark_leaks import find_leaks


def test_finds_planted_items_only(spark):
    rng = random.Random(12)
    items = [" ".join(words(rng, rng.randint(14, 60))) for _ in range(60)]
    texts, want = [None, "", "a b c"], set()
    for i in range(240):
        text = words(rng, rng.randint(0, 600))
        if i % 2:
            item = rng.randrange(len(items))
            part = items[item].split()
            if i % 4 == 1 and len(part) >= 50:
                part[rng.randrange(10)] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = [part[0].upper() + ",", *part[1:]]
            want.add((len(texts), item))
        elif i % 6 == 0:     # a third of an item is no leak
            text += items[i % 60].split()[:len(items[i % 60].split()) // 3]
        texts.append(" ".join(text))
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")],
                                      "item_id int, text string")
    docs = documents(spark, texts).withColumnRenamed("lang", "item_id").repartition(6)
    found = find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    assert min(r.similarity for r in found) >= 0.8
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs.limit(9), benchmark.limit(0)).count() == 0


def test_finds_items_with_words_missing(spark):
    rng = random.Random(13)
    items = [[f"i{item}x{rng.randrange(900)}" for _ in range(n)]
             for item, n in enumerate((14, 20, 40, 41, 60))]
    texts, want = [], set()
    for number, item in enumerate(items):
        for part in (item[:-1], item[1:], item[:-2]):
            want.add((len(texts), number))
            texts.append(" ".join(part))
        texts.append(" ".join(item[:len(item) // 2]))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)],
                                      "item_id int, text string")
    found = find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
