"""Near-duplicate groups: the alignment against a plain one, and planted copies."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from corpus import documents, words

from poststream.llm import near_duplicates
from poststream.llm.components import connected_components
from poststream.llm.near_duplicates import aligned_similarity, near_duplicate_groups, shingles
from poststream.llm.wordarrays import words_of


def plain_similarity(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j], row[j + 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def edited(rng, text: str, edits: int) -> str:
    split = text.split()
    for _ in range(edits):
        i = rng.randrange(len(split))
        split[i:i + 1] = rng.choice([[], ["new"], ["new", split[i]]])
    return " ".join(split)


def test_alignment_equals_plain_table():
    rng = random.Random(1)
    for _ in range(150):
        a = " ".join(words(rng, rng.randint(1, 90), rng.choice([5, 400])))
        b = edited(rng, a, rng.randint(0, 4)) or "x"
        values, offsets = shingles(words_of(pa.array([a, b])))
        one, two = values[:offsets[1]], values[offsets[1]:]
        want, got = plain_similarity(one.tolist(), two.tolist()), aligned_similarity(one, two)
        assert (got >= 0.8 - 1e-9) == (want >= 0.8 - 1e-9)
        assert want < 0.8 or abs(got - want) < 1e-12
    assert aligned_similarity(np.arange(9, dtype=np.uint64), np.arange(9, dtype=np.uint64)) == 1


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, 7), (5, 3), (3, 5)]
    edges += [(200, 200 + i) for i in range(1, 60)]
    rng.shuffle(edges)
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    want = {i: 100 for i in range(100, 141)} | {3: 3, 5: 3} | {i: 200 for i in range(200, 260)}
    assert got == want


def test_finds_planted_groups(spark):
    rng = random.Random(4)
    texts, group = [None, "", " \n", "two words", "two  words", "other words"], [0, 1, 2, 3, 3, 5]
    boilerplate = " ".join(words(rng, 60))       # shared by unlike documents
    for _ in range(40):
        base = " ".join(words(rng, rng.randint(90, 400))) + " " + boilerplate
        first = len(texts)
        for copy in range(rng.choice([1, 1, 3, 12])):
            texts.append(base if copy % 5 == 1 else edited(rng, base, 1 if copy else 0))
            group.append(first)
    df = documents(spark, texts).withColumnRenamed("lang", "group_id")
    got = {r.doc_id: (r.group_id, r.kept) for r in near_duplicate_groups(df).collect()}
    assert got == {i: (g, g == i) for i, g in enumerate(group)}


def test_joins_copies_that_only_resemble_their_source(spark, monkeypatch):
    rng = random.Random(8)
    hub = [f"h{i}" for i in range(204)]
    texts = []
    for copy in range(90):
        text = hub.copy()
        for part in range(3):        # of 200 shingles, 15 change
            text[68 * part + rng.randrange(5, 60)] = f"c{copy}"
        texts.append(" ".join(text))
    df = documents(spark, [*texts, " ".join(hub)])
    for words_at_once in (1 << 18, 5000):
        monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", words_at_once)
        assert {r.group_id for r in near_duplicate_groups(df).collect()} == {0}


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (2, "a b c"), (2, "a b c"),
                                (3, "a b c"), (4, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicate_groups(df).collect()), key=str)
    assert got == [(2, 2, True), (2, 2, True), (3, 2, False), (4, 4, True),
                   (None, None, True), (None, None, True)]
    assert near_duplicate_groups(df.limit(0)).count() == 0
