"""Source mixing against plain water-filling and its own laws."""

from __future__ import annotations

import random

import pytest

from corpus import SCHEMA, documents
from poststream.llm.source_mixing import fill_targets, mix_sources, mixed_texts, weights_by_name


def plain_targets(sizes: dict, weights: dict, total: float, epochs: float) -> dict:
    held: dict = {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in held}
        share = total - sum(held.values())
        want = {s: share * w / sum(rest.values()) for s, w in rest.items()}
        over = [s for s in want if want[s] >= epochs * sizes[s]]
        if not over:
            return held | want
        held |= {s: epochs * sizes[s] for s in over}
        if len(held) == len(weights):
            return held


def test_targets_equal_plain_version(spark):
    rng = random.Random(5)
    for total_share in (0.3, 1.5, 1.9, 2.5):
        sizes = {f"s{i}": rng.choice([0, 5, 100, 1000, 20_000]) for i in range(12)}
        weights = {s: rng.choice([1, 2, 5]) for s in sizes}
        total = total_share * sum(sizes.values())
        rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes],
                                     "source string, source_size long, weight int")
        got = {r["source"]: r["target"] for r in fill_targets(rows, total, 2).collect()}
        assert got == pytest.approx(plain_targets(sizes, weights, total, 2))


def test_mix_fills_targets_to_the_word(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        source = rng.choice(["a", "b", "b", "b", "b", "c", "é", "Z", None])
        rows.append((i, " \t".join(["w"] * rng.choice([0, 1, 7, 40, 900])), "en", source, 0))
    rows += [(900, None, "en", "none", 0), (901, "", None, "none", 0), (902, "one  long\ntext", "en", "one", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    mix = mix_sources(docs, weights_by_name(docs)).collect()
    assert sorted(r["doc_id"] for r in mix) == sorted(r[0] for r in rows)
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    by_source: dict = {}
    for r in mix:
        assert r["size"] == size[r["doc_id"]]
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_source.setdefault((r["source"], r["source_size"], r["target"]), []).append(r["taken"])
    assert len(by_source) == 8
    for (_, _, target), taken in by_source.items():
        assert abs(sum(taken) - target) <= 0.5
    assert sum(sum(t) for t in by_source.values()) == pytest.approx(1.5 * sum(size.values()), abs=4)
    again = mix_sources(docs.repartition(3), weights_by_name(docs)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, mix), key=str)


def test_weights_follow_names(spark):
    docs = spark.createDataFrame([(s,) for s in ["é", "a", None, "Z", "z", "a"]], "source string")
    assert {r[0]: r[1] for r in weights_by_name(docs).collect()} == {
        "Z": 5, "a": 2, "z": 1, "é": 5, None: 2}


def test_texts_of_the_mix(spark):
    docs = documents(spark, ["a b c d", "e f", None, "g  h"])
    mix = mix_sources(docs, spark.createDataFrame([("s0", 1)], "source string, weight int"), 1.6)
    taken = {r["doc_id"]: r["taken"] for r in mix.collect()}
    texts = mixed_texts(docs, mix).collect()
    assert sum(len(r["text"].split()) for r in texts) == sum(taken.values()) == 13
    for i, n in taken.items():
        assert sum(len(r["text"].split()) for r in texts if r["doc_id"] == i) == n


def test_empty_and_odd_tables(spark):
    docs = documents(spark, ["a b c"])
    weights = weights_by_name(docs)
    assert mix_sources(docs.limit(0), weights).count() == 0
    rows = spark.createDataFrame([(None, "a b", "s0", 7), (1, "a b", "s0", 7), (1, "a b", "s0", 7),
                                  (2, "a b", "left out", 7)], "doc_id long, text string, source string, size int")
    mix = mix_sources(rows, weights).collect()
    assert sorted(r["taken"] for r in mix) == [0, 4, 4, 4]
