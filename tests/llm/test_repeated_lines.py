"""Removal of repeated lines against a plain version."""

from __future__ import annotations

import random
from collections import defaultdict

from corpus import documents, words

from poststream.llm.repeated_lines import drop_repeated_lines


def plain(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if c.isascii() else c for c in line)

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key(x)) < 20 or len(holders[k]) < 3
                or i == max(holders[k])]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_equals_plain_version(spark):
    rng = random.Random(3)
    common = [" ".join(words(rng, 8)) for _ in range(12)]
    common += ["x" * 19, "y" * 20, "é" * 19, "É" * 20, "é" * 20, "nbsp " * 5]
    texts: list[str | None] = [None, "", "\n\n", "  \n" + common[0] + "\n" + common[0]]
    for _ in range(150):
        lines = [" ".join(words(rng, rng.randint(0, 12))) for _ in range(rng.randint(0, 6))]
        for line in rng.choices(common, k=rng.randint(0, 3)):
            lines.append(rng.choice(["", " ", "\t\v"]) + rng.choice([line, line.upper()]) + "\r")
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    df = documents(spark, texts).repartition(5)
    want = plain(dict(enumerate(texts)))
    for bits in (20, 16):   # the small filter is full, so that nearly all lines are suspected
        got = {r[0]: tuple(r)[1:] for r in drop_repeated_lines(df, bits).collect()}
        assert got == want


def test_odd_rows(spark):
    line = "a line that is long enough"
    df = spark.createDataFrame([(None, line, 1), (1, line, 1), (2, line, 1), (2, line, 1)],
                               "doc_id long, text string, repeats int")
    got = [tuple(r) for r in drop_repeated_lines(df, 20).select("doc_id", "n_dropped").collect()]
    assert sorted(got, key=str) == [(1, 1), (2, 0), (2, 0), (None, 1)]
    assert drop_repeated_lines(df.limit(0), 20).count() == 0
