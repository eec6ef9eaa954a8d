"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from corpus import documents, words

from poststream.llm.repeated_passages import REACH, recompressed, remove_repeated_passages
from poststream.llm.wordarrays import words_of


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        split = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or "")
        gone = set()
        for i in range(len(split) - 19):
            passage = tuple(split[i:i + 20])
            if passage in seen:
                gone.update(range(i, i + 20))
            seen.add(passage)
        out[doc_id] = (len(split), len(gone),
                       " ".join(w for i, w in enumerate(split) if i not in gone))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    shared = [words(rng, n) for n in (19, 20, 21, 25, 60, 300)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "same " * 70, "same " * 45 + "end",
                               "a b " * 40, "x a b " + "a b " * 30, "é ü " * 30]
    for i in range(120):
        parts = words(rng, rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 5)
            parts += passage[cut:] + words(rng, rng.randint(0, 30))
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += texts[20:40]                        # exact copies
    texts.append(" ".join(words(rng, 9000)))     # one very long text
    df = documents(spark, texts).repartition(7)
    want = brute_force(dict(enumerate(texts)))
    for bits in (22, 16):      # the small filter is full, so that nearly all keys are suspected
        got = {r[0]: tuple(r)[1:] for r in remove_repeated_passages(df, bits).collect()}
        assert got == want


def test_symbols_depend_on_nearby_words_only():
    """A shared passage has the same symbols inside, whatever surrounds it."""
    rng = random.Random(9)
    for _ in range(60):
        passage = [w for w in words(rng, 20, 30) for _ in range(rng.choice([1, 1, 1, 2, 5]))]
        found = []
        for _ in range(2):
            head, tail = words(rng, rng.randint(3, 9), 30), words(rng, 6, 30)
            names, starts, ends = recompressed(words_of(pa.array([" ".join(head + passage + tail)])))
            inside = (starts >= len(head) + REACH) & (ends <= len(head) + len(passage) - REACH)
            found.append(list(zip(names[inside], starts[inside] - len(head))))
        assert found[0] == found[1]
        assert len(found[0]) > 2


def test_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(30))
    df = spark.createDataFrame([(None, text, 1), (3, text, 1), (3, text, 1), (4, None, 2)],
                               "doc_id long, text string, borders int")
    got = sorted(map(tuple, remove_repeated_passages(df).select("doc_id", "n_removed").collect()),
                 key=str)
    assert got == [(3, 30), (3, 30), (4, 0), (None, 0)]
    assert remove_repeated_passages(df.limit(0)).count() == 0
