"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from corpus import documents

from poststream.llm.spelling_variants import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain(texts: list[str | None]) -> dict:
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for w in runs)
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, out = {}, {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if one_edit(w, v))
        leads = near and -near[0][0] >= 2 * n
        form[w] = near[0][1] if leads else None
        out[w] = [form[w], n, len(near), -near[0][0] if leads else None]
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w].insert(1, root)
    return {w: tuple(v) for w, v in out.items()}


def corpus(rng: random.Random) -> list[str | None]:
    letters = "abeéÉÀÿ×"
    words = ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(60)]
    for _ in range(3):
        for w in rng.sample(words, 60):
            at = rng.randrange(len(w))
            words.append(w[:at] + rng.choice(["", rng.choice(letters), w[at] * 2]) + w[at + 1:])
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499]
    bag = [w for w in words for _ in range(rng.choice([1, 3, 4, 9, 30]))]
    rng.shuffle(bag)
    texts: list[str | None] = [None, "", "12 34", "łała"]
    return texts + [rng.choice([" ", "-", "\n", "ł"]).join(bag[i:i + 40]).replace("ab", "Ab")
                    for i in range(0, len(bag), 40)]


def test_equals_comparing_all_pairs(spark):
    texts = corpus(random.Random(12))
    docs = documents(spark, texts).repartition(4)
    want = plain(texts)
    assert sum(v[0] is not None for v in want.values()) > 30
    assert any(v[1] not in (w, v[0]) for w, v in want.items())
    for block_words in (4096, 6):   # small blocks are halved several times
        rows = spelling_variants(docs, block_words=block_words).collect()
        assert len(rows) == len(want)
        assert {r[0]: tuple(r)[1:] for r in rows} == want


def test_empty_and_odd_tables(spark):
    docs = documents(spark, ["short words only"])
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "colour color", 1)] * 3 + [(1, "color " * 4, 1)],
                                 "doc_id long, text string, n int")
    got = {tuple(r) for r in spelling_variants(rows).collect()}
    assert got == {("colour", "color", "color", 3, 1, 7), ("color", None, "color", 7, 1, None)}
