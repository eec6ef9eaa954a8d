"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, size: int = 400) -> list[str]:
    """n words of an invented vocabulary."""
    return [f"w{int(size * rng.random() ** 2)}" for _ in range(n)]


def documents(spark, texts: list[str | None], first_id: int = 0):
    rows = [(first_id + i, t, "en", "s0", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
