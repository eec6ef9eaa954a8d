"""Licence notices planted in invented text."""

from __future__ import annotations

import random

from corpus import documents, words

from poststream.llm.license_notices import NOTICES, aligned_words, find_notices, license_notices


def test_alignment():
    assert aligned_words("a b c d e".split(), "a x c e".split()) == [(0, 0), (2, 2), (4, 3)]
    assert aligned_words([], ["a"]) == []
    assert len(aligned_words(["a", "b"] * 9, ["a", "b"] * 9)) == 18


def test_tells_related_licences_apart():
    def names(text):
        return [hit[0] for hit in find_notices(text)]

    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    assert names(gnu.format("", 2)) == ["GPL-2.0"]
    assert names(gnu.format("Lesser ", 3)) == ["LGPL-3.0"]
    assert names(gnu.format("Lesser ", 2.1)) == ["LGPL-2.1"]
    assert names(gnu.format("Affero ", 3)) == ["AGPL-3.0"]
    assert names("Licensed under CC BY-ND 4.0.") == ["CC-BY-ND-4.0"]
    assert names("Licensed under CC BY 3.0.") == ["CC-BY-3.0"]
    assert names("This work is licensed under the GNU General Public License v3") == ["GPL-3.0"]
    assert names("Licensed under the Apache License 2.0") == ["Apache-2.0"]
    assert names("See the GNU General Public License, version 2, for a comparison.") == []
    assert names("Licensed under CC BY 9.0. Licensed under the Fair License.") == []
    assert names("Copyright Example. All rights reserved.") == ["all-rights-reserved"]
    assert names("All of these rights are reserved.") == []


def test_finds_planted_notices(spark):
    rng = random.Random(7)
    texts, want = [None, "", "license", "a driving license under the tree " * 200], set()
    for licence, forms in NOTICES.items():
        for form in forms:
            for edit in (False, True):
                shown = form.upper().replace(" ", "\n", 2) if edit else form
                if edit and len(form.split()) > 10:
                    shown = shown.replace(" ", " really ", 1)
                before, after = (" ".join(words(rng, rng.randint(0, 300))) for _ in range(2))
                at = len(before) + 1
                want.add((len(texts), licence, at, at + len(shown.rstrip("."))))
                texts.append(f"{before} {shown} {after}")
    texts.append(" ".join(["Released under the MIT License."] * 3))
    want |= {(len(texts) - 1, "MIT", 32 * i, 32 * i + 30) for i in range(3)}
    df = documents(spark, texts).withColumnRenamed("lang", "license").repartition(5)
    assert {tuple(r)[:4] for r in license_notices(df).collect()} == want
    assert license_notices(df.limit(0)).count() == 0
