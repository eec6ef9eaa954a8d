"""Find licence notices in documents by patience alignment.

Wherever a word of licensing occurs, the stretch of text around it is aligned
with each notice that has this word. Words that occur once in both are paired;
the longest run of pairs in rising order gives the anchors, and the gaps between
anchors are aligned the same way. Coverage is the share of the notice's words
that found a partner. Names and versions, which tell related licences apart, have
to stand in the text word for word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poststream.llm.wordarrays import blocks, words_of

COVERAGE = 0.8
#: Notices by SPDX identifier: short statements, the paragraphs that authors put
#: into files, and paragraphs of the licences that no other licence shares.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Unless required by applicable law or agreed to in writing, software distributed "
                   "under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied.",
                   "Subject to the terms and conditions of this License, each Contributor hereby "
                   "grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
                   "irrevocable copyright license to reproduce, prepare Derivative Works of, "
                   "publicly display, publicly perform, sublicense, and distribute the Work and "
                   "such Derivative Works in Source or Object form."],
    "BSD": ["Licensed under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list "
            "of conditions and the following disclaimer in the documentation and/or other "
            "materials provided with the distribution."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Neither the name of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software "
                     "without specific prior written permission."],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose "
             "with or without fee is hereby granted."],
    "Zlib": ["Licensed under the zlib License.",
             "Permission is granted to anyone to use this software for any purpose, including "
             "commercial applications, and to alter it and redistribute it freely, subject to the "
             "following restrictions"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0.",
                "Permission is hereby granted, free of charge, to any person or organization "
                "obtaining a copy of the software and accompanying documentation covered by this "
                "license (the \"Software\") to use, reproduce, display, distribute, execute, and "
                "transmit the Software"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
                "2.0. If a copy of the MPL was not distributed with this file, You can obtain one "
                "at http://mozilla.org/MPL/2.0"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of "
                "the Eclipse Public License v1.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of "
                "the Eclipse Public License 2.0"],
    "Unlicense": ["Released under the Unlicense.",
                  "This is free and unencumbered software released into the public domain.",
                  "In jurisdictions that recognize copyright laws, the author or authors of this "
                  "software dedicate any and all copyright interest in the software to the public "
                  "domain."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Released under CC0 1.0 Universal.",
                "CC0 1.0 Universal",
                "To the extent possible under law, the author has waived all copyright and related "
                "or neighboring rights to this work."],
    "all-rights-reserved": ["All rights reserved."],
}
for _licence, _kind, _version, _date in (
        ("GPL-1.0", "", "1", "February 1989"), ("GPL-2.0", "", "2", "June 1991"),
        ("GPL-3.0", "", "3", "29 June 2007"), ("LGPL-2.0", "Library ", "2", "June 1991"),
        ("LGPL-2.1", "Lesser ", "2.1", "February 1999"), ("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero ", "3", "19 November 2007")):
    _title = f"GNU {_kind}General Public License"
    NOTICES[_licence] = [
        f"This work is licensed under the {_title}, version {_version}.",
        f"Licensed under the {_title}, version {_version}.",
        f"{_title} Version {_version}, {_date}",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {_title} as published by the Free Software Foundation, either version {_version} "
        "of the License, or (at your option) any later version."]
for _name, _kind in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivs"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs")):
    for _version, _scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"),
                             ("3.0", "Unported"), ("4.0", "International")):
        _title = _kind.replace("Derivs", "Derivatives") if _version == "4.0" else _kind
        NOTICES[f"CC-{_name}-{_version}"] = [
            f"Licensed under CC {_name} {_version}.",
            f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License."]
_WORD = re.compile(r"\w+")
_SIGNAL = re.compile(r"licen[cs]e|permission|permitted|redistribut|reserved|waived|unlicense|"
                     r"unencumbered|domain|cc0")
#: Words of a notice that have to be found side by side.
_TELLING = re.compile(
    r"\b(?:(?:gnu(?: \w+)? general|mozilla|eclipse) public license|"
    r"(?:mit|isc|zlib|apache|boost software|bsd(?: \d clause)?) license|unlicense|"
    r"cc0 1 0|cc by(?: \w\w)* \d \d|creative commons [a-z ]+ \d \d|all rights reserved|"
    r"\d+(?: \d+)*)\b")
_VERSION = re.compile(r"v(?=\d+$)")


def _plain(word: str) -> str:
    """A word in lower case, and "v3" as "3"."""
    return _VERSION.sub("", word.lower())


@lru_cache(maxsize=4096)
def _parts(notice: str) -> tuple[list[str], list[str]]:
    """Words of a notice, and the runs of them that tell it from others."""
    words = [_plain(w) for w in _WORD.findall(notice)]
    return words, [f" {run} " for run in _TELLING.findall(" ".join(words))]


def aligned_words(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words (place in text, place in notice), rising in both."""
    found, stack = [], [(0, len(text), 0, len(notice))]
    while stack:
        a, b, c, d = stack.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once = Counter(text[a:b]), Counter(notice[c:d])
        places = {w: i for i, w in enumerate(text[a:b], a) if once[0][w] == 1}
        pairs = [(places[w], j) for j, w in enumerate(notice[c:d], c)
                 if once[1][w] == 1 and w in places]
        # Longest rising run: the last pair of the best run of each length, with links back.
        ends: list[int] = []
        best: list[int] = []
        back: list[int] = []
        for at, (i, _) in enumerate(pairs):
            size = bisect_left(ends, i)
            ends[size:size + 1], best[size:size + 1] = [i], [at]
            back.append(best[size - 1] if size else -1)
        at, anchors = best[-1] if best else -1, []
        while at >= 0:
            anchors.append(pairs[at])
            at = back[at]
        if anchors:
            found += anchors
            i, j = a, c
            for x, y in [*reversed(anchors), (b, d)]:
                stack.append((i, x, j, y))
                i, j = x + 1, y + 1
    return sorted(found)


def find_notices(text: str, notices: Mapping[str, list[str]] = NOTICES,
                 coverage: float = COVERAGE) -> list[tuple[str, int, int, float]]:
    """Licence, first and last character and coverage of each notice in a text.

    Of notices that overlap, the one with most matched words is given."""
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [_plain(text[a:b]) for a, b in spans]
    known, joined = set(words), f" {' '.join(words)} "
    signals = [i for i, w in enumerate(words) if _SIGNAL.match(w)]
    hits = []
    for licence, forms in notices.items():
        for form in forms:
            notice, telling = _parts(form)
            least = coverage * len(notice) - 1e-9
            if (any(run not in joined for run in telling)
                    or sum(w in known for w in notice) < least):
                continue
            slack = len(notice) // 4 + 1
            for start in {i - j for i in signals for j, w in enumerate(notice) if w == words[i]}:
                first = max(0, start - slack)
                pairs = aligned_words(words[first:start + len(notice) + slack], notice)
                if len(pairs) < least or not pairs:
                    continue
                found = f" {' '.join(words[first + pairs[0][0]:first + pairs[-1][0] + 1])} "
                if all(run in found for run in telling):
                    hits.append((len(pairs), len(pairs) / len(notice), licence,
                                 first + pairs[0][0], first + pairs[-1][0]))
    kept: list[tuple] = []
    for hit in sorted(hits, key=lambda h: (-h[0], -h[1], h[2:])):
        if all(hit[4] < other[3] or hit[3] > other[4] for other in kept):
            kept.append(hit)
    return sorted((h[2], spans[h[3]][0], spans[h[4]][1], h[1]) for h in kept)


def _scanned(batches: Iterator[pa.RecordBatch], notices, coverage) -> Iterator[pa.RecordBatch]:
    signals = words_of(pa.array(sorted({w for forms in notices.values() for form in forms
                                        for w in _WORD.findall(form.lower())
                                        if _SIGNAL.match(w)}), pa.string()), plain=True).hashes
    for block in blocks(batches):
        words = words_of(block.column("text"), plain=True)
        rows = np.unique(words.row_of_word()[np.isin(words.hashes, signals)])
        found = [(int(row), *hit) for row in rows
                 for hit in find_notices(block.column("text")[int(row)].as_py(), notices, coverage)]
        at, licence, start, end, covered = zip(*found) if found else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id").take(pa.array(at, pa.int64())), pa.array(licence, pa.string()),
             pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(covered, pa.float64())],
            ["doc_id", "license", "start", "end", "coverage"])


def license_notices(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES,
                    coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, license, start, end, coverage`` for each notice in a document.

    ``start`` and ``end`` are character places. A notice counts if 0.8 of its
    words are found in order; case and punctuation are ignored. Null and empty
    texts have none. Repeated rows are reported each, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scanned, notices=notices, coverage=coverage),
        f"doc_id {id_type}, license string, start long, end long, coverage double")


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
