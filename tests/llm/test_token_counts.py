"""Token counts against the library itself."""

from __future__ import annotations

import os
import random

from corpus import documents
from sentencepiece import SentencePieceProcessor

from poststream.llm.token_counts import CHUNK, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["the", "ing", "tion", "é", "ß", "漢字", "🙂", "a", "th", "er", "=", "--", "12", "▁", " ",
         "  ", "\n", "\t", " the", " of", " Re", "</s>", "<0x0A>", "\x00", "é", ", ", ". "]


def test_equals_library(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "  a  b\n\tc ", "\n\n", "a" * (2 * CHUNK + 3), " " * (CHUNK + 5),
             "b" * (CHUNK - 1) + "  c d", "b" * (CHUNK - 2) + "  c d", "the " * CHUNK]
    texts += ["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += ["".join(rng.choices(PARTS, k=30_000))]
    library = SentencePieceProcessor(model_file=PATH)
    got = {r[0]: tuple(r)[1:] for r in token_counts(documents(spark, texts), PATH).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 4096), text[:80]
    assert token_counts(documents(spark, texts).limit(0), PATH).count() == 0
