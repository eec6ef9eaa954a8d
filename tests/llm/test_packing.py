"""Packing: ids against the tokenizer, an exact round trip, and the bin count."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from corpus import documents, words
from tokenizers import Tokenizer

from poststream.llm.packing import (WordIds, best_fit, pack_pieces, pack_token_ids, packed_sequences, token_pieces)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark):
    rng = random.Random(8)
    texts = [None, "", "Été ÇA\tva?\x0b don't 3.14 é \x1cx İI", "<|endoftext|> A<|endoftext|>b", "<|ENDOFTEXT|> DON'T",
             " ".join(words(rng, 9000)), "ΑΣ ΑΣ. 漢字 🙂"]
    texts += [" ".join(words(rng, int(900 * rng.random() ** 3))) for _ in range(300)]
    # Every letter of the tables for plain words, alone and within a word.
    texts += [f"{chr(c)} a{chr(c)}b {chr(c)}1" for c in range(0x21, 0x300)]
    packed = pack_token_ids(documents(spark, texts).repartition(6), PATH).cache()
    ids = {r.sequence_id: r.ids for r in packed_sequences(packed).collect()}
    got = defaultdict(list)
    for r in sorted(packed.drop("ids").collect(), key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.sequence_id][r.offset:r.offset + r.length]
        assert r.start == len(got[r.doc_id]) and r.piece == r.start // 4096
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        got[r.doc_id] += part
    library = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        assert got[i] == library.encode(text or "", add_special_tokens=False).ids + [1]
    total = sum(map(len, got.values()))
    assert sum(map(len, ids.values())) == total and max(map(len, ids.values())) <= 4096
    assert len(ids) <= total / 4096 * 1.03 + 2


def test_best_fit():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 101, 500)
    bins = best_fit(sizes, 100)
    assert np.bincount(bins, weights=sizes).max() <= 100
    assert bins.max() + 1 <= sizes.sum() / 100 * 1.05 + 1


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a", 5), (1, "a", 5), (1, "a", 5)],
                               "doc_id long, text string, offset int")
    got = pack_pieces(token_pieces(df, PATH))
    assert sorted(r.offset for r in got.collect()) == [0, 2, 4]
    assert sorted(r.offset for r in pack_token_ids(df, PATH).collect()) == [0, 2, 4]
    assert pack_token_ids(df.limit(0), PATH).count() == 0
    assert pack_pieces(token_pieces(df.limit(0), PATH)).count() == 0


def test_new_words_are_encoded_together():
    words = WordIds(PATH)
    encode, calls = words._encode, []
    words._encode = lambda texts, **options: calls.extend(texts) or encode(texts, **options)
    text = "Don't 'tis 're-do x's' --'s 3.14 <b> '' we'll " + " ".join(f"ab{'cdefgh'[i % 6] * (i // 6 + 1)}" for i in range(300))
    want = Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.of_text(text.encode()), "<u4").tolist() == want
    assert len(calls) == 1
    odd = text + " “it’s” a<|endoftext|>'s <|ENDOFTEXT|> éa"
    want = Tokenizer.from_file(PATH).encode(odd, add_special_tokens=False).ids
    assert np.frombuffer(words.of_text(odd.encode()), "<u4").tolist() == want
