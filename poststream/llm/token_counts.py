"""Count subword tokens with a transducer compiled from the tokenizer.

The vocabulary's byte-pair merges are compiled, as texts call for it, into a
deterministic transducer over characters: a state holds the tokens that may
still be under way, and each transition carries the number of tokens by which
the encoding of the text so far grows (or shrinks, when a longer token takes
the place of shorter ones). It rests on one property of such vocabularies: a
row of tokens is an encoding if each two neighbours are the encoding of their
own joined text. The tokenizer itself decides that for a pair, once.

A text is read in chunks. A chunk's state map says how many tokens it adds and
where it ends for whatever state it is entered in; because a new word resets
the transducer, only the part before the chunk's first word start depends on
that state. The maps are composed pairwise in a scan over the chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from poststream.llm.wordarrays import blocks

TOKEN_LIMIT = 4096
CHUNK = 1 << 14
_MOST_TRANSITIONS = 1_000_000
_MOST_WORDS = 400_000
_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*")
_WORD_START = re.compile(f"(?<!{_SPACE}){_SPACE}")
_LINES = re.compile("(\n)")
_START = ((None, "", 0),)
_transducers: dict[str, Transducer] = {}


class StateMap(NamedTuple):
    """What a chunk does: ``head`` is read in the state the chunk is entered in,
    then ``count`` tokens follow, then ``tail`` begins the last word (None if no
    word starts in the chunk)."""

    head: str
    count: int
    tail: str | None


class Transducer:
    """Token counts of a sentencepiece BPE model whose pieces never reach from
    one word into the next."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        plain = [i for i in ids if not (self._model.is_byte(i) or self._model.is_control(i)
                                        or self._model.is_unknown(i))]
        self._pieces = {self._model.id_to_piece(i) for i in plain}
        if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in self._pieces):
            raise ValueError("the model has pieces that span words or lines")
        self._prefixes = {p[:n] for p in self._pieces for n in range(1, len(p) + 1)}
        self._pairs: dict[tuple, bool] = {}
        self._moves: dict[tuple, tuple] = {}
        self._words: dict[str, int] = {}

    def _follows(self, before: str | None, piece: str) -> bool:
        """Whether ``piece`` stays a token of its own after the token ``before``."""
        key = (before, piece)
        if key not in self._pairs:
            want = [piece] if before is None else [before, piece]
            # A line break is never merged, so it keeps the word mark that the
            # library puts before a text away from the tokens in question.
            found = self._model.encode("\n" + "".join(want), out_type=str)
            self._pairs[key] = found[2:] == want
        return self._pairs[key]

    def _move(self, state: tuple, char: str) -> tuple[tuple, int]:
        """Next state and tokens gained. A state lists, for each place where a
        token may have begun: the token before it, the text since, and the
        tokens up to it relative to the present count."""
        if char not in self._pieces:            # spelled out in bytes, never merged
            return _START, len(char.encode())
        open_, last, gained = [], None, 0
        for before, text, count in state:
            text += char
            if text in self._prefixes:
                open_.append((before, text, count))
                if last is None and text in self._pieces and self._follows(before, text):
                    last, gained = text, count + 1
        open_ = [(b, t, n - gained) for b, t, n in open_]
        return (*open_, (last, "", 0)), gained

    def run(self, text: str) -> int:
        """Tokens of a text read from the start state."""
        state, total, moves = _START, 0, self._moves
        for char in text:
            found = moves.get((state, char))
            if found is None:
                if len(moves) >= _MOST_TRANSITIONS:
                    moves.clear()
                found = moves[state, char] = self._move(state, char)
            state = found[0]
            total += found[1]
        return total

    def word(self, word: str) -> int:
        count = self._words.get(word)
        if count is None:
            if len(self._words) >= _MOST_WORDS:
                self._words.clear()
            parts = _LINES.split(word) if "\n" in word and len(word) > 1 else ()
            count = sum(map(self.word, parts)) if parts else self.run(word)
            self._words[word] = count
        return count

    def words(self, text: str) -> int:
        """Tokens of a text that begins with a word mark."""
        return sum(map(self.word, _WORD.findall(text)))

    def state_map(self, chunk: str) -> StateMap:
        starts = _WORD_START.search(chunk, 1)
        if not starts:
            return StateMap(chunk, 0, None)
        first = starts.start()
        words = _WORD.findall(chunk, first)
        return StateMap(chunk[:first], sum(map(self.word, words[:-1])), words[-1])

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        if left.tail is None:
            return StateMap(left.head + right.head, right.count, right.tail)
        if right.tail is None:
            return StateMap(left.head, left.count, left.tail + right.head)
        # The word cut by the border, or two if the right chunk begins with one.
        return StateMap(left.head, left.count + self.words(left.tail + right.head) + right.count,
                        right.tail)

    def count(self, text: str) -> int:
        """Tokens of a whole text, as the library counts them."""
        if not text:
            return 0
        text = _SPACE + text.replace(" ", _SPACE)
        maps = [self.state_map(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self.words(head) + count + self.words(tail or "")


def _counted(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    found = _transducers.get(model) or _transducers.setdefault(model, Transducer(model))
    for block in blocks(batches):
        texts = block.column("text").fill_null("")
        counts = [found.count(text) for text in texts.to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pc.binary_length(texts).cast(pa.int64()),
             pa.array(counts, pa.int64()), pa.array([n > TOKEN_LIMIT for n in counts], pa.bool_())],
            ["doc_id", "n_bytes", "n_tokens", "over_limit"])


def token_counts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``n_tokens`` is what the sentencepiece library gives for the whole text
    without begin and end tokens, ``n_bytes`` its length in UTF-8, and
    ``over_limit`` marks more than 4,096 tokens. A null text is empty and has
    no tokens. Rows are counted one by one, so repeated ids and null ids stay;
    other columns are ignored. ``model`` is the path of a BPE model that every
    executor can read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_counted, model=model),
        f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under the 32k-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        os.path.join(folder, "piece_bpe_32k.model"))
