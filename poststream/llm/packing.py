"""Pack tokenized documents into training sequences of bounded length.

Hierarchical best-fit packing: every partition packs its own pieces, largest
first, each into the fullest bin that still has room. Nearly full bins are
done. Underfull ones travel on as items, are merged into fewer partitions and
packed again, until a round no longer reduces them.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from poststream.llm.saved import saved
from poststream.llm.wordarrays import blocks

SEQUENCE_TOKENS = 4096
END_ID = 1
#: A bin filled to this share is not worth packing again.
FULL_ENOUGH = 0.98
#: Underfull bins per partition in the merging rounds.
BINS_PER_TASK = 50_000
_CACHED_WORDS = 500_000
#: The library's results take far more memory than the ids kept from them.
_ENCODED_AT_ONCE = 2000
_tokenizers: dict[str, WordIds] = {}

# Up to U+02FF a text is its own normal form and falls into letters, digits and
# other signs, as the vocabulary's own split has it, with the same endings behind an
# apostrophe. Words with other characters or with special tokens are left to the
# tokenizer, and so are the few letters whose lower case lies further on.
_PLAIN = [c for c in map(chr, range(0x21, 0x300))
          if c.isprintable() and all(x < "\u0300" for x in c.lower())]
_LETTERS = "".join(c for c in _PLAIN if c.isalpha())
_DIGITS = "".join(c for c in _PLAIN if unicodedata.category(c)[0] == "N")
_SPACES = " \t\n\r\x0b\x0c"
_PLAIN_TEXT = re.compile(f"[{re.escape(''.join(_PLAIN))}{_SPACES}]*")
_PART = re.compile(f"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}{_SPACES}]+")


def _is_plain(text: str) -> bool:
    return "<|" not in text and _PLAIN_TEXT.fullmatch(text) is not None


def _parts(text: bytes) -> list[str]:
    """The parts of plain words and the other words of a text, in order."""
    # Special tokens are case-sensitive, all else is lower-cased by the tokenizer.
    whole = text.decode()
    if _is_plain(whole):
        return _PART.findall(whole.lower())
    parts: list[str] = []
    for word in (text if b"<|" in text else text.lower()).split():
        word = word.decode()
        if _is_plain(word):
            parts += _PART.findall(word.lower())
        else:
            parts.append(word)
    return parts


class WordIds:
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The vocabularies this serves never merge across white space, so a text's
    ids are those of its words in a row, and frequent words are encoded once.
    Plain words are put together from their lower-case letter and sign parts, of
    which there are far fewer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        self._encode = tokenizer.encode_batch_fast
        self._ids: dict[str, bytes] = {}
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), _ENCODED_AT_ONCE):
            part = words[at:at + _ENCODED_AT_ONCE]
            for word, found in zip(part, self._encode(part, add_special_tokens=False)):
                self._ids[word] = np.array(found.ids, dtype="<u4").tobytes()

    def _learn_parts(self, parts: list[str]) -> None:
        """Encode parts of plain words in one text, which takes far less time than
        one by one. The last token of each part, and no other, ends a word."""
        for at in range(0, len(parts), _ENCODED_AT_ONCE):
            some = parts[at:at + _ENCODED_AT_ONCE]
            ids = np.array(self._encode([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
            if len(ends) != len(some):      # a vocabulary that does not mark ends
                self._learn(some)
                continue
            found = ids.tobytes()
            self._ids.update(zip(some, map(found.__getitem__, map(slice, [0, *ends], ends))))

    def of_text(self, text: bytes) -> bytes:
        parts = _parts(text)
        ids = list(map(self._ids.get, parts))
        if None in ids:
            missing = {p for p, known in zip(parts, ids) if known is None}
            if len(self._ids) + len(missing) > _CACHED_WORDS:
                self._ids.clear()
                missing = set(parts)
            whole = {p for p in missing if not _is_plain(p)}
            self._learn(list(whole))
            self._learn_parts(list(missing - whole))
            ids = map(self._ids.__getitem__, parts)
        return b"".join(ids)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, with_ids: bool,
            keep_words: bool = True) -> Iterator[pa.RecordBatch]:
    words = _tokenizers.get(tokenizer) or WordIds(tokenizer)
    if keep_words:
        _tokenizers[tokenizer] = words
    end = END_ID.to_bytes(4, "little")
    for block in blocks(batches):
        rows, out = [], []
        for row, text in enumerate(block.column("text").fill_null("")):
            ids = words.of_text(text.as_buffer().to_pybytes()) + end
            for number, at in enumerate(range(0, len(ids), 4 * SEQUENCE_TOKENS)):
                part = ids[at:at + 4 * SEQUENCE_TOKENS]
                rows.append(row)
                out.append((number, at // 4, len(part) // 4, zlib.crc32(part),
                            np.frombuffer(part, "<i4") if with_ids else None))
        number, start, length, crc, ids = zip(*out)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id").take(pa.array(rows)), pa.array(number, pa.int32()),
             pa.array(start, pa.int64()), pa.array(length, pa.int64()),
             pa.array(crc, pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
            ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def token_pieces(docs: DataFrame, tokenizer: str, with_ids: bool = True,
                 keep_words: bool = True) -> DataFrame:
    """Tokenize texts, end each with the end id and cut those too long.

    Only documents of more than 4,096 tokens are cut, into full pieces and a
    last one that may be shorter. Returns ``doc_id, piece, start, length,
    ids_crc32, ids``; ``ids`` is null unless ``with_ids``. A null text is empty.

    With ``keep_words`` the encoded words stay in the Python worker for its next
    task, some 100 MB for as long as the worker lives. Leave it off where other
    work follows in the same session.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pieces, tokenizer=tokenizer, with_ids=with_ids, keep_words=keep_words),
        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, ids array<int>")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the bin with the
    least sufficient room."""
    bins = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0        # bit r of rooms: some bin has r tokens of room
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[item] = chosen
        by_room[room - size].append(chosen)
        if room > size:
            rooms |= 1 << (room - size)
    return bins


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's bins (size, members) into as few as possible."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    table = table.combine_chunks()
    sizes = table.column("size").to_numpy()
    bins = best_fit(sizes, SEQUENCE_TOKENS)
    order = np.argsort(bins, kind="stable")
    members = table.column("members").take(pa.array(order)).combine_chunks()
    if isinstance(members, pa.ChunkedArray):
        members = members.chunk(0)
    counts = np.bincount(bins, weights=members.value_lengths().to_numpy()[np.argsort(order)])
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.bincount(bins, weights=sizes).astype(np.int64)),
         pa.ListArray.from_arrays(pa.array(offsets), members.flatten())], ["size", "members"])


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most
    4,096 tokens, using as few sequences as best-fit packing finds.

    Offsets leave no gap within a sequence. All columns of ``pieces`` are kept;
    an input column named like one of the two new ones is replaced. Every
    piece is packed, equal rows included.
    """
    pieces = pieces.drop("sequence_id", "offset")
    items = pieces.select(F.col("length").alias("size"),
                          F.array(F.struct(*pieces.columns)).alias("members"))
    full = FULL_ENOUGH * SEQUENCE_TOKENS
    done, before = None, None
    while True:
        packed = saved(items.mapInArrow(_packed, items.schema), "packed-bins")
        left = packed.where(F.col("size") < full)
        count = left.count()
        if count <= 1 or (before is not None and count > 0.95 * before):
            break
        closed = packed.where(F.col("size") >= full)
        done = closed if done is None else done.unionByName(closed)
        items, before = left.repartition(-(-count // BINS_PER_TASK)), count
    done = packed if done is None else done.unionByName(packed)
    numbered = done.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    before = F.aggregate(F.slice("members", F.lit(1), F.col("at")), F.lit(0).cast("long"),
                         lambda total, m: total + m["length"])
    return (numbered.select("sequence_id", "members", F.posexplode("members").alias("at", "m"))
            .select("m.*", "sequence_id", before.alias("offset")))


def pack_token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize documents and pack their pieces, token ids included.

    Only the lengths of the pieces are packed; their ids wait in a written table
    and are joined to the places found, so no packing task holds them. Returns
    the columns of :func:`token_pieces` with ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs, tokenizer, keep_words=False)
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    places = pack_pieces(pieces.select("row", "length")).drop("length")
    return pieces.join(places, "row").drop("row")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence, from packed pieces with ids."""
    return (packed.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))


def pack_documents(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their place in packed training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(folder, "word_bpe_49k.json"), with_ids=False)
    return pack_pieces(pieces.drop("ids"))
