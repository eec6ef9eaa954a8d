"""Group spelling variants: words one edit apart, led by the frequent form.

Two words that differ by one inserted, deleted or replaced letter differ little
in how often they use each letter: the squared distance of their letter counts
is at most two. NumPy finds such pairs a block at a time, from the product of
the block's letter-count matrix with itself. A block holds words of one length
and the next shorter one that agree outside an open range of letters; since one
edit lies in one half of the range or the other, a block that is too large is
halved without losing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from poststream.llm.joins import skew_safe_join
from poststream.llm.saved import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least this many times as frequent as the words it leads.
DOMINANCE = 2
#: Words of a block that are compared in one task.
BLOCK_WORDS = 4096
_TILE_ROWS, _TILE_BYTES = 512, 1 << 22
_COLUMNS = 32
#: Letters that count together: a to z apart, the others over six columns.
_COLUMN_OF = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])
_BLOCK = ["size", "low", "high", "rest"]


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the letter runs of all texts, A-Z in lower case, that are
    long and frequent enough. Null texts have none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
            .where(F.length("word") >= min_length)
            .select(F.translate("word", upper, lower).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _filed(words: DataFrame, low, high) -> DataFrame:
    """File words under their letters outside the open range [low, high) of the
    longer length ``size``."""
    rows = words.withColumns({"low": low, "high": high})
    after = F.col("high") + 1 - (F.col("size") - F.length("word"))
    return rows.withColumn("rest", F.xxhash64(
        F.substring("word", F.lit(1), F.col("low")),
        F.substring("word", after, F.length("word"))))


def _halved(words: DataFrame) -> DataFrame:
    """File every word under both halves of its open range."""
    words = words.withColumnsRenamed({"low": "_from", "high": "_to"})
    middle = F.expr("(_from + _to) div 2").cast("int")
    halves = words.withColumn("_half", F.explode(F.array(
        F.struct(F.col("_from").alias("a"), middle.alias("b")),
        F.struct(middle.alias("a"), F.col("_to").alias("b")))))
    return _filed(halves, F.col("_half.a"), F.col("_half.b")).select("word", "n", *_BLOCK)


def _blocks(words: DataFrame, block_words: int) -> list[DataFrame]:
    """``word, n`` and the block, in tables that together hold every pair of
    words one edit apart in one block of at most ``block_words`` words (or with
    a single open letter)."""
    sizes = F.explode(F.array(F.length("word"), F.length("word") + 1))
    rows = _halved(words.select("word", "n", sizes.alias("size"))
                   .withColumns({"low": F.lit(0), "high": F.col("size")}))
    done = []
    while True:
        rows = saved(rows, "variant-blocks")
        large = saved(rows.where("high - low > 1").groupBy(_BLOCK).agg(F.count("*").alias("_n"))
                      .where(F.col("_n") > block_words).drop("_n"), "variant-large-blocks")
        if large.isEmpty():
            return [*done, rows]
        done.append(rows.join(large, _BLOCK, "left_anti"))
        rows = _halved(skew_safe_join(rows, large, _BLOCK))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of Latin-1 codes padded with zeros, and their letter counts."""
    codes = np.array([w.encode("latin-1") for w in words])
    codes = codes.view(np.uint8).reshape(len(words), -1)
    row, place = np.nonzero(codes)
    counts = np.bincount(row * _COLUMNS + _COLUMN_OF[codes[row, place]], minlength=len(words) * _COLUMNS)
    return codes, counts.reshape(len(words), _COLUMNS).astype(np.float32)


def _one_edit(long: np.ndarray, short: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Where the single edit from each word to its partner lies, or -1.

    ``same`` marks partners of equal length; the others lack one letter.
    """
    differs = long != short
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), -1)
    shifted = long[:, 1:] != short[:, :-1]
    last = np.where(shifted.any(axis=1), shifted.shape[1] - 1 - shifted[:, ::-1].argmax(axis=1), -1)
    return np.where(np.where(same, differs.sum(axis=1) == 1, last < first), first, -1)


def _near(words: list[str], size: int, low: np.ndarray, high: np.ndarray, block: np.ndarray
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of words one edit apart that share a block; blocks are
    consecutive, and so are the tiles whose products are taken."""
    lengths = np.array([len(w) for w in words])
    ends = np.searchsorted(block, block, side="right")
    step = max(1, min(_TILE_ROWS, _TILE_BYTES // size))
    tiles = {}
    for start in range(0, len(words), step):
        stop = min(start + step, len(words))
        for at in range(start, ends[stop - 1], step):
            for s in (start, at):
                if s not in tiles:
                    codes, counts = _letters(words[s:s + step])
                    tiles[s] = np.pad(codes, ((0, 0), (0, size - codes.shape[1]))), counts
            (codes, counts), (others, other_counts) = tiles[start], tiles[at]
            distance = ((counts**2).sum(axis=1)[:, None] + (other_counts**2).sum(axis=1)
                        - 2 * (counts @ other_counts.T))
            i, j = np.nonzero((distance <= 2) & (block[start:stop, None] == block[at:at + step]))
            keep = (i + start < j + at) & (lengths[i + start] + lengths[j + at] > 2 * size - 2)
            i, j = i[keep], j[keep]
            for cut in range(0, len(i), step * 16):
                a, b = i[cut:cut + step * 16], j[cut:cut + step * 16]
                x, y = codes[a], others[b]
                swap = lengths[a + start] < lengths[b + at]
                x[swap], y[swap] = y[swap], x[swap]
                place = _one_edit(x, y, lengths[a + start] == lengths[b + at])
                found = (place >= low[a + start]) & (place < high[a + start])
                yield a[found] + start, b[found] + at
        tiles.pop(start)


def _leaders(rows: pa.Table, dominance: float) -> pa.RecordBatch | None:
    """For each word with near words in these blocks, their number and the most
    frequent one. Rows are sorted by block and word and share their ``size``."""
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    keys = [rows[c].to_numpy() for c in ("low", "high", "rest")]
    new = np.zeros(len(words), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    pairs = list(_near(words, rows["size"][0].as_py(), keys[0], keys[1], np.cumsum(new)))
    if not sum(len(a) for a, _ in pairs):
        return None
    a, b = map(np.concatenate, zip(*pairs))
    word, near = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    word, first, count = np.unique(word, return_index=True, return_counts=True)
    best = near[first]
    leads = n[best] >= dominance * n[word]
    take = rows["word"].combine_chunks().take
    forms = take(pa.array(best, mask=~leads))
    return pa.RecordBatch.from_arrays(
        [take(pa.array(word)), pa.array(n[word]), pa.array(count), pa.array(n[best], mask=~leads), forms],
        ["word", "n", "n_near", "form_n", "form"])


def _compare(batches: Iterator[pa.RecordBatch], dominance: float) -> Iterator[pa.RecordBatch]:
    """Compare the words of each block; blocks come whole and in order, and are
    handed on as soon as the next one begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy() for c in _BLOCK]
        new = np.zeros(batch.num_rows, bool)
        other_size = np.zeros(batch.num_rows, bool)
        for key, name in zip(keys, _BLOCK):
            new[1:] |= key[1:] != key[:-1]
            new[0] |= bool(held) and held[-1].column(name)[-1].as_py() != key[0]
        other_size[1:] = keys[0][1:] != keys[0][:-1]
        starts = np.flatnonzero(new)
        cuts = sorted({*np.flatnonzero(other_size), *(starts[:1]), *(starts[-1:])})
        at = 0
        for cut in cuts:
            held.append(batch.slice(at, cut - at))
            found = _leaders(pa.Table.from_batches(held), dominance) if sum(map(len, held)) > 1 else None
            if found is not None:
                yield found
            held, at = [], cut
        held.append(batch.slice(at))
    if sum(map(len, held)) > 1:
        found = _leaders(pa.Table.from_batches(held), dominance)
        if found is not None:
            yield found


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each word by following forms.

    Every round doubles the steps taken. A form is more frequent than its word,
    so there are no cycles.
    """
    links = saved(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = saved(skew_safe_join(links, ahead, ["root"], "left")
                      .select("word", F.coalesce("_next", "root").alias("root"),
                              F.col("_next").isNotNull().alias("_moved")), "variant-roots")
        if links.where("_moved").isEmpty():
            return links.drop("_moved")
        links = links.drop("_moved")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: float = DOMINANCE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The words of a corpus with the spelling that each is a variant of.

    ``docs`` needs ``text``. Words are runs of letters up to U+00FF, A-Z in lower
    case, of at least ``min_length`` letters that occur ``min_count`` times or
    more. Near words differ by exactly one inserted, deleted or replaced letter.
    A word's ``form`` is its most frequent near word (the first in code-point
    order among equals) if that is at least ``dominance`` times as frequent as
    the word, else null. Returns ``word, form, root`` (where following forms
    ends, the word itself if it has none)``, n, n_near, form_n``. Null and empty
    texts and repeated rows need no care: the former hold no words, the latter count.
    """
    words = saved(word_counts(docs, min_length, min_count), "word-counts")
    found = None
    for rows in _blocks(words, block_words):
        part = (rows.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK, "word")
                .mapInArrow(partial(_compare, dominance=dominance),
                            "word string, n long, n_near long, form_n long, form string"))
        found = part if found is None else found.union(part)
    alone = words.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).cast("long").alias("form_n"),
                         F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("order"), "form")))
    words = saved(found.union(alone).groupBy("word", "n")
                  .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
                  .select("word", "n", "n_near", (-F.col("best.order")).alias("form_n"), "best.form"),
                  "word-forms")
    roots = _roots(words.where("form IS NOT NULL"))
    return (words.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
