"""Identify languages with a string kernel and kernel ridge regression.

Two texts are alike by the blended-spectrum presence kernel: the character
n-grams of two to four UTF-8 bytes that both contain, counted once each, over
the geometric mean of what each contains. The kernel is
approximated with the Nystroem method: a text is described by its kernel
values against a fixed number of landmark texts. One ridge regression per
language against the rest is fitted on these values, and texts are scored in
batches with two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from poststream.llm.wordarrays import blocks, text_buffers

#: Hashed n-gram presence bits per text.
BITS = 1 << 13
#: Bytes of text looked at together; their n-grams take some sixty times as much.
TEXT_BYTES = 1 << 18
LONGEST_GRAM = 4
#: Training texts and landmarks per language, an upper bound at every corpus size.
TRAIN_TEXTS = 600
LANDMARKS = 60
RIDGE = 1e-3
UNKNOWN = "und"


def presence(column: pa.Array) -> np.ndarray:
    """One row of 0/1 per text: which hashed letter n-grams occur in it.

    Case is folded; all that is no letter counts as one space.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(column.fill_null("")), r"\PL+", " ")
    data, limits = text_buffers(plain)
    out = np.zeros((len(column), BITS), np.float32)
    rows = np.repeat(np.arange(len(column)) * BITS, np.diff(limits))
    wide, flat = data.astype(np.uint32), out.reshape(-1)
    code = wide * np.uint32(0x9E3779B1)
    for size in range(2, LONGEST_GRAM + 1):
        if len(wide) < size:
            break
        code = (code[:-1] ^ wide[size - 1:]) * np.uint32(0x85EBCA6B)
        code ^= code >> np.uint32(15)
        inside = rows[:len(code)] == rows[size - 1:]
        flat[(rows[:len(code)] + (code & np.uint32(BITS - 1)))[inside]] = 1
    return out


def _kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.outer(texts.sum(1), landmarks.sum(1)))
    return (texts @ landmarks.T) / np.maximum(sizes, 1)


@dataclass
class LanguageModel:
    """Landmark texts as presence rows, and one weight column per language."""

    labels: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: np.ndarray) -> np.ndarray:
        """Share of each language: the regressions' values, cut at zero."""
        raw = np.maximum(_kernel(texts, self.landmarks) @ self.weights, 0)
        return raw / np.maximum(raw.sum(1, keepdims=True), 1e-9)


def _presence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, most=TEXT_BYTES):
        bits = np.packbits(presence(block.column("text")).astype(bool), axis=1)
        yield pa.RecordBatch.from_arrays(
            [block.column("lang"), block.column("rank"),
             pa.array([row.tobytes() for row in bits], pa.binary())], ["lang", "rank", "bits"])


def fit_languages(labelled: DataFrame, train_texts: int = TRAIN_TEXTS,
                  landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on at most ``train_texts`` texts per language of ``text, lang``.

    The different texts with the smallest content hashes are chosen, so equal
    input gives an equal model however it is partitioned. Rows without text or
    language are left out. Only hashes below a limit that about twice the wanted
    number of texts pass are ranked, so a common language does not fill one task.
    Only presence bits (1 KB a text) of the chosen rows reach Spark's driver.
    """
    texts = (labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
             .select("lang", F.xxhash64("text").alias("hash"), "text"))
    # One row per language, far less than the model holds for it.
    sizes = F.broadcast(texts.groupBy("lang").agg(F.approx_count_distinct("hash").alias("size")))
    place = F.col("hash").cast("double") / 2.0**64 + 0.5
    low = texts.join(sizes, "lang").where(place * F.col("size") <= 2 * train_texts)
    by_hash = Window.partitionBy("lang").orderBy("hash")
    chosen = (low.groupBy("lang", "hash").agg(F.min("text").alias("text"))
              .withColumn("rank", F.row_number().over(by_hash))
              .where(F.col("rank") <= train_texts))
    rows = sorted(map(tuple, chosen.mapInArrow(
        _presence_rows, "lang string, rank int, bits binary").collect()))
    if not rows:
        return LanguageModel([], np.zeros((0, BITS), np.float32), np.zeros((0, 0), np.float32))
    labels = sorted({lang for lang, _, _ in rows})
    bits = np.frombuffer(b"".join(b for _, _, b in rows), np.uint8).reshape(len(rows), -1)
    texts = np.unpackbits(bits, axis=1)[:, :BITS].astype(np.float32)
    chosen_landmarks = texts[[rank <= landmarks for _, rank, _ in rows]]
    cross = _kernel(texts, chosen_landmarks).astype(np.float64)
    inner = _kernel(chosen_landmarks, chosen_landmarks).astype(np.float64)
    target = np.array([[lang == label for label in labels] for lang, _, _ in rows], np.float64)
    # Languages weigh alike whatever their number of texts.
    weight = (1 / target.sum(0))[target.argmax(1)][:, None]
    system = cross.T @ (cross * weight) + RIDGE * (inner + np.eye(len(inner)) * 1e-3)
    weights = np.linalg.solve(system, cross.T @ (target * weight)).astype(np.float32)
    return LanguageModel(labels, chosen_landmarks, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    Only ``text`` is looked at. ``lang_pred`` is ``und`` with score 0 if the
    text is null or has no letter, or if the model knows no language. Input
    columns named like the two new ones are replaced; all others are kept.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in blocks(batches, most=TEXT_BYTES):
            texts = block.column("text")
            letters = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(
                zero_copy_only=False)
            labels = np.full(len(texts), UNKNOWN, object)
            score = np.zeros(len(texts))
            if known.labels and letters.any():
                shares = known.scores(presence(texts.filter(pa.array(letters))))
                labels[letters] = np.array(known.labels, object)[shares.argmax(1)]
                score[letters] = np.minimum(shares.max(1), 1)
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(labels, pa.string()), pa.array(score)],
                [*block.schema.names, "lang_pred", "score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(predicted, schema)


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of the fit."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"),
                              model).drop("text")
