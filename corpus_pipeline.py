"""Prepare a text corpus for language-model training in five stages.

Each stage takes the documents that its predecessor kept and returns them with
the columns of ``documents``; the last one returns the packed sequences. Every
stage's result is written before the next begins, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from poststream.llm.benchmark_leaks import find_leaks
from poststream.llm.joins import split_by_ids
from poststream.llm.languages import UNKNOWN, fit_languages, identify_languages
from poststream.llm.near_duplicates import near_duplicate_groups
from poststream.llm.packing import pack_token_ids
from poststream.llm.repeated_lines import drop_repeated_lines
from poststream.llm.saved import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and those
    without any letter. A corpus in which no language is labelled keeps all
    texts with a letter."""
    model = fit_languages(docs)
    if not model.labels:
        return docs.where("text RLIKE '\\\\p{L}'")
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("text", F.struct(*others).alias("row"))
    found = identify_languages(rows, model).where(F.col("lang_pred") != UNKNOWN)
    return found.select("row.*", "text").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share, and documents left without text."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("doc_id", "text", F.struct(*others).alias("row"))
    found = drop_repeated_lines(rows, carry=("row",)).where("n_dropped = 0 OR kept_text RLIKE '\\\\S'")
    out = found.select("row.*", F.col("kept_text").alias("text"))
    if "n_chars" in others:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents with these ids; only rows that may have one are shuffled."""
    likely, others = split_by_ids(docs, ids, "doc_id")
    return others.unionByName(likely.join(ids, "doc_id", "left_anti").select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    gone = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return _without(docs, saved(gone, "near-duplicates"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null texts contain none."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, saved(leaks.select("doc_id").distinct(), "leaks"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; a null text
    is an empty document of one end token."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_token_ids(docs, tokenizer)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
