"""Mix document sources to target weights without repeating any text too often.

Capped water-filling: every source gets its weight's share of the mix, sources
asked for more than ``max_epochs`` times their size are held there, and what
they leave over is shared out again by weight until no source is above its
limit. Documents are then repeated a whole number of times, and a seeded draw
of further documents fills each source's target to the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from poststream.llm.saved import saved

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 2
#: Size of the mix as a share of all words.
MIX_SHARE = 1.5
#: Weights dealt out in turn to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
_DRAW_GROUPS = 4096


def weights_by_name(sources: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """``source, weight``: ``weights`` in turn over the distinct sources in
    code-point order, a null source last."""
    names = sources.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))


def fill_targets(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``.

    A target is the source's share of ``total`` by weight, at most
    ``max_epochs`` times its size; the excess goes to the others by weight. If
    all sources together cannot give ``total``, each one's limit is its target.
    Sources without a positive weight get 0. Every round fixes at least one
    more source at its limit and brings two sums to the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0)
    rows = sources.withColumns({"_limit": limit, "_weight": weight.cast("double")})
    level, held = 0.0, -1
    while True:
        full = F.col("_limit") <= F.col("_weight") * F.lit(level)
        taken, open_weight, n = rows.agg(
            F.sum(F.when(full, F.col("_limit").cast("decimal(38,6)"))),
            F.sum(F.when(~full, F.col("_weight").cast("decimal(38,6)"))), F.count_if(full)).first()
        if n == held or not open_weight:
            break
        held, level = n, max(0.0, (total - float(taken or 0)) / float(open_weight))
    target = F.when(full, F.col("_limit")).otherwise(F.col("_weight") * F.lit(level))
    return rows.withColumn("target", target).drop("_limit", "_weight")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = MIX_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id, text, source``, ``weights`` one row per source with
    ``source, weight``; a source it leaves out is not taken. Returns for every
    document ``doc_id, source, size`` (its words), ``source_size`` and
    ``target`` of its source, ``epochs`` (whole repetitions), ``part`` (words of
    one more repetition: all, none, or in one document per source some) and
    ``taken``, the words taken in all. Null and empty texts have size 0; a null
    source is a source. Rows that share an id are documents of their own.

    The draw orders a source's documents by a seeded hash of their id, so a
    rerun takes the same ones. Running sizes are summed over groups of hash
    values first, and document by document only in the group where the target
    is reached, so no task orders a whole source.
    """
    group = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 40) % _DRAW_GROUPS
    rows = saved(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long").alias("size")).withColumn("_group", group), "mix-sizes")
    groups = saved(rows.groupBy("source", "_group").agg(F.sum("size").alias("_group_size")),
                   "mix-groups")
    sizes = groups.groupBy("source").agg(F.sum("_group_size").alias("source_size"))
    known = weights.select(F.col("source").alias("_source"), "weight")
    sizes = saved(sizes.join(known, sizes["source"].eqNullSafe(known["_source"]), "left")
                  .drop("_source"), "mix-sources")
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    targets = fill_targets(sizes, total, max_epochs).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.round("target").cast("long").alias("_words"))
    before = (Window.partitionBy("source").orderBy("_group")
              .rowsBetween(Window.unboundedPreceding, -1))
    plan = (groups.withColumn("_before", F.coalesce(F.sum("_group_size").over(before), F.lit(0)))
            .join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("epochs", F.coalesce(F.expr("_words div nullif(source_size, 0)"), F.lit(0)))
            .withColumn("_left", F.expr("_words - epochs * source_size - _before"))
            .select("_source", F.col("_group").alias("_of"), "source_size", "target", "epochs",
                    "_left", (F.expr("_left > 0 AND _left < _group_size")).alias("_last")))
    found = rows.join(plan, rows["source"].eqNullSafe(plan["_source"]) & (rows["_group"] == plan["_of"]))
    whole = found.where("NOT _last").withColumn("part", F.when(F.col("_left") > 0, F.col("size")).otherwise(0))
    running = (Window.partitionBy("source", "_group").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, 0))
    last = (found.where("_last").withColumn("_sum", F.sum("size").over(running))
            .withColumn("part", F.greatest(F.lit(0), F.least("size", F.expr("_left - _sum + size"))))
            .drop("_sum"))
    return whole.unionByName(last).select(
        "doc_id", "source", "size", "source_size", "target", "epochs",
        F.col("part").cast("long").alias("part"),
        (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts of the mix: ``doc_id, repetition, text``, one row each time a
    document is taken. A repetition of which only some words are taken holds its
    first words, joined by spaces. ``docs`` needs distinct ids."""
    taken = mix.where("taken > 0").select("doc_id", "size", "epochs", "part")
    times = F.sequence(F.lit(1), F.col("epochs") + F.when(F.col("part") > 0, 1).otherwise(0))
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
                                 F.lit(1), F.col("part").cast("int")), " ")
    cut = (F.col("repetition") > F.col("epochs")) & (F.col("part") < F.col("size"))
    return (docs.select("doc_id", "text").join(taken, "doc_id")
            .withColumn("repetition", F.explode(times))
            .select("doc_id", "repetition", F.when(cut, first).otherwise(F.col("text")).alias("text")))


def source_mix(spark, sf_dir: str) -> DataFrame:
    """The mix of all documents, one and a half times their words in size."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs, weights_by_name(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "epochs")
