"""Joins that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def skew_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join in which adaptive execution can split a hot key over tasks.

    Spark splits a large partition only if both inputs were shuffled for the
    join itself. An aggregate's result is already partitioned by its keys, so
    one more key, a hash of the others, makes the join shuffle it anew.
    """
    left = left.withColumn("_route", F.xxhash64(*keys))
    right = right.withColumn("_route", F.xxhash64(*keys))
    return left.join(right, [*keys, "_route"], how).drop("_route")


def join_by_id(docs: DataFrame, facts: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join per-document ``facts`` to documents; a null id matches a null id."""
    facts = facts.withColumnRenamed(key, "_fact_id")
    return docs.join(facts, docs[key].eqNullSafe(facts["_fact_id"]), how).drop("_fact_id")


#: Bits of a filter of ids: so many for each id, up to 32 MB in all.
_BITS_PER_ID, _MOST_BITS = 16, 1 << 28


def split_by_ids(docs: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows whose id may be among ``ids`` (one column, no
    repeats), and rows whose id certainly is not.

    A filter of bounded size is sent to all tasks, so that a join with few of
    many documents need not shuffle the texts of the others. The first part
    holds few rows too many, and more only where the ids overfill the filter.
    """
    bits = min(_MOST_BITS, max(1 << 15, _BITS_PER_ID * ids.count()))

    def place(column: str) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(bits)) + 1

    name = ids.columns[0]
    filled = (ids.select(place(name).alias("_place"))
              .select(F.bitmap_bucket_number("_place").alias("_bucket"),
                      F.bitmap_bit_position("_place").alias("_bit"))
              .repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = "int(conv(hex(substring(_bits, int(bitmap_bit_position(_place) div 8) + 1, 1)), 16, 10))"
    is_set = F.expr(f"shiftright({byte}, int(bitmap_bit_position(_place) % 8)) % 2 = 1")
    found = (docs.withColumn("_place", place(key)).withColumn("_bucket", F.bitmap_bucket_number("_place"))
             .join(F.broadcast(filled), "_bucket", "left")
             .withColumn("_found", F.coalesce(is_set, F.lit(False))))
    return (found.where("_found").select(docs.columns), found.where("NOT _found").select(docs.columns))
