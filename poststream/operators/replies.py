"""Reply chains over the feed: how many replies deep each post sits.

A post answers ``reply_to_post_id``; following those links from a post ends
at a post that answers nothing (a chain root in the table) or at an id the
table does not hold. The walk is pointer doubling: every post keeps a link
to a post further up its chain and the hops to it, and each round joins the
posts still walking with the whole table, so a post's link jumps twice as
far. A chain of length d is resolved in about log2(d) rounds, each one
shuffle join. Posts that are done are written once; a round checkpoints only
those that were still walking, so a lost executor recomputes one round only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.session import shared_root


def reply_links(posts: DataFrame) -> DataFrame:
    """One row per post id with the post it answers (copies agree; the
    largest non-null id is taken if they do not)."""
    return posts.groupBy("post_id").agg(F.max("reply_to_post_id").alias("reply_to_post_id"))


def reply_depth(posts: DataFrame) -> DataFrame:
    """Per post id: the post it answers, its depth (links followed up to the
    end of its chain, a link into a missing post included), the chain's
    root (the post answering nothing, or the missing id the chain ends at)
    and whether that root is in the table. Posts on or leading into a cycle
    get null depth and root: a chain without a cycle has fewer hops than
    there are posts, so a post still walking after that many hops is on
    one, and the walk ends after about log2(posts) rounds at most.
    """
    spark = posts.sparkSession
    shared_root(spark)
    links = reply_links(posts)
    parents = links.select(F.col("post_id").alias("_parent"), F.lit(True).alias("_present"))
    start = links.join(parents, links["reply_to_post_id"] == parents["_parent"], "left")
    parent = F.col("reply_to_post_id")
    present = F.col("_present").isNotNull()
    state = start.select(
        "post_id", "reply_to_post_id",
        F.when(present, parent).alias("next"),
        F.when(parent.isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("hops"),
        F.when(parent.isNull(), F.col("post_id")).when(~present, parent).alias("root"),
        F.when(parent.isNull(), F.lit(True)).when(~present, F.lit(False))
        .alias("root_in_table")).checkpoint()
    n_posts = state.count()
    walks = F.col("next").isNotNull() & (F.col("hops") < F.lit(n_posts))
    done, walking = [state.filter(~walks)], state.filter(walks)
    while not walking.isEmpty():
        known = reduce(DataFrame.unionByName, done, walking)
        ahead = known.select(F.col("post_id").alias("_at"), F.col("next").alias("_next"),
                             F.col("hops").alias("_hops"), F.col("root").alias("_root"),
                             F.col("root_in_table").alias("_root_in_table"))
        jumped = walking.alias("a").join(ahead, F.col("a.next") == F.col("_at")).select(
            "post_id", "reply_to_post_id", F.col("_next").alias("next"),
            (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_root").alias("root"),
            F.col("_root_in_table").alias("root_in_table")).checkpoint()
        done.append(jumped.filter(~walks))
        walking = jumped.filter(walks)
    on_cycle = F.col("next").isNotNull()
    return reduce(DataFrame.unionByName, done).select(
        "post_id", "reply_to_post_id",
        F.when(on_cycle, F.lit(None)).otherwise(F.col("hops")).cast("bigint").alias("depth"),
        F.when(on_cycle, F.lit(None)).otherwise(F.col("root")).cast("bigint").alias("root_post_id"),
        F.when(on_cycle, F.lit(None)).otherwise(F.col("root_in_table")).alias("root_in_table"))


# Reference SQL (DuckDB, tables registered as views under their names).

#: Depth and root of every post's reply chain, walked link by link.
REPLY_DEPTH_SQL = """
WITH RECURSIVE links AS (
  SELECT post_id, max(reply_to_post_id) AS reply_to FROM post_feed GROUP BY post_id),
walk(start, cur, hops) AS (
  SELECT post_id, post_id, 0 FROM links
  UNION ALL
  SELECT w.start, l.reply_to, w.hops + 1
  FROM walk w JOIN links l ON l.post_id = w.cur
  WHERE l.reply_to IS NOT NULL AND w.hops < 10000),
ends AS (SELECT start, max(hops) AS depth, arg_max(cur, hops) AS root FROM walk GROUP BY start)
SELECT l.post_id, l.reply_to AS reply_to_post_id, CAST(e.depth AS BIGINT) AS depth,
       e.root AS root_post_id, e.root IN (SELECT post_id FROM links) AS root_in_table
FROM links l JOIN ends e ON e.start = l.post_id
"""
