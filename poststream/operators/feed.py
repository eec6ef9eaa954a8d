"""Operators over the post feed: projections, keys, JSON and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poststream.functions import jsonx
from poststream.functions.text import code_points
from poststream.schemas import POST_JSON_FIELDS


def author_lang(posts: DataFrame):
    """The author's language exactly as stored; null for no author."""
    return F.col("user.lang")


def post_text(posts: DataFrame) -> DataFrame:
    """Post id, arrival time and text exactly as stored."""
    return posts.select("post_id", "received_at", "text")


def post_struct(posts: DataFrame):
    return F.struct(*[F.col(c) for c in POST_JSON_FIELDS])


def posts_to_json(posts: DataFrame) -> DataFrame:
    """Each post as a one-line JSON object; null fields are left out."""
    return posts.select("post_id", "received_at", jsonx.post_json(post_struct(posts)).alias("json"))


def row_keys(posts: DataFrame) -> DataFrame:
    """A deterministic string key per post: its id in decimal."""
    return posts.select("post_id", "received_at", F.col("post_id").cast("string").alias("row_key"))


def language_text_stats(posts: DataFrame) -> DataFrame:
    """Per author language: rows, missing and empty texts, mean and largest
    length in code points over the rows that have a text."""
    length = code_points("text")
    return posts.groupBy(author_lang(posts).alias("lang")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text").isNull()).alias("null_texts"),
        F.count_if(length == 0).alias("empty_texts"),
        F.avg(length).alias("avg_length"),
        F.max(length).cast("int").alias("max_length"),
    )


def top_authors(posts: DataFrame, k: int = 100) -> DataFrame:
    """Authors ranked by distinct posts, then by id; the first ``k``.

    The distinct count is planned as an aggregate on ``(user_id, post_id)``
    followed by a partial count per author, so a prolific account adds one
    row per map partition to the final shuffle rather than all its posts.
    """
    counts = (posts.filter(F.col("user.id").isNotNull())
              .groupBy(F.col("user.id").alias("user_id"))
              .agg(F.count_distinct("post_id").alias("posts")))
    order = [F.col("posts").desc(), F.col("user_id").asc()]
    return (counts.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                    "user_id", "posts"))


def approx_distinct_authors_by_language(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct authors per author language, in one pass
    with HyperLogLog++ sketches merged across partitions."""
    return posts.groupBy(author_lang(posts).alias("lang")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user.id", rsd).alias("authors"))


def approx_text_length_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile text length (code points)
    per author language; each estimate is a length seen in the group."""
    with_text = posts.filter(F.col("text").isNotNull())
    q = F.percentile_approx(code_points("text"), [0.5, 0.9, 0.99], accuracy)
    return (with_text.groupBy(author_lang(posts).alias("lang"))
            .agg(F.count(F.lit(1)).alias("texts"), q.alias("_q"))
            .select("lang", "texts",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


# ------------------------------------------------- clients, tags, bursts --

# A posting client is written as an HTML anchor; its name is the anchor text.
_ANCHOR_TEXT = r"^\s*<a\b[^>]*>(.*?)</a>\s*$"

# A hashtag: "#" and then letters, combining marks, digits or underscores.
_HASHTAG = r"#([\p{L}\p{M}\p{N}_]+)"


def client_name(source) -> "F.Column":
    """The posting client's name: the text of the anchor when ``source`` is
    one HTML anchor, otherwise ``source`` as stored; null stays null."""
    src = F.col(source) if isinstance(source, str) else source
    return F.when(src.rlike(_ANCHOR_TEXT), F.regexp_extract(src, _ANCHOR_TEXT, 1)).otherwise(src)


def source_client_counts(posts: DataFrame) -> DataFrame:
    """Rows and distinct authors per posting client; null sources form a
    group of their own.

    Clients with the same name but different links (one client, several
    download pages) fall in one group. Both counts combine map-side: the
    distinct count is an aggregate on ``(client, author)`` first, so a
    client used by one prolific account ships one row per map partition.
    """
    return posts.groupBy(client_name("source").alias("client")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user.id").alias("authors"))


def _top_terms_per_language(posts: DataFrame, terms, out_col: str, k: int) -> DataFrame:
    """The ``k`` terms used by the most distinct posts per author language.

    ``terms`` is an array column of a row's terms. Per (language, term) the
    post ids are de-duplicated by an aggregate on the composite key, so no
    language or term lands in one task; the top ``k`` per language is a
    ranked window with a limit that Spark applies partially before its
    shuffle. Ties go to the term in code-point order.
    """
    used = posts.select(author_lang(posts).alias("lang"), "post_id",
                        F.explode(F.array_distinct(terms)).alias(out_col))
    counts = used.groupBy("lang", out_col).agg(F.count_distinct("post_id").alias("posts"))
    w = Window.partitionBy("lang").orderBy(F.col("posts").desc(), F.col(out_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("lang", F.col("rank").cast("int").alias("rank"), out_col, "posts")


def hashtag_counts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags per author language.

    Tags are lower-cased; a post counts once per tag however often it
    repeats it, and a post delivered twice counts once (distinct post ids).
    """
    tags = F.transform(F.regexp_extract_all(F.col("text"), F.lit(_HASHTAG), 1),
                       lambda t: F.lower(t))
    return _top_terms_per_language(posts.filter(F.col("text").contains("#")), tags,
                                   "hashtag", k)


# A mention: "@" not preceded by a name character, then the account name.
_MENTION = r"(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)"


def mention_counts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned accounts per author language.

    Names are lower-cased; an ``@`` right after a name character (as in an
    e-mail address) is not a mention. A post counts once per account, and a
    post delivered twice counts once.
    """
    names = F.transform(F.regexp_extract_all(F.col("text"), F.lit(_MENTION), 1),
                        lambda t: F.lower(t))
    return _top_terms_per_language(posts.filter(F.col("text").contains("@")), names,
                                   "mention", k)


def language_pairs(posts: DataFrame) -> DataFrame:
    """Rows and distinct posts per (language detected for the post, author's
    interface language), both as stored with nulls as groups: how far the
    two disagree, and so how well an author's language stands for the text.
    """
    return posts.groupBy(F.col("lang").alias("post_lang"),
                         author_lang(posts).alias("user_lang")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("post_id").alias("posts"))


def burst_accounts(posts: DataFrame, window_seconds: int = 2, min_posts: int = 20) -> DataFrame:
    """Accounts that deliver at least ``min_posts`` rows within
    ``window_seconds`` of arrival time: the automated senders.

    For every row the trailing window ``[received_at - window_seconds,
    received_at]`` of its author is counted. Rows are cut into time slices
    of ``window_seconds``; a window touches only its own slice and the one
    before, so each row is also copied into the next slice and the count is
    a range window partitioned by (author, slice). A prolific account is
    thus spread over its slices instead of one task, and no pair of rows is
    ever formed. Output per bursting account: all its rows, the rows whose
    trailing window reaches ``min_posts`` and the largest window count.
    """
    span = window_seconds * 1_000_000
    authored = posts.filter(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"),
        F.unix_micros("received_at").alias("t"))
    # Exact integer floor division, also for times before 1970.
    slice_ = F.expr(f"(t - pmod(t, {span})) div {span}")
    copies = authored.select(
        "user_id", "screen_name", "t",
        F.explode(F.array(
            F.struct(slice_.alias("slice"), F.lit(True).alias("own")),
            F.struct((slice_ + 1).alias("slice"), F.lit(False).alias("own")))).alias("c"))
    w = (Window.partitionBy("user_id", "c.slice").orderBy("t")
         .rangeBetween(-span, Window.currentRow))
    counted = copies.withColumn("in_window", F.count(F.lit(1)).over(w)).filter(F.col("c.own"))
    per_account = counted.groupBy("user_id").agg(
        F.max("screen_name").alias("screen_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("in_window") >= min_posts).alias("burst_rows"),
        F.max("in_window").alias("max_in_window"))
    return per_account.filter(F.col("burst_rows") > 0)


# Reference SQL (DuckDB, tables registered as views under their names).

#: Every post's id, arrival time and text.
POST_TEXT_SQL = "SELECT post_id, received_at, text FROM post_feed"

#: Every row of the feed unchanged.
POST_FEED_ROWS_SQL = "SELECT * FROM post_feed"

#: The decimal key of every post.
ROW_KEYS_SQL = """
SELECT post_id, received_at, CAST(post_id AS VARCHAR) AS row_key FROM post_feed
"""

#: Text profile per author language.
LANGUAGE_TEXT_STATS_SQL = """
SELECT "user".lang AS lang, count(*) AS rows,
       count(*) FILTER (WHERE text IS NULL) AS null_texts,
       count(*) FILTER (WHERE length(text) = 0) AS empty_texts,
       avg(length(text)) AS avg_length,
       CAST(max(length(text)) AS INTEGER) AS max_length
FROM post_feed GROUP BY "user".lang
"""

#: Authors ranked by distinct posts.
TOP_AUTHORS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank,
         user_id, posts
  FROM (SELECT "user".id AS user_id, count(DISTINCT post_id) AS posts
        FROM post_feed WHERE "user".id IS NOT NULL GROUP BY "user".id))
WHERE rank <= 100
"""

#: Running post counts per author language over the whole feed.
LANGUAGE_COUNTS_STREAM_SQL = """
SELECT "user".lang AS lang, count(*) AS cnt FROM post_feed GROUP BY "user".lang
"""

#: Post counts per author language and UTC hour of arrival.
LANGUAGE_COUNTS_PER_WINDOW_SQL = """
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start,
       "user".lang AS lang, count(*) AS cnt
FROM post_feed GROUP BY 1, 2
"""

#: Each post id's first arrival.
FIRST_ARRIVALS_SQL = """
SELECT post_id, received_at, created_at, text FROM post_feed
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
"""

#: Rows and distinct authors per posting client.
SOURCE_CLIENT_COUNTS_SQL = r"""
SELECT CASE WHEN regexp_matches(source, '^\s*<a\b[^>]*>(.*?)</a>\s*$')
            THEN regexp_extract(source, '^\s*<a\b[^>]*>(.*?)</a>\s*$', 1) ELSE source END AS client,
       count(*) AS rows, count(DISTINCT "user".id) AS authors
FROM post_feed GROUP BY 1
"""

#: The ten most used hashtags per author language.
HASHTAG_COUNTS_SQL = r"""
WITH used AS (
  SELECT DISTINCT "user".lang AS lang, post_id, lower(t.tag) AS hashtag
  FROM post_feed, unnest(regexp_extract_all(text, '#([\p{L}\p{M}\p{N}_]+)', 1)) AS t(tag)
  WHERE text LIKE '%#%'),
counts AS (SELECT lang, hashtag, count(DISTINCT post_id) AS posts FROM used GROUP BY lang, hashtag)
SELECT lang, CAST(rank AS INTEGER) AS rank, hashtag, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY posts DESC, hashtag) AS rank FROM counts)
WHERE rank <= 10
"""

#: Accounts with at least 20 rows inside some 2-second trailing window.
BURST_ACCOUNTS_SQL = """
WITH a AS (SELECT "user".id AS user_id, "user".screen_name AS screen_name, received_at
           FROM post_feed WHERE "user".id IS NOT NULL),
w AS (SELECT x.user_id, x.screen_name, x.received_at,
             (SELECT count(*) FROM a y WHERE y.user_id = x.user_id
                AND y.received_at BETWEEN x.received_at - INTERVAL 2 SECOND AND x.received_at)
             AS in_window
      FROM a x)
SELECT user_id, max(screen_name) AS screen_name, count(*) AS rows,
       count(*) FILTER (WHERE in_window >= 20) AS burst_rows, max(in_window) AS max_in_window
FROM w GROUP BY user_id HAVING count(*) FILTER (WHERE in_window >= 20) > 0
"""

#: The ten most mentioned accounts per author language.
MENTION_COUNTS_SQL = r"""
WITH used AS (
  SELECT DISTINCT "user".lang AS lang, post_id, lower(t.name) AS mention
  FROM post_feed,
       unnest(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1)) AS t(name)
  WHERE text LIKE '%@%'),
counts AS (SELECT lang, mention, count(DISTINCT post_id) AS posts FROM used GROUP BY lang, mention)
SELECT lang, CAST(rank AS INTEGER) AS rank, mention, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY posts DESC, mention) AS rank FROM counts)
WHERE rank <= 10
"""

#: Rows and distinct posts per (post language, author language).
LANGUAGE_PAIRS_SQL = """
SELECT lang AS post_lang, "user".lang AS user_lang, count(*) AS rows,
       count(DISTINCT post_id) AS posts
FROM post_feed GROUP BY 1, 2
"""
