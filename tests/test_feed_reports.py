"""Client, hashtag and burst reports on hand-made rows, against plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from poststream.operators import feed

T0 = dt.datetime(2026, 3, 14, 0, 0, 0)
SCHEMA = ("post_id bigint, received_at timestamp, text string, source string, "
          "user struct<id:bigint, screen_name:string, lang:string>")


def _row(pid, seconds, user_id=None, text=None, source=None, lang=None):
    user = None if user_id is None else (user_id, f"acct{user_id}", lang)
    return (pid, T0 + dt.timedelta(seconds=seconds), text, source, user)


def brute_force_bursts(rows, window_seconds, min_posts):
    by_user = {}
    for _, ts, _, _, user in rows:
        if user is not None and user[0] is not None:
            by_user.setdefault(user[0], []).append(ts)
    out = {}
    span = dt.timedelta(seconds=window_seconds)
    for uid, times in by_user.items():
        counts = [sum(1 for u in times if t - span <= u <= t) for t in times]
        burst = sum(1 for c in counts if c >= min_posts)
        if burst:
            out[uid] = (f"acct{uid}", len(times), burst, max(counts))
    return out


def test_burst_accounts_match_brute_force(spark):
    rows = []
    pid = 0
    # Account 1: 5 rows within one second, then a row exactly 2 s after the last.
    for s in (0.0, 0.1, 0.2, 0.5, 0.9, 2.9):
        pid += 1
        rows.append(_row(pid, s, 1))
    # Account 2: rows 1.5 s apart, never 3 inside 2 s; a window across a slice edge.
    for s in (1.9, 3.4, 4.9, 3.9, 4.0):
        pid += 1
        rows.append(_row(pid, s, 2))
    # Account 3: the same arrival time repeated (copies count as rows).
    for _ in range(4):
        pid += 1
        rows.append(_row(pid, 7.0, 3))
    # Rows without an author are left out.
    rows.append(_row(pid + 1, 0.0, None))
    df = spark.createDataFrame(rows, SCHEMA)
    for window_seconds, min_posts in [(2, 3), (1, 2), (2, 5), (3, 4)]:
        got = {r["user_id"]: (r["screen_name"], r["rows"], r["burst_rows"], r["max_in_window"])
               for r in feed.burst_accounts(df, window_seconds, min_posts).collect()}
        assert got == brute_force_bursts(rows, window_seconds, min_posts), (window_seconds,
                                                                             min_posts)


def test_client_names(spark):
    sources = ['<a href="https://a.example/x" rel="nofollow">App One</a>',
               '<a href="https://a.example/y">App One</a>',
               'plain client', None, '<a href="z">unterminated']
    df = spark.createDataFrame([(s,) for s in sources], "source string")
    got = [r[0] for r in df.select(feed.client_name("source")).collect()]
    assert got == ["App One", "App One", "plain client", None, '<a href="z">unterminated']


def test_hashtags_count_posts_once(spark):
    rows = [_row(1, 0, 1, "#Spark and #spark again #x_1", lang="en"),
            _row(1, 5, 1, "#Spark and #spark again #x_1", lang="en"),  # redelivered copy
            _row(2, 1, 2, "#spark #été", lang="en"),
            _row(3, 2, 3, "no tags # here", lang="fr"),
            _row(4, 3, None, "#solo", lang=None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["lang"], r["hashtag"]): (r["rank"], r["posts"])
           for r in feed.hashtag_counts(df, 10).collect()}
    assert got == {("en", "spark"): (1, 2), ("en", "été"): (2, 1),
                   ("en", "x_1"): (3, 1), (None, "solo"): (1, 1)}
    top1 = feed.hashtag_counts(df, 1).filter(F.col("lang") == "en").collect()
    assert [(r["hashtag"], r["posts"]) for r in top1] == [("spark", 2)]


def brute_force_depths(links):
    out = {}
    for pid in links:
        seen, cur, hops = {pid}, pid, 0
        while True:
            parent = links[cur]
            if parent is None:
                out[pid] = (hops, cur, True)
                break
            hops += 1
            if parent not in links:
                out[pid] = (hops, parent, False)
                break
            if parent in seen:
                out[pid] = (None, None, None)
                break
            seen.add(parent)
            cur = parent
    return out


def test_reply_depth_matches_brute_force(spark):
    from poststream.operators import replies
    # Made-up reply links: a chain of 9, a reply into a missing post, a post
    # answering itself, a two-post cycle with a reply hanging off it, and a
    # post with many replies.
    links = {1: None}
    for i in range(2, 10):
        links[i] = i - 1
    links.update({20: 999, 21: 20, 30: 30, 40: 41, 41: 40, 42: 41})
    links.update({100 + i: 1 for i in range(30)})
    rows = [_row(pid, i % 7, 1) + () for i, pid in enumerate(links)]
    rows = [(pid, ts, None, None, None) for pid, ts, *_ in rows]
    rows += rows[:3]  # copies of the first rows
    df = spark.createDataFrame(rows, "post_id bigint, received_at timestamp, text string, "
                                     "source string, user string") \
        .withColumn("reply_to_post_id", F.lit(None).cast("bigint"))
    mapping = spark.createDataFrame([(k, v) for k, v in links.items()],
                                    "post_id bigint, parent bigint")
    df = df.drop("reply_to_post_id").join(mapping, "post_id") \
        .withColumnRenamed("parent", "reply_to_post_id")
    got = {r["post_id"]: (r["depth"], r["root_post_id"], r["root_in_table"])
           for r in replies.reply_depth(df).collect()}
    assert got == brute_force_depths(links)


def test_consumer_lag_over_many_offset_blocks(spark, monkeypatch):
    from poststream.operators import topics
    monkeypatch.setattr(topics, "BLOCK_BITS", 2)
    offsets = {0: [3, 4, 5, 9, 17, 18, 40], 1: [100]}
    commits = {("a", 0): 5, ("b", 0): 6, ("c", 0): 0, ("d", 0): 41, ("e", 0): 500, ("a", 1): 100}
    records = spark.createDataFrame([("t", p, o) for p, found in offsets.items() for o in found * 2],
                                    "topic string, partition int, offset bigint")
    log = spark.createDataFrame(
        [(g, "t", p, o, at) for (g, p), o in commits.items() for o, at in ((o, 2), (7, 1))],
        "group_id string, topic string, partition int, offset bigint, committed_at int")
    got = {(r["group_id"], r["partition"]): (r["committed_offset"], r["end_offset"], r["pending"])
           for r in topics.consumer_lag(records, log).collect()}
    assert got == {
        (g, p): (commits.get((g, p)), max(found) + 1,
                 sum(o >= commits.get((g, p), 0) for o in found))
        for g in "abcde" for p, found in offsets.items()}


def test_mentions_skip_addresses_and_count_posts_once(spark):
    # Made-up account names and address for the test.
    rows = [_row(1, 0, 1, "@Ann hi @ann and @bob_2", lang="en"),
            _row(2, 1, 2, "mail me at joe@example.org, @Bob_2", lang="en"),
            _row(2, 4, 2, "mail me at joe@example.org, @Bob_2", lang="en"),  # redelivered copy
            _row(3, 2, 3, None, lang="en")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["lang"], r["mention"]): (r["rank"], r["posts"])
           for r in feed.mention_counts(df, 10).collect()}
    assert got == {("en", "bob_2"): (1, 2), ("en", "ann"): (2, 1)}
