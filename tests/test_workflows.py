"""Whole workflows on the smallest tables, and keyed tables over many writes."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from poststream import cli
from poststream.operators import archive, clustering, keyed
from poststream.plans import workflows
from poststream.schemas import TABLE_SCHEMAS
from poststream.sources.keyed import KeyedTable
from poststream.sources.tables import read_table
from poststream.streaming.posts import read_archive


def rows(df):
    return sorted(map(repr, df.collect()))


def test_numbered_writes_are_merged(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", ["key"], ["version"], ["value"], merge_every=2)
    schema = "key int, version int, value string"
    latest = {}
    for n in range(17):
        batch = spark.createDataFrame([(n % 5, n, f"v{n}"), (100 + n, n, None)], schema)
        latest |= {n % 5: f"v{n}", 100 + n: None}
        table.write(batch, n)
        if n in (3, 7, 16):
            table.write(batch, n)                       # a replay changes nothing
            assert dict(table.scan(spark).collect()) == latest
    table_folders = [name for name in os.listdir(f"{tmp_path}/t") if name.startswith("write=")]
    assert len(table_folders) <= 4 * 5                  # four a level, whatever the number of writes


def test_database_orders_writes_by_their_time(spark, tmp_path):
    """Writes in any order, repeated, and without a table to read."""
    start = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)
    table = KeyedTable(None, ["id"], ["written_at", "seq"], ["value"], "orc", {"path": f"{tmp_path}/db"})
    schema = "id string, written_at timestamp, seq int, value string"
    writes = [[("a", 5, 0, "new"), ("b", 1, 0, "old")], [("a", 4, 1, "older"), ("b", 2, 3, None), ("b", 2, 2, "x")],
              [("c", 1, 0, "only"), ("b", 1, 9, "late")]]
    for n in (0, 2, 1, 1):
        rows = [(i, start + dt.timedelta(microseconds=t), s, v) for i, t, s, v in writes[n]]
        table.write(spark.createDataFrame(rows, schema), n)
    sent = spark.read.orc(f"{tmp_path}/db")
    assert sent.count() == 8                            # one row a key and write
    held = keyed.latest_per_key(sent, ["id"], ["write_time"], ["value"])   # as the database keeps them
    assert {(r.id, r.value) for r in held.collect()} == {("a", "new"), ("b", None), ("c", "only")}
    assert sent.where("write_time != unix_micros(written_at)").count() == 0


def test_database_without_write_times_keeps_newer_rows(spark, tmp_path):
    table = KeyedTable(None, ["id"], ["version"], ["value"], "orc", {"path": f"{tmp_path}/db"},
                       write_time=None)
    schema = "id string, version int, value string"
    spark.createDataFrame([("a", 5, "held"), ("b", 1, "held")], schema).write.orc(f"{tmp_path}/db")
    table.write(spark.createDataFrame(
        [("a", 4, "old"), ("b", 2, "older"), ("b", 3, None), ("c", 1, "new")], schema), "w")
    got = {tuple(r) for r in spark.read.orc(f"{tmp_path}/db").collect()}
    assert got == {("a", 5, "held"), ("b", 1, "held"), ("b", 3, None), ("c", 1, "new")}


def test_sent_writes_complete_the_merge(spark, sf0001, tmp_path):
    sent = workflows.push_writes_to_database(spark, sf0001, str(tmp_path))
    stored, writes = (read_table(spark, sf0001, t) for t in ("stored_posts", "post_writes"))
    known = {r.id for r in stored.collect()}
    assert all(r.is_new == (r.id not in known) for r in sent.collect())
    after = stored.join(sent, "id", "left_anti").unionByName(sent.drop("is_new"))
    assert rows(after) == rows(keyed.merge_post_writes(stored, writes).select(after.columns))


def test_catch_up_continues_after_its_commit(spark, sf0001, tmp_path):
    first = rows(workflows.catch_up_keyed_table(spark, sf0001, str(tmp_path)))
    commits = spark.read.parquet(f"{tmp_path}/commits").count()
    assert commits > 0
    assert rows(workflows.catch_up_keyed_table(spark, sf0001, str(tmp_path))) == first
    assert spark.read.parquet(f"{tmp_path}/commits").count() == commits
    assert len(first) > read_table(spark, sf0001, "stored_posts").count()


def test_posts_are_routed_to_their_cluster(spark, sf0001, tmp_path):
    got = workflows.route_topic_posts_by_cluster(spark, sf0001, str(tmp_path)).collect()
    model = clustering.model_from_frame(read_table(spark, sf0001, "saved_centers"))
    texts = spark.createDataFrame(
        [(r.out_topic, json.loads(bytes(r.value).decode("utf-8", "replace"))["text"]) for r in got],
        "topic string, text string")
    want = clustering.assign_clusters(texts, model)
    assert want.where(F.concat(F.lit("cluster-"), "cluster") != F.col("topic")).count() == 0
    assert len({(r.topic, r.partition, r.offset) for r in got}) == len(got) > 0


def test_repeated_records_and_fields_are_routed_once(spark, sf0001, tmp_path):
    # Made-up records for the test.
    values = [b'{"text": 1, "text": "last"}', b'{"text": "last"} x', b'{"text": 5}', None, b'{"text": ""}']
    at = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)
    records = [(None, v, "post-stream", 0, i, at, 0) for i, v in enumerate(values)]
    (spark.createDataFrame(records * 2, TABLE_SCHEMAS["topic_records"])
     .write.parquet(f"{tmp_path}/topic_records.parquet"))
    read_table(spark, sf0001, "saved_centers").write.parquet(f"{tmp_path}/saved_centers.parquet")
    got = workflows.route_topic_posts_by_cluster(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(r.offset for r in got.collect()) == [0, 4]
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == 3


def test_the_better_model_is_kept(spark, sf0001, tmp_path):
    row = workflows.retrain_and_promote(spark, sf0001, str(tmp_path)).first()
    kept = clustering.load_model(spark, f"{tmp_path}/model")
    _, cost = clustering.total_cost(read_table(spark, sf0001, "post_feed"), kept)
    assert abs(cost - min(row.saved_cost, row.new_cost)) < 1e-6 * cost
    assert row.replaced == (row.new_cost < row.saved_cost)


def test_archived_posts_become_typed_rows(spark):
    # Made-up posts for the test.
    lines = [{"id": 7, "createdAt": "Mar 14, 2026 1:02:03 AM", "text": "aé ", "inReplyToStatusId": -1,
              "user": {"id": 1, "screenName": "s", "followersCount": 3, "isVerified": True}},
             {"id": 8, "createdAt": "2026-03-14", "inReplyToStatusId": 7, "user": None}]
    posts = spark.createDataFrame([(str(x["id"]), json.dumps(x)) for x in lines], "post_id string, line string")
    one, two = (archive.typed_posts(posts).withColumn("created_at", F.unix_seconds("created_at"))
                .orderBy("post_id").collect())
    at = dt.datetime(2026, 3, 14, 1, 2, 3, tzinfo=dt.timezone.utc).timestamp()
    assert tuple(one) == ("7", at, "aé ", None, (1, "s", None, None, 3, True), None, None)
    assert tuple(two) == ("8", None, None, None, None, None, 7)


def test_published_posts_are_those_of_the_archive(spark, sf0001, tmp_path):
    got = workflows.publish_post_table(spark, sf0001, str(tmp_path))
    want, _ = archive.compact_archive(read_table(spark, sf0001, "archive_lines"))
    assert rows(got.select("post_id")) == rows(want.select("post_id"))


def test_collected_archive_is_explored_and_scored(spark, tmp_path):
    start = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)
    posts = [(i, start + dt.timedelta(seconds=i), start, None if i == 3 else f"text {i % 4} {i % 3}", "en",
              (1, "a", "a", "en", 1, False), None, None) for i in range(20)]
    spark.createDataFrame(posts, TABLE_SCHEMAS["post_feed"]).write.parquet(f"{tmp_path}/post_feed.parquet")
    args = cli.parser().parse_args(["run", "collect_train_and_score", "--tables", str(tmp_path),
                                    "--out", f"{tmp_path}/out", "--set", "quota=9", "k=2"])
    args.fn(spark, args)
    got = spark.read.parquet(f"{tmp_path}/out/labelled").collect()
    assert sorted(r.post_id for r in got) == list(range(20))
    assert {r.post_id for r in got if r.collected} == set(range(10))
    assert read_archive(spark, f"{tmp_path}/out/archive").count() == 10
    assert {r.post_id for r in got if r.cluster is None} == {3}
    languages = spark.read.parquet(f"{tmp_path}/out/reports/languages").collect()
    assert [(r.lang, r.cnt) for r in languages] == [("en", 10)]
