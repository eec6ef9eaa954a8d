"""Jobs whose cost must not grow with what they did before, and results that
must not depend on how the input is partitioned. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from poststream.operators import archive, clustering
from poststream.operators import topics as topic_ops
from poststream.plans import jobs, workflows
from poststream.schemas import TABLE_SCHEMAS
from poststream.sources.archive import read_archive_folder
from poststream.sources.topics import TopicLog, starting_offsets_json
from poststream.streaming.posts import BatchLedger

START = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)


def files(path) -> dict[str, float]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names}


def test_ledger_touches_only_the_days_of_a_micro_batch(spark, tmp_path):
    ledger = BatchLedger(str(tmp_path), part_batches=10)
    want, written = Counter(), []
    for epoch in range(12):
        # Two batches of the newest part, one late batch of the part before.
        batch = Counter({epoch * 10 + 1: 3, epoch * 10 + 2: 4, max(0, epoch * 10 - 9): 2})
        counts = spark.createDataFrame(list(batch.items()), "batch_id long, rows long")
        for attempt in range(2 if epoch in (1, 7, 11) else 1):     # some are replayed
            held = {r.batch_id: r.rows for r in ledger.earlier(counts, epoch).collect()}
            assert sum(held.values()) == sum(want.values())
            assert all(held.get(b, 0) == want[b] for b in batch)
            before = files(tmp_path)
            ledger.record(counts, epoch)
            written.append(len(files(tmp_path).items() - before.items()))
        want += batch
    assert max(written[3:]) == written[3]
    assert len(held) <= 4 + 12


def test_committed_records_are_not_read_again(spark, tmp_path):
    rows = [(None, str(o).encode(), t, p, o, START, 0)
            for t in ("a", "b", "c") for p in range(2) for o in range(1000)]
    path = f"{tmp_path}/records"
    (spark.createDataFrame(rows, TABLE_SCHEMAS["topic_records"]).repartitionByRange(12, "topic", "partition", "offset")
     .write.parquet(path))
    commits = spark.createDataFrame(
        [("g", "a", 0, 900, START), ("g", "a", 0, 950, START + dt.timedelta(1)), ("g", "a", 1, 1000, START),
         ("g", "b", 1, 10, START), ("other", "c", 0, 999, START)], TABLE_SCHEMAS["committed_offsets"])
    points = topic_ops.resume_points(commits, "g")
    assert points == {("a", 0): 950, ("a", 1): 1000, ("b", 1): 10}
    log = TopicLog(path=path)
    got = log.read_from(spark, points, ["a", "b"])
    assert {tuple(r) for r in got.groupBy("topic", "partition").agg(F.min("offset"), F.count("*")).collect()} == {
        ("a", 0, 950, 50), ("b", 0, 0, 1000), ("b", 1, 10, 990)}
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan = got.select("offset")._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset,950)" in plan[plan.index("PushedFilters"):]
    assert log.read_from(spark, {}).count() == 6000
    assert starting_offsets_json(points, {"a": 3}) == '{"a": {"0": 950, "1": 1000, "2": -2}}'


def test_large_file_is_numbered_by_many_tasks(spark, tmp_path):
    folder = tmp_path / "batch_id=3"
    folder.mkdir()
    lines = {"part-0": [f"line {i} {'x' * (i % 50)}" for i in range(3000)], "part-1": ["", "b", ""], "part-2": []}
    for name, text in lines.items():
        (folder / name).write_text("".join(f"{x}\n" for x in text))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = read_archive_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r.part_file, r.line_no): r.line for r in got} == {
        (name, i): x for name, text in lines.items() for i, x in enumerate(text)}
    assert len(got) == 3003 and {r.batch_time.second for r in got} == {6}


def test_training_does_not_depend_on_partitions(spark, sf0001):
    posts = spark.read.parquet(f"{sf0001}/post_feed.parquet").select("text")
    models = [clustering.fit_kmeans(clustering.training_vectors(posts.repartition(n)), 5)[0] for n in (2, 8)]
    assert models[0] == models[1]


def test_no_texts_give_no_centres(spark, sf0001, tmp_path):
    for name in ("post_feed", "archive_lines", "saved_centers"):
        table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{sf0001}/{name}.parquet")
        (table if name == "saved_centers" else table.limit(0)).write.parquet(f"{tmp_path}/{name}.parquet")
    base = str(tmp_path)
    posts = spark.read.parquet(f"{base}/post_feed.parquet")
    assert clustering.kmeans_train(spark, posts).count() == 0
    assert [tuple(r) for r in clustering.kmeans_cost_by_k(spark, posts, (2, 3)).collect()] == [(2, 0, 0.0), (3, 0, 0.0)]
    assert jobs.explore_and_train(spark, base).count() == 0
    assert not workflows.retrain_and_promote(spark, base).first().replaced
    assert workflows.collect_train_and_score(spark, base).count() == 0


def test_sql_over_the_archived_posts(spark):
    lines = ['{"id":"7","text":"a","user":{"lang":"en","name":"n"}}', '{"id":8,"text":"b","text":"c"}', "broken{", " "]
    df = spark.createDataFrame([(START, "p", i, x) for i, x in enumerate(lines)], TABLE_SCHEMAS["archive_lines"])
    found, counts = archive.post_sql(spark, archive.parse_records(df), [
        f"SELECT id, text, user.lang, _corrupt_record FROM {archive.POSTS_VIEW} ORDER BY line_no",
        f"SELECT user.lang, count(*) AS cnt FROM {archive.POSTS_VIEW} GROUP BY user.lang"])
    assert [tuple(r) for r in found.collect()] == [
        ("7", "a", "en", None), ("8", "c", None, None), (None, None, None, "broken{")]
    assert {tuple(r) for r in counts.collect()} == {("en", 1), (None, 2)}
    spark.catalog.uncacheTable(archive.POSTS_VIEW)
