"""Streams over several micro-batches, restarts, and tables kept as folders.

Posts and records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from poststream.functions import jsonx
from poststream.operators import archive
from poststream.plans import jobs
from poststream.schemas import TABLE_SCHEMAS
from poststream.sources.tables import read_table_stream
from poststream.streaming import posts as post_jobs
from poststream.streaming.runner import await_done

START = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)


def add_posts(spark, base, seconds: list[float], first_id: int) -> None:
    rows = [(first_id + i, START + dt.timedelta(seconds=s), START, f"text {i}", "en",
             (1, "a", "a", "en", 1, False), None, None) for i, s in enumerate(seconds)]
    (spark.createDataFrame(rows, TABLE_SCHEMAS["post_feed"]).coalesce(1)
     .write.mode("append").parquet(f"{base}/post_feed.parquet"))


def test_late_rows_of_a_folder_table_are_counted(spark, tmp_path):
    base = str(tmp_path)
    add_posts(spark, base, [200_000, 200_001], 0)
    for seconds in ([], [10, 20, 200_002]):         # the second run gets rows two days late
        if seconds:
            add_posts(spark, base, seconds, 10)
        await_done(post_jobs.language_counts_per_window(
            read_table_stream(spark, base, "post_feed"), f"{base}/counts", f"{base}/cp"))
    got = post_jobs.read_window_counts(spark, f"{base}/counts", "lang", "cnt").collect()
    assert sorted(r.cnt for r in got) == [2, 3]
    assert jobs.post_stream(spark, base).count() == 5


def test_collector_writes_cut_batches_whole_and_once(spark, tmp_path):
    collector = post_jobs.ArchiveCollector(f"{tmp_path}/archive", f"{tmp_path}/ledger", 5, 2.0, START)
    add_posts(spark, f"{tmp_path}/a", [0, 0.5, 1, 1.5, 2, 2.1, 2.2], 0)
    add_posts(spark, f"{tmp_path}/b", [2.3, 2.4, 3, 4, 5], 10)
    one, two = (spark.read.parquet(f"{tmp_path}/{x}/post_feed.parquet") for x in "ab")
    collector(one, 0)
    record, collector.ledger.record = collector.ledger.record, lambda *_: 1 / 0
    try:
        collector(two, 1)                            # stops after the archive is written
    except ZeroDivisionError:
        collector.ledger.record = record
    collector(two, 1)
    assert collector.quota_passed
    ids = [json.loads(r.line)["post_id"] for r in
           post_jobs.read_archive(spark, f"{tmp_path}/archive").collect()]
    assert sorted(ids) == [0, 1, 2, 3, 4, 5, 6, 10, 11, 12]


def test_resume_processes_each_record_once(spark, sf0001, tmp_path):
    first = jobs.resume_from_offsets(spark, sf0001, progress=str(tmp_path))
    assert first.count() > 0
    assert jobs.resume_from_offsets(spark, sf0001, progress=str(tmp_path)).count() == 0


def test_json_layout_keeps_long_strings_and_numbers(spark):
    line = '{"a": 1e400, "b": [0.12345678901234567890123, "' + 'x\\" [,{' * 40_000 + '"], "c": "\\u003c"}'
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(jsonx.compact_json("line").alias("c"), jsonx.indent_json("line").alias("i"),
                    jsonx.decode_escapes(jsonx.indent_json("line")).alias("d")).first()
    exact = {"parse_float": str, "parse_int": str}
    assert all(json.loads(x, **exact) == json.loads(line, **exact) for x in row)
    assert "\n" in row.i and "1e400" in row.i and '"<"' in row.d and ": " not in row.c


def test_schema_report_keeps_field_names(spark):
    line = '{"FLOAT": 1.5e0, "VOID": null, "VARIANT": "x", "OBJECT": {"FLOAT a": 1}}'
    lines = spark.createDataFrame([(START, "p", 0, line)], TABLE_SCHEMAS["archive_lines"])
    got = dict(archive.schema_report(spark, lines).collect())
    assert got == {"FLOAT": "DOUBLE", "VOID": "STRING", "VARIANT": "STRING", "OBJECT.FLOAT a": "BIGINT"}
