"""Objects that repeat a field are JSON objects in every job, batch or stream;
the last one counts. The lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from poststream.plans import jobs, queries, workflows
from poststream.schemas import TABLE_SCHEMAS

START = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)
TWICE = '{"id":1,"text":"a","id":2,"text":"b"}'
LINES = [TWICE, '{"id":true,"text":"c"}', '{"id":3} {"id":4}', "\t ", '[{"a":1,"a":2}]']


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "archive_lines": [(START, "part-00000", i, x) for i, x in enumerate(LINES)],
        "topic_records": [(None, x.encode(), "post-stream", 0, i, START, 0) for i, x in enumerate(LINES)],
        "committed_offsets": [], "stored_posts": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_archive_jobs(spark, base):
    records = {r.line_no: r for r in queries.json_scan(spark, base).collect()}
    assert (records[0].record_id, records[0].text, records[0].corrupt) == ("2", "b", None)
    assert records[2].corrupt == LINES[2] and 3 not in records
    assert [r.valid for r in jobs.json_reformat(spark, base).orderBy("line_no").collect()] == [
        True, True, False, False, True]
    reasons = {r.line_no: r.reason for r in queries.archive_quarantine(spark, base).collect()}
    assert reasons == {2: "not_json", 3: "empty", 4: "not_object"}
    assert [(r.post_id, r.line) for r in jobs.compact_archive(spark, base).collect()] == [("2", TWICE)]
    assert [r.post_id for r in workflows.publish_post_table(spark, base).collect()] == ["2"]
    assert {tuple(r) for r in queries.schema_report(spark, base).collect()} == {
        ("id", "STRING"), ("text", "STRING"), ("_corrupt_record", "STRING")}
    sent = jobs.replay_archive_to_topic(spark, base, n=4).collect()
    assert [r.valid for r in sent] == [True, True, False, True]     # the blank line is left out


def test_topic_jobs(spark, base):
    kinds = {r.kind: r.records for r in jobs.topic_payload_check(spark, base).collect()}
    assert kinds == {"object": 2, "broken": 2, "text": 1}
    assert {r.line for r in jobs.topic_to_archive(spark, base).collect()} == set(LINES[:2])
    assert [r.id for r in jobs.topic_to_keyed_table(spark, base).collect()] == ["2"]
    assert [r.id for r in workflows.catch_up_keyed_table(spark, base).collect()] == ["2"]
