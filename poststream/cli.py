"""Command-line entry points for the jobs that run on their own.

    python -m poststream <command> [options]

Inputs are named tables in a folder (``--tables``, holding
``post_feed.parquet`` and the like) or, for topic readers, a Kafka broker
(``--bootstrap-servers``). Streams run until the available input is consumed
unless ``--trigger`` gives a processing-time interval, in which case they run
until stopped. Every streaming command takes a ``--checkpoint`` folder; run
it again with the same folder to continue where it stopped.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from poststream.operators import clustering
from poststream.operators.archive import replay_messages
from poststream.operators.batches import DEFAULT_ORIGIN
from poststream.plans import workflows
from poststream.session import build_session
from poststream.sources.keyed import KeyedTable
from poststream.sources.tables import read_table, read_table_stream
from poststream.sources.topics import TopicSink, read_kafka_stream
from poststream.streaming import posts as post_jobs
from poststream.streaming import topics as topic_jobs
from poststream.streaming.runner import await_done


WORKFLOWS = ["collect_train_and_score", "retrain_and_promote", "publish_post_table",
             "push_writes_to_database", "catch_up_keyed_table", "route_topic_posts_by_cluster"]


def _origin(text: str | None) -> dt.datetime:
    if not text:
        return DEFAULT_ORIGIN
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _feed(spark, args):
    return read_table_stream(spark, args.tables, "post_feed")


def _records(spark, args, topics):
    if args.bootstrap_servers:
        return read_kafka_stream(spark, args.bootstrap_servers, topics, "earliest")
    return read_table_stream(spark, args.tables, "topic_records")


def _sink(args) -> TopicSink:
    if args.sink_format == "kafka":
        return TopicSink("kafka", None, {"kafka.bootstrap.servers": args.bootstrap_servers})
    return TopicSink(args.sink_format, args.sink_path)


def cmd_collect(spark, args):
    query, collector = post_jobs.collect_posts_to_archive(
        _feed(spark, args), args.archive, args.checkpoint, quota=args.quota,
        interval_seconds=args.interval, origin=_origin(args.origin), trigger=args.trigger)
    post_jobs.run_collector(query, collector)
    print(f"archive at {args.archive}; quota passed: {collector.quota_passed}")


def cmd_explore_train(spark, args):
    from poststream.plans.explore import explore_and_train

    lines = read_table(spark, args.tables, "archive_lines")
    if args.archive_folder:
        from poststream.sources.archive import read_archive_folder
        lines = read_archive_folder(spark, args.archive_folder)
    out = explore_and_train(spark, lines, args.model, args.reports, k=args.k,
                            max_iter=args.max_iter, seed=args.seed)
    out.show(args.show, truncate=80)


def cmd_score(spark, args):
    model = clustering.load_model(spark, args.model)
    query = post_jobs.score_stream_by_cluster(_feed(spark, args), model, args.cluster, args.out,
                                              args.checkpoint, trigger=args.trigger)
    await_done(query)


def cmd_relay(spark, args):
    query = post_jobs.relay_posts_to_topic(_feed(spark, args), _sink(args), args.checkpoint,
                                           topic=args.topic, cap=args.cap,
                                           interval_seconds=args.interval,
                                           origin=_origin(args.origin), trigger=args.trigger)
    await_done(query)


def cmd_console(spark, args):
    topics = args.topics.split(",")
    query = topic_jobs.consume_topic_to_console(_records(spark, args, topics), args.out,
                                                args.checkpoint, topics=topics,
                                                trigger=args.trigger)
    await_done(query)


def cmd_replay(spark, args):
    lines = read_table(spark, args.tables, "archive_lines")
    _sink(args).publish(replay_messages(lines, args.n, args.topic).coalesce(1), "replay")


def cmd_keyed(spark, args):
    table = post_jobs.posts_keyed_table(args.table, args.table_format, dict(args.table_option))
    query = post_jobs.stream_posts_to_keyed_table(_feed(spark, args), table, args.checkpoint,
                                                  cap=args.cap, interval_seconds=args.interval,
                                                  origin=_origin(args.origin),
                                                  trigger=args.trigger)
    await_done(query)
    table.scan(spark).show(args.show, truncate=80)


def cmd_kv(spark, args):
    table = KeyedTable(args.table, ["key"], ["write_id"], ["value"])
    table.write(read_table(spark, args.tables, "kv_writes"), args.write_name)
    table.scan(spark).show(args.show)


def cmd_polls(spark, args):
    query = topic_jobs.count_topic_polls_and_commit(_records(spark, args, [args.topic]), args.out,
                                                    args.checkpoint, topic=args.topic,
                                                    poll_seconds=args.poll_seconds,
                                                    trigger=args.trigger)
    await_done(query)


def cmd_odd(spark, args):
    query = topic_jobs.odd_value_stream(read_table_stream(spark, args.tables, "ring_events"),
                                        args.out, args.checkpoint, trigger=args.trigger)
    await_done(query)


def _text_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def cmd_run(spark, args):
    found = getattr(workflows, args.workflow)(spark, args.tables, args.out, **dict(args.set))
    found.show(args.show, truncate=80)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="poststream", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = p.add_subparsers(dest="command", required=True)

    def add(name, fn, help_text, stream=True):
        c = sub.add_parser(name, help=help_text)
        c.add_argument("--tables", help="folder of input tables")
        if stream:
            c.add_argument("--checkpoint", required=True)
            c.add_argument("--trigger", default=None, help='e.g. "2 seconds"; default: run once')
        c.add_argument("--show", type=int, default=20)
        c.set_defaults(fn=fn)
        return c

    c = add("collect-archive", cmd_collect, "collect the post stream into a JSON-lines archive")
    c.add_argument("--archive", required=True)
    c.add_argument("--quota", type=int, default=10_000)
    c.add_argument("--interval", type=float, default=2.0)
    c.add_argument("--origin", default=None)

    c = add("explore-train", cmd_explore_train, "explore the archive and fit k-means", False)
    c.add_argument("--archive-folder", default=None, help="JSON-lines folders instead of a table")
    c.add_argument("--model", required=True)
    c.add_argument("--reports", required=True)
    c.add_argument("--k", type=int, default=10)
    c.add_argument("--max-iter", type=int, default=100)
    c.add_argument("--seed", type=int, default=42)

    c = add("score-stream", cmd_score, "keep the posts of one cluster of a saved model")
    c.add_argument("--model", required=True)
    c.add_argument("--cluster", type=int, default=0)
    c.add_argument("--out", required=True)

    for name, fn, text in [("relay-to-topic", cmd_relay, "publish capped batches to a topic"),
                           ("replay-archive", cmd_replay, "publish the first archived lines")]:
        c = add(name, fn, text, name == "relay-to-topic")
        c.add_argument("--sink-format", default="kafka", help="kafka, or a file format")
        c.add_argument("--sink-path", default=None)
        c.add_argument("--bootstrap-servers", default=None)
        if name == "relay-to-topic":
            c.add_argument("--topic", default="spark-streaming")
            c.add_argument("--cap", type=int, default=50)
            c.add_argument("--interval", type=float, default=2.0)
            c.add_argument("--origin", default=None)
        else:
            c.add_argument("--topic", default="poc")
            c.add_argument("--n", type=int, default=5)

    c = add("consume-to-console", cmd_console, "print every record as a JSON envelope")
    c.add_argument("--topics", default="post-stream")
    c.add_argument("--bootstrap-servers", default=None)
    c.add_argument("--out", required=True)

    c = add("stream-to-keyed-table", cmd_keyed, "upsert capped batches into a keyed table")
    c.add_argument("--table", help="folder of the table, unless it is in a database")
    c.add_argument("--table-format", default="parquet",
                   help="a database's data source, e.g. org.apache.spark.sql.cassandra")
    c.add_argument("--table-option", type=_text_setting, action="append", default=[],
                   metavar="NAME=VALUE", help="option of that data source; may be repeated")
    c.add_argument("--cap", type=int, default=50)
    c.add_argument("--interval", type=float, default=3.0)
    c.add_argument("--origin", default=None)

    c = add("kv-upsert", cmd_kv, "write key-value rows to a keyed table and scan it", False)
    c.add_argument("--table", required=True)
    c.add_argument("--write-name", default="0")

    c = add("count-polls", cmd_polls, "count messages per poll and commit after each count")
    c.add_argument("--topic", default="post-stream")
    c.add_argument("--poll-seconds", type=int, default=1)
    c.add_argument("--bootstrap-servers", default=None)
    c.add_argument("--out", required=True)

    c = add("odd-filter", cmd_odd, "keep events with an odd value")
    c.add_argument("--out", required=True)

    c = add("run", cmd_run, "run a whole workflow", False)
    c.add_argument("workflow", choices=WORKFLOWS)
    c.add_argument("--out", default=None, help="folder for all that the workflow writes")
    c.add_argument("--set", type=_setting, nargs="*", default=[], metavar="NAME=VALUE",
                   help="parameters of the workflow, e.g. k=12")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(f"poststream-{args.command}", master=args.master)
    args.fn(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
