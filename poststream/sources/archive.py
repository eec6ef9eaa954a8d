"""Reading a JSON-lines archive stored as folders of text files.

A collector writes one folder per arrival batch holding part files with one
JSON object per line. Reading it back yields the archive-line layout
(:data:`poststream.schemas.ARCHIVE_LINE`) that the archive operators take.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poststream.operators.batches import DEFAULT_ORIGIN, batch_start
from poststream.session import work_dir


def read_archive_folder(spark: SparkSession, path: str, interval_seconds: float = 2.0,
                        origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """Lines of every part file under ``path`` with their location.

    The batch comes from the partition folder name: ``batch_time=...``, or
    ``batch_id=...`` as the collector writes it, which gives the start of that
    batch by ``interval_seconds`` and ``origin``. The part file comes from the
    file name, and the line number from the position of the line in its file.

    A large file is read by many tasks, a split each, and numbered by them: the
    lines of each split are counted, and start where the splits before it end. The
    lines are stored once under the shared checkpoint folder for this, so that
    they stay in their splits when a task is repeated or executors join.
    """
    raw = spark.read.option("recursiveFileLookup", "false").text(path)
    batch = F.lit(None)
    if "batch_id" in raw.columns:
        batch = batch_start(F.col("batch_id"), interval_seconds, origin)
    elif "batch_time" in raw.columns:
        batch = F.col("batch_time")
    located = raw.select(
        batch.cast("timestamp").alias("batch_time"),
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("part_file"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"))
    stored = work_dir(spark, "archive-lines")
    located.write.parquet(stored)
    lines = spark.read.schema(located.schema).parquet(stored)
    splits = lines.groupBy("_file", "_block").agg(F.min("_order").alias("_first"),
                                                  F.count("*").alias("_lines"))
    before = (Window.partitionBy("_file").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select("_file", "_block", (F.coalesce(F.sum("_lines").over(before), F.lit(0))
                                               - F.col("_first")).alias("_shift"))
    return lines.join(starts, ["_file", "_block"]).select(
        "batch_time", "part_file", (F.col("_order") + F.col("_shift")).cast("int").alias("line_no"),
        "line")
