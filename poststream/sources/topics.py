"""Message topics: a Kafka reader and writer, and a file-backed stand-in.

Topic records have the Kafka source row layout
(:data:`poststream.schemas.TOPIC_RECORD`). With a broker, records are read
with Spark's Kafka source and published with its sink. Without one, a folder
of Parquet files with the same layout plays the topic, which is how the jobs
are exercised on recorded data. The Kafka connector is a separate Spark
package; it must be on the classpath for the ``kafka`` format to load.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.schemas import TOPIC_RECORD


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                      starting_offsets: str = "earliest",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics``; ``starting_offsets`` is ``earliest``,
    ``latest`` or a per-partition JSON map (see :func:`starting_offsets_json`)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_record_folder_stream(spark: SparkSession, path: str, glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic records stored as Parquet files with the Kafka layout."""
    reader = spark.readStream.schema(TOPIC_RECORD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


#: Kafka's number for the earliest offset of a partition.
EARLIEST = -2


def starting_offsets_json(points: dict[tuple[str, int], int], partitions: dict[str, int]) -> str:
    """Kafka ``startingOffsets`` for resume ``points``.

    Kafka wants every partition named, so ``partitions`` gives each topic's
    number of partitions; those without a point start at the earliest offset.
    """
    return json.dumps({topic: {str(p): points.get((topic, p), EARLIEST) for p in range(n)}
                       for topic, n in partitions.items()})


@dataclass
class TopicLog:
    """Recorded topics to read in batch from given offsets on: Kafka topics (with
    the connector's ``options`` and each topic's number of ``partitions``), or a
    folder of files with the Kafka row layout at ``path``."""

    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    partitions: dict[str, int] = field(default_factory=dict)

    def read_from(self, spark: SparkSession, points: dict[tuple[str, int], int],
                  topics: list[str] | None = None) -> DataFrame:
        """The records at or after ``points`` (an offset per topic and partition),
        and all of partitions without one.

        The source gets the offsets themselves: Kafka sends no earlier record, and
        a file scan skips the row groups that hold only earlier ones.
        """
        if self.format == "kafka":
            partitions = {t: n for t, n in self.partitions.items() if topics is None or t in topics}
            return (spark.read.format("kafka").options(**self.options)
                    .option("subscribe", ",".join(partitions))
                    .option("startingOffsets", starting_offsets_json(points, partitions)).load())
        records = spark.read.format(self.format).options(**self.options).load(self.path)
        if topics is not None:
            records = records.where(F.col("topic").isin(topics))
        by_topic: dict[str, dict[int, int]] = {}
        for (topic, partition), offset in points.items():
            by_topic.setdefault(topic, {})[partition] = offset
        if not by_topic:
            return records
        wanted = ~F.col("topic").isin(list(by_topic))
        for topic, starts in by_topic.items():
            later = ~F.col("partition").isin(list(starts))
            for partition, offset in starts.items():
                later |= (F.col("partition") == partition) & (F.col("offset") >= offset)
            wanted |= (F.col("topic") == topic) & later
        return records.where(wanted)


@dataclass
class TopicSink:
    """Where published messages go: a Kafka topic, or a folder of files.

    ``publish`` writes ``topic``, ``key`` and ``value`` columns. A failed
    write raises, which fails the micro-batch so that a restart replays it.
    For a folder, each call writes its own sub-folder with overwrite, so a
    replayed batch is not published twice; Kafka itself may still see a
    retried message twice.
    """

    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        out = messages.select("topic", "key", "value")
        if self.format == "kafka":
            out.write.format("kafka").options(**self.options).save()
        else:
            out.write.mode("overwrite").format(self.format).options(**self.options) \
                .save(f"{self.path}/batch={batch_name}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Messages published to a folder (for checks and replays)."""
        return spark.read.format(self.format).load(self.path).select("topic", "key", "value")
