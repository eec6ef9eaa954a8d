"""A keyed table kept as a log of versioned writes.

Each write lands in its own folder and is written with overwrite, so
repeating a write is a no-op. A scan returns, for every key, the row with the
greatest version. Numbered writes (micro-batches) are merged as they come in,
so their folders do not pile up.

A database with native upserts (such as the Cassandra connector) can be used
instead by passing its format and options; its table holds the key, version
and value columns. Every row is sent with its write time, by which the database
itself keeps the newer of two rows, so a write reads nothing of the table
however large it is. Rows of one write with equal times are settled before they
are sent; between writes the database settles equal times by its own rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poststream.operators.keyed import latest_per_key


@dataclass
class KeyedTable:
    """A table with primary key ``keys``; ``version`` orders writes to a key.

    ``merge_every`` numbered writes are merged into one. ``write_time`` is the
    option by which a database's data source learns the column with each row's
    write time, in microseconds; None if it has none. Then the rows held are read
    to leave out older ones, which takes a scan of the table for every write.
    """

    path: str | None
    keys: list[str]
    version: list[str]
    values: list[str]
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    merge_every: int = 32
    write_time: str | None = "writetime"

    @property
    def is_log(self) -> bool:
        return self.format == "parquet"

    @property
    def columns(self) -> list[str]:
        return self.keys + self.version + self.values

    def write(self, rows: DataFrame, write: str | int) -> None:
        """Write ``rows`` (keys, version and value columns) as one write.

        ``write`` names it; numbers must follow each other from 0, as those of
        a stream's micro-batches do.
        """
        rows = rows.select(*self.columns)
        if not self.is_log:
            self._upsert(rows)
        elif isinstance(write, int):
            self._write_numbered(rows, write)
        else:
            rows.write.mode("overwrite").parquet(f"{self.path}/write={write}")

    def _upsert(self, rows: DataFrame) -> None:
        """Send the newest row of each key to the database."""
        newest = latest_per_key(rows, self.keys, self.version, self.values)
        options = dict(self.options)
        if self.write_time:
            time = F.col(self.version[0])
            if rows.schema[self.version[0]].dataType == T.TimestampType():
                time = F.unix_micros(time)
            newest = newest.withColumn("write_time", time.cast("long"))
            options[self.write_time] = "write_time"
        else:
            newest = self._newer(newest)
        newest.write.format(self.format).options(**options).mode("append").save()

    def _newer(self, newest: DataFrame) -> DataFrame:
        """The rows that are not older than what the database holds."""
        held = self.scan(newest.sparkSession, with_version=True).select(
            *self.keys, F.struct(*self.version).alias("_held"))
        return (newest.join(held, self.keys, "left")
                .where(F.col("_held").isNull() | (F.struct(*self.version) >= F.col("_held")))
                .select(*self.columns))

    def _folder(self, level: int, number: int) -> str:
        return f"{self.path}/write=level{level}-{number % (2 * self.merge_every)}"

    def _write_numbered(self, rows: DataFrame, number: int) -> None:
        """Write, then merge each full group of folders into one of the next level.

        A merged folder is overwritten only after another whole group was
        written. Until then scans read its rows twice, which changes nothing,
        and a scan under way can finish. Replaying a write finds all folders
        that it merges as they were.
        """
        rows.write.mode("overwrite").parquet(self._folder(0, number))
        level = 0
        while number % self.merge_every == self.merge_every - 1:
            group = range(number - self.merge_every + 1, number + 1)
            merged = rows.sparkSession.read.schema(rows.schema).parquet(
                *[self._folder(level, n) for n in group])
            level, number = level + 1, number // self.merge_every
            (latest_per_key(merged, self.keys, self.version, self.values)
             .write.mode("overwrite").parquet(self._folder(level, number)))

    def scan(self, spark: SparkSession, with_version: bool = False) -> DataFrame:
        """Every key of the table with its latest values (a distributed scan)."""
        cols = self.keys + (self.version if with_version else []) + self.values
        if not self.is_log:
            return spark.read.format(self.format).options(**self.options).load().select(*cols)
        log = spark.read.parquet(self.path)
        return latest_per_key(log, self.keys, self.version, self.values).select(*cols)
