"""Starting, running and reading back streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``trigger`` is a processing-time interval such as ``"2 seconds"``; with
    None the query processes everything available and then stops, which is
    how a scheduled incremental job runs.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def await_done(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a query to end and re-raise its failure, if any."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a dataset of format ``fmt`` can be read at ``path``.

    A missing path is found with one file-system call. A text dataset
    needs nothing more; for other formats the folder must also hold data
    files, which is checked by resolving the schema (a listing).
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return False
    if fmt == "text":
        return True
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except Exception as err:
        said = str(err).upper().replace("_", " ")
        if any(m in said for m in ("PATH NOT FOUND", "DOES NOT EXIST", "UNABLE TO INFER SCHEMA")):
            return False
        raise


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet dataset at ``path``, or an empty one when nothing was
    written there yet (a stream that received no rows)."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def write_epoch(df: DataFrame, path: str, epoch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's output to its own folder.

    The folder is overwritten, so a batch replayed after a failure replaces
    its earlier partial output instead of adding to it.
    """
    df.write.mode("overwrite").format(fmt).save(f"{path}/epoch={epoch_id}")
