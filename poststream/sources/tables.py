"""Reading named Parquet tables from a folder, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.schemas import TABLE_SCHEMAS
from poststream.session import prepare_session


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and column choices made
    later are pushed into the Parquet scan by the optimizer. The session is
    prepared for the operators on JSON."""
    prepare_session(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      schema=None, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as an unbounded stream.

    The schema is declared, never inferred: it defaults to the table's entry
    in :data:`poststream.schemas.TABLE_SCHEMAS`, and a table without one is
    refused. A table may be one file or a folder of part files; part files
    added to the folder later are processed by later triggers.
    """
    prepare_session(spark)
    schema = schema if schema is not None else TABLE_SCHEMAS.get(name)
    if schema is None:
        raise ValueError(f"no declared schema for streamed table {name!r}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hpath) and files.getFileStatus(hpath).isDirectory()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Make sure CPU-heavy work on ``df`` can use every core.

    A large table is scanned in many splits and is returned unchanged. A
    small one stored as a single row group arrives as one partition; it is
    dealt round-robin over ``min_partitions`` (default: the cluster's
    parallelism) before per-row work such as parsing or featurizing.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
