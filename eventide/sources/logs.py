"""Topic logs stored as Parquet: reading, record identity and ingest.

A topic log has five columns: ``key`` (string), ``value`` (string or
binary; a null value is a tombstone when the log is read as a table),
``ts`` (record time), ``partition`` (source partition) and ``seq`` (the
offset within the partition).  ``(partition, seq)`` identifies a record:
re-deliveries repeat it as an exact copy, so every job counts a record once.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources import snapshots

RECORD_ID = ["partition", "seq"]


def log_schema(value_type: T.DataType = T.StringType()) -> T.StructType:
    """The fixed schema of a topic log with the given payload type."""
    return T.StructType([
        T.StructField("key", T.StringType(), True),
        T.StructField("value", value_type, True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("seq", T.LongType(), True),
    ])


TEXT_LOG = log_schema(T.StringType())
BINARY_LOG = log_schema(T.BinaryType())


def table_path(folder: str, table: str) -> str:
    return posixpath.join(folder, f"{table}.parquet")


def read_log(spark: SparkSession, folder: str, table: str,
             schema: T.StructType = TEXT_LOG) -> DataFrame:
    """Read one topic log from ``folder`` with an explicit schema (no inference).

    The log is a Parquet file, a folder of them, or a table that a stream keeps there
    (:mod:`eventide.sources.records`), of which only committed batches are read.
    """
    path = table_path(folder, table)
    stored = [part.path for part in snapshots.committed(spark, path)]
    return spark.read.schema(schema).parquet(*stored or [path])


def read_log_stream(spark: SparkSession, folder: str, table: str,
                    schema: T.StructType = TEXT_LOG,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic log as a stream.

    ``folder`` holds the log as ``<table>.parquet`` or as a directory of that
    name with several Parquet files (new files are new slices of the log).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, table)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep each record ``(partition, seq)`` once.

    Re-deliveries are exact copies, so whole-row ``distinct`` keeps each
    record once, provided the columns include ``partition`` and ``seq``.
    It plans as a hash aggregate on the row with no aggregate functions:
    partial on each task before the shuffle, hashed on the whole row so it
    spreads evenly whatever the key skew, and later filters on any column
    are pushed below it.  Place it after row-local filters and projections,
    so the shuffle carries only the needed rows and columns.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns {missing} are missing")
    return df.distinct()


def distinct_records_stream(df: DataFrame, horizon: str = "24 hours") -> DataFrame:
    """Streaming form of :func:`distinct_records`.

    A copy that arrives within ``horizon`` of the original's record time is
    dropped; the de-duplication state is evicted after that, so it stays
    bounded by the horizon rather than by the whole log.
    """
    return (df.withWatermark("ts", horizon)
              .dropDuplicatesWithinWatermark(RECORD_ID))


def from_kafka(df: DataFrame, value_type: T.DataType = T.BinaryType()) -> DataFrame:
    """One topic's rows in a Kafka source's own columns as a log, in batch or as a stream.

    ``offset`` becomes ``seq`` and ``timestamp`` ``ts``; keys, which Kafka holds as
    bytes, are read as text, and so are values if ``value_type`` says so.
    """
    return df.select(F.col("key").cast("string"), F.col("value").cast(value_type),
                     F.col("timestamp").alias("ts"), F.col("partition").cast("int"),
                     F.col("offset").cast("long").alias("seq"))


def write_keyed_log(df: DataFrame, out_dir: str, partitions: int,
                    key: str = "key",
                    order: tuple[str, ...] = ("source_partition", "source_seq")) -> None:
    """Publish rows as a keyed log folder.

    Rows are hash-partitioned by key into ``partitions`` output partitions, so
    all records of a key land in one.  Each output partition is a sub-folder
    ``partition=<n>``.  Rows are dealt to tasks by ranges of partition and
    ``order``, so a large partition is many files, each in order and all of
    one file's rows before those of the next.
    """
    target = F.pmod(F.hash(F.col(key)), F.lit(partitions))
    (df.withColumn("partition", target)
       .repartitionByRange("partition", *order)
       .sortWithinPartitions("partition", *order)
       .write.mode("errorifexists")
       .partitionBy("partition")
       .parquet(out_dir))
