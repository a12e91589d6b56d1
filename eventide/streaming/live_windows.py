"""Windowed sums of a stream whose windows close by each source partition's own time.

Spark's watermark is one time for all partitions, and moves between batches only.  Here a
reading is stamped on arrival with its partition's stream time, the largest time seen in the
partition up to its offset; the latest time of each partition is carried from batch to batch
in a table of one row per partition.  The stamped readings are kept in a table of records, so
which windows a reading still counts in does not depend on how the log was cut into batches.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.windows import with_stream_time
from eventide.sources import snapshots
from eventide.sources.records import add_records, read_records
from eventide.streaming.runner import AVAILABLE_NOW, finish

TIMES = T.StructType([T.StructField("partition", T.IntegerType()),
                      T.StructField("latest", T.TimestampType())])


def timed_readings(readings: DataFrame, base: str, trigger: dict | None = None) -> DataFrame:
    """Keep a stream of ``key, value, ts, partition, seq`` below ``base`` with its ``stream_time``.

    Batches must bring a partition's records in the order of their offsets, as a log does;
    repeats may come at any time.  Returns the table of all readings kept so far.
    """
    spark = readings.sparkSession
    finish(readings.writeStream.foreachBatch(lambda batch, n: _stamp(batch, n, base))
           .option("checkpointLocation", posixpath.join(base, "_checkpoint"))
           .trigger(**(trigger or AVAILABLE_NOW)).start())
    schema = T.StructType([*readings.schema.fields, T.StructField("stream_time", T.TimestampType())])
    return read_records(spark, posixpath.join(base, "readings"), schema)


def _stamp(batch: DataFrame, batch_id: int, base: str) -> None:
    spark, times = batch.sparkSession, posixpath.join(base, "times")
    last = snapshots.newest(spark, times)
    if last and last.n >= batch_id:
        return
    batch = batch.persist()
    before = spark.read.schema(TIMES).parquet(last.path) if last \
        else spark.createDataFrame([], TIMES)
    timed = with_stream_time(batch, distinct_rows=True).join(before, "partition", "left")
    timed = timed.withColumn("stream_time", F.greatest("stream_time", "latest"))
    add_records(timed.select(*batch.columns, "stream_time"), batch_id,
                posixpath.join(base, "readings"))
    # Committed last: a batch that failed before this stamps its readings alike when it runs again.
    latest = before.unionByName(batch.select("partition", F.col("ts").alias("latest")))
    snapshots.commit_as(spark, times, batch_id,
                        latest.groupBy("partition").agg(F.max("latest").alias("latest")))
    batch.unpersist()
