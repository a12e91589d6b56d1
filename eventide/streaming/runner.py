"""Running streaming queries and reading back what they produced.

Two sinks cover the jobs:

* :func:`append_stream` writes an append-only result with Spark's file sink,
  which commits each micro-batch exactly once: a restart from the
  checkpoint never writes a row twice.
* :func:`changelog_stream` writes an updating table as its changelog: every
  micro-batch's updated rows are appended with their batch id.  A replayed
  batch re-emits the same updates, so the table's state, the last emitted
  row per key, does not change.  :func:`latest_state` reads that state.

By default a query processes everything available and stops
(``availableNow``), which suits scheduled runs; pass another trigger to
keep it running.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def append_stream(df: DataFrame, out_dir: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append a streaming result to a Parquet folder, exactly once per row."""
    return (df.writeStream.format("parquet")
              .outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or AVAILABLE_NOW))
              .start(out_dir))


def changelog_stream(df: DataFrame, out_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's updated rows, tagged with ``batch_id``.

    Rows also carry ``processed_at``, the micro-batch's processing time, for
    logs and lineage; it is not part of the table's state.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
             .withColumn("processed_at", F.current_timestamp()) \
             .write.mode("append").parquet(out_dir)

    return (df.writeStream.outputMode("update")
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or AVAILABLE_NOW))
              .start())


def finish(query: StreamingQuery) -> None:
    """Wait for a bounded run to end; raise if the query failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def latest_state(spark: SparkSession, out_dir: str, keys: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """The state of an updating table: the last emitted row per key."""
    changes = spark.read.parquet(out_dir)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (changes.withColumn("_rank", F.row_number().over(w))
                   .where(F.col("_rank") == 1).select(*columns))


def folders(base: str) -> tuple[str, str]:
    """Output and checkpoint folders of one streaming job."""
    return posixpath.join(base, "out"), posixpath.join(base, "_checkpoint")
