"""Decode and export jobs: logs to typed tables, typed rows back to logs.

Decode jobs write two tables: the typed rows and a quarantine of records
that could not be decoded (a wrong-length integer, JSON that does not fit
the payload schema).  A bad record is set aside once and the job carries on.
Both come from one pass and one write, partitioned by outcome.  Each run
writes to a fresh folder, so no earlier output is ever replaced.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codecs import decode_int32, encode_alert, encode_int32, int32_length_ok
from eventide.plans.inputs import (ALERT_COLUMNS, DECODED_ALERTS_SQL,
                                   DECODED_METRIC_EVENTS_SQL, DECODED_QUANTITIES_SQL,
                                   METRIC_EVENTS, METRICS_ONE, METRICS_TWO, PRICE_ALERTS,
                                   QUANTITY_COLUMNS, QUANTITY_EVENTS, binary_log, decode_alerts,
                                   decode_metrics, decode_quantities, decoded_metrics_sql)
from eventide.session import job_folder
from eventide.sources.logs import distinct_records, write_keyed_log

TYPED = "typed"
QUARANTINE = "quarantine"


def run_folder(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for one run of ``job`` over ``source``."""
    return posixpath.join(job_folder(spark, job, source), f"run-{uuid.uuid4().hex}")


def write_decoded(rows: DataFrame, folder: str) -> None:
    """Write decoded rows once, partitioned by ``outcome`` (typed or quarantine).

    One scan, one parse and one de-duplicating shuffle serve both tables;
    the two are the sub-folders ``outcome=typed`` and ``outcome=quarantine``.
    """
    distinct_records(rows).write.mode("errorifexists").partitionBy("outcome").parquet(folder)


def read_outcome(spark: SparkSession, folder: str, outcome: str,
                 columns: list[str]) -> DataFrame:
    """One of the two tables written by :func:`write_decoded`."""
    return spark.read.parquet(folder).where(F.col("outcome") == outcome).select(*columns)


def _outcome(ok) -> object:
    return F.when(ok, F.lit(TYPED)).otherwise(F.lit(QUARANTINE)).alias("outcome")


# Integer logs ---------------------------------------------------------------

METRIC_COLUMNS = ["key", "metric", "ts", "partition", "seq"]
METRIC_QUARANTINE_COLUMNS = ["partition", "seq", "length"]


def metric_outcomes(raw: DataFrame) -> DataFrame:
    """Each record decoded, or set aside with its byte length when not four bytes."""
    ok = int32_length_ok("value")
    return raw.select("key", decode_int32("value").alias("metric"), "ts", "partition", "seq",
                      F.when(~ok, F.octet_length("value")).alias("length"), _outcome(ok))


def metric_table(raw: DataFrame) -> DataFrame:
    """Typed readings: every record whose value is null or four bytes, once."""
    return distinct_records(decode_metrics(raw))


def decode_metric_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the integer log into a typed table and a quarantine; returns the table."""
    out = run_folder(spark, "decode_metric_events", folder)
    write_decoded(metric_outcomes(binary_log(spark, folder, METRIC_EVENTS)), out)
    return read_outcome(spark, out, TYPED, METRIC_COLUMNS)


def decode_metric_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Decode both metric topics into one side-marked table and a quarantine."""
    one = metric_outcomes(binary_log(spark, folder, METRICS_ONE)).withColumn("side", F.lit(1))
    two = metric_outcomes(binary_log(spark, folder, METRICS_TWO)).withColumn("side", F.lit(2))
    out = run_folder(spark, "decode_metric_pairs", folder)
    write_decoded(one.unionByName(two), out)
    return read_outcome(spark, out, TYPED, ["side", *METRIC_COLUMNS])


def encoded_metrics(raw: DataFrame) -> DataFrame:
    """Typed readings written back as four-byte big-endian payloads."""
    return metric_table(raw).select("key", encode_int32("metric").alias("payload"),
                                    "partition", "seq")


def encode_metric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Export decoded readings back to four-byte records."""
    return encoded_metrics(binary_log(spark, folder, METRIC_EVENTS))


# JSON logs ------------------------------------------------------------------

def alert_outcomes(raw: DataFrame) -> DataFrame:
    """Each alert decoded, or set aside with its raw text when undecodable."""
    d = decode_alerts(raw)
    return d.select(*ALERT_COLUMNS,
                    F.when(~F.col("_ok"), F.col("value").cast("string")).alias("raw"),
                    _outcome(F.col("_ok")))


def alert_table(raw: DataFrame) -> DataFrame:
    """Typed alerts: every decodable record once; null payloads give null fields."""
    return distinct_records(decode_alerts(raw).where("_ok").select(*ALERT_COLUMNS))


def decode_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the alert log into typed rows and a quarantine with raw text."""
    out = run_folder(spark, "decode_price_alerts", folder)
    write_decoded(alert_outcomes(binary_log(spark, folder, PRICE_ALERTS)), out)
    return read_outcome(spark, out, TYPED, ALERT_COLUMNS)


def quantity_outcomes(raw: DataFrame) -> DataFrame:
    d = decode_quantities(raw)
    return d.select(*QUANTITY_COLUMNS,
                    F.when(~F.col("_ok"), F.col("value").cast("string")).alias("raw"),
                    _outcome(F.col("_ok")))


def decode_quantity_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the quantity log into typed rows and a quarantine with raw text."""
    out = run_folder(spark, "decode_quantity_events", folder)
    write_decoded(quantity_outcomes(binary_log(spark, folder, QUANTITY_EVENTS)), out)
    return read_outcome(spark, out, TYPED, QUANTITY_COLUMNS)


def encoded_alerts(typed: DataFrame) -> DataFrame:
    """Alerts as keyed UTF-8 JSON; alerts whose fields are all null are left out."""
    all_null = (F.col("name").isNull() & F.col("change").isNull() & F.col("up").isNull()
                & F.col("price").isNull() & F.col("alert_time").isNull())
    present = typed.where(~all_null)
    return present.select("key", encode_alert("name", "change", "up", "price",
                                              "alert_time").alias("payload"),
                          "partition", "seq")


def encode_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Export decoded alerts back to keyed JSON records."""
    return encoded_alerts(alert_table(binary_log(spark, folder, PRICE_ALERTS)))


def alerts_by_name(typed: DataFrame) -> DataFrame:
    """Decoded alerts re-keyed by their ``name``, ready to publish."""
    named = typed.where(F.col("name").isNotNull())
    return named.select(F.col("name").alias("key"),
                        encode_alert("name", "change", "up", "price", "alert_time")
                        .alias("value"),
                        "ts", F.col("partition").alias("source_partition"),
                        F.col("seq").alias("source_seq"))


def republish_alerts_by_name(spark: SparkSession, folder: str,
                             partitions: int = 12) -> DataFrame:
    """Publish decoded alerts as a new log keyed by name; returns the written log.

    The log is hash-partitioned by key, so a name's alerts share one output
    partition, written in input arrival order.
    """
    typed = alert_table(binary_log(spark, folder, PRICE_ALERTS))
    out = posixpath.join(run_folder(spark, "republish_alerts_by_name", folder), "log")
    write_keyed_log(alerts_by_name(typed), out, partitions)
    return spark.read.parquet(out).select("key", "value", "ts", "source_partition",
                                          "source_seq")


# Expected-result SQL (DuckDB), as tests of the jobs above.
DECODE_METRIC_EVENTS_SQL = DECODED_METRIC_EVENTS_SQL

DECODE_METRIC_PAIRS_SQL = f"""
SELECT 1 AS side, * FROM ({decoded_metrics_sql(METRICS_ONE)}) a
UNION ALL
SELECT 2 AS side, * FROM ({decoded_metrics_sql(METRICS_TWO)}) b
"""

# The exported payload is the record's original value bytes.
ENCODE_METRIC_VALUES_SQL = f"""
SELECT DISTINCT key, value AS payload, partition, seq
FROM {METRIC_EVENTS}
WHERE value IS NULL OR octet_length(value) = 4
"""

DECODE_PRICE_ALERTS_SQL = DECODED_ALERTS_SQL

DECODE_QUANTITY_EVENTS_SQL = DECODED_QUANTITIES_SQL
