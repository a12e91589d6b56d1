"""Typed views of the topic logs, shared by the jobs.

Each function reads one log with its fixed schema and decodes the payload.
Undecodable records are split off as a quarantine instead of stopping the
job.  Functions return rows before de-duplication when callers still filter
them, so that the de-duplicating shuffle carries as few rows and columns as
possible; ``distinct_records`` is applied where stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codecs import (decode_alert, decode_int32, decode_quantity,
                                       int32_length_ok)
from eventide.operators.transforms import drop_null_keys_and_values, project_value
from eventide.sources.logs import BINARY_LOG, TEXT_LOG, distinct_records, read_log

SURVEY_VOTES = "survey_votes"
FLAVOR_CHOICES = "flavor_choices"
PRICE_ALERTS = "price_alerts"
QUANTITY_EVENTS = "quantity_events"
METRIC_EVENTS = "metric_events"
METRICS_ONE = "metrics_one"
METRICS_TWO = "metrics_two"

ALERT_COLUMNS = ["key", "name", "change", "up", "price", "alert_time", "ts",
                 "partition", "seq"]


def text_log(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_log(spark, folder, table, TEXT_LOG)


def binary_log(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_log(spark, folder, table, BINARY_LOG)


# Integer logs -------------------------------------------------------------

def decode_metrics(raw: DataFrame) -> DataFrame:
    """Four-byte values as ``metric``; wrong-length values are left out."""
    return (raw.where(int32_length_ok("value"))
               .select("key", decode_int32("value").alias("metric"), "ts",
                       "partition", "seq"))


def metric_readings(spark: SparkSession, folder: str, table: str = METRIC_EVENTS,
                    distinct: bool = True) -> DataFrame:
    """Decoded readings that windows count: key and metric present, each record once.

    Columns ``key, value, ts, partition, seq`` with the metric as ``value``.
    With ``distinct`` false, repeated records are left for an operator that
    drops them within its own shuffle.
    """
    decoded = decode_metrics(binary_log(spark, folder, table))
    kept = drop_null_keys_and_values(decoded.withColumnRenamed("metric", "value"))
    return distinct_records(kept) if distinct else kept


def metric_side(spark: SparkSession, folder: str, table: str,
                keep_null_values: bool, distinct: bool = True) -> DataFrame:
    """One metric topic as ``key, value, ts, partition, seq``; null keys dropped.

    With ``distinct`` false, repeated records are left for an operator that
    drops them within its own shuffle.
    """
    decoded = decode_metrics(binary_log(spark, folder, table))
    kept = decoded.where(F.col("key").isNotNull())
    if not keep_null_values:
        kept = kept.where(F.col("metric").isNotNull())
    kept = kept.withColumnRenamed("metric", "value")
    return distinct_records(kept) if distinct else kept


# JSON logs ----------------------------------------------------------------

def decode_alerts(raw: DataFrame) -> DataFrame:
    """Alerts decoded, with ``_ok`` false for undecodable records."""
    d = raw.select("key", "ts", "partition", "seq", "value",
                   decode_alert("value").alias("_d"))
    return d.select("key", "_d.alert.*", "ts", "partition", "seq",
                    F.col("_d.ok").alias("_ok"), "value")


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable alerts (not yet de-duplicated), in the typed alert columns."""
    return decode_alerts(binary_log(spark, folder, PRICE_ALERTS)).where("_ok") \
        .select(*ALERT_COLUMNS)


QUANTITY_COLUMNS = ["key", "product", "quantity", "payload_timestamp", "ts",
                    "partition", "seq"]


def decode_quantities(raw: DataFrame) -> DataFrame:
    d = raw.select("key", "ts", "partition", "seq", "value",
                   decode_quantity("value").alias("_d"))
    return d.select("key", "_d.event.*", "ts", "partition", "seq",
                    F.col("_d.ok").alias("_ok"), F.col("value").isNull().alias("_null"),
                    "value")


def quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable quantity events (not yet de-duplicated)."""
    return decode_quantities(binary_log(spark, folder, QUANTITY_EVENTS)).where("_ok") \
        .select(*QUANTITY_COLUMNS)


def quantity_readings(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    """Quantities that windows count, as ``key, value, ts, partition, seq``.

    Records with a null key or a null (or literal-null) payload are skipped.
    The payload's own time is ignored: events are timed by record time.
    """
    q = quantities(spark, folder).select(
        "key", F.struct("product", "quantity", "payload_timestamp").alias("value"),
        "ts", "partition", "seq")
    q = drop_null_keys_and_values(project_value(q, "quantity"))
    return distinct_records(q) if distinct else q


# Expected-result SQL (DuckDB): the decoded logs, stated with DuckDB's own JSON and
# blob functions rather than Spark's, as tests of the decoders above.

_INT32_SQL = """CASE WHEN octet_length(value) = 4 THEN
  (CASE WHEN ('0x' || hex(value))::BIGINT >= 2147483648
        THEN ('0x' || hex(value))::BIGINT - 4294967296
        ELSE ('0x' || hex(value))::BIGINT END)::INTEGER END"""


def decoded_metrics_sql(table: str) -> str:
    """Typed readings of an integer log: null or four-byte values, each record once."""
    return f"""
SELECT DISTINCT key, {_INT32_SQL} AS metric, ts, partition, seq
FROM {table}
WHERE value IS NULL OR octet_length(value) = 4
"""


DECODED_METRIC_EVENTS_SQL = decoded_metrics_sql(METRIC_EVENTS)

METRIC_READINGS_SQL = f"""
SELECT key, metric AS value, ts, partition, seq, epoch_us(ts) // 1000 AS t
FROM ({DECODED_METRIC_EVENTS_SQL}) d
WHERE key IS NOT NULL AND metric IS NOT NULL
"""

_INTEGER = "'-?[0-9]+'"
_NUMBER = r"'-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?'"
_LOCAL_TIME = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?'"


def _json_field(name: str) -> str:
    return (f"CASE WHEN json_valid(txt) THEN json_type(txt, '$.{name}') END AS t_{name}, "
            f"CASE WHEN json_valid(txt) THEN trim(json_extract_string(txt, '$.{name}')) END "
            f"AS s_{name}")


def _missing(name: str) -> str:
    return f"(t_{name} IS NULL OR t_{name} = 'NULL')"


def _cut(name: str, sql_type: str) -> str:
    """An integer field's value; a bare number's fraction is cut towards zero."""
    return (f"CASE WHEN t_{name} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s_{name} AS DOUBLE)) "
            f"AS {sql_type}) ELSE TRY_CAST(s_{name} AS {sql_type}) END")


def _int_ok(name: str, sql_type: str) -> str:
    return (f"({_missing(name)} OR ((t_{name} = 'DOUBLE' OR regexp_full_match(s_{name}, {_INTEGER})) "
            f"AND {_cut(name, sql_type)} IS NOT NULL))")


def _int_value(name: str, sql_type: str) -> str:
    return f"CASE WHEN {_missing(name)} THEN 0 ELSE {_cut(name, sql_type)} END"


DECODED_ALERTS_SQL = f"""
WITH raw AS (
  SELECT DISTINCT key, value, ts, partition, seq FROM {PRICE_ALERTS}
), parsed AS (
  SELECT key, ts, partition, seq, txt,
         txt IS NULL OR trim(txt) = 'null' AS is_null,
         coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT'
                  AND list_has_all(['name', 'change', 'up', 'price', 'timestamp'],
                                   json_keys(txt)) END, false) AS shaped,
         CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.name') END AS j_name,
         {_json_field('change')}, {_json_field('up')}, {_json_field('price')},
         {_json_field('timestamp')}
  FROM (SELECT *, decode(value) AS txt FROM raw)
), typed AS (
  SELECT *,
    shaped AND coalesce(CASE WHEN json_valid(txt) THEN json_type(txt, '$.name') END
               NOT IN ('OBJECT', 'ARRAY'), true)
      AND {_int_ok('change', 'INTEGER')}
      AND ({_missing('up')} OR lower(s_up) IN ('true', 'false'))
      AND ({_missing('price')} OR (regexp_full_match(s_price, {_NUMBER})
                                   AND TRY_CAST(s_price AS DOUBLE) IS NOT NULL))
      AND ({_missing('timestamp')} OR (regexp_full_match(s_timestamp, {_LOCAL_TIME})
                                       AND TRY_CAST(s_timestamp AS TIMESTAMP) IS NOT NULL))
      AS decodable
  FROM parsed
)
SELECT key,
  CASE WHEN NOT is_null THEN j_name END AS name,
  CASE WHEN NOT is_null THEN {_int_value('change', 'INTEGER')} END AS change,
  CASE WHEN NOT is_null THEN coalesce(lower(s_up) = 'true', false) END AS up,
  CASE WHEN NOT is_null THEN coalesce(TRY_CAST(s_price AS DOUBLE), 0.0) END AS price,
  CASE WHEN NOT is_null THEN TRY_CAST(s_timestamp AS TIMESTAMP) END AS alert_time,
  ts, partition, seq
FROM typed
WHERE is_null OR decodable
"""

DECODED_QUANTITIES_SQL = f"""
WITH raw AS (
  SELECT DISTINCT key, value, ts, partition, seq FROM {QUANTITY_EVENTS}
), parsed AS (
  SELECT key, ts, partition, seq, txt,
         txt IS NULL OR trim(txt) = 'null' AS is_null,
         coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT'
                  AND list_has_all(['product', 'quantity', 'timestamp'], json_keys(txt)) END,
                  false) AS shaped,
         CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.product') END
           AS j_product,
         {_json_field('quantity')}, {_json_field('timestamp')}
  FROM (SELECT *, decode(value) AS txt FROM raw)
)
SELECT key,
  CASE WHEN NOT is_null THEN j_product END AS product,
  CASE WHEN NOT is_null THEN {_int_value('quantity', 'INTEGER')} END AS quantity,
  CASE WHEN NOT is_null THEN {_int_value('timestamp', 'BIGINT')} END AS payload_timestamp,
  ts, partition, seq
FROM parsed
WHERE is_null OR (shaped AND coalesce(CASE WHEN json_valid(txt)
                    THEN json_type(txt, '$.product') END NOT IN ('OBJECT', 'ARRAY'), true)
                  AND {_int_ok('quantity', 'INTEGER')}
                  AND {_int_ok('timestamp', 'BIGINT')})
"""

QUANTITY_READINGS_SQL = f"""
SELECT key, quantity AS value, ts, partition, seq, epoch_us(ts) // 1000 AS t
FROM ({DECODED_QUANTITIES_SQL}) d
WHERE key IS NOT NULL AND quantity IS NOT NULL
"""
