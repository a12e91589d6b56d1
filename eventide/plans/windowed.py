"""Windowed sums of integer readings and of product quantities.

Readings come from the four-byte integer log, quantities from the JSON
quantity log; both are timed by record time, in whole milliseconds.  The
window modes are:

* ``TM`` tumbling windows of 5 s;
* ``HP`` hopping windows of 5 s every 2 s (with the hop set equal to the
  size, the hop is void and the windows tumble);
* ``SL`` record-anchored sliding windows of 5 s, closed at both ends.

Sums are 64-bit, so no reading can wrap around.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.operators.transforms import event_time_from_record
from eventide.plans.inputs import (DECODED_QUANTITIES_SQL, METRIC_EVENTS, METRIC_READINGS_SQL,
                                   QUANTITY_EVENTS, QUANTITY_READINGS_SQL, binary_log,
                                   metric_readings, quantities, quantity_readings)
from eventide.session import written
from eventide.sources.logs import distinct_records

# Window size, intended hop and sliding grace of the stream apps, in ms.
WINDOW_MS = 5_000
HOP_MS = 2_000
SLIDING_GRACE_MS = 500

MODES = ("TM", "HP", "SL")
ENCODINGS = ("int", "json")
LOGS = {"int": METRIC_EVENTS, "json": QUANTITY_EVENTS}

#: Readings whose windows one task holds.
READINGS_A_TASK = 1 << 17


def window_tasks(spark: SparkSession, folder: str, table: str = METRIC_EVENTS) -> int:
    """How many tasks the windows of a log's readings are dealt to.

    Counts the log's records, of which Parquet files keep the number.
    """
    return 1 + binary_log(spark, folder, table).count() // READINGS_A_TASK


def windowed_sum(readings: DataFrame, mode: str, hop_ms: int = HOP_MS,
                 size_ms: int = WINDOW_MS, tasks: int | None = None) -> DataFrame:
    """Sum ``readings`` per key and window in the given mode."""
    if mode == "TM":
        return windows.window_sum(readings, size_ms, tasks=tasks)
    if mode == "HP":
        return windows.window_sum(readings, size_ms, hop_ms, tasks=tasks)
    if mode == "SL":
        return windows.sliding_sum(readings, size_ms, tasks=tasks)
    raise ValueError(f"unknown window mode {mode!r}; expected one of {MODES}")


def readings_for(spark: SparkSession, folder: str, encoding: str) -> DataFrame:
    """The counted readings of the integer (``int``) or quantity (``json``) log."""
    if encoding == "int":
        return metric_readings(spark, folder)
    if encoding == "json":
        return quantity_readings(spark, folder)
    raise ValueError(f"unknown encoding {encoding!r}; expected one of {ENCODINGS}")


def windowed_sum_by_mode(spark: SparkSession, folder: str, mode: str = "TM",
                         encoding: str = "int", hop_ms: int = HOP_MS) -> DataFrame:
    """Run a windowed sum chosen by mode and encoding.

    The mode and encoding are checked before any data is read.
    """
    if mode not in MODES:
        raise ValueError(f"unknown window mode {mode!r}; expected one of {MODES}")
    if encoding not in ENCODINGS:
        raise ValueError(f"unknown encoding {encoding!r}; expected one of {ENCODINGS}")
    return windowed_sum(readings_for(spark, folder, encoding), mode, hop_ms,
                        tasks=window_tasks(spark, folder, LOGS[encoding]))


def tumbling_metric_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per device in 5 s tumbling windows."""
    return windowed_sum_by_mode(spark, folder, "TM")


def hopping_metric_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per device in 5 s windows every 2 s."""
    return windowed_sum_by_mode(spark, folder, "HP")


def hopping_metric_sum_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The hopping mode run with its hop lost: windows tumble every 5 s."""
    return windowed_sum_by_mode(spark, folder, "HP", hop_ms=WINDOW_MS)


def sliding_metric_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per device in record-anchored 5 s sliding windows."""
    return windowed_sum_by_mode(spark, folder, "SL")


def tumbling_quantity_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities per product in 5 s tumbling windows, by record time."""
    return windowed_sum_by_mode(spark, folder, "TM", "json")


def hopping_quantity_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities per product in 5 s windows every 2 s."""
    return windowed_sum_by_mode(spark, folder, "HP", "json")


def sliding_quantity_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities per product in record-anchored 5 s sliding windows."""
    return windowed_sum_by_mode(spark, folder, "SL", "json")


def tumbling_sum_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, its tumbling window's running sum."""
    return windows.window_changelog(metric_readings(spark, folder, distinct=False), WINDOW_MS,
                                    distinct_rows=True, tasks=window_tasks(spark, folder))


def hopping_sum_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, the running sum of each hopping window holding it."""
    return windows.window_changelog(metric_readings(spark, folder, distinct=False), WINDOW_MS,
                                    HOP_MS, distinct_rows=True, tasks=window_tasks(spark, folder))


def sliding_sum_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, every sliding window it updates or brings into being."""
    return windows.sliding_changelog(metric_readings(spark, folder), WINDOW_MS)


# Late data ------------------------------------------------------------------

def tumbling_sum_late_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling sums that leave out records arriving after their window closed."""
    return windows.late_aware_window_sum(metric_readings(spark, folder, distinct=False),
                                         WINDOW_MS, distinct_rows=True,
                                         tasks=window_tasks(spark, folder))


def hopping_sum_late_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Hopping sums that leave a late record out of each window already closed."""
    return windows.late_aware_window_sum(metric_readings(spark, folder, distinct=False),
                                         WINDOW_MS, HOP_MS, distinct_rows=True,
                                         tasks=window_tasks(spark, folder))


def sliding_sum_late_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding sums with 500 ms grace that leave out late records."""
    return windows.sliding_sum(metric_readings(spark, folder, distinct=False), WINDOW_MS,
                               grace_ms=SLIDING_GRACE_MS, distinct_rows=True,
                               tasks=window_tasks(spark, folder))


def late_aware_sum(readings: DataFrame, mode: str, distinct_rows: bool = False) -> DataFrame:
    """Sums in the given mode without late records; sliding windows have 500 ms of grace."""
    if mode == "SL":
        return windows.sliding_sum(readings, WINDOW_MS, grace_ms=SLIDING_GRACE_MS,
                                   distinct_rows=distinct_rows)
    if mode not in MODES:
        raise ValueError(f"unknown window mode {mode!r}; expected one of {MODES}")
    return windows.late_aware_window_sum(readings, WINDOW_MS, HOP_MS if mode == "HP" else None,
                                         distinct_rows=distinct_rows)


def late_quantity_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What late records cost each product: full sums beside those of a live job, in all modes.

    ``live_total`` is null for a window that only late records fill.
    """
    # Decoded once; six sums read it.
    readings = written(quantity_readings(spark, folder), "quantity-readings")
    window = ["key", "window_start", "window_end"]
    out = None
    for mode in MODES:
        full = windowed_sum(readings, mode).withColumnRenamed("total", "full_total")
        live = late_aware_sum(readings, mode).withColumnRenamed("total", "live_total")
        both = full.join(live, window, "left").select(
            F.lit(mode).alias("mode"), *window, "full_total", "live_total",
            (F.col("full_total") - F.coalesce("live_total", F.lit(0))).alias("missing"))
        out = both if out is None else out.unionByName(both)
    return out


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading left out of its tumbling window, with the stream time that closed it."""
    return windows.late_records(metric_readings(spark, folder, distinct=False), WINDOW_MS,
                                distinct_rows=True)


def quantity_tumbling_late_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling quantity sums that leave out late records."""
    return windows.late_aware_window_sum(quantity_readings(spark, folder, distinct=False),
                                         WINDOW_MS, distinct_rows=True,
                                         tasks=window_tasks(spark, folder, QUANTITY_EVENTS))


def quantity_hopping_late_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Hopping quantity sums that leave a late record out of each window already closed."""
    return windows.late_aware_window_sum(quantity_readings(spark, folder, distinct=False),
                                         WINDOW_MS, HOP_MS, distinct_rows=True,
                                         tasks=window_tasks(spark, folder, QUANTITY_EVENTS))


def quantity_sliding_late_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding quantity sums with 500 ms grace that leave out late records."""
    return windows.sliding_sum(quantity_readings(spark, folder, distinct=False), WINDOW_MS,
                               grace_ms=SLIDING_GRACE_MS, distinct_rows=True,
                               tasks=window_tasks(spark, folder, QUANTITY_EVENTS))


# Custom reducer -------------------------------------------------------------

def largest_reading(acc: Column, x: Column) -> Column:
    """A reducer that keeps the larger reading."""
    return F.greatest(acc, x)


def windowed_custom_reduce(spark: SparkSession, folder: str,
                           reducer: Callable[[Column, Column], Column] = largest_reading,
                           mode: str = "TM") -> DataFrame:
    """Reduce readings per device and window with a caller-supplied reducer."""
    if mode not in MODES:
        raise ValueError(f"unknown window mode {mode!r}; expected one of {MODES}")
    return windows.windowed_reduce(metric_readings(spark, folder), reducer, WINDOW_MS,
                                   HOP_MS if mode == "HP" else None, sliding=mode == "SL")


def sliding_metric_range(spark: SparkSession, folder: str,
                         lowest: windows.Reducer = F.least,
                         highest: windows.Reducer = F.greatest) -> DataFrame:
    """Lowest and highest reading per device in record-anchored 5 s sliding windows."""
    return windows.sliding_reduce(metric_readings(spark, folder),
                                  {"lowest": lowest, "highest": highest}, WINDOW_MS)


def stamped_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded quantity events timed by record time, the payload time overwritten.

    Events with a null payload (a null or literal-null value) have no payload
    to stamp and are left out.
    """
    q = quantities(spark, folder).select(
        "key", F.struct("product", "quantity", "payload_timestamp").alias("value"),
        "ts", "partition", "seq")
    q = distinct_records(q.where(F.col("value.quantity").isNotNull()))
    stamped = event_time_from_record(q, field="payload_timestamp")
    return stamped.select("key", "value.product", "value.quantity",
                          "value.payload_timestamp", F.col("ts").alias("event_time"),
                          "partition", "seq")


def stamp_quantity_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded quantity event with its event time stamped into the payload."""
    return stamped_quantities(spark, folder)




# Expected-result SQL (DuckDB), as tests of the jobs above.  Readings carry ``t``,
# their time in epoch milliseconds.

def tumbling_sum_sql(readings: str) -> str:
    """Tumbling sums by integer division of the time."""
    return f"""
SELECT key, epoch_ms(t - t % {WINDOW_MS}) AS window_start,
       epoch_ms(t - t % {WINDOW_MS} + {WINDOW_MS}) AS window_end,
       sum(value)::BIGINT AS total
FROM ({readings}) r
GROUP BY key, t - t % {WINDOW_MS}
"""


def hopping_sum_sql(readings: str) -> str:
    """Hopping sums: each reading tried against the three hops that can hold it."""
    return f"""
WITH w AS (
  SELECT key, value, (t // {HOP_MS} - i) * {HOP_MS} AS s, t
  FROM ({readings}) r CROSS JOIN range(3) AS k(i)
)
SELECT key, epoch_ms(s) AS window_start, epoch_ms(s + {WINDOW_MS}) AS window_end,
       sum(value)::BIGINT AS total
FROM w WHERE s <= t AND t < s + {WINDOW_MS}
GROUP BY key, s
"""


def sliding_sum_sql(readings: str) -> str:
    """Sliding sums: every candidate window end joined to the readings it holds."""
    return f"""
WITH r AS (SELECT * FROM ({readings}) x),
ends AS (
  SELECT DISTINCT key, t AS e FROM r
  UNION
  SELECT DISTINCT key, t + {WINDOW_MS} + 1 AS e FROM r
)
SELECT ends.key, epoch_ms(e - {WINDOW_MS}) AS window_start, epoch_ms(e) AS window_end,
       sum(r.value)::BIGINT AS total
FROM ends JOIN r ON r.key = ends.key AND r.t BETWEEN e - {WINDOW_MS} AND e
GROUP BY ends.key, e
"""


SLIDING_METRIC_RANGE_SQL = sliding_sum_sql(METRIC_READINGS_SQL).replace(
    "sum(r.value)::BIGINT AS total", "min(r.value) AS lowest, max(r.value) AS highest")
TUMBLING_METRIC_SUM_SQL = tumbling_sum_sql(METRIC_READINGS_SQL)
HOPPING_METRIC_SUM_SQL = hopping_sum_sql(METRIC_READINGS_SQL)
SLIDING_METRIC_SUM_SQL = sliding_sum_sql(METRIC_READINGS_SQL)
TUMBLING_QUANTITY_SUM_SQL = tumbling_sum_sql(QUANTITY_READINGS_SQL)
HOPPING_QUANTITY_SUM_SQL = hopping_sum_sql(QUANTITY_READINGS_SQL)
SLIDING_QUANTITY_SUM_SQL = sliding_sum_sql(QUANTITY_READINGS_SQL)

TUMBLING_SUM_CHANGELOG_SQL = f"""
WITH r AS (SELECT *, t - t % {WINDOW_MS} AS s FROM ({METRIC_READINGS_SQL}) x)
SELECT key, epoch_ms(s) AS window_start, epoch_ms(s + {WINDOW_MS}) AS window_end,
       partition, seq,
       sum(value) OVER (PARTITION BY key, s ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT
         AS running_total
FROM r
"""

HOPPING_SUM_CHANGELOG_SQL = f"""
WITH w AS (
  SELECT key, value, partition, seq, (t // {HOP_MS} - i) * {HOP_MS} AS s, t
  FROM ({METRIC_READINGS_SQL}) r CROSS JOIN range(3) AS k(i)
)
SELECT key, epoch_ms(s) AS window_start, epoch_ms(s + {WINDOW_MS}) AS window_end,
       partition, seq,
       sum(value) OVER (PARTITION BY key, s ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT
         AS running_total
FROM w WHERE s <= t AND t < s + {WINDOW_MS}
"""

# Stream time: the running maximum of the partition's record times by offset.
TIMED_READINGS_SQL = f"""
SELECT *, max(t) OVER (PARTITION BY partition ORDER BY seq ROWS UNBOUNDED PRECEDING) AS st
FROM ({METRIC_READINGS_SQL}) r
"""

TUMBLING_SUM_LATE_AWARE_SQL = f"""
SELECT key, epoch_ms(t - t % {WINDOW_MS}) AS window_start,
       epoch_ms(t - t % {WINDOW_MS} + {WINDOW_MS}) AS window_end, sum(value)::BIGINT AS total
FROM ({TIMED_READINGS_SQL}) r
WHERE t - t % {WINDOW_MS} + {WINDOW_MS} > st
GROUP BY key, t - t % {WINDOW_MS}
"""

HOPPING_SUM_LATE_AWARE_SQL = f"""
WITH w AS (
  SELECT key, value, st, (t // {HOP_MS} - i) * {HOP_MS} AS s, t
  FROM ({TIMED_READINGS_SQL}) r CROSS JOIN range(3) AS k(i)
)
SELECT key, epoch_ms(s) AS window_start, epoch_ms(s + {WINDOW_MS}) AS window_end,
       sum(value)::BIGINT AS total
FROM w WHERE s <= t AND t < s + {WINDOW_MS} AND s + {WINDOW_MS} > st
GROUP BY key, s
"""

LATE_RECORD_REPORT_SQL = f"""
SELECT key, partition, seq, ts, epoch_ms(t - t % {WINDOW_MS}) AS window_start,
       epoch_ms(st) AS stream_time, st - (t - t % {WINDOW_MS} + {WINDOW_MS}) AS lateness_ms
FROM ({TIMED_READINGS_SQL}) r
WHERE t - t % {WINDOW_MS} + {WINDOW_MS} <= st
"""

QUANTITY_TUMBLING_LATE_AWARE_SQL = f"""
WITH r AS (
  SELECT *, max(t) OVER (PARTITION BY partition ORDER BY seq ROWS UNBOUNDED PRECEDING) AS st
  FROM ({QUANTITY_READINGS_SQL}) x
)
SELECT key, epoch_ms(t - t % {WINDOW_MS}) AS window_start,
       epoch_ms(t - t % {WINDOW_MS} + {WINDOW_MS}) AS window_end, sum(value)::BIGINT AS total
FROM r WHERE t - t % {WINDOW_MS} + {WINDOW_MS} > st
GROUP BY key, t - t % {WINDOW_MS}
"""

LARGEST_READING_SQL = f"""
SELECT key, epoch_ms(t - t % {WINDOW_MS}) AS window_start,
       epoch_ms(t - t % {WINDOW_MS} + {WINDOW_MS}) AS window_end, max(value) AS reduced
FROM ({METRIC_READINGS_SQL}) r
GROUP BY key, t - t % {WINDOW_MS}
"""

STAMPED_QUANTITIES_SQL = f"""
SELECT key, product, quantity, epoch_us(ts) // 1000 AS payload_timestamp, ts AS event_time,
       partition, seq
FROM ({DECODED_QUANTITIES_SQL}) d
WHERE quantity IS NOT NULL
"""

# Windows exist from their birth: the first offset at which their defining
# records have arrived; a reading emits each window holding it from then on,
# and the birth reading emits the window it creates.
SLIDING_SUM_CHANGELOG_SQL = f"""
WITH r AS (SELECT * FROM ({METRIC_READINGS_SQL}) x),
ends AS (SELECT DISTINCT key, t AS e FROM r
         UNION SELECT DISTINCT key, t + {WINDOW_MS} + 1 AS e FROM r),
pairs AS (SELECT ends.key, e, r.seq, r.value FROM ends
          JOIN r ON r.key = ends.key AND r.t BETWEEN e - {WINDOW_MS} AND e),
first_in AS (SELECT key, e, min(seq) AS first_seq FROM pairs GROUP BY key, e),
born AS (
  SELECT key, e, min(b) AS born FROM (
    SELECT key, t AS e, seq AS b FROM r
    UNION ALL
    SELECT r.key, r.t + {WINDOW_MS} + 1 AS e, greatest(r.seq, f.first_seq) AS b
    FROM r JOIN first_in f ON f.key = r.key AND f.e = r.t + {WINDOW_MS} + 1
  ) d GROUP BY key, e),
emit AS (
  SELECT b.key, b.e, x.partition, x.seq FROM born b
  JOIN r x ON x.key = b.key AND x.seq >= b.born
          AND (x.t BETWEEN b.e - {WINDOW_MS} AND b.e OR x.seq = b.born)
)
SELECT emit.key, epoch_ms(emit.e - {WINDOW_MS}) AS window_start, epoch_ms(emit.e) AS window_end,
       emit.partition, emit.seq, sum(p.value)::BIGINT AS running_total
FROM emit JOIN pairs p ON p.key = emit.key AND p.e = emit.e AND p.seq <= emit.seq
GROUP BY emit.key, emit.e, emit.partition, emit.seq
"""

# A reading defines its windows while they are open (end > stream time -
# grace) and counts in every open window that holds it.
SLIDING_SUM_LATE_AWARE_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_READINGS_SQL}) x),
ends AS (
  SELECT DISTINCT key, t AS e FROM r WHERE t > st - {SLIDING_GRACE_MS}
  UNION
  SELECT DISTINCT key, t + {WINDOW_MS} + 1 AS e FROM r
  WHERE t + {WINDOW_MS} + 1 > st - {SLIDING_GRACE_MS}
)
SELECT ends.key, epoch_ms(e - {WINDOW_MS}) AS window_start, epoch_ms(e) AS window_end,
       sum(r.value)::BIGINT AS total
FROM ends JOIN r ON r.key = ends.key AND r.t BETWEEN e - {WINDOW_MS} AND e
                 AND e > r.st - {SLIDING_GRACE_MS}
GROUP BY ends.key, e
"""

QUANTITY_HOPPING_LATE_AWARE_SQL = HOPPING_SUM_LATE_AWARE_SQL.replace(
    METRIC_READINGS_SQL, QUANTITY_READINGS_SQL)
QUANTITY_SLIDING_LATE_AWARE_SQL = SLIDING_SUM_LATE_AWARE_SQL.replace(
    METRIC_READINGS_SQL, QUANTITY_READINGS_SQL)

LATE_QUANTITIES_SQL = " UNION ALL ".join(f"""
SELECT '{mode}' AS mode, f.key, f.window_start, f.window_end, f.total AS full_total,
       l.total AS live_total, f.total - coalesce(l.total, 0) AS missing
FROM ({full}) f LEFT JOIN ({live}) l
  ON l.key = f.key AND l.window_start = f.window_start AND l.window_end = f.window_end
""" for mode, full, live in (
    ("TM", TUMBLING_QUANTITY_SUM_SQL, QUANTITY_TUMBLING_LATE_AWARE_SQL),
    ("HP", HOPPING_QUANTITY_SUM_SQL, QUANTITY_HOPPING_LATE_AWARE_SQL),
    ("SL", SLIDING_QUANTITY_SUM_SQL, QUANTITY_SLIDING_LATE_AWARE_SQL)))
