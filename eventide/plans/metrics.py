"""Joins of the two metric topics, and the latest-value table of one of them.

Both topics carry four-byte readings keyed by meter id and are
co-partitioned.  The join modes: ``SSI`` pairs readings within 3 s of each
other, ``STL`` gives each side-1 reading the side-2 table's value as of its
time, ``TTO`` joins the current values of both topics read as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins
from eventide.operators.neighbours import with_neighbour
from eventide.operators.scans import LAST, Measure, running, time_block
from eventide.operators.tables import latest_by_key
from eventide.plans.inputs import METRICS_ONE, METRICS_TWO, decoded_metrics_sql, metric_side
from eventide.session import written

# Largest time between two readings that the interval join pairs, in ms.
JOIN_WITHIN_MS = 3_000

JOIN_MODES = ("SSI", "STL", "TTO")


def metrics_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the two topics within 3 s of each other, per meter."""
    one = metric_side(spark, folder, METRICS_ONE, keep_null_values=False)
    two = metric_side(spark, folder, METRICS_TWO, keep_null_values=False)
    return joins.interval_join(one, two, JOIN_WITHIN_MS)


def metrics_asof_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each side-1 reading with the side-2 table's value as of its time."""
    one = metric_side(spark, folder, METRICS_ONE, keep_null_values=False, distinct=False)
    two = metric_side(spark, folder, METRICS_TWO, keep_null_values=True, distinct=False)
    return joins.asof_left_join(one, two, distinct_rows=True)


def metrics_table_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Current values of both topics read as tables, outer-joined by meter."""
    one = metric_side(spark, folder, METRICS_ONE, keep_null_values=True)
    two = metric_side(spark, folder, METRICS_TWO, keep_null_values=True)
    return joins.table_outer_join(one, two)


def metrics_outer_join_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The outer table join as a changelog: one row per update of either side."""
    one = metric_side(spark, folder, METRICS_ONE, keep_null_values=True, distinct=False)
    two = metric_side(spark, folder, METRICS_TWO, keep_null_values=True, distinct=False)
    return joins.table_outer_changelog(one, two, distinct_rows=True)


def metrics_join(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    """Run one of the three joins by mode; an unknown mode is an error."""
    if mode == "SSI":
        return metrics_interval_join(spark, folder)
    if mode == "STL":
        return metrics_asof_left_join(spark, folder)
    if mode == "TTO":
        return metrics_table_outer_join(spark, folder)
    raise ValueError(f"unknown join mode {mode!r}; expected one of {JOIN_MODES}")


def metrics_join_entry(spark: SparkSession, folder: str) -> DataFrame:
    """The join entry point run with its first mode, the interval join."""
    return metrics_join(spark, folder, "SSI")


def latest_metric_rows(two: DataFrame) -> DataFrame:
    """Latest-value table of a metric side: last arrival per meter, deletes applied."""
    return latest_by_key(two, "key", "value", "seq").withColumnRenamed("value", "metric") \
        .select("key", "metric", "ts", "seq")


def latest_metric_table(spark: SparkSession, folder: str) -> DataFrame:
    """The side-2 metric log as a latest-value table."""
    return latest_metric_rows(metric_side(spark, folder, METRICS_TWO, keep_null_values=True))


def value_history(two: DataFrame, block_ms: int = 600_000) -> DataFrame:
    """From when to when each meter had which value.

    ``two`` holds updates as ``key, value, ts, partition, seq``; a null value deletes.  Of
    several at one time the last by ``(seq, partition)`` counts, and one that repeats the
    current value starts no period.  Late and repeated records take the place of their time.
    """
    block = time_block(F.unix_millis("ts"), block_ms)
    latest = F.max_by(F.struct("value"), F.struct("seq", "partition"))
    at = two.where("key IS NOT NULL").groupBy("key", "ts").agg(latest.alias("v")).select("key", "ts", "v.*")
    before = with_neighbour(at, "key", "ts", ["value"], block, "before")
    changes = before.where(~F.col("value").eqNullSafe(F.col("before.value"))).drop("before")
    periods = with_neighbour(changes, "key", "ts", ["ts"], block, "next", after=True)
    return periods.where("value IS NOT NULL").select(
        "key", F.col("value").alias("metric"), F.col("ts").alias("valid_from"),
        F.col("next.ts").alias("valid_to"))


def meter_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """The side-2 metric log written as a history table, for lookups at any past moment."""
    two = metric_side(spark, folder, METRICS_TWO, keep_null_values=True, distinct=False)
    return written(value_history(two), "meter_value_history")


def topic_outages(one: DataFrame, two: DataFrame, within_ms: int = JOIN_WITHIN_MS,
                  block_ms: int = 600_000) -> DataFrame:
    """Unbroken runs of readings of one side that have none of the other side near them.

    Near is at most ``within_ms`` before or after.  Each side's readings are summed up by
    spans of that length, so a reading looks at three spans of the other side, not at its readings.
    """
    time = F.unix_millis("ts")
    sides = one.select("key", "ts", F.lit(1).alias("side")).unionByName(
        two.select("key", "ts", F.lit(2).alias("side")))
    at = (sides.where("key IS NOT NULL").groupBy("key", "side", "ts").agg(F.count(F.lit(1)).alias("n"))
          .withColumn("span", F.floor(time / within_ms)))
    spans = at.groupBy("key", "side", "span").agg(F.min(time).alias("first"), F.max(time).alias("last"))
    move = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("move")
    seen = (spans.select("*", move)
            .groupBy("key", (3 - F.col("side")).alias("side"), (F.col("span") + F.col("move")).alias("span"))
            .agg(F.max(F.when(F.col("move") == 1, F.col("last"))).alias("before"),
                 F.max(F.col("move") == 0).alias("beside"),
                 F.min(F.when(F.col("move") == -1, F.col("first"))).alias("after")))
    near = (F.col("beside") | F.coalesce(time - F.col("before") <= within_ms, F.lit(False))
            | F.coalesce(F.col("after") - time <= within_ms, F.lit(False)))
    # Readings at one moment are all lone on one side, or none of them is.
    moments = (at.join(seen, ["key", "side", "span"], "left")
               .withColumn("lone", F.when(F.coalesce(near, F.lit(False)), 0).otherwise(F.col("side")))
               .groupBy("key", "ts").agg(F.max("lone").alias("lone"), F.sum("n").alias("n")))
    # The last moment that broke a side's run tells its runs apart.
    breaks = {f"broken_{side}": Measure(LAST, F.when(F.col("lone") != side, F.col("ts")))
              for side in (1, 2)}
    runs = running(moments, ["key"], ["ts"], breaks, time_block(time, block_ms)).where("lone > 0")
    broken = F.when(F.col("lone") == 1, F.col("broken_1")).otherwise(F.col("broken_2"))
    return (runs.groupBy("key", "lone", broken.alias("broken"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum("n").alias("readings"))
            .select("key", (3 - F.col("lone")).alias("silent_side"), "first_ts", "last_ts", "readings"))


def meter_topic_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which a meter reported on one of its two topics only."""
    return topic_outages(metric_side(spark, folder, METRICS_ONE, keep_null_values=False),
                         metric_side(spark, folder, METRICS_TWO, keep_null_values=False))


# Expected-result SQL (DuckDB), as tests of the jobs above.  Each side is the decoded
# topic with its time ``t`` in epoch milliseconds; null keys are dropped.
_SIDES = f"""
one AS (SELECT *, epoch_us(ts) // 1000 AS t FROM ({decoded_metrics_sql(METRICS_ONE)}) a
        WHERE key IS NOT NULL),
two AS (SELECT *, epoch_us(ts) // 1000 AS t FROM ({decoded_metrics_sql(METRICS_TWO)}) b
        WHERE key IS NOT NULL)"""


def _text(one: str, two: str) -> str:
    return (f"'Metrics-1: ' || coalesce(CAST({one} AS VARCHAR), 'null') || "
            f"', Metrics-2: ' || coalesce(CAST({two} AS VARCHAR), 'null')")


INTERVAL_JOIN_SQL = f"""
WITH {_SIDES}
SELECT one.key, one.partition, one.seq AS seq_one, two.seq AS seq_two, one.ts AS ts_one,
       two.ts AS ts_two, one.metric AS metric_one, two.metric AS metric_two,
       {_text('one.metric', 'two.metric')} AS text
FROM one JOIN two ON one.key = two.key AND abs(one.t - two.t) <= {JOIN_WITHIN_MS}
WHERE one.metric IS NOT NULL AND two.metric IS NOT NULL
"""

# As-of value: the side-2 record with the latest (t, seq) at or before the
# reading, found by a join and an arg-max that keeps deletes.
ASOF_LEFT_JOIN_SQL = f"""
WITH {_SIDES}, l AS (SELECT * FROM one WHERE metric IS NOT NULL),
m AS (
  SELECT l.key, l.partition, l.seq, l.ts, l.metric AS metric_one,
         arg_max_null(two.metric, {{'t': two.t, 's': two.seq}}) AS metric_two
  FROM l LEFT JOIN two ON two.key = l.key AND two.t <= l.t
  GROUP BY l.key, l.partition, l.seq, l.ts, l.metric
)
SELECT *, {_text('metric_one', 'metric_two')} AS text FROM m
"""

TABLE_OUTER_JOIN_SQL = f"""
WITH {_SIDES},
a AS (SELECT key, arg_max_null(metric, seq) AS m FROM one GROUP BY key),
b AS (SELECT key, arg_max_null(metric, seq) AS m FROM two GROUP BY key)
SELECT coalesce(a.key, b.key) AS key, a.m AS metric_one, b.m AS metric_two,
       {_text('a.m', 'b.m')} AS text
FROM a FULL JOIN b ON a.key = b.key
WHERE a.m IS NOT NULL OR b.m IS NOT NULL
"""

# Each update joined to every earlier-or-equal update of the key, in the order
# (t, side 2 first, seq); each side's latest such update gives its value.
OUTER_JOIN_CHANGELOG_SQL = f"""
WITH {_SIDES},
u AS (
  SELECT key, 1 AS side, partition, seq, ts, t, metric FROM one
  UNION ALL
  SELECT key, 2 AS side, partition, seq, ts, t, metric FROM two
)
SELECT cur.key, cur.side, cur.partition, cur.seq, cur.ts,
  arg_max_null(prev.metric, {{'t': prev.t, 'r': 2 - prev.side, 's': prev.seq}})
    FILTER (WHERE prev.side = 1) AS metric_one,
  arg_max_null(prev.metric, {{'t': prev.t, 'r': 2 - prev.side, 's': prev.seq}})
    FILTER (WHERE prev.side = 2) AS metric_two
FROM u cur JOIN u prev ON prev.key = cur.key
  AND {{'t': prev.t, 'r': 2 - prev.side, 's': prev.seq}}
      <= {{'t': cur.t, 'r': 2 - cur.side, 's': cur.seq}}
GROUP BY cur.key, cur.side, cur.partition, cur.seq, cur.ts
"""

LATEST_METRIC_TABLE_SQL = f"""
WITH {_SIDES},
latest AS (SELECT key, arg_max_null({{'metric': metric, 'ts': ts, 'seq': seq}}, seq) AS r
           FROM two GROUP BY key)
SELECT key, r.metric AS metric, r.ts AS ts, r.seq AS seq FROM latest WHERE r.metric IS NOT NULL
"""

VALUE_HISTORY_SQL = f"""
WITH {_SIDES},
latest AS (SELECT key, ts, arg_max_null(metric, {{'s': seq, 'p': partition}}) AS metric
       FROM two GROUP BY key, ts),
changes AS (SELECT * FROM (SELECT *, lag(metric) OVER (PARTITION BY key ORDER BY ts) AS before FROM latest)
            WHERE metric IS DISTINCT FROM before),
periods AS (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY ts) AS valid_to FROM changes)
SELECT key, metric, ts AS valid_from, valid_to FROM periods WHERE metric IS NOT NULL
"""

TOPIC_OUTAGES_SQL = f"""
WITH {_SIDES},
r AS (SELECT key, ts, t, 1 AS side FROM one WHERE metric IS NOT NULL
      UNION ALL SELECT key, ts, t, 2 FROM two WHERE metric IS NOT NULL),
lone AS (SELECT *, CASE WHEN EXISTS (SELECT 1 FROM r o WHERE o.key = r.key AND o.side <> r.side
                                     AND o.t BETWEEN r.t - {JOIN_WITHIN_MS} AND r.t + {JOIN_WITHIN_MS})
                   THEN 0 ELSE side END AS lone FROM r),
numbered AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts, side)
               - row_number() OVER (PARTITION BY key, lone ORDER BY ts, side) AS run FROM lone)
SELECT key, 3 - lone AS silent_side, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings
FROM numbered WHERE lone > 0 GROUP BY key, lone, run
"""
