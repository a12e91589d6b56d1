"""Joins of two keyed logs.

* :func:`interval_join` pairs records of equal key whose times lie within a
  bound of each other.
* :func:`asof_left_join` gives each left record the right side's table value
  as of the record's time.
* :func:`table_outer_join` pairs the current values of both sides read as
  tables, keeping keys present on either side.
* :func:`table_outer_changelog` emits the current pair after every update of
  either side.

Inputs are DataFrames with ``key``, ``value`` (the metric), ``ts``,
``partition`` and ``seq``.  Records with a null key never join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scans import LAST, Measure, running, time_block

PAIR_FORMAT = "Metrics-1: %s, Metrics-2: %s"


def pair_text(left: str | Column, right: str | Column, pattern: str = PAIR_FORMAT) -> Column:
    """Format two values as text; a missing value prints as ``null``."""
    lc = F.col(left) if isinstance(left, str) else left
    rc = F.col(right) if isinstance(right, str) else right
    return F.format_string(pattern, lc.cast("string"), rc.cast("string"))


def interval_join(left: DataFrame, right: DataFrame, within_ms: int) -> DataFrame:
    """Every same-key pair with ``|ts_left - ts_right| <= within_ms``.

    Both sides are bucketed by time into buckets of the join width; the
    right side is copied to its neighbouring buckets, and the equi-join on
    ``(key, bucket)`` finds each pair exactly once.  A hot key is thereby
    split into many small (key, bucket) groups instead of being compared
    within one task, and no pair farther apart than the neighbouring bucket
    is ever formed.
    """
    width = max(within_ms, 1)
    l = left.select(F.col("key"), F.col("partition"), F.col("seq").alias("seq_one"),
                    F.col("ts").alias("ts_one"), F.col("value").alias("metric_one"),
                    F.unix_millis("ts").alias("t_one"))
    l = l.withColumn("bucket", F.floor(F.col("t_one") / F.lit(width)).cast("bigint"))
    r = right.select(F.col("key"), F.col("seq").alias("seq_two"),
                     F.col("ts").alias("ts_two"), F.col("value").alias("metric_two"),
                     F.unix_millis("ts").alias("t_two"))
    lo = F.floor((F.col("t_two") - F.lit(within_ms)) / F.lit(width)).cast("bigint")
    hi = F.floor((F.col("t_two") + F.lit(within_ms)) / F.lit(width)).cast("bigint")
    r = r.withColumn("bucket", F.explode(F.sequence(lo, hi)))
    joined = l.join(r, on=["key", "bucket"], how="inner").where(
        F.abs(F.col("t_one") - F.col("t_two")) <= F.lit(within_ms))
    return joined.select("key", "partition", "seq_one", "seq_two", "ts_one", "ts_two",
                         "metric_one", "metric_two",
                         pair_text("metric_one", "metric_two").alias("text"))


def _sides(left: DataFrame, right: DataFrame) -> DataFrame:
    cols = ["key", "value", "ts", "partition", "seq"]
    return (left.select(*cols, F.lit(1).alias("side"))
            .unionByName(right.select(*cols, F.lit(2).alias("side"))))


def _right_first() -> list[Column]:
    """Scan order of a key's updates: time, the right (table) side first on a tie, offset."""
    return [F.col("ts"), F.when(F.col("side") == 2, 0).otherwise(1), F.col("seq")]


def asof_left_join(left: DataFrame, right: DataFrame, bucket_ms: int = 60_000,
                   distinct_rows: bool = False) -> DataFrame:
    """Each left record with the right table's value as of its time.

    The right side is a table: its value at time ``t`` is the value of the
    right record with the latest ``(ts, seq)`` among those with ``ts <= t``;
    a right record at the same time as the left record counts as earlier.
    A null right value is a delete.  Later right records never change
    earlier rows.

    Both sides are merged into one time-ordered log per key and the latest
    right value is carried forward by the two-level scan, split into time
    buckets of ``bucket_ms``: no key is sorted whole in one task and no
    pairs are formed.  With ``distinct_rows`` the sides may hold repeated
    records, which the scan drops within its own shuffle.
    """
    both = _sides(left, right).where(F.col("key").isNotNull())
    latest_right = F.when(F.col("side") == 2, F.struct(F.col("value").alias("v")))
    scanned = running(both, ["key"], _right_first(), {"right_now": Measure(LAST, latest_right)},
                      block=time_block(F.unix_millis("ts"), bucket_ms),
                      distinct_rows=distinct_rows)
    out = scanned.where(F.col("side") == 1).select(
        "key", "partition", "seq", "ts", F.col("value").alias("metric_one"),
        F.col("right_now.v").alias("metric_two"))
    return out.withColumn("text", pair_text("metric_one", "metric_two"))


def table_outer_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Outer join of both sides read as latest-value tables.

    Per key and side the largest ``seq`` wins and a null value deletes the
    key from that side.  One aggregation over the tagged union computes both
    tables at once (partially on each task, so a hot key costs one row per
    task); no join is needed, because both tables have one row per key.
    """
    both = _sides(left, right)
    packed = F.struct(F.col("value").alias("v"))

    def side_latest(side: int) -> Column:
        return F.max_by(packed, F.when(F.col("side") == side, F.col("seq")))

    tables = (both.where(F.col("key").isNotNull())
                  .groupBy("key")
                  .agg(side_latest(1).alias("one"), side_latest(2).alias("two"))
                  .select("key", F.col("one.v").alias("metric_one"),
                          F.col("two.v").alias("metric_two")))
    present = tables.where(F.col("metric_one").isNotNull() | F.col("metric_two").isNotNull())
    return present.withColumn("text", pair_text("metric_one", "metric_two"))


def table_outer_changelog(left: DataFrame, right: DataFrame, bucket_ms: int = 60_000,
                          distinct_rows: bool = False) -> DataFrame:
    """After every update of either table, the key's current pair of values.

    Updates of a key are ordered by ``ts``, then right before left on equal
    time, then ``seq``.  A row with both values null is a delete and still
    appears.  The current value of each side is carried forward by the
    two-level scan over time buckets; with ``distinct_rows`` the sides may
    hold repeated records, which the scan drops within its own shuffle.
    """
    both = _sides(left, right).where(F.col("key").isNotNull())

    def side_value(side: int) -> Column:
        return F.when(F.col("side") == side, F.struct(F.col("value").alias("v")))

    scanned = running(both, ["key"], _right_first(),
                      {"now_one": Measure(LAST, side_value(1)),
                       "now_two": Measure(LAST, side_value(2))},
                      block=time_block(F.unix_millis("ts"), bucket_ms),
                      distinct_rows=distinct_rows)
    return scanned.select("key", "side", "partition", "seq", "ts",
                          F.col("now_one.v").alias("metric_one"),
                          F.col("now_two.v").alias("metric_two"))
