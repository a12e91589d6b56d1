"""Physical plans of the batch jobs: no pair explosions, no Python where Spark
has an operator, and scans that read only what they need."""

from __future__ import annotations

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
# Jobs that write tables first and then read them back.
WRITERS = {"decode_metric_events", "decode_metric_pairs", "decode_price_alerts",
           "decode_quantity_events"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    from eventide.plans import survey

    plan = formatted(survey.survey_vote_counts(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(key), In(value, [Go,Java,Python])]" in plan


def test_hot_key_is_split_into_blocks(spark):
    """A key holding most rows is scanned in many (key, block) tasks."""
    import datetime as dt

    from pyspark.sql import functions as F

    from eventide.operators.scans import SUM, Measure, running, time_block

    # Made-up log: one key takes 90 % of 2,000 rows spread over 200 seconds.
    rows = [("hot" if i % 10 else f"k{i % 7}", i, dt.datetime(2026, 3, 2) +
             dt.timedelta(milliseconds=100 * i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, seq long, ts timestamp")
    out = running(df, ["key"], ["ts", "seq"], {"n": Measure(SUM, F.lit(1).cast("bigint"))},
                  block=time_block(F.unix_millis("ts"), 10_000))
    plan = physical_plan(out)
    assert "_scan_block" in plan.split("Window")[1]
    hot = out.where("key = 'hot'").orderBy("ts").select("n").collect()
    assert [r.n for r in hot] == list(range(1, len(hot) + 1))


@pytest.mark.parametrize("name", [
    "sliding_metric_sum",
    "hopping_metric_sum",
    "hopping_sum_changelog",
])
def test_tasks_follow_the_readings(name, spark, scratch, monkeypatch):
    """However few tasks the session sets, each holds the windows of a bounded number of readings."""
    import datetime as dt

    from eventide.plans import windowed
    from eventide.sources.logs import BINARY_LOG

    # Made-up log: 95 readings of three devices.
    start = dt.datetime(2026, 3, 2)
    spark.createDataFrame([(f"k{i % 3}", bytearray(i.to_bytes(4)), start + dt.timedelta(seconds=i), 0, i)
                           for i in range(95)], BINARY_LOG).write.parquet(f"{scratch}/metric_events.parquet")
    monkeypatch.setattr(windowed, "READINGS_A_TASK", 10, raising=False)
    plan = physical_plan(getattr(windowed, name)(spark, scratch))
    assert ", 10), REPARTITION_BY_NUM" in plan
