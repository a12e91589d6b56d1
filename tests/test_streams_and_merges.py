"""Streaming jobs and merges fed in slices must end where the batch job ends.

Each log is cut into slices in the order its records arrived, so that some are
late; the slices arrive as separate files, one of them twice, and the job is
stopped and restarted from its checkpoint between deliveries.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from eventide.plans import  metrics, survey, windowed
from eventide.sources.logs import TEXT_LOG, from_kafka, read_log
from tests.frames import assert_same_rows, spark_rows


def slices(spark, sf_dir, table, schema):
    log = read_log(spark, sf_dir, table, schema).coalesce(1)
    place = log.withColumn("place", F.monotonically_increasing_id())
    third = log.count() // 3 + 1
    return [place.where(F.floor(F.col("place") / third) == i).drop("place") for i in range(3)]


def deliver(parts, folder, table, upto):
    """Add slices [0, upto) as new files of the log folder; slice 1 comes twice.

    Each slice is written to a staging folder and its part files are linked
    into the log folder, which then holds only Parquet files, as a topic
    dump does.
    """
    log_dir = os.path.join(folder, f"{table}.parquet")
    os.makedirs(log_dir, exist_ok=True)
    names = [f"slice-{i}" for i in range(upto)]
    if upto >= 2:
        names.append("slice-1-again")
    for name in names:
        staged = os.path.join(folder, "staging", table, name)
        if os.path.exists(staged):
            continue
        index = int(name.split("-")[1])
        parts[index].coalesce(1).write.parquet(staged)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, f), os.path.join(log_dir, f"{name}-{f}"))


def run_in_steps(spark, sf_dir, scratch, tables, job):
    """Run the job after each delivery, restarted every time."""
    parts = {t: slices(spark, sf_dir, t, s) for t, s in tables.items()}
    for upto in (1, 2, 3):
        for t in tables:
            deliver(parts[t], scratch, t, upto)
        result = job(spark, scratch)
    return result


TEXT = {"survey_votes": TEXT_LOG}


def test_unknown_modes_fail_before_reading(spark):
    with pytest.raises(ValueError):
        windowed.windowed_sum_by_mode(spark, "/nonexistent", "XX")
    with pytest.raises(ValueError):
        windowed.windowed_sum_by_mode(spark, "/nonexistent", "TM", "csv")
    with pytest.raises(ValueError):
        metrics.metrics_join(spark, "/nonexistent", "FULL")


def test_ingest_writes_each_record_once_across_runs(spark, sf_dir, scratch):
    from eventide.plans.flavors import ingest_flavor_choices

    parts = slices(spark, sf_dir, "flavor_choices", TEXT_LOG)
    deliver(parts, scratch, "flavor_choices", 2)
    first = ingest_flavor_choices(spark, scratch).count()
    again = ingest_flavor_choices(spark, scratch).count()
    assert first == again
    deliver(parts, scratch, "flavor_choices", 3)
    table = ingest_flavor_choices(spark, scratch)
    source = read_log(spark, sf_dir, "flavor_choices", TEXT_LOG)
    cols = ["key", "value", "ts", "partition", "seq"]
    assert table.count() == table.select("partition", "seq").distinct().count()
    assert_same_rows(spark_rows(table, cols), spark_rows(source.distinct(), cols), "ingest")


def made_up_log(spark, folder, table, rows, value_type="binary"):
    """One more file of a log; rows are (key, value, second, partition, seq), made up for the test."""
    frame = spark.createDataFrame(rows, "key string, value int, second double, partition int, seq long")
    value = F.unhex(F.lpad(F.hex("value"), 8, "0")) if value_type == "binary" else F.lit("Java")
    staged = os.path.join(folder, "made", f"{table}-{rows[0][4]}")
    (frame.select("key", value.alias("value"), F.timestamp_seconds("second").alias("ts"), "partition", "seq")
     .coalesce(1).write.parquet(staged))
    os.makedirs(os.path.join(folder, f"{table}.parquet"), exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.link(os.path.join(staged, name), os.path.join(folder, f"{table}.parquet", name))


def test_kafka_columns_give_the_same_counts(spark, sf_dir):
    votes = read_log(spark, sf_dir, "survey_votes", TEXT_LOG)
    kafka = votes.select(F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit("t").alias("topic"),
                         "partition", F.col("seq").alias("offset"), F.col("ts").alias("timestamp"))
    counts = survey.vote_counts(survey.valid_votes(from_kafka(kafka, TEXT_LOG["value"].dataType)))
    assert counts.exceptAll(survey.survey_vote_counts(spark, sf_dir)).count() == 0


def test_custom_reducers_run_on_sliding_windows(spark, sf_dir):
    largest = windowed.windowed_custom_reduce(spark, sf_dir, mode="SL")
    total = windowed.windowed_custom_reduce(spark, sf_dir, lambda a, b: a + b, mode="SL")
    cols = ["key", "window_start", "window_end"]
    sums = windowed.sliding_metric_sum(spark, sf_dir)
    assert_same_rows(spark_rows(total, [*cols, "reduced"]), spark_rows(sums, [*cols, "total"]), "sum")
    assert largest.count() == sums.count()
