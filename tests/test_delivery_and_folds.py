"""Deliveries to a caller's action, and order-dependent folds over slices in any order."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from eventide.plans import drawdowns
from eventide.plans.metrics import topic_outages, value_history
from eventide.sources.logs import BINARY_LOG
from eventide.streaming.delivery import Recorder, deliver
from tests.frames import assert_same_rows, duck_rows, spark_rows

START = dt.datetime(2026, 3, 2)
ROWS = "name string, partition int, seq long"


@dataclass(frozen=True)
class Unsteady(Recorder):
    """Fails while a file says so: in a task that has prepared its rows, or after the commit."""

    fault: str = ""

    def prepare(self, rows, batch):
        receipt = super().prepare(rows, batch)
        if receipt and os.path.exists(f"{self.fault}/prepare"):
            raise OSError("made to fail by the test")
        return receipt

    def commit(self, receipts, batch):
        super().commit(receipts, batch)
        if os.path.exists(f"{self.fault}/commit"):
            raise OSError("made to fail by the test")


def test_rows_are_delivered_once_despite_copies_and_failures(spark, scratch):
    rows = [(f"drop {i}" if i % 7 else None, i % 3, i) for i in range(60)]
    action = Unsteady(f"{scratch}/received", scratch)

    def send(part):
        spark.createDataFrame(part, ROWS).write.mode("append").parquet(f"{scratch}/sent")

    def run():
        deliver(spark.readStream.schema(ROWS).parquet(f"{scratch}/sent"), f"{scratch}/job", action)

    def received():
        return sorted(action.delivered(spark, spark.createDataFrame([], ROWS).schema).collect(), key=str)

    assert received() == []
    send(rows[:20])
    run()
    assert received() == sorted(rows[:20], key=str)
    send(rows[10:40])  # half of them for the second time
    open(f"{scratch}/prepare", "w").close()
    with pytest.raises(Exception):
        run()
    assert received() == sorted(rows[:20], key=str)
    os.remove(f"{scratch}/prepare")
    open(f"{scratch}/commit", "w").close()
    with pytest.raises(Exception):
        run()  # has its effect, but the stream doesn't learn of it
    os.remove(f"{scratch}/commit")
    run()
    assert received() == sorted(rows[:40], key=str)
    send(rows)
    run()
    run()
    assert received() == sorted(rows, key=str)


def alert(key, price, second, seq):
    """A made-up alert record."""
    value = json.dumps({"name": key, "change": 5, "up": False, "price": price,
                        "timestamp": "2026-03-02T00:00:00"}).encode() if price is not None else b"{"
    return key, value, START + dt.timedelta(seconds=second), seq % 2, seq


def deepest(prices):
    return max([0.0, *(1 - b / a for i, a in enumerate(prices) for b in prices[i + 1:])])


def test_drawdowns_match_their_sql(spark, sf_dir, scratch, duck):
    log = spark.read.schema(BINARY_LOG).parquet(f"{sf_dir}/price_alerts.parquet")
    for odd in (1, 0):
        drawdowns.merge_drawdown_slice(spark, f"{scratch}/s", log.where(F.col("seq") % 2 == odd))
    got = drawdowns.stored_drawdowns(spark, f"{scratch}/s")
    assert_same_rows(spark_rows(got, got.columns), duck_rows(duck, drawdowns.DRAWDOWNS_SQL, got.columns))


SIDE = "key string, value int, ts timestamp, partition int, seq long"


def side(spark, *readings):
    return spark.createDataFrame([(key, value, START + dt.timedelta(milliseconds=ms), 0, seq)
                                  for seq, (key, value, ms) in enumerate(readings)], SIDE)


def test_history_skips_repeats_and_closes_at_deletes(spark):
    two = side(spark, ("a", 1, 0), ("a", 1, 50), ("a", 2, 900), ("a", 3, 900), ("a", None, 5000),
               ("a", None, 6000), ("a", 3, 7000), ("a", 1, 20), (None, 4, 0), ("b", None, 10))
    for width in (100, 10_000_000):
        got = [(r.key, r.metric, r.valid_from, r.valid_to) for r in
               value_history(two, width).orderBy("valid_from").collect()]
        at = lambda ms: START + dt.timedelta(milliseconds=ms)
        assert got == [("a", 1, at(0), at(900)), ("a", 3, at(900), at(5000)), ("a", 3, at(7000), None)]
    assert value_history(two.limit(0)).count() == 0


def test_outages_end_at_any_other_reading(spark):
    one = side(spark, ("a", 1, 0), ("a", 1, 10), ("a", 1, 10), ("a", 1, 9000), ("a", 1, 30_000), ("b", 1, 0))
    two = side(spark, ("a", 1, 12_000), ("a", 1, 20_000), ("a", 1, 40_000))
    for width in (1000, 10_000_000):
        got = [(r.key, r.silent_side, r.readings) for r in
               topic_outages(one, two, block_ms=width).orderBy("key", "first_ts").collect()]
        assert got == [("a", 2, 3), ("a", 1, 1), ("a", 2, 1), ("a", 1, 1), ("b", 2, 1)]
