"""Sliding reducers and searches for the next level, against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from eventide.operators.windows import sliding_reduce, windowed_reduce

EPOCH = dt.datetime(2026, 3, 2)


def at(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


def readings(seed, n=300):
    """Readings that share milliseconds, come in bursts and leave long gaps."""
    pick = random.Random(seed)
    return [(pick.choice("aab"), pick.randrange(1, 64), at(pick.choice([0, 40, 900]) + pick.randrange(60)),
             0, seq) for seq in range(n)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "key string, value int, ts timestamp, partition int, seq long")


def windows_of(rows, size, reduce):
    """Every window a reading defines, reduced over the readings it holds."""
    millis = lambda ts: round((ts - EPOCH).total_seconds() * 1000)
    out = {}
    for key in {r[0] for r in rows}:
        own = [(millis(r[2]), r[1]) for r in rows if r[0] == key]
        for end in {t for t, _ in own} | {t + size + 1 for t, _ in own}:
            held = [v for t, v in own if end - size <= t <= end]
            if held:
                out[key, at(end - size), at(end)] = reduce(held)
    return out


def product(values):
    out = 1
    for v in values:
        out = out * v % 1009
    return out


@pytest.mark.parametrize("size", [1, 7, 50, 333])
def test_sliding_reducers(spark, size):
    rows = readings(size)
    # Neither can be undone, and the second counts every reading once.
    reducers = {"most": F.greatest, "product": lambda a, b: a * b % 1009}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sliding_reduce(frame(spark, rows), reducers, size).collect()}
    most, products = windows_of(rows, size, max), windows_of(rows, size, product)
    assert got == {window: (most[window], products[window]) for window in most}


def test_sliding_reducer_of_few_rows(spark):
    rows = [("a", v, at(t), 0, v) for v, t in ((1, 10_000), (2, 12_000), (4, 15_000), (8, 15_001))]
    got = windowed_reduce(frame(spark, rows), F.least, 5_000, sliding=True)
    assert {(r.window_end, r.reduced) for r in got.collect()} == {
        (at(10_000), 1), (at(12_000), 1), (at(15_000), 1), (at(15_001), 2), (at(17_001), 4),
        (at(20_001), 8)}
    assert sliding_reduce(frame(spark, []), {"least": F.least}, 5_000).count() == 0


def test_sliding_reducer_pairs_no_window_with_its_readings(spark):
    plan = sliding_reduce(frame(spark, readings(1)), {"least": F.least}, 5_000)
    assert "Join" not in plan._jdf.queryExecution().optimizedPlan().toString()
