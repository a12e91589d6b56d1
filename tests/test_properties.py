"""Operators against brute-force definitions on random logs.

The logs are small, with many ties in time, records out of time order, a
hot key, and tiny blocks and buckets so that every carry between blocks is
exercised.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.operators import joins, windows
from eventide.operators.scans import LAST, MAX, SUM, Measure, offset_block, running, time_block

UTC = dt.timezone.utc
SIZE = 50


def random_log(seed: int, n: int = 300, keys: str = "AAAABC", spread: int = 400):
    """A made-up log: random keys, values (some null or extreme) and times."""
    rnd = random.Random(seed)
    rows, seqs = [], {}
    for _ in range(n):
        part = rnd.randrange(3)
        key = rnd.choice(keys)
        seqs[part] = seqs.get(part, 0) + rnd.choice([1, 1, 2, 5])
        value = rnd.choice([None, -3, 1, 2, 7, 2147483647]) if rnd.random() < 0.2 \
            else rnd.randint(1, 9)
        rows.append((key, value, rnd.randrange(spread), part, seqs[part]))
    return rows


def to_df(spark, rows):
    data = [(k, v, dt.datetime.fromtimestamp(t / 1000, tz=UTC), p, s) for k, v, t, p, s in rows]
    return spark.createDataFrame(data, "key string, value int, ts timestamp, partition int, "
                                       "seq bigint")


def brute_sliding(rows, size, grace=None):
    """Windows by definition, timing each record against its partition's stream time."""
    kept = [r for r in rows if r[1] is not None]
    stream_time = {}
    best = {}
    for k, v, t, p, s in sorted(kept, key=lambda r: (r[3], r[4])):
        best[p] = max(best.get(p, t), t)
        stream_time[(p, s)] = best[p]
    out = {}
    for key in {r[0] for r in kept}:
        recs = [r for r in kept if r[0] == key]
        ends = set()
        for k, v, t, p, s in recs:
            close = -10**18 if grace is None else stream_time[(p, s)] - grace
            if t > close:
                ends.add(t)
            if t + size + 1 > close and any(t < r[2] <= t + size + 1 for r in recs):
                ends.add(t + size + 1)
        for e in ends:
            counted = []
            for k, v, t, p, s in recs:
                close = -10**18 if grace is None else stream_time[(p, s)] - grace
                if e - size <= t <= e and e > close:
                    counted.append(v)
            if counted:
                out[(key, e - size, e)] = sum(counted)
    return out


def sliding_rows(df):
    return {(r.key, int(r.window_start.timestamp() * 1000), int(r.window_end.timestamp() * 1000)):
            r.total for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sliding_sum_matches_definition(spark, seed):
    rows = random_log(seed)
    df = to_df(spark, rows).where(F.col("value").isNotNull())
    got = sliding_rows(windows.sliding_sum(df, SIZE, bucket_ms=SIZE + 1 + seed * 7))
    assert got == brute_sliding(rows, SIZE)


@pytest.mark.parametrize("seed", [4, 5])
def test_late_aware_sliding_sum_matches_definition(spark, seed):
    rows = random_log(seed, spread=300)
    df = to_df(spark, rows).where(F.col("value").isNotNull())
    got = sliding_rows(windows.sliding_sum(df, SIZE, bucket_ms=SIZE + 9, grace_ms=10,
                                           block_width=4))
    assert got == brute_sliding(rows, SIZE, grace=10)


@pytest.mark.parametrize("seed", [6, 7])
def test_blocked_scan_equals_single_window(spark, seed):
    rows = random_log(seed)
    df = to_df(spark, rows).where(F.col("key").isNotNull())
    measures = {"s": Measure(SUM, F.coalesce(F.col("value").cast("bigint"), F.lit(0))),
                "m": Measure(MAX, F.col("ts")),
                "l": Measure(LAST, F.when(F.col("value") > 3, F.struct(F.col("value"))))}
    plain = running(df, ["key"], ["seq", "partition"], measures)
    by_offset = running(df, ["key"], ["seq", "partition"], measures, block=offset_block("seq", 3))
    by_time = running(df, ["key"], ["ts", "partition", "seq"], measures,
                      block=time_block(F.unix_millis("ts"), 17))
    plain_t = running(df, ["key"], ["ts", "partition", "seq"], measures)

    def as_set(d):
        return {(r.key, r.partition, r.seq, r.s, r.m, r.l) for r in d.collect()}

    assert as_set(plain) == as_set(by_offset)
    assert as_set(plain_t) == as_set(by_time)


@pytest.mark.parametrize("seed", [8, 9])
def test_interval_join_matches_all_pairs(spark, seed):
    left_rows = [r for r in random_log(seed, 150) if r[1] is not None]
    right_rows = [r for r in random_log(seed + 100, 150) if r[1] is not None]
    got = Counter((r.partition, r.seq_one, r.seq_two, int(r.ts_two.timestamp() * 1000))
                  for r in joins.interval_join(to_df(spark, left_rows), to_df(spark, right_rows),
                                               13).collect())
    want = Counter((a[3], a[4], b[4], b[2]) for a in left_rows for b in right_rows
                   if a[0] == b[0] and abs(a[2] - b[2]) <= 13)
    assert got == want


@pytest.mark.parametrize("seed", [10, 11])
def test_asof_join_matches_definition(spark, seed):
    left_rows = [r for r in random_log(seed, 120) if r[1] is not None]
    right_rows = random_log(seed + 50, 120)
    right_ids = {}
    for r in right_rows:  # make (ts, seq) order of the right side unambiguous
        right_ids[(r[2], r[4])] = r
    right_rows = list(right_ids.values())
    got = {(r.partition, r.seq): r.metric_two for r in
           joins.asof_left_join(to_df(spark, left_rows), to_df(spark, right_rows),
                                bucket_ms=23).collect()}
    want = {}
    for k, v, t, p, s in left_rows:
        cands = [r for r in right_rows if r[0] == k and r[2] <= t]
        want[(p, s)] = max(cands, key=lambda r: (r[2], r[4]))[1] if cands else None
    assert got == want


def keyed_log(seed: int, n: int = 160, spread: int = 300):
    """Random readings where each key stays in one partition, as in the logs."""
    rnd = random.Random(seed)
    part_of = {"A": 0, "B": 1, "C": 1}
    rows, seqs = [], {}
    for _ in range(n):
        key = rnd.choice("AAAABC")
        part = part_of[key]
        seqs[part] = seqs.get(part, 0) + rnd.choice([1, 2, 3])
        rows.append((key, rnd.randint(-2, 9), rnd.randrange(spread), part, seqs[part]))
    return rows


def brute_changelog(rows, size):
    out = Counter()
    for key in {r[0] for r in rows}:
        recs = sorted((r for r in rows if r[0] == key), key=lambda r: r[4])
        arrived, existing = [], set()
        for r in recs:
            arrived.append(r)
            ends = {x[2] for x in arrived} | {
                x[2] + size + 1 for x in arrived
                if any(x[2] < y[2] <= x[2] + size + 1 for y in arrived)}
            emitted = {e for e in ends if e - size <= r[2] <= e} | (ends - existing)
            existing = ends
            for e in emitted:
                total = sum(y[1] for y in arrived if e - size <= y[2] <= e)
                out[(key, e - size, e, r[3], r[4], total)] += 1
    return out


@pytest.mark.parametrize("seed,block", [(12, 1 << 16), (13, 3)])
def test_sliding_changelog_matches_arrivals(spark, seed, block):
    rows = keyed_log(seed)
    got = Counter((r.key, int(r.window_start.timestamp() * 1000),
                   int(r.window_end.timestamp() * 1000), r.partition, r.seq, r.running_total)
                  for r in windows.sliding_changelog(to_df(spark, rows), SIZE,
                                                     block_width=block).collect())
    assert got == brute_changelog(rows, SIZE)
    last = {}
    for k, s, e, p, q, total in sorted(got, key=lambda x: x[4]):
        last[(k, s, e)] = total
    assert last == brute_sliding(rows, SIZE)


def test_sliding_changelog_broadcasts_no_records(spark, capsys):
    windows.sliding_changelog(to_df(spark, keyed_log(12)), SIZE).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_window_changelog_blocks_match_single_scan(spark):
    rows = [r for r in keyed_log(21, 200) if r[1] is not None]
    df = to_df(spark, rows)

    def as_set(d):
        return {(r.key, r.window_start, r.partition, r.seq, r.running_total) for r in d.collect()}

    whole = windows.window_changelog(df, SIZE, 20, block_width=None)
    assert as_set(windows.window_changelog(df, SIZE, 20, block_width=4)) == as_set(whole)
