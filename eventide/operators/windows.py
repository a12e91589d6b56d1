"""Windowed aggregates over keyed events.

Windows are epoch-aligned and in milliseconds.  Tumbling and hopping
windows are ``[start, start + size)``; record-anchored sliding windows are
closed at both ends, ``[end - size, end]``, and exist where records define
them.

Late data follows the rule of a per-partition stream time: a record's stream
time is the largest record time seen in its source partition up to and
including it (by offset).  With grace ``g`` a record counts in a window only
if ``window_end > stream_time - g``.  Stream time is a running maximum, done
by the two-level scan of :mod:`eventide.operators.scans`, so a source
partition is never one task.

Sums and changelogs take the number of ``tasks`` that readings, copied into
their windows, are dealt to.  Let it follow the number of readings: it bounds
the memory of a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scans import MAX, SUM, Measure, dealt, offset_block, running

WINDOW_COLUMNS = ["key", "window_start", "window_end", "total"]


def _millis(ts: str) -> Column:
    return F.unix_millis(F.col(ts))


def _ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def windowed_aggregate(df: DataFrame, agg: Column, size_ms: int, hop_ms: int | None = None,
                       key: str = "key", ts: str = "ts", name: str = "total",
                       tasks: int | None = None) -> DataFrame:
    """Aggregate per key and tumbling (or hopping) window with ``agg``.

    Uses Spark's ``window``, so the same plan runs in batch and in a
    stream.  Empty windows have no row.
    """
    hop = hop_ms or size_ms
    if hop == size_ms:
        win = F.window(ts, f"{size_ms} milliseconds")
    else:
        win = F.window(ts, f"{size_ms} milliseconds", f"{hop} milliseconds")
    if tasks is not None:
        df, win = dealt(df.withColumn("_window", win), tasks, [key, "_window"]), F.col("_window")
    return (df.groupBy(F.col(key).alias("key"), win.alias("w"))
              .agg(agg.alias(name))
              .select("key", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), name))


def window_sum(df: DataFrame, size_ms: int, hop_ms: int | None = None,
               key: str = "key", value: str = "value", ts: str = "ts",
               tasks: int | None = None) -> DataFrame:
    """64-bit sum of ``value`` per key and tumbling or hopping window."""
    return windowed_aggregate(df, F.sum(F.col(value).cast("bigint")), size_ms, hop_ms,
                              key, ts, tasks=tasks)


def window_indexes(millis: Column, size_ms: int, hop_ms: int) -> Column:
    """Array of the indexes ``k`` of every window ``[k*hop, k*hop + size)`` holding the time."""
    first = F.floor((millis - F.lit(size_ms)) / F.lit(hop_ms)) + 1
    last = F.floor(millis / F.lit(hop_ms))
    return F.sequence(first.cast("bigint"), last.cast("bigint"))


def with_windows(df: DataFrame, size_ms: int, hop_ms: int | None = None,
                 ts: str = "ts") -> DataFrame:
    """One row per (record, window holding it), with ``window_start_ms``.

    Built from ``sequence`` and ``explode`` without lambda functions, so the
    projection stays in whole-stage generated code.
    """
    hop = hop_ms or size_ms
    k = F.explode(window_indexes(_millis(ts), size_ms, hop))
    return df.withColumn("window_start_ms", k).withColumn(
        "window_start_ms", F.col("window_start_ms") * F.lit(hop))


def with_stream_time(df: DataFrame, partition: str = "partition", seq: str = "seq",
                     ts: str = "ts", block_width: int = 1 << 16,
                     distinct_rows: bool = False) -> DataFrame:
    """Add ``stream_time``: the largest ``ts`` of the partition up to this offset.

    With ``distinct_rows``, repeated records are dropped within the scan's
    shuffle instead of in one of their own.  Rows that have a ``stream_time`` keep it.
    """
    if "stream_time" in df.columns:
        return df
    return running(df, [partition], [seq], {"stream_time": Measure(MAX, F.col(ts))},
                   block=offset_block(seq, block_width), distinct_rows=distinct_rows)


def late_aware_window_sum(df: DataFrame, size_ms: int, hop_ms: int | None = None,
                          grace_ms: int = 0, key: str = "key", value: str = "value",
                          ts: str = "ts", block_width: int = 1 << 16,
                          distinct_rows: bool = False, tasks: int | None = None) -> DataFrame:
    """Tumbling or hopping 64-bit sums that leave late records out.

    A record is left out of each window that had closed (``window_end <=
    stream_time - grace``) when it arrived, and counted in its other windows.
    ``df`` must hold only the records that advance stream time.
    """
    timed = with_stream_time(df, ts=ts, block_width=block_width, distinct_rows=distinct_rows)
    pairs = with_windows(timed, size_ms, hop_ms, ts)
    end = F.col("window_start_ms") + F.lit(size_ms)
    counted = dealt(pairs.where(end > _millis("stream_time") - F.lit(grace_ms)), tasks,
                    [key, "window_start_ms"])
    return (counted.groupBy(F.col(key).alias("key"), "window_start_ms")
                   .agg(F.sum(F.col(value).cast("bigint")).alias("total"))
                   .select("key", _ts(F.col("window_start_ms")).alias("window_start"),
                           _ts(F.col("window_start_ms") + size_ms).alias("window_end"),
                           "total"))


def late_records(df: DataFrame, size_ms: int, grace_ms: int = 0, key: str = "key",
                 ts: str = "ts", block_width: int = 1 << 16,
                 distinct_rows: bool = False) -> DataFrame:
    """Records left out of their tumbling window, with the stream time that closed it."""
    timed = with_stream_time(df, ts=ts, block_width=block_width, distinct_rows=distinct_rows)
    t = _millis(ts)
    start = t - F.pmod(t, F.lit(size_ms))
    end = start + F.lit(size_ms)
    st = _millis("stream_time")
    return (timed.where(end <= st - F.lit(grace_ms))
                 .select(F.col(key).alias("key"), "partition", "seq", F.col(ts).alias("ts"),
                         _ts(start).alias("window_start"), "stream_time",
                         (st - end).alias("lateness_ms")))


def window_changelog(df: DataFrame, size_ms: int, hop_ms: int | None = None,
                     key: str = "key", value: str = "value", ts: str = "ts",
                     block_width: int | None = 1 << 16,
                     distinct_rows: bool = False, tasks: int | None = None) -> DataFrame:
    """After each record, the running sum of every window that holds it.

    One row per (record, window), ordered within a key and window by offset.
    The running sum is the two-level scan over blocks of ``block_width``
    offsets, so even a window holding a large share of the log is spread
    over tasks; ``block_width=None`` scans each window whole.
    """
    # Repeats go before records are copied into their windows.
    pairs = with_windows(df.distinct() if distinct_rows else df, size_ms, hop_ms, ts)
    block = offset_block("seq", block_width) if block_width else None
    out = running(pairs, [key, "window_start_ms"], ["seq"],
                  {"running_total": Measure(SUM, F.col(value).cast("bigint"))}, block, tasks=tasks)
    return out.select(F.col(key).alias("key"),
                      _ts(F.col("window_start_ms")).alias("window_start"),
                      _ts(F.col("window_start_ms") + size_ms).alias("window_end"),
                      "partition", "seq", "running_total")


def sliding_sum(df: DataFrame, size_ms: int, key: str = "key", value: str = "value",
                ts: str = "ts", bucket_ms: int = 60_000, grace_ms: int | None = None,
                block_width: int = 1 << 16, distinct_rows: bool = False,
                tasks: int | None = None) -> DataFrame:
    """64-bit sums over record-anchored sliding windows, closed at both ends.

    A record at ``t`` defines ``[t - size, t]``, and ``[t + 1, t + size + 1]``
    when that range holds a record of the same key; equal windows are one
    row.  Each record adds its value at ``t`` and takes it away at
    ``t + size + 1``, so the running sum of these deltas at each window end
    is the window's total: no record is paired with another.

    The running sum is split by time buckets of ``bucket_ms`` (at least
    ``size + 1``): a record whose value is still in the sum at a bucket's
    start is carried into that bucket, so a hot key spreads over many tasks.

    With ``grace_ms`` set, records are timed against their partition's
    stream time: a record counts only in windows with ``end > stream_time -
    grace`` and defines only windows that are still open; ``distinct_rows``
    then lets the stream-time scan drop repeated records.
    """
    width = max(bucket_ms, size_ms + 1)
    t = _millis(ts)
    v = F.col(value).cast("bigint")
    src = df
    if grace_ms is None:
        entry = t
        left_open = F.lit(True)
        right_open = F.lit(True)
    else:
        src = with_stream_time(df, ts=ts, block_width=block_width,
                               distinct_rows=distinct_rows)
        close = _millis("stream_time") - F.lit(grace_ms)
        entry = F.greatest(t, close + 1)
        left_open = t > close
        right_open = t + F.lit(size_ms + 1) > close
    exit_ = t + F.lit(size_ms + 1)
    counts = entry <= t + F.lit(size_ms)

    def event(point: Column, dv: Column, dc: Column, real: Column, keep: Column) -> Column:
        return F.struct(point.alias("p"), dv.cast("bigint").alias("dv"),
                        dc.cast("bigint").alias("dc"), real.cast("int").alias("real"),
                        keep.alias("keep"))

    one, none = F.lit(1), F.lit(0)
    crosses = F.floor(entry / F.lit(width)) != F.floor(exit_ / F.lit(width))
    events = F.array(
        # window end at the record itself
        event(t, none, none, left_open, F.lit(True)),
        # the record enters the running sum
        event(entry, v, one, F.lit(False), counts),
        # it leaves the sum after size + 1 ms, where the right window ends
        event(exit_, F.when(counts, -v).otherwise(none), F.when(counts, -one).otherwise(none),
              right_open, F.lit(True)),
        # still in the sum when the exit's time bucket starts: carried into it
        event(F.floor(exit_ / F.lit(width)) * F.lit(width), v, one, F.lit(False),
              counts & crosses),
    )
    changes = (src.select(F.col(key).alias("key"), F.explode(events).alias("e"))
                  .where(F.col("e.keep"))
                  .select("key", "e.p", "e.dv", "e.dc", "e.real")
                  .withColumn("bucket", F.floor(F.col("p") / F.lit(width)).cast("bigint")))
    points = (dealt(changes, tasks, ["key", "bucket"]).groupBy("key", "bucket", "p")
                 .agg(F.sum("dv").alias("dv"), F.sum("dc").alias("dc"),
                      F.max("real").alias("real")))
    w = (Window.partitionBy("key", "bucket").orderBy("p")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = points.select("key", "p", "real",
                           F.sum("dv").over(w).alias("total"),
                           F.sum("dc").over(w).alias("n"))
    return (totals.where((F.col("real") == 1) & (F.col("n") > 0))
                  .select("key", _ts(F.col("p") - size_ms).alias("window_start"),
                          _ts(F.col("p")).alias("window_end"), "total"))


def windowed_reduce(df: DataFrame, reducer: Callable[[Column, Column], Column] | Column,
                    size_ms: int, hop_ms: int | None = None, key: str = "key",
                    value: str = "value", ts: str = "ts", order: str = "seq",
                    block_width: int = 1 << 16, name: str = "reduced",
                    sliding: bool = False) -> DataFrame:
    """Reduce each key's values per window with a caller-supplied reducer.

    Windows tumble, hop by ``hop_ms`` or, with ``sliding``, are the record-anchored
    ones of :func:`sliding_sum`.

    ``reducer`` is either an aggregate ``Column`` (``F.max("value")``, a
    grouped-aggregate pandas UDF, ...) or a binary function of Columns
    ``(acc, x) -> Column`` applied in arrival order.  A binary reducer must be
    associative, as a stream reducer is: values are reduced per block of
    offsets first, then the block results in order, so no window's values
    are gathered whole into one task.
    """
    if isinstance(reducer, Column) and not sliding:
        return windowed_aggregate(df, reducer, size_ms, hop_ms, key, ts, name)

    if sliding and not isinstance(reducer, Column):
        return sliding_reduce(df, {name: reducer}, size_ms, key, value, ts, order, block_width)
    if sliding:
        pairs = sliding_window_pairs(df, size_ms, key, ts, value).withColumn(
            "window_start_ms", F.col("end_ms") - size_ms)
        reduced = pairs.groupBy("key", "window_start_ms").agg(reducer.alias(name))
    else:
        pairs = with_windows(df, size_ms, hop_ms, ts).withColumn("key", F.col(key))
        reduced = _reduce_groups(pairs, ["key", "window_start_ms"], {name: reducer}, value, order,
                                 block_width)
    return reduced.select("key", _ts(F.col("window_start_ms")).alias("window_start"),
                          _ts(F.col("window_start_ms") + size_ms).alias("window_end"), name)


Reducer = Callable[[Column, Column], Column]


def _reduce_groups(df: DataFrame, groups: list[str], reducers: dict[str, Reducer], value: str,
                   order: str, block_width: int) -> DataFrame:
    """Reduce each group's values in order: first per block of offsets, then the blocks."""
    def fold(name: str, field: str) -> Column:
        items = F.col("items")
        rest = F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))
        return F.aggregate(rest, F.element_at(items, 1)[field],
                           lambda acc, x: reducers[name](acc, x[field])).alias(name)

    def collected(rank: str, *fields: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(F.col(rank).alias("_rank"), *fields))).alias("items")

    per_block = (df.withColumn("_blk", offset_block(order, block_width)).groupBy(*groups, "_blk")
                   .agg(collected(order, F.col(value).alias("_value")))
                   .select(*groups, "_blk", *[fold(name, "_value") for name in reducers]))
    return (per_block.groupBy(*groups).agg(collected("_blk", *reducers))
                     .select(*groups, *[fold(name, name) for name in reducers]))


def sliding_reduce(df: DataFrame, reducers: dict[str, Reducer], size_ms: int, key: str = "key",
                   value: str = "value", ts: str = "ts", order: str = "seq",
                   block_width: int = 1 << 16) -> DataFrame:
    """Reduce the values of every sliding window of :func:`sliding_sum`, one column per reducer.

    A reducer makes one value out of two Columns.  It must be associative and commutative and
    give no null, but need not be reversible: a sum can take back what leaves a window, a
    largest value can't.

    Time is cut into blocks one window long, so that a window is the end of one block and the
    start of the next.  In each block the results from its start up to every reading, and from
    every reading to its end, are found by doubling: each step joins a result with the one that
    lies twice as far off as the step before.  Two such results, one from each block, give any
    window, so no window is paired with its readings.  Readings of the same key and millisecond
    are reduced first, which bounds a block at ``size_ms + 1`` rows however hot its key is.
    """
    width, names = size_ms + 1, list(reducers)
    timed = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), _millis(ts).alias("_t"), F.col(order).alias("_o"),
        F.col(value).alias("_v"))
    rows = _reduce_groups(timed, ["key", "_t"], reducers, "_v", "_o", block_width).withColumns({
        "_block": F.floor(F.col("_t") / F.lit(width)).cast("bigint"),
        "_at": F.pmod(F.col("_t"), F.lit(width)).cast("int")})

    def joined(name: str, earlier: Column, later: Column) -> Column:
        """The result of two adjacent stretches, of which either may be missing."""
        return F.when(earlier.isNull(), later).when(later.isNull(), earlier).otherwise(
            reducers[name](earlier, later))

    in_time = Window.partitionBy("key", "_block").orderBy("_at")
    rows = rows.withColumns({f"{side}{name}": F.col(name) for side in ("_up_", "_on_")
                             for name in names})
    step = 1
    while step < width:
        rows = rows.withColumns(
            {f"_up_{n}": joined(n, F.lag(f"_up_{n}", step).over(in_time), F.col(f"_up_{n}"))
             for n in names}
            | {f"_on_{n}": joined(n, F.col(f"_on_{n}"), F.lead(f"_on_{n}", step).over(in_time))
               for n in names})
        step *= 2
    rows = rows.withColumns({f"_next_{n}": F.lead(f"_on_{n}").over(in_time) for n in names})

    # Each reading at t asks the block before for what [t - size, t] holds of it, and the block
    # after for its part of [t + 1, t + size + 1].
    def place(kind: int, block: Column, at: Column, mine: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), block.alias("block"), at.alias("at"),
                        *[F.col(f"{mine}{n}").alias(f"mine_{n}") for n in names],
                        *[(F.col(f"{side}{n}") if kind == 0 else F.lit(None)).alias(f"{side}{n}")
                          for side in ("_up_", "_on_") for n in names])

    block, at = F.col("_block"), F.col("_at")
    points = rows.select("key", F.inline(F.array(
        place(0, block, at, "_up_"), place(1, block - 1, at + 1, "_up_"),
        place(2, block + 1, at, "_next_"))))
    upto = Window.partitionBy("key", "block").orderBy("at", "kind")
    back = Window.partitionBy("key", "block").orderBy(F.desc("at"), "kind")
    found = points.withColumns(
        {f"_up_{n}": F.last(f"_up_{n}", ignorenulls=True).over(upto) for n in names}
        | {"_last": F.last(F.when(F.col("kind") == 0, F.col("at")), ignorenulls=True).over(upto)}) \
        .withColumns({f"_on_{n}": F.last(f"_on_{n}", ignorenulls=True).over(back) for n in names})
    left = F.col("kind") == 1
    end = F.when(left, (F.col("block") + 1) * width + F.col("at") - 1).otherwise(
        F.col("block") * width + F.col("at"))
    results = {n: F.when(left, joined(n, F.col(f"_on_{n}"), F.col(f"mine_{n}"))).otherwise(
        joined(n, F.col(f"mine_{n}"), F.col(f"_up_{n}"))) for n in names}
    # A window after a reading may be empty, or the one that ends at a later reading.
    real = left | (~F.col("_last").eqNullSafe(F.col("at")) & F.col("result").isNotNull())
    windows = found.where("kind > 0").withColumn("result", results[names[0]]).where(real)
    return windows.select("key", _ts(end - size_ms).alias("window_start"),
                          _ts(end).alias("window_end"),
                          *[column.alias(n) for n, column in results.items()])


def sliding_window_pairs(df: DataFrame, size_ms: int, key: str = "key", ts: str = "ts",
                         value: str = "value", before_ms: int = 0) -> DataFrame:
    """Every (sliding window, record it holds), with the window's defining ends.

    With ``before_ms``, also the records up to so long before the window.

    Windows are the record-anchored ones of :func:`sliding_sum`.  Pairs are
    found by an equi-join on ``(key, time bucket)``: buckets are ``size + 1``
    wide and each window looks in the two buckets its range can touch, so no
    pair outside the window is ever formed.  Columns: ``key, end_ms,
    t_ms, seq, partition, value``.

    Both sides have at least a row per record and are never broadcast, however small
    their compressed files look.
    """
    width = size_ms + 1
    start = F.col("end_ms") - F.lit(size_ms + before_ms)
    recs = df.select(F.col(key).alias("key"), _millis(ts).alias("t_ms"), "seq", "partition",
                     F.col(value).cast("bigint").alias("value"))
    ends = (recs.select("key", F.explode(F.array(F.col("t_ms"),
                                                 F.col("t_ms") + F.lit(width))).alias("end_ms"))
                .distinct())
    probe = ends.withColumn("bucket", F.explode(F.sequence(
        F.floor(start / F.lit(width)).cast("bigint"),
        F.floor(F.col("end_ms") / F.lit(width)).cast("bigint"))))
    held = recs.withColumn("bucket", F.floor(F.col("t_ms") / F.lit(width)).cast("bigint"))
    pairs = probe.hint("merge").join(held, ["key", "bucket"]).where(
        (F.col("t_ms") >= start) & (F.col("t_ms") <= F.col("end_ms")))
    return pairs.drop("bucket")


def sliding_changelog(df: DataFrame, size_ms: int, key: str = "key", ts: str = "ts",
                      value: str = "value", block_width: int | None = None) -> DataFrame:
    """After each record, every sliding window it updates or brings into being.

    Records of a key arrive in offset order.  A window exists once it is
    defined by records that have arrived: ``[t - size, t]`` from the record
    at ``t``, and ``[t + 1, t + size + 1]`` once both the record at ``t`` and
    a record inside that range have arrived.  After each record the job
    emits the windows that hold it and the windows its arrival creates, each
    with the sum of the arrived records it holds.  The last row of each
    window carries the total of :func:`sliding_sum`.

    Each window is set beside its records and those 1 ms before it, which may define it,
    and one scan in offset order tells which of them have arrived.  ``block_width`` cuts
    that scan into blocks of so many offsets, for windows too large for a task.
    """
    near = sliding_window_pairs(df, size_ms, key, ts, value, before_ms=1)
    inside = F.col("t_ms") >= F.col("end_ms") - F.lit(size_ms)
    marks = {"at_end": (F.col("t_ms") == F.col("end_ms")).cast("int"),
             "held": inside.cast("int"), "before": (~inside).cast("int")}
    scanned = running(near, ["key", "end_ms"], ["seq"], {
        "running_total": Measure(SUM, F.when(inside, F.col("value")).otherwise(0)),
        **{f"n_{name}": Measure(SUM, mark) for name, mark in marks.items()}},
        block=offset_block("seq", block_width) if block_width else None)

    def exists(n: dict[str, Column]) -> Column:
        return (n["at_end"] > 0) | ((n["before"] > 0) & (n["held"] > 0))

    now = exists({name: F.col(f"n_{name}") for name in marks})
    earlier = exists({name: F.col(f"n_{name}") - mark for name, mark in marks.items()})
    return scanned.where(now & (inside | ~earlier)).select(
        "key", _ts(F.col("end_ms") - size_ms).alias("window_start"),
        _ts(F.col("end_ms")).alias("window_end"), "partition", "seq", "running_total")
