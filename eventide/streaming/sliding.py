"""Record-anchored sliding-window sums over a stream, with per-key state.

Spark's ``window`` gives hopping windows only; windows anchored on records
need the key's recent readings.  Each key keeps the readings that an open
window can still include (time at or after ``watermark - size - 1``), and
each micro-batch re-sums, with numpy over the sorted times, every window
that its new readings fall in or create.  A window is closed once the latest
time seen has reached its end plus the grace; closed windows are not
emitted again.  The state per key is bounded by the watermark delay, not by
the length of the log.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import ship_package

OUTPUT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("total", T.LongType()),
])
STATE_SCHEMA = T.StructType([T.StructField("readings", T.StringType())])


def window_totals(times: np.ndarray, values: np.ndarray, size_ms: int,
                  ends_from: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends and totals of the sliding windows ending at or after ``ends_from``.

    ``times`` are milliseconds.  Window ends are the record times and, where
    the window holds a record, the times plus ``size + 1``.
    """
    order = np.argsort(times, kind="stable")
    t, v = times[order], values[order]
    prefix = np.concatenate([[0], np.cumsum(v)])
    ends = np.unique(np.concatenate([t, t + size_ms + 1]))
    ends = ends[ends >= ends_from]
    hi = np.searchsorted(t, ends, side="right")
    lo = np.searchsorted(t, ends - size_ms, side="left")
    held = hi > lo
    return ends[held], (prefix[hi] - prefix[lo])[held]


def _make_step(size_ms: int):
    def step(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = np.array(json.loads(state.get[0]), dtype=np.int64).reshape(-1, 2) \
            if state.exists else np.empty((0, 2), dtype=np.int64)
        new_t = np.empty(0, dtype=np.int64)
        if not state.hasTimedOut:
            for pdf in frames:
                since = pd.to_datetime(pdf["ts"], utc=True) - pd.Timestamp(0, tz="UTC")
                ms = (since // pd.Timedelta(milliseconds=1)).to_numpy(dtype=np.int64)
                values = pdf["value"].to_numpy(dtype=np.int64)
                kept = np.concatenate([kept, np.column_stack([ms, values])])
                new_t = np.concatenate([new_t, ms])
        watermark = state.getCurrentWatermarkMs()
        kept = kept[kept[:, 0] >= watermark - size_ms - 1]
        rows = pd.DataFrame(columns=OUTPUT_SCHEMA.fieldNames())
        if len(kept) and len(new_t):
            ends, totals = window_totals(kept[:, 0], kept[:, 1], size_ms, int(new_t.min()))
            # The watermark already lags by size and grace behind the latest time seen.
            open_ = ends > watermark + size_ms
            ends, totals = ends[open_], totals[open_]
            rows = pd.DataFrame({
                "key": key[0],
                "window_start": pd.to_datetime(ends - size_ms, unit="ms", utc=True),
                "window_end": pd.to_datetime(ends, unit="ms", utc=True),
                "total": totals,
            })
        if len(kept):
            state.update((json.dumps(kept.tolist()),))
            state.setTimeoutTimestamp(max(watermark, int(kept[:, 0].max())) + size_ms + 1)
        else:
            state.remove()
        yield rows

    return step


def watermark_delay(size_ms: int, grace_ms: int) -> str:
    """The watermark delay sliding windows need: a reading later than its grace
    can still belong to a window that is open."""
    return f"{size_ms + grace_ms} milliseconds"


def sliding_sum_stream(readings: DataFrame, size_ms: int) -> DataFrame:
    """Sliding-window sums of ``key, value, ts`` readings, as an update stream.

    ``readings`` must carry a watermark on ``ts`` of :func:`watermark_delay`,
    set upstream together with the removal of repeated records.
    """
    ship_package()
    timed = readings.where(F.col("key").isNotNull())
    return timed.select("key", "ts", "value").groupBy("key").applyInPandasWithState(
        _make_step(size_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "update",
        GroupStateTimeout.EventTimeTimeout)
