"""Each symbol's deepest fall from an earlier peak price, kept current by slices of the alert log.

The drawdown from one alert to a later one is ``1 - later price / earlier price``.  The
largest depends on the order of the prices, so it is an order-dependent fold: alerts are
ordered by their own time, whenever they arrive.
"""

from __future__ import annotations

import posixpath

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.inputs import DECODED_ALERTS_SQL, decode_alerts
from eventide.sources.folds import KeyedFold, folded, merge_into_fold
from eventide.sources.logs import RECORD_ID
from eventide.sources.records import add_records, next_batch

PRICES = T.StructType().add("key", "string").add("price", "double").add("ts", "timestamp") \
    .add("partition", "integer").add("seq", "long")
STATE = T.StructType().add("alerts", "long").add("high", "double").add("high_ts", "timestamp") \
    .add("low", "double").add("low_ts", "timestamp").add("drawdown", "double") \
    .add("peak_ts", "timestamp").add("trough_ts", "timestamp")


def drawdown_step(state: dict | None, rows: pd.DataFrame) -> dict | None:
    """Take up the next alerts of a symbol, in order."""
    if rows.empty:
        return state
    price, ts = rows["price"].to_numpy(), rows["ts"]
    high = np.maximum.accumulate(price)
    fall = 1 - price / high
    trough, top, low = int(fall.argmax()), int(price.argmax()), int(price.argmin())
    fell = bool(fall[trough] > 0)
    peak = int((price == high[trough]).argmax())
    return drawdown_merge(state, {
        "alerts": len(rows), "high": float(price[top]), "high_ts": ts.iloc[top],
        "low": float(price[low]), "low_ts": ts.iloc[low], "drawdown": float(fall[trough]),
        "peak_ts": ts.iloc[peak] if fell else None, "trough_ts": ts.iloc[trough] if fell else None})


def drawdown_merge(earlier: dict | None, later: dict | None) -> dict | None:
    """The state of two runs of alerts that follow each other.

    The deepest fall lies in one of them, or leads from the first's highest price to the
    second's lowest.  Of equal ones, the first to reach its lowest price is kept.
    """
    if earlier is None or later is None:
        return later if earlier is None else earlier
    across = {"drawdown": 1 - later["low"] / earlier["high"], "peak_ts": earlier["high_ts"],
              "trough_ts": later["low_ts"]}
    best = earlier
    if across["drawdown"] > best["drawdown"]:
        best = across
    if later["drawdown"] > best["drawdown"] or (
            best is across and later["drawdown"] == across["drawdown"]
            and later["trough_ts"] < across["trough_ts"]):
        best = later
    top = later if later["high"] > earlier["high"] else earlier
    low = later if later["low"] < earlier["low"] else earlier
    return {"alerts": earlier["alerts"] + later["alerts"], "high": top["high"],
            "high_ts": top["high_ts"], "low": low["low"], "low_ts": low["low_ts"],
            **{name: best[name] for name in ("drawdown", "peak_ts", "trough_ts")}}


DRAWDOWN = KeyedFold(PRICES, "key", ("ts", "seq", "partition"), drawdown_step, drawdown_merge, STATE)


def merge_drawdown_slice(spark: SparkSession, store: str, slice_log: DataFrame,
                         fold: KeyedFold = DRAWDOWN) -> None:
    """Merge a slice of the alert log into the fold of prices in ``store``.

    Counted are alerts with a key and a finite price above 0.  Records that don't decode go
    to the store's quarantine, each once.
    """
    decoded = decode_alerts(slice_log).persist()
    bad = decoded.where(~F.col("_ok")).select(*RECORD_ID, F.col("value").cast("string").alias("raw"))
    quarantine = posixpath.join(store, "_quarantine")
    add_records(bad, next_batch(spark, quarantine), quarantine)
    price = F.col("price")
    merge_into_fold(decoded.where(F.col("_ok") & (price > 0) & (price < float("inf"))), store, fold)
    decoded.unpersist()


def stored_drawdowns(spark: SparkSession, store: str) -> DataFrame:
    """Per symbol, its alerts and its deepest fall with the times of its peak and trough."""
    return folded(spark, store, DRAWDOWN).select("key", "alerts", "drawdown", "peak_ts", "trough_ts")


# Expected-result SQL (DuckDB): every alert against the highest price so far.
DRAWDOWNS_SQL = f"""
WITH a AS (SELECT key, price, ts, partition, seq FROM ({DECODED_ALERTS_SQL}) d
           WHERE key IS NOT NULL AND price > 0 AND isfinite(price)),
r AS (SELECT *, max(price) OVER (PARTITION BY key ORDER BY ts, seq, partition) AS high FROM a),
f AS (SELECT *, 1 - price / high AS fall, count(*) OVER (PARTITION BY key) AS alerts,
        row_number() OVER (PARTITION BY key ORDER BY 1 - price / high DESC, ts, seq, partition) AS n
      FROM r),
first AS (SELECT key, price, min(ts) AS ts FROM a GROUP BY key, price)
SELECT f.key, f.alerts, f.fall AS drawdown, CASE WHEN f.fall > 0 THEN first.ts END AS peak_ts,
       CASE WHEN f.fall > 0 THEN f.ts END AS trough_ts
FROM f JOIN first ON first.key = f.key AND first.price = f.high WHERE f.n = 1
"""
