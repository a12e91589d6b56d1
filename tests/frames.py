"""Comparing query results as sorted lists of plain Python rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sorted(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return _sorted(tuple(r) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    return _sorted(con.sql(f"SELECT {cols} FROM ({sql}) q").fetchall())


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    if got == want:
        return
    gs, ws = set(got), set(want)
    extra = sorted(gs - ws, key=str)[:5]
    missing = sorted(ws - gs, key=str)[:5]
    raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected; "
                         f"unexpected {extra}; missing {missing}")
