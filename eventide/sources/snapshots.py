"""Stored tables kept current by merges, as committed snapshot folders.

Each merge writes one new folder ``snap-<n>-<id>`` in a single Spark write;
Spark's commit protocol writes ``_SUCCESS`` last, so a folder without it is
an attempt that failed and is ignored.  Readers use the committed folder
with the largest ``n``.  Nothing is overwritten or deleted, so a merge that
fails midway leaves the stored table as it was, and a retry simply commits
the next snapshot.  One writer at a time is assumed; on a table format with
transactions (Delta Lake, Iceberg) the same merge is a ``MERGE INTO``.

A folder ``snap-<n>-since-<m>-<id>`` holds the rows of the folders ``m`` to
``n`` of a table that grows by folders, and readers take it in their place.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_SNAPSHOT = re.compile(r"^snap-(\d{10})(?:-since-(\d{10}))?-[0-9a-f]{32}$")


class Snapshot(NamedTuple):
    """A committed folder and the first and last number that it stands for."""

    n: int
    path: str
    since: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _newest_first(spark: SparkSession, store: str) -> Iterator[Snapshot]:
    """Committed folders that no larger one stands for; each is looked at only when asked for."""
    fs, root = _fs(spark, store)
    if not fs.exists(root):
        return
    found = []
    for status in fs.listStatus(root):
        m = _SNAPSHOT.match(status.getPath().getName())
        if m:
            n = int(m.group(1))
            found.append((n, n - int(m.group(2) or n), status.getPath()))
    reached = None
    for n, more, path in sorted(found, key=lambda f: f[:2], reverse=True):
        if (reached is None or n < reached) and fs.exists(path.suffix("/_SUCCESS")):
            reached = n - more
            yield Snapshot(n, posixpath.join(store, path.getName()), reached)


def committed(spark: SparkSession, store: str) -> list[Snapshot]:
    """The committed snapshots, oldest first."""
    return list(_newest_first(spark, store))[::-1]


def newest(spark: SparkSession, store: str) -> Snapshot | None:
    return next(_newest_first(spark, store), None)


def latest(spark: SparkSession, store: str) -> str | None:
    last = newest(spark, store)
    return last.path if last else None


def commit(spark: SparkSession, store: str, df: DataFrame) -> str:
    """Write ``df`` as the next snapshot of ``store``; returns its folder."""
    last = newest(spark, store)
    return commit_as(spark, store, last.n + 1 if last else 0, df)


def commit_as(spark: SparkSession, store: str, n: int, df: DataFrame,
              since: int | None = None) -> str:
    """Write ``df`` as snapshot ``n`` of ``store``, or for all from ``since``; returns its folder."""
    span = "" if since is None else f"-since-{since:010d}"
    path = posixpath.join(store, f"snap-{n:010d}{span}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return path
