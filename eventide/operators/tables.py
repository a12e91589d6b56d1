"""Latest-value tables and changelogs.

A log read as a table keeps the last arrival per key; a null value deletes
the key.  The changelog of a table is one row per update.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str = "key", value: str = "value",
                  order: str = "seq", carry: Sequence[str] = ("ts", "seq"),
                  keep_deletes: bool = False) -> DataFrame:
    """Per key, the row of the last arrival (largest ``order``).

    A trailing null value is a delete: the key has no row, unless
    ``keep_deletes`` is set, which keeps it as a tombstone row (used by
    merges and streams, which must pass deletes on).  Null keys are dropped.
    The aggregate runs partially before the shuffle, so a hot key does not
    land whole in one task.
    """
    cols = [value, *[c for c in carry if c != value]]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    out = (df.where(F.col(key).isNotNull())
             .groupBy(key).agg(last.alias("_last"))
             .select(key, "_last.*"))
    return out if keep_deletes else out.where(F.col(value).isNotNull())
