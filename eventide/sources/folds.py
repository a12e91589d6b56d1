"""Order-dependent folds kept current while their records arrive in any order.

A fold such as "the deepest fall since the highest price" depends on the order of a
key's records, so a late one can't simply be added to the result.  The records are
therefore kept, each once, and with them a state for each block of a key's records.  New
records redo the blocks that they fall in and no others; the states are then merged in order.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.aggregates import FOLD_BLOCK, fold_blocks, merge_blocks
from eventide.sources import snapshots
from eventide.sources.records import add_records, next_batch, read_records


@dataclass(frozen=True)
class KeyedFold:
    """A caller's fold, as :func:`~eventide.operators.aggregates.keyed_fold` takes it.

    ``rows`` is the schema of the records, which have ``partition`` and ``seq``.  Records are
    folded in the order of ``order``, whose first column ``time`` is a timestamp; a
    block holds ``block_ms`` of it.
    """

    rows: T.StructType
    key: str
    order: tuple[str, ...]
    fold: Callable[[dict | None, pd.DataFrame], dict | None]
    combine: Callable[[dict | None, dict | None], dict | None]
    state: T.StructType
    block_ms: int = 3_600_000

    @property
    def block(self) -> Column:
        return F.floor(F.unix_millis(self.order[0]) / F.lit(self.block_ms)).cast("long")

    @property
    def blocks(self) -> T.StructType:
        return T.StructType([self.rows[self.key], T.StructField(FOLD_BLOCK, T.LongType()),
                             *self.state.fields])


def merge_into_fold(batch: DataFrame, store: str, fold: KeyedFold) -> None:
    """Add the records of ``batch`` to the fold kept in ``store``.

    Batches may overlap, repeat and come in any order.  Records with a null key or time are
    left out.  The states take up every record stored since they were last committed, so a
    merge that failed halfway is made good by the next.
    """
    spark = batch.sparkSession
    records, states = posixpath.join(store, "records"), posixpath.join(store, "states")
    rows = batch.select(*fold.rows.fieldNames()).where(
        F.col(fold.key).isNotNull() & F.col(fold.order[0]).isNotNull())
    number = next_batch(spark, records)
    add_records(rows, number, records)
    done = next_batch(spark, states) - 1
    new = read_records(spark, records, fold.rows, after=done)
    touched = new.select(fold.key, fold.block.alias(FOLD_BLOCK)).distinct().persist()
    first, last = touched.agg(F.min(FOLD_BLOCK), F.max(FOLD_BLOCK)).first()
    old = _states(spark, store, fold)
    if first is None:
        if done < 0:
            snapshots.commit_as(spark, states, number, old)
        return
    # Bounds on the time itself, by which Parquet's statistics pass over other records.
    bound = lambda block: F.timestamp_millis(F.lit(block * fold.block_ms))
    time = F.col(fold.order[0])
    again = (read_records(spark, records, fold.rows).where((time >= bound(first)) & (time < bound(last + 1)))
             .withColumn(FOLD_BLOCK, fold.block)
             .join(touched, [fold.key, FOLD_BLOCK], "left_semi").select(*fold.rows.fieldNames()))
    redone = fold_blocks(again, fold.key, fold.order, fold.block, fold.fold, fold.state)
    kept = old.join(touched, [fold.key, FOLD_BLOCK], "left_anti").select(*fold.blocks.fieldNames())
    snapshots.commit_as(spark, states, number, kept.unionByName(redone))
    touched.unpersist()


def folded(spark: SparkSession, store: str, fold: KeyedFold) -> DataFrame:
    """The fold's result over all records merged so far: one row per key."""
    return merge_blocks(_states(spark, store, fold), fold.key, fold.combine, fold.state)


def _states(spark: SparkSession, store: str, fold: KeyedFold) -> DataFrame:
    path = snapshots.latest(spark, posixpath.join(store, "states"))
    return (spark.read.schema(fold.blocks).parquet(path) if path
            else spark.createDataFrame([], fold.blocks))
