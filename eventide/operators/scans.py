"""Running aggregates that stay parallel when one group is huge.

A running value per group in a fixed order (a running count, the stream
time of a partition, the latest table value as of each record) is a prefix
scan.  The plain form, an analytic window partitioned by the group, puts a
whole group in one task, and a hot key can hold a third of all rows.

:func:`running` cuts each group into blocks along its order (offset ranges
or time buckets), so the scan runs in two levels:

1. a running window within each (group, block);
2. one small row per (group, block) with the block's total, aggregated
   partially on each task, then an exclusive running total over the blocks
   of a group (a group has few blocks, so this window is cheap), joined
   back to combine with the first level.

Rows are shuffled once, by (group, block); block sizes bound the work of
each task.  The combine step must be associative: sums and counts add,
maxima take the larger, and "last non-null value" takes the later one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM = "sum"
MAX = "max"
LAST = "last"


@dataclass(frozen=True)
class Measure:
    """A running aggregate of ``expr``; ``kind`` is SUM, MAX or LAST.

    LAST keeps the latest non-null value of ``expr`` in scan order, so rows
    that should not change it carry a null there.  Wrap a value that can
    itself be null (a delete) in a struct to keep it.
    """

    kind: str
    expr: Column


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running(df: DataFrame, group: list[str], order: list[str | Column],
            measures: dict[str, Measure], block: Column | None = None,
            distinct_rows: bool = False, tasks: int | None = None) -> DataFrame:
    """Add one running aggregate column per measure, inclusive of the row.

    ``order`` must be a total order within a group.  ``block`` is a column
    that is monotone in ``order`` within a group (an offset range or a time
    bucket); without it the scan is a single window per group, which suits
    groups known to be small.  Group columns must not be null.

    With ``distinct_rows``, repeated rows of ``df`` are dropped first, by a
    distinct that collapses copies on each task before its shuffle: even if
    one row's copies were a third of the input, no task would receive more
    than one copy from each upstream task.  (Hashing the copies straight to
    their (group, block) task would save that shuffle but send all of them
    to one task.)

    Rows are dealt to ``tasks`` tasks, or as the session sets.
    """
    order_cols = _order_cols(order)
    inclusive = Window.unboundedPreceding, Window.currentRow
    if distinct_rows:
        df = df.distinct()
    if block is None:
        w = Window.partitionBy(*group).orderBy(*order_cols).rowsBetween(*inclusive)
        df = dealt(df, tasks, group)
        return df.withColumns({name: _within(m, w) for name, m in measures.items()})

    blk = "_scan_block"
    keys = [*group, blk]
    rows = dealt(df.withColumn(blk, block), tasks, keys)
    w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*inclusive)
    scanned = rows.withColumns({name: _within(m, w) for name, m in measures.items()})
    # Block totals aggregate the rows partially on each task before a small
    # shuffle; the rows' own upstream shuffle (the de-duplication, which
    # stops column pruning) is shared with the scan.
    last_row = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    totals = rows.groupBy(*keys).agg(
        *[_block_total(m, last_row).alias(name) for name, m in measures.items()])
    totals = dealt(totals, tasks, group)
    before = (Window.partitionBy(*group).orderBy(blk)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry_keys = [f"_carry_key_{i}" for i in range(len(keys))]
    carries = totals.select(
        *[F.col(k).alias(c) for k, c in zip(keys, carry_keys)],
        *[_carry(F.col(name), m.kind, before).alias(f"_carry_{name}")
          for name, m in measures.items()])
    # Plain equality on the scan's own keys: the rows are joined where they are.
    on = [scanned[k] == carries[c] for k, c in zip(keys, carry_keys)]
    joined = scanned.join(carries, on=on, how="inner").drop(*carry_keys)
    return joined.withColumns({
        name: _combine(F.col(f"_carry_{name}"), F.col(name), m.kind)
        for name, m in measures.items()
    }).drop(blk, *[f"_carry_{name}" for name in measures])


def dealt(df: DataFrame, tasks: int | None, columns: list[str]) -> DataFrame:
    """Rows with equal ``columns`` together, in ``tasks`` tasks; as they are if that is None.

    Spark sizes tasks by their compressed bytes, which for repetitive rows says little of the
    memory they take.  A number that follows the rows bounds it.
    """
    return df if tasks is None else df.repartition(tasks, *columns)


def _within(m: Measure, w: Window) -> Column:
    if m.kind == SUM:
        return F.sum(m.expr).over(w)
    if m.kind == MAX:
        return F.max(m.expr).over(w)
    if m.kind == LAST:
        return F.last(m.expr, ignorenulls=True).over(w)
    raise ValueError(f"unknown scan kind {m.kind!r}")


def _block_total(m: Measure, last_row: Column) -> Column:
    if m.kind == SUM:
        return F.sum(m.expr)
    if m.kind == MAX:
        return F.max(m.expr)
    return F.max_by(m.expr, F.when(m.expr.isNotNull(), last_row))


def _carry(total: Column, kind: str, before: Window) -> Column:
    if kind == SUM:
        return F.sum(total).over(before)
    if kind == MAX:
        return F.max(total).over(before)
    return F.last(total, ignorenulls=True).over(before)


def _combine(carry: Column, current: Column, kind: str) -> Column:
    if kind == SUM:
        return F.coalesce(carry, F.lit(0)) + current
    if kind == MAX:
        return F.greatest(carry, current)
    return F.coalesce(current, carry)


def offset_block(seq: str | Column = "seq", width: int = 1 << 16) -> Column:
    """Blocks of ``width`` consecutive offsets."""
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(s / F.lit(width)).cast("bigint")


def time_block(millis: Column, width_ms: int) -> Column:
    """Blocks of ``width_ms`` milliseconds of event time."""
    return F.floor(millis / F.lit(width_ms)).cast("bigint")
