"""The row before or after each row of a group, also where one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, group: str, order: str, columns: Sequence[str], block: Column,
                   name: str, after: bool = False) -> DataFrame:
    """Add ``columns`` of the row before each row of its group as struct ``name``, or of the one after.

    ``order`` is unique within a group and ``block`` is monotone in it.  Rows are sorted
    within (group, block); only the outermost row of each block meets the next block's, so no
    group is gathered in one task.  The struct is null where there is no such row.
    """
    packed = F.struct(*columns)
    rows = df.withColumn("_block", block)
    inner = Window.partitionBy(group, "_block").orderBy(order)
    outer = Window.partitionBy("_group").orderBy("_edge")
    step, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    edges = (rows.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_edge"))
             .agg(edge(packed, order).alias("_row"))
             .select("_group", "_edge", step("_row").over(outer).alias("_beyond")))
    found = rows.withColumn(name, step(packed).over(inner))
    joined = found.join(edges, (F.col(group) == F.col("_group")) & (F.col("_block") == F.col("_edge")))
    return joined.withColumn(name, F.coalesce(name, "_beyond")).select(*df.columns, name)
