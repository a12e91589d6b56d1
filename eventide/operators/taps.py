"""Taps: metrics observed as a job runs, without changing its rows.

``observe`` computes the metrics in the same pass as the job and reports
them when the job's action finishes, in batch and in streaming (where they
appear in each micro-batch's progress).  A tap placed ahead of a filter sees
every row that reaches it, so place it where the rows to count are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def tap(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate ``metrics`` (e.g. ``rows=F.count(F.lit(1))``) to ``df``.

    Returns the unchanged DataFrame and the ``Observation`` whose ``get``
    holds the metrics once an action on the DataFrame has run.
    """
    observation = Observation(name)
    return df.observe(observation, *[c.alias(k) for k, c in metrics.items()]), observation
