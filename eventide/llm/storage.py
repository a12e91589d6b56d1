"""Intermediate tables, written below the shared checkpoint folder and read back."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame

from eventide.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a reader of the written table.

    Cuts the lineage and survives lost executors.  Each call takes a new
    folder; nothing is overwritten.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "eventide", "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
