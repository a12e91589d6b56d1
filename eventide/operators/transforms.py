"""Row-at-a-time operators: filters, key and value mapping, re-keying.

Each is a plain projection or predicate, so Catalyst fuses them into the
scan's code-generated stage and pushes predicates on stored columns into the
Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allow_list(df: DataFrame, column: str | Column, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose value is exactly one of ``allowed`` (no trimming, case-sensitive)."""
    return df.where(_col(column).isin(list(allowed)))


def lower_key_value(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Lower-case key and value with Unicode's locale-independent mapping."""
    return df.withColumns({key: F.lower(F.col(key)), value: F.lower(F.col(value))})


def rekey(df: DataFrame, new_key: str | Column, new_value: str | Column,
          key_name: str = "key", value_name: str = "value",
          keep: Iterable[str] = ("ts", "partition", "seq")) -> DataFrame:
    """Replace key and value in one projection, keeping time and record id.

    Swapping key and value is ``rekey(df, "value", "key")``.
    """
    return df.select(_col(new_key).alias(key_name), _col(new_value).alias(value_name),
                     *keep)


def project_value(df: DataFrame, field: str, value: str = "value") -> DataFrame:
    """Replace a struct value by one of its fields; key and time stay."""
    return df.withColumn(value, F.col(value).getField(field))


def event_time_from_record(df: DataFrame, value: str = "value", ts: str = "ts",
                           field: str = "timestamp") -> DataFrame:
    """Time events by their record time and stamp it into the payload.

    The payload's own time field is overwritten with the record time in
    epoch milliseconds; whatever the producer put there is ignored.
    """
    return df.withColumn(value, F.col(value).withField(field, F.unix_millis(F.col(ts))))


def drop_null_keys_and_values(df: DataFrame, key: str = "key",
                              value: str = "value") -> DataFrame:
    """Grouping skips records without a key or a value."""
    return df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
