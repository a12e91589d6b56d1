"""eventide: keyed event-log analytics on Apache Spark.

The library turns topic logs (key, value, ts, partition, seq) into typed
tables, filters and re-keys them, counts, keeps arg-max records, sums over
tumbling, hopping and record-anchored sliding windows with late-data rules,
keeps latest-value tables and their changelogs, and joins two logs by
interval, as of a time, or as tables.  Every function takes and returns
DataFrames, so the same code serves batch jobs and, where Spark allows,
Structured Streaming queries.
"""

__version__ = "0.1.0"
