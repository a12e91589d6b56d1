"""Coffee flavor choices: valid choices, choices per flavor, changelog and taps.

Key and value are lower-cased first, then a choice is valid when the value
is exactly one of the four flavors, so any case passes but white space and
look-alike letters do not.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import count_per_key
from eventide.operators.scans import SUM, Measure, running, time_block
from eventide.operators.taps import tap
from eventide.operators.transforms import allow_list, lower_key_value, rekey
from eventide.plans.inputs import FLAVOR_CHOICES, text_log
from eventide.session import job_folder
from eventide.sources.logs import TEXT_LOG, distinct_records
from eventide.streaming.ingest import ingest_log

# The flavors a choice may name, compared after lower-casing.
FLAVORS = ("caramel", "hazelnut", "mocha", "peppermint")


def valid_choices(log: DataFrame, distinct: bool = True) -> DataFrame:
    """``flavor, user, ts, partition, seq`` for each valid choice, once per record.

    With ``distinct`` false, repeated records are left for a later shuffle
    to drop.
    """
    lowered = lower_key_value(log)
    valid = allow_list(lowered, "value", FLAVORS)
    rekeyed = rekey(valid, "value", "key", "flavor", "user")
    return distinct_records(rekeyed) if distinct else rekeyed


def choice_counts(choices: DataFrame) -> DataFrame:
    """Choices per flavor; choices without a user are not counted."""
    return count_per_key(choices.where(F.col("user").isNotNull()), "flavor", "choices")


def choice_changelog(choices: DataFrame, bucket_ms: int = 1_000,
                     distinct_rows: bool = False) -> DataFrame:
    """The running count of a flavor after each counted choice, in (ts, partition, seq) order."""
    counted = choices.where(F.col("user").isNotNull())
    return running(counted, ["flavor"], ["ts", "partition", "seq"],
                   {"running_choices": Measure(SUM, F.lit(1).cast("bigint"))},
                   block=time_block(F.unix_millis("ts"), bucket_ms), distinct_rows=distinct_rows)


def flavor_valid_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Valid flavor choices as (flavor, user) pairs."""
    return valid_choices(text_log(spark, folder, FLAVOR_CHOICES))


def flavor_choice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counted flavor choices per flavor."""
    return choice_counts(flavor_valid_choices(spark, folder))


def choice_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The choice-count table as a changelog: one row per counted choice."""
    choices = valid_choices(text_log(spark, folder, FLAVOR_CHOICES), distinct=False)
    return choice_changelog(choices, distinct_rows=True).select(
        "flavor", "user", "ts", "partition", "seq", "running_choices")


def tapped_choice_counts(log: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """Choice counts with two taps: records entering and records valid.

    The taps report ``records_in`` and ``records_valid``/``records_counted``
    once the counts have been computed, from the same pass; the counts are
    exactly those of :func:`choice_counts`.
    """
    records, entered = tap(distinct_records(log), "flavor_records_in",
                           records_in=F.count(F.lit(1)))
    valid, passed = tap(valid_choices(records), "flavor_records_valid",
                        records_valid=F.count(F.lit(1)),
                        records_counted=F.count("user"))
    return choice_counts(valid), entered, passed


def tap_flavor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the choice counts and report their records in, valid and counted, as one row."""
    counts, entered, passed = tapped_choice_counts(text_log(spark, folder, FLAVOR_CHOICES))
    run_folder = posixpath.join(job_folder(spark, "tap_flavor_counts", folder), uuid.uuid4().hex)
    counts.write.parquet(run_folder)  # the job's own output, as without the taps
    seen = {**entered.get, **passed.get}
    names = ["records_in", "records_valid", "records_counted"]
    return spark.range(1).select(*[F.lit(seen[name]).cast("long").alias(name) for name in names])


def ingest_flavor_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the choice log into a typed table below the session's checkpoint folder."""
    return ingest_log(spark, folder, FLAVOR_CHOICES, TEXT_LOG, "ingest_flavor_choices")


# Expected-result SQL (DuckDB) over the raw log, as tests of the jobs above.  Both
# key and value are lower-cased with Unicode's default mapping (DuckDB needs
# the dotted capital I mapped first).
VALID_CHOICES_SQL = """
SELECT DISTINCT lower(replace(value, 'İ', 'i' || chr(775))) AS flavor,
       lower(replace(key, 'İ', 'i' || chr(775))) AS user, ts, partition, seq
FROM flavor_choices
WHERE lower(replace(value, 'İ', 'i' || chr(775)))
      IN ('caramel', 'hazelnut', 'mocha', 'peppermint')
"""

CHOICE_COUNTS_SQL = f"""
SELECT flavor, count(*)::BIGINT AS choices
FROM ({VALID_CHOICES_SQL}) v
WHERE user IS NOT NULL
GROUP BY flavor
"""

CHOICE_CHANGELOG_SQL = f"""
SELECT flavor, user, ts, partition, seq,
       row_number() OVER (PARTITION BY flavor ORDER BY ts, partition, seq)::BIGINT
         AS running_choices
FROM ({VALID_CHOICES_SQL}) v
WHERE user IS NOT NULL
"""

TAP_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT partition, seq FROM flavor_choices))::BIGINT
         AS records_in,
       (SELECT count(*) FROM ({VALID_CHOICES_SQL}) v)::BIGINT AS records_valid,
       (SELECT count(*) FROM ({VALID_CHOICES_SQL}) v WHERE user IS NOT NULL)::BIGINT
         AS records_counted
"""

INGESTED_CHOICES_SQL = "SELECT DISTINCT key, value, ts, partition, seq FROM flavor_choices"
