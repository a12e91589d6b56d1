"""Language survey: valid votes, votes per language and its changelog.

A vote is valid when its value is exactly ``Go``, ``Java`` or ``Python``; the
check is case-sensitive and runs before anything is lower-cased.  Valid votes
are re-keyed by language, both sides lower-cased, and counted per language
(records, not users: a repeated vote counts again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import count_per_key
from eventide.operators.scans import SUM, Measure, running, time_block
from eventide.operators.transforms import allow_list, rekey
from eventide.plans.inputs import SURVEY_VOTES, text_log
from eventide.sources.logs import TEXT_LOG, distinct_records
from eventide.streaming.ingest import ingest_log

# The languages a survey vote may name, in their only valid spelling.
LANGUAGES = ("Go", "Java", "Python")


def valid_votes(log: DataFrame, distinct: bool = True) -> DataFrame:
    """``language, user, ts, partition, seq`` for each valid vote, once per record.

    With ``distinct`` false, repeated records are left for a later shuffle
    to drop.
    """
    valid = allow_list(log, "value", LANGUAGES)
    rekeyed = rekey(valid, F.lower("value"), F.lower("key"), "language", "user")
    return distinct_records(rekeyed) if distinct else rekeyed


def vote_counts(votes: DataFrame) -> DataFrame:
    """Votes per language; votes without a user are not counted."""
    counted = votes.where(F.col("user").isNotNull())
    return count_per_key(counted, "language", "votes")


def vote_changelog(votes: DataFrame, bucket_ms: int = 1_000,
                   distinct_rows: bool = False) -> DataFrame:
    """The running count of a language after each counted vote.

    After the re-key a language's votes come from every source partition, so
    arrival order is ``(ts, partition, seq)``.  The running count is a
    two-level scan over time buckets: a language is never one task.
    """
    counted = votes.where(F.col("user").isNotNull())
    return running(counted, ["language"], ["ts", "partition", "seq"],
                   {"running_votes": Measure(SUM, F.lit(1).cast("bigint"))},
                   block=time_block(F.unix_millis("ts"), bucket_ms), distinct_rows=distinct_rows)


def survey_valid_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid survey votes as (language, user) pairs."""
    return valid_votes(text_log(spark, folder, SURVEY_VOTES))


def survey_vote_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counted survey votes per language."""
    return vote_counts(survey_valid_votes(spark, folder))


def vote_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The vote-count table as a changelog: one row per counted vote."""
    votes = valid_votes(text_log(spark, folder, SURVEY_VOTES), distinct=False)
    return vote_changelog(votes, distinct_rows=True).select(
        "language", "user", "ts", "partition", "seq", "running_votes")


def ingest_survey_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the vote log into a typed table below the session's checkpoint folder."""
    return ingest_log(spark, folder, SURVEY_VOTES, TEXT_LOG, "ingest_survey_votes")


# Expected-result SQL (DuckDB) over the raw log, as tests of the jobs above.  DuckDB
# lower-cases a dotted capital I without its combining dot, so it is mapped
# first to keep Unicode's default lower-casing.
UNICODE_LOWER_KEY = "lower(replace(key, 'İ', 'i' || chr(775)))"

VALID_VOTES_SQL = f"""
SELECT DISTINCT lower(value) AS language, {UNICODE_LOWER_KEY} AS user, ts, partition, seq
FROM survey_votes
WHERE value IN ('Go', 'Java', 'Python')
"""

VOTE_COUNTS_SQL = f"""
SELECT language, count(*)::BIGINT AS votes
FROM ({VALID_VOTES_SQL}) v
WHERE user IS NOT NULL
GROUP BY language
"""

VOTE_CHANGELOG_SQL = f"""
SELECT language, user, ts, partition, seq,
       row_number() OVER (PARTITION BY language ORDER BY ts, partition, seq)::BIGINT
         AS running_votes
FROM ({VALID_VOTES_SQL}) v
WHERE user IS NOT NULL
"""

INGESTED_VOTES_SQL = "SELECT DISTINCT key, value, ts, partition, seq FROM survey_votes"
