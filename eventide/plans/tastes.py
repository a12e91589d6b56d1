"""Users' current language votes crossed with their current flavor choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.flavors import VALID_CHOICES_SQL, valid_choices
from eventide.plans.inputs import FLAVOR_CHOICES, SURVEY_VOTES, text_log
from eventide.plans.survey import VALID_VOTES_SQL, valid_votes


def taste_matrix(votes: DataFrame, choices: DataFrame) -> DataFrame:
    """Users per ``language`` and ``flavor``, each by their latest valid vote and choice.

    Who has voted but not chosen, or the other way round, counts under ``none``.  Both logs
    are aggregated together, partially on each task, so a busy user costs a row per task; a
    repeated record can't change what is latest.
    """
    both = votes.select("user", "language", F.lit(None).cast("string").alias("flavor"),
                        "ts", "partition", "seq").unionByName(
        choices.select("user", F.lit(None).cast("string").alias("language"), "flavor",
                       "ts", "partition", "seq")).where(F.col("user").isNotNull())
    at = F.struct("ts", "partition", "seq")
    current = both.groupBy("user").agg(*[
        F.coalesce(F.max_by(name, F.when(F.col(name).isNotNull(), at)), F.lit("none")).alias(name)
        for name in ("language", "flavor")])
    return current.groupBy("language", "flavor").agg(F.count("*").alias("users"))


def language_flavor_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """How many users go with each language and flavor."""
    return taste_matrix(valid_votes(text_log(spark, folder, SURVEY_VOTES), distinct=False),
                        valid_choices(text_log(spark, folder, FLAVOR_CHOICES), distinct=False))


# Expected-result SQL (DuckDB), as a test of the job above.
LANGUAGE_FLAVOR_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_VOTES_SQL}) x WHERE user IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user ORDER BY ts DESC, partition DESC, seq DESC) = 1),
c AS (SELECT * FROM ({VALID_CHOICES_SQL}) x WHERE user IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user ORDER BY ts DESC, partition DESC, seq DESC) = 1)
SELECT coalesce(language, 'none') AS language, coalesce(flavor, 'none') AS flavor, count(*) AS users
FROM v FULL JOIN c ON v.user = c.user GROUP BY ALL
"""
