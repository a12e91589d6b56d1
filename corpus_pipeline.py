"""Turn a table of raw documents into a training mix, stage by stage.

Low-quality texts go first, then near duplicates and documents with benchmark
passages.  What stays is masked for personal data and mixed to target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontaminate import drop_contaminated
from eventide.llm.mixing import mix_sources
from eventide.llm.near_duplicates import drop_near_duplicates
from eventide.llm.personal_data import fit_personal_data, mask_personal_data
from eventide.llm.quality import fit_quality, score_quality
from eventide.llm.queries import MIX, with_domain
from eventide.llm.storage import stored

#: Documents less likely than this to be good are rejected; doubtful ones stay.
LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents unlike those that ``labels`` marks as good."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    scored = score_quality(docs, fit_quality(docs, trusted))
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles are four fifths alike."""
    return drop_near_duplicates(docs, threshold=0.8, miss=0.0005)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring ``n_chars`` up to date."""
    masked = mask_personal_data(docs, fit_personal_data(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by the weights of their domain, language and source."""
    return mix_sources(with_domain(docs), MIX, budget=0.9, seed=17)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("mix", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read back by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
