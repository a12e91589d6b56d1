"""The corpus operators applied to whole tables, with production settings.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.alignment import align_texts, count_links, rate_links
from eventide.llm.bpe import decode_texts, encode_texts
from eventide.llm.decontaminate import find_benchmark_passages
from eventide.llm.language import fit_languages, identify_languages
from eventide.llm.mixing import mix_sources
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.personal_data import KINDS, find_personal_data, fit_personal_data
from eventide.llm.quality import fit_quality, score_quality
from eventide.llm.storage import stored
from eventide.llm.toxicity import fit_toxicity, score_toxicity
from eventide.llm.urls import Rule, filter_urls, fit_url_filter, starter_labels
from eventide.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are 85 % alike, and the one each keeps."""
    return near_duplicates(_table(spark, folder, "documents"), threshold=0.85, miss=0.0005)


def _held_out(folds: int, fold: int) -> Column:
    """Documents kept from learning: a fold by the CRC-32 of the id's decimal text."""
    own = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    return F.coalesce(own, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality; a quarter is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    learned = ~_held_out(4, 2)
    trusted = _table(spark, folder, "labels").where((F.col("quality") == 1) & learned)
    model = fit_quality(docs.where(learned), trusted)
    return score_quality(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, and where; a fifth is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~_held_out(5, 0)).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxic_passages").alias("passages"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark item."""
    return find_benchmark_passages(_table(spark, folder, "documents"),
                                   _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_personal_data(docs))
    exact = F.filter("personal_data", lambda span: span["pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(exact, lambda span: span["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(exact), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


#: Sources that publish books and references rather than web pages.
BOOK_SOURCES = [f"src{n}" for n in range(12, 20)]
#: Weights of the mix: books count more than their size, and less common languages too.
MIX = {("web",): 2, ("books",): 3, ("web", "en"): 3, ("books", "en"): 2}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of nine tenths of the corpus's size, weighted by domain, language and source."""
    docs = _table(spark, folder, "documents")
    return mix_sources(with_domain(docs), MIX, budget=0.9, seed=17)


def with_domain(docs: DataFrame) -> DataFrame:
    books = F.coalesce(F.col("source").isin(BOOK_SOURCES), F.lit(False))
    return docs.withColumn("domain", F.when(books, "books").otherwise("web"))


#: Allowed and blocked parts of the web that no model may overrule.
URL_RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"),
             Rule("example.org", "/en/1", "block"), Rule("com", "/fr/", "allow"),
             Rule("com", "/de/", "block")]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule if by one."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    model = fit_url_filter(starter_labels(spark))
    return filter_urls(pages, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "blocked_chance")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, with the evidence of its markup, address and host."""
    model = fit_languages(_table(spark, folder, "documents"))
    return identify_languages(_table(spark, folder, "pages").select("page_id", "url", "html"), model)


def _tokenizer(name: str, folder: str | None) -> bytes:
    """A tokenizer file, read once and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, and what they decode to, as digests."""
    vocabulary = _tokenizer("byte_bpe_50k.json", tokenizers).decode()
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    encoded = encoded.withColumn("ids_sha256", F.sha2("tokens", 256))
    return decode_texts(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str,
                        tokenizers: str | None = None) -> DataFrame:
    """How each document's tokens line up between two tokenizers, and how usual its links are."""
    files = (_tokenizer("byte_bpe_50k.json", tokenizers).decode(),
             _tokenizer("piece_bpe_32k.model", tokenizers))
    aligned = align_texts(_table(spark, folder, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    counts = stored(count_links(aligned, *files), "link-counts")
    return rate_links(aligned, counts, *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
