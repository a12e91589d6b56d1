"""Language of web pages: text, markup, address and host evidence fused by Bayes' rule."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm import words
from eventide.llm.markup import declared_language, visible_text
from eventide.llm.storage import stored
from eventide.llm.urls import url_parts
from eventide.session import ship_package

#: Documents of known language that a fit reads at most, and hashed cells for letter triples.
SAMPLE = 20_000
CELLS = 1 << 16
#: Letter triples that a text counts as at most: those of one text aren't independent.
EVIDENCE = 15.0
#: Pages that a wider level (all pages, then the domain) counts as in a host's prior.
SMOOTHING = 5.0


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each cell by language."""

    languages: list[str]
    scores: np.ndarray


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn letter triples from up to ``sample`` of ``docs (doc_id, text, lang)``."""
    ship_package()
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    order = F.xxhash64("doc_id", F.lit("language"))
    chosen = F.broadcast(known.select("doc_id").orderBy(order, "doc_id").limit(sample).distinct())
    counts = (known.select("doc_id", "text", "lang").join(chosen, "doc_id")
              .mapInArrow(_counted, "lang string, cells array<long>")
              .select("lang", F.posexplode("cells").alias("cell", "n"))
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).where("n > 0").toArrow())
    languages = sorted(set(counts.column("lang").to_pylist()))
    totals = np.full((CELLS, len(languages)), 0.5)
    at = {lang: i for i, lang in enumerate(languages)}
    totals[counts.column("cell").to_numpy(),
           [at[lang] for lang in counts.column("lang").to_pylist()]] += counts.column("n").to_numpy()
    return LanguageModel(languages, np.log(totals / totals.sum(axis=0)).astype(np.float32))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each of ``pages (page_id, url, html)``.

    Returns ``page_id, language, probability, text_language, declared_language``.  The text's
    likelihood meets three more kinds of evidence, all learned from the pages themselves by
    grouped sums of what their texts say: how often pages of a language declare each markup
    language, and have each address suffix, and which languages a host publishes.  A host's
    prior leans on its domain's, and that on all pages', the more the fewer pages it has;
    a page's own text is left out of it.

    An empty page is judged by the rest of the evidence.  Null columns count as empty, and
    other columns are left out.  Repeated rows count each time.  Of languages that are equally
    likely, the first by name is taken.  If the model knows no language, ``language`` is null.
    """
    ship_package()
    n = len(model.languages)
    if not n:
        return pages.select("page_id", F.lit(None).cast("string").alias("language"),
                            F.lit(0.0).alias("probability"),
                            F.lit(None).cast("string").alias("text_language"),
                            F.lit(None).cast("string").alias("declared_language"))
    kind = pages.schema["page_id"].dataType.simpleString()
    host = F.regexp_replace(url_parts(F.col("url"))[0], r"^(.*@)|(:[0-9]*)$", "")
    read = pages.select("page_id", host.alias("host"), "html").mapInArrow(
        partial(_read, model=model),
        f"page_id {kind}, host string, declared string, likelihood array<double>, text array<double>")
    read = (read.withColumn("suffix", F.substring_index("host", ".", -1))
            .withColumn("domain", F.substring_index("host", ".", -2))
            .withColumn("declared", F.when(F.col("declared").isin(model.languages), F.col("declared"))
                        .otherwise(F.when(F.col("declared").isNull(), "").otherwise("other"))))
    rows = stored(read, "pages")

    sums = [F.sum(F.col("text")[i]).alias(f"s{i}") for i in range(n)]
    total = F.array(*[f"s{i}" for i in range(n)])
    pages_read, *everywhere = rows.agg(F.count(F.lit(1)), *sums).first()
    everywhere = [value or 0.0 for value in everywhere]
    for name in ("declared", "suffix", "domain", "host"):
        held = (rows.groupBy(name).agg(F.count(F.lit(1)).alias("pages"), *sums)
                .select(F.col(name).alias("_name"), "pages", total.alias("_sums")))
        rows = _with_sums(rows, name, held, pages_read)

    beliefs = []
    for i in range(n):
        own = F.col("text")[i]
        every = F.lit((everywhere[i] + 1) / (sum(everywhere) + n))
        by_domain = _smoothed("domain_sums", i, every, n)
        prior = _smoothed("host_sums", i, by_domain, n)
        evidence = F.col("likelihood")[i] + F.log(prior)
        for name in ("declared", "suffix"):
            evidence += F.log((F.greatest(F.col(f"{name}_sums")[i] - own, F.lit(0.0)) + 0.5)
                              / (everywhere[i] + 5))
        beliefs.append(evidence)
    rows = rows.withColumn("beliefs", F.array(*beliefs))
    most = F.array_max("beliefs")
    names = F.array(*map(F.lit, model.languages))
    chance = 1 / F.aggregate("beliefs", F.lit(0.0), lambda total, x: total + F.exp(x - most))
    by_text = F.when(F.array_max("likelihood") > F.array_min("likelihood"),
                     names[F.array_position("text", F.array_max("text")).cast("int") - 1])
    return rows.select(
        "page_id", names[F.array_position("beliefs", most).cast("int") - 1].alias("language"),
        chance.alias("probability"), by_text.alias("text_language"),
        F.when(F.col("declared") != "", F.col("declared")).alias("declared_language"))


def _with_sums(rows: DataFrame, name: str, held: DataFrame, pages: int) -> DataFrame:
    """Add each row's group sums without dealing a large group's rows to one task.

    Groups with over a thousandth of all pages are a thousand at most, and are broadcast.  Their
    rows take keys of their own in the join with the other groups, so that they stay spread.
    """
    large = F.col("pages") * 1000 > pages
    few = F.broadcast(held.where(large).select(F.col("_name").alias("_large"), F.col("_sums").alias("_most")))
    rows = rows.join(few, F.col(name) == F.col("_large"), "left")
    key = F.when(F.col("_large").isNull(), F.col(name)).otherwise(
        F.concat(F.lit("\n"), F.xxhash64("page_id", "host").cast("string")))
    rows = rows.join(held.where(~large).drop("pages"), key == F.col("_name"), "left")
    return rows.withColumn(f"{name}_sums", F.coalesce("_most", "_sums")).drop(
        "_large", "_most", "_name", "_sums")


def _smoothed(sums: str, i: int, wider: Column, n: int) -> Column:
    """Share of language ``i`` among other pages of a group, leaning on the wider group's."""
    others = F.greatest(F.col(sums)[i] - F.col("text")[i], F.lit(0.0))
    pages = sum((F.col(sums)[k] for k in range(1, n)), F.col(sums)[0]) - 1
    return (others + SMOOTHING * wider) / (F.greatest(pages, F.lit(0.0)) + SMOOTHING)


def _triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each three bytes in a row, and the text that they are of."""
    offsets, data = words.text_bytes(column)
    data = words.LOWER[data].astype(np.uint32)
    data[data < 65] = 32  # digits, punctuation and white space say little
    owner = np.repeat(np.arange(len(column)), np.diff(offsets))
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    code = (data[:-2] << 16) + (data[1:-1] << 8) + data[2:]
    inside = owner[:-2] == owner[2:]
    return ((code * np.uint32(2654435761)) >> 16).astype(np.int64)[inside], owner[:-2][inside]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in words.slices(batches):
        cells, owner = _triples(batch.column("text"))
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)[owner]
        for lang in set(langs):
            own = np.bincount(cells[langs == lang], minlength=CELLS)
            totals[lang] = totals.get(lang, 0) + own
    for lang, counts in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([counts])], ["lang", "cells"])


def _read(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    n = len(model.languages)
    for batch in words.slices(batches, "html"):
        pages = [value.as_py() or "" for value in batch.column("html")]
        cells, owner = _triples(pa.array([visible_text(page) for page in pages], pa.string()))
        seen = np.bincount(owner, minlength=len(pages))
        sums = np.column_stack([np.bincount(owner, model.scores[cells, k], minlength=len(pages))
                                for k in range(n)])
        likelihood = sums * np.minimum(1, EVIDENCE / np.maximum(seen, 1))[:, None]
        likelihood -= likelihood.max(axis=1, keepdims=True)
        text = np.exp(likelihood)
        text /= text.sum(axis=1, keepdims=True)
        ends = np.arange(len(pages) + 1, dtype=np.int32) * n
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("host"),
             pa.array([declared_language(page) for page in pages], pa.string()),
             pa.ListArray.from_arrays(ends, likelihood.ravel()),
             pa.ListArray.from_arrays(ends, text.ravel())],
            ["page_id", "host", "declared", "likelihood", "text"])
