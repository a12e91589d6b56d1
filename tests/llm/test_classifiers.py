"""Quality and toxicity on held-out made-up texts, and on odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.llm.language import fit_languages, identify_languages
from eventide.llm.quality import fit_quality, score_quality
from eventide.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm.rows import documents, none, odd_documents, prose

INSULTS = ["grubface", "mudbrain", "slimewit"]  # made up for the test


def test_quality_of_held_out_texts(spark):
    texts = [prose(i) if i % 5 else "BUY!! " + prose(i).upper().replace(" ", "!! ") for i in range(600)]
    docs = documents(spark, texts)
    trusted = docs.where("doc_id % 5 != 0 AND doc_id < 400").select("doc_id")
    model = fit_quality(docs.where("doc_id < 400"), trusted)
    assert 0.7 < model.prior < 0.9
    held = score_quality(docs.where("doc_id >= 400"), model)
    right = held.where((F.col("quality_score") >= 0.5) == (F.col("doc_id") % 5 != 0)).count()
    assert right >= 196


def test_toxic_passages_are_found(spark):
    pick = random.Random(1)
    texts = []
    for i in range(900):
        words = prose(i, 80).split()
        if i % 6 == 0:
            words[40:42] = pick.choices(INSULTS, k=2)
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 6 == 0).cast("int").alias("toxic"))
    model = fit_toxicity(docs, labels.where("doc_id < 600"))
    rows = score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert sum((row.toxic_score >= 0.5) == (row.doc_id % 6 == 0) for row in rows) >= 297
    marked = [row.text[span.start:span.end] for row in rows for span in row.toxic_passages]
    assert len(marked) >= 50
    assert sum(any(word in text for word in INSULTS) for text in marked) >= 0.95 * len(marked)


def test_maximal_segments_equal_their_definition():
    def slow(scores, first, last):
        """The best segment, then the same to its left and right."""
        if first >= last:
            return []
        best = max(((sum(scores[i:j]), -(j - i), i, j) for i in range(first, last)
                    for j in range(i + 1, last + 1)))
        if best[0] <= 0:
            return []
        return slow(scores, first, best[2]) + [(best[2], best[3])] + slow(scores, best[3], last)

    import numpy as np

    pick = random.Random(2)
    for _ in range(300):
        # Uneven powers of two have no equal sums, so the segments are unique.
        scores = [pick.choice((-1, 1)) * 2.0 ** -k for k in pick.sample(range(1, 30), 12)]
        found = [(a, b) for a, b, _ in maximal_segments(np.array(scores))]
        assert found == slow(scores, 0, len(scores)), scores


@pytest.mark.parametrize("fit, score", [
    (lambda docs: fit_quality(docs, docs.select("doc_id")), score_quality),
    (lambda docs: fit_toxicity(docs, docs.select("doc_id", F.lit(1).alias("toxic"))), score_toxicity)])
def test_odd_rows_and_empty_tables(spark, fit, score):
    docs = odd_documents(spark)
    for taught in (docs, none(docs)):
        scored = score(docs, fit(taught))
        values = scored.select([c for c in scored.columns if c.endswith("_score")][0]).collect()
        assert scored.columns[:len(docs.columns)] == docs.columns
        assert len(values) == docs.count() and all(0 <= row[0] <= 1 for row in values)
        assert score(none(docs), fit(taught)).count() == 0


def test_languages_use_markup_where_text_is_silent(spark):
    english = ["the weather in the north was better than they thought"] * 30
    german = ["das wetter im norden war besser als wir dachten und gut"] * 30
    docs = documents(spark, english + german).withColumn(
        "lang", F.when(F.col("doc_id") < 30, "en").otherwise("de"))
    model = fit_languages(docs)
    page = lambda lang, text: f"<html lang='{lang}'><body><script>the</script><p>{text}</p></body></html>"
    rows = [(i, f"https://{lang}.example.org/{i}", page(lang, text[0])) for i, (lang, text) in
            enumerate([("en", english), ("de", german)] * 10)]
    rows += [(90, "https://de.example.org/x", page("de", "12 34")), (91, None, None), (None, "", ""),
             (92, "https://en.example.org/y", page("xx", english[0]))]
    found = identify_languages(spark.createDataFrame(rows, "page_id int, url string, html string"), model)
    by_id = {row.page_id: row for row in found.collect()}
    assert len(by_id) == len(rows)
    assert all(by_id[i].language == ("de" if i % 2 else "en") for i in range(20))
    assert by_id[90].language == "de" and by_id[92].language == "en"
    assert all(0 < row.probability <= 1 for row in by_id.values())
    unknown = identify_languages(found.selectExpr("page_id", "'' url", "'' html"),
                                 fit_languages(none(docs)))
    assert unknown.where("language IS NOT NULL").count() == 0
