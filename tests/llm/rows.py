"""Small made-up documents, odd ones included."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = ["bor", "dal", "fen", "gim", "hul", "kep", "lor", "mus", "nid", "pag", "rin", "sov",
              "tul", "vem", "wix", "zor"]


def prose(seed, n=60):
    """Invented words in sentences."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(VOCABULARY, k=pick.randint(1, 3))) for _ in range(n)]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)).capitalize() + "."


def documents(spark, texts):
    """One document per text; ids count from 0."""
    rows = [(i, text, "en", "src0", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty and very long texts, repeated rows and a clashing column."""
    rows = [(None, None, None, None, None), (1, None, "en", None, 0), (2, "", None, "src1", 0),
            (3, " \n\t", "en", "src1", 3), (None, prose(5), "en", "src1", 1),
            (4, prose(6, 150_000), "en", "src1", 1), (5, prose(7), "fr", "src2", 1),
            (5, prose(7), "fr", "src2", 1), (6, "a" * 600_000, "fr", "src2", 1),
            (7, "\u0000 \ufffd \U0001f600 é", "fr", "src2", 1)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash"))


def none(frame):
    return frame.where("false")
