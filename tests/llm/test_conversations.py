"""Repairs of small made-up conversations, worked out by hand."""

import hashlib

from pyspark.sql import functions as F

from eventide.llm.conversations import (conversation_digests, conversation_faults, place_turns,
                                        plan_repairs, repaired_turns)

SCHEMA = "conv_id string, turn int, role string, text string, score double"


def repaired(spark, rows):
    """``(cost, illegal, audit, role:text lines)`` and faults per conversation."""
    turns = spark.createDataFrame([(*row, 1.0) for row in rows], SCHEMA)
    placed = place_turns(turns)
    edits, costs = plan_repairs(placed)
    left = repaired_turns(placed, edits)
    lines = {}
    for row in left.orderBy("place").collect():
        lines.setdefault(row.conv_id, []).extend(f"{t.role}:{t.text}" for t in row.turns)
    audits = {r.conv_id: r for r in conversation_digests(left).collect()}
    for conv_id, kept in lines.items():
        assert audits[conv_id].repaired_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    plans = {r.conv_id: (r.cost, r.illegal, audits[r.conv_id].audit, lines[r.conv_id])
             for r in costs.collect()}
    return plans, {r.conv_id: tuple(r)[1:] for r in conversation_faults(placed).collect()}


def test_edits(spark):
    plans, faults = repaired(spark, [
        ("good", 0, "system", "Be kind."), ("good", 1, "user", "Hi!"), ("good", 2, "assistant", "Hi."),
        ("alone", 4, "user", "Who?"),
        ("twice", 0, "user", "Hi!"), ("twice", 0, "user", "Hi!"), ("twice", 1, "assistant", "Yes."),
        ("roles", 0, "user", "Hi!"), ("roles", 3, "user", "Hello."),
        ("blank", 0, "user", " \n"), ("blank", None, None, None),
        (None, 0, "user", "Hi!"), (None, 1, "assistant", "Oh.")])
    assert plans == {
        "good": (0, 0, "KKK", ["system:Be kind.", "user:Hi!", "assistant:Hi."]),
        "alone": (2, 0, "D", []),
        "twice": (2, 1, "KDK", ["user:Hi!", "assistant:Yes."]),
        "roles": (1, 1, "KR", ["user:Hi!", "assistant:Hello."]),
        "blank": (4, 1, "DD", []),
        None: (0, 0, "KK", ["user:Hi!", "assistant:Oh."])}
    assert faults == {"good": (0, 0, 0, 0), "alone": (0, 0, 0, 0), "twice": (0, 0, 1, 0),
                      "roles": (2, 0, 0, 0), "blank": (0, 2, 0, 0), None: (0, 0, 0, 0)}


def test_a_repeat_of_many_rows_and_a_long_text(spark):
    plans, _ = repaired(spark, [("a", 0, "user", "x" * 2_000_000 + "?"), ("a", 1, "assistant", "Yes."),
                                *[("a", 1, "assistant", "Yes.")] * 3000])
    cost, illegal, audit, _ = plans["a"]
    assert (cost, illegal, audit) == (6000, 3000, "KK" + "D" * 3000)


def test_no_turns(spark):
    assert repaired(spark, []) == ({}, {})
    assert place_turns(spark.createDataFrame([], SCHEMA).withColumn("place", F.lit(1))).count() == 0
