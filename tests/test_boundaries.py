"""Small hand-built logs with known answers: case rules, ties, window edges,
late data, deletes and join bounds.  All names, keys and values here are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codecs import decode_int32, encode_int32
from eventide.operators import joins, windows
from eventide.operators.tables import latest_by_key
from eventide.plans import flavors, survey

UTC = dt.timezone.utc


def ordered(pairs):
    return sorted(pairs, key=lambda r: tuple((x is None, str(x)) for x in r))


def at(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def log(spark, rows, value_type="string"):
    """rows: (key, value, ts_ms[, partition]) in arrival order from seq 0."""
    data = []
    for seq, r in enumerate(rows):
        key, value, ms = r[:3]
        part = r[3] if len(r) > 3 else 0
        data.append((key, value, at(ms), part, seq))
    schema = f"key string, value {value_type}, ts timestamp, partition int, seq bigint"
    return spark.createDataFrame(data, schema)


def window_rows(df):
    return sorted((r.key, int(r.window_start.timestamp() * 1000),
                   int(r.window_end.timestamp() * 1000), r.total) for r in df.collect())


def test_survey_filters_before_lower_casing(spark):
    votes = log(spark, [("Ann", "Java", 1), ("Bo", "java", 2), ("Cy", "Rust", 3),
                        ("Ann", "Java", 4), ("Di", "Go", 5), (None, "Go", 6),
                        ("Ed", " Java", 7), ("Fy", None, 8)])
    valid = survey.valid_votes(votes)
    assert ordered((r.language, r.user) for r in valid.collect()) == ordered(
        [("java", "ann"), ("java", "ann"), ("go", "di"), ("go", None)])
    counts = {r.language: r.votes for r in survey.vote_counts(valid).collect()}
    assert counts == {"java": 2, "go": 1}


def test_coffee_lower_cases_first(spark):
    choices = log(spark, [("Ann", "MOCHA", 1), ("Bo", "mocha", 2), ("Cy", "vanilla", 3),
                          ("Di", " mocha", 4), ("Ed", "Caramel", 5),
                          ("Fy", "ｍｏｃｈａ", 6), ("İz", "MoCHa", 7)])
    valid = flavors.valid_choices(choices)
    got = sorted((r.flavor, r.user) for r in valid.collect())
    assert got == sorted([("mocha", "ann"), ("mocha", "bo"), ("caramel", "ed"),
                          ("mocha", "i̇z")])
    counts = {r.flavor: r.choices for r in flavors.choice_counts(valid).collect()}
    assert counts == {"mocha": 3, "caramel": 1}


def test_repeated_records_count_once(spark):
    rows = [("Ann", "Go", 10, 0, 5), ("Ann", "Go", 10, 0, 5), ("Bo", "Go", 11, 1, 5)]
    df = spark.createDataFrame([(k, v, at(ms), p, s) for k, v, ms, p, s in rows],
                               "key string, value string, ts timestamp, partition int, seq bigint")
    counts = {r.language: r.votes for r in survey.vote_counts(survey.valid_votes(df)).collect()}
    assert counts == {"go": 2}
    log_rows = survey.vote_changelog(survey.valid_votes(df)).orderBy("running_votes").collect()
    assert [r.running_votes for r in log_rows] == [1, 2]


WINDOW_INPUT = [("A", 1, 10000), ("A", 2, 12000), ("B", 9, 14999), ("A", 4, 15000),
                ("A", 8, 15001)]


def _readings(spark, rows=WINDOW_INPUT):
    return log(spark, [(k, v, ms) for k, v, ms in rows], "int")


def test_tumbling_and_hopping_edges(spark):
    r = _readings(spark)
    assert window_rows(windows.window_sum(r, 5000)) == [
        ("A", 10000, 15000, 3), ("A", 15000, 20000, 12), ("B", 10000, 15000, 9)]
    assert window_rows(windows.window_sum(r, 5000, 2000)) == sorted([
        ("A", 6000, 11000, 1), ("A", 8000, 13000, 3), ("A", 10000, 15000, 3),
        ("A", 12000, 17000, 14), ("A", 14000, 19000, 12),
        ("B", 10000, 15000, 9), ("B", 12000, 17000, 9), ("B", 14000, 19000, 9)])


def test_sliding_windows_closed_at_both_ends(spark):
    r = _readings(spark)
    for bucket in (5001, 7000, 60000):
        got = window_rows(windows.sliding_sum(r, 5000, bucket_ms=bucket))
        assert got == sorted([
            ("A", 5000, 10000, 1), ("A", 7000, 12000, 3), ("A", 10000, 15000, 7),
            ("A", 10001, 15001, 14), ("A", 12001, 17001, 12), ("A", 15001, 20001, 8),
            ("B", 9999, 14999, 9)]), bucket


def test_late_records_left_out_of_closed_windows(spark):
    r = log(spark, [("K", 1, 11000), ("K", 2, 16000), ("K", 4, 12000), ("K", 8, 13000),
                    ("K", 16, 15500)], "int")
    got = window_rows(windows.late_aware_window_sum(r, 5000, block_width=2))
    assert got == [("K", 10000, 15000, 1), ("K", 15000, 20000, 18)]
    late = sorted((x.seq, x.lateness_ms) for x in windows.late_records(r, 5000).collect())
    assert late == [(2, 1000), (3, 1000)]


def test_stream_time_is_per_partition(spark):
    r = log(spark, [("K", 1, 11000, 0), ("J", 2, 16000, 1), ("K", 4, 12000, 0)], "int")
    got = window_rows(windows.late_aware_window_sum(r, 5000))
    assert got == [("J", 15000, 20000, 2), ("K", 10000, 15000, 5)]


LEFT = [("A", 50, 10000), ("B", 60, 11000), ("A", 70, 13000), ("A", 80, 20000)]
RIGHT = [("C", 4, 9000), ("A", 5, 13000), ("A", 6, 13001), ("A", None, 19000)]


def _side(spark, rows):
    return log(spark, rows, "int")


def test_latest_table_applies_deletes(spark):
    table = latest_by_key(_side(spark, RIGHT))
    assert sorted((r.key, r.value) for r in table.collect()) == [("C", 4)]


def test_interval_join_bounds(spark):
    left = _side(spark, LEFT)
    right = _side(spark, [r for r in RIGHT if r[1] is not None])
    got = sorted((r.key, r.metric_one, r.metric_two, r.text) for r in
                 joins.interval_join(left, right, 3000).collect())
    assert got == [("A", 50, 5, "Metrics-1: 50, Metrics-2: 5"),
                   ("A", 70, 5, "Metrics-1: 70, Metrics-2: 5"),
                   ("A", 70, 6, "Metrics-1: 70, Metrics-2: 6")]


def test_asof_join_table_first_on_ties(spark):
    got = ordered((r.key, r.metric_one, r.metric_two) for r in
                  joins.asof_left_join(_side(spark, LEFT), _side(spark, RIGHT),
                                       bucket_ms=2000).collect())
    assert got == ordered([("A", 50, None), ("B", 60, None), ("A", 70, 5), ("A", 80, None)])


def test_table_outer_join_and_changelog(spark):
    left, right = _side(spark, LEFT), _side(spark, RIGHT)
    got = ordered((r.key, r.metric_one, r.metric_two) for r in
                  joins.table_outer_join(left, right).collect())
    assert got == ordered([("A", 80, None), ("B", 60, None), ("C", None, 4)])
    changes = joins.table_outer_changelog(left, right, bucket_ms=3000) \
        .where("key = 'A'").orderBy("ts", F.col("side").desc(), "seq").collect()
    assert [(r.metric_one, r.metric_two) for r in changes] == [
        (50, None), (50, 5), (70, 5), (70, 6), (70, None), (80, None)]


def test_int32_wire_values(spark):
    values = [7, -1, -2147483648, 2147483647, None, 0]
    df = spark.createDataFrame([(v,) for v in values], T.StructType(
        [T.StructField("m", T.IntegerType())]))
    out = df.select("m", encode_int32("m").alias("b"))
    out = out.select("m", "b", decode_int32("b").alias("back")).collect()
    hexes = {r.m: (r.b.hex().upper() if r.b is not None else None) for r in out}
    assert hexes[7] == "00000007" and hexes[-1] == "FFFFFFFF"
    assert hexes[-2147483648] == "80000000" and hexes[2147483647] == "7FFFFFFF"
    assert hexes[None] is None
    assert all(r.back == r.m for r in out)


def test_taps_report_without_changing_the_job(spark, sf_dir):
    from eventide.plans.inputs import FLAVOR_CHOICES, text_log

    log = text_log(spark, sf_dir, FLAVOR_CHOICES)
    counts, entered, passed = flavors.tapped_choice_counts(log)
    tapped = sorted(tuple(r) for r in counts.collect())
    assert tapped == sorted(tuple(r) for r in flavors.flavor_choice_counts(spark, sf_dir).collect())
    report = flavors.tap_flavor_counts(spark, sf_dir).first()
    assert entered.get["records_in"] == report.records_in
    assert passed.get["records_valid"] == report.records_valid
    assert passed.get["records_counted"] == report.records_counted
