"""JSON payload rules: what decodes, what is quarantined, and round trips."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from eventide.functions.codecs import decode_alert, decode_quantity
from eventide.plans.decoding import encoded_alerts
from eventide.plans.inputs import decode_alerts

ALERT_CASES = [
    # Made-up payloads, some deliberately truncated or malformed.
    # (payload text, decodable, expected alert fields or None)
    ('{"name":"ANT","change":40,"up":false,"price":6.3,"timestamp":"2026-03-02T00:00:09.140"}',
     True, ("ANT", 40, False, 6.3, dt.datetime(2026, 3, 2, 0, 0, 9, 140000))),
    ('{"timestamp":"2026-03-02T00:00:09","price":1,"change":"30","name":"x"}',
     True, ("x", 30, False, 1.0, dt.datetime(2026, 3, 2, 0, 0, 9))),
    ('{ "name" : "B" , "change" : 5 , "up" : true , "price" : 2.5 , '
     '"timestamp" : "2026-03-02T00:38:19.270000999" }',
     True, ("B", 5, True, 2.5, dt.datetime(2026, 3, 2, 0, 38, 19, 270000))),
    ("{}", True, (None, 0, False, 0.0, None)),
    ("null", True, None),
    (None, True, None),
    ('{"name":"C","change":40,"up":true,"price":6.3,"timestamp":"2026-03-02T00:03:02.60',
     False, None),
    ('{"name":"C","change":40,"venue":"x"}', False, None),
    ('{"name":"C","change":"forty"}', False, None),
    ('{"name":"C","change":99999999999}', False, None),
    ('{"name":"C","timestamp":"2026-03-02T00: 06: 46.091"}', False, None),
    ("[1,2]", False, None),
    ("", False, None),
]


def test_alert_payload_rules(spark):
    rows = [(None if t is None else t.encode("utf-8"),) for t, _, _ in ALERT_CASES]
    df = spark.createDataFrame(rows, "value binary")
    out = df.select(decode_alert("value").alias("d")).collect()
    for (text, ok, fields), r in zip(ALERT_CASES, out):
        assert r.d.ok == ok, text
        if fields is None:
            assert r.d.alert is None, text
        else:
            a = r.d.alert
            assert (a.name, a.change, a.up, a.price, a.alert_time) == fields, text


def test_quantity_payload_rules(spark):
    cases = [('{"product":"p","quantity":4,"timestamp":0}', True, ("p", 4, 0)),
             ('{"timestamp":1772409600000,"quantity":2,"product":"p"}', True,
              ("p", 2, 1772409600000)),
             ('{"product":"p","timestamp":0}', True, ("p", 0, 0)),
             ('{"product":"p","quantity":2147483648}', False, None),
             ('{"product":"p","quantity":2147483647}', True, ("p", 2147483647, 0)),
             ('{"product":"p","quantity":6,"time', False, None),
             ("null", True, None)]
    df = spark.createDataFrame([(t.encode(),) for t, _, _ in cases], "value binary")
    out = df.select(decode_quantity("value").alias("d")).collect()
    for (text, ok, fields), r in zip(cases, out):
        assert r.d.ok == ok, text
        if fields is None:
            assert r.d.event is None, text
        else:
            e = r.d.event
            assert (e.product, e.quantity, e.payload_timestamp) == fields, text


def test_exported_alerts_read_back_the_same(spark, sf_dir):
    from eventide.plans.decoding import alert_table
    from eventide.plans.inputs import PRICE_ALERTS, binary_log

    typed = alert_table(binary_log(spark, sf_dir, PRICE_ALERTS))
    exported = encoded_alerts(typed)
    back = decode_alerts(exported.withColumnRenamed("payload", "value")
                         .withColumn("ts", F.lit(None).cast("timestamp")))
    assert back.where("not _ok").count() == 0
    fields = ["name", "change", "up", "price", "alert_time"]
    joined = typed.alias("t").join(back.alias("b"), ["partition", "seq"])
    for f in fields:
        assert joined.where(f"not (t.{f} <=> b.{f})").count() == 0, f
    sample = exported.first().payload.decode("utf-8")
    assert set(json.loads(sample)) == {"name", "change", "up", "price", "timestamp"}


def test_republished_log_keeps_keys_together_in_arrival_order(spark, sf_dir):
    import glob
    import os

    import pyarrow.parquet as pq

    from eventide.plans.decoding import republish_alerts_by_name

    log = republish_alerts_by_name(spark, sf_dir, partitions=4)
    assert log.where("key IS NULL").count() == 0
    files = log.inputFiles()
    root = os.path.dirname(os.path.dirname(files[0].replace("file:", "")))
    seen = {}
    for folder in sorted(glob.glob(os.path.join(root, "partition=*"))):
        for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            table = pq.read_table(path, columns=["key", "source_partition", "source_seq"])
            keys = table.column("key").to_pylist()
            order = list(zip(table.column("source_partition").to_pylist(),
                             table.column("source_seq").to_pylist()))
            assert order == sorted(order), path
            for k in keys:
                assert seen.setdefault(k, folder) == folder, k
    assert len(seen) == log.select("key").distinct().count()
    payload = json.loads(log.first().value.decode("utf-8"))
    assert set(payload) == {"name", "change", "up", "price", "timestamp"}


def test_generic_json_decoder_takes_any_struct(spark):
    from decimal import Decimal

    from pyspark.sql import types as T

    from eventide.functions.codecs import decode_json, encode_json

    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("day", T.DateType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.IntegerType())),
    ])
    cases = [
        ('{"id": 9007199254740993, "amount": "12.50", "day": "2026-03-02", '
         '"tags": ["a", "b"], "attrs": {"x": 1}}', True),
        ('{"id": 1}', True),
        ('{"id": 1.5}', True),  # cut to 1
        ('{"id": "1.5"}', False),
        ('{"day": "2026-3-2"}', False),
        ('{"tags": "not a list"}', False),
        ('{"id": 1, "other": 2}', False),
    ]
    df = spark.createDataFrame([(t.encode(),) for t, _ in cases], "value binary")
    out = df.select(decode_json("value", schema, {"id": 0}).alias("d")).collect()
    assert [r.d.ok for r in out] == [ok for _, ok in cases]
    assert out[2].d.record.id == 1
    first = out[0].d.record
    assert (first.id, first.amount, first.day.isoformat(), first.tags, first.attrs) == \
        (9007199254740993, Decimal("12.50"), "2026-03-02", ["a", "b"], {"x": 1})
    back = df.limit(1).select(decode_json("value", schema).alias("d")) \
        .select(encode_json(F.col("d.record")).alias("v")) \
        .select(decode_json("v", schema).alias("d")).first().d
    assert back.ok and back.record == first
