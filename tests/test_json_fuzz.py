"""The alert decoder against a plain-Python statement of the same rules, on
randomly mutated payloads (made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest

from eventide.functions.codecs import decode_alert

FIELDS = ["name", "change", "up", "price", "timestamp"]
INT = re.compile(r"-?\d+")
NUMBER = re.compile(r"-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?")
LOCAL_TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?")


def expected(text):
    """(decodable, fields or None) by the rules, written without Spark."""
    if text is None or text.strip() == "null":
        return True, None
    try:
        obj = json.loads(text)
    except ValueError:
        return False, None
    if not isinstance(obj, dict) or set(obj) - set(FIELDS):
        return False, None

    def scalar(v):
        return v if isinstance(v, str) else json.dumps(v)

    name = obj.get("name")
    if isinstance(name, (dict, list)):
        return False, None
    if name is not None and not isinstance(name, str):
        name = scalar(name)
    change = obj.get("change")
    if change is None:
        change = 0
    else:
        s = scalar(int(change) if isinstance(change, float) else change).strip()
        if not INT.fullmatch(s) or not -2**31 <= int(s) < 2**31:
            return False, None
        change = int(s)
    up = obj.get("up")
    if up is None:
        up = False
    else:
        s = scalar(up).strip().lower()
        if s not in ("true", "false"):
            return False, None
        up = s == "true"
    price = obj.get("price")
    if price is None:
        price = 0.0
    else:
        s = scalar(price).strip()
        if not NUMBER.fullmatch(s):
            return False, None
        price = float(s)
    stamp = obj.get("timestamp")
    if stamp is not None:
        m = LOCAL_TIME.fullmatch(scalar(stamp).strip())
        if not m:
            return False, None
        y, mo, d, h, mi, sec, frac = m.groups()
        try:
            stamp = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec or 0),
                                int(((frac or "") + "000000")[:6]))
        except ValueError:
            return False, None
    return True, (name, change, up, price, stamp)


def mutated(rnd: random.Random) -> str | None:
    obj = {"name": rnd.choice(["ANT", "bee", "Ñandú", 'x"y']),
           "change": rnd.choice([5, 25, 26, 50, -3]),
           "up": rnd.choice([True, False]),
           "price": rnd.choice([10.5, 9.75, 3, 1e3]),
           "timestamp": "2026-03-02T10:11:12" + rnd.choice(["", ".1", ".123", ".123456",
                                                             ".123456789"])}
    for _ in range(rnd.randint(0, 3)):
        field = rnd.choice(FIELDS)
        kind = rnd.randrange(8)
        if kind == 0:
            obj.pop(field, None)
        elif kind == 1:
            obj[field] = None
        elif kind == 2 and field in obj:
            obj[field] = str(obj[field]).lower() if isinstance(obj[field], bool) \
                else str(obj[field])
        elif kind == 3:
            obj["extra"] = "z"
        elif kind == 4:
            obj[field] = rnd.choice([True, 7, 2.5, "text", [1], {"a": 1}, 2**33])
        elif kind == 5:
            obj["timestamp"] = rnd.choice(["2026-13-02T00:00", "2026-03-02 10:11:12",
                                           "2026-03-02T10: 11: 12", " 2026-03-02T10:11 "])
    text = json.dumps(obj, separators=rnd.choice([(",", ":"), (", ", ": ")]))
    roll = rnd.random()
    if roll < 0.05:
        return None
    if roll < 0.1:
        return "null"
    if roll < 0.18:
        return text[:rnd.randrange(1, len(text))]
    return text


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_decoder_agrees_with_plain_rules(spark, seed):
    rnd = random.Random(seed)
    texts = [mutated(rnd) for _ in range(500)]
    df = spark.createDataFrame([(None if t is None else t.encode("utf-8"),) for t in texts],
                               "value binary")
    got = df.select(decode_alert("value").alias("d")).collect()
    for text, row in zip(texts, got):
        ok, fields = expected(text)
        assert row.d.ok == ok, text
        if fields is None:
            assert row.d.alert is None, text
        else:
            a = row.d.alert
            assert (a.name, a.change, a.up, a.price, a.alert_time) == fields, text


def expected_quantity(text):
    """(decodable, fields or None) for a quantity payload, without Spark."""
    if text is None or text.strip() == "null":
        return True, None
    try:
        obj = json.loads(text)
    except ValueError:
        return False, None
    if not isinstance(obj, dict) or set(obj) - {"product", "quantity", "timestamp"}:
        return False, None
    product = obj.get("product")
    if isinstance(product, (dict, list)):
        return False, None
    if product is not None and not isinstance(product, str):
        product = json.dumps(product)
    out = [product]
    for field, bits in (("quantity", 32), ("timestamp", 64)):
        v = obj.get(field)
        if v is None:
            out.append(0)
            continue
        v = int(v) if isinstance(v, float) else v
        s = (v if isinstance(v, str) else json.dumps(v)).strip()
        if not INT.fullmatch(s) or not -2**(bits - 1) <= int(s) < 2**(bits - 1):
            return False, None
        out.append(int(s))
    return True, tuple(out)


@pytest.mark.parametrize("seed", [3, 4])
def test_quantity_decoder_agrees_with_plain_rules(spark, seed):
    from eventide.functions.codecs import decode_quantity

    rnd = random.Random(seed)
    texts = []
    for _ in range(400):
        obj = {"product": rnd.choice(["bolt-1", "KIT", "ñ"]),
               "quantity": rnd.choice([1, 9, 2**31 - 1, 2**31, -5, "7", " 8 ", 2.5, True]),
               "timestamp": rnd.choice([0, 1772409600000, 2**63, "12", None])}
        if rnd.random() < 0.2:
            obj.pop(rnd.choice(list(obj)))
        if rnd.random() < 0.1:
            obj["time"] = 1
        text = json.dumps(obj)
        texts.append(text[:rnd.randrange(1, len(text))] if rnd.random() < 0.1 else text)
    df = spark.createDataFrame([(t.encode("utf-8"),) for t in texts], "value binary")
    got = df.select(decode_quantity("value").alias("d")).collect()
    for text, row in zip(texts, got):
        ok, fields = expected_quantity(text)
        assert row.d.ok == ok, text
        if fields is not None:
            e = row.d.event
            assert (e.product, e.quantity, e.payload_timestamp) == fields, text
