"""URL filters, WARC derivatives and vector search."""

import base64
import gzip
import hashlib
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.language import fit_languages, identify_languages
from eventide.llm.markup import visible_text
from eventide.llm.urls import Rule, filter_urls, fit_url_filter, starter_labels
from eventide.llm.vector_search import MTree, nearest_vectors
from eventide.llm.warc import derive_records, derived_records, unpacked
from tests.llm.rows import none

RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/de/", "block")]


def test_url_rules_and_model(spark):
    # Made-up addresses; the model never saw these.
    cases = [("https://WWW.Example.ORG/es/1?x=/", "www.example.org", "/es/1", "example.org/es/", "block"),
             ("http://example.org", "example.org", "", None, "allow"),
             ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
             ("http://a.com/de/x#/y", "a.com", "/de/x", "com/de/", "block"),
             ("http://mega-casino-night.example.net/en/7", "mega-casino-night.example.net", "/en/7", None, "block"),
             ("http://village-museum.example.net/en/7", "village-museum.example.net", "/en/7", None, "allow"),
             ("no address", "", "", None, None), (None, "", "", None, None),
             ("x://y?://z/", "y", "", None, None)]
    pages = spark.createDataFrame([(i, case[0], "mine") for i, case in enumerate(cases)],
                                  "page_id int, url string, rule string").withColumn("row", F.lit(3))
    model = fit_url_filter(starter_labels(spark))
    found = {row.page_id: row for row in filter_urls(pages, RULES, model).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")
    assert filter_urls(none(pages), [], model).count() == 0


def test_url_model_on_names_it_never_met(spark):
    # Made-up names; their compounds are in no list, and neither are the ordinary words.
    junk = ["lucky-slots", "pokerstarz", "hot-nude-pics", "discountpills", "banner-tracker",
            "get-backlinks", "paydayloan", "keygens4u", "replica-bags", "sexcams"]
    good = ["old-maps", "farmhouse-cooking", "citylibrary", "bird-watching", "stadium-tours",
            "mathcircle", "pianolessons", "adriatic-sailing", "peaceful-gardens", "open-lectures"]
    names = [(f"https://{name}.example.net/en/1", name) for name in junk + good]
    pages = spark.createDataFrame(names, "url string, name string")
    found = {row.name: row.verdict
             for row in filter_urls(pages, [], fit_url_filter(starter_labels(spark))).collect()}
    assert sum(found[name] == "block" for name in junk) >= 8
    assert sum(found[name] == "allow" for name in good) >= 9


def test_warc_records_round_trip(spark):
    body = "<html lang=fr><title>T</title><p>Caf\u00e9 &amp; th\u00e9</p></html>".encode("latin-1")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Made-Up: 1\r\n\r\n"
    headers = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/",
               "WARC-Date": "2026-03-02T00:00:00Z", "WARC-Payload-Digest": "sha1:ABC"}
    rows = [(headers, http + body), (None, None), ({"WARC-Record-ID": None}, b"junk"),
            (headers | {"WARC-Record-ID": "2"}, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89")]
    responses = spark.createDataFrame(rows, "headers map<string,string>, block binary")
    found = derive_records(responses).collect()
    assert sorted(row.type for row in found) == ["conversion"] + ["metadata"] * 4
    records = {}
    for row in found:
        head, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = rest[:int(fields["Content-Length"])]
        assert version == "WARC/1.1" and rest == block + b"\r\n\r\n"
        digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert fields["WARC-Block-Digest"] == row.block_digest == f"sha1:{digest}"
        assert fields["WARC-Refers-To"] == row.refers_to
        records[row.type, row.refers_to] = fields, block
    fields, text = records["conversion", "<urn:uuid:1>"]
    assert text.decode() == "T\nCaf\u00e9 & th\u00e9"
    assert fields["WARC-Source-Payload-Digest"] == "sha1:ABC"
    about = records["metadata", "<urn:uuid:1>"][1].decode()
    assert "http-header-x-made-up: 1\r\n" in about and "language: fr\r\n" in about
    assert f"conversion: {fields['WARC-Record-ID']}\r\n" in about
    assert derive_records(none(responses)).count() == 0


def test_packed_and_chunked_responses_are_read():
    page = b"<!--" + b"x" * 20_000 + b" <html lang=de> -->\n<html class=a lang='fr-CA'><head>" \
        + b"y" * 9_000 + b"<meta charset=latin-1></head><p>caf\xe9 charset=utf-16</p></html>"
    packer = zlib.compressobj(wbits=-15)
    chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (page[:7], page[7:]))
    sent = {("gzip", ""): gzip.compress(page[:99]) + gzip.compress(page[99:]),
            ("deflate", ""): zlib.compress(page), ("deflate", " "): packer.compress(page) + packer.flush(),
            ("", "chunked"): chunks + b"0\r\n\r\n", ("", "Chunked"): page, ("GZIP", " "): page,
            ("identity", "chunked"): chunks}
    for (encoding, transfer), body in sent.items():
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {encoding}\r\n" \
            f"Transfer-Encoding: {transfer}\r\n\r\n"
        about, text = derived_records({}, head.encode() + body)
        assert b"caf\xc3\xa9 charset=utf-16\r\n\r\n" in text["record"], (encoding, transfer)
        assert b"language: fr\r\n" in about["record"]
    cut = gzip.compress(random.Random(1).randbytes(200_000).hex().encode())[:-50_000]
    assert len(unpacked(cut, "gzip")) > 100_000
    assert unpacked(page, "br") == b"" and unpacked(b"", "gzip") == b""


def test_large_components_keep_exact_scores(spark):
    rows = [(0, [1.0, 2.0]), (1, [40e6, 1.0]), (2, [40e6, 2.0]), (3, [-3e7, 5e7]), (4, [1e30, 0.0]),
            (5, [3.0, 1.0]), (6, [float(2 ** 25), 0.015625])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.lit(True), k=6).collect()
    whole = {i: [int(x * 64 // 1) for x in vector] for i, vector in rows}
    most = 2 ** 63 - 1
    for query in whole:
        scores = {i: max(-most, min(most, sum(a * b for a, b in zip(whole[query], whole[i]))))
                  for i in whole if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] \
            == [(i, scores[i]) for i in best]


def test_languages_of_a_large_host(spark):
    # Made-up pages: most lie on one host, and the short ones say little by themselves.
    say = {"fr": "le chat est dans la maison avec nous", "de": "die katze ist mit uns in dem haus"}
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(say.items())],
                                 "doc_id long, text string, lang string")
    pages = [(i, "http://big.example.fr/1", f"<html lang=fr><p>{say['fr']}</p>") for i in range(3000)]
    pages += [(3000, "http://big.example.fr/2", ""), (3001, "http://a.example.de/", f"<p>{say['de']}</p>"),
              (3002, None, None), (None, "http://a.example.de/", say["de"])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {row.page_id: row for row in identify_languages(frame, fit_languages(docs)).collect()}
    assert len(found) == len(pages)
    assert found[3000].language == "fr" and found[3000].probability > 0.9
    assert found[3001].language == found[None].language == "de"


def test_visible_text_of_broken_markup():
    assert visible_text("a < b <!-- <p> --><b>c</b><br>d<script>x = '<p>'</script>e") == "a < b c\nde"
    assert visible_text("a<script>never closed") == "a"
    assert visible_text("") == ""
    assert visible_text("<p" * 50_000) == ""


def test_nearest_vectors_equal_brute_force(spark):
    pick = random.Random(6)
    rows = [(i, [pick.gauss(0, 0.1) for _ in range(8)]) for i in range(1500)]
    rows += [(i, rows[3][1]) for i in range(1500, 1600)]  # copies tie
    odd = [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (None, rows[0][1]),
           (2003, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(frame, F.col("vec_id") % 100 == 0, k=7).collect()
    whole = np.floor(64 * np.array([x for _, x in rows], dtype=np.float32).astype(float)).astype(int)
    for query in range(0, 1600, 100):
        scores = whole @ whole[query]
        best = sorted((i for i in range(1600) if i != query), key=lambda i: (-scores[i], i))[:7]
        own = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query)
        assert own == [(rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    few = frame.where("vec_id < 3")
    assert nearest_vectors(few, F.col("vec_id") == 0, k=7).count() == 2
    assert nearest_vectors(none(frame), F.lit(True)).count() == 0


def test_tree_skips_far_pages():
    pick = np.random.default_rng(7)
    centers = pick.integers(-500, 500, (20, 4))
    vectors = (centers[pick.integers(0, 20, 20_000)] + pick.integers(-5, 5, (20_000, 4))).astype(np.int64)
    tree = MTree(np.arange(20_000), vectors)
    for i in range(50):
        ids, scores = tree.search(vectors[i], 5, i)
        assert scores.tolist() == sorted(np.delete(vectors @ vectors[i], i))[::-1][:5]
    assert tree.computed < 50 * 20_000 / 4
