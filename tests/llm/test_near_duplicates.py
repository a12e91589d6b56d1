"""Near duplicates against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import near_duplicates as module
from eventide.llm import words
from eventide.llm.components import connected_components
from eventide.llm.near_duplicates import drop_near_duplicates, link_sets, near_duplicates
from tests.llm.rows import documents, none, odd_documents, prose


def edited(text, share, seed):
    pick = random.Random(seed)
    return " ".join("edit" + str(pick.random()) if pick.random() < share else word
                    for word in text.split())


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def groups(texts, threshold):
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [shingles(text) for text in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) * 100 >= threshold * 100 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [root(i) for i in range(len(texts))]


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_groups_equal_all_pairs(spark, threshold):
    base = [prose(i, 200) for i in range(12)]
    texts = base + [edited(text, share, k) for k, text in enumerate(base)
                    for share in (0.0, 0.004, 0.01, 0.02, 0.1)]
    texts += ["one two three", "One  two\nthree", "one two", "", None, None]
    rows = near_duplicates(documents(spark, texts), threshold).collect()
    found = {row.doc_id: row for row in rows}
    expected = groups(texts, threshold)
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert all(found[i].n_shingles == len(shingles(text)) for i, text in enumerate(texts))
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_TEXTS", 6)
    texts = []
    for k in range(3):
        text = prose(k, 200)
        texts += [edited(text, share, i) for i in range(12) for share in (0.005, 0.03)]
        for i in range(25):  # a chain: only neighbours are alike
            text = edited(text, 0.015, 100 * k + i)
            texts.append(text)
    expected = groups(texts, 0.8)
    assert 3 < len(set(expected)) < len(texts) / 2
    found = near_duplicates(documents(spark, texts), miss=0.0001).collect()
    assert dict((row.doc_id, row.component_id) for row in found) == dict(enumerate(expected))


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert all(row.kept and row.component_id is None for row in found if row.doc_id is None)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 0, 1, 2, 3, 4, 5, 6, 7]
    assert near_duplicates(none(docs)).count() == 0


def test_hashes_follow_words_and_texts():
    texts = ["Ab  cd e", "", None, "x", "ab", "AB cd E f g h", "é à\tb", "ab cd e f g h", "q" * 600_000]
    found, bounds = words.word_hashes(*words.text_bytes(pa.array(texts)))
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert np.diff(bounds).tolist() == [len(own) for own in split]
    names = dict(zip(found.tolist(), (word.lower() for own in split for word in own)))
    assert len(set(names.values())) == len(names)
    sliced = list(words.slices(iter([pa.RecordBatch.from_pydict({"text": texts})]), limit=10))
    assert sum(batch.num_rows for batch in sliced) == len(texts)


def test_linked_sets_span_each_part():
    pick = random.Random(3)
    sets = []
    for _ in range(6):
        own = pick.sample(range(10_000), 100)
        for _ in range(20):
            own = own[:]
            own[pick.randrange(100)] = pick.randrange(10_000)  # a chain of small changes
            sets.append(np.unique(np.array(own, dtype=np.uint64)))
    a, b = link_sets(list(range(len(sets))), sets, 0.9)
    parts = {i: {i} for i in range(len(sets))}
    for i, j in zip(a, b):
        merged = parts[i] | parts[j]
        parts.update(dict.fromkeys(merged, merged))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            common = len(np.intersect1d(x, y))
            if common >= 0.9 * (len(x) + len(y) - common):
                assert j in parts[i]


def test_components_of_paths_loops_and_nulls(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (200, 201), (201, 200), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(found) == {**dict.fromkeys(range(41), 0), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
