"""Token ids and alignments against the tokenizers' own libraries and plain loops."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventide.llm import alignment
from eventide.llm.bpe import Encoder, decode_texts, encode_texts, token_bytes
from eventide.llm.queries import document_tokens, tokenizer_alignment
from tests.llm.rows import documents, none, odd_documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["<|endoftext|>", "<|", "a", "é", " ", "  ", "\n", "'s", "'LL", "12", "Ⅷ", "!", "\u0000", "日本",
         "\U0001f600", "▁", "꟎", "\U00011db0", " ", "\x1c", "\x85", "é", "the",
         "<0x41>", "ing", "▁▁"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def mixed(seed, n=2000):
    """Made-up texts of characters that tokenizers treat in special ways."""
    pick = random.Random(seed)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 25))) for _ in range(n)]


def sha(data):
    return hashlib.sha256(data).hexdigest()


def saved(frame, scratch, name="documents"):
    frame.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_library(vocabulary, special):
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = not special
    texts = [*mixed(1), *map(prose, range(50)), "ab" * 20_000, " " * 20_000]
    encoder = Encoder(vocabulary, special)
    found = [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_document_tokens_keep_their_contract(spark, scratch, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    docs = documents(spark, [*mixed(2, 200), None, ""]).union(odd_documents(spark).drop("score"))
    rows = document_tokens(spark, saved(docs, scratch)).collect()
    want = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()),
             sha(library.decode(ids, skip_special_tokens=False).encode())] += 1
    assert Counter(map(tuple, rows)) == want


def test_encoding_replaces_its_columns(spark, vocabulary):
    docs = odd_documents(spark).withColumn("tokens", F.lit(1))
    encoded = encode_texts(docs, vocabulary)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "score", "n_tokens", "tokens"]
    same = decode_texts(encoded, vocabulary).select("text").collect()
    assert sorted(r.text for r in same) == sorted(r.text or "" for r in docs.collect())
    assert encode_texts(none(docs), vocabulary).count() == 0
    broken = spark.createDataFrame([(None,), (b"\xff\xff\xff\x00" + bytes([128, 0, 0, 0]),)],
                                   "tokens binary")
    spelled = token_bytes(vocabulary)[128].decode("utf-8", "replace")
    assert [r.text for r in decode_texts(broken, vocabulary).collect()] == [None, spelled]


def groups_of(a, b):
    """Groups and links of two lists of ``(id, start, end)``, by comparing all pairs."""
    links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
    cuts = sorted({x[2] for x in a} & {y[2] for y in b})
    written, start = [], 0
    for end in cuts:
        part = [",".join(str(t[0]) for t in side if start <= t[1] and t[2] <= end)
                for side in (a, b)]
        written.append("|".join(part))
        start = end
    return written, links


def spans(ids, spelled):
    out, at = [], 0
    for n in ids:
        out.append((n, at, at + len(spelled[n])))
        at += len(spelled[n])
    return out


def test_alignment_keeps_its_contract(spark, scratch, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    a_spelled = token_bytes(vocabulary)
    b_spelled = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(n)
                 else piece.replace("▁", " ").encode()
                 for n, piece in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]
    docs = documents(spark, [*mixed(3, 400), *map(prose, range(60)), None, "", "a" * 3000])
    docs = docs.union(docs.limit(20)).withColumn("block", F.lit("clash"))
    want, counts = [], Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        spelled = (" " + (text or "")).encode()
        a = library.encode(spelled.decode(), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        if not text or any(b"".join(names[n] for n in ids) != spelled
                           for ids, names in ((a, a_spelled), (b, b_spelled))):
            a, b = [], []
        written, links = groups_of(spans(a, a_spelled), spans(b, b_spelled))
        counts.update(links)
        want.append((doc_id, len(a), len(b), written, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    assert sum(1 for row in want if not row[4]) > 20
    expected = Counter(
        (doc_id, n_a, n_b, len(written), len(links),
         sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
         sha(";".join(written).encode()) if written else "")
        for doc_id, n_a, n_b, written, links in want)
    found = tokenizer_alignment(spark, saved(docs, scratch))
    assert Counter(map(tuple, found.collect())) == expected


def test_repeated_words_are_encoded_once(vocabulary, monkeypatch):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    encoded, plain = [], alignment._vocabulary_encoder

    def counted(*args):
        encode = plain(*args)
        return lambda text: encoded.append(text) or encode(text)

    monkeypatch.setattr(alignment, "_vocabulary_encoder", counted)
    monkeypatch.setattr(alignment.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts = pa.RecordBatch.from_pydict({"text": ["zebra crossing ahead " * 50] * 40})
    rows = pa.Table.from_batches(alignment._aligned(
        iter([texts, texts]), vocabulary, pieces, alignment.same_bytes(vocabulary, pieces), True))
    assert len(rows) == 80 and len(set(rows.column("groups").to_pylist())) == 1
    assert sum(map(len, encoded)) < 100


def test_counts_of_a_large_batch_take_little_memory():
    """A number for each of the batch's 8 million groups would take 64 MB."""
    same, rows = np.arange(100), 8000
    ids = pa.array(np.tile(np.arange(100, dtype=np.int32), 10 * rows))
    exact = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * 1000), ids)
    batch = pa.RecordBatch.from_arrays([exact], ["exact"])
    tracemalloc.start()
    try:
        counted = list(alignment._exact_counts(iter([batch]), same))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 32 << 20
    assert counted[0].column("links").to_pylist() == [10 * rows] * 100


def test_texts_are_rated_block_by_block(spark, scratch, vocabulary):
    """Python gets the tokens of one block at a time, never those of 10,000 texts."""
    plan = tokenizer_alignment(spark, saved(documents(spark, ["one text", "another"]), scratch)) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan


def test_alignment_of_odd_documents(spark, scratch):
    spaces = documents(spark, [" " * 1_500_000 + "a"]).withColumn("score", F.lit(""))
    docs = odd_documents(spark).union(spaces)
    rows = tokenizer_alignment(spark, saved(docs, scratch)).collect()
    assert max(r.n_links for r in rows) > 90_000
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.collect())
    assert all((r.n_links == 0) == (r.groups_sha256 == "") for r in rows)
    empty = saved(none(docs), f"{scratch}/empty")
    assert tokenizer_alignment(spark, empty).count() == 0
