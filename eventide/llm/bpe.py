"""Byte-pair encoding and decoding of whole texts with a published byte-level vocabulary."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventide.llm import words
from eventide.session import ship_package

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
#: Words remembered by a task, and the characters that a remembered word has at most.
REMEMBERED, SHORT = 500_000, 48
#: A heap entry is a pair's rank above the place of its first symbol.
_PLACE = 40
_PLACES, _NEVER = (1 << _PLACE) - 1, -(1 << _PLACE)

_ENCODED = {"n_tokens": T.LongType(), "tokens": T.BinaryType()}


def encode_texts(docs: DataFrame, vocabulary: str, special: bool = True) -> DataFrame:
    """Replace ``text`` by its ``tokens``: ids as little-endian 32-bit integers, and ``n_tokens``.

    ``vocabulary`` is the text of a ``tokenizers`` file with a byte-level BPE model;
    ids equal that library's without added special tokens.  With ``special`` false,
    the strings of special tokens inside texts are ordinary text.

    *Merging.*  A word's symbols form a doubly linked list.  A heap holds every
    mergeable pair by rank, then place; an entry whose symbols have changed since is
    stale and skipped.  A word of ``n`` bytes takes ``n log n`` steps, so a text that
    is one long word is no special case.

    Null texts are empty: no tokens.  Repeated rows stay.  Other columns pass through,
    except that ``tokens`` and ``n_tokens`` are replaced.
    """
    ship_package()
    kept = [f for f in docs.schema.fields if f.name not in ("text", *_ENCODED)]
    schema = T.StructType([*kept, *(T.StructField(n, t) for n, t in _ENCODED.items())])
    return docs.select(*[docs[f.name] for f in kept], docs["text"]).mapInArrow(
        partial(_encoded, vocabulary=vocabulary, special=special), schema)


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Replace ``tokens`` by the ``text`` they spell: the ids' vocabulary strings in a row.

    Special tokens are spelled out.  Ids outside the vocabulary spell nothing; bytes that
    are not UTF-8 become U+FFFD.  Null ``tokens`` give a null text.
    """
    ship_package()
    kept = [f for f in encoded.schema.fields if f.name not in ("text", "tokens")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType())])
    return encoded.select(*[encoded[f.name] for f in kept], encoded["tokens"]).mapInArrow(
        partial(_decoded, vocabulary=vocabulary), schema)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + n): byte for n, byte in enumerate(hidden)}


def token_bytes(vocabulary: str) -> list[bytes]:
    """The bytes of every token, by id."""
    spec = json.loads(vocabulary)
    byte_of = byte_characters()
    spelled = {n: bytes(map(byte_of.__getitem__, piece)) for piece, n in
               spec["model"]["vocab"].items()}
    spelled |= {added["id"]: added["content"].encode() for added in spec["added_tokens"]}
    return [spelled.get(n, b"") for n in range(max(spelled) + 1)]


class Encoder:
    """Encodes texts; remembers the ids of short words."""

    def __init__(self, vocabulary: str, special: bool = True):
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or not splitter or splitter["type"] != "ByteLevel" \
                or splitter["add_prefix_space"] or spec["normalizer"] \
                or any(model[k] for k in ("dropout", "continuing_subword_prefix",
                                          "end_of_word_suffix", "ignore_merges")):
            raise ValueError("not a plain byte-level BPE vocabulary")
        ids = model["vocab"]
        byte_of = byte_characters()
        self.size = len(ids)
        self.byte_ids = [n for _, n in sorted((byte, ids[c]) for c, byte in byte_of.items())]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {ids[a] * self.size + ids[b]: rank << _PLACE for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.words = _Words(self)
        self.library = Tokenizer.from_str(vocabulary).pre_tokenizer
        self.settled, self.disputed = set(), set()
        added = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings")
        longest_first = sorted(added, key=len, reverse=True)
        self.added = added if special else {}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") \
            if self.added else None

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        if self.marks is None or not self.marks.search(text):
            return self._plain(text)
        return b"".join(self.added[part] if i % 2 else self._plain(part)
                        for i, part in enumerate(self.marks.split(text)))

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def split(self, text: str) -> list[str]:
        """The words of ``text``.

        Letters that one version of Unicode knows and another doesn't would be split in
        two ways.  Texts with such a character are split by the ``tokenizers`` library.
        """
        if not text.isascii() and not self.settled.issuperset(text):
            for c in set(text) - self.settled - self.disputed:
                probe = f"a{c}b1{c}2!{c}! {c}"
                same = self._split_by_library(probe) == SPLIT.findall(probe)
                (self.settled if same else self.disputed).add(c)
            if not self.disputed.isdisjoint(text):
                return self._split_by_library(text)
        return SPLIT.findall(text)

    def _split_by_library(self, text: str) -> list[str]:
        return [text[start:end] for _, (start, end) in self.library.pre_tokenize_str(text)]

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word, by merging its best-ranked pair until none is left."""
        symbols = [self.byte_ids[byte] for byte in word]
        rank_of, merged, size, n = self.ranks.get, self.merged, self.size, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # The entry that holds for the pair starting at each symbol, below zero if it can't merge.
        live = [rank_of(a * size + b, _NEVER) + i
                for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
        heap = [entry for entry in live if entry >= 0]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i = entry & _PLACES
            if live[i] != entry:
                continue
            j = after[i]
            symbol = symbols[i] = merged[entry >> _PLACE]
            symbols[j] = -1
            after[i] = right = after[j]
            if right < n:
                live[j] = _NEVER
                before[right] = i
                live[i] = entry = rank_of(symbol * size + symbols[right], _NEVER) + i
                if entry >= 0:
                    heappush(heap, entry)
            else:
                live[i] = _NEVER
            left = before[i]
            if left >= 0:
                live[left] = entry = rank_of(symbols[left] * size + symbol, _NEVER) + left
                if entry >= 0:
                    heappush(heap, entry)
        return [symbol for symbol in symbols if symbol >= 0]


class _Words(dict):
    """Packed ids by word, filled on demand and emptied when full."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.encoder.merge(word.encode()), dtype="<u4").tobytes()
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: str,
             special: bool) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary, special)
    for batch in words.slices(batches):
        tokens = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
        counts = [len(packed) // 4 for packed in tokens]
        at = batch.schema.get_field_index("text")
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:at], pa.array(counts, pa.int64()), pa.array(tokens, pa.binary())],
            [*batch.schema.names[:at], *_ENCODED])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    spelled = token_bytes(vocabulary)
    known = len(spelled)
    for batch in words.slices(batches, "tokens"):
        texts = []
        for packed in batch.column("tokens").to_pylist():
            if packed is not None:
                ids = np.frombuffer(packed, dtype="<u4")
                packed = b"".join(map(spelled.__getitem__, ids[ids < known].tolist())) \
                    .decode("utf-8", "replace")
            texts.append(packed)
        at = batch.schema.get_field_index("tokens")
        yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string())],
                                         [*batch.schema.names[:at], "text"])
