"""How the tokens of two tokenizers line up over the same texts."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import words
from eventide.llm.bpe import SPLIT, Encoder, token_bytes
from eventide.session import ship_package

#: A link's tokens in one number: A's id above, B's id in the lower half.
HALF = 32
#: Bytes of text that are aligned at once and share a block.
BLOCK_BYTES = 1 << 19
#: A space with a word on both sides.
WORD_END = re.compile(r" (?=\S)(?<=\S )")
#: Words, and characters of them, beyond which a task forgets the alignments of words it met.
KNOWN_WORDS, KNOWN_BYTES = 1 << 16, 1 << 21
#: Words encoded in one go.
TOGETHER = 256
#: Exact groups counted at once.
GROUPS_AT_ONCE = 1 << 19

_ALIGNED = {"n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(),
            "n_links": T.LongType(), "groups": T.StringType(), "block": T.LongType(),
            "exact": T.ArrayType(T.IntegerType(), False),
            "links": T.ArrayType(T.LongType(), False)}
_RATED = {"n_best": T.LongType(), "count_sum": T.LongType()}


def align_texts(docs: DataFrame, vocabulary: str, pieces: bytes) -> DataFrame:
    """Encode ``text`` with both tokenizers and cut it wherever tokens of both end.

    A is a byte-level BPE ``vocabulary`` (a ``tokenizers`` file's text), which reads a
    space before the text; B is a SentencePiece model, which adds that space itself.
    Strings of special tokens are ordinary text.  Between two cuts lies a group; each A
    token of it is linked with each B token whose bytes it shares.  Replaces ``text`` by

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and links;
    * ``groups``: ``a1,a2|b1;a3|b2``, the ids of every group in order;
    * ``exact``: A's ids of the groups of one token each, where B's id is the one that
      :func:`same_bytes` gives;
    * ``links``: the links of all other groups, two ids in a number;
    * ``block``: texts handled together.  Store the result before using it further.

    Texts that are null or empty, and those that B cannot spell (its model may
    normalise), have no tokens: zeros and empty values.  Repeated rows stay.  Other
    columns pass through, but for those named above.
    """
    ship_package()
    kept = [f for f in docs.schema.fields if f.name not in ("text", *_ALIGNED, *_RATED)]
    schema = T.StructType([*kept, *(T.StructField(n, t) for n, t in _ALIGNED.items())])
    return docs.select(*[docs[f.name] for f in kept], docs["text"]).mapInArrow(
        partial(_aligned, vocabulary=vocabulary, pieces=pieces,
                same=same_bytes(vocabulary, pieces), apart=_words_apart(pieces)), schema)


def count_links(aligned: DataFrame, vocabulary: str, pieces: bytes) -> DataFrame:
    """``(a_id, b_id, links)``: how often each A token is linked with each B token.

    Exact groups, most of a text, are counted in one vector as long as A's vocabulary
    per task; only the links of other groups are shuffled as pairs, after each task has
    added up its own.
    """
    ship_package()
    same = same_bytes(vocabulary, pieces)
    exact = aligned.select("exact").mapInArrow(partial(_exact_counts, same=same),
                                               "link long, links long")
    other = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(
        F.count("*").alias("links"))
    return exact.union(other).groupBy("link").agg(F.sum("links").alias("links")).select(
        F.shiftright("link", HALF).cast("int").alias("a_id"),
        F.col("link").bitwiseAND((1 << HALF) - 1).cast("int").alias("b_id"), "links")


def rate_links(aligned: DataFrame, counts: DataFrame, vocabulary: str,
               pieces: bytes) -> DataFrame:
    """Add ``count_sum``, the corpus-wide counts of a text's links added up, and ``n_best``.

    ``n_best`` counts the links that no other link of the same B token outnumbers.
    Drops the columns ``exact``, ``links``, ``groups`` and ``block``.

    The counts of exact pairs fit in two vectors as long as A's vocabulary, which every
    task gets.  Other pairs are looked up once for each block of texts that holds them,
    so a pair found everywhere costs a row per block, and no text's links are
    joined one by one.
    """
    ship_package()
    same = same_bytes(vocabulary, pieces)
    best = counts.groupBy("b_id").agg(F.max("links").alias("most"))
    rated = counts.join(best, "b_id").select(
        F.shiftleft(F.col("a_id").cast("long"), HALF).bitwiseOR(F.col("b_id").cast("long"))
        .alias("link"), "links", (F.col("links") == F.col("most")).alias("best"))
    # At most one row for each token of A.
    pairs = aligned.sparkSession.createDataFrame(
        [(int(a) << HALF | int(b),) for a, b in enumerate(same) if b >= 0], "link long")
    sums, bests = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    for row in rated.join(F.broadcast(pairs), "link", "left_semi").collect():
        sums[row.link >> HALF], bests[row.link >> HALF] = row.links, row.best

    kept = [f for f in aligned.schema.fields
            if f.name not in ("exact", "links", "groups", "block", *_RATED)]
    final = T.StructType([*kept, *(T.StructField(n, t) for n, t in _RATED.items())])
    wanted = aligned.select(F.col("block").alias("of"), F.explode("links").alias("link")).distinct()
    known = wanted.join(rated, "link")
    texts = aligned.select(*[f.name for f in kept], "block", "exact", "links")
    return texts.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        partial(_rated_texts, sums=sums, bests=bests), final)


def same_bytes(vocabulary: str, pieces: bytes) -> np.ndarray:
    """For each A id the B id that spells the same bytes, or -1."""
    model = _piece_model(pieces)
    spelled = piece_bytes(model)
    # A single byte's own id stands in only where no character has one.
    ids = {spelled[n]: n for n in sorted(range(len(spelled)), key=model.is_byte, reverse=True)}
    return np.array([ids[token] if token and token in ids else -1
                     for token in token_bytes(vocabulary)], np.int64)


def _piece_model(pieces: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=pieces)


def piece_bytes(model) -> list[bytes]:
    """The bytes of every token of a SentencePiece model, by id; control tokens have none."""
    def spell(n: int) -> bytes:
        piece = model.id_to_piece(n)
        if model.is_control(n):
            return b""
        return bytes([int(piece[3:5], 16)]) if model.is_byte(n) \
            else piece.replace("\u2581", " ").encode()

    return [spell(n) for n in range(model.vocab_size())]


def _vocabulary_encoder(spelled: list[bytes], vocabulary: str):
    """Ids of a text by the vocabulary, whose ids must count its merges in order.

    The library gives up on white space of more than about a million characters in a row;
    such a text takes this package's own encoder.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    special = {added["id"] for added in spec["added_tokens"]}
    merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in spec["model"]["merges"]]
    ids = [spec["model"]["vocab"][pair.replace(" ", "")] for pair in merges]
    if ids != sorted(ids):
        raise ValueError("token ids that don't follow the order of merges")
    ranks = {token: n for n, token in enumerate(spelled) if token and n not in special}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT.pattern, mergeable_ranks=ranks,
                                 special_tokens={})
    patient = cache(lambda: Encoder(vocabulary, special=False))

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return np.frombuffer(patient().encode(text), "<u4")

    return encode


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(_starts(counts), pa.int32()), pa.array(values))


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False)


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


def _aligner(vocabulary: str, pieces: bytes, same: np.ndarray):
    """A function that aligns a list of words: one array per column, ``fits`` for B's spelling."""
    a_spelled, model = token_bytes(vocabulary), _piece_model(pieces)
    encode, b_spelled = _vocabulary_encoder(a_spelled, vocabulary), piece_bytes(model)
    a_lengths, b_lengths = (np.array(list(map(len, spelled)), np.int32)
                            for spelled in (a_spelled, b_spelled))
    written = [f"{n}{end}" for size, ends in ((len(a_lengths), ",|"), (len(b_lengths), ",;"))
               for end in ends for n in range(size)]
    none = np.zeros(0, np.int32)

    def encoded(some: list[str]) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Whether B spells the words, and their ids: all in one go, or else one by one."""
        text = " ".join(some)
        ids = model.encode(text)
        # A's tokens always spell the text, as every byte has a token.
        if b"".join(map(b_spelled.__getitem__, ids)) == b" " + text.encode():
            yield True, encode(" " + text).astype(np.int32), np.array(ids, np.int32)
            yield from [(True, none, none)] * (len(some) - 1)
        elif len(some) == 1:
            yield False, none, none
        else:
            yield from chain.from_iterable(encoded([word]) for word in some)

    def align(some: list[str], step: int = 1) -> dict[str, np.ndarray | list[str] | pa.ListArray]:
        found = [(True, none, none), *chain.from_iterable(
            encoded(some[n:n + step]) for n in range(0, len(some), step))]
        fits, in_a, in_b = zip(*found)
        fits, a, b = np.array(fits[1:], bool), np.concatenate(in_a), np.concatenate(in_b)
        a_ends, b_ends = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
        total = int(a_ends[-1]) if len(a) else 0
        ends_a, ends_b = np.zeros((2, total + 1), bool)
        ends_a[a_ends] = ends_b[b_ends] = True
        cuts, ends = ends_a & ends_b, ends_a | ends_b
        # How many groups, A tokens, B tokens and links end at each byte or before.
        groups, as_, bs, links = (np.cumsum(marks, dtype=np.int32 if total < 1 << 31 else np.int64)
                                  for marks in (cuts, ends_a, ends_b, ends))

        # Between two ends of any token lies the common part of one A and one B token.
        at = np.flatnonzero(ends) - 1
        a_of, b_of, group = a[as_[at]], b[bs[at]], groups[at]
        alone = np.bincount(group)[group] == 1 if len(group) else np.zeros(0, bool)
        exact = alone & (same[a_of] == b_of)
        sizes = np.array([len(word.encode()) + 1 for word in some], np.int64)
        bounds = _starts(np.where(fits, sizes, 0))
        n_a, n_b, n_groups, n_links = (np.diff(marks[bounds]) for marks in (as_, bs, groups, links))
        per_word = lambda marks: np.diff(_starts(marks)[links[bounds]])

        # Groups in writing: every A token comes after the B tokens of earlier groups.
        codes = np.empty(len(a) + len(b), np.int64)
        by_group = np.flatnonzero(cuts)
        b_before = np.concatenate(([0], bs[by_group]))
        a_upto = as_[by_group]
        codes[np.arange(len(a)) + b_before[groups[a_ends - 1]]] = \
            a + np.where(cuts[a_ends], len(a_lengths), 0)
        codes[np.arange(len(b)) + a_upto[groups[b_ends - 1]]] = \
            b + 2 * len(a_lengths) + np.where(cuts[b_ends], len(b_lengths), 0)
        parts, ends = list(map(written.__getitem__, codes.tolist())), _starts(n_a + n_b).tolist()
        return {"fits": fits, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                "groups": ["".join(parts[start:stop])[:-1] for start, stop in zip(ends, ends[1:])],
                "exact": _lists(a_of[exact].astype(np.int32), per_word(exact)),
                "links": _lists((a_of.astype(np.int64) << HALF | b_of)[~exact], per_word(~exact))}

    return align


def _joined(parts: list) -> np.ndarray | list[str] | pa.ListArray:
    if isinstance(parts[0], list):
        return list(chain.from_iterable(parts))
    return np.concatenate(parts) if isinstance(parts[0], np.ndarray) else pa.concat_arrays(parts)


def _words_apart(pieces: bytes) -> bool:
    """Whether no piece goes on from a word into the space after it."""
    model = _piece_model(pieces)
    return not any(re.search("[^\u2581]\u2581", model.id_to_piece(n))
                   for n in range(model.vocab_size()) if not model.is_control(n))


def _aligned(batches: Iterator[pa.RecordBatch], vocabulary: str, pieces: bytes,
             same: np.ndarray, apart: bool) -> Iterator[pa.RecordBatch]:
    """Align texts word by word, and each word once for as long as it is remembered.

    Tokens of both kinds end where a single space parts two words, and words don't change
    each other's tokens.  With a B whose pieces span words, texts are aligned whole.
    """
    align = _aligner(vocabulary, pieces, same)
    cut = WORD_END.split if apart else lambda text: [text]
    blocks = count(TaskContext.get().partitionId() << HALF)
    places, known, held = {}, align([]), 0
    for batch in words.slices(batches, limit=BLOCK_BYTES):
        texts = [cut(text) if text else [] for text in batch.column("text").to_pylist()]
        if held > KNOWN_BYTES or len(places) > KNOWN_WORDS:
            places, known, held = {}, align([]), 0
        new = set(chain.from_iterable(texts)).difference(places)
        last = {word for word in new if not apart or word[-1].isspace()}
        # A word that ends in white space would run into the next one's space.
        for some, step in ((list(new - last), TOGETHER), (list(last), 1)):
            if not some:
                continue
            places.update(zip(some, count(len(places))))
            held += sum(map(len, some))
            more = align(some, step)
            known = {name: _joined([column, more[name]]) for name, column in known.items()}
        sizes = np.array(list(map(len, texts)), np.int64)
        at = np.fromiter(map(places.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
        # One word that B cannot spell leaves its whole text without tokens.
        fits = np.diff(_starts(~known["fits"][at])[_starts(sizes)]) == 0
        at, sizes = at[np.repeat(fits, sizes)], np.where(fits, sizes, 0)
        bounds = _starts(sizes)
        per_text = lambda counts: np.diff(_starts(counts[at])[bounds])
        lines = list(map(known["groups"].__getitem__, at.tolist()))
        lists = [known[name].take(pa.array(at)) for name in ("exact", "links")]

        column = batch.schema.get_field_index("text")
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:column],
             *[pa.array(per_text(known[name]), pa.int64())
               for name in ("n_a", "n_b", "n_groups", "n_links")],
             pa.array([";".join(lines[start:stop]) for start, stop in
                       zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string()),
             pa.array(np.full(len(texts), next(blocks)), pa.int64()),
             *[pa.ListArray.from_arrays(pa.array(_starts(_lengths(found))[bounds], pa.int32()),
                                        found.flatten()) for found in lists]],
            [*batch.schema.names[:column], *_ALIGNED])


def _exact_counts(batches: Iterator[pa.RecordBatch], same: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(same), np.int64)
    for batch in batches:
        # In slices, as each group takes a 64-bit number while it is counted.
        for part in words.cut(batch, _starts(_lengths(batch.column("exact"))), GROUPS_AT_ONCE):
            counts += np.bincount(part.column("exact").flatten().to_numpy(), minlength=len(same))
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found << HALF | same[found]), pa.array(counts[found])],
                                     ["link", "links"])


def _summed(lists: pa.Array, values: np.ndarray) -> np.ndarray:
    """The sum of ``values``, one for each list element, over every list."""
    ends = _starts(_lengths(lists))
    return np.diff(np.concatenate(([0], np.cumsum(values)))[ends])


def _rated_texts(texts: pa.Table, known: pa.Table, sums: np.ndarray,
                 bests: np.ndarray) -> pa.Table:
    known = known.sort_by("link")
    exact, links = (pa.concat_arrays(texts.column(name).chunks) if texts.num_rows else
                    pa.array([], texts.schema.field(name).type) for name in ("exact", "links"))
    ids = exact.flatten().to_numpy()
    at = np.searchsorted(known.column("link").to_numpy(), links.flatten().to_numpy())
    rates = {"n_best": (bests, known.column("best").to_numpy().astype(np.int64)),
             "count_sum": (sums, known.column("links").to_numpy())}
    texts = texts.drop_columns(["block", "exact", "links"])
    for name, (of_exact, of_links) in rates.items():
        texts = texts.append_column(name, pa.array(
            _summed(exact, of_exact[ids]) + _summed(links, of_links[at]), pa.int64()))
    return texts
