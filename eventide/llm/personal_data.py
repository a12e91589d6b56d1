"""Personal data in text: exact patterns, and a skip-chain conditional random field for the rest."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import words
from eventide.session import ship_package

KINDS = ["email", "ip", "card", "phone"]
#: Neighbouring mentions within this many characters influence each other.
NEAR = 100

SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType())
                    .add("end", T.IntegerType()).add("pattern", T.BooleanType()))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: All numeric kinds lie within such runs.
_NUMERIC = re.compile(r"[0-9+][\x20().0-9+-]*")
#: A run of digits starts a match at its first digit or nowhere, so the others are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What a person would take for one number, also where numbers follow each other.
_MENTION = re.compile(
    r"(?<![\w.+-])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
    r"|[0-9]{4}(?:[ -][0-9]{4}){3}"
    r"|(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}"
    r"|\+?[0-9]{7,19})(?![\w-])")
#: Addresses written so that harvesters miss them.
_HIDDEN = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,63}"
                     r"(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]{1,63}){1,8}", re.IGNORECASE)
_HIDES = ["at)", "at]", "at )", "at ]", "AT)", "AT]", "AT )", "AT ]"]
_TRAITS = 16


@dataclass(frozen=True)
class PersonalDataModel:
    """Log-potentials: of traits by label, of neighbours and of repeats. Label 0 is none."""

    traits: np.ndarray
    neighbours: np.ndarray
    repeats: np.ndarray


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of every match of the exact patterns, by kind and start."""
    emails, ips, cards, phones = [], [], [], []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _DOMAIN.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            emails.append((1, start, free))
        at = text.find("@", free)
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < 7:
            continue
        piece, first = run.group(), run.start()
        if piece.count(".") >= 3:
            ips += [(2, first + m.start(), first + m.end()) for m in _IP.finditer(piece)
                    if _is_address(m.group())]
        if len(piece) >= 16:
            cards += [(3, first + m.start(), first + m.end()) for m in _CARD.finditer(piece)
                      if _is_card(m.group())]
        if "+" in piece:
            phones += [(4, first + m.start(), first + m.end()) for m in _PHONE.finditer(piece)
                       if 8 <= _digits(m.group()) <= 15]
    return emails + ips + cards + phones


def fit_personal_data(docs: DataFrame) -> PersonalDataModel:
    """Learn the field's potentials from what the patterns find in all of ``docs``.

    Each factor is fitted by itself (piecewise training): traits by their share of each
    label, pairs of neighbours and of repeats by how often labels meet against chance.
    Repeated documents count each time; empty texts and nulls teach nothing.
    """
    ship_package()
    # One row for each shape and label, or pair of labels, at most.
    counts = (docs.select("text").mapInArrow(_observed, "factor int, a int, b int, n long")
              .groupBy("factor", "a", "b").agg(F.sum("n").alias("n")).toArrow())
    return fit_potentials(*[counts.column(c).to_numpy() for c in ("factor", "a", "b", "n")])


def fit_potentials(factor: np.ndarray, a: np.ndarray, b: np.ndarray,
                   n: np.ndarray) -> PersonalDataModel:
    """Potentials from counts: factor 0 has shape ``a`` with label ``b``, 1 and 2 label pairs."""
    labels = len(KINDS) + 1
    shapes = np.full((1 << _TRAITS, labels), 0.02)
    shapes[:, 0] = 0.5  # an unknown shape is most likely no personal data
    pairs = np.ones((3, labels, labels)) / labels
    own = factor == 0
    np.add.at(shapes, (a[own], b[own]), n[own])
    for k in (1, 2):
        np.add.at(pairs[k], (a[factor == k], b[factor == k]), n[factor == k])
    pairs += pairs.transpose(0, 2, 1)
    pairs[2] += np.eye(labels) * 20  # repeats agree unless the corpus says otherwise
    met = np.log(pairs / pairs.sum(axis=(1, 2), keepdims=True))
    alone = np.log(pairs.sum(axis=2) / pairs.sum(axis=(1, 2))[:, None])
    met -= alone[:, :, None] + alone[:, None, :]
    # Bounded, so that a labelled repeat can outweigh a mention's own form.
    own = np.maximum(np.log(shapes / shapes.sum(axis=1, keepdims=True)), -3.5)
    return PersonalDataModel(own.astype(np.float32),
                             np.clip(met[1], -1, 1), np.clip(met[2], -4, 4))


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``docs`` with ``personal_data``: the kind and character bounds of each piece in ``text``.

    ``pattern`` tells exact matches from those that the field adds: numbers run together
    or lacking a prefix, spelled-out addresses, and mentions like one labelled elsewhere in
    the document.  They never overlap an exact match.  Empty texts and nulls have none, and
    repeated rows each have their own.
    A column named ``personal_data`` is replaced.
    """
    ship_package()
    docs = docs.select(*[docs[c] for c in docs.columns if c != "personal_data"])
    schema = T.StructType([*docs.schema.fields, T.StructField("personal_data", SPANS)])
    return docs.mapInArrow(partial(_found, model=model), schema)


def mask_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``."""
    ship_package()
    return docs.mapInArrow(partial(_masked, model=model), docs.schema)


def all_spans(text: str, model: PersonalDataModel) -> list[tuple[int, int, int, bool]]:
    """``(kind number, start, end, by pattern)``, by kind and start."""
    exact = pattern_spans(text)
    mentions, labels = _mentions(text, exact)
    found = [(*span, True) for span in exact]
    if (labels < 0).any():
        beliefs = infer(text, mentions, labels, model)
        best = beliefs.argmax(axis=1)
        found += [(int(best[i]), *mentions[i], False) for i in np.flatnonzero(labels < 0) if best[i]]
        found.sort(key=lambda span: span[:2])
    return found


def _mentions(text: str,
              exact: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Bounds of all mentions in order, and their labels; -1 where no pattern matched."""
    taken = sorted((start, end, kind) for kind, start, end in exact)
    others = []
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() >= 7:
            # A mention may open with a bracket, which the run leaves out.
            first = run.start() - (text[run.start() - 1:run.start()] == "(")
            others += [m.span() for m in _MENTION.finditer(text, first, run.end() + 1)]
    if any(mark in text for mark in _HIDES):
        others += [m.span() for m in _HIDDEN.finditer(text)]
    merged, at, end = [], 0, 0
    for start, stop in sorted(others):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= end and (at == len(taken) or taken[at][0] >= stop):
            merged.append((start, stop, -1))
            end = stop
    rows = sorted(taken + merged)
    return [(s, e) for s, e, _ in rows], np.array([k for _, _, k in rows], dtype=np.int64)


def infer(text: str, mentions: list[tuple[int, int]], labels: np.ndarray,
          model: PersonalDataModel, rounds: int = 40) -> np.ndarray:
    """Label beliefs of each mention by loopy sum-product message passing.

    Neighbours form the chain.  Skip edges join all mentions of one number or address,
    however far apart, to a node that stands for it, so that evidence on any of them
    reaches all others in two steps.  How a number looks where it is written most fully
    is evidence on that node; a repeat, which may lack its prefix, has none of its own.
    """
    own = model.traits[[_shape(text[s:e]) for s, e in mentions]].astype(np.float64)
    groups = _groups(text, mentions)
    members = np.bincount(groups)
    repeated = np.flatnonzero(members[groups] > 1)
    hubs = np.cumsum(members > 1) - 1 + len(mentions)
    digits = np.array([_digits(text[s:e]) for s, e in mentions])
    order = np.lexsort((-digits, groups))
    fullest = order[np.append(True, np.diff(groups[order]) > 0)]
    evidence = own[fullest[members > 1]]
    own[repeated] = 0
    known = np.flatnonzero(labels >= 0)
    own[known] = -30
    own[known, labels[known]] = 0
    chain = _neighbours(mentions, groups)
    own = np.concatenate((own, evidence))
    edges = np.concatenate((chain, np.column_stack((repeated, hubs[groups[repeated]]))))
    kinds = np.repeat([0, 1], [len(chain), len(repeated)])
    source = np.concatenate((edges[:, 0], edges[:, 1]))
    target = np.concatenate((edges[:, 1], edges[:, 0]))
    back = np.roll(np.arange(len(source)), len(edges))
    # Both kinds of potential are symmetric, so they serve messages either way.
    factors = np.stack((model.neighbours, model.repeats))[np.concatenate((kinds, kinds))]
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(rounds if len(edges) else 0):
        beliefs = own.copy()
        np.add.at(beliefs, target, messages)
        out = (beliefs[source] - messages[back])[:, :, None] + factors
        peak = out.max(axis=1, keepdims=True)
        out = np.log(np.exp(out - peak).sum(axis=1)) + peak[:, 0]
        out -= out.max(axis=1, keepdims=True)
        moved = np.abs(out - messages).max()
        messages = (messages + out) / 2
        if moved < 1e-4:
            break
    beliefs = own.copy()
    np.add.at(beliefs, target, messages)
    return beliefs[:len(mentions)]


def _neighbours(mentions: list[tuple[int, int]], groups: np.ndarray) -> np.ndarray:
    """Pairs of mentions that follow each other closely and are not of one number."""
    bounds = np.array(mentions, dtype=np.int64).reshape(-1, 2)
    first = np.flatnonzero((bounds[1:, 0] - bounds[:-1, 1] <= NEAR) & (groups[1:] != groups[:-1]))
    return np.column_stack((first, first + 1))


def _groups(text: str, mentions: list[tuple[int, int]]) -> np.ndarray:
    """The number or address that each mention is of, numbered from 0.

    Numbers are compared whole.  Only a phone number's prefix, up to three digits after its
    plus, may be missing or stand as a zero.
    """
    pieces = [text[start:end] for start, end in mentions]
    names = [_name(piece) for piece in pieces]
    short: dict[str, str] = {}
    for piece, name in zip(pieces, names):
        if piece.startswith("+"):
            for cut in range(1, 4):
                if len(name) - cut >= 7:
                    short.setdefault(name[cut:], name)
    numbers: dict[str, int] = {}
    out = []
    for piece, name in zip(pieces, names):
        if not piece.startswith("+"):
            name = short.get(name) or name[:1] == "0" and short.get(name[1:]) or name
        out.append(numbers.setdefault(name, len(numbers)))
    return np.array(out, dtype=np.int64)


def _name(piece: str) -> str:
    """A mention's digits, or what it is known by if it has letters or is an IP address."""
    if piece.count(".") == 3 and _is_address(piece):
        return piece
    letters = re.sub(r"[^a-z0-9]|\bat\b|\bdot\b", "", piece.lower())
    return letters if re.search("[a-z]", letters) else re.sub(r"[^0-9]", "", piece)


def _shape(piece: str) -> int:
    """Traits of a mention as one number; a leading plus is none, so that it may be missing."""
    n = _digits(piece)
    shape = min(n, 20)
    traits = ["(" in piece, piece.count(".") == 3, "-" in piece, " " in piece, n == len(piece),
              16 <= n <= 19 and _is_card(piece), piece.count(".") == 3 and _is_address(piece),
              "@" in piece or bool(_HIDDEN.fullmatch(piece))]
    if traits[-1]:
        return 1 << 15  # an address by its form; its digits say nothing
    return shape | sum(1 << (5 + k) for k, trait in enumerate(traits) if trait)


def _digits(piece: str) -> int:
    return sum(map(piece.count, "0123456789"))


def _is_address(piece: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in piece.split(".")]
    return all(part.isdecimal() and len(part) <= 3 and int(part) <= 255 for part in parts)


def _is_card(piece: str) -> bool:
    if not 16 <= _digits(piece) <= 19:
        return False
    digits = [int(c) for c in piece if "0" <= c <= "9"][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (value.as_py() or "" for value in batch.column("text"))


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[int, int, int], int] = {}
    for batch in batches:
        for text in _texts(batch):
            mentions, labels = _mentions(text, pattern_spans(text))
            known = np.maximum(labels, 0)
            seen = [(0, _shape(text[s:e]), int(known[i])) for i, (s, e) in enumerate(mentions)]
            groups = _groups(text, mentions)
            seen += [(1, int(known[i]), int(known[j])) for i, j in _neighbours(mentions, groups)]
            last: dict[int, int] = {}
            for j, group in enumerate(groups.tolist()):
                i = last.get(group, j)
                # A repeat that the patterns missed says nothing on whether repeats agree.
                if i < j and (labels[i] < 0) == (labels[j] < 0):
                    seen.append((2, int(known[i]), int(known[j])))
                last[group] = j
            for key in seen:
                counts[key] = counts.get(key, 0) + 1
    if counts:
        columns = np.array([(*key, n) for key, n in counts.items()], dtype=np.int64).T
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c.astype(np.int32)) for c in columns[:3]), pa.array(columns[3])],
            ["factor", "a", "b", "n"])


def _found(batches: Iterator[pa.RecordBatch],
           model: PersonalDataModel) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("pattern", pa.bool_())]))
    for batch in words.slices(batches):
        spans = [[{"kind": KINDS[k - 1], "start": s, "end": e, "pattern": exact}
                  for k, s, e, exact in all_spans(text, model)] for text in _texts(batch)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)],
                                         [*batch.schema.names, "personal_data"])


def _masked(batches: Iterator[pa.RecordBatch],
            model: PersonalDataModel) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches):
        texts = []
        for value in batch.column("text"):
            text = value.as_py()
            pieces, at = [], 0
            for k, start, end, _ in sorted(all_spans(text or "", model), key=lambda s: s[1:3]):
                if end > at:
                    pieces += [text[at:max(start, at)], f"<{KINDS[k - 1].upper()}>"]
                    at = end
            texts.append("".join(pieces) + text[at:] if pieces else text)
        columns = list(batch.columns)
        at = batch.schema.get_field_index("text")
        columns[at] = pa.array(texts, batch.schema.field(at).type)
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)
