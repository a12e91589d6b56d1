"""Toxic passages: maximum-scoring segments of word log-odds, with extreme-value significance."""

from __future__ import annotations

import math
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

#: Words are counted in this many hashed cells, which bounds the model's size.
CELLS = 1 << 20
#: Weight of the Dirichlet prior: this share of the corpus-wide word counts is added to each class.
PRIOR = 0.05
#: Labelled documents that a fit reads at most, a fifth of them for the final calibration.
SAMPLE = 100_000
#: Passages expected by chance fewer times than this in a clean document are significant.
SIGNIFICANT = 0.01

PASSAGES = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType())
                       .add("score", T.DoubleType()))


@dataclass(frozen=True)
class ToxicityModel:
    """Score of each word cell, its extreme-value law, and the calibration to a probability."""

    scores: np.ndarray
    decay: float
    rate: float
    slope: float = 1.0
    shift: float = -2.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn word scores and their calibration from ``labels (doc_id, toxic)``.

    A fit reads up to ``sample`` labelled documents, taken by a hash of the id.  Four
    fifths of them give the word counts and the last fifth the calibration, as words
    that only one document has would flatter the ones counted.  Rows whose id, text
    or label is null teach nothing.
    """
    ship_package()
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labels = labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    labels = labels.orderBy(order, "doc_id").limit(sample)
    part = F.pmod(order, F.lit(5))
    known = docs.select("doc_id", "text").where("text IS NOT NULL")
    # The sample's bound keeps this broadcast below some megabytes.
    counts = (known.join(F.broadcast(labels.where(part > 0)), "doc_id")
              .mapInArrow(_counted, "cell int, toxic long, clean long, " + ", ".join(
                  f"kinds{k} long" for k in range(4)))
              .groupBy("cell")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                   sum(F.bit_count(F.bit_or(f"kinds{k}")) for k in range(4)).alias("kinds"))
              .toArrow())  # one row per cell at most
    toxic, clean = np.zeros(CELLS), np.zeros(CELLS)
    cells = counts.column("cell").to_numpy()
    toxic[cells] = independent(counts.column("toxic").to_numpy(), counts.column("kinds").to_numpy())
    clean[cells] = counts.column("clean").to_numpy()
    model = score_words(toxic, clean)
    seen = (score_toxicity(known.join(F.broadcast(labels.where(part == 0)), "doc_id"), model)
            .select("toxic", "toxic_evidence").toArrow())
    return calibrated(model, seen.column("toxic_evidence").to_numpy(),
                      np.array(seen.column("toxic").to_pylist(), dtype=bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxic_score`` (0 to 1), ``toxic_evidence`` and ``toxic_passages``.

    A passage is a maximal-scoring segment of the text's words that a clean text
    of its length would rarely hold; ``start`` and ``end`` count characters.  Empty
    and null texts have none.  Columns of these names are replaced.
    """
    ship_package()
    added = ["toxic_score", "toxic_evidence", "toxic_passages"]
    docs = docs.select(*[docs[name] for name in docs.columns if name not in added])
    kinds = [T.DoubleType(), T.DoubleType(), PASSAGES]
    schema = T.StructType([*docs.schema.fields, *map(T.StructField, added, kinds)])
    return docs.mapInArrow(partial(_scored, model=model), schema)


def independent(documents: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Documents that are not copies of each other, by linear counting in 256 bits.

    A document sets one bit, by its least word-pair hash, which near copies mostly
    share: a text that was copied a thousand times doesn't make its words toxic.
    """
    return np.minimum(documents, -256 * np.log(1 - np.minimum(kinds, 255) / 256))


def score_words(toxic: np.ndarray, clean: np.ndarray) -> ToxicityModel:
    """Log-odds of each cell under an informative Dirichlet prior (Monroe et al., 2008).

    Two standard errors are taken off, so a rare word proves little, and every
    other word costs a little, so segments end.  The decay rate of chance segments
    solves ``sum(p * exp(decay * score)) = 1`` over clean text (Karlin and Altschul, 1990).
    """
    total = toxic + clean
    if not toxic.sum() or not clean.sum():
        return ToxicityModel(np.full(CELLS, -0.25, dtype=np.float32), 1.0, 1.0)
    prior = PRIOR * (total + 0.01)
    in_toxic = (toxic + prior) / (toxic + prior).sum()
    in_clean = (clean + prior) / (clean + prior).sum()
    error = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    scores = np.clip(np.log(in_toxic / in_clean) - 2 * error, -0.25, 6)
    scores[scores < 0.5] = -0.25
    decay = _root(scores, in_clean)
    rate = max(float(in_clean[scores > 0].sum()), 1e-9)
    return ToxicityModel(scores.astype(np.float32), decay, rate)


def _root(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive ``x`` at which the mean of ``exp(x * score)`` is one, at most 3."""
    low, high = 0.0, 3.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if (share * np.exp(x * scores)).sum() < 1 else (low, x)
    return max(low, 0.05)


def calibrated(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit the probability's slope and shift by Newton steps on the logistic loss."""
    if toxic.all() or not toxic.any():
        return model
    x = np.column_stack((evidence, np.ones(len(evidence))))
    theta = np.array([0.5, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (p - toxic) / len(x) + 1e-3 * np.array([theta[0], 0.0])
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x / len(x) + 1e-3 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return ToxicityModel(model.scores, model.decay, model.rate, max(float(theta[0]), 1e-3),
                         float(theta[1]))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last + 1, score)`` in linear time.

    Ruzzo and Tompa's scan (1999), over runs of positive scores only: what lies
    between them is summed up, so the loop is as long as the text is suspicious.
    """
    up = np.flatnonzero(scores > 0)
    if not len(up):
        return []
    breaks = np.flatnonzero(np.diff(up) > 1)
    firsts = up[np.concatenate(([0], breaks + 1))]
    lasts = up[np.concatenate((breaks, [len(up) - 1]))] + 1
    sums = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    # Each open segment: first, end, sum before it, sum at its end, and its nearest
    # earlier segment that starts lower.
    found: list[tuple[int, int, float, float, int]] = []
    for first, last in zip(firsts.tolist(), lasts.tolist()):
        left, right = float(sums[first]), float(sums[last])
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= left:
                at = found[at][4]
            if at < 0 or found[at][3] >= right:
                found.append((first, last, left, right, at))
                break
            first, left = found[at][0], found[at][2]
            del found[at:]
    return [(first, last, right - left) for first, last, left, right, _ in found]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, CELLS), dtype=np.int64)
    kinds = np.zeros((4, CELLS), dtype=np.uint64)
    for batch in words.slices(batches):
        hashes, bounds = words.word_hashes(*words.text_bytes(batch.column("text")),
                                           words.NOT_LETTERS)
        cells = (hashes % np.uint64(CELLS)).astype(np.int64)
        pairs, pair_bounds = words.shingle_hashes(hashes, bounds, 2)
        for i, toxic in enumerate(batch.column("toxic").to_pylist()):
            # Once a document: a word that one text repeats is no commoner for it.
            own = np.unique(cells[bounds[i]:bounds[i + 1]])
            totals[0 if toxic else 1][own] += 1
            if toxic and len(own):
                bit = int(pairs[pair_bounds[i]:pair_bounds[i + 1]].min()) % 256
                kinds[bit // 64][own] |= np.uint64(1 << bit % 64)
    seen = np.flatnonzero(totals.any(axis=0))
    columns = [seen.astype(np.int32), *totals[:, seen], *kinds[:, seen].view(np.int64)]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [
        "cell", "toxic", "clean", *[f"kinds{k}" for k in range(4)]])


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches):
        offsets, data = words.text_bytes(batch.column("text"))
        hashes, bounds = words.word_hashes(offsets, data, words.NOT_LETTERS)
        scores = model.scores[hashes % np.uint64(CELLS)]
        evidence, passages = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
        hits = np.add.reduceat(np.append(scores > 0, 0), np.minimum(bounds[:-1], len(scores)))
        for i in np.flatnonzero((hits > 0) & (np.diff(bounds) > 0)):
            own = scores[bounds[i]:bounds[i + 1]]
            text = data[offsets[i]:offsets[i + 1]]
            chars = spans = None
            for first, last, score in maximal_segments(own):
                excess = math.log(SIGNIFICANT / (model.rate * len(own))) + model.decay * score
                if excess <= 0:
                    continue
                if spans is None:
                    spans = words.word_spans(np.array([0, len(text)]), text, words.NOT_LETTERS)
                    chars = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
                evidence[i] += excess
                passages[i].append({"start": int(chars[spans[0][first]]),
                                    "end": int(chars[spans[1][last - 1]]), "score": score})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                   ("score", pa.float64())]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(model.probability(evidence)), pa.array(evidence),
             pa.array(passages, kind)],
            [*batch.schema.names, "toxic_score", "toxic_evidence", "toxic_passages"])
