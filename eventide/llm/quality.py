"""Text quality by positive-unlabelled learning from the style of whole texts."""

from __future__ import annotations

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

#: Trusted positives, and as many unlabelled texts, that a fit reads at most.
SAMPLE = 10_000

#: Kinds of byte whose neighbourhoods describe a text's style; all others are letters.
_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r\v\f", ".,;:", "!?", "|",
          "#$%&*@^~=+_<>\\/", "\"'()[]{}-`"]
_KIND = np.zeros(256, dtype=np.int64)
for _number, _chars in enumerate(_KINDS, 1):
    _KIND[list(_chars.encode())] = _number
_PAIRS = (len(_KINDS) + 1) ** 2
FEATURES = _PAIRS + 6


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised style features, and the class prior behind it."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = _standard(features, self.center, self.spread) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def style_features(column: pa.Array) -> np.ndarray:
    """One row per text: how kinds of character follow each other, repetition and length."""
    offsets, data = words.text_bytes(column)
    n = len(column)
    out = np.zeros((n, FEATURES))
    length = np.diff(offsets)
    owner = np.repeat(np.arange(n), length)
    kind = _KIND[data]
    if len(data):
        pair = kind[:-1] * (len(_KINDS) + 1) + kind[1:]
        inside = owner[:-1] == owner[1:]
        counts = np.bincount((owner[:-1] * _PAIRS + pair)[inside], minlength=n * _PAIRS)
        out[:, :_PAIRS] = np.sqrt(counts.reshape(n, _PAIRS) / np.maximum(length - 1, 1)[:, None])
    hashes, bounds = words.word_hashes(offsets, data)
    runs, run_bounds = words.shingle_hashes(hashes, bounds, 3)
    count = np.diff(bounds)
    for i in range(n):
        own = hashes[bounds[i]:bounds[i + 1]]
        shingles = runs[run_bounds[i]:run_bounds[i + 1]]
        if len(own):
            out[i, _PAIRS] = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
            out[i, _PAIRS + 1] = 1 - len(np.unique(shingles)) / len(shingles)
    out[:, _PAIRS + 2] = np.log1p(count)
    out[:, _PAIRS + 3] = np.log1p(length / np.maximum(count, 1))
    out[:, _PAIRS + 4] = count == 0
    out[:, _PAIRS + 5] = out[:, _PAIRS + 1] > 0.2
    return out


def fit_quality(docs: DataFrame, trusted: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn what separates trusted texts from the low-quality part of the corpus.

    ``trusted (doc_id)`` names good documents; ``docs (doc_id, text)`` is unlabelled
    text at large.  Both are sampled by a hash of the id, up to ``sample`` each, so
    a fit sees the same rows wherever it runs.
    """
    ship_package()
    order = F.xxhash64("doc_id", F.lit("quality"))
    good = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
    good = good.orderBy(order, "doc_id").limit(sample).withColumn("good", F.lit(True))
    rest = docs.where("doc_id IS NOT NULL").select("doc_id")
    rest = rest.orderBy(order, "doc_id").limit(sample).distinct().withColumn("good", F.lit(False))
    chosen = F.broadcast(good.union(rest))  # at most twice the sample, of two short columns
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id")
            .mapInArrow(_measured, "good boolean, features array<float>").toArrow())
    features = np.array(rows.column("features").combine_chunks().flatten(), dtype=np.float64)
    features = features.reshape(-1, FEATURES)
    good = np.array(rows.column("good").to_pylist(), dtype=bool)
    return fit_positive_unlabelled(features[good], features[~good])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1; a null text counts as empty."""
    ship_package()
    fields = [f for f in docs.schema.fields if f.name != "quality_score"]
    docs = docs.select(*[docs[f.name] for f in fields])
    schema = T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())])
    return docs.mapInArrow(partial(_scored, model=model), schema)


def fit_positive_unlabelled(good: np.ndarray, rest: np.ndarray,
                            steps: int = 600) -> QualityModel:
    """Minimise the non-negative unbiased risk (Kiryo et al., 2017) of a linear model.

    The class prior is the smallest ratio, over score thresholds, of unlabelled to
    trusted texts above it, under a model that tells those two apart.  With no
    rows on either side the model scores every text 0.5.
    """
    if not len(good) or not len(rest):
        flat = np.zeros(FEATURES)
        return QualityModel(flat, flat + 1, flat, 0.0, 0.5)
    both = np.concatenate((good, rest))
    center, spread = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = _standard(good, center, spread), _standard(rest, center, spread)
    weights, bias = _descend(p, u, None, steps)
    prior = _class_prior(p @ weights + bias, u @ weights + bias)
    weights, bias = _descend(p, u, prior, steps)
    return QualityModel(center, spread, weights, bias, prior)


def _standard(features: np.ndarray, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((features - center) / spread, -8, 8)


def _class_prior(good: np.ndarray, rest: np.ndarray) -> float:
    cuts = np.quantile(good, np.linspace(0.002, 0.5, 100))
    above_good = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    above_rest = 1 - np.searchsorted(np.sort(rest), cuts) / len(rest)
    slack = np.sqrt(1 / len(good) + 1 / len(rest))
    best = np.argmin((above_rest + slack) / above_good)
    return float(np.clip(above_rest[best] / above_good[best], 0.05, 0.99))


def _descend(p: np.ndarray, u: np.ndarray, prior: float | None,
             steps: int) -> tuple[np.ndarray, float]:
    """Adam on the logistic loss; without a prior, plainly of ``p`` against ``u``."""
    theta = np.zeros(p.shape[1] + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        at_p, at_u = sigmoid(p @ theta[:-1] + theta[-1]), sigmoid(u @ theta[:-1] + theta[-1])
        pull_p = np.append((at_p - 1) @ p, (at_p - 1).sum()) / len(p)
        push_p = np.append(at_p @ p, at_p.sum()) / len(p)
        push_u = np.append(at_u @ u, at_u.sum()) / len(u)
        if prior is None:
            gradient = pull_p + push_u
        else:
            as_bad = -np.log1p(-at_u + 1e-12).mean() + prior * np.log1p(-at_p + 1e-12).mean()
            # A negative estimate of the bad texts' risk means overfitting: undo it.
            gradient = (prior * pull_p + push_u - prior * push_p if as_bad >= 0
                        else prior * push_p - push_u)
        gradient[:-1] += 1e-3 * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches):
        features = style_features(batch.column("text")).astype(np.float32)
        ends = np.arange(0, features.size + 1, FEATURES, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), pa.ListArray.from_arrays(ends, features.ravel())],
            ["good", "features"])


def _scored(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches):
        score = model.score(style_features(batch.column("text")))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)],
                                         [*batch.schema.names, "quality_score"])
