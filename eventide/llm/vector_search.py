"""Exact top-k inner-product search: M-trees over parts of the vectors, best-first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import ship_package

#: Vectors in a leaf page, children of an inner page, and vectors in one tree.
PAGE = 512
FANOUT = 32
TREE = 100_000
#: Queries that one pass over the vectors answers.
QUERIES = 20_000


@dataclass
class _Page:
    """A ball around ``center``; what it holds, and how far each of that lies from the center."""

    center: np.ndarray
    radius: float
    away: np.ndarray
    points: np.ndarray
    rows: np.ndarray | None = None
    values: np.ndarray | None = None
    children: list[_Page] | None = None
    radii: np.ndarray | None = None


class MTree:
    """Integer vectors with ids, in pages of a metric tree.

    One more coordinate lifts all vectors to the same norm.  In that space the largest
    inner product with a query is its nearest neighbour, so the triangle inequality
    holds and covering radii bound the scores of whole pages.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.top = float(norms.max())
        self.largest = float(np.abs(vectors).max(initial=0))
        self.lifted = np.column_stack((vectors, np.sqrt(self.top - norms)))
        self.random = np.random.default_rng(len(ids))
        self.computed = 0
        self.root = self._page(np.arange(len(ids)))

    def _page(self, rows: np.ndarray) -> _Page:
        points = self.lifted[rows]
        center = points[np.linalg.norm(points - points.mean(axis=0), axis=1).argmin()]
        away = np.linalg.norm(points - center, axis=1)
        if len(rows) <= PAGE:
            return _Page(center, float(away.max()), away, points, rows, points[:, :-1].copy())
        pivots = points[self.random.choice(len(rows), FANOUT, replace=False)]
        nearest = ((pivots ** 2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
        if (nearest == nearest[0]).all():  # copies of one vector, or nearly
            nearest = np.arange(len(rows)) % FANOUT
        children = [self._page(rows[nearest == k]) for k in range(FANOUT) if (nearest == k).any()]
        centers = np.array([child.center for child in children])
        return _Page(center, float(away.max()), np.linalg.norm(centers - center, axis=1), centers,
                     children=children, radii=np.array([child.radius for child in children]))

    def search(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors but ``own``; on ties the smaller id.

        Pages are taken by their least possible distance.  A stored distance to the page's
        center rules out most of what it holds before any distance is computed.
        """
        lifted = np.append(query, 0.0).astype(np.float64)
        base = float((lifted ** 2).sum()) + self.top
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        # Sums of whole numbers stay exact up to 2 ** 53, and with the longer kind up to 2 ** 64.
        large = float(np.abs(query).max(initial=0)) * self.largest * len(query) >= 2.0 ** 53
        query = query.astype(np.longdouble if large else np.float64)
        reach, least_score = np.inf, -np.inf
        waiting = [(0.0, 0, self.root, float(np.linalg.norm(lifted - self.root.center)))]
        order = 1
        while waiting:
            least, _, page, distance = heapq.heappop(waiting)
            if least > reach:
                break
            if page.children is not None:
                near = np.flatnonzero(np.abs(distance - page.away) - page.radii <= reach)
                distances = np.linalg.norm(page.points[near] - lifted, axis=1)
                for i, d in zip(near.tolist(), distances.tolist()):
                    bound = max(d - page.radii[i], 0.0)
                    if bound <= reach:
                        heapq.heappush(waiting, (bound, order, page.children[i], d))
                        order += 1
                self.computed += len(near)
                continue
            near = np.abs(distance - page.away) <= reach
            rows, points = ((page.rows, page.values) if near.all()
                            else (page.rows[near], page.values[near]))
            self.computed += len(rows)
            new = points @ query
            good = np.flatnonzero(new >= least_score)
            good = good[self.ids[rows[good]] != own]
            if not len(good):
                continue
            ids = np.concatenate((ids, self.ids[rows[good]]))
            scores = np.concatenate((scores, new[good]))
            if len(ids) >= k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                least_score = scores[-1]
                # Rounding must not cut off a tie.
                reach = np.sqrt(max(base - 2 * float(least_score), 0.0) + 1e-12 * base) * (1 + 1e-9) + 1e-6
        best = np.lexsort((ids, -scores))
        return ids[best], _whole(scores[best])


def _whole(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit numbers; larger ones become the largest."""
    most = np.iinfo(np.int64).max
    out = np.clip(scores, -2.0 ** 62, 2.0 ** 62).astype(np.int64)
    large = np.flatnonzero(np.abs(scores) > 2.0 ** 62)
    out[large] = [max(-most, min(most, int(score))) for score in scores[large]]
    return out


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20,
                    scale: float = 64.0) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components become whole numbers,
    ``floor(scale * x)``, so scores are exact.  ``is_query`` tells the queries.  Returns
    ``query_id, rank, vec_id, score``, all scores where fewer than ``k`` exist; ties go to the
    smaller id.

    Each task builds M-trees over its share of the vectors and searches them for a block of
    queries; the best of all shares are then merged by query.  Rows whose id or vector is
    null, or whose vector holds a null or non-finite component, take no part.  A shorter vector
    counts as ending in zeros.  Scores that exceed a long count as the largest long, where ties
    go by id as elsewhere.  Rows that share an id are all candidates, but not for that id.
    """
    ship_package()
    scaled = lambda x: F.lit(scale) * x.cast("double")
    # Beyond 2 ** 53 every double is whole.
    value = lambda x: F.when(F.abs(scaled(x)) < 2.0 ** 53, F.floor(scaled(x)).cast("double")) \
        .otherwise(scaled(x))
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    numbers = (vectors.where(F.forall("embedding", fine) & F.col("vec_id").isNotNull())
               .select(F.col("vec_id").cast("long"), F.transform("embedding", value).alias("vector"),
                       F.coalesce(is_query, F.lit(False)).alias("asked")))
    asked = numbers.where("asked").select("vec_id", "vector").distinct()
    blocks = max(1, -(-asked.count() // QUERIES))
    found = None
    for block in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        held = vectors.sparkSession.sparkContext.broadcast(
            (queries.column("vec_id").to_numpy(), _matrix(queries.column("vector").combine_chunks())))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            return _search(batches, *held.value, k)

        part = numbers.select("vec_id", "vector").mapInArrow(
            search, "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    lengths = np.asarray(column.value_lengths(), dtype=np.int64)
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(column.flatten())
    return out


def _search(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray,
            k: int) -> Iterator[pa.RecordBatch]:
    best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2] * len(query_ids)
    ids, vectors, held = [], [], 0

    def answer() -> None:
        width = max(queries.shape[1], *(part.shape[1] for part in vectors))
        wide = lambda part: np.pad(part, ((0, 0), (0, width - part.shape[1])))
        tree = MTree(*_fewer_copies(np.concatenate(ids), np.concatenate(list(map(wide, vectors))), k))
        for i, query in enumerate(wide(queries)):
            more = tree.search(query, k, int(query_ids[i]))
            own, scores = (np.concatenate(pair) for pair in zip(best[i], more))
            first = np.lexsort((own, -scores))[:k]
            best[i] = own[first], scores[first]

    for batch in batches:
        if batch.num_rows:
            ids.append(batch.column("vec_id").to_numpy())
            vectors.append(_matrix(batch.column("vector")))
            held += batch.num_rows
        if held >= TREE:
            answer()
            ids, vectors, held = [], [], 0
    if held:
        answer()
    counts = [len(own) for own, _ in best]
    if sum(counts):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([b[0] for b in best])),
             pa.array(np.concatenate([b[1] for b in best]))], ["query_id", "vec_id", "score"])


def _fewer_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Without copies of a vector beyond the ``k + 1`` smallest ids, which no query could return.

    Rows that share an id count once for this, so one may still be the query's own.
    """
    _, kind = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, kind.ravel()))
    group, own = kind.ravel()[order], ids[order]
    new = np.append(True, group[1:] != group[:-1])
    changes = np.cumsum(new | np.append(True, own[1:] != own[:-1]))
    place = changes - changes[np.flatnonzero(new)][np.cumsum(new) - 1]
    kept = order[place <= k]
    return ids[kept], vectors[kept]
