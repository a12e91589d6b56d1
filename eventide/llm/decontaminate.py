"""Benchmark passages in documents: SimHash windows, multi-index Hamming search, exact check."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import words
from eventide.session import ship_package

SHINGLE = 5
#: Document windows start at every fourth word; each item is indexed from four offsets at
#: its start and four at its end.
GRID = 4
#: Window sizes in words; an item takes the largest that fits it from all four offsets.
SIZES = [4, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512, 1024]
#: Fingerprints at most this many of 64 bits apart are always found: four blocks of 16
#: bits cannot all differ in two bits or more.
RADIUS = 7
#: Items with fewer words are too short for windows and compared word by word.
LEAST_WORDS = GRID + 3
#: Items searched for in one pass over the documents.
ITEMS = 10_000


@dataclass
class _Index:
    """Fingerprints of one window size, listed by each near value of each 16-bit block."""

    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    starts: list[np.ndarray] = field(default_factory=list)
    lists: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        near = np.concatenate(([0], 1 << np.arange(16))).astype(np.uint64)
        for block in range(4):
            keys = (self.prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)
            keys = (keys[:, None] ^ near).ravel()
            order = np.argsort(keys, kind="stable")
            self.starts.append(np.searchsorted(keys[order], np.arange(65537)))
            self.lists.append(order // len(near))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given and an indexed fingerprint no more than RADIUS bits apart."""
        found = []
        for block in range(4):
            keys = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            first = self.starts[block][keys]
            many = self.starts[block][keys + 1] - first
            given = np.repeat(np.arange(len(prints)), many)
            at = np.arange(len(given)) - np.repeat(np.cumsum(many) - many, many)
            own = self.lists[block][at + np.repeat(first, many)]
            close = np.bitwise_count(prints[given] ^ self.prints[own]) <= RADIUS
            found.append(given[close] * len(self.prints) + own[close])
        both = np.unique(np.concatenate(found))
        return both // len(self.prints), both % len(self.prints)


@dataclass
class BenchmarkIndex:
    """Items by number: id, word count, shingles with first places and weights; the window
    indexes by size; and by word count the sorted hashes of short items with their numbers."""

    ids: pa.Array
    lengths: np.ndarray
    shingles: list[np.ndarray]
    places: list[np.ndarray]
    weights: list[np.ndarray]
    rare: float
    windows: dict[int, _Index]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            threshold: float = 0.8) -> DataFrame:
    """Where ``docs (doc_id, text)`` hold items of ``benchmark (item_id, text)``.

    Returns ``doc_id, item_id, start, end, similarity``, one row per passage, its
    bounds in characters.  Words count in any case and punctuation.  SimHash
    fingerprints of item-sized windows find the candidates; a passage then needs a
    weighted Jaccard similarity of ``threshold`` over 5-word shingles with its item,
    where shingles that many items share weigh less.  Its bounds are those that make it
    most like the item, so it may be longer or shorter.

    Items are searched for in blocks, each in one pass over the documents, so their number
    is unbounded.  Items under ``LEAST_WORDS`` words match wherever exactly their words
    follow each other, so an item of one common word matches most documents.  Items with
    a null id match nothing, and neither do empty texts and nulls.  Repeated items and documents give repeated rows.
    """
    ship_package()
    kind = docs.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    out = None
    for index in _indexes(benchmark):
        found = docs.select("doc_id", "text").mapInArrow(
            partial(_search, index=index, threshold=threshold),
            f"doc_id {kind}, item_id {item_kind}, start int, end int, similarity double")
        out = found if out is None else out.union(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a benchmark passage, by the same rules, in one pass."""
    ship_package()
    for index in _indexes(benchmark):
        docs = docs.mapInArrow(partial(_clean, index=index, threshold=threshold), docs.schema)
    return docs


def _indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    blocks = max(1, -(-items.count() // ITEMS))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield index_benchmark(part.toArrow())


def index_benchmark(items: pa.Table) -> BenchmarkIndex:
    items = items.combine_chunks()
    column = items.column("text")
    column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
    hashes, bounds = words.word_hashes(*words.text_bytes(column), words.NOT_WORDS)
    lengths = np.diff(bounds)
    shingles, shingle_bounds = words.shingle_hashes(hashes, bounds, SHINGLE)
    own = [np.unique(shingles[a:b], return_index=True)
           for a, b in zip(shingle_bounds[:-1], shingle_bounds[1:])]
    sets = [each for each, _ in own]
    every, holders = np.unique(np.concatenate(sets or [shingles]), return_counts=True)
    rare = float(np.log1p(len(sets)))
    weight = np.log1p(len(sets) / np.maximum(holders, 1))
    by_size: dict[int, list[tuple[int, int, int]]] = {}
    for item in np.flatnonzero(lengths >= LEAST_WORDS):
        size = max(s for s in SIZES if s + GRID - 1 <= lengths[item])
        spare = int(lengths[item]) - size
        # Also at the item's end, as a changed word may fall into the windows at its start.
        for offset in {*range(GRID), *range(spare - GRID + 1, spare + 1)}:
            by_size.setdefault(size, []).append((int(bounds[item]) + offset, int(item), offset))
    windows = {}
    for size, entries in by_size.items():
        at, item, offset = np.array(entries).T
        bits = _bits(hashes[at[:, None] + np.arange(size)].ravel()).reshape(len(at), size, 64)
        windows[size] = _Index(_packed(bits.sum(axis=1, dtype=np.int32), size), item, offset)
    short = {}
    for size in range(1, LEAST_WORDS):
        item = np.flatnonzero(lengths == size)
        if len(item):
            runs, run_bounds = words.shingle_hashes(hashes, bounds, size)
            keys = runs[run_bounds[item]]
            order = np.argsort(keys, kind="stable")
            short[size] = keys[order], item[order]
    ids = pa.concat_arrays(items.column("item_id").chunks or [pa.nulls(0, pa.int64())])
    return BenchmarkIndex(ids, lengths, sets, [places for _, places in own],
                          [weight[np.searchsorted(every, s)] for s in sets], rare, windows, short)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def _packed(sums: np.ndarray, size: int) -> np.ndarray:
    return np.packbits(sums > size // 2, axis=1).view(np.uint64).ravel()


def _window_sums(sums: dict[int, np.ndarray], cells: int) -> np.ndarray:
    """Sums over each run of ``cells`` grid cells, from those of its halves (3 is 2 and 1)."""
    if cells not in sums:
        first = 2 if cells == 3 else cells // 2
        a, b = _window_sums(sums, first), _window_sums(sums, cells - first)
        if cells * GRID > 255:
            a = a.astype(np.uint16)
        n = max(len(sums[1]) - cells + 1, 0)
        sums[cells] = a[:n] + b[first:first + n]
    return sums[cells]


def _clean(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex,
           threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches):
        offsets, data = words.text_bytes(batch.column("text"))
        hashes, bounds = words.word_hashes(offsets, data, words.NOT_WORDS)
        clean = np.ones(batch.num_rows, dtype=bool)
        clean[[row[0] for row in _passages(hashes, bounds, index, threshold)]] = False
        yield batch.filter(pa.array(clean))


def _passages(hashes: np.ndarray, bounds: np.ndarray, index: BenchmarkIndex,
              threshold: float) -> list[tuple[int, int, int, int, float]]:
    """``(text, item, first word, last word + 1, similarity)`` of each confirmed passage."""
    rows: list[tuple] = []
    exact = _short_passages(hashes, bounds, index)
    hits = sorted(_candidates(hashes, bounds, index))
    if not hits:
        return sorted(exact)
    shingles, shingle_bounds = words.shingle_hashes(hashes, bounds, SHINGLE)
    for doc, item, start in hits:
        length, own = int(index.lengths[item]), shingles[shingle_bounds[doc]:shingle_bounds[doc + 1]]
        low = max(start - length, 0)
        near = own[low:max(start + 2 * length, 0)]
        first, last = _most_alike(near, start - low, index, item, threshold)
        first, last = first + low, last + low
        alike = _similarity(np.unique(own[first:last]), index, item)
        if alike < threshold:
            continue
        last = min(last + SHINGLE - 1, int(bounds[doc + 1] - bounds[doc]))
        if rows and rows[-1][:2] == (doc, item) and rows[-1][3] > first and rows[-1][2] < last:
            if rows[-1][4] >= alike:
                continue  # the same passage, a word or so off
            rows.pop()
        rows.append((doc, item, first, last, alike))
    return sorted(rows + exact)


def _short_passages(hashes: np.ndarray, bounds: np.ndarray,
                    index: BenchmarkIndex) -> list[tuple[int, int, int, int, float]]:
    rows: list[tuple] = []
    for size, (own, items) in index.short.items():
        runs, run_bounds = words.shingle_hashes(hashes, bounds, size)
        at = np.flatnonzero(np.isin(runs, own))
        low, high = np.searchsorted(own, runs[at]), np.searchsorted(own, runs[at], side="right")
        docs = np.searchsorted(run_bounds, at, side="right") - 1
        for doc, first, a, b in zip(docs.tolist(), (at - run_bounds[docs]).tolist(), low, high):
            rows += [(doc, item, first, first + size, 1.0) for item in items[a:b].tolist()]
    return rows


def _search(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex,
            threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches):
        offsets, data = words.text_bytes(batch.column("text"))
        hashes, bounds = words.word_hashes(offsets, data, words.NOT_WORDS)
        rows = _passages(hashes, bounds, index, threshold)
        spans: tuple[int, np.ndarray, np.ndarray] | None = None
        out = []
        for doc, item, first, last, alike in rows:
            if spans is None or spans[0] != doc:
                text = data[offsets[doc]:offsets[doc + 1]]
                chars = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
                starts, stops = words.word_spans(np.array([0, len(text)]), text, words.NOT_WORDS)
                spans = (doc, chars[starts], chars[stops])
            out.append((doc, item, spans[1][first], spans[2][last - 1], alike))
        if out:
            doc, item, start, end, alike = map(np.array, zip(*out))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), index.ids.take(pa.array(item)),
                 pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(alike)],
                ["doc_id", "item_id", "start", "end", "similarity"])


def _candidates(hashes: np.ndarray, bounds: np.ndarray,
                index: BenchmarkIndex) -> set[tuple[int, int, int]]:
    """``(text, item, first word)`` of each window near an item's fingerprint."""
    cells = np.diff(bounds) // GRID
    edges = np.concatenate(([0], np.cumsum(cells)))
    if not edges[-1] or not index.windows:
        return set()
    at = np.arange(edges[-1]) * GRID + np.repeat(bounds[:-1] - edges[:-1] * GRID, cells)
    cell = _bits(hashes[at])
    for k in range(1, GRID):
        cell += _bits(hashes[at + k])
    sums = {1: cell}
    room = np.repeat(edges[1:], cells) - np.arange(edges[-1])
    found = set()
    for size, own in index.windows.items():
        first = np.flatnonzero(room >= size // GRID)
        prints = _packed(_window_sums(sums, size // GRID), size)[first]
        given, near = own.near(prints)
        doc = np.searchsorted(edges, first[given], side="right") - 1
        start = (first[given] - edges[doc]) * GRID - own.offset[near]
        found.update(zip(doc.tolist(), own.item[near].tolist(), start.tolist()))
    return found


def _most_alike(shingles: np.ndarray, start: int, index: BenchmarkIndex, item: int,
                threshold: float) -> tuple[int, int]:
    """Bounds of the run of ``shingles`` most like the item, which should begin near ``start``.

    If no run reaches ``threshold``, any run may be returned.  The largest sum of what a run
    shares less ``level`` times what is foreign in it belongs to a run above ``level``, if
    there is one; its similarity is the next level (Dinkelbach's method).
    """
    own, weights = index.shingles[item], index.weights[item]
    place = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
    shared = own[place] == shingles
    # Of a shingle's repeats, the one nearest to its place in the item counts.
    due = start + np.where(shared, index.places[item][place], len(own) // 2)
    order = np.argsort(np.abs(np.arange(len(shingles)) - due), kind="stable")
    counted = np.zeros(len(shingles), dtype=bool)
    counted[order[np.unique(shingles[order], return_index=True)[1]]] = True
    gain = np.where(shared & counted, weights[place], 0.0)
    cost = np.where(~shared & counted, index.rare, 0.0)
    best, level, total = (0, 0), threshold, weights.sum()
    while True:
        sums = np.concatenate(([0.0], np.cumsum(gain - level * cost)))
        last = int(np.argmax(sums - np.minimum.accumulate(sums)))
        first = last - int(np.argmin(sums[last::-1]))
        alike = gain[first:last].sum() / (total + cost[first:last].sum())
        if best != (0, 0) and alike <= level + 1e-9:
            return best
        best = first, last
        if alike <= level:
            return best
        level = alike


def _similarity(window: np.ndarray, index: BenchmarkIndex, item: int) -> float:
    own, weights = index.shingles[item], index.weights[item]
    shared = weights[np.isin(own, window, assume_unique=True)]
    others = (len(window) - len(shared)) * index.rare
    total = weights.sum() + others
    return float(shared.sum() / total) if total else 0.0
