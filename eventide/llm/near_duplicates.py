"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm import words
from eventide.llm.components import connected_components
from eventide.llm.storage import stored
from eventide.session import ship_package

#: MinHashes in each half of a table key.
HALF = 4
#: Chance that a pair just at the threshold shares no half key on one side.
MISS = 0.002
#: Texts, and shingles, that one task compares at once.
BLOCK_TEXTS = 4096
BLOCK_SHINGLES = 4_000_000

_SKETCH = "doc_id long, n_shingles long, set_id long, lefts array<long>, rights array<long>"


def halves_needed(threshold: float, miss: float = MISS) -> int:
    """Half keys on each side so that a pair at ``threshold`` meets with chance ``1 - 2 * miss``."""
    return max(1, math.ceil(math.log(miss) / math.log(1 - threshold ** HALF + 1e-12)))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle: int = 5,
                    miss: float = MISS) -> DataFrame:
    """Group the ``text`` of documents whose shingle sets have Jaccard similarity ``threshold``.

    Returns ``doc_id, n_shingles, component_id, kept``: one row per input row.
    A group holds all documents reachable over links; its smallest ``doc_id``
    names it and is the one kept.

    *Finding candidates.*  A banded MinHash index of ``m * m`` tables would need
    ``m * m`` independent keys.  Here two collections of ``m`` short half keys are
    hashed, and table ``(i, j)`` is keyed by left half ``i`` with right half ``j``
    (tensoring), so ``2 * m`` half keys serve all tables.  Texts with equal sets
    are one candidate from the start.  A pair just at the threshold is overlooked with
    a chance of about twice ``miss``, unless other texts join the two; more alike, less.

    *Confirming.*  Texts that meet in any table, directly or over others, form a
    candidate group; each group's full shingle sets are compared until every
    pair is linked, in one linked part, or refuted.  A group beyond the block size
    is spread over many tasks, so none is dropped or capped.

    Empty texts and nulls have no shingles and link with nothing.  Rows that
    share a ``doc_id`` count as one document with several texts.  A row whose
    ``doc_id`` is null is kept, with a null component.  Other columns are ignored.
    """
    ship_package()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    m = halves_needed(threshold, miss)
    sketches = stored(docs.mapInArrow(partial(_sketch, shingle=shingle, m=m), _SKETCH), "sketches")
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stored(full.groupBy("set_id", "n_shingles")
                  .agg(F.min("doc_id").alias("node"), F.first("lefts").alias("lefts"),
                       F.first("rights").alias("rights")), "sets")

    # Each row gives m * m keys, so the small table is dealt out before it grows.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = (sets.repartition(tasks).select("node", F.explode("lefts").alias("left"), "rights")
            .select("node", "left", F.explode("rights").alias("right"))
            .select("node", F.xxhash64("left", "right").alias("key")))
    tables = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    met = (keys.join(tables.where("first < last"), "key").where("node > first")
           .select(F.col("node").alias("a"), F.col("first").alias("b")))
    groups = connected_components(met)

    links = _confirmed(docs, sets, groups, threshold, shingle)
    same = (full.join(sets.select("set_id", "n_shingles", "node"), ["set_id", "n_shingles"])
            .where("doc_id > node").select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    merged = connected_components(links.union(same))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id"))
    component = F.coalesce(component, "doc_id")
    return (sketches.join(merged, sketches["doc_id"] == merged["node"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle: int = 5,
                         miss: float = MISS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest ``doc_id``.

    Of rows that share both id and text one stays.  Rows with a null ``doc_id`` all stay.
    """
    kept = near_duplicates(docs, threshold, shingle, miss).where("kept AND doc_id IS NOT NULL")
    unique = docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)
    unique = unique.withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"])
    return unique.drop("__text").union(docs.where("doc_id IS NULL"))


def _confirmed(docs: DataFrame, sets: DataFrame, groups: DataFrame, threshold: float,
               shingle: int) -> DataFrame:
    """Links ``(a, b)`` that join up each linked part of the candidate groups.

    A group within the block size is one task.  A larger one is dealt into blocks twice, by
    two hashes, which joins up what is mostly alike.  Then only texts outside the group's
    largest part still meet all others, so a group of near copies costs a few passes over
    it, however large, and no pair goes unseen.
    """
    members = groups.join(sets.select("node", "n_shingles"), "node")
    sizes = members.groupBy("component").agg(_blocks().alias("blocks"))
    members = stored(members.join(sizes, "component"), "members")
    turns = F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    dealt = members.withColumn("turn", F.explode(turns))
    block = F.pmod(F.xxhash64("turn", "node"), F.col("blocks"))
    dealt = dealt.select("node", F.col("node").alias("part"),
                         F.xxhash64("component", "turn", block).alias("task"))
    links = stored(_compared(docs, dealt, threshold, shingle), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    return links.union(_compared(docs, _left_over(large, links), threshold, shingle))


def _blocks() -> Column:
    """Blocks that the texts of a group need."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS),
                      F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _left_over(large: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, part, task)``: texts outside their group's largest part meet all of the group."""
    own = links.join(large.select(F.col("node").alias("a")), "a", "left_semi")
    parts = connected_components(own).withColumnRenamed("component", "part")
    large = (large.join(parts, "node", "left")
             .withColumn("part", F.coalesce("part", "node")))
    main = (large.groupBy("component", "part").agg(F.count("*").alias("n"))
            .groupBy("component").agg(F.max(F.struct("n", "part"))["part"].alias("main")))
    large = large.join(main, "component")
    apart = F.col("part") != F.col("main")
    rests = large.where(apart).groupBy("component").agg(_blocks().alias("rests"))
    large = large.join(rests, "component")
    all_rests = F.sequence(F.lit(0), F.col("rests") - 1)
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rest = F.pmod(F.xxhash64("node"), F.col("rests")).cast("int")
    met = (large.withColumn("block", block).withColumn("rest", F.explode(all_rests))
           .unionByName(large.where(apart).withColumn("rest", rest)
                        .withColumn("block", F.explode(all_blocks))))
    return met.select("node", "part", F.xxhash64("component", "block", "rest").alias("task")).distinct()


def _compared(docs: DataFrame, dealt: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """Links between the texts that ``dealt (node, part, task)`` brings together in a task."""
    texts = docs.join(dealt, docs["doc_id"] == dealt["node"]).select("task", "node", "part", "text")
    texts = texts.repartition("task").sortWithinPartitions("task", "node")
    return texts.mapInArrow(partial(_compare, threshold=threshold, shingle=shingle),
                            "a long, b long")


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int, m: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(20260302)
    factors = random.integers(0, 1 << 32, 2 * m * HALF, dtype=np.uint64).astype(np.uint32) | 1
    shifts = random.integers(0, 1 << 32, 2 * m * HALF, dtype=np.uint64).astype(np.uint32)
    for batch in words.slices(batches):
        found, bounds = words.word_hashes(*words.text_bytes(batch.column("text")))
        hashes, bounds = words.shingle_hashes(found, bounds, shingle)
        n = np.zeros(batch.num_rows, dtype=np.int64)
        set_id = np.zeros(batch.num_rows, dtype=np.uint64)
        for i in range(batch.num_rows):
            distinct = np.unique(hashes[bounds[i]:bounds[i + 1]])
            n[i] = len(distinct)
            set_id[i] = words.mix(distinct + np.uint64(1)).sum(dtype=np.uint64)
        some = np.flatnonzero(n)
        halves = np.zeros((2 * m, len(some)), dtype=np.uint64)
        if len(some):
            starts = bounds[some]
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for k in range(2 * m * HALF):
                least = np.minimum.reduceat(short * factors[k] + shifts[k], starts)
                halves[k // HALF] = words.mix(halves[k // HALF] + least + np.uint64(k + 1))
        sides = []
        for side in (halves[:m], halves[m:]):
            ends = np.concatenate(([0], np.cumsum(n > 0) * m)).astype(np.int32)
            sides.append(pa.ListArray.from_arrays(ends, side.T.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), pa.array(set_id.view(np.int64)), *sides],
            ["doc_id", "n_shingles", "set_id", "lefts", "rights"])


def _compare(batches: Iterator[pa.RecordBatch], threshold: float,
             shingle: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by task: gather one task's sets at a time and link them."""
    task, nodes, parts, sets = None, [], [], []

    def linked() -> pa.RecordBatch:
        a, b = link_sets(nodes, sets, threshold, parts)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                          ["a", "b"])

    for batch in words.slices(batches):
        found, bounds = words.word_hashes(*words.text_bytes(batch.column("text")))
        hashes, bounds = words.shingle_hashes(found, bounds, shingle)
        for i, (t, node, part) in enumerate(zip(*(batch.column(name).to_pylist()
                                                  for name in ("task", "node", "part")))):
            if t != task:
                if len(nodes) > 1:
                    yield linked()
                task, nodes, parts, sets = t, [], [], []
            nodes.append(node)
            parts.append(part)
            sets.append(np.unique(hashes[bounds[i]:bounds[i + 1]]))
    if len(nodes) > 1:
        yield linked()


def link_sets(nodes: list[int], sets: list[np.ndarray], threshold: float,
              parts: list[int] | None = None) -> tuple[list[int], list[int]]:
    """Links that join up the parts of the graph of sets at least ``threshold`` alike.

    Sets that ``parts`` gives the same number are known to be linked.

    Sets are compared with all others of near size in one vectorised step.  A set
    whose part already holds all of those is skipped; so are all sets of the
    largest part, as any link out of it is found from its other end.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    names = np.array(nodes, dtype=np.int64)[order]
    _, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(int(flat.max()) + 1 if len(flat) else 1, dtype=np.uint8)
    part = np.unique(nodes if parts is None else parts, return_inverse=True)[1][order]
    percent = round(threshold * 10000)
    a, b = [], []
    waiting = np.ones(len(sizes), dtype=bool)
    while waiting.any():
        largest = np.bincount(part).argmax()
        open_ = np.flatnonzero(waiting & (part != largest))
        if not len(open_):
            break
        # From the parts that are open, the middle set has the most neighbours of near size.
        i = open_[len(open_) // 2]
        waiting[i] = False
        low = np.searchsorted(sizes, -(-percent * sizes[i] // 10000))
        high = np.searchsorted(sizes, sizes[i] * 10000 // percent, side="right")
        if (part[low:high] == part[i]).all():
            continue
        own = flat[starts[i]:starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[flat[starts[low]:starts[high]]],
                                 starts[low:high] - starts[low], dtype=np.int64)
        marked[own] = 0
        alike = common * 10000 >= percent * (sizes[low:high] + sizes[i] - common)
        for j in low + np.flatnonzero(alike & (part[low:high] != part[i])):
            if part[j] != part[i]:
                a.append(int(names[i]))
                b.append(int(names[j]))
                part[part == part[j]] = part[i]
    return a, b
