"""Repair of conversations whose turns are missing, repeated, cut off or out of role."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.session import ship_package

#: Costs of the edits; a truncated turn that stays costs as much as an inserted one.
REROLE, DELETE, INSERT = 1, 2, 5
#: Turns that one task plans together, as a power of two.
BLOCK_BITS = 12

# A repaired conversation is empty, or user and assistant take turns, perhaps after a system
# turn.  States: nothing yet, after the system, after a user, after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state that an inserted or renamed turn leads to.
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])
#: The state that a kept turn leads to, by state and role (other, system, user, assistant).
_KEPT = np.array([[-1, _SYSTEM, _USER, -1], [-1, -1, _USER, -1],
                  [-1, -1, -1, _ASSISTANT], [-1, -1, _USER, -1]])
#: What completes a conversation from each state, and its cost.
_CLOSING, _CLOSING_COST = ["", "ua", "a", ""], [0, 2 * INSERT, INSERT, 0]
_FAR = 1 << 40

# Marks of the edits: u and a insert, U and A rename to user or assistant, K keeps, D deletes.
_AUDIT = ("UAua", "RRII")

_PART = ("conv_id {id}, block long, start long, costs array<long>, ranks array<long>, "
         "marks array<string>, illegal long, first int, last int")
_CHOICE = ("conv_id {id}, cost long, illegal long, "
           "chosen array<struct<block: long, way: int, closing: string>>")


def place_turns(turns: DataFrame) -> DataFrame:
    """The distinct turns of ``conv_id, turn, role, text`` in order, with their faults.

    A conversation's turns are ordered by ``turn``, nulls first; equal ones by role, then by the
    first characters and the digest of the text.
    ``copies`` counts equal rows.  ``fault`` is the first that applies: ``blank`` (only white
    space), ``duplicate`` (role and text seen earlier; also all copies but the first) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end).  Null roles and texts count as one
    space.  ``place`` numbers the rows, without a gap inside a task's share.

    Rows are dealt out by ranges of this order, so a long conversation spreads over many
    tasks.  The result is a written table: places must not change afterwards.
    """
    known = turns.select("conv_id", F.col("turn").cast("long"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = known.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("said", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    # The earliest turn of every role and text; matched by turn too, so that no key is hot.
    first = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("said").alias("_said")).agg(
        F.min(F.struct(F.col("turn").isNotNull(), F.col("turn").alias("turn"))).alias("_first"))
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("_conv"))
                     & (F.col("said") == F.col("_said"))
                     & F.col("turn").eqNullSafe(F.col("_first.turn")), "left")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank") \
        .when(F.col("_first").isNull(), "duplicate") \
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    order = ["conv_id", "turn", "role", "_begin", "said"]
    rows = (rows.withColumn("fault", fault).withColumn("_begin", F.substring("text", 1, 32))
            .repartitionByRange(*order).sortWithinPartitions(*order))
    return stored(rows.select("conv_id", F.monotonically_increasing_id().alias("place"), "turn",
                              "role", "text", "copies", "fault"), "turns")


def conversation_faults(placed: DataFrame) -> DataFrame:
    """``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` per conversation."""
    copies, fault = F.col("copies"), F.col("fault")
    counts = {
        "blank": F.when(fault == "blank", copies),
        "duplicate": F.when(fault == "duplicate", copies)
                      .when(fault.isNull() | (fault == "truncated"), copies - 1),
        "truncated": F.when(fault == "truncated", 1)}
    # By turn first, which makes them distinct.
    turns = placed.groupBy("conv_id", "turn").agg(*[F.sum(n).alias(name)
                                                    for name, n in counts.items()])
    numbers = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return turns.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).alias("gaps"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in counts])


def plan_repairs(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits of every conversation, and what they cost.

    Edits keep a turn, rename its role, delete it (blank and duplicate turns must go) or
    insert an empty turn, until an optional system turn and pairs of user and assistant
    remain, or nothing.  Of several cheapest ways the one whose audit, the initials of the
    edits in order, comes first in ASCII is taken.

    *Method.*  Turns are cut into blocks.  In each, dynamic programming finds the least cost
    from every state at a conversation's first turn there to every state after its last.
    The nodes on optimal arcs are then ranked by their least audits of one letter, two, four
    and so on: a node's rank and that of the node so many letters further on, found by a
    doubled pointer, give the rank for twice the length.  A second pass joins the blocks of a
    conversation by cost, then rank.  It handles a few numbers a block, never the turns.

    Returns ``(edits, costs)``: ``edits`` has the ``marks`` of each ``place``, ``costs`` a
    ``cost`` and the number of ``illegal`` neighbours in role per ``conv_id``.
    """
    ship_package()
    kind = placed.schema["conv_id"].dataType.simpleString()
    role = F.when(F.col("role") == "", 0).otherwise(
        F.instr(F.lit("sua"), F.substring("role", 1, 1)))
    light = placed.select("conv_id", "place", "copies", "fault", role.cast("int").alias("role"),
                          F.shiftright("place", BLOCK_BITS).alias("block"))
    parts = stored(light.groupBy("block").applyInArrow(_plan_block, _PART.format(id=kind)), "parts")
    lists = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "block", "costs", "ranks", "illegal", "first", "last"))).alias("parts"))
    choices = stored(lists.mapInArrow(_join_blocks, _CHOICE.format(id=kind)), "choices")
    chosen = choices.select(F.col("conv_id").alias("_conv"), F.explode("chosen").alias("c"))
    marks = parts.join(chosen, F.col("conv_id").eqNullSafe(F.col("_conv"))
                       & (F.col("block") == F.col("c.block")))
    marks = marks.select("start", F.concat(F.col("marks")[F.col("c.way")], "c.closing").alias("all"))
    edits = marks.select("start", F.posexplode(F.regexp_extract_all(
        "all", F.lit("[ua]*[KDUA](?:[ua]*$)?"), F.lit(0))).alias("n", "marks"))
    return (edits.select((F.col("start") + F.col("n")).alias("place"), "marks"),
            choices.select("conv_id", "cost", "illegal"))


def repaired_turns(placed: DataFrame, edits: DataFrame) -> DataFrame:
    """What becomes of every placed turn: its part of the ``audit``, and the ``turns`` left.

    ``turns`` is an array of ``role, text``: empty for a deleted turn, longer than one where
    turns are inserted beside it.
    """
    rows = placed.join(edits, "place")
    audit = F.expr("regexp_replace(marks, '([KDUA])', concat('$1', repeat('D', int(copies) - 1)))")
    turn = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    user, assistant, empty = F.lit("user"), F.lit("assistant"), F.lit("")
    become = lambda mark: (F.when(mark == "u", turn(user, empty))
                           .when(mark == "a", turn(assistant, empty))
                           .when(mark == "U", turn(user, F.col("text")))
                           .when(mark == "A", turn(assistant, F.col("text")))
                           .otherwise(turn(F.col("role"), F.col("text"))))
    left = F.filter(F.split("marks", ""), lambda mark: ~mark.isin("", "D"))
    return rows.select("conv_id", "place", F.translate(audit, *_AUDIT).alias("audit"),
                       F.transform(left, become).alias("turns"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation the whole ``audit`` and a SHA-256 of the ``role:text`` lines left.

    A digest runs over its text from start to end, so one task reads a conversation, row by
    row; only the audit is held in memory.
    """
    ship_package()
    line = lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    lines = F.when(F.size("turns") > 0, F.array_join(F.transform("turns", line), "\n"))
    rows = repaired.select("conv_id", "place", "audit", lines.alias("lines"))
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(_digests, f"conv_id {kind}, audit string, repaired_sha256 string"))


def _plan_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    ids, place = block.column("conv_id"), block.column("place").to_numpy()
    role = block.column("role").to_numpy()
    fault = np.array(block.column("fault").to_pylist(), object)
    more = block.column("copies").to_numpy() - 1
    names = ids.to_pylist()
    starts = np.array([i for i, name in enumerate(names) if not i or name != names[i - 1]])
    sizes = np.diff(np.append(starts, len(names)))

    gone = (fault == "blank") | (fault == "duplicate")
    stays = np.where(gone, _FAR, np.where(fault == "truncated", INSERT, 0))
    costs, marks, after = _least_costs(role, stays, starts, sizes)
    ranks, pointers = _rank(marks, after)

    # Equal roles never follow each other in order, so each copy adds one fault.
    pairs = np.zeros(len(role), np.int64)
    pairs[1:] = ~np.isin(role[:-1] * 4 + role[1:], [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2])
    pairs[starts] = 0
    layers = starts + np.arange(len(starts))
    entries = layers[:, None] * 16 + np.arange(16)
    extra = DELETE * np.add.reduceat(more, starts)
    out = {
        "conv_id": ids.take(pa.array(starts)),
        "block": block.column("block").take(pa.array(starts)), "start": place[starts],
        "costs": (costs[layers].reshape(-1, 16) + extra[:, None]).tolist(),
        "ranks": ranks[entries].tolist(),
        "marks": [_paths(nodes, marks, pointers, 3 * size) for nodes, size in zip(entries, sizes)],
        "illegal": np.add.reduceat(pairs + more, starts), "first": role[starts],
        "last": role[starts + sizes - 1]}
    return pa.table({name: v if isinstance(v, pa.ChunkedArray) else pa.array(v)
                     for name, v in out.items()})


def _least_costs(role: np.ndarray, stays: np.ndarray, starts: np.ndarray,
                 sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs from each state before a turn to each state at the end of its part.

    A part of ``n`` turns has ``n + 1`` layers of 16 nodes (state, end state).  Also gives
    each node's first mark on its least audit, and the node that this mark leads to.
    """
    layers = len(role) + len(starts)
    ends = starts + np.arange(len(starts)) + sizes
    costs = np.full((layers, 4, 4), _FAR)
    costs[ends] = np.where(np.eye(4, dtype=bool), 0, _FAR)
    at = np.ones(layers, bool)
    at[ends] = False
    at = np.flatnonzero(at)                      # the layer before each turn
    keep = _KEPT[:, role].T                      # turn, state

    def arcs(turn: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, ...]:
        """Costs of deleting, keeping and renaming turns, given the layers after them."""
        stay = stays[turn][:, None, None]
        kept = np.take_along_axis(then, np.maximum(keep[turn], 0)[:, :, None], axis=1) + stay
        return (then + DELETE, np.where(keep[turn][:, :, None] < 0, _FAR, kept),
                then[:, _NEXT] + stay + REROLE)

    for back in range(1, int(sizes.max()) + 1):
        turn = (starts + sizes - back)[sizes >= back]
        layer = at[turn]
        base = np.minimum.reduce(arcs(turn, costs[layer + 1]))
        pair = np.minimum(base[:, 2:], base[:, :1:-1] + INSERT)
        base[:, 2:] = pair
        base[:, :2] = np.minimum(base[:, :2], pair[:, :1] + INSERT)
        costs[layer] = np.minimum(base, _FAR)

    turn = np.arange(len(role))
    here, then = costs[at], costs[at + 1]
    delete, kept, renamed = arcs(turn, then)
    inserted = here[:, _NEXT] + INSERT
    state, end = np.arange(4)[:, None], np.arange(4)
    node = lambda layer, to: (layer[:, None, None] * 4 + to) * 4 + end
    # In ASCII order of the audit's letters: delete, insert, keep, rename.
    ways = [(delete, ord("D"), node(at + 1, state)),
            (inserted, np.where(_NEXT == _USER, ord("u"), ord("a"))[:, None],
             node(at, _NEXT[:, None])),
            (kept, ord("K"), node(at + 1, np.maximum(keep, 0)[:, :, None])),
            (renamed, np.where(_NEXT == _USER, ord("U"), ord("A"))[:, None],
             node(at + 1, _NEXT[:, None]))]
    marks = np.zeros((layers, 4, 4), np.uint8)
    after = np.arange(layers * 16).reshape(layers, 4, 4)
    best = [(way == here) & (here < _FAR) for way, _, _ in ways]
    marks[at] = np.select(best, [np.broadcast_to(mark, here.shape) for _, mark, _ in ways], 0)
    after[at] = np.select(best, [np.broadcast_to(to, here.shape) for _, _, to in ways], after[at])
    return costs, marks.ravel(), after.ravel()


def _rank(marks: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rank nodes by their least audits; also pointers 1, 2, 4, ... marks ahead."""
    letter = np.zeros(256, np.int64)
    for n, same in enumerate(("D", "ua", "K", "UA"), 1):
        letter[[ord(mark) for mark in same]] = n
    ranks, pointers = letter[marks], [after]
    while True:
        ahead = pointers[-1]
        ranks = np.unique(ranks * len(marks) + ranks[ahead], return_inverse=True)[1]
        twice = ahead[ahead]
        if (twice == ahead).all():
            return ranks, pointers
        pointers.append(twice)


def _paths(nodes: np.ndarray, marks: np.ndarray, pointers: list[np.ndarray],
           longest: int) -> list[str]:
    """The marks from each node to its end, doubling the known part of the path each time."""
    path = nodes[:, None]
    for ahead in pointers:
        if path.shape[1] > longest:
            break
        path = np.concatenate((path, ahead[path]), axis=1)
    return [row.tobytes().rstrip(b"\0").decode() for row in marks[path]]


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    legal = {(1, 2), (2, 3), (3, 2)}
    for batch in batches:
        costs, illegal, chosen = [], [], []
        for parts in batch.column("parts").to_pylist():
            ahead, ways = list(_CLOSING_COST), []
            for part in reversed(parts):
                cost, rank = part["costs"], part["ranks"]
                way = [min(range(4 * s, 4 * s + 4), key=lambda w: (cost[w] + ahead[w % 4], rank[w]))
                       for s in range(4)]
                ahead = [cost[w] + ahead[w % 4] for w in way]
                ways.append(way)
            state, path = _START, []
            for part, way in zip(parts, reversed(ways)):
                path.append({"block": part["block"], "way": way[state], "closing": ""})
                state = way[state] % 4
            path[-1]["closing"] = _CLOSING[state]
            costs.append(ahead[_START])
            chosen.append(path)
            illegal.append(sum(part["illegal"] for part in parts) + sum(
                (a["last"], b["first"]) not in legal for a, b in zip(parts, parts[1:])))
        kind = pa.list_(pa.struct([("block", pa.int64()), ("way", pa.int32()),
                                   ("closing", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()),
             pa.array(chosen, kind)], ["conv_id", "cost", "illegal", "chosen"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "audit", "repaired_sha256"]
    current, audit, digest, begun = None, None, None, False
    kind = pa.null()
    for batch in batches:
        done = []
        kind = batch.schema.field("conv_id").type
        for conv_id, part, lines in zip(*(batch.column(c).to_pylist()
                                          for c in ("conv_id", "audit", "lines"))):
            if audit is None or conv_id != current:
                if audit is not None:
                    done.append((current, "".join(audit), digest.hexdigest()))
                current, audit, digest, begun = conv_id, [], hashlib.sha256(), False
            audit.append(part)
            if lines is not None:
                digest.update(("\n" + lines if begun else lines).encode())
                begun = True
        if done:
            yield _rows(done, names, kind)
    if audit is not None:
        yield _rows([(current, "".join(audit), digest.hexdigest())], names, kind)


def _rows(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    first, *others = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(first, kind), *map(pa.array, others)], names)
