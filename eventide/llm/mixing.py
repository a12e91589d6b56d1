"""Mixing sources to target weights: hierarchical token budgets, filled from seeded epochs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import stored

#: Hash ranges of an epoch's order; only the one where a budget ends is sorted.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words between white space; none in a null or blank text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def mix_sources(docs: DataFrame, weights: Mapping[tuple, float], budget: float,
                levels: tuple[str, ...] = ("domain", "lang", "source"), max_epochs: int = 4,
                seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Choose documents so that each source supplies its weight's share of tokens.

    ``weights`` gives nodes of the tree that ``levels`` span, such as ``("web",)`` or
    ``("web", "en")``, their weight among siblings; 1 if not named, and a node of weight 0
    supplies nothing.  ``budget`` is the wanted number of tokens, as a multiple of all there
    are.  No leaf is repeated more than ``max_epochs`` times: what it falls short goes to its
    siblings by weight, and only what they cannot supply to those of its ancestors.

    A leaf's budget is filled with whole epochs and the start of one more, each in an
    order of its own by seeded hash.  Returns the columns of ``docs`` and ``epoch``, one
    row per use.  The start never exceeds the budget.  A null level is a node of its own, an
    empty text has no tokens and comes with its epoch, and rows that share a ``doc_id``
    go together.
    """
    out = [c for c in docs.columns if c != "epoch"]
    docs = docs.select(*[docs[c] for c in out])
    leaf = [F.col(name).cast("string").alias(f"level{i}") for i, name in enumerate(levels)]
    path = [f"level{i}" for i in range(len(levels))]
    counted = word_count(F.col("text")) if tokens is None else tokens
    sizes = stored(docs.select(F.col("doc_id").alias("id"), *leaf,
                               counted.cast("long").alias("tokens")), "tokens")
    supply = sizes.groupBy(*path).agg(F.sum("tokens").alias("supply"))
    leaves = stored(leaf_budgets(supply, weights, budget, path, max_epochs)
                    .withColumn("whole", F.floor(F.col("budget") / F.greatest("supply", F.lit(1)) + 1e-9))
                    .withColumn("rest", F.col("budget") - F.col("whole") * F.col("supply")), "budgets")
    cuts = stored(_cuts(sizes, leaves, path, seed), "cuts")

    # The tree's leaves are few beside the documents, so Spark broadcasts this table.
    cuts = cuts.select(_leaf_key([F.col(name) for name in path]).alias("__own"),
                       F.struct(*cuts.columns).alias("__cut"))
    same = [leaf[i].eqNullSafe(F.col("__cut")[name]) for i, name in enumerate(path)]
    chosen = docs.withColumn("__leaf", _leaf_key(leaf)).join(
        cuts, (F.col("__leaf") == F.col("__own")) & _all(same))
    cut = F.col("__cut")
    order, doc_id = _order(seed, cut["whole"], F.col("doc_id")), F.coalesce("doc_id", F.lit(-1))
    started = ((_range(order) < cut["range"]) | (order < cut["last"]["order"])
               | (order == cut["last"]["order"]) & (doc_id <= cut["last"]["id"]))
    uses = cut["whole"] + F.coalesce(started, F.lit(False)).cast("long")
    return (chosen.where(uses > 0)
            .select(*out, F.explode(F.sequence(F.lit(0).cast("long"), uses - 1)).alias("epoch")))


def leaf_budgets(supply: DataFrame, weights: Mapping[tuple, float], budget: float,
                 path: list[str], max_epochs: int) -> DataFrame:
    """``supply`` with each leaf's ``budget`` in tokens, shared out from the root down.

    Among siblings the budget rises like water, by weight, until each is full.  A node can
    hold what all leaves below it can, so a shortage stays among siblings while they have room.
    Leaves that a weight of 0 shuts, at whatever depth, have no room for any node above them.
    """
    shut = F.lit(False)
    for node, value in weights.items():
        if not value:
            shut = shut | _all([F.col(c).eqNullSafe(F.lit(part)) for c, part in zip(path, node)])
    leaves = supply.withColumn("room", F.when(shut, 0).otherwise(F.col("supply") * max_epochs))
    parents = None
    for depth in range(1, len(path) + 1):
        own, above = path[:depth], path[:depth - 1]
        weight = F.lit(1.0)
        for node, value in weights.items():
            if len(node) == depth:
                fits = [F.col(c).eqNullSafe(F.lit(part)) for c, part in zip(own, node)]
                weight = F.when(_all(fits), float(value)).otherwise(weight)
        nodes = (leaves.groupBy(*own).agg(F.sum("room").alias("room"), F.sum("supply").alias("held"))
                 .withColumn("weight", weight)
                 .withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0)))
        if parents is None:
            nodes = nodes.withColumn("given", F.sum("held").over(Window.partitionBy()) * budget)
        else:
            nodes = _join(nodes, parents, above)
        # Fullest first: those that fill up leave the rest of the budget to those after.
        full = F.when(F.col("weight") > 0, F.col("room") / F.col("weight"))
        ordered = Window.partitionBy(*above).orderBy(full.asc_nulls_last(), *own)
        before = F.coalesce(F.sum("room").over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0))
        left = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("mark", F.when(left > 0, (F.col("given") - before) / left))
        mark = F.max("mark").over(Window.partitionBy(*above))
        parents = nodes.withColumn(
            "given", F.coalesce(F.greatest(F.least(F.col("room"), F.col("weight") * mark), F.lit(0.0)),
                                F.lit(0.0))).select(*own, "given")
    return _join(leaves.drop("room"), parents, path).withColumnRenamed("given", "budget")


def _cuts(sizes: DataFrame, leaves: DataFrame, path: list[str], seed: int) -> DataFrame:
    """``leaves`` with the last document, in hash order, of the epoch that is only started.

    Sums over hash ranges find the range in which the budget ends; a running sum within
    it finds the document, so no leaf is sorted whole, however large.
    """
    rows = _join(sizes, leaves, path).where("rest >= 1")
    rows = rows.withColumn("order", _order(seed, F.col("whole"), F.col("id")))
    rows = rows.withColumn("range", _range(F.col("order")))
    ranges = rows.groupBy(*path, "range").agg(F.sum("tokens").alias("held"),
                                              F.first("rest").alias("rest"))
    upto = F.sum("held").over(Window.partitionBy(*path).orderBy("range"))
    end = (ranges.withColumn("before", upto - F.col("held")).where("before <= rest")
           .groupBy(*path).agg(F.max(F.struct("range", "before")).alias("end")))
    tail = _join(rows, end, path).where("range = end.range")
    doc_id = F.coalesce("id", F.lit(-1))
    within = Window.partitionBy(*path).orderBy("order", doc_id)
    last = (tail.withColumn("sum", F.sum("tokens").over(within) + F.col("end.before"))
            .where("sum <= rest").groupBy(*path)
            .agg(F.max(F.struct("order", doc_id.alias("id"))).alias("last")))
    return (_join(_join(leaves, end, path, "left"), last, path, "left")
            .select(*path, "whole", F.col("end.range").alias("range"), "last"))


def _range(order: Column) -> Column:
    return F.floor(order / (2.0 ** 64 / RANGES))


def _leaf_key(levels: list[Column]) -> Column:
    return F.xxhash64(*[F.coalesce(level, F.lit("\0")) for level in levels])


def _order(seed: int, epoch: Column, doc_id: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, doc_id)


def _join(a: DataFrame, b: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """Join on columns that may be null on both sides."""
    b = b.select(*[F.col(c).alias(f"__{c}") if c in names else F.col(c) for c in b.columns])
    return (a.join(b, _all([F.col(c).eqNullSafe(F.col(f"__{c}")) for c in names]), how)
            .drop(*[f"__{c}" for c in names]))


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for condition in conditions[1:]:
        out = out & condition
    return out
