"""Mixing sources to target weights by hierarchical budgets.

Documents hang on a tree of domains, languages and sources. A token budget
flows from the root to the leaves in proportion to the weights of siblings. A
node cannot take more than its tokens times the allowed epochs; what it leaves
goes to its siblings, and only what a whole branch cannot take goes to the
siblings of the branch. Each leaf then reads its documents in seeded random
order, epoch after epoch, until its budget is used up.

Only built-in Spark functions are used. A leaf is never sorted as a whole: its
order is cut into slices whose tokens are summed first, and only the slice in
which the budget ends is looked at document by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"
# Slices of a leaf's random order: the leading bits of a 64-bit hash.
SLICE_BITS = 14


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\s]+")), F.lit(0)).cast("long")


def allotted(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` over its children.

    ``nodes`` has the parent's columns, ``weight``, ``capacity`` and the
    parent's ``budget``, which is replaced by the node's own. Children are
    filled in the order of capacity for each unit of weight: those that take
    less than their share are full, and the others split the rest by weight.
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(0.0), *LEVELS[: len(parent) + 1])
    taken = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("line", F.coalesce(F.try_divide(F.col("budget") - taken, weights), F.lit(0.0)))
    full = F.col("line") * F.col("weight") >= F.col("capacity")
    # The first child that is not full sets the line for all that follow.
    line = F.max(F.when(~full, F.col("line"))).over(siblings)
    return nodes.withColumn("budget", F.when(full, F.col("capacity")).otherwise(line * F.col("weight"))).drop("line")


def leaf_budgets(leaves: DataFrame, weights: DataFrame, total_tokens: float, max_epochs: int) -> DataFrame:
    """Budget in tokens of every leaf; ``leaves`` has the levels and ``tokens``."""
    trees = []
    for depth in range(len(LEVELS), 0, -1):
        own, below = LEVELS[:depth], LEVELS[depth:]
        given = weights.where(F.col(own[-1]).isNotNull())
        for name in below:
            given = given.where(F.col(name).isNull())
        given = given.groupBy(*own).agg(F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight"))
        nodes = leaves.select(*own, (F.col("tokens") * float(max_epochs)).alias("capacity")) if not below else trees[-1].groupBy(*own).agg(F.sum("capacity").alias("capacity"))
        weight = F.coalesce("weight", F.lit(1.0))
        # A node without weight takes nothing, so it offers its parent nothing.
        nodes = nodes.join(given, list(own), "left").select(*own, weight.alias("weight"), F.when(weight > 0, F.col("capacity")).otherwise(0.0).alias("capacity"))
        trees.append(stored(nodes, "mix-tree"))
    budgets = allotted(trees.pop().withColumn("budget", F.lit(float(total_tokens))), [])
    for depth in range(1, len(LEVELS)):
        parent = list(LEVELS[:depth])
        budgets = allotted(trees.pop().join(budgets.select(*parent, "budget"), parent), parent)
    return budgets.select(*LEVELS, "budget")


def mix_sources(
    documents: DataFrame,
    domain: Column,
    weights: DataFrame,
    total_tokens: int | None = None,
    share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 23,
) -> DataFrame:
    """Choose documents so that domains, languages and sources get their target weights.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``;
    ``domain`` is an expression over its columns. ``weights`` has ``domain``,
    ``lang``, ``source`` and ``weight``; a row weighs the node named by its
    non-null levels against its siblings, a node without a row weighs 1, and
    weight 0 leaves it out. Tokens are words. The budget is ``total_tokens``,
    or else the given ``share`` of all tokens, as far as ``max_epochs`` readings
    of every leaf allow.

    Returns the chosen documents with all their columns and ``epochs``, how
    often each is read (an earlier column of that name is replaced). A leaf
    never exceeds its budget; it stays below by less than its next document. A
    null domain, language or source counts as ``unknown``. Rows that repeat a
    ``doc_id`` in a leaf are chosen together. Documents without words are chosen
    with those beside them in the random order. An empty table gives an empty one.
    """
    leaf = [F.coalesce(domain.cast("string"), F.lit(UNKNOWN)), *[F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)) for c in LEVELS[1:]]]
    leaf = [column.alias(f"_{name}") for column, name in zip(leaf, LEVELS)]
    counted = stored(
        documents.select(*leaf, "doc_id", word_count().alias("tokens")).withColumnsRenamed({f"_{c}": c for c in LEVELS}), "mix-tokens"
    )
    leaves = stored(counted.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    if total_tokens is None:
        total_tokens = int(share * (leaves.agg(F.sum("tokens")).first()[0] or 0))
    budgets = leaf_budgets(leaves, weights, total_tokens, max_epochs).join(leaves, list(LEVELS))
    whole = F.least(F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0)), F.lit(max_epochs))
    budgets = stored(budgets.select(*LEVELS, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")), "mix-budgets")

    def order(doc_id: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("whole"), F.col(doc_id))

    # The last, partial epoch of each leaf: find the place in its order where the budget ends.
    ordered = counted.join(budgets, list(LEVELS)).withColumn("order", order("doc_id")).withColumn("slice", F.shiftright("order", 64 - SLICE_BITS))
    slices = ordered.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("slice")) - F.col("tokens")
    last = slices.withColumn("before", before).where("before <= rest and before + tokens > rest").select(*LEVELS, "slice", "before")
    read = F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("order"))
    ends = (
        ordered.join(last, [*LEVELS, "slice"])
        .withColumn("read", read)
        .groupBy(*LEVELS)
        # The first document that the budget does not cover.
        .agg(F.min(F.when(F.col("read") > F.col("rest"), F.col("order"))).alias("end"))
    )
    plan = stored(budgets.join(ends, list(LEVELS), "left").select(*[F.col(c).alias(f"_{c}") for c in LEVELS], "whole", "end"), "mix-plan")

    kept = [F.col(f"d.`{c}`") for c in documents.columns if c.lower() != "epochs"]
    matched = [column == F.col(f"p._{name}") for column, name in zip(leaf, LEVELS)]
    part = F.coalesce((F.xxhash64(F.lit(seed), F.col("p.whole"), F.col("d.doc_id")) < F.col("p.end")).cast("int"), F.lit(0))
    epochs = (F.col("p.whole") + part).cast("int")
    return documents.alias("d").join(plan.alias("p"), matched).where(epochs > 0).select(*kept, epochs.alias("epochs"))
