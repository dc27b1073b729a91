"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf. The leaves of a group (a source, say) form a tree with runs
of 16 nodes, and the tops of all groups form one more tree above them. A leaf's
proof lists the digests beside its path, so a row can be checked against the
root of the whole dataset without any other row.

A node's rank, written in base 16, tells its place on every level. The digits are
grouped away one after the other, which nests the nodes of a run in the struct
above them, up to blocks of 16 x 16 x 16 nodes. The top nodes of the blocks are
the leaves of a next, 4096 times smaller table, until one node is left. On the
way back each block is unfolded with the siblings of every node at hand, so no
leaf is joined with anything; only whole blocks meet the proof of their top.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

# Nodes of a run, and levels nested in one block, with the nodes that they hold.
FANOUT, LEVELS = 16, 3
BLOCK = FANOUT**LEVELS
# Bits of a row's place that count the rows of one partition.
PARTITION_BITS = 33


def digest(*texts: Column) -> Column:
    """SHA-256 of the texts one after the other, in lower-case hex."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf_digest(*columns: Column | str) -> Column:
    """Digest of a row's values: each is its length in UTF-8 bytes, a colon and its text, or ``-`` if null.

    The lengths keep apart rows whose values are cut differently.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(nodes: DataFrame) -> DataFrame:
    """``tree``, ``n`` (its nodes) and ``rank`` from 0 for nodes with ``group``, ``order``, ``digest`` and ``row``.

    Sorting deals the nodes over tasks by ranges, so a group of any size is
    spread; its rank is the rank within the task plus the nodes of earlier ones.
    Trees are numbered in the order of their groups, a null group first.
    """
    # The copies of a repeated row are told apart by where they were read, so they too are dealt over tasks.
    in_order = nodes.withColumn("copy", F.monotonically_increasing_id()).orderBy("group", "order", "digest", "copy").drop("copy")
    placed = stored(in_order.withColumn("place", F.monotonically_increasing_id()), "sorted-nodes")
    part = F.shiftright("place", PARTITION_BITS)
    parts = placed.groupBy(F.col("group").alias("_group"), part.alias("_part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    of_group = Window.partitionBy("_group")
    parts = parts.select(
        "_group",
        "_part",
        F.min("first").over(of_group).alias("tree"),
        F.sum("size").over(of_group).alias("n"),
        (F.sum("size").over(of_group.orderBy("_part")) - F.col("size") - F.col("first")).alias("shift"),
    )
    return placed.join(parts, F.col("group").eqNullSafe(F.col("_group")) & (part == F.col("_part"))).select(
        "tree", "n", (F.col("place") + F.col("shift")).alias("rank"), "digest", "row"
    )


def nested(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes: ``tree``, ``n``, ``block``, the ``digest`` of its top and the nested ``runs`` below it."""
    digit = [F.shiftright("rank", 4 * level).bitwiseAND(F.lit(FANOUT - 1)).cast("int").alias(f"digit{level}") for level in range(LEVELS)]
    found = nodes.select("tree", "n", F.floor(F.col("rank") / BLOCK).alias("block"), *digit, "digest", F.col("row").alias("below"))
    # Dealt by block, all levels are grouped where they lie.
    found = found.repartition("tree", "block")
    for level in range(LEVELS):
        keys = ["tree", "n", "block", *(f"digit{above}" for above in range(level + 1, LEVELS))]
        run = F.collect_list(F.struct(F.col(f"digit{level}").alias("digit"), "digest", "below"))
        in_order = F.array_sort(run, lambda a, b: a["digit"] - b["digit"])
        found = found.groupBy(*keys).agg(in_order.alias("below"))
        # A tree that is down to one node grows no further.
        top = F.when(F.col("n") > FANOUT**level, digest(F.array_join("below.digest", ""))).otherwise(F.col("below")[0]["digest"])
        found = found.select(*keys, top.alias("digest"), "below")
    return found.withColumnRenamed("below", "runs")


def grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored blocks of all trees, from the leaves up, and the top of every tree."""
    tiers = []
    while True:
        tiers.append(stored(nested(nodes), "merkle-blocks"))
        tops = tiers[-1].select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("rank"), "digest")
        if tops.where("n > 1").isEmpty():
            return tiers, tops.select("tree", "digest")
        nodes = tops.withColumn("row", F.lit(None).cast("int"))


def unfolded(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of all trees: ``row``, ``digest``, ``steps`` to the top and on, and the columns of the top.

    ``tops`` has ``tree``, ``steps`` from the tree's top on, and a struct ``top``.
    """
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        found = tier.select("tree", "block", "n", F.col("runs").alias("below")).join(above, ["tree", "block"])
        found = found.withColumn("rank", F.col("block"))
        for level in reversed(range(LEVELS)):
            digests = F.col("below.digest")

            def with_siblings(node: Column, i: Column) -> Column:
                left = F.array_join(F.slice(digests, F.lit(1), i), "")
                right = F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "")
                return F.struct(node["digit"].alias("digit"), node["digest"].alias("digest"), node["below"].alias("deeper"), left.alias("left"), right.alias("right"))

            found = found.select("tree", "n", "rank", "steps", "top", F.inline(F.transform("below", with_siblings)))
            step = F.when(F.col("n") > FANOUT**level, F.array(F.struct("left", "right"))).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
            found = found.select(
                "tree", "n", (F.col("rank") * FANOUT + F.col("digit")).alias("rank"), F.concat(step, "steps").alias("steps"), "top", "digest", F.col("deeper").alias("below")
            )
        above = found.select("tree", F.col("rank").alias("block"), "steps", "top")
    return found.select(F.col("below").alias("row"), "digest", "steps", "top")


def folded(leaf: Column | str, steps: Column | str = "steps") -> Column:
    """The root that a leaf digest and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda below, step: digest(step["left"], below, step["right"]))


def merkle_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to every row of a table of leaf digests.

    The rows of each value of ``group``, ascending by ``order``, form a tree with
    the top ``subroot``; the subroots, ascending by ``group``, form the tree of
    ``root``. While a tree has several nodes, every 16 consecutive ones become
    the digest of their digests; the last run may be shorter. ``steps`` lists for
    each level the digests ``left`` and ``right`` of the row's path, joined to
    one text each; :func:`folded` gives the root again.

    All other columns are carried along; earlier ones with these three names are
    replaced. A null group is the first tree, a null ``order`` the first row.
    Rows with equal ``order`` follow by digest, so repeated rows are leaves of
    their own and the root does not depend on the order of the input. A null
    leaf is refused. An empty table gives an empty one.
    """
    kept = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "steps")]
    given = F.coalesce(leaf, F.raise_error(F.lit(f"the leaf digest '{leaf}' is null")).cast("string"))
    nodes = leaves.select(F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"), given.alias("digest"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    tiers, subroots = grown(numbered(nodes))
    groups = subroots.select(F.lit(0).alias("group"), F.col("tree").alias("order"), "digest", F.struct("tree").alias("row"))
    upper_tiers, roots = grown(numbered(groups))
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    tops = unfolded(upper_tiers, roots.select("tree", no_steps.alias("steps"), F.struct(F.col("digest").alias("root")).alias("top")))
    tops = stored(tops.select("row.tree", "steps", F.struct(F.col("digest").alias("subroot"), "top.root").alias("top")), "merkle-tops")
    return unfolded(tiers, tops).select("row.*", "top.subroot", "top.root", "steps")
