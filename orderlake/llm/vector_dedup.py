"""Near-duplicate vectors by neighbour graphs that improve themselves (NN-descent).

Each vector keeps a short list of its nearest neighbours so far. The neighbours
of a vector are likely to be neighbours of each other, so in every round all
those around a vector are compared among themselves, which improves their lists.

Vectors found to be linked form a group, and lists name vectors of other groups
only. So a list is never full of links already known: where a group fills it, it
reaches as much further. Exact copies are represented by one of them. An audit
compares some vectors with all others and decides when the search may end.

The links of a vector lie within its group, so they are counted by comparing
each group as a whole: large ones block by block, except for their core, whose
vectors are known to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.nearest import matrix, unit_vectors
from orderlake.llm.tables import stored

MIN_COSINE = 0.95
LINK_ANGLE = np.arccos(MIN_COSINE)
# Most vectors that are compared as one block.
BLOCK = 2048

# Length of a neighbour list, and new neighbours that one comparison may suggest to a vector.
NEIGHBOURS, SUGGESTED = 10, 4
# Ways in which space is cut into sections at first and in every round, vectors that a section should hold,
# and vectors whose medians place the planes.
FIRST_CUTS, CUTS, SECTION, SAMPLE = 8, 4, 1024, 4096
# Vectors whose neighbourhoods are compared together, and copies that are listed together.
CENTRES, COPIES = 512, 100_000
# Vectors that an audit compares with all others, rounds without a new link after which the search ends, and most rounds.
AUDITED, QUIET_ROUNDS, MAX_ROUNDS = 1024, 2, 16

LINKS = "vec_id long, links long, other long"
EDGES = "a long, b long, cosine double"


def normalised(column) -> np.ndarray:
    rows = matrix(column)
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def groups_of(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix of links reaches."""
    label, before = np.arange(len(linked)), None
    np.fill_diagonal(linked, True)
    while not np.array_equal(label, before):
        before = label
        label = np.where(linked, label, len(label)).min(1)
        label = label[label]
    return label


def suggestions(cosine: np.ndarray, ids: np.ndarray, apart: np.ndarray) -> list[np.ndarray]:
    """Links that join groups, and the best others for each vector.

    ``apart`` tells which pairs are not in one group yet.
    """
    linked = (cosine >= MIN_COSINE) & apart
    x, y = np.nonzero(linked)
    cosine = np.where(apart & ~linked, cosine, -2)
    count = min(SUGGESTED, len(ids))
    best = np.argpartition(-cosine, count - 1, 1)[:, :count]
    found = np.take_along_axis(cosine, best, 1)
    rows, places = np.nonzero(found > -2)
    return [np.concatenate([ids[x], ids[rows]]), np.concatenate([ids[y], ids[best[rows, places]]]), np.concatenate([np.full(len(x), 1.0), found[rows, places]])]


def edge_table(parts: list[list[np.ndarray]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("a", "b", "cosine"), columns)))


def edges_in_sections(points: DataFrame, count: int, cuts: range) -> DataFrame:
    """Edges between vectors that share a section of space, for several ways to cut it.

    The planes are placed at the medians of a bounded sample; every vector is
    put in its section. A section that the sample shows to be crowded is dealt
    into parts, which later rounds bring together. ``points`` has ``vec_id``,
    ``vector`` and ``group``; edges join vectors of different groups.
    """
    sample = normalised(points.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow().column(0))
    depth = max(0, ceil(log2(max(1, count) / SECTION)))
    planes = np.array([np.random.default_rng(cut).standard_normal((sample.shape[1], depth)) for cut in (cuts if depth else cuts[:1])])
    middles = np.median(sample @ planes, 1)
    bits = 1 << np.arange(depth, dtype=np.int64)
    crowds = [np.unique((sample @ p > m) @ bits, return_counts=True) for p, m in zip(planes, middles)]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, ids = normalised(batch.column("vector")), batch.column("vec_id").to_numpy()
            for cut, plane, middle, (known, sizes) in zip(cuts, planes, middles, crowds):
                section = (unit @ plane > middle) @ bits
                at = np.searchsorted(known, section).clip(max=len(known) - 1)
                parts = np.where(known[at] == section, -(-sizes[at] * count // (len(sample) * BLOCK)), 1)
                part = (ids * 0x9E3779B1 + cut * 0x85EBCA77 >> 16) % parts
                yield pa.record_batch({"cut": np.full(len(ids), cut, np.int32), "section": section, "part": part, "vec_id": ids, "group": batch.column("group"), "vector": batch.column("vector")})

    def edges(rows: pa.Table) -> pa.Table:
        ids, groups, unit = rows.column("vec_id").to_numpy(), rows.column("group").to_numpy(), normalised(rows.column("vector"))
        found = []
        for part in np.array_split(np.arange(len(ids)), -(-len(ids) // BLOCK)):
            cosine = unit[part] @ unit[part].T
            known = groups[part]
            group = groups_of((cosine >= MIN_COSINE) | (known[:, None] == known))
            joined = np.flatnonzero(known != known[group])
            found.append([ids[part[joined]], ids[part[group[joined]]], np.full(len(joined), 1.0)])
            found.append(suggestions(cosine, ids[part], group[:, None] != group))
        return edge_table(found)

    kind = points.schema["vector"].dataType.simpleString()
    dealt = points.select("vec_id", "group", "vector").mapInArrow(placed, f"cut int, section long, part long, vec_id long, group long, vector {kind}")
    return dealt.groupBy("cut", "section", "part").applyInArrow(edges, EDGES)


def nearest_edges(edges: DataFrame) -> DataFrame:
    """The edges ``a`` to ``b`` with the highest cosines of each ``a``; those of one with very many are first reduced in parts."""
    for keys in (["a", F.pmod(F.xxhash64("b"), F.lit(64))], ["a"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("cosine"), "b"))
        edges = edges.withColumn("place", place).where(F.col("place") <= NEIGHBOURS).drop("place")
    return edges


def neighbour_lists(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The best edges from each vector to vectors of other groups."""
    ends = [groups.select(F.col("vec_id").alias(end), F.col("group").alias(f"group_{end}")) for end in ("a", "b")]
    apart = edges.join(ends[0], "a").join(ends[1], "b").where("group_a <> group_b").select("a", "b", "cosine").dropDuplicates(["a", "b"])
    return nearest_edges(apart)


def compared_around(lists: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """Edges found by comparing all vectors around each vector: its neighbours, and those that name it as theirs.

    ``points`` has ``vec_id``, ``vector`` and ``group``.
    """
    back = lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")
    around = lists.unionByName(nearest_edges(back)).select(F.col("a").alias("centre"), F.col("b").alias("vec_id")).distinct()
    around = around.unionByName(points.select(F.col("vec_id").alias("centre"), "vec_id"))

    def edges(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("centre")
        centre, ids, group = (rows.column(c).to_numpy() for c in ("centre", "vec_id", "group"))
        unit, found = normalised(rows.column("vector")), []
        starts = np.flatnonzero(np.append(True, centre[1:] != centre[:-1]))
        for start, end in zip(starts, np.append(starts[1:], len(ids))):
            part = slice(start, end)
            if end - start > 2:
                # What the centre knows already is no suggestion.
                others = ids[part] != centre[start]
                apart = (group[part, None] != group[None, part]) & others & others[:, None]
                found.append(suggestions(unit[part] @ unit[part].T, ids[part], apart))
        return edge_table(found)

    dealt = around.join(points, "vec_id").withColumn("task", F.pmod(F.xxhash64("centre"), F.lit(ceil(count / CENTRES))))
    return dealt.groupBy("task").applyInArrow(edges, EDGES).distinct()


def audited(points: DataFrame, turn: int) -> DataFrame:
    """Links ``a``, ``b`` between groups that the search has missed, from comparing some vectors with all others."""
    asked = points.orderBy(F.xxhash64(F.lit(turn), "vec_id")).limit(AUDITED).select("vec_id", "group", "vector").toArrow()
    ids, group, unit = asked.column("vec_id").to_numpy(), asked.column("group").to_numpy(), normalised(asked.column("vector"))

    def missed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = batch.column("group").to_numpy()[:, None] != group
            x, y = np.nonzero((normalised(batch.column("vector")) @ unit.T >= MIN_COSINE) & apart)
            yield pa.record_batch({"a": batch.column("vec_id").to_numpy()[x], "b": ids[y]})

    return stored(points.select("vec_id", "group", "vector").mapInArrow(missed, "a long, b long"), "vector-audit")


def compared(rows: pa.Table) -> pa.Table:
    """Links between the blocks ``i`` and ``j`` of a group.

    ``other`` names a vector that is reachable over these links, the same for
    all that are joined by them.
    """
    i, j = rows.column("i")[0].as_py(), rows.column("j")[0].as_py()
    ids, block, unit = rows.column("vec_id").to_numpy(), rows.column("block").to_numpy(), normalised(rows.column("vector"))
    a, b = ids[block == i], ids[block == j]
    linked = unit[block == i] @ unit[block == j].T >= MIN_COSINE
    if i == j:
        np.fill_diagonal(linked, False)
    x, y = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    a, b, linked = a[x], b[y], linked[np.ix_(x, y)]
    first, before = np.arange(len(b)), None
    of_a = np.zeros(len(a), np.int64)
    while len(b) and not np.array_equal(first, before):
        before = first
        of_a = np.where(linked, first, len(b)).min(1)
        first = np.where(linked, of_a[:, None], len(b)).min(0)
        first = first[first]
    # Within one block each link stands on both sides already.
    back = linked.sum(0) * (i != j)
    return pa.table({"vec_id": np.concatenate([a, b]), "links": np.concatenate([linked.sum(1), back]), "other": np.concatenate([b[of_a], b[first]])})


def links_within(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Links of every vector to the others of its group: parts of their number, and vectors they join it to.

    ``members`` has ``group``, ``vec_id`` and ``vector``. In a group of more than
    a block, the vectors within half the linking angle of one of them are its
    core: all of them are linked to each other, so they are counted and not
    compared, and a group of near copies of any size costs one pass. The other
    vectors are compared with the whole group, block by block.
    """
    chosen = F.min_by("vec_id", F.xxhash64("vec_id")).alias("pivot_id")
    large = stored(members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), chosen).where(F.col("n") > BLOCK), "large-groups")
    one = F.lit(0)
    small = members.join(large, "group", "left_anti").select("group", one.alias("i"), one.alias("j"), one.alias("block"), "vec_id", "vector")
    found = small.groupBy("group", "i", "j").applyInArrow(compared, LINKS)
    if large.isEmpty():
        return found

    pivots = stored(large.join(vectors.select(F.col("vec_id").alias("pivot_id"), F.col("vector").alias("pivot")), "pivot_id").drop("n"), "pivots")
    dot = F.aggregate(F.zip_with("vector", "pivot", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    core = dot / (norm("vector") * norm("pivot")) > float(np.cos(LINK_ANGLE / 2)) + 1e-9
    parted = stored(members.join(pivots, "group").withColumn("core", core).drop("pivot"), "groups")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = parted.groupBy("group").agg(
        F.count_if("core").alias("n_core"), blocks(F.count_if("core")).alias("core_blocks"), blocks(F.count_if(~F.col("core"))).alias("outer_blocks")
    )
    sized = parted.join(stored(sizes, "group-sizes"), "group")
    # Blocks of the core are numbered after the others, and meet only those.
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    block = F.when(F.col("core"), F.col("outer_blocks") + deal("core_blocks")).otherwise(deal("outer_blocks"))
    met = F.col("outer_blocks") + F.when(F.col("core"), 0).otherwise(F.col("core_blocks"))
    pairs = (
        sized.where("outer_blocks > 0")
        .select("group", block.alias("block"), F.explode(F.sequence(F.lit(0), met - 1)).alias("with"), "vec_id", "vector")
        .select("group", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "block", "vec_id", "vector")
    )
    within_core = sized.where("core").select("vec_id", (F.col("n_core") - 1).alias("links"), F.col("pivot_id").alias("other"))
    return found.unionByName(pairs.groupBy("group", "i", "j").applyInArrow(compared, LINKS)).unionByName(within_core)


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row for each distinct vector, and pairs that join its copies with it.

    The copies are listed in parts, so a vector with very many is spread.
    """
    parts = ceil(vectors.count() / COPIES) or 1
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
    listed = stored(vectors.groupBy("vector", part).agg(F.min("vec_id").alias("a"), F.collect_list("vec_id").alias("copies")), "copies")
    first = stored(listed.groupBy("vector").agg(F.min("a").alias("vec_id"), F.collect_list("a").alias("copies")), "distinct-vectors")
    joined = listed.select("a", F.explode("copies").alias("b")).unionByName(first.select(F.col("vec_id").alias("a"), F.explode("copies").alias("b")))
    return first.select("vec_id", "vector"), joined.where("a <> b")


def joined_vectors(vectors: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that join all vectors that are linked, directly or over others."""
    points, joined = distinct_vectors(vectors)
    count = points.count()
    if not count:
        return joined
    edges = stored(edges_in_sections(points.withColumn("group", F.col("vec_id")), count, range(FIRST_CUTS)), "neighbour-edges")
    links = new = edges.where(F.col("cosine") >= MIN_COSINE).select("a", "b")
    groups, quiet = None, 0
    for turn in range(MAX_ROUNDS):
        quiet = quiet + 1 if turn and new.isEmpty() else 0
        if groups is None or not quiet:
            roots = connected_components(links)
            groups = points.join(roots, F.col("vec_id") == F.col("node"), "left").select("vec_id", "vector", F.coalesce("root", "vec_id").alias("group"))
            groups = stored(groups, "vector-groups")
        if quiet == QUIET_ROUNDS or count <= min(SECTION, BLOCK):
            break
        lists = stored(neighbour_lists(edges.where(F.col("cosine") < MIN_COSINE), groups), "neighbour-lists")
        fresh = range(FIRST_CUTS + turn * CUTS, FIRST_CUTS + (turn + 1) * CUTS)
        found = stored(compared_around(lists, groups, count).unionByName(edges_in_sections(groups, count, fresh)), "neighbour-edges")
        edges = lists.unionByName(found)
        new = found.where(F.col("cosine") >= MIN_COSINE).select("a", "b").unionByName(audited(groups, turn))
        links = links.unionByName(new)
    return joined.unionByName(links)


def group_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors with a cosine of 0.95 or more, and group what is linked.

    ``vectors`` has an integer ``vec_id`` and a numeric array ``embedding``,
    all of one length; other columns are ignored. Returns one row for each row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` reachable over links, itself included) and
    ``kept``, true for the vector that names its component. Cosines are in
    double precision. Up to 1024 distinct vectors are all compared; beyond that
    the search may miss a link that alone joins two groups. Vectors that are
    null or zero, or hold null or non-finite components, link with nothing and
    are kept. Rows that repeat a ``vec_id`` share one result, made from one of
    them. An empty table gives an empty one.
    """
    usable = unit_vectors(vectors).dropDuplicates(["vec_id"])
    if vectors.schema["embedding"].dataType.simpleString() == "array<float>":
        usable = usable.withColumn("vector", F.col("vector").cast("array<float>"))  # exact, and half as much to move
    usable = stored(usable, "vectors")
    roots = stored(connected_components(joined_vectors(usable)), "vector-groups")
    members = stored(roots.join(usable, F.col("node") == F.col("vec_id")).select(F.col("root").alias("group"), "vec_id", "vector"), "members")
    counts = links_within(members, usable).groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    found = stored(roots.withColumnRenamed("node", "vec_id").join(counts, "vec_id"), "vector-links")
    component = F.coalesce("root", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(found, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
