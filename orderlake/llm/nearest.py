"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected onto a number of random directions, and each
direction keeps its vectors in one sorted array. A query opens a window around
its own projection in every array and widens all windows together, in steps of
a constant factor (virtual rehashing: the windows of a step are unions of
finer ones, so nothing is hashed again). A vector that has entered the windows
of enough directions is close to the query with high probability; only such
vectors are compared with it exactly.

How many vectors must be verified depends on the data, so some queries are first
compared with a block of vectors completely: the search then verifies as many as
it took to find their neighbours.

The collection is cut into blocks, each with its own sorted arrays, so a task
holds one block of the index and one block of queries whatever the size of the
collection. Each block gives the best it holds, and the best of these are the
answer. The more blocks there are, the fewer of the neighbours lie in each, and
the fewer vectors need to be verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

# Random directions, and the share of them in whose windows a vector must lie to be verified.
DIRECTIONS, COLLISION_SHARE = 32, 0.6
# First half-width of the windows for unit vectors, in standard deviations of a projection, and its growth.
FIRST_WIDTH, GROWTH = 0.25, 1.2
# Shares of a block's vectors (beside the wanted number) that may be verified before the search stops,
# queries that choose among them, and the share of their neighbours that must be found.
VERIFIED_SHARES, TRIED, FOUND_SHARE = (0.01, 0.02, 0.05, 0.1, 0.2, 0.4, 1.0), 64, 0.96
# Vectors of a block of the index, and queries of a block of queries.
INDEX_BLOCK, QUERY_BLOCK = 8192, 8192


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows with a direction.

    Vectors that are null or zero, or hold a null or non-finite component, have none.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return vectors.where("vec_id is not null").where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64, copy=False)


def cosines(rows: np.ndarray, query: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """Cosine of each row with the query; equal rows get equal values wherever they stand."""
    lengths = np.sqrt((rows * rows).sum(1)) if lengths is None else lengths
    return (rows * query).sum(1) / (lengths * np.sqrt((query * query).sum()))


class ProjectionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, rows: np.ndarray, seed: int = 5):
        self.rows, self.lengths = rows, np.sqrt((rows * rows).sum(1))
        self.directions = np.random.default_rng(seed).standard_normal((rows.shape[1], DIRECTIONS))
        projected = self.project(rows)
        self.order = projected.argsort(0).T.copy()
        self.sorted = np.take_along_axis(projected, self.order.T, 0).T.copy()

    def project(self, rows: np.ndarray) -> np.ndarray:
        return rows / np.sqrt((rows * rows).sum(1))[:, None] @ self.directions

    def windows(self, at: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows around projected queries begin and end in every sorted array."""
        low = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, at.T - width)])
        high = np.array([np.searchsorted(s, x, "right") for s, x in zip(self.sorted, at.T + width)])
        return low.T, high.T

    def candidates(self, at: np.ndarray, wanted: int, share: float, width: float = FIRST_WIDTH) -> Iterator[tuple[np.ndarray, float]]:
        """For each query projected to ``at``, the rows that share enough windows with it, and the half-width that it took.

        The windows start at ``width`` and widen until they hold those wanted and
        a share of all.
        """
        n = len(self.rows)
        enough = min(n, wanted + int(share * n))
        needed = int(np.ceil(COLLISION_SHARE * DIRECTIONS))
        for query, low, high in zip(at, *self.windows(at, width)):
            # A projection of a unit vector has standard deviation 1.
            reached = width
            count = np.bincount(np.concatenate([o[a:b] for o, a, b in zip(self.order, low, high)]), minlength=n)
            while np.count_nonzero(count >= needed) < enough:
                reached *= GROWTH
                (wider_low,), (wider_high,) = self.windows(query[None], reached)
                entered = [o[a:b] for o, a, b in zip(self.order, wider_low, low)] + [o[a:b] for o, a, b in zip(self.order, high, wider_high)]
                count += np.bincount(np.concatenate(entered), minlength=n)
                low, high = wider_low, wider_high
            yield np.flatnonzero(count >= needed), reached


def share_to_verify(vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[float, float]:
    """The least share with which a search among the vectors finds the ``k`` nearest of nearly all queries.

    Also returns a half-width that the windows of few queries exceed from the start.
    """
    index = ProjectionIndex(vectors)
    exact = [cosines(vectors, q) for q in queries]
    # As near as the last one wanted: equal vectors stand in for each other.
    least = [np.sort(c)[-min(k, len(c))] for c in exact]
    for share in VERIFIED_SHARES:
        rows, widths = zip(*index.candidates(index.project(queries), k, share))
        found = [min(k, int((c[r] >= x).sum())) for c, x, r in zip(exact, least, rows)]
        if sum(found) >= FOUND_SHARE * len(queries) * min(k, len(vectors)):
            break
    return share, float(np.quantile(widths, 0.1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine.

    Both tables have an integer ``vec_id`` and a numeric array ``embedding``,
    all of one length; other columns are ignored. At least about nine in ten of
    the true neighbours are found. A vector is no neighbour of the query with its own ``vec_id``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine in double precision; nearest first,
    equal scores by the smaller ``vec_id``. With fewer than ``k`` candidates all
    are returned. Vectors that are null or zero, or hold null or non-finite
    components, take no part. Repeated rows count once. An empty table on
    either side gives an empty result.
    """
    indexed = stored(unit_vectors(vectors).dropDuplicates(["vec_id"]), "vectors")
    asked = stored(unit_vectors(queries).dropDuplicates(["vec_id"]), "queries")
    blocks = max(1, -(-indexed.count() // INDEX_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    drawn = [df.orderBy(F.xxhash64(F.lit(1), "vec_id")).limit(most).select("vector").toArrow().column(0) for df, most in ((indexed, INDEX_BLOCK), (asked, TRIED))]
    # A query takes part in its own trial, which adds one neighbour that is found in any case.
    share, width = share_to_verify(*map(matrix, drawn), 1 + -(-k // blocks)) if all(map(len, drawn)) else (1.0, FIRST_WIDTH)

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(index) and len(queries):
            ids, block = index.column("vec_id").to_numpy(), ProjectionIndex(matrix(index.column("vector")))
            asked = matrix(queries.column("vector"))
            # One more, since the query itself may be in the block.
            searched = block.candidates(block.project(asked), k + 1, share, width)
            for query_id, query, (found, _) in zip(queries.column("vec_id").to_pylist(), asked, searched):
                found = found[ids[found] != query_id]
                score = cosines(block.rows[found], query, block.lengths[found])
                best = np.lexsort((ids[found], -score))[:k]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += ids[found][best].tolist()
                out["score"] += score[best].tolist()
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    # Every block of queries meets every block of the index once.
    # The numbers are integers on both sides, since Spark deals an integer and an equal long to different tasks.
    block, query_block = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (blocks, query_blocks))
    index_side = indexed.select(block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"), "*")
    query_side = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), query_block.alias("query_block"), "*")
    found = (
        index_side.groupBy("block", "query_block")
        .cogroup(query_side.groupBy("block", "query_block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
