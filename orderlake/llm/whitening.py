"""Whitening of vectors with distributed block matrices.

The rows are numbered, centred and cut into the blocks of an MLlib BlockMatrix.
Its transpose times itself is the scatter matrix, which is as small as the
vectors are short and is split into eigenvectors on Spark's driver; the block
matrix times the whitening matrix then gives every row's new coordinates.

Vectors hold integers (fixed-point numbers, see :func:`fixed_point`), so counts,
sums and squared deviations are exact and do not depend on the partitions.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

# Rows of a block, and blocks that one task holds.
BLOCK_ROWS, TASK_BLOCKS = 1024, 32
# Bits of a row's place that count the rows of one partition.
PARTITION_BITS = 33
# Least share of the variance that tells a component from rounding.
LEAST_SHARE = 1e-12

WHITENED = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def fixed_point(vectors: DataFrame, scale: int, shift: int) -> DataFrame:
    """``vec_id`` and ``vector``, the integers below ``scale`` times each component plus ``shift``.

    Rows whose ``embedding`` is null or empty, or holds a null or non-finite
    component, are left out; zero vectors stay.
    """
    given = F.col("embedding").cast("array<double>")
    usable = (F.size(given) > 0) & F.forall(given, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(given, lambda c: F.floor(c * scale) + shift).alias("vector")
    )


def multiplied(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """The product, with the inner dimension dealt over so many tasks.

    Python's own ``multiply`` has no such number, and would sum up a product
    with one block, such as a scatter matrix, from all rows in one task.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def components_of(scatter: np.ndarray, n: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Whitening matrix of the first components, a column for each, and their shares of the variance."""
    variances, directions = np.linalg.eigh(scatter / n)
    total = np.trace(scatter) / n
    first = [i for i in np.argsort(-variances, kind="stable")[:count] if variances[i] > LEAST_SHARE * total]
    return directions[:, first] / np.sqrt(variances[first]), variances[first] / total if first else np.zeros(0)


def whiten_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Coordinates of integer vectors in which they have unit covariance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers, all of one
    length; other columns are ignored. Returns one row for each row:

    * ``vec_id`` and ``n``, the number of rows;
    * ``deviation``, n x n times the squared distance from the mean, exact;
    * ``whitened``, the coordinates on the first ``components`` principal
      components, the one with most variance first, each divided by its
      standard deviation; components have either sign, the same for all rows;
    * ``explained``, each component's share of the variance;
    * ``identity_error``, the largest absolute entry of the covariance of
      ``whitened`` minus the identity.

    Covariances have the divisor n. Components without variance are left out, so
    equal vectors, or a single one, have empty arrays. Repeated rows count each
    time. A null ``vec_id`` is kept. An empty table gives an empty one.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).withColumn("place", F.monotonically_increasing_id()), "whitening-rows")
    first = rows.select(F.size("vector").alias("length")).first()
    if first is None:
        return rows.sparkSession.createDataFrame([], WHITENED)
    length = first["length"]
    position = F.col("place").bitwiseAND(F.lit((1 << PARTITION_BITS) - 1))
    part = F.shiftright("place", PARTITION_BITS)
    facts = rows.agg(F.count(F.lit(1)), F.max(position), F.max(part), *[F.sum(F.col("vector")[i]) for i in range(length)]).first()
    n, sums = facts[0], F.array(*[F.lit(s).cast("long") for s in facts[3:]])

    # Every partition's rows start a new block, so rows are numbered without a sort; the gaps hold no rows.
    blocks_each = facts[1] // BLOCK_ROWS + 1
    row_count = (facts[2] + 1) * blocks_each * BLOCK_ROWS
    tasks = ceil((facts[2] + 1) * blocks_each / TASK_BLOCKS)
    # n times the deviation from the mean is an integer.
    apart = F.zip_with("vector", sums, lambda x, s: x * F.lit(n).cast("long") - s)
    indexed = rows.select((part * (blocks_each * BLOCK_ROWS) + position).alias("index"), "vec_id", apart.alias("apart"))

    centred = indexed.repartition(tasks, F.floor(F.col("index") / BLOCK_ROWS)).select(
        "index", array_to_vector(F.transform("apart", lambda d: d / F.lit(float(n)))).alias("vector")
    )
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), row_count, length).toBlockMatrix(BLOCK_ROWS, length)
    scatter = multiplied(matrix.transpose(), matrix, tasks).toLocalMatrix().toArray()
    whitening, shares = components_of(scatter, n, components)

    square = lambda d: d.cast("decimal(19,0)") * d.cast("decimal(19,0)")
    deviation = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"), lambda s, d: (s + square(d)).cast("decimal(38,0)"))
    measured = indexed.select("index", "vec_id", deviation.alias("deviation"))
    if not len(shares):
        none = F.array().cast("array<double>")
        return measured.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))

    count = whitening.shape[1]
    to_components = DenseMatrix(length, count, whitening.ravel("F"))
    turned = BlockMatrix(rows.sparkSession.sparkContext.parallelize([((0, 0), to_components)], 1), length, count)
    projected = multiplied(matrix, turned, 1).toIndexedRowMatrix()
    # The rows as a table, without a detour over Python objects.
    coordinates = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("index", "vector")
    coordinates = coordinates.select("index", vector_to_array("vector").alias("whitened"))
    found = stored(measured.join(coordinates, "index").drop("index"), "whitened")
    return found.select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(float(s)) for s in shares]).alias("explained"),
        F.lit(identity_error(found, count)).alias("identity_error"),
    )


def identity_error(found: DataFrame, count: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity."""
    def entry(i: int, j: int) -> Column:
        return F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))

    return max(found.agg(*[entry(i, j) for i in range(count) for j in range(i + 1)]).first())
