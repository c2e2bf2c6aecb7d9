"""Whiten vectors with Spark MLlib's distributed block matrices.

The centred vectors become the rows of a BlockMatrix. Its transpose times
itself gives the scatter matrix, whose eigenvectors are computed locally, and
multiplying it by the whitening matrix projects every row onto components of
variance one that are uncorrelated.

Spark deals a product's blocks over a square grid of tasks, so a matrix of one
block column would fill only few of them. Row block i therefore stands in
column i % side of a wider, otherwise empty matrix.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlens.llm.tables import written

BLOCK_ROWS = 1024


@dataclass
class Whitening:
    """What was learned from ``count`` vectors: sums, components as columns, their variances, the total variance."""

    count: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose embedding is neither NULL nor empty and has no NULL or non-finite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) != float("inf")))
    return vectors.filter(finite & (F.size("embedding") > 0))


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows with ``row``, a number from 0 without gaps."""
    placed = written(rows.withColumn("_place", F.monotonically_increasing_id()), "vectors-to-whiten")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", (before - F.shiftleft("_part", 33)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn("row", F.col("_place") + F.col("_offset")).drop("_place", "_part", "_offset"))


def _block_matrix(rows: DataFrame, mean: np.ndarray, count: int) -> tuple[BlockMatrix, int]:
    """The centred rows as a BlockMatrix with row block i in column i % side; side."""
    centred = F.transform("embedding", lambda x, i: x.cast("double") - F.get(F.lit(mean.tolist()), i))
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    width = len(mean)
    blocks = IndexedRowMatrix(indexed, count, width).toBlockMatrix(BLOCK_ROWS, width).blocks
    side = ceil(sqrt(blocks.getNumPartitions()))
    spread = blocks.map(lambda b: ((b[0][0], b[0][0] % side), b[1]))
    return BlockMatrix(spread, BLOCK_ROWS, width, count, side * width), side


def _scatter(matrix: BlockMatrix, side: int, width: int) -> np.ndarray:
    """The sum of the outer products of all rows: the transpose times the matrix.

    The transposed blocks stand in ``side`` rows, so that each task of the
    product multiplies and adds up its share of the row blocks.
    """
    def transposed(block: tuple) -> tuple:
        (i, _), m = block
        return (i // side % side, i), DenseMatrix(m.numCols, m.numRows, m.toArray().ravel())

    left = BlockMatrix(matrix.blocks.map(transposed), width, BLOCK_ROWS, side * width, matrix.numRows())
    return left.multiply(matrix).blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)


def whiten(vectors: DataFrame, components: int = 32) -> tuple[DataFrame, Whitening]:
    """Add ``whitened`` (array of double, one value per component) to the usable rows; also what was learned.

    Components are the unit eigenvectors of the covariance matrix by falling
    variance, at most ``components`` of them; those without variance are left
    out, since they cannot be scaled to one. Only rows with finite vectors of
    the commonest length take part; all their columns stay, but for one named
    whitened or row. The matrix of that length squared must fit the driver.
    An empty table gives an empty result.
    """
    usable = finite_vectors(vectors.drop("whitened", "row"))
    width = usable.agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    rows = _numbered(usable.filter(F.size("embedding") == width))
    count, *sums = rows.agg(F.count("*"), *[F.sum(F.get("embedding", F.lit(i))) for i in range(width)]).first()
    if not count:
        return rows.drop("row").withColumn("whitened", F.array().cast("array<double>")), Whitening(
            0, [], np.empty((0, 0)), np.empty(0), 0.0)
    matrix, side = _block_matrix(rows, np.array([s / count for s in sums]), count)
    variances, axes = np.linalg.eigh(_scatter(matrix, side, width) / count)
    kept = np.flatnonzero(variances > variances[-1] * width * np.finfo(float).eps)[::-1][:components]
    learned = Whitening(count, sums, axes[:, kept], variances[kept], float(variances.sum()))
    if not len(kept):
        return rows.drop("row").withColumn("whitened", F.array().cast("array<double>")), learned

    scaled = DenseMatrix(width, len(kept), (learned.components / np.sqrt(learned.variances)).ravel(order="F"))
    diagonal = vectors.sparkSession.sparkContext.parallelize([((i, i), scaled) for i in range(side)])
    projected = matrix.multiply(BlockMatrix(diagonal, width, len(kept), side * width, side * len(kept)))
    output = written(projected.blocks.flatMap(
        lambda b: ((b[0][0] * BLOCK_ROWS + i, values) for i, values in enumerate(b[1].toArray().tolist()))
    ).toDF("row long, whitened array<double>"), "whitened-vectors")
    covariance = _scatter(projected, side, len(kept)) / count
    learned.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return rows.join(output, "row").drop("row"), learned
