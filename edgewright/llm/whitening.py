"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are put on an integer grid, so that sums over any number of rows are exact. The centred rows
become a matrix of distributed blocks. Its transpose times itself gives the scatter, a matrix as wide
as the vectors, whose eigenvectors are found locally. A second block product projects every row on the
eigenvectors, each divided by the square root of its eigenvalue.

Left out are vectors that are NULL or hold a NULL, NaN or infinite entry, and vectors of another length
than most (of equally frequent lengths the longest counts). Repeated rows and ids count as often as
they occur. Components without variance are left out, so one vector alone, equal vectors and an empty table give no
rows. ``deviation`` is NULL where it exceeds a BIGINT.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from edgewright.llm.tables import read, saved

COMPONENTS = 32
GRID = 64  # steps of the grid in a unit of the embedding
SHIFT = 1_000_000  # keeps grid values positive
BLOCK_ROWS = 1024
BLOCKS_PER_TASK = 32
LEAST_VARIANCE = 1e-10  # of a component, as a share of the largest


def _finite(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def on_grid(vectors: DataFrame) -> DataFrame:
    """Usable vectors as whole numbers ``x``, with their ``vec_id`` and ``block``.

    A block has up to ``BLOCK_ROWS`` vectors, all written by one task.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).cast("long") + SHIFT)
    usable = vectors.where(_finite(F.col("embedding"))).select("vec_id", whole.alias("x"))
    usual = usable.groupBy(F.size("x").alias("size")).count().agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    rows = saved(usable.where(F.size("x") == F.lit(usual))
                 .withColumn("place", F.monotonically_increasing_id()), "grid-vectors")
    # The upper bits of a place are the task that wrote the row, the lower ones count its rows.
    task, in_task = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit(2**33 - 1))
    first = (rows.groupBy(task.alias("task")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
             .select("task", (F.sum("blocks").over(Window.orderBy("task")) - F.col("blocks")).alias("first")))
    return (rows.withColumn("task", task).join(first, "task")
            .select("vec_id", "x", (F.col("first") + F.floor(in_task / BLOCK_ROWS)).cast("int").alias("block")))


def matrix_of(blocks: DataFrame, values: str, width: int) -> BlockMatrix:
    """A tall matrix from ``block`` and an array of its rows; short blocks are filled up with zeros."""
    def filled(row: Row) -> tuple[tuple[int, int], DenseMatrix]:
        block = np.zeros((BLOCK_ROWS, width))
        block[:len(row[1])] = row[1]
        return (row[0], 0), DenseMatrix(BLOCK_ROWS, width, block.ravel(), isTransposed=True)

    return BlockMatrix(blocks.select("block", values).rdd.map(filled), BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix.

    The product has a single block. To add it up in one task would send that task all rows, so the
    common dimension is split among many; the Python method has no argument for that.
    """
    parts = max(1, -(-matrix.numRowBlocks // BLOCKS_PER_TASK))
    transposed = matrix.transpose()
    product = transposed._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, transposed.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component.

    ``component`` counts from 1 by falling variance. ``whitened`` is the vector's value on it,
    ``explained`` the component's share of all variance, ``n`` the number of vectors, ``deviation``
    the squared distance of ``n`` times the vector on the grid from the sum of all, and
    ``identity_error`` by how much the covariance of the whitened vectors misses the identity.
    """
    spark = vectors.sparkSession
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = on_grid(vectors)
    sums = sorted(rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x"), F.count("*")).collect())
    if not sums:
        return spark.createDataFrame([], result)
    count, width = sums[0][2], len(sums)
    # n * x - S is exact; dividing it by n rounds once, however far the values lie from zero.
    off = F.zip_with("x", F.array(*(F.lit(row[1]) for row in sums)), lambda x, total: x * count - total)
    squares = F.aggregate(off, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    centred = F.transform(off, lambda x: x / count)
    blocks = saved(rows.groupBy("block").agg(F.collect_list(F.struct("vec_id", squares.alias("deviation"), centred.alias("centred")))
                                             .alias("rows")), "centred-blocks")
    matrix = matrix_of(blocks, "rows.centred", width)
    variances, axes = np.linalg.eigh(scatter(matrix) / count)
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = int((variances[:components] > max(LEAST_VARIANCE * variances[0], 0)).sum())
    if not kept:
        return spark.createDataFrame([], result)
    whitening = (axes[:, :kept] / np.sqrt(variances[:kept])).ravel(order="F")
    local = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, kept, whitening))], 1)
    products = matrix.multiply(BlockMatrix(local, width, kept)).blocks
    projected = saved(spark.createDataFrame(products.map(lambda block: (block[0][0], block[1].toArray().tolist())),
                                            "block int, whitened array<array<double>>"), "whitened-blocks")
    error = float(np.abs(scatter(matrix_of(projected, "whitened", kept)) / count - np.eye(kept)).max())
    explained = F.array(*(F.lit(float(share)) for share in variances[:kept] / variances.sum()))
    return (blocks.join(projected, "block")
            .select(F.posexplode("rows").alias("at", "row"), "whitened")
            .select("row.vec_id", "row.deviation", F.posexplode(F.get("whitened", "at")).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All embeddings of the corpus, whitened."""
    return whiten(read(spark, corpus_dir, "embeddings"))
