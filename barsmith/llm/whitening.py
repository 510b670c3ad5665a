"""Whitening of embeddings: rotated and scaled so that their components are uncorrelated.

Values are rounded to whole 256ths, so sums over any number of rows are exact
and equal vectors are found by comparing numbers. The covariance is taken over
the distinct vectors. They become the rows of a distributed block matrix:
multiplied with its own transpose it gives the scatter matrix, which is as
small as a vector is long and is solved on the driver, and multiplied with the
whitening matrix it gives the projections.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.numbering import numbered
from barsmith.sinks.workspace import stage

STEPS = 256
#: Rows of a block, and blocks whose products one task adds up.
BLOCK_ROWS, TASK_BLOCKS = 4096, 8
#: Components with less than this share of the largest variance have none but rounding errors.
LEAST_VARIANCE = 1e-12
_RESULT = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def scatter(rows: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself, added up from many tasks."""
    tasks = math.ceil(rows.numRowBlocks / TASK_BLOCKS)
    # The Python method has no argument for the number of parts that the inner dimension is cut into.
    left, right = (m._java_matrix_wrapper._java_model for m in (rows.transpose(), rows))
    return BlockMatrix(left.multiply(right, tasks), rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _times(rows: BlockMatrix, small: np.ndarray) -> BlockMatrix:
    """The rows times a matrix that fits into one block."""
    block = ((0, 0), Matrices.dense(*small.shape, small.T.ravel()))
    return rows.multiply(BlockMatrix(SparkSession.active().sparkContext.parallelize([block], 1), *small.shape))


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: the id, component, n, deviation, whitened, explained and identity_error.

    Vectors that are null, empty, or hold nulls, NaN or infinities are left out;
    all others must be equally long. ``n`` counts the distinct vectors, in whole
    256ths. ``deviation`` is the sum over all dimensions of the squared difference
    between n times the vector and the sum of all, or null beyond 64 bits.
    ``whitened`` is the vector along a component, ``explained`` the component's
    share of all variance, and ``identity_error`` how far the covariance of the
    whitened vectors is from the identity. Components without variance give no
    rows, so a single distinct vector gives none. Repeated rows give repeated
    results.
    """
    spark = vectors.sparkSession
    good = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.where(good & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    fit = stage(spark, rows.select("x").distinct(), "vectors")
    sums = fit.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum("c").alias("sum"), F.count("*").alias("n")).orderBy("at").collect()
    if len({s["n"] for s in sums}) > 1:
        raise ValueError("the vectors differ in length")
    n, length = sums[0]["n"] if sums else 0, len(sums)
    if n < 2:
        return rows.limit(0).select(F.col("id").alias(id_col), *[F.lit(None).cast(t).alias(c) for c, t in _RESULT.items()])

    places = stage(spark, numbered(fit.withColumn("all", F.lit(0)), "all", F.col("file")).select("place", "x"), "numbered")
    means = F.array(*[F.lit(s["sum"] / n) for s in sums])
    centred = places.select(F.col("place").alias("index"), array_to_vector(F.zip_with("x", means, lambda c, m: c - m)).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, length).toBlockMatrix(BLOCK_ROWS, length)

    values, axes = np.linalg.eigh(scatter(blocks) / n)
    chosen = [i for i in range(length - 1, -1, -1)[:components] if values[i] > LEAST_VARIANCE * values[-1]]
    white = _times(blocks, axes[:, chosen] / np.sqrt(values[chosen]))
    error = float(np.abs(scatter(white) / n - np.eye(len(chosen))).max(initial=0))
    explained = F.array(*[F.lit(float(v)) for v in values[chosen] / values.sum()])

    projected = callMLlibFunc("getIndexedRows", white.toIndexedRowMatrix()._java_matrix_wrapper._java_model).select(
        F.col("index").alias("place"), vector_to_array("vector").alias("along"))
    totals = F.array(*[F.lit(s["sum"]).cast("decimal(38,0)") for s in sums])
    apart = F.zip_with("x", totals, lambda c, s: c.cast("decimal(19,0)") * n - s)
    square = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda done, d: (done + d * d).cast("decimal(38,0)"))
    known = places.join(projected, "place").select("x", square.try_cast("long").alias("deviation"), "along")
    return rows.join(known, "x").select("id", "deviation", F.posexplode("along").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
