"""Whitening of embeddings: uncorrelated components of variance one, in order of the variance they explain.

The centred vectors become the rows of a distributed block matrix. Its product with its own transpose gives their scatter,
which is as small as a vector is long squared. The directions come from there, and a second product with them projects
every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.llm.common import stored, table

COMPONENTS = 32
#: Rows of one block: 2 MB for vectors of 64 numbers.
BLOCK_ROWS = 4096
#: Directions with less than this share of the highest variance are rounding errors, and no components.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """``rows``: the input's rows as the struct ``row``, with their components as the array ``whitened``; and their statistics.

    ``sums`` has one total for each place of the vectors, ``variances`` one for each component.
    """

    rows: DataFrame
    count: int
    sums: list
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _is_whole(values: Column) -> Column:
    return F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows``, stored, with ``at``: their numbers from 0 on without gaps."""
    kept = stored(rows.withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", 33)  # the partition that wrote a row
    sizes = sorted((r["part"], r["n"]) for r in kept.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    begins = dict(zip((p for p, _ in sizes), np.cumsum([0, *(n for _, n in sizes)]).tolist(), strict=False))
    pairs = [F.lit(x).cast("long") for pair in begins.items() for x in pair]
    begin = F.element_at(F.create_map(*pairs), part) if pairs else F.lit(0)
    return kept.select((begin + F.col("place").bitwiseAND(2**33 - 1)).alias("at"), *(kept[c] for c in kept.columns if c != "place"))


def _matrix(rows: DataFrame, values: Column, size: int) -> BlockMatrix:
    """Blocks with the array ``values`` of each row, ``size`` numbers, at the row's number."""
    vectors = rows.select("at", array_to_vector(values).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), 0, size).toBlockMatrix(BLOCK_ROWS, size)


def _scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """Product of a tall matrix with its own transpose.

    The result is one block, so the rows are dealt to ``tasks`` tasks that each sum a part of it. PySpark's own
    ``multiply`` doesn't pass this number on.
    """
    other = matrix._java_matrix_wrapper
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", other._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, vector_column: str = "vector", components: int = COMPONENTS) -> Whitening:
    """Whiten the arrays of numbers in ``vector_column`` by the covariance of all of them, with their number as divisor.

    Rows whose vector is null, or holds nulls, infinities or no number, are left out; shorter vectors count as filled up
    with zeros. There are as many components as asked for, but none for directions in which the vectors don't vary: no
    rows, or only equal ones, have none. Repeated rows are each kept.
    """
    values = F.col(vector_column).cast("array<double>")
    rows = numbered(vectors.where(_is_whole(values)).select(F.struct(*(vectors[c] for c in vectors.columns)).alias("row")))
    told = rows.select(F.posexplode(F.col("row")[vector_column]).alias("k", "value")).groupBy("k").agg(F.sum("value").alias("sum"))
    sums = [r["sum"] for r in told.orderBy("k").collect()]
    count, size = rows.count(), len(sums)
    variances, directions, tasks = np.empty(0), np.empty((0, 0)), -(-count // BLOCK_ROWS)
    if size:
        values = F.col("row")[vector_column].cast("array<double>")
        filled = F.concat(values, F.array_repeat(F.lit(0.0), size - F.size(values)))
        centred = _matrix(rows, F.zip_with(filled, F.lit([float(s / count) for s in sums]), lambda a, b: a - b), size)
        variances, directions = np.linalg.eigh(_scatter(centred, tasks) / count)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > NO_VARIANCE * variances.max(initial=0)]
    found = Whitening(rows, count, sums, variances[order], float(variances.sum()), 0.0)
    if not len(order):
        found.rows = rows.withColumn("whitened", F.array().cast("array<double>"))
        return found
    projection = DenseMatrix(size, len(order), (directions[:, order] / np.sqrt(found.variances)).ravel("F"))
    spark = vectors.sparkSession
    projected = centred.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), projection)], 1), size, len(order)))
    each = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    whitened = stored(spark.createDataFrame(each, "at long, whitened array<double>"), "whitened")
    covariance = _scatter(_matrix(whitened, F.col("whitened"), len(order)), tasks) / count
    found.identity_error = float(np.abs(covariance - np.eye(len(order))).max())
    found.rows = rows.join(whitened, "at")
    return found


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding, one row each. Numbers are first put on a grid of 1/64, as integers.

    ``deviation`` tells how far a vector lies from the mean of all ``n``: the sum of its squared differences, each times
    ``n``. It is null where it doesn't fit a long.
    """
    rows = table(spark, folder, "embeddings").where(_is_whole(F.col("embedding")))
    found = whiten(rows.select("vec_id", F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000).alias("x")), "x")
    apart = F.zip_with("row.x", F.lit(found.sums).cast("array<long>"), lambda x, s: found.count * x - s).cast("array<decimal(19,0)>")
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.lit((found.variances / (found.total_variance or 1)).tolist()).cast("array<double>")
    vectors = found.rows.select("row.vec_id", squares.alias("squares"), F.arrays_zip("whitened", explained.alias("explained")).alias("components"))
    return vectors.select("vec_id", "squares", F.posexplode("components").alias("k", "of")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(found.count).cast("long").alias("n"),
        F.expr("try_cast(squares as long)").alias("deviation"),
        "of.whitened",
        "of.explained",
        F.lit(found.identity_error).alias("identity_error"),
    )
