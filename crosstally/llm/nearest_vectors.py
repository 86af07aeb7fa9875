"""Exact search for the vectors with the highest inner products, over a pivot-distance index.

One more coordinate gives all indexed vectors the same norm, so a higher inner product with a query is a shorter
distance to it. The index keys every vector by its nearest pivot and its distance to that, in rings; a pivot's ring is
an annulus. A query first expands the annuli closest to it until they hold enough vectors. The score it has then
excludes every annulus that the triangle inequality puts too far away; the others are searched in a second pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from crosstally.llm.common import stored, table

NEIGHBOURS = 20
PIVOTS = 16
RINGS = 16
#: Vectors that the pivots are chosen from; every vector is indexed.
PIVOT_SAMPLE = 2000
#: Most vectors and most queries that one task compares at a time.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a float64 matrix, which holds integers up to 2**53 exactly."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``v``: components times ``scale``, rounded down. Vectors with a null or non-finite component go."""
    good = F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN counts as larger than infinity
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("x"))
    return rows.where(F.col("id").isNotNull() & F.col("x").isNotNull() & (F.size("x") > 0) & good).select(
        "id", F.transform("x", lambda c: F.floor(scale * c).cast("long")).alias("v")
    )


class Pivots:
    """Pivots and the common norm of the indexed vectors, with distances to vectors and queries."""

    def __init__(self, sample: np.ndarray, square: float, pivots: int):
        self.square = square
        chosen = [0]
        nearest = np.full(len(sample), np.inf)
        self.points = sample
        while len(chosen) < min(pivots, len(sample)):  # always the vector farthest from those chosen
            self.points = sample[chosen[-1:]]
            nearest = np.minimum(nearest, self.indexed(sample)[:, 0])
            chosen.append(int(nearest.argmax()))
        self.points = sample[chosen]

    def _height(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.square - (vectors**2).sum(1), 0))

    def indexed(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each indexed vector to each pivot."""
        product = vectors @ self.points.T + np.outer(self._height(vectors), self._height(self.points))
        return np.sqrt(np.maximum(2 * self.square - 2 * product, 0))

    def asked(self, queries: np.ndarray) -> np.ndarray:
        """Distance of each query, whose further coordinate is 0, to each pivot."""
        return np.sqrt(np.maximum(self.square + (queries**2).sum(1)[:, None] - 2 * queries @ self.points.T, 0))


class Annuli:
    """The annuli that hold vectors: pivot, least and greatest distance, and count; ``PIVOTS * RINGS`` at most."""

    def __init__(self, pivots: Pivots, rows: list):
        self.pivots = pivots
        self.id = np.array([r["annulus"] for r in rows], np.int64)
        self.near, self.far, self.count = (np.array([r[c] for r in rows], np.float64) for c in ("near", "far", "n"))

    def highest(self, queries: np.ndarray) -> np.ndarray:
        """No vector of an annulus scores more with a query than this; 1 covers rounding."""
        distance = self.pivots.asked(queries)[:, self.id // RINGS]
        gap = np.maximum(np.maximum(distance - self.far, self.near - distance), 0)
        return (self.pivots.square + (queries**2).sum(1)[:, None] - gap**2) / 2 + 1

    def first(self, queries: np.ndarray, enough: int) -> np.ndarray:
        """Which annuli each query expands first: the most promising ones that together hold enough vectors."""
        order = np.argsort(-self.highest(queries), axis=1, kind="stable")
        before = np.cumsum(self.count[order], axis=1) - self.count[order]
        chosen = np.zeros(order.shape, bool)
        np.put_along_axis(chosen, order, before < enough, axis=1)
        return chosen


def _compared(queries: DataFrame, index: DataFrame, annuli: Annuli, neighbours: int) -> DataFrame:
    """The best ``neighbours`` of each block of vectors for every query that visits its annulus.

    ``queries`` has one row for each annulus to visit, and ``least``, the score from which on a vector counts.
    """
    asked = {r["annulus"]: r["n"] for r in queries.groupBy("annulus").agg(F.count("*").alias("n")).collect()}
    blocks = lambda sizes, most: F.create_map(*(F.lit(int(x)) for k, n in sizes for x in (k, -(-n // most))))
    vector_blocks = blocks(zip(annuli.id, annuli.count, strict=True), BLOCK_VECTORS)[F.col("annulus")]
    query_blocks = F.coalesce(blocks([(-1, 0), *asked.items()], BLOCK_QUERIES)[F.col("annulus")], F.lit(0))
    every = lambda n: F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.greatest(n, F.lit(1))).cast("int")
    left = queries.select("annulus", every(vector_blocks).alias("vectors"), own(query_blocks).alias("queries"), "id", "v", "least")
    right = index.select("annulus", own(vector_blocks).alias("vectors"), every(query_blocks).alias("queries"), "id", "v")
    keys = ["annulus", "vectors", "queries"]

    def best(asking: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(asking) and len(held):
            ids, by_id = held["id"].to_numpy(), np.argsort(held["id"].to_numpy())
            ids, vectors = ids[by_id], _matrix(held["v"])[by_id]
            asking_ids, least = asking["id"].to_numpy(), asking["least"].to_numpy()
            for begin in range(0, len(asking), 256):
                part = slice(begin, begin + 256)
                scores = _matrix(asking["v"][part]) @ vectors.T
                scores[asking_ids[part, None] == ids] = -np.inf
                if len(ids) > neighbours:  # ties with the last place stay until all blocks are merged
                    last = np.partition(scores, len(ids) - neighbours, axis=1)[:, len(ids) - neighbours, None]
                    keep = scores >= np.maximum(last, least[part, None])
                else:
                    keep = scores >= least[part, None]
                row, column = np.nonzero(keep & np.isfinite(scores))
                # columns are in order of id, so a stable sort leaves ties to the smaller id
                order = np.lexsort((column, -scores[row, column], row))
                row, column = row[order], column[order]
                first = np.searchsorted(row, row)
                top = np.arange(len(row)) - first < neighbours
                row, column = row[top], column[top]
                found.append((asking_ids[part][row], ids[column], scores[row, column].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, "query_id long, vec_id long, score long")


def _visits(queries: DataFrame, choose) -> DataFrame:
    """One row for each query and each annulus that ``choose(vectors, least)`` marks for it."""

    def each(batches):
        for batch in batches:
            chosen, annuli = choose(_matrix(batch.column("v")), batch.column("least").to_numpy())
            row, at = np.nonzero(chosen)
            yield pa.RecordBatch.from_arrays([pa.array(annuli[at]), *batch.take(pa.array(row)).columns], ["annulus", "id", "v", "least"])

    return queries.mapInArrow(each, "annulus long, id long, v array<long>, least double")


def highest_products(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For every row of ``vectors`` where ``is_query`` holds, the ``neighbours`` other rows that score highest with it.

    ``vectors`` has ``id`` and ``v``, integer components; shorter vectors count as filled up with zeros. Ties go to
    the smaller id. A query with fewer others gets them all, and rows that share its id are taken for itself. Scores
    are exact up to 2**53. The driver holds the pivots, their sample and a row for each annulus.
    """
    size = F.aggregate("v", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    told = vectors.agg(F.max(F.size("v")).alias("length"), F.max(size).alias("square")).first()
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(told["length"] or 1) - F.size("v")))
    vectors = vectors.select("id", filled.alias("v"), is_query.alias("asks"))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("v").toArrow()["v"]
    if not len(sample):
        return vectors.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.col("id").alias("score"))
    pivots = Pivots(_matrix(sample), told["square"], PIVOTS)
    width = 2 * np.sqrt(pivots.square) / RINGS or 1.0

    def keyed(batches):
        for batch in batches:
            distance = pivots.indexed(_matrix(batch.column("v")))
            pivot = distance.argmin(1)
            near = distance[np.arange(len(pivot)), pivot]
            annulus = pivot * RINGS + np.minimum(near // width, RINGS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(annulus), pa.array(near)], [*batch.schema.names, "annulus", "distance"])

    index = stored(vectors.mapInArrow(keyed, "id long, v array<long>, asks boolean, annulus long, distance double"), "vector-index")
    rows = index.groupBy("annulus").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.count("*").alias("n"))
    annuli = Annuli(pivots, rows.collect())
    queries = index.where("asks").select("id", "v", F.lit(float("-inf")).alias("least"))

    first = _visits(queries, lambda v, least: (annuli.first(v, neighbours + 1), annuli.id))
    near = stored(_compared(first, index, annuli, neighbours), "near-vectors")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    bound = near.withColumn("place", place).where(F.col("place") == neighbours).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    asked = queries.join(bound, "id", "left").select("id", "v", F.coalesce(F.col("bound").cast("double"), "least").alias("least"))
    more = _visits(
        asked, lambda v, least: (~annuli.first(v, neighbours + 1) & (annuli.highest(v) >= least[:, None]), annuli.id)
    )
    both = near.unionByName(_compared(stored(more, "vector-visits"), index, annuli, neighbours))
    return both.withColumn("rank", place).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings that score highest with every twentieth one, by integer inner product."""
    vectors = whole_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", 64)
    return highest_products(vectors, F.col("id") % 20 == 0)
