"""Exact top-k search by inner product, with a pivot table to skip candidates.

Vectors are compared as whole numbers, so scores are exact. One added coordinate turns the
largest inner products into the smallest distances. The distances of every vector to a fixed
number of pivots are computed once; by the triangle inequality, the largest difference between
the pivot distances of a query and a candidate is a lower bound of their distance. Candidates are
evaluated in the order of their bounds until no bound can beat the k-th best distance.

Queries and candidates meet in blocks of bounded size, and only the best k of each block go on.

Defined results: vectors that are NULL, empty or hold a NULL or non-finite component, and rows
without an id, take no part; rows that repeat an id and its vector count once; vectors of
different lengths are not compared; a query with fewer than k candidates returns them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketmill.session import materialized, ship_package

PIVOTS = 32
PIVOT_SAMPLE = 2000
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
SCALE = 256

_RESULT = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component x."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks] or [np.zeros(0)])
    return values.reshape(rows, -1)


def _spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of ``points``, each the farthest from those before it."""
    chosen = [0]
    nearest = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_in_block(queries: pa.Table, candidates: pa.Table, pivots: np.ndarray, longest: float, k: int) -> pa.Table:
    """The best ``k`` candidates of each query; both tables have ``vec_id`` and ``vector``."""
    found = []
    if queries.num_rows and candidates.num_rows:
        q, x = (_matrix(t["vector"], t.num_rows).astype(np.int64) for t in (queries, candidates))
        q_ids, x_ids = (t["vec_id"].to_numpy() for t in (queries, candidates))
        to_pivots = _matrix(candidates["pivot_distances"], candidates.num_rows)
        exact = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * q.shape[1] < 2**53
        numbers = x.astype(np.float64) if exact else x.astype(object)
        points = np.concatenate([q.astype(np.float64), np.zeros((len(q), 1))], axis=1)
        bounds = np.zeros((len(q), len(x)))
        for query_distance, distance in zip(_distances(points, pivots).T, to_pivots.T, strict=True):
            np.maximum(bounds, np.abs(query_distance[:, None] - distance), out=bounds)
        for i, query in enumerate(q.astype(numbers.dtype)):
            length = float((points[i] ** 2).sum())
            slack = 1e-5 * (1 + np.sqrt(length + longest))
            order = np.argsort(bounds[i])
            ids, scores, done, size, reach = x_ids[:0], numbers[:0, 0], 0, 64, np.inf
            while done < len(order) and bounds[i, order[done]] <= reach:
                part = order[done : done + size]
                part = part[x_ids[part] != q_ids[i]]
                ids, scores = np.concatenate([ids, x_ids[part]]), np.concatenate([scores, numbers[part] @ query])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    reach = np.sqrt(max(length + longest - 2 * float(scores[-1]), 0)) + slack
                done, size = done + size, size * 4
            found += [(int(q_ids[i]), int(a), int(b)) for a, b in zip(ids, scores, strict=True)]
    columns = list(zip(*found, strict=True)) or [[], [], []]
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(("query_id", "vec_id", "score"), columns, strict=True)})


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query row.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); ``is_query`` marks the queries.
    Ties go to the smaller id.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), is_query.alias("is_query"))
    usable = usable.where("vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").distinct()
    usable = materialized(usable.withColumn("dimensions", F.size("vector")), "vectors")
    ship_package(spark)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    results = []
    for kind in usable.groupBy("dimensions").agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"), F.max(square).alias("longest")).collect():
        if not kind.queries:
            continue
        rows = usable.where(F.col("dimensions") == kind.dimensions)
        sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(kind.rows)) < PIVOT_SAMPLE).limit(2 * PIVOT_SAMPLE).select("vector").toArrow()
        points = _matrix(sample["vector"], sample.num_rows).astype(np.float64) if sample.num_rows else np.zeros((1, kind.dimensions))
        rest = np.sqrt(np.maximum(kind.longest - (points**2).sum(axis=1), 0))
        pivots = _spread_out(np.concatenate([points, rest[:, None]], axis=1), PIVOTS)
        results.append(_search(rows, kind, spark.sparkContext.broadcast(pivots), k))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = results[0]
    for more in results[1:]:
        best = best.unionByName(more)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, kind, pivots, k: int) -> DataFrame:
    """The best k of every candidate block for each query of one vector length."""
    longest = kind.longest

    def with_distances(batches):
        for batch in batches:
            points = _matrix(pa.chunked_array([batch["vector"]]), batch.num_rows).astype(np.float64)
            rest = np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))
            distances = _distances(np.concatenate([points, rest[:, None]], axis=1), pivots.value)
            cuts = np.arange(len(points) + 1, dtype=np.int32) * distances.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(cuts, distances.ravel())], ["vec_id", "vector", "pivot_distances"]
            )

    table = rows.select("vec_id", "vector").mapInArrow(with_distances, "vec_id long, vector array<long>, pivot_distances array<double>")
    query_blocks, blocks = -(-kind.queries // QUERY_BLOCK), -(-kind.rows // CANDIDATE_BLOCK)
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.where("is_query").select("vec_id", "vector", own(query_blocks).alias("query_block"), every(blocks).alias("block"))
    candidates = table.select("*", own(blocks).alias("block"), every(query_blocks).alias("query_block"))
    return queries.groupBy("query_block", "block").cogroup(candidates.groupBy("query_block", "block")).applyInArrow(
        lambda q, x: best_in_block(q, x, pivots.value, longest, k), _RESULT
    )


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = SCALE) -> DataFrame:
    """``top_k`` over ``vec_id, embedding``: queries are the rows whose id is divisible by ``every``."""
    finite = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    rows = embeddings.where(finite).select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector"))
    return top_k(rows, F.col("vec_id") % every == 0, k)
